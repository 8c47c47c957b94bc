"""Structured Streaming forms of the pipelines.

Every job reads landed log folders as streams with the declared schemas,
drops records already seen (same ``seq``), keeps its state in a checkpoint
(RocksDB state store) and writes each micro-batch exactly once: file sinks
commit through their own metadata log, and ``foreachBatch`` writers
overwrite one folder per batch id, so a replayed batch replaces its own
output instead of adding to it.
"""
