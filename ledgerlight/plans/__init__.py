"""Batch jobs: read the landed logs, run the operators, write the tables.

Each function named after a table takes ``(spark, log_dir)`` and returns the
DataFrame without writing; the ``run_*`` jobs write their outputs.
"""
