"""A Merkle manifest of a document table, and proofs that climb it by a recursive query.

Every document is a leaf. The leaves of a source, in id order, are hashed in runs
of 16, the run hashes again, until one hash is left for the source; the sources'
hashes are joined to one root in the same way. Each run is stored as a row with its
members' hashes and a link to the run above, so a proof is a climb: a recursive
query takes every leaf from run to run up to the root, puts the hash that it has so
far in its place among the run's members and hashes them anew.

All leaves of a run have the same runs above them. So only one leaf of each run
collects the other members' hashes on its way up, and the rest share what it found.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.session import checkpoint_dir, work_dir

# Nodes hashed together.
RUN = 16

# Bytes of a hash. Stored hashes are binary; what is hashed is their hexadecimal text.
HASH = 32

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Bits of a row number from ``monotonically_increasing_id`` below the partition's.
ROW_BITS = 33

# A node's id is its place, counted on from its tree's first leaf, with the level above these bits.
LEVEL_BITS = 58

# Levels of the tree that joins the sources are counted from here.
TOP = 16

# Each step puts the hash so far in its place among the members of the run that it has reached.
CLIMB = f"""
WITH RECURSIVE climb (leaf, run, member, folded, others) AS (
    SELECT leaf, run, member, presented, CASE WHEN collects THEN x'' END FROM {{leaves}}
    UNION ALL
    SELECT c.leaf, r.up_run, r.up_member,
           unhex(sha2(lower(hex(concat(
               left(r.members, c.member * {HASH}), c.folded, substring(r.members, (c.member + 1) * {HASH} + 1)))), 256)),
           concat(c.others, CASE
               WHEN c.others = x'' THEN r.members
               ELSE concat(left(r.members, c.member * {HASH}), substring(r.members, (c.member + 1) * {HASH} + 1))
           END)
    FROM climb c JOIN {{runs}} r ON c.run = r.run
)
SELECT leaf, folded, others FROM climb WHERE run IS NULL
"""


def as_text(hashes: Column) -> Column:
    return F.lower(F.hex(hashes))


def leaf_hash(*values: Column) -> Column:
    """SHA-256 over a row's values, each as its byte count, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``place``, a row's place in its group from 0, ``size``, the group's rows, and ``start``.

    Rows are sorted over all tasks by ranges, so a group of any size is spread
    out; only one count for each task and group is added up. ``start`` leaves
    room for all places of a group before the next one's start.
    """
    by = [group, *order]
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    rows = rows.checkpoint().withColumn("_task", F.shiftright("_at", ROW_BITS))
    counts = rows.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    counts = counts.selectExpr(
        f"{group} AS _group", "_task", "_first", f"sum(_rows) OVER (PARTITION BY {group}) AS size",
        f"min(_first) OVER (PARTITION BY {group}) AS start",
        f"sum(_rows) OVER (PARTITION BY {group} ORDER BY _task) - _rows AS _before",
    )
    same = rows[group].eqNullSafe(counts["_group"]) & (rows["_task"] == counts["_task"])
    place = (F.col("_at") - F.col("_first") + F.col("_before")).alias("place")
    return rows.join(counts, same).select(*[rows[c] for c in rows.columns if c[0] != "_"], place, "size", "start")


def runs_of(nodes: DataFrame) -> DataFrame:
    """The runs over one level's nodes (``start``, ``place``, ``size``, ``hash``), as nodes of the next."""
    members = F.transform(F.array_sort(F.collect_list(F.struct("place", "hash"))), lambda m: F.hex(m["hash"]))
    run, size = F.floor(F.col("place") / RUN).alias("run"), F.ceil(F.col("size") / RUN).alias("size")
    runs = nodes.where("size > 1").groupBy("start", run, size).agg(F.unhex(F.array_join(members, "")).alias("members"))
    own = F.unhex(F.sha2(as_text(F.col("members")), 256)).alias("hash")
    return runs.select("start", F.col("run").alias("place"), "size", own, "members")


def store_levels(nodes: DataFrame, folder: str, level: int = 0) -> DataFrame:
    """Write the runs over ``nodes``, level by level, until each tree has one hash; returns all."""
    spark = nodes.sparkSession
    nodes = nodes.select("start", "place", "size", "hash")
    stored = nodes.where("false").select("*", F.lit(b"").alias("members"), F.lit(level).alias("level"))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        level += 1
        runs_of(nodes).write.parquet(f"{folder}/{level}")
        nodes = spark.read.parquet(f"{folder}/{level}")
        stored = stored.unionByName(nodes.withColumn("level", F.lit(level)))
        largest = -(-largest // RUN)
    return stored


def node_id(level: Column, start: Column, place: Column) -> Column:
    return F.shiftleft(level.cast("long"), LEVEL_BITS) + start + place


def link(prefix: str = "") -> list[Column]:
    """The run that a node is a member of, and its place there; null above the root.

    A node that is alone on its level is a member of the tree that joins the sources.
    """
    inside = F.col("size") > 1
    joined = (F.col("level") < TOP) & (F.col("sources") > 1)
    run = F.when(inside, node_id(F.col("level") + 1, F.col("start"), F.floor(F.col("place") / RUN)))
    member = F.when(inside, F.col("place")).when(joined, F.col("source_place")) % RUN
    return [
        run.when(joined, node_id(F.lit(TOP + 1), F.lit(0), F.floor(F.col("source_place") / RUN))).alias(f"{prefix}run"),
        member.cast("int").alias(f"{prefix}member"),
    ]


def manifest(docs: DataFrame, tampered: Column) -> DataFrame:
    """Every document's leaf, its proof and the root that the proof leads to.

    ``tampered`` says which rows are presented with another text than the manifest
    was built from: theirs has its letters A to Z in lower case.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the source's hash), ``root``,
    ``proof_sha256`` (hash of the other members' hashes from the leaf's run to the
    root), ``folded_root`` (where the presented row leads) and ``verified``.

    Nulls, in ids and sources too, are hashed as such and come first. Rows that
    repeat an id are leaves of their own, ordered by hash. A lone leaf is its
    source's hash, and a lone source's hash the root. Other columns are ignored; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    folder = work_dir(spark, "manifest")
    text = F.translate("text", UPPER, LOWER)
    other = F.when(tampered, leaf_hash(*[text if c == "text" else F.col(c) for c in FIELDS]))
    leaves = docs.select("doc_id", "source", leaf_hash(*map(F.col, FIELDS)).alias("hash"), other.alias("presented"))
    leaves = numbered(leaves.checkpoint(), "source", "doc_id", "hash")

    firsts = leaves.where("place = 0").select(F.lit(0).alias("top"), "source", F.col("start").alias("tree"))
    sources = numbered(firsts, "top", "source").select(
        F.col("tree").alias("start"), F.col("place").alias("source_place"), F.col("size").alias("sources")
    )
    runs = store_levels(leaves, f"{folder}/sources")
    subroots = leaves.where("size = 1").select("start", "hash").unionByName(runs.where("size = 1").select("start", "hash"))
    subroots = subroots.join(sources, "start").checkpoint()
    top = subroots.select(
        F.lit(0).cast("long").alias("start"), F.col("source_place").alias("place"), F.col("sources").alias("size"), "hash"
    )
    joining = store_levels(top, f"{folder}/root", TOP)
    root = top.where("size = 1").select("hash").unionByName(joining.where("size = 1").select("hash")).first()

    linked = runs.join(sources, "start").unionByName(joining, allowMissingColumns=True)
    linked.select(node_id(F.col("level"), F.col("start"), F.col("place")).alias("run"), "members", *link("up_")).write.parquet(
        f"{folder}/runs"
    )
    leaves = leaves.withColumn("level", F.lit(0)).join(sources, "start").withColumn("leaf", F.col("start") + F.col("place"))
    starts = leaves.select("leaf", F.coalesce("presented", "hash").alias("presented"), (F.col("place") % RUN == 0).alias("collects"), *link())
    starts.write.parquet(f"{folder}/starts")
    with unlimited_recursion(spark):
        spark.sql(CLIMB.format(leaves=f"parquet.`{folder}/starts`", runs=f"parquet.`{folder}/runs`")).write.parquet(f"{folder}/climbed")

    climbed = spark.read.parquet(f"{folder}/climbed")
    shared = climbed.where("others IS NOT NULL").select(F.col("leaf").alias("collector"), "others")
    leaves = leaves.select(
        "leaf", "doc_id", "hash", "start", (F.col("leaf") - F.col("place") % RUN).alias("collector"), *link()
    )
    # All hashes of the leaf's own run come first; its own is left out.
    siblings = F.expr(f"concat(left(others, member * {HASH}), substring(others, (member + 1) * {HASH} + 1))")
    known = F.lit(bytes(root[0]) if root else None)
    found = leaves.join(climbed.select("leaf", "folded"), "leaf").join(shared, "collector")
    return found.join(subroots.select("start", F.col("hash").alias("subroot")), "start").select(
        "doc_id", as_text(F.col("hash")).alias("leaf"), as_text(F.col("subroot")).alias("subroot"), as_text(known).alias("root"),
        F.sha2(as_text(F.coalesce(siblings, F.lit(b""))), 256).alias("proof_sha256"), as_text(F.col("folded")).alias("folded_root"),
        (F.col("folded") == known).alias("verified"),
    )


@contextmanager
def unlimited_recursion(spark: SparkSession):
    """Let recursive queries return any number of rows inside the block."""
    key = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        yield
    finally:
        spark.conf.set(key, before)
