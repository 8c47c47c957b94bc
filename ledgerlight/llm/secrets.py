"""Secrets in every version of every text, with a ledger of what was scanned before.

A text is addressed by its content: the SHA-256 digest of its bytes names a blob,
however many paths and versions hold it. The ledger keeps which blob was scanned
with which version of which rule, and what was found. A run scans only the pairs
that the ledger lacks, adds them to it, and joins the findings back to all rows
that hold the blob. A new rule, or a new version of one, is thus run over all blobs
once, and a new text over all rules once.

The ledger is a folder with two tables, ``findings`` and ``scanned``, with one
folder for each run. A run counts once its findings, which are written last, are
complete; one that is broken off leaves nothing behind that a reader would see.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret, and the fewest characters it must have.

    ``group`` is the pattern's group that holds the secret; 0 is the whole match.
    Raise ``version`` with every change, so that known blobs are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


# Runs too short for a key are left to the pattern where that finds the same matches.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,256}@"),
)

SCANNED = "blob string, rules array<string>"
FINDINGS = "blob string, kind string, start long, end long, rule string"


def blob_id(text: Column) -> Column:
    """A text's content address; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def complete_runs(spark: SparkSession, ledger: str) -> list[str]:
    """Names of the ledger's runs whose findings are complete."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{ledger}/findings/*/_SUCCESS")
    store = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getParent().getName() for f in store.globStatus(pattern) or [])


def read_ledger(spark: SparkSession, ledger: str, table: str, schema: str) -> DataFrame:
    """The rows of all complete runs; fails if there is none."""
    return spark.read.schema(schema).parquet(*[f"{ledger}/{table}/{run}" for run in complete_runs(spark, ledger)])


def name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def matches(text: Column, rule: Rule) -> Column:
    """A rule's matches in a text, and the text between them; null if there is none.

    Both are needed to tell where a match stands, as Spark gives no positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.transform(F.split(text, rule.pattern, -1), lambda t: F.char_length(t))
    row = F.struct(F.lit(rule.kind).alias("kind"), F.lit(name(rule)).alias("rule"), found.alias("found"), between.alias("between"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), row)


def find(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Where the rules match in ``blobs`` (``blob``, ``text``, ``missing``: names of the rules to run).

    Positions count characters from 0; ``end`` is exclusive. Matches of a rule do
    not overlap; one whose secret is too short is left out, and not tried again
    from a later character.
    """
    wanted = [F.when(F.array_contains("missing", name(r)), matches(F.col("text"), r)) for r in rules]
    hits = blobs.select("blob", F.explode(F.array_compact(F.array(*wanted))).alias("hit"))
    steps = hits.select("blob", "hit.kind", "hit.rule", F.posexplode(F.arrays_zip("hit.found", "hit.between")).alias("n", "step"))
    end = F.expr("sum(step.between + char_length(step.found)) OVER (PARTITION BY blob, kind ORDER BY n)")
    steps = steps.where("step.found IS NOT NULL").select("blob", "kind", "rule", F.col("step.found").alias("found"), end.alias("end"))
    long_enough = F.lit(True)
    for r in rules:
        secret = F.regexp_extract("found", r.pattern, r.group)
        long_enough = F.when(F.col("kind") == r.kind, F.char_length(secret) >= r.least).otherwise(long_enough)
    start = F.col("end") - F.char_length("found")
    return steps.where(long_enough).select("blob", "kind", start.alias("start"), "end", "rule")


def update_ledger(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> int:
    """Scan what the ledger lacks of ``texts`` (``blob``, ``text``); returns the number of blobs scanned.

    Which pairs are new is found from digests alone. Of equal texts, each task
    passes on one.
    """
    spark = texts.sparkSession
    run = uuid.uuid4().hex
    current = F.array(*[F.lit(name(r)) for r in rules])
    new = texts.select("blob").distinct().withColumn("rules", current)
    started = bool(complete_runs(spark, ledger))
    if started:
        done = read_ledger(spark, ledger, "scanned", SCANNED).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        missing = F.when(F.col("done").isNull(), current).otherwise(F.array_except(current, "done"))
        new = new.join(done, "blob", "left").select("blob", missing.alias("rules")).where(F.size("rules") > 0)
    new.write.parquet(f"{ledger}/scanned/{run}")
    new = spark.read.schema(SCANNED).parquet(f"{ledger}/scanned/{run}").withColumnRenamed("rules", "missing")
    if started:
        # The second key gives the join shuffles of its own, which adaptive
        # execution can split where one text has very many copies.
        key = F.xxhash64("blob")
        texts = texts.withColumn("key", key).join(new.withColumn("key", key), ["key", "blob"]).drop("key")
    else:
        texts = texts.withColumn("missing", current)
    find(texts.select("blob", "text", "missing").distinct(), rules).write.parquet(f"{ledger}/findings/{run}")
    return new.count()


def secrets(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in each row of ``versions`` (``doc_id``, ``text``), scanning only what is new to ``ledger``.

    Returns ``doc_id``, ``blob`` and ``spans``: an array of ``start``, ``place`` (the
    rule's place among ``rules``), ``kind`` and ``end``, sorted.

    Null and empty texts have no secrets. Rows that repeat an id or a text each get
    their findings. Other columns are ignored; an empty table gives an empty result.
    """
    spark = versions.sparkSession
    texts = versions.select("doc_id", blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    update_ledger(texts.select("blob", "text"), ledger, rules)
    places = F.create_map(*[F.lit(v) for i, r in enumerate(rules) for v in (name(r), i)])
    found = read_ledger(spark, ledger, "findings", FINDINGS).withColumn("place", F.try_element_at(places, F.col("rule")))
    spans = F.array_sort(F.collect_list(F.struct("start", "place", "kind", "end"))).alias("spans")
    found = found.where("place IS NOT NULL").groupBy("blob").agg(spans).withColumn("key", F.xxhash64("blob"))
    rows = texts.select("doc_id", "blob").withColumn("key", F.xxhash64("blob")).join(found, ["key", "blob"], "left")
    none = F.array().cast(found.schema["spans"].dataType)
    return rows.select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))
