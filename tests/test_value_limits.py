"""Values at the edge of what the jobs accept."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from ledgerlight.functions.decimals import amount_decimal
from ledgerlight.operators.ordered import Fill, fill
from ledgerlight.plans.run_all import RunConfig, card_pipeline
from ledgerlight.sources import wire


def test_amount_ending_in_a_line_break_is_not_plain(spark):
    rows = spark.createDataFrame([("1.00",), ("1.00\n",)], "a string").select(amount_decimal("a").alias("d"))
    assert [r.d is None for r in rows.collect()] == [False, True]


def test_timestamp_out_of_range_is_null(spark):
    stamps = [9223372036854775807, -9223372036854775808, 0]
    rows = spark.createDataFrame([(f'{{"timestamp": {s}}}',) for s in stamps], "value string")
    got = rows.select(F.try_parse_json("value").alias("parsed")).select(wire._timestamp("$.timestamp").alias("t"))
    assert [r.t is None for r in got.collect()] == [True, True, False]


def test_next_lookup_of_one_busy_key_takes_about_as_long_as_last(spark):
    busy = spark.range(20_000).selectExpr(
        "'k' AS key", "id AS seq", "timestamp_seconds(id * 300) AS rec_ts", "IF(id % 9000 = 8999, id, NULL) AS v"
    )
    took = {}
    for direction in ("last", "next", "last", "next"):
        start = time.time()
        got = fill(busy, ["key"], [Fill("out", "v", direction)]).where("seq = 10000").first()
        took[direction] = time.time() - start
        assert got.out == {"last": 8999, "next": 17999}[direction]
    assert took["next"] < 5 * took["last"] + 1


def test_card_pipeline_uses_the_configured_card(spark, odd, tmp_path):
    spark.conf.set("spark.ledgerlight.card.type", "PREMIUM")
    try:
        config = RunConfig.from_conf(spark, odd)
        config = type(config)(**{**vars(config), "out_dir": str(tmp_path)})
        paths = card_pipeline(spark, config)
        types = {r[0] for r in spark.read.parquet(paths["card_state"]).select("card_type").distinct().collect()}
    finally:
        spark.conf.unset("spark.ledgerlight.card.type")
    assert types == {"PREMIUM"}
