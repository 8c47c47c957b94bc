"""Plan shape checks and laws: order independence, merges, change-log ends."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlight.operators import cards, customers, merges, payments
from ledgerlight.sources.logs import read_log
from tests.helpers import spark_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    tx = read_log(spark, sf001, "transactions")
    c, a = read_log(spark, sf001, "customers"), read_log(spark, sf001, "accounts")
    r = read_log(spark, sf001, "card_replies")
    for df in (
        payments.instant_payment_metrics(tx),
        payments.metrics_changelog(tx),
        customers.customer_view_changelog(c, a),
        cards.reply_audit(cards.audited_replies(r, cards.issue_cards(c, a))),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    metrics_plan = plan_text(payments.instant_payment_metrics(tx))
    assert "label" not in metrics_plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,INSTANT_PAYMENT_TRANSFER)" in metrics_plan


def test_results_do_not_depend_on_row_order_or_copies(spark, odd):
    tx = read_log(spark, odd, "transactions")
    shuffled = tx.unionByName(tx.sample(fraction=0.3, seed=7)).repartition(5, F.rand(11))
    assert spark_rows(payments.instant_payment_metrics(tx)) == spark_rows(payments.instant_payment_metrics(shuffled))
    assert spark_rows(payments.metrics_changelog(tx)) == spark_rows(payments.metrics_changelog(shuffled))


def test_changelog_ends_equal_the_snapshots(spark, odd):
    tx = read_log(spark, odd, "transactions")
    last = payments.metrics_changelog(tx).groupBy("account_id").agg(
        F.max_by(F.struct("customer_id", "nb_of_instant_payment", "last_payment_timestamp"), "seq").alias("r")
    ).select("account_id", "r.*")
    assert spark_rows(last) == spark_rows(payments.instant_payment_metrics(tx).select(*last.columns))
    c, a = read_log(spark, odd, "customers"), read_log(spark, odd, "accounts")
    log = customers.customer_view_changelog(c, a)
    final = log.groupBy("customer_key").agg(F.max_by(F.struct(*log.columns), "seq").alias("r")).select("r.*")
    live = final.where(~F.col("is_tombstone")).select(*customers.VIEW_COLUMNS)
    assert spark_rows(live) == spark_rows(customers.customer_view(c, a))


def test_merges_equal_full_recompute_and_are_idempotent(spark, odd):
    tx = read_log(spark, odd, "transactions")
    s = tx.agg(F.percentile_approx("seq", 0.4)).first()[0]
    target = merges.metrics_state(tx.where(F.col("seq") <= s))
    once = merges.merge_metrics(target, tx.where(F.col("seq") > s))
    twice = merges.merge_metrics(once, tx.where(F.col("seq") > s))
    want = spark_rows(payments.instant_payment_metrics(tx))
    assert spark_rows(merges.metrics_table(once)) == want
    assert spark_rows(merges.metrics_table(twice)) == want

    c, a = read_log(spark, odd, "customers"), read_log(spark, odd, "accounts")
    view1 = customers.customer_view(c.where(F.col("seq") <= s), a.where(F.col("seq") <= s))
    c2, a2 = c.where(F.col("seq") > s), a.where(F.col("seq") > s)
    merged = merges.merge_customer_view(view1, c, a, c2, a2)
    again = merges.merge_customer_view(merged, c, a, c2, a2)
    full = spark_rows(customers.customer_view(c, a))
    assert spark_rows(merged) == full and spark_rows(again) == full

    r = read_log(spark, odd, "card_replies")
    issued = cards.issue_cards(c, a)
    applied = cards.apply_replies(cards.audited_replies(r, issued))
    target = cards.current_cards(issued.where(F.col("seq") <= s), applied.where(F.col("seq") <= s))
    events = cards.card_events(issued, applied).where(F.col("seq") > s)
    once = merges.merge_current_cards(target, events, issued)
    want = spark_rows(cards.current_cards(issued, applied))
    assert spark_rows(once) == want
    assert spark_rows(merges.merge_current_cards(once, events, issued)) == want


def test_incremental_issue_adds_only_new_pairs(spark, odd):
    c, a = read_log(spark, odd, "customers"), read_log(spark, odd, "accounts")
    s = a.agg(F.percentile_approx("seq", 0.5)).first()[0]
    earlier = cards.issue_cards(c.where(F.col("seq") <= s), a.where(F.col("seq") <= s))
    full = cards.issue_cards(c, a)
    new = cards.new_cards_only(full, earlier)
    assert spark_rows(earlier.unionByName(new)) == spark_rows(full)
    assert cards.new_cards_only(full, earlier.unionByName(new)).count() == 0
