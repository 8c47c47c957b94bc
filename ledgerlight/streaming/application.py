"""The always-on application: four streaming jobs linked by their logs.

* metrics: landed transactions to the metrics table;
* view: landed customers, accounts and replies to the view log;
* cards: the view log to cards, orders, audit labels and retry commands;
* retries: the retry commands to orders sent again on a shared tick.

Records are landed in cuts (``streaming.landing``), and each job takes whole cuts, so
results do not depend on where the logs are cut, or on when a job is stopped. All
jobs keep running until stopped and go on where they were when started again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlight.operators.cards import CardDefaults
from ledgerlight.operators.retries import DEFAULT_INTERVAL_SECONDS
from ledgerlight.plans.tables import committed_runs
from ledgerlight.streaming import cards, groups, metrics, retries, view_log
from ledgerlight.streaming.landing import cuts_of
from ledgerlight.streaming.sinks import BATCH


@dataclass(frozen=True)
class BatchState:
    """What a batch run over earlier records left, for the view and card jobs to go on from.

    ``customers`` holds each customer's latest profile record, ``accounts`` all account
    events, and ``cards`` the card table (``operators.cards.current_cards``).
    """

    customers: DataFrame
    accounts: DataFrame
    cards: DataFrame


@dataclass(frozen=True)
class Application:
    """Folders and parameters of one running application.

    ``trigger_seconds`` is the pause between looks for new records, and
    ``state_partitions`` is fixed when a job first starts.
    """

    landing: str
    out: str
    trigger_seconds: int = 10
    retry_interval_seconds: int = DEFAULT_INTERVAL_SECONDS
    card_defaults: CardDefaults = CardDefaults()
    state_partitions: int | None = None

    def start(self, spark: SparkSession, takeover: BatchState | None = None) -> dict[str, StreamingQuery]:
        """Start, or go on with, all four jobs.

        With ``takeover``, the view and card jobs go on from a batch run when they
        first start, and only later records are to be landed. Give it again with
        every later start.
        """
        customers = takeover and view_log.customers_so_far(takeover.customers, takeover.accounts)
        issued = takeover and cards.cards_so_far(takeover.cards)
        out, partitions = self.out, self.state_partitions
        return {
            "metrics": metrics.start_metrics_stream(
                spark, cuts_of(self.landing, "transactions"), f"{out}/metrics", f"{out}/checkpoints/metrics",
                available_now=False, state_partitions=partitions, trigger_seconds=self.trigger_seconds,
            ),
            "view": view_log.start_view_log(
                spark, self.landing, f"{out}/view_log", f"{out}/checkpoints/view", self.trigger_seconds, partitions,
                customers,
            ),
            "cards": cards.start_cards_from_view_log(
                spark, spark.readStream.schema(view_log.LOG_SCHEMA).parquet(f"{out}/view_log"), f"{out}/cards",
                f"{out}/checkpoints/cards", self.trigger_seconds, partitions, self.card_defaults, issued,
            ),
            "retries": retries.start_retry_stream(
                spark, f"{out}/cards/retry/*", f"{out}/resent_orders", f"{out}/checkpoints/retries",
                self.retry_interval_seconds, self.trigger_seconds, partitions,
            ),
        }

    def outputs(self, spark: SparkSession) -> dict[str, DataFrame]:
        """The tables and logs as they are now."""
        tables = f"{self.out}/cards"
        return {
            "instant_payment_metrics": metrics.read_metrics_table(spark, f"{self.out}/metrics"),
            "customer_view": view_log.view_table(spark, f"{self.out}/view_log"),
            "current_cards": cards.card_table(spark, tables),
            "card_events": cards.card_events_log(spark, tables),
            "first_card_orders": cards.card_orders_log(spark, tables),
            "reply_audit": cards.audit_labels(spark, tables),
            "retry_commands_from_replies": cards.retry_commands_log(spark, tables),
            "retried_requests": self.resent_orders(spark).select("request_id").distinct(),
        }

    def resent_orders(self, spark: SparkSession) -> DataFrame:
        """Orders sent again so far; a request may be sent again at several ticks."""
        path = f"{self.out}/resent_orders"
        if not committed_runs(spark, path, BATCH):
            return spark.createDataFrame([], retries.RELEASED)
        return retries.released_orders(spark, path)

    def card_orders(self, spark: SparkSession) -> DataFrame:
        """The card-orders log: first orders and those sent again (with the time of their tick)."""
        again = self.resent_orders(spark)
        return cards.card_orders_log(spark, f"{self.out}/cards").withColumn(
            "released_at", F.lit(None).cast("timestamp")
        ).unionByName(again)

    def held_orders(self, spark: SparkSession) -> DataFrame:
        """The orders that wait for the next tick, read from the state that the retry job last saved."""
        columns = f"key struct<state_group:long>, value struct<{retries.HELD}:string>"
        return retries.saved_orders(_saved_state(spark, f"{self.out}/checkpoints/retries", retries.HELD, columns))

    def live_cards(self, spark: SparkSession) -> DataFrame:
        """Each card as the card job last saved it, with the requests that wait to be sent again.

        Reads saved state only, so the jobs may be running or stopped. A card's
        held requests are in the order of their commands.
        """
        columns = f"key struct<state_group:long>, value struct<{groups.STATE}:string>"
        saved = cards.saved_cards(_saved_state(spark, f"{self.out}/checkpoints/cards", groups.STATE, columns))
        saved = saved.withColumnsRenamed({"rec_key": "holder_id", "account_id": "attached_account_id"})
        request = F.struct("seq", "request_id")
        held = self.held_orders(spark).groupBy(F.col("rec_key").alias("holder_id"), "attached_account_id").agg(
            F.transform(F.array_sort(F.collect_list(request)), lambda r: r["request_id"]).alias("held")
        )
        return saved.join(held, ["holder_id", "attached_account_id"], "left").select(
            "holder_id", "attached_account_id", "id", F.lit(self.card_defaults.card_type).alias("card_type"),
            F.lit(self.card_defaults.is_virtual).alias("is_virtual"), "order_status",
            F.col("first_name").alias("holder_first_name"), F.col("last_name").alias("holder_last_name"),
            F.coalesce("held", F.array().cast("array<string>")).alias("held_request_ids"),
        )

    def consume(self, spark: SparkSession, jobs: dict[str, StreamingQuery]) -> None:
        """Wait until all that has landed so far went through metrics, view and cards."""
        for name in ("metrics", "view", "cards"):
            jobs[name].processAllAvailable()

    def all_resent(self, spark: SparkSession) -> bool:
        """Whether every request with a retry command was sent again at least once."""
        wanted = cards.retry_commands_log(spark, f"{self.out}/cards").select("to_retry.request_id").distinct()
        return wanted.join(self.resent_orders(spark), "request_id", "left_anti").isEmpty()


def _saved_state(spark: SparkSession, checkpoint: str, variable: str, columns: str) -> DataFrame:
    """One variable of a stateful job, as of its last complete batch; empty before the first."""
    commits = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/[0-9]*")
    if not commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(commits):
        return spark.createDataFrame([], columns)
    return spark.read.format("statestore").option("stateVarName", variable).load(checkpoint)
