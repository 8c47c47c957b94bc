"""Connected components, and groups of customers linked through shared accounts.

Components are found by min-label propagation: every node starts with the
smallest label among itself and its neighbours and keeps taking smaller ones
until no label changes. Labels are nodes themselves, so each round also jumps
every node to its label's label (pointer jumping), which halves the distance
labels still have to travel: a chain of n links settles in O(log n) rounds
instead of n. A round is two joins and a grouped minimum, with partial
aggregation so a hub costs one row per map task, and carries each node's
previous label along to see whether anything changed. The labels are
checkpointed into the session's shared checkpoint folder every round, which
cuts the lineage and lets a lost executor recompute only the current round.

For account groups, customers and accounts are the nodes of a bipartite graph,
kept apart by a kind; payments and account events are the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlight.session import checkpoint_dir

# Node kinds; customers sort before accounts.
CUSTOMER, ACCOUNT = 0, 1


def min_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (src, dst): the smallest node it can reach."""
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        offers = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        known = labels.select("node", "label", F.col("label").alias("old"))
        proposed = known.unionByName(offers, allowMissingColumns=True)
        proposed = proposed.groupBy("node").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        jumps = labels.select(F.col("node").alias("_via"), F.col("label").alias("_jump"))
        updated = (
            proposed.join(jumps, proposed["label"] == jumps["_via"], "left")
            .select("node", F.least("label", "_jump").alias("label"), "old")
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.where("label != old").isEmpty():
            return labels


def link_edges(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (customer node, account node) links from both logs."""
    pays = tx.where(F.col("rec_key").isNotNull() & F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("customer"), F.col("rec_key").alias("account")
    )
    holds = accounts.where(F.col("rec_key").isNotNull() & F.col("account_id").isNotNull()).select(
        F.col("rec_key").alias("customer"), F.col("account_id").alias("account")
    )
    return pays.unionByName(holds).distinct()


def _node(kind: int, c: str):
    return F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) of all customers and accounts in ``links``.

    Nodes are structs (kind, name); customers sort before accounts, so a
    component's label is its smallest customer whenever it has one.
    """
    return min_labels(links.select(_node(CUSTOMER, "customer").alias("src"), _node(ACCOUNT, "account").alias("dst")))


def shared_account_groups(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers in groups of two or more customers linked through accounts."""
    labels = connected_components(link_edges(tx, accounts))
    sizes = labels.groupBy("label").agg(
        F.count(F.when(F.col("node.kind") == CUSTOMER, 1)).alias("nb_customers"),
        F.count(F.when(F.col("node.kind") == ACCOUNT, 1)).alias("nb_accounts"),
    )
    members = labels.where(F.col("node.kind") == CUSTOMER).join(sizes, "label")
    return members.where(F.col("nb_customers") >= 2).select(
        F.col("node.name").alias("customer_id"),
        F.col("label.name").alias("group_id"),
        "nb_customers",
        "nb_accounts",
    )
