"""Households: customer ids linked through a shared email or postal address,
taken transitively.

Ids and link keys form a bipartite graph (id — email key, id — address), so a
key shared by many ids adds one edge per id, never one per pair of ids. Labels
(the smallest id reachable) spread by alternating min-aggregations over keys
and ids, with a pointer-jumping step that lets long chains converge in few
rounds. Each round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginwatch.operators.customers import email_key


def link_keys(users: DataFrame) -> DataFrame:
    """(customer_id, key) edges for the emails and addresses that several ids share."""
    email = email_key(F.col("email"))
    address = F.when(
        F.col("street_address").isNotNull() & F.col("postal_code").isNotNull(),
        F.concat(F.lit("a:"), F.to_json(F.struct("street_address", "postal_code"))),
    )
    return shared_keys(users, F.array(F.when(email != "", F.concat(F.lit("e:"), email)), address))


def shared_keys(users: DataFrame, texts: Column) -> DataFrame:
    """(customer_id, key) edges for the non-empty ``texts`` of a user that several ids share.

    A key is named by the smallest id that holds it, so edges are two numbers
    however long the text, and keys with the same holder merge early.
    """
    held = (
        users.where(F.col("id").isNotNull())
        .select(F.col("id").alias("customer_id"), F.explode(texts).alias("text"))
        .where(F.col("text") != "")
        .select("customer_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    shared = held.groupBy("digest").agg(F.min("customer_id").alias("key"), F.max("customer_id").alias("_other"))
    return held.join(shared.where("key <> _other"), "digest").select("customer_id", "key").distinct()


def connected_labels(ids: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(customer_id, label): the smallest id connected to each id."""
    labels = ids.select("customer_id", F.col("customer_id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        key_label = edges.join(labels, "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_label, "key").select("customer_id", F.col("key_label").alias("label"))
        step = labels.unionByName(offered).groupBy("customer_id").agg(F.min("label").alias("label"))
        # Pointer jumping: adopt the label of one's label.
        hop = step.join(
            step.select(F.col("customer_id").alias("label"), F.col("label").alias("_via")), "label", "left"
        ).select("customer_id", F.least(F.col("label"), F.coalesce("_via", "label")).alias("label"))
        new_labels = hop.checkpoint()
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "_old"), "customer_id")
            .where(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels
    raise RuntimeError(f"household labels did not converge in {max_rounds} rounds")


def customer_household_linking(users: DataFrame, max_rounds: int = 100) -> DataFrame:
    """One row per distinct customer id: its household (smallest linked id) and
    the household's number of distinct ids."""
    ids = users.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id")).distinct()
    labels = connected_labels(ids, link_keys(users).checkpoint(), max_rounds)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("household_id"), F.col("household_size").cast("bigint")
    )
