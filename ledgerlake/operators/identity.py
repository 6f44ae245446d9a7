"""Customer identity resolution: ids linked through shared e-mails or phones.

The links form a bipartite graph of customer ids and contact keys; no pair
of ids sharing a key is ever materialised, so a key shared by a huge number
of ids costs one aggregation row per partition, not a quadratic fan-out.
Each key takes the least label of its ids and each id the least label of its
keys. Whole groups then move to the least label that any of their ids found,
so long chains of links close in few rounds. Lineage is cut with ``checkpoint()`` in the cluster's checkpoint
folder, so a lost executor recomputes one iteration, not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_lower
from ledgerlake.operators.raw import text_field


def contact_keys(profiles: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) edges: e-mail keys and phone keys."""
    rows = profiles.where(F.col("customer_id").isNotNull())
    email = clean_lower("email")
    phone = F.regexp_replace(text_field(F.col("raw_record"), "$.phone"), r"(?U)\s+", "")
    edges = rows.select(
        "customer_id",
        F.when(email.contains("@"), F.concat(F.lit("e:"), email)).alias("email_key"),
        F.when(phone != "", F.concat(F.lit("p:"), phone)).alias("phone_key"),
    )
    keyed = edges.select("customer_id", F.explode(F.array("email_key", "phone_key")).alias("key"))
    return keyed.where(F.col("key").isNotNull()).distinct()


def customer_identity_clusters(profiles: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Per customer id: the least id of its cluster and the cluster size."""
    edges = contact_keys(profiles).checkpoint()
    labels = (profiles.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
              .withColumn("label", F.col("customer_id")).checkpoint())
    for _ in range(max_rounds):
        key_labels = edges.join(labels, "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        offered = edges.join(key_labels, "key").groupBy("customer_id").agg(F.min("key_label").alias("offer"))
        found = labels.join(offered, "customer_id", "left").withColumn("offer", F.coalesce("offer", "label"))
        # The id that gave a group its label moves as well, and the group with it.
        moves = found.groupBy(F.col("label").alias("customer_id")).agg(F.min("offer").alias("move"))
        moved = (found.join(moves, "customer_id", "left")
                 .select("customer_id", "label", F.least("offer", "move").alias("next")).checkpoint())
        if moved.where("next < label").isEmpty():
            break
        heads = moved.select(F.col("customer_id").alias("next"), F.col("next").alias("head"))
        labels = moved.join(heads, "next").select("customer_id", F.col("head").alias("label")).checkpoint()
    else:
        raise RuntimeError(f"labels still changing after {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size")
