"""Customer identity clusters: ids linked through a shared email or phone, as connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_dir


def email_key(col: str = "email") -> Column:
    """Email with outer spaces removed, lower-cased; NULL when empty."""
    e = F.lower(F.trim(F.col(col)))
    return F.when(e != "", e)


def phone_key(col: str = "phone") -> Column:
    """The ten digits of a phone (before any extension marker); an 11-digit number starting with 1 loses the 1."""
    digits = F.regexp_replace(F.regexp_extract(F.col(col), r"^([^xX]*)", 1), r"[^0-9]", "")
    return (
        F.when(F.length(digits) == 10, digits)
        .when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10))
    )


def misspelt_names(silver_customers: DataFrame) -> DataFrame:
    """Pairs of customer names that one typing error turns into each other, with the ids that hold them.

    An error is a letter missing, added or replaced, or two neighbouring letters swapped; case
    and spaces don't count. Two such names are equal after at most one letter is taken out of
    each, so they meet in a join on these shortened names. Names are distinct letters only,
    which bounds how many share a shortened one, however often a name occurs.
    """
    name = F.lower(F.replace(F.col("customer_name"), F.lit(" "), F.lit("")))
    held = (silver_customers.where("customer_id IS NOT NULL").select(name.alias("name"), "customer_id").where("name != ''")
            .groupBy("name").agg(F.array_sort(F.collect_set("customer_id")).alias("customers")).checkpoint())
    # Place 0 takes nothing out.
    short = held.select("name", F.explode(F.sequence(F.lit(0), F.length("name"))).alias("at")).select(
        "name", "at", F.expr("substr(name, at, 1)").alias("letter"),
        F.when(F.col("at") == 0, F.col("name")).otherwise(F.expr("concat(left(name, at - 1), substr(name, at + 1))")).alias("rest"))
    a, b = (short.select("rest", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "at", "letter")]) for side in "ab")
    added = (F.col("at_a") == 0) | (F.col("at_b") == 0)
    swapped = (F.abs(F.col("at_a") - F.col("at_b")) == 1) & (F.col("letter_a") == F.col("letter_b"))
    pairs = a.join(b, "rest").where((F.col("name_a") < F.col("name_b")) & (added | (F.col("at_a") == F.col("at_b")) | swapped)).select("name_a", "name_b").distinct()
    for side in "ab":
        pairs = pairs.join(held.select(F.col("name").alias(f"name_{side}"), F.col("customers").alias(f"customers_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "customers_a", "customers_b")


def link_edges(customer_rows: DataFrame) -> DataFrame:
    """Distinct (customer_id, key) links; keys are tagged so an email never equals a phone."""
    rows = customer_rows.where(F.col("customer_id").isNotNull())
    keys = F.array(
        F.when(email_key().isNotNull(), F.concat(F.lit("e:"), email_key())),
        F.when(phone_key().isNotNull(), F.concat(F.lit("p:"), phone_key())),
    )
    return (
        rows.select("customer_id", F.explode(F.array_compact(keys)).alias("key"))
        .distinct()
    )


def _stored(df: DataFrame) -> DataFrame:
    """Write a round's result to the shared folder; read back, it has its true size and a short plan.

    A checkpoint would keep size estimates that multiply from round to round.
    """
    path = scratch_dir(df.sparkSession, "identity")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (``customer_id``) with the smallest id reachable through shared keys.

    Each round sends each node's label to its keys (min per key), back to the
    nodes (min per node), then jumps each label to its own label's label,
    which halves chain lengths. Rounds are plain aggregations and joins;
    each result is stored in the shared folder so lineage stays short.
    A round that changes no label ends the loop (one count per round). The joins are
    merge joins: broadcasts would send a part of the labels to the driver in every round.
    """
    edges = _stored(edges)
    labels = _stored(nodes.select("customer_id", F.col("customer_id").alias("label")))
    while True:
        key_min = edges.join(labels.hint("merge"), "customer_id").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_min.hint("merge"), "key").groupBy("customer_id").agg(F.min("key_label").alias("via"))
        stepped = labels.join(via_keys.hint("merge"), "customer_id", "left").select(
            "customer_id", F.least("label", F.coalesce("via", "label")).alias("label")
        )
        parent = stepped.select(F.col("customer_id").alias("label"), F.col("label").alias("grand"))
        jumped = _stored(stepped.join(parent.hint("merge"), "label", "left").select(
            "customer_id", F.least("label", F.coalesce("grand", "label")).alias("label")
        ))
        changed = jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "customer_id").where(
            F.col("label") != F.col("old")
        ).count()
        labels = jumped
        if changed == 0:
            return labels


def customer_clusters(customer_rows: DataFrame) -> DataFrame:
    """One row per customer id with its cluster id (smallest id in the cluster) and cluster size."""
    nodes = customer_rows.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    labels = connected_components(nodes, link_edges(customer_rows))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        "customer_id", F.col("label").alias("cluster_id"), "cluster_size"
    )
