"""Identity resolution: find accounts that likely belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    greatest,
    isnull,
    least,
    lit,
)

from tillroll.functions.text import normalize_text
from tillroll.operators.components import connected_components
from tillroll.operators.similarity import find_one_edit_pairs
from tillroll.operators.skew import find_hot_keys, salted_join
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize

# A group of this many same-name accounts yields as many pairs as a single task should generate.
_LARGE_NAME_GROUP_SIZE = 1_000


def similar_customer_pairs(spark: SparkSession, source: Location) -> DataFrame:
    """Find likely duplicate accounts: same postal code and names within an edit distance of 1."""
    name = concat(normalize_text("first_name"), lit(" "), normalize_text("last_name"))
    customers = (
        staged(Shop.open(spark, source), "customers")
        .select(
            "customer_id",
            normalize_text("billing_postal_code").alias("postal_code"),
            name.alias("name"),
        )
        .dropna()
    )
    name_counts = materialize(customers.groupBy("postal_code", "name").count())
    exact_matches = name_counts.where(col("count") > 1).select(
        "postal_code", "name", col("name").alias("other")
    )
    fuzzy_matches = find_one_edit_pairs(
        name_counts.drop("count"), "postal_code", "name"
    )
    name_pairs = exact_matches.union(fuzzy_matches)

    # Matching runs on distinct names; only the matched pairs are joined back to their accounts.
    join_key = ["postal_code", "name"]
    hot_keys = find_hot_keys(customers, join_key, min_rows=_LARGE_NAME_GROUP_SIZE)
    candidates = salted_join(customers, name_pairs, join_key, hot=hot_keys).select(
        col("customer_id").alias("other_id"),
        "postal_code",
        col("other").alias("name"),
        (col("name") != col("other")).cast("int").alias("distance"),
    )
    customer_id = col("customer_id")
    other_id = col("other_id")
    return (
        salted_join(customers, candidates, join_key, hot=hot_keys)
        .where((col("distance") == 1) | (customer_id < other_id))
        .select(
            least(customer_id, other_id).alias("customer_id_a"),
            greatest(customer_id, other_id).alias("customer_id_b"),
            "distance",
        )
    )


def customer_identity_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster accounts that are transitively connected by shared emails or billing addresses.

    Each account is linked only to the lowest customer id sharing an identifier, not to every such
    account. A placeholder email on a million accounts then yields a million edges, not a trillion.
    """
    customers = staged(Shop.open(spark, source), "customers")
    identifiers = array(
        array(normalize_text("email")),
        array(
            normalize_text("billing_street_address"),
            normalize_text("billing_postal_code"),
        ),
    )
    customer_identifiers = customers.select(
        "customer_id", explode(identifiers).alias("identifier")
    ).where(~exists("identifier", isnull))
    shared_identifiers = (
        customer_identifiers.groupBy("identifier")
        .agg(F.min("customer_id").alias("first_id"), count("*").alias("accounts"))
        .where(col("accounts") > 1)
        .drop("accounts")
    )
    edges = salted_join(customer_identifiers, shared_identifiers, "identifier").select(
        col("customer_id").alias("a"), col("first_id").alias("b")
    )

    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = salted_join(components, clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("cluster_id", "customer_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
