"""A star schema with surrogate keys that supports late-arriving customers and products.

An id that appears in the fact before its dimension gets a placeholder (inferred) member. When the
dimension row arrives, that member is updated under the same surrogate key, so the fact stays
append-only. Fact rows with a null id reference the single unknown member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.concurrency import run_concurrently
from tillroll.errors import TableError
from tillroll.functions.money import to_dollars_or_zero, to_cents
from tillroll.jobs.star import FACT_TABLE, MART_MODELS
from tillroll.operators.checks import Constraints
from tillroll.operators.frames import create_small_df, union_all
from tillroll.operators.skew import salted_join
from tillroll.shop import Location, Shop
from tillroll.sources.layer import Layer, Store
from tillroll.sources.scratch import materialize
from tillroll.sources.table import Table

KEYED_MARTS = "keyed_marts"
UNKNOWN_KEY = 0


class Dimension:
    """A dimension table with a stable surrogate `member_key`, the source columns, and a `state`.

    `state` is 'known', 'placeholder', 'filled' (a former placeholder), or 'unknown' (the null id).
    """

    def __init__(self, table: Table, name: str) -> None:
        self.table = table
        self.id = f"{name}_id"
        self.fact_key = f"{name}_key"

    def load(
        self, load_number: int, updates: DataFrame, fact: DataFrame | None
    ) -> None:
        """Upsert the members in `updates`, which must have one row per id, and insert a
        placeholder for every other new id in `fact`.
        """
        unknown = create_small_df(
            updates.sparkSession,
            [(UNKNOWN_KEY, "unknown")],
            "member_key bigint, state string",
        )
        template_df = union_all([unknown, updates]).select(
            "member_key", *updates.columns, "state"
        )
        if self.table.create(template_df.schema).last_batch() >= load_number:
            return
        existing = self.table.read().where(col(self.id).isNotNull())
        updates = updates.where(col(self.id).isNotNull())

        incoming_ids = updates.select(self.id, lit(True).alias("is_described"))
        if fact is not None:
            incoming_ids = union_all([incoming_ids, fact.select(self.id).dropna()])
        initial_state = when(bool_or("is_described"), "known").otherwise("placeholder")
        incoming_ids = incoming_ids.groupBy(self.id).agg(initial_state.alias("state"))
        new_members = self._with_new_keys(
            incoming_ids.join(existing, self.id, "left_anti"), existing
        )
        members = union_all([existing, materialize(new_members)])

        next_state = when(col("state") == "placeholder", "filled").otherwise(
            col("state")
        )
        member_keys = members.select(self.id, "member_key", next_state.alias("state"))
        unchanged = members.join(updates, self.id, "left_anti")
        self.table.refresh(
            union_all([unknown, unchanged, member_keys.join(updates, self.id)]),
            audit=Constraints(not_null=("member_key",), key=("member_key",)).enforce,
            batch=load_number,
        )

    def keyed(self, fact: DataFrame) -> DataFrame:
        """Add this dimension's surrogate key to the fact rows."""
        keys = self.table.read().select(self.id, col("member_key").alias(self.fact_key))
        key = when(col(self.id).isNull(), UNKNOWN_KEY).otherwise(col(self.fact_key))
        joined = salted_join(fact, keys, self.id, "left")
        return joined.select(*fact.columns, key.alias(self.fact_key))

    def verify(self, fact: DataFrame) -> None:
        """Raise `TableError` unless every fact row matches exactly one member."""
        key_dfs = [
            fact.select(col(self.fact_key).alias("member_key"), lit(1).alias("use")),
            self.table.read().select("member_key", lit(1).alias("member")),
        ]
        counts = (count(name).alias(f"{name}s") for name in ("use", "member"))
        by_key = union_all(key_dfs).groupBy("member_key").agg(*counts)
        [(invalid_count,)] = (
            by_key.where(col("members") != 1).agg(F.sum("uses")).collect()
        )
        if invalid_count:
            raise TableError(
                self.table.name,
                f"{invalid_count:,} fact rows find no member or several",
            )

    def report(self, fact: DataFrame) -> DataFrame:
        """Return each member with its fact row count and revenue."""
        sales = fact.groupBy(col(self.fact_key).alias("member_key")).agg(
            count("*").alias("rows"), F.sum(to_cents("line_total_usd")).alias("cents")
        )
        members = self.table.read().join(sales, "member_key", "left")
        return members.select(
            col(self.id).alias("source_id"),
            "member_key",
            "state",
            zeroifnull("rows").alias("fact_rows"),
            to_dollars_or_zero("cents").alias("revenue"),
        )

    def _with_new_keys(self, ids: DataFrame, existing: DataFrame) -> DataFrame:
        """Assign surrogate keys, interleaved across hash buckets to avoid a single-task window."""
        [(max_key,)] = existing.agg(
            coalesce(F.max("member_key"), lit(UNKNOWN_KEY))
        ).collect()
        num_buckets = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket = pmod(xxhash64(self.id), lit(num_buckets))
        row_index = (
            row_number().over(Window.partitionBy(bucket).orderBy(self.id)).cast("long")
            - 1
        )
        return ids.withColumn(
            "member_key", max_key + 1 + row_index * num_buckets + bucket
        )


class KeyedStar:
    """The customer and product dimensions and the fact table, stored in one layer."""

    def __init__(self, layer: Layer) -> None:
        self.fact = layer.table(FACT_TABLE)
        self.dimensions = {
            name: Dimension(layer.table(f"dim_{name}s"), name)
            for name in ("customer", "product")
        }

    def load(
        self,
        load_number: int,
        customers: DataFrame,
        products: DataFrame,
        fact: DataFrame | None = None,
    ) -> None:
        """Upsert the dimension rows, append the fact rows, and verify referential integrity.

        Dimensions are published before the fact rows that reference them, so foreign keys always
        resolve. Load numbers must increase. Reruns are idempotent, even after a partial failure.
        """
        spark = customers.sparkSession
        updates = {"customer": customers, "product": products}
        has_new_rows = fact is not None and self.fact.last_batch() < load_number
        fact = materialize(fact) if has_new_rows else None
        run_concurrently(
            spark,
            updates,
            lambda name: self.dimensions[name].load(load_number, updates[name], fact),
        )
        if has_new_rows:
            for dimension in self.dimensions.values():
                fact = dimension.keyed(fact)
            self.fact.create(fact.schema).append(fact, batch=load_number)
        if self.fact.exists():
            stored_fact = self.fact.read()
            run_concurrently(
                spark,
                self.dimensions,
                lambda name: self.dimensions[name].verify(stored_fact),
            )

    def report(self) -> DataFrame:
        """Return one row per `dimension` and member, computed from the stored tables."""
        return union_all(
            dimension.report(self.fact.read()).select(lit(name).alias("dimension"), "*")
            for name, dimension in self.dimensions.items()
        )


def load_keyed_star(
    spark: SparkSession,
    source: Location,
    store: str | None = None,
    load_number: int = 1,
) -> DataFrame:
    """Load an extract into the star schema, with placeholders for late customers and products.

    The source contains the new order lines with their headers, and any new or changed customers
    and products. Returns the dimension members with their sales.
    """
    shop = Shop.open(spark, source)
    star = KeyedStar(Store(spark, store).layer(KEYED_MARTS))
    models = (
        MART_MODELS[name](shop)
        for name in ("dim_customers", "dim_products", FACT_TABLE)
    )
    star.load(load_number, *models)
    return star.report()
