"""The star schema as bucketed and partitioned catalog tables, with a quarterly report in SQL."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.layouts import FACT_BY_DAY, order_buckets
from tillroll.jobs.replication import MIRROR
from tillroll.jobs.star import MARTS, build_marts, land_sources
from tillroll.shop import Location, Shop
from tillroll.sources.catalog import Catalog, CatalogDatabase

QUARTER_SQL_PATH = files(__package__) / "sql" / "quarter_sales.spark.sql"


def quarter_sales(marts: CatalogDatabase, year: int, quarter: int) -> DataFrame:
    """Return each product's monthly sales in a quarter, reading only that quarter's partitions."""
    query = QUARTER_SQL_PATH.read_text(encoding="utf-8").format(marts=marts.name)
    return marts.spark.sql(query, args={"year": year, "quarter": quarter})


def catalog_quarter_sales(
    spark: SparkSession,
    source: Location,
    prefix: str | None = None,
    year: int = 2024,
    quarter: int = 4,
    buckets: int | None = None,
) -> DataFrame:
    """Publish the star schema with bucketed sources and a day-partitioned fact; query one quarter.

    The database names are `prefix` followed by `raw_mirror` and `marts`. If `prefix` is omitted,
    a trial prefix is used.
    """
    shop = Shop.open(spark, source)
    layouts = order_buckets(shop, buckets) | FACT_BY_DAY
    is_trial = prefix is None
    catalog = (
        Catalog.for_trial(spark, layouts)
        if is_trial
        else Catalog(spark, prefix, layouts)
    )
    build_marts(land_sources(shop, catalog.layer(MIRROR)), catalog.layer(MARTS))
    return quarter_sales(catalog.layer(MARTS), year, quarter)
