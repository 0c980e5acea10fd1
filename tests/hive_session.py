"""Test table loads against an embedded Hive metastore, which needs its own Spark application."""

import sys

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillroll.sources.catalog import CatalogDatabase, Layout


def main(folder: str) -> None:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": f"{folder}/warehouse",
        "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:metastore;create=true",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
    }
    builder = SparkSession.builder.master("local[1]").config(map=spark_conf)
    spark = builder.enableHiveSupport().getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    spark.sql("CREATE DATABASE raw")
    spark.sql("CREATE TABLE raw.orders (old int) STORED AS PARQUET")

    bucketed = Layout(bucket_by=("id",), buckets=2)
    partitioned = Layout(partition_by=("day",))
    for load_number, layout in enumerate([bucketed, bucketed, partitioned], start=1):
        database = CatalogDatabase(
            spark, "raw", layouts={"orders": layout}, load_number=load_number
        )
        orders_df = spark.range(load_number).selectExpr("id", "id % 2 AS day")
        assert (
            not database.load("orders", orders_df).skipped
            and database.load("orders", orders_df).skipped
        )
        assert (
            sorted(spark.newSession().table("raw.orders").collect())
            == orders_df.collect()
        )
        definition = database.table("orders").definition()
        assert (definition.kind, definition.layout) == ("table", layout)
    assert database.tables() == ["orders"] and len(database.unused_tables()) == 2

    unused_paths = database.unused_paths()
    database.table("orders").refresh_where(
        spark.sql("SELECT 9 AS id, 2 AS day"), col("day") > 0
    )
    assert sorted(spark.newSession().table("raw.orders").collect()) == [
        (0, 0),
        (2, 0),
        (9, 2),
    ]
    assert database.unused_paths() == unused_paths


if __name__ == "__main__":
    main(sys.argv[1])
