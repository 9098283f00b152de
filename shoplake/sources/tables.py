"""Access to the raw input tables stored as Parquet under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
DB_CHANGES = "db_changes"
CATALOG_CHANGES = "catalog_changes"
ROUTE_RULES = "route_rules"
WORD_DICT = "word_dict"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; projections and filters applied
    later are pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def change_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both change logs (shop database and product catalog) as one input."""
    cols = ["change_id", "topic", "value", "captured_at"]
    return (read_table(spark, base_dir, DB_CHANGES).select(*cols)
            .unionByName(read_table(spark, base_dir, CATALOG_CHANGES).select(*cols)))
