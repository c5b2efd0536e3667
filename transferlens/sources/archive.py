"""Reading analysis archives written under older and newer layouts as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Union archives by column name; columns a layout lacks read as null.

    Parquet's schema merge reconciles the layouts from the file footers, so
    no data is read to find the union of columns.
    """
    return spark.read.option("mergeSchema", "true").parquet(*paths)
