"""Reading the permit and hydrology tables.

Each table is one Parquet data set named ``<table>.parquet`` inside a data
folder. Reads are lazy: Catalyst prunes the columns a query uses and pushes
its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy DataFrame over one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the tables of one data folder: ``Tables(spark, d).use_reports``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
