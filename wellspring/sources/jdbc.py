"""Reading extracts from, and loading staging tables into, a relational database.

A county-scoped extract is read as one JDBC partition per county: the base
query is wrapped as a subquery and each partition adds its own county
predicate, so the database serves the counties in parallel (one connection
per task) and Spark unions them without a driver-side concatenation.
Staging loads go the other way in batched inserts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wellspring.functions.common import SERVICE_COUNTIES

# Rows fetched per round trip when reading, and rows per insert batch when loading.
FETCH_SIZE = 10000
INSERT_BATCH = 1000


def county_predicates(county_codes: Iterable[int] = SERVICE_COUNTIES,
                      column: str = "cnty_code") -> list[str]:
    """One WHERE clause per county; each becomes one partition of the read."""
    codes = [int(c) for c in county_codes]
    if not codes:
        raise ValueError("at least one county code is needed")
    if len(set(codes)) != len(codes):
        raise ValueError(f"county codes repeat: {codes}")
    return [f"{column} = {code}" for code in codes]


def subquery(query: str, alias: str = "extract") -> str:
    """A SELECT statement in the form a JDBC table argument accepts."""
    body = query.strip().rstrip(";")
    return f"({body}) {alias}"


def read_by_county(spark: SparkSession, url: str, query: str,
                   properties: Mapping[str, str],
                   county_codes: Iterable[int] = SERVICE_COUNTIES,
                   column: str = "cnty_code") -> DataFrame:
    """Rows of ``query`` for the given counties, read in parallel, one partition per county.

    ``query`` must expose ``column``; ``properties`` carry the driver class and
    credentials (``user``, ``password``, ``driver``).
    """
    props = {"fetchsize": str(FETCH_SIZE), **properties}
    return spark.read.jdbc(url, subquery(query), predicates=county_predicates(county_codes, column),
                           properties=props)


def load_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               replace: bool = False) -> None:
    """Insert ``df`` into ``table`` in batches; with ``replace`` the table is truncated first.

    Without ``replace`` the rows are appended, so callers that need consent
    before replacing rows check for existing rows first (as the Parquet
    staging load does).
    """
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", INSERT_BATCH))
    for key, value in properties.items():
        writer = writer.option(key, value)
    if replace:
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()
