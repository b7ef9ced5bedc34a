"""What was reported when: the history of submitted values, values in a wrong unit, and database statements.

A report is known by its business key (``REPORT_KEYS``, entity key trimmed); the
same report may be submitted again with another value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.common import REPORT_KEYS, trim_upper
from wellspring.operators.changes import diff_rows
from wellspring.sources.tables import Tables

# A value this many times above or below the usual one was probably reported in another unit.
WRONG_UNIT_FACTOR = 1000

SERIES = ["station", "req_name", "unit"]


def latest_reports(reports: DataFrame) -> DataFrame:
    """The last received submission of each report; of several received at once, the one with the greatest record id."""
    keyed = reports.withColumn("entity_key", F.trim("entity_key"))
    rest = [c for c in reports.columns if c not in (*REPORT_KEYS, "received_at", "record_id")]
    return (keyed.groupBy(*REPORT_KEYS).agg(F.max(F.struct("received_at", "record_id", *rest)).alias("last"))
            .select(*[F.col(c) if c in REPORT_KEYS else F.col(f"last.{c}").alias(c) for c in reports.columns]))


def report_history_rows(reports: DataFrame) -> DataFrame:
    """The values on file for each report, with the time from and until which each was the current one.

    A submission that repeats the value before it starts no new version. All
    windows share one order within the business key, so the reports are
    shuffled and sorted once.
    """
    submissions = Window.partitionBy(*REPORT_KEYS).orderBy("received_at", "record_id")
    versions = Window.partitionBy(*REPORT_KEYS).orderBy("received_at")
    following = F.lead("received_at").over(submissions)
    counted = (reports.withColumn("entity_key", F.trim("entity_key")).withColumn("following", following)
               .filter(F.col("following").isNull() | (F.col("following") > F.col("received_at"))))
    repeats = (F.lag("record_id").over(versions).isNotNull()
               & F.lag("subm_value").over(versions).eqNullSafe(F.col("subm_value")))
    return (counted.withColumn("repeats", repeats).filter(~F.col("repeats"))
            .select(*REPORT_KEYS, F.row_number().over(versions).alias("version"), "record_id", "subm_value",
                    F.col("received_at").alias("valid_from"), F.lead("received_at").over(versions).alias("valid_to")))


def usual_values(values: DataFrame, series: list[str], value: str, least: int = 3) -> DataFrame:
    """Exact median of each series with at least ``least`` values, as ``doubled``: twice the median, still a decimal.

    Values are first counted in narrow ranges (a hundred for each power of ten),
    which tells in which range the middle lies; only the values of that range
    are then put in order. So a series with very many reports is neither held nor sorted in
    one task.
    """
    ranged = values.withColumn("value_range", F.floor(F.log10(F.col(value).cast("double")) * 100))
    whole = Window.partitionBy(*series)
    ordered = whole.orderBy("value_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = (ranged.groupBy(*series, "value_range").agg(F.count("*").alias("n"))
              .withColumn("total", F.sum("n").over(whole)).withColumn("before", F.sum("n").over(ordered) - F.col("n"))
              .filter((F.col("total") >= least) & (F.col("before") < high) & (F.col("before") + F.col("n") >= low))
              .select(*series, "value_range", "before", "total"))
    in_range = Window.partitionBy(*series, "value_range").orderBy(value)
    reached = F.col("before") + F.sum("n").over(in_range)

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("reached") - F.col("n") < place) & (place <= F.col("reached")), F.col(value)))

    return (ranged.groupBy(*series, "value_range", value).agg(F.count("*").alias("n"))
            .join(middle, [*series, "value_range"]).withColumn("reached", reached)
            .groupBy(*series).agg((at(low) + at(high)).cast("decimal(27,10)").alias("doubled")))


def suspect_value_rows(reports: DataFrame, factor: int = WRONG_UNIT_FACTOR) -> DataFrame:
    """Positive values at least ``factor`` times above or below the median of their station, request and unit.

    Compared as decimals, so a value at exactly the limit is found whatever the unit.
    """
    named = reports.filter(F.col("subm_value") > 0).select(
        "record_id", F.coalesce(F.trim("entity_key"), F.col("app_no")).alias("station"), "req_name",
        trim_upper("tmu_code").alias("unit"), "subm_value")
    usual = usual_values(named.select(*SERIES, "subm_value"), SERIES, "subm_value")
    value, doubled = F.col("subm_value"), F.col("doubled")
    usual_value = doubled.cast("double") / 2
    return (named.join(usual, SERIES)
            .filter((value * 2 >= doubled * factor) | (value * (2 * factor) <= doubled))
            .select("record_id", *SERIES, "subm_value", usual_value.alias("usual_value"),
                    (value.cast("double") / usual_value).alias("ratio")))


def change_statement(change: Column, table: str, keys: list[str], values: list[str]) -> Column:
    """The SQL statement that makes a change in a database table, with a named parameter for each value.

    A key column that is null in this row is compared with ``IS NULL``, since no
    database finds a null by ``=``.
    """
    columns = [*keys, *values]
    where = F.concat(F.lit(" WHERE "), F.concat_ws(" AND ", *[
        F.when(F.col(k).isNull(), f"{k} IS NULL").otherwise(f"{k} = :{k}") for k in keys]))
    insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join(f':{c}' for c in columns)})"
    update = f"UPDATE {table} SET {', '.join(f'{v} = :{v}' for v in values)}"
    return (F.when(change == "insert", F.lit(insert)).when(change == "update", F.concat(F.lit(update), where))
            .when(change == "delete", F.concat(F.lit(f"DELETE FROM {table}"), where)))


def write_back_rows(old: DataFrame, new: DataFrame, keys: list[str], table: str) -> DataFrame:
    """One statement for each key on which two versions of a table differ, beside the row that gives its parameters.

    That is the new row, for a delete the old one. Statements touch one row each
    and may run in any order. Keys with several different rows can't be changed by key and give none.
    """
    values = [c for c in old.columns if c not in keys]
    changes = diff_rows(old, new, keys).filter(F.col("change") != "reject")
    rows = changes.select("change", *[
        F.col(c) if c in keys else F.when(F.col("change") == "delete", F.col(f"old_{c}")).otherwise(F.col(f"new_{c}")).alias(c)
        for c in old.columns])
    return rows.withColumn("statement", change_statement(F.col("change"), table, keys, values))


# --- queries over a data folder -------------------------------------------------

def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value of each report was on file from when until when."""
    return report_history_rows(Tables(spark, data_dir).use_reports)


def suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported values a thousand times above or below what their series usually reports."""
    return suspect_value_rows(Tables(spark, data_dir).use_reports)


# --- reference SQL (DuckDB, tables as views under their names) -------------------

REPORT_HISTORY_SQL = """
WITH counted AS (
  SELECT * REPLACE (trim(entity_key) AS entity_key) FROM use_reports
  QUALIFY row_number() OVER (PARTITION BY app_no, applies_to_date, trim(entity_key), req_name, tmu_code, walr_type, received_at
                             ORDER BY record_id DESC) = 1),
changed AS (
  SELECT * FROM counted
  WINDOW k AS (PARTITION BY app_no, applies_to_date, entity_key, req_name, tmu_code, walr_type ORDER BY received_at)
  QUALIFY row_number() OVER k = 1 OR subm_value IS DISTINCT FROM lag(subm_value) OVER k)
SELECT app_no, applies_to_date, entity_key, req_name, tmu_code, walr_type, row_number() OVER k AS version, record_id,
       subm_value, received_at AS valid_from, lead(received_at) OVER k AS valid_to
FROM changed
WINDOW k AS (PARTITION BY app_no, applies_to_date, entity_key, req_name, tmu_code, walr_type ORDER BY received_at)
"""

SUSPECT_VALUES_SQL = """
WITH named AS (
  SELECT record_id, coalesce(trim(entity_key), app_no) AS station, req_name, upper(trim(tmu_code)) AS unit, subm_value
  FROM use_reports WHERE subm_value > 0),
usual AS (
  SELECT station, req_name, unit, median(CAST(subm_value AS DOUBLE)) AS usual_value
  FROM named GROUP BY ALL HAVING count(*) >= 3)
SELECT record_id, station, req_name, unit, subm_value, usual_value, subm_value / usual_value AS ratio
FROM named JOIN usual USING (station, req_name, unit)
WHERE subm_value / usual_value >= 1000 OR subm_value / usual_value <= 0.001
"""
