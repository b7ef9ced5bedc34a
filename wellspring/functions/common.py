"""Column helpers and the fixed code lists of the permit domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.session import cut_lineage

# County codes of the primary service area covered by the staging extracts.
SERVICE_COUNTIES = (6, 8, 11, 13, 22, 26, 28, 36, 43, 44, 47, 48, 49, 50, 53, 56)

# Land-use codes whose primary use puts an application in scope.
SCOPE_LANDUSES = ("PWS", "NUR", "LIV", "AQU", "AGR", "LAN", "GOL", "REC", "IND",
                  "COM", "PPG", "PPO", "PPR", "PPM", "DIV", "DI2")

# Agricultural land-use codes of the irrigated-acres extract.
AG_LANDUSES = ("AGR", "AQU", "LIV", "NUR")

# Report period kept by the staging extracts (inclusive).
EXTRACT_START = "1985-01-01"
EXTRACT_END = "2024-12-31"

# What names a submitted report; a resubmission repeats it with a later receipt.
REPORT_KEYS = ["app_no", "applies_to_date", "entity_key", "req_name", "tmu_code", "walr_type"]

# Value that marks a missing level reading.
MISSING_LEVEL = -99999.0

# Most numbers that rows are compared with before a shuffle.
KEY_BUCKETS = 1 << 17


def ntz(text: str) -> Column:
    """A TIMESTAMP_NTZ literal, e.g. ``ntz('2024-12-31')`` is midnight of that day."""
    if len(text) == 10:
        text += " 00:00:00"
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def trim_upper(col: Column | str) -> Column:
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def is_complete(status: Column | str = "app_status") -> Column:
    """Application status COMPLETE, ignoring case and surrounding spaces."""
    return trim_upper(status) == F.lit("COMPLETE")


def day_of(ts: Column | str) -> Column:
    """Midnight of the timestamp's calendar day, as TIMESTAMP_NTZ."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c).cast("timestamp_ntz")


def month_end(ts: Column | str) -> Column:
    """Midnight of the last day of the timestamp's month, as TIMESTAMP_NTZ."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.last_day(F.to_date(c)).cast("timestamp_ntz")


def in_period(col: Column | str, start: str = EXTRACT_START, end: str = EXTRACT_END) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(start)) & (c <= ntz(end))


def rows_with_keys(rows: DataFrame, columns: list[Column | str], keys: DataFrame) -> DataFrame:
    """Rows whose ``columns`` may be a row of ``keys``: all that are, and some others that a later join drops.

    Meant for large tables of which a join needs a part: the others are dropped where they are read,
    before any shuffle. Only hashes cut to ``KEY_BUCKETS`` values are broadcast, so what
    each task holds stays small however many keys there are. They are stored first: Spark would else
    scan ``rows`` once more to filter the keys. Types must be equal on both sides.
    """
    def bucket(*key: Column | str) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS))

    wanted = cut_lineage(keys.select(bucket(*keys.columns).alias("_bucket")).distinct())
    return rows.join(F.broadcast(wanted), bucket(*columns) == F.col("_bucket"), "left_semi")
