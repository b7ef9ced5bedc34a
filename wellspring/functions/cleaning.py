"""Cleaning raw frames before they are staged.

All helpers are column expressions, so they run inside whole-stage code
generation next to the scan; nothing goes through Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Text values that stand for a missing value in exported or hand-edited data.
NULL_MARKERS = ("", "None", "NULL", "null", "NaN", "nan", "NaT")


def null_if_marker(col: Column | str, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """The value, or null when it equals a marker after trimming (case matters)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c).isin(*markers), F.lit(None).cast("string")).otherwise(c)


def standardize_nulls(df: DataFrame, columns: Iterable[str],
                      markers: Iterable[str] = NULL_MARKERS) -> DataFrame:
    """Replace null markers by true nulls in ``columns``; other values stay untouched."""
    markers = tuple(markers)
    cols = set(columns)
    return df.select(*[null_if_marker(c, markers).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def to_decimal_or_null(col: Column | str, precision: int = 38, scale: int = 10) -> Column:
    """Trimmed text parsed as a plain decimal number, null when it does not parse.

    Thousands separators, words and empty text give null. Parsing goes through
    DECIMAL rather than DOUBLE so that 'nan' or 'inf' never become numbers.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c).try_cast(f"decimal({precision},{scale})")


def leading_int(col: Column | str) -> Column:
    """Leading unsigned integer of the trimmed text ('20 YEARS' gives 20), else null."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(F.trim(c), r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def conform(df: DataFrame, mapping: Mapping[str, str], schema: StructType) -> DataFrame:
    """Rename by ``mapping`` (source -> target), add missing schema columns as null,
    keep only the schema columns, in schema order, cast to the schema types.

    Columns that the mapping doesn't name are dropped, also where the schema has their name;
    without a mapping, columns keep their names. Names match case-insensitively on both sides.
    """
    source_by_lower = {c.lower(): c for c in df.columns}
    target_to_source = {}
    for src, dst in mapping.items():
        if src.lower() in source_by_lower:
            target_to_source[dst.lower()] = source_by_lower[src.lower()]
    if not mapping:
        target_to_source = source_by_lower
    out = []
    for field in schema.fields:
        src = target_to_source.get(field.name.lower())
        col = F.col(src) if src is not None else F.lit(None)
        out.append(col.cast(field.dataType).alias(field.name))
    return df.select(*out)


def coerce_to_schema(df: DataFrame, schema: StructType,
                     markers: Iterable[str] = NULL_MARKERS) -> DataFrame:
    """Typed copy of a text frame: each schema column trimmed, markers to null, then
    converted with ``try_cast`` so unparsable values become null instead of failing.

    Columns already of a non-text type are cast as they are.
    """
    out = []
    for field in schema.fields:
        source = df.schema[field.name].dataType if field.name in df.columns else None
        col = F.col(field.name) if source is not None else F.lit(None).cast("string")
        if source is None or isinstance(source, StringType):
            text = F.trim(null_if_marker(col, markers))
            col = text if isinstance(field.dataType, StringType) else text.try_cast(field.dataType)
        else:
            col = col.try_cast(field.dataType)
        out.append(col.alias(field.name))
    return df.select(*out)
