"""File sources and sinks read and written in parallel by Spark.

* CSV exports are read as text and typed by the target schema in one pass
  (no schema-inference pass over the data).
* Line-oriented model files are read with exact line numbers, counted per
  input split, so header lines can be skipped without one task reading the
  whole file.
* Contour line work is decoded from ESRI shapefiles (``.shp``) in
  ``mapInPandas``: one file per row of the ``binaryFile`` source, vertices
  unpacked with NumPy, emitted as line segments.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, LongType, StringType, StructField, StructType

from wellspring.functions.cleaning import coerce_to_schema, conform
from wellspring.functions.geo import FLORIDA_EAST_FTUS
from wellspring.session import ship_package


def fixed_decimals(df: DataFrame, digits: int = 3) -> DataFrame:
    """Floating columns as text with exactly ``digits`` decimals (half-even); nulls stay null."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            text = F.bround(F.col(field.name), digits).cast(f"decimal(38,{digits})").cast("string")
            out.append(text.alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str, quote_all: bool = False, header: bool = True,
              decimals: int | None = None, date_format: str | None = None,
              mode: str = "overwrite") -> None:
    """Write ``df`` as a CSV folder: header row, optionally every field quoted or floats fixed."""
    if decimals is not None:
        df = fixed_decimals(df, decimals)
    # Values are written as stored: Spark would otherwise trim surrounding spaces on write.
    writer = (df.write.mode(mode).option("header", header).option("quoteAll", quote_all)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("emptyValue", "").option("nullValue", "").option("escape", '"'))
    if date_format:
        writer = writer.option("timestampNTZFormat", date_format).option("timestampFormat", date_format)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType,
                   mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of CSV files with a header row, renamed by ``mapping`` and typed by ``schema``.

    Every field is read as text; values are trimmed, null markers become null
    and text that does not parse as the target type becomes null rather than
    failing the load. Columns of ``schema`` absent from the file are null.
    Quoted values may hold line breaks, so a file is read by one task: keep
    large exports in many files.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("escape", '"').option("multiLine", True).csv(path))
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    renamed = dict(mapping or {})
    targets = {name.lower() for name in renamed.values()}
    same = {name: name for name in raw.columns if name.lower() not in targets}
    return coerce_to_schema(conform(raw, same | renamed, as_text), schema)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one text file as ``(line_no, text)``, numbered from 1 in file order.

    Each input split numbers its own lines; the number of lines in earlier
    splits (one small row per split) is added afterwards, so no task holds
    more than its split.
    """
    raw = spark.read.text(path).select(
        F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("text"))
    # Within a split the generated id counts lines from split_index * 2^33.
    local = F.col("_id") - F.shiftleft(F.col("_split").cast("bigint"), 33)
    sizes = raw.groupBy("_split").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per input split: bounded by the file size over the split size.
    return (raw.join(F.broadcast(offsets), "_split")
            .select((F.col("_offset") + local + 1).alias("line_no"), "text"))


def read_cell_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of a model boundary-cell file, as the ``boundary_cells`` table holds them."""
    return numbered_lines(spark, path)


# --- shapefile contour lines ------------------------------------------------------

# Shape types with parts and points: polyline and polygon, plain, with Z and with M.
PART_SHAPES = (3, 5, 13, 15, 23, 25)
SHAPE_FILE_CODE = 9994
SHAPE_HEADER_BYTES = 100

CONTOUR_SCHEMA = StructType(
    [StructField("layer", StringType())]
    + [StructField(c, LongType()) for c in ("record", "part", "seq")]
    + [StructField(c, DoubleType()) for c in ("x1", "y1", "x2", "y2")])
CONTOUR_COLUMNS = [f.name for f in CONTOUR_SCHEMA.fields]


def shape_segments(content: bytes) -> pd.DataFrame:
    """Line segments of every polyline or polygon record of one ``.shp`` file.

    Columns record, part, seq (segment order within the part), x1, y1, x2, y2.
    Null shapes and point shapes are skipped; a malformed file raises.
    """
    buf = memoryview(content)
    if len(buf) < SHAPE_HEADER_BYTES or int.from_bytes(buf[0:4], "big") != SHAPE_FILE_CODE:
        raise ValueError("not a shapefile: bad file code")
    records, parts, seqs, starts, ends = [], [], [], [], []
    pos = SHAPE_HEADER_BYTES
    while pos + 8 <= len(buf):
        number = int.from_bytes(buf[pos:pos + 4], "big")
        length = int.from_bytes(buf[pos + 4:pos + 8], "big") * 2
        body = buf[pos + 8:pos + 8 + length]
        pos += 8 + length
        if len(body) < 4:
            continue
        shape_type = int.from_bytes(body[0:4], "little")
        if shape_type not in PART_SHAPES:
            continue
        n_parts = int.from_bytes(body[36:40], "little")
        n_points = int.from_bytes(body[40:44], "little")
        first = np.frombuffer(body, dtype="<i4", count=n_parts, offset=44)
        xy = np.frombuffer(body, dtype="<f8", count=2 * n_points,
                           offset=44 + 4 * n_parts).reshape(n_points, 2)
        bounds = np.append(first, n_points)
        for p in range(n_parts):
            pts = xy[bounds[p]:bounds[p + 1]]
            k = len(pts) - 1
            if k < 1:
                continue
            records.append(np.full(k, number))
            parts.append(np.full(k, p))
            seqs.append(np.arange(k))
            starts.append(pts[:-1])
            ends.append(pts[1:])
    if not records:
        return pd.DataFrame({c: pd.Series(dtype="float64" if c[0] in "xy" else "int64")
                             for c in CONTOUR_COLUMNS[1:]})
    a, b = np.concatenate(starts), np.concatenate(ends)
    return pd.DataFrame({"record": np.concatenate(records), "part": np.concatenate(parts),
                         "seq": np.concatenate(seqs), "x1": a[:, 0], "y1": a[:, 1],
                         "x2": b[:, 0], "y2": b[:, 1]})


def _decode_shapefiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content, in_degrees in zip(batch["path"], batch["content"], batch["in_degrees"]):
            segs = shape_segments(bytes(content)).assign(in_degrees=in_degrees)
            segs.insert(0, "layer", os.path.basename(path))
            yield segs.astype({"record": "int64", "part": "int64", "seq": "int64"})


def _in_degrees(projection: Column) -> Column:
    """Whether coordinates are degrees, from the text of a ``.prj`` file; no text means State Plane feet."""
    text = F.upper(F.trim(projection))
    feet = text.startswith("PROJCS") & text.rlike("FLORIDA[ _]EAST") & text.rlike("UNIT\\[\"[^\"]*(FOOT|FEET)")
    return (F.when(projection.isNull() | feet, False).when(text.startswith("GEOGCS"), True)
            .otherwise(F.raise_error(F.concat(F.lit("contour layer in an unknown coordinate system: "), projection))))


def read_contour_lines(spark: SparkSession, path: str) -> DataFrame:
    """Segments of all ``.shp`` files under ``path`` (searched recursively), in State Plane feet.

    The ``.prj`` file beside a layer names its coordinate system: longitude and
    latitude are converted, State Plane feet (Florida East) and layers without
    such a file are taken as they are, and any other system fails. ``layer`` is
    the shapefile name, which carries the aquifer and year.
    """
    def files(extension: str) -> DataFrame:
        return (spark.read.format("binaryFile").option("pathGlobFilter", f"*.{extension}")
                .option("recursiveFileLookup", "true").load(path).withColumn("stem", F.regexp_replace("path", r"\.[^.]*$", "")))

    ship_package(spark)
    systems = files("prj").select("stem", F.col("content").cast("string").alias("projection"))
    layers = (files("shp").join(systems, "stem", "left")
              .select("path", "content", _in_degrees(F.col("projection")).alias("in_degrees")))
    segments = layers.mapInPandas(_decode_shapefiles, StructType([*CONTOUR_SCHEMA, StructField("in_degrees", BooleanType())]))
    ends = [FLORIDA_EAST_FTUS.from_lonlat(F.col(f"x{i}"), F.col(f"y{i}")) for i in (1, 2)]
    converted = {"x1": ends[0][0], "y1": ends[0][1], "x2": ends[1][0], "y2": ends[1][1]}
    return segments.select(*[F.when(F.col("in_degrees"), converted[c]).otherwise(F.col(c)).alias(c) if c in converted
                             else F.col(c) for c in CONTOUR_COLUMNS])


def contour_layer_names(spark: SparkSession, path: str) -> DataFrame:
    """File names (``layer``) of the ``.shp`` files under ``path``; file contents are not read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.shp")
             .option("recursiveFileLookup", "true").load(path))
    return files.select(F.regexp_extract("path", r"([^/\\]+)$", 1).alias("layer"))
