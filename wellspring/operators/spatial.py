"""Spatial joins between wells, rain pixels, tide stations and pumping facilities.

Nearest-within-distance is a grid join: both sides get a square cell of side
``max_distance``; each left point looks at its own and the eight surrounding
cells, which holds every right point within the limit, so the result is
exact. Only candidate pairs in neighbouring cells are formed, never all pairs,
and a crowded cell is split by adaptive skew-join handling. Ties at the
minimum distance are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.common import rows_with_keys
from wellspring.functions.geo import FLORIDA_EAST_FTUS, RAIN_PIXELS, planar_distance
from wellspring.operators.series import (
    STATION_POINTS_SQL, melt_stage_table, parse_cell_lines, station_point_rows,
)
from wellspring.sources.files import contour_layer_names, read_contour_lines
from wellspring.sources.tables import Tables

CATALOG_AQUIFERS = ("BISCAYNE", "SURFICIAL AQUIFER SYSTEM")

TIDE_LIMIT_FT = 48280.0
PIXEL_LIMIT_FT = 4828.0
PUMP_LIMIT_FT = 4828.0
CONTOUR_BUFFER_FT = 8046.72



def extent_of(points: DataFrame, x, y) -> tuple[float, float, float, float] | None:
    """(xmin, xmax, ymin, ymax) of the points with both coordinates; None when there are none.

    One aggregate returning a single row.
    """
    row = (points.filter(x.isNotNull() & y.isNotNull())
           .agg(F.min(x), F.max(x), F.min(y), F.max(y)).first())
    return None if row is None or row[0] is None else tuple(float(v) for v in row)


def within_reach(points: DataFrame, extent: tuple[float, float, float, float] | None, distance: float) -> DataFrame:
    """Points (x, y) at most ``distance`` outside the extent; all of them when there is none."""
    if extent is None:
        return points
    x0, x1, y0, y1 = extent
    return points.filter(F.col("x").between(x0 - distance, x1 + distance)
                         & F.col("y").between(y0 - distance, y1 + distance))


def _neighbours():
    """The 3x3 block of cell offsets around a cell."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def well_catalog_rows(wells: DataFrame, aquifers=CATALOG_AQUIFERS) -> DataFrame:
    """Wells ('WEL...' data types) of the studied aquifers; aquifer upper-cased, not trimmed."""
    return (wells.filter(F.col("data_type").startswith("WEL")
                         & F.upper("aquifer").isin(*aquifers))
            .select("dbkey", "station", "xcoord", "ycoord", F.upper("aquifer").alias("aquifer")))


def pairs_within(left: DataFrame, right: DataFrame, max_distance: float,
                 left_key: list[str], right_cols: list[str],
                 left_xy=("x", "y"), right_xy=("x", "y"),
                 left_extent: tuple[float, float, float, float] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Every left row with every right row at most ``max_distance`` away.

    Returns ``left_key + right_cols + ['distance']``. ``left_extent`` (xmin,
    xmax, ymin, ymax) may be passed when the caller already knows it, e.g. for
    several joins of the same left side. With ``partitions``, all pairs of a
    right row come from one of that many tasks, so that sums by right row stay small there.
    """
    cell = float(max_distance)
    lx, ly = F.col(left_xy[0]), F.col(left_xy[1])
    rx, ry = F.col(right_xy[0]), F.col(right_xy[1])
    # Right points outside the left extent grown by the limit can match nothing:
    # drop them before the shuffle (a crowd of placeholder coordinates included).
    extent = left_extent or extent_of(left, lx, ly)
    if extent is not None:
        x0, x1, y0, y1 = extent
        right = right.filter(rx.between(x0 - cell, x1 + cell) & ry.between(y0 - cell, y1 + cell))
    lefts = (left.filter(lx.isNotNull() & ly.isNotNull())
             .select(*left_key, lx.alias("_lx"), ly.alias("_ly"))
             .withColumn("_n", F.explode(_neighbours()))
             .select(*left_key, "_lx", "_ly",
                     (F.floor(F.col("_lx") / cell) + F.col("_n.dx")).alias("_cx"),
                     (F.floor(F.col("_ly") / cell) + F.col("_n.dy")).alias("_cy")))
    rights = (right.filter(rx.isNotNull() & ry.isNotNull())
              .select(*right_cols, rx.alias("_rx"), ry.alias("_ry"))
              .withColumn("_cx", F.floor(F.col("_rx") / cell))
              .withColumn("_cy", F.floor(F.col("_ry") / cell)))
    if partitions:
        # Most of the nine cells around a left row hold no right row.
        lefts = rows_with_keys(lefts, ["_cx", "_cy"], rights.select("_cx", "_cy")).repartition(partitions, "_cx", "_cy")
    return (lefts.join(rights, ["_cx", "_cy"])
            .withColumn("distance", planar_distance(F.col("_lx"), F.col("_ly"),
                                                    F.col("_rx"), F.col("_ry")))
            .filter(F.col("distance") <= F.lit(max_distance))
            .select(*left_key, *right_cols, "distance"))


def nearest_within(left: DataFrame, right: DataFrame, max_distance: float,
                   left_key: list[str], right_cols: list[str],
                   left_xy=("x", "y"), right_xy=("x", "y"),
                   exclude: tuple[str, str] | None = None,
                   left_extent: tuple[float, float, float, float] | None = None) -> DataFrame:
    """For each left row, the right rows at the minimum distance if it is <= ``max_distance``.

    Returns the columns of :func:`pairs_within`. Left rows with no right
    row within the limit are dropped; all ties are kept. ``exclude`` names a
    left key column and a right column; pairs where they are equal are not
    candidates (the nearest *other* point when both sides are one set).

    Pairs grow with both sides, so they are made twice and never sorted or
    stored: first for the least distance of each left row, then for the rows at it.
    """
    extent = left_extent or extent_of(left, F.col(left_xy[0]), F.col(left_xy[1]))

    def candidates(lefts: DataFrame, columns: list[str]) -> DataFrame:
        pairs = pairs_within(lefts, right, max_distance, columns, right_cols, left_xy, right_xy, extent)
        return pairs.filter(~F.col(exclude[0]).eqNullSafe(F.col(exclude[1]))) if exclude else pairs

    least = (candidates(left, left_key).groupBy(*[F.col(c).alias(f"_of_{c}") for c in left_key])
             .agg(F.min("distance").alias("_least")))
    same_key = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in left_key]
    return (candidates(left.join(least, same_key), [*left_key, "_least"])
            .filter(F.col("distance") == F.col("_least"))
            .select(*left_key, *right_cols, "distance"))


def rain_pixel_points(rain: DataFrame) -> DataFrame:
    pixels = rain.select(F.col("featureid").alias("pixel_id")).distinct()
    pid = F.col("pixel_id")
    return pixels.select("pixel_id", RAIN_PIXELS.centre_x(pid).alias("x"),
                         RAIN_PIXELS.centre_y(pid).alias("y"))


def pump_points(facilities: DataFrame) -> DataFrame:
    """Facilities with both pump coordinates (zeros kept as given)."""
    return (facilities.filter(F.col("pump_coordx").isNotNull() & F.col("pump_coordy").isNotNull())
            .select("facinv_id", F.col("pump_coordx").alias("x"), F.col("pump_coordy").alias("y")))


def tide_station_points(stages: DataFrame, cells: DataFrame) -> DataFrame:
    return (station_point_rows(melt_stage_table(stages), parse_cell_lines(cells))
            .select(F.col("STATION").alias("station"), F.col("centx").alias("x"),
                    F.col("centy").alias("y")))


def nearest_pixel_rows(catalog: DataFrame, rain: DataFrame, limit: float = PIXEL_LIMIT_FT,
                       extent=None) -> DataFrame:
    return nearest_within(catalog, rain_pixel_points(rain), limit, ["dbkey"], ["pixel_id"],
                          left_xy=("xcoord", "ycoord"), left_extent=extent)


def nearest_tide_rows(catalog: DataFrame, stages: DataFrame, cells: DataFrame,
                      limit: float = TIDE_LIMIT_FT, extent=None) -> DataFrame:
    # Station points come from the fixed boundary-cell file: one row per boundary station.
    stations = tide_station_points(stages, cells)
    return nearest_within(catalog, stations, limit, ["dbkey"], ["station"],
                          left_xy=("xcoord", "ycoord"), left_extent=extent)


def nearest_pump_rows(catalog: DataFrame, facilities: DataFrame, limit: float = PUMP_LIMIT_FT,
                      extent=None) -> DataFrame:
    return nearest_within(catalog, pump_points(facilities), limit, ["dbkey"], ["facinv_id"],
                          left_xy=("xcoord", "ycoord"), left_extent=extent)


def station_group_rows(wells: DataFrame, rain: DataFrame, stages: DataFrame, cells: DataFrame,
                       facilities: DataFrame) -> DataFrame:
    """Catalog wells with a tide station, a rain pixel and a pumping facility nearby (ties multiply)."""
    catalog = well_catalog_rows(wells)
    # One extent of the catalog serves the three joins.
    extent = extent_of(catalog, F.col("xcoord"), F.col("ycoord"))
    tide = nearest_tide_rows(catalog, stages, cells, extent=extent).select("dbkey", "station")
    pixel = nearest_pixel_rows(catalog, rain, extent=extent).select("dbkey", "pixel_id")
    pump = nearest_pump_rows(catalog, facilities, extent=extent).select("dbkey", "facinv_id")
    return (catalog.select("dbkey", F.col("station").alias("well_station"), "xcoord", "ycoord", "aquifer")
            .join(tide, "dbkey").join(pixel, "dbkey").join(pump, "dbkey")
            .select("dbkey", "well_station", "xcoord", "ycoord", "aquifer", "station",
                    "pixel_id", "facinv_id"))


# --- buffers around line work ---------------------------------------------------------

def point_segment_distance(px, py, x1, y1, x2, y2):
    """Distance from a point to a segment, as a column expression."""
    dx, dy = x2 - x1, y2 - y1
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, ((px - x1) * dx + (py - y1) * dy) / length2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return planar_distance(px, py, x1 + t * dx, y1 + t * dy)


def within_buffer_rows(points: DataFrame, segments: DataFrame, distance: float,
                       key: list[str], xy=("xcoord", "ycoord"), line_key: tuple[str, ...] = ()) -> DataFrame:
    """Points within ``distance`` of any segment (x1, y1, x2, y2), with the smallest distance.

    With ``line_key``, columns of the segments, there is one row per point and value of them.
    Each segment is registered in every grid cell its bounding box, grown by
    ``distance``, touches; each point meets only the segments of its own cell.
    """
    cell = float(distance)
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    px, py = F.col(xy[0]), F.col(xy[1])
    # Segments whose box, grown by the distance, misses the points' extent can match nothing.
    extent = extent_of(points, px, py)
    if extent is not None:
        ex0, ex1, ey0, ey1 = extent
        segments = segments.filter((F.least(x1, x2) <= ex1 + cell) & (F.greatest(x1, x2) >= ex0 - cell)
                                   & (F.least(y1, y2) <= ey1 + cell) & (F.greatest(y1, y2) >= ey0 - cell))
    cx0 = F.floor((F.least(x1, x2) - distance) / cell)
    cx1 = F.floor((F.greatest(x1, x2) + distance) / cell)
    cy0 = F.floor((F.least(y1, y2) - distance) / cell)
    cy1 = F.floor((F.greatest(y1, y2) + distance) / cell)
    segs = (segments.filter(x1.isNotNull() & y1.isNotNull() & x2.isNotNull() & y2.isNotNull())
            .select(*line_key, "x1", "y1", "x2", "y2",
                    F.explode(F.sequence(cx0, cx1)).alias("_cx"), cy0.alias("_cy0"), cy1.alias("_cy1"))
            .select(*line_key, "x1", "y1", "x2", "y2", "_cx", F.explode(F.sequence("_cy0", "_cy1")).alias("_cy")))
    pts = (points.filter(px.isNotNull() & py.isNotNull())
           .select(*key, px.alias("_px"), py.alias("_py"))
           .withColumn("_cx", F.floor(F.col("_px") / cell))
           .withColumn("_cy", F.floor(F.col("_py") / cell)))
    near = (pts.join(segs, ["_cx", "_cy"])
            .withColumn("distance", point_segment_distance(F.col("_px"), F.col("_py"), x1, y1, x2, y2))
            .filter(F.col("distance") <= F.lit(distance)))
    return near.groupBy(*key, *line_key).agg(F.min("distance").alias("distance"))


# --- layer names, projection and map features ------------------------------------------

def layer_label_rows(layers: DataFrame, name_col: str = "layer", default_year: str = "2024") -> DataFrame:
    """Aquifer and year parsed from contour layer file names such as
    'East_Coast_Surficial2019.shp': extension dropped, a trailing four-digit
    year split off (default ``default_year``), the coast prefix removed."""
    stem = F.regexp_replace(F.regexp_extract(F.col(name_col), r"([^/\\]+)$", 1), r"\.[^.]*$", "")
    year = F.regexp_extract(stem, r"(\d{4})$", 1)
    base = F.regexp_replace(stem, r"\d{4}$", "")
    aquifer = F.regexp_replace(F.regexp_replace(base, r"^(East|West)_Coast_", ""), r"_+$", "")
    return layers.select(F.col(name_col).alias("layer"), aquifer.alias("aquifer_key"),
                         F.when(year != "", year).otherwise(F.lit(default_year)).alias("year"),
                         F.regexp_replace(stem, "_", " ").alias("label"))


def layer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aquifer and year of every contour layer held."""
    return layer_label_rows(Tables(spark, data_dir).contour_lines.select("layer").distinct())


def reproject_rows(wells: DataFrame, projection=FLORIDA_EAST_FTUS) -> DataFrame:
    """Longitude and latitude (WGS84 degrees, datum shift ignored) of State Plane well coordinates."""
    lon, lat = projection.to_lonlat(F.col("xcoord"), F.col("ycoord"))
    return wells.select("dbkey", lon.alias("lon"), lat.alias("lat"))


def point_feature_rows(catalog: DataFrame, projection=FLORIDA_EAST_FTUS) -> DataFrame:
    """One GeoJSON Point feature per catalog well, properties dbkey, station, aquifer."""
    lon, lat = projection.to_lonlat(F.col("xcoord"), F.col("ycoord"))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")).alias("geometry"),
        F.struct("dbkey", "station", "aquifer").alias("properties"))
    return catalog.select("dbkey", F.to_json(feature).alias("feature"))


def write_feature_collection(features: DataFrame, path: str, collections: int | None = None,
                             by: tuple[str, ...] = ()) -> None:
    """Write ``feature`` JSON texts as GeoJSON FeatureCollection documents.

    Features are hashed into ``collections`` buckets, by default as many as the
    session has shuffle partitions, which are sized to the data. Every bucket
    becomes one complete document in its own folder (``bucket=N``), below one
    folder for each value of the columns ``by``.
    """
    if collections is None:
        collections = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("feature"), F.lit(collections)).alias("bucket")
    documents = (features.groupBy(*by, bucket)
                 .agg(F.concat(F.lit('{"type":"FeatureCollection","features":['),
                               F.array_join(F.collect_list("feature"), ","),
                               F.lit("]}")).alias("value")))
    documents.write.mode("overwrite").partitionBy(*by, "bucket").text(path)


def wells_near_contours(spark: SparkSession, wells: DataFrame, contour_path: str,
                        distance: float = CONTOUR_BUFFER_FT) -> DataFrame:
    """Catalog wells within ``distance`` of any line of the contour shapefiles under ``contour_path``."""
    return within_buffer_rows(well_catalog_rows(wells), read_contour_lines(spark, contour_path),
                              distance, ["dbkey"])


def contour_layer_labels(spark: SparkSession, contour_path: str) -> DataFrame:
    """Aquifer and year labels of the contour shapefiles under ``contour_path``."""
    return layer_label_rows(contour_layer_names(spark, contour_path))


def contour_line_feature_rows(segments: DataFrame, projection=FLORIDA_EAST_FTUS) -> DataFrame:
    """One GeoJSON LineString feature per contour part, in longitude and latitude.

    A part's vertices are its segment starts in order plus the last segment's
    end; each part is gathered into one row, which the length of a single line
    bounds. Properties: layer, aquifer_key and year parsed from the layer
    name, record and part.
    """
    lon1, lat1 = projection.to_lonlat(F.col("x1"), F.col("y1"))
    lon2, lat2 = projection.to_lonlat(F.col("x2"), F.col("y2"))
    lines = (segments.select("layer", "record", "part",
                             F.struct("seq", F.array(lon1, lat1).alias("start"),
                                      F.array(lon2, lat2).alias("end")).alias("seg"))
             .groupBy("layer", "record", "part")
             .agg(F.array_sort(F.collect_list("seg")).alias("segs")))
    coords = F.concat(F.transform("segs", lambda seg: seg["start"]),
                      F.array(F.element_at("segs", -1)["end"]))
    labels = layer_label_rows(lines.select("layer").distinct()).select("layer", "aquifer_key", "year")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.struct("layer", "aquifer_key", "year", "record", "part").alias("properties"))
    return (lines.join(labels, "layer")
            .select("layer", "record", "part", F.to_json(feature).alias("feature")))


def write_contour_features(spark: SparkSession, contour_path: str, out_path: str) -> DataFrame:
    """Contour lines of the shapefiles under ``contour_path`` as GeoJSON collections at ``out_path``."""
    features = contour_line_feature_rows(read_contour_lines(spark, contour_path))
    write_feature_collection(features, out_path)
    return features


# --- queries over a data folder -------------------------------------------------

def well_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring wells of the studied aquifers."""
    return well_catalog_rows(Tables(spark, data_dir).monitor_wells)


def nearest_rain_pixel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest rain pixel to each catalog well within 4828 ft, ties kept."""
    t = Tables(spark, data_dir)
    return nearest_pixel_rows(well_catalog_rows(t.monitor_wells), t.rain_series)


def nearest_tide_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest boundary tide station to each catalog well within 48280 ft, ties kept."""
    t = Tables(spark, data_dir)
    return nearest_tide_rows(well_catalog_rows(t.monitor_wells), t.tide_stages, t.boundary_cells)


def nearest_pump_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest pumping facility to each catalog well within 4828 ft, ties kept."""
    t = Tables(spark, data_dir)
    return nearest_pump_rows(well_catalog_rows(t.monitor_wells), t.facilities)


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog wells with a tide station, a rain pixel and a pumping facility nearby, written as quoted CSV."""
    from wellspring.session import output_path
    from wellspring.sources.files import write_csv
    t = Tables(spark, data_dir)
    groups = station_group_rows(t.monitor_wells, t.rain_series, t.tide_stages, t.boundary_cells,
                                t.facilities)
    write_csv(groups, output_path(spark, "exports", "well_tidal_rain_pumpage"), quote_all=True)
    return groups


def reproject_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well coordinates as longitude and latitude."""
    return reproject_rows(Tables(spark, data_dir).monitor_wells)


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON point features of the catalog wells, written as FeatureCollection documents."""
    from wellspring.session import output_path
    features = point_feature_rows(well_catalog_rows(Tables(spark, data_dir).monitor_wells))
    write_feature_collection(features, output_path(spark, "exports", "well_features"))
    return features


# --- reference SQL (DuckDB, tables as views under their names) -------------------

WELL_CATALOG_SQL = """
SELECT dbkey, station, xcoord, ycoord, upper(aquifer) AS aquifer FROM monitor_wells
WHERE starts_with(data_type, 'WEL') AND upper(aquifer) IN ('BISCAYNE', 'SURFICIAL AQUIFER SYSTEM')
"""

_NEAREST_TEMPLATE = """
WITH l AS ({catalog}), r AS ({right}),
d AS (SELECT l.dbkey, r.{rkey}, sqrt((l.xcoord - r.x) * (l.xcoord - r.x) + (l.ycoord - r.y) * (l.ycoord - r.y)) AS distance
      FROM l, r),
m AS (SELECT dbkey, min(distance) AS md FROM d GROUP BY dbkey)
SELECT d.dbkey, d.{rkey}, d.distance FROM d JOIN m ON m.dbkey = d.dbkey AND d.distance = m.md
WHERE m.md <= {limit}
"""

NEAREST_RAIN_PIXEL_SQL = _NEAREST_TEMPLATE.format(
    catalog=WELL_CATALOG_SQL, rkey="pixel_id", limit=PIXEL_LIMIT_FT,
    right="""SELECT DISTINCT featureid AS pixel_id,
             780000 + ((featureid % 1000) + 0.5) * 3280.84 AS x,
             900000 + ((featureid - 10000000) // 1000 + 0.5) * 3280.84 AS y FROM rain_series""")

NEAREST_PUMP_FACILITY_SQL = _NEAREST_TEMPLATE.format(
    catalog=WELL_CATALOG_SQL, rkey="facinv_id", limit=PUMP_LIMIT_FT,
    right="""SELECT facinv_id, pump_coordx AS x, pump_coordy AS y FROM facilities
             WHERE pump_coordx IS NOT NULL AND pump_coordy IS NOT NULL""")

NEAREST_TIDE_STATION_SQL = _NEAREST_TEMPLATE.format(
    catalog=WELL_CATALOG_SQL, rkey="station", limit=TIDE_LIMIT_FT,
    right=f'SELECT "STATION" AS station, centx AS x, centy AS y FROM ({STATION_POINTS_SQL})')

STATION_GROUPS_SQL = f"""
WITH c AS ({WELL_CATALOG_SQL}), t AS ({NEAREST_TIDE_STATION_SQL}),
p AS ({NEAREST_RAIN_PIXEL_SQL}), f AS ({NEAREST_PUMP_FACILITY_SQL})
SELECT c.dbkey, c.station AS well_station, c.xcoord, c.ycoord, c.aquifer, t.station, p.pixel_id, f.facinv_id
FROM c JOIN t ON t.dbkey = c.dbkey JOIN p ON p.dbkey = c.dbkey JOIN f ON f.dbkey = c.dbkey
"""
