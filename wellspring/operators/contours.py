"""Saltwater (isochlor) contours: wells near them, their movement, and the map they appear on.

Contours are stored one row per vertex, each line in State Plane feet or in
longitude and latitude. Distances are measured in State Plane feet, between a
well and the straight segments that join a line's vertices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.geo import FLORIDA_EAST_FTUS, RAIN_PIXELS
from wellspring.operators.spatial import (
    CONTOUR_BUFFER_FT, layer_label_rows, station_group_rows, tide_station_points, well_catalog_rows,
    within_buffer_rows, write_feature_collection,
)
from wellspring.session import cut_lineage, output_path
from wellspring.sources.tables import Tables

DEGREES = "EPSG:4326"
STATE_PLANE = ("EPSG:2236", "")  # a line that states no system is in State Plane feet


def _by_system(in_feet: Column, in_degrees: Column) -> Column:
    """The expression for the coordinate system of a vertex; fails on systems not known here."""
    return (F.when(F.col("crs").isin(*STATE_PLANE), in_feet).when(F.col("crs") == DEGREES, in_degrees)
            .otherwise(F.raise_error(F.concat(F.lit("unknown coordinate system of a contour: "),
                                              F.coalesce("crs", F.lit("null"))))))


def contour_segments(vertices: DataFrame) -> DataFrame:
    """Segments (layer, line_id, x1, y1, x2, y2) of contour lines, in State Plane feet.

    A line of a single vertex gives one segment of no length.
    """
    east, north = FLORIDA_EAST_FTUS.from_lonlat(F.col("x"), F.col("y"))
    along = Window.partitionBy("line_id").orderBy("vertex_no")
    points = vertices.select("layer", "line_id", "vertex_no", _by_system(F.col("x"), east).alias("x1"),
                             _by_system(F.col("y"), north).alias("y1"))
    return (points.withColumn("_n", F.row_number().over(along))
            .withColumn("x2", F.lead("x1").over(along)).withColumn("y2", F.lead("y1").over(along))
            .filter(F.col("x2").isNotNull() | (F.col("_n") == 1))
            .select("layer", "line_id", "x1", "y1", F.coalesce("x2", "x1").alias("x2"),
                    F.coalesce("y2", "y1").alias("y2")))


def isochlor_shift_rows(wells: DataFrame, vertices: DataFrame, distance: float = CONTOUR_BUFFER_FT) -> DataFrame:
    """Distance from each well to the nearest contour of each aquifer and year, and its change.

    Only contours within ``distance`` count. ``change`` compares with the
    latest earlier year that has a contour of the aquifer near the well;
    a negative change means that the saltwater came closer.
    """
    labels = layer_label_rows(vertices.select("layer").distinct()).select(
        "layer", F.col("aquifer_key").alias("aquifer"), F.col("year").cast("int").alias("year"))
    near = within_buffer_rows(wells, contour_segments(vertices).join(labels, "layer"), distance, ["dbkey"],
                              line_key=("aquifer", "year"))
    years = Window.partitionBy("dbkey", "aquifer").orderBy("year")
    return near.select("dbkey", "aquifer", "year", "distance", F.lag("year").over(years).alias("previous_year"),
                       (F.col("distance") - F.lag("distance").over(years)).alias("change"))


def _features(rows: DataFrame, kind: str, coordinates: Column) -> DataFrame:
    """Map rows with a GeoJSON ``feature`` from columns layer, feature_id, name, lon and lat."""
    feature = F.struct(F.lit("Feature").alias("type"),
                       F.struct(F.lit(kind).alias("type"), coordinates.alias("coordinates")).alias("geometry"),
                       F.struct("name", "layer").alias("properties"))
    return rows.select("layer", "feature_id", "name", "lon", "lat",
                       F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def point_layer(points: DataFrame, layer: str, key: str, name: str) -> DataFrame:
    """Map rows of points with State Plane coordinates x and y."""
    lon, lat = FLORIDA_EAST_FTUS.to_lonlat(F.col("x"), F.col("y"))
    rows = points.select(F.lit(layer).alias("layer"), F.col(key).cast("string").alias("feature_id"),
                         F.col(name).cast("string").alias("name"), lon.alias("lon"), lat.alias("lat"))
    return _features(rows, "Point", F.array("lon", "lat"))


def contour_layers(vertices: DataFrame) -> DataFrame:
    """Map rows of contour lines, one layer for each mapped year; lon and lat are the first vertex."""
    lon, lat = FLORIDA_EAST_FTUS.to_lonlat(F.col("x"), F.col("y"))
    vertex = F.struct("vertex_no", _by_system(lon, F.col("x")).alias("lon"), _by_system(lat, F.col("y")).alias("lat"))
    lines = (vertices.groupBy("line_id", F.col("layer").alias("file"))
             .agg(F.array_sort(F.collect_list(vertex)).alias("line")))
    labels = layer_label_rows(vertices.select("layer").distinct()).select(
        F.col("layer").alias("file"), F.col("label").alias("name"), F.concat(F.lit("Isochlors "), "year").alias("layer"))
    rows = lines.join(labels, "file").select(
        "layer", F.col("line_id").cast("string").alias("feature_id"), "name",
        F.col("line")[0]["lon"].alias("lon"), F.col("line")[0]["lat"].alias("lat"), "line")
    return _features(rows, "LineString", F.transform("line", lambda v: F.array(v["lon"], v["lat"])))


def map_layer_rows(groups: DataFrame, facilities: DataFrame, stages: DataFrame, cells: DataFrame,
                   vertices: DataFrame) -> DataFrame:
    """Every feature of the regression map: the members of the station groups and the contours."""
    wells = groups.select("dbkey", "well_station", F.col("xcoord").alias("x"), F.col("ycoord").alias("y")).distinct()
    pixels = groups.select("pixel_id").distinct()
    pixels = pixels.select("pixel_id", RAIN_PIXELS.centre_x(F.col("pixel_id")).alias("x"),
                           RAIN_PIXELS.centre_y(F.col("pixel_id")).alias("y"))
    stations = tide_station_points(stages, cells).join(groups.select("station").distinct(), "station", "left_semi")
    pumps = facilities.join(groups.select("facinv_id").distinct(), "facinv_id", "left_semi").select(
        "facinv_id", "fac_name", F.col("pump_coordx").alias("x"), F.col("pump_coordy").alias("y"))
    return (point_layer(wells, "Wells (Searchable)", "dbkey", "well_station")
            .unionByName(point_layer(pixels, "Rain", "pixel_id", "pixel_id"))
            .unionByName(point_layer(stations, "Tidal Stations", "station", "station"))
            .unionByName(point_layer(pumps, "Pumpage Stations", "facinv_id", "fac_name"))
            .unionByName(contour_layers(vertices)))


# --- queries over a data folder -------------------------------------------------

def within_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog wells near any saltwater contour, with their distance to the nearest."""
    t = Tables(spark, data_dir)
    return within_buffer_rows(well_catalog_rows(t.monitor_wells), contour_segments(t.contour_lines),
                              CONTOUR_BUFFER_FT, ["dbkey"])


def isochlor_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each year's saltwater contours lie from the catalog wells, and how much closer they came."""
    t = Tables(spark, data_dir)
    return isochlor_shift_rows(well_catalog_rows(t.monitor_wells), t.contour_lines)


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All layers of the regression map, written as GeoJSON documents in one folder for each layer."""
    t = Tables(spark, data_dir)
    # The groups feed four layers, and the features are both written and returned: each is made once.
    groups = cut_lineage(station_group_rows(t.monitor_wells, t.rain_series, t.tide_stages, t.boundary_cells,
                                            t.facilities))
    features = cut_lineage(map_layer_rows(groups, t.facilities, t.tide_stages, t.boundary_cells, t.contour_lines))
    write_feature_collection(features, output_path(spark, "exports", "map_layers"), by=("layer",))
    return features
