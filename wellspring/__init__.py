"""wellspring: groundwater and water-permit analytics on Apache Spark.

The package rebuilds a water-permit and groundwater study workflow as Spark
DataFrame jobs:

* ``sources``   - reading the permit and hydrology tables, the model
  boundary-cell file, CSV sinks, staging loads and snapshots.
* ``functions`` - column-level helpers: text cleaning, null markers, safe type
  coercion, grid and pixel centroids, State Plane to longitude/latitude.
* ``operators`` - the relational work: staging extracts, reports, data-quality
  checks, change capture, time-series alignment, spatial nearest joins and the
  per-well regression.
* ``plans``     - whole jobs made of operators: the nightly refresh, the
  regression study and the CSV exports.
* ``streaming`` - Structured Streaming versions of the daily level, daily rain
  and report-upsert jobs.

Every query function takes ``(spark, data_dir)`` where ``data_dir`` holds one
Parquet file per table (``permit_apps.parquet``, ``use_reports.parquet`` ...).
"""

__version__ = "0.1.0"
