"""Reports over permits and submitted water-use values.

Report rows are the large side. Wherever a report only contributes to a sum or
count per application, it is aggregated per ``app_no`` first (partial
aggregation happens map-side), so the join to the permit tables moves one row
per application instead of one per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.common import REPORT_KEYS, is_complete, trim_upper
from wellspring.sources.tables import Tables

TOP_N = 100


def _monthly_volume(reports: DataFrame, exact: bool = True) -> DataFrame:
    """Non-null reports in million gallons per month ('MG/MONTH' as stored, or cleaned)."""
    unit = F.col("tmu_code") if exact else trim_upper("tmu_code")
    return reports.filter((unit == "MG/MONTH") & F.col("subm_value").isNotNull())


def simple_vs_total_rows(reports: DataFrame, n: int = TOP_N) -> DataFrame:
    """First ``n`` (simple, total) value pairs of the same application and date.

    The report is a top-n, so the full pairing is never built: the first ``n``
    pairs lie within the first ``n`` keys that have both kinds (each key gives
    at least one pair), and within a key only the ``n`` smallest values of each
    side can appear. Both cuts are exact. The per-key cut is a window limit
    that Spark applies map-side before the shuffle, so a key holding a large
    share of all reports is trimmed in every input partition first.
    """
    valued = reports.filter(F.col("subm_value").isNotNull()
                            & F.col("walr_type").isin("SIMPLE", "TOTAL"))
    keys = (valued.groupBy("app_no", "applies_to_date")
            .agg(F.count_if(F.col("walr_type") == "SIMPLE").alias("n_simple"),
                 F.count_if(F.col("walr_type") == "TOTAL").alias("n_total"))
            .filter((F.col("n_simple") > 0) & (F.col("n_total") > 0))
            .orderBy("app_no", "applies_to_date")
            .limit(n)
            .select("app_no", "applies_to_date"))
    # At most n keys by construction of the limit, so broadcasting them is safe.
    chosen = valued.join(F.broadcast(keys), ["app_no", "applies_to_date"], "left_semi")
    by_value = Window.partitionBy("app_no", "applies_to_date").orderBy("subm_value", "record_id")

    def side(kind: str, prefix: str) -> DataFrame:
        return (chosen.filter(F.col("walr_type") == kind)
                .withColumn("rn", F.row_number().over(by_value))
                .filter(F.col("rn") <= n)
                .select("app_no", "applies_to_date",
                        F.col("subm_value").alias(f"{prefix}_value"),
                        F.col("record_id").alias(f"{prefix}_record_id")))

    pairs = side("SIMPLE", "simple").join(side("TOTAL", "total"), ["app_no", "applies_to_date"])
    return (pairs.orderBy("app_no", "applies_to_date", "simple_value", "total_value",
                          "simple_record_id", "total_record_id")
            .limit(n)
            .select("app_no", "applies_to_date", "simple_value", "total_value"))


def top_allocations_rows(apps: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest annual allocations (ties by smaller app_no), ranked 1..n."""
    top = (apps.filter(F.col("annual_alloc").isNotNull())
           .select("app_no", "annual_alloc", "project_name")
           .orderBy(F.col("annual_alloc").desc(), F.col("app_no").asc())
           .limit(n))
    # The window runs over at most n rows left by the limit.
    order = Window.orderBy(F.col("annual_alloc").desc(), F.col("app_no").asc())
    return top.withColumn("rank", F.row_number().over(order))


def avg_use_by_site_rows(reports: DataFrame, apps: DataFrame) -> DataFrame:
    """Mean monthly-volume report value per permit (site), over every report row."""
    per_app = (_monthly_volume(reports)
               .groupBy("app_no")
               .agg(F.sum("subm_value").alias("total"), F.count(F.lit(1)).alias("n")))
    sites = apps.filter(F.col("permit_no").isNotNull()).select("app_no", F.col("permit_no").alias("site_id"))
    return (per_app.join(sites, "app_no")
            .groupBy("site_id")
            .agg((F.sum("total").cast("double") / F.sum("n")).alias("avg_monthly_use"),
                 F.sum("n").alias("n_reports")))


def use_vs_allocation_rows(reports: DataFrame, apps: DataFrame) -> DataFrame:
    """Yearly TOTAL monthly-volume use of each application against its annual allocation."""
    used = (_monthly_volume(reports.filter(F.col("walr_type") == "TOTAL"), exact=False)
            .groupBy("app_no", F.year("applies_to_date").alias("year"))
            .agg(F.sum("subm_value").cast("double").alias("used_mg")))
    alloc = (apps.filter(F.col("annual_alloc").isNotNull())
             .select("app_no", F.col("annual_alloc").cast("double").alias("annual_alloc")))
    return (used.join(alloc, "app_no")
            .withColumn("ratio", F.when(F.col("annual_alloc") != 0,
                                        F.col("used_mg") / F.col("annual_alloc")))
            .select("app_no", "year", "used_mg", "annual_alloc", "ratio"))


def latest_submissions(reports: DataFrame) -> DataFrame:
    """Each report once, with the value of its latest submission (ties to the greater record id)."""
    return (reports.groupBy(*[F.trim(k).alias(k) if k == "entity_key" else F.col(k) for k in REPORT_KEYS])
            .agg(F.max_by("subm_value", F.struct("received_at", "record_id")).alias("subm_value")))


def permit_usage_trend_rows(reports: DataFrame, apps: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Yearly reported use of each permit against the allocation in force, with the trend.

    Use is the TOTAL monthly-volume use of all the permit's applications in a
    calendar year; of a report submitted again only the latest value counts. The allocation is the annual allocation of the permit's
    complete application in force during that year (acted on by its end, not expired
    before its start; the latest final action wins, then the greater app_no);
    null when none is in force. ``ratio_change`` is the change from the
    permit's previous reported year and ``approaching`` flags a ratio at or
    above ``threshold``.

    Reports are summed per application and year; the permit-year
    rows then meet only the applications of their own permit (a handful), and
    the trend is a window over each permit's years.
    """
    per_app = (_monthly_volume(latest_submissions(reports.filter(F.col("walr_type") == "TOTAL")), exact=False)
               .groupBy("app_no", F.year("applies_to_date").alias("year"))
               .agg(F.sum("subm_value").alias("used")))
    permits = apps.filter(F.col("permit_no").isNotNull()).select("app_no", "permit_no")
    used = (per_app.join(permits, "app_no")
            .groupBy("permit_no", "year")
            .agg(F.sum("used").cast("double").alias("used_mg"),
                 F.count(F.lit(1)).alias("n_apps")))
    spans = (apps.filter(F.col("permit_no").isNotNull() & F.col("final_action_date").isNotNull()
                         & is_complete("app_status"))
             .select(F.col("permit_no").alias("_permit"), "app_no", "annual_alloc",
                     F.year("final_action_date").alias("_from"), "final_action_date",
                     F.year("expiration_date").alias("_to")))
    in_force = ((F.col("permit_no") == F.col("_permit")) & (F.col("_from") <= F.col("year"))
                & (F.col("_to").isNull() | (F.col("_to") >= F.col("year"))))
    chosen = (used.join(spans, in_force, "left")
              .groupBy("permit_no", "year", "used_mg", "n_apps")
              .agg(F.max(F.when(F.col("app_no").isNotNull(),
                                F.struct("final_action_date", "app_no", "annual_alloc"))).alias("best")))
    alloc = F.col("best.annual_alloc").cast("double")
    ratio = F.when(alloc != 0, F.col("used_mg") / alloc)
    by_year = Window.partitionBy("permit_no").orderBy("year")
    return (chosen.select("permit_no", "year", "used_mg", "n_apps",
                          F.col("best.app_no").alias("in_force_app_no"),
                          alloc.alias("annual_alloc"), ratio.alias("ratio"))
            .withColumn("ratio_change", F.col("ratio") - F.lag("ratio").over(by_year))
            .withColumn("approaching", F.col("ratio") >= F.lit(threshold)))


def county_headroom_rows(trend: DataFrame, counties: DataFrame) -> DataFrame:
    """Allocated against reported use per county and year, from permit-year usage rows.

    Each permit-year with an application in force counts once in every
    distinct primary (priority 1) county of that application. Per county and
    year: permits counted, allocated_mg (sum of the allocations in force),
    used_mg, headroom_mg = allocated - used, and ratio = used / allocated
    (null when nothing is allocated).
    """
    primaries = (counties.filter(F.col("priority") == 1)
                 .select(F.col("app_no").alias("in_force_app_no"), "county_code").distinct())
    spread = trend.filter(F.col("in_force_app_no").isNotNull()).join(primaries, "in_force_app_no")
    allocated = F.sum("annual_alloc")
    return (spread.groupBy("county_code", "year")
            .agg(F.count(F.lit(1)).alias("n_permits"), allocated.alias("allocated_mg"),
                 F.sum("used_mg").alias("used_mg"))
            .withColumn("headroom_mg", F.col("allocated_mg") - F.col("used_mg"))
            .withColumn("ratio", F.when(F.col("allocated_mg") != 0,
                                        F.col("used_mg") / F.col("allocated_mg"))))


# Chloride level (mg/L) of the secondary drinking-water standard; isochlor lines trace it.
CHLORIDE_LIMIT_MG_L = 250.0


def chloride_exceedance_rows(reports: DataFrame, limit: float = CHLORIDE_LIMIT_MG_L) -> DataFrame:
    """Chloride samples per reporting facility and year against the drinking-water limit.

    Samples are SIMPLE reports whose req_name contains 'Chloride', in mg/L
    (unit trimmed, any case), with a non-negative value; negatives are
    recording errors. One row per facility (trimmed entity key)
    and year of the sample: n_samples, n_over (samples above ``limit``),
    max_mg_l and exceeds (any sample above it). Plain aggregates, combined
    map-side.
    """
    samples = reports.filter((F.col("walr_type") == "SIMPLE") & F.col("req_name").contains("Chloride")
                             & (trim_upper("tmu_code") == "MG/L") & (F.col("subm_value") >= 0)
                             & F.col("entity_key").isNotNull())
    value = F.col("subm_value").cast("double")
    return (samples.groupBy(F.trim("entity_key").alias("facility"),
                            F.year("applies_to_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("n_samples"),
                 F.count_if(value > F.lit(limit)).alias("n_over"),
                 F.max(value).alias("max_mg_l"))
            .withColumn("exceeds", F.col("n_over") > 0))


def conductance_trend_rows(reports: DataFrame) -> DataFrame:
    """Yearly specific conductance per reporting facility and its change.

    Samples are SIMPLE reports whose req_name contains 'Specific', in
    UMHOS/CM (unit trimmed, any case), with a non-negative value. One row per
    facility (trimmed entity key) and year, whatever application it reports under: n_samples, mean and
    max conductance, and change_umhos = the mean minus the facility's mean in
    its previous reported year. The window covers one facility's years.
    """
    samples = reports.filter((F.col("walr_type") == "SIMPLE") & F.col("req_name").contains("Specific")
                             & (trim_upper("tmu_code") == "UMHOS/CM") & (F.col("subm_value") >= 0)
                             & F.col("entity_key").isNotNull())
    value = F.col("subm_value").cast("double")
    yearly = (samples.groupBy(F.trim("entity_key").alias("facility"),
                              F.year("applies_to_date").alias("year"))
              .agg(F.count(F.lit(1)).alias("n_samples"), F.avg(value).alias("mean_umhos"),
                   F.max(value).alias("max_umhos")))
    by_year = Window.partitionBy("facility").orderBy("year")
    return yearly.withColumn("change_umhos", F.col("mean_umhos") - F.lag("mean_umhos").over(by_year))


def permit_counties_rows(apps: DataFrame, counties: DataFrame) -> DataFrame:
    """Each (application, county) pair with its smallest priority and its row count."""
    pairs = (counties.groupBy("app_no", "county_code")
             .agg(F.min("priority").alias("priority"), F.count(F.lit(1)).alias("n_rows")))
    return (pairs.join(apps.select("app_no", "project_name", "permit_no"), "app_no")
            .select("app_no", "county_code", "project_name", "permit_no", "priority", "n_rows"))


def facility_counts_rows(facilities: DataFrame) -> DataFrame:
    """Facilities per type exactly as stored (null is its own group)."""
    return facilities.groupBy("facinv_type").agg(F.count(F.lit(1)).alias("facility_count"))


def county_use_rows(reports: DataFrame, counties: DataFrame) -> DataFrame:
    """Monthly-volume use per county; a report counts once for each distinct county of its application."""
    per_app = (_monthly_volume(reports, exact=False)
               .groupBy("app_no")
               .agg(F.sum("subm_value").alias("total"), F.count(F.lit(1)).alias("n")))
    app_counties = counties.select("app_no", "county_code").distinct()
    return (per_app.join(app_counties, "app_no")
            .groupBy("county_code")
            .agg(F.sum("total").cast("double").alias("total_use"),
                 F.sum("n").alias("n_reports"))
            .orderBy(F.col("total_use").desc(), "county_code"))


def efficiency_by_landuse_rows(fields: DataFrame) -> DataFrame:
    """Mean stored irrigation efficiency and field count per cleaned land-use code."""
    return (fields.groupBy(trim_upper("lu_code").alias("lu_code"))
            .agg(F.avg("irr_eff").alias("avg_efficiency"), F.count(F.lit(1)).alias("n_fields")))


def total_vs_distinct_rows(df: DataFrame) -> DataFrame:
    """Row count and distinct-row count (nulls equal) in one aggregation pass."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .agg(F.sum("copies").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                    "distinct_rows"))


def late_report_rows(reports: DataFrame, days: int = 365) -> DataFrame:
    """Reports received more than ``days`` days after the date they cover, with the whole-day lag."""
    lag_us = F.expr("timestampdiff(MICROSECOND, applies_to_date, received_at)")
    day_us = 86_400_000_000
    return (reports.filter(lag_us > F.lit(days * day_us))
            .select("record_id", "app_no", "applies_to_date", "received_at",
                    F.floor(lag_us / F.lit(day_us)).cast("int").alias("lag_days")))


def permit_in_force_rows(reports: DataFrame, apps: DataFrame, complete: bool = False) -> DataFrame:
    """Each report with the applications of its permit in force on its date.

    With ``complete``, only applications of status COMPLETE can be in force.

    A range join: applications are spread over the calendar years their
    validity covers and met by reports on ``(permit_no, year)``, so a permit
    with many applications only compares reports against applications valid
    in the same year. The years come from the application table alone (the
    small side): from the first final-action year to the last year any
    application date names. A report year outside that span is clamped to its
    end: before it, no application is in force yet; after it, only open-ended
    applications can be, and those reach the last year. The exact date test
    follows the bucket join. That is a merge join: spread over their years, the
    applications take many times the memory that Spark expects of a broadcast.
    """
    dated_apps = apps.filter(F.col("permit_no").isNotNull() & F.col("final_action_date").isNotNull())
    if complete:
        dated_apps = dated_apps.filter(is_complete("app_status"))
    bounds = dated_apps.agg(
        F.min(F.year("final_action_date")).alias("lo"),
        F.max(F.greatest(F.year("final_action_date"), F.year("expiration_date"))).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return reports.sparkSession.createDataFrame(
            [], "record_id bigint, in_force_app_no string, final_action_date timestamp_ntz")
    lo, hi = int(bounds.lo), int(bounds.hi)
    permit_of = apps.filter(F.col("permit_no").isNotNull()).select("app_no", "permit_no")
    dated = (reports.select("record_id", "app_no", "applies_to_date")
             .join(permit_of, "app_no")
             .withColumn("year", F.least(F.greatest(F.year("applies_to_date"), F.lit(lo)), F.lit(hi))))
    start_year = F.year("final_action_date")
    end_year = F.least(F.coalesce(F.year("expiration_date"), F.lit(hi)), F.lit(hi))
    spans = (dated_apps
             .select("permit_no", F.col("app_no").alias("in_force_app_no"),
                     "final_action_date", "expiration_date")
             .filter(start_year <= end_year)
             .withColumn("year", F.explode(F.sequence(start_year, end_year))))
    return (dated.join(spans.hint("merge"), ["permit_no", "year"])
            .filter((F.col("final_action_date") <= F.col("applies_to_date"))
                    & (F.col("expiration_date").isNull()
                       | (F.col("applies_to_date") <= F.col("expiration_date"))))
            .select("record_id", "in_force_app_no", "final_action_date"))


def permit_lapse_rows(apps: DataFrame) -> DataFrame:
    """Periods in which a permit had no complete application in force.

    A permit's complete applications cover [final_action_date,
    expiration_date] (null expiration: open ended). Taken in order of final
    action (then app_no), an application acted on after everything before it
    had expired opens a lapse: lapse_start = the latest earlier expiration,
    lapse_end = its own final action, lapse_days between them. The window runs
    over one permit's applications, a handful each.
    """
    open_end = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    dated = (apps.filter(F.col("permit_no").isNotNull() & F.col("final_action_date").isNotNull()
                         & is_complete("app_status"))
             .select("permit_no", "app_no", "final_action_date",
                     F.coalesce("expiration_date", open_end).alias("_until")))
    earlier = (Window.partitionBy("permit_no").orderBy("final_action_date", "app_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    covered = dated.withColumn("lapse_start", F.max("_until").over(earlier))
    return (covered.filter(F.col("lapse_start") < F.col("final_action_date"))
            .select("permit_no", "app_no", "lapse_start",
                    F.col("final_action_date").alias("lapse_end"),
                    F.datediff(F.to_date("final_action_date"), F.to_date("lapse_start")).alias("lapse_days")))


def unpermitted_use_rows(reports: DataFrame, apps: DataFrame) -> DataFrame:
    """Water-use reports dated when no application of their permit was in force.

    Reports with a value, a 'Water Use Report' name and an application that
    belongs to a permit; only complete applications are in force. The
    matched report ids come from that bucketed range join and the rest is an
    anti join on the report id.
    """
    use = reports.filter(F.col("subm_value").isNotNull()
                         & F.col("req_name").startswith("Water Use Report"))
    permits = apps.filter(F.col("permit_no").isNotNull()).select("app_no", "permit_no")
    candidates = use.join(permits, "app_no")
    matched = permit_in_force_rows(use, apps, complete=True).select("record_id").distinct()
    return (candidates.join(matched, "record_id", "left_anti")
            .select("record_id", "app_no", "permit_no", "applies_to_date", "subm_value", "tmu_code"))


def reporting_facilities_rows(reports: DataFrame, counties: DataFrame,
                              approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct reporting facilities (trimmed entity key) per county and report year.

    Reports are first reduced to distinct ``(app_no, year, facility)``
    map-side, which is small next to the reports, then spread to the
    application's distinct counties. The default counts that reduced set
    exactly (so small counts are exact); ``approximate=True`` uses a
    HyperLogLog++ sketch per group instead.
    """
    keyed = (reports.filter(F.col("entity_key").isNotNull())
             .select("app_no", F.year("applies_to_date").alias("year"),
                     F.trim("entity_key").alias("facility"))
             .distinct())
    spread = keyed.join(counties.select("app_no", "county_code").distinct(), "app_no")
    if approximate:
        return (spread.groupBy("county_code", "year")
                .agg(F.approx_count_distinct("facility", rsd).alias("facilities")))
    return (spread.select("county_code", "year", "facility").distinct()
            .groupBy("county_code", "year").agg(F.count(F.lit(1)).alias("facilities")))


# --- queries over a data folder -------------------------------------------------

def simple_vs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 pairs of simple and total reported values for the same application and date."""
    return simple_vs_total_rows(Tables(spark, data_dir).use_reports)


def top_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 applications with the largest annual allocation, ranked, with project name."""
    return top_allocations_rows(Tables(spark, data_dir).permit_apps)


def avg_use_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly-volume use per permit site."""
    t = Tables(spark, data_dir)
    return avg_use_by_site_rows(t.use_reports, t.permit_apps)


def use_vs_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly total reported use of each application against its annual allocation."""
    t = Tables(spark, data_dir)
    return use_vs_allocation_rows(t.use_reports, t.permit_apps)


def permit_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly use of each permit against the allocation in force, with the change from the previous year."""
    t = Tables(spark, data_dir)
    return permit_usage_trend_rows(t.use_reports, t.permit_apps)


def allocation_headroom_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocations in force against reported use per county and year."""
    t = Tables(spark, data_dir)
    return county_headroom_rows(permit_usage_trend_rows(t.use_reports, t.permit_apps), t.permit_counties)


def chloride_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chloride samples per reporting facility and year against the drinking-water limit."""
    return chloride_exceedance_rows(Tables(spark, data_dir).use_reports)


def permit_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a permit had no complete application in force."""
    return permit_lapse_rows(Tables(spark, data_dir).permit_apps)


def unpermitted_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water-use reports dated when no application of their permit was in force."""
    t = Tables(spark, data_dir)
    return unpermitted_use_rows(t.use_reports, t.permit_apps)


def conductance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly specific conductance per reporting facility and its change from the year before."""
    return conductance_trend_rows(Tables(spark, data_dir).use_reports)


def permit_counties_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with each county they cover and the rows carrying it."""
    t = Tables(spark, data_dir)
    return permit_counties_rows(t.permit_apps, t.permit_counties)


def facility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities per type."""
    return facility_counts_rows(Tables(spark, data_dir).facilities)


def county_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total monthly-volume use per county, largest first."""
    t = Tables(spark, data_dir)
    return county_use_rows(t.use_reports, t.permit_counties)


def efficiency_by_landuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average irrigation efficiency and field count per land-use code."""
    return efficiency_by_landuse_rows(Tables(spark, data_dir).irrigated_fields)


def total_vs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count against distinct-row count of the county table."""
    return total_vs_distinct_rows(Tables(spark, data_dir).permit_counties)


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports received more than a year after the period they cover."""
    return late_report_rows(Tables(spark, data_dir).use_reports)


def permit_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report with the applications of its permit in force on its date."""
    t = Tables(spark, data_dir)
    return permit_in_force_rows(t.use_reports, t.permit_apps)


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting facilities per county and year, counted exactly."""
    t = Tables(spark, data_dir)
    return reporting_facilities_rows(t.use_reports, t.permit_counties)


# --- reference SQL (DuckDB, tables as views under their names) -------------------

SIMPLE_VS_TOTAL_SQL = """
SELECT s.app_no, s.applies_to_date, s.subm_value AS simple_value, t.subm_value AS total_value
FROM use_reports s JOIN use_reports t
  ON s.app_no = t.app_no AND s.applies_to_date = t.applies_to_date
WHERE s.walr_type = 'SIMPLE' AND t.walr_type = 'TOTAL'
  AND s.subm_value IS NOT NULL AND t.subm_value IS NOT NULL
ORDER BY s.app_no, s.applies_to_date, simple_value, total_value, s.record_id, t.record_id
LIMIT 100
"""

TOP_ALLOCATIONS_SQL = """
SELECT app_no, annual_alloc, project_name,
       CAST(row_number() OVER (ORDER BY annual_alloc DESC, app_no) AS INTEGER) AS rank
FROM permit_apps WHERE annual_alloc IS NOT NULL
ORDER BY annual_alloc DESC, app_no LIMIT 100
"""

AVG_USE_BY_SITE_SQL = """
SELECT a.permit_no AS site_id, avg(CAST(r.subm_value AS DOUBLE)) AS avg_monthly_use,
       count(*) AS n_reports
FROM use_reports r JOIN permit_apps a ON a.app_no = r.app_no
WHERE r.tmu_code = 'MG/MONTH' AND r.subm_value IS NOT NULL AND a.permit_no IS NOT NULL
GROUP BY a.permit_no
"""

USE_VS_ALLOCATION_SQL = """
SELECT r.app_no, CAST(year(r.applies_to_date) AS INTEGER) AS year,
       CAST(sum(r.subm_value) AS DOUBLE) AS used_mg, CAST(a.annual_alloc AS DOUBLE) AS annual_alloc,
       CASE WHEN a.annual_alloc <> 0 THEN CAST(sum(r.subm_value) AS DOUBLE) / CAST(a.annual_alloc AS DOUBLE) END AS ratio
FROM use_reports r JOIN permit_apps a ON a.app_no = r.app_no
WHERE r.walr_type = 'TOTAL' AND upper(trim(r.tmu_code)) = 'MG/MONTH'
  AND r.subm_value IS NOT NULL AND a.annual_alloc IS NOT NULL
GROUP BY r.app_no, year(r.applies_to_date), a.annual_alloc
"""

PERMIT_COUNTIES_REPORT_SQL = """
SELECT c.app_no, c.county_code, a.project_name, a.permit_no, min(c.priority) AS priority,
       count(*) AS n_rows
FROM permit_apps a JOIN permit_counties c ON c.app_no = a.app_no
GROUP BY c.app_no, c.county_code, a.project_name, a.permit_no
"""

FACILITY_COUNTS_SQL = """
SELECT facinv_type, count(*) AS facility_count FROM facilities GROUP BY facinv_type
"""

COUNTY_USE_SQL = """
SELECT c.county_code, CAST(sum(r.subm_value) AS DOUBLE) AS total_use, count(*) AS n_reports
FROM use_reports r JOIN (SELECT DISTINCT app_no, county_code FROM permit_counties) c
  ON c.app_no = r.app_no
WHERE upper(trim(r.tmu_code)) = 'MG/MONTH' AND r.subm_value IS NOT NULL
GROUP BY c.county_code
"""

EFFICIENCY_BY_LANDUSE_SQL = """
SELECT upper(trim(lu_code)) AS lu_code, avg(irr_eff) AS avg_efficiency, count(*) AS n_fields
FROM irrigated_fields GROUP BY 1
"""

TOTAL_VS_DISTINCT_SQL = """
SELECT (SELECT count(*) FROM permit_counties) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT app_no, county_code, priority FROM permit_counties)) AS distinct_rows
"""

LATE_REPORT_AUDIT_SQL = """
SELECT record_id, app_no, applies_to_date, received_at,
       CAST(floor(epoch_us(received_at - applies_to_date) / 86400000000.0) AS INTEGER) AS lag_days
FROM use_reports
WHERE epoch_us(received_at) - epoch_us(applies_to_date) > 365 * CAST(86400000000 AS BIGINT)
"""

PERMIT_IN_FORCE_SQL = """
SELECT r.record_id, b.app_no AS in_force_app_no, b.final_action_date
FROM use_reports r JOIN permit_apps a ON a.app_no = r.app_no
JOIN permit_apps b ON b.permit_no = a.permit_no
WHERE b.final_action_date <= r.applies_to_date
  AND (b.expiration_date IS NULL OR r.applies_to_date <= b.expiration_date)
"""

APPROX_REPORTING_FACILITIES_SQL = """
SELECT c.county_code, CAST(year(r.applies_to_date) AS INTEGER) AS year,
       count(DISTINCT trim(r.entity_key)) AS facilities
FROM use_reports r JOIN (SELECT DISTINCT app_no, county_code FROM permit_counties) c
  ON c.app_no = r.app_no
WHERE r.entity_key IS NOT NULL
GROUP BY 1, 2
"""

PERMIT_USAGE_TREND_SQL = """
WITH latest AS (
  SELECT * FROM use_reports WHERE walr_type = 'TOTAL'
  QUALIFY row_number() OVER (PARTITION BY app_no, applies_to_date, trim(entity_key), req_name, tmu_code
                             ORDER BY received_at DESC, record_id DESC) = 1),
per_app AS (
  SELECT app_no, year(applies_to_date) AS year, sum(subm_value) AS used FROM latest
  WHERE upper(trim(tmu_code)) = 'MG/MONTH' AND subm_value IS NOT NULL
  GROUP BY 1, 2),
used AS (
  SELECT a.permit_no, u.year, CAST(sum(u.used) AS DOUBLE) AS used_mg, count(*) AS n_apps
  FROM per_app u JOIN permit_apps a ON a.app_no = u.app_no
  WHERE a.permit_no IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT u.permit_no, u.year, a.app_no, a.annual_alloc,
         row_number() OVER (PARTITION BY u.permit_no, u.year
                            ORDER BY a.final_action_date DESC, a.app_no DESC) AS rn
  FROM used u JOIN permit_apps a ON a.permit_no = u.permit_no
  WHERE upper(trim(a.app_status)) = 'COMPLETE' AND year(a.final_action_date) <= u.year
    AND (a.expiration_date IS NULL OR year(a.expiration_date) >= u.year)),
joined AS (
  SELECT u.permit_no, u.year, u.used_mg, u.n_apps, r.app_no AS in_force_app_no,
         CAST(r.annual_alloc AS DOUBLE) AS annual_alloc,
         CASE WHEN r.annual_alloc <> 0 THEN u.used_mg / CAST(r.annual_alloc AS DOUBLE) END AS ratio
  FROM used u LEFT JOIN ranked r ON r.permit_no = u.permit_no AND r.year = u.year AND r.rn = 1)
SELECT *, ratio - lag(ratio) OVER (PARTITION BY permit_no ORDER BY year) AS ratio_change,
       ratio >= 0.9 AS approaching
FROM joined
"""

CHLORIDE_EXCEEDANCE_SQL = """
SELECT trim(entity_key) AS facility, year(applies_to_date) AS year,
       count(*) AS n_samples, count(*) FILTER (WHERE CAST(subm_value AS DOUBLE) > 250) AS n_over,
       max(CAST(subm_value AS DOUBLE)) AS max_mg_l,
       count(*) FILTER (WHERE CAST(subm_value AS DOUBLE) > 250) > 0 AS exceeds
FROM use_reports
WHERE walr_type = 'SIMPLE' AND req_name LIKE '%Chloride%' AND upper(trim(tmu_code)) = 'MG/L'
  AND subm_value >= 0 AND entity_key IS NOT NULL
GROUP BY 1, 2
"""

ALLOCATION_HEADROOM_BY_COUNTY_SQL = f"""
WITH trend AS ({PERMIT_USAGE_TREND_SQL}),
primaries AS (SELECT DISTINCT app_no, county_code FROM permit_counties WHERE priority = 1)
SELECT p.county_code, t.year, count(*) AS n_permits, sum(t.annual_alloc) AS allocated_mg,
       sum(t.used_mg) AS used_mg, sum(t.annual_alloc) - sum(t.used_mg) AS headroom_mg,
       CASE WHEN sum(t.annual_alloc) <> 0 THEN sum(t.used_mg) / sum(t.annual_alloc) END AS ratio
FROM trend t JOIN primaries p ON p.app_no = t.in_force_app_no
GROUP BY 1, 2
"""

PERMIT_LAPSES_SQL = """
WITH dated AS (
  SELECT permit_no, app_no, final_action_date,
         coalesce(expiration_date, TIMESTAMP '9999-12-31') AS until
  FROM permit_apps
  WHERE permit_no IS NOT NULL AND final_action_date IS NOT NULL
    AND upper(trim(app_status)) = 'COMPLETE'),
covered AS (
  SELECT *, max(until) OVER (PARTITION BY permit_no ORDER BY final_action_date, app_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lapse_start
  FROM dated)
SELECT permit_no, app_no, lapse_start, final_action_date AS lapse_end,
       CAST(datediff('day', lapse_start, final_action_date) AS INTEGER) AS lapse_days
FROM covered WHERE lapse_start < final_action_date
"""

UNPERMITTED_USE_SQL = """
WITH use AS (SELECT * FROM use_reports
             WHERE subm_value IS NOT NULL AND starts_with(req_name, 'Water Use Report')),
c AS (SELECT u.*, a.permit_no FROM use u JOIN permit_apps a ON a.app_no = u.app_no
      WHERE a.permit_no IS NOT NULL)
SELECT c.record_id, c.app_no, c.permit_no, c.applies_to_date, c.subm_value, c.tmu_code FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM permit_apps f
  WHERE f.permit_no = c.permit_no AND upper(trim(f.app_status)) = 'COMPLETE'
    AND f.final_action_date <= c.applies_to_date
    AND (f.expiration_date IS NULL OR c.applies_to_date <= f.expiration_date))
"""

CONDUCTANCE_TREND_SQL = """
WITH yearly AS (
  SELECT trim(entity_key) AS facility, year(applies_to_date) AS year, count(*) AS n_samples,
         avg(CAST(subm_value AS DOUBLE)) AS mean_umhos, max(CAST(subm_value AS DOUBLE)) AS max_umhos
  FROM use_reports
  WHERE walr_type = 'SIMPLE' AND req_name LIKE '%Specific%' AND upper(trim(tmu_code)) = 'UMHOS/CM'
    AND subm_value >= 0 AND entity_key IS NOT NULL
  GROUP BY 1, 2)
SELECT *, mean_umhos - lag(mean_umhos) OVER (PARTITION BY facility ORDER BY year) AS change_umhos
FROM yearly
"""
