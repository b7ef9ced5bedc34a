"""Loading staged tables into the final tables under their keys and text limits.

``CONSTRAINTS`` declares, for every final table, the key that its rows may not share, the
table that must hold what a row refers to, and the longest texts. Parents are loaded
before their children, so a row is also refused when its parent was.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import reduce
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.operators.extracts import facility_group_rows, in_scope_apps
from wellspring.plans.refresh import REFRESH_TABLES, extract_rows
from wellspring.session import cut_lineage, output_path
from wellspring.sources.tables import Tables

log = logging.getLogger(__name__)


class Constraints(NamedTuple):
    """What the rows of a table must keep to: ``limits`` are UTF-8 bytes by column, spaces included."""

    limits: Mapping[str, int] = {}
    key: str | None = None
    parent: str | None = None
    link: str = "app_no"


CONSTRAINTS = {
    "permit_info": Constraints(
        {"app_no": 15, "permit_no": 70, "project_name": 128, "permit_duration": 26, "acres_served": 26,
         "landuse_code": 5, "fee_category": 26}, key="app_no"),
    "water_use": Constraints(
        {"app_no": 15, "data_value_units": 15, "req_name": 100, "report_type": 10, "site_id": 20}, parent="permit_info"),
    "monitoring": Constraints(
        {"app_no": 15, "site_id": 20, "data_type": 50, "data_value_units": 50, "report_type": 10}, parent="permit_info"),
    "facilities": Constraints(
        {"app_no": 20, "fac_name": 100, "facility_status": 1, "facinv_type": 10}, parent="permit_info"),
    "app_landuse": Constraints({"app_no": 20, "landuse_code": 5}, parent="permit_info"),
    "app_counties": Constraints({"app_no": 15}, parent="permit_info"),
    "app_type": Constraints({"app_no": 15, "fee_category": 26}, parent="permit_info"),
    "allocation": Constraints({"app_no": 26}, parent="permit_info"),
    "irrigated_acres": Constraints(
        {"app_no": 15, "landuse_code": 5, "crop_name": 26, "irr_type": 50}, parent="permit_info"),
    "groups": Constraints(
        {"app_no": 15, "permit_no": 15, "name": 128, "process_text": 26, "comments": 100, "active_flag": 2},
        parent="permit_info"),
    "members": Constraints(parent="groups", link="facgrp_id"),
}


def load_order(constraints: Mapping[str, Constraints]) -> list[str]:
    """Tables with each parent before its children; a circle of parents raises."""
    return list(TopologicalSorter({name: [c.parent] if c.parent else [] for name, c in constraints.items()}).static_order())


def refusal(rows: DataFrame, constraints: Constraints, parent: DataFrame | None) -> DataFrame:
    """``rows`` with ``reason``: the first constraint that a row breaks, null if it breaks none.

    In this order: ``duplicate_key`` (all rows that share a key), ``too_long``, ``missing_parent``.
    """
    def too_long() -> Column:
        return reduce(lambda a, b: a | b, [F.octet_length(c) > limit for c, limit in constraints.limits.items()], F.lit(False))

    reason = F.when(too_long(), "too_long")
    columns = rows.columns
    if constraints.key:
        rows = rows.withColumn("_sharing", F.count("*").over(Window.partitionBy(constraints.key)))
        reason = F.when(F.col("_sharing") > 1, "duplicate_key").otherwise(reason)
    if parent is not None:
        held = parent.select(F.col(constraints.link).alias("_held")).distinct()
        rows = rows.join(held, rows[constraints.link] == held["_held"], "left")
        reason = F.coalesce(reason, F.when(F.col("_held").isNull(), "missing_parent"))
    return rows.select(*columns, reason.alias("reason"))


def load_constrained(spark: SparkSession, staged: Mapping[str, DataFrame], out_dir: str,
                     constraints: Mapping[str, Constraints] = CONSTRAINTS) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Write the staged tables under ``out_dir``, a folder each, and return their accepted and their refused rows.

    One pass over a table writes both: ``outcome=accepted`` is the final table,
    ``outcome=refused`` the quarantine, whose rows keep their ``reason``.
    """
    accepted, refused = {}, {}
    for name in load_order(constraints):
        parent = accepted.get(constraints[name].parent)
        checked = (refusal(staged[name], constraints[name], parent)
                   .withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("refused")))
        checked.write.partitionBy("outcome").parquet(f"{out_dir}/{name}")
        # A stated schema, since a table without rows has no files.
        written = spark.read.schema(checked.schema).parquet(f"{out_dir}/{name}")
        accepted[name] = written.filter(F.col("outcome") == "accepted").select(*staged[name].columns)
        refused[name] = written.filter(F.col("outcome") == "refused").drop("outcome")
    return accepted, refused


def staged_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All extracts of a data folder, with the facility groups and their members.

    Members carry the application of their group.
    """
    t = Tables(spark, data_dir)
    scope = cut_lineage(in_scope_apps(t.permit_apps, t.permit_counties, t.permit_land_uses))
    staged = {name: extract_rows(t, build, inputs, scope) for name, build, inputs, _ in REFRESH_TABLES}
    groups = facility_group_rows(t.facility_groups, scope, t.permit_counties, t.permit_land_uses)
    owners = groups.groupBy("facgrp_id").agg(F.min("app_no").alias("app_no"))
    members = t.group_members.join(owners, "facgrp_id").select("facinv_id", "facgrp_id", "seq_no", "app_no")
    return staged | {"groups": groups, "members": members}


def constrained_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staged table into its final table; how many rows of each application were refused, and why."""
    _, refused = load_constrained(spark, staged_tables(spark, data_dir),
                                  output_path(spark, "constrained_loads", uuid.uuid4().hex))
    return reduce(DataFrame.unionByName, [
        rows.groupBy("app_no", "reason").agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("table"), "app_no", "reason", "n_rows") for name, rows in refused.items()])
