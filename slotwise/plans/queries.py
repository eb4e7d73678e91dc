"""Named analyses over a warehouse folder.

Each function takes a SparkSession and the folder holding the warehouse
tables (`<table>.parquet` per table) and returns a lazy DataFrame. They are
thin compositions of the stage operators; the stage graph is in
`slotwise.plans.stages`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import ImpactConfig
from slotwise.operators import affinity as af
from slotwise.operators import assignment as asg
from slotwise.operators import diagnostics as dg
from slotwise.operators import features as fe
from slotwise.operators import impact as im
from slotwise.operators import kpis as kp
from slotwise.operators import quality as qa
from slotwise.operators import scoring as sc
from slotwise.operators import stock as st
from slotwise.operators.quarantine import quarantine_warehouse
from slotwise.plans.stages import SlottingPlan
from slotwise.session import scratch_path
from slotwise.sources.tables import read_entity, read_proposals, read_raw, read_raw_entities, write_tables

WAREHOUSE_TABLES = (
    "skus",
    "zones",
    "locations",
    "inventory",
    "outbound_orders",
    "order_lines",
    "layout_proposals",
    "inventory_uploads",
)


def _plan(spark: SparkSession, warehouse_dir: str) -> SlottingPlan:
    return SlottingPlan.from_path(spark, warehouse_dir)


def _raw_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    return read_raw_entities(spark, warehouse_dir)


# -- features ----------------------------------------------------------------


def sku_demand(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).sku_demand


def sku_footprint(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).sku_footprint


def location_utilization(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).location_utilization


def zone_utilization(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).zone_utilization


def placement(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).placement


def alignment_score(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).alignment_score


def sku_features(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).sku_features


def approx_distinct_orders_per_sku(spark, warehouse_dir, relative_sd: float = 0.01):
    """Distinct orders per SKU from HyperLogLog sketches, with exact demand."""
    lines = read_entity(spark, warehouse_dir, "order_lines")
    return (
        lines.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_demand"),
            F.hll_sketch_estimate(fe.order_sketch(relative_sd)).cast("bigint").alias("approx_order_count"),
        )
    )


# -- diagnostics ---------------------------------------------------------------


def sku_placement_summary(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).sku_placement_summary


def diagnostic_thresholds(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).diagnostic_thresholds


def approx_diagnostic_thresholds(spark, warehouse_dir):
    p = _plan(spark, warehouse_dir)
    return dg.diagnostic_thresholds(p.placed_features, p.config.diagnostics, approximate=True)


def sku_diagnostics(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).sku_diagnostics


def high_demand_poor_placement(spark, warehouse_dir):
    return dg.high_demand_poor_placement(_plan(spark, warehouse_dir).sku_diagnostics)


def location_diagnostics(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).location_diagnostics


def zone_diagnostics(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).zone_diagnostics


def category_diagnostics(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).category_diagnostics


def diagnostic_summary(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).diagnostic_summary


# -- scoring and scenarios -------------------------------------------------------


def far_fast_mover_scores(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).far_fast_mover_scores


def slow_mover_scores(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).slow_mover_scores


def zone_pressure_scores(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).zone_pressure_scores


def opportunity_scores(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).opportunity_scores


def priority_queue(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).priority_queue


def review_queue_changes(spark, warehouse_dir, since: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)):
    """What the order lines loaded since a moment have changed in the review queue."""
    now = _plan(spark, warehouse_dir)
    earlier_lines = now.wh.order_lines.filter(F.col("loaded_at") < F.lit(since))
    before = SlottingPlan(replace(now.wh, order_lines=earlier_lines), now.config)
    return sc.queue_changes(before.priority_queue, now.priority_queue)


def scoring_summary(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).scoring_summary


def scenario_comparison(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).scenario_comparison


def scenario_action_mix(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).scenario_action_mix


def scenario_summary(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).scenario_summary


# -- assignment ------------------------------------------------------------------


def candidate_skus(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).candidate_skus


def best_scenario_score(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).best_scenario_score


def candidate_context(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).candidate_context


def zone_slots(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).zone_slots


def assignment_cost_matrix(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).assignment_cost_matrix


def assign_greedy(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).assign_greedy


def assign_optimal(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).assign_optimal


def assign_optimal_per_lens(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).assign_optimal_per_lens


def assign_greedy_per_lens(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).assign_greedy_per_lens


def assignment_summary(spark, warehouse_dir):
    return _plan(spark, warehouse_dir).assignment_summary


def assignments_per_zone(spark, warehouse_dir):
    return asg.assignments_per_zone(read_proposals(spark, warehouse_dir))


# -- layout impact -----------------------------------------------------------------


class _Impact:
    """Shared lookups of the impact queries for one warehouse and plan."""

    def __init__(self, spark: SparkSession, warehouse_dir: str, plan_id: str | None = None, config=ImpactConfig()):
        self.spark = spark
        self.lines = read_entity(spark, warehouse_dir, "order_lines")
        self.orders = read_entity(spark, warehouse_dir, "orders")
        self.zones = read_entity(spark, warehouse_dir, "zones")
        self.proposals = read_proposals(spark, warehouse_dir)
        self.config = config
        self.primary = im.sku_primary_zone(
            read_entity(spark, warehouse_dir, "inventory"), read_entity(spark, warehouse_dir, "locations"), self.zones
        )
        self.targets_all = im.sku_target_zone(self.proposals, self.zones)
        self.plan_rows = im.select_plan(self.proposals, plan_id)
        self.targets = im.sku_target_zone(self.plan_rows, self.zones)

    def travel(self, unplanned: str = "drop", with_unplaced: bool = False) -> DataFrame:
        lookup = im.sku_distance_lookup(self.primary, self.targets, unplanned)
        return im.order_travel(self.lines, lookup, self.config, with_unplaced)

    def workload(self) -> DataFrame:
        return im.zone_workload(im.sku_picks(self.lines), self.primary, self.targets, "drop")


def sku_primary_zone(spark, warehouse_dir):
    return _Impact(spark, warehouse_dir).primary


def sku_target_zone(spark, warehouse_dir):
    return _Impact(spark, warehouse_dir).targets_all


def order_travel(spark, warehouse_dir, plan_id: str | None = None):
    return _Impact(spark, warehouse_dir, plan_id).travel("drop")


def order_travel_keep_unplanned(spark, warehouse_dir, plan_id: str | None = None):
    t = _Impact(spark, warehouse_dir, plan_id).travel("stay", with_unplaced=True)
    return t


def travel_summary(spark, warehouse_dir, plan_id: str | None = None):
    return im.travel_summary(_Impact(spark, warehouse_dir, plan_id).travel("drop"))


def travel_current_only(spark, warehouse_dir):
    ctx = _Impact(spark, warehouse_dir)
    return im.travel_current_only(ctx.lines, ctx.primary)


def unplaced_order_lines(spark, warehouse_dir):
    ctx = _Impact(spark, warehouse_dir)
    return im.unplaced_order_lines(ctx.lines, ctx.primary)


def zone_workload(spark, warehouse_dir, plan_id: str | None = None):
    return _Impact(spark, warehouse_dir, plan_id).workload()


def workload_gini(spark, warehouse_dir):
    ctx = _Impact(spark, warehouse_dir)
    plans = ctx.proposals.select("plan_id").distinct()
    all_plans = im.zone_workload_all_plans(im.sku_picks(ctx.lines), ctx.primary, ctx.targets_all, plans, "drop")
    gini = im.workload_gini(all_plans)
    # A plan whose zones show no picks on either side still gets a row.
    return plans.join(gini, "plan_id", "left").select(
        "plan_id",
        F.coalesce(F.col("zone_count"), F.lit(0)).cast("bigint").alias("zone_count"),
        F.coalesce(F.col("gini_current"), F.lit(0.0)).alias("gini_current"),
        F.coalesce(F.col("gini_optimized"), F.lit(0.0)).alias("gini_optimized"),
    )


def workload_balance(spark, warehouse_dir, plan_id: str | None = None):
    return im.workload_balance(_Impact(spark, warehouse_dir, plan_id).workload())


def throughput_by_channel(spark, warehouse_dir, plan_id: str | None = None):
    ctx = _Impact(spark, warehouse_dir, plan_id)
    joined = im.travel_with_headers(ctx.travel("drop"), ctx.orders)
    return im.throughput(joined, ["channel"], ctx.config)


def throughput_by_channel_travel_baseline(spark, warehouse_dir, plan_id: str | None = None):
    """Orders per shift per channel, with current time from real travel and real line counts."""
    ctx = _Impact(spark, warehouse_dir, plan_id)
    joined = im.travel_with_headers(ctx.travel("drop"), ctx.orders)
    return im.throughput(joined, ["channel"], ctx.config, baseline="travel")


def throughput_by_month(spark, warehouse_dir, plan_id: str | None = None):
    ctx = _Impact(spark, warehouse_dir, plan_id)
    joined = im.travel_with_headers(ctx.travel("drop"), ctx.orders).withColumn(
        "order_month", F.trunc("order_date", "month")
    )
    return im.throughput(joined, ["order_month"], ctx.config)


def top_improved_orders(spark, warehouse_dir, plan_id: str | None = None, n: int = 100):
    return im.top_improved_orders(_Impact(spark, warehouse_dir, plan_id).travel("drop"), n)


def impact_report(spark, warehouse_dir, plan_id: str | None = None):
    ctx = _Impact(spark, warehouse_dir, plan_id)
    travel = ctx.travel("drop")
    headed = im.travel_with_headers(travel, ctx.orders)
    overall = im.throughput(headed.withColumn("_all", F.lit(1)), ["_all"], ctx.config).filter(F.col("recommended"))
    present = ctx.plan_rows.agg((F.count(F.lit(1)) > 0).alias("_has_plan"))
    return im.impact_report(im.travel_summary(travel), im.workload_balance(ctx.workload()), overall, present)


def travel_by_plan(spark, warehouse_dir, unplanned: str = "drop"):
    """Every plan side by side on travel saved over the whole order history.

    Under ``unplanned="drop"`` lines of SKUs a plan leaves alone add 0 after the
    plan (an untouched order saves its whole current distance); under ``"stay"``
    they keep their current distance (an untouched order saves nothing).
    """
    ctx = _Impact(spark, warehouse_dir)
    return im.travel_by_plan(ctx.lines, ctx.primary, ctx.targets_all, ctx.proposals.select("plan_id").distinct(), unplanned, ctx.config)


def travel_by_plan_keep_unplanned(spark, warehouse_dir):
    """Every plan side by side when SKUs a plan leaves alone keep their current zone."""
    return travel_by_plan(spark, warehouse_dir, unplanned="stay")


def plan_move_savings(spark, warehouse_dir):
    """Which moves of each layout plan are worth making."""
    ctx = _Impact(spark, warehouse_dir)
    wh = _plan(spark, warehouse_dir).wh
    return im.plan_move_savings(ctx.lines, wh.inventory, wh.locations, ctx.primary, ctx.targets_all, ctx.config)


# -- validation ----------------------------------------------------------------------


def required_columns_check(spark, warehouse_dir):
    return qa.required_columns(spark, _raw_tables(spark, warehouse_dir))


def not_null_check(spark, warehouse_dir):
    return qa.not_null_counts(spark, _raw_tables(spark, warehouse_dir))


def unique_key_check(spark, warehouse_dir):
    return qa.unique_keys(spark, _raw_tables(spark, warehouse_dir))


def range_check(spark, warehouse_dir):
    return qa.range_violations(spark, _raw_tables(spark, warehouse_dir))


def rotation_domain_check(spark, warehouse_dir):
    return qa.rotation_domain(read_raw(spark, warehouse_dir, "skus"))


def foreign_key_check(spark, warehouse_dir):
    return qa.foreign_keys(spark, _raw_tables(spark, warehouse_dir))


def type_coercion_check(spark, warehouse_dir):
    return qa.type_coercion(read_raw(spark, warehouse_dir, "inventory_uploads"))


def warehouse_violations(spark, warehouse_dir):
    return qa.warehouse_violations(spark, _raw_tables(spark, warehouse_dir))


def validation_summary(spark, warehouse_dir):
    return qa.validation_summary(warehouse_violations(spark, warehouse_dir))


def stock_upload_audit(spark, warehouse_dir, out_path: str | None = None):
    """Audit the raw stock uploads, write the audit table to the new folder `out_path`, and return it."""
    path = out_path or scratch_path(spark, "upload-audit")
    audit = qa.stock_upload_audit(read_raw(spark, warehouse_dir, "inventory_uploads"), read_raw(spark, warehouse_dir, "skus"))
    audit.write.parquet(path)
    return spark.read.parquet(path)


def stage_output_profile(spark, warehouse_dir, names: tuple[str, ...] = WAREHOUSE_TABLES):
    return qa.table_profile(spark, warehouse_dir, list(names))


# -- KPIs --------------------------------------------------------------------------------


def warehouse_kpis(spark, warehouse_dir):
    p = _plan(spark, warehouse_dir)
    return kp.warehouse_kpis(p.wh.skus, p.wh.zones, p.wh.locations, p.location_utilization)


def top_utilized_locations(spark, warehouse_dir, n: int = 25):
    return kp.top_utilized_locations(_plan(spark, warehouse_dir).location_utilization, n)


def zone_capacity_alerts(spark, warehouse_dir):
    return kp.zone_capacity_alerts(_plan(spark, warehouse_dir).zone_utilization)


def finding_counts(spark, warehouse_dir):
    p = _plan(spark, warehouse_dir)
    return kp.finding_counts(p.sku_diagnostics, p.zone_diagnostics)


def queue_kpis(spark, warehouse_dir):
    return kp.queue_kpis(_plan(spark, warehouse_dir).priority_queue)


# -- stock against demand ------------------------------------------------------------------


def stock_cover(spark, warehouse_dir):
    wh = _plan(spark, warehouse_dir).wh
    orders = read_entity(spark, warehouse_dir, "orders")
    return st.stock_cover(wh.skus, wh.inventory, orders, wh.order_lines)


def zone_capacity_headroom(spark, warehouse_dir):
    p = _plan(spark, warehouse_dir)
    return st.zone_capacity_headroom(p.wh.zones, p.location_utilization)


def zone_resizing(spark, warehouse_dir):
    """Which zones should grow or shrink to hold their stock at a healthy level of use."""
    return st.zone_resizing(zone_capacity_headroom(spark, warehouse_dir))


def order_fill_rate(spark, warehouse_dir):
    """How much of each order today's stock would serve if all orders came again."""
    wh = _plan(spark, warehouse_dir).wh
    return st.order_fill_rate(wh.orders, wh.order_lines, wh.inventory)


def ordered_together_stored_apart(spark, warehouse_dir, min_orders: int = 2):
    """Pairs of SKUs that orders hold together, and whether their stock is in different zones."""
    wh = _plan(spark, warehouse_dir).wh
    primary = im.sku_primary_zone(wh.inventory, wh.locations, wh.zones)
    return af.ordered_together(wh.order_lines, wh.orders, primary, min_orders)


def layout_plan_space_check(spark, warehouse_dir):
    """Whether the stock that each layout plan moves fits into its new zones."""
    wh = _plan(spark, warehouse_dir).wh
    return st.plan_space_check(wh.layout_proposals, wh.inventory, wh.locations, wh.zones)


def rotation_class_review(spark, warehouse_dir):
    p = _plan(spark, warehouse_dir)
    return st.rotation_class_review(p.wh.skus, p.sku_demand)


# -- stage jobs ----------------------------------------------------------------------------


def _run(spark, warehouse_dir, name: str, out_dir: str | None = None, plan_id: str | None = None, plans_dir: str | None = None):
    from slotwise.plans.jobs import SlottingRun
    return SlottingRun(spark, warehouse_dir, out_dir or scratch_path(spark, name), plan_id=plan_id, plans_dir=plans_dir)


def load_and_validate_warehouse(spark, warehouse_dir, out_dir: str | None = None, stop_on_failure: bool = False):
    """Violation table of the full contract; typed tables are written only when all rules pass."""
    return _run(spark, warehouse_dir, "validation", out_dir).validation(stop_on_failure=stop_on_failure)


def warehouse_quarantine_job(spark, warehouse_dir, out_dir: str | None = None):
    """A clean copy of the warehouse that passes strict loading, and the rows that broke a rule beside it."""
    return quarantine_warehouse(spark, _raw_tables(spark, warehouse_dir), out_dir or scratch_path(spark, "quarantine"))


def feature_build_job(spark, warehouse_dir, out_dir: str | None = None):
    return _run(spark, warehouse_dir, "features", out_dir).features()


def diagnostics_job(spark, warehouse_dir, out_dir: str | None = None):
    return _run(spark, warehouse_dir, "diagnostics", out_dir).diagnostics()


def scoring_job(spark, warehouse_dir, out_dir: str | None = None):
    return _run(spark, warehouse_dir, "scoring", out_dir).scoring()


def scenario_job(spark, warehouse_dir, out_dir: str | None = None):
    return _run(spark, warehouse_dir, "scenarios", out_dir).scenarios()


def assignment_job(spark, warehouse_dir, out_dir: str | None = None):
    return _run(spark, warehouse_dir, "assignment", out_dir).assignment()


def layout_impact_job(spark, warehouse_dir, out_dir: str | None = None, plan_id: str | None = None, plans_dir: str | None = None):
    """Measure a layout plan of the warehouse, or of another folder `plans_dir` that holds layout_proposals."""
    return _run(spark, warehouse_dir, "impact", out_dir, plan_id, plans_dir).impact()


def slotting_full_run(spark, warehouse_dir, out_dir: str | None = None, plan_id: str | None = None):
    """All stages in order, then the impact report of the run's own assignment.

    Rerunning with the same `out_dir` resumes after the last completed stage.
    """
    run = _run(spark, warehouse_dir, "full-run", out_dir, plan_id)
    run.run_all()
    return run.impact()


# -- synthetic data -------------------------------------------------------------------------


def synthetic_storage_layout(
    spark,
    warehouse_dir,
    n_zones: int | None = None,
    locations_per_zone: int = 20,
    seed: int = 42,
    out_dir: str | None = None,
):
    """Generate and write zones and their locations, ten times as many zones as given unless
    `n_zones` says otherwise; returns the zones with their location counts. `out_dir` must be new."""
    from slotwise.operators.generate import GenerationConfig, generate_locations, generate_zones
    from slotwise.sources.tables import table_path

    if n_zones is None:
        n_zones = 10 * read_raw(spark, warehouse_dir, "zones").count()
    out = out_dir or scratch_path(spark, "layout")
    zones = generate_zones(spark, n_zones)
    zones.write.parquet(table_path(out, "zones"))
    cfg = GenerationConfig(seed=seed, locations_per_zone=locations_per_zone)
    generate_locations(zones, cfg).write.parquet(table_path(out, "locations"))
    return spark.read.parquet(table_path(out, "zones")).withColumn("location_count", F.lit(locations_per_zone).cast("bigint"))


def synthetic_warehouse_generation(
    spark,
    warehouse_dir,
    out_dir: str | None = None,
    seed: int = 42,
    n_zones: int | None = None,
    locations_per_zone: int | None = None,
    skus: int | None = None,
    orders: int | None = None,
):
    """Generate a warehouse, write it, and profile it: rows per table and contract rules
    failed (a sound generator fails none).

    It has the given warehouse's zones, or `n_zones` generated ones; every size that
    is left out is that of the given warehouse. `out_dir` must be new.
    """
    from slotwise.operators.generate import GenerationConfig, generate_warehouse, generate_zones
    from slotwise.sources.tables import table_path

    def rows(table: str) -> int:
        return read_raw(spark, warehouse_dir, table).count()

    zones = generate_zones(spark, n_zones) if n_zones else read_entity(spark, warehouse_dir, "zones")
    cfg = GenerationConfig(
        seed=seed,
        skus=skus or max(rows("skus"), 1),
        locations_per_zone=locations_per_zone or max(rows("locations") // max(zones.count(), 1), 1),
        orders=orders or max(rows("outbound_orders"), 1),
    )
    out = out_dir or scratch_path(spark, "synthetic")
    for name, df in generate_warehouse(spark, zones, cfg).items():
        df.write.parquet(table_path(out, name))
    profile = qa.table_profile(spark, out, list(WAREHOUSE_TABLES[:6]))
    entity_of = F.when(F.col("table_name") == "outbound_orders", F.lit("orders")).otherwise(F.col("table_name"))
    summary = validation_summary(spark, out)
    return (
        profile.withColumn("entity", entity_of)
        .join(summary, "entity", "left")
        .select("table_name", "row_count", "column_count", "failed_rules", "total_violations")
    )
