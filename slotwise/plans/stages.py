"""The stage graph of one slotting analysis, built lazily.

`SlottingPlan` wires the operators together for one warehouse: every
property is a lazy DataFrame built once and shared by the later stages, so
a query asks for the table it needs and Catalyst plans only that part.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import SlottingConfig
from slotwise.functions.stats import exact_quantiles
from slotwise.operators import assignment as asg
from slotwise.operators import diagnostics as dg
from slotwise.operators import features as fe
from slotwise.operators import scenarios as sn
from slotwise.operators import scoring as sc
from slotwise.session import ensure_checkpoint_dir
from slotwise.sources.tables import Warehouse, read_warehouse


class SlottingPlan:
    """Lazy stage outputs of one warehouse under one configuration."""

    def __init__(self, warehouse: Warehouse, config: SlottingConfig = SlottingConfig()):
        self.wh = warehouse
        self.config = config

    @classmethod
    def from_path(cls, spark: SparkSession, warehouse_dir: str, config: SlottingConfig = SlottingConfig()):
        return cls(read_warehouse(spark, warehouse_dir), config)

    # -- features ---------------------------------------------------------
    @cached_property
    def sku_demand(self) -> DataFrame:
        return fe.sku_demand(self.wh.order_lines)

    @cached_property
    def sku_footprint(self) -> DataFrame:
        return fe.sku_footprint(self.wh.inventory)

    @cached_property
    def location_utilization(self) -> DataFrame:
        return fe.location_utilization(self.wh.locations, self.wh.inventory)

    @cached_property
    def zone_utilization(self) -> DataFrame:
        return fe.zone_utilization(self.wh.zones, self.location_utilization)

    @cached_property
    def placement(self) -> DataFrame:
        return fe.placement(self.wh.inventory, self.wh.locations, self.wh.zones)

    @cached_property
    def feature_base(self) -> DataFrame:
        """A row per SKU that all later stages read, so it is written once."""
        stock_rows = self.placement.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_stock_rows"))
        placed = self.sku_placement_summary.join(stock_rows, "sku_id")
        base = fe.feature_base(self.wh.skus, self.sku_demand, self.sku_footprint, placed)
        ensure_checkpoint_dir(base.sparkSession)
        return base.checkpoint()

    @cached_property
    def sku_quantiles(self) -> DataFrame:
        """All quantiles over SKUs that later stages need, from one pass."""
        cfg = self.config.diagnostics
        wanted = dg.threshold_quantiles(cfg, "_d", "_x")
        wanted = {c: wanted[c] | fe.ALIGNMENT_QUANTILES[c] for c in wanted} | {"_stocked": {"_low_stocked": cfg.low_demand_quantile}}
        return exact_quantiles(self.feature_base.withColumn("_stocked", F.col("_d")), wanted, {"_stocked": "_stock_rows"})

    @cached_property
    def aligned_features(self) -> DataFrame:
        return fe.with_alignment(self.feature_base, self.sku_quantiles)

    @cached_property
    def alignment_score(self) -> DataFrame:
        return fe.alignment_score(self.aligned_features)

    @cached_property
    def sku_features(self) -> DataFrame:
        return fe.sku_features(self.aligned_features)

    # -- diagnostics ------------------------------------------------------
    @cached_property
    def sku_placement_summary(self) -> DataFrame:
        return dg.sku_placement_summary(self.placement)

    @cached_property
    def placed_features(self) -> DataFrame:
        return dg.placed_features(self.feature_base.withColumn("total_demand", F.col("_d")))

    @cached_property
    def diagnostic_thresholds(self) -> DataFrame:
        return dg.diagnostic_thresholds(self.placed_features, self.config.diagnostics, quantiles=self.sku_quantiles)

    @cached_property
    def sku_diagnostics(self) -> DataFrame:
        return dg.sku_diagnostics(self.placed_features, self.diagnostic_thresholds, self.config.diagnostics)

    @cached_property
    def location_diagnostics(self) -> DataFrame:
        return dg.location_diagnostics(
            self.location_utilization, self.placement, self.sku_features, self.config.diagnostics
        )

    @cached_property
    def zone_diagnostics(self) -> DataFrame:
        return dg.zone_diagnostics(
            self.zone_utilization, self.placement, self.sku_features, self.config.diagnostics, self.sku_quantiles
        )

    @cached_property
    def category_diagnostics(self) -> DataFrame:
        return dg.category_diagnostics(self.placement, self.sku_features, self.config.diagnostics)

    @cached_property
    def diagnostic_summary(self) -> DataFrame:
        return dg.diagnostic_summary(
            self.sku_diagnostics, self.location_diagnostics, self.zone_diagnostics, self.category_diagnostics
        )

    # -- scoring ----------------------------------------------------------
    @cached_property
    def far_fast_mover_scores(self) -> DataFrame:
        return sc.far_fast_mover_scores(self.sku_diagnostics, self.diagnostic_thresholds, self.config.scoring)

    @cached_property
    def slow_mover_scores(self) -> DataFrame:
        return sc.slow_mover_scores(self.sku_diagnostics, self.config.scoring)

    @cached_property
    def zone_pressure_scores(self) -> DataFrame:
        return sc.zone_pressure_scores(self.zone_diagnostics, self.config.scoring)

    @cached_property
    def findings(self) -> DataFrame:
        """All scored findings, without the global rank that only `opportunity_scores` needs."""
        sku_scores = sc.sku_scores(self.sku_diagnostics, self.diagnostic_thresholds, self.config.scoring)
        return sku_scores.unionByName(self.zone_pressure_scores)

    @cached_property
    def opportunity_scores(self) -> DataFrame:
        return sc.opportunity_scores(self.findings)

    @cached_property
    def priority_queue(self) -> DataFrame:
        return sc.priority_queue(self.findings, self.config.scoring)

    @cached_property
    def scoring_summary(self) -> DataFrame:
        return sc.scoring_summary(self.findings, self.priority_queue)

    # -- scenarios --------------------------------------------------------
    @cached_property
    def scenario_comparison(self) -> DataFrame:
        return sn.scenario_comparison(self.findings, self.config.lenses)

    @cached_property
    def scenario_action_mix(self) -> DataFrame:
        return sn.scenario_action_mix(self.scenario_comparison)

    @cached_property
    def scenario_summary(self) -> DataFrame:
        return sn.scenario_summary(self.scenario_comparison, self.config.lenses)

    # -- assignment -------------------------------------------------------
    @cached_property
    def candidate_skus(self) -> DataFrame:
        return asg.candidate_skus(self.priority_queue, self.config.assignment)

    @cached_property
    def best_scenario_score(self) -> DataFrame:
        return asg.best_scenario_score(self.scenario_comparison)

    @cached_property
    def candidate_context(self) -> DataFrame:
        return asg.candidate_context(self.candidate_skus, self.wh.skus, self.sku_diagnostics, self.best_scenario_score)

    @cached_property
    def zone_slots(self) -> DataFrame:
        return asg.zone_slots(self.wh.zones, self.zone_diagnostics, self.config.assignment)

    @cached_property
    def assignment_cost_matrix(self) -> DataFrame:
        return asg.assignment_cost_matrix(self.candidate_context, self.zone_slots, self.wh.zones, self.config.assignment)

    @cached_property
    def assign_greedy(self) -> DataFrame:
        return asg.assign_greedy(self.assignment_cost_matrix, self.candidate_skus)

    @cached_property
    def assign_optimal(self) -> DataFrame:
        return asg.assign_optimal(self.assignment_cost_matrix, self.config.assignment)

    @cached_property
    def lens_cost_matrix(self) -> DataFrame:
        return asg.lens_cost_matrix(
            self.scenario_comparison, self.wh.skus, self.sku_diagnostics, self.zone_slots, self.wh.zones,
            self.config.assignment,
        )

    @cached_property
    def assign_optimal_per_lens(self) -> DataFrame:
        """One optimal assignment per lens over that lens's own top SKUs."""
        return asg.assign_optimal_grouped(self.lens_cost_matrix, "scenario", self.config.assignment)

    @cached_property
    def assign_greedy_per_lens(self) -> DataFrame:
        """One greedy assignment per lens over that lens's own top SKUs, all lenses in the same rounds."""
        return asg.assign_greedy_grouped(self.lens_cost_matrix, "scenario")

    @cached_property
    def assignment_summary(self) -> DataFrame:
        return asg.assignment_summary(self.assign_greedy, self.assignment_cost_matrix)
