"""Stage jobs: each reads its inputs, writes its tables and marks itself done.

A run keeps all stage outputs under one folder:

    <out>/<stage>/<table>/         Parquet, one folder per table
    <out>/<stage>/_stage_complete  marker written after every table of the stage

Nothing is overwritten: a stage that has to be done again, because it was stopped
or had other parameters, goes to <out>/<stage>-2, then -3 and so on.

Later stages read earlier stages' tables back from storage, which cuts the
lineage between stages, so a lost executor never recomputes a whole chain.
`SlottingRun.run_all` runs the stages in order and skips any stage that was
completed from the same input with the same parameters, so a stopped run resumes where it was.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.config import SlottingConfig
from slotwise.operators import assignment as asg
from slotwise.operators import diagnostics as dg
from slotwise.operators import impact as im
from slotwise.operators import quality as qa
from slotwise.operators import scenarios as sn
from slotwise.operators import scoring as sc
from slotwise.sources.storage import path_exists
from slotwise.sources.tables import (
    CONTRACT,
    FILE_NAMES,
    NULLABLE,
    conform,
    read_entity,
    read_proposals,
    read_raw_entities,
    table_path,
)


class ValidationFailed(RuntimeError):
    """At least one data-contract rule failed; the violation table was written."""


@dataclass
class StageResult:
    stage: str
    status: str
    tables: tuple[str, ...]


class SlottingRun:
    """One analysis run of a warehouse folder, writing stage tables under `out_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        out_dir: str,
        config: SlottingConfig = SlottingConfig(),
        plan_id: str | None = None,
        plans_dir: str | None = None,
    ):
        self.spark = spark
        self.warehouse_dir = warehouse_dir
        self.out_dir = out_dir
        self.config = config
        self.plan_id = plan_id
        self.plans_dir = plans_dir or warehouse_dir  # the folder that holds layout_proposals
        self.results: list[StageResult] = []
        self._folders: dict[str, str] = {}

    # -- storage helpers -----------------------------------------------------
    def stage_dir(self, stage: str) -> str:
        """The stage's folder in this run: one completed with the same parameters, else a new one."""
        if stage not in self._folders:
            folders = (os.path.join(self.out_dir, stage if n == 1 else f"{stage}-{n}") for n in count(1))
            self._folders[stage] = next(f for f in folders if not path_exists(self.spark, f) or self._is_usable(stage, f))
        return self._folders[stage]

    def table_dir(self, stage: str, table: str) -> str:
        return os.path.join(self.stage_dir(stage), table)

    def write(self, stage: str, table: str, df: DataFrame) -> None:
        df.write.parquet(self.table_dir(stage, table))

    def read(self, stage: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.table_dir(stage, table))

    def is_complete(self, stage: str) -> bool:
        return path_exists(self.spark, self.table_dir(stage, "_stage_complete/_SUCCESS"))

    @cached_property
    def _input_state(self) -> str:
        """A digest of the warehouse's files, by path, size and time of change."""
        tables = [table_path(self.warehouse_dir, name) for name in FILE_NAMES.values()]
        paths = [p for p in (*tables, table_path(self.plans_dir, "layout_proposals")) if path_exists(self.spark, p)]
        if not paths:
            return "no tables"
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        return f"{state[0]} files, {state[1]}"

    def _measures_own_assignment(self) -> bool:
        return self.plan_id is None and any(r.stage == "assignment" for r in self.results)

    def _parameters(self, stage: str) -> DataFrame:
        """What a stage's tables follow from, as (section, name, value) rows, written beside them."""
        from dataclasses import asdict

        rows = []
        for section in ("diagnostics", "scoring", "assignment", "impact"):
            for name, value in asdict(getattr(self.config, section)).items():
                rows.append((section, name, str(value)))
        for lens in self.config.lenses:
            rows.append(("lenses", lens.name, str(asdict(lens))))
        rows.append(("run", "plan_id", str(self.plan_id)))
        rows.append(("input", self.warehouse_dir, self._input_state))
        if stage == "impact":
            own = self._measures_own_assignment()
            rows.append(("run", "plan_source", os.path.basename(self.stage_dir("assignment")) if own else "layout_proposals"))
        return self.spark.createDataFrame(rows, "section string, name string, value string")

    def _complete(self, stage: str, tables: tuple[str, ...], status: str) -> None:
        self.write(stage, "_parameters", self._parameters(stage).coalesce(1))
        marker = self.spark.createDataFrame(
            [(stage, status, ",".join(tables), dt.datetime.now(dt.timezone.utc).isoformat())],
            "stage string, status string, tables string, completed_at string",
        )
        marker.coalesce(1).write.json(self.table_dir(stage, "_stage_complete"))
        self.results.append(StageResult(stage, status, tables))

    def _is_usable(self, stage: str, folder: str) -> bool:
        """Whether a stage's folder is complete and was written from this run's input with its parameters."""
        if not path_exists(self.spark, os.path.join(folder, "_stage_complete/_SUCCESS")):
            return False
        stored = self.spark.read.parquet(os.path.join(folder, "_parameters"))
        return sorted(map(tuple, stored.collect())) == sorted(map(tuple, self._parameters(stage).collect()))

    def _resume(self, stage: str) -> bool:
        if any(r.stage == stage for r in self.results):
            return True
        self._folders.pop(stage, None)  # an attempt of this run that failed keeps its folder
        if self.is_complete(stage):
            row = self.spark.read.json(self.table_dir(stage, "_stage_complete")).first()
            tables = tuple(t for t in (row["tables"] or "").split(",") if t)
            self.results.append(StageResult(stage, "resumed", tables))
            return True
        return False

    def _raw(self) -> dict[str, DataFrame | None]:
        return read_raw_entities(self.spark, self.warehouse_dir)

    def _entity(self, name: str) -> DataFrame:
        return read_entity(self.spark, self.warehouse_dir, name)

    # -- stages ----------------------------------------------------------------
    def validation(self, stop_on_failure: bool = True) -> DataFrame:
        """Check every contract rule, write the violation table, and the typed
        tables only when nothing failed."""
        stage = "validation"
        if not self._resume(stage):
            # A value that does not read as its declared type is a null, and counts as one.
            typed = {
                entity: df and conform(df, entity).drop(*{c for c, _ in CONTRACT[entity]}.difference(df.columns))
                for entity, df in self._raw().items()
            }
            required = NULLABLE | {"orders": frozenset()}
            violations = qa.warehouse_violations(self.spark, typed, required).select(
                "entity",
                "rule",
                "column_name",
                F.lit("error").alias("severity"),
                "violations",
                (F.col("violations") == 0).alias("passed"),
            )
            self.write(stage, "violations", violations)
            failed = self.read(stage, "violations").filter(~F.col("passed")).limit(1).count() > 0
            tables: tuple[str, ...] = ("violations",)
            if not failed:
                for entity, df in typed.items():
                    self.write(stage, entity, df)
                tables += tuple(typed)
            if failed and stop_on_failure:  # not complete: a rerun checks again
                raise ValidationFailed(f"contract rules failed; see {self.table_dir(stage, 'violations')}")
            self._complete(stage, tables, "failed_checks" if failed else "passed")
        elif stop_on_failure and self.read(stage, "violations").filter(~F.col("passed")).limit(1).count():
            raise ValidationFailed(f"contract rules failed; see {self.table_dir(stage, 'violations')}")
        return self.read(stage, "violations")

    def features(self) -> DataFrame:
        """Feature tables; contract findings are written but do not stop the stage."""
        stage = "features"
        if not self._resume(stage):
            from slotwise.plans.stages import SlottingPlan
            from slotwise.sources.tables import read_warehouse

            plan = SlottingPlan(read_warehouse(self.spark, self.warehouse_dir), self.config)
            self.write(stage, "contract_findings", qa.warehouse_violations(self.spark, self._raw()))
            self.write(stage, "sku_features", plan.sku_features)
            self.write(stage, "location_utilization", plan.location_utilization)
            self.write(stage, "zone_utilization", plan.zone_utilization)
            self.write(stage, "placement", plan.placement)
            self._complete(
                stage, ("contract_findings", "sku_features", "location_utilization", "zone_utilization", "placement"), "done"
            )
        return self.read(stage, "sku_features")

    def diagnostics(self) -> DataFrame:
        stage = "diagnostics"
        if not self._resume(stage):
            self.features()
            cfg = self.config.diagnostics
            feats = self.read("features", "sku_features")
            placement = self.read("features", "placement")
            placed = dg.placed_features(feats, dg.sku_placement_summary(placement))
            self.write(stage, "diagnostic_thresholds", dg.diagnostic_thresholds(placed, cfg))
            thresholds = self.read(stage, "diagnostic_thresholds")
            self.write(stage, "sku_diagnostics", dg.sku_diagnostics(placed, thresholds, cfg))
            self.write(
                stage,
                "location_diagnostics",
                dg.location_diagnostics(self.read("features", "location_utilization"), placement, feats, cfg),
            )
            self.write(
                stage,
                "zone_diagnostics",
                dg.zone_diagnostics(self.read("features", "zone_utilization"), placement, feats, cfg),
            )
            self.write(stage, "category_diagnostics", dg.category_diagnostics(placement, feats, cfg))
            self.write(
                stage,
                "diagnostic_summary",
                dg.diagnostic_summary(
                    self.read(stage, "sku_diagnostics"),
                    self.read(stage, "location_diagnostics"),
                    self.read(stage, "zone_diagnostics"),
                    self.read(stage, "category_diagnostics"),
                ),
            )
            self._complete(
                stage,
                (
                    "diagnostic_thresholds",
                    "sku_diagnostics",
                    "location_diagnostics",
                    "zone_diagnostics",
                    "category_diagnostics",
                    "diagnostic_summary",
                ),
                "done",
            )
        return self.read(stage, "diagnostic_summary")

    def scoring(self) -> DataFrame:
        stage = "scoring"
        if not self._resume(stage):
            self.diagnostics()
            cfg = self.config.scoring
            sku_diag = self.read("diagnostics", "sku_diagnostics")
            skus = sc.sku_scores(sku_diag, self.read("diagnostics", "diagnostic_thresholds"), cfg)
            zone = sc.zone_pressure_scores(self.read("diagnostics", "zone_diagnostics"), cfg)
            self.write(stage, "opportunity_scores", sc.opportunity_scores(skus, zone))
            scores = self.read(stage, "opportunity_scores")
            self.write(stage, "priority_queue", sc.priority_queue(scores, cfg))
            self.write(stage, "scoring_summary", sc.scoring_summary(scores, self.read(stage, "priority_queue")))
            self._complete(stage, ("opportunity_scores", "priority_queue", "scoring_summary"), "done")
        return self.read(stage, "priority_queue")

    def scenarios(self) -> DataFrame:
        stage = "scenarios"
        if not self._resume(stage):
            self.scoring()
            lenses = self.config.lenses
            self.write(
                stage, "scenario_comparison", sn.scenario_comparison(self.read("scoring", "opportunity_scores"), lenses)
            )
            comparison = self.read(stage, "scenario_comparison")
            self.write(stage, "scenario_action_mix", sn.scenario_action_mix(comparison))
            self.write(stage, "scenario_summary", sn.scenario_summary(comparison, lenses))
            self._complete(stage, ("scenario_comparison", "scenario_action_mix", "scenario_summary"), "done")
        return self.read(stage, "scenario_summary")

    def assignment(self) -> DataFrame:
        stage = "assignment"
        if not self._resume(stage):
            self.scenarios()
            cfg = self.config.assignment
            candidates = asg.candidate_skus(self.read("scoring", "priority_queue"), cfg)
            self.write(stage, "candidate_skus", candidates)
            candidates = self.read(stage, "candidate_skus")
            if candidates.limit(1).count() == 0:
                raise asg.AssignmentError("no candidate SKUs in the review queue")
            zones = self._entity("zones")
            slots = asg.zone_slots(zones, self.read("diagnostics", "zone_diagnostics"), cfg)
            context = asg.candidate_context(
                candidates,
                self._entity("skus"),
                self.read("diagnostics", "sku_diagnostics"),
                asg.best_scenario_score(self.read("scenarios", "scenario_comparison")),
            )
            self.write(stage, "assignment_cost_matrix", asg.assignment_cost_matrix(context, slots, zones, cfg))
            costs = self.read(stage, "assignment_cost_matrix")
            self.write(stage, "assignments", asg.assign_greedy(costs, candidates))
            self.write(stage, "assignment_summary", asg.assignment_summary(self.read(stage, "assignments"), costs))
            self._complete(stage, ("candidate_skus", "assignment_cost_matrix", "assignments", "assignment_summary"), "done")
        return self.read(stage, "assignments")

    def _moves(self) -> DataFrame:
        """The layout plan to measure: this run's own assignment where it made one, unless a plan is named."""
        if self._measures_own_assignment():
            return self.read("assignment", "assignments").withColumn("plan_id", F.lit("assignment"))
        return im.select_plan(read_proposals(self.spark, self.plans_dir), self.plan_id)

    def impact(self) -> DataFrame:
        """Measure a layout plan against the order history.

        A plan id with no proposal rows yields the current-layout figures only;
        the plan metrics of the report are then null.
        """
        stage = "impact"
        if not self._resume(stage):
            cfg = self.config.impact
            lines = self._entity("order_lines")
            zones = self._entity("zones")
            primary = im.sku_primary_zone(self._entity("inventory"), self._entity("locations"), zones)
            self.write(stage, "sku_primary_zone", primary)
            primary = self.read(stage, "sku_primary_zone")
            plan_rows = self._moves()
            targets = im.sku_target_zone(plan_rows, zones)
            # Without a plan nothing moves, and so nothing is saved.
            unplanned = "drop" if plan_rows.limit(1).count() else "stay"
            lookup = im.sku_distance_lookup(primary, targets, unplanned)
            self.write(stage, "order_travel", im.order_travel(lines, lookup, cfg))
            travel = self.read(stage, "order_travel")
            self.write(stage, "travel_summary", im.travel_summary(travel))
            self.write(stage, "zone_workload", im.zone_workload(im.sku_picks(lines), primary, targets, unplanned))
            workload = self.read(stage, "zone_workload")
            self.write(stage, "workload_balance", im.workload_balance(workload))
            headed = im.travel_with_headers(travel, self._entity("orders"))
            self.write(stage, "throughput_by_channel", im.throughput(headed, ["channel"], cfg))
            self.write(stage, "top_improved_orders", im.top_improved_orders(travel, cfg.top_orders))
            overall = im.throughput(headed.withColumn("_all", F.lit(1)), ["_all"], cfg).filter(F.col("recommended"))
            present = plan_rows.agg((F.count(F.lit(1)) > 0).alias("_has_plan"))
            report = im.impact_report(
                self.read(stage, "travel_summary"), self.read(stage, "workload_balance"), overall, present
            )
            self.write(stage, "impact_report", report)
            self._complete(
                stage,
                (
                    "sku_primary_zone",
                    "order_travel",
                    "travel_summary",
                    "zone_workload",
                    "workload_balance",
                    "throughput_by_channel",
                    "top_improved_orders",
                    "impact_report",
                ),
                "done",
            )
        return self.read(stage, "impact_report")

    def run_all(self, stop_on_invalid: bool = False) -> DataFrame:
        """Run every stage in order, resuming after the last completed one.

        With `stop_on_invalid` a failed contract check ends the run after the
        violation table is written; otherwise findings are recorded and the
        analysis continues on the data as given.
        """
        self.validation(stop_on_failure=stop_on_invalid)
        self.features()
        self.diagnostics()
        self.scoring()
        self.scenarios()
        self.assignment()
        self.impact()
        return self.status()

    def status(self) -> DataFrame:
        """One row per stage handled in this run: status and tables written."""
        rows = [(i + 1, r.stage, r.status, list(r.tables)) for i, r in enumerate(self.results)]
        return self.spark.createDataFrame(rows, "step int, stage string, status string, tables array<string>")
