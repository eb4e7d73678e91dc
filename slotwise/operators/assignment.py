"""Assignment stage: candidate SKUs, zone slots, costs and solvers.

The cost table stays long, one row per (SKU, slot). Two solvers:

* `assign_greedy` reproduces the sequential rule "cheapest free pair first"
  exactly, as distributed rounds. Slots of one zone cost the same for a SKU,
  so the problem is solved per zone with a capacity. Each round accepts every
  pair that the sequential rule is certain to accept, wherever it stands in
  the overall order. Only the question whether SKUs are left reaches the driver.
* `assign_optimal` solves minimum total cost with the Hungarian method in
  NumPy, one bounded problem per group, through `applyInPandas`; many groups
  (one per lens, site, ...) run in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.config import AssignmentConfig
from slotwise.functions.expressions import clip, round_half_even
from slotwise.functions.ranking import top_n_rows
from slotwise.session import ensure_checkpoint_dir, ship_package
from slotwise.sources.tables import sku_master


class AssignmentError(ValueError):
    """The assignment problem cannot be solved as posed."""


def candidate_skus(queue: DataFrame, config: AssignmentConfig = AssignmentConfig()) -> DataFrame:
    """The top SKUs of the review queue, each SKU once at its best row."""
    best = (
        queue.filter(F.col("entity_type") == "sku")
        .groupBy("entity_id")
        .agg(
            F.min(
                F.struct(
                    (-F.col("opportunity_score")).alias("neg_score"),
                    F.col("queue_position").alias("queue_position"),
                    F.col("candidate_action").alias("candidate_action"),
                )
            ).alias("_b")
        )
        .select(
            F.col("entity_id").alias("sku_id"),
            F.col("_b.candidate_action").alias("candidate_action"),
            (-F.col("_b.neg_score")).alias("opportunity_score"),
            F.col("_b.queue_position").alias("queue_position"),
        )
    )
    top = top_n_rows(
        best,
        [F.col("opportunity_score").desc(), F.col("queue_position").asc(), F.col("sku_id").asc()],
        config.candidate_count,
        "_r",
    )
    return top.select("sku_id", "candidate_action", "opportunity_score", "queue_position")


def best_scenario_score(comparison: DataFrame) -> DataFrame:
    """Highest lens-weighted score per SKU over all lenses."""
    return (
        comparison.filter(F.col("entity_type") == "sku")
        .groupBy(F.col("entity_id").alias("sku_id"))
        .agg(F.max(F.coalesce(F.col("scenario_weighted_score"), F.lit(0.0))).alias("best_scenario_score"))
    )


def candidate_context(
    candidates: DataFrame, skus: DataFrame, sku_diag: DataFrame, best_scores: DataFrame
) -> DataFrame:
    """Candidates with rotation, demand and the scenario score the cost model uses."""
    master = sku_master(skus).select("sku_id", "rotation_class", "avg_daily_demand")
    return (
        candidates.join(master, "sku_id", "left")
        .join(sku_diag.select("sku_id", "total_demand"), "sku_id", "left")
        .join(best_scores, "sku_id", "left")
        .select(
            "sku_id",
            "rotation_class",
            F.coalesce(F.col("total_demand").cast("double"), F.col("avg_daily_demand")).alias("demand"),
            "opportunity_score",
            F.coalesce(F.col("best_scenario_score"), F.col("opportunity_score")).alias("scenario_score"),
        )
    )


def zone_slots(zones: DataFrame, zone_diag: DataFrame, config: AssignmentConfig = AssignmentConfig()) -> DataFrame:
    """Open slots per zone: ceil(max(1 - pressure, min share) x max slots), at least one."""
    pressure = clip(F.coalesce(F.col("avg_utilization_pct"), F.lit(0.0)) / 100.0, 0.0, 1.0)
    k = F.ceil(F.greatest(F.lit(1.0) - F.col("pressure"), F.lit(config.min_open_share)) * config.max_slots_per_zone)
    return (
        zones.select("zone_id")
        .join(zone_diag.select("zone_id", "avg_utilization_pct"), "zone_id", "left")
        .withColumn("pressure", pressure)
        .withColumn("slot_number", F.explode(F.sequence(F.lit(1), k.cast("int"))))
        .select(
            "zone_id",
            F.col("slot_number").cast("bigint").alias("slot_number"),
            F.concat_ws("-", F.col("zone_id"), F.col("slot_number").cast("string")).alias("target_zone_slot"),
            "pressure",
        )
    )


def assignment_cost_matrix(
    context: DataFrame, slots: DataFrame, zones: DataFrame, config: AssignmentConfig = AssignmentConfig()
) -> DataFrame:
    """Cost of each candidate SKU in each open slot.

    z is the zone's mean of min-max-scaled distance and priority (a constant
    scale is 0); d and s are demand and scenario score over the candidates'
    maxima. Both sides are small and bounded by configuration (candidate
    count; zones x slots per zone), so the cross product is cheap. Evaluation
    fails when either side is empty.
    """
    zstats = zones.agg(
        F.min("distance_to_dispatch").alias("_dmin"),
        F.max("distance_to_dispatch").alias("_dmax"),
        F.min(F.col("priority_level").cast("double")).alias("_pmin"),
        F.max(F.col("priority_level").cast("double")).alias("_pmax"),
    )

    def scaled(v, lo, hi):
        return F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise((v - F.col(lo)) / (F.col(hi) - F.col(lo)))

    zone_access = (
        zones.crossJoin(F.broadcast(zstats))
        .select(
            "zone_id",
            (
                (
                    scaled(F.coalesce(F.col("distance_to_dispatch"), F.lit(0.0)), "_dmin", "_dmax")
                    + scaled(F.coalesce(F.col("priority_level").cast("double"), F.lit(0.0)), "_pmin", "_pmax")
                )
                / 2.0
            ).alias("_z"),
        )
    )
    slot_side = slots.join(F.broadcast(zone_access), "zone_id")
    cstats = context.agg(
        F.max(F.coalesce(F.col("demand"), F.lit(0.0))).alias("_dm"),
        F.max(F.coalesce(F.col("scenario_score"), F.lit(0.0))).alias("_sm"),
        F.count(F.lit(1)).alias("_nc"),
    )
    guard = cstats.crossJoin(slots.agg(F.count(F.lit(1)).alias("_ns"))).select(
        "_dm",
        "_sm",
        F.when(
            (F.col("_nc") == 0) | (F.col("_ns") == 0),
            F.raise_error(F.lit("assignment needs at least one candidate SKU and one open slot")),
        )
        .otherwise(F.lit(True))
        .alias("_ok"),
    )

    def to_max(v, m):
        return F.when(F.col(m) <= 0, F.lit(0.0)).otherwise(clip(F.coalesce(v, F.lit(0.0)) / F.col(m), 0.0, 1.0))

    d = to_max(F.col("demand"), "_dm")
    s = to_max(F.col("scenario_score"), "_sm")
    z = F.col("_z")
    cost = (
        F.lit(config.demand_access_weight) * d * z
        + F.lit(config.slow_mover_access_weight) * (F.lit(1.0) - d) * (F.lit(1.0) - z)
        + F.lit(config.pressure_weight) * F.col("pressure")
        + F.lit(config.opportunity_weight) * (F.lit(1.0) - F.col("opportunity_score") / 100.0)
        + F.lit(config.scenario_weight) * (F.lit(1.0) - s)
    )
    return (
        context.crossJoin(F.broadcast(guard))
        .filter(F.col("_ok"))
        .crossJoin(F.broadcast(slot_side))
        .select(
            "sku_id",
            F.col("zone_id").alias("target_zone_id"),
            "target_zone_slot",
            round_half_even(cost, 6).alias("assignment_cost"),
        )
    )


# ---------------------------------------------------------------------------
# Greedy solver


def _slot_numbers(costs: DataFrame) -> DataFrame:
    """Slots of each problem with their number (the slot name's suffix) and position in the zone.

    A zone fills its slots in slot-number order, so the j-th SKU accepted
    into a zone takes the slot at position j.
    """
    slots = costs.select(
        "_problem",
        "target_zone_id",
        "target_zone_slot",
        F.coalesce(
            F.regexp_extract("target_zone_slot", r"-(\d+)$", 1).try_cast("bigint"), F.lit(0)
        ).alias("slot_number"),
    ).distinct()
    # Slots per zone are bounded by configuration, so a window per zone is small.
    w = Window.partitionBy("_problem", "target_zone_id").orderBy("slot_number", "target_zone_slot")
    return slots.withColumn("_pos", F.row_number().over(w))


def greedy_rounds(pairs: DataFrame) -> tuple[DataFrame, int]:
    """The pairs that the sequential rule accepts, and the number of rounds it took to find them.

    `pairs` has _problem, sku_id, _group, cost and _left, the number of places in the
    group. Each round looks at every open SKU's cheapest open pair and accepts it if

    * the group has a place for it even if all open pairs before it in the group were accepted, or
    * no group is filled by cheapest pairs that come before it, so all of them get their wish.

    In both cases the sequential rule finds SKU and place free when it comes to the
    pair. The second case alone closes a group a round, so there are at most as
    many rounds as groups; the first settles distant parts of the problem at once.
    """
    of_sku = Window.partitionBy("_problem", "sku_id")
    of_group = Window.partitionBy("_problem", "_group")
    in_turn = of_group.orderBy("cost", "sku_id")
    key = F.struct("cost", "sku_id", "_group")
    accepted, rounds = None, 0
    while True:
        ranked = (
            pairs.withColumn("_best", F.row_number().over(of_sku.orderBy("cost", "_group")) == 1)
            .withColumn("_place", F.row_number().over(in_turn))
            .withColumn("_wishes", F.count_if("_best").over(in_turn))
        )
        filled = ranked.filter("_best AND _wishes = _left").groupBy("_problem").agg(F.min(key).alias("_cut"))
        settled = (F.col("_place") <= F.col("_left")) | F.col("_cut").isNull() | (key <= F.col("_cut"))
        judged = (
            ranked.join(filled, "_problem", "left")
            .withColumn("_taken", F.col("_best") & settled)
            .withColumn("_placed", F.max("_taken").over(of_sku))
            .withColumn("_left", F.col("_left") - F.count_if("_taken").over(of_group))
            .select(*pairs.columns, "_taken", "_placed")
            .checkpoint()
        )
        rounds += 1
        taken = judged.filter("_taken").select("_problem", "sku_id", "_group", "cost")
        accepted = taken if accepted is None else accepted.unionByName(taken)
        pairs = judged.filter("NOT _placed AND _left > 0").select(*pairs.columns)
        if pairs.isEmpty():
            return accepted, rounds


def assign_greedy_grouped(costs: DataFrame, problem_col: str) -> DataFrame:
    """Greedy assignment of many independent problems at once, one per value of `problem_col`.

    Within each problem, pairs are taken in order of (cost, sku_id, zone_id,
    slot_number) and accepted while both the SKU and the slot are free, the
    sequential rule exactly. All problems advance together in rounds
    (`greedy_rounds`). Raises `AssignmentError` when a problem has fewer slots than SKUs.
    """
    ensure_checkpoint_dir(costs.sparkSession)
    # One checkpoint keeps every round from recomputing the stages above the costs.
    costs = costs.select(
        F.col(problem_col).cast("string").alias("_problem"),
        "sku_id",
        "target_zone_id",
        "target_zone_slot",
        "assignment_cost",
    ).checkpoint()
    slots = _slot_numbers(costs)
    per_zone = costs.groupBy("_problem", "sku_id", "target_zone_id").agg(
        F.min("assignment_cost").alias("cost"), F.max("assignment_cost").alias("_most")
    )
    if per_zone.filter("cost < _most").isEmpty():
        slots = slots.withColumn("_group", F.col("target_zone_id"))
        pairs = per_zone.select("_problem", "sku_id", F.col("target_zone_id").alias("_group"), "cost")
    else:
        # Slots of a zone differ in cost: every slot is its own group of one, named so that
        # names sort by zone and slot number (slot 2 before slot 10).
        number = F.lpad(F.col("slot_number").cast("string"), 19, "0")
        slots = slots.withColumn("_group", F.concat_ws("\0", "target_zone_id", number, "target_zone_slot")).withColumn("_pos", F.lit(1))
        pairs = costs.join(slots, ["_problem", "target_zone_id", "target_zone_slot"]).select(
            "_problem", "sku_id", "_group", F.col("assignment_cost").alias("cost")
        )
    places = slots.groupBy("_problem", "_group").agg(F.count(F.lit(1)).alias("_left"))
    asked = costs.groupBy("_problem").agg(F.count_distinct("sku_id").alias("_skus"))
    short = places.groupBy("_problem").agg(F.sum("_left").alias("_slots")).join(asked, "_problem").filter("_slots < _skus").first()
    if short:
        raise AssignmentError(f"{short['_slots']} slots cannot hold {short['_skus']} SKUs in problem {short['_problem']!r}")

    accepted, _ = greedy_rounds(pairs.join(places, ["_problem", "_group"]))
    # A group's places go to its SKUs in the order in which the sequential rule accepts them.
    in_group = Window.partitionBy("_problem", "_group").orderBy("cost", "sku_id")
    in_problem = Window.partitionBy("_problem").orderBy("cost", "sku_id", "_group")
    return (
        accepted.withColumn("_pos", F.row_number().over(in_group))
        .join(slots, ["_problem", "_group", "_pos"])
        .select(
            F.col("_problem").alias(problem_col),
            F.row_number().over(in_problem).cast("bigint").alias("assignment_rank"),
            "sku_id",
            "target_zone_id",
            "target_zone_slot",
            F.col("cost").alias("assignment_cost"),
            F.lit("greedy").alias("solver_method"),
        )
    )


def assign_greedy(costs: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Cheapest free (SKU, slot) pair first, exactly as the sequential rule.

    Pairs are taken in order of (cost, sku_id, zone_id, slot_number).
    Raises `AssignmentError` when slots are fewer than SKUs.
    """
    out = assign_greedy_grouped(costs.withColumn("_one", F.lit("all")), "_one").drop("_one")
    if candidates is not None:
        out = out.join(candidates.select("sku_id", "opportunity_score", "candidate_action"), "sku_id", "left")
    else:
        out = out.withColumn("opportunity_score", F.lit(None).cast("double")).withColumn(
            "candidate_action", F.lit(None).cast("string")
        )
    return out.select(
        "assignment_rank",
        "sku_id",
        "target_zone_id",
        "target_zone_slot",
        "assignment_cost",
        "opportunity_score",
        "candidate_action",
        "solver_method",
    )


# ---------------------------------------------------------------------------
# Optimal solver


def hungarian(cost: np.ndarray) -> np.ndarray:
    """Minimum-cost assignment of every row to a distinct column (rows <= columns).

    Shortest augmenting paths with row and column potentials (Kuhn 1955;
    Jonker and Volgenant 1987), O(rows^2 x columns). Returns the column of
    each row.
    """
    n, m = cost.shape
    if n > m:
        raise AssignmentError(f"{m} slots cannot hold {n} SKUs")
    inf = float("inf")
    u = np.zeros(n + 1)
    v = np.zeros(m + 1)
    match = np.zeros(m + 1, dtype=int)  # match[col] = row (1-based), 0 = free
    way = np.zeros(m + 1, dtype=int)
    for i in range(1, n + 1):
        match[0] = i
        j0 = 0
        minv = np.full(m + 1, inf)
        done = np.zeros(m + 1, dtype=bool)
        while True:
            done[j0] = True
            i0 = match[j0]
            free = ~done[1:]
            cur = cost[i0 - 1, :] - u[i0] - v[1:]
            better = free & (cur < minv[1:])
            idx = np.nonzero(better)[0] + 1
            minv[idx] = cur[idx - 1]
            way[idx] = j0
            cand = np.where(free, minv[1:], inf)
            j1 = int(np.argmin(cand)) + 1
            delta = cand[j1 - 1]
            u[match[done]] += delta
            v[done] -= delta
            minv[1:][free] -= delta
            j0 = j1
            if match[j0] == 0:
                break
        while j0:
            j1 = way[j0]
            match[j0] = match[j1]
            j0 = j1
    col_of_row = np.full(n, -1, dtype=int)
    for j in range(1, m + 1):
        if match[j]:
            col_of_row[match[j] - 1] = j - 1
    return col_of_row


OPTIMAL_SCHEMA = (
    "problem string, assignment_rank long, sku_id string, target_zone_id string, "
    "target_zone_slot string, assignment_cost double"
)


def _solve_group():
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        problem = pdf["problem"].iloc[0]
        skus = sorted(pdf["sku_id"].unique())
        slots_df = pdf[["target_zone_slot", "target_zone_id"]].drop_duplicates("target_zone_slot")
        slots_df = slots_df.sort_values("target_zone_slot")
        slot_names = list(slots_df["target_zone_slot"])
        if len(slot_names) < len(skus):
            raise AssignmentError(f"{len(slot_names)} slots cannot hold {len(skus)} SKUs")
        s_idx = {s: i for i, s in enumerate(skus)}
        t_idx = {t: j for j, t in enumerate(slot_names)}
        big = float(pdf["assignment_cost"].abs().max() or 0.0) * 1e6 + 1e6  # absent pairs
        matrix = np.full((len(skus), len(slot_names)), big)
        matrix[pdf["sku_id"].map(s_idx).to_numpy(), pdf["target_zone_slot"].map(t_idx).to_numpy()] = pdf[
            "assignment_cost"
        ].to_numpy(dtype=float)
        cols = hungarian(matrix)
        zone_of = dict(zip(slots_df["target_zone_slot"], slots_df["target_zone_id"]))
        return pd.DataFrame(
            {
                "problem": problem,
                "assignment_rank": np.arange(1, len(skus) + 1, dtype="int64"),
                "sku_id": skus,
                "target_zone_id": [zone_of[slot_names[c]] for c in cols],
                "target_zone_slot": [slot_names[c] for c in cols],
                "assignment_cost": [matrix[i, c] for i, c in enumerate(cols)],
            }
        )

    return solve


def assign_optimal_grouped(
    costs: DataFrame, problem_col: str, config: AssignmentConfig = AssignmentConfig()
) -> DataFrame:
    """Minimum-total-cost assignment for every problem in `problem_col`, in parallel.

    With n SKUs some best assignment only uses each SKU's n cheapest slots, for at
    most n - 1 of them can be taken by others. Spark keeps those, so a task solves
    n SKUs against n x n slots at most, however many slots there are.
    """
    ship_package(costs.sparkSession)
    prepared = costs.select(
        F.col(problem_col).cast("string").alias("problem"),
        "sku_id",
        "target_zone_id",
        "target_zone_slot",
        "assignment_cost",
    )
    sizes = prepared.groupBy("problem").agg(F.count_distinct("sku_id").alias("_skus"))
    cheapest = Window.partitionBy("problem", "sku_id").orderBy("assignment_cost", "target_zone_slot")
    near = (
        prepared.join(sizes, "problem")
        .withColumn("_at", F.row_number().over(cheapest))
        .filter(F.col("_at") <= F.col("_skus"))
        .drop("_at", "_skus")
    )
    solved = near.groupBy("problem").applyInPandas(_solve_group(), OPTIMAL_SCHEMA)
    return solved.withColumnRenamed("problem", problem_col).withColumn("solver_method", F.lit("optimal"))


def assign_optimal(costs: DataFrame, config: AssignmentConfig = AssignmentConfig()) -> DataFrame:
    """Minimum-total-cost assignment of one cost table; ranks follow sku_id."""
    solved = assign_optimal_grouped(costs.withColumn("_problem", F.lit("all")), "_problem", config)
    return solved.select(
        "assignment_rank", "sku_id", "target_zone_id", "target_zone_slot", "assignment_cost", "solver_method"
    )


def assignment_summary(assignments: DataFrame, costs: DataFrame) -> DataFrame:
    """Size, cost and method of an assignment run, one row."""
    a = assignments.agg(
        F.count_distinct("sku_id").cast("bigint").alias("assigned_skus"),
        F.count_distinct("target_zone_id").cast("bigint").alias("zones_used"),
        round_half_even(F.sum("assignment_cost"), 6).alias("total_cost"),
        round_half_even(F.avg("assignment_cost"), 6).alias("mean_cost"),
        F.min("solver_method").alias("solver_method"),
    )
    c = costs.agg(
        F.count(F.lit(1)).cast("bigint").alias("cost_rows"),
        F.count_distinct("target_zone_slot").cast("bigint").alias("candidate_slots"),
    )
    return a.crossJoin(c).select(
        "assigned_skus", "cost_rows", "candidate_slots", "zones_used", "total_cost", "mean_cost", "solver_method"
    )


def first_moves(proposals: DataFrame) -> DataFrame:
    """Each (plan, SKU)'s first proposed move among rows with a target zone."""
    return (
        proposals.filter(F.col("target_zone_id").isNotNull())
        .groupBy("plan_id", "sku_id")
        .agg(F.min(F.struct("assignment_rank", "target_zone_id")).alias("_f"))
        .select(
            "plan_id",
            "sku_id",
            F.col("_f.target_zone_id").alias("target_zone_id"),
            F.col("_f.assignment_rank").alias("assignment_rank"),
        )
    )


def assignments_per_zone(proposals: DataFrame) -> DataFrame:
    """How many SKUs each target zone receives per plan (first move per SKU)."""
    return (
        first_moves(proposals)
        .groupBy("plan_id", "target_zone_id")
        .agg(F.count_distinct("sku_id").cast("bigint").alias("sku_count"))
    )


def lens_cost_matrix(
    comparison: DataFrame,
    skus: DataFrame,
    sku_diag: DataFrame,
    slots: DataFrame,
    zones: DataFrame,
    config: AssignmentConfig = AssignmentConfig(),
) -> DataFrame:
    """SKU x slot costs for every lens, each over that lens's own candidate SKUs.

    A lens's candidates are its best-ranked distinct SKUs (at most the
    candidate count); its scenario score is the SKU's weighted score in that
    lens. Demand and score are scaled by the maxima within the lens, so every
    lens is an independent problem keyed by `scenario`.
    """
    per_sku = (
        comparison.filter(F.col("entity_type") == "sku")
        .groupBy("scenario", F.col("entity_id").alias("sku_id"))
        .agg(
            F.min(
                F.struct(
                    "scenario_rank",
                    F.col("scenario_weighted_score").alias("w"),
                    F.col("opportunity_score").alias("o"),
                )
            ).alias("_b")
        )
    )
    # Lenses keep a bounded top N, so a window per lens is small.
    w = Window.partitionBy("scenario").orderBy(F.col("_b.scenario_rank"), F.col("sku_id"))
    cands = (
        per_sku.withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") <= config.candidate_count)
        .select("scenario", "sku_id", F.col("_b.w").alias("scenario_score"), F.col("_b.o").alias("opportunity_score"))
    )
    master = sku_master(skus).select("sku_id", "avg_daily_demand")
    context = (
        cands.join(master, "sku_id", "left")
        .join(sku_diag.select("sku_id", "total_demand"), "sku_id", "left")
        .withColumn("demand", F.coalesce(F.col("total_demand").cast("double"), F.col("avg_daily_demand")))
    )
    lens_max = Window.partitionBy("scenario")
    context = context.withColumn("_dm", F.max(F.coalesce(F.col("demand"), F.lit(0.0))).over(lens_max)).withColumn(
        "_sm", F.max(F.coalesce(F.col("scenario_score"), F.lit(0.0))).over(lens_max)
    )
    zstats = zones.agg(
        F.min("distance_to_dispatch").alias("_dmin"),
        F.max("distance_to_dispatch").alias("_dmax"),
        F.min(F.col("priority_level").cast("double")).alias("_pmin"),
        F.max(F.col("priority_level").cast("double")).alias("_pmax"),
    )

    def scaled(v, lo, hi):
        return F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise((v - F.col(lo)) / (F.col(hi) - F.col(lo)))

    zone_access = zones.crossJoin(F.broadcast(zstats)).select(
        "zone_id",
        (
            (
                scaled(F.coalesce(F.col("distance_to_dispatch"), F.lit(0.0)), "_dmin", "_dmax")
                + scaled(F.coalesce(F.col("priority_level").cast("double"), F.lit(0.0)), "_pmin", "_pmax")
            )
            / 2.0
        ).alias("_z"),
    )
    slot_side = slots.join(F.broadcast(zone_access), "zone_id")

    def to_max(v, m):
        return F.when(F.col(m) <= 0, F.lit(0.0)).otherwise(clip(F.coalesce(v, F.lit(0.0)) / F.col(m), 0.0, 1.0))

    d = to_max(F.col("demand"), "_dm")
    s = to_max(F.col("scenario_score"), "_sm")
    z = F.col("_z")
    cost = (
        F.lit(config.demand_access_weight) * d * z
        + F.lit(config.slow_mover_access_weight) * (F.lit(1.0) - d) * (F.lit(1.0) - z)
        + F.lit(config.pressure_weight) * F.col("pressure")
        + F.lit(config.opportunity_weight) * (F.lit(1.0) - F.col("opportunity_score") / 100.0)
        + F.lit(config.scenario_weight) * (F.lit(1.0) - s)
    )
    return context.crossJoin(F.broadcast(slot_side)).select(
        "scenario",
        "sku_id",
        F.col("zone_id").alias("target_zone_id"),
        "target_zone_slot",
        round_half_even(cost, 6).alias("assignment_cost"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements for the assignment stage, on the scenario CTEs. The
# greedy statement is the sequential rule itself, one accepted pair per step.

ASSIGNMENT_CTES = """
cand AS (
    SELECT entity_id AS sku_id, candidate_action, opportunity_score, queue_position
    FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY opportunity_score DESC, queue_position) AS rn
          FROM queue WHERE entity_type = 'sku')
    WHERE rn = 1
    ORDER BY opportunity_score DESC, queue_position, entity_id LIMIT 12),
best_scen AS (
    SELECT entity_id AS sku_id, max(coalesce(scenario_weighted_score, 0.0)) AS best_scenario_score
    FROM comparison WHERE entity_type = 'sku' GROUP BY entity_id),
ctx AS (
    SELECT c.sku_id, m.rotation_class, coalesce(d.total_demand::DOUBLE, m.avg_daily_demand) AS demand,
           c.opportunity_score, coalesce(b.best_scenario_score, c.opportunity_score) AS scenario_score
    FROM cand c LEFT JOIN sku_master m ON m.sku_id = c.sku_id
    LEFT JOIN sku_diagnostics d ON d.sku_id = c.sku_id LEFT JOIN best_scen b ON b.sku_id = c.sku_id),
slot_zone AS (
    SELECT z.zone_id, least(greatest(coalesce(d.avg_utilization_pct, 0.0) / 100.0, 0.0), 1.0) AS pressure
    FROM zones z LEFT JOIN zone_diagnostics d ON d.zone_id = z.zone_id),
slots AS (
    SELECT zone_id, s.slot_number::BIGINT AS slot_number, zone_id || '-' || s.slot_number AS target_zone_slot, pressure
    FROM slot_zone, LATERAL (SELECT unnest(range(1, ceil(greatest(1.0 - pressure, 0.05::DOUBLE) * 3)::BIGINT + 1))
                             AS slot_number) s),
zstats AS (
    SELECT min(distance_to_dispatch) AS dmin, max(distance_to_dispatch) AS dmax,
           min(priority_level)::DOUBLE AS pmin, max(priority_level)::DOUBLE AS pmax FROM zones),
zacc AS (
    SELECT z.zone_id,
           ((CASE WHEN dmax = dmin THEN 0.0 ELSE (coalesce(distance_to_dispatch, 0.0) - dmin) / (dmax - dmin) END)
            + (CASE WHEN pmax = pmin THEN 0.0
                    ELSE (coalesce(priority_level::DOUBLE, 0.0) - pmin) / (pmax - pmin) END)) / 2.0 AS z
    FROM zones z, zstats),
cstats AS (SELECT max(coalesce(demand, 0.0)) AS dm, max(coalesce(scenario_score, 0.0)) AS sm FROM ctx),
costs AS (
    SELECT x.sku_id, s.zone_id AS target_zone_id, s.target_zone_slot, s.slot_number,
           round_even((0.35::DOUBLE * x.d * a.z + 0.15::DOUBLE * (1.0 - x.d) * (1.0 - a.z)
                       + 0.20::DOUBLE * s.pressure + 0.20::DOUBLE * (1.0 - x.opportunity_score / 100.0)
                       + 0.10::DOUBLE * (1.0 - x.s)) * 1000000.0, 0) / 1000000.0 AS assignment_cost
    FROM (SELECT ctx.*, CASE WHEN dm <= 0 THEN 0.0 ELSE least(greatest(coalesce(demand, 0.0) / dm, 0.0), 1.0) END AS d,
                 CASE WHEN sm <= 0 THEN 0.0 ELSE least(greatest(coalesce(scenario_score, 0.0) / sm, 0.0), 1.0) END AS s
          FROM ctx, cstats) x, slots s JOIN zacc a ON a.zone_id = s.zone_id),
greedy AS (
    SELECT 0 AS step, []::VARCHAR[] AS used_skus, []::VARCHAR[] AS used_slots, NULL::VARCHAR AS sku_id,
           NULL::VARCHAR AS target_zone_id, NULL::VARCHAR AS target_zone_slot, NULL::DOUBLE AS assignment_cost
    UNION ALL
    SELECT * FROM (
        SELECT g.step + 1, list_append(g.used_skus, c.sku_id), list_append(g.used_slots, c.target_zone_slot),
               c.sku_id, c.target_zone_id, c.target_zone_slot, c.assignment_cost
        FROM greedy g, costs c
        WHERE NOT list_contains(g.used_skus, c.sku_id) AND NOT list_contains(g.used_slots, c.target_zone_slot)
        QUALIFY row_number() OVER (PARTITION BY g.step
                                   ORDER BY c.assignment_cost, c.sku_id, c.target_zone_id, c.slot_number) = 1)),
assignments AS (
    SELECT g.step::BIGINT AS assignment_rank, g.sku_id, g.target_zone_id, g.target_zone_slot, g.assignment_cost,
           c.opportunity_score, c.candidate_action, 'greedy' AS solver_method
    FROM greedy g JOIN cand c ON c.sku_id = g.sku_id WHERE g.step > 0)"""


def _with_assignment(select: str) -> str:
    from slotwise.operators.scenarios import _with_scenarios

    return "WITH RECURSIVE" + _with_scenarios(f", {ASSIGNMENT_CTES} {select}")[len("WITH"):]


CANDIDATE_SKUS_SQL = _with_assignment("SELECT * FROM cand")
BEST_SCENARIO_SCORE_SQL = _with_assignment("SELECT * FROM best_scen")
CANDIDATE_CONTEXT_SQL = _with_assignment("SELECT * FROM ctx")
ZONE_SLOTS_SQL = _with_assignment("SELECT * FROM slots")
ASSIGNMENT_COST_MATRIX_SQL = _with_assignment(
    "SELECT sku_id, target_zone_id, target_zone_slot, assignment_cost FROM costs"
)
ASSIGN_GREEDY_SQL = _with_assignment("SELECT * FROM assignments")
ASSIGNMENT_SUMMARY_SQL = _with_assignment(
    """SELECT (SELECT count(DISTINCT sku_id) FROM assignments)::BIGINT AS assigned_skus,
              (SELECT count(*) FROM costs)::BIGINT AS cost_rows,
              (SELECT count(DISTINCT target_zone_slot) FROM costs)::BIGINT AS candidate_slots,
              (SELECT count(DISTINCT target_zone_id) FROM assignments)::BIGINT AS zones_used,
              (SELECT round_even(sum(assignment_cost) * 1000000.0, 0) / 1000000.0 FROM assignments) AS total_cost,
              (SELECT round_even(avg(assignment_cost) * 1000000.0, 0) / 1000000.0 FROM assignments) AS mean_cost,
              'greedy' AS solver_method"""
)
ASSIGNMENTS_PER_ZONE_SQL = """
SELECT plan_id, target_zone_id, count(DISTINCT sku_id)::BIGINT AS sku_count
FROM (SELECT *, row_number() OVER (PARTITION BY plan_id, sku_id ORDER BY assignment_rank, target_zone_id) AS rn
      FROM layout_proposals WHERE target_zone_id IS NOT NULL)
WHERE rn = 1 GROUP BY plan_id, target_zone_id"""
