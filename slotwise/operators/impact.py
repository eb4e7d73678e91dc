"""Layout impact: travel, zone workload and throughput over the order history.

The order history is the fact table. Every measure first reduces the SKU side
to one lookup row per SKU (current zone distance, planned zone distance),
joins it to the lines once, and aggregates per order or per zone. Lines of a
hot SKU (one on a large share of all lines) meet its lookup row through a
broadcast join and are salted across tasks for the shuffle join
(`functions/skew.py`); per-SKU pick counts are pre-aggregated with map-side
combining before any join.

Two conventions for SKUs a plan does not move:

* ``unplanned="drop"``: their planned distance counts as 0 and their picks
  vanish after the plan, as the classic report computes it.
* ``unplanned="stay"``: they keep their current zone, so an empty plan
  changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.config import ImpactConfig
from slotwise.functions.expressions import round_half_even, safe_divide
from slotwise.functions.ranking import top_n_rows
from slotwise.functions.skew import hot_key_left_join, hot_keys, tasks_for
from slotwise.functions.stats import gini_by_group
from slotwise.operators.assignment import first_moves
from slotwise.session import stored
from slotwise.sources.tables import location_master


# Distances are summed as decimals: the result does not depend on the order in
# which partitions add up, and equal totals compare equal when ranking.
EXACT = "decimal(38,9)"


def exact_sum(c):
    return F.coalesce(F.sum(c.cast(EXACT)), F.lit(0).cast(EXACT))


def sku_primary_zone(inventory: DataFrame, locations: DataFrame, zones: DataFrame) -> DataFrame:
    """The zone holding most units of each stocked SKU (ties: smallest zone id)."""
    loc = location_master(locations, ["zone_id"]).filter(F.col("zone_id").isNotNull())
    per_zone = (
        inventory.filter(F.col("sku_id").isNotNull())
        .join(loc, "location_id")
        .groupBy("sku_id", "zone_id")
        .agg(F.coalesce(F.sum("units_on_hand"), F.lit(0)).cast("bigint").alias("units"))
    )
    best = per_zone.groupBy("sku_id").agg(
        F.min(F.struct((-F.col("units")).alias("neg_units"), F.col("zone_id").alias("zone_id"))).alias("_b")
    )
    return best.select(
        "sku_id", F.col("_b.zone_id").alias("zone_id"), (-F.col("_b.neg_units")).cast("bigint").alias("units_in_zone")
    ).join(zones.select("zone_id", "distance_to_dispatch"), "zone_id", "left").select(
        "sku_id", "zone_id", "units_in_zone", "distance_to_dispatch"
    )


def sku_target_zone(proposals: DataFrame, zones: DataFrame) -> DataFrame:
    """Each (plan, SKU)'s first move with the target zone's distance."""
    return (
        first_moves(proposals)
        .join(zones.select("zone_id", "distance_to_dispatch"), F.col("target_zone_id") == F.col("zone_id"), "left")
        .select("plan_id", "sku_id", "target_zone_id", "assignment_rank", "distance_to_dispatch")
    )


def select_plan(proposals: DataFrame, plan_id: str | None) -> DataFrame:
    """Rows of one plan; with no id, the plan whose id sorts first."""
    if plan_id is not None:
        return proposals.filter(F.col("plan_id") == F.lit(plan_id))
    first = proposals.agg(F.min("plan_id").alias("_pid"))
    return proposals.join(F.broadcast(first), F.col("plan_id") == F.col("_pid")).drop("_pid")


def sku_distance_lookup(primary: DataFrame, targets: DataFrame, unplanned: str = "stay") -> DataFrame:
    """One row per SKU with a current or a planned zone: (current, planned) distance."""
    if unplanned not in ("stay", "drop"):
        raise ValueError("unplanned must be 'stay' or 'drop'")
    t = targets.select("sku_id", F.col("distance_to_dispatch").alias("_t"), F.lit(True).alias("_in_plan"))
    joined = primary.select("sku_id", F.col("distance_to_dispatch").alias("_c"), F.lit(True).alias("_placed")).join(
        t, "sku_id", "full"
    )
    current = F.coalesce(F.col("_c"), F.lit(0.0))
    if unplanned == "drop":
        planned = F.coalesce(F.col("_t"), F.lit(0.0))
    else:
        planned = F.coalesce(F.col("_t"), F.col("_c"), F.lit(0.0))
    return joined.select(
        "sku_id",
        current.alias("current_m"),
        planned.alias("planned_m"),
        F.coalesce(F.col("_placed"), F.lit(False)).alias("placed"),
    )


def order_travel(
    order_lines: DataFrame,
    lookup: DataFrame,
    config: ImpactConfig = ImpactConfig(),
    with_unplaced: bool = False,
) -> DataFrame:
    """Per order: zone travel before and after a plan.

    Every line adds its SKU's zone distance; quantity and repeat visits are
    ignored. Savings are floored at 0 per order; `net_change_m` keeps the sign.
    """
    lines = order_lines.filter(F.col("order_id").isNotNull()).select("order_id", "sku_id")
    tasks = tasks_for(order_lines.count(), order_lines.sparkSession)
    joined = hot_key_left_join(lines, lookup, "sku_id", F.col("order_id"), tasks=tasks)
    agg = joined.repartition(tasks, "order_id").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_if(~F.coalesce(F.col("placed"), F.lit(False))).cast("bigint").alias("unplaced_lines"),
        exact_sum(F.col("current_m")).alias("_cur"),
        exact_sum(F.col("planned_m")).alias("_opt"),
    )
    # Differences are taken on the exact sums, so equal savings compare equal.
    saved_exact = F.greatest(F.col("_cur") - F.col("_opt"), F.lit(0).cast(EXACT))
    cur = F.col("_cur").cast("double")
    saved = saved_exact.cast("double")
    cols = [
        "order_id",
        "line_count",
        *(["unplaced_lines"] if with_unplaced else []),
        cur.alias("distance_current_m"),
        F.col("_opt").cast("double").alias("distance_optimized_m"),
        saved.alias("distance_saved_m"),
        (F.col("_cur") - F.col("_opt")).cast("double").alias("net_change_m"),
        (saved * config.travel_overhead_factor / config.walking_speed_mps).alias("time_saved_s"),
        F.when(cur > 0, round_half_even(saved / cur * 100.0, 2)).otherwise(F.lit(0.0)).alias("distance_improvement_pct"),
    ]
    return agg.select(*cols)


def travel_summary(travel: DataFrame) -> DataFrame:
    """Totals and means of per-order travel, one row."""
    def r2(c):
        return round_half_even(c, 2)

    return travel.agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        r2(F.coalesce(F.sum("distance_current_m"), F.lit(0.0))).alias("total_distance_current_m"),
        r2(F.coalesce(F.sum("distance_optimized_m"), F.lit(0.0))).alias("total_distance_optimized_m"),
        r2(F.coalesce(F.sum("distance_saved_m"), F.lit(0.0))).alias("total_distance_saved_m"),
        r2(F.coalesce(F.sum("time_saved_s"), F.lit(0.0))).alias("total_time_saved_s"),
        r2(F.avg("distance_current_m")).alias("mean_distance_current_m"),
        r2(F.avg("distance_optimized_m")).alias("mean_distance_optimized_m"),
        r2(F.avg("distance_improvement_pct")).alias("mean_improvement_pct"),
        F.count_if(F.col("distance_saved_m") > 0).cast("bigint").alias("orders_improved"),
    )


def travel_by_plan(
    order_lines: DataFrame,
    primary: DataFrame,
    targets: DataFrame,
    plans: DataFrame,
    unplanned: str = "drop",
    config: ImpactConfig = ImpactConfig(),
) -> DataFrame:
    """Totals of per-order travel for every plan of `plans` (one plan_id per row).

    The totals start from an order history without any move. Moves of busy SKUs
    change many orders in every plan, but to few different distances: their effect
    is worked out once for each set of such moves, over orders grouped by distance
    and busy lines. The other moves are followed order by order. So the work grows
    with the lines that a plan's ordinary moves touch, never with plans x busy lines.
    """
    if unplanned not in ("drop", "stay"):
        raise ValueError("unplanned must be 'stay' or 'drop'")
    spark = order_lines.sparkSession
    tasks = tasks_for(order_lines.count(), spark)
    metres = "decimal(26,9)"  # times a count of orders, decimal(11,0), this stays exact
    nothing = F.lit(0).cast(metres)
    lines = order_lines.filter(F.col("order_id").isNotNull()).select("order_id", "sku_id")
    current = stored(primary.select("sku_id", F.coalesce(F.col("distance_to_dispatch"), F.lit(0.0)).alias("_c")), "distances")
    if unplanned == "drop":
        moves = targets.select("plan_id", "sku_id", F.coalesce(F.col("distance_to_dispatch"), F.lit(0.0)).cast(metres).alias("_t"))
    else:
        # Only moves to a known zone change a line; the change is target minus current.
        change = F.col("distance_to_dispatch").cast(metres) - F.coalesce(F.col("_c"), F.lit(0.0)).cast(metres)
        moves = targets.filter(F.col("distance_to_dispatch").isNotNull()).join(current, "sku_id", "left")
        moves = moves.select("plan_id", "sku_id", change.cast(metres).alias("_t"))
    moves = stored(moves, "moves")

    # At most 100 SKUs can each be on over 1 % of the lines, so their ids fit into the plan.
    busy = sorted(row["sku_id"] for row in hot_keys(lines, "sku_id", 100).join(moves, "sku_id", "left_semi").collect())
    is_busy = F.col("sku_id").isin(busy)
    # How many lines of each busy SKU an order holds; one array for all, since most orders hold few.
    held = F.array(*[F.count_if(F.col("sku_id") == sku).cast("int") for sku in busy]).cast("array<int>")
    per_order = stored(
        hot_key_left_join(lines, current, "sku_id", F.col("order_id"), tasks=tasks)
        .repartition(tasks, "order_id")
        .groupBy("order_id")
        .agg(exact_sum(F.col("_c")).cast(metres).alias("_cur"), held.alias("_held")),
        "order-distances",
    )
    classes = per_order.groupBy("_cur", "_held").agg(F.count(F.lit(1)).cast("decimal(11,0)").alias("_n"))

    def measures(moved: Column) -> list[Column]:
        """Distance after the plan, distance saved, hundredths of a per cent saved, and whether any is."""
        after = moved if unplanned == "drop" else F.col("_cur") + moved
        saved = F.greatest(F.col("_cur") - after, nothing).cast(metres)
        cur = F.col("_cur").cast("double")
        pct = F.when(cur > 0, round_half_even(saved.cast("double") / cur * 100.0, 2)).otherwise(F.lit(0.0))
        return [after.cast(metres), saved, F.round(pct * 100).cast(metres), (saved > 0).cast("int").cast(metres)]

    names = ["_opt", "_saved", "_pct", "_improved"]

    def changes(before: Column, after: Column, orders: Column) -> list[Column]:
        return [F.sum((y - x).cast(metres) * orders).alias(n) for n, x, y in zip(names, measures(before), measures(after))]

    one = F.lit(1).cast("decimal(11,0)")
    start = classes.agg(
        F.sum("_n").alias("_orders"),
        F.sum(F.col("_cur") * F.col("_n")).alias("_all"),
        *[F.sum(x * F.col("_n")).alias(f"{n}_0") for n, x in zip(names, measures(nothing))],
    )
    # The distance that each plan's moves give every busy SKU: equal sets have equal effects.
    distances = F.array(*[F.coalesce(F.max(F.when(F.col("sku_id") == sku, F.col("_t"))), nothing) for sku in busy])
    sets = stored(moves.filter(is_busy).groupBy("plan_id").agg(distances.cast(f"array<{metres}>").alias("_set")), "busy-moves")

    def busy_part() -> Column:
        part = nothing
        for i in range(len(busy)):
            part = (part + F.col("_held")[i] * F.coalesce(F.col("_set")[i], nothing)).cast(metres)
        return part

    by_set = (
        classes.filter(F.exists("_held", lambda n: n > 0))
        .crossJoin(F.broadcast(sets.select("_set").distinct()))
        .withColumn("_b", busy_part())
        .groupBy("_set")
        .agg(*changes(nothing, F.col("_b"), F.col("_n")))
    )
    by_busy = sets.join(by_set, "_set").select("plan_id", *names)
    by_others = (
        lines.join(moves.filter(~is_busy), "sku_id")
        .repartition(tasks, "order_id")
        .groupBy("plan_id", "order_id")
        .agg(F.sum("_t").cast(metres).alias("_m"))
        .join(per_order, "order_id")
        .join(F.broadcast(sets), "plan_id", "left")
        .withColumn("_b", busy_part())
        .groupBy("plan_id")
        .agg(*changes(F.col("_b"), (F.col("_b") + F.col("_m")).cast(metres), one))
    )
    changed = by_busy.unionByName(by_others).groupBy("plan_id").agg(*[F.sum(n).alias(n) for n in names])
    planned = targets.groupBy("plan_id").agg(F.count_distinct("sku_id").cast("bigint").alias("planned_skus"))
    opt, saved, pct, improved = (
        F.coalesce(F.col(f"{n}_0"), F.lit(0)).cast("decimal(37,9)") + F.coalesce(F.col(n), F.lit(0)).cast("decimal(37,9)") for n in names
    )
    metres_saved = saved.cast("double")
    return (
        plans.join(planned, "plan_id", "left")
        .join(changed, "plan_id", "left")
        .crossJoin(F.broadcast(start))
        .select(
            "plan_id",
            F.coalesce(F.col("planned_skus"), F.lit(0)).cast("bigint").alias("planned_skus"),
            F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("order_count"),
            round_half_even(F.coalesce(F.col("_all"), F.lit(0)).cast("double"), 2).alias("total_distance_current_m"),
            round_half_even(opt.cast("double"), 2).alias("total_distance_optimized_m"),
            round_half_even(metres_saved, 2).alias("total_distance_saved_m"),
            round_half_even(metres_saved * config.travel_overhead_factor / config.walking_speed_mps, 2).alias("total_time_saved_s"),
            round_half_even(F.try_divide(pct.cast("double") / 100, F.col("_orders").cast("double")), 2).alias("mean_improvement_pct"),
            improved.cast("bigint").alias("orders_improved"),
        )
    )


def travel_current_only(order_lines: DataFrame, primary: DataFrame) -> DataFrame:
    """Current-layout travel over the order history, with no plan."""
    lookup = primary.select("sku_id", F.coalesce(F.col("distance_to_dispatch"), F.lit(0.0)).alias("current_m"))
    lines = order_lines.filter(F.col("order_id").isNotNull()).select("order_id", "sku_id")
    per_order = (
        hot_key_left_join(lines, lookup, "sku_id", F.col("order_id"))
        .groupBy("order_id")
        .agg(exact_sum(F.col("current_m")).cast("double").alias("d"))
    )
    return per_order.agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        round_half_even(F.coalesce(F.sum("d"), F.lit(0.0)), 2).alias("total_distance_current_m"),
        round_half_even(F.avg("d"), 2).alias("mean_distance_current_m"),
    )


def unplaced_order_lines(order_lines: DataFrame, primary: DataFrame) -> DataFrame:
    """Ordered SKUs with no stock location: their travel cannot be measured."""
    return (
        order_lines.filter(F.col("sku_id").isNotNull())
        .join(primary.select("sku_id"), "sku_id", "left_anti")
        .groupBy("sku_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("line_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
            F.count_distinct("order_id").cast("bigint").alias("order_count"),
        )
    )


def sku_picks(order_lines: DataFrame) -> DataFrame:
    """Order lines per SKU (picks), pre-aggregated before any join."""
    return (
        order_lines.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("picks"))
    )


def plan_move_savings(
    order_lines: DataFrame,
    inventory: DataFrame,
    locations: DataFrame,
    primary: DataFrame,
    targets: DataFrame,
    config: ImpactConfig = ImpactConfig(),
) -> DataFrame:
    """Per plan and SKU it moves: travel saved over the order history, and the units to carry to the new zone.

    A move to an unknown zone isn't made, so it saves and carries nothing. Stock in unknown places has to be carried.
    """
    zone_of = location_master(locations, ["zone_id"])
    per_zone = inventory.join(zone_of, "location_id", "left").groupBy("sku_id", "zone_id").agg(F.sum("units_on_hand").alias("_there"))
    stock = per_zone.groupBy("sku_id").agg(F.sum("_there").alias("_stock"))
    there = per_zone.filter(F.col("zone_id").isNotNull()).withColumnRenamed("zone_id", "target_zone_id")
    now = primary.select("sku_id", F.col("zone_id").alias("current_zone_id"), F.col("distance_to_dispatch").alias("_now"))
    lines, zero = F.coalesce("picks", F.lit(0)), F.lit(0)
    moved = F.col("distance_to_dispatch").isNotNull()
    saved = F.when(moved, lines * (F.coalesce("_now", F.lit(0.0)) - F.col("distance_to_dispatch"))).otherwise(0.0)
    return (
        targets.join(now, "sku_id", "left")
        .join(sku_picks(order_lines), "sku_id", "left")
        .join(stock, "sku_id", "left")
        .join(there, ["sku_id", "target_zone_id"], "left")
        .select(
            "plan_id",
            "sku_id",
            "current_zone_id",
            "target_zone_id",
            lines.alias("line_count"),
            saved.alias("distance_saved_m"),
            (saved * config.travel_overhead_factor / config.walking_speed_mps).alias("time_saved_s"),
            F.when(moved, F.coalesce("_stock", zero) - F.coalesce("_there", zero)).otherwise(0).alias("units_to_move"),
        )
    )


def _with_change(df: DataFrame) -> DataFrame:
    change = F.col("picks_optimized") - F.col("picks_current")
    return df.select(
        *[c for c in df.columns],
        change.cast("bigint").alias("pick_change"),
        F.when(F.col("picks_current") != 0, round_half_even(change / F.col("picks_current") * 100.0, 2)).alias(
            "pick_change_pct"
        ),
    )


def zone_workload_all_plans(
    picks: DataFrame, primary: DataFrame, targets: DataFrame, plans: DataFrame, unplanned: str = "drop"
) -> DataFrame:
    """Picks per (plan, zone) before and after each plan of `plans` (one plan_id per row).

    The result has one row per plan and zone with a pick on either side: a
    handful of zones per plan, so it stays small however long the history.
    """
    current_zone = picks.join(primary.select("sku_id", "zone_id"), "sku_id")
    current = current_zone.groupBy("zone_id").agg(F.sum("picks").alias("picks_current"))
    moved = targets.select("plan_id", "sku_id", F.col("target_zone_id").alias("zone_id")).join(picks, "sku_id")
    optimized = moved.groupBy("plan_id", "zone_id").agg(F.sum("picks").alias("picks_optimized"))
    if unplanned == "stay":
        # SKUs a plan leaves alone keep their picks: add current picks per zone
        # and take back those of moved SKUs from their current zone.
        left_zone = (
            targets.select("plan_id", "sku_id")
            .join(current_zone.select("sku_id", "zone_id", "picks"), "sku_id")
            .groupBy("plan_id", "zone_id")
            .agg(F.sum("picks").alias("_out"))
        )
        optimized = (
            plans.crossJoin(current)
            .join(optimized, ["plan_id", "zone_id"], "full")
            .join(left_zone, ["plan_id", "zone_id"], "left")
            .select(
                "plan_id",
                "zone_id",
                (
                    F.coalesce(F.col("picks_current"), F.lit(0))
                    + F.coalesce(F.col("picks_optimized"), F.lit(0))
                    - F.coalesce(F.col("_out"), F.lit(0))
                ).alias("picks_optimized"),
            )
        )
    merged = (
        plans.crossJoin(current)
        .join(optimized, ["plan_id", "zone_id"], "full")
        .select(
            "plan_id",
            "zone_id",
            F.coalesce(F.col("picks_current"), F.lit(0)).cast("bigint").alias("picks_current"),
            F.coalesce(F.col("picks_optimized"), F.lit(0)).cast("bigint").alias("picks_optimized"),
        )
        .filter((F.col("picks_current") != 0) | (F.col("picks_optimized") != 0))
    )
    return _with_change(merged)


def zone_workload(picks: DataFrame, primary: DataFrame, plan_targets: DataFrame, unplanned: str = "drop") -> DataFrame:
    """Picks per zone before and after one plan (`plan_targets` holds one plan's moves).

    With no moves at all, every zone keeps its current picks as "before" and
    shows 0 after under ``"drop"``.
    """
    current_zone = picks.join(primary.select("sku_id", "zone_id"), "sku_id")
    current = current_zone.groupBy("zone_id").agg(F.sum("picks").alias("picks_current"))
    t = plan_targets.select("sku_id", F.col("target_zone_id").alias("_tz"))
    if unplanned == "drop":
        after = t.join(picks, "sku_id").select(F.col("_tz").alias("zone_id"), "picks")
    else:
        after = (
            current_zone.join(t, "sku_id", "full")
            .join(picks.withColumnRenamed("picks", "_p"), "sku_id", "left")
            .select(F.coalesce(F.col("_tz"), F.col("zone_id")).alias("zone_id"), F.col("_p").alias("picks"))
            .filter(F.col("zone_id").isNotNull() & F.col("picks").isNotNull())
        )
    optimized = after.groupBy("zone_id").agg(F.sum("picks").alias("picks_optimized"))
    merged = current.join(optimized, "zone_id", "full").select(
        "zone_id",
        F.coalesce(F.col("picks_current"), F.lit(0)).cast("bigint").alias("picks_current"),
        F.coalesce(F.col("picks_optimized"), F.lit(0)).cast("bigint").alias("picks_optimized"),
    ).filter((F.col("picks_current") != 0) | (F.col("picks_optimized") != 0))
    return _with_change(merged)


def workload_gini(workload_all: DataFrame) -> DataFrame:
    """Gini of picks across zones per plan, before and after."""
    cur = gini_by_group(workload_all, ["plan_id"], "picks_current", "gini_current")
    opt = gini_by_group(workload_all, ["plan_id"], "picks_optimized", "gini_optimized")
    n = workload_all.groupBy("plan_id").agg(F.count(F.lit(1)).cast("bigint").alias("zone_count"))
    return n.join(cur, "plan_id").join(opt, "plan_id").select("plan_id", "zone_count", "gini_current", "gini_optimized")


def workload_balance(workload: DataFrame) -> DataFrame:
    """Pick totals, zones changed and Gini balance before and after, one row."""
    keyed = workload.withColumn("_g", F.lit(1))
    cur = gini_by_group(keyed, ["_g"], "picks_current", "gc")
    opt = gini_by_group(keyed, ["_g"], "picks_optimized", "go")
    totals = keyed.groupBy("_g").agg(
        F.count(F.lit(1)).cast("bigint").alias("zone_count"),
        F.sum("picks_current").cast("bigint").alias("total_picks_current"),
        F.sum("picks_optimized").cast("bigint").alias("total_picks_optimized"),
        F.count_if(F.col("pick_change") != 0).cast("bigint").alias("zones_changed"),
    )
    one = workload.sparkSession.range(1).select(F.lit(1).alias("_g"))
    return (
        one.join(totals, "_g", "left")
        .join(cur, "_g", "left")
        .join(opt, "_g", "left")
        .select(
            F.coalesce(F.col("zone_count"), F.lit(0)).cast("bigint").alias("zone_count"),
            F.coalesce(F.col("total_picks_current"), F.lit(0)).cast("bigint").alias("total_picks_current"),
            F.coalesce(F.col("total_picks_optimized"), F.lit(0)).cast("bigint").alias("total_picks_optimized"),
            F.coalesce(F.col("zones_changed"), F.lit(0)).cast("bigint").alias("zones_changed"),
            round_half_even(F.coalesce(F.col("gc"), F.lit(0.0)), 4).alias("gini_current"),
            round_half_even(F.coalesce(F.col("go"), F.lit(0.0)), 4).alias("gini_optimized"),
            round_half_even(F.coalesce(F.col("go"), F.lit(0.0)) - F.coalesce(F.col("gc"), F.lit(0.0)), 4).alias(
                "gini_change"
            ),
            (F.coalesce(F.col("go"), F.lit(0.0)) < F.coalesce(F.col("gc"), F.lit(0.0))).alias("balance_improved"),
        )
    )


def throughput(
    travel: DataFrame, keys: list, config: ImpactConfig = ImpactConfig(), baseline: str = "saved"
) -> DataFrame:
    """Orders per shift now and after the plan, per group of `keys`, per multiplier.

    With S seconds saved and N orders:

    * ``baseline="saved"``: the time saved stands in for current travel and
      every order is assumed to have the configured number of lines; with P
      pick seconds per order, current = productive shift / (S/N + P) and
      r = m S / (S + P N).
    * ``baseline="travel"``: current time is the real travel time plus pick
      time for the real lines, T; current = productive shift / (T/N) and
      r = m S / T.

    After the plan: current / (1 - r), or 2 x current once r >= 1.
    """
    if baseline not in ("saved", "travel"):
        raise ValueError("baseline must be 'saved' or 'travel'")
    spark = travel.sparkSession
    mult = spark.createDataFrame(
        [(name, float(m), i) for i, (name, m) in enumerate(config.multipliers)], "scenario string, _m double, _mi int"
    )
    p = config.pick_seconds_per_order
    productive = config.shift_seconds * config.productive_share
    aggs = [
        F.coalesce(F.sum("time_saved_s"), F.lit(0.0)).alias("_s"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    ]
    if baseline == "travel":
        travel_s = F.col("distance_current_m") * config.travel_overhead_factor / config.walking_speed_mps
        aggs.append(
            F.coalesce(F.sum(travel_s + F.col("line_count") * config.pick_time_s), F.lit(0.0)).alias("_t")
        )
    grouped = travel.groupBy(*keys).agg(*aggs).filter(F.col("order_count") > 0)
    if baseline == "saved":
        current = F.lit(productive) / (F.col("_s") / F.col("order_count") + F.lit(p))
        r = F.col("_m") * F.coalesce(safe_divide(F.col("_s"), F.col("_s") + F.lit(p) * F.col("order_count")), F.lit(0.0))
    else:
        grouped = grouped.filter(F.col("_t") > 0)
        current = F.lit(productive) / (F.col("_t") / F.col("order_count"))
        r = F.col("_m") * (F.col("_s") / F.col("_t"))
    after = F.when(r < 1, F.col("_cur") / (F.lit(1.0) - r)).otherwise(F.col("_cur") * 2.0)
    return (
        grouped.withColumn("_cur", current)
        .crossJoin(F.broadcast(mult))
        .withColumn("_opt", after)
        .select(
            *keys,
            "scenario",
            "order_count",
            round_half_even(F.col("_cur"), 1).alias("orders_per_shift_current"),
            round_half_even(F.col("_opt"), 1).alias("orders_per_shift_optimized"),
            round_half_even((F.col("_opt") - F.col("_cur")) / F.col("_cur") * 100.0, 2).alias("gain_pct"),
            (F.col("scenario") == F.lit(config.recommended)).alias("recommended"),
        )
    )


def travel_with_headers(travel: DataFrame, orders: DataFrame) -> DataFrame:
    """Per-order travel joined to its headers; orders without a header drop out.

    Headers that were sent again unchanged count once. Headers of one order that
    differ in any column, the time of arrival included, each count.
    """
    tasks = tasks_for(orders.count(), orders.sparkSession)
    headers = orders.filter(F.col("order_id").isNotNull()).repartition(tasks, "order_id").distinct().select("order_id", "order_date", "channel")
    return travel.join(headers, "order_id")


def top_improved_orders(travel: DataFrame, n: int = 100) -> DataFrame:
    """The n orders a plan saves the most travel on, ranked."""
    ranked = top_n_rows(travel, [F.col("distance_saved_m").desc(), F.col("order_id").asc()], n, "rank")
    return ranked.select(
        "rank", "order_id", "distance_current_m", "distance_optimized_m", "distance_saved_m", "distance_improvement_pct"
    )


def impact_report(summary: DataFrame, balance: DataFrame, overall_throughput: DataFrame, plan_present: DataFrame | None = None) -> DataFrame:
    """One tall table of a plan's headline metrics: travel, balance and throughput.

    `overall_throughput` is the recommended multiplier's row over all orders.
    `plan_present` (one boolean row, `_has_plan`) nulls the plan metrics when
    the plan has no moves.
    """
    tp = overall_throughput.select(
        F.col("orders_per_shift_current").alias("throughput_current"),
        F.col("orders_per_shift_optimized").alias("throughput_optimized"),
        F.col("gain_pct").alias("throughput_gain_pct"),
    )
    one = summary.sparkSession.range(1).select(F.lit(1).alias("_k"))
    wide = (
        one.join(summary.withColumn("_k", F.lit(1)), "_k", "left")
        .join(balance.withColumn("_k", F.lit(1)), "_k", "left")
        .join(tp.withColumn("_k", F.lit(1)), "_k", "left")
    )
    has_plan = F.lit(True)
    if plan_present is not None:
        wide = wide.join(plan_present.withColumn("_k", F.lit(1)), "_k", "left")
        has_plan = F.coalesce(F.col("_has_plan"), F.lit(False))
    plan_metrics = {
        "total_distance_optimized_m",
        "total_distance_saved_m",
        "total_time_saved_s",
        "mean_distance_optimized_m",
        "mean_improvement_pct",
        "orders_improved",
        "total_picks_optimized",
        "zones_changed",
        "gini_optimized",
        "gini_change",
        "balance_improved",
        "throughput_optimized",
        "throughput_gain_pct",
    }
    metrics = [c for c in summary.columns] + [c for c in balance.columns] + list(tp.columns)
    rows = []
    for m in metrics:
        v = F.col(m).cast("double")
        text = F.lit(None).cast("string")
        if m == "balance_improved":
            text = F.when(F.col(m).isNotNull(), F.when(F.col(m), F.lit("true")).otherwise(F.lit("false")))
        if m in plan_metrics:
            v = F.when(has_plan, v)
            text = F.when(has_plan, text)
        rows.append(F.struct(F.lit(m).alias("metric"), v.alias("value"), text.alias("value_text")))
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


# ---------------------------------------------------------------------------
# DuckDB statements for the impact tables under the classic convention
# (SKUs a plan leaves alone add 0 after it), for the plan whose id sorts first.

IMPACT_CTES = """
loc_master AS (
    SELECT location_id, zone_id FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY zone_id NULLS FIRST) AS rn
        FROM locations WHERE location_id IS NOT NULL) WHERE rn = 1),
primary_units AS (
    SELECT i.sku_id, l.zone_id, coalesce(sum(i.units_on_hand), 0) AS units
    FROM inventory i JOIN loc_master l ON l.location_id = i.location_id
    WHERE i.sku_id IS NOT NULL AND l.zone_id IS NOT NULL GROUP BY i.sku_id, l.zone_id),
primary_zone AS (
    SELECT p.sku_id, p.zone_id, p.units::BIGINT AS units_in_zone, z.distance_to_dispatch
    FROM (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY units DESC, zone_id) AS rn FROM primary_units) p
    LEFT JOIN zones z ON z.zone_id = p.zone_id WHERE p.rn = 1),
targets_all AS (
    SELECT t.plan_id, t.sku_id, t.target_zone_id, t.assignment_rank, z.distance_to_dispatch
    FROM (SELECT *, row_number() OVER (PARTITION BY plan_id, sku_id ORDER BY assignment_rank, target_zone_id) AS rn
          FROM layout_proposals WHERE target_zone_id IS NOT NULL) t
    LEFT JOIN zones z ON z.zone_id = t.target_zone_id WHERE t.rn = 1),
targets AS (SELECT * FROM targets_all WHERE plan_id = (SELECT min(plan_id) FROM layout_proposals)),
travel_raw AS (
    SELECT ol.order_id, count(*)::BIGINT AS line_count,
           count(*) FILTER (WHERE p.sku_id IS NULL)::BIGINT AS unplaced_lines,
           coalesce(sum(p.distance_to_dispatch::DECIMAL(38, 9)), 0)::DOUBLE AS cur,
           coalesce(sum(t.distance_to_dispatch::DECIMAL(38, 9)), 0)::DOUBLE AS opt,
           coalesce(sum(CASE WHEN t.distance_to_dispatch IS NOT NULL THEN t.distance_to_dispatch
                             ELSE coalesce(p.distance_to_dispatch, 0.0) END::DECIMAL(38, 9)), 0)::DOUBLE AS opt_stay,
           coalesce(sum(p.distance_to_dispatch::DECIMAL(38, 9)), 0)
               - coalesce(sum(t.distance_to_dispatch::DECIMAL(38, 9)), 0) AS net_exact,
           coalesce(sum(p.distance_to_dispatch::DECIMAL(38, 9)), 0)
               - coalesce(sum(CASE WHEN t.distance_to_dispatch IS NOT NULL THEN t.distance_to_dispatch
                                   ELSE coalesce(p.distance_to_dispatch, 0.0) END::DECIMAL(38, 9)), 0) AS net_stay
    FROM order_lines ol
    LEFT JOIN primary_zone p ON p.sku_id = ol.sku_id
    LEFT JOIN targets t ON t.sku_id = ol.sku_id
    WHERE ol.order_id IS NOT NULL GROUP BY ol.order_id),
order_travel AS (
    SELECT order_id, line_count, cur AS distance_current_m, opt AS distance_optimized_m,
           greatest(net_exact, 0)::DOUBLE AS distance_saved_m, net_exact::DOUBLE AS net_change_m,
           greatest(net_exact, 0)::DOUBLE * 1.3::DOUBLE / 1.0::DOUBLE AS time_saved_s,
           CASE WHEN cur > 0 THEN round_even(greatest(net_exact, 0)::DOUBLE / cur * 100.0 * 100.0, 0) / 100.0
                ELSE 0.0 END AS distance_improvement_pct
    FROM travel_raw),
travel_summary AS (
    SELECT count(*)::BIGINT AS order_count,
           round_even(coalesce(sum(distance_current_m), 0.0) * 100.0, 0) / 100.0 AS total_distance_current_m,
           round_even(coalesce(sum(distance_optimized_m), 0.0) * 100.0, 0) / 100.0 AS total_distance_optimized_m,
           round_even(coalesce(sum(distance_saved_m), 0.0) * 100.0, 0) / 100.0 AS total_distance_saved_m,
           round_even(coalesce(sum(time_saved_s), 0.0) * 100.0, 0) / 100.0 AS total_time_saved_s,
           round_even(avg(distance_current_m) * 100.0, 0) / 100.0 AS mean_distance_current_m,
           round_even(avg(distance_optimized_m) * 100.0, 0) / 100.0 AS mean_distance_optimized_m,
           round_even(avg(distance_improvement_pct) * 100.0, 0) / 100.0 AS mean_improvement_pct,
           count(*) FILTER (WHERE distance_saved_m > 0)::BIGINT AS orders_improved
    FROM order_travel),
picks AS (SELECT sku_id, count(*) AS picks FROM order_lines WHERE sku_id IS NOT NULL GROUP BY sku_id),
cur_picks AS (
    SELECT p.zone_id, sum(k.picks) AS picks_current FROM picks k JOIN primary_zone p ON p.sku_id = k.sku_id
    GROUP BY p.zone_id),
opt_picks AS (
    SELECT t.target_zone_id AS zone_id, sum(k.picks) AS picks_optimized
    FROM picks k JOIN targets t ON t.sku_id = k.sku_id GROUP BY t.target_zone_id),
zone_workload AS (
    SELECT zone_id, pc AS picks_current, po AS picks_optimized, po - pc AS pick_change,
           CASE WHEN pc <> 0 THEN round_even((po - pc)::DOUBLE / pc * 100.0 * 100.0, 0) / 100.0 END
               AS pick_change_pct
    FROM (SELECT coalesce(c.zone_id, o.zone_id) AS zone_id, coalesce(c.picks_current, 0)::BIGINT AS pc,
                 coalesce(o.picks_optimized, 0)::BIGINT AS po
          FROM cur_picks c FULL JOIN opt_picks o ON o.zone_id = c.zone_id)
    WHERE pc <> 0 OR po <> 0),
gini_parts AS (
    SELECT count(*) AS n, sum(picks_current) AS sc, sum(picks_optimized) AS so,
           sum(rc * picks_current) AS wc, sum(ro * picks_optimized) AS wo
    FROM (SELECT *, row_number() OVER (ORDER BY picks_current) AS rc,
                    row_number() OVER (ORDER BY picks_optimized) AS ro FROM zone_workload)),
gini AS (
    SELECT CASE WHEN n >= 2 AND sc > 0 THEN 2.0 * wc::DOUBLE / (n * sc::DOUBLE) - (n + 1)::DOUBLE / n ELSE 0.0 END
               AS gc,
           CASE WHEN n >= 2 AND so > 0 THEN 2.0 * wo::DOUBLE / (n * so::DOUBLE) - (n + 1)::DOUBLE / n ELSE 0.0 END
               AS go
    FROM gini_parts),
workload_balance AS (
    SELECT (SELECT count(*) FROM zone_workload)::BIGINT AS zone_count,
           (SELECT coalesce(sum(picks_current), 0) FROM zone_workload)::BIGINT AS total_picks_current,
           (SELECT coalesce(sum(picks_optimized), 0) FROM zone_workload)::BIGINT AS total_picks_optimized,
           (SELECT count(*) FROM zone_workload WHERE pick_change <> 0)::BIGINT AS zones_changed,
           round_even(gc * 10000.0, 0) / 10000.0 AS gini_current,
           round_even(go * 10000.0, 0) / 10000.0 AS gini_optimized,
           round_even((go - gc) * 10000.0, 0) / 10000.0 AS gini_change,
           go < gc AS balance_improved
    FROM gini),
headers AS (SELECT order_id, order_date, channel FROM (SELECT DISTINCT * FROM outbound_orders) WHERE order_id IS NOT NULL),
multipliers AS (
    SELECT * FROM (VALUES ('optimistic', 1.15::DOUBLE), ('balanced', 1.08::DOUBLE),
                          ('conservative', 1.03::DOUBLE)) AS m(scenario, m))"""


def _throughput_sql(key: str, source: str) -> str:
    return f"""
    SELECT {key}, scenario, n::BIGINT AS order_count,
           round_even(cur * 10.0, 0) / 10.0 AS orders_per_shift_current,
           round_even(opt * 10.0, 0) / 10.0 AS orders_per_shift_optimized,
           round_even((opt - cur) / cur * 100.0 * 100.0, 0) / 100.0 AS gain_pct,
           scenario = 'balanced' AS recommended
    FROM (
        SELECT {key}, scenario, n, cur,
               CASE WHEN r < 1 THEN cur / (1.0 - r) ELSE cur * 2.0 END AS opt
        FROM (
            SELECT g.*, m.scenario, m.m * (s / (s + 25.0 * n)) AS r,
                   28800.0::DOUBLE * 0.8::DOUBLE / (s / n + 25.0) AS cur
            FROM (SELECT {key}, coalesce(sum(time_saved_s), 0.0) AS s, count(*) AS n FROM {source}
                  GROUP BY {key}) g, multipliers m))"""


def _with_impact(select: str) -> str:
    return f"WITH {IMPACT_CTES} {select}"


SKU_PRIMARY_ZONE_SQL = _with_impact("SELECT * FROM primary_zone")
SKU_TARGET_ZONE_SQL = _with_impact("SELECT * FROM targets_all")
ORDER_TRAVEL_SQL = _with_impact("SELECT * FROM order_travel")
ORDER_TRAVEL_KEEP_UNPLANNED_SQL = _with_impact(
    """SELECT order_id, line_count, unplaced_lines, cur AS distance_current_m, opt_stay AS distance_optimized_m,
              greatest(net_stay, 0)::DOUBLE AS distance_saved_m, net_stay::DOUBLE AS net_change_m,
              greatest(net_stay, 0)::DOUBLE * 1.3::DOUBLE / 1.0::DOUBLE AS time_saved_s,
              CASE WHEN cur > 0 THEN round_even(greatest(net_stay, 0)::DOUBLE / cur * 100.0 * 100.0, 0) / 100.0
                   ELSE 0.0 END AS distance_improvement_pct
       FROM travel_raw"""
)
TRAVEL_SUMMARY_SQL = _with_impact("SELECT * FROM travel_summary")
TRAVEL_CURRENT_ONLY_SQL = _with_impact(
    """SELECT count(*)::BIGINT AS order_count,
              round_even(coalesce(sum(cur), 0.0) * 100.0, 0) / 100.0 AS total_distance_current_m,
              round_even(avg(cur) * 100.0, 0) / 100.0 AS mean_distance_current_m
       FROM travel_raw"""
)
UNPLACED_ORDER_LINES_SQL = _with_impact(
    """SELECT ol.sku_id, count(*)::BIGINT AS line_count, coalesce(sum(ol.quantity), 0)::BIGINT AS total_quantity,
              count(DISTINCT ol.order_id)::BIGINT AS order_count
       FROM order_lines ol WHERE ol.sku_id IS NOT NULL
            AND ol.sku_id NOT IN (SELECT sku_id FROM primary_zone)
       GROUP BY ol.sku_id"""
)
ZONE_WORKLOAD_SQL = _with_impact("SELECT * FROM zone_workload")
WORKLOAD_BALANCE_SQL = _with_impact("SELECT * FROM workload_balance")
WORKLOAD_GINI_SQL = _with_impact(
    """, plans AS (SELECT DISTINCT plan_id FROM layout_proposals),
       opt_all AS (SELECT t.plan_id, t.target_zone_id AS zone_id, sum(k.picks) AS po
                   FROM picks k JOIN targets_all t ON t.sku_id = k.sku_id GROUP BY t.plan_id, t.target_zone_id),
       base AS (SELECT pl.plan_id, c.zone_id, c.picks_current AS pc FROM plans pl, cur_picks c),
       wl AS (SELECT coalesce(b.plan_id, o.plan_id) AS plan_id, coalesce(b.zone_id, o.zone_id) AS zone_id,
                     coalesce(b.pc, 0) AS pc, coalesce(o.po, 0) AS po
              FROM base b FULL JOIN opt_all o ON o.plan_id = b.plan_id AND o.zone_id = b.zone_id),
       parts AS (SELECT plan_id, count(*) AS n, sum(pc) AS sc, sum(po) AS so, sum(rc * pc) AS wc, sum(ro * po) AS wo
                 FROM (SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY pc) AS rc,
                                 row_number() OVER (PARTITION BY plan_id ORDER BY po) AS ro FROM wl)
                 GROUP BY plan_id)
       SELECT pl.plan_id, coalesce(n, 0)::BIGINT AS zone_count,
              CASE WHEN n >= 2 AND sc > 0 THEN 2.0 * wc::DOUBLE / (n * sc::DOUBLE) - (n + 1)::DOUBLE / n ELSE 0.0 END
                  AS gini_current,
              CASE WHEN n >= 2 AND so > 0 THEN 2.0 * wo::DOUBLE / (n * so::DOUBLE) - (n + 1)::DOUBLE / n ELSE 0.0 END
                  AS gini_optimized
       FROM plans pl LEFT JOIN parts p ON p.plan_id = pl.plan_id"""
)
THROUGHPUT_BY_CHANNEL_SQL = _with_impact(
    ", joined AS (SELECT t.*, h.channel FROM order_travel t JOIN headers h ON h.order_id = t.order_id) "
    + _throughput_sql("channel", "joined")
)
THROUGHPUT_BY_MONTH_SQL = _with_impact(
    ", joined AS (SELECT t.*, date_trunc('month', h.order_date)::DATE AS order_month FROM order_travel t "
    "JOIN headers h ON h.order_id = t.order_id) " + _throughput_sql("order_month", "joined")
)
TOP_IMPROVED_ORDERS_SQL = _with_impact(
    """SELECT row_number() OVER (ORDER BY distance_saved_m DESC, order_id)::BIGINT AS rank, order_id,
              distance_current_m, distance_optimized_m, distance_saved_m, distance_improvement_pct
       FROM order_travel ORDER BY distance_saved_m DESC, order_id LIMIT 100"""
)


def _travel_by_plan_sql(opt_expr: str) -> str:
    return f"""
    , plans AS (SELECT DISTINCT plan_id FROM layout_proposals),
    lines AS (
        SELECT ol.order_id, ol.sku_id, coalesce(p.distance_to_dispatch, 0.0) AS c
        FROM order_lines ol LEFT JOIN primary_zone p ON p.sku_id = ol.sku_id WHERE ol.order_id IS NOT NULL),
    per AS (
        SELECT pl.plan_id, l.order_id,
               sum(l.c::DECIMAL(38, 9)) AS cur_x,
               sum(({opt_expr})::DECIMAL(38, 9)) AS opt_x
        FROM plans pl CROSS JOIN lines l
        LEFT JOIN targets_all t ON t.plan_id = pl.plan_id AND t.sku_id = l.sku_id
        GROUP BY pl.plan_id, l.order_id),
    tr AS (
        SELECT plan_id, cur_x::DOUBLE AS cur, opt_x::DOUBLE AS opt, greatest(cur_x - opt_x, 0)::DOUBLE AS saved FROM per)
    SELECT pl.plan_id, coalesce(ps.n, 0)::BIGINT AS planned_skus, count(*)::BIGINT AS order_count,
           round_even(sum(cur) * 100.0, 0) / 100.0 AS total_distance_current_m,
           round_even(sum(opt) * 100.0, 0) / 100.0 AS total_distance_optimized_m,
           round_even(sum(saved) * 100.0, 0) / 100.0 AS total_distance_saved_m,
           round_even(sum(saved * 1.3::DOUBLE / 1.0::DOUBLE) * 100.0, 0) / 100.0 AS total_time_saved_s,
           round_even(avg(CASE WHEN cur > 0 THEN round_even(saved / cur * 100.0 * 100.0, 0) / 100.0 ELSE 0.0 END)
                      * 100.0, 0) / 100.0 AS mean_improvement_pct,
           count(*) FILTER (WHERE saved > 0)::BIGINT AS orders_improved
    FROM tr JOIN plans pl ON pl.plan_id = tr.plan_id
    LEFT JOIN (SELECT plan_id, count(DISTINCT sku_id) AS n FROM targets_all GROUP BY plan_id) ps
         ON ps.plan_id = pl.plan_id
    GROUP BY pl.plan_id, ps.n"""


TRAVEL_BY_PLAN_SQL = _with_impact(_travel_by_plan_sql("coalesce(t.distance_to_dispatch, 0.0)"))
TRAVEL_BY_PLAN_KEEP_UNPLANNED_SQL = _with_impact(
    _travel_by_plan_sql("CASE WHEN t.distance_to_dispatch IS NOT NULL THEN t.distance_to_dispatch ELSE l.c END")
)


def _impact_report_sql() -> str:
    travel = [
        "order_count",
        "total_distance_current_m",
        "total_distance_optimized_m",
        "total_distance_saved_m",
        "total_time_saved_s",
        "mean_distance_current_m",
        "mean_distance_optimized_m",
        "mean_improvement_pct",
        "orders_improved",
    ]
    balance = [
        "zone_count",
        "total_picks_current",
        "total_picks_optimized",
        "zones_changed",
        "gini_current",
        "gini_optimized",
        "gini_change",
    ]
    rows = [f"SELECT '{m}' AS metric, {m}::DOUBLE AS value, NULL::VARCHAR AS value_text FROM travel_summary" for m in travel]
    rows += [f"SELECT '{m}', {m}::DOUBLE, NULL FROM workload_balance" for m in balance]
    rows.append(
        "SELECT 'balance_improved', balance_improved::INT::DOUBLE, "
        "CASE WHEN balance_improved THEN 'true' ELSE 'false' END FROM workload_balance"
    )
    rows += [
        "SELECT 'throughput_current', orders_per_shift_current, NULL FROM tp",
        "SELECT 'throughput_optimized', orders_per_shift_optimized, NULL FROM tp",
        "SELECT 'throughput_gain_pct', gain_pct, NULL FROM tp",
    ]
    tp = _throughput_sql("k", "(SELECT 1 AS k, t.* FROM order_travel t JOIN headers h ON h.order_id = t.order_id)")
    return f", tp AS (SELECT * FROM ({tp}) WHERE recommended) " + " UNION ALL ".join(rows)


IMPACT_REPORT_SQL = _with_impact(_impact_report_sql())

PLAN_MOVE_SAVINGS_SQL = f"""
WITH targets AS ({SKU_TARGET_ZONE_SQL}), current_zones AS ({SKU_PRIMARY_ZONE_SQL}),
picks AS (SELECT sku_id, count(*) AS n FROM order_lines GROUP BY sku_id),
places AS (SELECT location_id, min(zone_id) AS zone_id FROM locations GROUP BY location_id),
stock AS (SELECT i.sku_id, p.zone_id, i.units_on_hand AS units FROM inventory i LEFT JOIN places p ON p.location_id = i.location_id),
moves AS (
    SELECT t.plan_id, t.sku_id, c.zone_id AS current_zone_id, t.target_zone_id, coalesce(n, 0)::BIGINT AS line_count,
           CASE WHEN t.distance_to_dispatch IS NULL THEN 0
                ELSE coalesce(n, 0) * (coalesce(c.distance_to_dispatch, 0) - t.distance_to_dispatch) END AS saved,
           CASE WHEN t.distance_to_dispatch IS NULL THEN 0 ELSE coalesce((
                SELECT sum(units) FROM stock s WHERE s.sku_id = t.sku_id AND s.zone_id IS DISTINCT FROM t.target_zone_id), 0) END AS units
    FROM targets t LEFT JOIN current_zones c ON c.sku_id = t.sku_id LEFT JOIN picks p ON p.sku_id = t.sku_id)
SELECT plan_id, sku_id, current_zone_id, target_zone_id, line_count, saved AS distance_saved_m, saved * 1.3 AS time_saved_s,
       units::BIGINT AS units_to_move
FROM moves
"""
