"""Stock and product master held against what was ordered: cover, free space and rotation classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.config import DiagnosticConfig
from slotwise.functions.ranking import sum_before
from slotwise.functions.skew import hot_key_left_join
from slotwise.operators.assignment import first_moves
from slotwise.operators.features import FEATURE_CTES
from slotwise.operators.impact import exact_sum
from slotwise.operators.quality import ROTATION_CLASSES
from slotwise.sources.tables import location_master


def stock_cover(skus: DataFrame, inventory: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per SKU: units in stock, mean demand per calendar day, its variation, and the days the stock lasts.

    A line falls on the earliest date of its order; lines without an order header
    are left out. Variation is the population standard deviation over all days of
    the period, divided by the mean. It and the days of cover are null where
    the mean is 0 or less.
    """
    dates = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_date").alias("day"))
    period = orders.agg((F.datediff(F.max("order_date"), F.min("order_date")) + 1).alias("_days"))
    # Lines become one row per SKU and order before they meet the dates.
    per_order = (
        order_lines.filter(F.col("sku_id").isNotNull()).groupBy("order_id", "sku_id").agg(F.sum("quantity").alias("units"))
    )
    daily = per_order.join(dates, "order_id").filter("day IS NOT NULL").groupBy("sku_id", "day").agg(F.sum("units").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("decimal(18,0)")
    demand = daily.groupBy("sku_id").agg(F.sum(units).alias("_sum"), F.sum(units * units).alias("_squares"))
    stock = inventory.groupBy("sku_id").agg(F.sum("units_on_hand").alias("_stock"))

    total = F.coalesce("_sum", F.lit(0)).cast("double")
    mean = total / F.col("_days")
    # Days without lines add nothing to either sum.
    deviation = F.sqrt(F.greatest(F.col("_squares").cast("double") * F.col("_days") - total * total, F.lit(0.0))) / F.col("_days")
    on_hand = F.coalesce("_stock", F.lit(0)).cast("bigint")
    return (
        skus.select("sku_id")
        .filter(F.col("sku_id").isNotNull())
        .distinct()
        .join(stock, "sku_id", "left")
        .join(demand, "sku_id", "left")
        .crossJoin(F.broadcast(period))
        .select(
            "sku_id",
            on_hand.alias("units_on_hand"),
            F.coalesce(mean, F.lit(0.0)).alias("mean_daily_units"),
            F.when(mean > 0, deviation / mean).alias("demand_variation"),
            F.when(mean > 0, on_hand / mean).alias("days_of_cover"),
        )
    )


def zone_capacity_headroom(zones: DataFrame, location_util: DataFrame) -> DataFrame:
    """Per zone: capacity, use and free space of its locations; an overfull location has no free space."""

    def total(value, name: str):
        return F.coalesce(F.sum(value), F.lit(0.0)).alias(name)

    volume, weight = F.col("max_volume_capacity"), F.col("max_weight_capacity")
    used_volume, used_weight = F.col("total_occupied_volume"), F.col("total_occupied_weight")
    per_zone = location_util.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("location_count"),
        total(volume, "volume_capacity"),
        total(used_volume, "used_volume"),
        total(F.when(volume > used_volume, volume - used_volume), "free_volume"),
        total(weight, "weight_capacity"),
        total(used_weight, "used_weight"),
        total(F.when(weight > used_weight, weight - used_weight), "free_weight"),
    )
    return zones.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct().join(per_zone, "zone_id", "left").fillna(0)


def zone_resizing(headroom: DataFrame, config: DiagnosticConfig = DiagnosticConfig()) -> DataFrame:
    """Per zone of `zone_capacity_headroom`: the least change of capacity that brings its use into the healthy range.

    The range lies between the limits from which zones are flagged as under- and overused.
    A zone grows if it is short of volume or of weight, and shrinks only if it has too much of both.
    """

    def change(kind: str):
        used, capacity = F.col(f"used_{kind}"), F.col(f"{kind}_capacity")
        short = used / (config.overutilized_pct / 100) - capacity
        spare = used / (config.underutilized_pct / 100) - capacity
        return F.when(short > 0, short).when(spare < 0, spare).otherwise(0.0)

    volume, weight = F.col("volume_capacity_change"), F.col("weight_capacity_change")
    advice = F.when((volume > 0) | (weight > 0), "grow").when((volume < 0) & (weight < 0), "shrink").otherwise("keep")
    changes = headroom.select("zone_id", change("volume").alias("volume_capacity_change"), change("weight").alias("weight_capacity_change"))
    return changes.withColumn("recommendation", advice)


def order_fill_rate(orders: DataFrame, order_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per order: how much of it today's stock would serve if all orders came again in their order.

    Orders are served by date, then by id; those whose headers have no date come last. Each gets what it
    asks for of a SKU or what earlier orders left. Lines without an order header, a SKU
    or a positive quantity ask for nothing.
    """
    dates = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    asked = order_lines.filter("sku_id IS NOT NULL AND quantity > 0").groupBy("order_id", "sku_id").agg(F.sum("quantity").alias("_units"))
    in_turn = [F.col("order_date").asc_nulls_last(), F.col("order_id")]
    asked = sum_before(asked.join(dates, "order_id"), "sku_id", in_turn, "_units", "_before")
    stock = inventory.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(F.sum("units_on_hand").alias("_stock"))
    left = F.greatest(F.coalesce("_stock", F.lit(0)) - F.col("_before"), F.lit(0))
    served = hot_key_left_join(asked, stock, "sku_id", F.col("order_id")).withColumn("_served", F.least("_units", left))
    per_order = served.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.sum("_units").alias("ordered_units"), F.sum("_served").alias("filled_units")
    )
    return per_order.withColumn("fill_rate", F.col("filled_units") / F.col("ordered_units")).withColumn(
        "filled_completely", F.col("filled_units") == F.col("ordered_units")
    )


def rotation_class_review(skus: DataFrame, demand: DataFrame) -> DataFrame:
    """Per SKU: the class it carries, the class its orders earn, and whether they agree.

    `demand` has sku_id and order_count. A class is earned by the share of SKUs that
    more orders ask for: A below 20 %, B below 50 %, C below 80 %, else D. SKUs
    with equal order counts earn the same class.
    """
    rotation = F.col("rotation_class")
    carried = (
        skus.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.max(rotation).alias("rotation_class"),
            F.collect_set(F.when(rotation.isin(*ROTATION_CLASSES), rotation)).alias("_classes"),
        )
        .join(demand.select("sku_id", "order_count"), "sku_id", "left")
        .fillna(0, ["order_count"])
    )
    # n different order counts take n * n / 2 order lines, so this table stays small.
    counts = carried.groupBy("order_count").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("order_count").desc())
    share = (F.sum("_n").over(higher) - F.col("_n")) / F.sum("_n").over(Window.partitionBy())
    earned = F.when(share < 0.2, "A").when(share < 0.5, "B").when(share < 0.8, "C").otherwise("D")
    return carried.join(counts.select("order_count", earned.alias("earned_class")), "order_count").select(
        "sku_id", "rotation_class", "order_count", "earned_class", F.array_contains("_classes", F.col("earned_class")).alias("class_holds")
    )


def plan_space_check(proposals: DataFrame, inventory: DataFrame, locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Per plan and zone: volume and weight that enter and leave, and whether what is there then fits.

    A SKU whose first proposed move leads to one of `zones` takes all its stock there, also that in unknown places;
    other SKUs stay. Stock is summed by SKU and zone before it meets the plans, so a
    SKU stocked all over the site adds one row per zone to each plan that moves it.
    """
    ids = zones.select("zone_id").filter(F.col("zone_id").isNotNull()).distinct()
    places = location_master(locations, ["zone_id", "max_volume_capacity", "max_weight_capacity"]).join(ids, "zone_id")
    capacity = places.groupBy("zone_id").agg(
        exact_sum(F.col("max_volume_capacity")).alias("volume_capacity"), exact_sum(F.col("max_weight_capacity")).alias("weight_capacity")
    )
    stock = (
        inventory.join(places.select("location_id", "zone_id"), "location_id", "left")
        .groupBy("sku_id", "zone_id")
        .agg(exact_sum(F.col("occupied_volume")).alias("volume"), exact_sum(F.col("occupied_weight")).alias("weight"))
    )
    now = stock.groupBy("zone_id").agg(exact_sum(F.col("volume")).alias("volume_now"), exact_sum(F.col("weight")).alias("weight_now"))
    moved = (
        first_moves(proposals)
        .join(ids.withColumnRenamed("zone_id", "target_zone_id"), "target_zone_id")
        .join(stock, "sku_id")
        .filter(~F.col("zone_id").eqNullSafe(F.col("target_zone_id")))
    )
    ways = F.inline(F.array(*(F.struct(F.col(c).alias("at"), F.lit(way).alias("way")) for c, way in (("target_zone_id", 1), ("zone_id", -1)))))
    flows = moved.select("plan_id", "volume", "weight", ways)
    sums = {f"{name}_{kind}": exact_sum(F.when(F.col("way") == way, F.col(kind))) for name, way in (("incoming", 1), ("outgoing", -1)) for kind in ("volume", "weight")}
    flows = flows.groupBy("plan_id", F.col("at").alias("zone_id")).agg(*(value.alias(name) for name, value in sums.items()))
    # A row for every plan and zone: both are few.
    grid = proposals.select("plan_id").distinct().crossJoin(ids)
    wide = grid.join(flows, ["plan_id", "zone_id"], "left").join(now, "zone_id", "left").join(capacity, "zone_id", "left").fillna(0)
    for kind in ("volume", "weight"):
        wide = wide.withColumn(f"{kind}_after", F.col(f"{kind}_now") + F.col(f"incoming_{kind}") - F.col(f"outgoing_{kind}"))
    fits = (F.col("volume_after") <= F.col("volume_capacity")) & (F.col("weight_after") <= F.col("weight_capacity"))
    numbers = [f"{name}_{kind}" if name in ("incoming", "outgoing") else f"{kind}_{name}" for kind in ("volume", "weight") for name in ("incoming", "outgoing", "after", "capacity")]
    return wide.select("plan_id", "zone_id", *(F.col(n).cast("double").alias(n) for n in numbers), fits.alias("fits"))


# DuckDB statements stating what the tables hold, over views named after the warehouse tables.

STOCK_COVER_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM outbound_orders),
dated AS (SELECT order_id, min(order_date) AS day FROM outbound_orders GROUP BY order_id),
daily AS (
    SELECT l.sku_id, d.day, sum(l.quantity) AS units
    FROM order_lines l JOIN dated d ON d.order_id = l.order_id GROUP BY ALL),
ids AS (SELECT DISTINCT sku_id FROM skus WHERE sku_id IS NOT NULL),
stats AS (
    SELECT i.sku_id, avg(coalesce(y.units, 0)) AS mean, stddev_pop(coalesce(y.units, 0)) AS deviation
    FROM ids i CROSS JOIN days LEFT JOIN daily y ON y.sku_id = i.sku_id AND y.day = days.day GROUP BY i.sku_id),
stock AS (SELECT sku_id, sum(units_on_hand) AS units FROM inventory GROUP BY sku_id)
SELECT s.sku_id, coalesce(k.units, 0)::BIGINT AS units_on_hand, s.mean AS mean_daily_units,
       CASE WHEN s.mean > 0 THEN s.deviation / s.mean END AS demand_variation,
       CASE WHEN s.mean > 0 THEN coalesce(k.units, 0) / s.mean END AS days_of_cover
FROM stats s LEFT JOIN stock k ON k.sku_id = s.sku_id
"""

ZONE_CAPACITY_HEADROOM_SQL = f"""
WITH {FEATURE_CTES}
SELECT z.zone_id, count(u.location_id)::BIGINT AS location_count,
       coalesce(sum(u.max_volume_capacity), 0) AS volume_capacity, coalesce(sum(u.total_occupied_volume), 0) AS used_volume,
       coalesce(sum(greatest(u.max_volume_capacity - u.total_occupied_volume, 0)), 0) AS free_volume,
       coalesce(sum(u.max_weight_capacity), 0) AS weight_capacity, coalesce(sum(u.total_occupied_weight), 0) AS used_weight,
       coalesce(sum(greatest(u.max_weight_capacity - u.total_occupied_weight, 0)), 0) AS free_weight
FROM (SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL) z
LEFT JOIN location_util u ON u.zone_id = z.zone_id GROUP BY z.zone_id
"""

ROTATION_CLASS_REVIEW_SQL = """
WITH orders_of AS (SELECT sku_id, count(DISTINCT order_id) AS n FROM order_lines GROUP BY sku_id),
carried AS (
    SELECT s.sku_id, max(s.rotation_class) AS rotation_class, list(s.rotation_class) AS classes,
           coalesce(any_value(o.n), 0)::BIGINT AS order_count
    FROM skus s LEFT JOIN orders_of o ON o.sku_id = s.sku_id WHERE s.sku_id IS NOT NULL GROUP BY s.sku_id),
placed AS (
    SELECT *, (rank() OVER (ORDER BY order_count DESC) - 1) / count(*) OVER () AS share FROM carried),
earned AS (
    SELECT *, CASE WHEN share < 0.2 THEN 'A' WHEN share < 0.5 THEN 'B' WHEN share < 0.8 THEN 'C' ELSE 'D' END AS earned_class
    FROM placed)
SELECT sku_id, rotation_class, order_count, earned_class, coalesce(list_contains(classes, earned_class), FALSE) AS class_holds
FROM earned
"""

PLAN_SPACE_CHECK_SQL = """
WITH places AS (
    SELECT location_id, min(zone_id) AS zone_id, min(max_volume_capacity) AS v, min(max_weight_capacity) AS w
    FROM locations WHERE location_id IS NOT NULL AND zone_id IN (SELECT zone_id FROM zones) GROUP BY location_id),
first_moves AS (
    SELECT plan_id, sku_id, arg_min(target_zone_id, assignment_rank) AS target
    FROM layout_proposals WHERE target_zone_id IS NOT NULL GROUP BY ALL),
stock AS (
    SELECT i.sku_id, p.zone_id, i.occupied_volume AS v, coalesce(i.occupied_weight, 0) AS w
    FROM inventory i LEFT JOIN places p ON p.location_id = i.location_id),
moved AS (
    SELECT m.plan_id, m.target, s.* FROM first_moves m JOIN stock s ON s.sku_id = m.sku_id
    WHERE m.target IN (SELECT zone_id FROM zones) AND s.zone_id IS DISTINCT FROM m.target),
figures AS (
    SELECT p.plan_id, z.zone_id,
           coalesce((SELECT sum(v) FROM moved m WHERE m.plan_id = p.plan_id AND m.target = z.zone_id), 0) AS vi,
           coalesce((SELECT sum(v) FROM moved m WHERE m.plan_id = p.plan_id AND m.zone_id = z.zone_id), 0) AS vo,
           coalesce((SELECT sum(w) FROM moved m WHERE m.plan_id = p.plan_id AND m.target = z.zone_id), 0) AS wi,
           coalesce((SELECT sum(w) FROM moved m WHERE m.plan_id = p.plan_id AND m.zone_id = z.zone_id), 0) AS wo,
           coalesce((SELECT sum(v) FROM stock s WHERE s.zone_id = z.zone_id), 0) AS vn,
           coalesce((SELECT sum(w) FROM stock s WHERE s.zone_id = z.zone_id), 0) AS wn,
           coalesce((SELECT sum(v) FROM places s WHERE s.zone_id = z.zone_id), 0) AS vc,
           coalesce((SELECT sum(w) FROM places s WHERE s.zone_id = z.zone_id), 0) AS wc
    FROM (SELECT DISTINCT plan_id FROM layout_proposals) p, (SELECT DISTINCT zone_id FROM zones) z)
SELECT plan_id, zone_id, vi AS incoming_volume, vo AS outgoing_volume, vn + vi - vo AS volume_after, vc AS volume_capacity,
       wi AS incoming_weight, wo AS outgoing_weight, wn + wi - wo AS weight_after, wc AS weight_capacity,
       vn + vi - vo <= vc AND wn + wi - wo <= wc AS fits
FROM figures
"""

ZONE_RESIZING_SQL = f"""
WITH headroom AS ({ZONE_CAPACITY_HEADROOM_SQL}),
changes AS (
    SELECT zone_id,
           CASE WHEN used_volume > 0.85 * volume_capacity THEN used_volume / 0.85 - volume_capacity
                WHEN used_volume < 0.20 * volume_capacity THEN used_volume / 0.20 - volume_capacity ELSE 0 END AS v,
           CASE WHEN used_weight > 0.85 * weight_capacity THEN used_weight / 0.85 - weight_capacity
                WHEN used_weight < 0.20 * weight_capacity THEN used_weight / 0.20 - weight_capacity ELSE 0 END AS w
    FROM headroom)
SELECT zone_id, v AS volume_capacity_change, w AS weight_capacity_change,
       CASE WHEN greatest(v, w) > 0 THEN 'grow' WHEN greatest(v, w) < 0 THEN 'shrink' ELSE 'keep' END AS recommendation
FROM changes
"""

ORDER_FILL_RATE_SQL = """
WITH dates AS (SELECT order_id, min(order_date) AS day FROM outbound_orders GROUP BY order_id),
stock AS (SELECT sku_id, greatest(sum(units_on_hand), 0) AS units FROM inventory GROUP BY sku_id),
asked AS (
    SELECT l.order_id, d.day, l.sku_id, sum(l.quantity) AS units
    FROM order_lines l JOIN dates d ON d.order_id = l.order_id WHERE l.quantity > 0 AND l.sku_id IS NOT NULL GROUP BY ALL),
running AS (SELECT *, sum(units) OVER (PARTITION BY sku_id ORDER BY day NULLS LAST, order_id) AS until FROM asked),
served AS (
    SELECT r.*, least(r.units, greatest(coalesce(s.units, 0) - (r.until - r.units), 0)) AS filled
    FROM running r LEFT JOIN stock s ON s.sku_id = r.sku_id)
SELECT order_id, day AS order_date, sum(units)::BIGINT AS ordered_units, sum(filled)::BIGINT AS filled_units,
       sum(filled) / sum(units) AS fill_rate, sum(filled) = sum(units) AS filled_completely
FROM served GROUP BY ALL
"""
