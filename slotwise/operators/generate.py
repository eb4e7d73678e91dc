"""Synthetic warehouse generation for load tests, deterministic for a seed.

Every random draw is a pure function of (seed, row id, tag) through
`xxhash64`, so the output does not depend on partitioning or on the number
of executors, and any table can be generated at any size in parallel from
`spark.range`. Rotation classes occupy fixed id ranges, so drawing a SKU of a
given class is a uniform draw inside its range: no numbering or sampling
pass over the SKU table is needed, and order lines join SKUs on their id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Category and subcategory labels of generated products.
CATEGORIES = ("apparel", "electronics", "grocery", "home", "toys")
SUBCATEGORIES_PER_CATEGORY = 4
# Rotation classes with their share of SKUs, base daily demand and order-line weight.
ROTATION = (("A", 0.20, 100.0, 4.0), ("B", 0.30, 40.0, 3.0), ("C", 0.30, 15.0, 2.0), ("D", 0.20, 3.0, 1.0))
# Types of generated zones, repeated in this order.
ZONE_TYPES = ("picking",) * 3 + ("reserve",) * 4 + ("bulk",) * 2 + ("cross_dock",)
# Sales channels with their share of orders.
CHANNELS = (("online", 0.5), ("retail", 0.3), ("wholesale", 0.2))


@dataclass(frozen=True)
class GenerationConfig:
    seed: int = 42
    skus: int = 500
    locations_per_zone: int = 20
    orders: int = 2_000
    mean_lines_per_order: float = 5.0
    max_lines_per_order: int = 10
    stocked_location_share: float = 0.9
    first_order_date: str = "2026-01-01"
    order_days: int = 90


def uniform(seed: int, row_id: Column, tag: str) -> Column:
    """A uniform draw in [0, 1) from (seed, row id, tag)."""
    h = F.xxhash64(F.lit(seed), row_id, F.lit(tag))
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def normal(seed: int, row_id: Column, tag: str) -> Column:
    """A standard normal draw (Box-Muller on two uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, row_id, tag + ":1")
    u2 = uniform(seed, row_id, tag + ":2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def exponential(seed: int, row_id: Column, tag: str, mean) -> Column:
    return -F.lit(1.0) * mean * F.log(F.lit(1.0) - uniform(seed, row_id, tag))


def _class_bounds(n: int) -> list[tuple[str, int, int, float, float]]:
    """(class, first id, last id exclusive, base demand, line weight) per rotation class."""
    out, start = [], 0
    for i, (name, share, demand, weight) in enumerate(ROTATION):
        end = n if i == len(ROTATION) - 1 else start + int(round(share * n))
        out.append((name, start, end, demand, weight))
        start = end
    return out


def generate_skus(spark: SparkSession, cfg: GenerationConfig) -> DataFrame:
    ids = spark.range(cfg.skus).withColumnRenamed("id", "n")
    n = F.col("n")
    rotation = F.lit(None).cast("string")
    base = F.lit(None).cast("double")
    for name, lo, hi, demand, _ in reversed(_class_bounds(cfg.skus)):
        inside = (n >= lo) & (n < hi)
        rotation = F.when(inside, F.lit(name)).otherwise(rotation)
        base = F.when(inside, F.lit(demand)).otherwise(base)
    cat_idx = F.floor(uniform(cfg.seed, n, "category") * len(CATEGORIES)).cast("int")
    sub_idx = F.floor(uniform(cfg.seed, n, "subcategory") * SUBCATEGORIES_PER_CATEGORY).cast("int")
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), cat_idx + 1)
    return ids.select(
        F.format_string("SKU-%010d", n).alias("sku_id"),
        category.alias("category"),
        F.concat_ws("-", category, (sub_idx + 1).cast("string")).alias("subcategory"),
        F.greatest(F.exp(F.lit(3.0) + F.lit(1.5) * normal(cfg.seed, n, "volume")), F.lit(0.01)).alias("unit_volume"),
        F.greatest(F.exp(F.lit(1.0) + F.lit(1.2) * normal(cfg.seed, n, "weight")), F.lit(0.01)).alias("unit_weight"),
        rotation.alias("rotation_class"),
        F.greatest(base * F.exp(F.lit(0.5) * normal(cfg.seed, n, "demand")), F.lit(0.1)).alias("avg_daily_demand"),
    )


def generate_zones(spark: SparkSession, n_zones: int) -> DataFrame:
    """Zones 1..n_zones, each farther from dispatch, smaller and of lower priority than the one before."""
    before = F.col("id")
    cycle = F.array(*[F.lit(kind) for kind in ZONE_TYPES])
    return spark.range(n_zones).select(
        F.format_string("Z-%02d", before + 1).alias("zone_id"),
        F.element_at(cycle, (before % len(ZONE_TYPES)).cast("int") + 1).alias("zone_type"),
        (before + 1).alias("priority_level"),
        (F.lit(10.0) + F.lit(15.0) * before).alias("distance_to_dispatch"),
        F.greatest(F.lit(5000.0) - F.lit(400.0) * before, F.lit(500.0)).alias("max_volume_capacity"),
        F.greatest(F.lit(2000.0) - F.lit(150.0) * before, F.lit(200.0)).alias("max_weight_capacity"),
    )


def generate_locations(zones: DataFrame, cfg: GenerationConfig) -> DataFrame:
    """`locations_per_zone` positions in every zone, sized from the zone's capacity."""
    per = cfg.locations_per_zone
    z = zones.select("zone_id", "max_volume_capacity", "max_weight_capacity", "priority_level").withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.lit(per - 1)))
    )
    key = F.concat_ws("#", F.col("zone_id"), F.col("k").cast("string"))
    return z.select(
        F.format_string("LOC-%s-%04d", F.col("zone_id"), F.col("k")).alias("location_id"),
        "zone_id",
        F.format_string("A%02d", (F.col("k") / 10).cast("int") + 1).alias("aisle"),
        F.format_string("R%02d", F.col("k") % 10 + 1).alias("rack"),
        (F.floor(uniform(cfg.seed, key, "level") * 4) + 1).cast("int").cast("string").alias("level"),
        F.greatest(
            F.col("max_volume_capacity") / per * (F.lit(0.8) + F.lit(0.4) * uniform(cfg.seed, key, "vcap")), F.lit(100.0)
        ).alias("max_volume_capacity"),
        F.greatest(
            F.col("max_weight_capacity") / per * (F.lit(0.8) + F.lit(0.4) * uniform(cfg.seed, key, "wcap")), F.lit(50.0)
        ).alias("max_weight_capacity"),
    )


def generate_inventory(locations: DataFrame, skus: DataFrame, cfg: GenerationConfig) -> DataFrame:
    """Most locations hold 1-4 distinct SKUs; units follow an exponential around a week of demand."""
    loc = locations.select("location_id").withColumn("_u", uniform(cfg.seed, F.col("location_id"), "stocked"))
    stocked = loc.filter(F.col("_u") < cfg.stocked_location_share)
    k = (F.floor(uniform(cfg.seed, F.col("location_id"), "slots") * 4) + 1).cast("int")
    picks = stocked.select("location_id", F.explode(F.sequence(F.lit(1), k)).alias("j"))
    key = F.concat_ws("#", F.col("location_id"), F.col("j").cast("string"))
    picks = picks.select(
        "location_id", F.format_string("SKU-%010d", F.floor(uniform(cfg.seed, key, "sku") * cfg.skus).cast("long")).alias("sku_id")
    ).distinct()
    attrs = skus.select("sku_id", "avg_daily_demand", "unit_volume", "unit_weight")
    units = F.greatest(
        F.floor(exponential(cfg.seed, F.concat_ws("#", "location_id", "sku_id"), "units", F.col("avg_daily_demand") * 7.0)),
        F.lit(1),
    ).cast("bigint")
    return (
        picks.join(attrs, "sku_id")
        .withColumn("units_on_hand", units)
        .select(
            "sku_id",
            "location_id",
            "units_on_hand",
            (F.col("units_on_hand") * F.col("unit_volume")).alias("occupied_volume"),
            (F.col("units_on_hand") * F.col("unit_weight")).alias("occupied_weight"),
        )
    )


def generate_orders(spark: SparkSession, cfg: GenerationConfig) -> DataFrame:
    n = F.col("id")
    u = uniform(cfg.seed, n, "channel")
    channel = F.lit(CHANNELS[-1][0])
    cum = 0.0
    bounds = []
    for name, share in CHANNELS:
        cum += share
        bounds.append((name, cum))
    for name, upper in reversed(bounds[:-1]):
        channel = F.when(u < upper, F.lit(name)).otherwise(channel)
    day = F.floor(uniform(cfg.seed, n, "day") * cfg.order_days).cast("int")
    order_date = F.date_add(F.to_date(F.lit(cfg.first_order_date)), day)
    seconds = F.floor(uniform(cfg.seed, n, "time") * 86_400).cast("long")
    received = (F.unix_seconds(order_date.cast("timestamp")) + seconds).cast("timestamp")
    return spark.range(cfg.orders).select(
        F.format_string("ORD-%011d", n).alias("order_id"),
        order_date.alias("order_date"),
        channel.alias("channel"),
        received.alias("received_at"),
    )


def _poisson_cdf(lam: float, k_max: int) -> list[float]:
    out, p, total = [], math.exp(-lam), 0.0
    for k in range(k_max + 1):
        total += p
        out.append(total)
        p = p * lam / (k + 1)
    return out


def generate_order_lines(orders: DataFrame, cfg: GenerationConfig) -> DataFrame:
    """Poisson line counts clamped to 1..max; SKUs drawn by rotation weight, then uniformly in class."""
    u = uniform(cfg.seed, F.col("order_id"), "lines")
    count = F.lit(cfg.max_lines_per_order)
    for k, c in reversed(list(enumerate(_poisson_cdf(cfg.mean_lines_per_order, cfg.max_lines_per_order)))):
        count = F.when(u <= c, F.lit(k)).otherwise(count)
    count = F.least(F.greatest(count, F.lit(1)), F.lit(cfg.max_lines_per_order))
    lines = orders.select("order_id", "received_at", F.explode(F.sequence(F.lit(1), count)).alias("line_no"))
    key = F.concat_ws("#", F.col("order_id"), F.col("line_no").cast("string"))
    # The weight belongs to each SKU, so a class weighs as much as all of its SKUs together.
    classes = [(name, lo, hi, demand, w * (hi - lo)) for name, lo, hi, demand, w in _class_bounds(cfg.skus)]
    total_w = sum(w for *_, w in classes) or 1.0
    uc = uniform(cfg.seed, key, "class")
    us = uniform(cfg.seed, key, "sku")
    sku_n = F.lit(None).cast("long")
    cum = 0.0
    picks = []
    for name, lo, hi, _, w in classes:
        cum += w / total_w
        picks.append((cum, lo, hi))
    for upper, lo, hi in reversed(picks):
        sku_n = F.when(uc < upper, F.lit(lo) + F.floor(us * max(hi - lo, 1)).cast("long")).otherwise(sku_n)
    sku_n = F.coalesce(sku_n, F.lit(classes[-1][1]).cast("long"))
    quantity = F.greatest(F.floor(exponential(cfg.seed, key, "qty", F.lit(2.5))), F.lit(1)).cast("bigint")
    delay = F.floor(uniform(cfg.seed, key, "delay") * 3600).cast("long")
    return lines.select(
        "order_id",
        F.format_string("SKU-%010d", sku_n).alias("sku_id"),
        quantity.alias("quantity"),
        (F.unix_seconds("received_at") + delay).cast("timestamp").alias("loaded_at"),
    )


def generate_warehouse(spark: SparkSession, zones: DataFrame, cfg: GenerationConfig = GenerationConfig()) -> dict[str, DataFrame]:
    """All six tables of a consistent synthetic warehouse over the given zone layout."""
    skus = generate_skus(spark, cfg)
    locations = generate_locations(zones, cfg)
    orders = generate_orders(spark, cfg)
    return {
        "skus": skus,
        "zones": zones,
        "locations": locations,
        "inventory": generate_inventory(locations, skus, cfg),
        "outbound_orders": orders,
        "order_lines": generate_order_lines(orders, cfg),
    }
