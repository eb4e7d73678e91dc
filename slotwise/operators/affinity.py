"""Which products are ordered together, and whether they are stored apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.impact import IMPACT_CTES


def ordered_together(order_lines: DataFrame, orders: DataFrame, primary_zone: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of SKUs that at least `min_orders` known orders hold together, with lift and home zones.

    An order holds a SKU or doesn't: quantities, repeated lines and repeated headers
    change nothing. `lift` is how much more often the two meet than if orders chose
    them independently. SKUs on fewer than `min_orders` orders can't be in a pair and
    go before pairs are formed; pairs are formed order by order, so the lines of a
    busy SKU stay spread over all orders. `primary_zone` has a row per stocked SKU.
    """
    known = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    held = order_lines.select("order_id", "sku_id").filter(F.col("sku_id").isNotNull()).distinct().join(known, "order_id", "left_semi")
    n_orders = held.agg(F.count_distinct("order_id").alias("_all"))
    per_sku = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_orders")).filter(F.col("_orders") >= min_orders)
    often = held.join(per_sku.select("sku_id"), "sku_id", "left_semi")
    first, second = often.withColumnRenamed("sku_id", "sku_a"), often.withColumnRenamed("sku_id", "sku_b")
    pairs = (
        first.join(second, "order_id")
        .filter("sku_a < sku_b")
        .groupBy("sku_a", "sku_b")
        .agg(F.count(F.lit(1)).alias("shared_orders"))
        .filter(F.col("shared_orders") >= min_orders)
    )
    about = per_sku.join(primary_zone.select("sku_id", "zone_id"), "sku_id", "left")
    for side in ("a", "b"):
        pairs = pairs.join(about.toDF(f"sku_{side}", f"orders_{side}", f"zone_{side}"), f"sku_{side}")
    lift = F.col("shared_orders").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.crossJoin(F.broadcast(n_orders)).select(
        "sku_a", "sku_b", "shared_orders", "orders_a", "orders_b", lift.alias("lift"), "zone_a", "zone_b",
        (F.col("zone_a") != F.col("zone_b")).alias("stored_apart"),
    )


# DuckDB statement stating what the table holds, over views named after the warehouse tables.

ORDERED_TOGETHER_SQL = f"""
WITH {IMPACT_CTES},
held AS (SELECT DISTINCT order_id, sku_id FROM order_lines
         WHERE sku_id IS NOT NULL AND order_id IN (SELECT order_id FROM outbound_orders WHERE order_id IS NOT NULL)),
per_sku AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
together AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS shared_orders
             FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
             GROUP BY a.sku_id, b.sku_id HAVING count(*) >= 2)
SELECT t.*, x.n AS orders_a, y.n AS orders_b,
       t.shared_orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (x.n::DOUBLE * y.n) AS lift,
       p.zone_id AS zone_a, r.zone_id AS zone_b, p.zone_id <> r.zone_id AS stored_apart
FROM together t JOIN per_sku x ON x.sku_id = t.sku_a JOIN per_sku y ON y.sku_id = t.sku_b
LEFT JOIN primary_zone p ON p.sku_id = t.sku_a LEFT JOIN primary_zone r ON r.sku_id = t.sku_b
"""
