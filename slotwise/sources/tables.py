"""The warehouse data contract and typed readers.

Six entities make up a warehouse: skus, zones, locations, inventory, orders
and order_lines. Each has a fixed set of contract columns with declared types;
files may carry extra columns. Readers select contract columns by name, cast
them with `try_cast` (a value that does not fit becomes NULL and is caught by
validation) and turn floating NaN into NULL.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.storage import path_exists

# Contract columns per entity, in order, with their Spark SQL types.
CONTRACT: dict[str, tuple[tuple[str, str], ...]] = {
    "skus": (
        ("sku_id", "string"),
        ("category", "string"),
        ("subcategory", "string"),
        ("unit_volume", "double"),
        ("unit_weight", "double"),
        ("rotation_class", "string"),
        ("avg_daily_demand", "double"),
    ),
    "zones": (
        ("zone_id", "string"),
        ("zone_type", "string"),
        ("priority_level", "bigint"),
        ("distance_to_dispatch", "double"),
        ("max_volume_capacity", "double"),
        ("max_weight_capacity", "double"),
    ),
    "locations": (
        ("location_id", "string"),
        ("zone_id", "string"),
        ("aisle", "string"),
        ("rack", "string"),
        ("level", "string"),
        ("max_volume_capacity", "double"),
        ("max_weight_capacity", "double"),
    ),
    "inventory": (
        ("sku_id", "string"),
        ("location_id", "string"),
        ("units_on_hand", "bigint"),
        ("occupied_volume", "double"),
        ("occupied_weight", "double"),
    ),
    "orders": (
        ("order_id", "string"),
        ("order_date", "date"),
        ("channel", "string"),
    ),
    "order_lines": (
        ("order_id", "string"),
        ("sku_id", "string"),
        ("quantity", "bigint"),
    ),
}

# Optional contract columns; every other contract column is required non-null.
NULLABLE: dict[str, frozenset[str]] = {
    "skus": frozenset({"subcategory"}),
    "zones": frozenset(),
    "locations": frozenset({"rack", "level"}),
    "inventory": frozenset(),
    "orders": frozenset({"channel"}),
    "order_lines": frozenset(),
}

# Entity name -> file (table) name in a warehouse folder.
FILE_NAMES: dict[str, str] = {
    "skus": "skus",
    "zones": "zones",
    "locations": "locations",
    "inventory": "inventory",
    "orders": "outbound_orders",
    "order_lines": "order_lines",
}

# Extra columns kept by the typed readers because later stages use them.
EXTRA_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "orders": (("received_at", "timestamp"),),
    "order_lines": (("loaded_at", "timestamp"),),
}

ENTITIES = tuple(CONTRACT)

PROPOSAL_COLUMNS = (
    ("plan_id", "string"),
    ("assignment_rank", "bigint"),
    ("sku_id", "string"),
    ("target_zone_id", "string"),
    ("target_zone_slot", "string"),
    ("assignment_cost", "double"),
    ("proposed_at", "timestamp"),
)


def table_path(base: str, name: str) -> str:
    """Location of table `name` under folder `base` (`<name>.parquet`)."""
    return os.path.join(base, f"{name}.parquet")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table as stored, with no casting."""
    return spark.read.parquet(table_path(base, name))


def read_raw_entities(spark: SparkSession, base: str) -> dict[str, DataFrame | None]:
    """The contract's tables as stored; None for a table that `base` lacks."""
    names = {e: FILE_NAMES[e] for e in ENTITIES}
    return {e: read_raw(spark, base, n) if path_exists(spark, table_path(base, n)) else None for e, n in names.items()}


def _typed(column: str, sql_type: str, present: bool) -> Column:
    if not present:
        return F.lit(None).cast(sql_type).alias(column)
    value = F.col(column).try_cast(sql_type)
    if sql_type == "double":
        value = F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)
    return value.alias(column)


def conform(df: DataFrame, entity: str, keep_extra: bool = True) -> DataFrame:
    """Project `df` onto the entity's contract columns with declared types.

    Missing contract columns become typed NULL columns, so downstream code can
    always run; `required_columns` reports their absence.
    """
    present = set(df.columns)
    cols = [_typed(c, t, c in present) for c, t in CONTRACT[entity]]
    if keep_extra:
        cols += [_typed(c, t, True) for c, t in EXTRA_COLUMNS.get(entity, ()) if c in present]
    return df.select(*cols)


@dataclass(frozen=True)
class Warehouse:
    """The six typed input tables of one site, plus optional planning tables."""

    skus: DataFrame
    zones: DataFrame
    locations: DataFrame
    inventory: DataFrame
    orders: DataFrame
    order_lines: DataFrame
    layout_proposals: DataFrame | None = None

    def table(self, entity: str) -> DataFrame:
        return getattr(self, entity)


def read_entity(spark: SparkSession, base: str, entity: str) -> DataFrame:
    """Read one entity of a warehouse folder with its declared types."""
    return conform(read_raw(spark, base, FILE_NAMES[entity]), entity)


def read_proposals(spark: SparkSession, base: str) -> DataFrame:
    """Read planners' layout proposals with declared types."""
    raw = read_raw(spark, base, "layout_proposals")
    return raw.select(*[_typed(c, t, c in raw.columns) for c, t in PROPOSAL_COLUMNS])


def read_warehouse(spark: SparkSession, base: str, with_proposals: bool = True) -> Warehouse:
    """Lazily read all warehouse tables under `base`."""
    tables = {e: read_entity(spark, base, e) for e in ENTITIES}
    proposals = None
    if with_proposals and path_exists(spark, table_path(base, "layout_proposals")):
        proposals = read_proposals(spark, base)
    return Warehouse(layout_proposals=proposals, **tables)


# ---------------------------------------------------------------------------
# Keyed views used by the analytic stages. Raw tables may repeat rows or keys;
# these give one row per key, chosen deterministically.


def sku_master(skus: DataFrame) -> DataFrame:
    """One row per non-null sku_id.

    Where an id has conflicting rows, the row that is smallest by its column
    values supplies the attributes; the choice is stable across runs and
    partitionings.
    """
    attrs = [c for c, _ in CONTRACT["skus"] if c != "sku_id"]
    return (
        skus.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(F.min(F.struct(*attrs)).alias("_m"))
        .select("sku_id", *[F.col(f"_m.{c}").alias(c) for c in attrs])
    )


def location_master(locations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null location_id (repeated rows are identical copies).

    `columns` limits the attributes carried, so the scan reads only those;
    zone_id leads the ordering either way, so every subset agrees on the zone.
    """
    attrs = [c for c, _ in CONTRACT["locations"] if c != "location_id" and (columns is None or c in columns)]
    return (
        locations.filter(F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.min(F.struct(*attrs)).alias("_m"))
        .select("location_id", *[F.col(f"_m.{c}").alias(c) for c in attrs])
    )


# ---------------------------------------------------------------------------
# Files in other formats and stage tables


# Text is kept exactly as written: no trimming (a rotation class " D" must stay
# invalid), and empty text stays distinct from NULL.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _csv_reader(spark: SparkSession):
    return spark.read.options(inferSchema="false", **CSV_OPTIONS)


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table to `<folder>/<name>.<fmt>`, which must be new, and return the paths.

    CSV output is headed; no table is squeezed into a single file.
    """
    paths = {}
    for name, df in tables.items():
        path = os.path.join(folder, f"{name}.{fmt}")
        writer = df.write
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(path)
        elif fmt == "parquet":
            writer.parquet(path)
        else:
            raise ValueError(f"unsupported format {fmt!r}")
        paths[name] = path
    return paths


def read_tables(spark: SparkSession, folder: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read stage tables written by `write_tables`; fails listing every missing table."""
    missing = [n for n in names if not path_exists(spark, os.path.join(folder, f"{n}.{fmt}"))]
    if missing:
        raise FileNotFoundError(f"missing tables in {folder}: {', '.join(missing)}")
    out = {}
    for n in names:
        path = os.path.join(folder, f"{n}.{fmt}")
        out[n] = spark.read.parquet(path) if fmt == "parquet" else _csv_reader(spark).csv(path)
    return out
