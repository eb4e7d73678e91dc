"""Data-contract checks over the six warehouse tables.

Each check returns a small table of rule results instead of raising, so one
run reports every failure. All row rules of an entity run as a single
aggregate pass over that table; key and foreign-key rules are grouped
aggregates, which Spark distributes by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.tables import CONTRACT, NULLABLE

PRIMARY_KEYS = (("skus", "sku_id"), ("zones", "zone_id"), ("locations", "location_id"), ("orders", "order_id"))

RANGE_RULES = (
    ("skus", "unit_volume", "gt_zero"),
    ("skus", "unit_weight", "gt_zero"),
    ("zones", "max_volume_capacity", "gt_zero"),
    ("zones", "max_weight_capacity", "gt_zero"),
    ("locations", "max_volume_capacity", "gt_zero"),
    ("locations", "max_weight_capacity", "gt_zero"),
    ("order_lines", "quantity", "gt_zero"),
    ("skus", "avg_daily_demand", "ge_zero"),
    ("zones", "distance_to_dispatch", "ge_zero"),
    ("inventory", "units_on_hand", "ge_zero"),
    ("inventory", "occupied_volume", "ge_zero"),
    ("inventory", "occupied_weight", "ge_zero"),
    ("zones", "priority_level", "ge_one"),
)

FOREIGN_KEYS = (
    ("locations", "zone_id", "zones", "zone_id"),
    ("inventory", "sku_id", "skus", "sku_id"),
    ("inventory", "location_id", "locations", "location_id"),
    ("order_lines", "order_id", "orders", "order_id"),
    ("order_lines", "sku_id", "skus", "sku_id"),
)

ROTATION_CLASSES = ("A", "B", "C", "D")

# Plain decimal or exponent number, and optional sign with digits only.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _union(frames: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    return reduce(DataFrame.unionByName, frames) if frames else _empty(spark, schema)


def _null_or_nan(c: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def required_columns(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """(entity, column_name, present) for every contract column."""
    rows = []
    for entity, cols in CONTRACT.items():
        df = tables.get(entity)
        present = set(df.columns) if df is not None else set()
        rows += [(entity, c, c in present) for c, _ in cols]
    return spark.createDataFrame(rows, "entity string, column_name string, present boolean")


def not_null_counts(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Nulls (and NaN) per required column; one aggregate pass per table."""
    frames = []
    for entity, cols in CONTRACT.items():
        df = tables.get(entity)
        if df is None:
            continue
        types = dict(df.dtypes)
        req = [c for c, _ in cols if c not in NULLABLE[entity] and c in types]
        if not req:
            continue
        wide = df.agg(*[F.count_if(_null_or_nan(F.col(c), types[c])).cast("bigint").alias(c) for c in req])
        frames.append(
            wide.unpivot([], req, "column_name", "null_count").select(
                F.lit(entity).alias("entity"), "column_name", "null_count"
            )
        )
    return _union(frames, spark, "entity string, column_name string, null_count bigint")


def unique_keys(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Rows beyond the first per primary key, and keys on more than one row.

    All null keys count as one key value.
    """
    frames = []
    for entity, key in PRIMARY_KEYS:
        df = tables.get(entity)
        if df is None or key not in df.columns:
            continue
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_key.agg(
                (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
                F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_keys"),
            ).select(
                F.lit(entity).alias("entity"),
                F.lit(key).alias("column_name"),
                F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
                F.coalesce(F.col("duplicate_keys"), F.lit(0)).cast("bigint").alias("duplicate_keys"),
            )
        )
    return _union(frames, spark, "entity string, column_name string, duplicate_rows bigint, duplicate_keys bigint")


def _breaks(c: Column, rule: str) -> Column:
    value = c.try_cast("double")
    if rule == "gt_zero":
        return value <= 0
    if rule == "ge_zero":
        return value < 0
    return value < 1


def range_violations(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Values breaking the numeric range rules; nulls pass."""
    frames = []
    for entity in CONTRACT:
        df = tables.get(entity)
        rules = [(c, r) for e, c, r in RANGE_RULES if e == entity and df is not None and c in df.columns]
        if not rules:
            continue
        names = [f"{c}__{r}" for c, r in rules]
        wide = df.agg(
            *[F.count_if(F.coalesce(_breaks(F.col(c), r), F.lit(False))).cast("bigint").alias(n) for (c, r), n in zip(rules, names)]
        )
        tall = wide.unpivot([], names, "_key", "violations")
        frames.append(
            tall.select(
                F.lit(entity).alias("entity"),
                F.split("_key", "__").getItem(0).alias("column_name"),
                F.split("_key", "__").getItem(1).alias("rule"),
                "violations",
            )
        )
    return _union(frames, spark, "entity string, column_name string, rule string, violations bigint")


def rotation_domain(skus: DataFrame) -> DataFrame:
    """Counts per offending rotation_class value (null included); none when all pass."""
    bad = ~F.coalesce(F.col("rotation_class").isin(*ROTATION_CLASSES), F.lit(False))
    return (
        skus.filter(bad)
        .groupBy("rotation_class")
        .agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    )


def foreign_keys(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Orphan rows (null or unmatched) and distinct orphan values per foreign key.

    Child rows and parent keys are counted per value together: one grouping and
    no join, and one row per value and partition is shuffled, however often a busy
    SKU occurs. Nulls are one value that never matches.
    """
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        c = tables.get(child)
        p = tables.get(parent)
        if c is None or p is None or col not in c.columns or pcol not in p.columns:
            continue
        keys = p.select(F.col(pcol).alias(col), F.lit(0).alias("_child")).filter(F.col(col).isNotNull())
        per_value = c.select(col, F.lit(1).alias("_child")).union(keys).groupBy(col)
        orphans = per_value.agg(F.sum("_child").alias("_rows"), F.min("_child").alias("_orphan")).filter("_orphan = 1")
        stats = orphans.agg(F.sum("_rows").alias("_rows"), F.count(col).alias("_distinct"))
        frames.append(
            stats.select(
                F.lit(child).alias("child"),
                F.lit(col).alias("column_name"),
                F.lit(parent).alias("parent"),
                F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.col("_distinct").cast("bigint").alias("distinct_orphans"),
            )
        )
    return _union(
        frames, spark, "child string, column_name string, parent string, orphan_rows bigint, distinct_orphans bigint"
    )


def type_coercion(uploads: DataFrame) -> DataFrame:
    """Texts that do not read as their contract type (trimmed; nulls not counted)."""
    checks = (
        ("units_on_hand", "bigint", INTEGER_PATTERN),
        ("occupied_volume", "double", DECIMAL_PATTERN),
        ("occupied_weight", "double", DECIMAL_PATTERN),
    )
    wide = uploads.agg(
        *[
            F.count_if(F.col(c).isNotNull() & ~F.trim(F.col(c).cast("string")).rlike(p)).cast("bigint").alias(c)
            for c, _, p in checks
        ]
    )
    types = F.create_map(*[x for c, t, _ in checks for x in (F.lit(c), F.lit(t))])
    return wide.unpivot([], [c for c, _, _ in checks], "column_name", "bad_values").select(
        "column_name", F.element_at(types, F.col("column_name")).alias("target_type"), "bad_values"
    )


VIOLATION_SCHEMA = "entity string, rule string, column_name string, violations bigint"


def row_rules(entity: str, df: DataFrame, nullable: frozenset[str]) -> list[tuple[str, str, Column]]:
    """(rule, column, offending-row condition) for every row-level rule of `entity`."""
    types = dict(df.dtypes)
    rules = []
    for c, _ in CONTRACT[entity]:
        if c in types and c not in nullable:
            rules.append(("not_null", c, _null_or_nan(F.col(c), types[c])))
    for e, c, r in RANGE_RULES:
        if e == entity and c in types:
            rules.append((r, c, F.coalesce(_breaks(F.col(c), r), F.lit(False))))
    if entity == "skus" and "rotation_class" in types:
        rules.append(
            ("rotation_domain", "rotation_class", ~F.coalesce(F.col("rotation_class").isin(*ROTATION_CLASSES), F.lit(False)))
        )
    return rules


def warehouse_violations(
    spark: SparkSession, tables: dict[str, DataFrame | None], nullable: dict[str, frozenset[str]] = NULLABLE
) -> DataFrame:
    """Every contract rule over the six tables as (entity, rule, column_name, violations).

    `nullable` names the columns of each table that may be null.

    All row rules of one table (nulls, ranges, rotation domain) are counted in
    a single aggregate pass over that table; key rules are one grouped
    aggregate per key, and so are foreign keys, over child and parent together.
    """
    missing = [e for e in CONTRACT if tables.get(e) is None]
    present = [e for e in CONTRACT if e not in missing]
    parts = [
        required_columns(spark, {e: tables[e] for e in present})
        .filter(F.col("entity").isin(*present))
        .select(
            "entity",
            F.lit("required_column").alias("rule"),
            "column_name",
            F.when(F.col("present"), 0).otherwise(1).cast("bigint").alias("violations"),
        )
    ]
    for entity in present:
        rules = row_rules(entity, tables[entity], nullable[entity])
        if not rules:
            continue
        names = [f"{r}__{c}" for r, c, _ in rules]
        wide = tables[entity].agg(*[F.count_if(cond).cast("bigint").alias(n) for (_, _, cond), n in zip(rules, names)])
        parts.append(
            wide.unpivot([], names, "_key", "violations").select(
                F.lit(entity).alias("entity"),
                F.split("_key", "__").getItem(0).alias("rule"),
                F.split("_key", "__").getItem(1).alias("column_name"),
                "violations",
            )
        )
    parts.append(
        unique_keys(spark, tables).select(
            "entity", F.lit("unique").alias("rule"), "column_name", F.col("duplicate_rows").alias("violations")
        )
    )
    parts.append(
        foreign_keys(spark, tables).select(
            F.col("child").alias("entity"), F.lit("foreign_key").alias("rule"), "column_name", F.col("orphan_rows").alias("violations")
        )
    )
    if missing:
        parts.append(spark.createDataFrame([(e, "table_present", None, 1) for e in missing], VIOLATION_SCHEMA))
    return reduce(DataFrame.unionByName, parts)


def validation_summary(violations: DataFrame) -> DataFrame:
    """Pass or fail and failed-rule count per entity."""
    return violations.groupBy("entity").agg(
        F.count_if(F.col("violations") > 0).cast("bigint").alias("failed_rules"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("total_violations"),
    ).withColumn("passed", F.col("failed_rules") == 0)


# ---------------------------------------------------------------------------
# Raw stock-upload audit

UPLOAD_RULES = (
    ("missing_value", "error"),
    ("non_numeric", "warning"),
    ("fractional_integer", "warning"),
    ("unknown_sku", "error"),
    ("extra_column", "warning"),
)


def stock_upload_audit(uploads: DataFrame, skus: DataFrame) -> DataFrame:
    """Per (batch, rule): errors and warnings of raw text stock uploads.

    Uploads are read as text and never cast: numbers are recognised by
    pattern after trimming spaces.
    """
    value_cols = ("sku_id", "location_id", "units_on_hand", "occupied_volume", "occupied_weight")
    numeric_cols = ("units_on_hand", "occupied_volume", "occupied_weight")
    missing = sum((F.col(c).isNull().cast("int") for c in value_cols), F.lit(0))
    non_numeric = sum(
        ((F.col(c).isNotNull() & ~F.trim(F.col(c)).rlike(DECIMAL_PATTERN)).cast("int") for c in numeric_cols), F.lit(0)
    )
    units = F.trim(F.col("units_on_hand"))
    units_value = units.try_cast("double")
    fractional = (
        F.col("units_on_hand").isNotNull()
        & units.rlike(DECIMAL_PATTERN)
        & F.coalesce(units_value != F.rint(units_value), F.lit(False))
    ).cast("int")
    has_remarks = F.col("remarks").isNotNull() if "remarks" in uploads.columns else F.lit(False)
    per_batch = uploads.groupBy("batch_id").agg(
        F.sum(missing).cast("bigint").alias("missing_value"),
        F.sum(non_numeric).cast("bigint").alias("non_numeric"),
        F.sum(fractional).cast("bigint").alias("fractional_integer"),
        F.max(has_remarks.cast("int")).cast("bigint").alias("extra_column"),
    )
    known = skus.select("sku_id").filter(F.col("sku_id").isNotNull()).distinct()
    unknown = (
        uploads.filter(F.col("sku_id").isNotNull())
        .select("batch_id", "sku_id")
        .distinct()
        .join(known, "sku_id", "left_anti")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("unknown_sku"))
    )
    wide = per_batch.join(unknown, "batch_id", "left").fillna(0, ["unknown_sku"])
    names = [r for r, _ in UPLOAD_RULES]
    severity = F.create_map(*[x for r, s in UPLOAD_RULES for x in (F.lit(r), F.lit(s))])
    errors = [r for r, s in UPLOAD_RULES if s == "error"]
    passed = reduce(lambda a, b: a & b, [F.col(r) == 0 for r in errors])
    return (
        wide.withColumn("batch_passed", passed)
        .unpivot(["batch_id", "batch_passed"], names, "rule", "violations")
        .select(
            "batch_id",
            "rule",
            F.element_at(severity, F.col("rule")).alias("severity"),
            F.col("violations").cast("bigint").alias("violations"),
            "batch_passed",
        )
    )


def _readable_rows(df: DataFrame) -> int:
    """The number of rows; fails where any column of any file can't be read."""
    return df.agg(F.count(F.lit(1)), F.max(F.xxhash64(*df.columns))).first()[0]


def table_profile(spark: SparkSession, base: str, names: list[str]) -> DataFrame:
    """Per table name: present, rows, columns and read error.

    Each table is counted in its own job, so a damaged file is reported for its
    table and leaves the others alone.
    """
    from slotwise.sources.tables import table_path

    frames = []
    for name in names:
        try:
            df = spark.read.parquet(table_path(base, name))
            frames.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(True).alias("present"),
                    F.lit(_readable_rows(df)).cast("bigint").alias("row_count"),
                    F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                    F.lit(None).cast("string").alias("read_error"),
                )
            )
        except Exception as exc:  # an unreadable or absent table is a finding, not a failure
            message = f"{type(exc).__name__}: {str(exc).splitlines()[0][:300]}"
            frames.append(
                spark.createDataFrame(
                    [(name, False, None, None, message)],
                    "table_name string, present boolean, row_count bigint, column_count bigint, read_error string",
                )
            )
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------------------
# DuckDB statements for the contract checks, over views named after the
# warehouse tables (orders are the `outbound_orders` view).


def _contract_columns_sql() -> str:
    from slotwise.sources.tables import FILE_NAMES

    rows = [f"('{e}', '{FILE_NAMES[e]}', '{c}', {i})" for e, cols in CONTRACT.items() for i, (c, _) in enumerate(cols)]
    return "(VALUES " + ", ".join(rows) + ") AS c(entity, tbl, column_name, pos)"


def _not_null_sql() -> str:
    from slotwise.sources.tables import FILE_NAMES

    parts = []
    for entity, cols in CONTRACT.items():
        for c, t in cols:
            if c in NULLABLE[entity]:
                continue
            cond = f"{c} IS NULL OR isnan({c})" if t == "double" else f"{c} IS NULL"
            parts.append(
                f"SELECT '{entity}' AS entity, '{c}' AS column_name, "
                f"count(*) FILTER (WHERE {cond})::BIGINT AS null_count FROM {FILE_NAMES[entity]}"
            )
    return " UNION ALL ".join(parts)


def _unique_sql() -> str:
    from slotwise.sources.tables import FILE_NAMES

    parts = []
    for entity, key in PRIMARY_KEYS:
        parts.append(
            f"SELECT '{entity}' AS entity, '{key}' AS column_name, (sum(n) - count(*))::BIGINT AS duplicate_rows, "
            f"count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys "
            f"FROM (SELECT {key}, count(*) AS n FROM {FILE_NAMES[entity]} GROUP BY {key})"
        )
    return " UNION ALL ".join(parts)


def _range_sql() -> str:
    from slotwise.sources.tables import FILE_NAMES

    ops = {"gt_zero": "<= 0", "ge_zero": "< 0", "ge_one": "< 1"}
    return " UNION ALL ".join(
        f"SELECT '{e}' AS entity, '{c}' AS column_name, '{r}' AS rule, "
        f"count(*) FILTER (WHERE {c} {ops[r]})::BIGINT AS violations FROM {FILE_NAMES[e]}"
        for e, c, r in RANGE_RULES
    )


def _fk_sql() -> str:
    from slotwise.sources.tables import FILE_NAMES

    return " UNION ALL ".join(
        f"SELECT '{child}' AS child, '{col}' AS column_name, '{parent}' AS parent, "
        f"count(*) FILTER (WHERE x.{col} IS NULL OR x.{col} NOT IN "
        f"(SELECT {pcol} FROM {FILE_NAMES[parent]} WHERE {pcol} IS NOT NULL))::BIGINT AS orphan_rows, "
        f"count(DISTINCT x.{col}) FILTER (WHERE x.{col} NOT IN "
        f"(SELECT {pcol} FROM {FILE_NAMES[parent]} WHERE {pcol} IS NOT NULL))::BIGINT AS distinct_orphans "
        f"FROM {FILE_NAMES[child]} x"
        for child, col, parent, pcol in FOREIGN_KEYS
    )


REQUIRED_COLUMNS_CHECK_SQL = (
    "SELECT c.entity, c.column_name, EXISTS (SELECT 1 FROM information_schema.columns i "
    "WHERE i.table_name = c.tbl AND i.column_name = c.column_name) AS present FROM " + _contract_columns_sql()
)
NOT_NULL_CHECK_SQL = _not_null_sql()
UNIQUE_KEY_CHECK_SQL = _unique_sql()
RANGE_CHECK_SQL = _range_sql()
ROTATION_DOMAIN_CHECK_SQL = """
SELECT rotation_class, count(*)::BIGINT AS violations FROM skus
WHERE rotation_class IS NULL OR rotation_class NOT IN ('A', 'B', 'C', 'D') GROUP BY rotation_class"""
FOREIGN_KEY_CHECK_SQL = _fk_sql()
TYPE_COERCION_CHECK_SQL = f"""
SELECT 'units_on_hand' AS column_name, 'bigint' AS target_type,
       count(*) FILTER (WHERE units_on_hand IS NOT NULL
                        AND NOT regexp_full_match(trim(units_on_hand), '{INTEGER_PATTERN[1:-1]}'))::BIGINT AS bad_values
FROM inventory_uploads
UNION ALL
SELECT 'occupied_volume', 'double',
       count(*) FILTER (WHERE occupied_volume IS NOT NULL
                        AND NOT regexp_full_match(trim(occupied_volume), '{DECIMAL_PATTERN[1:-1]}'))::BIGINT
FROM inventory_uploads
UNION ALL
SELECT 'occupied_weight', 'double',
       count(*) FILTER (WHERE occupied_weight IS NOT NULL
                        AND NOT regexp_full_match(trim(occupied_weight), '{DECIMAL_PATTERN[1:-1]}'))::BIGINT
FROM inventory_uploads"""
WAREHOUSE_VIOLATIONS_SQL = f"""
WITH req AS ({REQUIRED_COLUMNS_CHECK_SQL}), nn AS ({NOT_NULL_CHECK_SQL}), uq AS ({UNIQUE_KEY_CHECK_SQL}),
     rg AS ({RANGE_CHECK_SQL}), fk AS ({FOREIGN_KEY_CHECK_SQL})
SELECT entity, 'required_column' AS rule, column_name, (NOT present)::INT::BIGINT AS violations FROM req
UNION ALL SELECT entity, 'not_null', column_name, null_count FROM nn
UNION ALL SELECT entity, 'unique', column_name, duplicate_rows FROM uq
UNION ALL SELECT entity, rule, column_name, violations FROM rg
UNION ALL SELECT child, 'foreign_key', column_name, orphan_rows FROM fk
UNION ALL SELECT 'skus', 'rotation_domain', 'rotation_class',
       (SELECT count(*) FROM skus WHERE rotation_class IS NULL OR rotation_class NOT IN ('A', 'B', 'C', 'D'))::BIGINT"""
VALIDATION_SUMMARY_SQL = f"""
SELECT entity, count(*) FILTER (WHERE violations > 0)::BIGINT AS failed_rules,
       coalesce(sum(violations), 0)::BIGINT AS total_violations, count(*) FILTER (WHERE violations > 0) = 0 AS passed
FROM ({WAREHOUSE_VIOLATIONS_SQL}) GROUP BY entity"""
STOCK_UPLOAD_AUDIT_SQL = f"""
WITH b AS (
    SELECT batch_id,
           sum((sku_id IS NULL)::INT + (location_id IS NULL)::INT + (units_on_hand IS NULL)::INT
               + (occupied_volume IS NULL)::INT + (occupied_weight IS NULL)::INT)::BIGINT AS missing_value,
           sum((units_on_hand IS NOT NULL AND NOT regexp_full_match(trim(units_on_hand), '{DECIMAL_PATTERN[1:-1]}'))::INT
               + (occupied_volume IS NOT NULL
                  AND NOT regexp_full_match(trim(occupied_volume), '{DECIMAL_PATTERN[1:-1]}'))::INT
               + (occupied_weight IS NOT NULL
                  AND NOT regexp_full_match(trim(occupied_weight), '{DECIMAL_PATTERN[1:-1]}'))::INT)::BIGINT
               AS non_numeric,
           sum((units_on_hand IS NOT NULL AND regexp_full_match(trim(units_on_hand), '{DECIMAL_PATTERN[1:-1]}')
                AND coalesce(TRY_CAST(trim(units_on_hand) AS DOUBLE)
                             <> round_even(TRY_CAST(trim(units_on_hand) AS DOUBLE), 0), false))::INT)::BIGINT
               AS fractional_integer,
           max((remarks IS NOT NULL)::INT)::BIGINT AS extra_column
    FROM inventory_uploads GROUP BY batch_id),
u AS (
    SELECT batch_id, count(DISTINCT sku_id)::BIGINT AS unknown_sku FROM inventory_uploads
    WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM skus WHERE sku_id IS NOT NULL)
    GROUP BY batch_id),
w AS (SELECT b.*, coalesce(u.unknown_sku, 0)::BIGINT AS unknown_sku FROM b LEFT JOIN u ON u.batch_id = b.batch_id)
SELECT batch_id, rule, severity, violations, (missing_value = 0 AND unknown_sku = 0) AS batch_passed FROM (
    SELECT *, 'missing_value' AS rule, 'error' AS severity, missing_value AS violations FROM w
    UNION ALL SELECT *, 'non_numeric', 'warning', non_numeric FROM w
    UNION ALL SELECT *, 'fractional_integer', 'warning', fractional_integer FROM w
    UNION ALL SELECT *, 'unknown_sku', 'error', unknown_sku FROM w
    UNION ALL SELECT *, 'extra_column', 'warning', extra_column FROM w)"""
