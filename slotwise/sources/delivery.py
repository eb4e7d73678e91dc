"""Warehouses delivered as headed CSV files, one for each entity: `skus.csv`, `orders.csv` and so on.

`import_delivery` turns them into the typed Parquet tables that every analysis and job
starts from. One pass over each file writes its table and adds up control totals, which
the sender can compare with their own: a field that was empty and one that could not be
read are both null in the table, but are counted apart.

Text may hold quotes (doubled), commas and line breaks, so a file is read by one task.
A large entity is best delivered as a folder of several files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.storage import path_exists
from slotwise.sources.tables import CONTRACT, FILE_NAMES, table_path

CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",  # else Spark shortens the line breaks within text, too
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}
NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def read_field(text: Column, sql_type: str) -> Column:
    """A CSV field as `sql_type`, null where it is empty or does not read as one.

    Numbers may have spaces around them and an exponent; 12.0 reads as a whole number,
    7.5 does not. `NaN`, infinities and decimal commas are no numbers. Text stays as it is.
    """
    if sql_type == "string":
        return F.nullif(text, F.lit(""))
    if sql_type == "double":
        value = text.try_cast("double")
        return F.when(text.rlike(NUMBER) & (F.abs(value) < float("inf")), value)
    if sql_type == "bigint":
        value = text.try_cast("decimal(38,18)")
        return F.when(text.rlike(NUMBER) & (value == F.floor(value)), value.try_cast("bigint"))
    return text.try_cast(sql_type)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file, or a folder of such files, with every column as text; empty fields are null.

    Lines may end with a carriage return, which is then left out of the last column.
    """
    raw = spark.read.options(**CSV_FORMAT).csv(path)
    last = raw.columns[-1]
    if last.endswith("\r"):
        raw = raw.withColumnRenamed(last, last[:-1])
        raw = raw.withColumn(last[:-1], F.nullif(F.regexp_replace(F.col(f"`{last[:-1]}`"), r"\r\z", ""), F.lit("")))
    return raw


def read_csv_entity(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """One entity from headed CSV: its contract columns by name, with their types.

    Columns that the file lacks are null, others that it has are left out.
    """
    raw = read_csv(spark, path)
    return raw.select(*(_field(raw, column, kind).alias(column) for column, kind in CONTRACT[entity]))


def _field(raw: DataFrame, column: str, kind: str) -> Column:
    return read_field(F.col(f"`{column}`") if column in raw.columns else F.lit(None).cast("string"), kind)


def _import_entity(spark: SparkSession, path: str, entity: str, target: str) -> list[tuple]:
    """Write one typed table; returns its control totals."""
    raw = read_csv(spark, path)
    columns = CONTRACT[entity]
    given = [(F.col(f"`{c}`") if c in raw.columns else F.lit(None).cast("string")).alias(f"given_{c}") for c, _ in columns]
    both = raw.select(*given).select("*", *(read_field(F.col(f"given_{c}"), kind).alias(c) for c, kind in columns))
    totals = [F.count(F.lit(1)).alias("rows")]
    for c, kind in columns:
        empty = F.coalesce(F.col(f"given_{c}") == "", F.lit(True))
        amount = F.char_length(c) if kind == "string" else F.lit(None) if kind == "date" else F.col(c)
        totals += [
            F.count_if(empty).alias(f"{c}_empty"),
            F.count_if(~empty & F.col(c).isNull()).alias(f"{c}_unreadable"),
            F.sum(amount.cast("double")).alias(f"{c}_total"),
        ]
    seen = Observation()
    both.observe(seen, *totals).select(*(c for c, _ in columns)).write.parquet(target)
    found = seen.get
    return [
        (
            entity,
            c,
            found["rows"],
            found[f"{c}_empty"],
            found[f"{c}_unreadable"],
            None if kind == "date" else found[f"{c}_total"] or 0.0,
        )
        for c, kind in columns
    ]


def import_delivery(spark: SparkSession, delivery_dir: str, warehouse_dir: str) -> DataFrame:
    """Write the CSV files of `delivery_dir` as typed tables to `warehouse_dir`, a new folder; returns control totals.

    One row for each contract column: (entity, column_name, row_count, empty_values,
    unreadable_values, control_total). The control total is the sum of the numbers
    loaded or, for text, of the characters; dates have none. Repeated rows stay.
    Without all six files nothing is loaded, and the error names those missing.
    """
    paths = {entity: os.path.join(delivery_dir, f"{entity}.csv") for entity in CONTRACT}
    missing = [f"{entity}.csv" for entity, path in paths.items() if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing in {delivery_dir}: {', '.join(missing)}")
    rows = []
    for entity, path in paths.items():
        rows += _import_entity(spark, path, entity, table_path(warehouse_dir, FILE_NAMES[entity]))
    return spark.createDataFrame(
        rows,
        "entity string, column_name string, row_count bigint, empty_values bigint, unreadable_values bigint, control_total double",
    )
