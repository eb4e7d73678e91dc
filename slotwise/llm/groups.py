"""Whole-group processing in Arrow batches, for many small groups at once.

`applyInArrow` calls Python once per group, which is slow for millions of small
groups. `map_whole_groups` sorts each partition by the key and hands the
function tables that hold many complete groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least `rows` rows (the last may be shorter) that never cut a group of equal keys."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start == 0 and held and held[-1].column(key)[-1].as_py() != keys[-1] and count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
        elif last_start and count + last_start >= rows:
            yield pa.Table.from_batches([*held, batch.slice(0, last_start)])
            batch, held, count = batch.slice(last_start), [], 0
        held.append(batch)
        count += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def map_whole_groups(
    df: DataFrame,
    key: str,
    work: Callable[[pa.Table], pa.Table | None],
    schema: str,
    rows: int = 50_000,
    partitions: int | None = None,
) -> DataFrame:
    """Apply `work` to tables holding all rows of each of their values of `key` (a non-null integer column).

    `partitions` sets their number where groups are large; else Spark chooses it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key, rows):
            out = work(table.combine_chunks())
            if out is not None:
                yield from out.to_batches()

    dealt = df.repartition(partitions, key) if partitions else df.repartition(key)
    return dealt.sortWithinPartitions(key).mapInArrow(run, schema)
