"""Shared parts of the vector operators: which vectors take part, and blocks that meet in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is not null, not empty or zero, and holds only finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def block_of(row: Column, rows: int, block: int) -> Column:
    """Deals rows evenly into blocks of about `block`, by a hash of `row`."""
    return F.pmod(F.xxhash64(row), F.lit(-(-rows // block) or 1))
