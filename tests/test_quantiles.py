"""Exact quantiles agree with NumPy's linear interpolation, ties and tiny inputs included."""

from __future__ import annotations

import numpy as np
import pytest

from slotwise.functions.stats import exact_quantiles

QS = {"q0": 0.0, "q20": 0.2, "q50": 0.5, "q75": 0.75, "q80": 0.8, "q93": 0.93, "q100": 1.0}


@pytest.mark.parametrize("n,ties", [(1, False), (2, False), (5, True), (11, False), (200, True), (5_000, False)])
def test_quantiles_match_numpy(spark, n, ties):
    rnd = np.random.default_rng(n)
    values = rnd.integers(0, 4, n).astype(float) if ties else rnd.random(n) * 100 - 50
    other = np.where(np.arange(n) % 10 < 9, 0.0, np.arange(n))
    rows = [(float(v), float(w)) for v, w in zip(values, other)] + [(None, float("nan"))]
    df = spark.createDataFrame(rows, "x double, y double").repartition(3)
    got = exact_quantiles(df, {"x": QS, "y": {f"y_{name}": q for name, q in QS.items()}}).first()
    for name, q in QS.items():
        assert got[name] == pytest.approx(float(np.quantile(values, q)), abs=1e-9)
        assert got[f"y_{name}"] == pytest.approx(float(np.quantile(other, q)), abs=1e-9)


def test_no_values_give_nulls(spark):
    df = spark.createDataFrame([(None, 1)], "x double, y int")
    assert tuple(exact_quantiles(df, {"x": {"a": 0.5}, "y": {"b": 0.5}}).first()) == (None, 1.0)
    assert tuple(exact_quantiles(df.limit(0), {"x": {"a": 0.5}}).first()) == (None,)


def test_weights_count_rows_more_than_once_or_never(spark):
    rows = [(1.0, 3), (2.0, None), (5.0, 1), (7.0, 2), (9.0, 0)]
    got = exact_quantiles(spark.createDataFrame(rows, "x double, w int"), {"x": QS}, {"x": "w"}).first()
    assert tuple(got) == pytest.approx([float(np.quantile([1, 1, 1, 5, 7, 7], q)) for q in QS.values()])


def test_values_are_spread_over_partitions(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps the sort in several partitions, however small
    try:
        values = np.random.default_rng(3).integers(0, 3_000, 20_000)
        df = spark.createDataFrame([(int(v),) for v in values], "x long")
        got = exact_quantiles(df, {"x": QS}).first()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert tuple(got) == pytest.approx([float(np.quantile(values, q)) for q in QS.values()])
