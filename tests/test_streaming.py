"""Streaming jobs: final tables equal the batch definitions, across restarts and replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from slotwise.operators.features import sku_demand
from slotwise.operators.impact import sku_primary_zone
from slotwise.sources.tables import read_entity, read_raw
from slotwise.streaming import order_lines as st
from tests.conftest import assert_same_rows


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="slotwise-stream-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def _land(lines, folder: str, files: int) -> None:
    lines.repartitionByRange(files, "loaded_at").sortWithinPartitions("loaded_at").write.mode("append").parquet(folder)


def _lines(spark, folder):
    return read_raw(spark, folder, "order_lines").select("order_id", "sku_id", "quantity", "loaded_at")


def test_sku_demand_survives_restart_without_double_counting(spark, odd, scratch):
    lines = _lines(spark, odd)
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    median = lines.agg(F.percentile(micros, F.lit(0.5)).alias("m")).first()["m"]
    first = lines.filter(micros <= median)
    second = lines.filter(micros > median)
    _land(first, landing, 4)
    st.run_sku_demand(spark, landing, state, files_per_batch=2)
    # The loader delivers the rest; the job restarts from its checkpoint.
    _land(second, landing, 4)
    got = st.run_sku_demand(spark, landing, state, files_per_batch=2)
    expected = (
        sku_demand(read_entity(spark, odd, "order_lines"))
        .join(lines.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(F.max("loaded_at").alias("last_loaded_at")), "sku_id")
        .select("sku_id", "total_demand", "order_count", "last_loaded_at")
    )
    assert_same_rows(got.select("sku_id", "total_demand", "order_count", "last_loaded_at"), expected.toPandas())


def test_sku_demand_replayed_batch_is_idempotent(spark, sf001, scratch):
    lines = _lines(spark, sf001)
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    _land(lines, landing, 6)
    st.run_sku_demand(spark, landing, state, files_per_batch=2)
    # Simulate a crash after the sink wrote batch 2 but before Spark committed it:
    # drop the commit record so the restarted query replays that batch.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    got = st.run_sku_demand(spark, landing, state, files_per_batch=2)
    expected = sku_demand(read_entity(spark, sf001, "order_lines"))
    assert_same_rows(got.select("sku_id", "total_demand", "order_count"), expected.toPandas())


def test_zone_picks_match_batch_definition(spark, sf001, scratch):
    lines = _lines(spark, sf001)
    landing = os.path.join(scratch, "landing")
    _land(lines, landing, 5)
    primary = sku_primary_zone(
        read_entity(spark, sf001, "inventory"), read_entity(spark, sf001, "locations"), read_entity(spark, sf001, "zones")
    )
    got = st.run_zone_picks(spark, landing, primary, os.path.join(scratch, "state"), files_per_batch=2)
    # Brute force over the whole table: one row per line joined to its zone.
    brute = (
        lines.filter(F.col("sku_id").isNotNull())
        .join(primary.select("sku_id", "zone_id"), "sku_id", "left")
        .groupBy("zone_id", F.to_date("loaded_at").alias("load_date"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("picks"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    )
    assert_same_rows(got, brute.toPandas())
    expected = st.zone_picks(lines, primary)
    assert_same_rows(got, expected.toPandas())


def test_order_line_checks_match_batch_definition(spark, odd, scratch):
    lines = _lines(spark, odd)
    landing = os.path.join(scratch, "landing")
    _land(lines, landing, 5)
    orders = read_entity(spark, odd, "orders")
    skus = read_raw(spark, odd, "skus")
    got = st.run_order_line_checks(spark, landing, orders, skus, os.path.join(scratch, "state"), files_per_batch=2)
    # Brute force: one pass per day over all lines with Python sets of parent keys.
    order_ids = {r[0] for r in orders.select("order_id").collect() if r[0] is not None}
    sku_ids = {r[0] for r in skus.select("sku_id").collect() if r[0] is not None}
    counts: dict = {}
    for r in lines.collect():
        day = r["loaded_at"].date()
        c = counts.setdefault(day, [0, 0, 0, 0])
        c[0] += 1
        c[1] += r["order_id"] is None or r["order_id"] not in order_ids
        c[2] += r["sku_id"] is None or r["sku_id"] not in sku_ids
        c[3] += r["quantity"] is None or r["quantity"] <= 0
    import pandas as pd

    expected = pd.DataFrame(
        [(d, *c) for d, c in counts.items()],
        columns=["load_date", "lines", "orphan_order_lines", "orphan_sku_lines", "bad_quantity_lines"],
    )
    assert_same_rows(got, expected)


def test_zone_picks_replayed_batch_is_idempotent(spark, sf001, scratch):
    lines = _lines(spark, sf001)
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    _land(lines, landing, 6)
    primary = sku_primary_zone(
        read_entity(spark, sf001, "inventory"), read_entity(spark, sf001, "locations"), read_entity(spark, sf001, "zones")
    )
    st.run_zone_picks(spark, landing, primary, state, files_per_batch=2)
    # Drop the last commit record so the restarted query replays that batch.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    got = st.run_zone_picks(spark, landing, primary, state, files_per_batch=2)
    assert_same_rows(got, st.zone_picks(lines, primary).toPandas())


def test_state_is_saved_by_its_changes_and_settings_come_back(spark, monkeypatch, tmp_path):
    from slotwise.streaming import order_lines

    store = "spark.sql.streaming.stateStore.rocksdb"
    names = [f"{store}.changelogCheckpointing.enabled", f"{store}.trackTotalNumberOfRows"]
    before, during = [spark.conf.get(n, None) for n in names], []
    monkeypatch.setattr(order_lines, "_run", lambda *_: during.extend(spark.conf.get(n, None) for n in names))
    (tmp_path / "landing").mkdir()
    order_lines.run_sku_demand(spark, str(tmp_path / "landing"), str(tmp_path / "state"))
    assert during == ["true", "false"]
    assert [spark.conf.get(n, None) for n in names] == before
