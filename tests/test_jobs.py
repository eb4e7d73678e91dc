"""Stage jobs: written tables, failure after the violation table, resume after a stop."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from slotwise.plans.jobs import SlottingRun, ValidationFailed
from slotwise.plans import queries as q
from tests.conftest import assert_same_rows


@pytest.fixture()
def out_dir():
    path = tempfile.mkdtemp(prefix="slotwise-run-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def test_validation_fails_after_writing_violations(spark, sf001, out_dir):
    run = SlottingRun(spark, sf001, out_dir)
    with pytest.raises(ValidationFailed):
        run.validation(stop_on_failure=True)
    violations = spark.read.parquet(os.path.join(out_dir, "validation", "violations"))
    assert violations.filter("NOT passed").count() > 0
    # The failed stage is not complete: a second run checks, and fails, again.
    with pytest.raises(ValidationFailed):
        SlottingRun(spark, sf001, out_dir).validation(stop_on_failure=True)
    # The sample tables are dirty, so the typed tables are not written.
    assert not os.path.exists(os.path.join(out_dir, "validation", "skus"))


def test_clean_generated_warehouse_passes_and_writes_typed_tables(spark, sf001, out_dir):
    gen = os.path.join(out_dir, "generated")
    q.synthetic_warehouse_generation(spark, sf001, out_dir=gen).collect()
    run = SlottingRun(spark, gen, os.path.join(out_dir, "run"))
    violations = run.validation(stop_on_failure=True)
    assert violations.filter("NOT passed").count() == 0
    assert os.path.exists(os.path.join(out_dir, "run", "validation", "order_lines", "_SUCCESS"))


def test_full_run_resumes_from_completed_stages(spark, sf001, out_dir):
    first = SlottingRun(spark, sf001, out_dir)
    first.validation(stop_on_failure=False)
    first.features()
    first.diagnostics()
    # A new run over the same folder, as after a stop: finished stages are not redone.
    again = SlottingRun(spark, sf001, out_dir)
    status = {r["stage"]: r["status"] for r in again.run_all().collect()}
    assert status["validation"] == "resumed"
    assert status["features"] == "resumed"
    assert status["diagnostics"] == "resumed"
    assert status["scoring"] == "done" and status["impact"] == "done"
    assert os.path.exists(os.path.join(out_dir, "scoring", "_parameters", "_SUCCESS"))
    # Stage outputs equal the lazily planned queries.
    assert_same_rows(again.read("scoring", "priority_queue"), q.priority_queue(spark, sf001).toPandas())
    # The run measures its own assignment; a named plan is measured instead.
    own = {r["metric"]: r["value"] for r in again.read("impact", "impact_report").collect()}
    assert own["zones_changed"] > 0
    named = SlottingRun(spark, sf001, out_dir, plan_id="PLAN-00-1").impact()
    assert_same_rows(named, q.impact_report(spark, sf001, plan_id="PLAN-00-1").toPandas())
    # The named plan's tables stand beside those of the first run.
    assert os.path.exists(os.path.join(out_dir, "impact-2", "impact_report", "_SUCCESS"))
    assert again.read("impact", "impact_report").filter("metric = 'zones_changed'").first()["value"] == own["zones_changed"]


def test_impact_job_without_plan_rows_nulls_plan_metrics(spark, sf001, out_dir):
    report = {r["metric"]: r for r in SlottingRun(spark, sf001, out_dir, plan_id="NO-SUCH-PLAN").impact().collect()}
    assert report["order_count"]["value"] > 0
    assert report["total_distance_current_m"]["value"] > 0
    assert report["total_distance_saved_m"]["value"] is None
    assert report["balance_improved"]["value_text"] is None
    written = spark.read.parquet(os.path.join(out_dir, "impact", "travel_summary")).first()
    assert written["total_distance_saved_m"] == 0


def test_unreadable_numbers_and_missing_tables_fail_validation(spark, sf001, out_dir):
    folder = os.path.join(out_dir, "damaged")
    lines = spark.read.parquet(os.path.join(sf001, "order_lines.parquet"))
    # The quantity is made unreadable for this test.
    lines.withColumn("quantity", F.lit("a few")).write.parquet(os.path.join(folder, "order_lines.parquet"))
    found = SlottingRun(spark, folder, os.path.join(out_dir, "run")).validation(stop_on_failure=False)
    failed = {(r["entity"], r["rule"], r["column_name"]): r["violations"] for r in found.filter("NOT passed").collect()}
    assert failed["order_lines", "not_null", "quantity"] == lines.count()
    assert failed["skus", "table_present", None] == 1


def test_a_strict_run_after_a_lenient_one_fails(spark, sf001, out_dir):
    SlottingRun(spark, sf001, out_dir).validation(stop_on_failure=False)
    with pytest.raises(ValidationFailed):
        SlottingRun(spark, sf001, out_dir).validation(stop_on_failure=True)


def test_other_input_in_the_same_folder_is_measured_anew(spark, sf001, out_dir):
    def stored(lines):
        folder = os.path.join(out_dir, f"warehouse-{lines}")
        for name in ("skus", "zones", "locations", "inventory", "outbound_orders", "order_lines", "layout_proposals"):
            table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
            (table.limit(lines) if name == "order_lines" else table).write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder

    def report(folder):
        return {r["metric"]: r["value"] for r in SlottingRun(spark, folder, os.path.join(out_dir, "run")).impact().collect()}

    small, large = stored(500), stored(5_000)
    assert report(small)["order_count"] < report(large)["order_count"]
    # The same folder with other files counts as other input, too.
    before = report(small)["order_count"]
    spark.read.parquet(os.path.join(large, "order_lines.parquet")).write.mode("append").parquet(os.path.join(small, "order_lines.parquet"))
    assert report(small)["order_count"] > before


def test_a_full_run_measures_its_own_plan_after_an_impact_job(spark, sf001, out_dir):
    given = {r["metric"]: r["value"] for r in SlottingRun(spark, sf001, out_dir).impact().collect()}
    run = SlottingRun(spark, sf001, out_dir)
    run.run_all()
    own = {r["metric"]: r["value"] for r in run.read("impact", "impact_report").collect()}
    assert run.stage_dir("impact").endswith("impact-2")
    assert own["total_distance_saved_m"] != given["total_distance_saved_m"]
