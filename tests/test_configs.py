"""Saved configurations and named windows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from helpers import rows
from logsift.plans import configs, jobs, quality, reports
from logsift.sources import tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_validation_reasons(spark, root):
    got = {r["config_id"]: (r["valid"], r["reason"]) for r in quality.validate_report_configs(tables.report_configs(spark, root)).collect()}
    assert got[10] == (True, None)
    assert got[90] == (True, None)  # start after end is valid and selects nothing
    assert got[50] == (False, "bad_start")  # '09:00' has no fraction
    assert got[70] == (False, "empty_regex")
    assert got[80] == (False, "bad_regex")
    assert got[100] == (False, "bad_reducers")
    assert got[110] == (False, "bad_start")
    assert got[120] == (False, "bad_start")
    assert got[130] == (False, "bad_reducers")
    assert got[140] == (False, "bad_start")
    assert all(valid == (reason is None) for valid, reason in got.values())


def test_each_config_equals_the_windowed_report(spark, root):
    lines, cfg = tables.log_lines(spark, root), tables.report_configs(spark, root)
    counted = rows(configs.report_per_config(lines, cfg))
    for r in configs.valid_configs(cfg).collect():
        want = rows(reports.level_counts_in_window(lines, r["regex"], r["start_time"], r["end_time"]))
        assert [(lv, n) for c, lv, n in counted if c == r["config_id"]] == want


def test_window_table_shuffle_join_matches_broadcast(spark, root, monkeypatch):
    lines, windows = tables.log_lines(spark, root), tables.time_windows(spark, root)
    broadcast = rows(configs.level_counts_by_window_table(lines, windows))
    monkeypatch.setattr(configs, "BROADCAST_MAX_INTERVAL_MINUTES", 0)
    assert rows(configs.level_counts_by_window_table(lines, windows)) == broadcast
    skipped = {r["window_id"] for r in configs.window_table_problems(windows).collect()}
    assert skipped == {10, 11}


def test_selected_report_checks_the_config_first(spark, root, scratch):
    lines, cfg = tables.log_lines(spark, root), tables.report_configs(spark, root)
    for unusable in (80, 12345):
        with pytest.raises(ValueError):
            jobs.selected_report(lines, cfg, "1", unusable, f"{scratch}/{unusable}")
        assert not os.path.exists(f"{scratch}/{unusable}")


def test_selected_report_is_written_and_returned(spark, root, scratch):
    lines, cfg = tables.log_lines(spark, root), tables.report_configs(spark, root)
    other = jobs.selected_report(lines, cfg, "9", 10, f"{scratch}/9")
    assert rows(other) == rows(reports.level_counts(lines))
    shards = configs.load_config(cfg, 10)["shards"]
    assert {f"shard={i}" for i in range(shards)} <= set(os.listdir(f"{scratch}/9/report"))
    second = [tuple(r) for r in jobs.selected_report(lines, cfg, "2", 20, f"{scratch}/2").collect()]
    assert second == [tuple(r) for r in reports.busiest_error_seconds(lines, r"[\d]+").collect()]
    text = [r["value"] for r in spark.read.text(f"{scratch}/2/report").collect()]
    assert sorted(text) == sorted(f"{bucket},{n}" for bucket, n in second)
    with pytest.raises(AnalysisException):
        jobs.selected_report(lines, cfg, "2", 20, f"{scratch}/2")
