"""Published figures and their corrections, against reports over the lines known after each date."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logsift.functions import logline as L
from logsift.operators.parse import parse_lines
from logsift.plans import nightly, reports
from logsift.sources import tables


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_corrections_equal_reruns_of_all_reports(spark, data_dir, dataset):
    root = os.path.join(data_dir, dataset)
    lines, files = tables.log_lines(spark, root), tables.log_files(spark, root)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in nightly.run_nightly_report_corrections(spark, root).collect()}

    first = lines.where("value IS NOT NULL").groupBy("line_id", "file_id", "value").agg(F.min("ingested_at").alias("at"))
    dates = {r.file_id: r.log_date for r in files.collect()}
    low, high = 85_919_824_000_000, 86_003_748_000_000
    parsed = parse_lines(first).withColumn("len", L.utf16_length("msg_token")).withColumn("hit", F.col("msg_token").rlike("[0-9]"))
    received = sorted(parsed.collect(), key=lambda r: r.at.date())
    figures, want = defaultdict(int), {}
    for run in sorted({r.at.date() for r in received}):
        before = dict(figures)
        for r in (r for r in received if r.at.date() == run and dates.get(r.file_id)):
            day, timed = dates[r.file_id], r.n_tokens >= 6 and r.time_ns is not None and r.hit
            if timed and low < r.time_ns < high:
                figures[day, "1", r.level] += 1
            if timed and r.level == "ERROR":
                figures[day, "2", r.time_text.split(".")[0]] += 1
            if r.n_tokens >= 3:
                figures[day, "3", r.level] += 1
            if r.n_tokens >= 6:
                figures[day, "4", r.level] = max(figures[day, "4", r.level], r.len)
        want |= {(run, *k): (before.get(k), v) for k, v in figures.items() if before.get(k) != v}
    assert found == want and any(old is not None for old, _ in want.values())
    # The latest values are those of the reports over everything.
    total = defaultdict(int)
    for (_, day, report, key), (old, new) in found.items():
        if report == "3":
            total[key] += new - (old or 0)
    dated = lines.join(files.where("log_date IS NOT NULL").select("file_id"), "file_id")
    assert dict(total) == {r.level: r.n for r in reports.level_counts(dated).collect()}
