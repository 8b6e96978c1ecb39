"""The four reports over plain text files, and answers that earlier copies or names could spoil."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from helpers import GOLDEN, lines_from_text, rows

from logsift.plans import breakdowns, jobs, reports
from logsift.sources.text import read_log_text


def test_reports_over_a_plain_text_file(spark, scratch):
    with open(f"{scratch}/app.log", "w", encoding="utf-8") as file:
        file.write("\n".join(GOLDEN) + "\n")
    plain, stored = read_log_text(spark, f"{scratch}/app.log"), lines_from_text(spark, f"{scratch}/t", GOLDEN)
    for report in jobs.REPORTS:
        assert rows(getattr(reports, report)(plain)) == rows(getattr(reports, report)(stored))
    assert dict(rows(reports.level_counts(plain))) == {"INFO": 3, "ERROR": 9, "WARN": 2, "DEBUG": 1}
    jobs.write_report_job(plain, "level_counts", f"{scratch}/out", quarantine_path=f"{scratch}/bad")


def test_quarantine_holds_what_the_report_left_out(spark, scratch):
    # Made-up damage: a cut line, one without a message and one with a bad time.
    lines = lines_from_text(spark, f"{scratch}/t", [*GOLDEN, "cut", "10:00:00.000 [m] INFO a", "24:00:00 [m] INFO a - b"], redeliver=(0, 15))
    for report, bad in (("level_counts", 1), ("longest_message_by_level", 2), ("level_counts_in_window", 3)):
        jobs.write_report_job(lines, report, f"{scratch}/{report}", quarantine_path=f"{scratch}/{report}-bad")
        assert spark.read.parquet(f"{scratch}/{report}-bad").count() == bad
    assert sum(n for _, n in rows(reports.level_counts(lines))) + 1 == len(GOLDEN) + 3


def test_exception_after_dots(spark, scratch):
    lines = lines_from_text(spark, f"{scratch}/t", ["10:00:00.000 [m] ERROR a - ...java.io.IOException: x"])
    assert [r[0] for r in breakdowns.exception_class_counts(lines).collect()] == ["java.io.IOException"]
