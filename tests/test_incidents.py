"""Hand-worked answers for silences, incidents, warnings, the word index and the timeline."""

from __future__ import annotations

import datetime
import glob
import os

import pyarrow.parquet as pq
import pytest

from helpers import LOG_FILES_DDL, LOG_LINES_DDL, T0, rows
from logsift.plans import breakdowns, incidents, search
from logsift.sources import tables

DAY1, DAY2 = datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)
# Made-up files of two hosts over two days and a live file without a date.
FILES = [(1, "Web-1", DAY1), (2, "web-1 ", DAY2), (3, "db-1", DAY1), (4, "db-1", None)]
# Made-up lines: (file_id, text), in file order.
LINES = [
    (1, "08:00:00.000 [t] INFO a.B - disk at 91"),
    (1, "08:01:00.000 [t] ERROR a.B - lost 1"),
    (1, "08:01:01.000 [t] ERROR a.B - lost 2"),
    (1, "\tat a.B.run(B.java:7)"),
    (2, "08:00:00.000 [t] ERROR a.B - new fault 5"),
    (2, "09:30:00.000 [t] INFO a.B - Zażółć x"),
    (3, "08:01:01.000 [t] ERROR a.B - lost 3"),
    (3, "08:01:02.000 [t] ERROR a.B - lost 4"),
    (4, "10:00:00.000 [t] INFO a.B - alive"),
]


@pytest.fixture(scope="module")
def log(spark):
    delivered = [(i, f, "h", i, text, T0 + datetime.timedelta(minutes=i)) for i, (f, text) in enumerate(LINES, 1)]
    delivered.append((2, 1, "h", 2, LINES[1][1], T0 + datetime.timedelta(hours=5)))  # a redelivery
    delivered.append((3, 1, "h", 3, None, T0))  # a copy that lost its text
    files = [(i, host, f"/var/log/{i}", day, "app", 1, T0) for i, host, day in FILES]
    return spark.createDataFrame(delivered, LOG_LINES_DDL), spark.createDataFrame(files, LOG_FILES_DDL)


def test_bursts_of_two_hosts_are_one_incident(log):
    second = 1_000_000_000
    start = (8 * 3600 + 60) * second
    found = incidents.fleet_incidents(*log, min_errors=2).select("log_date", "start_ns", "end_ns", "first_host", "hosts", "bursts", "errors")
    assert rows(found) == [(DAY1, start, start + 2 * second, "web-1", 2, 2, 4)]


def test_a_message_before_a_burst_is_a_precursor(log):
    assert rows(incidents.burst_precursors(*log, min_errors=2)) == [("INFO", "disk at <N>", 1, 1, 2.0)]


def test_messages_of_the_first_day_are_not_new(log):
    assert rows(incidents.new_error_templates(*log)) == [("new fault <N>", DAY2, 1, 1, DAY2, 5)]


def test_counts_of_hosts_and_days(log):
    # The third word of a stack frame stands where other lines have their level.
    frame = "a.B.run(B.java:7)"
    assert rows(breakdowns.level_counts_by_host(*log)) == sorted(
        [("db-1", "ERROR", 2), ("db-1", "INFO", 1), ("web-1", "ERROR", 3), ("web-1", "INFO", 2), ("web-1", frame, 1)], key=repr
    )
    got = {(r["log_date"], r["level"]): r["n"] for r in breakdowns.level_counts_by_day(*log).collect()}
    assert got == {(DAY1, "INFO"): 1, (DAY1, "ERROR"): 4, (DAY1, frame): 1, (DAY2, "ERROR"): 1, (DAY2, "INFO"): 1, (None, "INFO"): 1}


@pytest.mark.parametrize("chunk_size", [1, 2, 100])
def test_every_word_leads_to_its_file(log, chunk_size):
    index = {(r["word"], r["file_id"]): (r["lines"], r["first_line_no"]) for r in search.log_word_index(log[0], chunk_size).collect()}
    assert index[("lost", 1)] == (2, 2) and index[("lost", 3)] == (2, 7)
    assert index[("zażółć", 2)] == (1, 6) and index[("java", 1)] == (1, 4)
    assert ("08", 1) not in index and ("000", 1) not in index


@pytest.mark.parametrize("chunk_size", [1, 2, 100])
def test_timeline_keeps_frames_behind_their_line(log, chunk_size):
    found = search.merged_log_timeline(*log, chunk_size).orderBy("log_date", "position").collect()
    assert [(r["log_date"], r["position"], r["line_id"]) for r in found] == [
        (DAY1, 1, 1), (DAY1, 2, 2), (DAY1, 3, 3), (DAY1, 4, 4), (DAY1, 5, 7), (DAY1, 6, 8), (DAY2, 1, 5), (DAY2, 2, 6),
    ]


def test_timeline_files_are_in_order(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    settings = {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        search.write_timeline(search.merged_log_timeline(tables.log_lines(spark, root), tables.log_files(spark, root)), scratch + "/t")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    most = 0
    for day in glob.glob(scratch + "/t/log_date=*"):
        files = sorted(glob.glob(day + "/*.parquet"))
        positions = [p for f in files for p in pq.ParquetFile(f).read(["position"]).column(0).to_pylist()]
        assert positions == list(range(1, len(positions) + 1))
        most = max(most, len(files))
    assert most > 1
