"""Report files: exact text, order, sharding, saved counts and refusing an existing path."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from helpers import GOLDEN, lines_from_text
from logsift.plans import jobs, reports
from logsift.sources.text import read_counts, write_counts, write_report, write_sharded_report


def _text(path: str) -> list[str]:
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


@pytest.fixture()
def golden(spark, scratch):
    return lines_from_text(spark, scratch + "/lines", GOLDEN)


def test_level_report_is_sorted_and_unquoted(spark, scratch, golden):
    jobs.write_report_job(golden, "level_counts", scratch + "/q3", quarantine_path=scratch + "/quarantine")
    assert _text(scratch + "/q3") == ["DEBUG,1", "ERROR,9", "INFO,3", "WARN,2"]
    assert spark.read.parquet(scratch + "/quarantine").count() == 0


def test_busiest_seconds_job_saves_counts_then_ranks(spark, scratch, golden):
    jobs.write_report_job(golden, "busiest_error_seconds", scratch + "/q2", counts_path=scratch + "/counts")
    assert sorted(_text(scratch + "/counts")) == sorted(["23:51:59\t1", "23:52:10\t3", "23:53:00\t2", "23:59:59\t1"])
    assert _text(scratch + "/q2") == ["23:52:10,3", "23:53:00,2", "23:51:59,1", "23:59:59,1"]


def test_existing_output_is_refused(spark, scratch, golden):
    jobs.write_report_job(golden, "longest_message_by_level", scratch + "/q4")
    assert _text(scratch + "/q4") == ["DEBUG,5", "ERROR,13", "INFO,7", "WARN,4"]
    with pytest.raises(AnalysisException):
        jobs.write_report_job(golden, "longest_message_by_level", scratch + "/q4")


def test_keys_with_commas_are_written_as_is(spark, scratch):
    df = spark.createDataFrame([('a,"b"', 1)], "level STRING, n BIGINT")
    write_report(df, scratch + "/r", "level", "n")
    assert _text(scratch + "/r") == ['a,"b",1']


def test_sharded_output_has_one_folder_per_shard(spark, scratch, golden):
    write_sharded_report(reports.level_counts(golden), scratch + "/s", shards=3)
    assert _text(scratch + "/s/shard=0") == ["DEBUG,1", "ERROR,9", "WARN,2"]
    assert _text(scratch + "/s/shard=1") == ["INFO,3"]
    assert os.path.isdir(scratch + "/s/shard=2") and _text(scratch + "/s/shard=2") == []


def test_saved_counts_round_trip_and_bad_lines(spark, scratch):
    df = spark.createDataFrame([("23:52:10", 3), ("23:52", -7), ("00:00:01", 3_000_000_000)], "bucket STRING, n BIGINT")
    write_counts(df, scratch + "/c")
    back = read_counts(spark, scratch + "/c")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    # Made-up count lines: a good one, a space for the tab, junk after the number, a CRLF end.
    with open(scratch + "/bad.txt", "w", encoding="utf-8") as fh:
        fh.write("23:52:10\t3\n23:52:11 4\n23:52:12\t5x\n23:52:13\t6\r\n")
    # CRLF is a line end for the text reader, so the last line is well formed.
    got = [tuple(r) for r in read_counts(spark, scratch + "/bad.txt", on_malformed="drop").collect()]
    assert got == [("23:52:10", 3), ("23:52:13", 6)]
    with pytest.raises(Exception):
        read_counts(spark, scratch + "/bad.txt").collect()


def test_sharded_level_job_and_windowed_job_with_parameters(spark, scratch, golden):
    jobs.write_report_job(golden, "level_counts", scratch + "/s", shards=2, quarantine_path=scratch + "/q")
    assert _text(scratch + "/s/shard=0") == ["DEBUG,1", "ERROR,9", "WARN,2"]
    assert _text(scratch + "/s/shard=1") == ["INFO,3"]
    jobs.write_report_job(golden, "level_counts_in_window", scratch + "/w", pattern="[0-9]{2,}", start="23:52", end="23:54")
    assert _text(scratch + "/w") == ["ERROR,1", "INFO,1", "WARN,1"]
    with pytest.raises(ValueError):
        jobs.write_report_job(golden, "level_counts", scratch + "/bad", shards=0)
    with pytest.raises(ValueError):
        jobs.write_report_job(golden, "no_such_report", scratch + "/bad")
