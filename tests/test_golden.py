"""The reports on a hand-made 15-line log with answers worked out by hand."""

from __future__ import annotations

import pytest

from helpers import GOLDEN, lines_from_text, rows
from logsift.plans import reports


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden") / "log_lines")
    # Line 2 is delivered twice: it must still count once.
    return lines_from_text(spark, path, GOLDEN, redeliver=(1,))


def test_level_counts_in_window(golden):
    assert rows(reports.level_counts_in_window(golden)) == [("ERROR", 5), ("INFO", 1), ("WARN", 2)]


def test_busiest_error_seconds_in_rank_order(golden):
    got = [tuple(r) for r in reports.busiest_error_seconds(golden).collect()]
    assert got == [("23:52:10", 3), ("23:53:00", 2), ("23:51:59", 1), ("23:59:59", 1)]


def test_level_counts(golden):
    assert rows(reports.level_counts(golden)) == [("DEBUG", 1), ("ERROR", 9), ("INFO", 3), ("WARN", 2)]


def test_longest_message_by_level(golden):
    assert rows(reports.longest_message_by_level(golden)) == [("DEBUG", 5), ("ERROR", 13), ("INFO", 7), ("WARN", 4)]


def test_sharded_routes_info_to_its_own_shard(golden):
    assert rows(reports.level_counts_sharded(golden)) == [
        (0, "DEBUG", 1), (0, "ERROR", 9), (0, "WARN", 2), (1, "INFO", 3)
    ]


def test_level_counts_by_interval(golden):
    got = reports.level_counts_by_interval(golden, [("a", "23:51", "23:52:20"), ("b", "23:52:10.5", "23:54")])
    assert rows(got) == [
        ("a", "ERROR", 4), ("a", "INFO", 2), ("b", "ERROR", 3), ("b", "INFO", 1), ("b", "WARN", 2)
    ]


def test_pattern_instance_counts(golden):
    assert rows(reports.pattern_instance_counts(golden)) == [
        ("ERROR", "4", 3), ("ERROR", "55", 1), ("ERROR", "6", 2), ("INFO", "333", 1), ("WARN", "10", 1), ("WARN", "7", 1)
    ]


def test_busiest_error_intervals_of_a_minute(golden):
    got = [tuple(r) for r in reports.busiest_error_intervals(golden, width_seconds=60).collect()]
    assert got == [("23:52:00", 3), ("23:53:00", 2), ("23:51:00", 1), ("23:59:00", 1)]


def test_longest_matching_message(golden):
    assert rows(reports.longest_matching_message(golden)) == [("ERROR", 7), ("INFO", 7), ("WARN", 4)]


def test_longest_pattern_instance(golden):
    assert rows(reports.longest_pattern_instance(golden)) == [("ERROR", 4, 5), ("INFO", 3, 4), ("WARN", 2, 3)]


def test_top_k_error_seconds_breaks_ties_by_bucket(golden):
    got = [tuple(r) for r in reports.top_k_error_seconds(golden, k=3).collect()]
    assert got == [(1, "23:52:10", 3), (2, "23:53:00", 2), (3, "23:51:59", 1)]


def test_full_message_search_finds_digits_past_the_first_word(golden):
    got = dict(rows(reports.level_counts_in_window(golden, message_col="message")))
    assert got["ERROR"] == 6


def test_invariants(golden):
    q1 = dict(rows(reports.level_counts_in_window(golden)))
    q3 = dict(rows(reports.level_counts(golden)))
    q4 = dict(rows(reports.longest_message_by_level(golden)))
    d4 = dict(rows(reports.longest_matching_message(golden)))
    assert sum(q3.values()) == len(GOLDEN)
    assert all(q1[k] <= q3[k] for k in q1)
    assert all(d4[k] <= q4[k] for k in d4)
    one = reports.level_counts_by_interval(golden, [("x", reports.DEFAULT_START, reports.DEFAULT_END)])
    assert sorted((lv, n) for _, lv, n in rows(one)) == sorted(q1.items())
    assert [tuple(r) for r in reports.busiest_error_intervals(golden).collect()] == [
        tuple(r) for r in reports.busiest_error_seconds(golden).collect()
    ]
