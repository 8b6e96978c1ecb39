"""Malformed and unusual lines: what each report reads from them, and the quarantine reason."""

from __future__ import annotations

import pytest

from helpers import lines_from_text, rows
from logsift.functions import logline as L
from logsift.operators.parse import parse_lines
from logsift.plans import quality, reports

# Made-up lines for the test, each with what the parse must give:
# (line, n_tokens, level, time_ns or None, msg_token, UTF-16 length of msg_token, quarantine reason)
CASES = [
    (" ", 1, None, None, None, None, "no_level"),
    (" at a.B.c(B.java)", 3, "a.B.c(B.java)", None, None, None, "no_message"),
    ("23:52:00.000 [t] INFO a.B - ", 5, "INFO", 85920000000000, None, None, "no_message"),
    (" 23:52:00.000 [t] ERROR a.B - x1", 7, "[t]", None, "-", 1, "bad_time"),
    ("23:52:00.000 [a b] ERROR a.B - x1", 7, "b]", 85920000000000, "-", 1, None),
    ("24:00:00.000 [t] ERROR a.B - x1", 6, "ERROR", None, "x1", 2, "bad_time"),
    ("23:52:00,000 [t] ERROR a.B - x1", 6, "ERROR", None, "x1", 2, "bad_time"),
    ("23:52 [t] ERROR a.B - x1", 6, "ERROR", 85920000000000, "x1", 2, None),
    ("23:51:59.824000001 [t] INFO a.B - x1", 6, "INFO", 85919824000001, "x1", 2, None),
    ("23:52:00.000 [t] error a.B - x1", 6, "error", 85920000000000, "x1", 2, None),
    ("23:52:00.000 [t] ERROR a.B - x٣", 6, "ERROR", 85920000000000, "x٣", 2, None),
    ("23:52:00.000 [t] INFO a.B - a\U0001F600", 6, "INFO", 85920000000000, "a\U0001F600", 3, None),
    ("23:52:00.000 [t] INFO a.B - x1\t\r", 6, "INFO", 85920000000000, "x1", 2, None),
    (None, 0, None, None, None, None, "no_level"),
]


@pytest.fixture(scope="module")
def edge_lines(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("edges") / "log_lines")
    return lines_from_text(spark, path, [c[0] for c in CASES])


def test_parsed_fields(edge_lines):
    parsed = parse_lines(edge_lines).select(
        "line_id", "n_tokens", "level", "time_ns", "msg_token", L.utf16_length("msg_token").alias("msg_len")
    )
    got = {r["line_id"]: tuple(r)[1:] for r in parsed.collect()}
    for i, (_, n, level, t, msg, msg_len, _) in enumerate(CASES):
        assert got[i + 1] == (n, level, t, msg, msg_len), CASES[i]


def test_quarantine_reasons(edge_lines):
    got = {r["line_id"]: r["reason"] for r in quality.quarantine(edge_lines).collect()}
    want = {i + 1: c[6] for i, c in enumerate(CASES) if c[6] is not None}
    assert got == want


def test_reports_skip_what_they_cannot_read(edge_lines):
    q1 = rows(reports.level_counts_in_window(edge_lines))
    assert q1 == [("ERROR", 1), ("INFO", 2), ("error", 1)]
    q2 = [tuple(r) for r in reports.busiest_error_seconds(edge_lines).collect()]
    assert q2 == [("23:52", 1)]
    q3 = dict(rows(reports.level_counts(edge_lines)))
    assert q3 == {"a.B.c(B.java)": 1, "INFO": 4, "[t]": 1, "b]": 1, "ERROR": 4, "error": 1}
    q4 = dict(rows(reports.longest_message_by_level(edge_lines)))
    assert q4 == {"[t]": 1, "b]": 1, "ERROR": 2, "INFO": 3, "error": 2}


def test_time_grammar():
    from logsift.functions.params import time_of_day_ns

    assert time_of_day_ns("23:52") == 85920000000000
    assert time_of_day_ns("23:52:00.") == 85920000000000
    assert time_of_day_ns("00:00:00.123456789") == 123456789
    for bad in ["24:00", "7:00", "23:52:00,000", "23:52:00.1234567891", "23:5", "١٢:00"]:
        with pytest.raises(ValueError):
            time_of_day_ns(bad)


def test_bounds_are_exclusive(spark, scratch):
    lines = lines_from_text(spark, scratch + "/l", ["12:00:00.000 [t] INFO a - 1", "12:00:01.000 [t] INFO a - 1"])
    got = rows(reports.level_counts_in_window(lines, start="12:00:00.000", end="12:00:01.000"))
    assert got == []
    got = rows(reports.level_counts_in_window(lines, start="11:59:59.999", end="12:00:01.001"))
    assert got == [("INFO", 2)]
    assert rows(reports.level_counts_in_window(lines, start="13:00", end="11:00")) == []


def test_invalid_parameters_fail_before_reading(spark, scratch):
    lines = lines_from_text(spark, scratch + "/l", ["12:00:00.000 [t] INFO a - 1"])
    with pytest.raises(ValueError):
        reports.level_counts_in_window(lines, pattern="[unclosed")
    with pytest.raises(ValueError):
        reports.level_counts_in_window(lines, start="25:00")
    with pytest.raises(ValueError):
        reports.busiest_error_intervals(lines, width_seconds=0)
    with pytest.raises(ValueError):
        reports.level_counts_sharded(lines, shards=0)


def test_empty_input(spark, scratch):
    lines = lines_from_text(spark, scratch + "/l", [])
    assert reports.level_counts(lines).count() == 0
    assert reports.busiest_error_seconds(lines).count() == 0
    assert quality.quarantine(lines).count() == 0


def test_java_regex_semantics(spark, scratch):
    # \d matches ASCII digits only, (?i) works, and a line counts once however often it matches.
    lines = lines_from_text(
        spark, scratch + "/l", ["12:00:00.000 [t] INFO a - x٣", "12:00:00.000 [t] INFO a - FAIL", "12:00:00.000 [t] INFO a - 1a2b3"]
    )
    assert rows(reports.level_counts_in_window(lines, pattern=r"\d", start="00:00", end="23:00")) == [("INFO", 1)]
    assert rows(reports.level_counts_in_window(lines, pattern="(?i)fail", start="00:00", end="23:00")) == [("INFO", 1)]


def test_fail_mode_stops_at_a_line_another_condition_would_drop(spark, scratch):
    # The second line has a bad time and is not ERROR: the level test alone would drop it.
    lines = lines_from_text(spark, scratch + "/l", ["12:00:00.000 [t] ERROR a - 1", "25:00:00.000 [t] INFO a - 1"])
    assert rows(reports.busiest_error_seconds(lines)) == [("12:00:00", 1)]
    with pytest.raises(Exception, match="malformed log line"):
        reports.busiest_error_seconds(lines, on_malformed="fail").collect()
    with pytest.raises(Exception, match="malformed log line"):
        reports.level_counts_in_window(lines, start="13:00", end="14:00", on_malformed="fail").collect()
    assert rows(reports.level_counts(lines, on_malformed="fail")) == [("ERROR", 1), ("INFO", 1)]
    with pytest.raises(ValueError):
        reports.level_counts(lines, on_malformed="ignore")
