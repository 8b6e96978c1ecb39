"""The composable steps rebuild the reports."""

from __future__ import annotations

from helpers import GOLDEN, lines_from_text, rows
from logsift.operators import transforms as T
from logsift.operators.parse import parse_lines
from logsift.plans import reports


def test_steps_rebuild_the_reports(spark, scratch):
    raw = lines_from_text(spark, scratch + "/l", GOLDEN, redeliver=(3,))
    parsed = parse_lines(raw)
    windowed = (
        parsed.transform(T.filter_time_range(reports.DEFAULT_START, reports.DEFAULT_END))
        .transform(T.filter_pattern(r"[\d]+"))
        .transform(T.count_by("level"))
    )
    assert rows(windowed) == rows(reports.level_counts_in_window(raw))
    busiest = (
        parsed.filter("time_ns IS NOT NULL")
        .transform(T.filter_time_range("00:00", "23:59:59.999999999"))
        .transform(T.filter_level("ERROR"))
        .transform(T.filter_pattern(r"[\d]+"))
        .transform(T.with_second_bucket)
        .transform(T.count_by("bucket"))
        .transform(T.sort_by_count("bucket"))
    )
    assert [tuple(r) for r in busiest.collect()] == [tuple(r) for r in reports.busiest_error_seconds(raw).collect()]
    longest = parsed.filter("n_tokens >= 6").transform(T.with_message_length).transform(T.max_by_key("level", "msg_len", "max_len"))
    assert [tuple(r) for r in longest.transform(T.sort_by_key("level")).collect()] == rows(reports.longest_message_by_level(raw))
