"""Plan shapes that keep the reports cheap on very large logs."""

from __future__ import annotations

import os
import re

import pytest

from logsift.plans import breakdowns, reports
from logsift.sources import tables


@pytest.fixture(scope="module")
def large_input(spark, data_dir):
    return tables.read_table(spark, os.path.join(data_dir, "sf0.01"), tables.LOG_LINES)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_maxima_need_no_dedupe(large_input):
    plan = _plan(reports.longest_message_by_level(large_input))
    assert plan.count("Exchange hashpartitioning") == 1


def test_longest_messages_are_cut_before_the_shuffle(large_input):
    plan = _plan(breakdowns.longest_messages_top_k(large_input))
    ranking = plan[: plan.rindex("Exchange hashpartitioning")], plan[plan.rindex("Exchange hashpartitioning") :]
    assert "WindowGroupLimit" in ranking[1]
