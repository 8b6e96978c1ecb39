"""Lasting changes of the logging rate, against all ways to cut a series and planted changes."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import time

import numpy as np
import pytest

from helpers import LOG_FILES_DDL, LOG_LINES_DDL, T0
from logsift.plans import changes


def _best(series: list[int], price: float) -> tuple[int, ...]:
    """The cheapest cuts, fewest and then earliest among equals, by trying every set of cuts."""
    n = len(series)

    def cost(cuts):
        parts = [(b - a, sum(series[a:b])) for a, b in itertools.pairwise([0, *cuts, n])]
        return sum(2 * s * math.log(m / s) for m, s in parts if s) + price * math.log(n) * len(cuts)

    ways = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
    least = min(map(cost, ways))
    return min((c for c in ways if cost(c) < least + 1e-9), key=lambda c: (len(c), c))


def test_cuts_equal_all_ways_to_cut():
    pick = np.random.default_rng(3)
    for _ in range(150):
        n = int(pick.integers(1, 11))
        series = pick.poisson(pick.choice([0.2, 1, 30], n // 2 + 1).repeat(2)[:n])
        price = float(pick.choice([0.3, 1.0, 3.5]))
        minutes = np.flatnonzero(series)
        assert tuple(changes.cut_points(minutes, series[minutes], n, price)) == _best(series.tolist(), price)
    assert changes.cut_points(np.array([0, 3]), np.array([50, 50]), 4, 0.3) == [1, 3]


def test_long_series_and_planted_changes():
    pick = np.random.default_rng(5)
    rates = np.repeat([3.0, 3.0, 9.0, 3.0], 5000)
    series = pick.poisson(rates)
    minutes = np.flatnonzero(series)
    started = time.monotonic()
    cuts = changes.cut_points(minutes, series[minutes], len(series))
    assert len(cuts) == 2 and abs(cuts[0] - 10_000) <= 2 and abs(cuts[1] - 15_000) <= 2
    assert time.monotonic() - started < 60


def test_changes_of_hosts(spark, scratch):
    day = datetime.date(2026, 3, 1)
    files = [(i, h, "p", d, "app", 1, T0) for i, h, d in ((1, "A ", day), (2, "a", day + datetime.timedelta(days=2)), (3, "a", None), (4, "b", day))]
    lines = []
    # Host a warns once an hour on its first day and every minute from 12:00 on the other one, two days later; b is steady.
    for file_id, level, minutes in ((1, "WARN", range(0, 1440, 60)), (2, "WARN", range(720, 1440)), (1, "INFO", range(0, 1440, 10)), (2, "INFO", range(0, 1440, 10)), (3, "WARN", range(99)), (4, "WARN", range(0, 1440, 3))):
        lines += [(len(lines) + k, file_id, "x", k, f"{m // 60:02d}:{m % 60:02d} [t] {level}", T0) for k, m in enumerate(minutes)]
    lines = [(i, *line[1:]) for i, line in enumerate(lines)]
    log = spark.createDataFrame(lines + lines[::7] + [(0, 1, "x", 0, None, T0)], LOG_LINES_DDL)
    (row,) = changes.rate_changes(log, spark.createDataFrame(files, LOG_FILES_DDL)).collect()
    assert (row.host, row.level, row.changed_at) == ("a", "WARN", datetime.datetime(2026, 3, 3, 12))
    assert row.rate_before == pytest.approx(24 / 2160) and row.rate_after == 1
    assert changes.rate_changes(log.limit(0), spark.createDataFrame(files, LOG_FILES_DDL)).count() == 0



def test_stored_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    found = changes.run_rate_change_points(spark, root).collect()
    assert len({(r.host, r.level, r.changed_at) for r in found}) == len(found) > 0
    assert all(r.rate_before != r.rate_after for r in found)
