"""Metrics of numbers in messages, against sorted lists of all values."""

from __future__ import annotations

import math
import os
import random
import re

import pytest

from logsift.plans import metrics


def test_places_among_wide_and_repeated_values(spark):
    pick = random.Random(7)
    groups = {
        1: [pick.randrange(10**18) for _ in range(3000)],
        2: [10**18 - 1 - pick.randrange(3) for _ in range(500)] + [0],
        3: [5] * 40,
        4: [pick.randrange(10_000) for _ in range(999)],
    }
    values = spark.createDataFrame([(k, v, 1) for k, vs in groups.items() for v in vs], "k int, value long, n long")
    places = [(k, str(p), p, min(vs), max(vs)) for k, vs in groups.items() for p in (1, len(vs) // 2, len(vs))]
    found = metrics.values_at(values, spark.createDataFrame(places, "k int, name string, place long, low long, high long"), ["k"])
    assert {(r.k, int(r.name)): r.value for r in found.collect()} == {(k, p): sorted(groups[k])[p - 1] for k, _, p, _, _ in places}
