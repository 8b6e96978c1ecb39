"""Message sequences before errors, against a search of every run-up by itself."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest

from helpers import LOG_LINES_DDL, T0
from logsift.plans import runups


def _sequences(lines, least, share):
    """From (file, order, level, template): grow each frequent sequence by every template and count again."""
    ups, current = defaultdict(list), defaultdict(list)
    for file_id, _, level, template in sorted(lines):
        if level == "ERROR":
            ups[template].append(current.pop(file_id, []))
        else:
            current[file_id].append(template)

    def holds(run, steps):
        left = iter(run)
        return all(s in left for s in steps)

    out = {}
    for error, runs in ups.items():
        grown = [()]
        while grown:
            tried = {(*g, t) for g in grown for t in {t for r in runs for t in r}}
            counts = {s: sum(holds(r, s) for r in runs) for s in tried}
            grown = [s for s, n in counts.items() if n >= least and n / len(runs) >= share]
            out |= {(error, "\n".join(s)): (counts[s], counts[s] / len(runs)) for s in grown}
    return out


def _found(frame):
    rows = frame.collect()
    assert len({(r.error, r.steps) for r in rows}) == len(rows)
    return {(r.error, r.steps): (r.errors, r.share) for r in rows}


def test_planted_sequence_comes_first(spark):
    pick, values = random.Random(6), []
    for n in range(60):
        noise = [("INFO", f"noise {pick.choice('abcdefgh')}") for _ in range(6)]
        if n % 4:
            for i, step in enumerate(["disk slow", f"queue {n} full", "retry"]):
                noise.insert(2 * i + pick.randrange(2), ("WARN", step))
        values += [*noise, ("ERROR", f"gave up after {n}")]
    rows = [(i, 1, "h", i, f"10:00:00 [t] {level} x - {text}", T0) for i, (level, text) in enumerate(values)]
    found = _found(runups.error_message_sequences(spark.createDataFrame(rows + rows[::9], LOG_LINES_DDL), share=0.5))
    longest = max(found, key=lambda k: (k[1].count("\n"), found[k]))
    assert longest == ("gave up after <N>", "disk slow\nqueue <N> full\nretry") and found[longest] == (45, 0.75)
    # The same lines in random order have no frequent sequence of three.
    pick.shuffle(values)
    rows = [(i, 1, "h", i, f"10:00:00 [t] {level} x - {text}", T0) for i, (level, text) in enumerate(values)]
    found = _found(runups.error_message_sequences(spark.createDataFrame(rows, LOG_LINES_DDL), share=0.5))
    assert Counter(k[1].count("\n") for k in found)[2] == 0
    assert _found(runups.error_message_sequences(spark.createDataFrame([], LOG_LINES_DDL))) == {}


def test_lines_move_once_to_be_put_in_order(spark, monkeypatch):
    plans, keep = [], runups.stored
    monkeypatch.setattr(runups, "stored", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, name))
    rows = [(i, 1, "h", i, f"10:00:00 [t] {'ERROR' if i == 7 else 'INFO'} x - step {'abc'[i % 3]}", T0) for i in range(10)]
    found = runups.run_up_lines(spark.createDataFrame(rows + rows, LOG_LINES_DDL), chunk_size=3).collect()
    # Every line up to the error knows it, also from earlier chunks.
    assert sorted(r["at"] for r in found) == list(range(1, 9)) and len({r.error for r in found}) == 1
    assert plans[0].count("Exchange hashpartitioning") == 1
