"""Periodic runs of words against a plain search of all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from logsift.llm import periodic


def _runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying each period from each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period and i + period - start >= least:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_of_random_sequences_equal_brute_force(monkeypatch):
    monkeypatch.setattr(periodic, "BATCH", 50)
    pick = random.Random(3)
    for _ in range(400):
        texts = []
        for _ in range(pick.randrange(1, 4)):
            letters = range(pick.choice((1, 2, 3, 9)))
            text = pick.choices(letters, k=pick.randrange(50))
            texts.append(text + (text[: pick.randrange(1, 9)] * 9)[: pick.randrange(40)])
        sequence, want = [-1], []
        for number, text in enumerate(texts):
            want += [(len(sequence) + start, len(sequence) + start + length, period) for start, length, period in _runs(text, 4)]
            sequence += [*text, -2 - number]
        found = periodic.sequence_runs(np.array(sequence), max(map(len, texts)) // 2, 4)
        assert list(zip(*(part.tolist() for part in found))) == want


def _collapsed(words: list[str]) -> str:
    gone = {i for start, length, period in _runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_documents_with_odd_rows(spark):
    pick = random.Random(4)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a " * 12), (6, "a " * 11), (7, "la\u00a0la\tla la\n" * 9), (7, "x"), (None, "no id " * 8)]
    rows += [(10 + i, " ".join(pick.choices("abc", k=pick.randrange(300)))) for i in range(40)]
    rows += [(60, " ".join(["to", "and", "fro"] * 20_000 + ["end"])), (61, "same " * 30_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS runs", "1 AS n_words")
    found = periodic.find_runs(documents)
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in found.collect()}
    want = set()
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 60_000, 3)] if doc_id == 60 else [(0, 30_000, 1)] if doc_id == 61 else _runs(words)
        collapsed = "to and fro end" if doc_id == 60 else "same" if doc_id == 61 else _collapsed(words)
        want.add((doc_id, len(words), tuple(runs), collapsed))
    assert got == want
    assert periodic.find_runs(documents.limit(0)).count() == 0

    flat = {r.doc_id: r for r in periodic.run_digests(found).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(flat[60]) == (60, 1, 0, 60_000, 3, 20_000_000, sha("0,60000,3\n"), sha("to and fro end"))
    assert tuple(flat[1]) == (1, 0, None, None, None, None, sha(""), sha(""))
    for doc_id, words in ((d, (t or "").split()) for d, t in rows if d and 10 <= d < 60):
        runs = _runs(words)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert (flat[doc_id].start, flat[doc_id].length, flat[doc_id].period, flat[doc_id].n_runs) == (start, length, period, len(runs))
        assert flat[doc_id].runs_sha256 == sha("".join(f"{a},{b},{c}\n" for a, b, c in runs))
