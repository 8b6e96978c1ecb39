"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from logsift.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(words: list[str]) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: sorted((-n[v], v) for v in n if _near(w, v)) for w in n}
    forms = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 2 * n[w]}
    out = set()
    for w in n:
        root = w
        while root in forms:
            root = forms[root]
        out.add((w, forms.get(w), root, n[w], len(near[w]), n[forms[w]] if w in forms else None))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up words from few letters, so that many are one edit apart, and some odd texts."""
    pick = random.Random(9)
    stems = ["".join(pick.choices("abcé", k=pick.randrange(4, 9))) for _ in range(150)]
    stems += ["count" + "e" * k for k in range(9)] + ["ÀPRÈS", "àprès", "x" * 4000, "x" * 4001]
    rows = [" ".join(s for s in pick.sample(stems, 60) for _ in range(2 ** pick.randrange(6))) for _ in range(6)]
    return rows + [None, "", "12 ??", "Abcab-ABCAB abcab"] + ["counted " * 3 ** k for k in range(5)] + rows[:1]


@pytest.mark.parametrize("block, rows", [(8192, 512), (4, 3)])
def test_variants_equal_brute_force(spark, texts, monkeypatch, block, rows):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "ROWS", rows)
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    words = spelling.found_words(documents)
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = [w.translate(upper) for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t or "")]
    assert sorted(r.word for r in words.collect()) == sorted(want)
    found = [tuple(r) for r in spelling.variants(words).collect()]
    assert len(found) == len(set(found)) and set(found) == _variants(want)


def test_without_words(spark):
    documents = spark.createDataFrame([(1, None), (2, "a b c")], "doc_id long, text string")
    assert spelling.variants(spelling.found_words(documents)).count() == 0
