"""Periodic runs of words in texts: stretches in which the same words come round again and again.

Texts are written as a run-length grammar by recompression: blocks of one repeated symbol become a symbol
each, then pairs of neighbours do, in turn, until every text is a single symbol. Equal stretches are parsed
alike except at their edges, so the grammar tells how far two places agree in about as many steps as it has
levels. Candidates lie on a harmonic grid: every multiple of a period is compared with the next one, and
each run covers two of them. How far those agree in both directions gives the run exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm import texts

FIELDS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
#: Most candidates that are extended at once, which bounds memory for very long texts.
BATCH = 1 << 18


@dataclass
class _Level:
    """One level of a grammar: its symbols, and how they join to those of the next level."""

    symbols: np.ndarray
    parents: np.ndarray  # the symbol of the next level that each one belongs to
    edges: tuple[np.ndarray, np.ndarray]  # whether it is the last, and the first, of its parent
    children: tuple[np.ndarray, np.ndarray]  # last and first child of each symbol of the next level
    equal: tuple[np.ndarray, np.ndarray] | None  # equal symbols in a row up to, and from, each one


class Grammar:
    """The run-length grammar of a sequence of numbers; negative ones stand alone and must all differ.

    The sequence starts and ends with a negative number.
    """

    def __init__(self, sequence: np.ndarray):
        self.levels: list[_Level] = []
        symbols, fresh, turn = sequence.astype(np.int64), int(sequence.max(initial=0)) + 1, 0
        while (free := (symbols[1:] >= 0) & (symbols[:-1] >= 0)).any():
            joined = symbols[1:] == symbols[:-1]
            blocks = bool(joined.any())
            if not blocks:
                turn += 1
                side = texts.mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) >> np.uint64(63) == 1
                options = [free & (side[:-1] == left) & (side[1:] != left) for left in (True, False)]
                joined = max(options, key=np.count_nonzero)
                if not joined.any():
                    continue
            first = np.flatnonzero(np.append(True, ~joined))
            last = np.append(first[1:], len(symbols)) - 1
            size = last - first + 1
            equal = None
            if blocks:
                into = np.arange(len(symbols)) - np.repeat(first, size)
                equal = (into + 1, np.repeat(size, size) - into)
            edges = (np.append(~joined, True), np.append(True, ~joined))
            self.levels.append(_Level(symbols, np.repeat(np.arange(len(first)), size), edges, (last, first), equal))
            made = size > 1
            rule = symbols[first[made]] << 32 | (size[made] if blocks else symbols[last[made]])
            symbols = symbols[first]
            names, number = np.unique(rule, return_inverse=True)
            symbols[made] = fresh + number
            fresh += len(names)
        nothing = np.zeros(0, np.int64)
        self.levels.append(_Level(symbols, nothing, (np.zeros(len(symbols), bool),) * 2, (nothing, nothing), None))

    def agreement(self, a: np.ndarray, b: np.ndarray, ahead: bool) -> np.ndarray:
        """How many numbers agree from the places `a` and `b` on, or up to them, if not `ahead`."""
        x, y, way = a.copy(), b.copy(), 1 if ahead else -1
        top = np.zeros(len(a), np.int64)

        def step(level: _Level, lanes: np.ndarray) -> np.ndarray:
            """Pass over equal symbols; return the lanes that moved."""
            lanes = lanes[level.symbols[x[lanes]] == level.symbols[y[lanes]]]
            far = 1 if level.equal is None else np.minimum(level.equal[ahead][x[lanes]], level.equal[ahead][y[lanes]])
            x[lanes] += way * far
            y[lanes] += way * far
            return lanes

        # Up: move until both places begin a symbol of the next level, which takes two steps at most.
        lanes = np.arange(len(a))
        for number, level in enumerate(self.levels[:-1]):
            begins = level.edges[ahead]
            ready = [lanes[begins[x[lanes]] & begins[y[lanes]]]]
            rest = lanes[~(begins[x[lanes]] & begins[y[lanes]])]
            for _ in range(2):
                rest = step(level, rest)
                both = begins[x[rest]] & begins[y[rest]]
                ready.append(rest[both])
                rest = rest[~both]
            lanes = np.concatenate(ready)
            lanes = lanes[level.symbols[x[lanes]] == level.symbols[y[lanes]]]
            if not len(lanes):
                break
            x[lanes], y[lanes], top[lanes] = level.parents[x[lanes]], level.parents[y[lanes]], number + 1

        # Down: pass over what still agrees on each level, then look inside the two symbols that differ.
        order = np.argsort(-top, kind="stable")
        reach = np.searchsorted(-top[order], -np.arange(top.max(initial=0) + 1), "right")
        for number in range(len(reach) - 1, -1, -1):
            lanes = moved = order[: reach[number]]
            while len(moved):
                moved = step(self.levels[number], moved)
            if number:
                inside = self.levels[number - 1].children[ahead]
                x[lanes], y[lanes] = inside[x[lanes]], inside[y[lanes]]
        return way * (x - a)


def _grid(sequence: np.ndarray, longest: int):
    """Places and periods, in batches, at which a multiple of the period and the next one hold equal numbers."""
    n, held, count = len(sequence), [], 0
    few = min(longest, int(n**0.5) + 1)
    for turn in range(1, few + n // (few + 1) + 1):
        if turn <= few:  # one period, all its multiples
            at = np.flatnonzero(sequence[: n - turn : turn] == sequence[turn::turn]) * turn
            period = np.full(len(at), turn)
        else:  # one multiple of all longer periods
            k = turn - few
            periods = np.arange(few + 1, min(longest, (n - 1) // (k + 1)) + 1)
            if not len(periods):
                break
            period = periods[sequence[k * periods[0] : k * periods[-1] + 1 : k] == sequence[(k + 1) * periods[0] : (k + 1) * periods[-1] + 1 : k + 1]]
            at = k * period
        held.append((at, period))
        count += len(at)
        if count >= BATCH:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))


def sequence_runs(sequence: np.ndarray, longest: int, least: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in a sequence for `Grammar`, up to the period `longest`.

    A run repeats its period at least once in full, has `least` numbers or more, and cannot be extended.
    """
    grammar, found = Grammar(sequence), [np.zeros((3, 0), np.int64)]
    for at, period in _grid(sequence, longest):
        after = grammar.agreement(at, at + period, True)
        before = grammar.agreement(at - 1, at + period - 1, False)
        runs = (after + before >= period) & (after + before + period >= least)
        both = np.stack([at - before, at + period + after, period])[:, runs]
        found.append(np.unique(both, axis=1))
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # The same stretch is found with multiples of its period too. The smallest comes first.
    once = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    return start[once], end[once], period[once]


def find_runs(documents: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    Returns doc_id, n_words, runs (array of start, length and period in words, in order) and collapsed:
    the text's words joined by one space, where of each run only the first period stays. Words are
    compared as they stand. Texts without words, NULL among them, have no runs and collapse to an empty
    text. Every row gives one row; columns other than doc_id and text are not read.
    """

    def prepare():
        def compute(column: pa.Array) -> dict:
            split = [(t or b"").split() for t in column.cast(pa.large_binary()).to_pylist()]
            sizes = np.array([len(words) for words in split])
            names = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode().indices.to_numpy()
            # Marks that differ from each other and from all words stand around the texts.
            starts = np.cumsum(sizes + 1) - sizes
            sequence = np.insert(names.astype(np.int64), np.append(starts - np.arange(len(sizes)) - 1, len(names)), -1 - np.arange(len(sizes) + 1))
            start, end, period = sequence_runs(sequence, int(sizes.max(initial=0)) // 2, least)
            gone = np.zeros(len(sequence) + 1, np.int64)
            np.add.at(gone, start + period, 1)
            np.add.at(gone, end, -1)
            stays = np.cumsum(gone) == 0
            text = np.searchsorted(starts, start, "right") - 1
            borders = np.searchsorted(text, np.arange(len(sizes) + 1))
            rows = list(zip((start - starts[text]).tolist(), (end - start).tolist(), period.tolist()))
            collapsed = []
            for i, words in enumerate(split):
                if borders[i] < borders[i + 1]:
                    words = [words[k] for k in np.flatnonzero(stays[starts[i] : starts[i] + len(words)])]
                collapsed.append(b" ".join(words).decode(errors="replace"))
            return {"n_words": sizes, "runs": [rows[a:b] for a, b in zip(borders, borders[1:])], "collapsed": collapsed}

        return compute

    return texts.map_texts(documents, ["doc_id"], FIELDS, prepare)


def run_digests(found: DataFrame) -> DataFrame:
    """One flat row per text of `find_runs`: number of runs, the longest one, and hashes of runs and collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("_"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("_.start")).alias("start"), "_.length", (-F.col("_.period")).alias("period"),
        F.floor(1000 * F.col("_.length") / -F.col("_.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
