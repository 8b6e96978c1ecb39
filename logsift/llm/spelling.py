"""Spelling variants: words that differ by one letter, grouped under the more frequent form.

Two words one edit apart differ by at most two in the squared distance of their letter counts, and their
lengths by at most one. They also share the first or the last half of the shorter one. Words that share a
half, of two adjacent lengths, make up a block. Products of the letter counts of a block give all its
distances at once, and the few pairs within two are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm import texts
from logsift.session import stored

#: Words of one block that are compared in one place; larger blocks are cut into parts of this size, which meet in twos.
BLOCK = 8192
#: Rows of one product of letter counts. Small blocks share a product.
ROWS = 512


def found_words(documents: DataFrame) -> DataFrame:
    """doc_id and word for every run of letters a-z and À-ÿ in the whole texts, after A-Z became lower case."""
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(F.regexp_extract_all(text, F.lit("([a-z\\u00C0-\\u00FF]+)"), 1)).alias("word"))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter or, if `long` has one more, by that letter."""
    n = short.shape[1]
    if long.shape[1] == n:
        return (short != long).sum(1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :n], axis=1).sum(1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= n


def near_pairs(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of a word in `short` and one in `long` that are one edit apart.

    Both hold one word a row, as letters; those in `long` may have one letter more. Of words as long as each
    other, the smaller one in code-point order comes first, so that no pair is found twice.
    """
    alphabet, found = np.unique(short), [np.zeros((2, 0), np.int64)]

    def counts(words: np.ndarray) -> np.ndarray:
        # Letters that `short` never has fall into one more column: one of them is within the distance of two.
        at = np.searchsorted(alphabet, words)
        known = alphabet[np.minimum(at, len(alphabet) - 1)] == words
        at = np.where(known, at, len(alphabet)) + np.arange(len(words))[:, None] * (len(alphabet) + 1)
        return np.bincount(at.ravel(), minlength=len(words) * (len(alphabet) + 1)).reshape(len(words), -1).astype(np.float32)

    for a in range(0, len(short), ROWS):
        x = counts(short[a : a + ROWS])
        for b in range(0, len(long), ROWS):
            y = counts(long[b : b + ROWS])
            distance = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
            i, j = np.nonzero(distance <= 2)
            one, other = short[a + i], long[b + j]
            right = _one_edit(one, other)
            if short.shape[1] == long.shape[1]:
                right &= (one.astype(np.int64) - other).sum(1) < 0
            found.append(np.stack([a + i[right], b + j[right]]))
    return tuple(np.concatenate(found, axis=1))


def _near_in_blocks(table: pa.Table, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of whole blocks, sorted by length and half, whose words are one edit apart."""
    words = table.column("word").combine_chunks()
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    at = np.cumsum(sizes) - sizes
    length, last_half, part = (table.column(c).to_numpy() for c in ("length", "last_half", "part"))
    alone = table.column("alone").to_numpy()
    block = np.searchsorted(starts, np.arange(len(words)), "right")
    ends = np.append(starts[1:], len(words))
    a = 0
    while a < len(starts):
        # Blocks of the same length and half share a product as long as they are small.
        b = a + 1
        while b < len(starts) and ends[b] - starts[a] <= ROWS and length[starts[b]] == length[starts[a]] and last_half[starts[b]] == last_half[starts[a]]:
            b += 1
        rows, n = np.arange(starts[a], ends[b - 1]), int(length[starts[a]])
        a = b
        short, longer = rows[sizes[rows] == n], rows[sizes[rows] == n + 1]
        one = letters[at[short, None] + np.arange(n)]
        for others, m in ((short, n), (longer, n + 1)):
            if len(short) and len(others):
                other = letters[at[others, None] + np.arange(m)]
                i, j = near_pairs(one, other)
                keep = (block[short[i]] == block[others[j]]) & (alone[short[i]] | (part[short[i]] != part[others[j]]))
                if last_half[rows[0]]:  # Pairs that share the first half too are found there.
                    keep &= (one[i, : n // 2] != other[j, : n // 2]).any(1)
                yield short[i[keep]], others[j[keep]]


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and most frequent one of each word's near words within the blocks of one task."""
    for table, starts in texts.groups(batches, "block", 1 << 15):
        near = [np.zeros((2, 0), np.int64), *map(np.stack, _near_in_blocks(table, starts))]
        pairs = np.concatenate(near, axis=1)
        word, other = np.concatenate([pairs, pairs[::-1]], axis=1)
        n = table.column("n").to_numpy()
        rank = np.empty(len(n), np.int64)
        rank[pc.sort_indices(table.column("word"))] = np.arange(len(n))
        order = np.lexsort((rank[other], -n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
        count = np.diff(np.append(first, len(word)))
        names = table.column("word")
        columns = [names.take(pa.array(word[first])), pa.array(count), names.take(pa.array(other[first])), pa.array(n[other[first]])]
        yield from pa.table(columns, names=["word", "n_near", "form", "form_n"]).combine_chunks().to_batches()


def near_words(vocabulary: DataFrame, least_length: int = 5) -> DataFrame:
    """word, n_near, form and form_n for every word of `vocabulary` (word, n) that has a word one edit away.

    `form` is the most frequent of those, in code-point order among equals. Words are distinct and of
    `least_length` letters or more. A word is in four blocks: as the shorter and as the longer word, by its
    first and by its last half. The parts of a large block meet in twos, each pair in a task of its own.
    """
    halves = F.explode(F.expr(f"filter(array(char_length(word), char_length(word) - 1), s -> s >= {least_length})")).alias("length")
    half = F.floor(F.col("length") / 2).cast("int")
    blocks = vocabulary.select("word", "n", halves).select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last_half"))
    blocks = blocks.withColumn("half", F.when(F.col("last_half"), F.right("word", half)).otherwise(F.left("word", half)))
    keys = ["length", "last_half", "half"]
    large = blocks.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts")).where("parts > 1")
    dealt = blocks.join(large, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    meeting = F.concat_ws(":", "length", "last_half", "half", F.least("part", "with"), F.greatest("part", "with"))
    dealt = dealt.select(meeting.alias("block"), "length", "last_half", "part", (F.col("part") == F.col("with")).alias("alone"), "word", "n")
    found = dealt.repartition("block").sortWithinPartitions("length", "last_half", "block").mapInArrow(_nearest, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root of every row of `forms` (word, form): where following the forms ends.

    A word has one form, and forms never lead back. Each pass doubles the way that is followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = stored(step, "forms")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """Group the spellings in `words`, one row per occurrence: word, form, root, n, n_near, form_n.

    Words of `least_length` letters or more that occur `least_count` times or more are returned, with their
    number n and the number of such words one edit away. The most frequent of those is a word's form if it
    occurs `times` as often or more, else form and form_n are NULL. root is where the forms end, or the word
    itself. NULL and other columns are ignored; no words give no rows.
    """
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_count), "vocabulary")
    near = stored(near_words(vocabulary, least_length), "near-words")
    better = F.col("form_n") >= times * F.col("n")
    joined = vocabulary.join(near, "word", "left").select(
        "word", F.when(better, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("form_n")).alias("form_n")
    )
    roots = last_forms(joined.where("form IS NOT NULL"))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
