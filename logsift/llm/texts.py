"""Helpers for work on whole texts inside Spark tasks: bounded slices, word spans and rolling hashes.

Texts are handled as UTF-8 bytes in numpy arrays, many documents at a time. A *word* is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def documents(spark, root: str) -> DataFrame:
    """The stored `documents` table under `root`."""
    return spark.read.parquet(f"{root}/documents.parquet")


def arrow_schema(fields: str) -> pa.Schema:
    """The Arrow form of a schema string."""
    return to_arrow_schema(T._parse_datatype_string(fields))


def some_rows(frame: DataFrame, count: int) -> DataFrame:
    """Up to `count` rows, chosen by a hash of `doc_id`: the same rows in every run."""
    return frame.orderBy(F.xxhash64("doc_id"), *frame.columns).limit(count)


def slices(batches: Iterator[pa.RecordBatch], column: str | int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of `column`, or a single longer row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    frame: DataFrame,
    keep: list[str],
    fields: str,
    prepare: Callable[[], Callable[[pa.Array], dict]],
    text: str = "text",
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Compute columns from every whole text, without a shuffle.

    `prepare` runs once per task and returns a function from an array of texts to a dict with one
    array per field of `fields`, a schema string. It gets the columns `also` as further arguments. The
    columns `keep` pass through. Every other column is left unread.
    """
    schema = T.StructType([frame.schema[c] for c in keep] + list(T._parse_datatype_string(fields)))
    arrow = to_arrow_schema(schema)
    n = len(keep)
    # A text that passes through anyway is sent to Python once, not twice.
    read = [] if text in keep else [frame[text].alias("_text")]
    at = n if read else keep.index(text)
    first = n + len(read)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for part in slices(batches, at):
            made = compute(part.column(at), *(part.column(first + i) for i in range(len(also))))
            columns = [part.column(i).cast(arrow.field(i).type) for i in range(n)]
            columns += [pa.array(made[f.name], type=f.type) for f in list(arrow)[n:]]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return frame.select(*keep, *read, *also).mapInArrow(run, schema)


def groups(batches: Iterator[pa.RecordBatch], key: str, least: int = 0) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of rows sorted by `key`, many at a time: a table of at least `least` rows, except at the
    end, and where each of its groups starts."""
    held: list[pa.RecordBatch] = []
    rows = 0

    def cut(table: pa.Table) -> np.ndarray:
        keys = table.column(key).to_numpy()
        return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows > least:
            table = pa.Table.from_batches(held)
            starts = cut(table)
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts[:-1]
                held = table.slice(starts[-1]).to_batches()
                rows = table.num_rows - starts[-1]
            least = max(least, 2 * rows)
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and the offset of each text in them; NULL counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    edges = ~inside
    edges[offsets] = True
    edges = np.flatnonzero(edges)
    ends = edges[np.searchsorted(edges, starts, "right")]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Rolling:
    """Hashes of any spans of some bytes, from one pass over them.

    Equal spans have equal 64-bit hashes wherever they stand, in every task and run. With `fold`,
    the letters A-Z count as a-z.
    """

    def __init__(self, data: np.ndarray, fold: bool = False):
        codes = np.arange(256)
        if fold:
            codes[65:91] += 32
        table = mix((codes + 1).astype(np.uint64) * np.uint64(_ODD))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * _powers(_ODD, len(data)), out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._back[starts]

    def windows(self, width: int) -> np.ndarray:
        """The hash of every span of `width` bytes."""
        return (self._sums[width:] - self._sums[:-width]) * self._back[: len(self._back) - width]


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive values."""
    out = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        out += mix(words[k : k + len(out)] + np.uint64((k + 1) * _ODD % (1 << 64)))
    return mix(out)
