"""Removal of byte passages that occur more than once in a corpus, by bucket-pointer refinement.

Every byte position has a bucket identifier. At first it names the position's 32-byte gram. It is refined by the
identifier at a later offset: the pair names 64 bytes, then 128, until 200 bytes are covered. Each step reuses
the identifiers that the step before it made. Identifiers are computed from those of their parts, so equal bytes
get equal ones in every task, and grouping takes the place of sorting.

Between the refinements, Spark counts the buckets, and strings that are alone in theirs drop out:

1. By grams. A string is counted by its anchor, the gram with the lowest identifier in it. Equal strings have
   equal anchors.
2. By stretches, which are neighbouring strings with one anchor. If all members of a bucket are equal stretches, so
   are all their strings, and the bucket is finished.
3. By parts. One copy of each other stretch is cut into parts of up to 32 strings, counted by the bytes that all
   strings of the part share.
4. By single strings, in the parts that occur again.

Steps 1 and 2 shuffle identifiers only. Step 3 moves about 270 bytes for each distinct stretch that is left. A common
anchor with any number of different surroundings is spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import texts
from logsift.session import work_path

GRAM = 32
PART = 32  # neighbouring strings that are compared at once, before single ones


def sliding_lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every `width` consecutive keys."""
    n = len(keys) - width + 1
    if n <= 0:
        return keys[:0]
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def refine(buckets: np.ndarray, covered: int, length: int) -> np.ndarray:
    """Bucket identifiers of `length` bytes from each position, given those of `covered` bytes."""
    while covered < length:
        later = min(covered, length - covered)
        buckets = _pairs(buckets[:-later], buckets[later:])
        covered += later
    return buckets


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return texts.mix(texts.mix(first) + second)


def stretches(array: pa.Array, length: int) -> dict[str, np.ndarray]:
    """All `length`-byte strings of some texts, as stretches of neighbours with one anchor.

    For each stretch: its text, first string, number of strings, bytes before its anchor, and the
    identifiers of anchor and stretch.
    """
    data, offsets = texts.utf8(array)
    grams = texts.mix(texts.Rolling(data).windows(GRAM)) if len(data) >= length else np.zeros(0, np.uint64)
    buckets = refine(grams, GRAM, length)
    high = np.uint64(0xFFFFFFFF00000000)
    lowest = sliding_lowest((grams & high) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
    anchor = (lowest & ~high).astype(np.int64)
    owner = np.repeat(np.arange(len(array)), np.diff(offsets))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= offsets[owner + 1]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(new & whole)
    edges = np.flatnonzero(np.append(new | ~whole, True))
    ends = edges[np.searchsorted(edges, starts, "right")]
    # The first and the last string hold the anchor, so together they cover the stretch.
    stretch = _pairs(buckets[starts], buckets[ends - 1]) + (ends - starts).astype(np.uint64)
    return {
        "text": owner[starts], "start": starts - offsets[owner[starts]], "strings": ends - starts, "before": anchor[starts] - starts,
        "gram": grams[anchor[starts]].view(np.int64), "stretch": stretch.view(np.int64),
    }


def _all_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            found = stretches(part.column("text"), length)
            found["row"] = part.column("row").to_numpy()[found.pop("text")]
            names = ("row", "start", "strings", "before", "gram", "stretch")
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(found[n], k, safe=False) for n, k in zip(names, kinds, strict=True)], names=names)

    return run


def _passages(length: int):
    """The bytes of chosen stretches of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "text"):
            rows = [
                (x["stretch"], x["before"], x["strings"], raw[x["start"] : x["start"] + x["strings"] + length - 1])
                for text, chosen in zip(part.column("text").to_pylist(), part.column("chosen").to_pylist(), strict=True)
                for raw in [text.encode()]
                for x in chosen
            ]
            for k in range(0, len(rows), 10_000):
                columns = zip(*rows[k : k + 10_000], strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["stretch", "before", "strings", "passage"])

    return run


def _parts(length: int, width: int):
    """Up to `width` neighbouring strings of each passage, and the bucket of the bytes that all of them hold.

    Parts are counted from the anchor, so equal strings lie in parts with equal buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.slices(batches, "passage"):
            data, offsets = texts.utf8(part.column("passage"))
            stretch, before, first, past = (part.column(c).to_numpy() for c in ("stretch", "before", "first", "past"))
            buckets = refine(texts.mix(texts.Rolling(data).windows(GRAM)), GRAM, length - width + 1)
            counts = past - first
            owner = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
            place = (before[owner] - number) // width
            edges = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]), [True]]))
            starts, ends = edges[:-1], edges[1:]
            begin = offsets[owner[starts]] + before[owner[starts]] - place[starts] * width
            yield pa.RecordBatch.from_pydict({
                "stretch": stretch[owner[starts]], "first": pa.array(number[starts], pa.int32()), "past": pa.array(number[ends - 1] + 1, pa.int32()),
                "bucket": buckets[begin].view(np.int64),
            })

    return run


def _shared(parts: DataFrame) -> DataFrame:
    """From the first to the last string of each stretch whose part occurs again: stretch, first, past.

    A common part is counted by every task that reads it, so no task gathers its occurrences.
    """
    again = parts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return parts.join(again, "bucket").groupBy("stretch").agg(F.min("first").alias("first"), F.max("past").alias("past"))


def repeated_spans(documents: DataFrame, length: int, folder: str) -> DataFrame:
    """Spans of bytes covered by strings that start more than once: row, spans (begin, end).

    `documents` has `text` and a 64-bit `row` that only equal rows share.
    """
    documents = documents.where(F.octet_length("text") >= length).select("row", "text")
    found = documents.mapInArrow(_all_stretches(length), "row long, start int, strings int, before int, gram long, stretch long")
    buckets = found.groupBy("gram").agg((F.min("stretch") != F.max("stretch")).alias("mixed"), F.count("*").alias("n")).where("n > 1")
    # Stored first, so that Spark may split the rows of a common anchor in the join.
    buckets.select("gram", "mixed").write.parquet(f"{folder}/buckets")
    found.join(documents.sparkSession.read.parquet(f"{folder}/buckets"), "gram").drop("gram").write.parquet(f"{folder}/stretches")
    found = documents.sparkSession.read.parquet(f"{folder}/stretches")
    distinct = found.where("mixed").groupBy("stretch").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "strings", "before")).alias("one"))
    distinct = distinct.select("stretch", "n", "one.*").checkpoint()
    chosen = distinct.groupBy("row").agg(F.collect_list(F.struct("stretch", "start", "strings", "before")).alias("chosen"))
    passages = documents.dropDuplicates(["row"]).join(chosen, "row").mapInArrow(_passages(length), "stretch long, before int, strings int, passage binary")
    passages.write.parquet(f"{folder}/passages")
    passages = documents.sparkSession.read.parquet(f"{folder}/passages")
    # All strings of a stretch hold its anchor, so those between two repeated ones add no bytes.
    fields = "stretch long, first int, past int, bucket long"
    near = _shared(passages.select("stretch", "before", "passage", F.lit(0).alias("first"), F.col("strings").alias("past")).mapInArrow(_parts(length, PART), fields))
    passages.drop("strings").join(near, "stretch").mapInArrow(_parts(length, 1), fields).write.parquet(f"{folder}/strings")
    partly = _shared(documents.sparkSession.read.parquet(f"{folder}/strings"))
    partly = partly.join(distinct.where("n = 1").select("stretch"), "stretch")
    fully = distinct.where("n > 1").select("stretch", F.lit(0).alias("first"), F.col("strings").alias("past"))
    span = lambda first, past: F.struct((F.col("start") + first).alias("begin"), (F.col("start") + past + (length - 1)).alias("end"))
    mixed = found.where("mixed").join(partly.unionAll(fully), "stretch").select("row", span(F.col("first"), F.col("past")).alias("span"))
    plain = found.where("NOT mixed").select("row", span(F.lit(0), F.col("strings")).alias("span"))
    return plain.unionAll(mixed).groupBy("row").agg(F.collect_list("span").alias("spans"))


def _cut(with_bytes: bool):
    def compute(array: pa.Array, spans: pa.Array) -> dict:
        out = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
        for text, found in zip(array.to_pylist(), spans.to_pylist(), strict=True):
            raw, kept, done, runs = (text or "").encode(), [], 0, 0
            for begin, end in sorted((x["begin"], x["end"]) for x in found or []):
                if begin > done or not runs:
                    kept.append(raw[done:begin])
                    runs += 1
                done = max(done, end)
            left = b"".join(kept) + raw[done:]
            out["n_bytes"].append(len(raw))
            out["n_removed"].append(len(raw) - len(left))
            out["n_spans"].append(runs)
            out["kept_sha256"].append(hashlib.sha256(left).hexdigest())
            out["kept"].append(left if with_bytes else None)
        return out

    return compute


def remove_repeats(documents: DataFrame, folder: str, length: int = 200, with_bytes: bool = True) -> DataFrame:
    """Every document without the bytes covered by a `length`-byte string that starts anywhere else too.

    Repeats are judged on the input, within and across documents; all copies go. NULL and empty texts
    stay empty. Repeated rows are copies of each other. `kept` holds what is left, as bytes because a cut
    may part a character. `folder` takes intermediate tables.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = repeated_spans(keyed, length, folder)
    fields = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if with_bytes else "")
    return texts.map_texts(keyed.join(spans, "row", "left"), ["doc_id"], fields, lambda: _cut(with_bytes), also=("spans",))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated 200-byte passages from all stored documents."""
    return remove_repeats(texts.documents(spark, root), work_path(spark, "repeats"), with_bytes=False)
