"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

The join hashes a document's shingles into groups and indexes the group counts as points of an R-tree.
Two documents share at most the sum of the smaller counts, so most of the tree is ruled out without
a look at the shingles; the pairs left are compared in full.

To spread this over a cluster, documents are first dealt into neighbourhoods by min-hashes, wide enough
that a pair at the threshold is parted with a probability below 1e-7. Equal shingle sets are
joined once, and a pair whose documents are already connected is not compared again, so a group of
copies costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import texts
from logsift.llm.components import components
from logsift.session import work_path

WIDTH = 5
BANDS, ROWS = 45, 4
GROUPS = 64
LEAF = 32
BLOCK = 4096  # documents that one task joins with as many others
BLOCK_BYTES = 16 << 20  # and bytes of their texts
BAND_BLOCK = 16_384  # members of a band that one task compares with as many others by signature
LEADERS = 16  # members of a large group that are compared with all others first


def shingle_sets(array: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, sorted within each, and where each text's begin.

    Words are compared with A-Z in lower case. A text with fewer than `width` words is one shingle.
    """
    data, offsets = texts.utf8(array)
    starts, ends, owner = texts.word_spans(data, offsets)
    words = texts.Rolling(data, fold=True).spans(starts, ends)
    counts = np.bincount(owner, minlength=len(array))
    hashes = texts.sequence_hashes(words, width)
    whole = owner[: len(hashes)] == owner[width - 1 :][: len(hashes)]
    hashes, owner = hashes[whole], owner[: len(hashes)][whole]
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        single = [texts.sequence_hashes(words[first[i] : first[i] + counts[i]], int(counts[i]))[0] for i in short]
        hashes, owner = np.append(hashes, np.array(single, np.uint64)), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(array) + 1))


def _profile():
    """Set size, fingerprint, min-hash bands and signature of each text."""
    factors = np.random.default_rng(11).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * 2 + 1

    def compute(array: pa.Array) -> dict:
        hashes, edges = shingle_sets(array)
        sizes = np.diff(edges)
        full = np.flatnonzero(sizes)
        lowest = np.zeros((len(array), len(factors)), np.uint32)
        mark = np.zeros(len(array), np.uint64)
        if len(full):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            for k, factor in enumerate(factors):
                lowest[full, k] = np.minimum.reduceat((short ^ (short >> np.uint32(15))) * factor, edges[full])
            mark[full] = texts.mix(np.add.reduceat(texts.mix(hashes), edges[full]) + sizes[full].astype(np.uint64))
        bands = np.stack([texts.sequence_hashes(lowest[:, b * ROWS : (b + 1) * ROWS].astype(np.uint64).ravel(), ROWS)[::ROWS] + np.uint64(b) for b in range(BANDS)], axis=1)
        signature = (lowest * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
        return {
            "n_shingles": sizes, "mark": mark.view(np.int64), "signature": [s.tobytes() for s in signature],
            "bands": list(texts.mix(bands.ravel()).view(np.int64).reshape(bands.shape)),
        }

    return compute


def _alike(batches: Iterator[pa.RecordBatch], least: float = 0.57) -> Iterator[pa.RecordBatch]:
    """Edges that connect the members of each band whose signatures agree in `least` of their places.

    A pair at the threshold of 0.75 agrees in fewer places with a probability below 1e-7.
    """
    for table, starts in texts.groups(batches, "place", 4096):
        marks = table.column("mark").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(marks), -1)
        sizes = np.diff(np.append(starts, len(marks)))
        leader = np.repeat(starts, sizes)
        close = (signatures == signatures[leader]).mean(axis=1) >= least
        a, b = [marks[close]], [marks[leader[close]]]
        apart = np.add.reduceat(~close, starts, dtype=np.int64)
        for start, size in zip(starts[apart > 0], sizes[apart > 0], strict=True):
            inside = np.arange(start, start + size)
            left = inside[~close[inside]]
            edge = inside[close[inside]]  # members whose neighbours are still to be found
            while len(left):
                if not len(edge):
                    edge, left = left[:1], left[1:]
                near = (signatures[left] == signatures[edge[0]]).mean(axis=1) >= least
                a.append(marks[left[near]])
                b.append(np.full(near.sum(), marks[edge[0]]))
                edge, left = np.append(edge[1:], left[near]), left[~near]
        yield pa.RecordBatch.from_pydict({"a": np.concatenate(a), "b": np.concatenate(b)})


class CountTree:
    """A packed R-tree over the group counts of some shingle sets, given by size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.sizes = counts, sizes
        leaves = np.arange(0, len(sizes), LEAF)
        self.tops = [np.maximum.reduceat(counts, leaves, axis=0)]
        self.least = [sizes[leaves]]
        while len(self.least[-1]) > LEAF:
            above = np.arange(0, len(self.least[-1]), LEAF)
            self.tops.append(np.maximum.reduceat(self.tops[-1], above, axis=0))
            self.least.append(self.least[-1][above])

    def partners(self, counts: np.ndarray, size: int, before: int, percent: int) -> np.ndarray:
        """Sets numbered below `before` that may be similar: no node above rules them out."""
        nodes = np.arange(len(self.least[-1]))
        for tops, least in zip([*self.tops[::-1], self.counts], [*self.least[::-1], self.sizes], strict=True):
            nodes = nodes[nodes < len(least)]
            if least is self.sizes:
                nodes = nodes[nodes < before]
            shared = np.minimum(tops[nodes], counts).sum(axis=1)
            nodes = nodes[(100 + percent) * shared >= percent * (size + least[nodes])]
            if least is not self.sizes:
                nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
        return nodes


def connect(sets: list[np.ndarray], percent: int = 75) -> np.ndarray:
    """The component of each shingle set, as the number of one member; sets link from `percent` similarity."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    root = np.arange(len(sets))

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= percent * (len(x) + len(y) - shared)

    counts = np.zeros((len(sets), GROUPS), np.int64)
    for k, i in enumerate(order):
        counts[k] = np.bincount((sets[i] & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
    tree = CountTree(counts, sizes)
    for k in range(1, len(sets)):
        near = tree.partners(counts[k], sizes[k], k, percent)[::-1]
        while len(near):
            j, near = near[0], near[1:]
            if similar(sets[order[k]], sets[order[j]]):
                root[root == root[k]] = root[j]
                near = near[root[near] != root[j]]
    out = np.empty(len(sets), np.int64)
    out[order] = order[root]
    return out


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the linked documents of each neighbourhood."""
    for table, starts in texts.groups(batches, "place"):
        marks = table.column("mark").to_numpy()
        sets: list[np.ndarray] = []
        for part in texts.slices(table.select(["text"]).to_batches(), "text"):
            hashes, edges = shingle_sets(part.column("text"))
            sets += np.split(hashes, edges[1:-1])
        b = np.empty_like(marks)
        for start, end in zip(starts, np.append(starts[1:], len(marks)), strict=True):
            b[start:end] = marks[start:end][connect(sets[start:end])]
        yield pa.RecordBatch.from_pydict({"a": marks, "b": b})


def _connected(members: DataFrame, blocks: Column, meet: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """node and component of all marks that links between members of one `key` connect.

    `meet` returns the links of rows that share one of their `places`. A large key is dealt into `blocks`. About
    LEADERS of its members visit all of them, which connects most of a group of near copies. Only members
    outside the largest connected part then meet every block, so work grows with the size of such a group.
    """
    sized = members.groupBy("key").agg(F.count("*").alias("n"), blocks.cast("int").alias("blocks"))
    members = members.join(sized, "key")
    own = lambda n: F.pmod(F.xxhash64(F.lit(3), "mark"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    leads = F.pmod(F.xxhash64(F.lit(4), "mark"), F.col("n")) < LEADERS
    visits = F.when(leads, every("blocks")).otherwise(F.array(own("blocks")))
    found = components(meet(members.withColumn("places", F.transform(visits, lambda i: F.xxhash64("key", i)))))

    part = F.coalesce("component", "mark").alias("part")
    parts = members.where("blocks > 1").join(found.withColumnRenamed("node", "mark"), "mark", "left").select(*members.columns, part).checkpoint()
    largest = parts.groupBy("key", "part").count().groupBy("key").agg(F.max_by("part", F.struct("count", "part")).alias("largest"))
    parts = parts.join(largest, "key").withColumn("apart", F.col("part") != F.col("largest"))
    rest = parts.where("apart").groupBy("key").agg(blocks.cast("int").alias("rests")).checkpoint()
    if rest.isEmpty():
        return found
    met = F.transform(every("rests"), lambda r: F.xxhash64("key", r, own("blocks")))
    meets = F.transform(every("blocks"), lambda i: F.xxhash64("key", own("rests"), i))
    again = parts.join(rest, "key").withColumn("places", F.when(F.col("apart"), F.array_union(met, meets)).otherwise(met))
    return components(meet(again).unionAll(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def _grouped(documents: DataFrame, folder: str) -> DataFrame:
    """doc_id, row, n_shingles and group of every document; a text without words has a group of its own row."""
    row = F.xxhash64("doc_id", "text")
    texts.map_texts(documents.select("doc_id", "text", row.alias("row"), F.octet_length("text").alias("n_bytes")), ["doc_id", "row", "n_bytes"],
                    "n_shingles long, mark long, signature binary, bands array<long>", _profile).write.parquet(f"{folder}/profiles")
    profiles = documents.sparkSession.read.parquet(f"{folder}/profiles")
    sets = profiles.where("n_shingles > 0")
    # Bands with the same members say the same: one of them is kept.
    in_band = sets.select("mark", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("mark").alias("low"), F.max("mark").alias("high"), F.sum(F.col("mark").cast("double")).alias("sum")).where("low <> high")
    kept = shared.groupBy("low", "high", F.round("sum", -6).alias("sum")).agg(F.min("band").alias("band"))
    members = in_band.join(kept.select("band"), "band").distinct().select("mark", F.col("band").alias("key")).checkpoint()
    one = sets.groupBy("mark").agg(F.min("row").alias("row"), F.first("signature").alias("signature"), F.max("n_bytes").alias("n_bytes"))

    def by_signature(placed: DataFrame) -> DataFrame:
        met = placed.select("mark", F.explode("places").alias("place")).join(one.select("mark", "signature"), "mark")
        return met.repartition("place").sortWithinPartitions("place").mapInArrow(_alike, "a long, b long")

    def by_text(placed: DataFrame) -> DataFrame:
        met = documents.select("text", row.alias("row")).join(placed.select("row", "mark", "places"), "row").dropDuplicates(["mark"])
        met = met.select("mark", "text", F.explode("places").alias("place"))
        return met.repartition("place").sortWithinPartitions("place").mapInArrow(_links, "a long, b long")

    near = _connected(members, F.ceil(F.count("*") / BAND_BLOCK), by_signature)
    near = near.select(F.col("node").alias("mark"), F.col("component").alias("key")).join(one.select("mark", "row", "n_bytes"), "mark")
    linked = _connected(near, F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_bytes") / BLOCK_BYTES)), by_text)
    labelled = profiles.join(linked.withColumnRenamed("node", "mark"), "mark", "left")
    group = F.when(F.col("n_shingles") == 0, F.col("row")).otherwise(F.coalesce("component", "mark"))
    return labelled.select("doc_id", "row", "n_shingles", group.alias("group")).checkpoint()


def group_documents(documents: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_shingles and component_id of every document; `folder` takes an intermediate table.

    component_id is the smallest doc_id that links lead to. A text without words has no
    shingles and stands alone. Repeated rows are in one group. If all ids of a group are NULL, so is its component_id.
    """
    grouped = _grouped(documents, folder)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group").select("doc_id", "n_shingles", "component_id")


def one_of_each(documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group, with all its columns. Of repeated rows one stays."""
    chosen = _grouped(documents, folder).groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("one"))
    keyed = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    return keyed.join(chosen.select(F.col("one.row").alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among all stored documents."""
    return group_documents(texts.documents(spark, root), work_path(spark, "shingles"))
