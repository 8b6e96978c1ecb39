"""Operators on whole tables: near duplicates, repeated passages, mixing, neighbours, archives, the pipeline."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logsift.llm import components, mixing, neighbours, repeats, shingles, warc


def _words(pick: random.Random, count: int) -> list[str]:
    return ["".join(pick.choices("abcdefgh", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def copies() -> list[tuple[int | None, str | None]]:
    """Made-up documents: chains of edits, exact copies, a shared passage, short and missing texts."""
    pick = random.Random(5)
    rows: list[tuple[int | None, str | None]] = [(900, None), (901, ""), (902, "Two words"), (903, "two WORDS"), (None, "no id here at all ok"), (904, "no id here at all ok")]
    passage = _words(pick, 60)
    for base in range(0, 200, 10):
        text = _words(pick, 150)
        for k in range(8):
            rows.append((base + k, " ".join(text)))
            text = list(text)
            for _ in range(k):
                text[pick.randrange(len(text))] = "edited"
        rows.append((base + 8, " ".join(passage + _words(pick, 90))))
    return rows + rows[10:12]


def _linked(rows):
    """Brute-force groups: doc_id, set size and smallest id reachable."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return sorted(((d, len(s), smallest[g]) for (d, _), s, g in zip(rows, sets, group)), key=str)


def test_near_duplicates_equal_brute_force(spark, copies, scratch):
    documents = spark.createDataFrame(copies, "doc_id long, text string").withColumn("mark", F.lit("clash"))
    found = shingles.group_documents(documents, scratch + "/a").collect()
    assert sorted((tuple(r) for r in found), key=str) == _linked(copies)
    kept = shingles.one_of_each(documents, scratch + "/b")
    assert kept.columns == documents.columns
    assert kept.count() == len({(g, d if not n else 0) for d, n, g in _linked(copies)})
    assert shingles.group_documents(documents.limit(0), scratch + "/c").count() == 0


def test_large_groups_meet_in_blocks(spark, copies, scratch, monkeypatch):
    monkeypatch.setattr(shingles, "BAND_BLOCK", 3)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 3000)
    documents = spark.createDataFrame(copies, "doc_id long, text string")
    assert sorted((tuple(r) for r in shingles.group_documents(documents, scratch).collect()), key=str) == _linked(copies)


def test_visits_grow_with_a_group_of_copies(spark):
    """Members of one group that are all alike visit one block each, but for the leaders; an outlier visits all."""
    visits = []

    def meet(placed):
        met = placed.select("mark", F.explode("places").alias("place")).checkpoint()
        visits.append(met.count())
        alike = met.where("mark <> 7")
        return alike.join(alike.groupBy("place").agg(F.min("mark").alias("b")), "place").select(F.col("mark").alias("a"), "b")

    members = spark.range(4000).select(F.lit(1).cast("long").alias("key"), F.col("id").alias("mark"))
    for rows, passes in ((members.where("mark <> 7"), 1), (members, 2)):
        visits.clear()
        found = shingles._connected(rows, F.ceil(F.count("*") / 100), meet)
        assert found.select("component").distinct().count() == 1 and found.count() == 3999
        assert len(visits) == passes and max(visits) < 4000 + 3 * shingles.LEADERS * 40


def test_long_copies_are_read_in_slices():
    text = " ".join(_words(random.Random(4), 10_000))
    batch = pa.RecordBatch.from_pydict({"place": [1] * 200, "mark": list(range(200)), "text": [text] * 200})
    tracemalloc.start()
    (links,) = shingles._links(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(set(links.column("b").to_pylist())) == 1
    assert peak < 5 * batch.nbytes


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.components(edges).collect()}
    assert set(found) == {*range(21), 30, 40} and len({found[i] for i in range(21)}) == 1
    assert found[30] == found[40] != found[0]


def _without_repeats(rows, length):
    raw = [(t or "").encode() for _, t in rows]
    seen: dict[bytes, int] = {}
    for r in raw:
        for p in range(len(r) - length + 1):
            seen[r[p : p + length]] = seen.get(r[p : p + length], 0) + 1
    for (doc_id, _), r in zip(rows, raw):
        gone = np.zeros(len(r) + 1, bool)
        for p in range(len(r) - length + 1):
            if seen[r[p : p + length]] > 1:
                gone[p : p + length] = True
        kept = bytes(b for b, g in zip(r, gone) if not g)
        yield doc_id, len(r), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if r else 0, hashlib.sha256(kept).hexdigest()


def test_repeats_equal_brute_force(spark, copies, scratch):
    rows = copies[:60] + [(950, "ab" * 300), (951, "é" * 99), (952, "z" * 200), (953, "z" * 200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for length in (200, 64):
        found = repeats.remove_repeats(documents, f"{scratch}/{length}", length).drop("kept").collect()
        assert sorted((tuple(r) for r in found), key=str) == sorted(_without_repeats(rows, length), key=str)
    assert repeats.remove_repeats(documents.limit(0), f"{scratch}/0").count() == 0


def test_surroundings_of_a_common_passage_are_not_gathered(spark, scratch):
    """Made-up documents that share one passage between different words."""
    pick = random.Random(8)
    passage = " ".join(_words(pick, 50))
    rows = [(i, " ".join([*_words(pick, 40), passage, *_words(pick, 40)])) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    plan = repeats.repeated_spans(documents.withColumnRenamed("doc_id", "row"), 200, scratch + "/a")._jdf.queryExecution().executedPlan().toString()
    assert "InArrow" not in plan  # Python would get all surroundings of an anchor at once
    found = repeats.remove_repeats(documents, scratch + "/b").drop("kept").collect()
    assert sorted(tuple(r) for r in found) == sorted(_without_repeats(rows, 200))


def test_mixing_reaches_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), f"s{i % 4}" if i % 4 else None) for i in range(4000)] + [(5000 + i, "w w", "tiny") for i in range(3)] + [(6000, None, "none")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    measured = mixing.sizes(documents).checkpoint()
    goals = {r.source: r for r in mixing.targets(measured).collect()}
    # By iteration: clamp, share the excess by weight, repeat.
    order = sorted((s for s in goals if s is not None)) + [None]
    weight, free = {s: 1 + i % 3 for i, s in enumerate(order)}, set(order)
    left, target = float(sum(g.source_size for g in goals.values())), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * goals[s].source_size}
        for s in full or free:
            target[s] = 3.0 * goals[s].source_size if full else level * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    assert {s: pytest.approx(t) for s, t in target.items()} == {s: g.target for s, g in goals.items()}
    mixed = mixing.sizes(mixing.mix(documents)).groupBy("source").agg(F.sum("size").alias("n")).collect()
    for r in mixed:
        assert abs(r.n - target[r.source]) <= 7
    assert mixing.mix(documents).count() == mixing.mix(documents).count()
    assert mixing.mix(documents.limit(0)).count() == 0


@pytest.mark.parametrize("few", [100_000, 0])
def test_mixing_takes_each_document_by_its_place(spark, monkeypatch, few):
    monkeypatch.setattr(mixing, "FEW_SOURCES", few)
    rows = [(i, "w " * (i % 9), "hot" if i % 10 else f"s{i % 3}", "clash") for i in range(900)] + [(7, "w w w", None, "clash")] * 3
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    for name in ("passes", "plan", "_last", "times"):
        documents = documents.withColumn(name, F.lit("clash"))
    measured = mixing.sizes(documents)
    plans = {r._source: r for r in mixing.plan(measured, mixing.targets(measured)).collect()}
    want = [r.doc_id for r in measured.collect() for _ in range(plans[r.source].passes + (r.place <= plans[r.source]._last))]
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(want)


def test_neighbours_recall(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (4003, [1.0, None]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0"), block=1000).collect()
    hits = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        true = [i for i in np.argsort(distance) if i != q][:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11)) and all(s == pytest.approx(distance[v]) for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(true))
    assert hits >= 0.9 * 300


def test_neighbours_with_ties_and_empty_tables(spark):
    rows = [(i, [1.0 + (i > 5), 0.0]) for i in range(8)]
    table = spark.createDataFrame([*rows, rows[2]], "vec_id long, embedding array<float>")
    for block in (100, 3):
        found = neighbours.nearest(table, table.where("vec_id = 3"), count=6, block=block).collect()
        assert [(r.rank, r.vec_id, r.score) for r in sorted(found)] == [(k + 1, v, 0.0) for k, v in enumerate([0, 1, 2, 2, 4, 5])]
    assert neighbours.nearest(table.limit(0), table).count() == neighbours.nearest(table, table.limit(0)).count() == 0


def test_archives_hold_every_page(spark, scratch, monkeypatch):
    long, short = "<p>" + "x" * 2000, "<p>short"
    rows = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, short), (4, "http://d", short), (5, "e", None), (6, "f", "é" * 700_000), (None, "g", long), (2, "http://b", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_archives(pages, f"file://{scratch}/archives")
    chunks = warc.read_archives(files, f"file://{scratch}/archives").collect()
    records: dict[str, list] = {}
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        records.setdefault(c.record_id, []).append(c)
    assert len(records["<urn:page:6>"]) == 2
    assert b"".join(c.chunk for c in records["<urn:page:6>"]) == ("é" * 700_000).encode()
    assert records["<urn:page:6>"][-1].digest_so_far == hashlib.sha1(("é" * 700_000).encode()).hexdigest()
    again = records["<urn:page:1>"][0]
    assert (again.record_type, again.refers_to, again.bytes_so_far) == ("revisit", "<urn:page:2>", 2003)
    assert again.digest_so_far == hashlib.sha1(long.encode()).hexdigest()
    assert {c.record_type for k in (2, 3, 4, 5) for c in records[f"<urn:page:{k}>"]} == {"response"}
    assert len(records["<urn:page:2>"]) == 2 and records["<urn:page:none>"][0].record_type == "revisit"


def test_pipeline_over_odd_rows(spark, data_dir):
    result = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert result.columns == ["doc_id", "source", "tokens", "exact"]
    assert result.count() > 500 and result.where("NOT exact").count() == 0
