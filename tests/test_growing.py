"""Growing files: each line comes once, wherever writes, rotations and restarts fall."""

from __future__ import annotations

import os
import random
import re

import pytest

from logsift.sources import growing


def _lines(data: bytes) -> list[str]:
    return [m[1].decode(errors="replace") for m in re.finditer(rb"([^\r\n]*)(?:\r\n?|\n)", data)]


@pytest.fixture()
def follow(spark, scratch):
    """Run the stream over all that is there and stop it, from the same checkpoint each time."""
    spark.dataSource.register(growing.GrowingFiles)

    def run(split: int = 64 << 20):
        stream = spark.readStream.format("growing_files").option("splitBytes", split).load(f"{scratch}/logs/**/*.log*")
        out = stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True)
        out.start(f"{scratch}/out").awaitTermination()
        return sorted((os.path.dirname(r.path)[-1], r.value) for r in spark.read.parquet(f"{scratch}/out").collect())

    os.makedirs(f"{scratch}/logs/a")
    os.makedirs(f"{scratch}/logs/b")
    return run


def test_growth_rotation_and_restarts(follow, scratch):
    a, b = f"{scratch}/logs/a/app.log", f"{scratch}/logs/b/app.log"
    with open(a, "ab", buffering=0) as file, open(b, "ab", buffering=0) as other:
        file.write(b"one\n\ntwo\r\nthr")
        other.write("zażó".encode()[:-1])
        assert follow() == [("a", ""), ("a", "one"), ("a", "two")]
        file.write(b"ee\r")
        other.write("ó".encode()[-1:] + b"\n")
        first = [("a", ""), ("a", "one"), ("a", "three"), ("a", "two"), ("b", "zażó")]
        assert follow() == first
        # The CR above turns out to be half of a CRLF. The writer keeps its file while it is renamed.
        file.write(b"\n")
        os.rename(a, a + ".1")
        file.write(b"last before\n")
    with open(a, "ab") as file:
        file.write(b"one\nnot compl")
    assert follow() == sorted(first + [("a", "last before"), ("a", "one")])
    # Two rotations between two runs, and one file that went as soon as it was read.
    os.rename(a + ".1", a + ".2")
    os.rename(a, a + ".1")
    os.remove(b)
    with open(a + ".1", "ab") as file:
        file.write(b"ete\n")
    assert follow() == sorted(first + [("a", "last before"), ("a", "one"), ("a", "not complete")])


@pytest.mark.parametrize("split", [1, 7, 1 << 20])
def test_any_split_gives_the_same_lines(scratch, split):
    pick = random.Random(split)
    path = f"{scratch}/x.log"
    data, reader = b"", growing._Reader(path, split)
    start, got = {}, []
    for _ in range(60):
        data += b"".join(pick.choices([b"\r", b"\n", b"\r\n", "ż".encode(), b"ab ", b"\t"], k=pick.randrange(9)))[: pick.randrange(20)]
        with open(path, "wb") as file:
            file.write(data)
        end = reader.latestOffset()
        for part in reader.partitions(start, end):
            got += [v for batch in reader.read(part) for v in batch.column("value").to_pylist()]
        start = end
    assert got == _lines(data)


def test_new_file_with_an_old_inode(scratch):
    path = f"{scratch}/x.log"
    reader = growing._Reader(path, 100)
    with open(path, "wb") as file:
        file.write(b"10:00 first\n")
    old = reader.latestOffset()
    with open(path, "wb") as file:  # the same inode, and more text than before
        file.write(b"11:00 another file\n")
    (part,) = reader.partitions(old, reader.latestOffset())
    assert part.start == 0
    os.remove(path)
    with pytest.raises(FileNotFoundError, match="before it was read"):
        list(reader.read(part))


def test_small_files_share_tasks(scratch):
    for i in range(1000):
        with open(f"{scratch}/{i}.log", "w") as file:
            file.write(f"line {i}\n" * (1 + i % 3))
    reader = growing._Reader(f"{scratch}/*.log", 64 << 20)
    parts = reader.partitions({}, reader.latestOffset())
    assert len(parts) <= 2 * growing.TASKS
    lines = [v for part in parts for batch in reader.read(part) for v in batch.column("value").to_pylist()]
    assert sorted(lines) == sorted(f"line {i}" for i in range(1000) for _ in range(1 + i % 3))
