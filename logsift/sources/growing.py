"""Text files that are still being written, as a stream of lines.

Register the source once, then follow all files that match a pattern:

    spark.dataSource.register(GrowingFiles)
    spark.readStream.format("growing_files").load("/logs/*/app.log*")

The stream's offset holds, for each file, how far it was read. A file is known by its inode, so it keeps
its place when rotation renames it, and the new file under the old name starts at its beginning.
"""

from __future__ import annotations

import glob
import itertools
import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

LINE = re.compile(rb"([^\r\n]*)(?:\r\n?|\n)")
#: Bytes at the start of a file that tell it from an earlier one with the same inode.
HEAD = 48
#: Bytes read at a time when looking back for the start of a line.
BACK = 1 << 16
BATCH_LINES = 1 << 15
#: Tasks that a batch is dealt over if no more are needed, and what opening a file counts for, in bytes.
TASKS = 96
OPEN_BYTES = 1 << 14


class GrowingFiles(DataSource):
    """Lines of growing files: path, position (byte at which the line starts), value.

    A line ends at LF, CR or CRLF, which is not part of it; nothing else is trimmed and empty lines count. Bytes that are not UTF-8 become U+FFFD.
    Text after the last line end waits until its line is complete. The files must lie in a folder that
    the driver and all executors have mounted under the same path, on one file system. Patterns are those
    of Python's `glob`, `**` included; leave compressed copies out of them. A file must stay in the folder,
    under any name that matches, until it has been read. A file that was cut to a smaller size is read anew.

    Option `splitBytes` (default 64 MB): the most that one task reads. Small files share a task.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "path STRING, position BIGINT, value STRING"

    def streamReader(self, schema) -> _Reader:
        return _Reader(self.options["path"], int(self.options.get("splitBytes", 64 << 20)))


class _Stretch(InputPartition):
    """The bytes from `start` to `end` of one file, and further stretches that the same task reads."""

    def __init__(self, inode: int, path: str, start: int, end: int):
        self.inode, self.path, self.start, self.end = inode, path, start, end
        self.further: list[_Stretch] = []


def _dealt(stretches: list[_Stretch], most: int) -> list[_Stretch]:
    """Put stretches together, in order, so that tasks do not grow in number with the files."""
    sizes = [OPEN_BYTES + s.end - s.start for s in stretches]
    most = min(most, sum(sizes) // TASKS)
    dealt, room = [], 0
    for stretch, size in zip(stretches, sizes):
        if size > room:
            dealt.append(stretch)
            room = max(most, size)
        else:
            dealt[-1].further.append(stretch)
        room -= size
    return dealt


class _Reader(DataSourceStreamReader):
    def __init__(self, pattern: str, split_bytes: int):
        self.pattern, self.split_bytes = pattern, split_bytes
        self._heads: dict[tuple, str] = {}

    def _files(self) -> dict[int, tuple[str, os.stat_result]]:
        found = {}
        for path in glob.iglob(self.pattern, recursive=True):
            try:
                status = os.stat(path)
            except FileNotFoundError:  # renamed since it was listed
                continue
            if os.path.isfile(path):
                found[status.st_ino] = (path, status)
        return found

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """inode: [path, size, first bytes] of every file."""
        # A file that is renamed during a listing can be missing from it, but not from the next one too.
        before, files = None, self._files()
        while before != files.keys():
            before, files = files.keys(), self._files()
        heads, offset = {}, {}
        for inode, (path, status) in sorted(files.items()):
            key = (inode, path, status.st_size, status.st_mtime_ns)
            head = self._heads.get(key)
            if head is None:
                with _open(self.pattern, inode, path) as file:
                    head = file.read(min(HEAD, status.st_size)).hex()
            heads[key] = head
            offset[str(inode)] = [path, status.st_size, head]
        self._heads = heads
        return offset

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        stretches = []
        for inode, (path, size, head) in end.items():
            _, done, known = start.get(inode, (path, 0, ""))
            if size < done or not head.startswith(known):
                done = 0
            cuts = [*range(done, size, self.split_bytes), size]
            stretches += [_Stretch(int(inode), path, a, b) for a, b in zip(cuts, cuts[1:])]
        return _dealt(stretches, self.split_bytes)

    def read(self, partition: _Stretch) -> Iterator[pa.RecordBatch]:
        for stretch in [partition, *partition.further]:
            yield from self._lines(stretch)

    def _lines(self, stretch: _Stretch) -> Iterator[pa.RecordBatch]:
        """The lines that end within the stretch; the first of them may have begun before it."""
        with _open(self.pattern, stretch.inode, stretch.path) as file:
            position = _line_start(file, stretch.start)
            file.seek(max(0, position - 1))
            before = file.read(min(1, position))
            data = file.read(stretch.end - position)
        starts, values = [], []
        # The LF of a line end whose CR was the last byte of an earlier stretch ends no second line.
        for line in LINE.finditer(data, int(before == b"\r" and data[:1] == b"\n")):
            starts.append(position + line.start())
            values.append(line[1].decode(errors="replace"))
            if len(values) == BATCH_LINES:
                yield self._batch(stretch.path, starts, values)
                starts, values = [], []
        if values:
            yield self._batch(stretch.path, starts, values)

    def _batch(self, path: str, starts: list[int], values: list[str]) -> pa.RecordBatch:
        columns = [pa.array([path] * len(values)), pa.array(starts, pa.int64()), pa.array(values, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["path", "position", "value"])


def _open(pattern: str, inode: int, path: str):
    """Open the file with this inode, which may have been renamed since it was seen at `path`."""
    beside = glob.iglob(f"{glob.escape(os.path.dirname(path))}/*")
    for name in itertools.chain([path], beside, glob.iglob(pattern, recursive=True)):
        try:
            file = open(name, "rb")
        except (FileNotFoundError, IsADirectoryError):
            continue
        if os.fstat(file.fileno()).st_ino == inode:
            return file
        file.close()
    raise FileNotFoundError(f"{path} was removed before it was read")


def _line_start(file, position: int) -> int:
    """Where the line begins that the byte at `position` belongs to: after the last line end before it."""
    while position:
        start = max(0, position - BACK)
        file.seek(start)
        data = file.read(position - start)
        end = max(data.rfind(b"\n"), data.rfind(b"\r"))
        if end >= 0:
            return start + end + 1
        position = start
    return 0
