"""A stored file tree `<root>/<course>/<assignment>/<login>/<path>` read as a
table, through a Python data source.

Spark's `binaryFile` source skips empty files and names starting with `.` or
`_` (`.gitignore`, `__init__.py`), which are student work here, so the tree is
read by this source instead. The driver lists folder names only, down to the
student folders, and groups them into input partitions of `folders_per_partition`
folders; each task walks its folders and reads the files. The root must be
storage that every executor can reach (a shared mount).

The same source is a stream of new and changed files. Its offsets are points in time: a
batch has the files whose inode changed after one and not after the next, which also
finds files that were moved or copied here with an old modification time. The driver
lists assignments only, and tasks share out the student folders of each by name.
"""

from __future__ import annotations

import os
import time
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from forklore.functions.shipping import ship_by_value

ship_by_value(__name__)

SCHEMA = ("course string, assignment string, login string, path string, content binary, "
          "modified_at timestamp")

#: Folder of a repository whose name leaves no login. Repository names cannot hold blanks.
NO_LOGIN = "(no login)"


def _subdirs(path: str) -> list[str]:
    try:
        return sorted(e.name for e in os.scandir(path) if e.is_dir(follow_symlinks=False))
    except FileNotFoundError:
        return []


def _paths(base: str) -> Iterator[tuple[str, str]]:
    """Each file below `base`: its path there, and its full path."""
    for folder, subfolders, names in os.walk(base):
        subfolders.sort()
        for name in sorted(names):
            full = os.path.join(folder, name)
            yield os.path.relpath(full, base).replace(os.sep, "/"), full


def _row(course: str, assignment: str, folder: str, path: str, content: bytes, seconds: float) -> tuple:
    when = datetime.fromtimestamp(seconds, tz=timezone.utc)
    return course, assignment, "" if folder == NO_LOGIN else folder, path, bytearray(content), when


class _Folders(InputPartition):
    def __init__(self, folders: list[tuple[str, str, str]]):
        super().__init__(folders)
        self.folders = folders


class _TreeReader(DataSourceReader):
    def __init__(self, root: str, per_partition: int):
        self.root = root
        self.per_partition = per_partition

    def partitions(self):
        folders = [(c, a, s) for c in _subdirs(self.root)
                   for a in _subdirs(os.path.join(self.root, c))
                   for s in _subdirs(os.path.join(self.root, c, a))]
        step = self.per_partition
        return [_Folders(folders[i:i + step]) for i in range(0, len(folders), step)] or [_Folders([])]

    def read(self, partition):
        for course, assignment, login in partition.folders:
            for path, full in _paths(os.path.join(self.root, course, assignment, login)):
                with open(full, "rb") as file:
                    yield _row(course, assignment, login, path, file.read(), os.stat(full).st_mtime)


class _Changes(InputPartition):
    """One of `parts` shares of an assignment's student folders, and a span of time."""

    def __init__(self, course: str, assignment: str, part: int, parts: int, after: int, until: int):
        super().__init__((course, assignment, part))
        self.course, self.assignment, self.part, self.parts = course, assignment, part, parts
        self.after, self.until = after, until


class _TreeStream(DataSourceStreamReader):
    def __init__(self, root: str, parts: int, settle_seconds: float):
        self.root, self.parts, self.settle = root, parts, int(settle_seconds * 1e9)

    def initialOffset(self) -> dict:
        return {"changed_ns": 0}

    def latestOffset(self) -> dict:
        return {"changed_ns": time.time_ns() - self.settle}

    def partitions(self, start: dict, end: dict):
        return [_Changes(course, assignment, part, self.parts, start["changed_ns"], end["changed_ns"])
                for course in _subdirs(self.root) for assignment in _subdirs(os.path.join(self.root, course))
                for part in range(self.parts)]

    def read(self, partition):
        folder = os.path.join(self.root, partition.course, partition.assignment)
        for login in _subdirs(folder):
            if zlib.crc32(os.fsencode(login)) % partition.parts != partition.part:
                continue
            for path, full in _paths(os.path.join(folder, login)):
                try:
                    changed = os.stat(full).st_ctime_ns
                    if partition.after < changed <= partition.until:
                        with open(full, "rb") as file:
                            content = file.read()
                        yield _row(partition.course, partition.assignment, login, path, content, changed / 1e9)
                except FileNotFoundError:  # removed or replaced since it was listed
                    continue


class FileTreeSource(DataSource):
    """`spark.read.format("file_tree").option("folders_per_partition", n).load(root)`."""

    @classmethod
    def name(cls) -> str:
        return "file_tree"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return _TreeReader(self.options["path"], int(self.options.get("folders_per_partition", "64")))

    def streamReader(self, schema):
        return _TreeStream(self.options["path"], int(self.options.get("parts_per_assignment", "8")),
                           float(self.options.get("settle_seconds", "2")))


def read_file_tree(spark: SparkSession, root: str, folders_per_partition: int = 64) -> DataFrame:
    """The files below `root` as (course, assignment, login, path, content,
    modified_at); dotfiles, empty files and `_` names included."""
    spark.dataSource.register(FileTreeSource)
    return (spark.read.format("file_tree")
            .option("folders_per_partition", folders_per_partition).load(root))


def stream_file_tree(spark: SparkSession, root: str, parts_per_assignment: int = 8, settle_seconds: float = 2) -> DataFrame:
    """A stream of the files below `root` and of every later version of them, with the
    columns of `read_file_tree`; modified_at is when the file last changed in this tree.

    A file is taken once it has rested for `settle_seconds`, which must cover how far the
    clocks of the storage and the driver differ. Of versions that follow each other between
    two batches only the last is seen. Removed files give no rows."""
    spark.dataSource.register(FileTreeSource)
    return (spark.readStream.format("file_tree").option("parts_per_assignment", parts_per_assignment)
            .option("settle_seconds", settle_seconds).load(root))
