"""Small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    @property
    def qualified_uri(self) -> str:
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def contains(self, qualified_uri: str) -> bool:
        return qualified_uri.startswith(self.qualified_uri + "/")

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> HadoopPath:
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a file in this folder by writing a temporary file and renaming it."""
        temp_file = self / f".draft-{uuid4().hex}"
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: HadoopPath) -> None:
        if target.exists():
            raise FileExistsError(
                f"{target.uri} exists already; is another job writing to the same folder?"
            )
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")


class ManagedFolder(HadoopPath):
    """A uniquely named folder. Only these folders support deletion, so a job cannot delete another job's data."""

    def __init__(self, parent: HadoopPath, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.uri}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


class AtomicBatchFolder:
    """A folder of numbered batch subfolders, each committed atomically. ``pattern`` is a glob that matches them."""

    def __init__(self, folder: HadoopPath) -> None:
        self._folder = folder
        self.pattern = f"{folder.uri}/[0-9]*"

    def __iter__(self) -> Iterator[HadoopPath]:
        return (self._folder / name for name in self._folder.names())

    @contextmanager
    def add(self) -> Iterator[HadoopPath]:
        """Yield a hidden staging folder and commit it as the next batch if the block succeeds."""
        staging_folder = ManagedFolder(self._folder, "_drafts/delivery")
        batch_number = len(self._folder.names()) + 1
        yield staging_folder
        staging_folder.move_to(self._folder / f"{batch_number:06d}")


class SequentialJsonLog:
    """An append-only log of single-line JSON files, numbered sequentially from 1."""

    def __init__(self, folder: HadoopPath) -> None:
        self.folder = folder
        # Sequence numbers are contiguous, so exponential search finds the last one without listing the folder.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        self.count = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def latest(self) -> dict | None:
        return (
            json.loads((self.folder / self._name(self.count)).read_text())
            if self.count
            else None
        )

    def add(self, record: dict) -> None:
        """Append a record. Fails if another writer has already used the next sequence number."""
        self.folder.add_file(self._name(self.count + 1), json.dumps(record) + "\n")
        self.count += 1

    def _lacks(self, sequence_number: int) -> bool:
        return not (self.folder / self._name(sequence_number)).exists()

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:012d}.jsonl"
