"""Directory listings and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# The placeholder Spark uses in directory names for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Location:
    """A path or URI accessed with the session's Hadoop connectors and credentials."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri}")

    def entries(self) -> Iterator[str]:
        """Iterate over entry names, skipping markers and checksums. Empty for a missing path."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    def names(self) -> list[str]:
        return sorted(self.entries())

    def partitions(self, column: str) -> dict[str, str]:
        """Map each partition value to the name of its `column=value` subdirectory."""
        prefix = f"{column}="
        encoded_values = {
            name: name[len(prefix) :]
            for name in self.entries()
            if name.startswith(prefix)
        }
        return {
            "" if v == _HIVE_DEFAULT_PARTITION else unquote(v): name
            for name, v in encoded_values.items()
        }

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on scratch directories the caller created."""
        self._files.delete(self._path, True)

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_beginning(self, size: int) -> bytes:
        """Read the first `size` bytes, decompressing if the file extension indicates a codec."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._files.getConf()).getCodec(self._path)
        stream = self._files.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file. An existing file is never overwritten."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())


class Journal:
    """An append-only log of numbered JSON files, used to track job progress across runs.

    Each record is written atomically. Only one writer at a time is supported.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._known = 0

    def records(self) -> list[dict]:
        return [
            self._read(sequence_number)
            for sequence_number in range(1, self._count() + 1)
        ]

    def last(self) -> dict | None:
        count = self._count()
        return self._read(count) if count else None

    def append(self, record: dict) -> None:
        temp_file = self.folder / f"_{uuid4().hex}"
        temp_file.write_text(json.dumps(record))
        temp_file.move_to(self._file(self._count() + 1))

    def _count(self) -> int:
        """Count records by exponential search from the last known one, avoiding a full listing."""
        step = 1
        while step:
            if self._file(self._known + step).exists():
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def _file(self, sequence_number: int) -> Location:
        return self.folder / f"{sequence_number:010d}.json"

    def _read(self, sequence_number: int) -> dict:
        return json.loads(self._file(sequence_number).read_text())
