"""Dialect detection (column order and line ending) for Raw CSV files written by external tools."""

import csv
import json
import re
from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from ordermill.sources.storage import Location
from ordermill.sources.tables import Dialect, Table

# Lists the files in a batch that were written by this library and can skip dialect detection.
_LANDED_MANIFEST = "_landed.json"
_MAX_HEADER_BYTES = 64 * 1024
_PARALLEL_READS = 16


def write_landed_manifest(batch_dir: Location) -> None:
    """Write a manifest marking the files currently in `batch_dir` as using the default dialect."""
    (batch_dir / _LANDED_MANIFEST).write_text(json.dumps(batch_dir.names()))


def group_files_by_dialect(
    table: Table, batch_dirs: Iterable[Location]
) -> dict[Dialect | None, list[str]]:
    """Group the files in `batch_dirs` by dialect. Files this library wrote are keyed by `None`."""
    paths_by_dialect = defaultdict(list)
    external_files = []
    for batch_dir in batch_dirs:
        manifest, file_names = batch_dir / _LANDED_MANIFEST, batch_dir.names()
        manifest_entries = (
            set(json.loads(manifest.read_text())) if manifest.exists() else set()
        )
        if manifest_entries.issuperset(file_names):
            paths_by_dialect[None].append(batch_dir.uri)
            continue
        external_files += [
            batch_dir / name for name in file_names if name not in manifest_entries
        ]
        for name in manifest_entries.intersection(file_names):
            paths_by_dialect[None].append((batch_dir / name).uri)
    with ThreadPoolExecutor(_PARALLEL_READS) as pool:
        samples = pool.map(
            lambda file: file.read_beginning(_MAX_HEADER_BYTES), external_files
        )
        for file, sample in zip(external_files, samples):
            # Spark treats paths as glob patterns, and external file names may contain brackets.
            escaped_path = re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", file.uri)
            paths_by_dialect[
                _detect_dialect(table, file, sample) if sample else None
            ].append(escaped_path)
    return dict(paths_by_dialect)


def _detect_dialect(table: Table, file: Location, sample: bytes) -> Dialect:
    header_line = sample.partition(b"\n")[0].decode("utf-8-sig", "replace")
    header = tuple(next(csv.reader([header_line.removesuffix("\r")]), ()))
    if any(header.count(column) != 1 for column in table.columns):
        raise ValueError(
            f"the header of {file.uri} must name each of {table.columns} once"
        )
    return Dialect(header, "\r\n" if header_line.endswith("\r") else "\n")
