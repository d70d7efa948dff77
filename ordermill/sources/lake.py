"""Read and write batch partitions of the lake's tables under a single storage root.

Every write goes to a new directory under `_staging`. Once complete, it is committed with a small
journal record, and only then are directories renamed. Until the renames finish, readers resolve new
partitions from staging, so each partition is replaced atomically even if the job crashes. Nothing
is deleted: replaced partitions are kept under `_superseded` so a bad rerun can be rolled back.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.frames import union_by_name
from ordermill.operators.sizes import is_large
from ordermill.session import run_concurrently, with_session_defaults
from ordermill.sources.dialects import group_files_by_dialect, write_landed_manifest
from ordermill.sources.inputs import Inputs
from ordermill.sources.storage import Journal, Location
from ordermill.sources.tables import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SILVER,
    WRITE_OPTIONS,
    Table,
)
from ordermill.sources.workspace import create_workspace

# Keeping one file open per batch partition lets a task skip the partition sort, which would spill.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class Lake:
    """The tables stored under `root`, a path or URI. Each table supports only one writer at a time.

    `mid_swap` is a fault injection hook, called with the table and date after the old partition is
    moved out and before the new one is moved in. It can raise to simulate a worst-case crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        mid_swap: Callable[[Table, str], None] = lambda table, date: None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._mid_swap = mid_swap

    @classmethod
    def in_workspace(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared workspace."""
        return cls(spark, create_workspace(spark, "lake").uri)

    def require_root(self) -> None:
        """Raise unless the root directory exists, so a mistyped path cannot create a new lake."""
        if not self.root.is_folder():
            raise FileNotFoundError(
                f"the lake root {self.root.uri} is not a reachable folder"
            )

    def folder(self, table: Table) -> Location:
        return self.root / table.folder

    def batch_folders(
        self, table: Table, dates: Sequence[str] | None = None
    ) -> dict[str, Location]:
        """Return the existing partition directories for `dates`, or all dates, in date order."""
        batch_dirs = _list_batches(self.folder(table), table)
        if staging_id := self._last_swap(table):
            batch_dirs |= _list_batches(self.staging(staging_id).folder(table), table)
        return {
            date: batch_dirs[date]
            for date in sorted(batch_dirs)
            if dates is None or date in dates
        }

    def versions(
        self, table: Table, dates: Sequence[str] | None = None
    ) -> dict[str, str]:
        """Return a hash per non-empty batch that changes whenever the lake writes to that batch."""
        files_by_date = {
            date: batch_dir.names()
            for date, batch_dir in self.batch_folders(table, dates).items()
        }
        listings = {
            date: "/".join(names) for date, names in files_by_date.items() if names
        }
        return {
            date: sha256(listing.encode()).hexdigest()
            for date, listing in listings.items()
        }

    def read(self, table: Table, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the partitions for `dates`, or all partitions, without listing files in others."""
        return union_by_name(self.scans(table, dates))

    def scans(
        self, table: Table, dates: Sequence[str] | None = None
    ) -> list[DataFrame]:
        """Return the file scans underlying `read`, which expose the `_metadata` column.

        CSV tables have one scan per dialect; other formats have a single scan.
        """
        batch_dirs = self.batch_folders(table, dates)
        if not batch_dirs:
            return [table.load(self.spark.read, [])]
        paths = {None: [batch_dir.uri for batch_dir in batch_dirs.values()]}
        if table.format == "csv":
            paths = group_files_by_dialect(table, batch_dirs.values())
        # During a swap, some partition directories are still under `_staging`.
        options = {"basePath": self.root.uri, "ignoreInvalidPartitionPaths": True}
        scans = [
            table.load(self.spark.read.options(**options), paths[dialect], dialect)
            for dialect in paths
        ]
        return [
            df.fillna({table.partition: ""}) if "" in batch_dirs else df for df in scans
        ]

    def raw_inputs(self, dates: Sequence[str] | None = None) -> Inputs:
        """Read the Raw layer as input for the downstream layers."""
        return Inputs(
            *(self.read(table, dates) for table in (ORDERS, CUSTOMERS, PRODUCTS))
        )

    def replace(self, table: Table, df: DataFrame, dates: Sequence[str] = ()) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched.

        Partitions listed in `dates` are overwritten even if `df` has no rows for them, whereas
        Spark's dynamic partition overwrite would leave their old rows in place.
        """
        staging_id = self.stage(
            table, df if len(dates) == 1 else _repartition_by_batch(table, df)
        )
        self.swap_in(table, staging_id, dates)

    def append_once(
        self,
        table: Table,
        df: DataFrame,
        idempotency_key: str,
        dates: Collection[str] | None = None,
    ) -> None:
        """Append the rows of `df` to their partitions exactly once per `idempotency_key`.

        A retry restages the rows if staging did not finish, and otherwise moves only the remaining
        files. `dates` restricts the move to the partitions that still need the rows.
        """
        self.finish_swap(table)
        journal = Journal(
            self.root / f"_journals/appends/{table.name}/{idempotency_key}"
        )
        if not journal.last():
            journal.append(
                {"staged": self.stage(table, _repartition_by_batch(table, df))}
            )
        staging_dir = self.staging(journal.last()["staged"]).folder(table)
        for date, partition_name in staging_dir.partitions(table.partition).items():
            if dates is not None and date not in dates:
                continue
            target_dir = self.folder(table) / partition_name
            target_dir.make_folder()
            for file_name in (staging_dir / partition_name).names():
                (staging_dir / partition_name / file_name).move_to(
                    target_dir / file_name
                )

    def stage(self, table: Table, df: DataFrame) -> str:
        """Write `df` to staging, one file per task and batch, and return the staging ID."""
        staging_id = _new_copy_name(table)
        if is_large(df):
            df = with_session_defaults(df, _CONCURRENT_WRITER_SETTINGS)
        writer = df.selectExpr(*table.columns, table.partition).write.partitionBy(
            table.partition
        )
        staging_dir = self.staging(staging_id).folder(table)
        writer.save(staging_dir.uri, table.format, **WRITE_OPTIONS[table.format])
        _write_batch_manifests(table, staging_dir)
        return staging_id

    def stage_rewrites(self, table: Table, dfs_by_date: Mapping[str, DataFrame]) -> str:
        """Stage rewrites of existing partitions from one DataFrame per date, avoiding a sort."""
        staging_id = _new_copy_name(table)
        existing_dirs = self.batch_folders(table)
        dates = list(dfs_by_date)
        staging_dir = self.staging(staging_id).folder(table)

        def write_batches(assigned_dates: Sequence[str]) -> None:
            for date in assigned_dates:
                batch_dir = staging_dir / existing_dirs[date].uri.rpartition("/")[2]
                writer = dfs_by_date[date].select(*table.columns).write
                writer.save(batch_dir.uri, table.format, **WRITE_OPTIONS[table.format])

        num_jobs = min(len(dates), 2 * self.spark.sparkContext.defaultParallelism)
        run_concurrently(
            self.spark,
            *(partial(write_batches, dates[i::num_jobs]) for i in range(num_jobs)),
        )
        _write_batch_manifests(table, staging_dir)
        return staging_id

    def staging(self, staging_id: str) -> Lake:
        """Return a staged write as a separate lake so it can be validated before the swap."""
        return Lake(self.spark, (self.root / f"_staging/{staging_id}").uri)

    def superseded_by(self, staging_id: str) -> Location:
        """Return the backup location for the partitions replaced by a staged write."""
        return self.root / f"_superseded/{staging_id}"

    def unused_copies(self, table: Table) -> list[Location]:
        """List the superseded or uncommitted data directories of `table`, which no reader uses."""

        def list_staging_ids(subdir: str) -> list[str]:
            return [
                name
                for name in (self.root / subdir).names()
                if name.startswith(f"{table.name}-")
            ]

        last_committed_id = self._last_swap(table)
        staging_dirs = [
            self.staging(name).folder(table)
            for name in list_staging_ids("_staging")
            if name != last_committed_id
        ]
        uncommitted_dirs = [
            path
            for path in staging_dirs
            if path.names() or (path / "_temporary").exists()
        ]
        return [
            *map(self.superseded_by, list_staging_ids("_superseded")),
            *uncommitted_dirs,
        ]

    def swap_in(self, table: Table, staging_id: str, dates: Sequence[str] = ()) -> None:
        """Commit the staged partitions over the existing ones and truncate others in `dates`."""
        self.finish_swap(table)
        staging_dir = self.staging(staging_id).folder(table)
        for date, partition_name in (
            self.folder(table).partitions(table.partition).items()
        ):
            if date in dates:
                (staging_dir / partition_name).make_folder()
        self._swaps(table).append({"staged": staging_id})
        self._move_in(table, staging_id)

    def finish_swap(self, table: Table) -> None:
        """Complete any renames left pending by an interrupted job. Every writer does this first."""
        if staging_id := self._last_swap(table):
            self._move_in(table, staging_id)

    def _move_in(self, table: Table, staging_id: str) -> None:
        table_dir = self.folder(table)
        staging_dir = self.staging(staging_id).folder(table)
        old_partitions = table_dir.partitions(table.partition)
        table_dir.make_folder()
        for date, partition_name in sorted(
            staging_dir.partitions(table.partition).items()
        ):
            if date in old_partitions:
                self.superseded_by(staging_id).make_folder()
                (table_dir / old_partitions[date]).move_to(
                    self.superseded_by(staging_id) / old_partitions[date]
                )
            self._mid_swap(table, date)
            (staging_dir / partition_name).move_to(table_dir / partition_name)

    def _swaps(self, table: Table) -> Journal:
        return Journal(self.root / f"_staging/swaps/{table.name}")

    def _last_swap(self, table: Table) -> str | None:
        return (self._swaps(table).last() or {}).get("staged")


def _new_copy_name(table: Table) -> str:
    return f"{table.name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex}"


def _write_batch_manifests(table: Table, folder: Location) -> None:
    if table.format == "csv":
        for partition_name in folder.names():
            write_landed_manifest(folder / partition_name)


def _list_batches(folder: Location, table: Table) -> dict[str, Location]:
    return {
        date: folder / name for date, name in folder.partitions(table.partition).items()
    }


def _repartition_by_batch(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance `df` by batch to avoid small files. Large batches are still split across tasks.

    Large Raw and Silver writes skip the shuffle: these tables are as large as their input, so their
    tasks already produce reasonably sized files.
    """
    if table in (ORDERS, CUSTOMERS, PRODUCTS, SILVER) and is_large(df):
        return df
    return df.hint("rebalance", table.partition)
