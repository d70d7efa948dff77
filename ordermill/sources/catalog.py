"""Register lake directories as external tables so they can be queried by name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.operators.frames import union_by_name
from ordermill.session import run_concurrently
from ordermill.sources.dialects import group_files_by_dialect
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Journal
from ordermill.sources.tables import CATALOG_TABLES, READ_OPTIONS, Table


class Catalog:
    """A namespace in the session catalog. Does not require Hive support.

    Spark's default catalog is lost when the session ends, so registrations are also persisted in
    the lake.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace
        self._lake: Lake | None = None

    @classmethod
    def reopen(cls, lake: Lake) -> Catalog:
        """Restore the latest registration of `lake` in this session without journaling it again."""
        registration = _registration_journal(lake).last()
        if not registration:
            raise FileNotFoundError(
                f"no tables have been registered for {lake.root.uri}"
            )
        catalog = cls(lake.spark, registration["namespace"])
        catalog._declare_all(
            lake, [Table(**definition) for definition in registration["tables"]]
        )
        return catalog

    @property
    def outlives_session(self) -> bool:
        """Whether the catalog is persistent, so later sessions see its tables without `reopen`."""
        return self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"

    def name(self, table: Table) -> str:
        """Return the qualified table name, quoted for SQL."""
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(table.name)}"

    def read(self, table: Table, dates: Sequence[str] | None = None) -> DataFrame:
        """Read the partitions for `dates`, or all registered partitions, through the catalog."""
        return union_by_name(self.scans(table, dates))

    def scans(
        self, table: Table, dates: Sequence[str] | None = None
    ) -> list[DataFrame]:
        """Return the file scans underlying `read`, which expose the `_metadata` column.

        A catalog table supports only one CSV dialect. Batches with externally written CSV files are
        therefore read through the lake, so that catalog and lake reads return the same rows.
        """
        if self._lake and table.format == "csv":
            if any(
                group_files_by_dialect(
                    table, self._lake.batch_folders(table, dates).values()
                )
            ):
                return self._lake.scans(table, dates)
        df = self.spark.table(self.name(table))
        return [
            df if dates is None else df.filter(col(table.partition).isin(list(dates)))
        ]

    def register(self, lake: Lake) -> None:
        """Create the namespace and the six tables if missing, and discover their partitions.

        No data is copied, and dropping a table or the namespace does not delete the files.
        """
        lake.require_root()
        self._declare_all(lake, CATALOG_TABLES)
        registration = {
            "namespace": self.namespace,
            "tables": list(map(asdict, CATALOG_TABLES)),
        }
        if _registration_journal(lake).last() != registration:
            _registration_journal(lake).append(registration)

    def forget(self) -> None:
        """Drop the namespace from the catalog, keeping the data files and registration journal."""
        self.spark.sql(
            f"DROP NAMESPACE IF EXISTS {_quote_identifier(self.namespace)} CASCADE"
        )

    def discover_batches(self) -> None:
        """Register new partitions and invalidate the cached file listings of overwritten ones."""
        run_concurrently(
            self.spark, *(partial(self._discover, table) for table in CATALOG_TABLES)
        )

    def _discover(self, table: Table) -> None:
        self.spark.catalog.recoverPartitions(self.name(table))

    def _declare_all(self, lake: Lake, tables: Sequence[Table]) -> None:
        self._lake = lake
        # Spark deletes a namespace's directory when it is dropped, so use a new location each time.
        namespace_dir = lake.root / f"_namespace/{uuid4().hex}"
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.namespace)} "
            f"LOCATION {_quote_literal(namespace_dir.absolute_uri())}"
        )
        for table in tables:
            self._declare(table, lake)
        self.discover_batches()

    def _declare(self, table: Table, lake: Lake) -> None:
        table_dir = lake.folder(table)
        table_dir.make_folder()
        options = {**READ_OPTIONS[table.format], "path": table_dir.absolute_uri()}
        options_sql = ", ".join(
            f"{key} {_quote_literal(value)}" for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({table.schema}) USING {table.format} "
            f"OPTIONS ({options_sql}) PARTITIONED BY ({_quote_identifier(table.partition)})"
        )


def _registration_journal(lake: Lake) -> Journal:
    return Journal(lake.root / "_journals/catalog")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
