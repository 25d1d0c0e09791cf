"""A directory of plain Parquet tables with atomic multi-table commits.

Table ``t`` is stored in ``<root>/t``, which any Parquet reader can open. Spark's overwrite and
append modes leave a table inconsistent if a job fails mid-write, and cannot span multiple tables.
Instead, a job stages its writes, records the required renames in a commit manifest, and applies
them. If it fails after writing the manifest, the commit completes when the database is next opened.

Only one writer is supported at a time. Nothing is deleted: replaced data stays in ``_changes``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from threading import RLock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starfold.plans.parallel import map_concurrently
from starfold.sources.files import Location
from starfold.sources.writers import write_parquet

_NAME_PATTERN = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)
_METADATA_FILE = "_table.json"
_CHANGES = "_changes"
_PENDING = "_pending.json"
_LATEST = "_latest.json"

# Temp views are session-scoped, so a query must be resolved before another thread replaces them.
_VIEWS_LOCK = RLock()


class _TableMetadata(NamedTuple):
    """Metadata stored alongside a table's data files."""

    schema: dict[str, Any]
    partition_by: str | None
    properties: dict[str, Any]


class _StagedWrite(NamedTuple):
    """An uncommitted write to one table, staged in ``folder``. ``table=None`` drops the table.

    Overwrites the table if ``whole`` is set, overwrites ``partitions`` if given, or else appends.
    """

    table: _TableMetadata | None
    folder: str
    whole: bool = False
    partitions: tuple = ()


class Database:
    """The Parquet tables stored under the ``root`` directory.

    A DataFrame references the files its table had when the DataFrame was created, so re-read a
    table after overwriting it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, str(root)).absolute_url()
        self._finish_pending()

    def __contains__(self, name: str) -> bool:
        return self._describe(name) is not None

    def table_names(self) -> list[str]:
        """Return the names of the committed tables."""
        return [
            name
            for name in self._at("").names()
            if _NAME_PATTERN.fullmatch(name) and name in self
        ]

    def properties(self, name: str) -> dict[str, Any]:
        """Return the table properties."""
        return dict(self._table(name).properties)

    def schema(self, name: str) -> StructType:
        """Return the table schema from its metadata, without reading any data files."""
        return StructType.fromJson(self._table(name).schema)

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table. If ``partitions`` is given, all others are pruned before file listing."""
        return self._scan(self._table(name), name, partitions)

    def register_views(self, *names: str) -> None:
        """Register the given tables (all by default) as temp views of the same name."""
        with _VIEWS_LOCK:
            for name in names or self.table_names():
                self.read(name).createOrReplaceTempView(name)

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Register all tables as temp views and run a Spark SQL query with ``:name`` parameters."""
        with _VIEWS_LOCK:
            self.register_views()
            return self.spark.sql(query, args=parameters)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Open a transaction and commit it if the block exits without an exception."""
        transaction = Change(self.spark, self.root)
        yield transaction
        transaction.publish()

    def unused_folders(self) -> list[str]:
        """List directories of replaced or uncommitted data, safe to delete if no job is running."""
        return [f"{self.root}/{_CHANGES}/{name}" for name in self._at(_CHANGES).names()]

    def _at(self, path: str) -> Location:
        return Location(self.spark, f"{self.root}/{path}")

    def _describe(self, name: str) -> _TableMetadata | None:
        path = self._at(f"{name}/{_METADATA_FILE}")
        return (
            _TableMetadata(**json.loads(path.read_text())) if path.is_file() else None
        )

    def _table(self, name: str) -> _TableMetadata:
        if (metadata := self._describe(name)) is None:
            raise LookupError(
                f"no table {name!r}; the database has {self.table_names()}"
            )
        return metadata

    def _scan(
        self, metadata: _TableMetadata, table_dir: str, partitions: Iterable | None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        base = self._at(table_dir)
        paths = [base.url] if base.exists() else []
        if partitions is not None:
            partition_dirs = {
                f"{metadata.partition_by}={value}" for value in partitions
            }
            paths = [
                f"{base.url}/{entry}"
                for entry in base.names()
                if entry in partition_dirs
            ]
        reader = self.spark.read.schema(schema).options(
            **({"basePath": base.url} if paths else {})
        )
        return reader.parquet(*paths).select(schema.fieldNames())

    def _finish_pending(self) -> None:
        """Apply the renames in the pending manifest. Idempotent: completed renames are skipped."""
        if self._at(_PENDING).exists():
            for source, target in json.loads(self._at(_PENDING).read_text()):
                self._at(source).move_unless_taken(self._at(target))
            self.spark.catalog.refreshByPath(self.root)


class Change(Database):
    """A set of staged writes, visible only within this transaction until committed.

    Committing moves the staged files, which invalidates any DataFrame that was read from them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._folder = f"{_CHANGES}/{uuid4().hex}"
        self._drafts: dict[str, _StagedWrite] = {}
        self._follows = self._latest()

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        metadata = self._table(name)
        staged = self._drafts.get(name)
        if staged is None:
            return self._scan(metadata, name, partitions)
        staged_df = self._scan(metadata, staged.folder, partitions)
        if staged.whole:
            return staged_df
        committed_df = self._scan(metadata, name, partitions)
        if staged.partitions:
            committed_df = committed_df.filter(
                ~col(metadata.partition_by).isin(*staged.partitions)
            )
        return committed_df.union(staged_df)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or overwrite a table with ``df``, optionally partitioned by ``partition_by``."""
        staging_dir = self._new_folder(name)
        write_parquet(df, self._at(staging_dir).url, partition_by)
        metadata = _TableMetadata(df.schema.toNullable().jsonValue(), partition_by, {})
        self._drafts[name] = _StagedWrite(metadata, staging_dir, whole=True)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or overwrite several tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a table's data, preserving its schema, partitioning and properties."""
        metadata = self._table(name)
        self.replace(name, self._conformed(name, df), metadata.partition_by)
        self.set_properties(name, **metadata.properties)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows, null-filling missing columns. ``partition_by`` only affects a new table."""
        if name not in self:
            self.replace(name, df, partition_by)
            return
        staged = self._draft(name)
        path = self._at(staged.folder).url
        write_parquet(
            self._conformed(name, df), path, staged.table.partition_by, "append"
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Iterable
    ) -> None:
        """Overwrite the given partitions. Must be this transaction's first write to the table."""
        if name in self._drafts:
            raise ValueError(f"this change has already written to {name!r}")
        self._drafts[name] = self._draft(name)._replace(partitions=tuple(partitions))
        self.append(name, df)

    def set_properties(self, name: str, **properties: Any) -> None:
        """Set JSON-serializable table properties. Calling ``replace`` on the table clears them."""
        self._draft(name).table.properties.update(properties)

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self._drafts[name] = _StagedWrite(None, self._new_folder(name), whole=True)

    def publish(self) -> None:
        """Commit all staged writes. Called by ``Database.change``."""
        renames = [rename for name in self._drafts for rename in self._renames(name)]
        if self._latest() != self._follows:
            raise FileExistsError(
                f"another job has changed {self.root} in the meantime"
            )
        renames += [*self._set_aside(_LATEST), (_PENDING, _LATEST)]
        self._at(_PENDING).create_text(json.dumps(renames))
        self._finish_pending()
        self._drafts.clear()

    def _latest(self) -> str | None:
        return self._at(_LATEST).read_text() if self._at(_LATEST).exists() else None

    def _describe(self, name: str) -> _TableMetadata | None:
        return (
            self._drafts[name].table
            if name in self._drafts
            else super()._describe(name)
        )

    def _new_folder(self, name: str) -> str:
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"{name!r} is not a name of letters, digits and inner underscores"
            )
        return f"{self._folder}/drafts/{name}-{uuid4().hex}"

    def _draft(self, name: str) -> _StagedWrite:
        return self._drafts.setdefault(
            name, _StagedWrite(self._table(name), self._new_folder(name))
        )

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        dtypes = {
            field.name: field.dataType.simpleString() for field in self.schema(name)
        }
        if unexpected_columns := set(df.dtypes) - set(dtypes.items()):
            raise TypeError(
                f"the table {name!r} has no columns {sorted(unexpected_columns)}"
            )
        missing_columns = dtypes.keys() - set(df.columns)
        return df.withColumns(
            {c: lit(None).cast(dtypes[c]) for c in missing_columns}
        ).select(*dtypes)

    def _renames(self, name: str) -> Iterator[tuple[str, str]]:
        staged, table_exists = self._drafts[name], super()._describe(name) is not None
        if staged.table is None:
            yield from self._set_aside(name) if table_exists else ()
            return
        if not table_exists and self._at(name).exists():
            raise FileExistsError(f"{self._at(name).url} exists and is not a table")
        self._at(f"{staged.folder}/{_METADATA_FILE}").create_text(
            json.dumps(staged.table._asdict())
        )
        if staged.whole:
            yield from [*self._set_aside(name), (staged.folder, name)]
            return
        partition_prefix = f"{staged.table.partition_by}="
        replaced = {
            _METADATA_FILE,
            *(f"{partition_prefix}{value}" for value in staged.partitions),
        }
        for entry in replaced:
            yield from self._set_aside(f"{name}/{entry}")
        for entry in self._at(staged.folder).names():
            source, target = f"{staged.folder}/{entry}", f"{name}/{entry}"
            if entry.startswith(partition_prefix) and entry not in replaced:
                yield from (
                    (f"{source}/{f}", f"{target}/{f}") for f in self._at(source).names()
                )
            else:
                yield source, target

    def _set_aside(self, path: str) -> list[tuple[str, str]]:
        return (
            [(path, f"{self._folder}/replaced/{path}")]
            if self._at(path).exists()
            else []
        )
