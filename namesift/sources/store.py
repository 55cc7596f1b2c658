"""Parquet tables with atomic, exactly-once batch commits for incremental jobs.

Data is only ever written to new folders. A change becomes visible when a small commit file is
created that records the batch ID and lists the current folders of every table in the store. A job
that fails before committing leaves the tables unchanged, and a retried batch is detected by its ID.
A store supports one writer at a time. A writer can only expire data and commits that it wrote.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from namesift.shared_path import SharedPath
from namesift.sources.tables import to_ddl

POOLED_PARTS = 16

# Number of recent snapshots that remain readable when a writer expires older ones.
KEPT_STATES = 10

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    Attributes:
        partition: The partition column, if any.
        merge: For a keyed table, the aggregate function that merges each non-key column, such as
            ``sum``. The columns not listed here form the key.
    """

    name: str
    columns: Mapping[str, str]
    partition: str | None = None
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    @property
    def key(self) -> list[str]:
        """The primary key columns of a keyed table."""
        return [name for name in self.columns if name not in self.merge]

    def partition_of(self, value: object) -> str:
        """Return the partition name for a number, a date or ``None``."""
        return f"{self.partition}={_NULL_PARTITION if value is None else value}"

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key using the ``merge`` functions."""
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.merge.items()
        ]
        return df.groupBy(*self.key).agg(*agg_exprs).select(*self.columns)


class Part(NamedTuple):
    """A data folder within a table, and the number of batches merged into it."""

    path: str
    batches: int = 1

    @property
    def partition(self) -> str:
        """The partition name, such as ``day=2024-03-04``; empty for an unpartitioned table."""
        return self.path.partition("/")[2]


class Store:
    """The tables under one folder, as of the latest commit plus this instance's own changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._commits = self._folder / "commits"
        self._version = 0
        self._parts: dict[str, list[Part]] = {}
        self._own_folders: set[str] = set()
        self._own_commits: list[tuple[str, set[str]]] = []
        for latest in self._commits.names("*.json", last=1):
            self._version = int(latest.partition("+")[0])
            for table, parts in json.loads(
                (self._commits / latest).read_text()
            ).items():
                self._parts[table] = [Part(*part) for part in parts]

    def has(self, batch_id: object) -> bool:
        """Return whether a batch with this ID has been committed."""
        return bool(self._commits.names(_commit_name("*", batch_id)))

    def commit(self, batch_id: object) -> None:
        """Atomically commit all pending changes under ``batch_id``."""
        version = f"{self._version + 1:010d}"
        if self._commits.names(f"{version}+*"):
            raise RuntimeError(
                f"another job has changed the store {self._folder} meanwhile"
            )
        name = _commit_name(version, batch_id)
        (self._commits / name).create_with_text(json.dumps(self._parts))
        self._version += 1
        self._own_commits.append((name, self._used_folders()))

    def expire(self) -> None:
        """Delete this instance's commits and data not needed by its last ``KEPT_STATES`` snapshots.

        Call this after a commit. The IDs of expired batches are lost, so this is only safe for a
        writer that never retries anything but its latest batch, such as a streaming query.
        """
        for name, _ in self._own_commits[:-KEPT_STATES]:
            (self._commits / name).remove()
        del self._own_commits[:-KEPT_STATES]
        referenced = self._used_folders().union(
            *(folders for _, folders in self._own_commits)
        )
        for folder in self._own_folders - referenced:
            (self._folder / folder).remove()
        self._own_folders &= referenced

    def parts(self, table: Table) -> list[Part]:
        """Return the table's current data folders."""
        return list(self._parts.get(table.name, ()))

    def unused_folders(self) -> list[str]:
        """Return the folders that are superseded or were never committed.

        They are safe to delete while no job is writing to the store or reading an older snapshot.
        """
        stored = {
            f"{name}/{sub}"
            for name in self._parts
            for sub in (self._folder / name).names()
        }
        return [
            f"{self._folder}/{folder}"
            for folder in sorted(stored - self._used_folders())
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. A table that was never written is empty."""
        parts = [
            p
            for p in self.parts(table)
            if partitions is None or p.partition in partitions
        ]
        df = self._read(table, parts)
        return table.merged(df) if table.merge and len(parts) > 1 else df

    def take(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Remove the given partitions from a table and return their rows."""
        df = self.read(table, partitions)
        self._parts[table.name] = [
            p for p in self.parts(table) if p.partition not in partitions
        ]
        return df

    def append(self, table: Table, df: DataFrame) -> set[str]:
        """Append rows and return the partitions written.

        Unpartitioned tables are compacted periodically, so that a stream's micro-batches don't
        leave many small folders to read.
        """
        new_parts = self._write(table, df)
        parts = self._parts[table.name] = self.parts(table) + new_parts
        while table.partition is None and _needs_compaction(
            tail := parts[-POOLED_PARTS:]
        ):
            (compacted,) = self._write(table, self._read(table, tail))
            parts[-POOLED_PARTS:] = [
                compacted._replace(batches=sum(part.batches for part in tail))
            ]
        return {part.partition for part in new_parts}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        new_parts = self._write(table, df)
        overwritten = {part.partition for part in new_parts}
        retained_parts = [
            part for part in self.parts(table) if part.partition not in overwritten
        ]
        self._parts[table.name] = retained_parts + new_parts

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Merge rows into a keyed table, inserting new keys and updating existing ones.

        Rewriting the whole table would make the cost of each batch grow with the full history.
        Instead, the rows are merged with the most recent parts, as long as each holds no more
        batches than the accumulated result. After n batches, a row has been rewritten at most
        log2(n) times, and ``read`` merges at most that many parts.
        """
        parts = self.parts(table)
        to_merge = []
        batch_count = 1
        while parts and parts[-1].batches <= batch_count:
            to_merge.append(parts.pop())
            batch_count += to_merge[-1].batches
        merged_df = table.merged(
            self._read(table, to_merge).unionByName(df.select(*table.columns))
        )
        (new_part,) = self._write(table, merged_df)
        self._parts[table.name] = [*parts, new_part._replace(batches=batch_count)]

    def _used_folders(self) -> set[str]:
        tables = self._parts.items()
        return {
            f"{name}/{part.path.partition('/')[0]}"
            for name, parts in tables
            for part in parts
        }

    def _read(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            nulls = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in table.columns.items()
            ]
            return self._spark.range(0).select(nulls).limit(0)
        root = f"{self._folder}/{table.name}"
        reader = self._spark.read.schema(to_ddl(table.columns)).option("basePath", root)
        return reader.parquet(*[f"{root}/{part.path}" for part in parts]).select(
            *table.columns
        )

    def _write(self, table: Table, df: DataFrame) -> list[Part]:
        path = f"write=w{uuid.uuid4().hex}"
        folder = f"{self._folder}/{table.name}/{path}"
        df.select(*table.columns).write.parquet(folder, partitionBy=table.partition)
        self._own_folders.add(f"{table.name}/{path}")
        if table.partition is None:
            return [Part(path)]
        partitions = SharedPath(self._spark, folder).names(f"{table.partition}=*")
        return [Part(f"{path}/{partition}") for partition in partitions]


def _needs_compaction(parts: Sequence[Part]) -> bool:
    return len(parts) == POOLED_PARTS and parts[0].batches == parts[-1].batches


def _commit_name(version: str, batch_id: object) -> str:
    return f"{version}+{quote(str(batch_id), safe='')}.json"
