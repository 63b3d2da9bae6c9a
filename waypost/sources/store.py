"""Parquet tables with atomic batch commits, without a table-format plug-in.

A batch writes its rows to new directories, followed by one small commit file that references them.
Readers only follow commit files, so they see a batch entirely or not at all, and an interrupted job
leaves only orphaned directories. Files are never modified or deleted. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.operators.reshape import filter_by_keys, union_all
from waypost.operators.windows import top_n_per_group
from waypost.runtime.folders import HadoopPath
from waypost.runtime.sieve import BloomFilter
from waypost.runtime.skew import Lookup

# Upserts are merged on read. After this many they are compacted into one, without rewriting the
# table's base rows; commit a ``Replace`` of the table for a full compaction.
MAX_PENDING_UPSERTS = 16


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or update ``rows`` by ``keys``, and delete the keys in ``deleted``, which must not be in ``rows``."""

    rows: DataFrame
    keys: Sequence[str]
    deleted: DataFrame | None = None


Change = Append | Replace | Upsert


class TableStore:
    """A directory of tables that share one commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commits = HadoopPath(spark, f"{self.path}/_commits")
        self._batches: list[str] = []
        self._parts: dict[str, list[dict]] = {}
        for name in self._commits.names():
            if name.endswith(".json"):
                self._take_in(json.loads(self._commits.read_text(name)))

    def _take_in(self, commit: dict) -> None:
        self._batches.append(commit["batch"])
        for table, part in commit["tables"].items():
            self._parts[table] = [
                *self._parts.get(table, [])[: part["n_parts_kept"]],
                part,
            ]

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch in self._batches

    def has_table(self, table: str) -> bool:
        """Return whether any commit has written this table."""
        return table in self._parts

    def commit(self, batch: str, **changes: Change) -> None:
        """Atomically commit one change per table under the name ``batch``."""
        version = f"{len(self._batches):010d}"
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        commit = {
            "batch": batch,
            "tables": {
                name: self._write(name, folder, change)
                for name, change in changes.items()
            },
        }
        self._commits.publish_text(f"{version}.json", json.dumps(commit))
        self._take_in(commit)

    def _write(self, table: str, folder: str, change: Change) -> dict:
        """Write a new table part and return its metadata, including how many earlier parts remain active."""
        parts = self._parts.get(table, [])
        upserts = self._upserts(table)
        rows = change.rows
        keys = None
        n_parts_kept = 0 if isinstance(change, Replace) else len(parts)
        if isinstance(change, Append) and upserts:
            raise ValueError(
                f"{table} has been upserted by key, so rows cannot be appended to it"
            )
        if isinstance(change, Upsert) and parts:
            rows = _with_tombstones(change)
            keys = list(change.keys)
            if len(upserts) >= MAX_PENDING_UPSERTS:
                rows = _get_latest_changes(
                    [*(self._scan([part]) for part in upserts), rows], keys
                )
                n_parts_kept -= len(upserts)
        rows.write.parquet(f"{self.path}/{table}/{folder}")
        schema = rows.schema.jsonValue()
        return {
            "folder": f"{table}/{folder}",
            "schema": schema,
            "keys": keys,
            "n_parts_kept": n_parts_kept,
        }

    def _upserts(self, table: str) -> list[dict]:
        return [part for part in self._parts.get(table, []) if part["keys"]]

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """The table as of the last commit. If it does not exist yet, an empty one ``like`` the given."""
        if not self.has_table(table):
            if like is None:
                raise FileNotFoundError(f"{self.path} has no committed table {table!r}")
            return like.limit(0)
        base_rows = self._scan(
            [part for part in self._parts[table] if not part["keys"]]
        )
        if not (upserts := self._upserts(table)):
            return base_rows
        changes = [self._scan([part]) for part in upserts]
        keys = upserts[0]["keys"]
        upserted_rows = (
            _get_latest_changes(changes, keys)
            .filter(~F.col("_deleted"))
            .select(*base_rows.columns)
        )
        return _exclude_changed_keys(base_rows, self._scan(upserts), keys).unionByName(
            upserted_rows
        )

    def _scan(self, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(parts[-1]["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part['folder']}" for part in parts)
        )


def _exclude_changed_keys(
    rows: DataFrame, changes: DataFrame, keys: list[str]
) -> DataFrame:
    """Anti-join the stored ``rows`` against ``changes``. Only rows that might match are ever shuffled."""
    changed_keys = Lookup(changes.select(*keys), is_stored=True)
    if changed_keys.is_small:
        return filter_by_keys(rows, changed_keys.hinted, keys, "anti")
    bloom_filter = BloomFilter(changed_keys.table, keys)
    return bloom_filter.impossible(rows).union(
        filter_by_keys(bloom_filter.possible(rows), changed_keys.table, keys, "anti")
    )


def _with_tombstones(change: Upsert) -> DataFrame:
    rows = change.rows.withColumn("_deleted", F.lit(False))
    if change.deleted is None:
        return rows
    tombstones = change.deleted.select(*change.keys, F.lit(True).alias("_deleted"))
    return rows.unionByName(tombstones, allowMissingColumns=True)


def _get_latest_changes(changes: list[DataFrame], keys: list[str]) -> DataFrame:
    """Return the latest row or tombstone for each key, given ``changes`` ordered oldest first."""
    versioned = union_all(
        change.withColumn("_number", F.lit(i)) for i, change in enumerate(changes)
    )
    return top_n_per_group(versioned, keys, [F.desc("_number")], 1, "_place").drop(
        "_number", "_place"
    )
