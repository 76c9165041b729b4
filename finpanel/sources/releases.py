"""Publish a job's datasets atomically as versioned releases.

Each run writes to a new numbered directory under the job's location and commits by writing a
manifest. Readers use the latest directory that has one. An interrupted run is therefore invisible,
a committed run supersedes the previous one, and no dataset is ever overwritten or deleted::

    <location>/00000002-1f0c9a3e/_manifest.json
    <location>/00000002-1f0c9a3e/<dataset>/part-...
    <location>/_newest

A manifest may reference directories of earlier releases, so a run writes only what it changes.
``_newest`` points to the last release that began committing, so readers can avoid listing them all.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from finpanel.operators.reshape import quoted
from finpanel.session import map_concurrently
from finpanel.sources.files import Folder
from finpanel.sources.headed_csv import read_written_csv, write_csv

MANIFEST_FILE = "_manifest.json"
SYMBOL_BUCKETS_SETTING = "spark.finpanel.symbolBuckets"
FOLDERS_PER_MERGE = 8

_LATEST_POINTER = "_newest"
_PARTITION_COLUMN = "part_of_dataset"
_DEFAULT_SYMBOL_BUCKETS = 8
_RELEASE_NAME_PATTERN = re.compile(r"\d{8}-[0-9a-f]{8}")


@dataclass
class Release:
    """The datasets written by one job run, and the ``tags`` they were published with."""

    spark: SparkSession
    location: str
    name: str
    datasets: dict[str, dict]
    tags: dict[str, object]

    def folders(self, dataset: str) -> list[str]:
        """List the directories that contain a dataset's files."""
        return [
            f"{self.location}/{folder}" for folder in self.datasets[dataset]["folders"]
        ]

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset, using the stored schema for Parquet and string columns for CSV."""
        if dataset not in self.datasets:
            raise FileNotFoundError(f"{self.location} holds no dataset {dataset}")
        return self._read(dataset, self.datasets[dataset]["folders"])

    def read_parts(self, dataset: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions of a dataset written with ``DraftRelease.replace_parts``."""
        partition_dirs = self.datasets[dataset]["parts"]
        return self._read(
            dataset, [partition_dirs[p] for p in partitions if p in partition_dirs]
        )

    def _read(self, dataset: str, folders: Sequence[str]) -> DataFrame:
        metadata = self.datasets[dataset]
        paths = [f"{self.location}/{name}" for name in folders]
        schema = StructType.fromJson(metadata["schema"])
        if metadata["format"] == "csv":
            return read_written_csv(self.spark, paths[0], schema.names)
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", "parts" in metadata
        )
        return reader.parquet(*paths).selectExpr(*map(quoted, schema.names))


@dataclass
class DraftRelease(Release):
    """An uncommitted release, with a reference to the ``previous`` one that it will supersede."""

    previous: Release | None = None

    def write(
        self, dataset: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a dataset as Parquet."""
        path = self._register(dataset, rows, "parquet")
        rows.write.partitionBy(*partition_by).parquet(path)

    def write_csv(self, dataset: str, rows: DataFrame) -> None:
        """Write a dataset as CSV with a header."""
        write_csv(rows, self._register(dataset, rows, "csv"))

    def write_all(
        self, datasets: Mapping[str, DataFrame], csv: Sequence[str] = ()
    ) -> None:
        """Write datasets concurrently: those named in ``csv`` as CSV, the others as Parquet."""

        def write_dataset(name: str) -> None:
            (self.write_csv if name in csv else self.write)(name, datasets[name])

        map_concurrently(self.spark, write_dataset, datasets)

    def append(self, dataset: str, rows: DataFrame) -> None:
        """Append rows to the previous release's Parquet dataset, with tiered compaction.

        Every ``FOLDERS_PER_MERGE`` directories of one generation are compacted into one of the
        next, so the directory count and write amplification grow logarithmically with the number
        of appends.
        """
        previous_metadata = self._earlier(dataset)
        folders = previous_metadata.get("folders", [])
        generations = previous_metadata.get("generations", [])
        num_retained = len(folders)
        generation = 0
        num_to_merge = FOLDERS_PER_MERGE - 1
        while generations[:num_retained][-num_to_merge:] == [generation] * num_to_merge:
            num_retained = num_retained - num_to_merge
            generation = generation + 1
        if generation:
            rows = self.previous._read(dataset, folders[num_retained:]).unionByName(
                rows
            )
        self.write(dataset, rows)
        self.datasets[dataset]["folders"][:0] = folders[:num_retained]
        self.datasets[dataset]["generations"] = [
            *generations[:num_retained],
            generation,
        ]

    def part_rule(self, dataset: str, default_sql: str) -> str:
        """Return the dataset's original partition expression, or ``default_sql`` if it is new."""
        if (
            previous_metadata := self._earlier(dataset)
        ) and "part_rule" not in previous_metadata:
            raise ValueError(f"{dataset} is not kept in parts here; use a new location")
        return previous_metadata.get("part_rule", default_sql)

    def replace_parts(
        self,
        dataset: str,
        rows: DataFrame,
        partition_sql: str,
        partitions: Collection[str],
    ) -> None:
        """Replace the given Parquet partitions with the matching ``rows`` and inherit the rest."""
        partition_dirs = self._earlier(dataset).get("parts", {})
        partition_dirs = {
            p: partition_dirs[p] for p in partition_dirs.keys() - set(partitions)
        }
        path = self._register(dataset, rows, "parquet")
        if partitions:
            partitioned_df = rows.withColumn(
                _PARTITION_COLUMN, expr(partition_sql)
            ).where(F.col(_PARTITION_COLUMN).isin(*partitions))
            partitioned_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
        for name in Folder(self.spark, path).names():
            if name.startswith(f"{_PARTITION_COLUMN}="):
                partition_dirs[name.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                    f"{self.name}/{dataset}/{name}"
                )
        self.datasets[dataset].update(
            part_rule=partition_sql,
            parts=partition_dirs,
            folders=sorted(partition_dirs.values()),
        )

    def inherit(self) -> None:
        """Reference the previous release's datasets, without copying, until they are rewritten."""
        if self.previous:
            self.datasets = self.previous.datasets | self.datasets

    def _earlier(self, dataset: str) -> dict:
        return self.previous.datasets.get(dataset, {}) if self.previous else {}

    def _register(self, dataset: str, rows: DataFrame, file_format: str) -> str:
        self.datasets[dataset] = {
            "format": file_format,
            "schema": rows.schema.jsonValue(),
            "folders": [f"{self.name}/{dataset}"],
        }
        return self.folders(dataset)[0]


def symbol_partition_sql(spark: SparkSession, *date_cols: str) -> str:
    """Return a SQL expression that partitions by the year of any ``date_cols`` and symbol hash."""
    num_buckets = int(
        spark.conf.get(SYMBOL_BUCKETS_SETTING, str(_DEFAULT_SYMBOL_BUCKETS))
    )
    key_exprs = [
        *(f"year({col})" for col in date_cols),
        f"pmod(xxhash64(symbol), {num_buckets})",
    ]
    return f"concat_ws('-', {', '.join(key_exprs)})"


def find_latest_release(spark: SparkSession, location: str) -> Release | None:
    """Return the latest committed release at a location, or ``None`` if there is none."""
    folder = Folder(spark, location)
    for name in filter(
        _RELEASE_NAME_PATTERN.fullmatch, _iter_releases_newest_first(folder)
    ):
        if folder.holds(f"{name}/{MANIFEST_FILE}"):
            manifest = json.loads(folder.read_text(f"{name}/{MANIFEST_FILE}"))
            return Release(
                spark, location, name, manifest["datasets"], manifest["tags"]
            )
    return None


def require_latest_release(spark: SparkSession, location: str) -> Release:
    """Return the latest committed release at a location, or raise ``FileNotFoundError``."""
    release = find_latest_release(spark, location)
    if release is None:
        raise FileNotFoundError(f"nothing has been published at {location}")
    return release


@contextmanager
def publish(
    spark: SparkSession, location: str, tags: Mapping[str, object] | None = None
) -> Iterator[DraftRelease]:
    """Yield a draft and commit it as the current release if the context exits without an error.

    Concurrent writers to the same location are not supported.
    """
    previous = find_latest_release(spark, location)
    version = int(previous.name.partition("-")[0]) + 1 if previous else 1
    name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
    draft = DraftRelease(spark, location, name, {}, dict(tags or {}), previous)
    yield draft
    manifest = json.dumps({"datasets": draft.datasets, "tags": draft.tags})
    folder = Folder(spark, location)
    # Update the pointer before committing, so it never references a superseded release.
    folder.replace_text(_LATEST_POINTER, name)
    folder.write_text(f"{name}/{MANIFEST_FILE}", manifest)


def _iter_releases_newest_first(folder: Folder) -> Iterator[str]:
    if folder.holds(_LATEST_POINTER):
        with suppress(Py4JJavaError):
            yield folder.read_text(_LATEST_POINTER)
    yield from sorted(folder.names(), reverse=True)
