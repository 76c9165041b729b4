"""An exactly-once sink: every micro-batch publishes one release of the job's datasets."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2
from pyspark.sql.streaming import StreamingQuery

from finpanel.operators.newest import get_latest_records
from finpanel.operators.reshape import union_by_name
from finpanel.session import materialize_with_aggregate, scratch_tables
from finpanel.sources.releases import (
    DraftRelease,
    Release,
    find_latest_release,
    publish,
    symbol_partition_sql,
)

BATCH_ID = "batch_id"


def publish_batches(
    stream: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, DraftRelease], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and a draft release to ``write_batch``.

    With a trigger ``interval`` such as ``"5 minutes"`` the query runs indefinitely; otherwise it
    stops after processing all available data. The checkpoint is also stored under ``location``,
    so a restarted query resumes where it left off.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_release = find_latest_release(batch_df.sparkSession, location)
        if latest_release and latest_release.tags[BATCH_ID] > batch_id:
            raise RuntimeError(
                f"{location} holds later batches than its stream's progress does"
            )
        if latest_release and latest_release.tags[BATCH_ID] == batch_id:
            # Replayed after a restart. Already published, but it must run to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with publish(batch_df.sparkSession, location, {BATCH_ID: batch_id}) as release:
            write_batch(batch_df, release)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{location}/_progress")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class KeyedTable:
    """A dataset that stores one current row per key, so readers do not need to deduplicate.

    It is partitioned by symbol and the year of ``date``. A batch rewrites only the partitions that
    contain its keys. The greatest row by ``order`` is selected for each key, with ties going to
    the incoming row, and is retained only if it satisfies the ``live`` predicate.
    """

    name: str
    keys: Sequence[str]
    date: str
    order: Sequence[str] = ()
    live: str = "true"

    def part_rule(self, release: DraftRelease) -> str:
        """Return the SQL expression that assigns a row to its partition."""
        return release.part_rule(
            self.name, symbol_partition_sql(release.spark, self.date)
        )

    def upsert(self, release: DraftRelease, changes: DataFrame) -> list[str]:
        """Upsert ``changes``, which must have unique keys, and return the affected partitions."""
        partition_sql = self.part_rule(release)
        with scratch_tables(release.spark) as materialize:
            df, affected_partitions = materialize_with_aggregate(
                changes, f"collect_set({partition_sql})", materialize
            )
            if release.previous:
                existing_df = release.previous.read_parts(
                    self.name, affected_partitions
                )
                combined_df = union_by_name(
                    [df.withColumn("_is_new", lit(True)), existing_df]
                )
                value_columns = [
                    column for column in df.columns if column not in self.keys
                ]
                df = get_latest_records(
                    combined_df, self.keys, [*self.order, "_is_new"], value_columns
                )
            release.replace_parts(
                self.name, df.where(self.live), partition_sql, affected_partitions
            )
        return affected_partitions

    def read(self, release: Release) -> DataFrame:
        """Return the current rows as of a release."""
        return release.read(self.name)


@dataclass(frozen=True)
class ProcessedIdStore:
    """The IDs processed by earlier batches, published together with their results.

    Unlike streaming deduplication, this drops duplicates map-side, so a heavily duplicated row
    cannot overload a single task.
    """

    name: str
    identity: str

    def unseen(self, release: DraftRelease, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch by ID and drop rows that were already processed.

        Only stored IDs close to the batch's IDs are read. They are covered by at most 65 ranges,
        which double in width with distance from the batch's maximum ID, so an isolated old ID
        adds little to the scan.
        """
        deduplicated_df = batch_df.dropDuplicates([self.identity])
        id_col = col(self.identity)
        if release.previous is None:
            return deduplicated_df
        (max_id,) = batch_df.agg(F.max(id_col)).first()
        distance_bucket = floor(log2(lit(max_id).cast("double") - id_col + 1))
        id_ranges = (
            batch_df.groupBy(distance_bucket)
            .agg(F.min(id_col), F.max(id_col))
            .collect()
        )
        range_predicates = (
            f"{self.identity} BETWEEN {low}L AND {high}L" for _, low, high in id_ranges
        )
        processed_ids = release.previous.read(self.name).where(
            " OR ".join(["false", *range_predicates])
        )
        marked_df = deduplicated_df.join(
            processed_ids.withColumn("_seen", lit(True)), self.identity, "left"
        )
        return marked_df.where("_seen IS NULL").drop("_seen")

    def record(self, release: DraftRelease, unseen_df: DataFrame) -> None:
        """Append the IDs of the rows returned by ``unseen``, sorted to enable data skipping."""
        release.append(
            self.name, unseen_df.select(self.identity).orderBy(self.identity)
        )
