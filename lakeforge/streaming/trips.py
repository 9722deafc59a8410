"""Keep the deduplicated valid-trip table current as trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.operators.merge import pick_per_key
from lakeforge.plans.silver import SILVER_TRIP_COLUMNS, TRIP_KEY, deduplicate_trips
from lakeforge.sources.trips import FILES_PER_BATCH, TRIP_FILE_PATTERN, purge_early_pickups, stream_trip_files
from lakeforge.storage import PartitionedTable
from lakeforge.streaming.numbering import BatchNumbers

FRESHNESS = "60 minutes"


def trip_table(spark: SparkSession, path: str) -> PartitionedTable:
    """The deduplicated trip table, partitioned by pickup month (a trip key part, so a key lives in one month)."""
    return PartitionedTable(spark, path, F.date_format("pickup_datetime", "yyyy-MM"))


def refresh_batch(table: PartitionedTable, bronze_batch: DataFrame, epoch_id: int, schema) -> bool:
    """Merge one micro-batch of bronze rows into the deduplicated table.

    Only the pickup months the batch touches are read and rewritten. Keys in
    them are re-decided from the stored row and the new candidates with the
    same rule as the batch build, so a better-ranked row arriving later
    replaces the stored one and the result never depends on arrival order.
    A batch already marked done is skipped; a batch interrupted midway is
    simply redone.
    """
    if table.batch_done(epoch_id):
        return False
    candidates = deduplicate_trips(purge_early_pickups(bronze_batch))
    touched = table.partitions_of(candidates)
    if not touched:
        return False
    stored = table.read(schema, touched)
    order = [c for c in SILVER_TRIP_COLUMNS if c not in TRIP_KEY]
    merged = pick_per_key(stored.unionByName(candidates), TRIP_KEY, order, highest=False)
    table.write(merged.select(*SILVER_TRIP_COLUMNS), epoch_id, touched)
    return True


def run_trip_stream(
    spark: SparkSession,
    landing: str,
    table: PartitionedTable,
    checkpoint: str,
    pattern: str = TRIP_FILE_PATTERN,
    continuous: bool = False,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame | StreamingQuery:
    """Consume new trip files under ``landing`` into the deduplicated table.

    By default processes what is present and stops (``availableNow``); with
    ``continuous`` it keeps running and refreshes every sixty minutes.
    """
    stream = stream_trip_files(spark, landing, pattern, files_per_batch=files_per_batch)
    schema = deduplicate_trips(spark.createDataFrame([], stream.schema)).schema
    number = BatchNumbers(checkpoint, table)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: refresh_batch(table, df, number(epoch), schema)).option(
        "checkpointLocation", checkpoint
    )
    if continuous:
        return writer.trigger(processingTime=FRESHNESS).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read(schema)
