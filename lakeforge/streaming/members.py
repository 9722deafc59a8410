"""Apply the member change feed as it arrives, one micro-batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.changes import apply_changes
from lakeforge.plans.members import MEMBER_COLUMNS, MEMBER_KEY, MEMBER_VALUES
from lakeforge.sources.trips import FILE_AGE_LIMIT, FILES_PER_BATCH
from lakeforge.storage import PartitionedTable, bucket_count
from lakeforge.streaming.numbering import BatchNumbers

CHANGE_SCHEMA = (
    "change_seq bigint, batch_id int, action string, is_update boolean, customer_id bigint, first_name string, "
    "last_name string, email string, city string, signup_date date, is_active boolean, updated_at timestamp_ntz, "
    "changed_at timestamp_ntz"
)
MEMBER_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string, city string, signup_date date, "
    "is_active boolean, updated_at timestamp_ntz"
)

def member_table(spark: SparkSession, path: str, expected_rows: int | None = None) -> PartitionedTable:
    """The silver member table in hash buckets of the key, so a batch rewrites only the buckets it touches.

    ``expected_rows`` sizes the buckets when the table is first opened.
    """
    return PartitionedTable(spark, path, F.pmod(F.xxhash64(MEMBER_KEY), F.lit(bucket_count(spark, path, expected_rows))))


def _beside(target: PartitionedTable, name: str) -> PartitionedTable:
    """A table that is kept beside the target, in the same buckets."""
    return PartitionedTable(target.spark, f"{target.path}-{name}", target.key)


def start_target(target: PartitionedTable, initial: DataFrame) -> None:
    """Write the initial member table as batch 0 of the stream's target, and keep it for rebuilding."""
    if not target.batch_done(0):
        rows = initial.select(*MEMBER_COLUMNS)
        parts = target.partitions_of(rows)
        _beside(target, "initial").write(rows, 0, parts)
        target.write(rows, 0, parts)


def apply_batch(target: PartitionedTable, batch: DataFrame, epoch_id: int) -> bool:
    """Apply one micro-batch of change records to ``target``; returns whether anything was written.

    All records seen so far are kept in the target's buckets. The members of a
    touched bucket are rebuilt from their initial rows and all its records, so
    neither the order of files nor the way a delivery is cut into micro-batches
    matters. Records that were seen before are ignored; a batch without new
    ones writes nothing. A micro-batch that stopped midway is finished when it
    is delivered again.
    """
    epoch = epoch_id + 1
    if target.batch_done(epoch):
        return False
    seen, batch = _beside(target, "changes"), batch.dropDuplicates(["change_seq"])
    touched = seen.partitions_of(batch)
    if not seen.batch_done(epoch):
        known = seen.read(CHANGE_SCHEMA, touched).select("change_seq")
        fresh = batch.join(known, "change_seq", "left_anti").select(*batch.columns)
        touched = seen.partitions_of(fresh)
        if not touched:
            return False
        seen.write(seen.read(CHANGE_SCHEMA, touched).unionByName(fresh), epoch, touched)
    rebuild(target, epoch, touched)
    return True


def rebuild(target: PartitionedTable, epoch: int, parts: list[str]) -> None:
    """Write the given buckets anew from their initial rows and all records seen so far."""
    initial, seen = _beside(target, "initial"), _beside(target, "changes")
    target.write(apply_changes(initial.read(MEMBER_SCHEMA, parts), seen.read(CHANGE_SCHEMA, parts), MEMBER_KEY, MEMBER_VALUES), epoch, parts)


def finish_batches(target: PartitionedTable) -> None:
    """Apply the last batch if its records were kept but not applied before the stream stopped.

    Otherwise a new checkpoint, which delivers all records again, would take them for applied.
    """
    last = _beside(target, "changes").last_batch()
    if last and not target.batch_done(last["epoch"]):
        rebuild(target, last["epoch"], last["parts"])


def run_change_stream(
    spark: SparkSession, landing: str, target: PartitionedTable, checkpoint: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Consume every change file present under ``landing`` that the checkpoint has not seen, then stop.

    A backlog is taken oldest files first, ``files_per_batch`` at a time.
    """
    finish_batches(target)
    number = BatchNumbers(checkpoint, target, _beside(target, "changes"))
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", FILE_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    changes = reader.parquet(landing)
    query = (
        changes.writeStream.foreachBatch(lambda df, epoch: apply_batch(target, df, number(epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target.read(MEMBER_SCHEMA)
