"""Keep the search index current as new document versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.operators.joins import broadcast_if_small
from lakeforge.plans.documents import chunk_markdown, doc_chunks
from lakeforge.plans.search import INDEX_COLUMNS, INDEX_SCHEMA, build_index
from lakeforge.sources.files import current_versions
from lakeforge.sources.trips import FILE_AGE_LIMIT, FILES_PER_BATCH
from lakeforge.storage import PartitionedTable, bucket_count
from lakeforge.streaming.numbering import BatchNumbers

DOC_FILE_SCHEMA = "relative_path string, modified_at timestamp_ntz, size_bytes bigint, content binary"
VERSION_SCHEMA = "relative_path string, modified_at timestamp_ntz"
REFRESH = "1 hour"


def index_tables(
    spark: SparkSession, versions_path: str, index_path: str, expected_rows: int | None = None
) -> tuple[PartitionedTable, PartitionedTable]:
    """Document versions and postings, in equal hash buckets: a path's versions and postings live in one.

    ``expected_rows`` sizes the buckets when the tables are first opened.
    """
    bucket = F.pmod(F.xxhash64("relative_path"), F.lit(bucket_count(spark, versions_path, expected_rows)))
    return PartitionedTable(spark, versions_path, bucket), PartitionedTable(spark, index_path, bucket)


def refresh_index_batch(versions: PartitionedTable, index: PartitionedTable, batch: DataFrame, epoch_id: int) -> bool:
    """Replace the postings of every path whose batch version is newer than the stored one.

    Older or equal versions are ignored; only the hash buckets of changed
    paths are rewritten. The index is written before the version table, so a
    replay after a failure rebuilds the same postings.
    """
    if versions.batch_done(epoch_id):
        return False
    latest = current_versions(batch)
    touched_all = versions.partitions_of(latest)
    stored = versions.read(VERSION_SCHEMA, touched_all).withColumnRenamed("modified_at", "__stored_at")
    newer = latest.join(stored, "relative_path", "left").filter(
        F.col("__stored_at").isNull() | (F.col("modified_at") > F.col("__stored_at"))
    ).drop("__stored_at")
    touched = versions.partitions_of(newer)
    if not touched:
        return False
    changed = broadcast_if_small(newer.select("relative_path"))
    postings = build_index(doc_chunks(chunk_markdown(newer)))
    kept = index.read(INDEX_SCHEMA, touched).join(changed, "relative_path", "left_anti").select(*INDEX_COLUMNS)
    index.write(kept.unionByName(postings.select(*INDEX_COLUMNS)), epoch_id, touched)
    still = versions.read(VERSION_SCHEMA, touched).join(changed, "relative_path", "left_anti")
    versions.write(still.unionByName(newer.select("relative_path", "modified_at")), epoch_id, touched)
    return True


def run_index_stream(
    spark: SparkSession,
    landing: str,
    versions: PartitionedTable,
    index: PartitionedTable,
    checkpoint: str,
    continuous: bool = False,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame | StreamingQuery:
    """Consume new document-version files under ``landing``; hourly refresh when ``continuous``."""
    reader = spark.readStream.schema(DOC_FILE_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", FILE_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    docs = reader.parquet(landing)
    number = BatchNumbers(checkpoint, versions, index)
    writer = docs.writeStream.foreachBatch(
        lambda df, epoch: refresh_index_batch(versions, index, df, number(epoch))
    ).option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime=REFRESH).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return index.read(INDEX_SCHEMA)
