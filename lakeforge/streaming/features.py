"""Extend the demand feature table as new sales arrive, recomputing only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeforge.plans.features import (
    SERIES_KEYS,
    daily_series,
    demand_features,
    first_changed_days,
    recompute_from,
    replace_feature_rows,
)
from lakeforge.sources.trips import FILE_AGE_LIMIT, FILES_PER_BATCH
from lakeforge.storage import PartitionedTable, bucket_count
from lakeforge.streaming.numbering import BatchNumbers

SALES_SCHEMA = (
    "sale_date date, product_id string, product_name string, category string, store_id string, "
    "units_sold bigint, unit_price double, is_promo int"
)
REFRESH = "1 day"


def feature_tables(
    spark: SparkSession, series_path: str, features_path: str, expected_rows: int | None = None
) -> tuple[PartitionedTable, PartitionedTable]:
    """The reduced series and their features, in equal hash buckets: a series and its features live in one.

    ``expected_rows`` sizes the buckets when the tables are first opened.
    """
    bucket = F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(bucket_count(spark, series_path, expected_rows)))
    return PartitionedTable(spark, series_path, bucket), PartitionedTable(spark, features_path, bucket)


def _schemas(spark: SparkSession):
    series = daily_series(spark.createDataFrame([], SALES_SCHEMA))
    return series.schema, demand_features(series).schema


def refresh_features_batch(series: PartitionedTable, features: PartitionedTable, batch: DataFrame, epoch_id: int) -> bool:
    """Fold one batch of sales into the reduced series and refresh the features it touches.

    Only the hash buckets holding touched product-store pairs are read and
    rewritten. Series rows merge by ``max``, so re-delivered rows change
    nothing. For each touched pair, features are recomputed from its first
    changed day with 27 rows of earlier context; all other rows stay.

    The work is dealt by pair into as many partitions as buckets are touched, so
    a task's share does not grow with the tables.
    """
    if features.batch_done(epoch_id):
        return False
    spark = batch.sparkSession
    series_schema, feature_schema = _schemas(spark)
    new = daily_series(batch)
    changed = first_changed_days(new)
    touched = series.partitions_of(changed)
    if not touched:
        return False

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(len(touched), *SERIES_KEYS)

    merged = daily_series(dealt(series.read(series_schema, touched).unionByName(new)))
    series.write(merged, epoch_id, touched)
    fresh = recompute_from(dealt(series.read(series_schema, touched)), changed)
    stored = dealt(features.read(feature_schema, touched))
    features.write(replace_feature_rows(stored, fresh, changed), epoch_id, touched)
    return True


def run_feature_stream(
    spark: SparkSession,
    landing: str,
    series: PartitionedTable,
    features: PartitionedTable,
    checkpoint: str,
    continuous: bool = False,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame | StreamingQuery:
    """Consume new sales files under ``landing``; daily refresh when ``continuous``.

    ``files_per_batch`` caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(SALES_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", FILE_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    sales = reader.parquet(landing)
    number = BatchNumbers(checkpoint, series, features)
    writer = sales.writeStream.foreachBatch(
        lambda df, epoch: refresh_features_batch(series, features, df, number(epoch))
    ).option("checkpointLocation", checkpoint)
    if continuous:
        return writer.trigger(processingTime=REFRESH).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return features.read(_schemas(spark)[1])
