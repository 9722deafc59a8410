"""Delivered trip files and the bronze trip table.

The bronze table holds the twenty delivered columns, typed, plus
``adm_filename``, the delivered file each row came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeforge.functions.dates import epoch_micros_to_timestamp
from lakeforge.sources.files import relative_to

# The delivered trip columns and their bronze types, in file order.
BRONZE_TRIP_COLUMNS = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
]
TIMESTAMP_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
TRIP_FILE_PATTERN = r"trips/.*[.]parquet"
PURGE_BEFORE = "2025-01-01 00:00:00"
# Most delivered files one micro-batch takes when a backlog is loaded.
FILES_PER_BATCH = 1000
# A file source forgets files older than this against the newest one; late files must still load.
FILE_AGE_LIMIT = "36500d"


def trip_file_schema(epoch_timestamps: bool = False) -> StructType:
    """Schema of one delivered trip file; timestamps may arrive as epoch microseconds."""
    fields = []
    for name, dtype in BRONZE_TRIP_COLUMNS:
        if epoch_timestamps and name in TIMESTAMP_COLUMNS:
            dtype = "bigint"
        fields.append(f"`{name}` {dtype}")
    return StructType.fromDDL(", ".join(fields))


def to_bronze(delivered: DataFrame, file_col: str = "source_file", epoch_timestamps: bool = False) -> DataFrame:
    """Type delivered rows by the bronze schema and tag them with their file.

    Values pass through unchanged; with ``epoch_timestamps`` the two
    timestamps are converted from microseconds since the epoch.
    """
    cols = []
    for name, dtype in BRONZE_TRIP_COLUMNS:
        c = F.col(name)
        if epoch_timestamps and name in TIMESTAMP_COLUMNS:
            c = epoch_micros_to_timestamp(c.cast("bigint"))
        cols.append(c.cast(dtype).alias(name))
    return delivered.select(*cols, F.col(file_col).cast("string").alias("adm_filename"))


def purge_early_pickups(bronze: DataFrame, before: str = PURGE_BEFORE) -> DataFrame:
    """Drop rows whose pickup is before ``before``; a NULL pickup is kept.

    Written as a plain range predicate so that Parquet statistics prune row groups.
    """
    cutoff = F.lit(before).cast("timestamp_ntz")
    pickup = F.col("tpep_pickup_datetime")
    return bronze.filter(pickup.isNull() | (pickup >= cutoff))


def stream_trip_files(
    spark: SparkSession,
    landing_root: str,
    pattern: str = TRIP_FILE_PATTERN,
    epoch_timestamps: bool = False,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """A stream of bronze rows from trip files landing under ``landing_root``.

    ``adm_filename`` is the file's path relative to the landing root; only
    paths matching ``pattern`` are taken. The file source records every file
    it has read in the query's checkpoint, so each file is read once.
    """
    root = landing_root.rstrip("/")
    reader = (
        spark.readStream.schema(trip_file_schema(epoch_timestamps))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFileAge", FILE_AGE_LIMIT)
    )
    if files_per_batch:
        # A backlog of files is split into bounded micro-batches instead of one huge one.
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(root)
    rel = relative_to(spark, root, F.col("_metadata.file_path"))
    tagged = raw.withColumn("__file", rel).filter(F.col("__file").rlike("^" + pattern + "$"))
    return to_bronze(tagged, "__file", epoch_timestamps)


def load_trip_files(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    checkpoint: str,
    pattern: str = TRIP_FILE_PATTERN,
    epoch_timestamps: bool = False,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Append every not-yet-loaded trip file under ``landing_root`` to the bronze table.

    Runs the stream until all present files are loaded (``availableNow``).
    The checkpoint remembers loaded files and the Parquet sink commits each
    micro-batch exactly once, so re-running adds nothing, a run after new
    files arrive adds only theirs, and a run stopped midway resumes without
    losing or repeating a file.
    """
    query = (
        stream_trip_files(spark, landing_root, pattern, epoch_timestamps, files_per_batch)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(bronze_path)
    )
    query.awaitTermination()
    return spark.read.parquet(bronze_path)
