"""Runnable trip-warehouse jobs. Each takes a session and the folder holding the input tables.

Jobs that write keep their tables in a fresh :class:`~lakeforge.storage.Workspace`
under the cluster's shared checkpoint folder and return what they wrote,
read back, so that the returned plan does not recompute the pipeline.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.literals import ntz_literal
from lakeforge.functions.predicates import valid_trip
from lakeforge.operators import quality
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.plans import gold, reports, silver
from lakeforge.session import prepare, table_path
from lakeforge.sources.files import infer_parquet_schema
from lakeforge.sources.tables import read_in_file_order, read_table
from lakeforge.sources.trips import BRONZE_TRIP_COLUMNS, purge_early_pickups, to_bronze
from lakeforge.sources.weather import split_valid_documents, weather_readings
from lakeforge.storage import Workspace, run_clock


# ---------------------------------------------------------------- building blocks


def bronze_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze trip table as landed from the delivered rows (every row, typed, tagged)."""
    return to_bronze(read_table(spark, source_dir, "trip_records"))


def purged_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return purge_early_pickups(bronze_trips(spark, source_dir))


def silver_trips_first_run(spark: SparkSession, source_dir: str, ws: Workspace, loaded_at: _dt.datetime) -> DataFrame:
    """Run the silver trip insert once into an empty silver table and return the table."""
    path, schema = ws.path("silver_trips"), _silver_trip_schema(spark, source_dir)
    # Nothing is stored yet, so every valid trip is new. Read with the schema: a delivery may hold no valid trip.
    valid = silver.valid_silver_rows(purged_bronze(spark, source_dir))
    silver.append_silver_trips(valid.withColumn("adm_loaded_at", ntz_literal(loaded_at)), path)
    return spark.read.schema(schema).parquet(path).select(*silver.SILVER_TRIP_COLUMNS, "adm_loaded_at")


def _silver_trip_schema(spark: SparkSession, source_dir: str):
    bronze = purged_bronze(spark, source_dir)
    return silver.valid_silver_rows(bronze).withColumn("adm_loaded_at", ntz_literal(run_clock())).schema


def silver_zones_first_run(spark: SparkSession, source_dir: str, ws: Workspace) -> DataFrame:
    delivery = silver.bronze_zones(read_in_file_order(spark, source_dir, "zone_lookup"))
    empty = delivery.select(*silver.SILVER_ZONE_COLUMNS).limit(0)
    table = ws.table("silver_zones")
    table.commit(silver.upsert_zones(empty, delivery))
    return table.read()


def valid_weather_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    valid, _ = split_valid_documents(read_table(spark, source_dir, "weather_files"))
    return valid.select(F.col("body").alias("json_data"), F.col("file_name").alias("adm_filename"))


def silver_weather_first_run(spark: SparkSession, source_dir: str, ws: Workspace, loaded_at: _dt.datetime) -> DataFrame:
    readings = weather_readings(valid_weather_bronze(spark, source_dir))
    table = ws.table("silver_weather")
    empty = spark.createDataFrame([], silver.SILVER_WEATHER_SCHEMA)
    table.commit(silver.upsert_weather(empty, silver.daily_weather(readings, loaded_at)))
    return table.read()


def _observed_codes(trips: DataFrame, ws: Workspace) -> DataFrame:
    """Write the distinct codes of all code dimensions once, from one scan of silver trips."""
    path = ws.path(f"observed_codes/{uuid.uuid4().hex[:12]}")
    gold.observed_codes(trips).coalesce(1).write.parquet(path)
    return trips.sparkSession.read.parquet(path)


def build_gold(spark: SparkSession, source_dir: str, ws: Workspace, loaded_at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """The natural-key star schema: six dimensions and the fact, each written once."""
    loaded_at = loaded_at or run_clock()
    trips = silver_trips_first_run(spark, source_dir, ws, loaded_at)
    zones = silver_zones_first_run(spark, source_dir, ws)
    codes = _observed_codes(trips, ws)
    built = {
        "dim_date": gold.dim_date(spark),
        "dim_time": gold.dim_time(spark),
        "dim_location": gold.dim_location(zones),
        **gold.code_dimensions(trips, codes),
    }
    dims = {}

    def write_dimension(item):
        name, df = item
        table = ws.table(name)
        table.commit(df.coalesce(1))
        return name, table.read()

    # The six dimensions are independent small writes; run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        dims.update(pool.map(write_dimension, built.items()))
    fact = ws.table("fact_trip")
    fact.commit(gold.fact_trip(trips, dims))
    dims["fact_trip"] = fact.read()
    dims["silver_trips"] = trips
    return dims


# ---------------------------------------------------------------- bronze


def run_bronze_trip_purge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete bronze trips picked up before 2025 (NULL pickups stay) by committing a new table version."""
    prepare(spark)
    ws = Workspace(spark, "bronze_trip_purge")
    table = ws.table("bronze_trips")
    table.commit(bronze_trips(spark, source_dir))
    table.commit(purge_early_pickups(table.read()))
    return table.read()


def run_trip_monthly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips per pickup year and month, before purge or validation; NULL pickups form one group."""
    prepare(spark)
    pickup = F.col("tpep_pickup_datetime")
    return (
        read_table(spark, source_dir, "trip_records")
        .groupBy(F.year(pickup).alias("pickup_year"), F.month(pickup).alias("pickup_month"))
        .agg(F.count("*").alias("trip_count"))
    )


def run_trip_schema_infer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip files' shape from their own Parquet footers."""
    prepare(spark)
    return infer_parquet_schema(spark, table_path(source_dir, "trip_records"))


def run_bronze_trip_peek(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """A handful of bronze rows for inspection; which rows is not defined."""
    prepare(spark)
    return bronze_trips(spark, source_dir).limit(n)


def latest_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """One lookup row per zone id, the later delivered row winning."""
    delivery = silver.bronze_zones(read_in_file_order(spark, source_dir, "zone_lookup"))
    return silver.pick_per_key(delivery, ["location_id"], ["__file", "__row"]).select(*silver.SILVER_ZONE_COLUMNS)


def run_trip_zone_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup and dropoff borough and zone names for every purged bronze trip (NULL names on a miss)."""
    prepare(spark)
    zones = broadcast_if_small(latest_zones(spark, source_dir))
    trips = purged_bronze(spark, source_dir)
    pu = zones.select(F.col("location_id").alias("__pu"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    do = zones.select(F.col("location_id").alias("__do"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone"))
    enriched = trips.join(pu, trips["PULocationID"] == pu["__pu"], "left").join(do, trips["DOLocationID"] == do["__do"], "left")
    return enriched.select(
        "VendorID",
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "trip_distance",
        "total_amount",
    )


def run_trip_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every raw trip column, in one pass."""
    prepare(spark)
    return quality.null_profile(read_table(spark, source_dir, "trip_records"))


def _lookup_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = read_table(spark, source_dir, "zone_lookup").select(F.col("LocationID").cast("long").alias("__id"))
    return broadcast_if_small(ids.filter(F.col("__id").isNotNull()).distinct())


def run_orphan_zone_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone ids used by trips (per role) that have no lookup row, with their trip counts."""
    prepare(spark)
    trips = read_table(spark, source_dir, "trip_records")
    roles = trips.select(
        F.inline(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("zone_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("zone_id")),
            )
        )
    ).filter(F.col("zone_id").isNotNull())
    ids = _lookup_ids(spark, source_dir)
    orphans = roles.join(ids, roles["zone_id"] == ids["__id"], "left_anti")
    return orphans.groupBy("role", "zone_id").agg(F.count("*").alias("trip_count"))


def run_zone_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zone ids delivered more than once, with how many distinct versions they have."""
    prepare(spark)
    zones = read_table(spark, source_dir, "zone_lookup").filter(F.col("LocationID").isNotNull())
    return (
        zones.groupBy("LocationID")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct(F.struct("Borough", "Zone", "service_zone")).alias("distinct_versions"),
        )
        .filter("occurrences > 1")
    )


def run_trip_orphan_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purged bronze trips whose pickup or dropoff zone is missing from the lookup (NULL counts as missing)."""
    prepare(spark)
    ids = _lookup_ids(spark, source_dir)
    trips = purged_bronze(spark, source_dir)
    pu = ids.select(F.col("__id").alias("__pu"))
    do = ids.select(F.col("__id").alias("__do"))
    j = trips.join(pu, trips["PULocationID"] == pu["__pu"], "left").join(do, trips["DOLocationID"] == do["__do"], "left")
    return j.agg(F.count_if(F.col("__pu").isNull() | F.col("__do").isNull()).alias("orphan_trips"))


# ---------------------------------------------------------------- silver


def run_silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate, rename and stamp purged bronze trips and insert those whose key is new to silver."""
    prepare(spark)
    return silver_trips_first_run(spark, source_dir, Workspace(spark, "silver_trips"), run_clock())


def run_silver_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the zone delivery into an empty silver zone table."""
    prepare(spark)
    return silver_zones_first_run(spark, source_dir, Workspace(spark, "silver_zones"))


def run_silver_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten weather readings, convert to Celsius and upsert one row per date."""
    prepare(spark)
    return silver_weather_first_run(spark, source_dir, Workspace(spark, "silver_weather"), run_clock())


def run_weather_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every daily period of every valid weather document, repeated dates kept."""
    prepare(spark)
    readings = weather_readings(valid_weather_bronze(spark, source_dir))
    return readings.select(
        "adm_filename", F.col("reading_date").alias("min_datetime"), "temp_avg_f", "temp_min_f", "temp_max_f"
    )


def run_deduplicated_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """One valid purged trip per five-part key, NULL parts equal."""
    prepare(spark)
    return silver.deduplicate_trips(purged_bronze(spark, source_dir))


def run_reconcile_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze total, valid and rejected counts against the silver count, with a verdict."""
    prepare(spark)
    ws = Workspace(spark, "reconcile_trips")
    trips = silver_trips_first_run(spark, source_dir, ws, run_clock())
    return reconcile_trips(purged_bronze(spark, source_dir), trips)


def side_by_side_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both inputs tagged and stacked, for counting them in one aggregation instead of joining two counts."""
    return left.unionByName(right)


def reconcile_trips(bronze: DataFrame, silver_trips: DataFrame) -> DataFrame:
    """One row comparing bronze counts (one scan) with the silver row count. Failures are reported, not raised."""
    both = side_by_side_counts(
        bronze.select(F.lit("bronze").alias("__side"), valid_trip().alias("__valid")),
        silver_trips.select(F.lit("silver").alias("__side"), F.lit(None).cast("boolean").alias("__valid")),
    ).select(
        F.count_if(F.col("__side") == "bronze").alias("bronze_total"),
        F.count_if((F.col("__side") == "bronze") & F.col("__valid")).alias("bronze_filtered"),
        F.count_if(F.col("__side") == "silver").alias("silver_count"),
    )
    verdict = (
        F.when(F.col("silver_count") == F.col("bronze_filtered"), "PASS")
        .when(F.col("silver_count") > F.col("bronze_filtered"), "FAIL – SILVER has extra rows (possible duplicates)")
        .otherwise("FAIL – SILVER is missing rows")
    )
    return both.select(
        F.lit("TRIP_DATA").alias("table_name"),
        "bronze_total",
        "bronze_filtered",
        "silver_count",
        (F.col("bronze_total") - F.col("bronze_filtered")).alias("bronze_rejected"),
        verdict.alias("test_result"),
    )


def run_reconcile_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered zone rows against silver zone rows; equal counts pass."""
    prepare(spark)
    zones = silver_zones_first_run(spark, source_dir, Workspace(spark, "reconcile_zones"))
    both = side_by_side_counts(
        read_table(spark, source_dir, "zone_lookup").select(F.lit("bronze").alias("__side")),
        zones.select(F.lit("silver").alias("__side")),
    ).select(
        F.count_if(F.col("__side") == "bronze").alias("bronze_count"),
        F.count_if(F.col("__side") == "silver").alias("silver_count"),
    )
    verdict = F.when(F.col("bronze_count") == F.col("silver_count"), "PASS").otherwise("FAIL – count mismatch")
    return both.select(F.lit("TAXI_ZONE_LOOKUP").alias("table_name"), "bronze_count", "silver_count", verdict.alias("test_result"))


def run_reconcile_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flattened bronze readings against silver weather rows; fewer rows pass because dates are deduplicated."""
    prepare(spark)
    weather = silver_weather_first_run(spark, source_dir, Workspace(spark, "reconcile_weather"), run_clock())
    both = side_by_side_counts(
        weather_readings(valid_weather_bronze(spark, source_dir)).select(F.lit("bronze").alias("__side")),
        weather.select(F.lit("silver").alias("__side")),
    ).select(
        F.count_if(F.col("__side") == "bronze").alias("bronze_flattened_count"),
        F.count_if(F.col("__side") == "silver").alias("silver_count"),
    )
    verdict = (
        F.when(F.col("silver_count") == F.col("bronze_flattened_count"), "PASS")
        .when(F.col("silver_count") < F.col("bronze_flattened_count"), "PASS – fewer due to date-level dedup")
        .otherwise("FAIL – SILVER has extra rows")
    )
    return both.select(
        F.lit("WEATHER_DATA").alias("table_name"), "bronze_flattened_count", "silver_count", verdict.alias("test_result")
    )


def run_duplicate_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully non-NULL trip keys that occur in more than one silver row."""
    prepare(spark)
    trips = silver_trips_first_run(spark, source_dir, Workspace(spark, "duplicate_trip_keys"), run_clock())
    return quality.repeated_keys(trips, silver.TRIP_KEY)


def run_daily_trips_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily silver trip count and revenue with the day's silver temperatures."""
    prepare(spark)
    ws = Workspace(spark, "daily_trips_weather")
    now = run_clock()
    trips = silver_trips_first_run(spark, source_dir, ws, now)
    weather = silver_weather_first_run(spark, source_dir, ws, now)
    return reports.daily_trips_weather(trips, weather)


# ---------------------------------------------------------------- gold


def run_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, "dim_location")
    table = ws.table("dim_location")
    table.commit(gold.dim_location(silver_zones_first_run(spark, source_dir, ws)).coalesce(1))
    return table.read()


def _code_dimension_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    prepare(spark)
    ws = Workspace(spark, name)
    trips = silver_trips_first_run(spark, source_dir, ws, run_clock())
    table = ws.table(name)
    table.commit(gold.code_dimensions(trips)[name].coalesce(1))
    return table.read()


def run_dim_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _code_dimension_job(spark, source_dir, "dim_vendor")


def run_dim_rate_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return _code_dimension_job(spark, source_dir, "dim_rate_code")


def run_dim_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return _code_dimension_job(spark, source_dir, "dim_payment_type")


def run_fact_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trip fact with natural dimension keys, written by full replacement."""
    prepare(spark)
    return build_gold(spark, source_dir, Workspace(spark, "fact_trip"))["fact_trip"]


def _report_job(spark: SparkSession, source_dir: str, name: str, report) -> DataFrame:
    prepare(spark)
    tables = build_gold(spark, source_dir, Workspace(spark, name))
    return report(tables["fact_trip"], tables)


def run_trips_by_weekday_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report_job(spark, source_dir, "trips_by_weekday_period", reports.trips_by_weekday_period)


def run_borough_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report_job(spark, source_dir, "borough_flows", reports.borough_flows)


def run_revenue_by_payment_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report_job(spark, source_dir, "revenue_by_payment_month", reports.revenue_by_payment_month)


def run_zone_hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report_job(spark, source_dir, "zone_hourly_demand", reports.zone_hourly_demand)


def gold_data_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """The 22 declared tests: unique and not_null on six dimension keys; not_null and relationships on five fact keys."""
    tests = []
    for model, key in [
        ("dim_date", "date_sk"),
        ("dim_time", "time_sk"),
        ("dim_location", "location_sk"),
        ("dim_vendor", "vendor_sk"),
        ("dim_rate_code", "rate_code_sk"),
        ("dim_payment_type", "payment_type_sk"),
    ]:
        tests.append((model, key, "unique", quality.unique_failures(tables[model], key)))
        tests.append((model, key, "not_null", quality.not_null_failures(tables[model], key)))
    references = [
        ("pickup_date_sk", tables["dim_date"], "date_sk"),
        ("pickup_location_sk", tables["dim_location"], "location_sk"),
        ("vendor_sk", tables["dim_vendor"], "vendor_sk"),
        ("rate_code_sk", tables["dim_rate_code"], "rate_code_sk"),
        ("payment_type_sk", tables["dim_payment_type"], "payment_type_sk"),
    ]
    fact_tests = quality.foreign_key_failures(tables["fact_trip"], references).withColumn("model", F.lit("fact_trip"))
    return quality.data_test_report(tests).unionByName(quality.with_status(fact_tests))


def run_gold_data_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return gold_data_tests(build_gold(spark, source_dir, Workspace(spark, "gold_data_tests")))


def gold_refresh(spark: SparkSession, ws: Workspace, silver_trips: DataFrame, silver_zones: DataFrame) -> DataFrame:
    """Merge the four data-driven dimensions with keys from one shared sequence, then rebuild the fact.

    Existing members keep their keys on every run; dim_date and dim_time are
    built once and left alone. Returns the row count of every gold table.
    """
    incoming = {"dim_location": gold.dim_location(silver_zones), **gold.code_dimensions(silver_trips, _observed_codes(silver_trips, ws))}
    for name, builder in (("dim_date", gold.dim_date), ("dim_time", gold.dim_time)):
        table = ws.table(name)
        if not table.exists():
            table.commit(builder(spark).coalesce(1))
    existing = {name: (ws.table(name).read() if ws.table(name).exists() else None) for name, _, _ in gold.SEQUENCED_DIMENSIONS}
    next_key = max([gold.max_key(d, sk) for (name, _, sk) in gold.SEQUENCED_DIMENSIONS if (d := existing[name]) is not None] or [0])
    dims = {"dim_date": ws.table("dim_date").read(), "dim_time": ws.table("dim_time").read()}
    seq = gold.SEQUENCED_DIMENSIONS
    # Reserve one block of the shared sequence per dimension, in a fixed order, then merge the four
    # dimensions concurrently; the keys are the same as merging them one after another.
    with ThreadPoolExecutor(max_workers=len(seq)) as pool:
        sizes = list(pool.map(lambda d: gold.new_member_count(existing[d[0]], incoming[d[0]], d[1], d[2]), seq))
    starts, running = {}, next_key
    for (name, _, _), size in zip(seq, sizes):
        starts[name], running = running, running + size

    def merge(d):
        name, id_col, sk_col = d
        table = ws.table(name)
        table.commit(gold.merge_dimension(existing[name], incoming[name], id_col, sk_col, starts[name]).coalesce(1))
        return name, table.read()

    with ThreadPoolExecutor(max_workers=len(seq)) as pool:
        dims.update(pool.map(merge, seq))
    fact = ws.table("fact_trip")
    fact.commit(gold.fact_trip(silver_trips, dims))
    dims["fact_trip"] = fact.read()
    counts = [
        dims[name].agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in ["dim_date", "dim_time", "dim_location", "dim_vendor", "dim_rate_code", "dim_payment_type", "fact_trip"]
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One hourly refresh over freshly built silver tables, in a new gold workspace."""
    prepare(spark)
    ws = Workspace(spark, "gold_refresh")
    trips = silver_trips_first_run(spark, source_dir, ws, run_clock())
    zones = silver_zones_first_run(spark, source_dir, ws)
    return gold_refresh(spark, ws, trips, zones)


def run_weather_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land each weather document whole in bronze, skipping files already loaded; invalid JSON goes to rejects."""
    from lakeforge.sources.weather import load_weather_documents

    prepare(spark)
    ws = Workspace(spark, "weather_bronze_load")
    files = read_table(spark, source_dir, "weather_files")
    bronze, _ = load_weather_documents(spark, files, ws.path("bronze_weather"), ws.path("bronze_weather_rejects"), run_clock())
    return bronze


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement states, over the input tables, what the job of the same
# name returns; the tests compare the two.

_BRONZE_COLUMNS_SQL = ", ".join(c for c, _ in BRONZE_TRIP_COLUMNS)
_VALID_TRIP_SQL = (
    "coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL "
    "AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance >= 0 AND fare_amount >= 0 "
    "AND total_amount >= 0, false)"
)
_PURGED_SQL = (
    "SELECT * FROM trip_records WHERE tpep_pickup_datetime IS NULL "
    "OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00'"
)
_SILVER_SQL = f"SELECT * FROM ({_PURGED_SQL}) WHERE {_VALID_TRIP_SQL}"

TRIP_MONTHLY_PROFILE_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       COUNT(*) AS trip_count
FROM trip_records GROUP BY 1, 2
"""

BRONZE_TRIP_PURGE_SQL = f"SELECT {_BRONZE_COLUMNS_SQL}, source_file AS adm_filename FROM ({_PURGED_SQL})"

TRIP_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, COUNT(*) AS row_count FROM trip_records"
    for c in [c for c, _ in BRONZE_TRIP_COLUMNS] + ["source_file"]
)

ORPHAN_ZONE_IDS_SQL = """
WITH roles AS (
  SELECT 'pickup' AS role, PULocationID AS zone_id FROM trip_records
  UNION ALL SELECT 'dropoff' AS role, DOLocationID AS zone_id FROM trip_records)
SELECT role, zone_id, COUNT(*) AS trip_count FROM roles
WHERE zone_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = roles.zone_id)
GROUP BY 1, 2
"""

ZONE_KEY_CHECK_SQL = """
SELECT LocationID, COUNT(*) AS occurrences,
       COUNT(DISTINCT {'b': Borough, 'z': Zone, 's': service_zone}) AS distinct_versions
FROM zone_lookup WHERE LocationID IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1
"""

TRIP_ORPHAN_COUNT_SQL = f"""
SELECT COUNT(*) AS orphan_trips FROM ({_PURGED_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = t.PULocationID)
   OR NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = t.DOLocationID)
"""

_WEATHER_READINGS_SQL = """
SELECT file_name AS adm_filename, i AS period_index,
       TRY_CAST(substr(json_extract_string(p, '$.temp.minDateTimeISO'), 1, 10) AS DATE) AS reading_date,
       TRY_CAST(json_extract_string(p, '$.temp.avgF') AS DOUBLE) AS temp_avg_f,
       TRY_CAST(json_extract_string(p, '$.temp.minF') AS DOUBLE) AS temp_min_f,
       TRY_CAST(json_extract_string(p, '$.temp.maxF') AS DOUBLE) AS temp_max_f
FROM (SELECT file_name,
             unnest(json_extract(body, '$.response[0].periods[*]')) AS p,
             generate_subscripts(json_extract(body, '$.response[0].periods[*]'), 1) AS i
      FROM weather_files WHERE json_valid(body))
"""

WEATHER_PERIODS_SQL = f"""
SELECT adm_filename, reading_date AS min_datetime, temp_avg_f, temp_min_f, temp_max_f FROM ({_WEATHER_READINGS_SQL})
"""

_SILVER_WEATHER_SQL = f"""
SELECT reading_date AS date_measure,
       round((temp_avg_f - 32) * 5 / 9, 2) AS temp_avg_c,
       round((temp_min_f - 32) * 5 / 9, 2) AS temp_min_c,
       round((temp_max_f - 32) * 5 / 9, 2) AS temp_max_c
FROM ({_WEATHER_READINGS_SQL}) WHERE reading_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reading_date ORDER BY adm_filename DESC, period_index DESC) = 1
"""

RECONCILE_TRIPS_SQL = f"""
SELECT 'TRIP_DATA' AS table_name, COUNT(*) AS bronze_total,
       COUNT(*) FILTER (WHERE {_VALID_TRIP_SQL}) AS bronze_filtered,
       COUNT(*) FILTER (WHERE {_VALID_TRIP_SQL}) AS silver_count,
       COUNT(*) - COUNT(*) FILTER (WHERE {_VALID_TRIP_SQL}) AS bronze_rejected,
       'PASS' AS test_result
FROM ({_PURGED_SQL})
"""

RECONCILE_ZONES_SQL = """
SELECT 'TAXI_ZONE_LOOKUP' AS table_name, COUNT(*) AS bronze_count, COUNT(DISTINCT LocationID) AS silver_count,
       CASE WHEN COUNT(*) = COUNT(DISTINCT LocationID) THEN 'PASS' ELSE 'FAIL – count mismatch' END AS test_result
FROM zone_lookup
"""

RECONCILE_WEATHER_SQL = f"""
WITH r AS ({_WEATHER_READINGS_SQL})
SELECT 'WEATHER_DATA' AS table_name, COUNT(*) AS bronze_flattened_count,
       COUNT(DISTINCT reading_date) AS silver_count,
       CASE WHEN COUNT(DISTINCT reading_date) = COUNT(*) THEN 'PASS'
            WHEN COUNT(DISTINCT reading_date) < COUNT(*) THEN 'PASS – fewer due to date-level dedup'
            ELSE 'FAIL – SILVER has extra rows' END AS test_result
FROM r
"""

DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, VendorID AS vendor_id,
       PULocationID AS pu_location_id, DOLocationID AS do_location_id, COUNT(*) AS occurrences
FROM ({_SILVER_SQL})
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND VendorID IS NOT NULL
  AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING COUNT(*) > 1
"""

DAILY_TRIPS_WEATHER_SQL = f"""
WITH d AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trip_count,
         CAST(SUM(CAST(total_amount AS DECIMAL(38, 6))) AS DOUBLE) AS revenue
  FROM ({_SILVER_SQL}) GROUP BY 1),
w AS ({_SILVER_WEATHER_SQL})
SELECT d.pickup_date, d.trip_count, d.revenue, w.temp_avg_c, w.temp_min_c, w.temp_max_c
FROM d LEFT JOIN w ON w.date_measure = d.pickup_date
"""


def _code_dimension_sql(code: str, sk: str, idc: str, text: str, labels: dict, fallback: str) -> str:
    cases = " ".join(f"WHEN {k} THEN '{v}'" for k, v in labels.items())
    return f"""
SELECT -1 AS {sk}, -1 AS {idc}, 'Unknown' AS {text}
UNION ALL
SELECT CAST({code} AS INTEGER), CAST({code} AS INTEGER), CASE CAST({code} AS INTEGER) {cases} ELSE '{fallback}' END
FROM (SELECT DISTINCT {code} FROM ({_SILVER_SQL}) WHERE {code} IS NOT NULL)
"""


DIM_VENDOR_SQL = _code_dimension_sql("VendorID", "vendor_sk", "vendor_id", "vendor_name", gold.VENDOR_NAMES, "Unknown")
DIM_RATE_CODE_SQL = _code_dimension_sql(
    "RatecodeID", "rate_code_sk", "rate_code_id", "rate_code_desc", gold.RATE_CODE_DESCRIPTIONS, "Other"
)
DIM_PAYMENT_TYPE_SQL = _code_dimension_sql(
    "payment_type", "payment_type_sk", "payment_type_id", "payment_desc", gold.PAYMENT_DESCRIPTIONS, "Other"
)


def _date_key_sql(ts: str) -> str:
    return (
        f"CAST(CASE WHEN {ts} >= TIMESTAMP '2025-01-01 00:00:00' AND {ts} < TIMESTAMP '2026-01-01 00:00:00' "
        f"THEN year({ts}) * 10000 + month({ts}) * 100 + day({ts}) ELSE -1 END AS INTEGER)"
    )


def _location_key_sql(col: str) -> str:
    return f"CAST(CASE WHEN {col} IN (SELECT LocationID FROM zone_lookup) THEN {col} ELSE -1 END AS INTEGER)"


FACT_TRIP_SQL = f"""
SELECT {_date_key_sql('tpep_pickup_datetime')} AS pickup_date_sk,
       {_date_key_sql('tpep_dropoff_datetime')} AS dropoff_date_sk,
       CAST(hour(tpep_pickup_datetime) * 100 + minute(tpep_pickup_datetime) AS INTEGER) AS pickup_time_sk,
       CAST(hour(tpep_dropoff_datetime) * 100 + minute(tpep_dropoff_datetime) AS INTEGER) AS dropoff_time_sk,
       {_location_key_sql('PULocationID')} AS pickup_location_sk,
       {_location_key_sql('DOLocationID')} AS dropoff_location_sk,
       CAST(coalesce(VendorID, -1) AS INTEGER) AS vendor_sk,
       CAST(coalesce(RatecodeID, -1) AS INTEGER) AS rate_code_sk,
       CAST(coalesce(payment_type, -1) AS INTEGER) AS payment_type_sk,
       CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee,
       total_amount, store_and_fwd_flag,
       CAST(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS DOUBLE) AS trip_duration_minutes
FROM ({_SILVER_SQL})
"""

_EXACT_MEAN = "CAST(SUM(CAST({0} AS DECIMAL(38, 6))) AS DOUBLE) / COUNT({0})"
_EXACT_SUM = "CAST(SUM(CAST({0} AS DECIMAL(38, 6))) AS DOUBLE)"
_PERIOD_SQL = (
    "CASE WHEN h BETWEEN 6 AND 11 THEN 'Morning' WHEN h BETWEEN 12 AND 16 THEN 'Afternoon' "
    "WHEN h BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END"
)

TRIPS_BY_WEEKDAY_PERIOD_SQL = f"""
WITH fact AS ({FACT_TRIP_SQL}),
f AS (SELECT *, pickup_time_sk // 100 AS h,
             CASE WHEN pickup_date_sk = -1 THEN 'Unknown'
                  ELSE strftime(strptime(CAST(pickup_date_sk AS VARCHAR), '%Y%m%d'), '%a') END AS day_name
      FROM fact)
SELECT day_name, {_PERIOD_SQL} AS time_period, COUNT(*) AS trip_count,
       {_EXACT_MEAN.format('trip_duration_minutes')} AS avg_duration_minutes
FROM f GROUP BY 1, 2
"""

_PAYMENT_CASES = " ".join(f"WHEN {k} THEN '{v}'" for k, v in gold.PAYMENT_DESCRIPTIONS.items())

REVENUE_BY_PAYMENT_MONTH_SQL = f"""
WITH fact AS ({FACT_TRIP_SQL})
SELECT CAST(CASE WHEN pickup_date_sk = -1 THEN 0 ELSE pickup_date_sk // 10000 END AS INTEGER) AS year,
       CAST(CASE WHEN pickup_date_sk = -1 THEN 0 ELSE (pickup_date_sk // 100) % 100 END AS INTEGER) AS month,
       CASE WHEN payment_type_sk = -1 THEN 'Unknown' ELSE CASE payment_type_sk {_PAYMENT_CASES} ELSE 'Other' END END
         AS payment_desc,
       COUNT(*) AS trip_count, {_EXACT_SUM.format('total_amount')} AS revenue,
       {_EXACT_SUM.format('tip_amount')} AS tip_total
FROM fact GROUP BY 1, 2, 3
"""

ZONE_HOURLY_DEMAND_SQL = f"""
WITH fact AS ({FACT_TRIP_SQL})
SELECT pickup_location_sk, CAST(pickup_time_sk // 100 AS INTEGER) AS hour, COUNT(*) AS trip_count,
       {_EXACT_MEAN.format('trip_duration_minutes')} AS avg_duration_minutes
FROM fact GROUP BY 1, 2
"""

GOLD_REFRESH_SQL = f"""
WITH s AS ({_SILVER_SQL})
SELECT 'dim_date' AS table_name, CAST(366 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_time', CAST(1441 AS BIGINT)
UNION ALL SELECT 'dim_location', COUNT(DISTINCT LocationID) + 1 FROM zone_lookup
UNION ALL SELECT 'dim_vendor', COUNT(DISTINCT VendorID) + 1 FROM s
UNION ALL SELECT 'dim_rate_code', COUNT(DISTINCT RatecodeID) + 1 FROM s
UNION ALL SELECT 'dim_payment_type', COUNT(DISTINCT payment_type) + 1 FROM s
UNION ALL SELECT 'fact_trip', COUNT(*) FROM s
"""


# The six validity terms of a trip, each with the reason reported when it fails (a NULL fails).
REJECT_REASONS = [
    ("pickup time missing", "tpep_pickup_datetime IS NOT NULL"),
    ("dropoff time missing", "tpep_dropoff_datetime IS NOT NULL"),
    ("dropoff not after pickup", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    ("distance negative or missing", "trip_distance >= 0"),
    ("fare negative or missing", "fare_amount >= 0"),
    ("total negative or missing", "total_amount >= 0"),
]


def reject_reasons(bronze: DataFrame) -> DataFrame:
    """Rejected trips per failed validity term: ``reason, trip_count``.

    A trip failing several terms counts under each; 'dropoff not after
    pickup' is reported only when both times are present.
    """
    fails = [
        F.when(~F.coalesce(F.expr(cond), F.lit(False)), F.lit(reason)) for reason, cond in REJECT_REASONS
    ]
    fails[2] = F.when(
        F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & ~(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime")),
        F.lit(REJECT_REASONS[2][0]),
    )
    reasons = F.filter(F.array(*fails), lambda r: r.isNotNull())
    return (
        bronze.select(F.explode(reasons).alias("reason"))
        .groupBy("reason")
        .agg(F.count("*").alias("trip_count"))
    )


def run_trip_reject_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why purged bronze trips fail validation, counted per failed term."""
    prepare(spark)
    return reject_reasons(purged_bronze(spark, source_dir))


TRIP_REJECT_REASONS_SQL = f"""
WITH b AS ({_PURGED_SQL}),
r AS (
  SELECT 'pickup time missing' AS reason FROM b WHERE tpep_pickup_datetime IS NULL
  UNION ALL SELECT 'dropoff time missing' FROM b WHERE tpep_dropoff_datetime IS NULL
  UNION ALL SELECT 'dropoff not after pickup' FROM b
    WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
      AND NOT (tpep_dropoff_datetime > tpep_pickup_datetime)
  UNION ALL SELECT 'distance negative or missing' FROM b WHERE NOT coalesce(trip_distance >= 0, false)
  UNION ALL SELECT 'fare negative or missing' FROM b WHERE NOT coalesce(fare_amount >= 0, false)
  UNION ALL SELECT 'total negative or missing' FROM b WHERE NOT coalesce(total_amount >= 0, false))
SELECT reason, COUNT(*) AS trip_count FROM r GROUP BY 1
"""
