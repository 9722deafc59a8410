"""Trip warehouse edge rows, dimensions and fact keys on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from lakeforge.plans import gold, silver
from lakeforge.sources.trips import BRONZE_TRIP_COLUMNS, purge_early_pickups, to_bronze
from lakeforge.storage import run_clock

T = dt.datetime


def trip(pickup, dropoff, vendor=1, pu=1, do=1, distance=1.0, fare=10.0, total=12.0, name="trips/2025-01/a.parquet"):
    row = {c: None for c, _ in BRONZE_TRIP_COLUMNS}
    row.update(
        VendorID=vendor, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff, trip_distance=distance,
        fare_amount=fare, total_amount=total, PULocationID=pu, DOLocationID=do, passenger_count=1,
        RatecodeID=1, payment_type=1, store_and_fwd_flag="N", source_file=name,
    )
    return row


# Made-up trips for the edge cases of validation, purge, keys and durations.
EDGE_TRIPS = [
    trip(T(2025, 1, 6, 10, 0, 59), T(2025, 1, 6, 10, 1, 1)),
    trip(T(2025, 1, 6, 10, 0, 59), T(2025, 1, 6, 10, 1, 1), fare=11.0),
    trip(T(2025, 1, 6, 11, 0), T(2025, 1, 6, 11, 10), vendor=None),
    trip(T(2025, 1, 6, 12, 0), T(2025, 1, 6, 12, 0)),
    trip(T(2025, 1, 6, 13, 0), T(2025, 1, 6, 13, 10), fare=-1.0),
    trip(T(2025, 1, 6, 14, 0), T(2025, 1, 6, 14, 10), distance=None),
    trip(T(2024, 12, 31, 9, 0), T(2024, 12, 31, 9, 10)),
    trip(T(2025, 12, 31, 23, 55), T(2026, 1, 1, 0, 5)),
    trip(T(2025, 1, 6, 15, 0), T(2025, 1, 6, 15, 10), pu=999, distance=0.0),
]


def edge_bronze(spark):
    schema = ", ".join(f"`{c}` {t}" for c, t in BRONZE_TRIP_COLUMNS) + ", source_file string"
    rows = [tuple(r[c] for c, _ in BRONZE_TRIP_COLUMNS) + (r["source_file"],) for r in EDGE_TRIPS]
    return to_bronze(spark.createDataFrame(rows, schema))


def test_purge_keeps_null_pickups_and_drops_2024(spark):
    bronze = edge_bronze(spark)
    extra = bronze.limit(1).withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    purged = purge_early_pickups(bronze.unionByName(extra))
    assert purged.count() == 9
    assert purged.filter(F.col("tpep_pickup_datetime") < F.lit("2025-01-01").cast("timestamp_ntz")).count() == 0


def test_silver_insert_twice_repeats_null_key_rows(spark):
    bronze = purge_early_pickups(edge_bronze(spark))
    empty = spark.createDataFrame([], silver.valid_silver_rows(bronze).withColumn("adm_loaded_at", F.lit(None).cast("timestamp_ntz")).schema)
    first = silver.silver_trip_inserts(empty, bronze, run_clock())
    assert first.count() == 5
    second = silver.silver_trip_inserts(first, bronze, run_clock())
    assert second.count() == 1
    assert second.collect()[0]["vendor_id"] is None


def test_deduplicate_collapses_repeated_key(spark):
    bronze = purge_early_pickups(edge_bronze(spark))
    assert silver.deduplicate_trips(bronze).count() == 4


def test_fact_keys_and_durations(spark):
    bronze = purge_early_pickups(edge_bronze(spark))
    trips = silver.valid_silver_rows(bronze)
    zones = spark.createDataFrame([(1, "A", "Z", "S")], "location_id int, borough string, zone string, service_zone string")
    dims = {"dim_date": gold.dim_date(spark), "dim_time": gold.dim_time(spark), "dim_location": gold.dim_location(zones), **gold.code_dimensions(trips)}
    fact = gold.fact_trip(trips, dims).collect()
    assert len(fact) == 5
    first = [r for r in fact if r["pickup_time_sk"] == 1000]
    assert first and all(r["trip_duration_minutes"] == 1.0 and r["pickup_date_sk"] == 20250106 for r in first)
    late = [r for r in fact if r["pickup_date_sk"] == 20251231][0]
    assert late["dropoff_date_sk"] == -1 and late["trip_duration_minutes"] == 10.0
    assert [r["vendor_sk"] for r in fact if r["pickup_time_sk"] == 1100] == [-1]
    assert [r["pickup_location_sk"] for r in fact if r["pickup_time_sk"] == 1500] == [-1]


def test_date_dimension(spark):
    d = gold.dim_date(spark)
    assert d.count() == 366
    assert d.filter("is_weekend").count() == 104
    row = d.filter(F.col("full_date") == F.lit("2025-12-29").cast("date")).collect()[0]
    assert (row["year"], row["week"], row["day_of_week"], row["day_name"]) == (2025, 1, 1, "Mon")
    unknown = d.filter("date_sk = -1").collect()[0]
    assert unknown["full_date"] == dt.date(1900, 1, 1) and unknown["day_name"] == "Unknown"


def test_time_dimension(spark):
    t = gold.dim_time(spark)
    counts = {r["time_period"]: r["count"] for r in t.groupBy("time_period").count().collect()}
    assert counts == {"Morning": 360, "Afternoon": 300, "Evening": 240, "Night": 540, "Unknown": 1}
    assert t.filter("is_rush_hour").count() == 420
    assert t.filter("time_sk = 1530").collect()[0]["full_time"] == "15:30:00"


def test_surrogate_keys_are_stable_and_shared(spark):
    incoming = spark.createDataFrame([(-1, -1, "Unknown"), (5, 5, "x"), (2, 2, "y")], "vendor_sk int, vendor_id int, vendor_name string")
    first = gold.merge_dimension(None, incoming, "vendor_id", "vendor_sk", 10)
    keys = {r["vendor_id"]: r["vendor_sk"] for r in first.collect()}
    assert keys == {-1: -1, 2: 11, 5: 12}
    more = spark.createDataFrame([(-1, -1, "Unknown"), (7, 7, "z"), (2, 2, "y2")], "vendor_sk int, vendor_id int, vendor_name string")
    second = gold.merge_dimension(first, more, "vendor_id", "vendor_sk", 12)
    rows = {r["vendor_id"]: (r["vendor_sk"], r["vendor_name"]) for r in second.collect()}
    assert rows == {-1: (-1, "Unknown"), 2: (11, "y2"), 5: (12, "x"), 7: (13, "z")}


def test_zone_upsert_takes_later_row_and_null(spark):
    delivery = spark.createDataFrame(
        [(1, "A", "Z1", "S", "f", 0), (2, "B", "Z2", "S", "f", 1), (1, None, "Z1b", "S", "f", 2)],
        "location_id int, borough string, zone string, service_zone string, __file string, __row long",
    )
    target = spark.createDataFrame([(3, "C", "Z3", "S"), (2, "old", "old", "old")], "location_id int, borough string, zone string, service_zone string")
    out = {r["location_id"]: tuple(r)[1:] for r in silver.upsert_zones(target, delivery).collect()}
    assert out == {1: (None, "Z1b", "S"), 2: ("B", "Z2", "S"), 3: ("C", "Z3", "S")}


def test_fact_build_never_shuffles_trips(spark, sf0001):
    from lakeforge.plans import trip_jobs
    from lakeforge.storage import Workspace

    tables = trip_jobs.build_gold(spark, sf0001, Workspace(spark, "plan-test"))
    plan = gold.fact_trip(tables["silver_trips"], tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 9
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_second_silver_run_on_month_folders(spark):
    from lakeforge.storage import Workspace

    path = Workspace(spark, "silver-months").path("silver_trips")
    bronze = purge_early_pickups(edge_bronze(spark))
    empty = spark.createDataFrame([], silver.valid_silver_rows(bronze).withColumn("adm_loaded_at", F.lit(None).cast("timestamp_ntz")).schema)
    silver.append_silver_trips(silver.silver_trip_inserts(empty, bronze, run_clock()), path)
    stored = spark.read.parquet(path)
    assert silver.PICKUP_MONTH in stored.columns and stored.count() == 5
    silver.append_silver_trips(silver.silver_trip_inserts(stored, bronze, run_clock()), path)
    assert spark.read.parquet(path).count() == 6


def test_gold_refresh_keeps_keys_on_second_run(spark, sf0001):
    from lakeforge.plans import trip_jobs
    from lakeforge.storage import Workspace

    ws = Workspace(spark, "refresh-test")
    trips = trip_jobs.silver_trips_first_run(spark, sf0001, ws, run_clock())
    zones = trip_jobs.silver_zones_first_run(spark, sf0001, ws)
    first = {r["table_name"]: r["row_count"] for r in trip_jobs.gold_refresh(spark, ws, trips, zones).collect()}
    keys_before = {name: sorted(tuple(r) for r in ws.table(name).read().select(idc, sk).collect()) for name, idc, sk in gold.SEQUENCED_DIMENSIONS}
    second = {r["table_name"]: r["row_count"] for r in trip_jobs.gold_refresh(spark, ws, trips, zones).collect()}
    keys_after = {name: sorted(tuple(r) for r in ws.table(name).read().select(idc, sk).collect()) for name, idc, sk in gold.SEQUENCED_DIMENSIONS}
    assert first == second and keys_before == keys_after
    all_keys = [sk for rows in keys_after.values() for _, sk in rows if sk != -1]
    assert len(all_keys) == len(set(all_keys)) and min(all_keys) >= 1
    assert first["dim_date"] == 366 and first["dim_time"] == 1441 and first["fact_trip"] == trips.count()


def test_zone_csv_fails_on_malformed_line(spark):
    import os
    import tempfile

    import pytest

    from lakeforge.sources.zones import read_zone_csv

    folder = tempfile.mkdtemp(prefix="zones-csv-")
    # Made-up zone file: one good quoted row, then a row with a non-integer id.
    with open(os.path.join(folder, "zones.csv"), "w") as fh:
        fh.write('LocationID,Borough,Zone,service_zone\n1,"North, East","The ""Yard"" ",Core\nx,B,Z,S\n')
    with pytest.raises(Exception):
        read_zone_csv(spark, folder).collect()
    good = tempfile.mkdtemp(prefix="zones-csv-")
    with open(os.path.join(good, "zones.csv"), "w") as fh:
        fh.write('LocationID,Borough,Zone,service_zone\n1,"North, East","The ""Yard"" ",\n')
    row = read_zone_csv(spark, good).collect()[0]
    assert (row["Borough"], row["Zone"], row["service_zone"]) == ("North, East", 'The "Yard" ', None)


def test_schema_inference_and_peek(spark, sf0001):
    from lakeforge.plans import trip_jobs

    shape = trip_jobs.run_trip_schema_infer(spark, sf0001).orderBy("position").collect()
    assert len(shape) == 21 and shape[0]["column_name"] == "VendorID" and shape[-1]["column_name"] == "source_file"
    types = {r["column_name"]: r["data_type"] for r in shape}
    assert types["tpep_pickup_datetime"] == "timestamp_ntz" and types["VendorID"] == "bigint" and types["fare_amount"] == "double"
    peek = trip_jobs.run_bronze_trip_peek(spark, sf0001, n=7)
    bronze = trip_jobs.bronze_trips(spark, sf0001)
    assert peek.count() == 7 and peek.exceptAll(bronze).count() == 0


def test_upsert_rejects_repeated_source_keys(spark):
    import pytest

    from lakeforge.operators.merge import merge_upsert

    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(2, "b"), (2, "c"), (1, None)], "k int, v string")
    with pytest.raises(ValueError):
        merge_upsert(target, source, ["k"])
    out = {r["k"]: r["v"] for r in merge_upsert(target, source.filter("v IS NULL OR v = 'b'"), ["k"]).collect()}
    assert out == {1: None, 2: "b"}
