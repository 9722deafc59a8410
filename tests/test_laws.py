"""Queries without reference SQL, checked against brute-force computations and their stated laws."""

import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeforge.plans import documents, members, search, text, trip_jobs
from lakeforge.storage import Workspace


def _latest_zones_by_file_order(folder):
    zones = pq.read_table(os.path.join(folder, "zone_lookup.parquet")).to_pandas()
    return zones.drop_duplicates("LocationID", keep="last").set_index("LocationID")


def test_silver_zones_and_location_dimension(spark, sf001):
    want = _latest_zones_by_file_order(sf001)
    got = trip_jobs.run_silver_zones(spark, sf001).toPandas().set_index("location_id")
    assert sorted(got.index) == sorted(want.index)
    for lid, row in want.iterrows():
        g = got.loc[lid]
        assert [g["borough"], g["zone"], g["service_zone"]] == [
            None if pd.isna(row["Borough"]) else row["Borough"],
            None if pd.isna(row["Zone"]) else row["Zone"],
            None if pd.isna(row["service_zone"]) else row["service_zone"],
        ]
    dim = trip_jobs.run_dim_location(spark, sf001)
    assert dim.count() == len(want) + 1 and dim.filter("location_sk = -1 AND zone = 'Unknown'").count() == 1


def test_trip_zone_enrich_uses_later_rows(spark, sf001):
    zones = _latest_zones_by_file_order(sf001)
    out = trip_jobs.run_trip_zone_enrich(spark, sf001)
    bronze = trip_jobs.purged_bronze(spark, sf001)
    assert out.count() == bronze.count()
    sample = bronze.select("PULocationID").distinct().collect()
    names = {r["pickup_zone"] for r in out.filter(F.col("pickup_zone").isNotNull()).select("pickup_zone").distinct().collect()}
    expected = {zones.loc[r[0], "Zone"] for r in sample if r[0] in zones.index and not pd.isna(zones.loc[r[0], "Zone"])}
    assert names == expected


def test_deduplicated_trips_one_row_per_key(spark, sf001):
    out = trip_jobs.run_deduplicated_trips(spark, sf001)
    path = os.path.join(sf001, "trip_records.parquet")
    distinct_keys = duckdb.sql(
        f"""SELECT COUNT(*) FROM (SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, PULocationID, DOLocationID
        FROM '{path}' WHERE (tpep_pickup_datetime IS NULL OR tpep_pickup_datetime >= TIMESTAMP '2025-01-01')
        AND coalesce(tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance >= 0 AND fare_amount >= 0 AND total_amount >= 0, false))"""
    ).fetchall()[0][0]
    assert out.count() == distinct_keys
    valid = trip_jobs.silver.valid_silver_rows(trip_jobs.purged_bronze(spark, sf001))
    assert out.exceptAll(valid.select(*out.columns)).count() == 0
    again = trip_jobs.run_deduplicated_trips(spark, sf001)
    assert out.exceptAll(again).count() == 0


def test_member_update_where(spark, sf0001):
    before = {r["customer_id"]: r for r in spark.read.parquet(os.path.join(sf0001, "members.parquet")).collect()}
    after = {r["customer_id"]: r for r in members.run_member_update_where(spark, sf0001).collect()}
    assert before.keys() == after.keys()
    for k, b in before.items():
        a = after[k]
        if b["city"] == "lakemont":
            assert a["city"] == "Lakemont" and a["updated_at"] != b["updated_at"]
        else:
            assert a == b


def test_chunks_on_real_documents_match_python_reading(spark, sf001):
    from tests.test_documents import python_chunks

    files = spark.read.parquet(os.path.join(sf001, "doc_files.parquet"))
    docs = documents.markdown_sources(files).collect()
    want = sorted(c for d in docs for c in python_chunks(d["relative_path"], d["text"]))
    got = sorted(tuple(r) for r in documents.chunk_markdown(files).collect())
    assert got == want


def test_index_term_counts_add_up(spark, sf001):
    index = search.run_search_index(spark, sf001)
    sums = index.groupBy("relative_path", "chunk_index").agg(F.sum("tf").alias("s"), F.first("chunk_terms").alias("n"))
    assert sums.filter(F.col("s") != F.col("n")).count() == 0
    assert index.filter(F.col("term") != F.lower("term")).count() == 0


def test_gold_tests_pass_and_flows_add_up(spark, sf001):
    ws = Workspace(spark, "laws-gold")
    tables = trip_jobs.build_gold(spark, sf001, ws)
    report = trip_jobs.gold_data_tests(tables).collect()
    assert len(report) == 22 and all(r["status"] == "pass" for r in report)
    flows = trip_jobs.reports.borough_flows(tables["fact_trip"], tables)
    totals = flows.agg(F.sum("trip_count").alias("n")).collect()[0]
    assert totals["n"] == tables["fact_trip"].count()


def test_sentiment_labels(spark):
    # Made-up feedback notes.
    notes = spark.createDataFrame(
        [(1, "Love great. Excellent!"), (2, "Worst terrible angry."), (3, "The map."), (4, None), (5, "Great but awful")],
        "note_id long, note_text string",
    )
    out = {r["note_id"]: (r["sentiment_score"], r["sentiment_label"]) for r in text.text_sentiment(notes).collect()}
    assert out == {1: (1.0, "positive"), 2: (-1.0, "negative"), 3: (0.0, "neutral"), 4: (None, None), 5: (0.0, "neutral")}


def test_forecast_write_replaces_only_its_date(spark):
    import datetime as dt

    from lakeforge.plans.forecast import write_forecast

    path = Workspace(spark, "forecast-write").path("forecasts")
    schema = "forecast_date date, product_id string, store_id string, prediction double"
    d1, d2 = dt.date(2026, 4, 8), dt.date(2026, 4, 9)
    write_forecast(spark.createDataFrame([(d1, "P", "S", 1.0), (d1, "Q", "S", 2.0)], schema), path)
    write_forecast(spark.createDataFrame([(d2, "P", "S", 3.0)], schema), path)
    write_forecast(spark.createDataFrame([(d1, "P", "S", 5.0)], schema), path)
    rows = sorted((str(r["forecast_date"]), r["product_id"], r["prediction"]) for r in spark.read.parquet(path).collect())
    assert rows == [("2026-04-08", "P", 5.0), ("2026-04-09", "P", 3.0)]
