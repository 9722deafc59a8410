"""A stream that lost its checkpoint reads everything again and misses nothing. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeforge.plans.documents import chunk_markdown, doc_chunks
from lakeforge.plans.features import daily_series, demand_features
from lakeforge.plans.search import INDEX_COLUMNS, build_index
from lakeforge.plans.silver import deduplicate_trips
from lakeforge.sources.trips import BRONZE_TRIP_COLUMNS, purge_early_pickups
from lakeforge.storage import PartitionedTable
from lakeforge.streaming import features, members, search, trips
from lakeforge.streaming.features import SALES_SCHEMA
from lakeforge.streaming.search import DOC_FILE_SCHEMA
from tests.test_late_and_odd_input import CHANGE_SCHEMA, CHANGES, EXPECTED, _started


def rows_of(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def run_with_new_checkpoints(tmp_path, deliveries, run):
    """Deliver one part after another, each read by a stream without memory of the parts before."""
    for k, (part, folder) in enumerate(deliveries):
        part.coalesce(1).write.parquet(str(tmp_path / "landing" / folder))
        found = run(str(tmp_path / "landing"), str(tmp_path / f"checkpoint-{k}"))
    return found


def test_trips(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/trip_records.parquet").select(*[c for c, _ in BRONZE_TRIP_COLUMNS])
    parts = [(raw.filter(F.pmod(F.hash(*raw.columns), F.lit(3)) == k), f"trips/2025-0{k + 1}") for k in range(3)]
    table = trips.trip_table(spark, str(tmp_path / "trips"))
    found = run_with_new_checkpoints(tmp_path, parts, lambda landing, point: trips.run_trip_stream(spark, landing, table, point, pattern=".*"))
    bronze = raw.withColumn("adm_filename", F.lit("x"))
    wanted = deduplicate_trips(purge_early_pickups(bronze))
    columns = [c for c in wanted.columns if c in found.columns and not c.startswith("adm")]
    assert rows_of(found.select(columns)) == rows_of(wanted.select(columns))


def test_features(spark, tmp_path):
    day = dt.date(2025, 3, 1)
    sales = [(day + dt.timedelta(k), "P1", "p", "c", f"S{k % 2}", k * k % 17, 1.0, 0) for k in range(60)]
    parts = [(spark.createDataFrame(sales[a::2], SALES_SCHEMA), f"part-{a}") for a in (0, 1)]
    series, made = features.feature_tables(spark, str(tmp_path / "series"), str(tmp_path / "features"), expected_rows=60)
    found = run_with_new_checkpoints(tmp_path, parts, lambda landing, point: features.run_feature_stream(spark, landing, series, made, point))
    assert rows_of(found) == rows_of(demand_features(daily_series(spark.createDataFrame(sales, SALES_SCHEMA))))


def test_features_are_refreshed_in_as_many_tasks_as_buckets(spark, tmp_path, monkeypatch):
    """A table of forty buckets is not worked on in the session's few partitions."""
    sales = [(dt.date(2025, 3, 1), f"P{k}", "p", "c", "S", k, 1.0, 0) for k in range(400)]
    series, made = features.feature_tables(spark, str(tmp_path / "series"), str(tmp_path / "features"), expected_rows=2_000_000)
    write, parts = PartitionedTable.write, []

    def noted(table, rows, *rest):
        parts.append(rows.rdd.getNumPartitions())
        write(table, rows, *rest)

    monkeypatch.setattr(PartitionedTable, "write", noted)
    assert features.refresh_features_batch(series, made, spark.createDataFrame(sales, SALES_SCHEMA), 0)
    assert made.read(features._schemas(spark)[1]).count() == 400 and min(parts) >= 40


def test_search_index(spark, tmp_path):
    docs = [(f"{k % 3}.md", dt.datetime(2025, 1, 1 + k), 9, f"# Head\ntext {k} word".encode()) for k in range(6)]
    parts = [(spark.createDataFrame(docs[a : a + 2], DOC_FILE_SCHEMA), f"part-{a}") for a in (0, 2, 4)]
    versions, index = search.index_tables(spark, str(tmp_path / "versions"), str(tmp_path / "index"), expected_rows=10)
    found = run_with_new_checkpoints(tmp_path, parts, lambda landing, point: search.run_index_stream(spark, landing, versions, index, point))
    wanted = build_index(doc_chunks(chunk_markdown(spark.createDataFrame(docs[3:], DOC_FILE_SCHEMA))))
    assert rows_of(found.select(INDEX_COLUMNS)) == rows_of(wanted.select(INDEX_COLUMNS))


@pytest.mark.parametrize("stopped", [False, True])
def test_members(spark, tmp_path, monkeypatch, stopped):
    """Also if the last run stopped between keeping a batch's records and applying them."""
    target, write = _started(spark, tmp_path / "members"), PartitionedTable.write
    parts = [(spark.createDataFrame(CHANGES[a : a + 3], CHANGE_SCHEMA), f"part-{a}") for a in (0, 3)]
    if stopped:

        def stop(self, df, epoch, touched, meta=None):
            if self.path == target.path:
                raise RuntimeError("stopped")
            write(self, df, epoch, touched, meta)

        monkeypatch.setattr(PartitionedTable, "write", stop)
        with pytest.raises(Exception):
            run_with_new_checkpoints(tmp_path / "broken", [parts[0]], lambda landing, point: members.run_change_stream(spark, landing, target, point))
        monkeypatch.undo()
    found = run_with_new_checkpoints(tmp_path, parts, lambda landing, point: members.run_change_stream(spark, landing, target, point))
    assert {r.customer_id: r.first_name for r in found.collect()} == EXPECTED
