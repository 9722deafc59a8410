"""Pickup forecasts per zone and hour: complete, better than last week's counts, blind to later trips."""

import datetime as dt

from pyspark.sql import functions as F

from lakeforge.plans.trip_jobs import silver_trips_first_run, silver_zones_first_run
from lakeforge.plans.zone_demand import FIRST_DATE, LAST_DATE, zone_demand_forecast
from lakeforge.storage import Workspace


def by_key(rows):
    return {(r.location_id, r.pickup_date, r.hour): r for r in rows}


def test_forecasts_of_the_last_week(spark, sf001):
    ws = Workspace(spark, "zone-demand-test")
    trips, zones = silver_trips_first_run(spark, sf001, ws, dt.datetime(2026, 1, 1)), silver_zones_first_run(spark, sf001, ws)
    rows = zone_demand_forecast(trips, zones).collect()
    found = by_key(rows)
    ids = {r.location_id for r in zones.collect()}
    days = [FIRST_DATE + dt.timedelta(k) for k in range((LAST_DATE - FIRST_DATE).days + 1)]
    assert len(rows) == len(found) and set(found) == {(z, d, h) for z in ids for d in days for h in range(24)}
    assert all(r.prediction >= 0 for r in rows)

    actual = {}
    for r in trips.select("pu_location_id", "pickup_datetime").collect():
        if r.pu_location_id in ids:
            key = (r.pu_location_id, r.pickup_datetime.date(), r.pickup_datetime.hour)
            actual[key] = actual.get(key, 0) + 1
    assert all(r.trip_count == actual.get(k, 0) for k, r in found.items()) and sum(r.trip_count for r in rows) > 0
    week = dt.timedelta(7)
    error = sum((r.prediction - r.trip_count) ** 2 for r in rows)
    repeated = sum((actual.get((z, d - week, h), 0) - r.trip_count) ** 2 for (z, d, h), r in found.items())
    assert error < 0.7 * repeated

    later = F.to_date("pickup_datetime") >= F.lit(FIRST_DATE)
    other = trips.filter(~later | (F.hour("pickup_datetime") < 9)).unionByName(trips.filter(later)).repartition(5)
    changed = by_key(zone_demand_forecast(other, zones).collect())
    assert {k: r.prediction for k, r in found.items()} == {k: r.prediction for k, r in changed.items()}
    assert any(found[k].trip_count != changed[k].trip_count for k in found)


def test_no_history_forecasts_nothing(spark):
    trips = spark.createDataFrame([(dt.datetime(2025, 12, 26, 5), 1), (None, 1), (dt.datetime(2025, 12, 26, 5), None)], "pickup_datetime timestamp_ntz, pu_location_id int")
    rows = zone_demand_forecast(trips, spark.createDataFrame([(1,), (2,)], "location_id int")).collect()
    assert len(rows) == 2 * 7 * 24 and {r.prediction for r in rows} == {0.0} and sum(r.trip_count for r in rows) == 1
