"""Taxi pickups per zone and hour for coming days, forecast from the trip history.

Most zones have few pickups in any one hour, so their own counts say little. The
model is a Gamma-Poisson one: a zone's count for a weekday and hour is drawn
towards what the zone's level and the whole city's weekly rhythm suggest, the more
so the less has been seen. Older weeks count less.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.dates import weekday_from_monday
from lakeforge.functions.literals import date_literal
from lakeforge.plans.trip_jobs import silver_trips_first_run, silver_zones_first_run
from lakeforge.session import prepare
from lakeforge.storage import Workspace, run_clock, write_parquet

FIRST_DATE, LAST_DATE = _dt.date(2025, 12, 25), _dt.date(2025, 12, 31)

#: Weeks after which a trip counts half.
HALF_LIFE_WEEKS = 8
#: Weeks of observation that the expected rhythm is worth.
PRIOR_WEEKS = 4.0


def week_weight(date: Column, first_date: _dt.date) -> Column:
    """Weight of a past date. Powers of two keep sums exact, in whatever order they are added."""
    weeks = F.floor((F.datediff(date_literal(first_date), date) - 1) / 7)
    return F.pow(F.lit(0.5), F.floor(weeks / HALF_LIFE_WEEKS))


def hourly_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``location_id, pickup_date, hour, trip_count`` of hours with pickups in a known zone."""
    when = F.col("pickup_datetime")
    known = zones.select("location_id").distinct()
    counted = trips.groupBy(
        F.col("pu_location_id").alias("location_id"), F.to_date(when).alias("pickup_date"), F.hour(when).alias("hour")
    ).agg(F.count("*").alias("trip_count"))
    return counted.join(known, "location_id", "left_semi")


def weekly_rates(pickups: DataFrame, zones: DataFrame, first_date: _dt.date) -> DataFrame:
    """Expected pickups of every zone for each weekday (Monday 0) and hour, from dates before ``first_date`` only."""
    spark = pickups.sparkSession
    past = pickups.filter(F.col("pickup_date") < date_literal(first_date))
    begin = past.agg(F.min("pickup_date")).first()[0] or first_date - _dt.timedelta(days=1)
    # How much of each weekday has been seen, days without a trip included.
    dates = spark.range(1).select(F.explode(F.sequence(date_literal(begin), date_literal(first_date - _dt.timedelta(days=1)))).alias("d"))
    seen = dates.groupBy(weekday_from_monday(F.col("d")).alias("weekday")).agg(F.sum(week_weight(F.col("d"), first_date)).alias("seen"))
    slots = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    slots = slots.join(F.broadcast(seen), "weekday", "left").fillna(0.0, ["seen"])

    weighted = past.withColumn("weekday", weekday_from_monday(F.col("pickup_date")))
    own = weighted.groupBy("location_id", "weekday", "hour").agg(
        F.sum(F.col("trip_count") * week_weight(F.col("pickup_date"), first_date)).alias("own")
    )
    zone_total = own.groupBy("location_id").agg(F.sum("own").alias("zone_total"))
    city = own.groupBy("weekday", "hour").agg(F.sum("own").alias("slot_total"))
    all_total = own.agg(F.sum("own").alias("all_total"))

    grid = zones.select("location_id").distinct().join(F.broadcast(slots))
    grid = grid.join(F.broadcast(city), ["weekday", "hour"], "left").join(F.broadcast(all_total))
    grid = grid.join(zone_total, "location_id", "left").join(own, ["location_id", "weekday", "hour"], "left")
    grid = grid.fillna(0.0, ["own", "zone_total", "slot_total", "all_total"])
    # The share of the city's pickups in this slot, times the zone's own total, per week seen.
    expected = F.when(
        (F.col("all_total") > 0) & (F.col("seen") > 0), F.col("zone_total") * F.col("slot_total") / F.col("all_total") / F.col("seen")
    ).otherwise(0.0)
    rate = (F.col("own") + PRIOR_WEEKS * expected) / (F.col("seen") + PRIOR_WEEKS)
    return grid.select("location_id", "weekday", "hour", rate.alias("prediction"))


def zone_demand_forecast(trips: DataFrame, zones: DataFrame, first_date: _dt.date = FIRST_DATE, last_date: _dt.date = LAST_DATE) -> DataFrame:
    """Forecast and actual pickups of every zone, date and hour from ``first_date`` to ``last_date``.

    ``trips`` has ``pickup_datetime`` and ``pu_location_id``, ``zones`` has ``location_id``. Trips on
    or after ``first_date`` never change ``prediction``; they only show in ``trip_count``, which
    is 0 where none were picked up. Without any earlier trip, every prediction is 0.
    """
    place = Workspace(trips.sparkSession, "zone-demand")
    pickups = write_parquet(hourly_pickups(trips, zones), place.path("pickups"))
    dates = trips.sparkSession.range(1).select(F.explode(F.sequence(date_literal(first_date), date_literal(last_date))).alias("pickup_date"))
    dates = dates.withColumn("weekday", weekday_from_monday(F.col("pickup_date")))
    made = weekly_rates(pickups, zones, first_date).join(F.broadcast(dates), "weekday").drop("weekday")
    arrived = pickups.filter(F.col("pickup_date").between(date_literal(first_date), date_literal(last_date)))
    return made.join(arrived, ["location_id", "pickup_date", "hour"], "left").select(
        F.col("location_id").cast("int"), "pickup_date", "hour", "prediction", F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count")
    )


def run_zone_demand_forecast(
    spark: SparkSession, source_dir: str, first_date: _dt.date = FIRST_DATE, last_date: _dt.date = LAST_DATE
) -> DataFrame:
    """Pickups per zone and hour of the last week of the year, forecast from the trips before it."""
    prepare(spark)
    ws = Workspace(spark, "zone_demand_forecast")
    trips, zones = silver_trips_first_run(spark, source_dir, ws, run_clock()), silver_zones_first_run(spark, source_dir, ws)
    return zone_demand_forecast(trips, zones, first_date, last_date)
