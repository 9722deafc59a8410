"""The seasonal baseline recovers known factors from noise-free made-up sales."""

import datetime as dt

import pytest

from lakeforge.plans.baseline import estimate_factors, seasonal_baseline

MONTHS = {m: 1 + m / 20 for m in range(1, 13)}
PROMOTED = {dt.date(2025, 2, 4), dt.date(2025, 5, 13), dt.date(2025, 9, 20)}


def made_up_sales():
    """Two series over a year, one sold on promotion days only, and one promoted on a day of its own."""
    rows, day = [], dt.date(2025, 1, 1)
    while day.year == 2025:
        usual = MONTHS[day.month] * (1.7 if day.weekday() >= 5 else 1.0)
        for product, base in (("P1", 300.0), ("P2", 70.0)):
            promoted = day in PROMOTED or (product == "P1" and day == dt.date(2025, 6, 3))
            if product == "P2" and day == dt.date(2025, 3, 5):
                continue  # a missing day
            rows.append((day, product, "S1", round(base * usual * (2.5 if promoted else 1.0) * 1000), int(promoted)))
        if day in PROMOTED:
            rows.append((day, "P3", "S1", 5000, 1))
        day += dt.timedelta(days=1)
    return rows


def test_recovers_factors_and_keeps_every_series(spark):
    series = spark.createDataFrame(made_up_sales(), "sale_date date, product_id string, store_id string, units_sold long, is_promo int")
    _, months, factors = estimate_factors(series)
    assert factors == pytest.approx({"weekend_factor": 1.7, "promo_factor": 2.5}, rel=1e-3)
    found = {r.month: r.month_factor for r in months.collect()}
    assert {m: f / found[1] for m, f in found.items()} == pytest.approx({m: f / MONTHS[1] for m, f in MONTHS.items()}, rel=1e-3)

    grid = {(r.product_id, r.sale_date): r for r in seasonal_baseline(series).collect()}
    assert len(grid) == 2 * 365 + (max(PROMOTED) - min(PROMOTED)).days + 1
    assert grid["P2", dt.date(2025, 3, 5)].expected_units == pytest.approx(70_000 * MONTHS[3], rel=1e-3)
    assert grid["P3", dt.date(2025, 3, 5)].expected_units > 0
    own_day = dt.date(2025, 6, 3)
    assert (grid["P1", own_day].is_promo, grid["P2", own_day].is_promo, grid["P3", own_day].is_promo) == (1, 0, 1)
