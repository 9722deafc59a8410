"""Rolling features against a pandas computation, and the point-in-time join."""

import os

import numpy as np
import pandas as pd
import pytest

from lakeforge.operators.asof import asof_join
from lakeforge.plans import features as f
from lakeforge.storage import Workspace


def pandas_features(sales: pd.DataFrame) -> pd.DataFrame:
    s = sales.groupby(["product_id", "store_id", "sale_date"], as_index=False).agg(units_sold=("units_sold", "max"))
    s = s.sort_values(["product_id", "store_id", "sale_date"])
    out = []
    for _, g in s.groupby(["product_id", "store_id"]):
        u = g["units_sold"].astype("float64")
        g = g.copy()
        for n in (7, 14, 28):
            g[f"avg_units_{n}d"] = u.rolling(n, min_periods=1).mean()
        for n in (7, 28):
            g[f"std_units_{n}d"] = u.rolling(n, min_periods=2).std()
            g[f"max_units_{n}d"] = u.rolling(n, min_periods=1).max()
        g["units_lag_7d"] = u.shift(7)
        g["units_lag_14d"] = u.shift(14)
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("folder_fixture", ["sf0001", "odd"])
def test_demand_features_match_pandas(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    sales = pd.read_parquet(os.path.join(folder, "daily_units.parquet"))
    want = pandas_features(sales).set_index(["product_id", "store_id", "sale_date"]).sort_index()
    got = f.run_demand_features(spark, folder).toPandas().set_index(["product_id", "store_id", "sale_date"]).sort_index()
    assert len(got) == len(want)
    for c in f.DEMAND_FEATURES:
        a, b = got[c].astype("float64").to_numpy(), want[c].astype("float64").to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), c
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], rtol=1e-9, atol=1e-9), c


def test_asof_case(spark):
    feats = spark.createDataFrame([(1, 1, 10), (1, 2, None), (1, 6, 30)], "key int, t int, f int")
    spine = spark.createDataFrame([(1, 0), (1, 1), (1, 2), (1, 5), (2, 1)], "key int, t int")
    out = asof_join(spine, feats, ["key"], "t", "t", ["f"]).orderBy("key", "t").collect()
    assert [r["f"] for r in out] == [None, 10, None, None, None]


def test_training_set_uses_same_day_rows(spark, sf0001):
    ts = f.run_training_set(spark, sf0001)
    demand = f.run_demand_features(spark, sf0001)
    joined = ts.join(demand, ["product_id", "store_id", "sale_date"], "left_anti")
    assert joined.count() == 0
    assert ts.columns == ["product_id", "store_id", "sale_date", "units_sold", *f.MODEL_FEATURES]


def test_inference_features_one_row_per_pair(spark, sf0001):
    inf = f.run_inference_features(spark, sf0001)
    sales = pd.read_parquet(os.path.join(sf0001, "daily_units.parquet"))
    assert inf.count() == len(sales[["product_id", "store_id"]].drop_duplicates())


def test_inference_calendar_of_forecast_date(spark, sf0001):
    import datetime as dt

    t = f.FeatureTables(spark, sf0001, Workspace(spark, "inf-cal"))
    day = dt.date(2026, 4, 11)
    rows = f.inference_features(t.series, t.demand, t.calendar, day, calendar_of_forecast_date=True).collect()
    assert rows and all((r["day_of_week"], r["month"], r["day_of_year"], r["is_weekend"]) == (5, 4, 101, 1) for r in rows)
    assert list(rows[0].asDict()) == ["forecast_date", "product_id", "store_id", *f.MODEL_FEATURES]
