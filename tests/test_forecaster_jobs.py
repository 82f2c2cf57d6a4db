import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_model import scalar_forward
from tillcast.operators.requests import build_requests
from tillcast.plans import forecasting
from tillcast.plans.features import store_day_features_plan


def test_next_day_forecast_matches_plain_network(spark, sf0001):
    state = forecasting.deployed_state(spark, sf0001)
    features = store_day_features_plan(spark, sf0001)
    long, short = (r.store_id for r in features.groupBy("store_id").count().orderBy(F.desc("count"), "store_id").head(2))
    last = features.filter(F.col("store_id") == long).orderBy(F.desc("date")).limit(14)
    few = features.filter(F.col("store_id") == short).orderBy("date").limit(13)
    got = {r.store_id: r for r in forecasting.forecast_requests(build_requests(last.unionByName(few)), state).collect()}
    rows = sorted(last.collect(), key=lambda r: r.date)
    window = [[(r[f] - state.means[i]) / state.scales[i] for i, f in enumerate(state.feature_order)] for r in rows]
    want = scalar_forward(state.params, window) * state.target_scale + state.target_mean
    assert got[long].predicted_units == pytest.approx(want, rel=1e-4)
    assert (got[long].forecast_date - rows[-1].date).days == 1
    assert got[short].short and got[short].predicted_units is None
    full = {r.store_id: r.predicted_units for r in forecasting.next_day_forecast(spark, sf0001).collect()}
    assert full[long] == pytest.approx(want, rel=1e-4)
