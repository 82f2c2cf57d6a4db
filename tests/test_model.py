import math

import numpy as np
import pytest
from tillcast.plans import forecasting as P


def scalar_forward(params, window):
    """The network one number at a time, straight from its definition."""
    def sig(v):
        return 1.0 / (1.0 + math.exp(-v))

    seq = [list(map(float, step)) for step in window]
    for layer in range(2):
        w_ih = params[f"lstm.weight_ih_l{layer}"].astype(float)
        w_hh = params[f"lstm.weight_hh_l{layer}"].astype(float)
        b = (params[f"lstm.bias_ih_l{layer}"].astype(float)
             + params[f"lstm.bias_hh_l{layer}"].astype(float))
        hid = w_hh.shape[1]
        h, c, out = [0.0] * hid, [0.0] * hid, []
        for xt in seq:
            g = [sum(w_ih[r, k] * xt[k] for k in range(len(xt)))
                 + sum(w_hh[r, k] * h[k] for k in range(hid)) + b[r] for r in range(4 * hid)]
            i = [sig(v) for v in g[:hid]]
            f = [sig(v) for v in g[hid:2 * hid]]
            u = [math.tanh(v) for v in g[2 * hid:3 * hid]]
            o = [sig(v) for v in g[3 * hid:]]
            c = [f[j] * c[j] + i[j] * u[j] for j in range(hid)]
            h = [o[j] * math.tanh(c[j]) for j in range(hid)]
            out.append(h)
        seq = out
    w0, b0 = params["head.0.weight"].astype(float), params["head.0.bias"].astype(float)
    w2, b2 = params["head.2.weight"].astype(float), params["head.2.bias"].astype(float)
    z = [max(0.0, sum(w0[r, k] * seq[-1][k] for k in range(len(seq[-1]))) + b0[r])
         for r in range(w0.shape[0])]
    return sum(w2[0, k] * z[k] for k in range(len(z))) + b2[0]


def test_windows_are_scaled_history(spark, sf001):
    state = P.deployed_state(spark, sf001)
    feats = {(r.store_id, r.date): r for r in P.store_day_features_plan(spark, sf001).collect()}
    by_store = {}
    for (s, d) in sorted(feats):
        by_store.setdefault(s, []).append(d)
    row = P.holdout_windows(P.store_day_features_plan(spark, sf001), state).first()
    dates = by_store[row.store_id]
    pos = dates.index(row.date)
    for step, d in zip(row.x, dates[pos - 14:pos]):
        want = [(getattr(feats[(row.store_id, d)], f) - state.means[i]) / state.scales[i]
                for i, f in enumerate(state.feature_order)]
        assert step == pytest.approx(want, rel=1e-5, abs=1e-5)
