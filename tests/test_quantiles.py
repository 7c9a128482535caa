import random

import numpy as np
import pytest

from tidewatch.operators.quantiles import exact_quantile


def _run(spark, rows, q, bin_width=0.001):
    df = spark.createDataFrame(rows, "g string, v double")
    return {r["g"]: (r["_n"], r["quantile"]) for r in exact_quantile(df, ["g"], "v", q, bin_width=bin_width).collect()}


def test_linear_between_ranks(spark):
    got = _run(spark, [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0)], 0.97)
    assert abs(got["a"][1] - 9.37) < 1e-12


@pytest.mark.parametrize("q", [0.0, 0.5, 0.97, 1.0])
@pytest.mark.parametrize("bin_width", [0.001, 0.5, 100.0])
def test_matches_numpy(spark, q, bin_width):
    rng = random.Random(3)
    rows = [("hot", round(abs(rng.gauss(0, 0.3)), 4)) for _ in range(3000)]
    rows += [("one", 0.25)]
    rows += [("ties", 0.1) for _ in range(50)] + [("ties", 0.3) for _ in range(5)]
    rows += [("neg", rng.uniform(-2, 2)) for _ in range(101)]
    rows += [("nulls", None), ("nulls", 1.0)]
    got = _run(spark, rows, q, bin_width)
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g][0] == len(vals)
        assert abs(got[g][1] - float(np.percentile(vals, q * 100))) < 1e-9
