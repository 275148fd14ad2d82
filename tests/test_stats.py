"""Statistical tails and the experiment tests against direct computation."""

import math

import pytest

from eventlens.functions.stats import chi_square_upper_tail, normal_two_sided_p
from eventlens.operators import experiments as ex


@pytest.mark.parametrize("x,k,p", [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05),
                                   (6.634896601021214, 1, 0.01), (0.0, 3, 1.0),
                                   (11.070497693516351, 5, 0.05), (2.0, 2, math.exp(-1.0))])
def test_chi_square_tail(x, k, p):
    assert chi_square_upper_tail(x, k) == pytest.approx(p, rel=1e-9)


def test_normal_tail():
    assert normal_two_sided_p(1.959963984540054) == pytest.approx(0.05, rel=1e-9)
    assert normal_two_sided_p(0.0) == 1.0


def test_sample_ratio_matches_direct(spark):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = ([("e1", f"d{i}", "A", ts) for i in range(30)]
            + [("e1", f"d{i}", "B", ts) for i in range(30, 50)]
            + [("e1", "d0", "B", ts + dt.timedelta(hours=1))]
            + [("e2", "x", "A", ts)])
    df = spark.createDataFrame(rows, "experiment_id string, device_id string, variant string, timestamp timestamp")
    got = {(r.experiment_id, r.variant): r for r in ex.sample_ratio(df).collect()}
    stat = (30 - 25) ** 2 / 25 * 2
    assert got[("e1", "A")].devices == 30 and got[("e1", "A")].share == 0.6
    assert got[("e1", "B")].chi_square == pytest.approx(stat)
    assert got[("e1", "B")].p_value == pytest.approx(chi_square_upper_tail(stat, 1))
    assert got[("e2", "A")].p_value == 1.0


def test_significance_matches_direct(spark):
    rows = ([("control", 1, 1)] * 40 + [("control", 1, 0)] * 60
            + [("treat", 1, 1)] * 55 + [("treat", 1, 0)] * 45 + [("solo", 0, 0)])
    df = spark.createDataFrame([(f"d{i}", v, a, b) for i, (v, a, b) in enumerate(rows)],
                               "device_id string, variant string, s1 int, s2 int")
    got = {r.variant: r for r in ex.significance(df, ["s1", "s2"]).collect()}
    p = 95 / 200
    z = (0.55 - 0.40) / math.sqrt(p * (1 - p) * (1 / 100 + 1 / 100))
    assert got["treat"].z == pytest.approx(z)
    assert got["treat"].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert got["solo"].z is None and got["solo"].p_value is None


def test_bootstrap_interval_covers_known_rate(spark):
    # made-up experiment: 2000 devices per variant, one unit each, with
    # conversion 30% in A and 40% in B
    rows = []
    for v, share in (("A", 0.3), ("B", 0.4)):
        for i in range(2000):
            rows.append((f"{v}{i}", v, 1, 1 if (i * 7919) % 1000 < share * 1000 else 0))
    df = spark.createDataFrame(rows, "device_id string, variant string, s1 int, s2 int")
    got = {r.variant: r for r in ex.bootstrap_intervals(df, ["s1", "s2"], replicates=200).collect()}
    for v, p in (("A", 0.3), ("B", 0.4)):
        r = got[v]
        assert r.rate == pytest.approx(p)
        assert r.lower < p < r.upper and r.replicates == 200
        half = 1.96 * math.sqrt(p * (1 - p) / 2000)
        assert 0.6 * half < (r.upper - r.lower) / 2 < 1.4 * half
    again = {r.variant: r for r in ex.bootstrap_intervals(df, ["s1", "s2"], replicates=200).collect()}
    assert again["A"].lower == got["A"].lower
