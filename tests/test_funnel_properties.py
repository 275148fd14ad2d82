"""Property test: session funnel flags equal a brute-force search for an
ordered chain of steps within each session and day, whatever the rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from events_builder import UTC, event, events_df
from eventlens.operators import events as ev
from eventlens.operators import funnels as fn

STEPS = ["a", "b", "c"]
BASE = dt.datetime(2024, 1, 1, 20, 0, tzinfo=UTC)

row = st.tuples(st.sampled_from(["a", "b", "c", "x"]), st.sampled_from(["d1", "d2"]),
                st.sampled_from(["s1", "s2", None]), st.integers(0, 300))


def brute_force(rows):
    units = {}
    for name, dev, sess, minute in rows:
        t = BASE + dt.timedelta(minutes=minute)
        units.setdefault((dev, sess, t.date()), []).append((name, t))
    out = {}
    for (dev, sess, day), evs in units.items():
        firsts = [t for n, t in evs if n == "a"]
        if not firsts:
            continue
        flags, prev = [1], min(firsts)
        for step in STEPS[1:]:
            cands = ([t for n, t in evs if n == step and t >= prev]
                     if sess is not None and prev is not None else [])
            prev = min(cands) if cands else None
            flags.append(1 if cands else 0)
        out[(dev, sess, day)] = tuple(flags)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_session_flags_match_brute_force(spark, rows):
    df = events_df(spark, [event(n, d, s, BASE + dt.timedelta(minutes=m)) for n, d, s, m in rows])
    inst = ev.install_dates(spark.createDataFrame([], "device_id string, app string, timestamp timestamp"), "main")
    got = {(r.device_id, r.session_id, r.date): (r.a, r.b, r.c)
           for r in fn.funnel_session(df, inst, STEPS, "2024-01-01", "2024-01-02").collect()}
    assert got == brute_force(rows)
    joined = {(r.device_id, r.session_id, r.date): (r.a, r.b, r.c)
              for r in fn.funnel_session(df, inst, STEPS, "2024-01-01", "2024-01-02",
                                         strategy="join").collect()}
    assert joined == got
    device = fn.funnel_device(df, inst, STEPS, "2024-01-01", "2024-01-02").collect()
    assert len(device) == len({(d, day) for d, _, day in got})
    for r in device:
        assert (r.a, r.b, r.c) == got[(r.device_id, r.session_id, r.date)]
    for day in {day for _, _, day in got}:
        for k in range(3):
            per_session = sum(v[k] for (_, _, d), v in got.items() if d == day)
            per_device = sum((r.a, r.b, r.c)[k] for r in device if r.date == day)
            assert per_device <= per_session
    shuffled = {(r.device_id, r.session_id, r.date): (r.a, r.b, r.c)
                for r in fn.funnel_session(df.repartition(5), inst, STEPS, "2024-01-01",
                                           "2024-01-02").collect()}
    assert shuffled == got
