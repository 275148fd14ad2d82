"""Funnel semantics on hand-built rows: order, ties, midnight, NULL
sessions, repeated steps, device-grain tie-breaks and new/old labels."""

import pytest

from events_builder import event, events_df, install, installs_df
from eventlens.operators import events as ev
from eventlens.operators import funnels as fn

STEPS = ["view", "click", "purchase"]
START, END = "2024-01-01", "2024-01-02"


@pytest.fixture(scope="module")
def golden(spark):
    e = event
    rows = [
        e("view", "d1", "s1", "2024-01-01 10:00"), e("click", "d1", "s1", "2024-01-01 10:01"),
        e("purchase", "d1", "s1", "2024-01-01 10:02"),
        e("click", "d2", "s1", "2024-01-01 09:00"), e("view", "d2", "s1", "2024-01-01 09:05"),
        e("purchase", "d2", "s1", "2024-01-01 09:10"),
        e("view", "d3", "s1", "2024-01-01 08:00"),
        e("view", "d3", "s2", "2024-01-01 12:00"), e("click", "d3", "s2", "2024-01-01 12:01"),
        e("purchase", "d3", "s2", "2024-01-01 12:02"),
        e("view", "d4", "s1", "2024-01-01 23:59"), e("click", "d4", "s1", "2024-01-02 00:01"),
        e("view", "d5", "s1", "2024-01-01 11:00"), e("click", "d5", "s1", "2024-01-01 11:00"),
        e("purchase", "d5", "s1", "2024-01-01 11:00"),
        e("view", "d6", None, "2024-01-01 10:00"), e("click", "d6", None, "2024-01-01 10:01"),
        e("view", "d7", "s1", "2024-01-01 10:00"), e("view", "d7", "s1", "2024-01-01 10:05"),
        e("click", "d7", "s1", "2024-01-01 10:06"), e("click", "d7", "s1", "2024-01-01 10:07"),
        e("view", "d8", "s1", "2024-01-01 10:00"), e("click", "d8", "s1", "2024-01-01 10:01"),
        e("view", "d8", "s2", "2024-01-01 10:00"),
        e("click", "d9", "s1", "2024-01-01 10:00"),
        # an exact repeat of d1's view changes nothing
        e("view", "d1", "s1", "2024-01-01 10:00"),
        # rows that must be ignored: no device, no time, other names, out of range
        e("view", None, "s1", "2024-01-01 10:00"), e("view", "d10", "s1", None),
        e("search", "d1", "s1", "2024-01-01 10:00"), e("view", "d11", "s1", "2024-01-05 10:00"),
    ]
    installs = installs_df(spark, [
        install("d1", "main", "2024-01-01 09:00", 1), install("d1", "main", "2024-01-01 09:30", 2),
        install("d2", "main", "2023-12-31 09:00", 3), install("d3", "other", "2024-01-01 07:00", 4),
        install("d5", "main", "2024-01-01 20:00", 5), install(None, "main", "2024-01-01 09:00", 6),
    ])
    return events_df(spark, rows), ev.install_dates(installs, "main")


def flags(df, key):
    def k(r):
        return r[key[0]] if len(key) == 1 else tuple(r[c] for c in key)
    return {k(r): (r.view, r.click, r.purchase) for r in df.collect()}


@pytest.mark.parametrize("strategy", fn.STRATEGIES)
def test_session_flags(golden, strategy):
    events, inst = golden
    got = flags(fn.funnel_session(events, inst, STEPS, START, END, strategy=strategy),
                ["device_id", "session_id"])
    assert got == {
        ("d1", "s1"): (1, 1, 1), ("d2", "s1"): (1, 0, 0), ("d3", "s1"): (1, 0, 0),
        ("d3", "s2"): (1, 1, 1), ("d4", "s1"): (1, 0, 0), ("d5", "s1"): (1, 1, 1),
        ("d6", None): (1, 0, 0), ("d7", "s1"): (1, 1, 0), ("d8", "s1"): (1, 1, 0),
        ("d8", "s2"): (1, 0, 0),
    }


@pytest.mark.parametrize("strategy", fn.STRATEGIES)
def test_device_flags_follow_first_session(golden, strategy):
    events, inst = golden
    rows = fn.funnel_device(events, inst, STEPS, START, END, strategy=strategy)
    got = flags(rows, ["device_id"])
    assert got == {"d1": (1, 1, 1), "d2": (1, 0, 0), "d3": (1, 0, 0), "d4": (1, 0, 0),
                   "d5": (1, 1, 1), "d6": (1, 0, 0), "d7": (1, 1, 0), "d8": (1, 0, 0)}
    picked = {r.device_id: r.session_id for r in rows.collect()}
    assert picked["d3"] == "s1" and picked["d8"] == "s2"


def test_counts_rates_and_new_old(golden):
    events, inst = golden
    rows = fn.funnel_session(events, inst, STEPS, START, END)
    total = fn.funnel_counts(rows, STEPS, ()).collect()[0]
    assert (total.view, total.click, total.purchase) == (10, 5, 3)
    by = {r.new_old: (r.view, r.click, r.purchase)
          for r in fn.funnel_counts(rows, STEPS, ("new_old",)).collect()}
    assert by == {"new": (2, 2, 2), "old": (8, 3, 1)}
    rates = {r.new_old: (r.view, r.click, r.purchase)
             for r in fn.funnel_rates(rows, STEPS, ("new_old",)).collect()}
    assert rates["old"] == (1.0, 0.375, 0.125)
    dev = fn.funnel_counts(fn.funnel_device(events, inst, STEPS, START, END), STEPS, ()).collect()[0]
    assert (dev.view, dev.click, dev.purchase) == (8, 3, 2)


def test_one_step_funnel_at_each_grain(golden):
    events, inst = golden
    assert fn.funnel_single_step(events, inst, "view", START, END).count() == 12
    assert fn.funnel_session(events, inst, ["view"], START, END).count() == 10
    assert fn.funnel_device(events, inst, ["view"], START, END).count() == 8


def test_step_times_never_decrease(golden):
    events, _ = golden
    times = fn.funnel_step_times(events, STEPS, START, END).collect()
    for r in times:
        seq = [r.view_at, r.click_at, r.purchase_at]
        present = [t for t in seq if t is not None]
        assert present == sorted(present)
        assert all(t is None for t in seq[len(present):])


def test_attributes_come_from_first_step_row(spark):
    rows = [event("view", "a", "s", "2024-01-01 10:00", platform="web", country=" De"),
            event("view", "a", "s", "2024-01-01 10:00", platform="android", country="FR"),
            event("view", "a", "s", "2024-01-01 09:00", platform=None, country="US")]
    out = fn.funnel_session(events_df(spark, rows), ev.install_dates(
        installs_df(spark, []), "main"), ["view"], START, END).collect()
    assert [(r.platform, r.country_code) for r in out] == [(None, "us")]
    rows = rows[:2]
    out = fn.funnel_session(events_df(spark, rows), ev.install_dates(
        installs_df(spark, []), "main"), ["view"], START, END).collect()
    assert [(r.platform, r.country_code) for r in out] == [("android", "fr")]


def test_step_condition_applies_only_to_its_step(spark):
    from eventlens.functions.steps import Step
    # made-up params for the test, one of them deliberately not JSON
    rows = [event("view", "a", "s", "2024-01-01 10:00", params='{"category":"neon"}'),
            event("click", "a", "s", "2024-01-01 10:01", params="not json"),
            event("view", "b", "s", "2024-01-01 10:00", params='{"category":"Neon"}'),
            event("view", "c", "s", "2024-01-01 10:00", params=None)]
    steps = [Step("view", "get_json_object(params, '$.category') = 'neon'"), "click"]
    out = fn.funnel_session(events_df(spark, rows), ev.install_dates(installs_df(spark, []), "m"),
                            steps, START, END).collect()
    assert [(r.device_id, r.view, r.click) for r in out] == [("a", 1, 1)]


def test_validation(golden):
    events, inst = golden
    with pytest.raises(ValueError):
        fn.funnel_session(events, inst, [], START, END)
    with pytest.raises(ValueError):
        fn.funnel_session(events, inst, ["view", "view"], START, END)
    with pytest.raises(ValueError):
        fn.funnel_session(events, inst, STEPS, END, START)
    with pytest.raises(ValueError):
        fn.funnel_rows(events, inst, STEPS, START, END, grain="week")
    with pytest.raises(ValueError):
        fn.funnel_session(events, inst, STEPS, START, END, strategy="guess")


def test_conformed_log_runs_the_funnel(spark):
    import datetime as dt

    from eventlens.sources.tables import APP_EVENTS, conform
    # a made-up log with other column names and no session or platform columns
    other = spark.createDataFrame(
        [(1, "view", "u1", dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)),
         (2, "click", "u1", dt.datetime(2024, 1, 1, 10, 5, tzinfo=dt.timezone.utc))],
        "id long, kind string, user_id string, ts timestamp")
    log = conform(other, APP_EVENTS, {"id": "event_id", "kind": "event_name",
                                      "user_id": "device_id", "ts": "timestamp"})
    assert log.columns == APP_EVENTS.names
    inst = ev.install_dates(installs_df(spark, []), "main")
    out = fn.funnel_session(log, inst, ["view", "click"], START, END).collect()
    assert [(r.device_id, r.session_id, r.view, r.click) for r in out] == [("u1", None, 1, 0)]
