"""Retention on hand-built rows: duplicate days, the look-back edge, returns
after the end, week labels and the NULL device."""

import datetime as dt

import pytest

from events_builder import event, events_df
from eventlens.operators import retention as ret

START, END = "2024-01-01", "2024-03-31"


@pytest.fixture(scope="module")
def days(spark):
    e = event
    rows = [
        e("open", "r1", "s", "2024-01-01 08:00"), e("open", "r1", "s", "2024-01-01 09:00"),
        e("open", "r1", "s", "2024-01-02 08:00"), e("open", "r1", "s", "2024-01-08 08:00"),
        e("open", "r2", "s", "2024-01-01 08:00"), e("open", "r2", "s", "2024-04-01 08:00"),
        e("open", "r3", "s", "2023-07-05 08:00"), e("open", "r3", "s", "2024-01-03 08:00"),
        e("open", "r4", "s", "2023-07-04 08:00"), e("open", "r4", "s", "2024-01-03 08:00"),
        e("open", "r4", "s", "2024-01-09 08:00"),
        e("open", "r5", "s", "2024-01-08 08:00"), e("open", "r5", "s", "2024-01-22 08:00"),
        e("open", "r5", "s", "2024-03-18 08:00"),
        e("open", None, "s", "2024-01-01 08:00"),
        e("close", "r6", "s", "2024-01-05 08:00"),
    ]
    return ret.qualifying_days(events_df(spark, rows), "open", START, END, 180)


def test_cohort_and_rows(days):
    cohort = {r.device_id: r.action_date for r in
              ret.new_cohort(ret.first_seen(days), START).collect()}
    assert cohort == {"r1": dt.date(2024, 1, 1), "r2": dt.date(2024, 1, 1),
                      "r4": dt.date(2024, 1, 3), "r5": dt.date(2024, 1, 8)}
    rows = ret.retention_rows(days, START, END, "open")
    assert rows.count() == 9
    zero = [r.device_id for r in rows.collect() if r.retain_date == 0]
    assert sorted(zero) == ["r1", "r2", "r4", "r5"]


def test_retained_days(days):
    rows = ret.retention_rows(days, START, END, "open")
    got = {r.device_id: r.retain_days for r in ret.retained_days(rows).collect()}
    assert got == {"r1": [1, 7], "r4": [6], "r5": [14, 70]}


def test_daily_matrix(days):
    rows = ret.retention_rows(days, START, END, "open")
    m = {r.action_date: r.asDict() for r in ret.retention_daily(rows, 90).collect()}
    jan1 = m[dt.date(2024, 1, 1)]
    assert (jan1["0"], jan1["1"], jan1["6"], jan1["7"], jan1["14"]) == (2, 1, None, 1, None)
    assert m[dt.date(2024, 1, 8)]["70"] == 1


def test_weekly_matrix(days):
    rows = ret.retention_rows(days, START, END, "open")
    counts = ret.retention_weekly_counts(rows, START)
    m = {r.initial_week: r.asDict() for r in ret.retention_weekly(counts, 11).collect()}
    assert (m["week0"]["week0"], m["week0"]["week1"], m["week0"]["week2"]) == (3, 1, None)
    assert (m["week1"]["week0"], m["week1"]["week2"], m["week1"]["week10"]) == (1, 1, 1)
    assert list(ret.retention_weekly(counts, 11).columns)[-1] == "week10"


def test_curve(spark, days):
    rows = ret.retention_rows(days, START, END, "open")
    curve = {r.offset: r for r in ret.retention_curve(spark, rows, START, END).collect()}
    assert curve[0].eligible == 4 and curve[0].share == 1.0
    assert curve[1].retained == 1 and curve[1].eligible == 4
    assert curve[90].eligible == 2


def test_matrix_fill(days):
    rows = ret.retention_rows(days, START, END, "open")
    counts = ret.retention_weekly_counts(rows, START)
    filled = {r.initial_week: r.asDict() for r in ret.retention_weekly(counts, 11, 0).collect()}
    assert filled["week0"]["week2"] == 0 and filled["week1"]["week10"] == 1
    daily = {r.action_date: r.asDict() for r in ret.retention_daily(rows, 90, 0).collect()}
    assert daily[dt.date(2024, 1, 1)]["6"] == 0


def test_condition_applies_to_lookback_entry_and_return(spark):
    from eventlens.functions.steps import Step, json_field_equals
    e = event
    good, bad = '{"src":"push"}', '{"src":"organic"}'
    rows = [
        # seen with the condition before the range: not new
        e("open", "c1", "s", "2023-12-01 08:00", params=good),
        e("open", "c1", "s", "2024-01-05 08:00", params=good),
        # only unconditioned activity before: new on its first matching day
        e("open", "c2", "s", "2023-12-01 08:00", params=bad),
        e("open", "c2", "s", "2024-01-05 08:00", params=good),
        e("open", "c2", "s", "2024-01-06 08:00", params=bad),
        e("open", "c2", "s", "2024-01-07 08:00", params=good),
    ]
    step = Step("open", json_field_equals("params", "src", "push"))
    days = ret.qualifying_days(events_df(spark, rows), step, START, END, 180)
    out = {(r.device_id, r.retain_date) for r in
           ret.retention_rows(days, START, END, "open").collect()}
    assert out == {("c2", 0), ("c2", 2)}
