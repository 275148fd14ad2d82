"""Experiments on hand-built rows: the date gate, crossovers, tags and
memberships."""

import datetime as dt

import pytest

from events_builder import event, events_df, install, installs_df
from eventlens.operators import events as ev
from eventlens.operators import experiments as ex
from eventlens.operators import funnels as fn

STEPS = ["view", "click", "purchase"]
START, END = "2024-01-01", "2024-01-02"
P = "experiment_participate"


@pytest.fixture(scope="module")
def data(spark):
    e = event
    rows = [
        e("view", "d1", "s1", "2024-01-01 10:00",
          experiments=[("checkout", "A"), ("search", "B")]),
        e("click", "d1", "s1", "2024-01-01 10:01"), e("purchase", "d1", "s1", "2024-01-01 10:02"),
        e("click", "d2", "s1", "2024-01-01 09:00"), e("view", "d2", "s1", "2024-01-01 09:05",
                                                       experiments=[]),
        e("purchase", "d2", "s1", "2024-01-01 09:10"),
        e("view", "d3", "s1", "2024-01-01 08:00"),
        e("view", "d3", "s2", "2024-01-01 12:00"),
        e("click", "d3", "s2", "2024-01-01 12:01", experiments=[("checkout", "B")]),
        e("purchase", "d3", "s2", "2024-01-01 12:02"),
        e("view", "d5", "s1", "2024-01-01 11:00"), e("click", "d5", "s1", "2024-01-01 11:00"),
        e("purchase", "d5", "s1", "2024-01-01 11:00"),
        e("view", "d7", "s1", "2024-01-01 10:00"), e("view", "d7", "s1", "2024-01-01 10:05"),
        e("click", "d7", "s1", "2024-01-01 10:06"),
        e(P, "d1", "p", "2024-01-01 18:00", experiment_id="checkout", variant="A"),
        e(P, "d2", "p", "2023-12-31 10:00", experiment_id="checkout", variant="B"),
        e(P, "d3", "p", "2024-01-01 07:00", experiment_id="checkout", variant="B"),
        e(P, "d5", "p", "2024-01-02 07:00", experiment_id="checkout", variant="A"),
        e(P, "d7", "p", "2024-01-01 08:00", experiment_id="checkout", variant="A"),
        e(P, "d7", "p", "2024-01-01 09:00", experiment_id="checkout", variant="B"),
        e(P, "d8", "p", "2024-01-01 07:00", experiment_id="search", variant="A"),
        e(P, "d9", "p", "2024-01-01 07:00", experiment_id="checkout", variant=None),
    ]
    events = events_df(spark, rows)
    inst = ev.install_dates(installs_df(spark, [install("d1", "main", "2024-01-01 09:00", 1)]),
                            "main")
    units = fn.funnel_session(events, inst, STEPS, START, END)
    return events, units


def totals(rows):
    return {r.variant: (r.view, r.click, r.purchase)
            for r in fn.funnel_counts(rows, STEPS, ("variant",)).collect()}


def test_dated_first_variant(data):
    events, units = data
    rows = ex.participation_rows(events, START, END, "checkout")
    assigned = ex.assign_first_variant(units, ex.first_exposure(rows))
    assert totals(assigned) == {"A": (2, 2, 1), "B": (2, 1, 1)}


def test_dated_every_variant(data):
    events, units = data
    gated = ex.exposure_gate(units, ex.exposure_from_events(events, "checkout", START, END))
    assert totals(gated) == {"A": (2, 2, 1), "B": (3, 2, 1)}


def test_undated_memberships(data):
    events, units = data
    members = ex.membership_from_events(events, "checkout", START, END)
    assert totals(ex.assign_memberships(units, members)) == {"A": (3, 3, 2), "B": (3, 2, 1)}


def test_tags(data):
    events, _ = data
    got = [tuple(r) for r in ex.exposure_from_tags(events, "checkout", "view", START, END).collect()]
    assert got == [("d1", "checkout", "A", dt.date(2024, 1, 1))]
    pairs = [tuple(r) for r in ex.membership_from_tags(events, "s%", "view", START, END).collect()]
    assert pairs == [("d1", "B")]


def test_crossovers_and_missing_id(data):
    events, _ = data
    rows = ex.participation_rows(events, START, END)
    got = [(r.device_id, r.variants, r.first_variant) for r in ex.crossovers(rows).collect()]
    assert got == [("d7", ["A", "B"], "A")]
    with pytest.raises(ValueError):
        ex.exposure_from_events(events, "", START, END)


def test_experiment_rows_modes(data):
    events, units = data
    rows = ex.participation_rows(events, START, END, "checkout")
    assert totals(ex.experiment_rows(units, rows, "first")) == {"A": (2, 2, 1), "B": (2, 1, 1)}
    assert totals(ex.experiment_rows(units, rows, "all")) == {"A": (2, 2, 1), "B": (3, 2, 1)}
    assert totals(ex.experiment_rows(units, rows, "all", dated=False)) == {
        "A": (3, 3, 2), "B": (3, 2, 1)}
    with pytest.raises(ValueError):
        ex.experiment_rows(units, rows, "some")
