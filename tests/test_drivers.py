"""Attribution, return drivers and volume alerts on made-up events with results worked out by hand."""

import datetime as dt

import pytest
from events_builder import event, events_df, ts

from eventlens.operators import drivers
from eventlens.sources.event_store import valid_rows


def opened(device, when, source, **more):
    return event("app_open", device, "s", when, params=f'{{"source": {source}}}', **more)


def test_purchases_credit_touches_of_exactly_seven_days(spark):
    rows = [opened("a", "2025-10-01 12:00", '"mail"'), opened("a", "2025-10-03 12:00", '"ad"', event_id=7),
            opened("a", "2025-10-03 12:00", '"search"', event_id=8), event("purchase", "a", "s", "2025-10-08 12:00", value=5.0),
            event("purchase", "a", "s", "2025-10-08 12:01", value=2.0), event("purchase", "a", "s", "2025-10-08 13:00", value=-2.0),
            # Neither a number, an empty text nor another device's touch is a source.
            opened("b", "2025-10-08 10:00", "5"), opened("b", "2025-10-08 10:00", '""'), opened("b", "2025-10-08 12:01", '"late"'),
            event("purchase", "b", "s", "2025-10-08 12:00", value=1.0)]
    got = drivers.purchase_attribution(valid_rows(events_df(spark, rows + rows[:4])), "2025-10-01", "2025-10-31")
    assert {r.source: tuple(r)[2:] for r in got.collect()} == {
        "mail": (0, 0.0, 1, 5.0), "ad": (0, 0.0, 1, 2.0), "search": (2, 7.0, 0, 0.0), None: (1, 1.0, 1, 1.0)}


def test_return_drivers_count_every_new_device_once(spark):
    day = ts("2025-10-01 10:00")
    rows = []
    for device, shares, comes_back in (("a", 2, True), ("b", 1, True), ("c", 0, False), ("d", 0, False)):
        rows += [event("search", device, "s", day)] + [event("share", device, "s", day + dt.timedelta(days=6))] * shares
        rows += [event("share", device, "s", day + dt.timedelta(days=6, hours=1))] * (shares > 1)
        rows += [event("error", device, "s", day + dt.timedelta(days=27 if comes_back else 28))]
    rows += [event("share", "old", "s", "2025-09-30 10:00"), event("share", "old", "s", "2025-10-02 10:00")]
    got = {(r.event_name, r.min_times): tuple(r)[2:] for r in drivers.retention_drivers(
        valid_rows(events_df(spark, rows)), "2025-10-01", "2025-10-31").collect()}
    assert len(got) == 10 and got["search", 1] == (4, 2, 0, 0, None) and got["search", 2] == (0, 0, 4, 2, None)
    assert got["share", 1] == (2, 2, 2, 0, pytest.approx(1.0)) and got["share", 2] == (1, 1, 3, 1, pytest.approx(3 ** -0.5))


def test_an_event_that_stops_raises_alerts(spark):
    start = ts("2025-10-01 10:00")
    rows = [event("share", f"d{i}", "s", start + dt.timedelta(days=day)) for day in range(28) for i in range(36)]
    got = drivers.event_volume(valid_rows(events_df(spark, rows)), "2025-10-29", "2025-11-12").orderBy("event_date").collect()
    assert len(got) == 15 and {r.events for r in got} == {0}
    assert tuple(got[0])[3:] == (36.0, -6.0, True)
    # Two of the four weeks before are silent after a fortnight.
    assert tuple(got[14])[3:] == (18.0, pytest.approx(-(18 ** 0.5)), False)
