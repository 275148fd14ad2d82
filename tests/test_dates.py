"""Date-range parsing, validation, spines and trailing windows."""

import datetime as dt

import pytest

from events_builder import event, events_df
from eventlens.functions.dates import trailing_bounds
from eventlens.operators import dates as dr
from eventlens.sources.tables import DATE_RANGES

D = dt.date


def ranges(spark, rows):
    return spark.createDataFrame(
        [(i, "dev", s, e, "trial") for i, (s, e) in enumerate(rows)], DATE_RANGES)


def test_spans_of_good_ranges(spark):
    df = ranges(spark, [("2024-02-27", "2024-03-01"), ("2023-12-31", "2024-01-01"),
                        ("2024-01-01", "2024-01-01"), ("2024-01-03", "2024-01-01"),
                        (None, "2024-01-01")])
    got = [r.n_days for r in dr.range_spans(df).orderBy("range_id").collect()]
    assert got == [3, 1, 0, -2, None]


# made-up malformed range texts for the test
@pytest.mark.parametrize("bad", ["2024-02-30", "2025-9-01", "2026/01/15", "", "2025-13-01",
                                 "01-10-2025", " 2025-09-01", "2025-09-01 10:00"])
def test_spans_fail_on_malformed_text(spark, bad):
    with pytest.raises(Exception):
        dr.range_spans(ranges(spark, [("2024-01-01", bad)])).collect()


def test_validation_and_spine(spark):
    df = ranges(spark, [("2024-02-27", "2024-03-01"), ("2024-01-03", "2024-01-01"),
                        (None, "2024-01-01"), ("2024-01-01", None), ("2024-1-01", "2024-01-05"),
                        ("2024-01-01", "2024-02-30"), ("2024-01-01", "2024-01-01")])
    checked = dr.range_validation(df)
    status = [r.status for r in checked.orderBy("range_id").collect()]
    assert status == ["ok", "reversed", "null_start", "null_end", "bad_start", "bad_end", "ok"]
    spine = dr.date_spine(checked)
    per = {r.range_id: r["count"] for r in spine.groupBy("range_id").count().collect()}
    assert per == {0: 4, 6: 1}


def test_trailing_window(spark):
    assert trailing_bounds(7, 1, "2024-01-31") == (D(2024, 1, 23), D(2024, 1, 30))
    rows = [event("x", "a", "s", f"2024-01-{d:02d} 12:00") for d in range(20, 32)]
    rows.append(event("x", "a", "s", None))
    kept = dr.trailing_window(events_df(spark, rows), "timestamp", 7, 1, "2024-01-31")
    days = sorted({r.timestamp.date() for r in kept.collect()})
    assert days[0] == D(2024, 1, 23) and days[-1] == D(2024, 1, 30) and len(days) == 8


def test_range_activity_counts_overlapping(spark):
    df = ranges(spark, [("2024-01-01", "2024-01-05"), ("2024-01-03", "2024-01-10")])
    spine = dr.date_spine(dr.range_validation(df))
    daily = spark.createDataFrame(
        [("dev", D(2024, 1, 2), 3), ("dev", D(2024, 1, 4), 1), ("other", D(2024, 1, 4), 9)],
        "device_id string, event_date date, events long")
    got = {r.range_id: (r.active_days, r.events, r.first_active, r.last_active)
           for r in dr.range_activity_counts(spine, daily).collect()}
    assert got == {0: (2, 4, D(2024, 1, 2), D(2024, 1, 4)), 1: (1, 1, D(2024, 1, 4), D(2024, 1, 4))}


def test_scheduled_trailing_week_defaults_to_today():
    import inspect

    from eventlens.plans.funnel_jobs import scheduled_trailing_week_funnel
    assert inspect.signature(scheduled_trailing_week_funnel).parameters["as_of"].default is None
    today = dt.datetime.now(dt.timezone.utc).date()
    assert trailing_bounds(7, 1, None) == (today - dt.timedelta(days=8),
                                           today - dt.timedelta(days=1))


def test_range_quarantine_holds_the_rejected_ranges(spark, data_dir, tmp_path):
    from eventlens.plans import date_jobs
    folder = str(data_dir / "odd")
    checked = date_jobs.range_validation_job(spark, folder, str(tmp_path / "q"))
    stored = spark.read.parquet(str(tmp_path / "q"))
    bad = checked.where(checked["status"] != "ok")
    assert stored.count() == bad.count() > 0
    assert stored.where(stored["status"] == "ok").count() == 0


def test_reports_never_replace_existing_files(spark, tmp_path):
    from eventlens.plans.output import write_report
    target = str(tmp_path / "report")
    df = spark.createDataFrame([(1,)], "x int")
    assert write_report(spark, df, "r", target).count() == 1
    with pytest.raises(Exception):
        write_report(spark, df, "r", target)
    assert spark.read.parquet(target).count() == 1
