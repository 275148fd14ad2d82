"""Growth reports on small tables with results worked out by hand."""

from datetime import date

from events_builder import event, events_df

from eventlens.operators import growth
from eventlens.operators.return_scores import device_return_scores
from eventlens.sources.event_store import valid_rows
from eventlens.sources.tables import app_events


def test_weeks_without_events_and_returns_after_a_gap(spark):
    # Made-up events: "a" skips two weeks, "b" comes once.
    rows = [event("search", "a", "s", "2025-10-06 10:00"), event("search", "b", "s", "2025-10-12 23:00"),
            event("search", "a", "s", "2025-10-13 00:00"), event("search", "a", "s", "2025-11-03 09:00")]
    got = growth.weekly_growth(valid_rows(events_df(spark, rows))).orderBy("week_start").collect()
    assert [tuple(r) for r in got] == [
        (date(2025, 10, 6), 2, 0, 0, 0), (date(2025, 10, 13), 0, 1, 0, 1), (date(2025, 10, 20), 0, 0, 0, 1),
        (date(2025, 10, 27), 0, 0, 0, 0), (date(2025, 11, 3), 0, 0, 1, 0)]


def test_purchases_count_from_the_exposure_day_and_refunds_apart(spark):
    # Made-up purchases: one before exposure, one refund, one not a number.
    rows = [event("purchase", "a", "s", "2025-10-05 10:00", value=9.0), event("purchase", "a", "s", "2025-10-06 10:00", value=4.0),
            event("purchase", "a", "s", "2025-10-07 10:00", value=-1.5), event("purchase", "a", "s", "2025-10-07 11:00", value=float("nan"))]
    first = spark.createDataFrame([("e", "a", "x", date(2025, 10, 6)), ("e", "b", "y", date(2025, 10, 6))],
                                  "experiment_id string, device_id string, variant string, exp_date date")
    got = growth.revenue_by_variant(first, growth.purchase_days(valid_rows(events_df(spark, rows))))
    assert {tuple(r) for r in got.collect()} == {("e", "x", 1, 1, 4.0, 4.0, 1, -1.5), ("e", "y", 1, 0, 0.0, None, 0, 0.0)}


def test_return_scores_rank_devices_and_ignore_later_events(spark, data_dir):
    valid = valid_rows(app_events(spark, str(data_dir / "sf0.01")))
    scores = {r.device_id: r.score for r in device_return_scores(valid, "2026-02-28").collect()}
    assert scores == {r.device_id: r.score for r in device_return_scores(
        valid.where("event_date <= '2026-02-28'"), "2026-02-28").collect()}
    later = valid.where("event_date between '2026-03-01' and '2026-03-28'").select("device_id").distinct().collect()
    back = {r.device_id for r in later}
    pairs = [(scores[a] > scores[b]) + (scores[a] == scores[b]) / 2 for a in scores if a in back for b in scores if b not in back]
    assert len(scores) > 100 and sum(pairs) / len(pairs) > 0.6
    assert {r.score for r in device_return_scores(valid, "2025-09-10").collect()} == {0.5}
