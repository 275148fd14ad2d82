"""Reports by country and platform use the copy of an event received first."""

from datetime import datetime as at

from eventlens.operators import activity
from eventlens.sources.event_store import valid_rows

SCHEMA = ("event_id long, event_name string, device_id string, timestamp timestamp, received_at timestamp, "
          "platform string, country_code string")


def test_event_with_a_poorer_copy_counts_once(spark):
    seen = at(2025, 10, 5, 12)
    events = valid_rows(spark.createDataFrame([
        (1, "search", "d1", seen, at(2025, 10, 5, 13), "ios", "\tbr "),
        (1, "search", "d1", seen, at(2025, 10, 6, 13), None, None),
        (2, "search", "d2", seen, at(2025, 10, 6, 13), None, None),
        (2, "search", "d2", seen, at(2025, 10, 7, 13), "web", "de")], SCHEMA))
    countries = spark.createDataFrame([("BR", "Brazil", "Americas")],
                                      "country_code string, country_name string, region string")
    assert {tuple(r) for r in activity.events_by_country(events, countries).collect()} == {
        ("BR", "Brazil", "Americas", 1, 1), (None, None, None, 1, 1)}
    assert {(r.platform, r.devices) for r in activity.daily_active_devices(events).collect()} == {("ios", 1), (None, 1)}
