"""Small made-up event and install tables for the tests."""

from __future__ import annotations

import datetime as dt

from eventlens.sources.tables import APP_EVENTS, INSTALLS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """``YYYY-MM-DD HH:MM[:SS]`` as a UTC datetime."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


_EVENT_ID = [1000]


def event(name, device, session, when, platform="ios", country="US", *, event_id=None,
          received=None, experiment_id=None, variant=None, experiments=None, params=None,
          value=None):
    if event_id is None:
        _EVENT_ID[0] += 1
        event_id = _EVENT_ID[0]
    t = ts(when) if isinstance(when, str) else when
    r = received if received is not None else (t + dt.timedelta(seconds=5) if t else ts("2030-01-01 00:00"))
    return (event_id, name, device, session, t, r, platform, country, "1.0", "home", value,
            experiment_id, variant, experiments, params)


def events_df(spark, rows):
    return spark.createDataFrame(rows, APP_EVENTS)


def install(device, app, when, install_id, store="app_store"):
    t = ts(when) if isinstance(when, str) else when
    return (install_id, device, app, t, store, t)


def installs_df(spark, rows):
    return spark.createDataFrame(rows, INSTALLS)
