"""Session rebuild against a sequential implementation, with small time buckets
so sessions cross bucket edges, ties and gaps of exactly 30 minutes."""

import datetime as dt
import random

from eventlens.operators.activity import session_rebuild

UTC = dt.timezone.utc


def sequential(events):
    out = {}
    by_dev = {}
    for eid, dev, t in events:
        by_dev.setdefault(dev, []).append((t, eid))
    for dev, evs in by_dev.items():
        evs.sort()
        n, start, prev = 0, None, None
        for t, eid in evs:
            if prev is None or (t - prev) > dt.timedelta(minutes=30):
                n += 1
                start = t
            out[eid] = (n, start)
            prev = t
    return out


def test_matches_sequential_rule(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1, 23, 0, tzinfo=UTC)
    events, eid = [], 0
    for dev in ["a", "b", "hot"]:
        t = base
        for _ in range(60 if dev != "hot" else 300):
            t = t + dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 200]))
            eid += 1
            events.append((eid, dev, t))
    df = spark.createDataFrame(events, "event_id long, device_id string, timestamp timestamp")
    want = sequential(events)
    for bucket in (600, 3600, 86400):
        got = {r.event_id: (r.session_number, r.session_start.replace(tzinfo=UTC)
                            if r.session_start.tzinfo is None else r.session_start)
               for r in session_rebuild(df, bucket_seconds=bucket).collect()}
        assert got == want, bucket
