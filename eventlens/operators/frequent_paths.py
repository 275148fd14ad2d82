"""Paths of events that many sessions follow, of any length.

Paths grow by one event name at a time, and only from paths that are frequent
themselves, since no path is followed more often than a part of it.  A
session is kept as the names that come after its earliest match of a path, so
sessions that agree from there on are counted together, and names that no
longer lead to a frequent path are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.activity import first_copies
from eventlens.session import shared_dir

UNIT = ("device_id", "session_id", "event_date")


def session_names(valid: DataFrame) -> DataFrame:
    """``(names, sessions)``: event names of sessions in order, and how many sessions have just these.

    A session is one ``(device_id, session_id, event_date)`` with a session id;
    ties in time go by ``event_id``.
    """
    events = first_copies(valid, *UNIT, "timestamp", "event_name").where("session_id is not null")
    in_order = F.array_sort(F.collect_list(F.struct("timestamp", "event_id", "event_name")))
    return (events.groupBy(*UNIT).agg(in_order.alias("events"))
            .groupBy(F.col("events.event_name").alias("names")).agg(F.count("*").alias("sessions")))


def frequent_event_paths(valid: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Every path of two or more event names that at least ``min_share`` of all sessions follow.

    A session follows a path if it has its names in this order, with or without
    others in between.  Returns ``path, length, sessions, share``.

    Each round writes the grown paths to the shared folder; their number falls
    to zero when no path can grow.  A session is one row, so it must fit in
    memory.  How many paths are frequent depends on ``min_share`` and the length
    of sessions, not on their number, so the paths are broadcast to the sessions:
    these all start from the same empty path and would else meet in one task.
    """
    spark = valid.sparkSession
    shared_dir(spark)
    rows = session_names(valid).select(F.array().cast("array<string>").alias("path"), F.col("names").alias("rest"), "sessions").checkpoint()
    total = rows.agg(F.sum("sessions")).first()[0] or 0
    found = []
    while True:
        # Sessions by the next name; a session counts once for each.
        steps = rows.select("path", "rest", "sessions", F.explode(F.array_distinct("rest")).alias("name"))
        counts = steps.groupBy("path", "name").agg(F.sum("sessions").alias("followers"))
        counts = counts.where(F.col("followers") >= min_share * total * (1 - 1e-12)).checkpoint()
        if counts.isEmpty():
            break
        found.append(counts)
        names = counts.groupBy("path").agg(F.collect_set("name").alias("going_on"))
        grown = rows.join(F.broadcast(names), "path").select("path", "sessions", F.filter("rest", lambda n: F.array_contains("going_on", n)).alias("rest"))
        grown = grown.select("path", "sessions", "rest", F.explode(F.array_distinct("rest")).alias("name"))
        after = F.slice("rest", F.array_position("rest", F.col("name")).cast("int") + 1, F.size("rest"))
        rows = (grown.select(F.concat("path", F.array("name")).alias("path"), after.alias("rest"), "sessions")
                .groupBy("path", "rest").agg(F.sum("sessions").alias("sessions")).checkpoint())
    whole = spark.createDataFrame([], "path array<string>, followers long")
    for counts in found[1:]:
        whole = whole.unionByName(counts.select(F.concat("path", F.array("name")).alias("path"), "followers"))
    return whole.select("path", F.size("path").alias("length"), F.col("followers").alias("sessions"),
                        (F.col("followers") / F.lit(max(total, 1))).alias("share"))
