"""Event preparation: scans, step conditions, the funnel's working columns,
install dates and the new/returning label.

All of these are narrow projections and filters; the name and timestamp
bounds reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.dates import check_range, in_days, utc_date
from eventlens.functions.steps import Step


def event_scan(events: DataFrame, name: str, start, end) -> DataFrame:
    """Rows of one event name whose UTC event date lies in ``[start, end]``.

    Names compare exactly.  Rows without a timestamp are never selected;
    repeated rows are kept.  Columns are returned unchanged.
    """
    lo, hi = check_range(start, end)
    return events.where((F.col("event_name") == F.lit(name))
                        & in_days(events, "timestamp", lo, hi))


def event_filter(events: DataFrame, step: Step) -> DataFrame:
    """Apply a step's optional condition to scanned rows of its name.

    A NULL condition result drops the row; no condition keeps every row.
    """
    return events.where(F.coalesce(step.condition(), F.lit(False)))


def event_normalize(events: DataFrame) -> DataFrame:
    """Project to the funnel's working columns.

    ``date`` is the UTC date of ``timestamp``; ``country_code`` is
    lower-cased (not trimmed); everything else is unchanged.
    """
    return events.select(
        "device_id", "platform", utc_date("timestamp").alias("date"), "timestamp",
        F.lower("country_code").alias("country_code"), "session_id")


def install_dates(installs: DataFrame, app: str) -> DataFrame:
    """Distinct ``(device_id, install_date)`` of one app, by UTC date.

    Rows missing the device, app or time are ignored; repeated rows and
    several installs on a day give one row, so joining to it never
    multiplies the other side.
    """
    return (installs
            .where((F.col("app") == F.lit(app)) & F.col("device_id").isNotNull()
                   & F.col("timestamp").isNotNull())
            .select("device_id", utc_date("timestamp").alias("install_date"))
            .distinct())


def new_old_label(rows: DataFrame, installs_by_day: DataFrame,
                  date_col: str = "date") -> DataFrame:
    """Add ``new_old``: ``new`` when the device installed on the row's date.

    An install later the same day still makes the row ``new``.  A device
    with no install record, or a NULL device, is ``old``.  The install side
    is distinct per key, so rows are never multiplied; Spark broadcasts it
    only when its measured size is below the adaptive broadcast threshold
    and otherwise shuffles both sides, splitting skewed keys.
    """
    marks = installs_by_day.select(
        F.col("device_id").alias("_inst_device"),
        F.col("install_date").alias("_inst_date"),
        F.lit(True).alias("_installed"))
    joined = rows.join(
        marks,
        (rows["device_id"] == marks["_inst_device"])
        & (rows[date_col] == marks["_inst_date"]),
        "left")
    return (joined
            .withColumn("new_old", F.when(F.col("_installed"), "new").otherwise("old"))
            .drop("_inst_device", "_inst_date", "_installed"))
