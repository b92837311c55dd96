"""Joining rows with the nearest event of their key in time.

Keys are cut by calendar day, so a loan or an agent with very many rows is
spread over as many tasks as it has days.  What a day needs to know of the
others, the nearest event before or after it, comes from one event per key and
day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_nearest_event(
    rows: DataFrame, events: DataFrame, key: str, at: str, name: str, later: bool = False, same_time: bool = True
) -> DataFrame:
    """Add to each of ``rows`` the nearest event of the same ``key``.

    ``events`` has the columns ``key`` and ``event``, a struct whose first field
    is the event's time.  The new column ``name`` holds the latest event before
    the row's time ``at``, or the earliest after it if ``later``; one at the very
    same time counts if ``same_time``.  Among events at one time the highest
    struct wins, or the lowest if ``later``.  Rows without a key, a time or such an
    event get NULL.
    """
    time = F.col("event")[events.schema["event"].dataType[0].name]
    events = events.select(key, "event", time.alias("t"), F.to_date(time).alias("day")).where(F.col(key).isNotNull() & F.col("t").isNotNull())
    whole = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    dated = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = rows.where(dated).select(key, whole, F.col(at).alias("t"), F.to_date(at).alias("day"))

    # The nearest event outside of each day that rows ask about.
    daily = events.groupBy(key, "day").agg((F.min if later else F.max)("event").alias("event"), F.lit(False).alias("asked"))
    event_type = events.schema["event"].dataType
    days = daily.unionByName(asked.select(key, "day").distinct().select("*", F.lit(None).cast(event_type).alias("event"), F.lit(True).alias("asked")))
    days = days.groupBy(key, "day").agg(F.first("event", ignorenulls=True).alias("event"), F.max("asked").alias("asked"))
    order = F.col("day").desc() if later else F.col("day").asc()
    beyond = F.last("event", ignorenulls=True).over(Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    edges = days.withColumn("event", beyond).where("asked and event is not null").select(key, "day", "event")

    place = F.lit(1), F.lit(2) if same_time else F.lit(0)
    entries = (
        asked.select(key, "day", "t", place[1].alias("place"), "row")
        .unionByName(events.select(key, "day", "t", place[0].alias("place"), "event"), allowMissingColumns=True)
        .unionByName(edges, allowMissingColumns=True)
    )
    t, event = F.col("t"), F.col("event")
    order = (t.desc_nulls_first(), "place", event.desc()) if later else (t.asc_nulls_first(), "place", event.asc())
    so_far = Window.partitionBy(key, "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = entries.withColumn("event", F.last("event", ignorenulls=True).over(so_far)).where("row is not null")
    found = found.select("row.*", F.col("event").alias(name))
    return found.unionByName(rows.where(~dated).withColumn(name, F.lit(None).cast(event_type)))
