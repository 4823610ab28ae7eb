"""How many people use the shop: active users by day, week and month, and how many come back.

Both reports work on the distinct days or weeks of each user, which stay few however many rows a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days that each measure looks back over, the day itself included.
SPANS = {"daily": 1, "weekly": 7, "monthly": 30}


def active_users(events: DataFrame) -> DataFrame:
    """Distinct users on each ``event_date`` and in the 7 and 30 days up to it: ``daily``, ``weekly`` and ``monthly``.

    A user seen on a day counts from then on until the span ends or they are seen again. So each of a user's days
    adds one where it starts to count and takes one away where it ends, and running totals over the calendar give
    the exact counts. No user is repeated for every day of a month. Rows without a user count for none.
    """
    day = F.unix_date(F.to_date("event_date"))
    seen = events.select("user_id", "event_date", day.alias("day")).distinct()
    again = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    known = F.col("user_id").isNotNull().cast("int")
    seen = seen.withColumns({"again": again, "known": known})
    starts = F.struct("day", "event_date", *[F.col("known").alias(name) for name in SPANS])
    ends = [
        F.struct(F.least(F.col("day") + span, "again").alias("day"), F.lit(None).cast("string").alias("event_date"),
                 *[(-F.col("known") if other == name else F.lit(0)).alias(other) for other in SPANS])
        for name, span in SPANS.items()
    ]
    changes = seen.select(F.inline(F.array(starts, *ends)))
    # One row for each calendar day from here on.
    by_day = changes.groupBy("day").agg(F.max("event_date").alias("event_date"), *[F.sum(name).alias(name) for name in SPANS])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = by_day.select("event_date", *[F.sum(name).over(so_far).alias(name) for name in SPANS])
    return totals.filter("event_date is not null")


def user_retention(events: DataFrame) -> DataFrame:
    """Users first seen in a week who have a row in each later week.

    Columns: ``cohort_week`` (the Monday of the first week), ``weeks_later``, ``users`` and ``cohort_users``. Weeks in which
    none of the cohort was seen are absent.
    """
    # Day 0 is a Thursday, so weeks that start on Monday are counted from three days before it.
    week = F.floor((F.unix_date(F.to_date("event_date")) + 3) / 7).cast("int")
    seen = events.filter("user_id is not null").select("user_id", week.alias("week")).distinct()
    seen = seen.withColumn("first", F.min("week").over(Window.partitionBy("user_id")))
    counts = seen.groupBy("first", (F.col("week") - F.col("first")).alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    cohort = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("first"))
    monday = F.date_from_unix_date(F.col("first") * 7 - 3).cast("string")
    return counts.select(monday.alias("cohort_week"), "weeks_later", "users", cohort.alias("cohort_users"))
