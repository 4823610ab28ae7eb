"""Visits and what belongs together in them: sessions by gaps, products seen together, referrers of orders.

One user or one session may hold a large share of all rows. So nothing here sorts a whole user or session in
one task: rows are ordered within an hour, and only one short row for each hour is ordered beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def hour_of(time: Column) -> Column:
    """Start of the UTC hour that holds ``time``, in microseconds since 1970."""
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(HOUR))


def rebuild_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each ``user_id``: a row more than ``gap_minutes`` after the user's previous one starts a new visit.

    Columns: ``user_id``, ``visit_start``, ``visit_end``, ``events`` and the distinct ``products`` and ``sessions``.

    Rows are first cut into pieces within each hour. An hour has few pieces however many rows it has, so the
    pieces of a user can be stitched in one window.
    """
    gap = gap_minutes * 60_000_000
    rows = events.select("user_id", "product_id", "session_id", F.unix_micros("timestamp").alias("at"), hour_of(F.col("timestamp")).alias("hour"))
    within = Window.partitionBy("user_id", "hour").orderBy("at")
    opens = (F.col("at") - F.lag("at").over(within) > gap).cast("int")
    rows = rows.withColumn("opens", F.coalesce(opens, F.lit(0)))
    rows = rows.withColumn("piece", F.sum("opens").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    seen = rows.groupBy("user_id", "hour", "piece", "product_id", "session_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))

    pieces = seen.groupBy("user_id", "hour", "piece").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    along = Window.partitionBy("user_id").orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(along) > gap, F.lit(True))
    pieces = pieces.withColumn("start", F.when(starts, F.col("first")))
    pieces = pieces.select(F.col("user_id").alias("_user"), F.col("hour").alias("_hour"), F.col("piece").alias("_piece"),
                           F.last("start", ignorenulls=True).over(along).alias("start"))
    same = F.col("user_id").eqNullSafe(F.col("_user")) & (F.col("hour") == F.col("_hour")) & (F.col("piece") == F.col("_piece"))
    return seen.join(pieces, same).groupBy("user_id", "start").agg(
        F.timestamp_micros(F.min("first")).alias("visit_start"), F.timestamp_micros(F.max("last")).alias("visit_end"),
        F.sum("n").alias("events"), F.count_distinct("product_id").alias("products"), F.count_distinct("session_id").alias("sessions"),
    ).drop("start")


def related_products(events: DataFrame, top: int = 10, blocks: int = 64) -> DataFrame:
    """For each product, the ``top`` others viewed in the most visits with it: ``product_id``, ``related_id``, ``visits`` and ``rank``.

    Products viewed together are counted in blocks: a visit's products are dealt to the blocks that it
    touches, and each block pairs its own with all of the visit's. A visit to very many products is so
    spread over ``blocks`` tasks, and no visit is cut short.
    """
    views = events.filter((F.col("event_type") == "product_view") & F.col("product_id").isNotNull() & F.col("session_id").isNotNull())
    views = views.select("session_id", "product_id").distinct().withColumn("block", F.pmod(F.hash("product_id"), F.lit(blocks)))
    touched = views.select("session_id", "block").distinct()
    others = views.select("session_id", F.col("product_id").alias("related_id")).join(touched, "session_id")
    pairs = views.join(others, ["session_id", "block"]).filter("product_id < related_id")
    counted = pairs.groupBy("product_id", "related_id").agg(F.count(F.lit(1)).alias("visits"))
    both = F.explode(F.array(F.struct("product_id", "related_id"), F.struct(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id"))))
    most = Window.partitionBy("product_id").orderBy(F.desc("visits"), "related_id")
    ranked = counted.select(both.alias("pair"), "visits").select("pair.*", "visits").withColumn("rank", F.row_number().over(most))
    return ranked.filter(F.col("rank") <= top)


def attribute_orders(events: DataFrame) -> DataFrame:
    """Each paid order with the referrer of the last product view before its payment in the same session.

    Columns: ``order_id``, ``session_id``, ``paid_at``, ``amount`` and ``referrer``. An order counts once, by its earliest
    ``payment_success`` row. Of views at the same time, the least referrer counts. An order without such a view, or
    without a session, has none.
    """
    paid = events.filter((F.col("event_type") == "payment_success") & F.col("order_id").isNotNull())
    earliest = F.min(F.struct("timestamp", "event_id", "session_id", "amount")).alias("paid")
    orders = paid.groupBy("order_id").agg(earliest).select("order_id", "paid.session_id", F.col("paid.timestamp").alias("paid_at"), "paid.amount")
    views = events.filter((F.col("event_type") == "product_view") & F.col("referrer").isNotNull() & F.col("session_id").isNotNull())
    views = views.select("session_id", F.col("timestamp").alias("time"), "referrer").distinct()

    known = orders.filter("session_id is not null")
    line = views.unionByName(known.select("session_id", F.col("paid_at").alias("time"), "order_id"), allowMissingColumns=True)
    line = line.withColumn("hour", hour_of(F.col("time")))
    # Views come before payments of the same time, and of equal ones the least referrer comes last.
    within = Window.partitionBy("session_id", "hour").orderBy("time", F.col("order_id").isNotNull(), F.desc("referrer"))
    placed = line.withColumn("here", F.last("referrer", ignorenulls=True).over(within)).filter("order_id is not null").select("order_id", "session_id", "hour", "here")
    newest = F.min(F.when(F.col("referrer").isNotNull(), F.struct((-F.unix_micros("time")).alias("age"), "referrer")))
    hours = line.groupBy("session_id", "hour").agg(newest["referrer"].alias("last"))
    earlier = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("session_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = placed.join(hours, ["session_id", "hour"]).select("order_id", F.coalesce("here", "before").alias("referrer"))
    return orders.join(found, "order_id", "left")


def _exact_sum(value: Column) -> Column:
    """A sum of doubles that does not depend on their order, but for values of 10**15 or more."""
    small = F.abs(value) < 1e15
    cents = F.sum(F.when(small, value).cast("decimal(28,10)")).cast("double")
    large = F.sum(F.when(~small, value))
    return F.when(cents.isNotNull() | large.isNotNull(), F.coalesce(cents, F.lit(0.0)) + F.coalesce(large, F.lit(0.0)))


def reconcile_carts(events: DataFrame) -> DataFrame:
    """Each cart from its items through checkout to payment, and whether the amounts agree.

    Columns: ``cart_id``, ``items_value``, ``checkout_value``, ``paid_value``, ``failures``, ``status`` (paid, failed, checked_out or
    open) and ``agrees``. Rows that are equal in all columns count once; values that are null or NaN are left out.
    """
    rows = events.filter("cart_id is not null").distinct()

    def of(kind: str, value: Column) -> Column:
        return F.when((F.col("event_type") == kind) & ~F.isnan(value), value)

    def has(kind: str) -> Column:
        return F.max(F.col("event_type") == kind)

    carts = rows.groupBy("cart_id").agg(
        _exact_sum(of("add_to_cart", F.col("quantity") * F.col("price"))).alias("items_value"),
        F.max(of("checkout", F.col("total_value"))).alias("checkout_value"),
        _exact_sum(of("payment_success", F.col("amount"))).alias("paid_value"),
        F.count(F.when(F.col("event_type") == "payment_failure", 1)).alias("failures"),
        F.when(has("payment_success"), "paid").when(has("payment_failure"), "failed").when(has("checkout"), "checked_out").otherwise("open").alias("status"))
    values = ("items_value", "checkout_value", "paid_value")
    return carts.withColumn("agrees", F.coalesce(F.greatest(*values) - F.least(*values) < 0.005, F.lit(True)))
