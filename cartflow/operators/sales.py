"""What is sold and what is searched for. Rows that are equal in all columns count once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.visits import _exact_sum


def product_sales(events: DataFrame) -> DataFrame:
    """Units and revenue of each product by the day its carts were paid: ``sold_date``, ``product_id``, ``carts``, ``units``, ``revenue``.

    A cart is sold once, on the date of its earliest ``payment_success`` row. Items that lack a product, a quantity or a
    price count for nothing. Items are summed for each cart and product before they meet the payments.
    """
    paid = events.filter("event_type = 'payment_success' and cart_id is not null")
    sold = paid.groupBy("cart_id").agg(F.min(F.struct("timestamp", "event_date"))["event_date"].alias("sold_date"))
    items = events.filter("event_type = 'add_to_cart' and cart_id is not null and product_id is not null and quantity is not null")
    items = items.filter(F.col("price").isNotNull() & ~F.isnan("price")).distinct()
    items = items.groupBy("cart_id", "product_id").agg(
        F.sum("quantity").alias("units"), _exact_sum(F.col("quantity") * F.col("price")).alias("revenue"))
    return items.join(sold, "cart_id").groupBy("sold_date", "product_id").agg(
        F.count(F.lit(1)).alias("carts"), F.sum("units").alias("units"), _exact_sum(F.col("revenue")).alias("revenue"))


def search_terms(events: DataFrame) -> DataFrame:
    """What shoppers search for: ``term``, its ``searches``, and how many of them were ``carted``.

    Terms are in lower case with single spaces. A search was carted if the product viewed went into the cart in the
    same session, then or later; the latest such moment of each session and product decides.
    """
    term = F.btrim(F.regexp_replace(F.lower("search_query"), r"\p{IsWhite_Space}+", " "))
    searches = events.filter("event_type = 'product_view' and search_query is not null").distinct()
    searches = searches.select(term.alias("term"), "session_id", "product_id", "timestamp").filter("term != ''")
    carts = events.filter("event_type = 'add_to_cart' and session_id is not null and product_id is not null")
    carts = carts.groupBy("session_id", "product_id").agg(F.max("timestamp").alias("last_carted"))
    return searches.join(carts, ["session_id", "product_id"], "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("searches"), F.count(F.when(F.col("last_carted") >= F.col("timestamp"), 1)).alias("carted"))
