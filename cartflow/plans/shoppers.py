"""What shoppers do: visits, related products, orders, carts and payments, each job over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.catalog import run_warehouse
from cartflow.operators import audience, sales, visits
from cartflow.plans.evolution import append_to_event_history
from cartflow.plans.landing import landed_rows
from cartflow.plans.streams import _fresh, _source
from cartflow.schemas import FULL_SCHEMA, FULL_TABLE_SCHEMA
from cartflow.sources.dataset import read_table
from cartflow.streaming.payments import read_payment_counts, start_payment_watch
from cartflow.streaming.pipeline import LandingConfig


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_history", spread_out=False)


def _full_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's landed rows with every field that producers send."""
    return landed_rows(read_table(spark, data_dir, "event_messages"), FULL_SCHEMA, FULL_TABLE_SCHEMA)


def rebuild_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, told apart by pauses of more than 30 minutes."""
    return visits.rebuild_visits(_history(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others most often viewed in the same visits."""
    return visits.related_products(_history(spark, data_dir))


def attribute_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each paid order to the referrer of the last product view before payment."""
    return visits.attribute_orders(_full_events(spark, data_dir))


def reconcile_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each cart to its payment and compare the amounts on the way."""
    return visits.reconcile_carts(_full_events(spark, data_dir))


def watch_payment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment attempts and failures per hour and method over a stream that stops and restarts."""
    wh = run_warehouse(spark, "watch_payment_failures")
    for names in (("event_messages",), ("event_messages", "message_tail")):
        config = _fresh(spark, LandingConfig(source=_source(data_dir, *names), warehouse=wh.root))
        query, out = start_payment_watch(spark, config, wh)
        query.awaitTermination()
    return read_payment_counts(spark, out)


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on each day, and in the week and month up to it, once the topic has landed beside the history."""
    return audience.active_users(append_to_event_history(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users first seen in a week come back in each later one."""
    return audience.user_retention(append_to_event_history(spark, data_dir))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per product and day from paid carts."""
    return sales.product_sales(_full_events(spark, data_dir))


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What shoppers search for, and how often what they found goes into the cart."""
    return sales.search_terms(_full_events(spark, data_dir))
