"""Values on the wire that look alike but are not: bare and quoted NaN, and names that differ by case."""

from cartflow.operators.evolution import discover_fields, evolved_schema
from cartflow.operators.parse import parse_messages
from cartflow.plans import evolution
from cartflow.schemas import BASE_SCHEMA, TABLE_SCHEMA
from cartflow.sources.dataset import table_location
from helpers import topic, variant


def test_bare_nan_is_a_number_and_quoted_nan_is_not(spark):
    # Made-up payloads.
    payloads = ['{"price": NaN, "cart": {"price": "12"}}', '{"price": "NaN", "amount": NaN}', '{"price": "Infinity", "amount": 2}',
                "{'price': 'NaN'}", '{"price": "1", "price": NaN}', '{"price": NaN, "price": "NaN"}', '{"price": 1.5}']
    got = parse_messages(topic(spark, payloads), BASE_SCHEMA, keep=("offset",)).orderBy("offset").collect()
    assert [(str(r.price), str(r.amount)) for r in got] == [
        ("nan", "None"), ("None", "nan"), ("None", "2.0"), ("None", "None"), ("nan", "None"), ("None", "None"), ("1.5", "None")]


def test_names_that_differ_by_case_share_a_column(spark, scratch):
    events = [variant(coupon="A"), variant(Coupon=1), variant(coupon="B"), variant(gift={"Size": 1, "x": True}), variant(Gift={"size": 2.5})]
    messages = topic(spark, events)
    found = {r.field_name: r.data_type for r in discover_fields(messages, TABLE_SCHEMA, fold_case=True).collect()}
    assert {k: found[k] for k in ("Coupon", "Gift")} == {"Coupon": "STRING", "Gift": "STRUCT<Size: DOUBLE, x: BOOLEAN>"} and "coupon" not in found
    messages.write.parquet(table_location(scratch, "event_messages"))
    report = evolution.evolve_table_schema(spark, scratch).orderBy("position").collect()
    wider = evolved_schema(TABLE_SCHEMA, list(found.items()))
    assert [r.column_name for r in report] == wider.names and {r.column_name: r.data_type for r in report}["Gift"] == found["Gift"]
