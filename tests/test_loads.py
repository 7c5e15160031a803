import datetime as dt
import hashlib
from decimal import Decimal as D

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwise.operators import ingest
from stockwise.operators.ids import assign_ids
from stockwise.schemas import schema_of

NOW = dt.datetime(2025, 6, 15, 9, 30, 0)


def _product_feed(spark, rows):
    full = [
        (seq, sku, "name" if name is None else name, None, None, None, None, None, None, None, None, None, bc)
        for seq, sku, bc, name in rows
    ]
    return spark.createDataFrame(full, schema_of("product_feed"))


def _stored_products(spark, rows):
    full = [(i, sku, "n", None, None, None, None, None, None, None, None, None, bc, None, None) for i, sku, bc in rows]
    return spark.createDataFrame(full, schema_of("products"))


def sequential(stored_keys, rows, reasons):
    """Insert rows one at a time in seq order: the behaviour to match."""
    taken = [set(k for k in col if k is not None) for col in stored_keys]
    out = {}
    for seq, *keys in sorted(rows):
        why = None
        for i, k in enumerate(keys):
            if k is not None and k in taken[i]:
                why = reasons[i]
                break
        if why is None:
            for i, k in enumerate(keys):
                if k is not None:
                    taken[i].add(k)
        out[seq] = why
    return out


def test_two_unique_keys_behave_like_sequential_inserts(spark):
    stored = _stored_products(spark, [(1, "E", "e")])
    feed = _product_feed(spark, [
        (1, "A", "x", None), (2, "B", "x", None), (3, "B", "y", None), (4, "E", "z", None),
        (5, "C", None, None), (6, "D", None, None),
    ])
    outcome = {r.seq: (r.id, r.reject_reason) for r in ingest.product_outcome(stored, feed).collect()}
    assert outcome == {
        1: (2, None), 2: (None, "duplicate_barcode"), 3: (3, None), 4: (None, "duplicate_sku"),
        5: (4, None), 6: (5, None),
    }


def test_missing_sku_is_a_rule_not_a_duplicate(spark):
    stored = _stored_products(spark, [(1, "E", "e")])
    feed = _product_feed(spark, [(7, None, "w", None), (8, "F", "w", None)])
    outcome = {r.seq: (r.id, r.reject_reason) for r in ingest.product_outcome(stored, feed).collect()}
    assert outcome == {7: (None, "missing_sku"), 8: (2, None)}


keys = st.sampled_from(["a", "b", "c", "d", None])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, keys), min_size=1, max_size=14), st.lists(st.tuples(keys, keys), max_size=3))
def test_rounds_equal_a_sequential_loop(spark, feed_keys, stored_keys):
    rows = [(i * 3 + 1, sku, bc) for i, (sku, bc) in enumerate(feed_keys)]
    stored_rows = [(i + 1, s, b) for i, (s, b) in enumerate(stored_keys) if s is not None]
    stored_sku = {s for _, s, _ in stored_rows}
    stored_bc = set()
    clean = []
    for i, s, b in stored_rows:
        if b in stored_bc:
            b = None
        stored_bc.add(b)
        clean.append((i, s, b))
    stored_rows = clean
    feed = spark.createDataFrame(rows, "seq bigint, sku string, barcode string")
    stored = spark.createDataFrame([(s, b) for _, s, b in stored_rows] or [], "sku string, barcode string")
    got = {
        r.seq: r.reject_reason
        for r in ingest.reject_duplicate_keys(stored, feed, ["sku", "barcode"], ["duplicate_sku", "duplicate_barcode"]).collect()
    }
    want = sequential(
        [[s for _, s, _ in stored_rows] or [], [b for _, _, b in stored_rows]],
        rows,
        ["duplicate_sku", "duplicate_barcode"],
    )
    assert stored_sku is not None
    assert got == want


def test_single_key_first_row_wins_and_nulls_never_collide(spark):
    stored = spark.createDataFrame([("B1",)], "batch_number string")
    feed = spark.createDataFrame(
        [(1, "B2"), (2, "B2"), (3, "B1"), (4, None), (5, None), (6, "b2")], "seq bigint, batch_number string"
    )
    got = {
        r.seq: r.reject_reason
        for r in ingest.reject_duplicate_keys(stored, feed, ["batch_number"], ["duplicate_batch_number"]).collect()
    }
    assert got == {1: None, 2: "duplicate_batch_number", 3: "duplicate_batch_number", 4: None, 5: None, 6: None}


def _batch_feed(spark, rows):
    full = [
        (seq, 1, number, qty, expiry, made, D(cost) if cost is not None else None, None, None, None, None)
        for seq, number, qty, expiry, made, cost in rows
    ]
    return spark.createDataFrame(full, schema_of("batch_feed"))


def test_batch_load_rules_dates_and_ids(spark):
    stored = spark.createDataFrame(
        [(10, 1, "S1", 5, 5, None, None, None, None, None, None, "active", None)], schema_of("inventory_batches")
    )
    # made-up receipt rows for this test, several with deliberately malformed dates
    feed = _batch_feed(spark, [
        (1, "N1", 5, "2026-01-31", None, "1.00"),
        (2, None, 5, None, None, "1.00"),
        (3, "N2", 0, None, None, "1.00"),
        (4, "N3", 5, None, None, "-1.00"),
        (5, "N4", 5, "2026-02-30", None, "1.00"),
        (6, "N5", 5, "2026-01-31 00:00:00", None, "1.00"),
        (7, "N6", 5, "31/01/2026", None, "1.00"),
        (8, "N7", 5, "", None, "1.00"),
        (9, "S1", 5, None, None, "1.00"),
        (10, "N1", 5, None, None, "1.00"),
        (11, "N8", None, None, "2025-01-01", None),
        (12, "N9", 5, None, "2025-1-1", "1.00"),
    ])
    outcome, accepted = ingest.load_batches(stored, feed, NOW)
    got = {r.seq: (r.id, r.reject_reason, r.expiry_date) for r in outcome.collect()}
    assert got == {
        1: (11, None, dt.date(2026, 1, 31)),
        2: (None, "missing_batch_number", None),
        3: (None, "bad_quantity", None),
        4: (None, "negative_cost", None),
        5: (None, "bad_date", None),
        6: (None, "bad_date", None),
        7: (None, "bad_date", None),
        8: (None, "bad_date", None),
        9: (None, "duplicate_batch_number", None),
        10: (None, "duplicate_batch_number", None),
        11: (12, None, None),
        12: (None, "bad_date", None),
    }
    rows = {r.id: r for r in accepted.collect()}
    assert rows[11].status == "active" and rows[11].quantity_remaining == 5
    assert rows[11].received_date == NOW


def test_conform_flags_the_first_failing_date_column(spark):
    # made-up receipt rows with deliberately malformed date text
    feed = _batch_feed(spark, [(1, "A", 1, "x", "y", "1"), (2, "B", 1, None, "2025-13-01", "1"), (3, "C", 1, "2025-01-02", None, "1")])
    got = {r.seq: (r.expiry_date, r.cast_error, r.status) for r in ingest.conform_batch_feed(feed).collect()}
    assert got == {
        1: (None, "expiry_date", "active"),
        2: (None, "manufacturing_date", "active"),
        3: (dt.date(2025, 1, 2), None, "active"),
    }


def test_account_load_digests_and_rejects(spark):
    # made-up sign-up rows and secrets for this test
    stored = spark.createDataFrame([(5, "ana", "x" * 64, "nurse", None)], schema_of("users"))
    feed = spark.createDataFrame(
        [
            (1, "bo", "s3cret", "doctor", None),
            (2, "ana", "pw", "nurse", None),
            (3, "", "pw", "nurse", None),
            (4, " ", "pw", "nurse", None),
            (5, "cy", "", "nurse", None),
            (6, "di", "pw", "Nurse", None),
            (7, "bo", "pw", "doctor", None),
            (8, "ed", "pw", None, NOW - dt.timedelta(days=1)),
        ],
        schema_of("account_feed"),
    )
    outcome = {r.seq: r for r in ingest.account_outcome(stored, feed, NOW).collect()}
    assert outcome[1].id == 6 and outcome[1].password == hashlib.sha256(b"s3cret").hexdigest()
    assert outcome[1].created_at == NOW
    assert outcome[2].reject_reason == "duplicate_username" and outcome[2].password is None
    assert outcome[3].reject_reason == "missing_username"
    assert outcome[4].id == 7
    assert outcome[5].reject_reason == "missing_password"
    assert outcome[6].reject_reason == "bad_role"
    assert outcome[7].reject_reason == "duplicate_username"
    assert outcome[8].reject_reason == "bad_role"


def test_supplier_rules_let_nulls_pass(spark):
    rows = [
        (1, None, 1, "1"), (2, "A", -1, "1"), (3, "B", 1, "-1"), (4, "C", None, None), (5, "C", 0, "0"),
    ]
    df = spark.createDataFrame(rows, "seq bigint, name string, lead_time_days bigint, credit_limit string").selectExpr(
        "seq", "name", "lead_time_days", "cast(credit_limit as decimal(18,4)) credit_limit"
    )
    got = {r.seq: r.reason for r in ingest.validate_rows(df, "seq", ingest.supplier_rules()).collect()}
    assert got == {1: "missing_name", 2: "negative_lead_time", 3: "negative_credit_limit", 4: None, 5: None}


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ids_are_dense_and_follow_seq_whatever_the_partitioning(spark, parts):
    df = spark.range(0, 500).selectExpr("id * 7 + 3 as seq").repartition(parts)
    got = assign_ids(df, ["seq"], 41).orderBy("seq").collect()
    assert [r.id for r in got] == list(range(41, 541))


def test_conform_table_casts_defaults_and_flags(spark):
    # made-up raw rows, one with text that does not cast, for this test
    raw = spark.createDataFrame(
        [(1, "7", "B1", "2026-01-01", None), (2, "x", "B2", "2026-02-30", "closed")],
        "seq bigint, product_id string, batch_number string, expiry_date string, status string",
    )
    rows = {r.seq: r for r in ingest.conform_table(raw, "inventory_batches", NOW).collect()}
    assert rows[1].product_id == 7 and rows[1].expiry_date == dt.date(2026, 1, 1)
    assert rows[1].status is None and rows[1].received_date == NOW and rows[1].cast_error is None
    assert rows[2].product_id is None and rows[2].cast_error == "product_id"
    assert rows[2].status == "closed" and rows[2].quantity_remaining is None


def test_first_wins_with_one_key_holding_a_third_of_the_feed(spark):
    import random

    rng = random.Random(5)
    rows = []
    for seq in range(1, 1501):
        sku = "HOT" if seq % 3 == 0 else f"S{rng.randrange(600)}"
        barcode = None if rng.random() < 0.3 else f"B{rng.randrange(700)}"
        rows.append((seq, sku, barcode))
    stored_rows = [("S1", "B1"), ("S2", None)]
    feed = spark.createDataFrame(rows, "seq bigint, sku string, barcode string").repartition(7)
    stored = spark.createDataFrame(stored_rows, "sku string, barcode string")
    got = {
        r.seq: r.reject_reason
        for r in ingest.reject_duplicate_keys(stored, feed, ["sku", "barcode"], ["duplicate_sku", "duplicate_barcode"]).collect()
    }
    want = sequential(
        [[s for s, _ in stored_rows], [b for _, b in stored_rows]], rows, ["duplicate_sku", "duplicate_barcode"]
    )
    assert got == want
    assert sum(1 for v in got.values() if v is None) > 100
