"""Order analytics and detector scoring against checking SQL, plus the
batch detector and JSON price lookup on rows built here."""

from __future__ import annotations

import struct

import pytest

from skein.operators import images as I
from skein.operators import orders as O
from skein.plans import faces as FP
from skein.plans import orders as OP
from tests.oracle import assert_same

CASES = [
    (OP.user_order_listing, OP.USER_ORDER_LISTING_SQL),
    (OP.order_totals, OP.ORDER_TOTALS_SQL),
    (OP.validate_order_rows, OP.VALIDATE_ORDER_ROWS_SQL),
    (OP.order_match_counts, OP.ORDER_MATCH_COUNTS_SQL),
    (FP.compare_face_detectors, FP.COMPARE_FACE_DETECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_checking_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_basket_total(spark):
    lines = spark.createDataFrame(
        [(1, 7, "u", "a", 2, 2), (2, 7, "u", "b", 4, 0), (3, 7, "u", "c", 1, 9),
         (4, 7, "u", "d", 3, 3), (5, 8, "u", "a", 2, None)],
        "id long, food_order_id long, user_id string, food_item string, price long, quantity long")
    got = {r.food_order_id: (r.lines, r.counted, r.total)
           for r in O.order_totals(lines).collect()}
    assert got == {7: (4, 4, 22), 8: (1, 0, 0)}


def test_price_lookup(spark):
    menu = spark.createDataFrame([(1, "Fries", 2), (2, "Cola", 1)],
                                 "id long, food_item string, price long")
    # Made-up request bodies for the test, some deliberately broken.
    reqs = spark.createDataFrame(
        [(1, '{"foodItem": "Fries"}'), (2, '{"foodItem": "Pizza"}'), (3, "not json"),
         (4, '{"other": 1}'), (5, None)], "rid int, body string")
    got = {r.rid: (r.outcome, r.price) for r in O.price_lookup(reqs, menu).collect()}
    assert got == {1: ("price", 2), 2: ("unknown_item", None), 3: ("bad_request", None),
                   4: ("bad_request", None), 5: ("bad_request", None)}


def _marks(n: int) -> bytes:
    return struct.pack("I", n)


def test_count_objects_with_stub_detector(spark):
    images = spark.createDataFrame([("a", _marks(3)), ("b", _marks(0)), ("c", b"x")],
                                   "path string, content binary")

    def factory():
        return lambda data: struct.unpack("I", data)[0]

    got = {r.path: r.found_count for r in I.count_objects(images, factory).collect()}
    assert got == {"a": 3, "b": 0, "c": None}


def test_count_error_value(spark):
    truth = spark.createDataFrame([("a", 1), ("b", 3), ("c", 0)], "path string, true_count int")
    found = spark.createDataFrame([("a", "m", 1), ("b", "m", 1), ("c", "m", 0)],
                                  "path string, model string, found_count int")
    row = I.count_error(truth, found).first()
    assert row.images == 3 and abs(row.mean_error - (0 + 0.5 + 0) / 3) < 1e-12


def test_orders_are_placed_or_rejected_whole(spark):
    from skein.plans.orders import place_orders
    from skein.session import work_path
    forms = spark.createDataFrame([(1, "u", {1: 2, 2: 0}), (2, "v", {1: 1, 2: -1}), (3, "w", {1: None})],
                                  "food_order_id bigint, user_id string, quantities map<bigint, bigint>")
    menu = spark.createDataFrame([(1, "soup", 5), (2, "tea", 2)], "id bigint, food_item string, price bigint")
    table = work_path(spark, "placed")
    want = [(1, 1, "u", "soup", 5, 2), (1, 2, "u", "tea", 2, 0)]
    assert sorted(map(tuple, place_orders(forms, menu, table).collect())) == want
    place_orders(forms.filter("food_order_id = 1"), menu, table)
    assert sorted(map(tuple, spark.read.parquet(f"{table}/orders").collect())) == sorted(want * 2)
    rejects = spark.read.parquet(f"{table}/rejects").collect()
    assert sorted(map(tuple, rejects)) == [(2, "quantity of item 2", "negative"), (3, "quantity of item 1", "missing")]
