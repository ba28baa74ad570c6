"""Large and awkward inputs: many tied rows to rank, very long literals, writes with an
older stamp, and request bodies with values of the wrong type."""

from pyspark.sql import functions as F

from skein.operators.keyed import sort_rows
from skein.operators.orders import price_lookup
from skein.session import work_path
from skein.sources.keyed import read_keyed, upsert
from skein.sources.ntriples import STATEMENT_RE


def test_ranking_keeps_every_tied_row(spark):
    rows = spark.range(400_000).select("id", (F.col("id") % 7).alias("key"), F.repeat(F.lit("x"), 60).alias("pad"))
    ranked = sort_rows(rows.repartition(13), [F.col("key")])
    found = ranked.agg(F.count("*"), F.countDistinct("id"), F.min("rank"), F.max("rank"),
                       F.countDistinct("rank")).first()
    assert tuple(found) == (400_000, 400_000, 1, 400_000, 400_000)
    spans = ranked.groupBy("key").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi")).orderBy("key").collect()
    assert all(a["hi"] + 1 == b["lo"] for a, b in zip(spans, spans[1:]))


def test_a_literal_of_a_million_characters_matches(spark):
    text = F.concat(F.lit('<http://a.example/s> <http://a.example/p> "'), F.repeat(F.lit('é\\"x'), 250_000), F.lit('" .'))
    row = spark.range(1).select(F.length(F.regexp_extract(text, STATEMENT_RE, 6)).alias("n")).first()
    assert row["n"] == 1_000_000


def test_a_later_write_replaces_a_key_whatever_its_stamp(spark):
    table = work_path(spark, "keyed")
    schema = "k string, v string, last_updated bigint"
    upsert(spark, table, spark.createDataFrame([("a", "first", 9), ("b", "stays", 9)], schema), ["k"])
    upsert(spark, table, spark.createDataFrame([("a", "second", 1)], schema), ["k"])
    assert {r["k"]: r["v"] for r in read_keyed(spark, table).collect()} == {"a": "second", "b": "stays"}


def test_a_write_touches_only_the_buckets_of_its_keys(spark, tmp_path):
    table = str(tmp_path / "keyed")
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit("old").alias("v"), F.lit(1).alias("last_updated"))
    upsert(spark, table, rows, ["k"], buckets=8)
    few = [(3, "new", 2), (3, "late", 3), (None, "none", 1), (900, "more", 1)]
    upsert(spark, table, spark.createDataFrame(few, "k bigint, v string, last_updated int"), ["k"])
    got = {r.k: r.v for r in read_keyed(spark, table).collect()}
    assert got == {i: "old" for i in range(500)} | {3: "late", None: "none", 900: "more"}
    assert len(list((tmp_path / "keyed/rows/v000001").glob("key_bucket=*"))) == 8
    assert 1 <= len(list((tmp_path / "keyed/rows/v000002").glob("key_bucket=*"))) <= 3


def test_keyed_tables_may_be_empty_and_broken_writes_do_not_count(spark, tmp_path):
    table, schema = str(tmp_path / "keyed"), "k string, last_updated int, `a b` array<string>"
    assert read_keyed(spark, table) is None
    none = upsert(spark, table, spark.createDataFrame([], schema), ["k"])
    assert none.count() == 0 and none.columns == ["k", "last_updated", "a b"]
    upsert(spark, table, spark.createDataFrame([("x", 1, ["y"])], schema), ["k"])
    # A version without its mark of completion, as a lost driver leaves it.
    (tmp_path / "keyed/versions/v000003").mkdir()
    assert [tuple(r) for r in read_keyed(spark, table).collect()] == [("x", 1, ["y"])]
    upsert(spark, table, spark.createDataFrame([("z", 1, None)], schema), ["k"])
    assert sorted(r.k for r in read_keyed(spark, table).collect()) == ["x", "z"]


def test_item_names_must_be_text(spark):
    bodies = ['{"foodItem": 5}', '{"foodItem": "5"}', '{"foodItem": null}', '{"foodItem": "tea"}', "[1]", "tea", None]
    menu = spark.createDataFrame([("tea", 3)], "food_item string, price bigint")
    requests = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")
    got = {r["id"]: (r["outcome"], r["price"]) for r in price_lookup(requests, menu).collect()}
    bad = ("bad_request", None)
    assert [got[i] for i in range(7)] == [bad, ("unknown_item", None), bad, ("price", 3), bad, bad, bad]
