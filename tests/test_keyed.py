"""General keyed, positional and layout operators on small rows built here,
with the values the operators are expected to give."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skein.functions import scalar as S
from skein.operators import keyed as K
from skein.operators import relational as R


@pytest.fixture()
def pairs(spark):
    return spark.createDataFrame([(1, "GOV", 0), (1, "EDU", 1), (2, "COM", 2), (2, "USA", 3)],
                                 "k int, v string, pos long")


def test_keyed_aggregates(spark, pairs):
    assert {tuple(r) for r in K.count_by_key(pairs, ["k"]).collect()} == {(1, 2), (2, 2)}
    assert {r.k: r.v for r in K.last_by_key(pairs, ["k"], "v", "pos").collect()} == \
        {1: "EDU", 2: "USA"}
    assert {r.k: r["values"] for r in K.combine_by_key(pairs, ["k"], "v", "pos").collect()} == \
        {1: ["EDU", "GOV"], 2: ["USA", "COM"]}
    three = pairs.filter(F.col("pos") < 3)
    assert {r.k: r.value for r in K.concat_by_key(three, ["k"], "v", "pos").collect()} == \
        {1: "GOVEDU", 2: "COM"}
    cg = {r.k: (r.left_values, r.right_values) for r in K.cogroup(pairs, pairs, ["k"], "v", "pos")
          .collect()}
    assert cg[1] == (["GOV", "EDU"], ["GOV", "EDU"])
    lone = K.cogroup(pairs, pairs.filter(F.col("k") == 1), ["k"], "v", "pos")
    assert {r.k: r.right_values for r in lone.collect()}[2] == []


def test_sums_and_stats(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9, 4, 2, 0, 5, 1])], "i int, x int")
    assert K.sum_total(df, "x").first()[0] == 21
    assert K.sum_total(df.limit(0), "x").first()[0] == 0
    assert [r.x for r in K.bottom_k(df, "x", 3, "i").collect()] == [0, 1, 2]
    assert [r.x for r in K.top_k(df, "x", 3, "i").collect()] == [9, 5, 4]
    shards = spark.createDataFrame([(0, 1), (0, 2), (1, 3), (1, 4)], "s int, x int")
    assert math.isclose(K.two_level_aggregate(shards, "s", "x").first()[0], math.log(3) + math.log(7))
    mm = K.min_max_row(spark.createDataFrame([(1, "USA"), (2, "BUS")], "y int, a string"),
                       ["y", "a"]).first()
    assert tuple(mm["min"]) == (1, "USA") and tuple(mm["max"]) == (2, "BUS")
    geo = spark.createDataFrame([(43.4108,), (34.0522,)], "x double")
    assert math.isclose(K.stdev_variance(geo, "x").first()[0], 4.6793, abs_tol=1e-4)


def test_histogram_fixture(spark):
    vals = [1.1, 1.2, 1.3, 2.0, 2.1, 7.4, 7.5, 7.6, 8.8, 9.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = R.equal_width_histogram(df, "x", 5, "count").orderBy("bucket").collect()
    assert [r["count"] for r in rows] == [5, 0, 0, 1, 4]
    assert [round(r.lo, 2) for r in rows] + [rows[-1].hi] == [1.1, 2.68, 4.26, 5.84, 7.42, 9.0]


def test_joins_sets_and_positions(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k int, l string")
    right = spark.createDataFrame([(1, "x")], "k int, r string")
    assert {r.k: r.r for r in K.join_left(left, right, ["k"]).collect()} == {1: "x", 2: None}
    assert [r.k for r in K.join_anti(left, right, ["k"]).collect()] == [2]
    assert K.join_copartitioned(left, right, ["k"], 4).count() == 1
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(2, "x"), (9, None)], "k int, v string")
    assert sorted(tuple(r) for r in K.subtract_rows(a, b).collect()) == \
        [(1, None), (1, None), (3, "y")]
    za = spark.createDataFrame([(10, "UNITED STATES"), (20, "x")], "o long, v string")
    zb = spark.createDataFrame([(5, ""), (6, "y"), (7, "z")], "o long, v string")
    z = K.zip_by_position(za.withColumnRenamed("v", "a"), zb.withColumnRenamed("v", "b"),
                          "o", "o").orderBy("position").collect()
    assert [(r.a, r.b) for r in z] == [("UNITED STATES", ""), ("x", "y")]
    g1 = spark.createDataFrame([(1, 0, "p"), (1, 1, "q")], "g int, o int, v string")
    g2 = spark.createDataFrame([(1, 0, "r")], "g int, o int, v string")
    assert [r.pair for r in K.zip_within_group(g1, g2, "g", "o", "v").collect()] == ["(p, r)"]


def test_last_per_shard_and_layout(spark):
    words = [(0, i, w) for i, w in enumerate(["Hello", "how", "are", "you"])] + \
            [(1, i, w) for i, w in enumerate(["doing", "I", "am", "fine"])]
    df = spark.createDataFrame(words, "s int, o int, w string")
    assert {r.s: r.w for r in K.last_per_shard(df, "s", "o").collect()} == {0: "you", 1: "fine"}
    assert K.resize_partitions(df, 2, False).rdd.getNumPartitions() <= 2
    assert K.resize_partitions(df, 3, True).rdd.getNumPartitions() == 3
    assert sum(r.rows for r in K.shard_profile(df).collect()) == 8
    ranked = K.sort_rows(df, [F.col("w")]).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 9))
    assert [r.w for r in ranked] == sorted(w for _, _, w in words)


def test_difference_round_trip(spark):
    rows = [(1, d, float(v)) for d, v in enumerate([98765.43, 98789.03, 5.0, 7.5, 1.0])]
    df = spark.createDataFrame(rows, "s int, d int, y double")
    diff = K.difference(df, ["s"], "d", "y")
    back = K.undifference(diff, ["s"], "d", "diff").orderBy("d").collect()
    assert all(math.isclose(r.level, r.y, abs_tol=1e-5) for r in back)
    d2 = K.difference(df, ["s"], "d", "y", lag=2)
    back2 = K.undifference(d2, ["s"], "d", "diff", lag=2).collect()
    assert all(math.isclose(r.level, r.y, abs_tol=1e-5) for r in back2)
    nan = spark.createDataFrame([(1, 0, 1.0), (1, 1, float("nan")), (1, 2, 2.0)],
                                "s int, d int, diff double")
    assert [r.level for r in K.undifference(nan, ["s"], "d", "diff").orderBy("d").collect()] == \
        [1.0, 0.0, 2.0]


def test_scalar_functions(spark):
    df = spark.createDataFrame([("tulips here", " ", "5", None, "abc")],
                               "t string, b string, n string, z string, h string")
    r = df.select(S.contains_term("t", "tulips").alias("c"), S.blank_to_zero("b").alias("b"),
                  S.digits_or_zero("n").alias("n"), S.digits_or_zero(F.lit("-5")).alias("neg"),
                  S.fill_null("z", "x").alias("z"), S.sha256_hex("h").alias("h"),
                  S.array_item(F.array(F.lit(1), F.lit(2)), 1).alias("a")).first()
    assert (r.c, r.b, r.n, r.neg, r.z, r.a) == (True, 0.0, 5, 0, "x", 2)
    assert r.h == "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    d = spark.createDataFrame([("2013-03-12",)], "d string").select(F.to_date("d").alias("d"))
    assert d.select(S.series_id(F.lit(1), F.lit(1), "d")).first()[0] == "1_1_2013-03-12"


def test_graph_helpers(spark):
    from skein.operators import graph as G
    rows = [("s", "http://x/wrote", "KingLear", "iri", None, None),
            ("a", "http://x/married", "s", "iri", None, None)]
    g = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in G.COLUMNS))
    both = G.match_union(g, [[("?p", "http://x/married", "?q")], [("?q", "http://x/married", "?p")]],
                         [("?p", "http://x/wrote", "?w")], ["p", "q", "w"])
    assert [tuple(r) for r in both.collect()] == [("s", "a", "KingLear")]
    assert G.graph_merge(g, g).count() == 2
    onto = G.schema_to_ontology(spark.createDataFrame([(1, "x")], "k long, v string"),
                                "http://d/", "Row", {"v": "Item"}, {"v": ["x", "y"]})
    k, v, own = "http://d/k", "http://d/v", "http://d/v_values"
    resources = [("http://d/Row", G.RDF_TYPE, G.OWL + "Class"),
                 *[(c, G.RDF_TYPE, G.OWL + "DatatypeProperty") for c in (k, v)],
                 *[(c, G.DOMAIN, "http://d/Row") for c in (k, v)], (k, G.RANGE, G.XSD + "long"), (v, G.RANGE, own),
                 (own, G.RDF_TYPE, G.RDFS + "Datatype"), (own, G.OWL + "oneOf", "_:v_0"), ("_:v_0", G.RDF_REST, "_:v_1"),
                 ("_:v_1", G.RDF_REST, G.RDF + "nil"), (v, G.RDFS + "member", "http://d/Item")]
    want = [(*t, "bnode" if t[2].startswith("_:") else "iri", None, None) for t in resources]
    want += [(f"_:v_{i}", G.RDF_FIRST, x, "literal", G.XSD + "string", None) for i, x in enumerate("xy")]
    assert sorted(map(str, (tuple(r) for r in onto.collect()))) == sorted(map(str, want))


def test_dense_index_across_blocks(spark):
    # Gaps in the order column and groups spanning several blocks.
    rows = [("a", n) for n in (1, 2, 5, 9, 10, 11, 30)] + [("b", n) for n in (3, 4, 100)]
    df = spark.createDataFrame(rows, "g string, n long")
    per_group = R.dense_index(df, "n", ["g"], "i", block_size=3)
    got = sorted((r.g, r.n, r.i) for r in per_group.collect())
    want = sorted([("a", n, i) for i, n in enumerate((1, 2, 5, 9, 10, 11, 30))]
                  + [("b", n, i) for i, n in enumerate((3, 4, 100))])
    assert got == want
    overall = sorted((r.n, r.i) for r in R.dense_index(df, "n", [], "i", block_size=4).collect())
    assert [i for _, i in overall] == list(range(10))
    assert [n for n, _ in overall] == sorted(n for _, n in rows)


def test_dense_index_with_prefix(spark):
    rows = [("f2", 1), ("f1", 7), ("f1", 2), ("f2", 9), ("f3", 4)]
    df = spark.createDataFrame(rows, "f string, n long")
    got = sorted((r.i, r.f, r.n) for r in R.dense_index(df, "n", prefix=["f"], index_col="i",
                                                         block_size=2).collect())
    assert got == [(i, f, n) for i, (f, n) in enumerate(sorted(rows))]


def test_projection_and_layout_helpers(spark, tmp_path):
    df = spark.createDataFrame([(["1", "2025", "x", "USA"],)], "f array<string>")
    picked = K.project_fields(df, "f", {"id": (0, "bigint"), "year": (1, "int"), "actor": (3, "string")})
    assert tuple(picked.first()) == (1, 2025, "USA")
    kv = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    assert K.keys_values(kv, "k", "v", "keys").count() == 2
    assert [tuple(r) for r in K.keys_values(kv, "k", "v", "swap").limit(1).collect()] == [("a", 1)]
    waves = spark.createDataFrame([(7.0,), (6.0,), (None,)], "h double")
    labels = [r[0] for r in waves.select(K.threshold_label(F.col("h"), 6, "radical", "bummer"))
              .collect()]
    assert labels == ["radical", "bummer", "bummer"]
    spaced = spark.createDataFrame([(1,)], "`total price` int")
    assert K.normalize_columns(spaced).columns == ["total_price"]
    ranged = K.cluster_by_range(spark.range(100).withColumnRenamed("id", "k"), ["k"], 4)
    bounds = ranged.groupBy(F.spark_partition_id().alias("p")).agg(F.min("k"), F.max("k")).collect()
    assert len(bounds) == 4
    seen = []

    class Writer:
        def __call__(self, row):
            seen.append(row)

        def close(self):
            (tmp_path / f"closed-{id(self)}").write_text("1")

    K.foreach_sink(spark.range(5).coalesce(1), Writer)
    assert len(list(tmp_path.glob("closed-*"))) == 1
    kept = K.materialize(spark.range(3), "checkpoint")
    assert kept.count() == 3


def test_copartitioned_join_needs_no_extra_exchange(spark):
    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.range(50).withColumnRenamed("id", "k")
    plan = K.join_copartitioned(left, right, ["k"], 8)._jdf.queryExecution().executedPlan() \
        .toString()
    assert plan.count("Exchange hashpartitioning") == 2
