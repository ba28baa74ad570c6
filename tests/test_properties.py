"""Property tests: operators agree with plain Python on random small tables,
whatever the number of partitions."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skein.operators import keyed as K
from skein.operators import relational as R

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
codes = st.sampled_from(["", "USA", "GOV", "usa", "EDU "])
pairs = st.lists(st.tuples(codes, st.sampled_from(["010", "02", "1"])), max_size=25)


@SETTINGS
@given(a=pairs, b=pairs, parts=st.integers(1, 5))
def test_bag_set_operations(spark, a, b, parts):
    schema = "code string, ev string"
    da = spark.createDataFrame(a, schema).repartition(parts)
    db = spark.createDataFrame(b, schema).repartition(parts)
    got = {(r.op, r.code, r.ev): r.copies for r in R.bag_set_operations(da, db, ["code", "ev"])
           .collect()}
    ca, cb = Counter(a), Counter(b)
    want = {("union_all", *k): ca[k] + cb[k] for k in ca | cb}
    want.update({("intersect", *k): 1 for k in ca if k in cb})
    want.update({("subtract", *k): n for k, n in ca.items() if k not in cb})
    assert got == want


@SETTINGS
@given(keys=st.lists(st.integers(0, 10_000), unique=True, max_size=40),
       groups=st.integers(1, 3), block=st.integers(1, 8), parts=st.integers(1, 4))
def test_dense_index(spark, keys, groups, block, parts):
    rows = [(k % groups, k) for k in keys]
    df = spark.createDataFrame(rows, "g int, n long").repartition(parts)
    got = {(r.g, r.n): r.i for r in R.dense_index(df, "n", ["g"], "i", block_size=block).collect()}
    want = {}
    for g in range(groups):
        for i, n in enumerate(sorted(n for gg, n in rows if gg == g)):
            want[(g, n)] = i
    assert got == want


@SETTINGS
@given(vals=st.lists(st.floats(-10, 10, allow_nan=False), min_size=1, max_size=30),
       parts=st.integers(1, 4))
def test_histogram_counts_every_row_once(spark, vals, parts):
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(parts)
    rows = R.equal_width_histogram(df, "x", 5, "n").collect()
    assert sum(r.n for r in rows) == len(vals)
    assert len(rows) == (1 if min(vals) == max(vals) else 5)
    assert rows[0].lo == min(vals) and max(r.hi for r in rows) == max(vals)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", ""]), st.integers(0, 50),
                               st.text(max_size=3)), max_size=20, unique_by=lambda t: t[1]),
       parts=st.integers(1, 4))
def test_keyed_lists_follow_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, o int, v string").repartition(parts)
    got = {r.k: r["values"] for r in K.combine_by_key(df, ["k"], "v", "o").collect()}
    want = {}
    for k, o, v in sorted(rows, key=lambda t: -t[1]):
        want.setdefault(k, []).append(v)
    assert got == want
    last = {r.k: r.v for r in K.last_by_key(df, ["k"], "v", "o").collect()}
    assert last == {k: vs[0] for k, vs in want.items()}
