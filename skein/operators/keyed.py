"""Keyed, positional and layout operators for general tables.

Keys and orders are column-name arguments.  Where a result would otherwise
depend on physical partitioning (sums per partition, the last row of a
partition, pairing rows inside a partition), the operator takes an explicit
``shard`` column instead, so results are the same under any layout.
List-building aggregates sort by an explicit ``order`` column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.operators.relational import dense_index
from skein.session import cut_lineage


# ------------------------------------------------------------------ projections

def project_fields(df: DataFrame, fields_col: str, picks: dict[str, tuple[int, str]]) -> DataFrame:
    """Pick and cast array elements by position: ``{name: (index, type)}``."""
    return df.select(*[F.get(F.col(fields_col), i).cast(t).alias(name)
                       for name, (i, t) in picks.items()])


def key_by(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    return df.withColumn(name, key)


def keys_values(df: DataFrame, key: str, value: str, mode: str) -> DataFrame:
    """'keys', 'values' or 'swap'; duplicates stay."""
    if mode == "keys":
        return df.select(key)
    if mode == "values":
        return df.select(value)
    if mode == "swap":
        return df.select(F.col(value).alias(key), F.col(key).alias(value))
    raise ValueError(f"unknown mode {mode!r}")


def map_values(df: DataFrame, key: str, expr: Column, name: str = "value") -> DataFrame:
    return df.select(key, expr.alias(name))


def flat_map(df: DataFrame, array_expr: Column, name: str = "value") -> DataFrame:
    return df.select(F.explode(array_expr).alias(name))


def flat_map_values(df: DataFrame, key: str, array_expr: Column, name: str = "value") -> DataFrame:
    return df.select(key, F.explode(array_expr).alias(name))


def filter_key_range(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Rows with lo <= key <= hi; a plain predicate that reaches the scan."""
    return df.filter(F.col(key).between(lo, hi))


def lookup(df: DataFrame, key: str, value) -> DataFrame:
    return df.filter(F.col(key) == F.lit(value))


def threshold_label(c: Column, cut: float, above: str, other: str) -> Column:
    """``above`` when c > cut; anything else, NULL included, ``other``."""
    return F.when(c > cut, F.lit(above)).otherwise(F.lit(other))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Spaces in column names become '_'; name collisions are rejected."""
    names = [c.replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError("column names collide after replacing spaces")
    return df.toDF(*names)


# ------------------------------------------------------------------ aggregates

def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def sum_total(df: DataFrame, col: str) -> DataFrame:
    """Sum over all rows (integers widen to 64 bits); 0 on empty input."""
    c = F.col(col)
    return df.agg(F.coalesce(F.sum(c), F.lit(0)).alias("total"))


def sum_by_shard(df: DataFrame, shard: str, col: str) -> DataFrame:
    return df.groupBy(shard).agg(F.sum(col).alias("total"))


def two_level_aggregate(df: DataFrame, shard: str, col: str) -> DataFrame:
    """Sum over shards of ln(shard sum)."""
    return sum_by_shard(df, shard, col).agg(F.sum(F.ln("total")).alias("value"))


def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def count_by_value(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("count"))


def sum_by_key(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(col).alias("total"))


def concat_by_key(df: DataFrame, keys: Sequence[str], col: str, order: str) -> DataFrame:
    """Strings of each key joined with no separator, in ``order``."""
    return df.groupBy(*keys).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct(order, col))), lambda s: s[col]), "")
        .alias("value"))


def combine_by_key(df: DataFrame, keys: Sequence[str], col: str, order: str) -> DataFrame:
    """Values of each key as a list, latest ``order`` first."""
    return df.groupBy(*keys).agg(F.transform(
        F.sort_array(F.collect_list(F.struct(order, col)), asc=False), lambda s: s[col])
        .alias("values"))


def group_by_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Whole records per key, ordered by ``order``; '' is a valid key."""
    others = [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(order, *others)))
                                 .alias("records"))


def group_by_expr(df: DataFrame, label: Column, order: str) -> DataFrame:
    return df.groupBy(label.alias("label")).agg(
        F.array_sort(F.collect_list(F.struct(order, *[c for c in df.columns if c != order])))
        .alias("records"))


def last_by_key(df: DataFrame, keys: Sequence[str], col: str, order: str) -> DataFrame:
    """One value per key: the one with the greatest ``order``."""
    return df.groupBy(*keys).agg(F.max_by(col, order).alias(col))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def min_max_row(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lexicographic minimum and maximum of the tuple ``cols``."""
    t = F.struct(*cols)
    return df.agg(F.min(t).alias("min"), F.max(t).alias("max"))


def mean(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.avg(col).alias("mean"))


def stdev_variance(df: DataFrame, col: str) -> DataFrame:
    """Population standard deviation and variance."""
    return df.agg(F.stddev_pop(col).alias("stddev"), F.var_pop(col).alias("variance"))


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count(col).alias("count"), F.avg(col).alias("mean"),
                  F.stddev_pop(col).alias("stddev"), F.min(col).alias("min"),
                  F.max(col).alias("max"))


def approx_distinct(df: DataFrame, cols: Sequence[str], rsd: float = 0.05) -> DataFrame:
    return df.agg(F.approx_count_distinct(F.struct(*cols), rsd).alias("estimate"))


def approx_distinct_by_key(df: DataFrame, keys: Sequence[str], col: str,
                           rsd: float = 0.05) -> DataFrame:
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias("estimate"))


# ------------------------------------------------------------------ joins

def join_inner(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, list(keys), "inner")


def join_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, list(keys), "left")


def join_right(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, list(keys), "right")


def join_full(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, list(keys), "full")


def join_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return left.join(right, list(keys), "left_anti")


def join_copartitioned(left: DataFrame, right: DataFrame, keys: Sequence[str], n: int = 100,
                       sort: bool = True) -> DataFrame:
    """Inner join after laying both sides out by the same hash of the keys;
    ``sort`` picks a sort-merge join, otherwise a shuffled hash join.  The
    join itself then needs no further exchange."""
    keys = list(keys)
    a = left.repartition(n, *keys)
    b = right.repartition(n, *keys)
    hint = "merge" if sort else "shuffle_hash"
    return a.join(b.hint(hint), keys, "inner")


def zip_by_position(left: DataFrame, right: DataFrame, left_order: str, right_order: str,
                    how: str = "inner") -> DataFrame:
    """Pair the i-th row of each side (by integral, unique orders); 'inner',
    'left' or 'right'.  Positions come from :func:`dense_index`."""
    a = dense_index(left, left_order, index_col="position")
    b = dense_index(right, right_order, index_col="position")
    return a.join(b, "position", how)


def zip_within_group(left: DataFrame, right: DataFrame, group: str, order: str,
                     value: str) -> DataFrame:
    """Pair rows of the same group by rank; stops at the shorter side and
    renders each pair as '(a, b)'."""
    w = Window.partitionBy(group).orderBy(order)
    a = left.select(group, F.row_number().over(w).alias("_i"), F.col(value).alias("_a"))
    b = right.select(group, F.row_number().over(w).alias("_i"), F.col(value).alias("_b"))
    return a.join(b, [group, "_i"]).select(
        group, F.col("_i").alias("rank"),
        F.format_string("(%s, %s)", F.col("_a"), F.col("_b")).alias("pair"))


def cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str], value: str,
            order: str) -> DataFrame:
    """Per key, the ordered value list of each side; an absent side is []."""
    keys = list(keys)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.transform(
            F.array_sort(F.collect_list(F.struct(order, value))), lambda s: s[value]).alias(name))
    both = side(left, "left_values").join(side(right, "right_values"), keys, "full")
    empty = F.array().cast(both.schema["left_values"].dataType)
    return both.select(*keys, F.coalesce("left_values", empty).alias("left_values"),
                       F.coalesce("right_values", empty).alias("right_values"))


# ------------------------------------------------------------------ order

def sort_rows(df: DataFrame, exprs: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Total order, exposed as a 1-based rank column (a range-partitioned
    sort, not a single-partition window).

    The sorted rows are stored with their sequence numbers before they are
    ranked: a second sort may cut its partitions elsewhere and number the
    rows anew.
    """
    ordered = cut_lineage(df.orderBy(*exprs).withColumn("_seq", F.monotonically_increasing_id()))
    return (dense_index(ordered, "_seq", index_col=rank_col)
            .withColumn(rank_col, F.col(rank_col) + 1).drop("_seq"))


def take_first(df: DataFrame, order: Sequence[Column], n: int = 1) -> DataFrame:
    return df.orderBy(*order).limit(n)


def bottom_k(df: DataFrame, col: str, n: int, tie: str) -> DataFrame:
    return df.orderBy(F.col(col).asc(), F.col(tie).asc()).limit(n)


def top_k(df: DataFrame, col: str, n: int, tie: str) -> DataFrame:
    return df.orderBy(F.col(col).desc(), F.col(tie).asc()).limit(n)


def last_per_shard(df: DataFrame, shard: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` in each shard."""
    cols = [c for c in df.columns if c not in (shard, order)]
    best = df.groupBy(shard).agg(F.max(F.struct(order, *cols)).alias("_r"))
    return best.select(shard, F.col(f"_r.{order}").alias(order),
                       *[F.col(f"_r.{c}").alias(c) for c in cols])


# ------------------------------------------------------------------ sets

def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` that occur nowhere in ``b`` (NULLs equal), duplicates of
    the others kept."""
    cond = [a[c].eqNullSafe(b[c]) for c in a.columns]
    return a.join(b, cond, "left_anti")


# ------------------------------------------------------------------ sampling and layout

def split_by_size(df: DataFrame, test_rows: int, seed: int, id_parts: Sequence[str]):
    """(train, test) with about ``test_rows`` test rows, by a seeded hash."""
    from skein.functions.scalar import line_unit
    n = df.count()
    p = min(1.0, test_rows / n) if n else 0.0
    u = line_unit(seed, *[F.col(c) for c in id_parts])
    return df.filter(u >= p), df.filter(u < p)


def resize_partitions(df: DataFrame, n: int, shuffle: bool) -> DataFrame:
    return df.repartition(n) if shuffle else df.coalesce(n)


def cluster_by_range(df: DataFrame, keys: Sequence[str], n: int, sort: bool = True) -> DataFrame:
    out = df.repartitionByRange(n, *keys)
    return out.sortWithinPartitions(*keys) if sort else out


def shard_profile(df: DataFrame, shard: Column | None = None) -> DataFrame:
    """Rows per shard, by default per physical partition: a skew report."""
    s = shard if shard is not None else F.spark_partition_id()
    return df.groupBy(s.alias("shard")).agg(F.count(F.lit(1)).alias("rows"))


def materialize(df: DataFrame, mode: str = "cache") -> DataFrame:
    """'cache' keeps it in memory and disk, 'release' drops that, and
    'checkpoint' writes it to the shared checkpoint folder."""
    if mode == "cache":
        return df.persist()
    if mode == "release":
        return df.unpersist()
    if mode == "checkpoint":
        from skein.session import cut_lineage
        return cut_lineage(df)
    raise ValueError(f"unknown mode {mode!r}")


def foreach_sink(df: DataFrame, writer_factory: Callable[[], Callable]) -> None:
    """Send every row to a side effect; one writer per partition, closed at
    the end when it has a ``close`` method."""
    def run(rows):
        w = writer_factory()
        for r in rows:
            w(r)
        if hasattr(w, "close"):
            w.close()
    df.foreachPartition(run)


# ------------------------------------------------------------------ differences

def difference(df: DataFrame, keys: Sequence[str], date: str, col: str,
               lag: int = 1) -> DataFrame:
    """y[t] - y[t-lag] by position; the first ``lag`` rows keep y as seeds."""
    w = Window.partitionBy(*keys).orderBy(date)
    pos = F.row_number().over(w) - 1
    return df.withColumn("diff", F.when(pos < lag, F.col(col))
                         .otherwise(F.col(col) - F.lag(col, lag).over(w)))


def undifference(df: DataFrame, keys: Sequence[str], date: str, diff: str,
                 lag: int = 1) -> DataFrame:
    """Levels from seeds and differences: y[t] = y[t-lag] + d[t], computed
    as running sums within each residue class of the position mod ``lag``.
    A NaN difference makes that level 0 and the sum restarts from it."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(date)
    with_pos = df.withColumn("_pos", F.row_number().over(w) - 1) \
        .withColumn("_cls", F.col("_pos") % lag)
    bad = F.isnan(F.col(diff))
    wc = Window.partitionBy(*keys, "_cls").orderBy("_pos")
    seg = with_pos.withColumn("_seg", F.sum(bad.cast("int")).over(
        wc.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy(*keys, "_cls", "_seg").orderBy("_pos") \
        .rowsBetween(Window.unboundedPreceding, 0)
    val = F.when(bad, F.lit(0.0)).otherwise(F.col(diff))
    return seg.withColumn("level", F.sum(val).over(ws)).drop("_pos", "_cls", "_seg")


def unique_id(df: DataFrame, name: str = "uid") -> DataFrame:
    """A unique, not consecutive, 64-bit row id (no shuffle); use
    :func:`skein.operators.relational.dense_index` for consecutive ones."""
    return df.withColumn(name, F.monotonically_increasing_id())
