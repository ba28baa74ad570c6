"""General keyed and ordered operators over DataFrames.

These take column names and return DataFrames.  None of them sends a table
through the driver; the few values that do reach the driver (a minimum and a
maximum, or one row count per block of rows) are bounded by the schema or by
``rows / block_size``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.scalar import line_unit
from skein.session import cut_lineage

# A table of per-block row counts is broadcast only below this many rows.
BROADCAST_ROW_LIMIT = 1_000_000


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def dense_index(df: DataFrame, order: str, group: Sequence[str] = (),
                index_col: str = "row_index", block_size: int = 1 << 20,
                prefix: Sequence[str] = ()) -> DataFrame:
    """Dense 0-based position of each row by ``prefix`` columns then the
    integral ``order`` column, restarting in each ``group``.

    ``order`` must be unique within a group and prefix value.  Rows are cut
    into blocks of ``block_size`` order values; one aggregation counts the
    rows per block (a small table, checkpointed), a window over that table
    turns counts into starting offsets, and each row's index is its block
    offset plus its rank inside the block.  No window ever spans more than
    one block, so a group or prefix value holding a third of all rows is
    still spread over many tasks, and there is no global sort.
    """
    group, prefix = list(group), list(prefix)
    block = F.floor(F.col(order) / F.lit(block_size)).cast("bigint").alias("_block")
    blocked = df.withColumn("_block", block)
    keys = [*group, *prefix, "_block"]
    # The count table is small (one row per block); checkpointing it means the
    # input is scanned once for counting and once for numbering.
    counts = cut_lineage(blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")))
    w_off = Window.partitionBy(*group).orderBy(*prefix, "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(w_off), F.lit(0)).alias("_offset"))
    joined = blocked.join(_maybe_broadcast(offsets, counts.count()), keys)
    w_in = Window.partitionBy(*keys).orderBy(order)
    return (joined.withColumn(index_col, (F.col("_offset") + F.row_number().over(w_in) - 1)
                              .cast("bigint"))
            .drop("_block", "_offset"))


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The 1-based position of each row in the order of the columns ``order``.

    Rows are dealt out by ranges of those columns and stored; each range is then
    ranked by itself, after the sum of the rows in the ranges before it.
    """
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(offsets, "_range")
            .withColumn(rank_col, F.col("_offset") + F.col("_inside")).drop("_range", "_inside", "_offset"))


def equal_width_histogram(df: DataFrame, col: str, buckets: int = 5,
                          count_col: str = "events") -> DataFrame:
    """Equal-width buckets from the minimum to the maximum of ``col``.

    Bucket b (1..n) covers [lo + (b-1)w, lo + bw); the last also holds the
    maximum.  Every bucket appears, empty ones with count 0.  When the minimum
    equals the maximum there is a single bucket holding every row.
    """
    spark = df.sparkSession
    stats = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return spark.createDataFrame([], f"bucket int, lo double, hi double, {count_col} bigint")
    n = 1 if lo == hi else buckets
    w = (hi - lo) / n
    if n == 1:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(n))
    counts = df.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias(count_col))
    edges = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("bucket"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(w)).alias("lo"),
        F.when(F.col("id") == n, F.lit(hi)).otherwise(F.lit(lo) + F.col("id") * F.lit(w))
        .alias("hi"))
    return (edges.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", "lo", "hi",
                    F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col)))


def top_and_bottom(df: DataFrame, col: str, k: int, tie_break: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """The k largest (side 'top') and k smallest (side 'bottom') rows of ``col``.

    Ties are broken by ``tie_break`` ascending.  Each side is an ordered limit,
    which Spark runs as a per-partition top-k followed by one small merge.
    """
    ties = [F.col(c).asc() for c in tie_break]
    top = df.orderBy(F.col(col).desc(), *ties).limit(k).withColumn("side", F.lit("top"))
    bottom = df.orderBy(F.col(col).asc(), *ties).limit(k).withColumn("side", F.lit("bottom"))
    both = top.unionByName(bottom)
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "top", -F.col(col)).otherwise(F.col(col)), *ties)
    return both.select("side", F.row_number().over(w).cast("int").alias("rank"), *columns)


def bag_set_operations(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bag union, distinct intersection and duplicate-keeping subtraction.

    One aggregation counts each tuple on both sides (with a map-side partial
    count, so hot tuples do not pile up), then each tuple yields up to three
    rows: ('union_all', count_a + count_b), ('intersect', 1) when on both
    sides, and ('subtract', count_a) when absent from ``b``.
    """
    cols = list(cols)
    tagged = (a.select(*cols, F.lit(1).alias("_a"))
              .unionByName(b.select(*cols, F.lit(0).alias("_a"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_a").alias("na"),
                                       F.sum(1 - F.col("_a")).alias("nb"))
    ops = F.array_compact(F.array(
        F.struct(F.lit("union_all").alias("op"), (F.col("na") + F.col("nb")).alias("copies")),
        F.when((F.col("na") > 0) & (F.col("nb") > 0),
               F.struct(F.lit("intersect").alias("op"), F.lit(1).cast("bigint").alias("copies"))),
        F.when((F.col("na") > 0) & (F.col("nb") == 0),
               F.struct(F.lit("subtract").alias("op"), F.col("na").alias("copies"))),
    ))
    return (counts.select(*cols, F.explode(ops).alias("_o"))
            .select(F.col("_o.op").alias("op"), *cols,
                    F.col("_o.copies").cast("bigint").alias("copies")))


def join_variants(left: DataFrame, right: DataFrame, key: str,
                  left_cols: dict[str, str], right_cols: dict[str, str]) -> DataFrame:
    """Inner, left, right, full and left-anti joins from a single full join.

    The full outer join is computed once; each of its rows is labelled with
    every join kind it belongs to (a matched pair belongs to inner, left,
    right and full; a left-only row to left, full and left_anti; a right-only
    row to right and full).  ``left_cols``/``right_cols`` rename carried
    columns to their output names.
    """
    lsel = left.select(F.col(key).alias("_lk"),
                       *[F.col(c).alias(n) for c, n in left_cols.items()])
    rsel = right.select(F.col(key).alias("_rk"),
                        *[F.col(c).alias(n) for c, n in right_cols.items()])
    full = lsel.join(rsel, F.col("_lk") == F.col("_rk"), "full")
    matched = F.col("_lk").isNotNull() & F.col("_rk").isNotNull()
    left_only = F.col("_rk").isNull()
    kinds = (F.when(matched, F.array(*[F.lit(k) for k in ("inner", "left", "right", "full")]))
             .when(left_only, F.array(*[F.lit(k) for k in ("left", "full", "left_anti")]))
             .otherwise(F.array(F.lit("right"), F.lit("full"))))
    return full.select(F.explode(kinds).alias("join_kind"),
                       F.coalesce("_lk", "_rk").alias(key),
                       *left_cols.values(), *right_cols.values())


def sorted_distinct_lists(df: DataFrame, key: str, value: str, sides: dict[str, str],
                          key_name: str) -> DataFrame:
    """Cogroup: per key, the ascending distinct values found under each side.

    ``sides`` maps an output list name to the column holding the key on that
    side.  Values are deduplicated per (key, value) before being gathered, so
    repeats never reach the list-building step.  A side without values gives
    an empty list, never NULL.
    """
    parts = []
    for i, (name, key_col) in enumerate(sides.items()):
        parts.append(df.select(F.col(key_col).alias(key_name), F.col(value).alias("_v"),
                               F.lit(i).alias("_side")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    dedup = stacked.filter(F.col(key_name).isNotNull() & (F.col(key_name) != "")).distinct()
    aggs = [F.array_sort(F.collect_list(F.when(F.col("_side") == i, F.col("_v")))).alias(name)
            for i, name in enumerate(sides)]
    return dedup.groupBy(key_name).agg(*aggs)


def hash_sample(df: DataFrame, fraction: float, seed: int, id_parts: Sequence[str]) -> DataFrame:
    """Bernoulli sample that any engine can reproduce: keep rows whose
    ``unit_hash(seed:id)`` falls below ``fraction``."""
    return df.filter(line_unit(seed, *[F.col(c) for c in id_parts]) < F.lit(fraction))


def hash_stratified_sample(df: DataFrame, key: str, fractions: dict[str, float], seed: int,
                           id_parts: Sequence[str]) -> DataFrame:
    """One reproducible rate per key value; keys not listed get rate 0."""
    rate = F.lit(0.0)
    for value, frac in fractions.items():
        rate = F.when(F.col(key) == F.lit(value), F.lit(float(frac))).otherwise(rate)
    return df.filter(line_unit(seed, *[F.col(c) for c in id_parts]) < rate)


def hash_split(df: DataFrame, weights: Sequence[float], seed: int, id_parts: Sequence[str],
               split_col: str = "split") -> DataFrame:
    """Label every row with the part its ``unit_hash(seed:id)`` falls in.

    Parts are disjoint and cover all rows; weights are normalised to sum to 1.
    """
    total = float(sum(weights))
    u = line_unit(seed, *[F.col(c) for c in id_parts])
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    label = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        label = F.when(u < F.lit(bounds[i]), F.lit(i)).otherwise(label)
    return df.withColumn(split_col, label.cast("int"))


def first_n_pairs(df: DataFrame, order: Sequence[str], n: int, value: str,
                  left_value: str, right_value: str) -> DataFrame:
    """All ordered pairs (i, j), i = j included, of the first ``n`` rows.

    The first rows come from an ordered limit; the at most n*n pairs are made
    by exploding the small ordered list twice, without a join.
    """
    first = df.orderBy(*order).limit(n).select(F.struct(*order, value).alias("_r"))
    lst = first.agg(F.array_sort(F.collect_list("_r")).alias("_l"))
    once = lst.select("_l", F.posexplode("_l").alias("left_pos", "_a"))
    twice = once.select("left_pos", "_a", F.posexplode("_l").alias("right_pos", "_b"))
    return twice.select(F.col("left_pos").cast("int"), F.col("right_pos").cast("int"),
                        F.col(f"_a.{value}").alias(left_value),
                        F.col(f"_b.{value}").alias(right_value))


def column_summaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, population deviation and variance, minimum and maximum of
    each column, in one aggregation pass, one output row per column."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_pop(c).alias(f"{c}__sd"), F.var_pop(c).alias(f"{c}__var"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__sd").alias("stddev_pop"),
                              F.col(f"{c}__var").alias("var_pop"),
                              F.col(f"{c}__min").cast("double").alias("min"),
                              F.col(f"{c}__max").cast("double").alias("max"))
                     for c in columns])
    return one.select(F.inline(rows))


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple (ties by later
    order columns), carrying ``columns``.  Uses ``max`` of a struct, which
    Spark aggregates partially on the map side."""
    pick = F.max(F.struct(*[F.col(c) for c in order],
                          *[F.col(c) for c in columns if c not in order])).alias("_m")
    out = df.groupBy(*key).agg(pick)
    return out.select(*key, *[F.col(f"_m.{c}").alias(c) for c in columns])
