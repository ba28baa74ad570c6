"""Shards that lie along a Hilbert curve through several metadata columns.

Rows that are close in all of the chosen columns end up in the same run of the
curve, so the files written for a run span a narrow range of every column and
a filter on any of them skips most files.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skein.session import cut_lineage

#: Rows of one partition are numbered in the low bits of Spark's monotonic ids.
ROW_BITS = 33


def curve_steps(dims: int) -> tuple[list[int], list[int]]:
    """The curve as a state machine over the cells of one subdivision.

    A state is an orientation of the curve within a cube (its entry corner and
    its direction).  At index ``state * 2**dims + cell`` the first list has the
    position of a sub-cube along the curve, the second the state inside it.
    """
    size = 1 << dims

    def turn(x: int, by: int) -> int:
        by %= dims
        return ((x << by) | (x >> (dims - by))) & (size - 1)

    def entry(i: int) -> int:
        even = (i - 1) & ~1
        return 0 if i == 0 else even ^ (even >> 1)

    def direction(i: int) -> int:
        ones = i - 1 if i and i % 2 == 0 else i
        return ((~ones & (ones + 1)).bit_length() - 1) % dims

    order, states = [], []
    for state in range(size * dims):
        corner, heading = divmod(state, dims)
        for cell in range(size):
            gray = turn(cell ^ corner, -(heading + 1))
            at = 0
            while gray:
                at ^= gray
                gray >>= 1
            order.append(at)
            states.append((corner ^ turn(entry(at), heading + 1)) * dims
                          + (heading + direction(at) + 1) % dims)
    return order, states


def curve_index(levels: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell whose coordinates are the
    integers ``levels``, each of ``bits`` bits."""
    dims, size = len(levels), 1 << len(levels)
    order, states = (F.array(*map(F.lit, x)) for x in curve_steps(dims))
    cells = [sum((F.shiftright(x, bit).bitwiseAND(F.lit(1)) * (1 << i)
                  for i, x in enumerate(levels)), F.lit(0)) for bit in reversed(range(bits))]

    def step(at: Column, cell: Column) -> Column:
        i = at["state"] * size + cell
        return F.struct((at["index"] * size + F.get(order, i)).alias("index"),
                        F.get(states, i).alias("state"))

    start = F.struct(F.lit(0).cast("bigint").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*cells), start, step, lambda at: at["index"])


def _ordinal(df: DataFrame, name: str) -> Column:
    """A number in the order of a column that isn't a string; null comes first."""
    col = F.col(f"`{name}`")
    number = (F.unix_date(col) if dict(df.dtypes)[name] == "date" else col).cast("double")
    return F.coalesce(F.when(~F.isnan(number), number), F.lit(-1e300))


def _first_values(df: DataFrame, name: str, levels: int) -> list[str]:
    """The first string of each of up to ``levels`` runs of ``name`` with near equal row
    counts.  Distinct values are counted and sorted in ranges, whose sums are added up."""
    counts = df.select(F.col(f"`{name}`").alias("value")).filter("value IS NOT NULL").groupBy("value").count()
    dealt = cut_lineage(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("range").agg(F.sum("count").alias("rows")).select(
        "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    last = F.col("before") + F.sum("count").over(Window.partitionBy("range").orderBy("value")) - 1
    runs = (dealt.join(ranges, "range").select("value", F.floor(last * levels / F.col("total")).alias("level"))
            .groupBy("level").agg(F.min("value").alias("first")))
    return [r["first"] for r in runs.orderBy("level").collect()]


def hilbert_shards(df: DataFrame, dims: Sequence[str], order: str, shards: int,
                   bits: int = 5) -> DataFrame:
    """Every row of ``df`` with its ``shard`` and its ``slot`` in it.

    Each of ``dims`` is quantised into up to ``2**bits`` levels with near equal
    row counts; rows are sorted by curve index, then ``order``, stored once in
    that order, and cut into ``shards`` runs whose row counts differ by at most
    one.  Slots count from 0 without gaps.

    The sort spreads a frequent cell over many partitions, since ``order``
    tells its rows apart.  Rows equal in both keep some order between them and
    each gets its own slot.  Nulls in ``dims`` form the lowest level; an empty
    table gives an empty result.  Input columns named like the added ones
    (``shard``, ``slot``, ``curve_index``) are replaced.
    """
    df = df.drop("shard", "slot", "curve_index")
    names = {name: f"_level{i}" for i, name in enumerate(dims)}
    texts = [name for name in dims if dict(df.dtypes)[name] == "string"]
    numbers = {names[name]: _ordinal(df, name) for name in dims if name not in texts}
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    # At most 2**bits - 1 cut points for each column reach the driver.
    cuts = df.agg(F.lit(0), *[F.percentile_approx(x, share, 1000).alias(name) for name, x in numbers.items()]).first()
    # Each step is a projection of its own, so no number is worked out twice for a row.
    levels = {name: sum(((F.col(name) > F.lit(cut)).cast("int") for cut in sorted(set(cuts[name] or []))), F.lit(0))
              for name in numbers}
    for name in texts:
        firsts = _first_values(df, name, (1 << bits) - 1)
        levels[names[name]] = F.coalesce(
            sum(((F.col(f"`{name}`") >= F.lit(x)).cast("int") for x in firsts), F.lit(0)), F.lit(0))
    names = list(names.values())
    placed = (df.withColumns(numbers).withColumns(levels)
              .withColumn("curve_index", curve_index([F.col(x) for x in names], bits)).drop(*names))
    stored = cut_lineage(placed.orderBy("curve_index", F.col(f"`{order}`"))
                         .withColumn("_at", F.monotonically_increasing_id()))

    # One row for each partition of the sort: what came before it, and the total.
    part = F.shiftright("_at", ROW_BITS)
    counts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    rank = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (stored.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn("_rank", rank)
            .withColumn("shard", F.expr(f"CAST(_rank * {shards} DIV _total AS INT)"))
            .withColumn("slot", F.expr(f"_rank - (shard * _total + {shards - 1}) DIV {shards}"))
            .drop("_part", "_before", "_total", "_rank", "_at"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All documents in 16 shards along language, source and length, with the
    size and checksum that a reader of the shards can verify."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    placed = hilbert_shards(docs.select("doc_id", "text", "lang", "source", "n_chars"),
                            ["lang", "source", "n_chars"], "doc_id", shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source", "curve_index")
