"""Groups of near-copies by a chosen-path set similarity join.

Documents are sets of word shingles.  Each of several independent trees sends a
document from the root down by its smallest hashed shingles: a node picks one or
two of the document's min-hashes, and documents that agree in one go to the same
child.  Since a node picks ``1 / similarity`` of them on average, two documents
at the wanted similarity still meet after any number of levels with fair
probability, and independent trees bring that close to one.  Documents that meet
in a small node are compared with each other.  Those in large nodes take part in
another pass from the root with more levels, and with as many more trees as it
takes to keep that probability.

Exact copies take part once.  Links of each node's members with its smallest
member come first: what they connect needs no further comparison, so a group of
thousands of copies costs a row for each member, not for each pair.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.components import components
from skein.llm.textbytes import (TO_LOWER, PrefixHash, Words, flat, mix, ranges, slices,
                                 whole_groups)
from skein.session import cut_lineage

SHINGLE = 5
HASHES = 128
#: Shingles that are looked up at once when all members of a node are compared.
COLUMNS = 4096

_rng = np.random.default_rng(20240229)
_FACTORS = _rng.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, HASHES, np.uint64)
_WEIGHTS = _rng.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed shingles in order, with offsets by text.

    Words are runs of other than ASCII white space, with A-Z in lower case.  A
    text of fewer than five words has one shingle, all of it; one without words
    has none."""
    data, offsets = flat(column)
    data = TO_LOWER[data]
    words = Words(data, offsets)
    hashes = PrefixHash(data).spans(words.start, words.end)
    count = np.diff(words.first)
    starts = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    first = ranges(words.first[:-1], starts)
    end = np.repeat(words.first[1:], starts)
    value = np.zeros(len(first), np.uint64)
    hashes = np.concatenate([hashes, np.zeros(SHINGLE, np.uint64)])
    for i, weight in enumerate(_WEIGHTS):
        value += np.where(first + i < end, hashes[first + i], np.uint64(0)) * weight
    value = mix(value)
    at = np.concatenate([[0], np.cumsum(starts)])
    sets = [np.unique(value[a:b]) for a, b in zip(at[:-1], at[1:])]
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else value), np.concatenate([[0], np.cumsum(sizes)])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        values, at = shingle_sets(part.column("text"))
        full = np.flatnonzero(np.diff(at))
        signature = np.zeros((part.num_rows, HASHES), np.uint16)
        identity = np.zeros((2, part.num_rows), np.uint64)
        if len(full):
            room = np.empty_like(values)
            for i in range(HASHES):
                np.multiply(values, _FACTORS[i], out=room)
                room += _SHIFTS[i]
                signature[full, i] = mix(np.minimum.reduceat(room, at[full])) >> np.uint64(48)
            identity[0, full] = np.add.reduceat(values, at[full])
            identity[1, full] = np.add.reduceat(mix(values), at[full])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(at)), *map(pa.array, identity.view(np.int64)),
             pa.array([x.tobytes() for x in signature], pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "signature"])


def _branch(node: np.ndarray, row: np.ndarray, signature: np.ndarray, levels: int,
            similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow every path ``levels`` further down: one child always, and a second
    one as often as makes ``1 / similarity`` children on average."""
    for _ in range(levels):
        draw = mix(node + np.uint64(0x9E3779B97F4A7C15))
        twice = (mix(draw) >> np.uint64(11)) * 2.0**-53 < 1 / similarity - 1
        first = draw % np.uint64(HASHES)
        second = (first + np.uint64(1) + (draw >> np.uint64(32)) % np.uint64(HASHES - 1)) \
            % np.uint64(HASHES)
        pick = np.concatenate([first, second[twice]]).astype(np.int64)
        node, row = np.concatenate([node, node[twice]]), np.concatenate([row, row[twice]])
        token = signature[row, pick].astype(np.uint64) | (pick.astype(np.uint64) << np.uint64(16))
        node = mix(node ^ mix(token + np.uint64(1)))
    return node, row


@functools.cache
def trees_needed(levels: int, similarity: float, loss: float) -> int:
    """How many trees of ``levels`` levels let two documents of that similarity miss
    each other in all of them with a probability of at most ``loss``.

    All trees pick from the same min-hashes, so the share of them in which the two
    agree is drawn once; for each share, ``apart`` is the chance to part in one tree."""
    agreeing = np.arange(HASHES + 1)
    weight = np.array([math.comb(HASHES, i) * similarity**i * (1 - similarity) ** (HASHES - i)
                       for i in range(HASHES + 1)])
    share, second, apart = agreeing / HASHES, 1 / similarity - 1, np.zeros(HASHES + 1)
    for _ in range(levels):
        child = 1 - share + share * apart
        apart = child * (1 - second + second * child)
    trees = 1
    while (weight * apart**trees).sum() > loss:
        trees += 1
    return trees


def _paths(trees: int, levels: int, similarity: float, seed: int):
    """Rows (``rep``, ``component``, ``signature``) to their nodes in trees that ``seed``
    tells from others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Deep trees make hundreds of rows of one, so few rows are taken at once.
        for batch in (x.slice(at, 1024) for x in batches for at in range(0, x.num_rows, 1024)):
            data, _ = flat(batch.column("signature"))
            signature = data.view(np.uint16).reshape(-1, HASHES)
            roots = mix(np.arange(1, trees + 1, dtype=np.uint64) + np.uint64(seed << 32))
            node, row = _branch(np.repeat(roots, len(signature)), np.tile(np.arange(len(signature)), trees),
                                signature, levels, similarity)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.view(np.int64)), *(batch.column(x).take(pa.array(row)) for x in ("rep", "component"))],
                ["node", "rep", "component"])
    return run


def _sets(column: pa.Array) -> list[np.ndarray]:
    """The shingle set of each text, a slice of them at a time."""
    found = []
    for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text"):
        values, at = shingle_sets(part.column("text"))
        found += [values[a:b] for a, b in zip(at[:-1], at[1:])]
    return found


def _linked(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether ``100 * |A & B| >= percent * |A | B|``."""
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two), 1):
        return False
    both = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * both >= percent * (len(one) + len(two) - both)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of ``sets`` have in common, as a square table."""
    value = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(value)
    value, owner = value[order], owner[order]
    times = np.diff(np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1], [True]])))
    common = times > 1
    owner = owner[np.repeat(common, times)]
    column = np.repeat(np.arange(np.count_nonzero(common)), times[common])
    both = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, np.count_nonzero(common), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), column[b - 1] - start + 1), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += (has @ has.T).astype(np.int64)
    return both


def _compare_all(percent: int):
    """Links between members of one cell that lie in different components.  All pairs
    are compared on their full sets; a link joins two components, and no second one
    between them is given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            cell, rep = (batch.column(x).to_numpy() for x in ("cell", "rep"))
            components = batch.column("component").to_numpy()
            sets, links = _sets(batch.column("text")), []
            edges = np.flatnonzero(np.diff(cell)) + 1
            for a, b in zip([0, *edges], [*edges, len(cell)]):
                component = components[a:b].copy()
                if (component == component[0]).all():
                    continue
                both, size = shared_shingles(sets[a:b]), np.array([len(x) for x in sets[a:b]])
                linked = 100 * both >= percent * (size[:, None] + size - both)
                for i in range(b - a):
                    others = np.flatnonzero(linked[i] & (component != component[i]))
                    if len(others):
                        joined, first = np.unique(component[others], return_index=True)
                        links += [(rep[a + i], rep[a + j]) for j in others[first]]
                        component[np.isin(component, joined)] = component[i]
            ends = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], ["a", "b"])
    return run


def _confirm(percent: int):
    """Keep the pairs that are linked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            one, two = _sets(part.column("text_a")), _sets(part.column("text_b"))
            keep = [_linked(x, y, percent) for x, y in zip(one, two)]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def near_duplicates(docs: DataFrame, percent: int = 85, loss: float = 1e-4, levels: int = 4,
                    node_limit: int = 1024, deeper: int = 2) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest document that a chain of
    links reaches; two documents are linked when they share at least ``percent``
    per cent of their distinct shingles.

    A pair at the threshold itself is missed with a probability of at most ``loss``,
    all passes taken together; more similar pairs are missed less often.  Members of
    nodes above ``node_limit`` that are not yet connected go through up to ``deeper``
    further passes, each of ``levels`` more levels than the one before.  What is large
    even then is compared in blocks of that size, so no pair of such a node is left out.

    Null, empty and white-space texts have no shingles and link with nothing.
    Other columns are ignored, and an empty table gives an empty result.
    """
    similarity = percent / 100

    def paths_of(some: DataFrame, depth: int) -> DataFrame:
        down = levels * (depth + 1)
        trees = trees_needed(down, similarity, loss / (deeper + 1))
        return cut_lineage(some.mapInArrow(_paths(trees, down, similarity, depth),
                                           "node bigint, rep bigint, component bigint"))

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sets = cut_lineage(docs.mapInArrow(
        _sketches, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(sets.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same)
                          .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")))
    reps = classes.select("rep", "signature")

    paths = paths_of(reps.withColumn("component", F.col("rep")), 0).drop("component")
    meeting = (paths.groupBy("node").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1"))
    members = cut_lineage(paths.join(meeting, "node"))
    # Their number grows with the corpus, so they are merged with the texts, never broadcast.
    wanted = members.select(F.col("rep").alias("doc_id")).distinct().hint("merge")
    texts = cut_lineage(docs.join(wanted, "doc_id", "left_semi"))

    stars = (members.filter("rep <> first")
             .select(F.col("first").alias("a"), F.col("rep").alias("b")).distinct())
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    links = cut_lineage(stars.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
                        .mapInArrow(_confirm(percent), "a bigint, b bigint"))
    groups = components(links).withColumnRenamed("node", "rep")

    def open_nodes(known: DataFrame) -> DataFrame:
        """Members of nodes that hold more than one component."""
        mixed = (known.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"),
                                           F.max("component").alias("hi")).filter("lo < hi"))
        return cut_lineage(known.join(mixed.select("node", "n"), "node"))

    level = open_nodes(members.select("node", "rep").join(groups, "rep", "left")
                       .withColumn("component", F.coalesce("component", "rep")))
    for depth in range(deeper + 1):
        # A node of n members is compared as blocks i and j of about half the limit.
        blocks = F.ceil(F.col("n") / (node_limit // 2)).cast("int")
        ready = level if depth == deeper else level.filter(F.col("n") <= node_limit)
        block = F.when(F.col("n") > node_limit, F.pmod(F.xxhash64("rep"), blocks)).otherwise(0)
        other = F.when(F.col("n") > node_limit, F.sequence(F.lit(0), blocks - 1)) \
            .otherwise(F.array(F.lit(0)))
        cells = (ready.withColumn("i", block.cast("int")).withColumn("j", F.explode(other))
                 .withColumn("cell", F.xxhash64("node", F.least("i", "j"), F.greatest("i", "j")))
                 .join(texts.withColumnRenamed("doc_id", "rep"), "rep")
                 .select("cell", "rep", "component", "text"))
        links = links.unionByName(cut_lineage(
            cells.repartition("cell").sortWithinPartitions("cell", "rep")
            .mapInArrow(_compare_all(percent), "a bigint, b bigint")))
        large = level.filter(F.col("n") > node_limit)
        if depth == deeper or large.isEmpty():
            break
        # From the root again: below a node, a pair would get fewer chances to meet with each level.
        level = open_nodes(paths_of(reps.join(large.select("rep", "component").distinct(), "rep"), depth + 1))
    groups = components(links).withColumnRenamed("node", "rep")

    grouped = classes.select(*same, "rep").join(groups, "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component"))
    return (sets.select("doc_id", *same).join(grouped, same, "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "doc_id").alias("component_id")))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copies among all documents: the group of each, and which one stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
