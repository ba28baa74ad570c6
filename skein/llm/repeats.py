"""Removal of passages that an earlier document already has.

The texts' repeated passages are found by an enhanced suffix array: a scan of its
common-prefix intervals with a stack gives every maximal repeat and all of its
occurrences.  A suffix array of a whole corpus fits nowhere, so the work is dealt out by
content.  Each 50-byte window is named after the smallest hash among its 25-byte
grams; equal windows have equal names wherever they stand, so they meet in one task,
each within a snippet of at most 75 bytes.  Names that occur once are dropped
before any text moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skein.llm.files import locate
from skein.llm.textbytes import PrefixHash, flat, mix, ranges, slices, whole_groups
from skein.session import cut_lineage

#: Bytes of the shortest passage that counts, and of the grams that name it.
LEAST, GRAM = 50, 25
SPAN = LEAST - GRAM + 1
#: Bytes of text for each group of names, and groups of snippets for each of those.
NAMES_BYTES, SNIPPET_GROUPS = 16 << 20, 8
#: Compressed bytes of text that one task handles at a time, about a third of the text.
BLOCK_BYTES = 8 << 20
#: A name on more snippets is split by a second one.
FREQUENT = 100_000


class Repeats(NamedTuple):
    """Maximal repeats: group ``i`` has ``length[i]`` bytes and the occurrences
    ``first[i]`` to ``last[i]`` of (``text``, ``offset``)."""
    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    first: np.ndarray
    last: np.ndarray


def maximal_repeats(pool: np.ndarray, at: np.ndarray, least: int) -> Repeats:
    """All strings of at least ``least`` bytes that occur more than once in the texts
    ``pool[at[i]:at[i+1]]`` and that no longer string always surrounds.

    Suffixes whose first ``least`` bytes are unique, or always follow the same byte,
    can't start such a string and are left out of the suffix array."""
    none = np.zeros(0, np.int64)
    count = np.maximum(np.diff(at) - least + 1, 0)
    if not count.sum():
        return Repeats(none, none, none, none, none)
    text, start = np.repeat(np.arange(len(count)), count), ranges(at[:-1], count)
    # The start of a text counts as a byte that differs from all others.
    left = np.where(start == at[text], -1, pool[start - 1].astype(np.int16))
    code = pa.array(PrefixHash(pool).windows(least)[start]).dictionary_encode().indices.to_numpy()
    low, high = np.full(code.max() + 1, 999, np.int16), np.full(code.max() + 1, -1, np.int16)
    np.minimum.at(low, code, left)
    np.maximum.at(high, code, left)
    keep = ((np.bincount(code) > 1) & ((low != high) | (low < 0)))[code]
    text, start, left = text[keep], start[keep], left[keep]
    if not len(text):
        return Repeats(none, none, none, none, none)

    room = at[text + 1] - start
    width = int(room.max())
    suffix = _views(pool, start, width)
    suffix[np.arange(width) >= room[:, None]] = 0
    order = np.argsort(suffix.view(f"S{width}").ravel(), kind="stable")
    suffix, text, start, left, room = (x[order] for x in (suffix, text, start, left, room))
    differ = suffix[1:] != suffix[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(room[1:], room[:-1]))

    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []  # length, first suffix
    for i, shared in enumerate([*common.tolist(), 0], 1):
        first = i - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            found.append((length, first, i - 1))
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))
    length, first, last = np.array(found, np.int64).reshape(-1, 3).T
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    starts = np.concatenate([[0], np.cumsum(left < 0)])
    diverse = (changes[last] > changes[first]) | (starts[last + 1] > starts[first])
    return Repeats(text, start - at[text], length[diverse], first[diverse], last[diverse])


def _least_of(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[: len(x) - width + done], x[width - done :]) if done < width else x


class Snippets(NamedTuple):
    """Neighbouring windows of one name: ``data[start:end]`` of text ``doc``."""
    name: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def snippets(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray | None = None) -> Snippets:
    """Every 50-byte window of the texts in one snippet of at most 26 windows."""
    none = np.zeros(0, np.int64)
    if len(data) < LEAST:
        return Snippets(np.zeros(0, np.uint64), none, none, none)
    gram = PrefixHash(data).windows(GRAM)
    name = _least_of(gram, SPAN)
    split = frequent is not None and len(frequent)
    if split:
        name, second = mix(name), _least_of(mix(gram ^ np.uint64(0x5851F42D4C957F2D)), SPAN)
        name = np.where(np.isin(name >> np.uint64(16), frequent), mix(name ^ mix(second)), name)
    new = np.ones(len(name), bool)
    np.not_equal(name[1:], name[:-1], out=new[1:])
    new[offsets[:-1][offsets[:-1] < len(name)]] = True
    first = np.flatnonzero(new)
    doc = np.searchsorted(offsets, first, side="right") - 1
    # Windows may not reach into the next text.
    windows = np.minimum(np.append(first[1:], len(name)), offsets[doc + 1] - LEAST + 1) - first
    parts = np.maximum(-(-windows // SPAN), 0)
    whole = np.repeat(np.arange(len(first)), parts)
    skip = ranges(np.zeros(len(first), np.int64), parts) * SPAN
    start = first[whole] + skip
    # The smallest hashes are all low; mixed again, names spread evenly over groups.
    return Snippets(name[start] if split else mix(name[start]), doc[whole], start,
                    start + np.minimum(windows[whole] - skip, SPAN) + LEAST - 1)


def _views(data: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """``width`` bytes from each of ``start``, with zeros after the end of ``data``."""
    padded = np.append(data, np.zeros(width, np.uint8))
    return np.lib.stride_tricks.sliding_window_view(padded, width)[start]


def _list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row groups of each file, as ``path#number``."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            where, name = locate(path)
            with where.open_input_file(name) as source:
                count = pq.ParquetFile(source).num_row_groups
            yield pa.RecordBatch.from_arrays([pa.array([f"{path}#{i}" for i in range(count)], pa.string())], ["path"])


def _block(path: str, columns: list[str] | None = None) -> Iterator[pa.RecordBatch]:
    path, number = path.rsplit("#", 1)
    where, name = locate(path)
    with where.open_input_file(name) as source:
        rows = pq.ParquetFile(source).iter_batches(512, row_groups=[int(number)], columns=columns)
        yield from slices(rows, "text")


def _ids(part: pa.RecordBatch) -> np.ndarray:
    """Document ids; a null one comes after all others."""
    return pc.fill_null(part.column("doc_id"), np.iinfo(np.int64).max).to_numpy()


def _split(group: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(group, rows of each column) for columns sorted by ``group``."""
    edges = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *edges], [*edges, len(group)] if len(group) else []):
        yield int(group[a]), *(x[a:b] for x in columns)


def _names(groups: int):
    """The names in each block of texts, as 48-bit numbers, by group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = [snippets(*flat(x.column("text"))).name for x in _block(path, ["text"])]
                name = np.concatenate(found) if found else np.zeros(0, np.uint64)
                del found
                name >>= np.uint64(16)
                name.sort()
                # Group g has the names from g / groups of their range on.
                cuts = np.searchsorted(name, np.array([(g << 48) // groups for g in range(groups + 1)], np.uint64))
                rows = [(g, path, name[a:b].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes())
                        for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("bucket", "path", "names"), r)) for r in rows],
                    pa.schema([("bucket", pa.int64()), ("path", pa.string()), ("names", pa.binary())]))
    return run


def _wide(names: bytes) -> np.ndarray:
    out = np.zeros((len(names) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(names, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _repeated_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell each block which of its names occur more than once, and which too often."""
    for batch in whole_groups(batches, "bucket"):
        bucket = batch.column("bucket").to_numpy()
        for _, rows in _split(bucket, np.arange(len(bucket))):
            part = batch.slice(rows[0], len(rows))
            lists = [_wide(x) for x in part.column("names").to_pylist()]
            name, count = np.unique(np.concatenate(lists), return_counts=True)
            many, often = name[count > 1], name[count > FREQUENT]
            own = [np.unique(x) for x in lists]
            yield pa.RecordBatch.from_arrays(
                [part.column("path"),
                 *(pa.array([x[np.isin(x, y, assume_unique=True)].tobytes() for x in own], pa.binary())
                   for y in (many, often))], ["path", "names", "often"])


def _among(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``x`` are in the sorted ``known``, at a cost that follows ``x``."""
    if not len(known):
        return np.zeros(len(x), bool)
    return known[np.minimum(np.searchsorted(known, x), len(known) - 1)] == x


def _joined(column: pa.Array, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _repeated_snippets(data: np.ndarray, offsets: np.ndarray, names: np.ndarray,
                       often: np.ndarray) -> tuple[Snippets, np.ndarray]:
    """Snippets whose first name is in the sorted ``names``, and a hash of each."""
    some = snippets(data, offsets)
    if len(often):
        again = np.isin(some.name >> np.uint64(16), often)
        finer = snippets(data, offsets, often)
        plain = np.isin(finer.name, some.name[~again])
        some = Snippets(*(np.concatenate([x[~again], y[~plain]]) for x, y in zip(some, finer)))
        keep = np.concatenate([_among(some.name[: (~again).sum()] >> np.uint64(16), names),
                               np.ones((~plain).sum(), bool)])
    else:
        keep = _among(some.name >> np.uint64(16), names)
    some = Snippets(*(x[keep] for x in some))
    return some, PrefixHash(data).spans(some.start, some.end)


def _send_snippets(groups: int):
    """Each block's distinct repeated snippets with the range of documents they are in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "path"):
            paths = np.array(batch.column("path").to_pylist(), object)
            for path in dict.fromkeys(paths):
                own = batch.filter(pa.array(paths == path))
                names, often = np.sort(_joined(own.column("names"), "<u8")), _joined(own.column("often"), "<u8")
                parts = []
                for part in _block(path, ["doc_id", "text"]) if len(names) else []:
                    data, offsets = flat(part.column("text"))
                    some, key = _repeated_snippets(data, offsets, names, often)
                    size = some.end - some.start
                    parts.append((some.name, key, _ids(part)[some.doc], size,
                                  _views(data, some.start, LEAST + SPAN - 1)))
                if not parts:
                    continue
                name, key, doc, size, raw = map(np.concatenate, zip(*parts))
                bucket = (name >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
                order = np.lexsort((doc, key, bucket))
                bucket, key, doc, size = (x[order] for x in (bucket, key, doc, size))
                new = np.append(True, (key[1:] != key[:-1]) | (bucket[1:] != bucket[:-1]))[: len(key)]
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(key))[: len(first)] - 1
                for b, k, low, high, n, rows in _split(bucket[first], key[first], doc[first], doc[last],
                                                       size[first], order[first]):
                    text = raw[rows][np.arange(raw.shape[1]) < n[:, None]]
                    yield pa.RecordBatch.from_pydict({
                        "bucket": [b], "path": [path], "key": [k.tobytes()], "low": [low.tobytes()],
                        "high": [high.tobytes()], "size": [n.astype(np.uint8).tobytes()],
                        "text": [text.tobytes()]})
    return run


#: What one block learns: passage ``offset``, ``size`` of snippet ``key`` is also in ``doc``.
FOUND = np.dtype([("key", "<u8"), ("doc", "<i8"), ("offset", "u1"), ("size", "u1")])


def _earlier_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal repeats among the snippets of a group, told to the blocks where a later
    document has them."""
    for batch in whole_groups(batches, "bucket"):
        bucket = batch.column("bucket").to_numpy()
        for _, rows in _split(bucket, np.arange(len(bucket))):
            part = batch.slice(rows[0], len(rows))
            key, low, high, size = (_joined(part.column(c), k) for c, k in
                                    (("key", "<u8"), ("low", "<i8"), ("high", "<i8"), ("size", "u1")))
            owner = np.repeat(np.arange(len(part)), [len(x) // 8 for x in part.column("key").to_pylist()])
            pool, size = _joined(part.column("text"), np.uint8), size.astype(np.int64)
            _, example, snippet = np.unique(key, return_index=True, return_inverse=True)
            earliest = np.full(len(example), np.iinfo(np.int64).max)
            latest = np.full(len(example), np.iinfo(np.int64).min)
            np.minimum.at(earliest, snippet, low)
            np.maximum.at(latest, snippet, high)
            length = size[example]
            at = np.concatenate([[0], np.cumsum(length)])
            pool = pool[ranges((np.cumsum(size) - size)[example], length)]
            repeat = maximal_repeats(pool, at, LEAST)
            among = repeat.last - repeat.first + 1
            seen = ranges(repeat.first, among)
            group = np.repeat(np.arange(len(among)), among)
            source = np.full(len(among), np.iinfo(np.int64).max)
            np.minimum.at(source, group, earliest[repeat.text[seen]])

            # A whole snippet is a repeat of itself where several documents have it.
            which = np.concatenate([np.arange(len(example)), repeat.text[seen]])
            found = np.zeros(len(which), FOUND)
            found["key"] = key[example][which]
            found["doc"] = np.concatenate([earliest, source[group]])
            found["offset"] = np.concatenate([np.zeros(len(example), np.int64), repeat.offset[seen]])
            found["size"] = np.concatenate([length, repeat.length[group]])
            useful = found["doc"] < latest[which]
            which, found = which[useful], found[useful]
            order = np.argsort(which, kind="stable")
            which, found = which[order], found[order]
            begin, end = (np.searchsorted(which, snippet, side=s) for s in ("left", "right"))
            pick = ranges(begin, end - begin)
            entry = np.repeat(np.arange(len(snippet)), end - begin)
            later = found["doc"][pick] < high[entry]
            pick, to = pick[later], owner[entry[later]]
            told = [(int(r), found[x].tobytes()) for r, x in _split(to, pick)]
            yield pa.RecordBatch.from_arrays(
                [part.column("path").take(pa.array([r for r, _ in told], pa.int64())),
                 pa.array([x for _, x in told], pa.binary())], ["path", "found"])


def _remove(schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "path"):
            paths = np.array(batch.column("path").to_pylist(), object)
            for path in dict.fromkeys(paths):
                own = batch.filter(pa.array(paths == path))
                names, often = np.sort(_joined(own.column("names"), "<u8")), _joined(own.column("often"), "<u8")
                found = _joined(own.column("found"), FOUND)
                found = found[np.argsort(found["key"])]
                keys = found["key"].copy()
                for part in _block(path):
                    data, offsets = flat(part.column("text"))
                    cover = np.zeros(len(data) + 1, np.int32)
                    if len(found):
                        some, key = _repeated_snippets(data, offsets, names, often)
                        begin, end = (np.searchsorted(keys, key, side=s) for s in ("left", "right"))
                        hit, at = found[ranges(begin, end - begin)], np.repeat(np.arange(len(key)), end - begin)
                        earlier = hit["doc"] < _ids(part)[some.doc[at]]
                        start = some.start[at[earlier]] + hit["offset"][earlier]
                        np.add.at(cover, start, 1)
                        np.add.at(cover, start + hit["size"][earlier], -1)
                    gone = np.cumsum(cover[:-1]) > 0
                    edge = gone.copy()
                    edge[1:] &= ~gone[:-1]
                    edge[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
                    start = np.flatnonzero(edge)
                    stop = gone.copy()
                    stop[:-1] &= ~gone[1:]
                    stop[offsets[1:][np.diff(offsets) > 0] - 1] = gone[offsets[1:][np.diff(offsets) > 0] - 1]
                    end = np.flatnonzero(stop) + 1
                    first = np.searchsorted(start, offsets)
                    lead = np.repeat(offsets[:-1], np.diff(first))
                    spans = pa.ListArray.from_arrays(
                        pa.array(first, pa.int32()),
                        pa.StructArray.from_arrays([pa.array(start - lead), pa.array(end - lead)], ["start", "end"]))
                    left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                    kept = pa.Array.from_buffers(pa.binary(), part.num_rows,
                                                 [None, pa.py_buffer(left.astype(np.int32)),
                                                  pa.py_buffer(np.ascontiguousarray(data[~gone]))])
                    columns = [part.column(f.name) for f in schema if f.name in part.schema.names]
                    yield pa.RecordBatch.from_arrays([x.cast(f.type) for x, f in zip([*columns, spans, kept], schema)],
                                                     schema=schema)
    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with what is left of each ``text`` after removing passages that a
    document with a smaller ``doc_id`` has too.

    A byte goes when some 50-byte string over it also starts in an earlier document,
    as the texts were given.  Added are ``removed``, the byte spans that went, and
    ``kept``, the remaining bytes, which may hold part of a character.

    Null and short texts stay as they are (``kept`` is empty for null); rows with the
    same id don't affect each other, and null ids count as last.  Input columns
    named like the added ones are replaced; an empty table gives an empty result."""
    stored = cut_lineage(docs.drop("removed", "kept"), compression="zstd", **{"parquet.block.size": BLOCK_BYTES})
    size = stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // NAMES_BYTES + 1
    # One row for each block of a stored file; tasks read the files themselves, so texts never shuffle.
    files = stored.select(F.col("_metadata.file_path").alias("path")).distinct()
    blocks = cut_lineage(files.mapInArrow(_list_blocks, "path string"))
    count = max(1, blocks.count())

    def dealt(df: DataFrame, key: str, parts: int) -> DataFrame:
        # As many parts as the texts need, so that more text means more tasks, not larger ones.
        return df.repartition(parts, key).sortWithinPartitions(key)

    names = blocks.repartition(count, "path").mapInArrow(_names(groups), "bucket bigint, path string, names binary")
    names = cut_lineage(dealt(names, "bucket", groups).mapInArrow(
        _repeated_names, "path string, names binary, often binary"))
    sent = dealt(names, "path", count).mapInArrow(
        _send_snippets(groups * SNIPPET_GROUPS), "bucket bigint, path string, key binary, low binary, "
        "high binary, size binary, text binary")
    found = cut_lineage(dealt(sent, "bucket", 2 * groups).mapInArrow(_earlier_copies, "path string, found binary"))
    told = (blocks.unionByName(names, allowMissingColumns=True)
            .unionByName(found, allowMissingColumns=True))
    result = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in stored.schema)}, " \
        "removed array<struct<start:bigint,end:bigint>>, kept binary"
    schema = to_arrow_schema(docs.sparkSession.createDataFrame([], result).schema)
    return dealt(told, "path", count).mapInArrow(_remove(schema), result)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier ones have already, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return remove_repeats(docs).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
