"""Chat training text with an exact loss mask.

Turns are laid out in one buffer: the lengths of all segments give their offsets,
and headers and contents are gathered into place by one numpy index.  Inside roles
and texts a backslash follows each ``<``, ``[`` and backslash, so nothing that a user
writes can read as a control string, and reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.textbytes import flat, ranges, whole_groups
from skein.session import cut_lineage

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
#: Turns of a conversation that form one row; a longer one has several.
PART_TURNS = 4096


def escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column, ""), r"([<\[\\])", r"\1\\")


def unescape(text: str) -> str:
    return re.sub(r"([<\[\\])\\", r"\1", text)


def assemble(roles: pa.Array, texts: pa.Array, first: np.ndarray,
             learn: str) -> tuple[pa.Array, pa.Array]:
    """One formatted text for the turns from each of ``first`` to the next (its last
    item is their number), and the byte spans of the texts by role ``learn``."""
    pools = [np.frombuffer(x.encode(), np.uint8) for x in (TURN, TEXT, END)]
    (role, role_at), (text, text_at) = flat(escape(roles)), flat(escape(texts))
    pool = np.concatenate([*pools, role, text])
    base = np.cumsum([0, *map(len, pools), len(role)])
    n = len(roles)
    start, length = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for column, constant in ((0, 0), (2, 1), (4, 2)):
        start[:, column], length[:, column] = base[constant], len(pools[constant])
    start[:, 1], length[:, 1] = base[3] + role_at[:-1], np.diff(role_at)
    start[:, 3], length[:, 3] = base[4] + text_at[:-1], np.diff(text_at)
    out = np.empty(int(length.sum()), np.uint8)
    np.take(pool, ranges(start.ravel(), length.ravel()), out=out)

    at = np.concatenate([[0], np.cumsum(length.ravel())])
    begin = at[np.append(np.arange(n) * 5, n * 5)][first]
    formatted = pa.StringArray.from_buffers(
        len(first) - 1, pa.py_buffer(begin.astype(np.int32)), pa.py_buffer(out))
    learned = np.flatnonzero(pc.fill_null(pc.equal(roles, learn), False).to_numpy(zero_copy_only=False))
    lead = begin[np.searchsorted(first, learned, side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(at[learned * 5 + 3] - lead),
                                        pa.array(at[learned * 5 + 4] - lead)], ["start", "end"])
    return formatted, pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, first), pa.int32()), spans)


def _format(learn: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            # Two conversations of one cell value would still differ in their keys.
            keys = [pc.fill_null(batch.column(c), -1).to_numpy() for c in ("cell", "conv_id", "part")]
            first = np.flatnonzero(np.any([np.diff(x) != 0 for x in keys], axis=0)) + 1
            first = np.concatenate([[0], first, [batch.num_rows]])
            text, loss = assemble(batch.column("role"), batch.column("text"), first, learn)
            lead = pa.array(first[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id").take(lead), batch.column("part").take(lead), text, loss],
                ["conv_id", "part", "text", "loss"])
    return run


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """Training text of each conversation in ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), its rows in order of ``turn``.

    Gives ``conv_id``, ``part``, ``text`` and ``loss``, the byte spans of ``text`` to
    learn from: each text of role ``learn``, still escaped, and nothing else.  A
    conversation is one row, or one for each 4096 turns, which spreads a very long
    one over tasks; parts follow each other by ``part``.  Null roles and texts
    are empty; rows with an equal or null ``turn`` are ordered by role and text.
    Other columns are ignored; no rows give no conversations."""
    part = F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(1 << 60))).cast("bigint")
    cells = (turns.select("conv_id", "turn", "role", "text", part.alias("part"))
             .withColumn("cell", F.xxhash64("conv_id", "part")))
    return (cells.repartition("cell").sortWithinPartitions("cell", "conv_id", "part", "turn", "role", "text")
            .mapInArrow(_format(learn), "conv_id bigint, part bigint, text string, "
                        "loss array<struct<start:bigint,end:bigint>>"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted text."""
    found = []
    for turn in text.split(END)[:-1]:
        role, mark, body = turn.removeprefix(TURN).partition(TEXT)
        if not mark or not turn.startswith(TURN):
            raise ValueError("a turn lacks its control strings")
        found.append((unescape(role), unescape(body)))
    return found


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, state = object(), None

    def row() -> list:
        return [now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

    for batch in batches:
        rows = []
        for x in batch.to_pylist():
            if state is None or x["conv_id"] != now:
                rows += [row()] if state else []
                now, state = x["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(x["text"]):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            raw = x["text"].encode()
            for span in x["loss"]:
                learned = unescape(raw[span["start"] : span["end"]].decode())
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(x["text"])
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], DIGEST)
    if state:
        yield pa.RecordBatch.from_pylist([dict(zip(names, row()))], DIGEST)


DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say when read back: for each conversation its turns,
    their SHA-256, the characters under the loss mask and their SHA-256.

    A digest needs a conversation's parts in order, so one task streams them; it
    holds one part at a time."""
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(_digest, "conv_id bigint, n_turns bigint, turns_sha256 string, "
                        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def format_and_check(turns: DataFrame) -> DataFrame:
    """Format all conversations, store the result, and read it back."""
    return digest_conversations(cut_lineage(format_conversations(turns)))
