"""Token ids of whole text columns.

Both kinds of tokenizer used here never join text across white space, so a text's
ids are those of its chunks, one after the other.  Most chunks repeat; each
distinct one is tokenized once per worker and its ids are gathered by numpy.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skein.llm.textbytes import IS_SPACE, TO_LOWER, PrefixHash, Words, flat, ranges

#: Ids of distinct chunks that a worker remembers before it starts anew.
REMEMBERED = 1 << 22
#: The table of chunks has two to this power of slots.
SLOT_BITS = 20
#: New chunks that are tokenized as one text.
JOINED = 1024
#: Bytes of text to take at once, so that a frequent chunk is looked up once for many uses.
TEXT_BYTES = 3 << 18

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(","), ord(".")]] = True
#: Last bytes of the white space characters outside ASCII.
_WIDE_SPACE = np.zeros(256, bool)
_WIDE_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ChunkTokenizer:
    """Ids of texts by the tokenizer file at ``path``.

    Control strings in a text, such as ``<|endoftext|>``, give their own ids, as the
    tokenizer has it; with ``plain_controls`` they are ordinary text.

    ``lower`` is for tokenizers that drop case and white space; otherwise the
    white space before a word belongs to the word's chunk."""

    def __init__(self, path: str, lower: bool, plain_controls: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.controls = [] if plain_controls else [
            x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        # Chunks hold no control strings, or none that count.
        self.tokenizer.encode_special_tokens = True
        self.lower = lower
        self.between = " \x01 " if lower else " \x01"
        self.mark = self.tokenizer.encode(self.between, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        """Empty the table of chunks: each slot has one chunk's hash and where its ids are."""
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.start, self.size = np.zeros((2, 1 << SLOT_BITS), np.int32)
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start and end of each chunk, and the chunks before each text."""
        stops = np.flatnonzero(_STOP[data[1:]] & _LETTER[data[:-1]]) + 1
        stops = stops[~np.isin(stops, offsets)]
        if self.lower:
            words = Words(data, offsets)
            start = np.sort(np.concatenate([words.start, stops]))
            end = np.sort(np.concatenate([words.end, stops]))
        else:
            space = IS_SPACE[data]
            starts = np.zeros(len(data), bool)
            starts[1:] = space[1:] & ~(space | _WIDE_SPACE[data])[:-1]
            starts[stops] = True
            starts[offsets[:-1][np.diff(offsets) > 0]] = True
            start = np.flatnonzero(starts)
            end = np.append(start[1:], len(data))[: len(start)]
        return start, end, np.searchsorted(start, offsets)

    def _each(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for at in range(0, len(texts), 2048) for x in
                self.tokenizer.encode_batch_fast(texts[at : at + 2048], add_special_tokens=False)]

    def _joined(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks and the number of each.  They are tokenized as one text, in
        which a control character that no chunk has stands between them."""
        if not chunks:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = self.between.encode().join([*chunks, b""]).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark[-1])
        size = np.diff(marks, prepend=-1) - len(self.mark)
        keep = np.ones(len(ids), bool)
        for back in range(len(self.mark)):
            keep[marks - back] = False
        return ids[keep], size

    def _tokenize(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Ids of the distinct chunks from ``start`` to ``end``, and where those of each
        begin and how many they are."""
        # Chunks that could grow together with what stands between them are taken singly.
        single = np.diff(np.searchsorted(np.flatnonzero(data == 1), np.stack([start, end]), "left"), axis=0)[0] > 0
        if not self.lower:
            last = data[end - 1]
            single |= ~IS_SPACE[data[start]] | IS_SPACE[last] | _WIDE_SPACE[last]
        raw, order = data.tobytes(), np.argsort(single, kind="stable")
        spans = list(zip(start[order].tolist(), end[order].tolist()))
        many = len(order) - int(single.sum())
        parts = [self._joined([raw[a:b] for a, b in spans[at : min(at + JOINED, many)]])
                 for at in range(0, many, JOINED)]
        alone = self._each([raw[a:b].decode() for a, b in spans[many:]])
        size = np.empty(len(order), np.int64)
        size[order] = np.concatenate([*(x for _, x in parts), np.fromiter(map(len, alone), np.int64, len(alone))])
        ids = np.concatenate([*(x for x, _ in parts), *alone])
        sorted_size = size[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(sorted_size) - sorted_size
        return ids, place, size

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and the ids before each text."""
        whole = np.zeros(len(column), bool)
        for control in self.controls:
            whole |= pc.fill_null(pc.match_substring(column, control), False).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self._encode_chunks(column)
        # Few texts have control strings; those are tokenized as they are.
        self.tokenizer.encode_special_tokens = False
        alone = self._each(column.filter(pa.array(whole)).to_pylist())
        self.tokenizer.encode_special_tokens = True
        ids, at = self._encode_chunks(pc.if_else(pa.array(whole), None, column))
        rows = np.flatnonzero(whole)
        parts = [ids[a:b] for a, b in zip(at[[0, *rows]], at[[*rows, len(column)]])]
        size = np.diff(at)
        size[rows] = [len(x) for x in alone]
        return (np.concatenate([parts[0], *(x for pair in zip(alone, parts[1:]) for x in pair)]),
                np.concatenate([[0], np.cumsum(size)]))

    def _encode_chunks(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat(column)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if self.lower:
            data = TO_LOWER[data]
        start, end, first = self._chunks(data, offsets)
        if self.used > REMEMBERED:
            self._forget()
        name = PrefixHash(data).spans(start, end)
        slot = (name >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        place, size = self.start[slot], self.size[slot]
        new = np.flatnonzero(self.keys[slot] != name)
        if len(new):
            coded = pa.array(name[new]).dictionary_encode()
            which = coded.indices.to_numpy()
            example = np.empty(len(coded.dictionary), np.int64)
            example[which] = new
            ids, at, count = self._tokenize(data, start[example], end[example])
            at += self.used
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids[: self.used], np.zeros(len(self.ids) + len(ids), np.uint32)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            place[new], size[new] = at[which], count[which]
            # Of chunks that share a slot, one stays; the others are tokenized again when next met.
            kept = np.unique(slot[example], return_index=True)[1]
            example, at, count = example[kept], at[kept], count[kept]
            where = slot[example]
            self.keys[where], self.start[where], self.size[where] = name[example], at, count
        before = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        return self.ids[ranges(place, size)], before[first]


@functools.lru_cache(maxsize=2)
def chunk_tokenizer(path: str, lower: bool) -> ChunkTokenizer:
    """One tokenizer for each file and worker process."""
    return ChunkTokenizer(path, lower)


def encode_with_end(tokenizer: ChunkTokenizer, column: pa.Array,
                    end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``encode``, with ``end_id`` after each text's ids."""
    ids, at = tokenizer.encode(column)
    out = np.full(len(ids) + len(column), end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(column)), np.diff(at))] = ids
    return out, at + np.arange(len(at))
