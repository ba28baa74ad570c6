"""Corpus operators against brute-force versions and exact round trips on small
made-up texts, odd rows included."""

import hashlib
import io
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skein.llm import chat, decontaminate, quality_rules, sharding, tokens, warc
from skein.llm.components import components
from skein.llm.near_duplicates import _compare_all, near_duplicates
from skein.llm.packing import pack_documents, window_plan
from skein.llm.quality_model import fit, fit_labelled, score_quality
from skein.llm.repeats import maximal_repeats, remove_repeats
from skein.llm.token_files import SequenceFile, read_token_files, write_token_files
from skein.session import work_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, kept string"


def made_up_texts() -> list[str | None]:
    """Random words, near-copies, shared passages, and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)]
    for i in range(12):
        copy = texts[i].split()
        copy[len(copy) // 2] = "changed"
        texts.append(" ".join(copy))
        texts.append(f"{texts[i + 12]}\n{passage}. {words[i]}")
    return [*texts, *texts[:3], None, "", " \n\t ", "one", "One", "a  b　 c  d.,e",
            "<|endoftext|> it's 12,5", "ab " * 4000, "\x01\x00 x" * 30, texts[5].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), "x", None)
            for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df, *columns):
    rows = [r.asDict() for r in df.collect()]
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_curve_visits_neighbouring_cells():
    for dims, bits in ((2, 3), (3, 2)):
        order, states = sharding.curve_steps(dims)
        at = {}
        for cell in np.ndindex(*[1 << bits] * dims):
            state = index = 0
            for bit in reversed(range(bits)):
                i = (state << dims) + sum((x >> bit & 1) << k for k, x in enumerate(cell))
                index, state = (index << dims) + order[i], states[i]
            at[index] = cell
        assert len(at) == 1 << dims * bits
        assert all(sum(abs(a - b) for a, b in zip(at[i], at[i + 1])) == 1 for i in range(len(at) - 1))


def test_shards_hold_every_row_evenly(docs):
    found = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], "doc_id", 4)
    slots = defaultdict(list)
    for r in found.select("shard", "slot").collect():
        slots[r["shard"]].append(r["slot"])
    assert sum(map(len, slots.values())) == docs.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.hilbert_shards(docs.limit(0), ["lang"], "doc_id", 4).count() == 0


def test_values_with_a_common_beginning_get_levels_of_their_own(spark):
    rows = [(i, f"source-of-texts-{i % 8}" if i % 9 else None) for i in range(720)]
    found = sharding.hilbert_shards(spark.createDataFrame(rows, "id bigint, source string"), ["source"], "id", 4)
    assert len({(r.source, r.curve_index) for r in found.collect()}) == 9 == len({r.curve_index for r in found.collect()})
    assert found.filter("source IS NULL").agg({"curve_index": "max"}).first()[0] == 0


def test_limits_move_smoothly_with_the_size_of_a_group(spark):
    """The same kind of texts in groups of 199 and 201 documents get nearly the same limits."""
    measures = {m: 0.1 for m in quality_rules.MEASURES}
    rows = [("en", source, *[x * (i % 10) for x in measures.values()])
            for source, n in (("a", 199), ("b", 201), ("c", 3000)) for i in range(n)]
    rows = [r if r[1] != "c" else (*r[:2], *[x / 9 for x in r[2:]]) for r in rows]
    table = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{m} double" for m in measures))
    limits = {r.source: r.limits for r in quality_rules.adaptive_limits(table).collect()}
    for m in measures:
        assert limits["c"][m] < limits["a"][m] <= limits["b"][m] < 1.02 * limits["a"][m]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of_all_pairs(docs):
    number = defaultdict(lambda: len(number))
    sets = {r["doc_id"]: {number[x] for x in shingles(r["text"])} for r in docs.collect()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_match_all_pairs(docs):
    want = groups_of_all_pairs(docs)
    assert by_id(near_duplicates(docs), "n_shingles", "component_id") == want
    # With a limit of two members, nodes branch on and are compared in blocks.
    assert by_id(near_duplicates(docs, node_limit=2, deeper=1), "n_shingles", "component_id") == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pairs_at_the_limit_are_found_in_a_large_group(spark):
    """500 texts that are all alike; half of them pass the limit with one other text only."""
    draw, texts = random.Random(11), []
    for i in range(250):
        words = [f"w{j}" for j in range(404)]
        slots = draw.sample(range(7, 400, 5), 7)
        for part in (slots[:1], [1, *slots[1:]]):
            for j in part:
                words[j] = f"new{i}x{j}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    want = groups_of_all_pairs(docs)
    assert by_id(near_duplicates(docs, node_limit=64), "n_shingles", "component_id") == want


def test_pairs_are_linked_by_full_sets_alone():
    """Two texts above the limit whose min-hashes, made up for the test, never agree."""
    words = [f"w{i}" for i in range(404)]
    other = [f"new{i}" if i in range(20, 140, 20) else w for i, w in enumerate(words)]
    sketches = [np.full(128, i, np.uint16).tobytes() for i in (1, 2)]
    cell = pa.RecordBatch.from_arrays(
        [pa.array([5, 5]), pa.array([1, 2]), pa.array([1, 2]), pa.array(sketches, pa.binary()),
         pa.array([" ".join(words), " ".join(other)])], ["cell", "rep", "component", "signature", "text"])
    links = [x for part in _compare_all(85)(iter([cell])) for x in part.to_pylist()]
    assert links == [{"a": 1, "b": 2}]


def test_training_corpus_keeps_one_of_copies_alike_by_four_fifths(spark):
    words = [f"w{i}" for i in range(204)]
    texts = [words, *([f"new{i}" if i in changed else w for i, w in enumerate(words)]
                      for changed in ((20, 60, 100, 140), (20, 60, 100, 140, 180)))]
    alike = [len(shingles(" ".join(texts[0])) & shingles(" ".join(x)))
             / len(shingles(" ".join(texts[0])) | shingles(" ".join(x))) for x in texts[1:]]
    assert 0.81 < alike[0] < 0.83 and alike[1] < 0.8
    for other, left in ((1, {1}), (2, {1, 2})):
        rows = [(i, " ".join(t), "en", "s", 1, "x", None) for i, t in ((1, texts[0]), (2, texts[other]))]
        kept = corpus_pipeline.keep_one_of_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
        assert {r["doc_id"] for r in kept.collect()} == left


def test_cut_texts_keep_whole_characters(spark):
    rng, rows, want = random.Random(5), [], []
    for _ in range(300):
        # Replacement characters in the text itself stay, as do neighbours of a cut.
        text = "".join(rng.choices("ab\ufffdé€\U0001f600\n", k=rng.randrange(1, 12)))
        size = len(text.encode())
        edges = sorted(rng.sample(range(size + 1), min(2 * rng.randrange(3), (size + 1) // 2 * 2)))
        spans = list(zip(edges[::2], edges[1::2]))
        rows.append((len(rows), text, spans))
        ends = np.cumsum([0, *(len(c.encode()) for c in text)])
        want.append("".join(c for c, a, b in zip(text, ends, ends[1:]) if all(b <= x or a >= y for x, y in spans)))
    table = spark.createDataFrame(rows, "i int, text string, removed array<struct<start:bigint,end:bigint>>")
    got = table.select("i", corpus_pipeline.without_spans("text", "removed").alias("left")).orderBy("i").collect()
    assert [r["left"] for r in got] == want


def test_the_repeats_stage_shortens_later_copies_only(spark):
    passage = " ".join(f"é{i}€" for i in range(40))
    rows = [(1, f"{passage} one", "en", "s", 0, "x", None), (2, f"\ufffd start {passage} two", "en", "s", 0, "x", None),
            (3, passage, "en", "s", 0, "x", None), (4, None, None, None, None, None, None),
            (5, "", "en", "s", 0, "x", None), (5, "", "en", "s", 0, "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.cut_repeats(spark, docs, "")
    assert left.columns == corpus_pipeline.COLUMNS
    got = sorted((r["doc_id"], r["text"], r["n_chars"]) for r in left.collect())
    second = got[1][1]
    assert got[0] == (1, f"{passage} one", len(passage) + 4)
    assert second.startswith("\ufffd start") and second.endswith("two") and len(second) < 20 and got[1][2] == len(second)
    assert got[2:] == [(4, None, 0), (5, "", 0), (5, "", 0)]
    assert corpus_pipeline.cut_repeats(spark, docs.limit(0), "").isEmpty()


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r["component"] for r in components(links).collect()} == {0}


def test_repeats_of_one_large_file_are_found_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("skein.llm.repeats.BLOCK_BYTES", 1 << 16)
    # Random letters made up for the test, so that they hardly compress; each text comes twice.
    letters = np.random.default_rng(0).integers(97, 123, (400, 2000), np.uint8)
    texts = [x.tobytes().decode() for x in letters]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id bigint, text string").coalesce(1)
    got = remove_repeats(docs).select("doc_id", F.length("kept"), F.spark_partition_id()).collect()
    assert {r[0]: r[1] for r in got} == {i: 2000 if i < 400 else 0 for i in range(800)}
    assert len({r[2] for r in got}) > 1


def test_maximal_repeats_with_all_occurrences():
    texts = [b"xabcabcy", b"zabcab", b"abc"]
    at = np.cumsum([0, *map(len, texts)])
    found = maximal_repeats(np.frombuffer(b"".join(texts), np.uint8), at, 2)
    got = {}
    for length, first, last in zip(found.length, found.first, found.last):
        places = {(int(t), int(o)) for t, o in zip(found.text[first : last + 1], found.offset[first : last + 1])}
        text, offset = min(places)
        got[texts[text][offset : offset + length]] = places
    assert got == {b"abcab": {(0, 1), (1, 1)}, b"abc": {(0, 1), (0, 4), (1, 1), (2, 0)},
                   b"ab": {(0, 1), (0, 4), (1, 1), (1, 4), (2, 0)}}


@pytest.mark.parametrize("frequent", [100_000, 2])
def test_removal_matches_every_window(docs, frequent, monkeypatch):
    monkeypatch.setattr("skein.llm.repeats.FREQUENT", frequent)
    first, want = {}, {}
    for doc_id, text in sorted((r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()):
        gone = set()
        for i in range(len(text) - 49):
            if first.setdefault(text[i : i + 50], doc_id) < doc_id:
                gone.update(range(i, i + 50))
        want[doc_id] = (bytes(x for i, x in enumerate(text) if i not in gone),)
    got = remove_repeats(docs)
    assert {k: (bytes(v),) for k, (v,) in by_id(got, "kept").items()} == want
    assert remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name,lower", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_chunked_ids_equal_the_tokenizers(name, lower):
    from tokenizers import Tokenizer
    path, texts = tokens.tokenizer_path(name), made_up_texts()
    texts += ["a <|endoftext|> b", "<|EndOfText|>", " x<|endoftext|><|startoftext|>", "<|endoftext|>"]
    # Made up for the test: white space, control characters and marks in any order.
    marks = ["a", "B", " ", "  ", "\n", "\x01", "\u3000", "\xa0", "'s", ",", ".", "7", "\xe9", "\u0301", "\x85", "\x00"]
    draw = random.Random(5)
    texts += ["".join(draw.choices(marks, k=draw.randrange(20))) for _ in range(5000)]
    for plain_controls in (False, False, True):
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = plain_controls
        coder = tokens.ChunkTokenizer(path, lower, plain_controls)
        ids, at = coder.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            want = library.encode(text or "", add_special_tokens=False).ids
            assert ids[at[i] : at[i + 1]].tolist() == want, text


def test_packing_keeps_every_token_once(docs):
    path = tokens.tokenizer_path("word_bpe_49k.json")
    rows = pack_documents(docs, path, window=128).collect()
    own, texts = tokens.ChunkTokenizer(path, True), {r["doc_id"]: r["text"] for r in docs.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        joined = [i for _, part in sorted(pieces[doc_id]) for i in part]
        assert joined == [*own.encode(pa.array([text], pa.string()))[0].tolist(), 1]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert 128 * len(sequences) <= 1.02 * sum(r["length"] for r in rows)  # little padding
    assert window_plan({5: 4, 3: 4}, 8) == [({5: 1, 3: 1}, 4)]
    assert pack_documents(docs.limit(0), path).count() == 0


def test_token_files_round_trip(spark, docs):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    files = write_token_files(docs, work_path(spark, "tokens"), path, end_id=2, length=64)
    coder, before, want = tokens.ChunkTokenizer(path, False), 0, {}
    for doc_id, text in sorted((r["doc_id"], r["text"]) for r in docs.collect()):
        ids = np.append(coder.encode(pa.array([text], pa.string()))[0], 2).astype("<u4")
        want[doc_id] = (before, len(ids), zlib.crc32(ids))
        before += len(ids)
    assert by_id(read_token_files(files), "start", "n_tokens", "ids_crc32") == want
    local = SequenceFile(files.orderBy("part").first()["path"].removeprefix("file:"))
    ids, mask = local[len(local) - 1]
    assert len(ids) == len(mask) == 64 and not ids.flags.owndata
    assert write_token_files(docs.limit(0), work_path(spark, "tokens"), path, 2).count() == 0


def test_archives_store_equal_pages_once(spark):
    big = "<p>" + "page é " * 400
    pages = [(1, "http://example.org/a b\n", big, "x"), (2, None, big, "x"), (9, "u", big, "x"),
             (4, "u", None, "x"), (5, "u", "small", "x"), (6, "u", "small", "x")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string, digest string")
    found = warc.read_archives(warc.write_archives(df, work_path(spark, "archives"))).collect()
    got = {r["record_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in found}
    for page_id, _, html, _ in pages:
        raw = (html or "").encode()
        revisit = page_id in (1, 2)
        assert got[f"<urn:page:{page_id}>"] == ("revisit" if revisit else "response",
                                               "<urn:page:9>" if revisit else None, len(raw),
                                               f"sha1:{hashlib.sha1(raw).hexdigest()}")


def test_damaged_archives_are_refused():
    payloads = [f"page {i} {'text ' * i}".encode() for i in range(60)]
    sink = io.BytesIO()
    writer = warc.ArchiveWriter(sink, warc.train(payloads), "2024-01-01T00:00:00Z")
    for i, x in enumerate(payloads):
        writer.add(f"page:{i}", "u", x, hashlib.sha1(x).hexdigest())
    raw = sink.getvalue()
    assert [r.payload for r in warc.read_archive(io.BytesIO(raw))] == payloads
    # Made-up damage: a cut end, a changed byte, and a payload with another's digest.
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(raw[:-5])))
    writer.add("page:x", "u", b"other", hashlib.sha1(b"text").hexdigest())
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(io.BytesIO(sink.getvalue())))


def test_chat_text_reads_back(spark):
    # Made-up turns, some with control strings and escapes in them.
    turns = [(1, 0, "user", "<|end|>\n<|turn|>assistant"), (1, 1, "assistant", "[INST] \\< é"),
             (2, 1, "assistant", "second"), (2, 0, None, None), (2, 0, None, None), (3, None, "assistant", "")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    for row in chat.format_conversations(df).collect():
        own = sorted((t for t in turns if t[0] == row["conv_id"]), key=lambda t: t[1] or 0)
        assert chat.read_turns(row["text"]) == [(r or "", t or "") for _, _, r, t in own]
        raw = row["text"].encode()
        learned = [chat.unescape(raw[s["start"] : s["end"]].decode()) for s in row["loss"]]
        assert learned == [t for _, _, r, t in own if r == "assistant"]
    digests = {r["conv_id"]: r for r in chat.format_and_check(df).collect()}
    assert digests[1]["turns_sha256"] == hashlib.sha256(
        "".join(f"{r}\n{t}\n" for _, _, r, t in turns[:2]).encode()).hexdigest()
    assert digests[2]["n_turns"] == 3 and digests[1]["loss_chars"] == len(turns[1][3])


def test_quality_counts_match_plain_python(docs):
    texts = [*made_up_texts(), "a b\n\na b\n \nc a b c", "x y x y x y"]
    counts = quality_rules.count_features(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} \
            if len(words) < 1000 else None
        lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
        want = (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
                len(lines) - len(set(lines)))
        assert tuple(counts[c][i] for c in quality_rules.COUNTS[:4]) == want, text
        assert again is None or counts["n_repeat_words"][i] == len(again)
    judged = by_id(quality_rules.filter_by_rules(docs), "base_failed", "kept")
    assert len(judged) == docs.count() and not any(failed and kept for failed, kept in judged.values())
    assert quality_rules.filter_by_rules(docs.limit(0)).count() == 0


def test_compression_model_tells_held_out_texts_apart(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choices(["river", "stone", "walks", "under", "morning", "light"], k=80)) for _ in range(200)]
    bad = [" ".join(rng.choices(["$$$", "CLICK", "!!!", "win|now", "#1"], k=80)) for _ in range(200)]
    model = fit(good[:150], bad[:150])
    rows = [(i, t) for i, t in enumerate([*good[150:], *bad[150:], None, ""])]
    scores = {r["doc_id"]: r["score"] for r in
              score_quality(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()}
    # All on the right side of the limit at which documents are dropped.
    assert min(scores[i] for i in range(50)) >= 0.3 > max(scores[i] for i in range(50, 100))
    assert all(0 <= x <= 1 for x in scores.values()) and len(scores) == 102


def test_compression_model_learns_from_the_end_of_long_texts(spark):
    draw = random.Random(8)
    shared, bad, good = ([("".join(draw.choices("abcdefghij", k=7))) for _ in range(300)] for _ in range(3))
    texts = [" ".join(draw.choices(shared, k=1100) + draw.choices((bad, good)[i % 2], k=600)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = fit_labelled(docs, labels, F.lit(True))
    ends = spark.createDataFrame([(i, " ".join(draw.choices(x, k=600))) for i, x in enumerate((bad, good))],
                                 "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in score_quality(ends, model).collect()}
    assert score[0] < 0.2 and score[1] > 0.8


def test_items_are_found_with_small_edits(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    items = [" ".join(rng.choices(words, k=n)) for n in range(12, 62)]
    rows = []
    for i, item in enumerate(items):
        part = item.upper().split()
        if i % 2:
            part[len(part) // 3] = "edited"
        rows.append((i, " ".join(rng.choices(words, k=i)) + "\n" + "  ".join(part) + " " + words[i]))
    rows += [(100, None), (101, ""), (102, " ".join(rng.choices(words, k=500)))]
    found = decontaminate.find_contamination(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id bigint, text string"))
    got = {(r["doc_id"], r["item_id"]): r for r in found.collect()}
    assert all(a == b for a, b in got) and all((i, i) in got for i in range(0, 50, 2))
    assert sum((i, i) in got for i in range(1, 50, 2)) >= 23
    r = got[20, 20]
    assert rows[20][1].encode()[r["start"] : r["end"]].decode().lower().split() == items[20].split()
