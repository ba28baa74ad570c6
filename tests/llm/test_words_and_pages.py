"""Spelling variants and phrases against brute force, and main text on made-up pages."""

import re
from collections import Counter

import numpy as np
import pytest

from skein.llm.labelled_pages import labelled_pages
from skein.llm.main_text import PageModel, Tree, extract_main_text, main_texts
from skein.llm.phrases import Permutation, collocations, read_filter, write_filter
from skein.llm.spelling import spelling_variants

LETTERS = "abcdefé"


def words_of(draw, count, least=7, most=10):
    return ["".join(draw.choice(list(LETTERS), draw.integers(least, most + 1))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Frequent words, words one letter away from them, and odd texts."""
    draw = np.random.default_rng(8)
    base, texts = words_of(draw, 40), []
    for word in base:
        near = [word[:i] + c + word[i + k:] for i in range(len(word)) for k in (0, 1) for c in ("", "a", "b")]
        texts.append(" ".join([word] * int(draw.integers(2, 60)) + [str(x) for x in draw.choice(near, 12)] * 2))
    chain = ["abcabcab"] * 2 + ["abcabcac"] * 25 + ["abcabcacc"] * 260
    return [*texts, " ".join(chain), "aaaaaaa aaaaaaaa aaaaaaa aaaaaaaa", "ÀbcdefG,àbcdefg;ÀBCDEFG 12abcdefg34abcdefg", None, "",
            "x" * 3000 + " " + "x" * 3000, "x" * 3001 + "-" + "x" * 3001, texts[0], texts[0]]


def variants(texts):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(long) - len(short) > 1 or a == b:
            return False
        i = next((i for i in range(len(short)) if short[i] != long[i]), len(short))
        return short[i + (len(short) == len(long)):] == long[i + 1:]

    links = {w: [x for x in n if near(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(links[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(links[w]), n.get(form[w])) for w in n}


def test_spelling_variants_match_all_pairs(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n bigint, text string, word string")
    want = variants(texts)
    assert any(r[1] for r in want) and any(r[1] != r[2] != r[0] for r in want)
    rows = [tuple(r) for r in spelling_variants(df.repartition(5)).collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert spelling_variants(df.limit(0)).count() == 0


def test_filters_and_permutations_can_be_undone():
    draw = np.random.default_rng(1)
    for bits in (4, 7, 34, 62, 64):
        x, stir = (draw.integers(0, 1 << min(bits, 63), 500, np.uint64) for _ in range(2))
        order = Permutation(bits)
        assert (order.undo(order.apply(x, stir), stir) == x).all()
        if bits < 64:
            columns = np.sort(x), stir, x % np.uint64(3), np.full(500, 70_000, np.uint64)
            assert all((a == b).all() for a, b in zip(read_filter(write_filter(*columns, bits), bits), columns))


def best_phrases(rows, least, top):
    f, n = {}, Counter()
    for lang, text in rows:
        count = f.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").encode().lower().decode()):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            count.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    want = []
    for lang, count in f.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                   for q, b in often.items()):
                continue
            score, cut = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        want += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return want


def test_collocations_match_plain_counting(spark):
    draw = np.random.default_rng(2)
    words = [*words_of(draw, 9, 1, 3), "New", "york", "city", "x\x01", "é!"]
    rows = []
    for i in range(120):
        text = " ".join(draw.choice(words, int(draw.integers(0, 60))))
        rows.append(([None, "en", "de"][i % 3], f"{text} new york city hall{'.,\n\t'[i % 4]}the end" if i % 5 else text))
    rows += [("fr", None), ("en", ""), ("en", "a a a a a " * 20), *rows[:9]]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, words int").repartition(4)
    for least, top in ((5, 2000), (3, 7)):
        want = best_phrases(rows, least, top)
        assert sorted(tuple(r) for r in collocations(df, least=least, top=top).collect()) == sorted(want)
    assert collocations(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return PageModel(labelled_pages())


def test_labels_of_unseen_pages(model):
    right = total = 0
    for tree in map(Tree, labelled_pages(200, seed=77)):
        main = model.main([tree]) >= 0.5
        total += len(tree.blocks)
        right += sum(main[node] == tree.label[node] for node, _ in tree.blocks)
    assert right > 0.99 * total


def test_marginals_equal_sums_over_all_labellings(model):
    tree = Tree("<body><nav><a href='/'>x</a></nav><article><p>Some text.</p><div class=ad>y</div></article>")
    suits = [sum(model.weights.get(f, 0) for f in x) for x in tree.features()]
    count, total = np.zeros(len(suits)), 0.0
    for labelling in np.ndindex(*[2] * len(suits)):
        if labelling[0] == 0:
            weight = np.exp(sum(s for s, y in zip(suits, labelling) if y) + sum(
                model.pairs[labelling[p], y] for p, y in zip(tree.parent[1:], labelling[1:])))
            total += weight
            count += weight * np.array(labelling)
    assert np.allclose(model.main([tree]), count / total)


def test_main_text_of_odd_pages(spark, model):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<article><h1>A  &amp;\n title</h1><p><b>One<br>two<i> thr</i>ee.<p>Four &eacute; &#x1F600;.<script>var a='</p>';"
            "</script><!-- no --><p></article><footer>End</footer>")
    want = "A & title\nOne two three.\nFour é \U0001F600."
    assert main_texts([page, None, "", "<", "<div>" * 3000 + "x"], model)[:4] == [want, "", "", ""]
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None), (None, "v", "", "x")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = sorted(map(tuple, extract_main_text(df, model).collect()), key=str)
    assert found == sorted([(1, "u", want, len(want))] * 2 + [(2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_main_text(df.limit(0), model).count() == 0
