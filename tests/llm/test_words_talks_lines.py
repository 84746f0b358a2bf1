"""Spelling variants, conversation tries and line-first cleaning against brute-force versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shopforge.llm import conversations, quality, spelling

WORD = re.compile("[^\x20\x09-\x0D]+")


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


# ------------------------------------------------------------------------------------------- spelling variants
def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_hand(texts, min_length=7, min_count=2, dominance=10):
    n = Counter()
    for text in texts:
        n.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= dominance * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


@pytest.fixture(scope="module")
def misspelt():
    """Words with slips of every kind, chains of forms, ties, upper-case accents, a very long word and odd texts."""
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(6, 11))) for _ in range(60)]
    texts = []
    for _ in range(700):
        w = rng.choice(base[:int(60 * rng.random() ** 2) + 1])
        if rng.random() < 0.2:
            i = rng.randrange(len(w))
            w = rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abÉ") + w[i:], w[:i] + rng.choice("abc") + w[i + 1:]])
        texts.append(f"{w.title() if rng.random() < 0.1 else w}1{rng.choice(base)}, x")
    chain = ["abcdefgh"] * 200 + ["abcdefgx"] * 20 + ["abcdefyx"] * 2
    very_long = "".join(rng.choice("xyz") for _ in range(30_000))
    return [*texts, " ".join(chain), f"{very_long} {very_long} {very_long[1:]}-{very_long[1:]}", None, "", "ÀÀÀÀÀÀÀ ÀÀÀÀÀÀÀ ààààààà", texts[0]]


@pytest.mark.parametrize("symbols", [2, 8])
def test_spelling_variants(spark, misspelt, symbols):
    docs = frame(spark, [(i, t, i, "x", "y") for i, t in enumerate(misspelt)], "doc_id int, text string, n int, word string, key string")
    got = [tuple(r) for r in spelling.group_variants(docs, symbols=symbols).collect()]
    want = variants_by_hand(misspelt)
    assert sorted(got, key=lambda r: r[0]) == want
    assert any(w[1] != w[2] and w[1] for w in want) and len({w[2] for w in want}) < len(want)


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert spelling.group_variants(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect() == []


# ------------------------------------------------------------------------------------------- conversation tries
def trie_by_hand(rows):
    talks = {}
    for conv, position, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, [])
            if position is not None:
                talks[conv].append((position, role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(turns)] for c, turns in talks.items()}
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    children = Counter(p[:-1] for p in nodes if p)
    leaves, saved = Counter(), Counter()
    for p, members in nodes.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(members) - 1) * len(p[-1][1]) if p else 0
    return sorted((min(m), len(p), min(nodes[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], hashlib.sha256(
        ",".join(str(c) for c in sorted(m) if len(talks[c]) == len(p)).encode()).hexdigest()) for p, m in nodes.items())


@pytest.fixture(scope="module")
def talks():
    """Made-up turns: shared openings, a talk that a third of all share, turnless and long talks, nulls and repeated rows."""
    rng = random.Random(9)
    rows = []
    for conv in range(400):
        turns = ["hi", "yes?", "help"] if conv % 3 == 0 else [rng.choice("abcä") * rng.randint(1, 2) for _ in range(rng.randint(0, 7))]
        rows += [(conv * 7 - 90, i + 1, ("user", "bot")[i % 2], t) for i, t in enumerate(turns)]
        rows += [] if turns else [(conv * 7 - 90, None, None, None)]
    long = [(5, i, "user", "a" if i < 4 else f"t{i}") for i in range(150)]
    return [*rows, *long, *rows[:3], (3, 1, None, None), (3, 2, "user", ""), (None, 1, "user", "a"), (2, 1, "", ""), (2, None, "x", "y")]


@pytest.mark.parametrize("shard", [1 << 18, 200])
def test_prefix_trie(spark, monkeypatch, talks, shard):
    """One shard, and many with nodes that several of them have."""
    monkeypatch.setattr(conversations, "SHARD_TURNS", shard)
    turns = frame(spark, [(*r, 1, "z") for r in talks], "conv_id int, position int, role string, text string, depth int, ends string")
    got = sorted(tuple(-1 if v is None else v for v in (
        r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256))
        for r in conversations.prefix_trie(turns).collect())
    assert got == trie_by_hand(talks)


def test_packed_ids_are_digested_in_order(spark, monkeypatch):
    rows = [(c, 1, "user", "same") for c in range(3000)]
    got = {r.depth: r.ends_sha256 for r in conversations.prefix_trie(frame(spark, rows, "conv_id long, position int, role string, text string")).collect()}
    assert got[1] == hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()


def test_no_conversations(spark):
    schema = "conv_id long, position int, role string, text string"
    assert conversations.prefix_trie(spark.createDataFrame([], schema)).collect() == []
    root, = conversations.prefix_trie(spark.createDataFrame([(4, None, None, None)], schema)).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.parent_conv_id) == (4, 0, 1, 1, None)


# ------------------------------------------------------------------------------------------- line-first cleaning
def measures_by_hand(text):
    text = text or ""
    words, seen, repeats = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(again)


def prose(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    good = "\n".join(prose(rng, 30) for _ in range(4))
    return {"good": good, "menu": f"Home\nAbout us\n{good}", "notice": f"{good}\nAll rights reserved by nobody.",
            "marks": " ".join(f"w{i}***" for i in range(90)) + "\n" + prose(rng, 60), "table": " | ".join(f"c{i}" for i in range(200)),
            "shout": " ".join(f"W{i}!!" for i in range(90)), "short": prose(rng, 49), "limit": prose(rng, 50), "again": "of the same " * 80,
            "lines": f"{good}\n{good}", "empty": "", "blank": " \n\t\n", "null": None, "crlf": "a\r\na\r\n b\n", "accents": "é\né\n ñandú",
            "huge": "\n".join(prose(rng, 40) for _ in range(6000))}


def test_line_first_cleaning(spark, pages):
    rows = [(i, t, "clash", 1) for i, t in enumerate(pages.values())] + [(None, "x", "clash", 1)]
    got = {r.doc_id: r for r in quality.clean(frame(spark, rows, "doc_id int, text string, kept string, n_words int")).collect()}
    for i, text in enumerate(pages.values()):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures_by_hand(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    by_name = dict(zip(pages, (got[i] for i in range(len(pages)))))
    assert {n for n, r in by_name.items() if r.kept} == {"good", "menu", "notice", "limit", "huge"}
    assert by_name["menu"].text == by_name["good"].text == pages["good"]
    assert by_name["notice"].text == pages["good"] + "\n" and by_name["huge"].text == pages["huge"]
    assert not by_name["marks"].base_failed and by_name["marks"].text == pages["marks"].split("\n")[1]


def test_pieces_do_not_change_measures(pages):
    """Texts judged together get what each gets alone."""
    texts = list(pages.values())
    together = quality._measure(pa.array(texts))
    for i, text in enumerate(texts):
        assert [c[i] for c in together] == [c[0] for c in quality._measure(pa.array([text], pa.string()))]
