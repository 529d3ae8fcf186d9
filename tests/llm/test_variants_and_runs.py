"""Spelling variants and periodic runs, compared with brute force on small made-up texts."""

import random
from collections import Counter

from ledgerline.llm.periodic_runs import collapse_periodic_runs, periodic_runs
from ledgerline.llm.spelling_variants import spelling_variants


def near(a, b):
    """Whether one letter inserted, deleted or replaced makes ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected_variants(said, least, times):
    words = {w: n for w, n in said.items() if n >= least}
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(around[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: f if f and words[f] >= times * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(around[w]), words.get(form[w])) for w in words}


def test_spelling_variants(spark):
    rng = random.Random(4)
    said = Counter()
    for _ in range(60):
        word = "".join(rng.choice("abéÿ") for _ in range(rng.randint(3, 6)))
        said[word] += rng.choice([1, 2, 3, 9, 30, 200])
    said.update({"aaaa": 900, "aaaaa": 40, "aaaaaa": 3})
    tokens = [w for w, n in said.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [" 1".join(tokens[k : k + 50]).replace("a", rng.choice("aA")) for k in range(0, len(tokens), 50)]
    rows = [(i, t, "x", 1, False) for i, t in enumerate([*texts, None, "", "É É é - 12"])]
    table = spark.createDataFrame(rows, "doc_id long, text string, word string, n int, first boolean")
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants(table, least_letters=3, least_count=2, times=5).collect()}
    want = expected_variants(said, 2, 5)
    assert got == want
    assert any(w[0] and w[0] != w[1] for w in want.values())  # some forms have forms themselves
    assert spelling_variants(table.limit(0)).count() == 0


def expected_runs(words, least, repeats):
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            smaller = any(all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q))
            if length >= max(least, repeats * q) and j > i and not smaller:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts(count):
    rng = random.Random(6)
    for _ in range(count):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 50))]
        start, period = rng.randint(0, len(words)), rng.randint(1, 9)
        yield words[:start] + [words[start + k % period] if start + period < len(words) else "z" for k in range(len(words) - start)]


def test_periodic_runs():
    held = 0
    for words in periodic_texts(1500):
        for repeats in (2, 3, 4):
            want = expected_runs(words, 6, repeats)
            held += len(want)
            assert [tuple(r) for r in periodic_runs(words, 6, repeats).tolist()] == want
    assert held > 2000


def test_collapsed_texts(spark):
    texts = [" ".join(words) for words in periodic_texts(60)]
    texts += [None, "", " \n", "one\ttwo " * 50_000, "ja " * 7, "ja " * 7, "ja " * 5]
    table = spark.createDataFrame([(i // 2, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, id int, runs string")
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 100_000, 2)] if len(words) > 1000 else expected_runs(words, 6, 4)
        over = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i // 2, runs, " ".join(w for k, w in enumerate(words) if k not in over)))
    got = [(r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_periodic_runs(table).collect()]
    assert sorted(got) == sorted(want)
    assert collapse_periodic_runs(table.limit(0)).count() == 0
