"""Removal of copies and repeats, compared with brute force on small made-up tables."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from ledgerline.llm.byte_dedup import remove_repeated_bytes
from ledgerline.llm.exact_dedup import exact_dedup
from ledgerline.llm.line_dedup import remove_repeated_lines
from ledgerline.llm.simhash_dedup import simhash, simhash_components
from ledgerline.llm.word_dedup import remove_repeated_words

SCHEMA = "doc_id long, text string, block string, row int, name string, id long"
WORD = re.compile("[^\x20\x09-\x0d]+")


def table(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, None, 5) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    some = [(i, " ".join(rng.choice("ab cd e é".split()) for _ in range(rng.randint(0, 60)))) for i in range(40)]
    return [*some, (50, None), (51, ""), (52, " \n"), (53, "a " * 3000), (54, "a" * 6000), (55, some[3][1]), (56, some[3][1] + " ")]


def test_exact_dedup(spark, texts):
    got = {r["doc_id"]: r for r in exact_dedup(table(spark, texts), block_bytes=16).collect()}
    groups = {}
    for i, text in texts:
        groups.setdefault("".join(WORD.findall(text or "")), []).append((-len(text or ""), i))
    assert len(got) == len(texts)
    for norm, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            row = got[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(members), i == keep)
            assert row["text_sha256"] == sha256(norm.encode()).hexdigest()


def test_exact_dedup_keeps_one_of_repeated_rows(spark):
    got = exact_dedup(table(spark, [(1, "a b"), (1, "a b"), (2, "c")])).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in got) == [(1, False), (1, True), (2, True)]


@pytest.mark.parametrize("radius", [3, 12])
def test_simhash_components(spark, texts, radius):
    got = {r["doc_id"]: r for r in simhash_components(table(spark, texts), radius=radius).collect()}
    prints = {i: simhash(t) for i, t in texts}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= radius)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


def test_repeated_words(spark, texts):
    seen, want = set(), {}
    for i, text in sorted(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 5):
            window = tuple(words[k : k + 6])
            if window in seen:
                gone[k : k + 6] = [True] * 6
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = remove_repeated_words(table(spark, texts), window=6).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want


def test_repeated_bytes(spark, texts):
    data = {i: (t or "").encode() for i, t in texts}
    held = Counter(b[k : k + 9] for b in data.values() for k in range(len(b) - 8))
    for row in remove_repeated_bytes(table(spark, texts), window=9).collect():
        b = data[row["doc_id"]]
        gone = [any(held[b[s : s + 9]] > 1 for s in range(max(0, k - 8), min(k, len(b) - 9) + 1)) for k in range(len(b))]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(b), sum(gone), spans)
        assert bytes(row["bytes"]) == bytes(x for x, g in zip(b, gone) if not g)


def test_repeated_lines(spark):
    passage = [f"line {k} of a passage" for k in range(30)]
    rows = [(1, "\n".join(["first", *passage])), (2, "\n".join(["other", "start", *passage, "end"])), (3, None), (4, "alone"), (5, "")]
    got = {r["doc_id"]: r for r in remove_repeated_lines(table(spark, rows)).collect()}
    assert got[1]["n_removed"] == 0 and got[1]["text"] == rows[0][1]
    assert got[2]["n_removed"] > 15 and {"other", "start", "end"} <= set(got[2]["text"].split("\n"))
    assert [(got[i]["n_removed"], got[i]["text"]) for i in (3, 4, 5)] == [(0, ""), (0, "alone"), (0, "")]


def test_repeated_passages_of_any_length(spark):
    rng = random.Random(11)
    own = lambda n: [f"own line {rng.random()}" for _ in range(n)]
    rows = []
    for n in range(2, 11):
        passage = own(n)
        rows += [own(rng.randint(0, 4)) + passage + own(rng.randint(0, 4)) for _ in range(3)]
    rows += [["same"] * 20, ["", "", *own(1), "", ""], ["a", "b", "a", "b", "a"], ["alone"], ["alone"]]
    seen, want = set(), {}
    for i, lines in enumerate(rows):
        gone = [False] * len(lines)
        for k in range(len(lines) - 1):
            pair = tuple(lines[k : k + 2])
            if pair in seen and any(pair):
                gone[k : k + 2] = [True] * 2
            seen.add(pair)
        want[i] = (len(lines), sum(gone), "\n".join(line for line, g in zip(lines, gone) if not g))
    got = remove_repeated_lines(table(spark, [(i, "\n".join(lines)) for i, lines in enumerate(rows)])).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want
    assert sum(r["n_removed"] for r in got if r["doc_id"] < 27) == 2 * sum(range(2, 11))


def test_rows_that_share_an_id(spark):
    """Each row is judged by its own text, however different the texts behind one id are."""
    passage = " ".join(f"word{k}" for k in range(40))
    rows = [(1, f"{passage} end"), (1, "short"), (1, "one\ntwo\nthree"), (2, f"start {passage}"), (2, "one\ntwo"), (2, "x")]
    docs = table(spark, rows).coalesce(1)
    words = [(r["doc_id"], r["n_removed"], r["text"]) for r in remove_repeated_words(docs, window=10).collect()]
    kept = [(1, 0, f"{passage} end"), (1, 0, "short"), (1, 0, "one two three"), (2, 40, "start"), (2, 0, "one two"), (2, 0, "x")]
    assert sorted(words) == sorted(kept)
    left = [(r["doc_id"], r["n_removed"], bytes(r["bytes"])) for r in remove_repeated_bytes(docs, window=30).collect()]
    size = len(passage)
    gone = [(1, size, b" end"), (1, 0, b"short"), (1, 0, b"one\ntwo\nthree"), (2, size, b"start "), (2, 0, b"one\ntwo"), (2, 0, b"x")]
    assert sorted(left) == sorted(gone)
    lines = [(r["doc_id"], r["n_removed"], r["text"]) for r in remove_repeated_lines(docs).collect()]
    assert sorted(lines) == sorted([*((i, 0, t) for i, t in rows if t != "one\ntwo"), (2, 2, "")])


@pytest.mark.parametrize(
    "operator", [exact_dedup, simhash_components, remove_repeated_words, remove_repeated_bytes, remove_repeated_lines]
)
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
