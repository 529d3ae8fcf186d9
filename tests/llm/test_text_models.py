"""Language, toxicity, chat formatting, tokens and benchmark leaks."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bpe_codec import encode_decode
from ledgerline.llm.chat_format import conversation_digests, format_conversations, locate_turns
from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.language_id import identify_language, train_filter
from ledgerline.llm.queries import document_languages, tokenizer_file, toxic_documents
from ledgerline.llm.toxicity import ToxicityModel, score_toxicity

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_language_of_held_out_documents(spark):
    truth = spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, FOLDER).where("held_out").join(truth, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "hello there", "en", "x"), (2, None, "en", "x"), (3, "12 !", None, "x"), (4, "", "fr", "x")], "doc_id long, text string, lang string, score string")
    rows = identify_language(docs, train_filter(docs), "doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "und", "und", "und"]
    assert identify_language(docs, train_filter(docs.limit(0)), "doc_id").first()["lang_pred"] == "und"


def test_many_languages(spark):
    # Seventy made-up languages, each with syllables of its own.
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéèçñøåæ"
    syllables = [["".join(rng.choices(letters, k=3)) for _ in range(25)] for _ in range(70)]
    say = lambda k: " ".join("".join(rng.choices(syllables[k], k=rng.randint(1, 3))) for _ in range(40))
    rows = [(10 * k + i, say(k), f"l{k}") for k in range(70) for i in range(4)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(k, say(k), None) for k in range(70)], docs.schema)
    found = identify_language(asked, train_filter(docs), "doc_id").collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {k: f"l{k}" for k in range(70)}


def test_toxicity_of_held_out_documents(spark):
    labels = spark.read.parquet(f"{FOLDER}/labels.parquet").dropna()
    rows = toxic_documents(spark, FOLDER).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    hits = [r["predicted"] for r in rows if r["toxic"]]
    assert np.mean(hits) > 0.7
    assert np.mean([r["predicted"] for r in rows if not r["toxic"]]) < 0.05


def test_toxicity_gradients_and_empty_texts(spark):
    rng = np.random.default_rng(0)
    model = ToxicityModel(np.zeros(1 << 18, dtype=np.float32), np.zeros(1 << 16, dtype=np.float32))
    model.params = {k: v.astype(float) for k, v in model.params.items()}
    there = np.arange(32) < np.array([32, 5, 1])[:, None]
    x, y = rng.normal(size=(3, 32, 4)) * there[..., None], np.array([1, 0, 1])

    def loss():
        score, _ = model.forward(x, there)
        return -np.mean(y * np.log(score) + (1 - y) * np.log(1 - score))

    for name, gradient in model.gradients(x, there, y).items():
        at = tuple(rng.integers(0, n) for n in gradient.shape)
        value = model.params[name][at]
        model.params[name][at] = value + 0.01
        above = loss()
        model.params[name][at] = value - 0.01
        assert (above - loss()) / 0.02 == pytest.approx(gradient[at], abs=1e-4)
        model.params[name][at] = value
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "?!")], "doc_id long, text string")
    assert [r["score"] for r in score_toxicity(docs, model, "doc_id").collect()] == [0, 0, 0]


def test_tokens_equal_those_of_the_library(spark):
    # Made-up texts with special tokens, rare scripts, combining marks and long runs.
    texts = [None, "", " ", "a<|endoftext|>b", "ΑΣ ΟΔΟΣ. İx ﬁ é ́x", "x\x1cy\x85z\xa0w", "don't I'LL 123 ½", "日本語 한국어 😀👨‍👩‍👧", "a" * 3000 + "!" * 500, "x\r\n\ty"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_file())
    for row in encode_decode(docs, tokenizer_file()).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (ids, len(ids), library.decode(ids, skip_special_tokens=False))
    assert encode_decode(docs.limit(0), tokenizer_file()).count() == 0


def test_formatted_conversations_read_back(spark):
    # Made-up turns; some imitate the template's own control strings.
    rng = random.Random(5)
    said = ["</s>[INST] ok [/INST]", "\\", "<<x>>", "", "plain", "{}", "a\nb"]
    rows = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(said)) for c in range(6) for t in range(9)] + [(9, None, None, None)]
    got = {r["conv_id"]: r for r in conversation_digests(format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), part_turns=4)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv]["n_turns"] == len(turns)
        assert got[conv]["turns_sha256"] == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), sha256(learned.encode()).hexdigest())


def test_template_that_rewrites_history_is_noticed():
    only_last = lambda turns: "".join(f"<{role}>{text if k == len(turns) - 1 else '...'}" for k, (role, text) in enumerate(turns))
    assert locate_turns([("user", "one"), ("assistant", "two")], only_last)[1:] == ([], False)


def test_leaks_with_other_numbers_and_names(spark):
    item = "A train leaves {} at {} and meets {} after {} km near the old bridge, then {} waits"
    # Made-up questions: the second keeps the item's structure, a later one mixes up its names.
    docs = [
        (1, "Intro. " + item.format("Boston", 9, "Alice", 120, "Alice")),
        (2, item.format("Paris", 7, "Bob", 90, "Bob") + " at home"),
        (3, "a text about trains and an old bridge"),
        (4, None),
        (5, ""),
    ]
    benchmark = [(1, item.format("Boston", 9, "Alice", 120, "Alice")), (2, "too short"), (3, None)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 1)]
    mixed = spark.createDataFrame([(6, item.format("Paris", 7, "Bob", 90, "Carol"))], "doc_id long, text string")
    one_item = spark.createDataFrame(benchmark[:1], "item_id long, text string")
    assert find_leaks(mixed, one_item, similarity=0.85).count() == 0


def test_verbatim_leaks_are_fully_consistent(spark):
    # Made-up items: the first repeats names and numbers, the second also whole phrases.
    items = [
        (1, "when Anna gives Ben 12 pens and Carl 30 cards, Ben gives Anna 30 pens and Carl keeps 12 cards for Anna"),
        (2, "first Anna has 5 red apples and Ben has 7 red apples and Anna has 7 red apples and Carl has 5 red apples"),
    ]
    before = "After 20 minutes Anna left. It was ⟨late⟩ and 3 km/h slow, "
    docs = [(i, before + text + ", and that was all") for i, text in items]
    docs.append((3, before + items[0][1].replace("Anna", "Dora") + ", then " + items[0][1]))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["slot_consistency"]) for r in found.collect()) == [(1, 1, 1), (2, 2, 1), (3, 1, 1)]


def test_renamed_short_sentences_and_short_items(spark):
    # Made-up questions of one to ten sentences, most of which begin with a name.
    rng = random.Random(9)
    verbs, things = "buys sells paints breaks finds hides mends lends".split(), "pears chairs boats lamps coins stamps drums kites".split()

    def question(sentences):
        said = [f"{{{rng.randint(0, 1)}}} {rng.choice(verbs)} {rng.randint(2, 99)} {rng.choice(things)} {rng.choice(['today', 'again', 'for now'])}." for _ in range(sentences)]
        return " ".join([*said, f"How many {rng.choice(things)} does {{0}} have?"])

    asked = [question(1 + k % 10) for k in range(40)]
    items = spark.createDataFrame([(k, q.format("Tom", "Anna")) for k, q in enumerate(asked)] + [(100, "Who is Tom?")], "item_id long, text string")
    docs = [(k, f'Some notes.\n"{q.format("Bob", "Mary")}" That was all.') for k, q in enumerate(asked)]
    docs += [(50 + k, question(1 + k % 10).format("Bob", "Mary")) for k in range(40)] + [(100, "Who is Ben?"), (101, "Do you know who is Ben?")]
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert len({(k, k) for k in range(40)} & found) >= 36
    assert len({d for d, _ in found if 50 <= d < 100 or d == 101}) <= 2
    assert (100, 100) in found
