"""Byte-level BPE compared with the tiktoken library, on texts made up here."""

import random
from hashlib import sha256

import numpy as np
import pytest
import tiktoken

from ledgerline.llm.byte_bpe import SPLIT_PATTERN, ByteBPE, MergeTransducer, encode_decode_bytes, read_ranks
from ledgerline.llm.queries import BYTE_RANKS, tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(name=BYTE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up(ranks, seed, count):
    rng = random.Random(seed)
    tokens = list(ranks)
    alphabets = ["aab", "abcdest ing", "=- \n\t_*#1290", "čéß漢字😀 a'"]
    for _ in range(count):
        yield "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(0, 60)))
        yield b"".join(rng.choice(tokens) for _ in range(rng.randint(0, 6))).decode("utf-8", "replace")


def test_ids_are_the_library_s(ranks, library):
    coder = ByteBPE(ranks)
    for text in made_up(ranks, 1, 3000):
        ids = list(coder.encode(text))
        assert np.frombuffer(b"".join(ids), dtype="<u4").tolist() == library.encode_ordinary(text)
        assert "".join(coder.decode(ids)) == text


def test_few_states_and_pieces_kept(ranks, library):
    coder = ByteBPE(ranks, remembered=3)
    coder.machine = MergeTransducer(ranks, most_states=20)
    for text in made_up(ranks, 2, 200):
        assert np.frombuffer(b"".join(coder.encode(text)), dtype="<u4").tolist() == library.encode_ordinary(text)


def test_characters_cut_by_a_stretch(ranks):
    coder = ByteBPE(ranks)
    ids = b"".join(coder.encode("😀漢字é"))
    assert "".join(coder.decode(ids[k : k + 4] for k in range(0, len(ids), 4))) == "😀漢字é"


def test_rows(spark, ranks, library):
    long = "some words, 1234 of them\n " * 90_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a" * 5000), (5, long), (5, "another text"), (5, "another text")]
    table = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id long, text string, id int, n_tokens string")
    got = encode_decode_bytes(table, tokenizer_file(name=BYTE_RANKS)).collect()
    assert sorted((r["doc_id"], r["decoded"], r["ids"]) for r in got) == sorted(
        (i, t or "", library.encode_ordinary(t or "")) for i, t in rows
    )
    digests = encode_decode_bytes(table.where("doc_id = 4"), tokenizer_file(name=BYTE_RANKS), digests=True).first()
    ids = np.array(library.encode_ordinary(rows[3][1]), dtype="<u4")
    assert tuple(digests) == (4, len(ids), sha256(ids.tobytes()).hexdigest(), sha256(rows[3][1].encode()).hexdigest())
    assert encode_decode_bytes(table.limit(0), tokenizer_file(name=BYTE_RANKS)).count() == 0
