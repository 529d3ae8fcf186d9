"""BPE encoding and decoding of whole texts, split where no token can reach across.

A byte pair that occurs inside no vocabulary token can never be merged over, so a cut
between its two bytes changes nothing: the fragments on both sides are encoded on their
own and their ids concatenated. White space is the outermost such cut. What stands
between white space repeats a great deal in any text, so each task encodes a distinct
piece once and remembers the result, up to a fixed number of pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: Rows returned at a time, so that a task holds the ids of few texts.
_ROWS = 500
_PIECE = re.compile(r"[^\x20\x09-\x0D]+")
#: Characters that normalising only puts in lower case, each on its own.
_PLAIN = re.compile("[!-~\u00C0-\u012F\u0131-\u024F]+")


class Encoded(NamedTuple):
    """How many ids a piece has, and its ids and tokens as text, joined by a space."""

    count: int
    ids: str
    tokens: str


def _concat(parts: list[Encoded]) -> Encoded:
    if len(parts) == 1:
        return parts[0]
    return Encoded(sum([p.count for p in parts]), " ".join([p.ids for p in parts]), " ".join([p.tokens for p in parts]))


class FragmentEncoder:
    """Encodes a text piece by piece with the vocabulary of a ``tokenizers`` BPE file.

    The file must lower-case its text, split words by a pattern that drops white space and
    spell them in byte symbols. Every word is cut at its forced boundaries, and the merges
    run inside the fragments only. Up to ``remembered`` pieces, and as many words, are
    kept with their results.
    """

    def __init__(self, tokenizer_path: str, remembered: int = 500_000):
        whole = Tokenizer.from_file(tokenizer_path)
        with open(tokenizer_path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.normalise = whole.normalizer.normalize_str
        self.split_words = whole.pre_tokenizer.pre_tokenize_str
        splitter = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.plain_words = regex.compile(splitter).findall
        self.bytes_of = {c: to_bytes(chr(c))[0][0] for c in range(33, 0x250) if _PLAIN.match(chr(c).lower())}
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.last = models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix) if suffix else self.inner
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.joined = {pair for token in model["vocab"] for pair in pairwise(token.removesuffix(suffix))}
        self.known: dict[str, Encoded] = {}
        self.known_words: dict[str, Encoded] = {}
        self.remembered = remembered

    def fragments(self, word: str) -> list[str]:
        """The word cut between each two symbols that no token holds side by side."""
        if self.joined.issuperset(pairwise(word)):
            return [word]
        cuts = [i for i, pair in enumerate(pairwise(word), 1) if pair not in self.joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _word(self, word: str) -> Encoded:
        *inner, last = self.fragments(word)
        tokens = [t for fragment in inner for t in self.inner.tokenize(fragment)] + self.last.tokenize(last)
        return Encoded(len(tokens), " ".join([str(t.id) for t in tokens]), " ".join([t.value for t in tokens]))

    def words(self, part: str) -> list[str]:
        """The words of a text without white space, in the vocabulary's byte symbols."""
        if _PLAIN.fullmatch(part):
            return [word.translate(self.bytes_of) for word in self.plain_words(part.lower())]
        return [word for word, _ in self.split_words(self.normalise(part))]

    def _part(self, part: str) -> list[Encoded]:
        found = []
        for word in self.words(part):
            one = self.known_words.get(word)
            if one is None:
                one = self._word(word)
                if len(word) <= 64:
                    if len(self.known_words) >= self.remembered:
                        self.known_words.clear()
                    self.known_words[word] = one
            found.append(one)
        return found

    def _piece(self, piece: str) -> Encoded:
        if self.special_cut is None or not self.special_cut.search(piece):
            return _concat(self._part(piece))
        parts: list[Encoded] = []
        for part in self.special_cut.split(piece):
            if part in self.special:
                parts.append(Encoded(1, str(self.special[part]), part))
            elif part:
                parts += self._part(part)
        return _concat(parts)

    def encode(self, text: str | None) -> Encoded:
        """A whole text, null as empty."""
        known, found = self.known, []
        for piece in _PIECE.findall(text or ""):
            one = known.get(piece)
            if one is None:
                one = self._piece(piece)
                if len(piece) <= 64:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[piece] = one
            if one.count:
                found.append(one)
        return _concat(found)


@lru_cache(maxsize=1)
def _encoder(tokenizer_path: str, remembered: int) -> FragmentEncoder:
    """One encoder for all tasks of a worker process."""
    return FragmentEncoder(tokenizer_path, remembered)


def encode_decode(
    docs: DataFrame,
    tokenizer_path: str,
    digests: tuple[str, ...] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
    remembered: int = 500_000,
) -> DataFrame:
    """Each row's token ids and the text decoded from them.

    Returns the id, ``n_tokens``, ``ids`` (array of int) and ``decoded``. The results are
    those of encoding the whole text with the file's tokenizer, without adding special
    tokens, and decoding all ids again; the file must decode by joining tokens with a
    space, as one without a decoder does. With ``digests`` naming ``ids`` or ``decoded``,
    that column holds the SHA-256 of its text instead (ids in decimal, joined by one
    space). Each worker remembers up to ``remembered`` pieces, about 250 MB at 500,000. Null and empty texts have no tokens and decode to an empty text; repeated
    rows give repeated results; an empty table gives an empty one.
    """
    id_type = "string" if "ids" in digests else "array<int>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        encoder = _encoder(tokenizer_path, remembered)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.iloc[at : at + _ROWS]
                counts, ids, texts = [], [], []
                for text in part["text"]:
                    whole = encoder.encode(text)
                    counts.append(whole.count)
                    if "ids" in digests:
                        ids.append(sha256(whole.ids.encode()).hexdigest())
                    else:
                        ids.append(np.array(whole.ids.split(), dtype=np.int32))
                    texts.append(sha256(whole.tokens.encode()).hexdigest() if "decoded" in digests else whole.tokens)
                yield pd.DataFrame({id_col: part["id"], "n_tokens": counts, "ids": ids, "decoded": texts})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"`{id_col}` long, n_tokens long, ids {id_type}, decoded string")
