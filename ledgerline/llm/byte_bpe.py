"""Byte-level BPE as a finite-state transducer that is built while it runs.

Merging pairs by rank gives every prefix of a text exactly one last token, and a token may
follow another exactly when no merge reaches over the border between them before both are
complete. So a text can be read byte by byte: a reading is a chain of fitting tokens and a
partly read next one. The transducer's states are sets of such readings, made when a text
first leads to them. As soon as all readings agree on a token, it is written, which takes no
more than a few bytes of lookahead. What follows it is then merged as if it stood alone, so a
state need not know what was written before it, and few states serve all texts.

Decoding joins the tokens' bytes and passes them through an incremental UTF-8 decoder, which
holds a character cut by a token's end until the rest of it arrives.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from math import inf

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts were split before merging: contractions, then words, numbers and
#: other symbols with at most one space before them, then white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No piece of such a pattern goes on from other characters to a space.
_SURE_CUT = regex.compile(r"(?<=\S) ")
_STRETCH = 1 << 20
_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _State(dict):
    """A set of readings, each a chain of tokens not written yet and a place in the tree of tokens.

    Its items are the moves tried so far: for a byte, the next state and the ids written.
    """

    __slots__ = ("machine", "readings", "rest")

    def __init__(self, machine: MergeTransducer, readings: tuple):
        self.machine = machine
        self.readings = readings
        self.rest = _little_endian(next(chain for chain, node in readings if node == 0))

    def __missing__(self, byte: int) -> tuple[_State, bytes]:
        move = self[byte] = self.machine.move(self.readings, byte)
        return move


class MergeTransducer:
    """Turns bytes into token ids, written as unsigned 32-bit integers, low byte first.

    Up to ``most_states`` states are kept. Beyond that the machine goes on with new ones.
    """

    def __init__(self, ranks: dict[bytes, int], most_states: int = 200_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.most_states = most_states
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.inner = {0}
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._climbs: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        nodes = 1
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                self.inner.add(node)
                node = self.children.setdefault(node << 8 | byte, nodes)
                nodes += node == nodes
            self.token_at[node] = rank
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.start = self._state((((), 0),))

    def _state(self, readings: tuple) -> _State:
        state = self.states.get(readings)
        if state is None:
            state = self.states[readings] = _State(self, readings)
        return state

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts whose merge makes the token (one for a byte); None if merging never leads to it."""
        if token not in self._halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank >= self.ranks[token]:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = tuple(parts) if len(parts) <= 2 else None
        return self._halves[token]

    def _climb(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of the token while it is merged, with the rank of the merge that ends it."""
        steps = self._climbs.get((token, side))
        if steps is None:
            steps, part, ends = [], self.tokens[token], inf
            while len(part) > 1:
                steps.append((part, ends))
                part, ends = self.halves(part)[side], self.ranks[part]
            steps.append((part, ends))
            steps.reverse()
            self._climbs[token, side] = steps
        return steps

    def fits(self, before: int, after: int) -> bool:
        """Whether both tokens are completed before any merge reaches over the border between them."""
        lefts, rights, rank = iter(self._climb(before, 1)), iter(self._climb(after, 0)), self.ranks.get
        (left, left_ends), (right, right_ends) = next(lefts), next(rights)
        while True:
            across = rank(left + right, inf)
            if across < left_ends and across <= right_ends:
                return False
            if left_ends == right_ends == inf:
                return True
            if left_ends <= right_ends:
                left, left_ends = next(lefts)
            else:
                right, right_ends = next(rights)

    def move(self, readings: tuple, byte: int) -> tuple[_State, bytes]:
        """The state that a byte leads to, and the ids on which all its readings agree."""
        if len(self.states) >= self.most_states:
            self._restart()
        children, inner, ahead = self.children, self.inner, []
        for chain, node in readings:
            node = children.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at.get(node)
            if token is not None and self.halves(self.tokens[token]) is not None and (not chain or self.fits(chain[-1], token)):
                ahead.append(((*chain, token), 0))
            if node in inner:
                ahead.append((chain, node))
        first = ahead[0][0]
        sure = min([len(chain) for chain, _ in ahead])
        while any([chain[:sure] != first[:sure] for chain, _ in ahead]):
            sure -= 1
        return self._state(tuple([(chain[sure:], node) for chain, node in ahead])), _little_endian(first[:sure])

    def encode(self, data: bytes) -> bytes:
        """The ids of a piece of text."""
        state, written = self.start, b""
        for byte in data:
            state, ids = state[byte]
            if ids:
                written += ids
        return written + state.rest


def _little_endian(ids: tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBPE(dict):
    """Encodes and decodes texts; as a dictionary, it holds the ids of pieces met before.

    A text is split by ``pattern`` and each piece goes through the transducer on its own.
    Up to ``remembered`` short pieces are kept with their ids.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 600_000):
        super().__init__()
        self.machine = MergeTransducer(ranks)
        self.split = regex.compile(pattern).findall
        self.remembered = remembered

    def __missing__(self, piece: str) -> bytes:
        ids = self.machine.encode(piece.encode())
        if len(piece) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text, a stretch at a time."""
        start = 0
        while len(text) - start > _STRETCH and (cut := _SURE_CUT.search(text, start + _STRETCH)):
            yield b"".join(map(self.__getitem__, self.split(text[start : cut.start()])))
            start = cut.start()
        yield b"".join(map(self.__getitem__, self.split(text[start:] if start else text)))

    def decode(self, stretches: Iterable[bytes]) -> Iterator[str]:
        """The text of ids that arrive in stretches, as far as its characters are complete."""
        token, decoder = self.machine.tokens.__getitem__, codecs.getincrementaldecoder("utf-8")("replace")
        for ids in stretches:
            yield decoder.decode(b"".join(map(token, np.frombuffer(ids, dtype="<u4").tolist())))
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=1)
def _coder(ranks_path: str, pattern: str) -> ByteBPE:
    """One coder for all tasks of a worker process."""
    return ByteBPE(read_ranks(ranks_path), pattern)


def _digest(parts: Iterable[bytes]) -> str:
    digest = sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def encode_decode_bytes(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    digests: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's byte-level token ids and the text decoded from them.

    Returns the id (a whole number), ``n_tokens``, ``ids`` (array of int) and ``decoded``.
    The ids are those of merging each piece of the text by the ranks in the file, which the
    workers read; strings of special tokens are ordinary text. With ``digests`` the last two
    columns hold SHA-256 digests instead: of the ids as little-endian unsigned 32-bit
    integers, and of the decoded text in UTF-8. Null and empty texts have no tokens and
    decode to an empty text. Texts of any length are read a stretch at a time. Repeated rows
    give repeated results, an empty table gives an empty one, and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(ranks_path, pattern)
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                rows = []
                for row, text in batch.iloc[at : at + _ROWS].itertuples(index=False):
                    stretches = list(coder.encode(text or ""))
                    count = sum(map(len, stretches)) // 4
                    decoded = coder.decode(stretches)
                    if digests:
                        rows.append((row, count, _digest(stretches), _digest(map(str.encode, decoded))))
                    else:
                        rows.append((row, count, np.frombuffer(b"".join(stretches), dtype="<u4").astype(np.int32), "".join(decoded)))
                yield pd.DataFrame(rows, columns=[id_col, "n_tokens", "ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(run, f"`{id_col}` long, n_tokens long, ids {'string' if digests else 'array<int>'}, decoded string")
