"""Toxicity scores from a small recurrent network over every part of a text.

Each word enters with two kinds of numbers: how much more often the word itself, and how
much more often its character triples, stand in toxic texts. A gated recurrent network
reads overlapping windows of words in both directions, attention picks the words that
matter, and the text's score is that of its most toxic window. The network is written and
trained in numpy on a bounded sample of labelled rows; scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.anchors import RollingHash, byte_codes

_CODES = byte_codes()
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_WORD_SLOTS, _TRIPLE_SLOTS, _INPUTS = 1 << 18, 1 << 16, 4
_BATCH = 4096


def _slots(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of each word, the slots of all character triples, and where each word's begin."""
    data = np.frombuffer(f" {text.lower()} ".encode(errors="replace"), dtype=np.uint8)
    inside = _IN_WORD[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    rolling = RollingHash(_CODES[data])
    words = rolling.slices(starts, ends) % np.uint64(_WORD_SLOTS)
    triples = rolling.fixed(3)[np.flatnonzero(inside) - 1] % np.uint64(_TRIPLE_SLOTS)
    return words.astype(np.int64), triples.astype(np.int64), np.cumsum(ends - starts) - (ends - starts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, there: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction; ``inputs`` is steps x windows x inputs."""
    size = u.shape[0]
    pre = inputs @ w + b
    h = np.zeros((inputs.shape[1], size), dtype=np.float32)
    states, steps = np.empty((*inputs.shape[:2], size), dtype=np.float32), []
    for t in range(len(inputs)):
        back = h @ u
        gates = _sigmoid(pre[t, :, : 2 * size] + back[:, : 2 * size])
        keep, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(pre[t, :, 2 * size :] + reset * back[:, 2 * size :])
        steps.append((h, keep, reset, new, back[:, 2 * size :]))
        h = (new + keep * (h - new)) * there[t]
        states[t] = h
    return states, steps


def _read_back(d_states: np.ndarray, inputs: np.ndarray, there: np.ndarray, u: np.ndarray, steps: list) -> tuple[np.ndarray, ...]:
    """Gradients of one direction's input weights, recurrent weights and offsets."""
    d_pre, d_u = np.empty((*inputs.shape[:2], u.shape[1]), dtype=np.float32), np.zeros_like(u)
    carried = np.zeros_like(d_states[0])
    for t in range(len(inputs) - 1, -1, -1):
        h, keep, reset, new, back = steps[t]
        d = (d_states[t] + carried) * there[t]
        d_new = d * (1 - keep) * (1 - new * new)
        d_keep = d * (h - new) * keep * (1 - keep)
        d_reset = d_new * back * reset * (1 - reset)
        d_pre[t] = np.concatenate((d_keep, d_reset, d_new), axis=1)
        d_back = np.concatenate((d_keep, d_reset, d_new * reset), axis=1)
        d_u += h.T @ d_back
        carried = d * keep + d_back @ u.T
    return np.einsum("tbi,tbj->ij", inputs, d_pre), d_u, d_pre.sum(axis=(0, 1))


@dataclass
class ToxicityModel:
    """Word and triple weights, and the network's parameters."""

    word_weights: np.ndarray
    triple_weights: np.ndarray
    window: int = 32
    step: int = 24
    size: int = 8
    params: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(7)
        shapes = {"w1": (_INPUTS, 3 * self.size), "u1": (self.size, 3 * self.size), "w2": (_INPUTS, 3 * self.size), "u2": (self.size, 3 * self.size)}
        self.params = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        self.params |= {k: np.zeros(3 * self.size, dtype=np.float32) for k in ("b1", "b2")}
        self.params |= {k: rng.normal(0, 0.3, 2 * self.size).astype(np.float32) for k in ("attend", "out")}
        self.params["offset"] = np.full(1, -1.0, dtype=np.float32)

    def inputs(self, text: str) -> np.ndarray:
        """One row per word: its weight, whether it has one, and its triples' mean and largest weight."""
        words, triples, begin = _slots(text)
        if not len(words):
            return np.zeros((0, _INPUTS), dtype=np.float32)
        own, parts = self.word_weights[words], self.triple_weights[triples]
        lengths = np.diff(np.append(begin, len(triples)))
        return np.stack((own, own != 0, np.add.reduceat(parts, begin) / lengths, np.maximum.reduceat(parts, begin)), axis=1).astype(np.float32)

    def windows(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping windows over all words, and which of their places hold a word."""
        starts = np.arange(0, max(1, len(inputs) - self.window + self.step), self.step)
        at = starts[:, None] + np.arange(self.window)
        there = at < len(inputs)
        return inputs[np.minimum(at, len(inputs) - 1)] * there[..., None], there

    def forward(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The score of each window; ``x`` is windows x places x inputs."""
        p = self.params
        x, m = x.transpose(1, 0, 2), there.T[..., None].astype(np.float32)
        ahead, steps1 = _read(x, m, p["w1"], p["u1"], p["b1"])
        behind, steps2 = _read(x[::-1], m[::-1], p["w2"], p["u2"], p["b2"])
        states = np.concatenate((ahead, behind[::-1]), axis=2)
        attention = np.where(m[..., 0] > 0, states @ p["attend"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        return _sigmoid(pooled @ p["out"] + p["offset"]), (x, m, steps1, steps2, states, attention, pooled)

    def gradients(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        p, size = self.params, self.size
        score, (x, m, steps1, steps2, states, attention, pooled) = self.forward(x, there)
        d = ((score - y) / len(y)).astype(np.float32)
        d_pooled = d[:, None] * p["out"]
        towards = np.einsum("tbh,bh->tb", states, d_pooled)
        d_attention = attention * (towards - (attention * towards).sum(axis=0))
        d_states = attention[..., None] * d_pooled + d_attention[..., None] * p["attend"]
        w1, u1, b1 = _read_back(d_states[..., :size], x, m, p["u1"], steps1)
        w2, u2, b2 = _read_back(d_states[::-1, :, size:], x[::-1], m[::-1], p["u2"], steps2)
        attend = np.einsum("tb,tbh->h", d_attention, states)
        return {"w1": w1, "u1": u1, "b1": b1, "w2": w2, "u2": u2, "b2": b2, "attend": attend, "out": d @ pooled, "offset": d.sum(keepdims=True)}

    def fit(self, x: np.ndarray, there: np.ndarray, y: np.ndarray, epochs: int, rate: float = 0.01, batch: int = 256) -> None:
        rng = np.random.default_rng(11)
        mean, square, n = {k: 0 * v for k, v in self.params.items()}, {k: 0 * v for k, v in self.params.items()}, 0
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for at in range(0, len(y), batch):
                pick = order[at : at + batch]
                n += 1
                for k, g in self.gradients(x[pick], there[pick], y[pick]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.params[k] = self.params[k] - rate * (mean[k] / (1 - 0.9**n)) / (np.sqrt(square[k] / (1 - 0.99**n)) + 1e-6)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text; 0 for a text without words."""
        out, held, owners, waiting = np.zeros(len(texts)), [], [], 0

        def flush() -> None:
            if held:
                got, _ = self.forward(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
                np.maximum.at(out, np.concatenate(owners), got)

        for k, text in enumerate(texts):
            inputs = self.inputs(text or "")
            if not len(inputs):
                continue
            x, there = self.windows(inputs)
            for at in range(0, len(x), _BATCH):
                held.append((x[at : at + _BATCH], there[at : at + _BATCH]))
                owners.append(np.full(len(held[-1][0]), k))
                waiting += len(held[-1][0])
                if waiting >= _BATCH:
                    flush()
                    held, owners, waiting = [], [], 0
        flush()
        return out


def _weights(slots: list[np.ndarray], y: np.ndarray, size: int, doubt: float = 5.0) -> np.ndarray:
    """Per slot, the log of how much more often it stands in toxic texts; 0 if never seen."""
    seen = [np.bincount(np.concatenate([np.unique(s) for s, label in zip(slots, y) if label == k] or [np.zeros(0, int)]), minlength=size) for k in (0, 1)]
    clean, toxic = max(1, np.sum(y == 0)), max(1, np.sum(y == 1))
    share = toxic / (clean + toxic)
    return (np.log((seen[1] + doubt * share) / toxic) - np.log((seen[0] + doubt * (1 - share)) / clean)).astype(np.float32)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    id_col: str = "doc_id",
    sample_rows: int = 8000,
    epochs: int = 6,
) -> ToxicityModel:
    """A model learned from the texts of about ``sample_rows`` ids with a 0/1 label, chosen by a hash of the id.

    One half gives the word and triple weights, the other trains the network, so it meets
    words as it will in new texts. A toxic text teaches with its most suspicious window, a
    clean one with its most suspicious and its first.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("y")).dropna()
    parts = 1_000_000
    keep = int(parts * min(1.0, sample_rows / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(parts)) < keep)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen), "id").toPandas().sort_values(["id", "text"], ignore_index=True)
    y, half = sample["y"].to_numpy(dtype=np.int64), np.arange(len(sample)) % 2 == 0
    slots = [_slots(t) for t, first in zip(sample["text"], half) if first]
    model = ToxicityModel(_weights([s[0] for s in slots], y[half], _WORD_SLOTS), _weights([s[1] for s in slots], y[half], _TRIPLE_SLOTS))
    x, there, labels = [], [], []
    for text, label in zip(sample["text"][~half], y[~half]):
        inputs = model.inputs(text)
        if len(inputs):
            windows, places = model.windows(inputs)
            for k in {int(windows[..., 0].max(axis=1).argmax())} | ({0} if not label else set()):
                x.append(windows[k])
                there.append(places[k])
                labels.append(label)
    if labels:
        model.fit(np.array(x, dtype=np.float32), np.array(there), np.array(labels), epochs)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column | str, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The columns ``keep`` with ``score`` and ``predicted`` (1 from ``threshold`` on) for every whole text.

    Null and empty texts, and texts without a letter or digit, score 0. Repeated rows give
    repeated results; an empty table gives an empty one. Only the text is looked at.
    """
    size = 500  # rows scored at a time, so that their windows fit in memory

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at : at + size]
                scores = model.scores(list(part.pop("__text")))
                yield part.assign(score=scores, predicted=(scores >= threshold).astype(np.int32))

    rows = docs.select(*keep, F.col(text_col).alias("__text"))
    return rows.mapInPandas(run, rows.drop("__text").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
