"""Toxicity scores from a small recurrent network that is trained here.

Each word enters with its own vector and with the mean vector of its character trigrams, so
unknown spellings still say something. A gated recurrent network reads a window of words in both
directions, and attention pools the states into one logit. Windows overlap and cover the
whole text; the most toxic one gives the text's score. Labels are for whole texts, so training
moves the window that scores highest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.columns import with_columns
from ledgerlens.llm.vocabulary import Numbering
from ledgerlens.llm.words import words

WINDOW, STRIDE = 32, 24
WORD_SIZE, CHAR_SIZE, STATES = 8, 8, 8
TRIGRAMS = 1 << 12  # hashed by the highest 12 bits
#: Labelled texts that the training takes, of either label.
TRAINING_TEXTS = 1200
STEPS = 200
#: Uses that make a word known, and uses of the usual mix that are added to what was seen.
LEAST_USES, PRIOR_USES = 5, 4
BATCH_WINDOWS = 4096

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _trigrams(distinct: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of all words, their ends marked, one word after another, and where
    each word's trigrams start. A word has as many as bytes."""
    text = np.frombuffer(b"".join(b"^" + w + b"$" for w in distinct), np.uint8).astype(np.uint32)
    lengths = np.array(list(map(len, distinct)), np.int64)
    starts = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + 2 * np.repeat(np.arange(len(lengths)), lengths)
    mixed = (text[at] * 961 + text[at + 1] * 31 + text[at + 2]) * np.uint32(2654435761)
    return (mixed >> np.uint32(20)).astype(np.int64), starts


class ToxicityNetwork:
    """Word and character vectors, two gated recurrent layers and attention."""

    def __init__(self, weights: Mapping[bytes, float], seed: int = 0):
        """``weights``: known words with the value their first coordinate starts from."""
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + CHAR_SIZE
        self.vocabulary = {word: i + 1 for i, word in enumerate(weights)}
        self.p: Parameters = {
            "word": rng.normal(0, 0.05, (len(weights) + 1, WORD_SIZE)),
            "char": rng.normal(0, 0.05, (TRIGRAMS, CHAR_SIZE)),
            "query": rng.normal(0, 0.3, 2 * STATES),
            "out": rng.normal(0, 0.3, 2 * STATES),
            "bias": np.full(1, -1.0),
        }
        self.p["word"][1:, 0] = list(weights.values())
        for side in ("ahead", "back"):
            self.p[f"{side}_in"] = rng.normal(0, size**-0.5, (size, 3 * STATES))
            self.p[f"{side}_state"] = rng.normal(0, STATES**-0.5, (STATES, 3 * STATES))
            self.p[f"{side}_bias"] = np.zeros(3 * STATES)
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    # Forward and backward passes over windows: arrays of (window, place, ...).

    def _layer(self, side: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States at each place, read from the first to the last; places not ``there`` keep the state."""
        p, n = self.p, STATES
        inputs = np.ascontiguousarray((x @ p[f"{side}_in"] + p[f"{side}_bias"]).swapaxes(0, 1))
        h = np.zeros((len(x), n), x.dtype)
        states, trace = np.empty((x.shape[1], len(x), n), x.dtype), []
        for t in range(x.shape[1]):
            u = h @ p[f"{side}_state"]
            gates = _sigmoid(inputs[t, :, : 2 * n] + u[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(inputs[t, :, 2 * n :] + reset * u[:, 2 * n :])
            trace.append((h, keep, reset, new, u[:, 2 * n :]))
            after = new + keep * (h - new)
            h = after if there[:, t].all() else np.where(there[:, t, None], after, h)
            states[t] = h
        return states.swapaxes(0, 1), trace

    def _layer_gradient(self, side: str, x: np.ndarray, there: np.ndarray, trace: list, d: np.ndarray, g: Parameters) -> np.ndarray:
        p, n = self.p, STATES
        dh = np.zeros((len(x), n), x.dtype)
        d_in = np.zeros((*x.shape[:2], 3 * n), x.dtype)
        for t in reversed(range(x.shape[1])):
            h, keep, reset, new, u = trace[t]
            dh = dh + d[:, t]
            on = dh * there[:, t, None]
            d_new = on * (1 - keep) * (1 - new**2)
            d_keep = on * (h - new) * keep * (1 - keep)
            d_reset = d_new * u * reset * (1 - reset)
            d_u = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_in[:, t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            g[f"{side}_state"] += h.T @ d_u
            dh = dh - on + on * keep + d_u @ p[f"{side}_state"].T
        flat = d_in.reshape(-1, 3 * n)
        g[f"{side}_in"] += x.reshape(len(flat), -1).T @ flat
        g[f"{side}_bias"] += flat.sum(axis=0)
        return d_in @ p[f"{side}_in"].T

    def _forward(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, tuple]:
        ahead, trace = self._layer("ahead", x, there)
        back, trace_back = self._layer("back", x[:, ::-1], there[:, ::-1])
        states = np.concatenate([ahead, back[:, ::-1]], axis=2)
        pull = np.where(there, states @ self.p["query"], np.float32(-1e9))
        pull = np.exp(pull - pull.max(axis=1, keepdims=True)) * there
        share = pull / np.maximum(pull.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("wt,wts->ws", share, states)
        return pooled @ self.p["out"] + self.p["bias"], (states, share, pooled, trace, trace_back)

    def _gradient(self, x: np.ndarray, there: np.ndarray, kept: tuple, d_logit: np.ndarray) -> tuple[Parameters, np.ndarray]:
        states, share, pooled, trace, trace_back = kept
        g = {k: np.zeros_like(v) for k, v in self.p.items() if k not in ("word", "char")}
        g["out"] += pooled.T @ d_logit
        g["bias"] += d_logit.sum()
        d_pooled = d_logit[:, None] * self.p["out"]
        d_share = np.einsum("ws,wts->wt", d_pooled, states)
        d_pull = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
        g["query"] += np.einsum("wt,wts->s", d_pull, states)
        d_states = share[:, :, None] * d_pooled[:, None] + d_pull[:, :, None] * self.p["query"]
        dx = self._layer_gradient("ahead", x, there, trace, d_states[:, :, :STATES], g)
        dx += self._layer_gradient("back", x[:, ::-1], there[:, ::-1], trace_back, d_states[:, ::-1, STATES:], g)[:, ::-1]
        return g, dx

    # Texts.

    def vectors(self, distinct: Sequence[bytes]) -> np.ndarray:
        """Input vectors of words."""
        if not distinct:
            return np.zeros((0, WORD_SIZE + CHAR_SIZE), np.float32)
        return self._vectors(np.array([self.vocabulary.get(w, 0) for w in distinct]), *_trigrams(distinct))

    def _vectors(self, rows: np.ndarray, grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(self.p["char"][grams], starts)
        return np.concatenate([self.p["word"][rows], sums / np.diff(starts, append=len(grams))[:, None]], axis=1).astype(np.float32)

    def window_logits(self, x: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Logits of windows; ``places`` are rows of ``x``, or -1 behind a text's end."""
        out = [self._forward(x[np.maximum(w, 0)], w >= 0)[0] for a in range(0, len(places), BATCH_WINDOWS) if len(w := places[a : a + BATCH_WINDOWS])]
        return np.concatenate(out) if out else np.zeros(0, np.float32)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is toxic: that of its most toxic window."""
        numbers = Numbering()
        places, owner = windows([list(map(numbers.__getitem__, words(t))) for t in texts])
        x = self.vectors(list(numbers)) if numbers else np.zeros((1, WORD_SIZE + CHAR_SIZE), np.float32)
        logits = self.window_logits(x, places)
        best = np.full(int(owner[-1]) + 1 if len(owner) else 0, -np.inf)
        np.maximum.at(best, owner, logits)
        return _sigmoid(best.astype(np.float64))

    def fit(self, texts: Sequence[str], labels: Sequence[int], steps: int = STEPS, seed: int = 0) -> None:
        """Learn from whole texts: each pass finds every text's most toxic window and trains on it."""
        distinct = Numbering()
        places, owner = windows([list(map(distinct.__getitem__, words(t))) for t in texts])
        rows = np.array([self.vocabulary.get(w, 0) for w in distinct])
        grams, starts = _trigrams(list(distinct))
        ends = np.r_[starts[1:], len(grams)]
        target = np.array(labels, np.float32)
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        while step < steps:
            logits = self.window_logits(self._vectors(rows, grams, starts), places)
            order = np.lexsort((logits, owner))
            top = order[np.r_[owner[order][1:] != owner[order][:-1], True]]
            for batch in np.array_split(rng.permutation(top), max(1, len(top) // 32)):
                there = places[batch] >= 0
                used, at = np.unique(np.maximum(places[batch], 0), return_inverse=True)
                at = at.reshape(there.shape)
                counts = ends[used] - starts[used]
                firsts = np.cumsum(counts) - counts
                own = grams[np.repeat(starts[used] - firsts, counts) + np.arange(counts.sum())]
                inputs = self._vectors(rows[used], own, firsts)[at]
                logit, kept = self._forward(inputs, there)
                g, dx = self._gradient(inputs, there, kept, (_sigmoid(logit) - target[owner[batch]]) / len(batch))
                by_word = np.zeros((len(used), inputs.shape[2]), np.float32)
                np.add.at(by_word, at, dx * there[:, :, None])
                g["word"], g["char"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["char"])
                np.add.at(g["word"], rows[used], by_word[:, :WORD_SIZE])
                np.add.at(g["char"], own, np.repeat(by_word[:, WORD_SIZE:] / counts[:, None], counts, axis=0))
                step += 1
                for k, (m, v) in moments.items():  # Adam
                    m += 0.1 * (g[k] - m)
                    v += 0.001 * (g[k] ** 2 - v)
                    rate = 0.01 * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.p[k] -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)


def windows(sequences: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over each sequence, padded with -1, and the sequence each belongs to.
    An empty sequence has one window of padding."""
    lengths = np.array([len(s) for s in sequences], np.int64)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(sequences)), counts)
    within = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE
    flat = np.fromiter(chain([0], *sequences), np.int64)[1 if lengths.any() else 0 :]
    place = within[:, None] + np.arange(WINDOW)
    start = np.cumsum(lengths) - lengths
    there = place < lengths[owner][:, None]
    return np.where(there, flat[np.where(there, start[owner][:, None] + place, 0)], -1), owner


def train(texts: Sequence[str], labels: Sequence[int], steps: int = STEPS) -> ToxicityNetwork:
    """A network fitted to labelled texts.

    A word's uses are the different words that follow it, so copied passages count once. Known
    words have LEAST_USES or more, and start from how much commoner they are in toxic texts. Texts without
    words add none.
    """
    pairs: dict[int, set[tuple[bytes, bytes]]] = {0: set(), 1: set()}
    for text, label in zip(texts, labels, strict=True):
        sequence = words(text)
        pairs[label].update(zip(sequence, [*sequence[1:], b""], strict=False))
    uses = {k: Counter(word for word, _ in v) for k, v in pairs.items()}
    total = max(1, len(pairs[0]) + len(pairs[1]))
    usual = {k: max(1, len(v)) / total for k, v in pairs.items()}
    lift = {k: {w: (n + PRIOR_USES * usual[k]) / usual[k] for w, n in uses[k].items()} for k in (0, 1)}
    weights = {
        w: math.log(lift[1].get(w, PRIOR_USES) / lift[0].get(w, PRIOR_USES))
        for w in sorted(uses[0].keys() | uses[1].keys())
        if uses[0][w] + uses[1][w] >= LEAST_USES
    }
    network = ToxicityNetwork(weights)
    if texts:
        network.fit(texts, labels, steps)
    return network


def train_on_labels(
    documents: DataFrame, labels: DataFrame, usable: Column | None = None, most: int = TRAINING_TEXTS
) -> ToxicityNetwork:
    """A network fitted to labelled documents (tables with doc_id and text, and doc_id and toxic).

    Only labelled rows where ``usable`` holds are learned from: at most ``most`` documents of
    either label, chosen by a hash of their id, so that the training does not grow with the
    corpus. Null ids, texts and labels are left out; of several labels for one id the highest
    counts.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(F.lit(True) if usable is None else usable)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    texts = documents.where("text is not null").select("doc_id", "text")
    found = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = sorted(found.collect())
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(df: DataFrame, network: ToxicityNetwork, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``df`` with the probability that each whole text is toxic. Null and empty texts get the
    score of a window without words. An existing column named ``into`` is replaced."""
    shared = df.sparkSession.sparkContext.broadcast(network)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(shared.value.score(texts.to_pylist()), pa.float64())]

    return with_columns(df, text, [T.StructField(into, T.DoubleType())], compute)
