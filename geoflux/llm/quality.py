"""Document quality, learned from labels of whole documents by attention over their passages.

A text is cut into passages of equal length. An encoder turns each passage's character and word statistics
into a short vector. A gated attention weighs the passages, so that a few telling ones can decide, and the
weighted mean of their vectors gives the score. Labels exist for documents only; encoder, attention and score
are fitted together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoflux.llm import storage

PASSAGE_BYTES = 600
TRAINING_DOCUMENTS = 4000
TRAINING_PASSAGES = 16    # of one document, spread over it; for training only
ENCODED = 16
ATTENTION = 8
GROUP_BYTES = 1 << 20     # text whose passages are worked on together

# Kinds of bytes: 0 lower case, 1 upper case, 2 digit, 3 space, 4 other white space and control characters, 5 to
# 36 the ASCII signs one by one, 37 the first byte of a character beyond ASCII, 38 its other bytes.
KINDS = 39
_KIND = np.full(256, 4, dtype=np.int64)
_KIND[ord("a"):ord("z") + 1], _KIND[ord("A"):ord("Z") + 1], _KIND[ord("0"):ord("9") + 1], _KIND[ord(" ")] = 0, 1, 2, 3
_SIGNS = [i for i in range(33, 127) if not chr(i).isalnum()]
_KIND[_SIGNS] = np.arange(5, 5 + len(_SIGNS))
_KIND[128:192], _KIND[192:] = 38, 37

WORD_LENGTHS = 16
FEATURES = KINDS * KINDS + WORD_LENGTHS + 3


def passage_features(data: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """One row for each of ``count`` passages, from the bytes ``data`` and the passage each belongs to.

    Columns: how often each kind of byte follows each other, how long words are, how many words repeat the
    one before or any of the passage, and a constant. Shares are square roots, so rare signs count as well.
    """
    out = np.zeros((count, FEATURES), dtype=np.float32)
    out[:, -1] = 1
    if not len(data):
        return out
    kind = _KIND[data]
    together = owner[1:] == owner[:-1]
    pair = (owner[1:] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:])[together]
    found = np.bincount(pair, minlength=count * KINDS * KINDS).reshape(count, -1)
    out[:, :KINDS * KINDS] = found / np.maximum(found.sum(axis=1, keepdims=True), 1)
    letter = (kind != 3) & (kind != 4)
    begins = np.flatnonzero(letter & np.append(True, ~letter[:-1] | ~together))
    if len(begins):
        ends = np.flatnonzero(letter & np.append(~letter[1:] | ~together, True)) + 1
        passage, size = owner[begins], ends - begins
        words = np.maximum(np.bincount(passage, minlength=count), 1)
        base = KINDS * KINDS
        lengths = np.bincount(passage * WORD_LENGTHS + np.minimum(size, WORD_LENGTHS) - 1, minlength=count * WORD_LENGTHS)
        out[:, base:base + WORD_LENGTHS] = lengths.reshape(count, -1) / words[:, None]
        # A word's hash: its bytes weighted by their place in it, summed with wrap-around.
        start = np.zeros(len(data), dtype=np.int64)
        start[begins] = begins
        place = np.arange(len(data)) - np.maximum.accumulate(start)
        mixed = (data.astype(np.uint64) + np.uint64(1)) * _WEIGHTS[place % len(_WEIGHTS)] * letter
        hashes = np.add.reduceat(mixed, begins)
        same = np.append(False, (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1]))
        out[:, base + WORD_LENGTHS] = np.bincount(passage, weights=same, minlength=count) / words
        order = np.lexsort([hashes, passage])
        again = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1]))
        out[:, base + WORD_LENGTHS + 1] = np.bincount(passage[order], weights=again, minlength=count) / words
    return np.sqrt(out)


_WEIGHTS = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) | np.uint64(1)


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of some texts, the passage each belongs to, and the text of each passage.

    Every text has passages of nearly equal length, and at least one.
    """
    size = np.array([len(t) for t in texts], dtype=np.int64)
    number = np.maximum(-(-size // PASSAGE_BYTES), 1)
    first = np.cumsum(number) - number
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    owner = np.repeat(first, size) + place * np.repeat(number, size) // np.maximum(np.repeat(size, size), 1)
    return np.frombuffer(b"".join(texts), dtype=np.uint8), owner, np.repeat(np.arange(len(texts)), number)


class Model(NamedTuple):
    """Weights of the encoder, the attention's two gates, and the score."""

    encoder: np.ndarray    # FEATURES x ENCODED
    signal: np.ndarray     # ENCODED x ATTENTION
    gate: np.ndarray       # ENCODED x ATTENTION
    weight: np.ndarray     # ATTENTION
    score: np.ndarray      # ENCODED + 1

    def encoded(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.encoder)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _forward(model: Model, encoded: np.ndarray, starts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Scores of texts from their encoded passages, and the values in between."""
    signal, gate = np.tanh(encoded @ model.signal), _sigmoid(encoded @ model.gate)
    call = (signal * gate) @ model.weight
    call = np.exp(call - np.maximum.reduceat(call, starts)[text])
    attention = call / np.add.reduceat(call, starts)[text]
    whole = np.add.reduceat(attention[:, None] * encoded, starts)
    return _sigmoid(whole @ model.score[:-1] + model.score[-1]), whole, attention, signal, gate


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 300, batch: int = 256, seed: int = 3) -> Model:
    """Fit all weights to documents, each given by its passages' features, and their labels 0 or 1.

    Both labels weigh the same in a step, however rare one is; the scores are then shifted by the labels'
    true odds, so that they stay probabilities.
    """
    rng = np.random.default_rng(seed)
    sizes = [(FEATURES, ENCODED), (ENCODED, ATTENTION), (ENCODED, ATTENTION), (ATTENTION,), (ENCODED + 1,)]
    weights = [rng.normal(0, 1 / np.sqrt(s[0]) if i else 0.5, s) for i, s in enumerate(sizes)]
    first, second = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes]
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return constant(labels.mean() if len(labels) else 0.5)
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(good, batch // 2), rng.choice(bad, batch // 2)])
        features = np.concatenate([bags[i] for i in drawn])
        size = np.array([len(bags[i]) for i in drawn])
        starts, text = np.cumsum(size) - size, np.repeat(np.arange(len(drawn)), size)
        model = Model(*weights)
        encoded = model.encoded(features)
        score, whole, attention, signal, gate = _forward(model, encoded, starts, text)
        error = (score - labels[drawn]) / len(drawn)
        back = error[:, None] * model.score[:-1]
        of_attention = (back[text] * encoded).sum(axis=1)
        of_call = attention * (of_attention - np.add.reduceat(attention * of_attention, starts)[text])
        of_signal = of_call[:, None] * model.weight * gate * (1 - signal ** 2)
        of_gate = of_call[:, None] * model.weight * signal * gate * (1 - gate)
        of_encoded = (attention[:, None] * back[text] + of_signal @ model.signal.T + of_gate @ model.gate.T) * (1 - encoded ** 2)
        slopes = [features.T @ of_encoded, encoded.T @ of_signal, encoded.T @ of_gate, (signal * gate).T @ of_call,
                  np.append(whole.T @ error, error.sum())]
        for i, slope in enumerate(slopes):  # Adam
            slope = slope + 1e-5 * weights[i]
            first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.99 * second[i] + 0.01 * slope ** 2
            weights[i] = weights[i] - 0.02 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9)
    weights[-1][-1] += np.log(len(good) / len(bad))
    return Model(*[w.astype(np.float32) for w in weights])


def constant(chance: float) -> Model:
    """A model that gives every text the same score, for labels that do not differ."""
    chance = min(max(float(chance), 1e-3), 1 - 1e-3)
    zero = [np.zeros(s, dtype=np.float32) for s in ((FEATURES, ENCODED), (ENCODED, ATTENTION), (ENCODED, ATTENTION), ATTENTION)]
    return Model(*zero, np.append(np.zeros(ENCODED), np.log(chance / (1 - chance))).astype(np.float32))


def scores(model: Model, texts: list[bytes]) -> np.ndarray:
    """The score of every text, from all its passages."""
    encoded, owner, start = [], [], 0
    while start < len(texts):
        end, size = start + 1, len(texts[start])
        while end < len(texts) and size + len(texts[end]) <= GROUP_BYTES:
            size += len(texts[end])
            end += 1
        data, passage, text = passages(texts[start:end])
        cuts = np.searchsorted(passage, np.arange(0, len(text) + 2048, 2048)) if size > GROUP_BYTES else [0, len(data)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):  # the passages of a very long text, some at a time
            count = min(2048, len(text) - 2048 * i) if size > GROUP_BYTES else len(text)
            encoded.append(model.encoded(passage_features(data[a:b], passage[a:b] - 2048 * i, count)))
        owner.append(text + start)
        start = end
    if not owner:
        return np.zeros(0)
    owner = np.concatenate(owner)
    return _forward(model, np.concatenate(encoded), np.searchsorted(owner, np.arange(len(texts))), owner)[0].astype(float)


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label",
          training_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model to ``labelled`` documents with labels 0 and 1; rows with other labels or none are ignored.

    Learns from at most ``training_documents`` documents, drawn by a hash of the key, and up to 16 passages of
    each, spread over the text. Their features, not their texts, are brought to the driver. Null texts are
    empty. With labels of one kind, or without any, every text gets the same score.
    """
    storage.prepare(labelled.sparkSession)
    known = labelled.where(F.col(label).isin(0, 1))
    drawn = known.select(F.xxhash64(key).alias("draw")).orderBy("draw").limit(training_documents).agg(F.max("draw")).first()[0]
    if drawn is None:
        return constant(0.5)
    picked = known.where(F.xxhash64(key) <= drawn).select(
        F.xxhash64(key).alias("draw"), F.col(label).cast("int").alias("label"), F.col(text).cast("binary").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for draw, label_, text_ in zip(*[c.to_pylist() for c in batch.columns]):
                data, owner, of = passages([text_ or b""])
                chosen = np.unique(np.linspace(0, len(of) - 1, TRAINING_PASSAGES).astype(int))
                kept = np.isin(owner, chosen)
                found = passage_features(data[kept], np.searchsorted(chosen, owner[kept]), len(chosen))
                yield pa.RecordBatch.from_arrays([pa.array([draw]), pa.array([label_], pa.int32()),
                                                  pa.array([np.round(found * 255).astype(np.uint8).tobytes()])], ["draw", "label", "features"])

    rows = picked.mapInArrow(features, "draw long, label int, features binary").collect()
    rows = sorted(rows, key=lambda r: (r.draw, r.label, r.features))[:training_documents]
    bags = [np.frombuffer(r.features, dtype=np.uint8).reshape(-1, FEATURES).astype(np.float32) / 255 for r in rows]
    return fit(bags, np.array([r.label for r in rows]))


def score(text: Column, model: Model) -> Column:
    """A text's score from 0 to 1, higher where label 1 is likelier; a null text is an empty one."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(scores(model, [t or b"" for t in texts]))

    return run(text.cast("binary"))
