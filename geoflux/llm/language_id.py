"""Language identification by unigram word pieces, summed over all segmentations.

The pieces are those of a public vocabulary. Each language has its own probability for each piece,
and a word's probability is the sum over all ways to segment it, found by a forward pass; so no
segmentation has to be chosen. The probabilities are learned by expectation maximisation from the
words of labelled documents.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoflux.llm import storage

TRAINING_DOCUMENTS = 2_000  # labelled documents of each language to learn from, about
ROUNDS = 3  # of expectation maximisation
CACHED_WORDS = 400_000  # a worker forgets its words and starts anew beyond this number
SMOOTHING = 2_000.0  # pieces of the mean of all languages added to each
LONGEST = 24  # letters; longer words are scored in parts
UNKNOWN = "und"
# Fractions, circled numbers and the like count as word characters, but are no letters.
_NUMBERS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_WORD = re.compile(rf"[^\W\d_{_NUMBERS}]+")
_RUN = re.compile(r"[^\W\d_]+")  # many times faster; only runs with such numbers are split further
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters, each with a mark before it, in parts of at most ``LONGEST``."""
    found = _RUN.findall(text.lower())
    if not all(map(str.isalpha, found)):
        found = [w for run in found for w in ([run] if run.isalpha() else _WORD.findall(run))]
    if len(text) > LONGEST and max(map(len, found), default=0) >= LONGEST:
        found = [w[i:i + LONGEST - 1] for w in found for i in range(0, len(w), LONGEST - 1)]
    return found


class Pieces:
    """The letter pieces of a sentencepiece vocabulary, found by the hash of their characters."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = {model.id_to_piece(i) for i in range(model.get_piece_size())}
        names = sorted(n for n in names if len(n) <= LONGEST and _WORD.fullmatch(n.lstrip("▁") or "a") and n == n.lower())
        self.longest = max(map(len, names))
        grid = np.array(names).view(np.uint32).reshape(len(names), -1).astype(np.uint64)
        hashes = np.zeros(len(names), dtype=np.uint64)
        for letter in grid.T:
            hashes = np.where(letter > 0, hashes * _BASE + letter, hashes)
        order = np.argsort(hashes)
        self.hashes, self.names = hashes[order], [names[i] for i in order]
        self.count = len(names) + 1  # the last stands for any character that is no piece

    def of(self, words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Lengths of the marked words and, by piece length k, the piece that ends at each character.

        ``pieces[k - 1][w, i]`` is the piece in characters i - k + 1 to i of word w, -1 if there is none.
        """
        grid = np.array(["▁" + w for w in words])
        grid = grid.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        lengths = (grid > 0).sum(axis=1)
        out, hashes = [], np.zeros_like(grid)
        for k in range(1, min(self.longest, grid.shape[1]) + 1):
            before = np.zeros_like(grid)
            before[:, 1:] = hashes[:, :-1]
            hashes = before * _BASE + grid
            whole = grid > 0
            whole[:, :k - 1] = False
            found = np.full(grid.shape, -1, dtype=np.int32)
            at = np.minimum(np.searchsorted(self.hashes, hashes[whole]), len(self.hashes) - 1)
            found[whole] = np.where(self.hashes[at] == hashes[whole], at, self.count - 1 if k == 1 else -1)
            out.append(found)
        return lengths, out


@lru_cache(maxsize=2)
def pieces_of(path: str) -> Pieces:
    """One vocabulary per file and worker process."""
    return Pieces(path)


def _forward(pieces: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """Probability of each word's first i characters, (word, i, language), over all segmentations."""
    words, width = pieces[0].shape
    total = np.zeros((words, width + 1, chance.shape[1]))
    total[:, 0] = 1
    for i in range(width):
        for k in range(1, min(len(pieces), i + 1) + 1):
            piece = pieces[k - 1][:, i]
            rows = np.flatnonzero(piece >= 0)
            if len(rows):
                total[rows, i + 1] += chance[piece[rows]] * total[rows, i + 1 - k]
    return total


def log_chances(words: list[str], vocabulary: Pieces, chance: np.ndarray) -> np.ndarray:
    """Log probability of every word in every language, (word, language)."""
    out = np.empty((len(words), chance.shape[1]))
    order = sorted(range(len(words)), key=lambda i: len(words[i]))  # words of like length together
    for start in range(0, len(order), 4096):
        part = order[start:start + 4096]
        lengths, pieces = vocabulary.of([words[i] for i in part])
        out[part] = np.log(_forward(pieces, chance)[np.arange(len(part)), lengths])
    return out


def expected_pieces(words: list[str], number: np.ndarray, language: np.ndarray, vocabulary: Pieces,
                    chance: np.ndarray) -> np.ndarray:
    """How often each piece is expected, (piece, language), in ``number`` copies of every word."""
    out = np.zeros(chance.shape)
    for start in range(0, len(words), 4096):
        part = slice(start, start + 4096)
        lengths, pieces = vocabulary.of(words[part])
        own = language[part]
        rows = np.arange(len(lengths))
        ahead = _forward(pieces, chance)[rows, :, own]
        behind = np.zeros_like(ahead)
        behind[rows, lengths] = number[part] / ahead[rows, lengths]
        for i in range(pieces[0].shape[1] - 1, -1, -1):
            for k in range(1, min(len(pieces), i + 1) + 1):
                piece = pieces[k - 1][:, i]
                at = np.flatnonzero((piece >= 0) & (i < lengths))
                step = chance[piece[at], own[at]] * behind[at, i + 1]
                np.add.at(out, (piece[at], own[at]), step * ahead[at, i + 1 - k])
                behind[at, i + 1 - k] += step
    return out


class LanguageModel:
    """Languages, their share of the training documents, and the chance of each piece in each."""

    def __init__(self, vocabulary: str, languages: list[str], share: np.ndarray, chance: np.ndarray):
        self.vocabulary, self.languages, self.share, self.chance = vocabulary, languages, share, chance
        self.known: dict[str, int] = {}  # words scored so far, and their rows in ``scores``
        self.scores = np.empty((0, len(languages)))

    def _score(self, split: list[list[str]]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list({w for words in split for w in words if w not in self.known})
        first = len(self.known)
        if first + len(new) > len(self.scores):
            self.scores = np.resize(self.scores, (2 * (first + len(new)), len(self.languages)))
        if new:
            self.scores[first:first + len(new)] = log_chances(new, pieces_of(self.vocabulary), self.chance)
            self.known.update(zip(new, range(first, first + len(new))))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability among the learned ones."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        split = [words_of(t or "") for t in texts]
        self._score(split)
        known, names, sure = self.known, [], []
        for words in split:
            if not words:
                names.append(UNKNOWN)
                sure.append(0.0)
                continue
            total = self.scores[[known[w] for w in words]].sum(axis=0) + np.log(self.share)
            best = int(total.argmax())
            names.append(self.languages[best])
            sure.append(float(1 / np.exp(total - total[best]).sum()))
        return names, sure


def train(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", label: str = "lang",
          per_language: int = TRAINING_DOCUMENTS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from about ``per_language`` whole documents of each non-null label, picked by a hash of the key.

    Labels are few: their document counts and the expected pieces of each language (at most the size
    of the vocabulary) are all that reaches the driver. Without labelled text the model knows no language.
    """
    storage.prepare(documents.sparkSession)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    rows = rows.where("label is not null and text is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(sizes)
    model = LanguageModel(vocabulary, languages, np.array([sizes[x] for x in languages]) / max(1, sum(sizes.values())),
                          np.zeros((0, 0)))
    if not languages:
        return model
    part = F.element_at(F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, per_language / sizes[name]))]),
                        F.col("label"))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < part * 1_000_000).select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for name, text_ in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.update((name, w) for w in words_of(text_))
            yield pa.RecordBatch.from_pydict({"label": pa.array([k[0] for k in found], pa.string()), "word": pa.array(
                [k[1] for k in found], pa.string()), "number": pa.array(list(found.values()), pa.int64())})

    words = (sample.mapInArrow(count, "label string, word string, number long")
             .groupBy("label", "word").agg(F.sum("number").alias("number")))
    # Few bytes but much work: dealt out again, as adaptive execution would put them into one task.
    words = storage.cut(words.repartition(documents.sparkSession.sparkContext.defaultParallelism))
    pieces = pieces_of(vocabulary)
    chance = np.full((pieces.count, len(languages)), 1 / pieces.count)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], chance: np.ndarray = chance) -> Iterator[pa.RecordBatch]:
            total = np.zeros(chance.shape)
            for batch in batches:
                names = np.array([languages.index(x) for x in batch.column(0).to_pylist()], dtype=np.int64)
                if len(names):
                    total += expected_pieces(batch.column(1).to_pylist(), batch.column(2).to_numpy(), names,
                                             pieces_of(vocabulary), chance)
            piece, language = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])],
                                             ["piece", "language", "number"])

        table = (words.mapInArrow(expect, "piece long, language long, number double")
                 .groupBy("piece", "language").agg(F.sum("number").alias("number")).toPandas())
        number = np.zeros(chance.shape)
        number[table["piece"], table["language"]] = table["number"]
        mean = (number.sum(axis=1, keepdims=True) + 0.01) / (number.sum() + 0.01 * pieces.count)
        chance = (number + SMOOTHING * mean) / (number.sum(axis=0) + SMOOTHING)
    chance[-1] = chance[-1].mean()  # characters outside the vocabulary tell nothing
    model.chance = chance
    return model


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct (lang_pred, score) for each text: language and its probability, from 0 to 1.

    A null text and a text without letters have language ``und`` and score 0.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, sure = [], []
        for start in range(0, len(texts), 1000):
            a, b = model.predict(texts.slice(start, 1000).to_pylist())
            names += a
            sure += b
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["lang_pred", "score"])

    return predict(text)
