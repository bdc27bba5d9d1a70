"""Licence notices in texts, by a paragraph classifier that templates confirm.

Lines without an empty one between them are a paragraph. Windows of several widths slide over its words,
so that notices are found whole where lines wrap, and amid other text. Each window is classified by
logistic regression over its words and word pairs. The classifier is trained here: notices are made from
templates by changing, dropping and adding words, and lines of the corpus itself stand for text without a
licence. A predicted family is reported only if the window also resembles one of the family's templates.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoflux.llm import storage

# Usual notices of each licence family.
TEMPLATES = {
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later"],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0."],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0."],
    "cc-by-nd": [
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "Licensed under CC BY-ND 4.0."],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC"],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT"],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "SPDX-License-Identifier: CC0-1.0"],
    "reserved": ["All rights reserved."],  # the names and years around it are never the same
}

# Words, or two in a row, that tell a licence from others with the same wording. Where a template has one of its
# family's, a notice must have one as well.
NAMES = {"agpl": ["affero"], "apache": ["apache"], "bsd": ["bsd", "bsd-style"], "cc-by": ["attribution", "cc by"],
         "cc-by-nc": ["attribution-noncommercial", "by-nc"], "cc-by-nd": ["attribution-noderivatives", "by-nd"],
         "cc-by-sa": ["attribution-sharealike", "by-sa"], "gpl": ["gnu general"], "isc": ["isc"], "lgpl": ["lesser"],
         "mit": ["mit"], "mpl": ["mozilla"]}

FEATURES = 1 << 18
TRAINING_DOCUMENTS = 150  # of the corpus, whose lines stand for text without a licence, about
VARIANTS = 40  # made of each template
CERTAIN = 0.5  # least probability of a family
ALIKE = 0.6  # least share of common words and word pairs with a template
WIDTHS = (2, 3, 5, 8, 12, 18, 27, 40, 60)  # words of the windows
_BREAKS = bytes.maketrans(b",;:()\"'/*#%", b" " * 11)  # also what begins a comment's lines


def _words(line: bytes) -> np.ndarray:
    words = [w.rstrip(b".") for w in line.lower().translate(_BREAKS).split()]
    return np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))


def _pairs(words: np.ndarray) -> np.ndarray:
    return (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]


def _columns(values: np.ndarray) -> np.ndarray:
    return ((values * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)).astype(np.int64)


def _features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Feature columns of all lines in a row, and where each line's begin; every line has a constant one."""
    words = [_words(line) for line in lines]
    size = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.concatenate([np.zeros(1, np.uint64), *words])[1:]
    line = np.repeat(np.arange(len(lines)), size)
    pairs = line[:-1] == line[1:]
    columns = np.concatenate([np.zeros(len(lines), np.int64), _columns(flat), _columns(_pairs(flat))[pairs]])
    owner = np.concatenate([np.arange(len(lines)), line, line[1:][pairs]])
    order = np.argsort(owner, kind="stable")
    return columns[order], np.searchsorted(owner[order], np.arange(len(lines) + 1))


class Classifier:
    """Softmax regression over the families and "no licence", the last class."""

    def __init__(self, families: list[str], weights: np.ndarray, sharpness: float):
        self.families, self.weights, self.sharpness = families, weights, sharpness

    def windows(self, words: np.ndarray, last: np.ndarray, marks: np.ndarray) -> Iterator[tuple[int, int, str, float]]:
        """(start, end, family, probability) of the windows that likely hold a notice.

        ``last`` is the end of each word's paragraph. Windows without any of ``marks``, words and pairs
        of which every notice has one, are left out.
        """
        if not len(words):
            return
        pairs = np.append(_pairs(words), np.uint64(0))
        of_words, of_pairs = (np.cumsum(np.vstack([np.zeros((1, self.weights.shape[1])), self.weights[_columns(v)]]), axis=0)
                              for v in (words, pairs))
        marked, joined = (np.append(0, np.cumsum(np.isin(v, marks))) for v in (words, pairs))
        start = np.arange(len(words))
        before = start + 1
        for width in WIDTHS:
            end = np.minimum(start + width, last)
            at = np.flatnonzero((end > before) & (marked[end] - marked[start] + joined[end - 1] - joined[start] > 0))
            to, before = end[at], end
            scores = self.weights[0] + of_words[to] - of_words[at] + of_pairs[to - 1] - of_pairs[at]
            chance = _softmax(scores / np.sqrt(2 * (to - at))[:, None] * self.sharpness)[:, :-1]
            best = chance.argmax(axis=1)
            for i in np.flatnonzero(chance.max(axis=1, initial=0) >= CERTAIN).tolist():
                yield int(at[i]), int(to[i]), self.families[best[i]], float(chance[i, best[i]])


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def train(plain: list[bytes], templates: dict[str, list[str]] | None = None, variants: int = VARIANTS, steps: int = 100,
          seed: int = 5) -> Classifier:
    """Fit the classifier on variants of the templates and on ``plain`` lines without a licence.

    A fifth of the examples is held back to calibrate: the factor on the scores under which the
    probabilities fit those examples best is kept, so that the class "no licence" can be trusted.
    """
    templates = templates or TEMPLATES
    families, rng = sorted(templates), np.random.default_rng(seed)
    filler = [w for line in plain[:2000] for w in line.split()[:40]] or [b"the"]
    lines, labels = list(plain), [len(families)] * len(plain)
    for label, family in enumerate(families):
        for template in templates[family]:
            words = template.encode().split()
            for i in range(variants):
                kept = [w for w in words if i == 0 or rng.random() > 0.08] or words
                before, after = (0, 0) if i % 2 == 0 else rng.integers(0, 6, 2)
                noise = [filler[j] for j in rng.integers(0, len(filler), before + after)]
                lines.append(b" ".join([*noise[:before], *kept, *noise[before:]]))
                labels.append(label)
    order = rng.permutation(len(lines))
    lines, target = [lines[i] for i in order], np.array(labels)[order]
    columns, starts = _features(lines)
    used, columns = np.unique(columns, return_inverse=True)
    size = np.diff(starts)
    row, value = np.repeat(np.arange(len(lines)), size), 1 / np.sqrt(size)
    held = np.arange(len(lines)) % 5 == 0
    truth = np.eye(len(families) + 1)[target]
    by_column = np.argsort(columns, kind="stable")
    column_starts = np.searchsorted(columns[by_column], np.arange(len(used)))
    weights = np.zeros((len(used), len(families) + 1))
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def scores() -> np.ndarray:
        return np.add.reduceat(weights[columns], starts[:-1], axis=0) * value[:, None]

    for step in range(1, steps + 1):  # Adam on the whole training set
        error = (_softmax(scores()) - truth) * (value * ~held)[:, None] / len(lines)
        slope = np.add.reduceat(error[row[by_column]], column_starts, axis=0) + 1e-7 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-10)
    tried = scores()[held]
    right = np.flatnonzero(truth[held].ravel())
    sharpness = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0),
                    key=lambda s: -np.log(_softmax(tried * s).ravel()[right] + 1e-12).mean())
    full = np.zeros((FEATURES, len(families) + 1), dtype=np.float32)
    full[used] = weights
    return Classifier(families, full, sharpness)


def _terms(words: np.ndarray) -> frozenset[int]:
    return frozenset(words.tolist()).union(_pairs(words).tolist())


class Pattern:
    """A template's words and word pairs, hashed. One of ``names`` must be there if the template has any."""

    def __init__(self, template: str, names: list[str] = ()):
        words = _words(template.encode())
        self.terms, self.pairs = _terms(words), frozenset(_pairs(words).tolist())
        # Two of three words say nothing, so such a template must be there whole.
        self.needed = self.terms if len(words) == 3 else frozenset()
        hashed = [_words(n.encode()) for n in names]
        hashed = frozenset(int(_pairs(w)[0] if len(w) == 2 else w[0]) for w in hashed)
        self.names = hashed if hashed & self.terms else frozenset()
        # A notice has one of these: without any pair, only two words can be alike enough.
        self.marks = self.terms if len(words) == 2 else self.pairs

    def resemblance(self, own: frozenset[int]) -> float:
        """The share of the template's terms that are among ``own``."""
        if not self.needed <= own or (self.names and self.names.isdisjoint(own)):
            return 0.0
        return len(own & self.terms) / len(self.terms)


def _confirmed(words: np.ndarray, windows: Iterator[tuple[int, int, str, float]],
               patterns: dict[str, list[Pattern]]) -> list[tuple[int, int, str, float, float]]:
    """(start, end, family, probability, resemblance) of the notices in the windows, none overlapping another.

    Of overlapping windows, the one with most of a template is kept, cut to the words that it has of it.
    """
    found = []
    for start, end, family, chance in windows:
        own = _terms(words[start:end])
        for pattern in patterns[family]:
            alike = pattern.resemblance(own)
            if alike >= ALIKE:
                found.append((len(own & pattern.terms), start, -end, family, chance, alike, pattern))
    out, taken = [], set()
    for _, start, end, family, chance, alike, pattern in sorted(found, key=lambda f: f[:3], reverse=True):
        same = [i for i, p in enumerate(_pairs(words[start:-end]).tolist()) if p in pattern.pairs]
        first, last = (start + same[0], start + same[-1] + 2) if same else (start, -end)
        if taken.isdisjoint(range(start, -end)):
            out.append((first, last, family, chance, alike))
            taken.update(range(first, last))
    return sorted(out)


def notices(documents: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, list[str]] | None = None,
            training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(key, line, family, probability, resemblance, notice): every licence notice.

    ``line`` is the one where the notice begins, counted from 0; ``notice`` has all its lines. About
    ``training_documents`` documents of under 100,000 bytes, picked by a hash of the key, are brought to the driver to
    learn what lines without a licence look like; those that resemble a template are left out. All paragraphs of all texts are then classified. Null and empty texts have no
    notices; repeated rows each give theirs. Other columns are ignored.
    """
    storage.prepare(documents.sparkSession)
    templates = templates or TEMPLATES
    patterns = {family: [Pattern(t, NAMES.get(family, ())) for t in texts] for family, texts in templates.items()}
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    drawn = (documents.select(F.xxhash64(key).alias("draw"), F.col(text).cast("binary").alias("text"))
             .where("text is not null and octet_length(text) < 100000"))
    # The draws first, without texts: each task sends its own lowest ones to the driver.
    last = max((r[0] for r in drawn.select("draw").orderBy("draw").limit(training_documents).collect()), default=0)
    picked = drawn.where(F.col("draw") <= last).limit(training_documents).collect()
    plain = [line for r in picked for line in bytes(r["text"]).split(b"\n") if line.strip()]
    known = sum(patterns.values(), [])
    plain = [x for x in plain for own in [_terms(_words(x))] if max(p.resemblance(own) for p in known) < ALIKE / 2]
    marks = np.array(sorted(frozenset().union(*(p.marks for p in known))), dtype=np.uint64)
    model = train(plain, templates)
    shared = documents.sparkSession.sparkContext.broadcast(model)  # FEATURES rows, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 50):
                part = batch.slice(start, 50)
                lines, owner, ends = [], [], []
                for id_, text_ in zip(part.column(0).to_pylist(), part.column(1)):
                    found = (text_.as_py() or b"").split(b"\n")
                    lines += found
                    owner += [(id_, i) for i in range(len(found))]
                    ends.append(len(lines))
                split = [_words(line) for line in lines]
                size = np.array([len(w) for w in split])
                words, line = np.concatenate(split), np.repeat(np.arange(len(lines)), size)
                # A paragraph ends before a line without words and at the end of its text.
                stops = np.cumsum(size)[np.union1d(np.flatnonzero(size == 0), np.array(ends) - 1)]
                last = stops[np.searchsorted(stops, np.arange(len(words)), side="right")]
                out = []
                for first, end, family, chance, alike in _confirmed(words, model.windows(words, last, marks), patterns):
                    first, end = line[first], line[end - 1]
                    notice = b"\n".join(lines[first:end + 1]).decode("utf-8", "replace")
                    out.append((*owner[first], family, chance, alike, notice))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()))],
                    [key, "line", "family", "probability", "resemblance", "notice"])

    return rows.mapInArrow(run, f"`{key}` long, line int, family string, probability double, resemblance double, notice string")
