"""Token ids of whole texts, fast on long runs of repeated words."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

CACHED_WORDS = 500_000  # of one worker
SIGNS = ".,;:!?"        # at a word's end they are tokens of their own
_NOT_AFTER_LETTERS = re.compile("[^a-z][.,] ")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _parted(text: str) -> str:
    """``text`` with letters in lower case and a sign that follows them as a word of its own.

    The same letters are then looked up as one word wherever they stand. Texts with signs after other signs keep
    them, as a run of signs may be one token; so do texts that may name special tokens their capitals.
    """
    text = text.replace("\n", " ")
    if text.isascii() and "<|" not in text:
        text = text.lower()
    if _NOT_AFTER_LETTERS.search(text):
        return text
    return text.replace(", ", " , ").replace(". ", " . ")


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens never cross white space.

    Such a tokenizer gives a text the ids of its words in a row, so each different word is
    encoded once and looked up afterwards. Ids are bytes of little-endian unsigned 32-bit integers.

    Beyond ``cached_words`` words, the encoder starts anew. With ``keep_older`` it still knows the words before
    that until it is full again, which takes up to twice the memory and a third less time.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS, keep_older: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.cached_words, self.keep_older = cached_words, keep_older
        vocabulary = self.tokenizer.get_vocab()
        # Vocabularies of this kind mark the last token of a run of letters.
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, without special tokens; a null text has none."""
        split = [_parted(t or "").split(" ") for t in texts]
        if len(self.known) > self.cached_words:
            self.known, self.older = {}, self.known if self.keep_older else {}
        known, older = self.known, self.older
        new = set().union(*split).difference(known)
        again = [w for w in new if w in older]
        known.update((w, older.pop(w)) for w in again)
        self._learn(new.difference(again))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        """Add the ids of new words: letters with signs after them from their two parts, others whole."""
        known, parts, others = self.known, [], []
        plain = [w for w in words if w.isascii() and w.isalpha()]
        self._encode_letters(plain)
        for w in words.difference(plain):
            letters = w.rstrip(SIGNS)
            if letters.isalpha():
                parts.append((w, letters.lower() if letters.isascii() else letters, w[len(letters):]))
            else:
                others.append(w)
        self._encode_whole(others)
        self._encode_whole(list({sign for _, _, sign in parts if sign not in known}))
        self._encode_letters(list({letters for _, letters, _ in parts if letters not in known}))
        known.update((w, known[letters] + known[signs]) for w, letters, signs in parts)

    def _encode_letters(self, words: list[str]) -> None:
        """Encode runs of letters as one text, cut after the tokens that end a run."""
        for start in range(0, len(words), 10_000):
            part = words[start:start + 10_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.flatnonzero(self.last[ids]) + 1
            if len(ends) != len(part):  # some letters are several runs once they are normalised
                self._encode_whole(part)
                continue
            self._keep(part, ids, np.append(0, ends))

    def _encode_whole(self, words: list[str]) -> None:
        for start in range(0, len(words), 10_000):
            part = words[start:start + 10_000]
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            word = np.array(found.word_ids, dtype=np.int64)
            self._keep(part, np.array(found.ids, dtype="<u4"), np.searchsorted(word, np.arange(len(part) + 1)))

    def _keep(self, words: list[str], ids: np.ndarray, cuts: np.ndarray) -> None:
        data, cuts = ids.tobytes(), (4 * cuts).tolist()
        self.known.update(zip(words, map(data.__getitem__, map(slice, cuts, cuts[1:]))))


@lru_cache(maxsize=2)
def encoder(path: str, cached_words: int = CACHED_WORDS, keep_older: bool = False) -> WordEncoder:
    """One encoder per file and worker process."""
    return WordEncoder(path, cached_words, keep_older)
