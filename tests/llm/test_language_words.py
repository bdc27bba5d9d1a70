"""Splitting texts into words of letters."""

import re
import time

from geoflux.llm import language_id


def seconds(split, text):
    found = []
    for _ in range(3):
        start = time.process_time()
        split(text)
        found.append(time.process_time() - start)
    return min(found)


def test_words_without_odd_numbers_are_split_by_the_plain_pattern():
    text = "Several plain words and größere Wörter, " * 20_000
    assert seconds(language_id.words_of, text) < 4 * seconds(re.compile(r"[^\W\d_]+").findall, text)


def test_odd_numbers_end_a_word():
    assert language_id.words_of("Ab½cd x² 12a_b ①") == ["ab", "cd", "x", "a", "b"]
