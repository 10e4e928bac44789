"""Line-level cleaning: remove lines that fail quality rules, then evaluate each document by how much was removed.

An article with a menu and a cookie notice is therefore cleaned and retained, while a page that is mostly menus or
noise is rejected.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm import ragged
from scorebook.llm.texts import Columns, Spans, Texts, window_hashes, with_text_columns

# Characters counted by the n_symbols document metric.
SYMBOLS = "#*$%&|<>"
# ASCII punctuation, excluding marks that are common in prose.
NOISE_PUNCTUATION = "".join(mark for mark in string.punctuation if mark not in ".,'\"-")
REPEAT_WINDOW_WORDS = 8

# Common website text from links, buttons, and legal or technical notices.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_MENU_SEPARATOR = r"\||\s[>»›•·]\s"
_METRICS_SCHEMA = """
    text STRING, n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    navigation_lines BIGINT, boilerplate_lines BIGINT, punctuation_lines BIGINT, lost_chars BIGINT
"""


@dataclass(frozen=True)
class CleaningRules:
    """Rules for removing lines and rejecting documents. A removed line is attributed to the first rule it fails.

    * Navigation: the line is only a navigation label, or a menu of three or more short entries.
    * Boilerplate: the line duplicates an earlier line, or is a short notice containing a boilerplate phrase.
    * Punctuation: the line has no sentence terminator, or too many ``NOISE_PUNCTUATION`` characters.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_entry_words: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 30
    max_noise_share: float = 0.15
    harmless_noise_marks: int = 3

    max_lost_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Remove failing lines from ``text``, and add quality metrics for the original text and filter flags.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    * ``navigation_lines``, ``boilerplate_lines``, ``punctuation_lines``, and ``lost_chars`` (word characters removed).
    * ``base_failed``: the document is too short or too repetitive to be worth cleaning.
    * ``kept``: not ``base_failed``, and at most ``max_lost_share`` was removed. Values exactly at a threshold pass.

    Null and empty texts are unchanged, with all metrics 0 and ``kept`` false. Blank lines are preserved. Long texts are
    not truncated, and each row is evaluated independently, regardless of id. Every input row is returned.
    """
    with_metrics = with_text_columns(
        docs, partial(_clean_and_measure, rules), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_removal_limit = F.col("lost_chars") <= rules.max_lost_share * F.col(
        "word_chars"
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_removal_limit}
    )


def _clean_and_measure(rules: CleaningRules, texts: Texts) -> Columns:
    words = texts.words()
    lines, offsets = texts.split(np.flatnonzero(texts.data == ord("\n")) + 1)
    starts = lines.offsets[:-1]
    ends = lines.offsets[1:]
    n_words = np.diff(np.searchsorted(words.starts, lines.offsets))
    word_chars = (
        ends
        - starts
        - ragged.counts(texts.is_space() | (texts.data & 0xC0 == 0x80), lines.offsets)
    )

    line_spans = Spans(starts, ends - (texts.data[ends - 1] == ord("\n")), offsets)
    is_duplicate = pd.Index(
        ragged.hash_with_tags(texts.hashes(line_spans), ragged.segment_ids(offsets))
    ).duplicated() & (n_words > 0)
    is_navigation = _is_navigation(rules, lines, n_words)
    is_boilerplate = ~is_navigation & (is_duplicate | _is_notice(rules, lines, n_words))
    has_bad_punctuation = (
        ~is_navigation
        & ~is_boilerplate
        & (n_words > 0)
        & _is_badly_punctuated(rules, lines, word_chars)
    )
    should_remove = is_navigation | is_boilerplate | has_bad_punctuation
    return {
        "text": texts.without(starts[should_remove], ends[should_remove]).to_arrow(),
        "n_words": np.diff(words.offsets),
        "word_chars": ragged.segment_sums(word_chars, offsets),
        "n_symbols": _count_characters(texts, SYMBOLS),
        "n_dup_lines": ragged.counts(is_duplicate, offsets),
        "n_repeat_words": _count_repeat_words(texts, words),
        "navigation_lines": ragged.counts(is_navigation, offsets),
        "boilerplate_lines": ragged.counts(is_boilerplate, offsets),
        "punctuation_lines": ragged.counts(has_bad_punctuation, offsets),
        "lost_chars": ragged.segment_sums(word_chars * should_remove, offsets),
    }


def _is_navigation(
    rules: CleaningRules, lines: Texts, n_words: np.ndarray
) -> np.ndarray:
    n_separators = pc.count_substring_regex(
        lines.to_arrow(), _MENU_SEPARATOR
    ).to_numpy()
    is_menu = (n_separators >= 2) & (
        n_words - n_separators <= rules.max_menu_entry_words * (n_separators + 1)
    )
    return is_menu | _matches(
        lines, rf"(?i)^\PL*{_alternation_pattern(rules.navigation_labels)}\PL*$"
    )


def _is_notice(rules: CleaningRules, lines: Texts, n_words: np.ndarray) -> np.ndarray:
    return (n_words <= rules.max_notice_words) & _matches(
        lines, f"(?i){_alternation_pattern(rules.boilerplate_phrases)}"
    )


def _is_badly_punctuated(
    rules: CleaningRules, lines: Texts, word_chars: np.ndarray
) -> np.ndarray:
    max_noise_chars = np.maximum(
        rules.max_noise_share * word_chars, rules.harmless_noise_marks
    )
    return (_count_characters(lines, NOISE_PUNCTUATION) > max_noise_chars) | ~_matches(
        lines, _SENTENCE_END
    )


def _count_repeat_words(texts: Texts, words: Spans) -> np.ndarray:
    ngram_size = REPEAT_WINDOW_WORDS
    ngram_starts = ragged.concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - ngram_size + 1, 0)
    )
    hashes = window_hashes(
        ragged.hash_with_tags(texts.hashes(words), ragged.segment_ids(words.offsets)),
        ngram_size,
    )[ngram_starts]
    duplicate_starts = ngram_starts[pd.Index(hashes).duplicated(keep=False)]
    in_duplicate_ngram = np.zeros(len(words.starts), bool)
    for position in range(ngram_size):
        in_duplicate_ngram[duplicate_starts + position] = True
    return ragged.counts(in_duplicate_ngram, words.offsets)


def _count_characters(texts: Texts, ascii_characters: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in ascii_characters for byte in range(256))
    return ragged.counts(
        np.frombuffer(texts.data.tobytes().translate(lookup_table), bool), texts.offsets
    )


def _matches(lines: Texts, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines.to_arrow(), pattern).to_numpy(False)


def _alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"({'|'.join(map(re.escape, phrases))})" if phrases else r"[^\s\S]"
