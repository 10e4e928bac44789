"""Test the line cleaning rules on worked examples, and the metrics against a pure Python reference."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from scorebook.llm import queries
from scorebook.llm.line_rules import CleaningRules, clean_lines
from tests.llm.corpus import corpus, edge_case_rows, prose, split_words
from tests.support import assert_same_rows, collect_sorted

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "a ",
        "A ",
        "é#\n",
        "\n",
        " \n",
        "<|>\r\n",
        "b",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)
    ]
    rows = [
        *enumerate([*random_texts, "a\na", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8"]),
        *edge_case_rows(),
    ]
    actual_df = clean_lines(corpus(spark, rows)).select("doc_id", *METRIC_COLUMNS)
    assert_same_rows(
        actual_df, [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    )


def test_cleans_article_line_by_line(spark):
    first_paragraph = prose(1, 60)
    second_paragraph = f"{prose(2, 40)} Our privacy policy is part of this paragraph"
    quoted_line = '"Is it?"'
    lines = {
        "Home | World news | Sport": "navigation",
        "» Skip to content.": "navigation",
        first_paragraph: "kept",
        "": "kept",
        "This site uses COOKIES.": "boilerplate",
        "A heading without an end": "punctuation",
        "Buy!!! now!!! $$$ ###.": "punctuation",
        second_paragraph: "kept",
        quoted_line: "kept",
    }
    (row,) = clean_lines(
        corpus(spark, [(1, "\n".join([*lines, quoted_line]))])
    ).collect()
    assert row.text == f"{first_paragraph}\n\n{second_paragraph}\n{quoted_line}\n"
    assert (
        row.navigation_lines,
        row.boilerplate_lines,
        row.punctuation_lines,
        row.kept,
    ) == (2, 2, 2, True)
    assert row.word_chars - row.lost_chars == sum(map(len, split_words(row.text)))


def test_removed_fraction_threshold_is_inclusive(spark):
    valid_line = " ".join(f"w{i:03}" for i in range(19)) + " end."
    rows = [
        (1, f"{valid_line}\n{'x' * 80}"),
        (2, f"{valid_line}\n{'x' * 81}"),
        (3, valid_line[5:]),
        (4, None),
        (5, ""),
    ]
    actual = collect_sorted(
        clean_lines(corpus(spark, rows)), "doc_id", "base_failed", "kept", "text"
    )
    assert [row[1:3] for row in actual] == [
        (False, True),
        (False, False),
        *[(True, False)] * 3,
    ]
    assert [text for *_, text in actual[3:]] == [None, ""]


def test_phrase_lists_are_configurable(spark):
    rules = CleaningRules(navigation_labels=(), boilerplate_phrases=("(c) us",))
    cleaned_df = clean_lines(
        corpus(spark, [(1, "Home.\n(C) us.\nAll rights reserved.")]), rules
    )
    assert collect_sorted(cleaned_df, "text") == [("Home.\nAll rights reserved.",)]


def test_empty_input(spark):
    assert clean_lines(corpus(spark, [])).collect() == []


def test_query_agrees_with_quality_labels(spark, sample_dir):
    labelled_df = queries.line_cleaning(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    outcomes = Counter(collect_sorted(labelled_df, "quality", "kept"))
    assert (
        outcomes[1, False] < 0.05 * outcomes[1, True]
        and outcomes[0, True] < 0.05 * outcomes[0, False]
    )
