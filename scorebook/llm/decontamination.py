"""Detect benchmark contamination in documents using approximate string matching.

An item allowed ``k`` errors is split into ``k + 1`` segments, so any match contains at least one exact segment. A
single Aho-Corasick pass finds these candidates. Myers's bit-parallel algorithm (JACM 1999) then verifies each one
hierarchically: on two adjacent segments, then four and so on (Navarro and Baeza-Yates, IPL 1999). This rejects false
positives after a few characters and misses no match, because any ``n`` segments with fewer than ``n`` errors have a
half that also has fewer errors than segments.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.texts import Texts, temp_column_name, with_text_columns
from scorebook.workspace import materialize

# Bytes of benchmark text that a task holds in memory at once. The automaton is about 50 times as large.
BLOCK_BYTES = 4 << 20

_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, distance: INT>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    max_error_percent: int = 10,
    min_item_chars: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``matches``, the sorted ``(item_id, distance)`` pairs found in each text, and a ``contaminated`` flag.

    ``benchmark`` has columns ``(item_id, text)``. An item matches if a substring of the text is within an edit distance
    of ``max_error_percent`` of the item's length, rounded down; ``distance`` is the minimum over those substrings. Both
    sides are lowercased and have whitespace collapsed before comparison. Items are hash-partitioned into blocks of
    about ``block_bytes``, and each block takes one pass over the documents, without a shuffle.

    Null items and null or empty texts never match. Items shorter than ``min_item_chars`` are skipped because they would
    match by chance. Long texts are not truncated. Duplicate items are reported once, and items without an id are
    reported with a null id. Every input row is checked and returned regardless of id, even if the benchmark is empty.
    """
    if not 0 <= max_error_percent < 100 or min_item_chars < 1:
        raise ValueError("An item must be longer than the errors that it may have.")
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = max(
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
        1,
    )

    result = docs.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    block_matches_col = temp_column_name()
    for block in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).collect()
        index = ItemIndex(
            [tuple(item) for item in block_items], max_error_percent, min_item_chars
        )
        with_block_matches = with_text_columns(
            materialize(result) if block else result,
            lambda texts, index=index: {block_matches_col: index.search_all(texts)},
            f"{block_matches_col} {_MATCHES_SCHEMA}",
        )
        result = with_block_matches.withColumn(
            "matches", F.sort_array(F.array_union("matches", block_matches_col))
        ).drop(block_matches_col)
    return result.withColumn("contaminated", F.size("matches") > 0)


def normalized(text: str) -> str:
    """Lowercase and trim the text, and collapse each run of whitespace to a single space."""
    return " ".join(text.lower().split())


class Pattern:
    """A non-empty search pattern with a precomputed position bitmask for each character."""

    def __init__(self, text: str):
        self._text, self._places = text, {}
        for position, character in enumerate(text):
            self._places[character] = self._places.get(character, 0) | 1 << position

    def least_distance(self, text: str) -> int:
        """Return the minimum edit distance between the pattern and any substring of the text.

        Two bit vectors encode a full column of the edit distance matrix as its positive and negative vertical deltas.
        """
        if self._text in text:
            return 0
        distance = min_distance = len(self._text)
        full_mask = (1 << distance) - 1
        last_row_mask = 1 << distance - 1
        get_mask = self._places.get
        vert_pos, vert_neg = full_mask, 0
        for character in text:
            match_mask = get_mask(character, 0)
            diag_zero = (
                (((match_mask & vert_pos) + vert_pos) ^ vert_pos)
                | match_mask
                | vert_neg
            )
            horiz_pos = vert_neg | ~(diag_zero | vert_pos)
            horiz_neg = vert_pos & diag_zero
            if horiz_pos & last_row_mask:
                distance += 1
            elif horiz_neg & last_row_mask:
                distance -= 1
                min_distance = min(min_distance, distance)
            horiz_pos <<= 1
            vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
            vert_neg = horiz_pos & diag_zero & full_mask
        return min_distance


class ItemIndex:
    """A search index over benchmark item segments. The automaton is built lazily by the first task that needs it."""

    _MAX_PATTERNS = 50_000

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        max_error_percent: int,
        min_item_chars: int,
    ):
        normalized_items = ((item_id, normalized(text)) for item_id, text in items)
        self._items = [
            (item_id, text)
            for item_id, text in normalized_items
            if len(text) >= min_item_chars
        ]
        self._pieces = [
            len(text) * max_error_percent // 100 + 1 for _, text in self._items
        ]
        self._patterns: dict[str, Pattern] = {}
        self._automaton: ahocorasick.Automaton | None = None

    def search_all(self, texts: Texts) -> list[list[tuple[int | None, int]]]:
        """Return the id and minimum edit distance of every matching item, for each text."""
        if self._automaton is None:
            self._automaton = self._build_automaton()
        return [
            self._search(normalized(text)) if self._items else []
            for text in texts.to_strings()
        ]

    def _build_automaton(self) -> ahocorasick.Automaton:
        inverted_index = defaultdict(list)
        for item_idx, ((_, text), n_segments) in enumerate(
            zip(self._items, self._pieces)
        ):
            for segment_idx in range(n_segments):
                start = segment_idx * len(text) // n_segments
                end = (segment_idx + 1) * len(text) // n_segments
                inverted_index[text[start:end]].append((item_idx, segment_idx, end - 1))
        automaton = ahocorasick.Automaton()
        for text, postings in inverted_index.items():
            automaton.add_word(text, postings)
        automaton.make_automaton()
        return automaton

    def _search(self, text: str) -> list[tuple[int | None, int]]:
        min_distances: dict[int, int] = {}
        verified = set()
        for match_end, postings in self._automaton.iter(text):
            for item_idx, segment_idx, segment_end in postings:
                item_start = match_end - segment_end
                if (
                    min_distances.get(item_idx) == 0
                    or (item_idx, item_start) in verified
                ):
                    continue
                if (
                    distance := self._verify(item_idx, segment_idx, text, item_start)
                ) is not None:
                    min_distances[item_idx] = min(
                        distance, min_distances.get(item_idx, distance)
                    )
                    verified.add((item_idx, item_start))
        return [
            (self._items[item_idx][0], distance)
            for item_idx, distance in min_distances.items()
        ]

    def _verify(
        self, item_idx: int, segment_idx: int, text: str, item_start: int
    ) -> int | None:
        """Return the edit distance of a match near ``item_start`` (where an exact match would begin), or None."""
        item_text = self._items[item_idx][1]
        n_segments = self._pieces[item_idx]
        distance = 0
        for lo, hi in reversed(list(_enclosing_halves(segment_idx, n_segments))):
            start = lo * len(item_text) // n_segments
            end = hi * len(item_text) // n_segments
            max_errors = hi - lo - 1
            window = text[
                max(item_start + start - max_errors, 0) : item_start + end + max_errors
            ]
            distance = self._pattern(item_text[start:end]).least_distance(window)
            if distance > max_errors:
                return None
        return distance

    def _pattern(self, text: str) -> Pattern:
        if text not in self._patterns:
            if len(self._patterns) >= self._MAX_PATTERNS:
                self._patterns.clear()
            self._patterns[text] = Pattern(text)
        return self._patterns[text]


def _enclosing_halves(segment_idx: int, n_segments: int) -> Iterator[tuple[int, int]]:
    """Bisect toward ``segment_idx``, yielding each half-open range of two or more segments, largest first."""
    lo, hi = 0, n_segments
    while hi - lo > 1:
        yield lo, hi
        mid = (lo + hi) // 2
        lo, hi = (lo, mid) if segment_idx < mid else (mid, hi)
