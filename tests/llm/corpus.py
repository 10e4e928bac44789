"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorebook.llm.texts import Texts

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "Ünï ÇODE\u00a0stays \U0001f600\x00 whole\u2003 \x85 \x1c",
    "  it's   spaced\n\n\n out \u00a0 \u3000x ",
    "before <|endoftext|> after",
    "x" * 3_000,
]

# Output and intermediate column names used by the operators.
CLASHING_NAMES = (
    "block component count digest group held_out hub kept label matches node rank removed_bytes row row_number score "
    "shard size start text_hash token tokens verdict word"
).split()


def prose(
    seed: int,
    words: int,
    syllables: str = "ba de fi go lu ma ne pi ro su ta ve wi xo zu é",
) -> str:
    """Generate sentences of random words."""
    rng = Random(seed)
    syllable_list = syllables.split()
    random_words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (
        " ".join(random_words[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )
    return " ".join(sentences)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def edge_case_rows(first_id: int = 9_000) -> list[Row]:
    """Return the edge-case texts, a very long text, a duplicate row, an id with two texts, and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(9_001, 220_000)], first_id))
    duplicate_row = (first_id + 50, prose(9_002, 60))
    shared_id = first_id + 51
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (shared_id, prose(9_003, 60)),
        (shared_id, prose(9_004, 60)),
        (None, prose(9_005, 60)),
    ]


def corpus(spark: SparkSession, rows: Iterable[Row], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame, adding the ``CLASHING_NAMES`` columns to catch name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    docs_df = spark.createDataFrame(table).repartition(partitions)
    return docs_df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def make_texts(*texts: str | None) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


@cache
def token_ids(text: str | None, match_special_tokens: bool = True) -> list[int]:
    """Return reference token ids by encoding the whole text directly with the tokenizer."""
    return (
        _tokenizer(match_special_tokens)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@cache
def _tokenizer(match_special_tokens: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = not match_special_tokens
    return tokenizer
