"""Tests for scanning flat token files against a single-pass reference, and for write/read round trips."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from scorebook.llm import queries, token_files
from scorebook.llm.token_files import (
    TokenFormat,
    list_token_files,
    scan_documents,
    write_token_files,
)
from tests.llm.corpus import corpus, edge_case_rows, prose, token_ids
from tests.support import assert_same_rows, collect_sorted


def reference_split(ids):
    start = ordinal = 0
    for position, token in enumerate(ids):
        if token == 0:
            yield ordinal, start, position - start, True
            start, ordinal = position + 1, ordinal + 1
    if start < len(ids):
        yield ordinal, start, len(ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7), ("<u2", 10_000)]
)
def test_scans_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files = {
        "random": Random(0).choices([0, 1, 256, 65_535], [1, 3, 3, 3], k=300),
        "long and unfinished": [5] * 100 + [0] + [5] * 60,
        "only+separators": [0] * 15,
        "none": [9] * 14,
        "empty": [],
    }
    for name, ids in files.items():
        np.array(ids, dtype).tofile(tmp_path / name)
    actual_df = scan_documents(
        list_token_files(spark, str(tmp_path)), TokenFormat(0, dtype), block_tokens
    )
    expected = [
        (name, *row) for name, ids in files.items() for row in reference_split(ids)
    ]
    assert [
        (Path(path).name, *rest) for path, *rest in collect_sorted(actual_df)
    ] == sorted(expected)


def test_scan_skips_null_paths_duplicate_paths_and_empty_files(spark, tmp_path):
    np.array([4, 50256], "<u2").tofile(tmp_path / "one")
    (tmp_path / "empty").touch()
    paths = [
        (path, 1)
        for path in (None, *(str(tmp_path / name) for name in ("one", "one", "empty")))
    ]
    assert collect_sorted(
        scan_documents(spark.createDataFrame(paths, "path STRING, first INT")),
        "n_tokens",
    ) == [(1,)]


def test_scan_raises_on_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut").write_bytes(b"\1\0\1")
    with pytest.raises(PythonException, match="ends within"):
        scan_documents(list_token_files(spark, str(tmp_path)))


def test_round_trip_preserves_rows_and_token_ids(spark, tmp_path):
    manifest_df = write_token_files(
        corpus(spark, edge_case_rows()), str(tmp_path / "tokens")
    )
    locations = collect_sorted(
        scan_documents(manifest_df).join(manifest_df, ["path", "ordinal"]),
        "doc_id",
        "path",
        "start",
        "n_tokens",
    )
    actual = [
        (
            doc_id,
            np.fromfile(
                path.removeprefix("file:"), "<u2", count, offset=2 * start
            ).tolist(),
        )
        for doc_id, path, start, count in locations
    ]
    expected = [
        (doc_id, token_ids(text, match_special_tokens=False))
        for doc_id, text in edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("pattern", ["", "/*"])
def test_task_retries_do_not_duplicate_documents(spark, tmp_path, monkeypatch, pattern):
    original_write = token_files._write_partition

    def write_with_two_retries(*args):
        *options, batches = args
        batches = list(batches)
        next(original_write(*options, iter(batches)), None)
        list(original_write(*options, iter(batches)))
        return original_write(*options, iter(batches))

    monkeypatch.setattr(token_files, "_write_partition", write_with_two_retries)
    rows = [(n, prose(n, 10 + n)) for n in range(12)]
    manifest_df = write_token_files(corpus(spark, rows), str(tmp_path))
    actual_df = scan_documents(list_token_files(spark, f"{tmp_path}{pattern}")).join(
        manifest_df, ["path", "ordinal"], "left"
    )
    assert collect_sorted(actual_df, "doc_id", "n_tokens") == [
        (n, len(token_ids(text))) for n, text in rows
    ]


def test_file_contents_are_independent_of_row_order(spark, tmp_path):
    rows = [(n // 2, prose(n, 10)) for n in range(6)]
    for input_rows in (rows, rows[::-1]):
        write_token_files(corpus(spark, input_rows, partitions=1), str(tmp_path))
    first, second = tmp_path.iterdir()
    assert first.read_bytes() == second.read_bytes()


def test_write_raises_when_text_contains_separator_token(spark, tmp_path):
    with pytest.raises(PythonException, match="separator"):
        write_token_files(
            corpus(spark, [(1, "Hi!")]),
            str(tmp_path),
            TokenFormat(separator=token_ids("!")[0]),
        )


def test_empty_input(spark, tmp_path):
    assert (
        scan_documents(write_token_files(corpus(spark, []), str(tmp_path))).collect()
        == []
    )


def test_token_counts_match_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    documents = collect_sorted(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        queries.token_counts(spark, data_dir),
        [(n, len(token_ids(text)), True) for n, text in documents],
    )
