"""Test that each pipeline stage removes the bad data injected for it and nothing else."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorebook.workspace import materialize
from tests.llm.corpus import CLASHING_NAMES, corpus, edge_case_rows, prose, token_ids
from tests.support import assert_same_rows, collect_sorted

PASSAGE, ITEM = prose(500, 120), prose(501, 25)
CLEAN = {n: prose(n, 150) for n in range(30)} | {30: f"{prose(30, 150)} {PASSAGE}"}
JUNK = {n: prose(n, 100).replace(" ", "$$$ ") for n in range(40, 55)}
DUPLICATES = {60: CLEAN[3], 61: f"{CLEAN[4]} One more."}
WITH_REPEATED_PASSAGE = {70: f"{prose(70, 150)} {PASSAGE} {prose(71, 50)}"}
CONTAMINATED = {80: f"{prose(80, 99)} {ITEM}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = corpus(
        spark,
        (CLEAN | JUNK | DUPLICATES | WITH_REPEATED_PASSAGE | CONTAMINATED).items(),
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in CLEAN | JUNK if doc_id % 3]
    spark.createDataFrame(labels, "doc_id LONG, quality INT").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id LONG, text STRING").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_stages_individually_and_end_to_end(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, remaining = docs_df.dtypes, dict(
        collect_sorted(docs_df, "doc_id", "text")
    )
    for (_, stage), target_docs in zip(
        corpus_pipeline.STAGES, (JUNK, DUPLICATES, WITH_REPEATED_PASSAGE, CONTAMINATED)
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        before, remaining = remaining, dict(collect_sorted(docs_df, "doc_id", "text"))
        assert docs_df.dtypes == input_dtypes
        assert {
            doc_id for doc_id in before if remaining.get(doc_id) != before[doc_id]
        } == set(target_docs)
    assert (
        set(remaining) == {*CLEAN, *WITH_REPEATED_PASSAGE}
        and PASSAGE[100:-100] not in remaining[70]
    )
    assert collect_sorted(docs_df, "doc_id", "n_chars") == [
        (doc_id, len(text)) for doc_id, text in remaining.items()
    ]
    assert set(collect_sorted(docs_df, *CLASHING_NAMES)) == {
        ("extra",) * len(CLASHING_NAMES)
    }

    packed_tokens = {doc_id: [] for doc_id in remaining}
    for doc_id, _, token_bytes in collect_sorted(
        corpus_pipeline.run(spark, folder), "doc_id", "start", "token_ids"
    ):
        packed_tokens[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    assert packed_tokens == {
        doc_id: [*token_ids(text), 1] for doc_id, text in remaining.items()
    }


def test_drops_all_documents_sharing_a_benchmark_item(spark, tmp_path):
    item = prose(502, 70)
    # The synthetic edit makes the shared passage end before the benchmark item does.
    passages = {
        1: item,
        2: item,
        3: f"{item[:300]} edited {item[300:]}",
        4: PASSAGE,
        5: PASSAGE,
    }
    rows = [
        (n, f"{prose(n, 150)} {passage} {prose(n + 10, 150)}")
        for n, passage in passages.items()
    ]
    corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id LONG, quality INT").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame([(1, item)], "item_id LONG, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    token_counts = dict(
        collect_sorted(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "doc_tokens"
        )
    )
    assert set(token_counts) == {4, 5}
    assert token_counts[5] < len(token_ids(dict(rows)[5]))


def test_deduplicates_passage_even_if_it_is_a_benchmark_item(spark, tmp_path):
    item = prose(502, 70)
    rows = [(n, f"{prose(n, 150)} {item} {prose(n + 10, 150)}") for n in (1, 2, 3)] + [
        (4, prose(4, 150))
    ]
    spark.createDataFrame([(1, item)], "item_id LONG, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    deduped_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, corpus(spark, rows), str(tmp_path))
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == [rows[0], rows[3]]
    assert collect_sorted(
        corpus_pipeline.drop_contaminated(spark, deduped_df, str(tmp_path)),
        "doc_id",
        "text",
    ) == [rows[3]]


def test_passage_deduplication_reports_removed_bytes(spark, folder):
    texts = {
        30: CLEAN[30],
        31: CLEAN[1],
        **WITH_REPEATED_PASSAGE,
        80: f"{CONTAMINATED[80]} {PASSAGE}",
    }
    docs_df = spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING")
    rows = collect_sorted(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, folder),
        "doc_id",
        "text",
        "removed_bytes",
    )
    assert [(doc_id, removed_bytes > 0) for doc_id, _, removed_bytes in rows] == [
        (30, False),
        (31, False),
        (70, True),
    ]
    assert all(
        len(text.encode()) + removed_bytes == len(texts[doc_id].encode())
        for doc_id, text, removed_bytes in rows
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn(
            "text", F.raise_error("The job was lost.").cast("string")
        )

    def run_pipeline(first_stage, second_stage, data_dir=folder):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        corpus_pipeline.main([data_dir, str(tmp_path)])

    with pytest.raises(Exception, match="The job was lost"):
        run_pipeline(corpus_pipeline.drop_contaminated, failing_stage)
    run_pipeline(failing_stage, corpus_pipeline.pack)

    expected_ids = sorted(CLEAN | JUNK | DUPLICATES | WITH_REPEATED_PASSAGE)
    packed_df = spark.read.parquet(
        str(tmp_path / (tmp_path / "second.done").read_text())
    )
    assert collect_sorted(packed_df.where("start = 0"), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert f"first: {len(expected_ids)} rows" in capsys.readouterr().out
    with pytest.raises(ValueError, match="another data folder"):
        run_pipeline(failing_stage, failing_stage, data_dir=f"{folder}-other")


def test_intermediate_stages_preserve_edge_case_rows_except_duplicate(spark, folder):
    docs_df = corpus(spark, edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("int")
    )
    assert (
        0
        < corpus_pipeline.keep_good_quality(spark, docs_df, folder).count()
        <= len(edge_case_rows())
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
    assert_same_rows(
        docs_df.select("doc_id", "text", "n_chars"),
        [(*row, None) for row in set(edge_case_rows())],
    )
    assert corpus_pipeline.pack(spark, docs_df, folder).where(
        "start = 0"
    ).count() == len(set(edge_case_rows()))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, corpus(spark, []), folder).collect()
        == []
    )
