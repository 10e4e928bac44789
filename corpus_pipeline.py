"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with ``labels`` and ``benchmark``,
and processes the full output of the previous stage. All stages but the last preserve the columns of ``docs``: extra
columns pass through unchanged, regardless of name. Substring deduplication also adds ``removed_bytes``, unless
``docs`` already has that column. Empty input produces empty output, and long texts are processed without truncation.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Sequence
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.decontamination import find_benchmark_items
from scorebook.llm.near_duplicates import drop_near_duplicates
from scorebook.llm.packing import pack_documents
from scorebook.llm.quality_classifier import classify, train_classifier
from scorebook.llm.queries import END_OF_DOCUMENT, MIN_QUALITY, read_table
from scorebook.llm.repeated_passages import remove_repeated_passages
from scorebook.llm.texts import temp_column_name
from scorebook.operators.joins import broadcast_if_small, lookup_join
from scorebook.session import build_session
from scorebook.sources.filesystem import Folder
from scorebook.workspace import materialize, new_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _isolate_stage_columns(stage: Stage, adding: Sequence[str] = ()) -> Stage:
    """Wrap a stage so that pass-through columns are temporarily renamed and can't collide with its operator's columns.

    The result has the input columns plus the operator columns listed in ``adding``, which never overwrite an input.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in ("doc_id", "text", "n_chars") else temp_column_name()
            for name in docs.columns
        ]
        added_cols = [
            name for name in adding if name not in map(str.lower, docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases, *added_cols)
            .toDF(*docs.columns, *added_cols)
        )

    return wrapper


@_isolate_stage_columns
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the quality labels.

    Rows are scored on their text only, with null text treated as empty. If there are no labels, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    return classify(docs, train_classifier(docs, labels), MIN_QUALITY).where(
        F.col("predicted") == 1
    )


@_isolate_stage_columns
def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Null or wordless texts are kept."""
    return drop_near_duplicates(docs)


@partial(_isolate_stage_columns, adding=["removed_bytes"])
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping each only in the document with the lowest id, and drop documents left blank.

    A document with both a duplicate passage and a benchmark item is dropped, not shortened: :func:`drop_contaminated`
    wouldn't detect a partially removed item. For shortened texts, ``n_chars`` is recomputed and ``removed_bytes``
    records how much was removed. Rows with null or empty text, or with a null id, pass through unchanged.
    """
    flag_col = temp_column_name()
    deduped = remove_repeated_passages(
        _flag_contaminated(docs, read_table(spark, sf_dir, "benchmark"), flag_col)
    )
    is_shortened = F.col("removed_bytes") > 0
    filtered = deduped.where(
        ~is_shortened | (F.col(flag_col).isNull() & F.col("text").rlike(r"\S"))
    )
    if "n_chars" not in docs.columns:
        return filtered
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return filtered.withColumn(
        "n_chars", F.when(is_shortened, n_chars).otherwise(F.col("n_chars"))
    )


@_isolate_stage_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts never match."""
    return find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).where(
        ~F.col("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with token ids and sequence positions. Null text yields only the end token."""
    return pack_documents(docs, END_OF_DOCUMENT)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each result as Parquet.

    Results go under ``output`` (default: a new shared directory), and a ``<stage>.done`` marker points to each one.
    Pass the same ``output`` to resume a failed run. An output directory can only be used with one data directory.
    """
    results = Folder(spark, output or new_folder(spark, "corpus"))
    source = Folder(spark, sf_dir).location
    if not results.exists("source"):
        results.publish_text("source", source)
    if results.read_text("source") != source:
        raise ValueError(
            f"{results.location} holds the results of another data folder."
        )

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not results.exists(f"{name}.done"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{results.location}/{attempt_dir}"
            )
            results.publish_text(f"{name}.done", attempt_dir)
        docs = spark.read.parquet(_completed_stage_path(results, name))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's number of rows and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where to keep the stages' results")
    parser.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    run(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        stage_path = _completed_stage_path(Folder(spark, args.output), name)
        print(f"{name}: {spark.read.parquet(stage_path).count()} rows in {stage_path}")


def _flag_contaminated(docs: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """Add a flag column that is true where ``text`` contains a benchmark item, and null otherwise.

    The hashes of matching texts are materialized, so the search runs once however often the result is evaluated.
    """
    join_key = temp_column_name()
    text_hash = F.xxhash64("text")
    matches = find_benchmark_items(docs.select("text"), benchmark).where("contaminated")
    hashes = materialize(
        matches.select(text_hash.alias(join_key), F.lit(True).alias(name)).distinct(),
        "contaminated",
    )
    return lookup_join(
        docs.withColumn(join_key, text_hash),
        broadcast_if_small(hashes),
        [join_key],
        "left",
    ).drop(join_key)


def _completed_stage_path(results: Folder, stage_name: str) -> str:
    return f"{results.location}/{results.read_text(f'{stage_name}.done')}"


if __name__ == "__main__":
    main()
