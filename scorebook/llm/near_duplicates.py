"""Near-duplicate detection: MinHash LSH generates candidates, odd sketches filter them, exact Jaccard verifies them.

Candidate pairs are never materialized. Each LSH bucket is keyed by its first document, the *hub*, and all buckets
with the same hub form a candidate *pool*. Pools are split into blocks of bounded size. A task compares one *tile* (one
or two blocks) and returns only a spanning forest. A single-block pool needs one tile. Larger pools take three steps:

1. Prune documents with too many unique shingles. This removes pages that share only a template.
2. Compare documents within each block and against the hub. This merges a large duplicate cluster in linear time.
3. Compare across blocks only for documents that are still outside the pool's largest component.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm import ragged
from scorebook.llm.minhash import (
    LshBanding,
    estimated_similarities,
    minhash_signatures,
    odd_sketches,
    shingle_sets,
)
from scorebook.llm.texts import (
    Columns,
    Texts,
    map_texts,
    temp_column_name,
    with_text_columns,
)
from scorebook.operators.components import connected_components
from scorebook.operators.joins import broadcast_if_small, lookup_join
from scorebook.workspace import materialize

BLOCK_DOCUMENTS = 256
BLOCK_BYTES = 2 << 20

_SIGNATURE_SCHEMA = "n_shingles BIGINT, digest_a BIGINT, digest_b BIGINT, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_ROW_KEY = ["doc_id", "text_hash"]
_TILE_KEY = ["hub", "first_block", "second_block"]


def near_duplicate_groups(
    docs: DataFrame,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_similarity``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals ``doc_id``.

    Texts that are null or have no words never match, and long texts are not truncated. Duplicate rows get identical
    results, and rows that share only an id are each matched on their own text. ``component_id`` is null only if all
    ids in the group are null. Empty input gives empty output, and other input columns are ignored.
    """
    grouped = _assign_groups(docs, min_similarity, shingle_words, block_documents)
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return lookup_join(grouped, component_ids, ["group"]).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, min_similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Deduplicate the input, keeping exactly one row per group from :func:`near_duplicate_groups`.

    Keeps the row with the smallest id, breaking ties by text hash. Texts that are null or have no words are all kept.
    """
    non_empty = _assign_groups(
        docs, min_similarity, shingle_words, BLOCK_DOCUMENTS
    ).where(F.col("n_shingles") > 0)
    row_counts = non_empty.groupBy("group", *_ROW_KEY).count()
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *_ROW_KEY)
    ranked = lookup_join(
        row_counts,
        non_empty.groupBy("group").agg(F.min(sort_key).alias("best")),
        ["group"],
    )
    flagged = ranked.withColumn("kept", sort_key == F.col("best"))
    duplicates = materialize(
        flagged.where(~F.col("kept") | (F.col("count") > 1)).select(*_ROW_KEY, "kept")
    )

    text_hash_col = temp_column_name()
    row_number_col = temp_column_name()
    join_keys = ["doc_id", text_hash_col]
    hashed = docs.withColumn(text_hash_col, F.xxhash64("text"))
    unique_rows = lookup_join(
        hashed,
        broadcast_if_small(duplicates.drop("kept").toDF(*join_keys)),
        join_keys,
        "anti",
    )
    tied_rows = lookup_join(
        hashed,
        broadcast_if_small(duplicates.where("kept").drop("kept").toDF(*join_keys)),
        join_keys,
        "semi",
    )
    numbered = tied_rows.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*join_keys).orderBy("doc_id")),
    )
    return unique_rows.union(
        numbered.where(F.col(row_number_col) == 1).drop(row_number_col)
    ).drop(text_hash_col)


def _assign_groups(
    docs: DataFrame, min_similarity: float, shingle_words: int, block_size: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and a numeric ``group`` id for each row."""
    matcher = _Matcher(
        LshBanding.for_similarity(min_similarity),
        Fraction(f"{min_similarity:.6f}"),
        shingle_words,
    )
    with_signatures = with_text_columns(
        docs.select("doc_id", "text"), matcher.sign, _SIGNATURE_SCHEMA
    ).withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "text_hash": F.xxhash64("text"),
            "n_bytes": F.octet_length("text"),
        }
    )
    signatures = materialize(with_signatures.drop("text"), "signatures")
    non_empty = signatures.where(F.col("n_shingles") > 0)
    # Identical shingle sets need no comparison, so use the smallest node as their representative.
    distinct_sets = materialize(
        non_empty.groupBy(*_DIGEST_COLUMNS).agg(F.min("node").alias("node")), "sets"
    )
    with_components = distinct_sets.join(
        _find_components(docs, non_empty, distinct_sets, matcher, block_size),
        "node",
        "left",
    )
    groups = with_components.select(
        *_DIGEST_COLUMNS, F.coalesce("component", "node").alias("group")
    )
    rows = lookup_join(signatures, groups, _DIGEST_COLUMNS, "left")
    return materialize(
        rows.select(
            *_ROW_KEY, "n_shingles", F.coalesce("group", "node").alias("group")
        ),
        "groups",
    )


def _find_components(
    docs: DataFrame,
    signatures: DataFrame,
    distinct_sets: DataFrame,
    matcher: _Matcher,
    block_size: int,
) -> DataFrame:
    """Return ``(node, component)`` for each distinct shingle set that matches at least one other."""
    buckets = signatures.join(distinct_sets, "node", "semi").select(
        "node", F.explode("bands").alias("band")
    )
    hubs = (
        buckets.groupBy("band")
        .agg(F.min("node").alias("hub"), F.count("*").alias("size"))
        .where("size > 1")
    )
    hub_edges = (
        lookup_join(buckets, hubs, ["band"])
        .where("node != hub")
        .select("hub", "node")
        .distinct()
    )
    hub_edges = materialize(
        hub_edges.join(signatures.select("node", "n_bytes"), "node"), "pools"
    )

    candidates = materialize(
        signatures.join(_distinct_nodes(hub_edges), "node", "semi").select(
            "node", "n_shingles", "sketch", *_ROW_KEY
        )
    )
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    candidate_docs = lookup_join(
        hashed, broadcast_if_small(candidates.select("node", *_ROW_KEY)), _ROW_KEY
    )
    texts = materialize(
        candidate_docs.select("node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select(*_TILE_KEY, "block", "node", "component")
        with_sketches = lookup_join(
            tiles, candidates.select("node", "sketch"), ["node"]
        )
        screened = with_sketches.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: matcher.screen(tile), with_sketches.schema
        )
        with_texts = lookup_join(screened, texts, ["node"])
        return with_texts.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: matcher.confirm(tile), "a LONG, b LONG"
        )

    pools, large_pool_edges = _plan_candidate_pools(hub_edges, block_size)
    if not large_pool_edges.isEmpty():
        isolated_nodes = _loners(
            texts.join(_distinct_nodes(large_pool_edges), "node", "semi"),
            candidates,
            matcher,
        )
        edges_to_drop = lookup_join(large_pool_edges, isolated_nodes, ["node"], "semi")
        hub_edges = materialize(
            hub_edges.join(edges_to_drop, ["hub", "node"], "anti"), "pools"
        )
        pools, large_pool_edges = _plan_candidate_pools(hub_edges, block_size)
    components = materialize(
        connected_components(find_edges(_within_block_tiles(hub_edges, pools)))
    )
    if large_pool_edges.isEmpty():
        return components
    remaining_tiles = materialize(
        _cross_component_tiles(large_pool_edges, components, block_size), "tiles"
    )
    return connected_components(find_edges(remaining_tiles).union(components))


def _distinct_nodes(hub_edges: DataFrame) -> DataFrame:
    return hub_edges.select(F.explode(F.array("hub", "node")).alias("node")).distinct()


def _plan_candidate_pools(
    hub_edges: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the number of ``blocks`` per hub, and the hub edges of pools that span multiple blocks."""
    pools = materialize(
        hub_edges.groupBy("hub").agg(
            _blocks_needed(F.lit(True), block_size).alias("blocks")
        )
    )
    return pools, lookup_join(
        hub_edges, broadcast_if_small(pools.where("blocks > 1")), ["hub"], "semi"
    )


def _loners(texts: DataFrame, sizes: DataFrame, matcher: _Matcher) -> DataFrame:
    """Return nodes with too many unique shingles to reach the similarity threshold with any other text."""
    shingles = map_texts(
        texts, matcher.list_shingles, "shingle LONG, node LONG", "node"
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.where("holders = 1").groupBy("node").count().join(sizes, "node")
    )
    size = F.col("n_shingles")
    threshold = matcher.threshold
    return unique_counts.where(
        (size - F.col("count")) * threshold.denominator < size * threshold.numerator
    ).select("node")


def _blocks_needed(condition: Column, block_size: int) -> Column:
    """Build an aggregate for the number of blocks needed by a pool's documents that satisfy ``condition``."""
    block_fraction = F.greatest(
        F.lit(1 / block_size), F.least(F.col("n_bytes") / BLOCK_BYTES, F.lit(1.0))
    )
    # Sum integers so that the result doesn't depend on aggregation order.
    return F.ceil(
        F.sum(F.when(condition, F.ceil(block_fraction * BLOCK_BYTES)).otherwise(0))
        / BLOCK_BYTES
    )


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("hub", "node"), blocks)


def _within_block_tiles(hub_edges: DataFrame, pools: DataFrame) -> DataFrame:
    """Build one tile per block of each pool, replicating the hub into every tile."""
    members = lookup_join(hub_edges, pools, ["hub"]).select(
        "hub", "node", _assign_block("blocks").alias("block")
    )
    hubs = pools.select(
        "hub",
        F.col("hub").alias("node"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
    )
    block = F.col("block")
    return members.union(hubs).withColumns(
        {"first_block": block, "second_block": block, "component": F.col("node")}
    )


def _cross_component_tiles(
    hub_edges: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Build tiles that compare each document outside its pool's largest component with the rest of the pool."""
    labelled = lookup_join(hub_edges, components, ["node"], "left")
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    sizes = members.groupBy("hub", "component").count()
    largest = sizes.groupBy("hub").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    members = lookup_join(members, largest, ["hub"])
    outside_largest = F.col("component") != F.col("largest")
    pools = members.groupBy("hub").agg(
        _blocks_needed(outside_largest, block_size).alias("outer"),
        _blocks_needed(~outside_largest, block_size).alias("inner"),
    )
    block = F.when(outside_largest, _assign_block("outer")).otherwise(
        F.col("outer") + _assign_block("inner")
    )
    blocks_to_compare = F.col("outer") + F.when(
        outside_largest, F.col("inner")
    ).otherwise(0)
    return (
        lookup_join(members, pools.where(F.col("outer") > 0), ["hub"])
        .withColumn("block", block)
        .withColumn("met", F.explode(F.sequence(F.lit(0), blocks_to_compare - 1)))
        .withColumns(
            {
                "first_block": F.least("block", "met"),
                "second_block": F.greatest("block", "met"),
            }
        )
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side signature computation, candidate filtering and verification."""

    banding: LshBanding
    threshold: Fraction
    shingle_words: int

    def sign(self, texts: Texts) -> Columns:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        signatures = minhash_signatures(shingles, offsets)
        return {
            "n_shingles": np.diff(offsets),
            "digest_a": ragged.segment_sums(shingles, offsets, np.uint64).view(
                np.int64
            ),
            "digest_b": ragged.segment_sums(
                ragged.mix64(shingles), offsets, np.uint64
            ).view(np.int64),
            "bands": _matrix_to_list_array(self.banding.keys(signatures)),
            "sketch": _matrix_to_list_array(odd_sketches(signatures)),
        }

    def list_shingles(self, texts: Texts, nodes: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        return {
            "shingle": shingles.view(np.int64),
            "node": nodes.take(ragged.segment_ids(offsets)),
        }

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to documents whose sketch is similar to another's. Only these need their text fetched."""
        return tile.filter(self._plausible_pairs(tile).any(axis=1))

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs by exact Jaccard similarity and return edges that merge matching components."""
        candidate_pairs = np.triu(self._plausible_pairs(tile))
        initial_labels = tile["component"].to_numpy()
        shingles, offsets = shingle_sets(
            Texts.of(tile["text"].combine_chunks()), self.shingle_words
        )
        shingle_ids = (
            pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.intp)
        )
        sizes = np.diff(offsets)
        sets = np.split(shingle_ids, offsets[1:-1])
        in_current_set = np.zeros(len(shingle_ids), np.int64)
        labels = initial_labels.copy()
        for row in np.flatnonzero(candidate_pairs.any(axis=1)):
            candidates = np.flatnonzero(candidate_pairs[row] & (labels != labels[row]))
            if not len(candidates):
                continue
            in_current_set[sets[row]] = 1
            candidate_shingles = np.concatenate(
                [sets[candidate] for candidate in candidates]
            )
            intersection = np.add.reduceat(
                in_current_set[candidate_shingles],
                ragged.lengths_to_offsets(sizes[candidates])[:-1],
            )
            in_current_set[sets[row]] = 0
            union = sizes[row] + sizes[candidates] - intersection
            is_match = (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )
            labels_to_merge = labels[np.append(candidates[is_match], row)]
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
        return pa.table({"a": initial_labels, "b": labels}).filter(
            initial_labels != labels
        )

    def _plausible_pairs(self, tile: pa.Table) -> np.ndarray:
        sketches = (
            tile["sketch"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(tile), -1)
        )
        component = tile["component"].to_numpy()
        block = tile["block"].to_numpy()
        pair_in_tile = (block[:, None] != block) | (
            tile["first_block"][0] == tile["second_block"][0]
        )
        is_similar = estimated_similarities(sketches) >= self.banding.least_estimate
        return pair_in_tile & (component[:, None] != component) & is_similar


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return ragged.to_lists(
        matrix.ravel().view(np.int64), matrix.shape[1] * np.arange(len(matrix) + 1)
    )
