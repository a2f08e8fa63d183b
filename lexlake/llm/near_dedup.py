"""Near-duplicate detection using HyperMinHash LSH, with sketch-based filtering and exact Jaccard verification."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from lexlake.llm import hyperminhash
from lexlake.llm.bucket_links import PairPrefilter, find_bucket_components
from lexlake.llm.corpus import (
    KEY_TYPE,
    min_key,
    apply_dedup_decisions,
    key_order,
    select_keyed_texts,
    with_text,
)
from lexlake.llm.word_cache import get_bytes_and_offsets
from lexlake.plans.joins import fetch, lookup
from lexlake.plans.ranking import top_k
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.plans.tasks import Rows, map_batches, stream_rows

_SAFETY_DEVIATIONS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are near-duplicates if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    LSH bands are sized so that the false negative rate for a pair at the threshold is at most about ``miss_rate``.
    Buckets with more than ``crowd_size`` texts fall back to exact prefix filtering, which does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    crowd_size: int = 32

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs shingles of at least one word and a threshold in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document: ``doc_id, n_shingles, component_id, kept, key, n_rows``.

    ``component_id`` is the smallest id in the document's connected component, and that document is kept. Texts are
    split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size gets one shingle of all its
    words. A text with no words never matches. Rows with the same id and text are treated as one document and counted
    in ``n_rows``.

    Documents with identical word sequences are compared through one representative. Only texts that share an LSH
    bucket are read a second time.
    """
    with scratch_scope() as keep:
        sketches = materialize(_compute_sketches(docs, similarity))
        nodes = materialize(_build_lsh_nodes(sketches, similarity))
        shared_buckets = materialize(_find_shared_buckets(nodes))
        skew_flags = shared_buckets.groupBy("node").agg(
            (F.max("n_members") > similarity.crowd_size).alias("crowded")
        )
        candidate_nodes = materialize(
            fetch(
                nodes.select("node", "key", "size", "registers", "outline"),
                skew_flags,
                ["node"],
            )
        )
        candidates = materialize(with_text(candidate_nodes, docs, "binary"))

        numerator, denominator = similarity.ratio
        members = (
            shared_buckets.filter(col("n_members") <= similarity.crowd_size)
            .selectExpr("bucket", "node", "size", "size AS reach")
            .unionByName(
                _build_prefix_filter_buckets(candidates.filter("crowded"), similarity)
            )
            .withColumn(
                "largest_partner",
                expr(f"reach * {numerator + denominator} div {numerator} - size"),
            )
        )
        pair_prefilter = PairPrefilter(
            candidate_nodes.select("node", "outline"),
            partial(_similarity_prefilter_sql, similarity.threshold),
        )
        labels = find_bucket_components(
            members,
            partial(_confirm, candidates=candidates, similarity=similarity),
            pair_prefilter,
        )
        return keep(_build_dedup_decisions(sketches, nodes, labels))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each cluster of near-duplicates."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, similarity))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_rows(rows: Rows) -> Rows:
        for key, text in rows:
            words = hyperminhash.words_of(text)
            hashes = hyperminhash.shingle_hashes(words, similarity.shingle_words)
            digest = hashlib.sha256(b" ".join(words)).digest()
            yield key, digest, len(hashes), hyperminhash.sketch(hashes).tobytes()

    schema = f"key {KEY_TYPE}, digest binary, size bigint, registers binary"
    return stream_rows(select_keyed_texts(docs, "binary"), sketch_rows, schema)


def _build_lsh_nodes(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the first document per word sequence and add a ``node`` id, LSH ``bands`` and bit planes (``outline``)."""
    band_width = hyperminhash.choose_band_width(
        similarity.threshold, similarity.miss_rate
    )

    def add_bands(
        key: pa.Array, digest: pa.Array, size: pa.Array, registers: pa.Array
    ) -> tuple[pa.Array, ...]:
        matrix = _registers_to_matrix(registers)
        bands = hyperminhash.band_keys(matrix, band_width)
        bit_planes = hyperminhash.bit_planes(matrix)
        return (
            key,
            digest,
            size,
            registers,
            _matrix_to_list_array(bands),
            _matrix_to_list_array(bit_planes),
        )

    representatives = top_k(
        sketches.filter("size > 0"), ["digest"], [key_order()], 1
    ).select(sketches.columns)
    schema = f"key {KEY_TYPE}, digest binary, size bigint, registers binary, bands array<bigint>, outline array<bigint>"
    return map_batches(representatives, add_bands, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, size, n_members`` for LSH buckets that contain more than one node."""
    members = nodes.select(explode("bands").alias("bucket"), "node", "size")
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return fetch(members, materialize(buckets), ["bucket"])


def _build_prefix_filter_buckets(
    skewed_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-bucket the texts of oversized LSH buckets, most of which have only one passage in common.

    With shingles sorted by document frequency among these texts, two similar sets must share a shingle in their
    prefixes (Xiao et al., WWW 2008), so the prefix shingles are used as bucket keys. ``reach`` is the number of a
    text's shingles from the bucket key onward, an upper bound on its overlap with any text whose first shared
    shingle is that key.
    """

    def explode_shingle_hashes(
        node: pa.Array, text: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        word_lists = map(hyperminhash.words_of, text.to_pylist())
        hash_sets = [
            hyperminhash.shingle_hashes(words, similarity.shingle_words)
            for words in word_lists
        ]
        return np.repeat(node.to_numpy(), list(map(len, hash_sets))), np.concatenate(
            hash_sets
        ).view(np.int64)

    numerator, denominator = similarity.ratio
    with scratch_scope() as keep:
        shingles = materialize(
            map_batches(
                skewed_nodes.select("node", "text"),
                explode_shingle_hashes,
                "node bigint, bucket bigint",
            )
        )
        doc_frequencies = shingles.groupBy("bucket").count().filter("count > 1")
        # Shingles unique to one text sort first and need no bucket.
        shared_by_node = lookup(shingles, doc_frequencies, ["bucket"], "inner").groupBy(
            "node"
        )
        sorted_shingles = shared_by_node.agg(
            sort_array(collect_list(struct("count", "bucket"))).alias("common")
        )
        return keep(
            sorted_shingles.join(skewed_nodes.select("node", "size"), "node")
            .withColumn(
                "n_first",
                expr(
                    f"size(common) - (size * {numerator} + {denominator - 1}) div {denominator} + 1"
                ),
            )
            .filter("n_first > 0")
            .selectExpr(
                "node",
                "size",
                "size(common) AS n_common",
                "posexplode(slice(common.bucket, 1, n_first))",
            )
            .selectExpr("col AS bucket", "node", "size", "n_common - pos AS reach")
        )


def _estimate_error_margin(threshold: float, n_used: np.ndarray) -> np.ndarray:
    """Return how much a sketch with ``n_used`` non-empty buckets may underestimate a similarity at the threshold."""
    return (
        _SAFETY_DEVIATIONS * np.sqrt(threshold * (1 - threshold) / n_used) + 1 / n_used
    )


def _similarity_prefilter_sql(threshold: float, one: str, other: str) -> str:
    """Build a SQL predicate on two ``bit_planes`` that only rejects pairs the sketch estimate would also reject."""
    n_words = hyperminhash.N_BUCKETS // 64
    n_used = np.arange(1, hyperminhash.N_BUCKETS + 1)
    max_mismatches = np.ceil(
        n_used * (1 - threshold + _estimate_error_margin(threshold, n_used))
    ).astype(int)

    def build_mismatch_mask(word: int) -> str:
        indices = range(word, hyperminhash.N_PLANES * n_words, n_words)
        return " | ".join(f"({one}[{i}] ^ {other}[{i}])" for i in indices)

    n_mismatches_sql = " + ".join(
        f"bit_count({build_mismatch_mask(word)})" for word in range(n_words)
    )
    n_used_sql = " + ".join(
        f"bit_count({one}[{word}] | {other}[{word}])" for word in range(n_words)
    )
    return f"{n_mismatches_sql} <= element_at(array({', '.join(map(str, max_mismatches))}), {n_used_sql})"


def _confirm(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold. Shingle sets are built only for pairs that pass the sketch estimate."""
    threshold, (numerator, denominator) = similarity.threshold, similarity.ratio

    def filter_similar_pairs(
        node: pa.Array, neighbour: pa.Array, left: pa.StructArray, right: pa.StructArray
    ) -> tuple:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set:
            return hyperminhash.shingles(
                hyperminhash.words_of(text), similarity.shingle_words
            )

        def is_similar(row_index: int) -> bool:
            left_set, right_set = (
                get_shingles(side.field("text")[row_index].as_py())
                for side in (left, right)
            )
            n_shared = len(left_set & right_set)
            return denominator * n_shared >= numerator * (
                len(left_set) + len(right_set) - n_shared
            )

        estimate, n_used = hyperminhash.estimate_jaccard(
            *(_registers_to_matrix(side.field("registers")) for side in (left, right)),
            *(side.field("size").to_numpy() for side in (left, right)),
        )
        candidate_indices = np.flatnonzero(
            estimate + _estimate_error_margin(threshold, n_used) >= threshold
        )
        match_indices = np.fromiter(filter(is_similar, candidate_indices), np.int64)
        return node.take(match_indices), neighbour.take(match_indices)

    # Join the pivot texts last: each one fans out to many pairs, and this avoids shuffling those copies.
    for join_key, alias in (("node", "left"), ("neighbour", "right")):
        node_data = candidates.select(
            col("node").alias(join_key),
            struct("registers", "size", "text").alias(alias),
        )
        pairs = lookup(pairs, node_data, [join_key], "inner")
    return map_batches(
        pairs.select("node", "neighbour", "left", "right"),
        filter_similar_pairs,
        "node bigint, neighbour bigint",
    )


def _build_dedup_decisions(
    sketches: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    labeled_nodes = nodes.join(labels, "node", "left").selectExpr(
        "digest", "key", "coalesce(component, node) AS component"
    )
    canonical_keys = labeled_nodes.groupBy("component").agg(min_key().alias("leader"))
    canonical_by_digest = lookup(labeled_nodes, canonical_keys, ["component"]).select(
        "digest", "leader"
    )
    documents = sketches.groupBy("key", "digest", "size").agg(
        count("*").alias("n_rows")
    )
    with_canonical = lookup(documents, canonical_by_digest, ["digest"]).withColumn(
        "leader", coalesce("leader", "key")
    )
    return with_canonical.selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "key = leader AS kept",
        "key",
        "n_rows",
    )


def _registers_to_matrix(registers: pa.Array) -> np.ndarray:
    return (
        get_bytes_and_offsets(registers)[0]
        .view(hyperminhash.REGISTER_TYPE)
        .reshape(-1, hyperminhash.N_BUCKETS)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
