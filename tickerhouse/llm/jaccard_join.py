"""Exact Jaccard similarity self-join over word shingles, using prefix filtering.

Follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):

1. Deduplicate identical texts, keeping one representative of each.
2. Count shingle frequencies across all representatives and sort each set by ascending frequency.
3. Generate candidate pairs by joining on prefixes only. Two similar sets must share a prefix shingle, and it must
   fall within the smaller set's even shorter indexing prefix. Length, positional and suffix filters are applied in
   the join condition.
4. Verify each candidate pair once against the full sets.

Texts are tokenized on ASCII whitespace, with A to Z lowercased, and shingles are compared by 56-bit hashes. A text
shorter than the shingle width yields a single shingle. A text that is null or has no words matches nothing, not
even its exact duplicates. Rows with a null ``doc_id`` are ignored, and rows that share a ``doc_id`` are treated as
one document, using the text with the smallest digest. Only ``doc_id`` and ``text`` are read. The threshold is
inclusive, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from tickerhouse.llm.frames import (
    materialize_with_shuffle_cleanup,
    get_shuffle_partitions,
    sanitize_text,
    get_unused_column_name,
)
from tickerhouse.llm.shingle_order import SKETCH_FIELDS, build_ordered_shingle_sets
from tickerhouse.operators.graph import connected_components
from tickerhouse.operators.relational import (
    join_on_keys,
    top_per_key,
    with_group_aggregates,
)
from tickerhouse.session import enable_skew_join_optimization

_BLOCK_BYTES = 8 << 20
_POSTINGS_PER_SALT = 256
_SUFFIX_DEPTH = 2


def hamming_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int = _SUFFIX_DEPTH
) -> int:
    """Return a lower bound on the Hamming distance of two sorted sets by recursively partitioning around pivots."""
    if not depth or not len(left) or not len(right):
        return abs(len(left) - len(right))
    pivot_idx = len(right) // 2
    split_idx = int(left.searchsorted(right[pivot_idx]))
    has_pivot = int(split_idx < len(left) and left[split_idx] == right[pivot_idx])
    head_bound = hamming_lower_bound(left[:split_idx], right[:pivot_idx], depth - 1)
    return (
        head_bound
        + hamming_lower_bound(
            left[split_idx + has_pivot :], right[pivot_idx + 1 :], depth - 1
        )
        + 1
        - has_pivot
    )


def _compute_intersection_sizes(
    left_sets: pa.Array, right_sets: pa.Array, min_overlaps: pa.Array
) -> pa.Array:
    """Return each pair's intersection size, or 0 if the Hamming bound rules out the minimum overlap."""

    def to_numpy_arrays(list_array: pa.Array) -> list[np.ndarray]:
        values = list_array.flatten().to_numpy()
        return [
            values[start:end]
            for start, end in pairwise(
                [0, *np.cumsum(pc.list_value_length(list_array))]
            )
        ]

    overlaps = np.zeros(len(min_overlaps), np.int64)
    for i, (left, right, min_overlap) in enumerate(
        zip(
            to_numpy_arrays(left_sets),
            to_numpy_arrays(right_sets),
            min_overlaps.to_pylist(),
        )
    ):
        if hamming_lower_bound(left, right) <= len(left) + len(right) - 2 * min_overlap:
            overlaps[i] = np.count_nonzero(
                left.take(left.searchsorted(right), mode="clip") == right
            )
    return pa.array(overlaps)


class JaccardJoin(NamedTuple):
    """A corpus indexed for a Jaccard self-join. Use ``of`` to build one.

    ``members`` maps each ``doc_id`` to its ``representative``, the smallest id with identical text. ``sets`` holds
    the ordered shingle set of each representative.
    """

    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, width: int = 5, threshold: float = 0.8) -> JaccardJoin:
        """Index documents to match pairs whose ``width``-word shingles have Jaccard similarity >= ``threshold``."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        enable_skew_join_optimization(docs.sparkSession)
        threshold_fraction = Fraction(threshold).limit_denominator(10_000)
        texts = docs.filter(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long").alias("doc_id"),
            unhex(sha2(sanitize_text(), 256)).alias("digest"),
            sanitize_text().alias("text"),
        )
        digests = texts.select(
            "doc_id", "digest", octet_length("text").alias("bytes")
        ).groupBy("doc_id")
        digests = materialize_with_shuffle_cleanup(
            digests.agg(F.min("digest").alias("digest"), F.sum("bytes").alias("bytes")),
            "digests",
        )
        members = materialize_with_shuffle_cleanup(
            with_group_aggregates(
                digests, ["digest"], F.min("doc_id").alias("representative")
            ),
            "members",
        )
        total_bytes = digests.select(F.sum(col("bytes") + 64)).first()[0] or 0
        num_blocks = max(
            math.ceil(total_bytes / _BLOCK_BYTES),
            get_shuffle_partitions(docs.sparkSession),
        )
        representatives = members.filter(col("doc_id") == col("representative")).select(
            "doc_id", "digest"
        )
        sets = materialize_with_shuffle_cleanup(
            build_ordered_shingle_sets(
                texts, representatives, width, threshold_fraction, num_blocks
            ),
            "shingle-sets",
        )
        return cls(members.select("doc_id", "representative"), sets, threshold_fraction)

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as ``(a, b, jaccard)`` with ``a < b``.

        Unlike ``components``, the output grows quadratically with the largest near-duplicate cluster.
        """
        indexed_count = count_if(self._is_indexed(col("posting"))).alias("indexed")
        postings = with_group_aggregates(
            self._postings(), ["shingle"], count("*").alias("holders"), indexed_count
        )
        postings = postings.filter(col("holders") > 1).withColumn(
            "component", col("posting.id")
        )
        postings = materialize_with_shuffle_cleanup(postings, "postings")
        return (
            self._verified(self._candidates(postings, postings))
            .filter("linked")
            .drop("linked")
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Each set is first compared with one leader per prefix shingle, which connects a near-duplicate cluster in
        linear time. The full join then runs only between sets that are still in different components, so no
        edge that could change the result is skipped.
        """
        posting = col("posting")
        leader_sort_key = struct(posting["position"], -posting["size"], posting["id"])
        postings = with_group_aggregates(
            self._postings(),
            ["shingle"],
            min_by(posting, leader_sort_key).alias("leader"),
            F.min(when(self._is_indexed(posting), posting["size"])).alias("smallest"),
            count("*").alias("holders"),
        )
        can_match = posting["size"] - posting["position"] >= self._needed(
            posting["size"], col("smallest")
        )
        leader_id = when(
            self._may_link(posting, col("leader")), col("leader.id")
        ).alias("leader")
        postings = postings.filter((col("holders") > 1) & can_match).select(
            "shingle", "posting", leader_id
        )
        postings = materialize_with_shuffle_cleanup(postings, "postings")
        leader_pairs = materialize_with_shuffle_cleanup(
            self._verified(_get_distinct_pairs(postings, posting["id"], col("leader"))),
            "leader-pairs",
        )
        initial_components = connected_components(leader_pairs.filter("linked"))

        labelled_postings = _with_component(
            postings.drop("leader"), initial_components, posting["id"], "component"
        )
        cross_component = (
            labelled_postings.groupBy("shingle", "component")
            .agg(
                count("*").alias("count"),
                count_if(self._is_indexed(posting)).alias("indexed"),
            )
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("holders"),
                F.sum("indexed").alias("indexed"),
                F.max(struct("count", "component")).alias("largest"),
            )
            .filter(col("holders") > col("largest.count"))
        )
        cross_component = materialize_with_shuffle_cleanup(
            join_on_keys(labelled_postings, cross_component, ["shingle"]), "contested"
        )
        probes = cross_component.filter(col("component") != col("largest.component"))
        unverified_pairs = self._candidates(probes, cross_component).join(
            leader_pairs, ["a", "b"], "left_anti"
        )
        component_edges = self._verified(unverified_pairs).filter("linked")
        for id_col in ("a", "b"):
            component_edges = _with_component(
                component_edges, initial_components, col(id_col), id_col
            )
        merged_components = connected_components(
            materialize_with_shuffle_cleanup(
                component_edges.select("a", "b"), "bridges"
            )
        )

        set_sizes = self.sets.select(
            col("id").alias("representative"), col("size").alias("n_shingles")
        )
        labelled_sets = _with_component(
            set_sizes, initial_components, col("representative"), "component"
        )
        labelled_sets = _with_component(
            labelled_sets, merged_components, col("component"), "component"
        )
        component = when(col("n_shingles") > 0, col("component")).otherwise(
            col("doc_id")
        )
        return join_on_keys(self.members, labelled_sets, ["representative"]).select(
            "doc_id", "n_shingles", component.alias("component_id")
        )

    def _postings(self) -> DataFrame:
        prefix_entries = self.sets.select("id", "size", inline("prefix"))
        return prefix_entries.select(
            "shingle", struct("id", "size", "position", *SKETCH_FIELDS).alias("posting")
        )

    def _needed(self, left_size: Column, right_size: Column) -> Column:
        """Return the minimum overlap for sets of these sizes to meet the threshold, using integer arithmetic."""
        numerator = self.threshold.numerator
        divisor = self.threshold.numerator + self.threshold.denominator
        return call_function(
            "div", (left_size + right_size) * numerator + divisor - 1, lit(divisor)
        )

    def _is_indexed(self, posting: Column) -> Column:
        """Check if a posting is in the indexing prefix, so it can be the first match with an equal or larger set."""
        return posting["size"] - posting["position"] >= self._needed(
            posting["size"], posting["size"]
        )

    def _may_link(self, left: Column, right: Column) -> Column:
        """Return false only if two postings cannot be the first shared shingle of a matching pair."""
        min_overlap = self._needed(left["size"], right["size"])
        length_filter = least(left["size"], right["size"]) >= min_overlap
        positional_filter = (
            least(left["size"] - left["position"], right["size"] - right["position"])
            >= min_overlap
        )
        suffix_distance = sum(
            bit_count(left[field].bitwiseXOR(right[field])) for field in SKETCH_FIELDS
        )
        distance = left["position"] + right["position"] + suffix_distance
        return (
            length_filter
            & positional_filter
            & (distance <= left["size"] + right["size"] - 2 * min_overlap)
        )

    def _meetings(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Join probes to postings on shingle, salted by the ``indexed`` and total (``holders``) posting counts.

        Each posting list is split into small salt buckets, indexed postings first. A non-indexed probe joins only
        the indexed buckets, so texts that share nothing but template boilerplate are never paired.
        """
        is_indexed = self._is_indexed(col("posting"))
        id_hash = xxhash64("posting.id")
        indexed_buckets = ceil(col("indexed") / _POSTINGS_PER_SALT)
        unindexed_buckets = ceil((col("holders") - col("indexed")) / _POSTINGS_PER_SALT)
        salted_probes = probes.filter(indexed_buckets > 0).select(
            "shingle",
            explode(
                sequence(
                    lit(0),
                    when(is_indexed, indexed_buckets + unindexed_buckets).otherwise(
                        indexed_buckets
                    )
                    - 1,
                )
            ).alias("salt"),
            col("posting").alias("probe"),
            col("component").alias("probe_component"),
        )
        salt = when(is_indexed, pmod(id_hash, indexed_buckets)).otherwise(
            indexed_buckets + pmod(id_hash, unindexed_buckets)
        )
        return salted_probes.join(
            postings.withColumn("salt", salt), ["shingle", "salt"]
        )

    def _candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return the cross-component pairs that pass the length, positional and suffix filters."""
        candidates = self._meetings(probes, postings).filter(
            (col("probe_component") != col("component"))
            & self._may_link(col("probe"), col("posting"))
        )
        return _get_distinct_pairs(candidates, col("probe.id"), col("posting.id"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs and return ``(a, b, jaccard, linked)``. ``jaccard`` is exact for linked pairs."""
        for id_col in ("a", "b"):
            sets = self.sets.filter(size("shared") > 0)
            sets = sets.select(
                col("id").alias(id_col), struct("size", "shared").alias(f"set_{id_col}")
            )
            pairs = pairs.join(sets, id_col)
        left, right = col("set_a"), col("set_b")
        min_overlap = self._needed(left["size"], right["size"])
        # Mark the UDF nondeterministic so Catalyst does not evaluate it again when filtering on its result.
        overlap = arrow_udf(_compute_intersection_sizes, "long").asNondeterministic()(
            left["shared"], right["shared"], min_overlap
        )
        return pairs.withColumn("overlap", overlap).select(
            "a",
            "b",
            (col("overlap") / (left["size"] + right["size"] - col("overlap"))).alias(
                "jaccard"
            ),
            (col("overlap") >= min_overlap).alias("linked"),
        )


def _get_distinct_pairs(rows: DataFrame, one: Column, other: Column) -> DataFrame:
    return (
        rows.filter(one != other)
        .select(least(one, other).alias("a"), greatest(one, other).alias("b"))
        .distinct()
    )


def _with_component(
    rows: DataFrame, components: DataFrame, node: Column, name: str
) -> DataFrame:
    """Set column ``name`` to the component id of ``node``, defaulting to the node's own id if unmatched."""
    joined = rows.join(components.toDF("_node", "_root"), node == col("_node"), "left")
    return joined.withColumn(name, coalesce("_root", node)).drop("_node", "_root")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ``doc_id`` per connected component.

    All columns are preserved. Rows with a null ``doc_id`` cannot be compared and are always kept.
    """
    components = JaccardJoin.of(docs, width, threshold).components()
    canonical_ids = materialize_with_shuffle_cleanup(
        components.filter(col("doc_id") == col("component_id")).select("doc_id"),
        "survivors",
    )
    rank_col = get_unused_column_name(docs, "rank")
    has_id = col("doc_id").isNotNull()
    unique_docs = top_per_key(
        docs.filter(has_id), ["doc_id"], [sha2(sanitize_text(), 256)], 1, rank_col
    ).drop(rank_col)
    return unique_docs.join(
        canonical_ids, unique_docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).union(docs.filter(~has_id))
