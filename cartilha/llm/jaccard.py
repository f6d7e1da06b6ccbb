"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Candidate pairs come from count-vector R-trees and are verified against the full sets. Searching a
single tree for the whole corpus would take quadratic time, so there is one tree per cell (a bucket
of candidates), and prefix filtering guarantees that any two similar sets share a cell:

1. Prune documents that share too few of their lowest shingle hashes with any other document.
2. Deduplicate the remaining texts into one node per distinct text.
3. Assign each node to the cells of its rarest shingles. Any similar node shares at least one.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    col,
    count,
    create_map,
    explode,
    first,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cartilha.llm.arrays import Ragged
from cartilha.llm.cells import (
    PART_ROWS,
    Similarity,
    find_similar_groups,
    find_similar_pairs,
)
from cartilha.llm.components import with_component
from cartilha.llm.corpus import (
    IDENTITY_COLUMNS,
    with_arrow_columns,
    join_by_identity,
    document_identity,
    skew_join_aggregate,
    checkpoint_stage,
    checkpoint_for_lookup,
    checkpoint_with_row_id,
    total,
)
from cartilha.llm.count_tree import CountTree
from cartilha.llm.hashing import shingles
from cartilha.llm.rare_tokens import rare_token_cells
from cartilha.llm.recurrence import count_owners, find_shared_features
from cartilha.llm.words import tokenize_whitespace

# Extend each prefix by one hash per this many shingles, so that a single shared line or quotation
# doesn't make a document a candidate.
_SHINGLES_PER_EXTRA_PREFIX_HASH = 12
_TEXT_BYTES_PER_PREFIX_SHINGLE = 16


@dataclass(frozen=True)
class _Shingling:
    width: int
    percent: int

    def sets(self, texts: pa.Array) -> Ragged:
        return shingles(
            tokenize_whitespace(Ragged.of_bytes(texts)).hashes, self.width
        ).as_sets()

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)

    def prefixes(self, texts: pa.Array) -> Ragged:
        """Return each set's lowest hashes: one more than a similar set can miss, plus extras."""
        sets = self.sets(texts)
        max_missing = sets.lengths - self.least_overlap(sets.lengths)
        lengths = max_missing + 1 + sets.lengths // _SHINGLES_PER_EXTRA_PREFIX_HASH
        return sets.cut(sets.starts, np.minimum(lengths, sets.lengths))

    def sizes_and_candidate_sets(self, texts: pa.Array, n_shared: pa.Array) -> list:
        """Return the set sizes and the shingle sets, with empty sets for non-candidates.

        Prefixes of similar sets share more hashes than the smaller set has extra prefix hashes.
        """
        sets = self.sets(texts)
        is_candidate = (
            n_shared.to_numpy()
            > self.least_overlap(sets.lengths) // _SHINGLES_PER_EXTRA_PREFIX_HASH
        )
        return [
            sets.lengths,
            sets.cut(sets.starts, sets.lengths * is_candidate).to_lists(),
        ]


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` and `component_size` for each input row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Each document is
    represented by its distinct shingles; a text with fewer than `shingle_words` words forms a
    single shingle. Two documents match if their Jaccard similarity is at least `percent` percent.
    `component_id` is the smallest id in the component and `component_size` is its row count, both
    including the row itself.

    Null texts and texts without words match nothing. Duplicate rows match like any identical texts.
    Null ids sort last. Other columns are ignored, and an empty input returns no rows.
    """
    grouped = _GroupingJoin(
        documents, _Shingling(shingle_words, percent), part_rows
    ).rows()
    component_id = col("first.doc_id").alias("component_id")
    return grouped.select("doc_id", "n_shingles", component_id, "component_size")


def jaccard_links(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return the edges used by `jaccard_groups` as `doc_id`, `other_id` and exact `similarity`.

    The edges span every component, so each has about as many edges as members. Pairs that are
    already connected transitively may be omitted, and pairs of rows with the same id always are.
    Use `jaccard_pairs` to get every pair.
    """
    return _GroupingJoin(documents, _Shingling(shingle_words, percent)).links()


def jaccard_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each matching pair of rows once, as `doc_id`, `other_id` and exact `similarity`.

    Rows match as in `jaccard_groups`, including rows with the same id. The smaller id comes first,
    with nulls last. A group of n rows that all match each other produces n(n - 1)/2 pairs.
    """
    return _AllPairsJoin(
        documents, _Shingling(shingle_words, percent), part_rows
    ).pairs()


def jaccard_link_counts(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `n_links`, the number of other rows it matches.

    Rows match as in `jaccard_groups`. Identical texts are counted without generating their pairs,
    but the cost is quadratic in the size of a group of similar, distinct texts.
    """
    return _AllPairsJoin(
        documents, _Shingling(shingle_words, percent), part_rows
    ).counts()


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per `jaccard_groups` component: the one with the smallest id, in full."""
    grouped = _GroupingJoin(documents, _Shingling(shingle_words, percent)).rows()
    is_canonical = (col("first.place") == col("place")) & (
        col("first.version") == col("version")
    )
    doc_stats = grouped.filter(col("component_size") > 1).groupBy(*IDENTITY_COLUMNS)
    doc_stats = doc_stats.agg(
        bool_or(is_canonical).alias("leads"), count("*").alias("rows")
    )
    duplicates = doc_stats.filter(~col("leads") | (col("rows") > 1))
    joined, match_col = join_by_identity(documents, checkpoint_for_lookup(duplicates))
    deduped_canonical = joined.filter(col(match_col)["leads"]).dropDuplicates(
        [match_col]
    )
    return (
        joined.filter(col(match_col).isNull()).union(deduped_canonical).drop(match_col)
    )


class _GroupingJoin:
    """Checkpointed stages of a similarity join: rows, distinct candidate texts and components."""

    def __init__(
        self, documents: DataFrame, shingling: _Shingling, part_rows: int = PART_ROWS
    ):
        similarity = Similarity(shingling.percent, Ragged.of_lists, CountTree)
        rows = _compute_sizes_and_candidates(documents, shingling).withColumn(
            "first", struct(*IDENTITY_COLUMNS, "doc_id")
        )
        self._alone = rows.filter(col("digest").isNull()).drop("item")
        candidates = rows.filter(col("digest").isNotNull())
        self._candidates = candidates.drop("item", "first")
        distinct_texts = candidates.groupBy("digest").agg(
            first("item").alias("item"),
            F.min("first").alias("first"),
            count("*").alias("n"),
        )
        nodes = checkpoint_with_row_id(distinct_texts, "node")
        members = rare_token_cells(nodes, shingling.percent)
        self._groups = find_similar_groups(members, nodes, similarity, part_rows)
        self._nodes = checkpoint_stage(
            with_component(nodes.drop("item"), self._groups.parents)
        )

    def rows(self) -> DataFrame:
        """Return each row's identity and set size, plus its group's `first` document and size."""
        groups = self._nodes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("n").alias("component_size")
        )
        by_digest = skew_join_aggregate(
            self._nodes.select("digest", "component"), groups, ["component"]
        )
        grouped = self._candidates.join(by_digest.drop("component"), "digest")
        return grouped.unionByName(self._alone.withColumn("component_size", lit(1)))

    def links(self) -> DataFrame:
        """Return edges between distinct texts' first documents, and from duplicates to those."""
        ids = self._nodes.select("node", "first.doc_id")
        other_ids = ids.toDF("parent", "other_id")
        similar_links = self._groups.links.join(ids, "node").join(other_ids, "parent")
        first_ids = self._nodes.select("digest", col("first.doc_id").alias("other_id"))
        duplicate_links = self._candidates.join(first_ids, "digest").withColumn(
            "similarity", lit(1.0)
        )
        columns = ["doc_id", "other_id", "similarity"]
        links = similar_links.select(*columns).union(duplicate_links.select(*columns))
        return links.filter(~col("doc_id").eqNullSafe(col("other_id"))).distinct()


class _AllPairsJoin:
    """A join that verifies every candidate pair of distinct texts, even if already connected."""

    def __init__(self, documents: DataFrame, shingling: _Shingling, part_rows: int):
        similarity = Similarity(shingling.percent, Ragged.of_lists, CountTree)
        rows = _compute_sizes_and_candidates(documents, shingling)
        self._alone = rows.filter(col("digest").isNull()).select("doc_id", "n_shingles")
        candidates = rows.filter(col("digest").isNotNull())
        aggregations = first("item").alias("item"), count("*").alias("n")
        nodes = checkpoint_with_row_id(
            candidates.groupBy("digest").agg(*aggregations), "node"
        )
        rows_with_node = candidates.join(nodes.drop("item"), "digest")
        self._rows = checkpoint_with_row_id(
            rows_with_node.select("node", "n", "doc_id", "n_shingles"), "row"
        )
        members = rare_token_cells(nodes, shingling.percent)
        self._pairs = find_similar_pairs(members, nodes, similarity, part_rows)

    def pairs(self) -> DataFrame:
        """Return all pairs of rows with similar or identical texts."""
        rows = self._rows.select("node", "row", "doc_id")
        other_rows = rows.toDF("other", "other_row", "other_id")
        self_pairs = self._rows.filter(col("n") > 1).select("node").distinct()
        self_pairs = self_pairs.withColumns(
            {"other": col("node"), "similarity": lit(1.0)}
        )
        node_pairs = self._pairs.select(*self_pairs.columns).union(self_pairs)
        is_unique_pair = (col("node") != col("other")) | (col("row") < col("other_row"))
        pairs = (
            node_pairs.join(rows, "node")
            .join(other_rows, "other")
            .filter(is_unique_pair)
        )
        ids = array_sort(array("doc_id", "other_id"))
        return pairs.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )

    def counts(self) -> DataFrame:
        """For each row, count the other rows with a similar or identical text."""
        endpoints = self._pairs.select(
            explode(create_map("node", "other_n", "other", "n"))
        )
        similar_counts = (
            endpoints.toDF("node", "n")
            .groupBy("node")
            .agg(F.sum("n").alias("n_similar"))
        )
        n_links = (col("n") - 1 + zeroifnull("n_similar")).alias("n_links")
        joined = skew_join_aggregate(self._rows, similar_counts, ["node"], "left")
        singletons = self._alone.withColumn("n_links", lit(0))
        return joined.select("doc_id", "n_shingles", n_links).unionByName(singletons)


def _compute_sizes_and_candidates(
    documents: DataFrame, shingling: _Shingling
) -> DataFrame:
    """Return each row's identity and set size, plus the columns needed for matching.

    `item` holds the shingle set if another text may be similar. `digest` holds a hash of the text
    in that case, or if the text has shingles and exact duplicates.
    """
    texts = documents.select(
        "doc_id", "text", *document_identity(), xxhash64("text").alias("owner")
    )
    owner_counts = count_owners(texts)
    expected_features = (
        total(owner_counts, col("n_bytes")) // _TEXT_BYTES_PER_PREFIX_SHINGLE
    )
    shared_counts = (
        find_shared_features(texts, shingling.prefixes, expected_features)
        .groupBy("owner")
        .count()
    )
    shingled = with_arrow_columns(
        texts.join(
            checkpoint_stage(owner_counts.join(shared_counts, "owner", "left")),
            "owner",
            "left",
        ),
        [col("text"), zeroifnull("count")],
        shingling.sizes_and_candidate_sets,
        {"n_shingles": "bigint", "item": "array<bigint>"},
    )
    is_candidate = (size("item") > 0) | (col("copies") > 1) & (col("n_shingles") > 0)
    digest = when(is_candidate, unhex(sha2("text", 256))).alias("digest")
    return checkpoint_stage(
        shingled.select("doc_id", *IDENTITY_COLUMNS, "n_shingles", "item", digest)
    )
