"""Detect documents that contain benchmark items, including fragmented or reordered copies.

A seed is a word n-gram of the minimum tile length. Documents and items are joined on their seeds,
and pairs that share enough of them are verified by greedy string tiling. A document is contaminated
if its tiles cover enough of an item.

A Bloom filter of the benchmark's seeds first reduces each document to the words that could be part
of a tile, so the search never shuffles document text. The filter's size is bounded; a benchmark
that saturates it slows the job down but doesn't affect correctness.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from cartilha.llm.arrays import (
    Ragged,
    iter_chunks,
    span_coverage_mask,
    merge_spans,
    concat_ranges,
)
from cartilha.llm.corpus import (
    IDENTITY_COLUMNS,
    with_arrow_columns,
    join_by_identity,
    document_identity,
    skew_join_aggregate,
    checkpoint_stage,
    checkpoint_for_lookup,
    checkpoint_with_row_id,
    sanitize_utf8_text,
)
from cartilha.llm.hashing import shingles
from cartilha.llm.seed_filter import SeedFilter
from cartilha.llm.tiling import find_greedy_tiles
from cartilha.llm.words import tokenize_alphanumeric

_EXCERPT_SCHEMA = {
    "words": "array<bigint>",
    "starts": "array<bigint>",
    "ends": "array<bigint>",
}
_MATCH_SCHEMA = "row long, item long, coverage double, spans array<struct<start: bigint, end: bigint>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and benchmark match details for each document row.

    Words are runs of letters and digits; case and punctuation are ignored. A document matches an
    item if tiles of at least `min_tile` words cover at least `min_coverage` of the item's words.
    `n_items` counts the matched items. `item_id`, `coverage` and `spans` describe the match with
    the highest coverage, with ties broken by smallest ID. Spans are the tiles' half-open character
    offsets in the document. A clean document has 0 items, a null ID, 0 coverage and no spans.

    Null and empty texts are clean, and items shorter than `min_tile` words never match. Every
    document row gets a result, including duplicates, while duplicate items count once. Other
    columns are ignored. If the benchmark is empty, all documents are clean.
    """
    document_keys, matches = _match_benchmark(
        documents, benchmark, min_tile, min_coverage
    )
    return document_keys.join(matches, "row", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        coalesce("best.spans", array()).alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_tile: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns."""
    document_keys, matches = _match_benchmark(
        documents, benchmark, min_tile, min_coverage
    )
    contaminated = (
        document_keys.join(matches, "row", "left_semi")
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    joined, match_column = join_by_identity(
        documents, checkpoint_for_lookup(contaminated)
    )
    return joined.filter(col(match_column).isNull()).drop(match_column)


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, min_tile: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return document keys by `row`, and `n_items` and the `best` match per contaminated row."""
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a tile needs at least one word, and coverage lies above 0 and up to 1"
        )

    def extract_words_and_seeds(texts: pa.Array) -> list:
        words = tokenize_alphanumeric(texts).hashes
        return [words.to_lists(), shingles(words, min_tile).to_lists()]

    items = benchmark.select("item_id", sanitize_utf8_text()).distinct().groupBy("text")
    items = items.agg(F.min("item_id").alias("item_id"), count("*").alias("copies"))
    schema = {"pattern": "array<bigint>", "seeds": "array<bigint>"}
    items = with_arrow_columns(
        items, [col("text")], extract_words_and_seeds, schema
    ).drop("text")
    items = checkpoint_with_row_id(items, "item").filter(size("pattern") >= min_tile)
    item_seeds = items.select("item", posexplode("seeds").alias("at", "seed"))
    tiler = _Tiler(min_tile, min_coverage, SeedFilter.of(item_seeds))

    schema = _EXCERPT_SCHEMA | {"seeds": "array<bigint>"}
    texts = documents.select("doc_id", *document_identity(), sanitize_utf8_text())
    excerpts = with_arrow_columns(texts, [col("text")], tiler.excerpts, schema).drop(
        "text"
    )
    excerpts = checkpoint_with_row_id(excerpts, "row")

    document_seeds = excerpts.select("row", explode("seeds").alias("seed"))
    coverage_bound = (F.sum("places") * min_tile + F.max("common_words")) / F.max(
        "n_words"
    )
    matches = (
        document_seeds.join(
            _prune_common_seeds(item_seeds, min_tile, min_coverage), "seed"
        )
        .groupBy("row", "item")
        .agg((coverage_bound >= min_coverage).alias("hopeful"))
        .filter("hopeful")
        .join(items.select("item", "pattern"), "item")
        .join(excerpts.filter(size("seeds") > 0).select("row", *_EXCERPT_SCHEMA), "row")
        .mapInArrow(tiler.matches, _MATCH_SCHEMA)
        .join(items.select("item", "item_id", "copies"), "item")
    )
    best_match = F.min(
        struct((-col("coverage")).alias("lack"), "item_id", "coverage", "spans")
    )
    match_summary = matches.groupBy("row").agg(
        F.sum("copies").alias("n_items"), best_match.alias("best")
    )
    return excerpts.select("row", "doc_id", *IDENTITY_COLUMNS), match_summary


def _prune_common_seeds(
    seeds: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Drop each item's most frequent seeds, as long as those alone can't reach `min_coverage`.

    A prefix shared by thousands of items would otherwise pair each with every document containing
    it. Each remaining seed has `places` (its occurrence count in the item), the item's `n_words`,
    and `common_words` (the number of words that the pruned seeds may cover).
    """
    seeds = checkpoint_stage(
        skew_join_aggregate(seeds, seeds.groupBy("seed").count(), ["seed"])
    )
    words = seeds.withColumn("word", explode(sequence("at", col("at") + min_tile - 1)))
    frequencies = words.groupBy("item", "word").agg(F.max("count").alias("count"))
    item_window = Window.partitionBy("item")
    cumulative_coverage = count("*").over(item_window.orderBy(desc("count"))) / count(
        "*"
    ).over(item_window)
    cutoffs = frequencies.withColumn(
        "enough", cumulative_coverage >= min_coverage
    ).groupBy("item")
    cutoffs = cutoffs.agg(
        F.max(when(col("enough"), col("count"))).alias("limit"),
        count("*").alias("n_words"),
        count_if(~col("enough")).alias("common_words"),
    )
    selective_seeds = seeds.join(cutoffs, "item").filter(col("count") <= col("limit"))
    occurrences = count("*").alias("places")
    return selective_seeds.groupBy("seed", "item", "n_words", "common_words").agg(
        occurrences
    )


@dataclass(frozen=True)
class _Tiler:
    """Executor-side excerpt extraction and greedy string tiling."""

    min_tile: int
    min_coverage: float
    known_seeds: SeedFilter

    def excerpts(self, texts: pa.Array) -> list:
        """Return each text's words covered by candidate seeds, their offsets, and those seeds.

        The word after each span is kept as a 0 sentinel so that no tile can cross the gap.
        """
        words, starts, lengths = tokenize_alphanumeric(texts)
        seeds = shingles(words, self.min_tile)
        is_candidate = self.known_seeds.may_hold(seeds.values)
        is_candidate &= np.repeat(words.lengths >= self.min_tile, seeds.lengths)
        seed_starts = concat_ranges(words.starts, seeds.lengths)[is_candidate]
        in_seed = span_coverage_mask(
            len(starts), *merge_spans(seed_starts, seed_starts + self.min_tile)
        )
        keep_mask = in_seed | np.roll(in_seed, 1)
        columns = (words.values * in_seed, starts, starts + lengths)
        excerpts = [
            Ragged(column, words.offsets).keep(keep_mask).to_lists()
            for column in columns
        ]
        return [*excerpts, seeds.keep(is_candidate).as_sets().to_lists()]

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tile each (item, excerpt) pair and yield those that reach `min_coverage`."""
        for pairs in iter_chunks(batches, "words"):
            patterns = Ragged.of_lists(pairs["pattern"])
            words, starts, ends = (
                Ragged.of_lists(pairs[name]) for name in _EXCERPT_SCHEMA
            )
            coverages, spans = np.zeros(len(pairs)), []
            for i in range(len(pairs)):
                tiles = find_greedy_tiles(patterns[i], words[i], self.min_tile)
                coverages[i] = sum(tile.length for tile in tiles) / len(patterns[i])
                word_ranges = sorted(
                    (tile.in_text, tile.in_text + tile.length - 1) for tile in tiles
                )
                spans.append(
                    [(starts[i][first], ends[i][last]) for first, last in word_ranges]
                )
            columns = [
                pairs["row"],
                pairs["item"],
                coverages,
                pa.array(spans, _SPANS_TYPE),
            ]
            scored_pairs = pa.record_batch(
                columns, ["row", "item", "coverage", "spans"]
            )
            yield scored_pairs.filter(coverages >= self.min_coverage)
