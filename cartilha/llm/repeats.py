"""Exact substring deduplication of a corpus using a distributed suffix sort.

The suffix array is built in buckets. Each suffix is bucketed by the anchor in its first
`min_length` bytes, so suffixes that share that prefix are sorted together. Adjacent suffixes are
shuffled as a single excerpt of their document. A bucket with one suffix is already sorted and is
never shuffled. Skewed buckets are split using anchors nearly `min_length` bytes long, and each task
sorts its excerpts before the shuffle, so it emits a heavily duplicated passage only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    sequence,
    shiftleft,
    substring,
    when,
    xxhash64,
)

from cartilha.llm.anchors import AnchorRuns, ByteWindows
from cartilha.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    iter_chunks,
    span_coverage_mask,
    merge_spans,
    concat_ranges,
    run_start_mask,
    find_runs,
    slice_by_size,
)
from cartilha.llm.corpus import (
    IDENTITY_COLUMNS,
    with_arrow_columns,
    join_by_identity,
    document_identity,
    skew_join_aggregate,
    checkpoint_stage,
    total,
)
from cartilha.llm.hashing import MAX_SAFE_SPAN_LENGTH
from cartilha.llm.recurrence import count_owners, find_shared_features
from cartilha.llm.suffix_sort import sort_suffixes

_VALID_MIN_LENGTHS = range(12, MAX_SAFE_SPAN_LENGTH + 1)
# Suffixes with the same long anchor differ in at most this many bytes, which bounds bucket size.
_LONG_ANCHOR_MARGIN_BYTES = 4
_SORT_BATCH_BYTES = 1024 * 1024
_LOW_32_BITS_MASK = 2**32 - 1

# An excerpt holds consecutive suffixes from `start`, with their anchor at relative offset `anchor`.
# A row with null `bytes` instead marks a duplicate span from `start` to `end` in the document.
_EXCERPT_FIELDS = ["key", *IDENTITY_COLUMNS, "start", "end", "anchor", "bytes"]
_EXCERPT_SCHEMA = ", ".join(
    f"{name} {'binary' if name == 'bytes' else 'long'}" for name in _EXCERPT_FIELDS
)


def remove_repeated_spans(
    documents: DataFrame, min_length: int = 100, skew_threshold: int = 256
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Texts are compared as UTF-8 bytes, substrings never cross documents, and all matches are found
    in the original input. A bucket is treated as skewed if it holds more than `skew_threshold`
    distinct texts; this setting does not affect the result.

    Adds `spans`, the maximal removed ranges as half-open byte offsets, and `kept`, the remaining
    bytes, which may start or end mid-character. Existing columns with these names are overwritten.
    Null text is treated as empty, and all rows are preserved. Rows with the same id and text are
    one document and get the same result. Different texts with the same id are ordered by hash, and
    null ids sort last.
    """
    if min_length not in _VALID_MIN_LENGTHS:
        raise ValueError(
            f"min_length must lie between {_VALID_MIN_LENGTHS[0]} and {_VALID_MIN_LENGTHS[-1]}"
        )
    buckets = _Buckets(min_length)
    sections = _split_into_sections(documents, min_length)
    # A task's output depends on its row order, which must be deterministic across retries.
    duplicate_spans = (
        sections.join(
            _find_recurring_anchors(sections, buckets, skew_threshold), "owner", "left"
        )
        .sortWithinPartitions("owner")
        .mapInArrow(buckets.sort_own_excerpts, _EXCERPT_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(buckets.sort_gathered_excerpts, _EXCERPT_SCHEMA)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(collect_set(shiftleft("start", 32) + col("end")).alias("packed"))
    )
    joined, match_col = join_by_identity(documents, checkpoint_stage(duplicate_spans))
    schema = {"spans": "array<struct<start: bigint, end: bigint>>", "kept": "binary"}
    return with_arrow_columns(
        joined, [col("text"), col(match_col)["packed"]], _remove_spans, schema
    ).drop(match_col)


def _split_into_sections(documents: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping, bounded-size sections so each window lies in exactly one.

    A section's `owner` is the hash of its bytes, so joining on it co-locates duplicates.
    """
    offsets = sequence(lit(0), F.length("text") - length, lit(CHUNK_BYTES))
    return (
        documents.where(octet_length("text") >= length)
        .select(*document_identity(), col("text").cast("binary"))
        .withColumn("offset", explode(offsets))
        .withColumn(
            "text", substring("text", col("offset") + 1, CHUNK_BYTES + length - 1)
        )
        .withColumn("owner", xxhash64("text"))
    )


def _find_recurring_anchors(
    sections: DataFrame, buckets: "_Buckets", skew_threshold: int
) -> DataFrame:
    """Return each `owner`'s `copies` count, `shared` anchors and hot anchors (`crowded`)."""
    owners = count_owners(sections)
    estimated_count = total(owners, col("n_bytes")) // buckets.anchor_length
    shared_anchors = checkpoint_stage(
        find_shared_features(sections, buckets.anchor_keys, estimated_count)
    )
    hot_anchors = (
        shared_anchors.groupBy("feature").count().where(col("count") > skew_threshold)
    )
    anchors = skew_join_aggregate(
        shared_anchors, hot_anchors, ["feature"], "left"
    ).groupBy("owner")
    anchors = anchors.agg(
        collect_set("feature").alias("shared"),
        collect_set(when(col("count").isNotNull(), col("feature"))).alias("crowded"),
    )
    return checkpoint_stage(
        owners.select("owner", "copies").join(anchors, "owner", "left")
    )


@dataclass(frozen=True)
class _Buckets:
    """Executor-side steps of the suffix sort for a fixed substring length."""

    length: int

    @property
    def anchor_length(self) -> int:
        """Anchor size in bytes, long enough to avoid chance matches. Also roughly their spacing."""
        return self.length // 3

    def anchor_keys(self, sections: pa.Array) -> Ragged:
        texts = Ragged.of_bytes(sections)
        runs = ByteWindows(texts, self.length).anchored(self.anchor_length)
        return Ragged(runs.keys, np.searchsorted(runs.firsts, texts.offsets))

    def sort_own_excerpts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans within a partition, plus excerpts that are not fully duplicated."""
        buffer, n_bytes = [], 0
        for excerpts in (
            part for chunk in iter_chunks(batches, "text") for part in self._cut(chunk)
        ):
            buffer = [*buffer, excerpts]
            n_bytes = n_bytes + excerpts.nbytes
            if n_bytes > 2 * _SORT_BATCH_BYTES:
                duplicate_spans, remaining = self._sort(buffer)
                yield duplicate_spans
                buffer, n_bytes = [remaining], remaining.nbytes
                if n_bytes > _SORT_BATCH_BYTES:
                    yield remaining
                    buffer, n_bytes = [], 0
        if buffer:
            yield from self._sort(buffer)

    def sort_gathered_excerpts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield all duplicate spans from key-sorted rows. Only an incomplete bucket carries over."""
        buffer = []
        n_bytes = 0
        flush_threshold = _SORT_BATCH_BYTES
        for chunk in iter_chunks(batches, "bytes"):
            yield chunk.filter(chunk["bytes"].is_null())
            buffer.append(chunk.filter(chunk["bytes"].is_valid()))
            n_bytes += buffer[-1].nbytes
            if n_bytes > flush_threshold:
                duplicate_spans, remaining = self._sort(buffer)
                yield duplicate_spans
                buffer = [
                    remaining.filter(pc.equal(remaining["key"], chunk["key"][-1]))
                ]
                n_bytes = buffer[0].nbytes
                flush_threshold = max(_SORT_BATCH_BYTES, 2 * n_bytes)
        if buffer:
            yield self._sort(buffer)[0]

    def _cut(self, sections: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the excerpts whose anchor recurs in the same section or another one."""
        texts = Ragged.of_bytes(sections["text"])
        windows = ByteWindows(texts, self.length)
        runs = windows.anchored(self.anchor_length)
        keys = pd.Index(runs.keys)
        is_recurring = keys.duplicated(keep=False) | keys.isin(
            sections["shared"].flatten().to_numpy()
        )
        is_recurring |= sections["copies"].to_numpy()[texts.rows_at(runs.firsts)] > 1
        is_hot = keys.isin(sections["crowded"].flatten().to_numpy())
        long_anchor_runs = windows.anchored(
            self.length - _LONG_ANCHOR_MARGIN_BYTES, runs.take(is_hot)
        )
        candidate_runs = AnchorRuns(
            *np.hstack([runs.take(is_recurring & ~is_hot), long_anchor_runs])
        )

        for batch_slice in slice_by_size(
            candidate_runs.counts + self.length, _SORT_BATCH_BYTES
        ):
            run_starts, counts, anchors, keys = candidate_runs.take(batch_slice)
            rows, sizes = texts.rows_at(run_starts), counts + self.length - 1
            starts = (
                sections["offset"].to_numpy()[rows] + run_starts - texts.starts[rows]
            )
            identity_arrays = [sections[name].take(rows) for name in IDENTITY_COLUMNS]
            content = texts.cut(run_starts, sizes).to_binary()
            columns = [
                keys,
                *identity_arrays,
                starts,
                starts + sizes,
                anchors - run_starts,
                content,
            ]
            yield pa.record_batch(columns, _EXCERPT_FIELDS)

    def _sort(
        self, batches: list[pa.RecordBatch]
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the duplicate spans and the excerpts that are not fully duplicated."""
        sort_cols = [*IDENTITY_COLUMNS, "start"]
        excerpts = pa.concat_batches(batches).sort_by(
            [(name, "ascending") for name in sort_cols]
        )
        excerpts = excerpts.filter(
            run_start_mask(*(excerpts[name].to_numpy() for name in sort_cols))
        )
        has_shared_key = pd.Index(excerpts["key"].to_numpy()).duplicated(keep=False)
        singletons, excerpts = excerpts.filter(~has_shared_key), excerpts.filter(
            has_shared_key
        )

        # Equal suffixes have the same anchor at the same relative offset, so group by both.
        texts = Ragged.of_bytes(excerpts["bytes"])
        counts = texts.lengths - self.length + 1
        starts = concat_ranges(texts.starts, counts)
        group_offsets = pd.factorize(excerpts["key"].to_numpy())[0] * self.length
        groups = np.repeat(
            group_offsets + excerpts["anchor"].to_numpy() + texts.starts, counts
        )
        sorted_keys = np.sort((groups - starts) << 32 | starts)
        starts = sorted_keys & _LOW_32_BITS_MASK
        _, first_occurrences = sort_suffixes(
            texts.values, starts, find_runs(sorted_keys >> 32)[1], self.length
        )

        duplicate_starts = np.sort(starts[first_occurrences != np.arange(len(starts))])
        run_starts, n_windows = find_runs(
            duplicate_starts - np.arange(len(duplicate_starts))
        )
        rows = texts.rows_at(duplicate_starts[run_starts])
        span_starts = (
            excerpts["start"].to_numpy()[rows]
            + duplicate_starts[run_starts]
            - texts.starts[rows]
        )
        duplicate_spans = _build_span_batch(
            excerpts, rows, span_starts, span_starts + n_windows + self.length - 1
        )
        has_first_occurrence = np.bincount(rows, n_windows, len(texts)) < counts
        return duplicate_spans, pa.concat_batches(
            [singletons, excerpts.filter(has_first_occurrence)]
        )


def _build_span_batch(
    excerpts: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of spans merged per document. `excerpts` must be sorted by document."""
    is_new_document = run_start_mask(
        *(excerpts[name].to_numpy() for name in IDENTITY_COLUMNS)
    )
    document_offsets = (np.cumsum(is_new_document) - 1)[rows] << 32
    starts, ends = merge_spans(document_offsets + starts, document_offsets + ends)
    document_rows = np.flatnonzero(is_new_document)[starts >> 32]
    doc_keys, text_hashes = (
        excerpts[name].to_numpy()[document_rows] for name in IDENTITY_COLUMNS
    )
    starts = starts & _LOW_32_BITS_MASK
    ends = ends & _LOW_32_BITS_MASK
    null_columns = [
        pa.nulls(len(starts), pa.int64()),
        pa.nulls(len(starts), pa.binary()),
    ]
    return pa.record_batch(
        [text_hashes ^ starts, doc_keys, text_hashes, starts, ends, *null_columns],
        _EXCERPT_FIELDS,
    )


def _remove_spans(documents: pa.Array, packed_spans: pa.Array) -> list:
    texts = Ragged.of_bytes(documents)
    packed = Ragged.of_lists(packed_spans)
    document_offsets = packed.owners() << 32
    starts, ends = merge_spans(
        document_offsets + (packed.values >> 32),
        document_offsets + (packed.values & _LOW_32_BITS_MASK),
    )
    rows = starts >> 32
    starts = starts & _LOW_32_BITS_MASK
    ends = ends & _LOW_32_BITS_MASK
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

    is_removed = span_coverage_mask(
        len(texts.values), texts.starts[rows] + starts, texts.starts[rows] + ends
    )
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    deduplicated = Ragged.of_lengths(
        texts.values[~is_removed], texts.lengths - n_removed
    )
    offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
    return [pa.ListArray.from_arrays(offsets, spans), deduplicated.to_binary()]
