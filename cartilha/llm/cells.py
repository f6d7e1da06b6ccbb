"""Cluster sets by exact Jaccard similarity, given that every similar pair shares a cell (bucket).

Candidate pairs are verified inside tasks and never materialized as rows. Pairs that are already
connected are skipped, so a group of n near-duplicates costs about n verifications and n edges.

A cell too large for one task is hash-partitioned into parts, and its most central member (the hub)
is replicated to all of them, which connects nearly all of a large group. Members outside the cell's
largest component then probe every part, so no connection is missed. This is quadratic only when
many members are mutually dissimilar.

A tile is the unit of work: build rows, which are indexed, and any probe rows, flagged `visitor`.

`find_similar_pairs` skips no pairs: it returns every edge, and is quadratic in a group's size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartilha.llm.arrays import Ragged, iter_chunks, find_runs
from cartilha.llm.components import EDGE_SCHEMA, connected_components, with_component
from cartilha.llm.corpus import (
    with_arrow_columns,
    skew_join_aggregate,
    checkpoint_stage,
)
from cartilha.llm.rare_tokens import rare_token_cells, meets_jaccard_threshold

PART_ROWS = 256
_PART_ELEMENTS = 1024 * 1024


class SetIndex(Protocol):
    """An index that prunes the sets a query has to be verified against."""

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the indices of all sets that may be similar to `query`, most likely first."""


class SimilarityGroups(NamedTuple):
    """Connected components, as `node` and `parent`, and the verified pairs that connect them."""

    parents: DataFrame
    # Columns `node` and `parent`, plus the pair's exact `similarity`.
    links: DataFrame


class _TileMembers(NamedTuple):
    """The node ID, current component and probe flag of each member of a tile."""

    node: list[int]
    component: list[int]
    visitor: list[bool]


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold, a mapping from items to sorted non-empty sets, and an index factory."""

    percent: int
    sets_of: Callable[[pa.Array], Ragged]
    index_of: Callable[[Ragged, int], SetIndex]

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100:
            raise ValueError("the similarity threshold is a percentage from 1 to 100")

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the edges that merge components within each tile.

        The input must be sorted by tile, with probe rows last.
        """
        for batch in _rebatch_by_tile(batches):
            sets, members = (
                self.sets_of(batch["item"]),
                batch.select(_TileMembers._fields).to_pydict(),
            )
            starts, _ = find_runs(batch["tile"].to_numpy())
            edges = []
            for start, stop in pairwise([*starts.tolist(), len(batch)]):
                tile_members = _TileMembers(
                    *(column[start:stop] for column in members.values())
                )
                edges += self._links(sets.between(start, stop), tile_members)
            if edges:
                yield pa.record_batch(
                    list(zip(*edges)), ["node", "parent", "similarity"]
                )

    def _links(
        self, sets: Ragged, members: _TileMembers
    ) -> Iterator[tuple[int, int, float]]:
        """Match probe rows against build rows, or self-join the build rows if there are no probes."""
        labels, n_build = members.component, members.visitor.count(False)
        if not n_build:
            return
        index = self.index_of(sets.between(0, n_build), self.percent)
        for row in range(n_build if n_build < len(sets) else 1, len(sets)):
            query = sets[row]
            for other in index.candidates(query).tolist():
                old_label, new_label = labels[row], labels[other]
                if other > row or old_label == new_label:
                    continue
                tokens = np.concatenate((query, sets[other]))
                tokens.sort()
                overlap = int(np.count_nonzero(tokens[1:] == tokens[:-1]))
                if meets_jaccard_threshold(overlap, len(tokens), self.percent):
                    labels = [
                        new_label if label == old_label else label for label in labels
                    ]
                    yield members.node[row], members.node[other], overlap / (
                        len(tokens) - overlap
                    )


def find_similar_groups(
    members: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    part_rows: int = PART_ROWS,
    max_probe_batches: float = math.inf,
) -> SimilarityGroups:
    """Return the connected components of all similar pairs that share a cell.

    `members` has one row per `cell` and `node`, with the `size` of the node's set and its
    `centrality`, which is higher the more members it is likely to match. `items` has one row per
    `node` with its `item`. A task holds about `part_rows` build rows and a probe batch of the same
    size at a time. Cells that need more than `max_probe_batches` are re-bucketed by rare tokens.
    """
    min_load = lit(_PART_ELEMENTS // part_rows)
    max_load = lit(_PART_ELEMENTS // 2)
    members = members.withColumn("load", least(greatest("size", min_load), max_load))
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("n"),
        _num_parts(F.sum("load")).alias("parts"),
        max_by("node", struct("centrality", "node")).alias("hub"),
    )
    cell_members = checkpoint_stage(
        skew_join_aggregate(members, cell_stats.filter(col("n") > 1), ["cell"]).drop(
            "n", "size"
        )
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_id = xxhash64("cell", "part", "party").alias("tile")
        tile_members = tiles.select(
            tile_id, "node", "centrality", "component", "visitor"
        )
        joined = tile_members.join(items.select("node", "item"), "node").repartition(
            "tile"
        )
        ordered = joined.sortWithinPartitions(
            "tile", "visitor", desc("centrality"), "node"
        )
        return checkpoint_stage(
            ordered.mapInArrow(
                similarity.link_tiles, f"{EDGE_SCHEMA}, similarity double"
            )
        )

    part_ids = when(col("node") == col("hub"), _index_sequence("parts")).otherwise(
        array(_own("parts"))
    )
    initial_columns = {"party": lit(0), "component": col("node"), "visitor": lit(False)}
    edges = find_edges(
        cell_members.withColumns({"part": explode(part_ids), **initial_columns})
    )
    parents = connected_components(edges)
    split_members = cell_members.filter(col("parts") > 1)
    if split_members.isEmpty():
        return SimilarityGroups(parents, edges)

    unresolved = _with_main_component(
        checkpoint_stage(with_component(split_members, parents))
    )
    needs_rebucketing = col("parties") > max_probe_batches
    extra_edges = find_edges(_build_probe_tiles(unresolved.filter(~needs_rebucketing)))
    if (
        max_probe_batches < math.inf
        and not unresolved.filter(needs_rebucketing).isEmpty()
    ):
        items_to_rebucket = items.join(
            unresolved.filter(needs_rebucketing).select("node"), "node", "left_semi"
        )
        rebucketed = rare_token_cells(
            _as_sets(items_to_rebucket, similarity), similarity.percent
        )
        extra_edges = extra_edges.unionByName(
            find_similar_groups(rebucketed, items, similarity, part_rows).links
        )
    if not extra_edges.isEmpty():
        parents = connected_components(
            parents.union(extra_edges.select(*parents.columns))
        )
    return SimilarityGroups(parents, edges.unionByName(extra_edges))


def find_similar_pairs(
    members: DataFrame,
    items: DataFrame,
    similarity: Similarity,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return every similar pair that shares a cell, exactly once.

    The output columns are `node`, `n`, `other`, `other_n` and `similarity`. The inputs are those of
    `find_similar_groups`, and each item also has `n`, the number of rows it represents. A tile
    holds one or two parts of a cell. The pairs aren't materialized, so they can be counted in the
    tasks that find them.
    """
    load = least(
        greatest("size", lit(_PART_ELEMENTS // part_rows)), lit(_PART_ELEMENTS)
    )
    cell_stats = members.groupBy("cell").agg(
        F.count("*").alias("n"), _num_parts(F.sum(load)).alias("parts")
    )
    cell_members = checkpoint_stage(
        skew_join_aggregate(
            members, cell_stats.filter(col("n") > 1).drop("n"), ["cell"]
        )
    )
    cells_by_node = cell_members.groupBy("node").agg(
        collect_set(col("cell").cast("long")).alias("cells")
    )
    own_part, other_part = _own("parts"), col("met")
    tile_members = cell_members.withColumn(
        "met", explode(_index_sequence("parts"))
    ).select(
        xxhash64(
            "cell", least(own_part, other_part), greatest(own_part, other_part)
        ).alias("tile"),
        "cell",
        "node",
        (own_part > other_part).alias("visitor"),
        (own_part != other_part).alias("two_parts"),
    )
    joined = tile_members.join(
        items.select("node", "n", "item").join(cells_by_node, "node"), "node"
    )
    ordered = joined.repartition("tile").sortWithinPartitions("tile", "visitor", "node")
    schema = "node long, n long, other long, other_n long, similarity double"

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            for start, length in zip(*find_runs(batch["tile"].to_numpy()), strict=True):
                if pairs := list(
                    _verify_tile_pairs(batch.slice(start, length), similarity)
                ):
                    names = ["node", "n", "other", "other_n", "similarity"]
                    yield pa.record_batch(list(zip(*pairs)), names)

    return ordered.mapInArrow(verify_tiles, schema)


def _verify_tile_pairs(tile: pa.RecordBatch, similarity: Similarity) -> Iterator[tuple]:
    """Verify a tile's candidates. Each pair is emitted only from the lowest cell it shares."""
    sets = similarity.sets_of(tile["item"])
    cell = tile["cell"][0].as_py()
    nodes = list(zip(tile["node"].to_pylist(), tile["n"].to_pylist(), strict=True))
    lower_cells = [
        {c for c in cells if c < cell} for cells in tile["cells"].to_pylist()
    ]
    n_build = tile["visitor"].false_count
    if not n_build:
        return
    index = similarity.index_of(sets.between(0, n_build), similarity.percent)
    for row in range(n_build if tile["two_parts"][0].as_py() else 1, len(sets)):
        for other in index.candidates(sets[row]).tolist():
            if other < row and lower_cells[row].isdisjoint(lower_cells[other]):
                overlap = len(
                    np.intersect1d(sets[row], sets[other], assume_unique=True)
                )
                total_size = len(sets[row]) + len(sets[other])
                if meets_jaccard_threshold(overlap, total_size, similarity.percent):
                    yield *nodes[row], *nodes[other], overlap / (total_size - overlap)


def _as_sets(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each `node` with its `item` replaced by its token set."""

    def to_token_sets(item: pa.Array) -> list:
        return [similarity.sets_of(item).to_lists()]

    nodes = items.select("node", "item")
    return checkpoint_stage(
        with_arrow_columns(
            nodes, [col("item")], to_token_sets, {"item": "array<bigint>"}
        )
    )


def _with_main_component(members: DataFrame) -> DataFrame:
    """Return the members of cells that have multiple components.

    Adds `main`, the largest component by load, and `parties`, the probe batch count for the rest.
    """
    component_loads = members.groupBy("cell", "component").agg(
        F.sum("load").alias("load")
    )
    cell_stats = component_loads.groupBy("cell").agg(
        max_by("component", struct("load", "component")).alias("main"),
        _num_parts(F.sum("load") - F.max("load")).alias("parties"),
    )
    return checkpoint_stage(
        skew_join_aggregate(members, cell_stats.filter(col("parties") > 0), ["cell"])
    )


def _build_probe_tiles(members: DataFrame) -> DataFrame:
    """Pair each part of a cell with each probe batch of members outside its main component."""
    build_side = members.withColumns(
        {
            "part": _own("parts"),
            "party": explode(_index_sequence("parties")),
            "visitor": lit(False),
        }
    )
    probe_side = members.filter(col("component") != col("main")).withColumns(
        {
            "part": explode(_index_sequence("parts")),
            "party": _own("parties"),
            "visitor": lit(True),
        }
    )
    return build_side.unionByName(probe_side)


def _num_parts(load: Column) -> Column:
    return ceil(load / _PART_ELEMENTS)


def _own(count: str) -> Column:
    return pmod(xxhash64("cell", "node"), count)


def _index_sequence(count: str) -> Column:
    return sequence(lit(0).cast("long"), col(count) - 1)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by tile into small batches that end on tile boundaries."""
    pending = []
    for chunk in iter_chunks(batches, "item"):
        tile_ids = chunk["tile"].to_numpy()
        last_tile_start = int(tile_ids.searchsorted(tile_ids[-1]))
        if last_tile_start or (
            pending and pending[-1]["tile"][-1].as_py() != tile_ids[0]
        ):
            yield pa.concat_batches([*pending, chunk[:last_tile_start]])
            pending = []
        pending.append(chunk[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)
