"""Brute-force Python reference implementations that share no code with the operators under test."""

import itertools
import math
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def similarity_components(sets: Mapping[Hashable, set], threshold_pct: int) -> dict:
    """Find connected components, linking non-empty sets that meet the Jaccard threshold."""
    edges = (
        (src, dst)
        for (src, a), (dst, b) in itertools.combinations(sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    )
    return components(sets, edges)


def shingle_set(tokens: Sequence, width: int) -> set[tuple]:
    """Return all shingles of `width` tokens. A shorter, non-empty sequence is a single shingle."""
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def word_shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return word shingles, using bytes so that lowercasing and splitting are ASCII-only."""
    return shingle_set((text or "").encode().lower().split(), width)


def remove_near_duplicate_lines(
    texts: Sequence[str | None], threshold_pct: int = 80
) -> list[str | None]:
    """Deduplicate lines across texts, keeping the first line of each near-duplicate cluster."""
    lines = {
        (doc_idx, line_idx): line
        for doc_idx, text in enumerate(texts)
        for line_idx, line in enumerate((text or "").split("\n"))
    }
    shingles = {
        key: shingle_set(line if line.encode().strip() else "", 5)
        for key, line in lines.items()
    }
    canonical_keys = set(similarity_components(shingles, threshold_pct).values())
    return [
        text
        and "\n".join(lines[key] for key in sorted(canonical_keys) if key[0] == doc_idx)
        for doc_idx, text in enumerate(texts)
    ]


def repeated_spans(
    texts: Sequence[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return each text's maximal byte spans of previously seen substrings and its remaining bytes."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if (window := content[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(content, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def greedy_tiles(
    pattern: Sequence, text: Sequence, min_length: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling: longest unmarked match first, leftmost in pattern then text on ties."""
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best_match = (0, 0, 0)
        for pattern_start, text_start in itertools.product(
            range(len(pattern)), range(len(text))
        ):
            pairs = zip(pattern[pattern_start:], text[text_start:])
            length = len(
                list(itertools.takewhile(lambda pair: pair[0] == pair[1], pairs))
            )
            best_match = (
                (pattern_start, text_start, length)
                if length > best_match[2]
                else best_match
            )
        pattern_start, text_start, length = best_match
        if length < min_length:
            return tiles
        tiles.append(best_match)
        pattern[pattern_start : pattern_start + length] = ["marked here"] * length
        text[text_start : text_start + length] = ["marked there"] * length


def best_piece_score(
    text: str, scores: Mapping[str, float], fallback_score: float
) -> float:
    """Return the best total segmentation score, allowing any single character at `fallback_score`."""
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        candidates = (
            best_scores[start] + scores.get(text[start:end], -math.inf)
            for start in range(end)
        )
        best_scores.append(max(best_scores[-1] + fallback_score, *candidates))
    return best_scores[-1]


def top_neighbours(
    vectors: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple]:
    """Score all (id, vector) rows and return each query's top k as (query id, rank, id, score)."""
    neighbours = []
    for query_id, query in queries:
        scores = [
            (
                -sum(
                    math.floor(1024 * a) * math.floor(1024 * b)
                    for a, b in zip(query, v)
                ),
                vec_id,
            )
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        neighbours += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(neighbours)
