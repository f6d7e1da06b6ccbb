"""Remove exact and near-duplicate lines across a corpus.

Lines that collide in a MinHash band are assigned to the same cell, where their shingle sets are
compared exactly. Union-find merges similar lines into connected components, and only the first
line of each component is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartilha.llm.cells import PART_ROWS, Similarity, find_similar_groups
from cartilha.llm.corpus import (
    IDENTITY_COLUMNS,
    join_by_identity,
    document_identity,
    skew_join_aggregate,
    checkpoint_stage,
    checkpoint_with_row_id,
)
from cartilha.llm.minhash import MinHash
from cartilha.llm.parity_filter import ParityFilter
from cartilha.llm.recurrence import find_shared_features

# Templated lines can fill a cell without meeting the similarity threshold. With at least this many
# probe groups, counting shingles to split the cell is cheaper than running all the probes.
_MAX_PROBE_GROUPS = 16


def remove_repeated_lines(
    documents: DataFrame,
    percent: int = 80,
    minhash: MinHash = MinHash(),
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Deduplicate similar lines, keeping each group's first by document id and then line number.

    Texts are split on line feeds. Two lines are similar if the Jaccard similarity of their
    character shingles is at least `percent` percent, and groups are the connected components.
    Identical lines always match, other similar lines match with at least the recall of `minhash`,
    and dissimilar lines never match.

    `text` is replaced by the remaining lines, `n_lines` is the original line count and `n_removed`
    is the number removed; existing columns with these names are overwritten. Blank lines are always
    kept. Null and empty texts have no lines and are unchanged. All rows are preserved, even if all
    their lines are removed. Rows with the same id and text are treated as one document and get the
    same result. Null ids sort last.
    """
    hashes = _hashes("text")
    lines = _explode_non_blank_lines(documents).withColumns(hashes)
    occurrences = checkpoint_stage(lines.drop("text"))

    representatives = _find_representatives(
        lines, occurrences.count(), percent, minhash, part_rows
    )
    exact_duplicates = occurrences.groupBy(*hashes).count().filter(col("count") > 1)
    duplicates = exact_duplicates.join(representatives, list(hashes), "full")
    grouped = occurrences.join(_with_shuffle_hash_hint(duplicates), list(hashes))
    grouped = grouped.withColumns(
        {name: coalesce(f"stand_in.{name}", name) for name in hashes}
    )
    grouped = checkpoint_stage(
        grouped.select(*hashes, struct(*IDENTITY_COLUMNS, "no").alias("at"))
    )
    first_occurrences = grouped.groupBy(*hashes).agg(F.min("at").alias("first"))
    removals = skew_join_aggregate(
        grouped, _with_shuffle_hash_hint(first_occurrences), list(hashes)
    )
    removals = removals.filter(col("at") != col("first")).select("at.*")
    return _drop_lines(
        documents,
        removals.groupBy(*IDENTITY_COLUMNS).agg(collect_set("no").alias("nos")),
    )


def _hashes(line_col: str) -> dict[str, Column]:
    """Return two hash columns that together identify a line. The first keys candidate lookups."""
    return {"owner": xxhash64(line_col), "check": xxhash64(lit(1), line_col)}


def _with_shuffle_hash_hint(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting either side. Use on narrow, uniquely keyed rows."""
    return df.hint("shuffle_hash")


def _explode_non_blank_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line as `text`, with its document's identity and line number `no`."""
    numbered_lines = posexplode(split("text", "\n")).alias("no", "text")
    lines = documents.select(*document_identity(), "text").select(
        *IDENTITY_COLUMNS, numbered_lines
    )
    # Comparing the first byte short-circuits the regex for most lines.
    return lines.filter((col("text") >= "!") | col("text").rlike(r"\S"))


def _find_representatives(
    lines: DataFrame, n_lines: int, percent: int, minhash: MinHash, part_rows: int
) -> DataFrame:
    """Map each line that has near-duplicates to the hashes of its component's representative."""
    similarity = Similarity(percent, minhash.sets, ParityFilter)
    shared_bands = checkpoint_stage(
        find_shared_features(lines, minhash.band_keys, n_lines * minhash.bands)
    )
    # Merge buckets with the same minimum line hash into one cell, so that near-duplicates are
    # compared once instead of once per band.
    buckets = shared_bands.groupBy("feature").agg(
        F.min("owner").alias("cell"), count("*").alias("n")
    )
    cells = skew_join_aggregate(
        shared_bands, _with_shuffle_hash_hint(buckets), ["feature"]
    ).groupBy("cell", "owner")
    cells = checkpoint_stage(cells.agg(F.sum("n").alias("centrality")))

    candidate_keys = _with_shuffle_hash_hint(cells.select("owner").distinct())
    candidates = skew_join_aggregate(lines, candidate_keys, ["owner"], "left_semi")
    items = checkpoint_with_row_id(
        candidates.select(col("text").alias("item")).distinct(), "node"
    )
    nodes = items.withColumns({**_hashes("item"), "size": octet_length("item")})
    nodes = checkpoint_stage(nodes.drop("item"))
    members = cells.join(_with_shuffle_hash_hint(nodes), "owner").drop("owner", "check")
    parents = find_similar_groups(
        members, items, similarity, part_rows, _MAX_PROBE_GROUPS
    ).parents
    parents = parents.union(
        parents.select("parent").distinct().select("parent", "parent")
    )
    roots = nodes.select("node", struct("owner", "check")).toDF("parent", "stand_in")
    return (
        nodes.join(parents, "node")
        .join(roots, "parent")
        .select("owner", "check", "stand_in")
    )


def _drop_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    joined, match_col = join_by_identity(
        documents, _with_shuffle_hash_hint(checkpoint_stage(removals))
    )
    removed_indices = col(match_col)["nos"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # Binding the split to a lambda argument evaluates it once. Inlined, it would run once per line.
    deduped_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    n_newlines = octet_length("text") - octet_length(replace("text", lit("\n")))
    output_columns = {
        "text": when(removed_indices.isNull(), col("text")).otherwise(deduped_text),
        "n_lines": when(col("text") != "", n_newlines + 1).otherwise(0).cast("long"),
        "n_removed": when(removed_indices.isNotNull(), size(removed_indices))
        .otherwise(0)
        .cast("long"),
    }
    return joined.withColumns(output_columns).drop(match_col)
