"""Prefix filtering for set similarity joins: any two similar sets share a cell (blocking key).

Tokens are ordered by the number of sets that contain them. The first token shared by two similar
sets is among the rarest few of both, so a set is assigned to a cell for each of those tokens. A
token's cell is the smallest id of any set containing it, which groups near duplicates into a few
cells rather than one per token.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from cartilha.llm.corpus import skew_join_aggregate, checkpoint_stage


def meets_jaccard_threshold[Number](
    overlap: Number, summed_sizes: Number, percent: int
) -> Number:
    """Check whether two sets' overlap is at least `percent` of their union (arrays or columns)."""
    return 100 * overlap >= percent * (summed_sizes - overlap)


def rare_token_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Return each `node`'s `cell` assignments, `size` and `centrality`, given its tokens in `item`.

    Centrality is the mean number of sets that contain each of the node's tokens.
    """
    size = F.size("item").cast("long").alias("size")
    postings = sets.select("node", size, explode("item").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("n"), F.min("node").alias("cell")
    )
    shared_postings = postings.join(
        checkpoint_stage(token_stats.filter(col("n") > 1)), "token"
    )
    token_groups = shared_postings.groupBy("node", "size", "n", "cell").count()

    # A pair can share at most the group of its first shared token and all more frequent tokens.
    node_window = Window.partitionBy("node")
    overlap_bounds = token_groups.withColumns(
        {
            "most_shared": F.sum("count").over(
                node_window.orderBy(desc("n"), desc("cell"))
            ),
            "centrality": F.sum(col("n") * col("count")).over(node_window)
            / col("size"),
        }
    )

    def can_meet_threshold(other_size_col: str) -> Column:
        return meets_jaccard_threshold(
            col("most_shared"), col("size") + col(other_size_col), percent
        )

    candidates = overlap_bounds.filter(can_meet_threshold("most_shared"))
    candidates = candidates.groupBy("cell", "node", "size", "centrality")
    members = checkpoint_stage(
        candidates.agg(F.max("most_shared").alias("most_shared"))
    )
    min_sizes = members.groupBy("cell").agg(F.min("size").alias("smallest"))
    members = skew_join_aggregate(members, min_sizes, ["cell"]).filter(
        can_meet_threshold("smallest")
    )
    return members.drop("most_shared", "smallest")
