"""Vulnerability profiles: k-means over municipality-years."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    nvl,
    stddev_pop,
    struct,
)

from cartilha.analysis.audits import is_share_sum_valid
from cartilha.analysis.yearly import is_goal_eligible
from cartilha.domain import GOALS, LEVEL_SHARES, MUNICIPALITY, RATE, YEAR
from cartilha.entities import MUNICIPAL_RESULTS
from cartilha.operators import rules
from cartilha.scratch import materialize

FEATURES = ("rate", "gap", *LEVEL_SHARES)

_POINT_KEY = (MUNICIPALITY, YEAR)
_POINTS_PER_TASK = 50_000
_SEEDS = range(1, 6)

# A standard deviation up to this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_THRESHOLD = 1e-9


def build_vulnerability_points(results_df: DataFrame, goals_df: DataFrame) -> DataFrame:
    """Compute the mean rate, gap to the 2025 goal and mean level shares per municipality and year.

    Expects unrounded rows. Uses only those that pass the critical silver rules and share sum check.
    """
    means_df = (
        results_df.filter(
            rules.passes_critical_rules(MUNICIPAL_RESULTS.rules)
            & is_goal_eligible()
            & is_share_sum_valid()
        )
        .groupBy(*_POINT_KEY)
        .agg(avg(RATE).alias("rate"), *[avg(name).alias(name) for name in LEVEL_SHARES])
    )
    max_goal_df = goals_df.groupBy(*_POINT_KEY).agg(F.max(GOALS[2025]).alias("goal"))
    return (
        means_df.join(max_goal_df.filter(col("goal").isNotNull()), list(_POINT_KEY))
        .withColumn("gap", col("rate") - col("goal"))
        .select(*_POINT_KEY, *FEATURES)
    )


def cluster_points(points_df: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on the standardised FEATURES and add `cluster_no`, from 1 by ascending mean rate.

    Spark's k-means initialisation depends on partitioning and row order. Both are derived from the
    row count and keys alone, so results are reproducible across runs and Spark cluster sizes.
    With fewer than `k` distinct points, each gets its own cluster. Otherwise the result has exactly
    `k` clusters, or a RuntimeError is raised.
    """
    points_df = materialize(points_df)
    n_partitions = points_df.count() // _POINTS_PER_TASK + 1
    training_df = materialize(
        _standardise(points_df)
        .repartition(n_partitions, *_POINT_KEY)
        .sortWithinPartitions(*_POINT_KEY)
    )
    k = len(training_df.select(vector_to_array("features")).distinct().take(k))
    if k < 2:
        return points_df.withColumn("cluster_no", lit(1))

    # Retry with another seed if any cluster ends up empty.
    for seed in _SEEDS:
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=100, tol=0.005).fit(
            training_df
        )
        clustered_df = model.transform(training_df)
        cluster_means = (
            clustered_df.groupBy("prediction").agg(avg("rate").alias("rate")).collect()
        )
        if len(cluster_means) == k:
            break
    else:
        raise RuntimeError(
            f"{len(_SEEDS)} starts all left one of the {k} clusters empty"
        )
    cluster_order = [
        row.prediction
        for row in sorted(cluster_means, key=lambda row: (row.rate, row.prediction))
    ]
    cluster_no = array_position(lit(cluster_order), col("prediction")).cast("int")
    return clustered_df.select(*points_df.columns, cluster_no.alias("cluster_no"))


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in original units."""
    centroid_cols = [avg(name).alias(name) for name in FEATURES]
    return clustered_df.groupBy("cluster_no").agg(
        count("*").alias("n_points"), *centroid_cols
    )


def _standardise(points_df: DataFrame) -> DataFrame:
    """Add `features` with mean 0 and variance 1; constant and non-finite values become 0."""
    finite_cols = [expr(f"if(abs({name}) < 1e100, {name}, NULL)") for name in FEATURES]
    stats = points_df.agg(
        *[struct(avg(value), stddev_pop(value)) for value in finite_cols]
    ).first()
    scaled_cols = [
        (
            nvl((value - mean) / stddev, lit(0.0))
            if (stddev or 0) > _CONSTANT_FEATURE_THRESHOLD
            else lit(0.0)
        )
        for value, (mean, stddev) in zip(finite_cols, stats)
    ]
    return points_df.withColumn("features", array_to_vector(array(*scaled_cols)))
