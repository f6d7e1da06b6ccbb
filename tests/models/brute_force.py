"""Brute-force reference implementations of the model computations, for in-memory inputs."""

from typing import NamedTuple

import numpy as np
import pandas as pd

from cartilha.models.clusters import FEATURES


class ClusterQuality(NamedTuple):
    """Share of points assigned to their nearest centroid, and share of unexplained variance."""

    share_nearest_own: float
    share_unexplained: float


def cluster_quality(points: pd.DataFrame) -> ClusterQuality:
    """Evaluate the `cluster_no` assignments using standardised features."""
    features = points[list(FEATURES)]
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(points.cluster_no).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), points.cluster_no - 1]
    return ClusterQuality(
        np.mean(assigned_distances <= distances.min(axis=1)),
        assigned_distances.sum() / (scaled.to_numpy() ** 2).sum(),
    )


def forecast_errors(backtest: pd.DataFrame) -> tuple[float, float]:
    """Return the RMSE of the forecast and of a naive baseline that repeats the previous rate."""
    errors = backtest[["predicted_rate", "previous_rate"]].sub(
        backtest.actual_rate, axis=0
    )
    return tuple(np.sqrt((errors**2).mean()))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC as the share of correctly ranked positive/negative pairs; ties count half."""
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return np.mean(differences > 0) + np.mean(differences == 0) / 2


def program_effects(observations: pd.DataFrame) -> list[tuple[int, int, float | None]]:
    """Estimate program effects with a dummy-variable, two-way fixed effects regression.

    Return (years since joining, observation count, effect) tuples. The effect is None when it is
    not identifiable.
    """
    event_time = observations.ano - observations.program_year.astype(float)
    lags = sorted(event_time[event_time >= 0].unique())
    if not lags:
        return []
    fixed_effects = [
        pd.get_dummies(observations[name]) for name in ("id_municipio", "ano")
    ]
    design = np.column_stack(
        [*(event_time == lag for lag in lags), *fixed_effects]
    ).astype(float)
    effects, _, rank, _ = np.linalg.lstsq(design, observations.rate)
    results = []
    for i, lag in enumerate(lags):
        is_identifiable = np.linalg.matrix_rank(np.delete(design, i, axis=1)) < rank
        results.append(
            (int(lag), int(design[:, i].sum()), effects[i] if is_identifiable else None)
        )
    return results
