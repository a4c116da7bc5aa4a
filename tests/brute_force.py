"""Simple reference implementations used to verify the distributed numerical algorithms."""

import numpy as np
import pandas as pd


def zscores(values) -> np.ndarray:
    values = np.asarray(values, float)
    is_constant = (values == values[0]).all(axis=0)
    return np.where(
        is_constant,
        0,
        (values - values.mean(axis=0)) / np.where(is_constant, 1, values.std(axis=0)),
    )


def project_pca_2d(values) -> np.ndarray:
    left_vectors, singular_values, _ = np.linalg.svd(
        zscores(values), full_matrices=False
    )
    return (left_vectors * singular_values)[:, :2]


def pairwise_distances(
    left: np.ndarray, right: np.ndarray, norm: int = 2
) -> np.ndarray:
    return np.array([np.linalg.norm(right - point, norm, axis=1) for point in left])


def dbscan(
    ids: np.ndarray, distances: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's type (core, border or noise) and cluster label, given a distance matrix."""
    is_neighbour = distances <= radius + 1e-10
    unassigned = np.iinfo(int).max
    is_core = is_neighbour.sum(axis=1) >= min_points
    labels = np.where(is_core, ids, unassigned)
    while True:
        propagated_labels = np.where(is_neighbour & is_core, labels, unassigned).min(
            axis=1
        )
        if (propagated_labels == labels).all():
            point_types = np.where(
                is_core, "core", np.where(labels < unassigned, "border", "noise")
            )
            return point_types, np.where(labels < unassigned, labels, -1)
        labels = propagated_labels


def dbscan_grid_search(values) -> tuple[list[tuple], np.ndarray]:
    """Return results for all 81 parameter combinations and the noise mask of the best one."""
    points = project_pca_2d(values)
    distances = pairwise_distances(points, points)
    results = []
    best_result = None
    best_noise_mask = np.zeros(len(points), bool)
    for radius in range(1, 10):
        for min_points in range(1, 10):
            point_types, labels = dbscan(
                np.arange(len(points)), distances, radius, min_points
            )
            n_clusters = len(set(labels) - {-1})
            noise_mask = point_types == "noise"
            results.append(
                (
                    radius,
                    min_points,
                    int((point_types == "core").sum()),
                    n_clusters,
                    int(noise_mask.sum()),
                )
            )
            if n_clusters == 1 and noise_mask.sum() > best_noise_mask.sum():
                best_result, best_noise_mask = results[-1], noise_mask
    return [(*row, row == best_result) for row in results], best_noise_mask


def iter_long_runs(shots: pd.DataFrame):
    """Yield the machine name, run number and shots of each run with at least 30 shots."""
    for machine, machine_shots in shots.sort_values("epoch_seconds").groupby(
        "machine_name", dropna=False
    ):
        for run_no, run in machine_shots.groupby(
            (machine_shots.epoch_seconds.diff() > 900).cumsum()
        ):
            if len(run) >= 30:
                yield machine, int(run_no), run


def trim_outliers(shots: pd.DataFrame, columns) -> pd.DataFrame:
    for name in columns:
        low, high = shots[name].quantile([0.025, 0.975])
        shots = shots[(shots[name] - (low + high) / 2).abs() <= 2 * (high - low) + 1e-9]
    return shots


def assign_folds(shots: pd.DataFrame) -> np.ndarray:
    by_class = shots.groupby("class_label").idx
    return (
        5 * (by_class.rank().astype(int) - 1) // by_class.transform("size")
    ).to_numpy()


def iter_out_of_fold_neighbours(
    points: np.ndarray, folds: np.ndarray, k: int, norm: int
):
    """Yield the indices and distances of each point's k nearest out-of-fold neighbours. Points must be in idx order."""
    for point, fold in zip(points, folds):
        train_indices = np.flatnonzero(folds != fold)
        distances = np.linalg.norm(points[train_indices] - point, norm, axis=1)
        nearest = np.argsort(distances, kind="stable")[:k]
        yield train_indices[nearest], distances[nearest]


def knn_vote(labels: np.ndarray, distances: np.ndarray, weighting: str) -> bool:
    if weighting == "uniform":
        weights = np.ones(len(distances))
    else:
        weights = (
            (distances == 0).astype(float) if (distances == 0).any() else 1 / distances
        )
    return weights[labels == 1].sum() > weights[labels == 0].sum()


def f1(actual, predicted) -> float:
    actual = np.asarray(actual, bool)
    predicted = np.asarray(predicted, bool)
    return float(
        2 * (actual & predicted).sum() / max(actual.sum() + predicted.sum(), 1)
    )


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def mean_pairwise_deviations(errors: np.ndarray) -> np.ndarray:
    if len(errors) == 1:
        return np.zeros(1)
    centred = errors - errors.mean(axis=0)
    covariance = np.cov(errors.T)
    return np.array([np.abs(centred @ (covariance @ row)).mean() for row in centred])


def mean_rbf_kernel(points: np.ndarray) -> np.ndarray:
    return np.array(
        [
            np.exp(-0.001 * np.square(points - point).sum(axis=1)).mean()
            for point in points
        ]
    )


def smacof_step(
    target_distances: np.ndarray, embedding: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return an embedding's stress and its Guttman transform."""
    embedded_distances = pairwise_distances(embedding, embedding)
    ratios = np.divide(
        target_distances,
        embedded_distances,
        out=np.zeros_like(embedded_distances),
        where=embedded_distances > 1e-12,
    )
    return np.square(target_distances - embedded_distances).sum() / 2, (
        np.diag(ratios.sum(axis=1)) - ratios
    ) @ embedding / len(embedding)
