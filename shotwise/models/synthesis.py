"""Synthetic shot generation. Noise is deterministic per row ID, so task retries produce the same rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_prepend, col, concat, expr, rint

from shotwise.functions.geometry import principal_axes
from shotwise.models.adversarial import SHOT_NOISE_DIM, condition_on_class
from shotwise.models.network import Network
from shotwise.operators.kernels import map_vectors
from shotwise.operators.ordering import with_position
from shotwise.operators.pca import moment_sums
from shotwise.operators.scaling import fit_standard_scaler, standardize, unstandardize
from shotwise.operators.skew import join_lookup
from shotwise.operators.splits import seeded_hash
from shotwise.session import materialize

# Noise scale as a fraction of the standard deviation; the remaining variance comes from the source row.
_KDE_BANDWIDTH = 0.25
# Round results to this many decimal places, since further digits depend on summation order.
_DECIMALS = 6


def _gaussian_noise(dim: int, seed: int) -> Column:
    """Return an array of standard normal values per ``id``, each the Box-Muller transform of two hashes."""
    u1, u2 = (
        f"(shiftrightunsigned(xxhash64(id, {seed}L, i, {salt}), 12) + 0.5D) / {2**52}"
        for salt in (0, 1)
    )
    return expr(
        f"transform(sequence(1, {dim}), i -> sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2}))"
    )


def _unstandardize(
    df: DataFrame, columns: Sequence[str], scaler_stats: DataFrame
) -> DataFrame:
    """Expand the z-score array ``_made`` into ``columns`` in their original units."""
    z_scores = df.withColumns(
        {name: col("_made")[i] for i, name in enumerate(columns)}
    ).drop("_made")
    unscaled_df = unstandardize(z_scores, [], columns, scaler_stats)
    return unscaled_df.withColumns(
        {name: rint(col(name) * 10**_DECIMALS) / 10**_DECIMALS for name in columns}
    )


def smoothed_bootstrap(
    examples: DataFrame, columns: Sequence[str], n_samples: int, seed: int
) -> DataFrame:
    """Sample ``n_samples`` rows from a kernel density estimate of ``examples``, or none if it is empty.

    Examples must have a unique ``idx`` and are used round-robin as source rows. Each sample is shrunk
    slightly towards the mean and perturbed with Gaussian noise, preserving the means and covariances.
    """
    scaler_stats = materialize(fit_standard_scaler(examples, [], columns))
    source_df = with_position(
        standardize(examples, [], columns, scaler_stats),
        [],
        [seeded_hash(seed, "idx"), "idx"],
    )
    moments = moment_sums(source_df, [], columns).first()
    if moments is None:
        return examples.select(*columns)
    variances, axes = principal_axes(
        np.reshape(moments.products, (len(columns),) * 2) / moments.n_rows
    )
    noise_transform = (
        _KDE_BANDWIDTH
        * axes.T
        @ (np.sqrt(np.where(variances > 1e-12, variances, 0))[:, None] * axes)
    )
    sample_ids = examples.sparkSession.range(n_samples).withColumn(
        "position", col("id") % moments.n_rows
    )
    resampled_df = join_lookup(
        sample_ids, source_df.select("position", *columns), ["position"]
    )
    mixing_matrix = np.vstack(
        [np.sqrt(1 - _KDE_BANDWIDTH**2) * np.eye(len(columns)), noise_transform]
    )
    samples = map_vectors(
        concat(array(*columns), _gaussian_noise(len(columns), seed)),
        lambda rows: rows @ mixing_matrix,
    )
    return _unstandardize(
        resampled_df.select(samples.alias("_made")), columns, scaler_stats
    )


def generate_shots(
    labels_df: DataFrame,
    generator: Network,
    columns: Sequence[str],
    scaler_stats: DataFrame,
    seed: int,
) -> DataFrame:
    """Add generated ``columns``, unstandardized using ``scaler_stats``, to rows with ``id`` and ``class_label``."""
    inputs = array_prepend(
        _gaussian_noise(SHOT_NOISE_DIM, seed), col("class_label").cast("double")
    )
    samples = map_vectors(
        inputs, lambda rows: generator(condition_on_class(rows[:, 1:], rows[:, 0]))
    )
    return _unstandardize(labels_df.withColumn("_made", samples), columns, scaler_stats)
