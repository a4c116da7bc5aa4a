"""Autoencoder anomaly detection: train on normal shots and flag shots with a high reconstruction error."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, least, lit

from shotwise.functions.frames import with_columns_evaluated_once
from shotwise.functions.geometry import principal_axes
from shotwise.models.network import Learner, Network, minibatches, train_by_averaging
from shotwise.models.registry import ModelRegistry, ModelVersion
from shotwise.operators.kernels import Arrays, ShardAggregator, materialize_shards
from shotwise.operators.pca import moment_sums
from shotwise.schema import FEATURES

SCALER_NAME = "scaler_data"
NETWORK_NAME = "autoencoder"
# A shot whose mean absolute error, in scaled units, exceeds this is an anomaly.
LOSS_THRESHOLD = 0.1
ERROR_COLUMNS = tuple(f"error_{name}" for name in FEATURES)

_HIDDEN_DIM = 16
_LATENT_DIM = 2
_BATCH_SIZE = 64
_MIN_STEPS = 50
_LEARNING_RATE = 0.0002
# Fine-tuning must adapt to a new scaler and then converge, so it uses more steps and a decaying learning rate.
_FINE_TUNE_STEPS = 400
_FINE_TUNE_LEARNING_RATES = (0.003, 0.001, 0.0003, 0.0001, 0.00001)


def absolute_errors() -> list[Column]:
    """Return ``ERROR_COLUMNS``, the absolute difference between each input feature and its reconstruction."""
    return [
        expr(f"abs(out_{name} - in_{name}) AS {error_col}")
        for name, error_col in zip(FEATURES, ERROR_COLUMNS)
    ]


def mean_error() -> Column:
    """Return the reconstruction loss, the mean of ``ERROR_COLUMNS``."""
    return expr(f"({' + '.join(ERROR_COLUMNS)}) / {len(ERROR_COLUMNS)} AS loss_mae")


def is_anomaly() -> Column:
    """Return whether ``loss_mae`` exceeds the threshold."""
    return (col("loss_mae") > LOSS_THRESHOLD).alias("anomaly")


def load_network(version: Row) -> Network:
    """Load the network from a registry row, falling back to an identity network if it has no layers."""
    return Network.of_layers(
        version.layers or [(np.eye(len(FEATURES)), np.zeros(len(FEATURES)))]
    )


@dataclass(frozen=True)
class Scaler:
    """A min-max scaler that maps each feature's training range onto [0, 1], without clipping."""

    lows: list[float]
    highs: list[float]

    @classmethod
    def of_version(cls, version: Row) -> "Scaler":
        """Load the scaler from a registry row."""
        return cls(version.data_min, version.data_max)

    @classmethod
    def fitted(cls, normal_shots: DataFrame) -> "Scaler":
        """Fit a scaler to the minimum and maximum of each feature."""
        lows, highs = normal_shots.agg(
            array(*map(F.min, FEATURES)), array(*map(F.max, FEATURES))
        ).first()
        if None in lows:
            raise ValueError("the autoencoder has no normal shots to train on")
        return cls(lows, highs)

    def scaled(self) -> list[Column]:
        """Return the scaled feature columns."""
        bounds = zip(FEATURES, self.lows, self.highs)
        return [
            ((col(name) - low) / (high - low or 1.0)).alias(name)
            for name, low, high in bounds
        ]

    def is_outside(self) -> Column:
        """Return whether any non-null feature lies outside the training range."""
        in_range = (
            col(name).between(low, high)
            for name, low, high in zip(FEATURES, self.lows, self.highs)
        )
        return ~least(lit(True), *in_range)


@dataclass(frozen=True)
class Autoencoder:
    """A scaler and the network that reconstructs the scaled features."""

    scaler: Scaler
    network: Network
    scaler_id: str | None = None
    model_id: str | None = None

    @classmethod
    def load(cls, registry: ModelRegistry) -> "Autoencoder | None":
        """Load the latest registered scaler and network, or return None if either is missing."""
        latest = registry.newest(SCALER_NAME, NETWORK_NAME)
        if len(latest) < 2:
            return None
        scaler_row = latest[SCALER_NAME]
        network_row = latest[NETWORK_NAME]
        return cls(
            Scaler.of_version(scaler_row),
            load_network(network_row),
            scaler_row.file_id,
            network_row.file_id,
        )

    def save(self, registry: ModelRegistry, batch: str | None = None) -> None:
        """Register the scaler and network atomically, so that readers never see mismatched versions."""
        scaler_version = ModelVersion(
            SCALER_NAME, bounds=(self.scaler.lows, self.scaler.highs)
        )
        registry.register(
            [scaler_version, ModelVersion(NETWORK_NAME, network=self.network)], batch
        )

    def rebuild(self, shots: DataFrame) -> DataFrame:
        """Add the scaled features as ``in_<feature>`` and their reconstructions as ``out_<feature>``."""
        scaled_df = shots.withColumn("_in", array(*self.scaler.scaled()))
        reconstructed_df = with_columns_evaluated_once(
            scaled_df, {"_out": self.network.applied_to(col("_in"))}
        )
        exprs = (
            f"_{prefix}[{i}] AS {prefix}_{name}"
            for prefix in ("in", "out")
            for i, name in enumerate(FEATURES)
        )
        return reconstructed_df.selectExpr(*shots.columns, *exprs)

    def score(self, shots: DataFrame) -> DataFrame:
        """Add ``ERROR_COLUMNS``, ``loss_mae`` and ``anomaly`` to shots that have all features."""
        errors_df = self.rebuild(shots).select(*shots.columns, *absolute_errors())
        return errors_df.select("*", mean_error()).select("*", is_anomaly())


def _init_from_pca(scaled_df: DataFrame, chance: np.random.Generator) -> Network:
    """Initialize a network to reconstruct from the top principal components. Extra units get zero output weights."""
    n_features = len(FEATURES)
    moments = moment_sums(scaled_df, [], FEATURES).first()
    mean = np.array(moments.sums) / moments.n_rows
    covariance = np.reshape(
        moments.products, (n_features, n_features)
    ) / moments.n_rows - np.outer(mean, mean)
    axes = principal_axes(covariance)[1][:_LATENT_DIM]
    network = Network.random(
        [n_features, _HIDDEN_DIM, _LATENT_DIM, _HIDDEN_DIM, n_features], chance
    )
    (w1, b1), (w2, _), (w3, b3), (w4, b4) = network.layers
    # The offset keeps the coordinates positive well beyond the training range, so ReLU does not clip them.
    offset = np.full(_LATENT_DIM, 4.0)
    w1[:, :_LATENT_DIM] = axes.T
    b1[:] = -mean @ w1
    b1[:_LATENT_DIM] += offset
    w2[:] = np.eye(_HIDDEN_DIM, _LATENT_DIM)
    w3[:, :_LATENT_DIM] = np.eye(_LATENT_DIM)
    b3[_LATENT_DIM:] = -offset @ w3[:, _LATENT_DIM:]
    w4[:] = np.eye(_HIDDEN_DIM, _LATENT_DIM) @ axes
    b4[:] = mean - offset @ axes
    return network


def _train_shard(
    learners: list[Learner], batch: Arrays, chance: np.random.Generator
) -> list[float]:
    (network,) = learners
    scaled = np.column_stack([batch[name] for name in FEATURES])
    steps = max(len(scaled) // _BATCH_SIZE + 1, _MIN_STEPS)
    for indices in minibatches(np.arange(len(scaled)), _BATCH_SIZE, steps, chance):
        activations = network.trace(scaled[indices])
        network.descend(
            network.backward(
                activations,
                2 * (activations[-1] - activations[0]) / activations[0].size,
            )[0]
        )
    return [np.abs(network(scaled) - scaled).mean()]


def fit_autoencoder(
    normal_shots: DataFrame, epochs: int, seed: int
) -> tuple[Autoencoder, list[float]]:
    """Fit the scaler and network on shots with a unique ``idx``. Return the model and per-epoch training losses."""
    scaler = Scaler.fitted(normal_shots)
    shards = materialize_shards(
        normal_shots.select(col("idx").alias("id"), *scaler.scaled()), "id", seed
    )
    network = _init_from_pca(shards, np.random.default_rng(seed))
    losses = []
    for (network,), (loss,) in train_by_averaging(
        shards,
        [Learner.starting_at(network, _LEARNING_RATE)],
        _train_shard,
        epochs,
        seed,
    ):
        losses.append(loss)
    return Autoencoder(scaler, network), losses


def _fine_tune_shard(
    learners: list[Learner], shard: Arrays, chance: np.random.Generator
) -> list[float]:
    (network,) = learners
    steps = max(len(shard["id"]) // _BATCH_SIZE + 1, _FINE_TUNE_STEPS)
    for indices in minibatches(np.arange(len(shard["id"])), _BATCH_SIZE, steps, chance):
        activations = network.trace(shard["scaled"][indices])
        network.descend(
            network.backward(
                activations,
                np.sign(activations[-1] - activations[0]) / activations[0].size,
            )[0]
        )
    return []


def fine_tune_autoencoder(
    normal_shots: DataFrame, pretrained: Network | None, seed: int
) -> Autoencoder:
    """Fit a new scaler and fine-tune ``pretrained``, or a new network, on shots with a unique ``idx``.

    Minimizes the reconstruction MAE directly, one epoch per learning rate. Epochs that do not lower it are discarded.
    """
    scaler = Scaler.fitted(normal_shots)
    shards = materialize_shards(
        normal_shots.select(col("idx").alias("id"), *scaler.scaled()), "id", seed
    )
    best_network = pretrained or _init_from_pca(shards, np.random.default_rng(seed))
    examples = shards.select("id", array(*FEATURES).alias("scaled"))
    aggregator = ShardAggregator(examples)

    def select_best(*networks: Network) -> Network:
        def compute_losses(shard: Arrays) -> np.ndarray:
            return np.array(
                [
                    np.abs(network(shard["scaled"]) - shard["scaled"]).sum()
                    for network in networks
                ]
            )

        return networks[np.nanargmin(aggregator.of(compute_losses))]

    for epoch, learning_rate in enumerate(_FINE_TUNE_LEARNING_RATES):
        learners = [Learner.starting_at(best_network, learning_rate)]
        (candidate,), _ = next(
            train_by_averaging(examples, learners, _fine_tune_shard, 1, seed + epoch)
        )
        best_network = select_best(best_network, candidate)
    return Autoencoder(scaler, best_network)
