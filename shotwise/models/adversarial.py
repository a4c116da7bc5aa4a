"""Two GANs: a class-conditional shot generator and a sequence model of sensor windows."""

import numpy as np
from pyspark.sql import DataFrame

from shotwise.models.network import (
    EpochResults,
    Learner,
    Network,
    minibatches,
    train_by_averaging,
)
from shotwise.operators.kernels import Arrays, materialize_shards

# Shot generator hyperparameters.
SHOT_NOISE_DIM = 32
_SHOT_BATCH_SIZE = 32
_SHOT_BATCH_OUTLIERS = 8
_SHOT_LEARNING_RATE = 0.0002
_MIN_SHOT_STEPS = 200

# Window model hyperparameters. The critics take _CRITIC_STEPS steps per generator step.
WINDOW_LATENT_DIM = 20
_WINDOW_BATCH_SIZE = 64
_CRITIC_STEPS = 5
_WINDOW_LEARNING_RATE = 0.0005
_PENALTY_WEIGHT = _CYCLE_WEIGHT = 10
_MIN_WINDOW_STEPS = 50

WINDOW_NETWORKS = ("encoder", "generator", "critic_x", "critic_z")


def condition_on_class(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Place the values in a per-class block and append the one-hot label, so that each class has its own weights."""
    is_outlier = labels.reshape(-1, 1)
    return np.hstack(
        [values * is_outlier, values * (1 - is_outlier), is_outlier, 1 - is_outlier]
    )


def _train_shot_shard(
    learners: list[Learner], batch: Arrays, chance: np.random.Generator
) -> np.ndarray:
    generator, discriminator = learners
    points = batch["point"]
    labels = batch["class_label"]
    n_features = points.shape[1]
    steps = max(
        len(points) // (_SHOT_BATCH_SIZE - _SHOT_BATCH_OUTLIERS) + 1, _MIN_SHOT_STEPS
    )
    batch_sizes = {0: _SHOT_BATCH_SIZE - _SHOT_BATCH_OUTLIERS, 1: _SHOT_BATCH_OUTLIERS}
    class_batches = [
        minibatches(np.flatnonzero(labels == label), batch_sizes[label], steps, chance)
        for label in np.unique(labels)
    ]
    metrics = np.zeros(3)
    for indices in np.hstack(class_batches):
        batch_size = len(indices)
        batch_labels = labels[indices]
        gen_activations = generator.trace(
            condition_on_class(
                chance.normal(size=(batch_size, SHOT_NOISE_DIM)), batch_labels
            )
        )
        real = condition_on_class(points[indices], batch_labels)
        fake = condition_on_class(gen_activations[-1], batch_labels)
        disc_activations = discriminator.trace(np.vstack([real, fake]))
        targets = np.repeat([[1.0], [-1.0]], batch_size, axis=0)
        disc_loss = np.logaddexp(0, -targets * disc_activations[-1])
        disc_grad, _ = discriminator.backward(
            disc_activations, targets * np.expm1(-disc_loss) / (2 * batch_size)
        )
        # An R1 gradient penalty on real shots prevents mode collapse, where the generator drops outlier types.
        discriminator.descend(
            disc_grad + discriminator.steepness_penalty(real, target=0)[1]
        )
        fake_activations = discriminator.trace(fake)
        gen_loss = np.logaddexp(0, -fake_activations[-1])
        fake_grad = discriminator.slopes(
            fake_activations, np.expm1(-gen_loss) / batch_size
        )[0]
        output_grad = np.where(
            batch_labels[:, None] == 1,
            fake_grad[:, :n_features],
            fake_grad[:, n_features : 2 * n_features],
        )
        generator.descend(generator.backward(gen_activations, output_grad)[0])
        metrics += (
            disc_loss.mean(),
            (targets * disc_activations[-1] > 0).mean(),
            gen_loss.mean(),
        )
    return metrics / steps


def train_shot_generator(
    shots: DataFrame, n_features: int, epochs: int, seed: int
) -> EpochResults:
    """Train a conditional GAN (Mirza and Osindero, 2014) on ``id``, ``class_label`` and a standardized ``point``.

    Each epoch yields the networks (generator, discriminator) and the metrics (discriminator loss,
    discriminator accuracy, generator loss).
    """
    rng = np.random.default_rng(seed)
    layer_sizes = (
        [2 * SHOT_NOISE_DIM + 2, 64, 64, n_features],
        [2 * n_features + 2, 128, 64, 1],
    )
    learners = [
        Learner.starting_at(
            Network.random(sizes, rng), _SHOT_LEARNING_RATE, inertia=0.5
        )
        for sizes in layer_sizes
    ]
    return train_by_averaging(
        materialize_shards(shots, "id", seed), learners, _train_shot_shard, epochs, seed
    )


def _train_critic_step(
    critic: Learner, real: np.ndarray, fake: np.ndarray, chance: np.random.Generator
) -> float:
    """Run one WGAN-GP critic update (Gulrajani et al., 2017) and return the loss, including the gradient penalty."""
    output_grad = np.repeat([[-1.0], [1.0]], len(real), axis=0) / len(real)
    activations = critic.trace(np.vstack([real, fake]))
    penalty, penalty_grad = critic.steepness_penalty(
        real + chance.random((len(real), 1)) * (fake - real), target=1
    )
    critic.descend(
        critic.backward(activations, output_grad)[0] + _PENALTY_WEIGHT * penalty_grad
    )
    return float((output_grad * activations[-1]).sum()) + _PENALTY_WEIGHT * penalty


def _adversarial_loss_and_grad(
    critic: Network, fake: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the adversarial loss (negative mean critic score) and its gradient with respect to ``fake``."""
    activations = critic.trace(fake)
    return (
        -activations[-1].mean(),
        critic.slopes(activations, np.full((len(fake), 1), -1 / len(fake)))[0],
    )


def _train_window_shard(
    learners: list[Learner], batch: Arrays, chance: np.random.Generator
) -> np.ndarray:
    encoder, generator, critic_x, critic_z = learners
    windows = batch["window_values"]
    steps = max(
        len(windows) // (_WINDOW_BATCH_SIZE * _CRITIC_STEPS) + 1, _MIN_WINDOW_STEPS
    )
    batch_indices = minibatches(
        np.arange(len(windows)), _WINDOW_BATCH_SIZE, steps * _CRITIC_STEPS, chance
    )
    losses = np.zeros(4)
    for critic_batches in np.split(batch_indices, steps):
        for indices in critic_batches:
            real = windows[indices]
            noise = chance.normal(size=(_WINDOW_BATCH_SIZE, WINDOW_LATENT_DIM))
            losses[0] += (
                _train_critic_step(critic_x, real, generator(noise), chance)
                / _CRITIC_STEPS
            )
            losses[1] += (
                _train_critic_step(critic_z, noise, encoder(real), chance)
                / _CRITIC_STEPS
            )
        enc_activations = encoder.trace(real)
        gen_activations = generator.trace(np.vstack([noise, enc_activations[-1]]))
        fake, reconstructed = np.split(gen_activations[-1], 2)
        window_loss, window_grad = _adversarial_loss_and_grad(critic_x, fake)
        latent_loss, latent_grad = _adversarial_loss_and_grad(
            critic_z, enc_activations[-1]
        )
        error = reconstructed - real
        gen_grad, input_grad = generator.backward(
            gen_activations,
            np.vstack([window_grad, _CYCLE_WEIGHT * 2 * error / len(error)]),
        )
        generator.descend(gen_grad)
        encoder.descend(
            encoder.backward(
                enc_activations, latent_grad + input_grad[_WINDOW_BATCH_SIZE:]
            )[0]
        )
        cycle_loss = np.square(error).sum(axis=1).mean()
        losses[2:] += (
            window_loss + latent_loss + _CYCLE_WEIGHT * cycle_loss,
            np.square(error).mean(),
        )
    return losses / steps


def train_window_model(
    windows: DataFrame, length: int, epochs: int, seed: int
) -> EpochResults:
    """Train a cycle-consistent GAN (based on Geiger et al., 2020) on ``id`` and ``window_values``.

    Each epoch yields the ``WINDOW_NETWORKS`` and the metrics: both critic losses, the joint
    encoder-generator loss, and the mean squared reconstruction error.
    """
    rng = np.random.default_rng(seed)
    layer_sizes = (
        [length, 100, WINDOW_LATENT_DIM],
        [WINDOW_LATENT_DIM, 100, length],
        [length, 64, 64, 1],
        [WINDOW_LATENT_DIM, 64, 64, 1],
    )
    learners = [
        Learner.starting_at(
            Network.random(sizes, rng), _WINDOW_LEARNING_RATE, inertia=0.5
        )
        for sizes in layer_sizes
    ]
    return train_by_averaging(
        materialize_shards(windows, "id", seed),
        learners,
        _train_window_shard,
        epochs,
        seed,
    )
