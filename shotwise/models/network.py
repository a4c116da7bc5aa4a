"""Small dense networks, and their data-parallel training by model averaging."""

import json
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    from_json,
    greatest,
    lit,
    transform,
    zip_with,
)

from shotwise.operators.kernels import Arrays, ShardAggregator


class Network:
    """Dense layers with a rectifier after every layer but the last, as the model registry stores them."""

    def __init__(self, sizes: Sequence[int], parameters: np.ndarray):
        self.sizes = tuple(sizes)
        self.parameters = parameters
        self.layers = self._as_layers(parameters)

    @classmethod
    def of_layers(cls, layers: Sequence[tuple[Sequence, Sequence]]) -> "Network":
        """A network from pairs of a weight matrix, inputs by outputs, and a bias."""
        sizes = [len(layers[0][0]), *(len(bias) for _, bias in layers)]
        return cls(
            sizes,
            np.concatenate(
                [np.ravel(part) for layer in layers for part in layer]
            ).astype(float),
        )

    @classmethod
    def random(cls, sizes: Sequence[int], chance: np.random.Generator) -> "Network":
        """An untrained network."""
        return cls.of_layers(
            [
                (chance.normal(0, m**-0.5, (m, n)), np.zeros(n))
                for m, n in pairwise(sizes)
            ]
        )

    def _as_layers(self, vector: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Views of the parameters, or of a vector laid out like them, as weights and biases."""
        rest, found = vector, []
        for m, n in pairwise(self.sizes):
            found.append((rest[: m * n].reshape(m, n), rest[m * n : m * n + n]))
            rest = rest[m * n + n :]
        return found

    def trace(self, inputs: np.ndarray) -> list[np.ndarray]:
        """The inputs and the output of every layer."""
        values = [inputs.astype(self.parameters.dtype, copy=False)]
        for depth, (weights, bias) in enumerate(self.layers, 2):
            output = values[-1] @ weights + bias
            values.append(
                output
                if depth == len(self.sizes)
                else np.maximum(output, 0, out=output)
            )
        return values

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return self.trace(inputs)[-1]

    def applied_to(self, inputs: Column) -> Column:
        """The output for an array column, as an expression that needs no Python worker. It suits small networks."""

        def layer(values: Column, units: Column) -> Column:
            def output(unit: Column) -> Column:
                terms = zip_with(
                    values, unit["weights"], lambda value, weight: value * weight
                )
                total = aggregate(
                    terms, unit["bias"], lambda so_far, term: so_far + term
                )
                return greatest(total, unit["floor"])

            return transform(units, output)

        floors = [*[0.0] * (len(self.layers) - 1), None]
        layers = [
            [
                {"weights": own, "bias": offset, "floor": floor}
                for own, offset in zip(weights.T.tolist(), bias.tolist())
            ]
            for (weights, bias), floor in zip(self.layers, floors)
        ]
        shape = (
            "array<array<struct<weights: array<double>, bias: double, floor: double>>>"
        )
        return aggregate(
            from_json(lit(json.dumps(layers)), shape),
            inputs.cast("array<double>"),
            layer,
        )

    def stored_layers(self) -> list[dict]:
        """The layers in the form of the model tables."""
        return [
            {"weights": weights.tolist(), "bias": bias.tolist()}
            for weights, bias in self.layers
        ]

    def slopes(
        self, trace: list[np.ndarray], output_slope: np.ndarray
    ) -> list[np.ndarray]:
        """A loss's slope at the inputs, and at every layer's output before its rectifier."""
        found = [output_slope.astype(self.parameters.dtype, copy=False)]
        for depth, (weights, _) in reversed(list(enumerate(self.layers))):
            slope = found[0] @ weights.T
            found.insert(0, slope * (trace[depth] > 0) if depth else slope)
        return found

    def backward(
        self, trace: list[np.ndarray], output_slope: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """A loss's gradient for the parameters and its slope at the inputs."""
        slopes = self.slopes(trace, output_slope)
        gradient = np.empty_like(self.parameters)
        for inputs, slope, (weights, bias) in zip(
            trace, slopes[1:], self._as_layers(gradient)
        ):
            weights[:], bias[:] = inputs.T @ slope, slope.sum(axis=0)
        return gradient, slopes[0]

    def steepness_penalty(
        self, inputs: np.ndarray, target: float
    ) -> tuple[float, np.ndarray]:
        """The mean squared gap between a critic's steepness and ``target``, and its gradient."""
        trace = self.trace(inputs)
        slopes = self.slopes(trace, np.ones((len(inputs), 1)))
        steepness = np.sqrt(np.square(slopes[0]).sum(axis=1, keepdims=True) + 1e-12)
        change = slopes[0] * (2 * (steepness - target) / steepness / len(inputs))
        gradient = np.zeros_like(self.parameters)
        for depth, ((weights, _), (weight_gradient, _)) in enumerate(
            zip(self.layers, self._as_layers(gradient)), 1
        ):
            weight_gradient[:] = change.T @ slopes[depth]
            change = (change @ weights) * (trace[depth] > 0)
        return float(np.square(steepness - target).mean()), gradient


class Learner(Network):
    """A network with the state of its Adam optimiser (Kingma and Ba, 2015), in one single-precision vector."""

    def __init__(
        self, sizes: Sequence[int], state: np.ndarray, rate: float, inertia: float
    ):
        self.state = state.astype(np.float32)
        self.rate = rate
        self.inertia = inertia
        super().__init__(sizes, self.state[1:].reshape(3, -1)[0])

    @classmethod
    def starting_at(
        cls, network: Network, rate: float, inertia: float = 0.9
    ) -> "Learner":
        """A learner that has taken no step yet."""
        state = np.concatenate(
            [[0], network.parameters, np.zeros(2 * len(network.parameters))]
        )
        return cls(network.sizes, state, rate, inertia)

    def at(self, state: np.ndarray) -> "Learner":
        """An independent learner of the same shape."""
        return Learner(self.sizes, state, self.rate, self.inertia)

    def descend(self, gradient: np.ndarray) -> None:
        """Take one step against the gradient."""
        parameters, mean, square = self.state[1:].reshape(3, -1)
        self.state[0] = steps = float(self.state[0]) + 1
        # Without this floor a silent unit's averages would fade into subnormal numbers, which are very slow.
        gradient = gradient + 1e-12
        mean += (1 - self.inertia) * (gradient - mean)
        square += 0.001 * (gradient * gradient - square)
        rate = self.rate * (1 - 0.999**steps) ** 0.5 / (1 - self.inertia**steps)
        parameters -= rate * mean / (np.sqrt(square) + 1e-8)

    def network(self) -> Network:
        """What has been learned, in double precision, as the registry stores it."""
        return Network(self.sizes, self.parameters.astype(float))


ShardTrainer = Callable[[list[Learner], Arrays, np.random.Generator], Sequence[float]]
EpochResults = Iterator[tuple[list[Network], list[float]]]


def train_by_averaging(
    shards: DataFrame,
    learners: list[Learner],
    lesson: ShardTrainer,
    epochs: int,
    seed: int,
) -> EpochResults:
    """Yield the networks and their mean losses after every epoch; without rows there are no epochs.

    In an epoch each whole one of the ``shards``, whose rows have an integer ``id``, gives ``lesson`` to its
    own copy of the learners. The copies are then averaged, weighted by rows (McMahan et al., 2017).
    """
    passes = ShardAggregator(shards)
    for epoch in range(0 if shards.isEmpty() else epochs):

        def teach(
            shard: Arrays, start: list[Learner] = learners, number: int = epoch
        ) -> np.ndarray:
            pupils = [learner.at(learner.state) for learner in start]
            losses = lesson(
                pupils,
                shard,
                np.random.default_rng([seed, number, abs(int(shard["id"][0]))]),
            )
            return len(shard["id"]) * np.concatenate(
                [[1], *(pupil.state for pupil in pupils), losses]
            )

        total = passes.of(teach)
        *states, losses = np.split(
            total[1:] / total[0],
            np.cumsum([len(learner.state) for learner in learners]),
        )
        learners = [learner.at(state) for learner, state in zip(learners, states)]
        yield [learner.network() for learner in learners], losses.tolist()


def minibatches(
    rows: np.ndarray, size: int, steps: int, chance: np.random.Generator
) -> np.ndarray:
    """``steps`` batches of row numbers, which go through all of ``rows`` in random order again and again."""
    laps = [chance.permutation(rows) for _ in range(steps * size // len(rows) + 1)]
    return np.concatenate(laps)[: steps * size].reshape(steps, size)
