"""Small models that are fitted on a bounded sample and then applied inside tasks."""

from dataclasses import dataclass, replace

import numpy as np

NEWTON_STEPS = 30
STEP_TOLERANCE = 1e-4
ADAM_DECAYS = (0.9, 0.999)
TEMPERATURES = np.geomspace(0.1, 10, 201)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """The summed cross-entropy."""
    return float(np.sum(np.logaddexp(0, logits) - targets * logits, dtype=np.float64))


@dataclass(frozen=True)
class SparseMatrix:
    """A matrix as the row, column and value of each cell that is not zero."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, matrix: "np.ndarray | SparseMatrix") -> "SparseMatrix":
        """The sparse form of any matrix."""
        if isinstance(matrix, cls):
            return matrix
        cells = np.nonzero(matrix)
        return cls(*cells, matrix[cells], matrix.shape)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, factors: np.ndarray) -> np.ndarray:
        """The sum of all rows, each times its factor."""
        return np.bincount(
            self.columns, self.values * factors[self.rows], self.shape[1]
        )

    def select(self, rows: np.ndarray, columns: np.ndarray) -> "SparseMatrix":
        """The rows and columns that two masks choose."""
        kept = rows[self.rows] & columns[self.columns]
        cells = (np.cumsum(rows) - 1)[self.rows[kept]], (np.cumsum(columns) - 1)[
            self.columns[kept]
        ]
        return SparseMatrix(
            *cells, self.values[kept], (int(rows.sum()), int(columns.sum()))
        )

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        """The matrix with one more column."""
        height, width = self.shape
        cells = np.append(self.rows, np.arange(height)), np.append(
            self.columns, np.full(height, width)
        )
        return SparseMatrix(*cells, np.append(self.values, values), (height, width + 1))


def _solve_newton_step(
    inputs: SparseMatrix, curvature: np.ndarray, gradient: np.ndarray, ridge: float
) -> np.ndarray:
    """The Hessian's inverse times the gradient, by conjugate gradients, which need no matrix of all pairs of inputs."""
    diagonal = replace(inputs, values=inputs.values**2).column_sums(curvature) + ridge
    step = np.zeros(len(gradient))
    residual = gradient
    direction = gradient / diagonal
    error = first_error = residual @ direction
    while error > STEP_TOLERANCE**2 * first_error:
        change = (
            inputs.column_sums(curvature * (inputs @ direction)) + ridge * direction
        )
        length = error / (direction @ change)
        step = step + length * direction
        residual = residual - length * change
        error, before = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / before * direction
    return step


def fit_logistic(inputs: SparseMatrix, labels: np.ndarray, ridge: float) -> np.ndarray:
    """The weights of a logistic regression with a ridge penalty, by Newton steps that are halved until they help."""

    def loss(weights: np.ndarray) -> float:
        return log_loss(inputs @ weights, labels) + ridge / 2 * weights @ weights

    weights = np.zeros(inputs.shape[1])
    for _ in range(NEWTON_STEPS):
        before = loss(weights)
        chances = sigmoid(inputs @ weights)
        gradient = inputs.column_sums(chances - labels) + ridge * weights
        step = _solve_newton_step(inputs, chances * (1 - chances), gradient, ridge)
        while loss(weights - step) > before:
            step /= 2
        weights -= step
        if before - loss(weights) <= 1e-4 * before:
            break
    return weights


@dataclass(frozen=True)
class TwoLayerNetwork:
    """Standardised inputs, one hidden layer of tanh units, and a logit that is divided by a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        hidden_units: int,
        steps: int,
        weight_decay: float,
        seed: int,
    ) -> "TwoLayerNetwork":
        """Minimise cross-entropy with Adam on random batches. Without rows, every probability is 0.5."""
        random = np.random.default_rng(seed)
        width = inputs.shape[1]
        first = random.normal(0, 0.5 / np.sqrt(width), (width, hidden_units))
        parameters = first, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)
        if not len(inputs):
            return cls(np.zeros(width), np.ones(width), parameters)
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, parameters)
        moments = [
            (np.zeros_like(values), np.zeros_like(values)) for values in parameters
        ]
        for step in range(steps):
            batch = random.integers(len(inputs), size=128)
            rate = 0.005 * (1 - step / steps)
            gradients = network.gradients(inputs[batch], labels[batch])
            for values, gradient, (mean, square) in zip(parameters, gradients, moments):
                gradient = gradient + weight_decay * values
                mean += (1 - ADAM_DECAYS[0]) * (gradient - mean)
                square += (1 - ADAM_DECAYS[1]) * (gradient**2 - square)
                seen, seen_squared = (1 - decay ** (step + 1) for decay in ADAM_DECAYS)
                values -= rate * (mean / seen) / (np.sqrt(square / seen_squared) + 1e-8)
        return network

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        first, first_bias, second, second_bias = self.parameters
        standard = (inputs - self.centre) / self.scale
        hidden = np.tanh(standard @ first + first_bias)
        return standard, hidden, hidden @ second + second_bias

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """The outputs before the temperature is applied."""
        return self._forward(inputs)[2]

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The gradient of the mean cross-entropy for each of the parameters."""
        standard, hidden, logits = self._forward(inputs)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.parameters[2]) * (1 - hidden**2)
        return (
            standard.T @ hidden_errors,
            hidden_errors.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        )

    def calibrated(self, inputs: np.ndarray, labels: np.ndarray) -> "TwoLayerNetwork":
        """The network with the temperature that suits rows it was not fitted to (Guo et al., 2017).

        Labels are softened by the rule of succession, or rows without an error would drive the temperature to 0.
        """
        if not len(labels):
            return self
        logits = self.logits(inputs)
        positives = labels.sum()
        targets = np.where(
            labels == 1,
            (positives + 1) / (positives + 2),
            1 / (len(labels) - positives + 2),
        )
        return replace(
            self,
            temperature=float(
                min(TEMPERATURES, key=lambda value: log_loss(logits / value, targets))
            ),
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """The calibrated chance of label 1."""
        return sigmoid(self.logits(inputs) / self.temperature)
