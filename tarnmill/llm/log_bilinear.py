"""A log-bilinear model of the next symbol given the last two (Mnih and Hinton, 2007).

The model predicts a vector as a linear function of the context embeddings, and scores each symbol
by the dot product of its embedding with that prediction. Training uses noise-contrastive estimation
(NCE; Mnih and Teh, 2012), which avoids summing over all symbols. Scoring normalises exactly.
"""

from dataclasses import dataclass

import numpy as np

EMBEDDING_DIM = 16
NOISE_SAMPLES = 16
INIT_SCALE = 0.1

# AdaGrad hyperparameters. The initial accumulator value damps updates to rare symbols.
LEARNING_RATE = 0.2
INITIAL_ACCUMULATOR = 4.0

# Minibatch size as a fraction of the examples seen: small at first, larger later for throughput.
STEP_FRACTION = 1 / 128
SMALLEST_STEP, LARGEST_STEP = 256, 8192


@dataclass
class LogBilinear:
    """Model parameters and optimizer state.

    Attributes:
        prior: Each symbol's relative frequency. It is the noise distribution, and its logarithm is
            the symbol's bias, so an untrained model approximates the unigram model.
        weights: The context vectors, the target vectors and the two position matrices, stacked.
        squares: The sum of squared gradients for each weight.
        seen: The number of examples this replica has been trained on.
    """

    prior: np.ndarray
    weights: np.ndarray
    squares: np.ndarray
    seen: float = 0

    @classmethod
    def untrained(cls, prior: np.ndarray, seed: int) -> "LogBilinear":
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, INIT_SCALE, (2 * len(prior), EMBEDDING_DIM))
        weights = np.vstack(
            [vectors, np.eye(EMBEDDING_DIM), np.eye(EMBEDDING_DIM)]
        ).astype(np.float32)
        return cls(prior, weights, np.full_like(weights, INITIAL_ACCUMULATOR))

    def learn(self, examples: np.ndarray, rng: np.random.Generator) -> None:
        """Train for one pass over `examples`, whose rows hold two context symbols and a target."""
        examples = examples.take(rng.permutation(len(examples)), axis=0)
        noise_cdf = np.cumsum(self.prior)[:-1]
        while len(examples):
            batch_size = int(
                np.clip(self.seen * STEP_FRACTION, SMALLEST_STEP, LARGEST_STEP)
            )
            batch = examples[:batch_size]
            examples = examples[batch_size:]
            gradient = self.gradient(
                batch, np.searchsorted(noise_cdf, rng.random(NOISE_SAMPLES))
            )
            self.squares += gradient * gradient
            self.weights -= LEARNING_RATE * gradient / np.sqrt(self.squares)
            self.seen += len(batch)

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE loss, using the `noise` symbols as negative samples."""
        context_vectors, target_vectors, positions = self._parts(self.weights)
        contexts = context_vectors.take(examples[:, :2], axis=0).reshape(
            len(examples), -1
        )
        predicted = contexts @ positions
        positives = target_vectors.take(examples[:, 2], axis=0)
        negatives = target_vectors[noise]
        # Bias and noise probability cancel, leaving odds of exp(dot product) to len(noise).
        pos_error = (
            _share(np.einsum("ij,ij->i", predicted, positives), len(noise))[:, None] - 1
        )
        neg_error = _share(predicted @ negatives.T, len(noise))
        grad_predicted = pos_error * positives + neg_error @ negatives

        gradient = np.zeros_like(self.weights)
        grad_contexts, grad_targets, grad_positions = self._parts(gradient)
        grad_positions += contexts.T @ grad_predicted
        grad_inputs = (grad_predicted @ positions.T).reshape(-1, EMBEDDING_DIM)
        _scatter_add_rows(grad_contexts, examples[:, :2].ravel(), grad_inputs)
        _scatter_add_rows(grad_targets, examples[:, 2], pos_error * predicted)
        _scatter_add_rows(grad_targets, noise, neg_error.T @ predicted)
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Compute the log of the sum of all symbol scores for every context.

        A score is a product of one factor per context position, so the sums for all pairs of
        context symbols are a single matrix product.
        """
        context_vectors, target_vectors, positions = self._parts(
            self.weights.astype(np.float64)
        )
        prev2_factors, prev1_factors = (
            np.exp(context_vectors @ matrix @ target_vectors.T)
            for matrix in np.split(positions, 2)
        )
        prev2_factors *= self.prior
        return np.log(prev2_factors @ prev1_factors.T, dtype=np.float64).astype(
            np.float32
        )

    def log_probabilities(
        self, examples: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each example's target symbol."""
        context_vectors, target_vectors, positions = self._parts(self.weights)
        prev2, prev1, symbols = examples.T
        result = np.log(self.prior)[symbols] - log_normalisers[prev2, prev1]
        for start in range(0, len(examples), LARGEST_STEP):
            rows = examples[start : start + LARGEST_STEP]
            contexts = context_vectors.take(rows[:, :2], axis=0).reshape(len(rows), -1)
            target = target_vectors.take(rows[:, 2], axis=0)
            result[start : start + len(rows)] += np.einsum(
                "ij,ij->i", contexts @ positions, target
            )
        return result

    def _parts(self, stacked: np.ndarray) -> list[np.ndarray]:
        return np.split(stacked, [len(self.prior), 2 * len(self.prior)])


def _share(scores: np.ndarray, noise_samples: int) -> np.ndarray:
    odds = np.exp(np.minimum(scores, 50))
    return odds / (odds + noise_samples)


def _scatter_add_rows(totals: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows.astype(np.intp)[:, None] * EMBEDDING_DIM + np.arange(
        EMBEDDING_DIM
    )
    np.add.at(totals.reshape(-1), flat_indices.ravel(), values.ravel())
