"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The context word embeddings are linearly projected to a predicted vector. Its dot product with a
target's embedding is added to that target's unigram log-probability. The softmax is factored into
the class and the word within that class, so exact normalisation needs only two small matrix products.
"""

from collections.abc import Iterator

import numpy as np

from callyield.llm.logistic import sigmoid

CLASS_SIZE = 64
_BATCH = 2048
_CLASS_NOISE_SAMPLES = 8
_NOISE_TABLE_SIZE = 4096
_LEARNING_RATE, _DAMPING = 0.1, 20.0


def build_context_windows(
    ids: np.ndarray, offsets: np.ndarray, context: int, start_id: int
) -> np.ndarray:
    """Return the preceding `context` ids for each token of the texts that start at `offsets`."""
    contexts = np.full((len(ids), context), start_id)
    previous_column = ids
    for lag in range(context):
        contexts[1:, lag] = previous_column[:-1]
        contexts[offsets[:-1], lag] = start_id
        previous_column = contexts[:, lag]
    return contexts


def _batch_slices(n_rows: int) -> Iterator[slice]:
    return (slice(start, start + _BATCH) for start in range(0, n_rows, _BATCH))


def _sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.array(
        [np.bincount(row_indices, column, n_rows) for column in values.T], np.float32
    ).T


def _log_ratio(
    predicted: np.ndarray,
    vectors: np.ndarray,
    unigram_probs: np.ndarray,
    targets: np.ndarray | int,
) -> np.ndarray:
    """Return the log ratio of each target's normalised probability to its unigram probability."""
    # Clipping is part of the model. It keeps every exponential within the float32 range.
    logits = np.clip(predicted @ vectors.T, -30, 30)
    return logits[np.arange(len(logits)), targets] - np.log(
        np.exp(logits, out=logits) @ unigram_probs
    )


class LogBilinear:
    """A log-bilinear model over word ids with the given unigram `counts`.

    The weights are a single matrix with one row for each context word, the start-of-text token,
    each target word and class, and each input of the linear projection.
    """

    def __init__(self, counts: np.ndarray, context: int, dimensions: int):
        n_classes = -(-len(counts) // CLASS_SIZE)
        n_words = n_classes * CLASS_SIZE
        counts_by_class = np.pad(counts, (0, n_words - len(counts))).reshape(
            n_classes, CLASS_SIZE
        )
        self.context, self.start_id = context, n_words
        self._class_shares = (
            counts_by_class.sum(axis=1) / counts_by_class.sum()
        ).astype(np.float32)
        self._word_shares = (
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        quantiles = (np.arange(n_classes * _NOISE_TABLE_SIZE) + 0.5) / _NOISE_TABLE_SIZE
        noise_table = self._word_shares.cumsum(dtype=float).searchsorted(quantiles)
        self._noise_words = noise_table.astype(np.int32).reshape(n_classes, -1)
        self._bounds = np.cumsum(
            [n_words + 1, n_words, n_classes, context * dimensions]
        )
        self._dimensions = dimensions

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        return np.split(weights, self._bounds[:-1])

    def initial_weights(self) -> np.ndarray:
        """Return initial weights that make the model exactly equal to the unigram model."""
        shape = self._bounds[-1], self._dimensions
        weights = 0.15 * np.random.default_rng(0).standard_normal(shape, np.float32)
        weights[self._bounds[0] : self._bounds[2]] = 0
        return weights

    def _gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        ids: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Compute the NCE gradient for distinguishing each true class and word from unigram noise.

        Noise classes are shared across the batch, and one noise word is sampled per token.
        """
        input_vectors, word_vectors, class_vectors, projection = self._parts(weights)
        context_vectors = input_vectors.take(contexts, axis=0).reshape(len(ids), -1)
        predicted = context_vectors @ projection
        classes = ids // CLASS_SIZE
        noise_log_odds = np.float32(np.log(_CLASS_NOISE_SAMPLES))

        quantiles = (
            np.arange(_CLASS_NOISE_SAMPLES) + rng.random()
        ) / _CLASS_NOISE_SAMPLES
        noise_classes = self._class_shares[:-1].cumsum().searchsorted(quantiles)
        grad_noise_logits = -sigmoid(
            predicted @ class_vectors[noise_classes].T - noise_log_odds
        )
        grad_predicted = grad_noise_logits @ class_vectors[noise_classes]
        row_indices = [self._bounds[1] + noise_classes]
        row_grads = [grad_noise_logits.T @ predicted]

        noise_words = self._noise_words[
            classes, rng.integers(_NOISE_TABLE_SIZE, size=len(ids))
        ]
        for target_rows, label, log_odds in (
            (self._bounds[1] + classes, 1, noise_log_odds),
            (self._bounds[0] + ids, 1, 0),
            (self._bounds[0] + noise_words, 0, 0),
        ):
            vectors = weights.take(target_rows, axis=0)
            grad_logits = (
                label - sigmoid(np.einsum("ij,ij->i", predicted, vectors) - log_odds)
            )[:, None]
            grad_predicted += grad_logits * vectors
            row_indices.append(target_rows)
            row_grads.append(grad_logits * predicted)

        row_indices.append(contexts.ravel())
        row_grads.append(
            (grad_predicted @ projection.T).reshape(-1, word_vectors.shape[1])
        )
        gradient = _sum_by_row(
            np.concatenate(row_indices), np.concatenate(row_grads), len(weights)
        )
        gradient[self._bounds[2] :] = context_vectors.T @ grad_predicted
        return gradient

    def train(
        self,
        weights: np.ndarray,
        examples: Iterator[tuple[np.ndarray, np.ndarray]],
        seed: int,
    ) -> tuple[np.ndarray, int]:
        """Run one Adagrad pass over (contexts, ids) and return the new weights and the token count."""
        weights, grad_sq_sum = weights.copy(), np.full_like(weights, _DAMPING)
        rng, n_tokens = np.random.default_rng(seed), 0
        for contexts, ids in examples:
            order = rng.permutation(len(ids))
            for batch in _batch_slices(len(ids)):
                indices = order[batch]
                gradient = self._gradient(weights, contexts[indices], ids[indices], rng)
                grad_sq_sum += gradient**2
                weights += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
            n_tokens += len(ids)
        return weights, n_tokens

    def log_gains(
        self, weights: np.ndarray, contexts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return ln(normalised probability / unigram probability) for each token."""
        input_vectors, word_vectors, class_vectors, projection = self._parts(weights)
        classes, word_offsets = np.divmod(ids, CLASS_SIZE)
        order = classes.astype(np.min_scalar_type(len(class_vectors))).argsort(
            kind="stable"
        )
        gains = np.empty(len(ids))
        for class_id, token_indices in enumerate(
            np.split(order, np.bincount(classes).cumsum()[:-1])
        ):
            member_vectors = word_vectors[
                class_id * CLASS_SIZE : (class_id + 1) * CLASS_SIZE
            ]
            for indices in (
                token_indices[batch] for batch in _batch_slices(len(token_indices))
            ):
                context_vectors = input_vectors.take(contexts[indices], axis=0).reshape(
                    len(indices), -1
                )
                predicted = context_vectors @ projection
                class_gain = _log_ratio(
                    predicted, class_vectors, self._class_shares, class_id
                )
                word_gain = _log_ratio(
                    predicted,
                    member_vectors,
                    self._word_shares[class_id],
                    word_offsets[indices],
                )
                gains[indices] = class_gain + word_gain
        return gains
