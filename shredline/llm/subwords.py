"""A fastText-style bag-of-subwords text classifier in NumPy.

Each word and its character n-grams are hashed to rows of an embedding table. A text is represented
by the mean of those rows, and a linear softmax layer maps the mean to class probabilities
(Joulin et al., "Bag of Tricks for Efficient Text Classification", 2017). A misspelt word shares
n-grams with the correct spelling, so the two have similar vectors.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shredline.llm.adam import Adam
from shredline.llm.batches import (
    GOLDEN_GAMMA,
    iter_batch_bounds,
    concat_ranges,
    mix64,
    start_offsets,
)

NGRAM_LENGTHS = range(3, 7)

# Number of zero vectors averaged into every text, roughly the subword count of 200 words. Without
# padding, one spurious n-gram can decide a short text's prediction, and short texts dominate the gradients.
PADDING = 4000

_EDGE_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_HASH_CHUNK_BYTES = 1 << 15
_WORD_BATCH_SIZE = 1 << 14
_PASSES = 5
_ACTIVATED_ROWS_PER_PASS = 400
_MIN_ACTIVATION_SCORE = 1.4
_STEPS = 120
_LEARNING_RATE = 0.3


class Bags(NamedTuple):
    """Sparse representation of texts as bags of words, and of words as bags of subwords. No bag is empty.

    Attributes:
        words: Vocabulary ids of each text's distinct words, concatenated across texts.
        shares: Weight of each ``words`` entry: its count divided by the padded text's subword count.
        words_per_text: Number of ``words`` entries for each text.
        subwords: Embedding row indices of each word, concatenated across words.
        subwords_per_word: Number of ``subwords`` entries for each word.
    """

    words: np.ndarray
    shares: np.ndarray
    words_per_text: np.ndarray
    subwords: np.ndarray
    subwords_per_word: np.ndarray

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per embedding row) over the subwords of each text."""
        per_word = np.add.reduceat(
            values.take(self.subwords), start_offsets(self.subwords_per_word)
        )
        return np.add.reduceat(
            per_word.take(self.words) * self.shares, start_offsets(self.words_per_text)
        )

    def spread(self, per_text: np.ndarray, num_rows: int) -> np.ndarray:
        """Backpropagate per-text gradients to the embedding rows. This is the transpose of :meth:`mean`."""
        per_word = np.zeros(len(self.subwords_per_word), np.float32)
        per_row = np.zeros(num_rows, np.float32)
        np.add.at(
            per_word,
            self.words,
            np.repeat(per_text.astype(np.float32), self.words_per_text) * self.shares,
        )
        for word_slice, subwords in self._stretches():
            np.add.at(
                per_row,
                subwords,
                np.repeat(per_word[word_slice], self.subwords_per_word[word_slice]),
            )
        return per_row

    def columns(self, row_ids: np.ndarray) -> np.ndarray:
        """Return a dense (texts x ``row_ids``) matrix of embedding row weights. ``row_ids`` must be ascending."""
        is_selected = np.zeros(self.subwords.max() + 1, bool)
        is_selected[row_ids[row_ids < len(is_selected)]] = True
        matches = np.flatnonzero(is_selected[self.subwords])
        col_idx = np.searchsorted(row_ids, self.subwords[matches])
        word_idx = np.searchsorted(
            np.cumsum(self.subwords_per_word), matches, side="right"
        )
        matches_per_word = np.bincount(word_idx, minlength=len(self.subwords_per_word))
        offsets = start_offsets(matches_per_word)
        matrix = np.empty((len(self.words_per_text), len(row_ids)), np.float32)
        boundaries = np.cumsum(self.words_per_text)[:-1]
        for row, words, weights in zip(
            matrix, np.split(self.words, boundaries), np.split(self.shares, boundaries)
        ):
            counts = matches_per_word[words]
            row[:] = np.bincount(
                col_idx[concat_ranges(offsets[words], counts)],
                np.repeat(weights, counts),
                len(row_ids),
            )
        return matrix

    def _stretches(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Iterate over batches of words and their subwords to limit the size of temporary arrays."""
        batch_starts = range(0, len(self.subwords_per_word), _WORD_BATCH_SIZE)
        subwords = np.split(
            self.subwords, start_offsets(self.subwords_per_word)[batch_starts][1:]
        )
        return zip(
            (slice(start, start + _WORD_BATCH_SIZE) for start in batch_starts), subwords
        )


def build_bags(
    texts: pa.Array | pa.ChunkedArray, num_rows: int, padding: int = 0
) -> Bags:
    """Build bags by splitting on whitespace, lowercasing and stripping the punctuation around words.

    Each text is treated as having ``padding`` extra subwords with zero vectors.
    """
    chunks, vocab = [], pa.array([], texts.type)
    for start, end in iter_batch_bounds(texts):
        tokens = pc.utf8_split_whitespace(
            pa.chunked_array(texts[start:end]).combine_chunks().fill_null("")
        )
        encoded_tokens = pc.dictionary_encode(tokens.flatten())
        text_idx = pc.list_parent_indices(tokens).to_numpy().astype(np.int64)
        pairs, counts = np.unique(
            text_idx << 32 | encoded_tokens.indices.to_numpy(), return_counts=True
        )
        normalized = pc.utf8_trim(
            pc.utf8_lower(encoded_tokens.dictionary), _EDGE_PUNCTUATION
        )
        encoded_vocab = pc.dictionary_encode(pa.concat_arrays([vocab, normalized]))
        token_to_word, vocab = (
            encoded_vocab.indices.to_numpy()[len(vocab) :],
            encoded_vocab.dictionary,
        )
        chunks.append(
            (
                token_to_word[pairs & 0xFFFFFFFF],
                counts.astype(np.float32),
                np.bincount(pairs >> 32),
            )
        )

    words, weights, words_per_text = map(np.concatenate, zip(*chunks))
    chunks.clear()
    hashed = (
        _hash_subwords(vocab[start:end], num_rows)
        for start, end in iter_batch_bounds(vocab, _HASH_CHUNK_BYTES)
    )
    subwords, subwords_per_word = map(np.concatenate, zip(*hashed))
    totals = np.add.reduceat(
        subwords_per_word.astype(np.float32)[words] * weights,
        start_offsets(words_per_text),
    )
    weights /= np.repeat(totals + padding, words_per_text)
    return Bags(words, weights, words_per_text, subwords, subwords_per_word)


def _hash_subwords(words: pa.Array, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each space-padded word and its n-grams. Return the flattened row indices and the count per word."""
    lengths = pc.utf8_length(words).to_numpy() + 2
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), "  "
    )[0].as_py()
    codepoints = np.frombuffer(
        f" {joined} {' ' * NGRAM_LENGTHS.stop}".encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    position = concat_ranges(0 * lengths, lengths)
    starts = start_offsets(lengths)
    remaining = np.repeat(lengths, lengths) - position
    total = len(position)

    hashes = np.zeros((len(NGRAM_LENGTHS) + 1, total), np.uint64)
    hashes[-1, starts] = np.add.reduceat(
        mix64(codepoints[:total] | (position << 21).astype(np.uint64)), starts
    )
    rolling_hash = np.zeros(total, np.uint64)
    for length in range(1, NGRAM_LENGTHS.stop):
        rolling_hash = (
            rolling_hash + codepoints[length - 1 : length - 1 + total]
        ) * GOLDEN_GAMMA
        if length in NGRAM_LENGTHS:
            hashes[length - NGRAM_LENGTHS.start] = rolling_hash
    is_valid = np.column_stack(
        [*(remaining >= length for length in NGRAM_LENGTHS), position == 0]
    )
    row_ids = (hashes.T[is_valid] >> np.uint64(32)) * np.uint64(num_rows) >> np.uint64(
        32
    )
    return row_ids.astype(np.int32), 1 + sum(
        np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS
    )


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier trained on bags padded with :data:`PADDING`.

    Attributes:
        rows: Size of the hashed embedding table.
        used_rows: Indices of the non-zero rows.
        embeddings: Embedding vectors for ``used_rows``.
        output: Softmax layer weights, one column per class.
        bias: Softmax layer biases.
    """

    rows: int
    used_rows: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of class 1 for each text, without truncation.

        Averaging and the output layer are both linear, so the embedding table is projected first.
        """
        margins = np.zeros(self.rows, np.float32)
        margins[self.used_rows] = self.embeddings @ _logit_margin(self.output)
        means = [
            build_bags(texts[start:end], self.rows, PADDING).mean(margins)
            for start, end in iter_batch_bounds(texts)
        ]
        return _softmax(
            np.concatenate([np.empty(0), *means]) + _logit_margin(self.bias)
        )


def train(
    bags: Bags,
    labels: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    embedding_dim: int = 8,
    sparsity: float = 0.02,
    seed: int = 0,
) -> SubwordModel:
    """Jointly fit the embeddings and the softmax layer by gradient descent on the cross-entropy loss.

    A label may depend on one word in hundreds, so some of the many subwords always correlate with
    the labels by chance. A penalty on each vector's norm keeps those at zero. Its strength is
    ``sparsity`` times the square root of the number of texts, and it decays as the vector grows.
    Sparsity also makes training cheap: each pass activates the rows whose presence correlates with
    the errors of several texts, then optimizes only the active set.
    """
    output = np.random.default_rng(seed).normal(size=(embedding_dim, 2))
    log_prior = np.log(np.bincount(labels, weights, 2) + 0.5)
    model = SubwordModel(
        num_rows, np.empty(0, np.int64), np.empty((0, embedding_dim)), output, log_prior
    )
    feature_scale = float(
        np.median(np.minimum.reduceat(bags.shares, start_offsets(bags.words_per_text)))
    )
    presence = bags._replace(shares=np.float32(1))
    noise_scale = np.sqrt(presence.spread(weights, num_rows) + 2)
    errors = weights * (_softmax(_logit_margin(log_prior)) - labels)
    for _ in range(_PASSES):
        scores = np.abs(presence.spread(errors, num_rows)) / noise_scale
        candidates = np.flatnonzero(scores > _MIN_ACTIVATION_SCORE)
        active_rows = np.union1d(
            model.used_rows,
            candidates[np.argsort(-scores[candidates])[:_ACTIVATED_ROWS_PER_PASS]],
        )
        embeddings = np.zeros((len(active_rows), embedding_dim))
        embeddings[np.searchsorted(active_rows, model.used_rows)] = model.embeddings
        warm_start = replace(model, used_rows=active_rows, embeddings=embeddings)
        model, errors = _run_gradient_descent(
            warm_start,
            bags,
            labels,
            weights,
            feature_scale,
            sparsity * len(labels) ** 0.5,
        )
    return model


def _run_gradient_descent(
    model: SubwordModel,
    bags: Bags,
    labels: np.ndarray,
    weights: np.ndarray,
    feature_scale: float,
    penalty: float,
) -> tuple[SubwordModel, np.ndarray]:
    """Run full-batch gradient descent and return the updated model and each text's weighted error.

    Vectors are rescaled so that step sizes are relative to one subword in a text of typical length,
    and frequent subwords use a lower learning rate. The output layer's norm is held fixed, since
    increasing it would only bypass the penalty.
    """
    features = bags.columns(model.used_rows)
    features /= feature_scale
    damping = 1 + 5 * features.mean(axis=0)[:, None]
    embeddings = Adam(model.embeddings * feature_scale, axis=1)
    output = Adam(model.output)
    bias = Adam(model.bias)
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS, endpoint=False):
        output.value /= np.linalg.norm(_logit_margin(output.value))
        direction = _logit_margin(output.value)
        margins = np.einsum(
            "tr,r->t", features, (embeddings.value @ direction).astype(np.float32)
        )
        errors = weights * (_softmax(margins + _logit_margin(bias.value)) - labels)
        row_gradients = np.einsum("tr,t->r", features, errors.astype(np.float32))
        output.descend(
            np.outer(row_gradients @ embeddings.value, (-1, 1)), learning_rate / 10
        )
        bias.descend(errors.sum() * np.array((-1, 1)), learning_rate)
        step_size = embeddings.descend(
            np.outer(row_gradients, direction), learning_rate / damping
        )
        norms = np.linalg.norm(embeddings.value, axis=1, keepdims=True) + 1e-12
        embeddings.value *= np.maximum(
            1 - step_size * penalty / (1 + 2 * norms) / norms, 0
        )
    is_nonzero = embeddings.value.any(axis=1)
    vectors = embeddings.value[is_nonzero] / feature_scale
    return (
        SubwordModel(
            model.rows, model.used_rows[is_nonzero], vectors, output.value, bias.value
        ),
        errors,
    )


def _logit_margin(per_class: np.ndarray) -> np.ndarray:
    return per_class[..., 1] - per_class[..., 0]


def _softmax(margin: np.ndarray) -> np.ndarray:
    """Return the softmax probability of class 1 from the logit margin (class 1 minus class 0)."""
    return 0.5 + 0.5 * np.tanh(margin / 2)
