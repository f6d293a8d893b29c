"""Score document quality with a small byte-level convolutional network.

Each text is split into overlapping chunks so that every convolution window fits within a chunk.
Each filter is max-pooled per chunk. The score is computed from the mean and maximum of the pooled
values across chunks, which capture how much of a text is low quality and how bad its worst part is.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quietshelf.llm import arrays
from quietshelf.llm.examples import SampleLimits, sample_examples
from quietshelf.llm.frames import limit_arrow_batch_size, text_bytes, working_tables

FILTERS = 16
FILTER_BYTES = 5
CHUNK_STRIDE = 128

# Narrow filters cannot detect repetition, so each byte carries a repeat flag. It is set if the byte
# ends a run of ``_REPEAT_BYTES`` that also ended at most ``_REPEAT_MAX_DISTANCE`` bytes earlier.
_REPEAT_BYTES = 4
_REPEAT_MAX_DISTANCE = 24
_PADDING = 512

_CHUNKS_PER_BATCH = 64
_BLOCK_BYTES = 1 << 18


def _encode_padded_texts(texts: list[bytes], chunk_counts: np.ndarray) -> np.ndarray:
    """Encode texts into one array, padding each to whole chunks plus one separator chunk."""
    starts = arrays.offsets(chunk_counts + 1) * CHUNK_STRIDE
    symbols = np.full(starts[-1], _PADDING, np.int16)
    for start, text in zip(starts, texts):
        symbols[start : start + len(text)] = np.frombuffer(text, np.uint8)
    is_repeat = np.zeros(len(symbols), bool)
    for distance in range(1, _REPEAT_MAX_DISTANCE + 1):
        matches = symbols[distance:] == symbols[:-distance]
        for _ in range(_REPEAT_BYTES - 1):
            matches = matches[1:] & matches[:-1]
        is_repeat[-len(matches) :] |= matches
    return np.minimum(symbols + is_repeat * np.int16(256), _PADDING)


class Chunks:
    """A batch of texts split into overlapping chunks; an empty text gets one padding chunk."""

    def __init__(self, texts: list[bytes]):
        lengths = np.array([max(len(text), 1) for text in texts])
        chunk_counts = -(-lengths // CHUNK_STRIDE)
        self.firsts = arrays.offsets(chunk_counts)[:-1]
        self.owner = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_indices = np.arange(len(self.owner))
        windows = sliding_window_view(
            _encode_padded_texts(texts, chunk_counts), CHUNK_STRIDE + FILTER_BYTES - 1
        )
        self.symbols = windows[(chunk_indices + self.owner) * CHUNK_STRIDE]
        remaining = (
            lengths[self.owner]
            - (chunk_indices - self.firsts[self.owner]) * CHUNK_STRIDE
        )
        self.share = (np.minimum(remaining, CHUNK_STRIDE) / lengths[self.owner])[
            :, None
        ]

    @cached_property
    def by_position(self) -> list[np.ndarray]:
        """The symbols in batches that fit the CPU cache, transposed to one row per position."""
        starts = range(0, len(self.symbols), _CHUNKS_PER_BATCH)
        return [
            self.symbols[k : k + _CHUNKS_PER_BATCH].T.astype(np.intp, order="C")
            for k in starts
        ]

    def summarise(self, pooled: np.ndarray) -> np.ndarray:
        """Concatenate the length-weighted means and the maxima of each text's pooled values."""
        means = np.add.reduceat(pooled * self.share, self.firsts)
        return np.hstack([means, np.maximum.reduceat(pooled, self.firsts)])


@dataclass
class ByteNetwork:
    """A CNN over one-hot bytes; ``filters[k, s]`` holds the weights of symbol s at offset k."""

    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random filters that predicts 0.5 for every text."""
        filters = rng.normal(0, 0.05, (FILTER_BYTES, _PADDING + 1, FILTERS)).astype(
            np.float32
        )
        return cls(filters, np.zeros(FILTERS), np.zeros(2 * FILTERS), np.zeros(1))

    def _convolve(self, symbols: np.ndarray) -> np.ndarray:
        responses = self.filters[0].take(symbols[:CHUNK_STRIDE], axis=0)
        for offset in range(1, FILTER_BYTES):
            responses += self.filters[offset].take(
                symbols[offset : offset + CHUNK_STRIDE], axis=0
            )
        return responses

    def _pooled(self, chunks: Chunks) -> np.ndarray:
        maxima = np.vstack(
            [self._convolve(batch).max(axis=0) for batch in chunks.by_position]
        )
        return np.maximum(maxima + self.filter_bias, 0)

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            ((features * self.output).sum(axis=1) + self.output_bias) / 2
        )

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks = Chunks(texts)
        return self._probability(chunks.summarise(self._pooled(chunks)))

    def gradient(self, texts: list[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Return the gradient of the mean cross-entropy loss as a ``ByteNetwork``."""
        chunks = Chunks(texts)
        argmax = np.vstack(
            [self._convolve(batch).argmax(axis=0) for batch in chunks.by_position]
        )
        offsets = np.arange(FILTER_BYTES)[:, None, None]
        channels = np.arange(FILTERS)
        inputs = chunks.symbols[np.arange(len(argmax))[:, None], argmax + offsets]
        pooled = np.maximum(
            self.filters[offsets, inputs, channels].sum(axis=0) + self.filter_bias, 0
        )
        features = chunks.summarise(pooled)
        grad_logits = (self._probability(features) - labels) / len(texts)

        max_mask = pooled == features[chunks.owner, FILTERS:]
        max_mask = (
            max_mask / np.add.reduceat(max_mask, chunks.firsts, dtype=int)[chunks.owner]
        )
        chunk_weights = (
            chunks.share * self.output[:FILTERS] + max_mask * self.output[FILTERS:]
        )
        grad_maxima = grad_logits[chunks.owner, None] * chunk_weights * (pooled > 0)
        grad_filters = np.zeros(self.filters.shape)
        np.add.at(grad_filters, (offsets, inputs, channels), grad_maxima)
        grad_output_bias = grad_logits.sum(keepdims=True)
        return ByteNetwork(
            grad_filters,
            grad_maxima.sum(axis=0),
            grad_logits @ features,
            grad_output_bias,
        )


def train(
    negatives: list[bytes],
    positives: list[bytes],
    steps: int = 500,
    samples_per_class: int = 8,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network with Adam on balanced batches of ``samples_per_class`` texts per class."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not negatives or not positives:
        network.output_bias += np.log((len(positives) + 1) / (len(negatives) + 1))
        return network

    moments = {name: (0.0, 0.0) for name in vars(network)}
    for step in range(1, steps + 1):
        texts = [
            examples[k]
            for examples in (negatives, positives)
            for k in rng.integers(len(examples), size=samples_per_class)
        ]
        learning_rate = 0.02 * min(1.0, 2 * (1 - step / steps))
        for name, grad in vars(
            network.gradient(texts, np.repeat([0, 1], samples_per_class))
        ).items():
            mean, mean_sq = moments[name]
            mean, mean_sq = moments[name] = (
                0.9 * mean + 0.1 * grad,
                0.99 * mean_sq + 0.01 * grad**2,
            )
            scale = np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6
            vars(network)[name] -= learning_rate * mean / (1 - 0.9**step) / scale
    return network


def fit(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ByteNetwork:
    """Train on a bounded sample of the documents that ``labels`` marks as good (1) or bad (0).

    Both classes are weighted equally. If either is missing, the model predicts the smoothed
    positive rate for every text, which is 0.5 when there are no examples at all.
    """
    with working_tables(docs.sparkSession):
        rows = sample_examples(docs, labels, limits).collect()
    return train(
        *(sorted(bytes(row.text) for row in rows if row.label == k) for k in (0, 1))
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``quality_score``, the probability that a document is high quality.

    Long texts are not truncated. A null text is scored as an empty one, a single padding chunk.
    The score depends only on the text, so duplicate rows get the same score.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        blocks = arrays.text_blocks(texts, _BLOCK_BYTES)
        return pa.array(
            np.concatenate([network.predict(texts[k].to_pylist()) for k in blocks])
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("quality_score", predict_quality(text_bytes()))
