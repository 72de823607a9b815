"""Score toxicity with a recurrent network over overlapping sliding windows of text.

A word's input vector is a weighted sum of its own embedding and those of its character n-grams and
prefixes, which generalise to unseen word forms. One toxic passage makes a document toxic, so a
document's score is the maximum over its windows. Training therefore needs only document-level labels:
it backpropagates through the highest-scoring window.
"""

import string
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitide.llm.arrays import (
    Words,
    bounded_slices,
    combine_hashes,
    hash_char_ngrams,
    code_points,
    hash_strings,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from lexitide.llm.documents import map_texts, text_or_empty
from lexitide.llm.recurrent import Adam, Network, sigmoid
from lexitide.sources.scratch import materialize

WINDOW, STRIDE = 32, 24
NGRAM_ORDERS = (4, 5)
MAX_PREFIX_LENGTH = 10
# Words and subword features each get this many hash buckets in the embedding table.
TABLE_ROWS = 1 << 18
_WORD_WEIGHT = np.float32(0.5)
_GRAM_WEIGHT = np.float32(0.25)
_WINDOWS_PER_BATCH = 1024
_CHARS_PER_BATCH = 1 << 16
_SIGNATURE_SIZE = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters. Only the sampled text is collected to the driver."""

    max_documents: int = 3000
    """Maximum number of sampled documents per label."""
    max_bytes: int = 8 << 20
    """Maximum bytes of sampled text per label; texts are never truncated."""
    false_alarms: float = 0.01
    """Expected fraction of non-toxic texts mislabelled as 1; must be greater than 0."""
    steps: int = 160
    documents_per_step: int = 24
    n_inputs: int = 8
    n_hidden: int = 8
    rate: float = 0.04
    embedding_rate: float = 0.2
    seed: int = 0


class ToxicityModel(NamedTuple):
    embeddings: np.ndarray
    network: Network


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample, selected by text hash, of the documents with ``(doc_id, toxic)`` labels.

    Rows with a null id, no words, or a label other than 0 or 1 are skipped. Duplicate texts count once, as toxic
    if any copy is. Unless both classes remain, training is skipped and the model predicts 0.5.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2 * TABLE_ROWS, config.n_inputs), np.float32)
    model = ToxicityModel(
        embeddings, Network.random(config.n_inputs, config.n_hidden, rng)
    )
    texts, sample_labels = _sample_training_data(docs, labels, config)
    if len(set(sample_labels)) == 2:
        _train(model, _Reading.of(texts), sample_labels, config, rng)
    else:
        model.network.output[:] = 0
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, n_windows, worst_word)`` for every row, in one pass without a shuffle.

    ``score``, from 0 to 1, is that of the most toxic window, which starts at word index ``worst_word``; ties
    go to the first window. Null, empty or blank text has no windows and scores 0. Null and duplicate
    ids pass through. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings, *model.network)
    )
    return map_texts(
        docs,
        lambda: partial(
            _score,
            ToxicityModel(
                broadcast_weights.value[0], Network(*broadcast_weights.value[1:])
            ),
        ),
        "score double, n_windows long, worst_word long",
        slice_bytes=2 << 20,
    )


class _Reading(NamedTuple):
    """Tokenized texts, with a ragged array of embedding table row indices for each distinct word."""

    words: Words
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Reading":
        words = Words.split(texts).rewritten(
            lambda w: pc.utf8_lower(pc.replace_substring_regex(w, r"\pP+", ""))
        )
        word_lengths = pc.utf8_length(words.distinct).to_numpy()
        ngram_counts = sum(
            np.maximum(word_lengths + 3 - order, 0) for order in NGRAM_ORDERS
        )
        offsets = lengths_to_offsets(
            1 + ngram_counts + np.clip(word_lengths - 1, 0, MAX_PREFIX_LENGTH)
        )
        rows = np.empty(offsets[-1], np.int32)
        for batch in bounded_slices(word_lengths, _CHARS_PER_BATCH):
            batch_words = words.distinct[batch]
            write_positions = offsets[:-1][batch] + 1
            rows[write_positions - 1] = hash_strings(batch_words) % TABLE_ROWS
            for hashes, hash_offsets in [
                *hash_char_ngrams(batch_words, NGRAM_ORDERS),
                _hash_prefixes(batch_words),
            ]:
                rows[concat_ranges(write_positions, np.diff(hash_offsets))] = (
                    hashes & TABLE_ROWS - 1
                ) + TABLE_ROWS
                write_positions += np.diff(hash_offsets)
        return cls(words, rows, offsets)

    def codes_of(self, text_index: int) -> np.ndarray:
        return self.words.codes[
            self.words.offsets[text_index] : self.words.offsets[text_index + 1]
        ]

    def rows_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.offsets[codes + 1] - self.offsets[codes]
        return self.rows[
            concat_ranges(self.offsets[codes], lengths)
        ], lengths_to_offsets(lengths)

    def vectors(self, embeddings: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the input vector for each word code, followed by a row of zeros for padding."""
        vectors = np.zeros((len(codes) + 1, embeddings.shape[1]), np.float32)
        for batch in bounded_slices(
            self.offsets[codes + 1] - self.offsets[codes], _CHARS_PER_BATCH
        ):
            rows, offsets = self.rows_of(codes[batch])
            feature_vectors = embeddings.take(rows, axis=0)
            word_vectors = feature_vectors[offsets[:-1]]
            vectors[batch] = _WORD_WEIGHT * word_vectors + _GRAM_WEIGHT * (
                segment_sums(feature_vectors, offsets) - word_vectors
            )
        return vectors

    def windows(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' word codes as a ``[step, window]`` array padded with -1, and per-text window offsets."""
        starts = self.words.offsets[texts]
        ends = self.words.offsets[texts + 1]
        counts = (np.maximum(ends - starts - WINDOW, 0) + STRIDE - 1) // STRIDE + (
            ends > starts
        )
        text_indices = parent_indices(lengths_to_offsets(counts))
        positions = (
            starts[text_indices]
            + STRIDE * concat_ranges(np.zeros_like(counts), counts)
            + np.arange(WINDOW)[:, None]
        )
        return np.where(
            positions < ends[text_indices],
            self.words.codes.take(positions, mode="clip"),
            -1,
        ), lengths_to_offsets(counts)


def _hash_prefixes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's proper prefixes, up to ``MAX_PREFIX_LENGTH`` characters, into a ragged array."""
    codepoints, starts = code_points(words)
    counts = np.clip(np.diff(starts) - 1, 0, MAX_PREFIX_LENGTH)
    offsets = lengths_to_offsets(counts)
    prefix_hashes = np.empty(offsets[-1], np.uint64)
    hashes = np.ones(len(words), np.uint64)
    for length in range(MAX_PREFIX_LENGTH):
        active = np.flatnonzero(counts > length)
        prefix_hashes[offsets[active] + length] = hashes[active] = combine_hashes(
            hashes[active], codepoints[starts[active] + length]
        )
    return mix64(prefix_hashes), offsets


def _find_most_toxic_windows(
    network: Network, vectors: np.ndarray, windows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and logit of each text's highest-scoring window, skipping texts without windows."""
    logits = np.empty(windows.shape[1])
    for start in range(0, len(logits), _WINDOWS_PER_BATCH):
        batch = windows[:, start : start + _WINDOWS_PER_BATCH]
        logits[start : start + _WINDOWS_PER_BATCH] = network.logits(
            vectors.take(batch, axis=0), batch >= 0
        )
    top_indices = np.lexsort((-logits, parent_indices(offsets)))[
        offsets[:-1][np.diff(offsets) > 0]
    ]
    return top_indices, logits[top_indices]


def _score(model: ToxicityModel, texts: pa.Array) -> list:
    encoded = _Reading.of(texts)
    windows, offsets = encoded.windows(np.arange(len(texts)))
    vectors = encoded.vectors(model.embeddings, np.arange(len(encoded.words.distinct)))
    top_indices, logits = _find_most_toxic_windows(
        model.network, vectors, windows, offsets
    )
    scores = np.zeros(len(texts))
    window_starts = np.zeros(len(texts), np.int64)
    has_windows = np.diff(offsets) > 0
    scores[has_windows], window_starts[has_windows] = sigmoid(logits), STRIDE * (
        top_indices - offsets[:-1][has_windows]
    )
    return [scores, np.diff(offsets), pa.array(window_starts, mask=~has_windows)]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and labels by hash and size first, so that unsampled text is never shuffled or collected."""
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    text_sizes = texts.filter(F.btrim("text", F.lit(string.whitespace)) != "")
    text_sizes = text_sizes.select(
        "doc_id", "key", F.octet_length("text").alias("n")
    ).filter(F.col("n") <= config.max_bytes)
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    candidates = materialize(
        text_sizes.join(valid_labels, "doc_id")
        .groupBy("key", "n")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_by_key = {}
    for label in (0, 1):
        candidate_rows = (
            candidates.filter(F.col("toxic") == label)
            .orderBy("key")
            .head(config.max_documents)
        )
        cumulative_bytes = accumulate(row.n for row in candidate_rows)
        label_by_key |= {
            row.key: label
            for row, total in zip(candidate_rows, cumulative_bytes)
            if total <= config.max_bytes
        }
    keys = docs.sparkSession.createDataFrame(
        pa.table({"key": pa.array(list(label_by_key), pa.int64())})
    )
    sample = (
        texts.join(F.broadcast(keys), "key")
        .select("key", "text")
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    sample_labels = np.array([label_by_key[key] for key in sample["key"].to_pylist()])
    return sample["text"].combine_chunks().cast(pa.string()), sample_labels


def _train(
    model: ToxicityModel,
    encoded: _Reading,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    embeddings, network = model
    indices_by_class = [
        _drop_near_duplicates(encoded, np.flatnonzero(labels == label))
        for label in (0, 1)
    ]
    embeddings[:, 0] = _compute_initial_weights(encoded, indices_by_class)
    optimizer = Adam(network)
    for step in range(config.steps):
        batch = np.concatenate(
            [
                rng.choice(indices, config.documents_per_step // 2)
                for indices in indices_by_class
            ]
        )
        windows, offsets = encoded.windows(batch)
        codes, local_codes = np.unique(windows[windows >= 0], return_inverse=True)
        windows[windows >= 0] = local_codes
        vectors = encoded.vectors(embeddings, codes)
        top_windows = windows[
            :, _find_most_toxic_windows(network, vectors, windows, offsets)[0]
        ]
        weight_grads, input_grads = network.gradients(
            vectors[top_windows], top_windows >= 0, labels[batch], config.false_alarms
        )

        lr_scale = min(1, 2 * (1 - step / config.steps))
        optimizer.step(weight_grads, lr_scale * config.rate)
        # Plain SGD barely updates rare words' embeddings, which stops the network from memorising documents.
        rows, row_offsets = encoded.rows_of(codes[top_windows[top_windows >= 0]])
        feature_weights = np.where(rows < TABLE_ROWS, _WORD_WEIGHT, _GRAM_WEIGHT)
        embedding_grads = (
            feature_weights[:, None]
            * input_grads[top_windows >= 0][parent_indices(row_offsets)]
        )
        np.subtract.at(
            embeddings, rows, lr_scale * config.embedding_rate * embedding_grads
        )


def _drop_near_duplicates(encoded: _Reading, texts: np.ndarray) -> np.ndarray:
    """Drop texts whose bottom-k shingle hashes were mostly seen before; their rare words would look predictive."""
    seen_hashes, unique_indices = set(), []
    for text_index in texts:
        hashes = mix64(encoded.codes_of(text_index).astype(np.uint64) + 1)
        signature = set(
            np.unique(window_hashes(hashes, lengths_to_offsets([len(hashes)]), 4)[0])[
                :_SIGNATURE_SIZE
            ].tolist()
        )
        if 2 * len(signature & seen_hashes) <= _SIGNATURE_SIZE:
            unique_indices.append(text_index)
        seen_hashes |= signature
    return np.array(unique_indices)


def _compute_initial_weights(
    encoded: _Reading, indices_by_class: list[np.ndarray]
) -> np.ndarray:
    """Compute log-count ratios (Wang and Manning, 2012) for features significantly more common in toxic texts.

    With zero initialisation, a long text's highest-scoring window is arbitrary, so its label gives no useful signal.
    """
    counts = np.zeros((2, 2 * TABLE_ROWS), np.float32)
    for class_counts, indices in zip(counts, indices_by_class):
        for text_index in indices:
            class_counts[
                encoded.rows_of(np.unique(encoded.codes_of(text_index)))[0]
            ] += 1
    class_sizes = np.array([[len(indices)] for indices in indices_by_class])
    feature_shares = counts.sum(axis=1, keepdims=True) / counts.sum()
    # Expected counts scale with a class's text volume for rare features, and with its document count for common ones.
    expected_shares = max(
        feature_shares, class_sizes / class_sizes.sum(), key=lambda shares: shares[1, 0]
    )
    log_likelihood_ratio = (
        counts
        * np.log(
            np.maximum(counts, 1)
            / np.maximum(expected_shares * counts.sum(axis=0), 1e-9)
        )
    ).sum(axis=0)
    log_clean, log_toxic = np.log(counts / expected_shares + 1)
    return np.where(
        (log_likelihood_ratio > np.log(np.count_nonzero(counts[1])))
        & (log_toxic > log_clean + 1),
        log_toxic - log_clean,
        0,
    )
