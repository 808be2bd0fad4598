"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Training uses FTRL-proximal (McMahan et al., 2013). Per-coordinate learning rates let it learn rare
toxic terms from a few examples, and the L1 penalty keeps the model sparse and cheap to broadcast.
Features are binary and not normalized by text length, so surrounding words do not dilute a toxic
term. Hashes are 64-bit because shorter ones would cause collisions between toxic terms and
harmless phrases in long texts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from rowgate.llm.text import hash_ngrams, count_by_key, sanitize_text, iter_word_hashes

TOXICITY_THRESHOLD = 0.7

# Word offsets for each feature type: unigrams, bigrams, and bigrams that skip one word.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
_PREFILTER_BITS = 20
_SLICE_BITS = 4
# Pseudo-count that smooths each feature's toxic rate towards the overall rate.
_PRIOR_TEXTS = 10
# Prior log odds against a feature being informative about the label.
_PRIOR_UNCERTAINTY = 4

# The (features, label) pair for one text.
Example = tuple[np.ndarray, int]


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The L1 penalty grows by ``l1 * sqrt(len(examples))`` each epoch."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 5
    dropout: float = 0.5
    seed: int = 0

    def train(self, examples: Sequence[Example], num_features: int) -> np.ndarray:
        """Fit the model and return ``num_features`` weights followed by the bias."""
        scales = np.append(_log_count_ratios(examples, num_features), np.float32(1))
        z, n = np.zeros((2, num_features + 1), np.float32)
        rng = np.random.default_rng(self.seed)
        penalty = 0.0
        for _ in range(self.epochs):
            penalty += self.l1 * math.sqrt(len(examples))
            for features, label in examples:
                # Dropout keeps a feature from relying on those it usually co-occurs with.
                active = np.append(
                    features[rng.random(len(features)) >= self.dropout], num_features
                )
                values, old_n = scales[active], n[active]
                weights = self._weights(z[active], old_n, penalty)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[active] = new_n = old_n + gradient**2
                z[active] += (
                    gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        return self._weights(z, n, penalty) * scales

    def _weights(self, z: np.ndarray, n: np.ndarray, penalty: float) -> np.ndarray:
        return (z.clip(-penalty, penalty) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes, their nonzero weights, and the bias."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_per_class: int = 10_000,
    max_features: int = 25_000_000,
    config: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on the full texts whose ``key`` has a ``label`` of 0 or 1 in ``labels``.

    Online training is sequential, so it runs in a single task on a seeded sample. The sample is
    capped at ``max_per_class`` documents per label and ``max_features`` features in total, which
    also bounds the model size.

    Null ids, labels and texts are dropped. An id with conflicting labels is treated as toxic, an id
    with several texts uses the one that sorts first, and duplicate texts count once. With no
    training examples, the model scores everything 0.5.
    """
    valid_labels = (
        labels.select(col(key).alias("id"), col(label).cast("int").alias("label"))
        .filter(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", xxhash64(lit(config.seed), "id"))
    )
    clean_sample, toxic_sample = (
        valid_labels.filter(col("label") == value).orderBy("draw").limit(max_per_class)
        for value in (0, 1)
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = _distinct_examples(batches, max_features)
        hashes = _find_shared_hashes([features for features, _ in examples])
        examples = [
            (_lookup_indices(features, hashes), label) for features, label in examples
        ]
        weights = config.train(examples, len(hashes))
        nonzero = np.flatnonzero(weights[:-1])
        model = [
            [hashes[nonzero].tobytes()],
            [weights[nonzero].tobytes()],
            weights[-1:],
        ]
        yield pa.record_batch(model, ["hashes", "weights", "bias"])

    model_rows = (
        docs.select(col(key).alias("id"), make_valid_utf8(text).alias("text"))
        .dropna()
        .join(broadcast(clean_sample.union(toxic_sample)), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(1)
        .sortWithinPartitions(xxhash64(lit(config.seed), "text"), "label")
        .mapInArrow(train, "hashes binary, weights binary, bias float")
        .collect()
    )
    hashes, weights, bias = model_rows[0] if model_rows else (b"", b"", 0.0)
    return ToxicityModel(
        np.frombuffer(hashes, np.uint64), np.frombuffer(weights, np.float32), bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Set ``score`` to a value from 0 to 1 for each full text. Higher means more likely toxic.

    Null texts and texts without words are scored on the bias alone. All rows, including
    duplicates, and all other columns are preserved. No shuffle is needed.
    """
    return docs.withColumn("score", _predict_toxicity(docs.sparkSession, model, text))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_predict_toxicity(docs.sparkSession, model, text) < threshold)


def _predict_toxicity(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.hashes, model.weights))
    bias = model.bias

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        hashes, weights = broadcast_model.value
        # Nearly all features have zero weight, so prefilter by hash prefix to skip their lookups.
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        margins = []
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
        for features in map(_feature_hashes, iter_word_hashes(texts)):
            candidates, _ = count_by_key(
                features[prefilter[features >> (64 - _PREFILTER_BITS)]]
            )
            margins.append(
                bias
                + weights[_lookup_indices(candidates, hashes)].sum(dtype=np.float64)
            )
        return pa.array(_sigmoid(np.array(margins)))

    return toxicity(sanitize_text(text))


def _feature_hashes(words: np.ndarray) -> np.ndarray:
    return np.concatenate([hash_ngrams(words, offsets) for offsets in _NGRAM_OFFSETS])


def _distinct_examples(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> list[Example]:
    """Return deduplicated examples, skipping any that exceed the remaining feature ``capacity``."""
    # Unlike many small arrays, a single large buffer is released to the OS when the task ends.
    examples = {}
    buffer = np.empty(capacity, np.uint64)
    for batch in batches:
        for label, words in zip(
            batch["label"].to_pylist(), iter_word_hashes(batch["text"])
        ):
            hashes, _ = count_by_key(_feature_hashes(words))
            if (
                len(hashes) < capacity
                and (dedup_key := (hashes.sum(), label)) not in examples
            ):
                view = buffer[capacity - len(hashes) : capacity]
                view[:], examples[dedup_key], capacity = (
                    hashes,
                    (view, label),
                    capacity - len(hashes),
                )
    return list(examples.values())


def _find_shared_hashes(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the sorted hashes found in multiple sets, copying only one hash range at a time."""
    shared_hashes = [np.zeros(0, np.uint64)]
    for prefix in range(1 << _SLICE_BITS) if hash_sets else ():
        slices = [
            hash_set[hash_set >> (64 - _SLICE_BITS) == prefix] for hash_set in hash_sets
        ]
        hashes, counts = count_by_key(np.concatenate(slices))
        shared_hashes.append(hashes[counts > 1])
    return np.concatenate(shared_hashes)


def _lookup_indices(hashes: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return the indices of ``hashes`` in the sorted ``vocab``, skipping any that are missing."""
    indices = np.searchsorted(vocab, hashes).astype(np.int32)
    return (
        indices[vocab.take(indices, mode="clip") == hashes]
        if len(vocab)
        else indices[:0]
    )


def _log_count_ratios(examples: Sequence[Example], num_features: int) -> np.ndarray:
    """Compute feature scales from absolute log-count ratios (Wang and Manning, 2012).

    Scaling keeps the many neutral words in a long text from outweighing the few informative ones.
    Among millions of rare features, many correlate with a label by chance, so each ratio is
    weighted by the probability that the association is real.
    """
    counts = np.zeros((2, num_features), np.float32)
    for features, label in examples:
        counts[label, features] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    balanced = counts * (totals.sum() / totals)
    log_clean, log_toxic = np.log(balanced + _PRIOR_TEXTS)
    evidence = (
        counts * np.log(balanced.clip(min=1) / counts.sum(axis=0).clip(min=1))
    ).sum(axis=0)
    return np.abs(log_toxic - log_clean) * _sigmoid(evidence - _PRIOR_UNCERTAINTY)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
