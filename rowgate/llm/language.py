"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-gram counts of labelled texts within each partition, so only partial sums
are shuffled. For prediction, the log-probability matrix is broadcast and multiplied by the sparse
counts of each batch of texts. Case is ignored, and non-letters are treated as word separators.
"""

import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from rowgate.llm.text import (
    code_points,
    iter_text_chunks,
    count_by_key,
    map_code_points,
    sanitize_text,
)

UNDETERMINED = "und"

# Caps the matrix at 64 MB. Models with many languages get fewer buckets per language.
_MATRIX_CELLS = 1 << 24
_BUCKET_BITS = 18
_WINDOW_CHARACTERS = 1 << 19
_PREDICTION_SCHEMA = "struct<language: string, score: double, fit: double>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted naive Bayes model. ``log_probabilities`` has shape (languages, hash buckets)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_ngram: int = 4,
    smoothing: float = 0.05,
) -> LanguageModel:
    """Fit a model on all n-grams of 1 to ``max_ngram`` characters in the labelled texts.

    Rows with a null label or text are skipped. Duplicate rows are counted each time they occur.
    """
    labelled = docs.dropna(subset=[text, label]).select(
        col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    doc_counts = dict(sorted(labelled.groupBy("label").count().collect()))
    languages = list(doc_counts)
    bucket_bits = min(
        _BUCKET_BITS, (_MATRIX_CELLS // max(len(languages), 1)).bit_length() - 1
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) << bucket_bits, np.int64)
        for batch in batches:
            label_ids = pc.index_in(
                batch["label"], pa.array(languages, pa.string())
            ).to_numpy()
            for texts in iter_text_chunks(batch["text"]):
                for rows, buckets, counts in _count_ngrams(
                    texts, max_ngram, bucket_bits
                ):
                    np.add.at(
                        totals, (label_ids[rows] << bucket_bits) + buckets, counts
                    )
                label_ids = label_ids[len(texts) :]
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "grams": totals[nonzero_cells]})

    cell_counts = (
        labelled.mapInArrow(count_partition_ngrams, "cell long, grams long")
        .groupBy("cell")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    counts = np.full((len(languages), 1 << bucket_bits), float(smoothing))
    counts.flat[cell_counts["cell"].to_numpy()] += cell_counts["grams"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(
        languages, np.log(priors), np.log(counts, dtype=np.float32), max_ngram
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each full text's most likely language as ``lang_pred`` and its posterior as ``score``.

    The posterior is normalized over the model's languages, so it can be 1 even for an unseen
    language. Use ``lang_fit`` to detect this: it is the log-likelihood gain over a uniform
    baseline in bits per n-gram, and is negative for scripts not seen in training.

    Texts that are null or have no letters get ``und`` and zero scores, as do all texts if the model
    has no languages. Ties go to the language that sorts first. All rows, including duplicates, and
    all other columns are preserved.
    """
    prediction = _predict_language(docs.sparkSession, model, text)
    return docs.withColumns(
        {
            "lang_pred": prediction["language"],
            "score": prediction["score"],
            "lang_fit": prediction["fit"],
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
    min_fit: float = 0.0,
) -> DataFrame:
    """Return the rows classified as one of ``languages`` with at least ``min_score``, unchanged.

    ``languages`` defaults to all languages in the model. Rows are dropped if the text has no
    letters or its ``lang_fit`` is below ``min_fit``. A model with no languages cannot classify
    anything, so all rows are returned.
    """
    if not model.languages:
        return docs
    prediction = _predict_language(docs.sparkSession, model, text)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_confident = (prediction["score"] >= min_score) & (prediction["fit"] >= min_fit)
    return docs.filter(
        prediction["language"].isin(sorted(allowed_languages)) & is_confident
    )


def _predict_language(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(_PREDICTION_SCHEMA)
    log_probs_broadcast = spark.sparkContext.broadcast(model.log_probabilities)
    languages = model.languages
    log_priors = model.log_priors
    max_ngram = model.longest_gram

    def predict_chunk(texts: Sequence[str]) -> pa.Array:
        sums = _log_likelihoods(texts, log_probs_broadcast.value, max_ngram)
        log_joint = log_priors + sums[:, :-1]
        num_ngrams = sums[:, -1]
        label_ids = log_joint.argmax(axis=1)
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        predicted_languages = pc.if_else(
            has_letter, pa.array(languages).take(label_ids), UNDETERMINED
        )
        cross_entropy = (
            -sums[np.arange(len(texts)), label_ids] / num_ngrams.clip(min=1) / np.log(2)
        )
        fit = np.log2(log_probs_broadcast.value.shape[1]) - cross_entropy
        columns = [
            predicted_languages,
            posterior * has_letter,
            np.where(has_letter, fit, 0),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score", "fit"])

    @arrow_udf(_PREDICTION_SCHEMA)
    def best_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [predict_chunk(chunk) for chunk in iter_text_chunks(texts)]
        )

    return best_language(sanitize_text(text))


def _log_likelihoods(
    texts: Sequence[str], log_probs: np.ndarray, max_ngram: int
) -> np.ndarray:
    """Compute log-likelihoods by multiplying the sparse n-gram counts by ``log_probs``.

    Returns one row per text, with one column per language and a final column for the n-gram count.
    """
    sums = np.zeros((len(texts), len(log_probs) + 1))
    bucket_bits = log_probs.shape[1].bit_length() - 1
    for rows, buckets, counts in _count_ngrams(texts, max_ngram, bucket_bits):
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        counts = counts.astype(np.float64)
        sums[rows[starts], -1] += np.add.reduceat(counts, starts)
        for label_id, weights in enumerate(log_probs):
            sums[rows[starts], label_id] += np.add.reduceat(
                weights.take(buckets) * counts, starts
            )
    return sums


def _count_ngrams(
    texts: Sequence[str], max_ngram: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text index, bucket, count) arrays for each character window, sorted by text index."""
    # Pad each text so that no n-gram contains letters from two texts.
    padding = " " * max_ngram
    codepoints, offsets = code_points([f" {text}{padding}" for text in texts])
    for start in range(0, len(codepoints), _WINDOW_CHARACTERS):
        window = codepoints[start : start + _WINDOW_CHARACTERS + max_ngram]
        letters = map_code_points(window, _normalize_letter, np.uint32)
        size = max(len(letters) - max_ngram, 0)
        row_prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint32) << bucket_bits,
            np.diff((offsets - start).clip(0, size)),
        )
        hashes, keys = np.ones(size, np.uint32), []
        is_letter = letters > 0
        # An n-gram cannot span words, but may include the separators before and after its word.
        is_valid = is_letter[:size]
        for position in range(max_ngram):
            if position == 1:
                is_valid = is_valid | is_letter[1 : size + 1]
            elif position > 1:
                is_valid = is_valid & is_letter[position - 1 : size + position - 1]
            hashes = (
                (hashes ^ (hashes >> 15)) + letters[position : size + position]
            ) * 0x9E3779B1
            keys.append((row_prefixes | (hashes >> (32 - bucket_bits)))[is_valid])
        cells, counts = count_by_key(np.concatenate(keys))
        cells = cells.astype(np.intp)
        yield cells >> bucket_bits, cells & ((1 << bucket_bits) - 1), counts


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
