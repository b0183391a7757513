"""A quality classifier for graded ratings: ordinal regression on hashed text features.

A single weight vector maps each text to a score, and ordered thresholds divide the scores into grades. Each text
gets an expected grade for ranking and the probability of meeting a minimum grade for filtering.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import map_rows, to_utf8_bytes, with_struct_fields
from tickloom.llm.ordinal import SparseRows, fit_cumulative_link
from tickloom.llm.words import tokenize_words
from tickloom.scaling.lookup import Lookup

ABUSIVE, JUNK, CLEAN = 0, 1, 2

# Word shapes map uppercase to A, lowercase and non-ASCII to a, and digits to 0. Other characters are unchanged.
_CHAR_SHAPE_TABLE = bytes(
    ord(
        "a"
        if byte > 0x7F or char.islower()
        else "A" if char.isupper() else "0" if char.isdigit() else char
    )
    for byte, char in enumerate(map(chr, range(256)))
)
_SPARSE_FIELDS = ["columns", "values"]
_STEM_BYTES = (4, 6, 8)
_SATURATION_RATE = 0.1
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class GradeModel:
    """Hashed feature weights, ``grades`` in ascending order, and the thresholds between consecutive grades."""

    weights: np.ndarray
    grades: list[float]
    thresholds: list[float]


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Derive ``grade`` (abusive, junk or clean) from the ``toxic`` and ``quality`` flags, or null if inconclusive."""
    toxic, quality = F.col("toxic"), F.col("quality")
    non_toxic_grade = F.when(quality == 0, JUNK).when(quality == 1, CLEAN)
    return labels.withColumn(
        "grade", F.when(toxic == 1, ABUSIVE).when(toxic == 0, non_toxic_grade)
    )


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    buckets: int = 1 << 20,
    penalty: float = 1e-5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> GradeModel:
    """Fit a model on the documents that have a numeric ``grade`` in ``ratings``.

    Training uses the full texts of at most ``max_examples`` ratings, sampled by id hash, so memory use is independent
    of corpus size. Ratings with a null id, a null grade or no matching document are ignored. Duplicates count once,
    and conflicting ratings are all used. With no usable ratings, the model has no grades and rejects nothing.
    """
    texts_df = docs.select(F.col(doc_id).alias("id"), to_utf8_bytes(text).alias("text"))
    labels_df = (
        ratings.select(F.col(doc_id).alias("id"), F.col("grade").cast("double"))
        .dropna()
        .distinct()
    )
    sample_order = [F.xxhash64("id"), "grade"]
    sample_lookup = Lookup(
        labels_df.join(texts_df, "id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    if not sample_lookup.count:
        return GradeModel(np.zeros(buckets), [], [])
    train_df = (
        sample_lookup.join(texts_df, ["id"])
        .groupBy("id", "grade")
        .agg(F.min("text").alias("text"))
    )
    features = map_rows(
        partial(_extract_features, buckets=buckets),
        "columns array<int>, values array<float>",
        F.col("text"),
    )
    matrix, labels = _collect_feature_matrix(
        with_struct_fields(train_df, features).drop("text").toArrow(), buckets
    )
    grades, levels = np.unique(labels, return_inverse=True)
    weights, thresholds = fit_cumulative_link(matrix, levels, penalty)
    return GradeModel(weights, grades.tolist(), thresholds.tolist())


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: float = CLEAN,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    A document is kept if ``tail_probability >= min_probability``. Null and blank texts get null predictions and are
    not kept. A model with no grades returns a null grade and probability, and keeps all non-blank texts. Texts are not
    truncated, duplicate rows get the same result, empty input gives empty output, and existing output columns are
    overwritten. Only the fixed-size weight vector is broadcast, and there is no shuffle.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_text(content: bytes) -> tuple[float | None]:
        indices, values = _extract_features(content, len(weights.value))
        return (float(weights.value[indices] @ values) if content.strip() else None,)

    one_or_null = F.when(F.col("score").isNotNull() & F.lit(bool(model.grades)), 1.0)
    tail_probs = [
        one_or_null,
        *(
            1 / (1 + F.exp(threshold - F.col("score")))
            for threshold in model.thresholds
        ),
    ]
    grade_deltas = np.diff(model.grades, prepend=0).tolist()
    tail_prob = next(
        (prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade),
        one_or_null * 0,
    )
    return with_struct_fields(
        docs, map_rows(score_text, "score double", to_utf8_bytes(text))
    ).withColumns(
        {
            "expected_grade": sum(
                (delta * prob for delta, prob in zip(grade_deltas, tail_probs)),
                one_or_null * 0,
            ),
            "tail_probability": tail_prob,
            "kept": F.coalesce(
                tail_prob >= min_probability, F.col("score").isNotNull()
            ),
        }
    )


def _collect_feature_matrix(
    examples: pa.Table, buckets: int
) -> tuple[SparseRows, np.ndarray]:
    """Return the feature matrix and grades in deterministic order. Gathering by row copies the entries only once."""
    order = pc.sort_indices(
        examples, [("id", "ascending"), ("grade", "ascending")]
    ).to_pylist()
    columns, values = (
        [list_array[row].values.to_numpy() for row in order]
        for list_array in examples.select(_SPARSE_FIELDS).columns
    )
    rows = np.repeat(
        np.arange(len(order), dtype=np.min_scalar_type(len(order))),
        list(map(len, columns)),
    )
    matrix = SparseRows(
        rows, np.concatenate(columns), np.concatenate(values), len(order), buckets
    )
    return matrix, examples["grade"].to_numpy()[order]


def _extract_features(text: bytes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return bucket indices and values for a text's word, stem and style features. The result is never empty."""
    words = tokenize_words(text)
    hashes, values = map(
        np.concatenate,
        zip(_extract_vocabulary_features(words), _extract_style_features(text, words)),
    )
    return (hashes % buckets).astype(np.int32), values.astype(np.float32)


def _extract_vocabulary_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash words and their prefixes (shared by inflected forms), weighted by saturating term frequency."""
    word_hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    prefixes = np.array(words, "S8").view("<u8")
    stem_hashes = (
        (prefixes & (1 << 8 * size) - 1) * _HASH_MULTIPLIER >> 32
        for size in _STEM_BYTES
    )
    hashes, counts = np.unique(
        np.concatenate([word_hashes, *stem_hashes]), return_counts=True
    )
    return hashes, np.sqrt(counts / (counts + _SATURATION_RATE * len(words)))


def _extract_style_features(
    text: bytes, words: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash word shapes and consecutive word repeats, weighted by the square root of their relative frequency."""
    char_shapes = np.frombuffer(b" " + text.translate(_CHAR_SHAPE_TABLE), np.uint8)
    counts = Counter(
        char_shapes[1:][char_shapes[1:] != char_shapes[:-1]].tobytes().split()
    )
    total = max(counts.total(), len(words), 1)
    counts[b"same word again"] = sum(map(eq, words, words[1:]))
    hashes = np.array([crc32(b"style " + name) for name in counts], np.uint64)
    return hashes, np.sqrt(np.fromiter(counts.values(), float) / total)
