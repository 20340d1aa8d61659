"""Quality filtering: two fixed rules, followed by robust outlier detection per language and source.

Each text is mapped to a feature vector of transformed statistics. A minimum covariance determinant (MCD) estimate
models each cohort without being skewed by its low-quality texts, and outliers by Mahalanobis distance are rejected.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import text_rows, drop_rejected_rows
from tickloom.llm.robust import chi2_quantile, fit_mcd, shrink_estimates, with_distances
from tickloom.llm.words import (
    Words,
    distinct,
    sum_segments,
    rebatch_by_bytes,
    to_utf8_buffer,
)
from tickloom.session import store

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_lines", "n_capitals", "n_letters")

# Maps each feature expression to its noise floor, the standard deviation that is always tolerated. Log and arcsine
# square root transforms make sizes and proportions approximately normal.
COORDINATES = {
    "ln(n_words)": 0.75,
    "ln(word_chars / n_words)": 0.05,
    "ln(n_words / n_lines)": 0.5,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a dense integer code to each distinct ``(first, second)`` pair."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    codes = words.codes()
    starts = np.flatnonzero(words.remaining() >= 3)
    ngram_ids = words.owners()[starts]
    for offset in range(3):
        ngram_ids = _factorize_pairs(ngram_ids, codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(codes), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return sum_segments(is_covered, words.bounds)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = Words.of(lines).counts > 0
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    unique_line_keys = distinct(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        unique_line_keys >> 32, minlength=len(texts)
    )


def _compute_batch_statistics(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words, (data, offsets) = Words.of(batch["text"]), to_utf8_buffer(batch["text"])
        n_lines, n_dup_lines = _count_lines(batch["text"])
        n_symbols, n_uppercase, n_lowercase, n_non_ascii, n_continuation_bytes = (
            sum_segments(mask, offsets)
            for mask in (
                np.isin(np.arange(256), list(SYMBOLS))[data],
                (data >= ord("A")) & (data <= ord("Z")),
                (data >= ord("a")) & (data <= ord("z")),
                data >= 0xC0,
                data >> 6 == 2,
            )
        )
        statistics = {
            "n_words": words.counts,
            "word_chars": sum_segments(words.ends - words.starts, words.bounds)
            - n_continuation_bytes,
            "n_symbols": n_symbols,
            "n_dup_lines": n_dup_lines,
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_lines": n_lines,
            "n_capitals": n_uppercase,
            "n_letters": n_uppercase + n_lowercase + n_non_ascii,
        }
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != "text"}
            | statistics
        )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang``, ``source``, the ``STATISTICS`` and ``base_failed`` for each row.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS``, ``n_capitals`` counts A-Z, and
    ``n_letters`` counts ASCII letters plus all non-ASCII characters. A text fails the base rules if it has fewer than
    50 words, or if more than half of its words belong to repeated trigrams.
    """
    texts = text_rows(
        docs, lang=docs["lang"].cast("string"), source=docs["source"].cast("string")
    )
    schema = ", ".join(
        [texts.drop("text").schema.toDDL(), *(f"{name} BIGINT" for name in STATISTICS)]
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return texts.mapInArrow(_compute_batch_statistics, schema).withColumn(
        "base_failed", F.expr(failed_expr)
    )


def evaluate_quality(
    docs: DataFrame,
    support: float = 0.75,
    false_alarm_rate: float = 1e-6,
    prior_size: float = 2.0 * len(COORDINATES),
) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed``, ``kept``, ``distance`` and ``cohort`` for each row.

    A text is kept if it passes the base rules and its distance is at most the threshold that normally distributed data
    exceeds with probability ``false_alarm_rate``. Estimates are fitted on all texts that pass the base rules, treating
    the ``support`` fraction as inliers. Texts are deduplicated per cohort first, so duplicates cannot dominate the fit.

    Each (language, source) pair is a cohort with its own estimate, regardless of size. Cohort estimates are shrunk
    towards the language estimate, which is in turn shrunk towards the corpus estimate. Shrinkage is 50% at
    ``prior_size`` texts and decreases with more. Null is treated as an ordinary language or source value. Null and
    empty texts fail the base rules and have a null ``distance``. Texts in the same cohort with identical statistics,
    such as duplicate rows, get the same result.
    """
    point_expr = f"IF(base_failed, NULL, array({', '.join(COORDINATES)})) AS point"
    lineage_expr = "array('corpus', to_json(array(lang)), to_json(struct(lang, source))) AS lineage"
    features = store(compute_text_statistics(docs)).selectExpr(
        "*", point_expr, lineage_expr
    )

    valid_texts = features.filter("NOT base_failed")
    points = (
        valid_texts.selectExpr("explode(lineage) AS cohort", "text_hash", "point")
        .distinct()
        .drop("text_hash")
    )
    raw_estimates = fit_mcd(store(points), list(COORDINATES.values()), support)
    estimates = shrink_estimates(
        raw_estimates, valid_texts.select("lineage").distinct(), prior_size
    )

    with_cohort = features.withColumn("cohort", F.element_at("lineage", -1))
    threshold = chi2_quantile(1 - false_alarm_rate, len(COORDINATES))
    return with_distances(with_cohort, estimates, len(COORDINATES), "left").selectExpr(
        "doc_id",
        *BASE_STATISTICS,
        "base_failed",
        f"NOT base_failed AND squared_distance <= {threshold}D AS kept",
        "sqrt(squared_distance) AS distance",
        "cohort",
        *STATISTICS[len(BASE_STATISTICS) :],
        "text_hash",
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Drop the documents rejected by ``evaluate_quality``, preserving all input columns."""
    return drop_rejected_rows(docs, evaluate_quality(docs).filter("NOT kept"))
