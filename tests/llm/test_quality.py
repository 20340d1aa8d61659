import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import collect_dicts, make_df
from tests.compare import run_sql
from tests.llm.texts import (
    corpus,
    make_document,
    edge_case_corpus,
    edge_case_rows,
    random_prose,
    random_words,
    canonicalize_rows,
    words_of,
)
from tickloom.llm import jobs
from tickloom.llm.quality import (
    BASE_STATISTICS,
    COORDINATES,
    evaluate_quality,
    compute_text_statistics,
)
from tickloom.llm.robust import chi2_quantile, fit_mcd
from tickloom.session import materialize

BASE_COLUMNS = ("doc_id", *BASE_STATISTICS, "base_failed")


def counted_plainly(row: dict) -> tuple:
    text = row["text"] or ""
    words = words_of(row["text"])
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        row["doc_id"],
        *counts,
        repeated_words,
        len(words) < 50 or 2 * repeated_words > len(words),
    )


def test_text_statistics_and_base_rule_boundaries(spark):
    rng = random.Random(1)
    vocab = [f"w{n}" for n in range(50)]
    texts = [
        " ".join(words)
        for words in (
            vocab[:49],
            vocab,
            vocab[:45] + vocab[:15],
            vocab[:44] + vocab[:15],
        )
    ]
    texts += [
        "".join(rng.choices(["a", "é|", " ", " ", "\n", "\r", "\u00a0"], k=n % 60))
        for n in range(300)
    ]
    actual = sorted(
        map(
            tuple,
            compute_text_statistics(corpus(spark, texts))
            .select(*BASE_COLUMNS)
            .collect(),
        )
    )
    assert actual == [
        counted_plainly(make_document(n, text)) for n, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[:4]] == [True, False, False, True]


def reference_robust_fit(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate center and covariance with full-sort MCD concentration steps, initialized from the medians and the mean."""
    noise = np.diag(np.square(list(COORDINATES.values())))
    fits = []
    q1, median, q3 = np.quantile(
        points, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
    )
    initial_covs = np.diag(np.square((q3 - q1) / 1.349)), 1.2965 * np.cov(
        points, rowvar=False, bias=True
    )
    for center, covariance in zip(
        (median, points.mean(axis=0)), (cov + noise for cov in initial_covs)
    ):
        for _ in range(20):
            nearest = points[
                np.argsort(mahalanobis_distances(points, center, covariance))
            ]
            weights = np.clip(0.75 * len(points) - np.arange(len(points)), 0, 1) / (
                0.75 * len(points)
            )
            center = weights @ nearest
            covariance = (
                1.2965 * (nearest - center).T * weights @ (nearest - center) + noise
            )
        fits.append((center, covariance))
    return min(fits, key=lambda fit: np.linalg.det(fit[1]))


def mahalanobis_distances(
    points: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        ((points - center) @ np.linalg.inv(covariance) * (points - center)).sum(axis=-1)
    )


@pytest.fixture(scope="module")
def found(full_spark, data_dir) -> dict[int, dict]:
    point_expr = f"IF(base_failed, NULL, array({', '.join(COORDINATES)})) AS point"
    return {
        row["doc_id"]: row
        for row in collect_dicts(
            jobs.quality_verdicts(full_spark, data_dir).selectExpr("*", point_expr)
        )
    }


def test_sample_verdicts_match_per_cohort_reference_fit(found, data_dir):
    rows = run_sql(
        "SELECT doc_id, text, lang, source FROM documents", data_dir
    ).to_pylist()
    rows = [
        row | found[row["doc_id"]]
        for row in rows
        if not found[row["doc_id"]]["base_failed"]
    ]
    cohort_points = defaultdict(dict)
    for row in rows:
        for depth in range(3):
            cohort_points[(row["lang"], row["source"])[:depth]][row["text"]] = row[
                "point"
            ]
    fits = {}
    for cohort in sorted(cohort_points, key=len):
        cohort_fit, weight = reference_robust_fit(
            np.array(list(cohort_points[cohort].values()))
        ), 1 / (1 + 256 / len(cohort_points[cohort]) ** 2)
        fits[cohort] = [
            weight * estimate + (1 - weight) * prior
            for estimate, prior in zip(cohort_fit, fits.get(cohort[:-1], cohort_fit))
        ]
    expected = np.array(
        [
            mahalanobis_distances(
                np.array(row["point"]), *fits[row["lang"], row["source"]]
            )
            for row in rows
        ]
    )
    assert (
        np.quantile(np.abs([row["distance"] for row in rows] / expected - 1), 0.9)
        < 0.05
    )
    assert [row["kept"] for row in rows] == (expected**2 <= 42.70).tolist()


def test_job_agrees_with_held_out_labels(found, data_dir):
    rows = run_sql(
        "FROM documents LEFT JOIN labels USING (doc_id)", data_dir
    ).to_pylist()
    assert [
        tuple(found[row["doc_id"]][name] for name in BASE_COLUMNS) for row in rows
    ] == list(map(counted_plainly, rows))
    labeled_verdicts = [
        (row["quality"], found[row["doc_id"]]["kept"])
        for row in rows
        if not found[row["doc_id"]]["base_failed"]
    ]
    assert np.mean([kept for quality, kept in labeled_verdicts if quality == 1]) > 0.99
    assert np.mean([kept for quality, kept in labeled_verdicts if quality == 0]) < 0.05


def test_chi_squared_quantiles_match_known_values():
    actual = [chi2_quantile(0.95, 1), chi2_quantile(0.975, 8), chi2_quantile(0.5, 2)]
    assert actual == pytest.approx([3.8415, 17.5345, 1.3863], abs=1e-4)


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(2)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    samples = {
        name: np.vstack(
            [
                rng.multivariate_normal(center, covariance, 4_000),
                rng.normal([6, -6], 0.3, (1_000, 2)),
            ]
        )
        for name, center in (("low", [0, 0]), ("high", [20, 30]))
    }
    rows = (
        {"cohort": name, "point": point}
        for name, points in samples.items()
        for point in points.tolist()
    )
    high_fit, low_fit = collect_dicts(
        fit_mcd(
            make_df(spark, "cohort STRING, point ARRAY<DOUBLE>", rows), [0.01, 0.01]
        ),
        "cohort",
    )
    assert high_fit["center"] + low_fit["center"] == pytest.approx(
        [20, 30, 0, 0], abs=0.1
    )

    inliers = samples["low"][:3_750]
    for _ in range(30):
        centered = samples["low"] - inliers.mean(axis=0)
        inliers = samples["low"][
            np.argsort(
                (centered @ np.linalg.inv(np.cov(inliers.T)) * centered).sum(axis=1)
            )[:3_750]
        ]
    whitening = np.reshape(low_fit["whitening"], (2, 2))
    consistency_factor = 1.859
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
        consistency_factor * np.cov(inliers.T), rel=0.02
    )


def test_per_source_scoring_is_robust_to_heavy_duplication(spark):
    rng = random.Random(3)

    def make_table_text() -> str:
        return "\n".join(
            " | ".join(random_words(rng, 10)) for _ in range(rng.randrange(8, 20))
        )

    def make_prose() -> str:
        return random_prose(rng, rng.randrange(80, 400))

    cases = [
        *((make_prose(), "en", "news", True) for _ in range(60)),
        *((make_table_text(), "en", None, True) for _ in range(60)),
        *[(make_table_text(), "en", "news", False)] * 200,
        (make_prose().upper(), "en", "news", False),
        (make_prose(), "en", None, False),
        *((make_prose(), "fr", f"blog{n}", True) for n in range(60)),
        (make_table_text(), "fr", "tiny", False),
        (make_prose(), "rare", "tiny", True),
        (make_prose().upper(), "rare", "tiny", False),
        (make_prose().upper(), None, "alone", False),
    ]
    docs = corpus(spark, (make_document(n, *case[:3]) for n, case in enumerate(cases)))
    assert [row["kept"] for row in collect_dicts(evaluate_quality(docs), "doc_id")] == [
        case[3] for case in cases
    ]


def test_estimates_are_coalesced_before_python_udfs(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr("tickloom.llm.robust.materialize", explain_and_materialize)
    rng = random.Random(5)
    evaluate_quality(corpus(spark, (random_prose(rng, 80) for _ in range(20))))
    udf_steps = re.findall(
        r"ArrowEvalPython \[(\w+).*?(Coalesce|Exchange)",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert set(udf_steps) == {("concentrate", "Coalesce"), ("blend", "Coalesce")}


def test_handles_edge_case_rows_and_cohort_of_identical_points(spark):
    words = random_prose(random.Random(4), 80).split(" ")
    tied_docs = [
        make_document(100 + n, " ".join(words[n:] + words[:n]), None, "tied")
        for n in range(40)
    ]
    docs = edge_case_corpus(spark).unionByName(
        corpus(spark, tied_docs), allowMissingColumns=True
    )
    rows = collect_dicts(evaluate_quality(docs))
    expected = map(counted_plainly, edge_case_rows() + tied_docs)
    assert canonicalize_rows(
        tuple(row[name] for name in BASE_COLUMNS) for row in rows
    ) == canonicalize_rows(expected)
    assert all((row["distance"] is None) == row["base_failed"] for row in rows)
    assert len({row["distance"] for row in rows if "tied" in row["cohort"]}) == 1
    # Document -7 has 30,000 words, making it an outlier among texts of under 100 words.
    assert all(
        row["kept"] == (not row["base_failed"] and row["doc_id"] != -7) for row in rows
    )
