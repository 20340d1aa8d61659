"""Size checks must trigger as few Spark jobs as possible, since each job ties up driver threads and buffers."""

import uuid
from collections.abc import Callable
from unittest.mock import Mock

import pytest
from pyspark.sql import SparkSession

from tickloom.llm import corpus
from tickloom.llm.robust import fit_mcd
from tickloom.operators.relational import skew_join


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_join_size_estimation_runs_one_job(full_spark):
    df = full_spark.range(0, 100, 1, 4)
    assert (
        count_spark_jobs(full_spark, lambda: corpus.broadcast_if_small(df, "8 + id"))
        == 1
    )
    assert count_spark_jobs(full_spark, lambda: skew_join(df, df, ["id"])) == 1


@pytest.mark.parametrize(
    ("condition", "size"), [("true", 45), ("id < 0", 0), ("false", 0)]
)
def test_broadcast_threshold_is_inclusive(
    full_spark, monkeypatch, capsys, condition, size
):
    for limit, is_broadcast in ((size, True), (size - 1, False)):
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", limit)
        corpus.broadcast_if_small(full_spark.range(10).filter(condition), "id").explain(
            "extended"
        )
        assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_fit_mcd_does_not_call_count_or_is_empty(spark, monkeypatch):
    points = spark.range(200).selectExpr(
        "string(id % 2) AS cohort", "array(sin(id), cos(3 * id)) AS point"
    )
    for action in ("count", "isEmpty"):
        monkeypatch.setattr(
            type(points), action, Mock(side_effect=AssertionError(action))
        )
    assert sorted(fit_mcd(points, [0.01, 0.01]).select("cohort", "size").collect()) == [
        ("0", 100),
        ("1", 100),
    ]
