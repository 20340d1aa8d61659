"""Minimum covariance determinant (MCD) estimation for many cohorts of any size (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the fixed-size subset of a cohort with the smallest covariance determinant.
A concentration step (C-step) refits on the points nearest to the current estimate. Here each C-step is one aggregation
over all points: moments are summed per narrow distance bucket (shell), and the shells are accumulated from nearest to
farthest. This avoids sampling or sorting the points, and never collects a whole cohort in one task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tickloom.operators.relational import first_per_key, lookup_join
from tickloom.session import materialize, sum_over_rows

# Shells per unit of log(1 + squared distance): each is about 1.5% wide in distance.
_NUM_SHELLS = 32
_BINS_PER_NOISE = 4
_NORMAL_IQR = 1.349
_ESTIMATE_BYTES = 2_048
_ESTIMATES_PER_TASK = 2_000


def chi2_cdf(value: float, dimensions: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half = dimensions / 2, value / 2
    steps = range(int(value) + 60) if value > 0 else ()
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in steps
    )


def chi2_quantile(probability: float, dimensions: int) -> float:
    """Invert ``chi2_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dimensions
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi2_cdf(middle, dimensions) < probability
            else (low, middle)
        )
    return high


def with_distances(
    points: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    how: str = "inner",
    *,
    count: int | None = None,
) -> DataFrame:
    """Join each point to the materialized estimates of its cohort, and add its ``squared_distance`` (Mahalanobis).

    Pass the number of estimates as ``count`` to avoid an extra query.
    """
    whitened = (
        " + ".join(
            f"whitening[{row * dimensions + i}] * (point[{i}] - center[{i}])"
            for i in range(row + 1)
        )
        for row in range(dimensions)
    )
    joined = lookup_join(
        points,
        estimates,
        ["cohort"],
        how,
        row_bytes=_ESTIMATE_BYTES,
        materialized=True,
        table_rows=count,
    )
    return joined.withColumn(
        "squared_distance", F.expr(" + ".join(f"pow({term}, 2)" for term in whitened))
    )


def _choose_num_partitions(count: int) -> int:
    """Return the number of partitions to use for ``count`` estimates.

    Coalesce before a Python UDF, never after it. Otherwise a task starts the UDF once per parent partition and holds
    all of their buffers until it finishes.
    """
    return count // _ESTIMATES_PER_TASK + 1


def _estimate_quartiles(points: DataFrame, noise_floor: Sequence[float]) -> DataFrame:
    """Estimate each cohort's quartiles ``q{i}`` per dimension, using histogram bins narrower than the noise floor."""
    bin_width = F.lit([std / _BINS_PER_NOISE for std in noise_floor])[F.col("axis")]
    values = points.selectExpr("cohort", "posexplode(point) AS (axis, value)")
    bins = values.groupBy(
        "cohort",
        "axis",
        (F.rint(F.col("value") / bin_width) * bin_width).alias("value"),
    ).count()
    window = Window.partitionBy("cohort", "axis")
    cdf = bins.withColumn(
        "share",
        F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window),
    )
    template = ", ".join(
        f"min(IF(axis = {{0}} AND share >= {quantile}, value, NULL))"
        for quantile in (0.25, 0.5, 0.75)
    )
    return cdf.groupBy("cohort").agg(
        *(
            F.expr(f"array({template.format(i)}) AS q{i}")
            for i in range(len(noise_floor))
        )
    )


def _starts(points: DataFrame, noise_floor: Sequence[float]) -> DataFrame:
    """Build two initial estimates per cohort: one from medians and IQRs, and one that weights all points equally."""
    axes = range(len(noise_floor))
    scales = [
        f"1 / hypot((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, {noise_floor[i]})"
        for i in axes
    ]
    whitening = (
        f"IF(start = 'median', {scales[i]}, 0)" if i == j else "0D"
        for i in axes
        for j in axes
    )
    starts = _estimate_quartiles(points, noise_floor).withColumn(
        "start", F.expr("explode(array('median', 'mean'))")
    )
    return starts.selectExpr(
        "cohort",
        "start",
        f"array({', '.join(f'q{i}[1]' for i in axes)}) AS center",
        f"array({', '.join(whitening)}) AS whitening",
        "double('inf') AS log_det",
        "double('inf') AS gain",
        "0D AS size",
    )


def _estimate_from_inliers(
    shells: np.ndarray, support: float, correction: float, noise_floor: Sequence[float]
) -> tuple:
    """Return the inliers' center, whitening matrix and log determinant. The cutoff shell gets a fractional weight."""
    dimensions, sizes = len(noise_floor), shells[:, 0]
    weights = np.clip((support * sizes.sum() - np.cumsum(sizes) + sizes) / sizes, 0, 1)
    moments = weights @ shells / (weights @ sizes)
    center = moments[1 : dimensions + 1]
    products = np.zeros((dimensions, dimensions))
    rows, columns = np.tril_indices(dimensions)
    products[rows, columns] = products[columns, rows] = moments[dimensions + 1 :]
    factor = np.linalg.cholesky(
        correction * (products - np.outer(center, center))
        + np.diag(np.square(noise_floor))
    )
    return center, np.linalg.inv(factor).ravel(), 2 * np.log(np.diag(factor)).sum()


def fit_mcd(
    points: DataFrame,
    noise_floor: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.01,
) -> DataFrame:
    """Fit an MCD estimate for each ``cohort`` of stored ``point`` arrays.

    Returns a materialized DataFrame with each cohort's ``size``, ``center``, ``whitening`` and ``log_det``.

    ``support`` is the fraction of points treated as inliers. ``noise_floor`` is each dimension's minimum standard
    deviation, which keeps the covariance non-singular when most points are identical or there are fewer points than
    dimensions. The covariance is scaled to be consistent for normal data; ``whitening`` is the inverse of its Cholesky
    factor in row-major order. Points tied at the support cutoff get equal fractional weights. Each initial estimate is
    iterated until its log determinant decreases by less than ``tolerance``, which is guaranteed because the noise floor
    bounds it from below. The estimate with the lowest log determinant is selected.
    """
    dimensions = len(noise_floor)
    correction = support / chi2_cdf(chi2_quantile(support, dimensions), dimensions + 2)
    products = (
        f"point[{i}] * point[{j}]" for i, j in zip(*np.tril_indices(dimensions))
    )
    sums = ", ".join(
        f"sum({term})"
        for term in ("1D", *(f"point[{i}]" for i in range(dimensions)), *products)
    )

    @F.pandas_udf("center ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, log_det DOUBLE")
    def run_c_step(cohorts: pd.Series) -> pd.DataFrame:
        estimates = [
            _estimate_from_inliers(np.stack(shells), support, correction, noise_floor)
            for shells in cohorts
        ]
        return pd.DataFrame(estimates, columns=["center", "whitening", "log_det"])

    is_active = F.col("gain") >= tolerance

    def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize ``df`` and count its unconverged estimates.

        Both happen in one query, because every query leaves threads and buffers on the driver.
        """
        metrics = Observation()
        return (
            materialize(df.observe(metrics, F.count_if(is_active).alias("moving"))),
            metrics.get.get("moving") or 0,
        )

    estimates, num_active = materialize_and_count(_starts(points, noise_floor))
    num_partitions = _choose_num_partitions(num_active)
    while num_active:
        updated = (
            with_distances(
                points, estimates.where(is_active), dimensions, count=num_active
            )
            .groupBy(
                "cohort",
                "start",
                "log_det",
                F.expr(f"floor({_NUM_SHELLS} * log1p(squared_distance)) AS shell"),
            )
            .agg(F.expr(f"array({sums}) AS moments"))
            .groupBy("cohort", "start", "log_det")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(shell, moments))).moments AS shells"
                ),
                F.expr("sum(moments[0]) AS size"),
            )
            .coalesce(num_partitions)
            .withColumn("next", run_c_step("shells"))
            .selectExpr(
                "cohort", "start", "size", "next.*", "log_det - next.log_det AS gain"
            )
        )
        estimates, num_active = materialize_and_count(
            updated.unionByName(estimates.where(~is_active)).coalesce(num_partitions)
        )
    return materialize(
        first_per_key(estimates, ["cohort"], ["log_det", "start"])
        .drop("start", "gain")
        .coalesce(num_partitions)
    )


def _blend_estimates(
    lineage: Sequence[dict], prior_size: float
) -> tuple[np.ndarray, np.ndarray]:
    center = covariance = 0.0
    for level, estimate in enumerate(lineage):
        weight = 1 / (1 + (prior_size / estimate["size"]) ** 2) if level else 1.0
        factor = np.linalg.inv(
            np.reshape(estimate["whitening"], (len(estimate["center"]), -1))
        )
        center = weight * np.asarray(estimate["center"]) + (1 - weight) * center
        covariance = weight * factor @ factor.T + (1 - weight) * covariance
    return center, np.linalg.inv(np.linalg.cholesky(covariance)).ravel()


def shrink_estimates(
    estimates: DataFrame, lineages: DataFrame, prior_size: float
) -> DataFrame:
    """Apply hierarchical shrinkage, blending each cohort's estimate with its parent's shrunk estimate.

    A ``lineage`` lists cohorts from root to leaf; the materialized result holds the leaf estimates. An estimate from
    ``prior_size`` points has the same weight as its parent, and its relative weight grows quadratically with its size.
    """

    @F.pandas_udf("center ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>")
    def blend(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_blend_estimates(lineage, prior_size) for lineage in batch],
            columns=["center", "whitening"],
        )

    ancestors = lineages.selectExpr(
        "element_at(lineage, -1) AS narrowest", "posexplode(lineage) AS (level, cohort)"
    )
    count = sum_over_rows(estimates)
    joined = lookup_join(
        ancestors, estimates, ["cohort"], row_bytes=_ESTIMATE_BYTES, table_rows=count
    )
    sorted_lineage = F.expr(
        "sort_array(collect_list(struct(level, size, center, whitening))) AS lineage"
    )
    grouped = (
        joined.groupBy("narrowest")
        .agg(sorted_lineage)
        .coalesce(_choose_num_partitions(count))
    )
    return materialize(
        grouped.withColumn("blended", blend("lineage")).selectExpr(
            "narrowest AS cohort", "blended.*"
        )
    )
