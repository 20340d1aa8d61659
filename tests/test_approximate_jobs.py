"""Check that the approximate jobs stay within their documented error bounds on the sample tables."""

import numpy as np

from tests.builders import collect_dicts
from tests.compare import run_sql
from tickloom.plans import research, sql


def test_approximate_ranks(full_spark, data_dir):
    approx = (
        research.approx_quantile_ranks(full_spark, data_dir).toArrow().sort_by("seq")
    )
    exact = run_sql(sql.build_query("quantile_ranks"), data_dir).sort_by("seq")
    assert approx.column_names == exact.column_names and approx["seq"].equals(
        exact["seq"]
    )
    for name in (name for name in exact.column_names if name.endswith("_q")):
        np.testing.assert_allclose(
            approx[name].to_numpy(), exact[name].to_numpy(), rtol=0, atol=0.003
        )


def test_approximate_thresholds(full_spark, data_dir):
    sort_keys = ("exchange_id", "symbol", "feature", "pct", "value_count")
    approx = collect_dicts(
        research.approx_quantile_thresholds(full_spark, data_dir), *sort_keys
    )
    exact = run_sql(
        sql.build_query("quantile_thresholds") + " ORDER BY ALL", data_dir
    ).select(sort_keys)
    assert [
        {name: row[name] for name in sort_keys} for row in approx
    ] == exact.to_pylist()

    groups = (
        run_sql(sql.build_query("sorted_study_values"), data_dir)
        .to_pandas()
        .groupby(list(sort_keys[:3]))
    )
    for row in approx:
        group = groups.get_group(tuple(row[name] for name in sort_keys[:3]))
        actual_ranks = group["position"][group["value"] == row["threshold"]]
        expected_rank = ((row["value_count"] - 1) * row["pct"] + 50) // 100
        assert (actual_ranks - expected_rank).abs().min() <= 0.001 * row[
            "value_count"
        ] + 1
