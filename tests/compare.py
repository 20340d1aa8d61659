"""Compare a job's output with the result of its reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

# Z-scores divide by a standard deviation that can be as small as 1e-9, which magnifies rounding errors.
LOOSER_TOLERANCES = {"cv_zscore": 1e-3}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Normalize nullability, list field names and time zones, then sort by the scalar columns with floats last."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_list(dtype):
            return pa.list_(dtype.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    exact_cols = [
        field.name
        for field in table.schema
        if not (pa.types.is_floating(field.type) or field.type.num_fields)
    ]
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in exact_cols + float_cols])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats use ``rtol=1e-11`` and a default ``atol=1e-9``."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            tolerance = LOOSER_TOLERANCES.get(name, 1e-9)
            is_match = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-11, atol=tolerance
            )
            is_match |= left.is_null().to_numpy() & right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            is_match = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches = np.flatnonzero(~is_match)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
