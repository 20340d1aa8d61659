"""Strict parsers for untrusted text. Invalid input yields null instead of raising an error or being coerced.

The parsers return SQL fragments rather than columns so they can be nested in SQL lambdas. JSON is parsed as VARIANT,
which, unlike ``from_json``, keeps keys case-sensitive, preserves types and never returns a partial document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^[+-]?([0-9]++[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def with_json_document(rows: DataFrame, text: str) -> DataFrame:
    """Parse column ``text`` into a VARIANT column ``document``; null unless it is exactly one complete JSON value.

    Duplicate keys resolve to the last value. This requires a Spark session setting, which is enabled as a side effect.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content, so wrap the text in an array and append its hash as a sentinel. The text
    # cannot contain its own hash, so the sentinel is the second element only if the text is exactly one value.
    wrapped_sql = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    validated_sql = f"get(filter(array({wrapped_sql}), pair -> {json_field('pair', '[1]', 'BIGINT')} = xxhash64({text})), 0)"
    return rows.withColumn(
        "document", F.expr(json_field(validated_sql, "[0]", "VARIANT"))
    )


def json_field(document: str, path: str, data_type: str = "STRING") -> str:
    """Extract the value at ``path`` (e.g. ``.info.T`` or ``[0]``); null if missing, JSON null or not castable."""
    return f"try_variant_get({document}, '${path}', '{data_type}')"


def json_items(document: str, path: str = "") -> str:
    """Extract the array at ``path``; null if the value is not an array."""
    return json_field(document, path, "ARRAY<VARIANT>")


def is_json_object(document: str) -> str:
    """Check whether the document is a JSON object."""
    return f"({json_field(document, '', 'STRUCT<>')} IS NOT NULL)"


def json_string(document: str, path: str) -> str:
    """Extract the value at ``path``; null unless it is a JSON string."""
    is_string = f"schema_of_variant({json_field(document, path, 'VARIANT')}) = 'STRING'"
    return f"IF({is_string}, {json_field(document, path)}, NULL)"


def json_numbers(document: str, path: str) -> str:
    """Extract the array at ``path``; null unless every element is a finite number, quoted or unquoted.

    Splitting the JSON text is several times faster than casting the VARIANT, and it rejects booleans and suffixed
    strings such as "1d".
    """
    json_sql = f"to_json({json_field(document, path, 'VARIANT')})"
    elements_sql = r"""regexp_replace(regexp_extract(source, r'^\[([-+.,"0-9eE]+)\]$'), '"([^",]+)"', '$1')"""
    values_sql = f"IF(source = '[]', array(), try_cast(split({elements_sql}, ',') AS ARRAY<DOUBLE>))"
    # An element that fails the cast is null, which makes arrays_overlap return null as well.
    all_finite = "arrays_overlap(values, array(double('inf'), double('-inf'))) IS FALSE"
    return f"get(filter(transform(array({json_sql}), source -> {values_sql}), values -> {all_finite}), 0)"


def number(text: str) -> str:
    """Parse ``text`` as a DOUBLE; null unless it is a finite decimal number."""
    double_sql = f"try_cast(regexp_extract({text}, '{_DECIMAL_PATTERN}', 0) AS DOUBLE)"
    # Unlike an explicit infinity check, array_remove evaluates the expression only once.
    return f"get(array_remove(array_remove(array({double_sql}), double('inf')), double('-inf')), 0)"


def integer_text(text: str) -> str:
    """Return ``text`` if it consists of digits with an optional sign, otherwise an empty string."""
    return f"regexp_extract({text}, '^[+-]?[0-9]+$', 0)"


def integer(text: str) -> str:
    """Parse ``text`` as a BIGINT, validating it with ``integer_text``."""
    return f"try_cast({integer_text(text)} AS BIGINT)"


def whole_number(text: str) -> str:
    """Parse like ``integer``, but also accept ``5.0`` and ``5e3``, since JSON has a single number type."""
    decimal_sql = f"try_cast({text} AS DECIMAL(38, 18))"
    fallback_sql = f"IF({text} RLIKE '{_DECIMAL_PATTERN}' AND {decimal_sql} % 1 = 0, try_cast({decimal_sql} AS BIGINT), NULL)"
    return f"coalesce({integer(text)}, {fallback_sql})"


def with_columns_evaluated_once(rows: DataFrame, **columns: str | Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Catalyst pushes filters below a projection by inlining its expressions, which would re-parse the same text for
    every predicate on the result. A generator blocks this predicate pushdown.
    """
    fields = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in columns.items()
    ]
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, F.inline(F.array(F.struct(*fields))))
