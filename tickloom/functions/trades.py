"""Expressions on a trade's ``side``, ``price`` and ``amount``, and symbol format conversions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SQL that casts a trade id to BIGINT; null unless it is 1 to 18 ASCII digits.
NUMERIC_ID = (
    "IF(trade_id RLIKE r'\\A[0-9]{1,18}\\z', try_cast(trade_id AS BIGINT), NULL)"
)


def with_trade_key(trades_df: DataFrame) -> DataFrame:
    """Add the lookup key ``trade_key``: the numeric trade id, or a negative hash of any other id.

    An existing ``trade_key`` column is preserved so that filters on it can be pushed down to the scan.
    """
    key_sql = (
        f"coalesce({NUMERIC_ID}, xxhash64(trade_id) | shiftleft(1L, 63)) AS trade_key"
    )
    return (
        trades_df
        if "trade_key" in trades_df.columns
        else trades_df.selectExpr("*", key_sql)
    )


def is_valid_trade() -> Column:
    """Check that the trade has a positive price and amount."""
    return F.expr("price > 0 AND amount > 0")


def signed_by_side(value_sql: str) -> Column:
    """Return ``value_sql`` unchanged for taker buys and negated for any other or unknown side."""
    return F.expr(f"IF(side = 'buy', {value_sql}, -({value_sql}))")


def pair_symbol(symbol: str = "symbol") -> Column:
    """Return the symbol as ``BASE/QUOTE``, stripping any settlement suffix."""
    return F.substring_index(symbol, ":", 1)


def perpetual_symbol(symbol: str = "symbol") -> Column:
    """Convert the symbol to the venues' perpetual format, ``BASE/QUOTE:QUOTE``, preserving any existing suffix."""
    return F.expr(
        f"IF(contains({symbol}, ':'), {symbol}, concat({symbol}, ':', substring_index({symbol}, '/', -1)))"
    )


def base_asset(symbol: Column) -> Column:
    """Return the base asset (the part before the first slash) in upper case."""
    return F.upper(F.substring_index(symbol, "/", 1))
