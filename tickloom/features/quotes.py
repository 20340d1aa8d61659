"""Extract the quotes and book metrics used by downstream features from order book snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import book
from tickloom.functions.scalar import change_bps
from tickloom.functions.trades import is_valid_trade
from tickloom.schemas import INSTRUMENT_KEY, SERIES_KEY
from tickloom.session import materialize

SERIES_ROW_COLUMNS = ("seq", *SERIES_KEY, "timestamp")
INSTRUMENT_ROW_COLUMNS = ("seq", *INSTRUMENT_KEY, "timestamp")

IMBALANCE_DEPTHS = (1, 3, 5, 10, 20)

_IMBALANCE_PREFIX = "obi_l"


def with_book_metrics(books: DataFrame) -> DataFrame:
    """Add the top of book, spread, micro price, and the price and impact of buying the whole ask ladder.

    Existing columns, such as those precomputed in the data lake, are reused to avoid reading the ladders.
    """
    ladder_metrics = {
        **book.top_of_book(),
        "sim_buy_price_avg": book.ladder_buy_price(),
    }
    derived_metrics = {
        "spread_bps": book.spread_bps(),
        "micro_price": book.micro_price(),
        "buy_impact_bps": change_bps("sim_buy_price_avg", "mid_price"),
    }
    for metrics in (ladder_metrics, derived_metrics):
        books = books.withColumns(
            {name: expr for name, expr in metrics.items() if name not in books.columns}
        )
    return books


def with_imbalances(
    books: DataFrame, depths: Sequence[int] = IMBALANCE_DEPTHS, epsilon: float = 0.0
) -> DataFrame:
    """Add the order book imbalance ``obi_l{depth}`` for each depth."""
    return books.withColumns(
        {
            f"{_IMBALANCE_PREFIX}{depth}": book.imbalance(depth, epsilon)
            for depth in depths
        }
    )


def extract_quotes(
    books: DataFrame, *metrics: str, imbalance_epsilon: float = 0.0
) -> DataFrame:
    """Filter to tradable snapshots and select the row keys and ``metrics`` (book metrics or ``obi_l{depth}``)."""
    depths = [
        int(name.removeprefix(_IMBALANCE_PREFIX))
        for name in metrics
        if name.startswith(_IMBALANCE_PREFIX)
    ]
    quotes = with_imbalances(
        with_book_metrics(books).filter(book.is_quote()), depths, imbalance_epsilon
    )
    return quotes.selectExpr(*SERIES_ROW_COLUMNS, *metrics)


def materialize_quotes(
    books: DataFrame, *metrics: str, imbalance_epsilon: float = 0.0
) -> DataFrame:
    """Materialize the result of ``extract_quotes``.

    Ladders are by far the most expensive columns to read, so a job should decode them only once.
    """
    return materialize(
        extract_quotes(books, *metrics, imbalance_epsilon=imbalance_epsilon)
    )


def valid_trades(trades: DataFrame) -> DataFrame:
    """Filter to trades with a positive price and amount."""
    return trades.filter(is_valid_trade())


def filter_market(df: DataFrame, mkt_type: str) -> DataFrame:
    """Filter to rows of the given market type (spot or swap)."""
    return df.filter(F.col("mkt_type") == mkt_type)
