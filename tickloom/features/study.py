"""The short-horizon feature set used by the signal studies."""

from pyspark.sql import DataFrame

from tickloom.features.bars import (
    bar_feed,
    order_flow_bars,
    trade_flow_bars,
    with_order_flow_steps,
)
from tickloom.features.quotes import (
    INSTRUMENT_ROW_COLUMNS,
    SERIES_ROW_COLUMNS,
    filter_market,
    materialize_quotes,
)
from tickloom.functions.book import TOP_COLUMNS
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.relational import drop_null_rows
from tickloom.operators.timeline import BY_INSTRUMENT, BY_SERIES, ROW_NO_COLUMN
from tickloom.schemas import INSTRUMENT_KEY, SPOT, SWAP
from tickloom.session import run_concurrently
from tickloom.sources.store import TableProvider

_WIDTHS_S = (1, 2)
_IMBALANCES = ("obi_l1", "obi_l3", "obi_l5")


def short_horizon_features(tables: TableProvider) -> DataFrame:
    """Return one numbered feature row per swap quote.

    Features are the spot and swap order book imbalances and the flows of the latest completed 1 s and 2 s bars.
    """
    books = tables.table("orderbook")
    flow_columns = [
        *INSTRUMENT_KEY,
        "bar_end",
        "signed_turnover",
        "mkt_type || width_s AS kind",
    ]
    quotes, timeline, flow_bars = run_concurrently(
        tables.spark,
        lambda: materialize_quotes(books, *TOP_COLUMNS, "mid_price", *_IMBALANCES),
        lambda: BY_SERIES.checked(books),
        lambda: trade_flow_bars(tables.table("trades"), _WIDTHS_S).selectExpr(
            *flow_columns
        ),
    )
    swap_quotes = filter_market(quotes, SWAP)
    # Only the order flow needs sorted quotes, and its bar aggregation reuses that shuffle.
    steps = with_order_flow_steps(
        swap_quotes.select(*SERIES_ROW_COLUMNS, *TOP_COLUMNS), _WIDTHS_S, timeline
    )
    flow_aliases = {
        f"{market}{width}": f"{market}_trade_flow_{width}s"
        for market in (SWAP, SPOT)
        for width in _WIDTHS_S
    }
    feeds = [
        Feed("spot", filter_market(quotes, SPOT), _IMBALANCES),
        bar_feed("ofi", order_flow_bars(steps, _WIDTHS_S), "ofi", _WIDTHS_S),
        Feed(
            "flow",
            flow_bars,
            "signed_turnover",
            time="bar_end",
            tie=None,
            split_by="kind",
            variants=list(flow_aliases),
        ),
    ]
    swap_features = swap_quotes.select(
        *INSTRUMENT_ROW_COLUMNS, "mid_price", *_IMBALANCES
    )
    return asof_join(
        swap_features, feeds, BY_INSTRUMENT, numbered=True, dense=True
    ).selectExpr(
        *INSTRUMENT_ROW_COLUMNS,
        ROW_NO_COLUMN,
        "mid_price",
        *(f"{name} AS swap_{name}" for name in _IMBALANCES),
        *(f"spot.{name} AS spot_{name}" for name in _IMBALANCES),
        *(f"ofi_{width} AS swap_ob_ofi_{width}s" for width in _WIDTHS_S),
        *(f"flow_{kind} AS {name}" for kind, name in flow_aliases.items()),
    )


def drop_warmup_rows(features: DataFrame) -> DataFrame:
    """Drop the rows before the swap flows and the spot book are available.

    A feed stays non-null after its first value, so this only trims the start of a series and leaves no gaps in
    ``row_no``.
    """
    return drop_null_rows(
        features, ["swap_trade_flow_1s", "swap_ob_ofi_1s", "spot_obi_l1"]
    )
