"""Alpha scores for each spot quote, and the market-making quotes derived from them."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.features.bars import trade_flow
from tickloom.features.quotes import (
    INSTRUMENT_ROW_COLUMNS,
    filter_market,
    extract_quotes,
)
from tickloom.functions.scalar import clip
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.timeline import BY_INSTRUMENT, ROW_NO_COLUMN
from tickloom.schemas import SERIES_KEY, SPOT, SWAP
from tickloom.session import materialize_concurrently
from tickloom.sources.store import TableProvider

# Input weights for the weighted order book imbalance and the maker and taker scores.
IMBALANCE_WEIGHTS = {"obi_l5": 0.5, "obi_l10": 0.3, "obi_l20": 0.2}
MAKER_WEIGHTS = {"obi_l5": 3.0, "basis": 0.2, "momentum": 0.01}
TAKER_WEIGHTS = {"weighted_obi": 2.0, "spot_flow": 1.5, "momentum": 0.08}
ALPHA_LIMIT = 10.0
TAKER_SCALE = 10.0


@dataclass(frozen=True)
class QuotingRule:
    """Parameters for skewing a market maker's quotes by inventory and alpha, in price units."""

    inventory_skew: float = 45.0
    alpha_skew: float = 6.0
    half_spread: float = 50.0
    min_half_spread: float = 40.0
    tighten_per_alpha: float = 0.3
    widen_per_alpha: float = 1.5
    max_inventory: float = 1.0


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, or null if any is null."""
    return F.expr(" + ".join(f"{weight}D * {name}" for name, weight in weights.items()))


def alpha_scores(
    tables: TableProvider, *book_metrics: str, holdings: DataFrame | None = None
) -> DataFrame:
    """Return one numbered row per spot quote with ``maker_alpha``, ``taker_alpha``, their inputs and ``book_metrics``.

    ``momentum`` (swap) and ``spot_flow`` (spot) are the signed amounts traded in the latest completed, non-empty
    one-second bar. If ``holdings`` (cumulative positions from fills) is given, an ``inventory`` column is added.
    """
    quote_columns = ["mid_price", *IMBALANCE_WEIGHTS, *book_metrics]
    quotes, bars = materialize_concurrently(
        tables.spark,
        lambda: extract_quotes(tables.table("orderbook"), *quote_columns),
        lambda: trade_flow(tables.table("trades"), 1).select(
            *SERIES_KEY, "bar_end", "signed_amount"
        ),
    )
    feeds = [
        Feed("swap_mid", filter_market(quotes, SWAP), "mid_price"),
        Feed(
            "flow",
            bars,
            "signed_amount",
            time="bar_end",
            tie=None,
            split_by="mkt_type",
            variants=(SWAP, SPOT),
        ),
    ]
    inventory_exprs = []
    if holdings is not None:
        feeds.append(Feed("held", holdings, "inventory", tie=None))
        inventory_exprs.append("coalesce(held, 0D) AS inventory")
    return (
        asof_join(filter_market(quotes, SPOT), feeds, BY_INSTRUMENT, numbered=True)
        .selectExpr(
            *INSTRUMENT_ROW_COLUMNS,
            ROW_NO_COLUMN,
            *quote_columns,
            *inventory_exprs,
            "swap_mid - mid_price AS basis",
            "flow_swap AS momentum",
            "flow_spot AS spot_flow",
        )
        .withColumn("weighted_obi", weighted_sum(IMBALANCE_WEIGHTS))
        .withColumns(
            {
                "maker_alpha": clip(weighted_sum(MAKER_WEIGHTS), ALPHA_LIMIT),
                "taker_alpha": clip(weighted_sum(TAKER_WEIGHTS), ALPHA_LIMIT)
                * TAKER_SCALE,
            }
        )
    )


def skewed_quotes(
    scores: DataFrame, rule: QuotingRule = QuotingRule(), spread: Column | None = None
) -> DataFrame:
    """Compute the market maker's bid and ask for each scored quote.

    The side favoured by alpha is quoted tighter, and a side is null once its inventory limit is reached.
    A per-row ``spread``, such as ``model_spread`` from ``rolling_sigma``, overrides the rule's constant spread.
    """
    half_spread = rule.half_spread if spread is None else spread / 2
    alpha = F.col("maker_alpha")
    inventory = F.col("inventory")
    reservation_price = F.col("reservation_price")
    tight = F.greatest(
        half_spread - rule.tighten_per_alpha * F.abs(alpha), F.lit(rule.min_half_spread)
    )
    wide = F.greatest(
        half_spread + rule.widen_per_alpha * F.abs(alpha), F.lit(rule.min_half_spread)
    )
    bid = reservation_price - F.when(alpha > 0, tight).otherwise(wide)
    ask = reservation_price + F.when(alpha > 0, wide).otherwise(tight)
    return (
        scores.filter(alpha.isNotNull())
        .withColumn(
            "reservation_price",
            F.col("mid_price")
            - rule.inventory_skew * inventory
            + rule.alpha_skew * alpha,
        )
        .select(
            *INSTRUMENT_ROW_COLUMNS,
            inventory,
            reservation_price,
            F.when(inventory < rule.max_inventory, bid).alias("bid_quote"),
            F.when(inventory > -rule.max_inventory, ask).alias("ask_quote"),
        )
    )
