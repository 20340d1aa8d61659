"""Balances, positions and margin requirements from polled account snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.trades import base_asset, perpetual_symbol
from tickloom.operators.asof import Feed, asof_join
from tickloom.operators.timeline import Timeline

# Maximum leverage for the major assets and for all other assets.
MAJOR_ASSETS = ("BTC", "ETH")
MAJOR_LEVERAGE = 5.0
OTHER_LEVERAGE = 2.0


def leverage_limit(symbol: Column) -> Column:
    """Return the maximum leverage allowed for a symbol."""
    return F.when(base_asset(symbol).isin(*MAJOR_ASSETS), MAJOR_LEVERAGE).otherwise(
        OTHER_LEVERAGE
    )


def _first_position_indices() -> Column:
    """Return the index of each symbol's first entry in ``positions``."""
    return F.expr(
        """transform(array_distinct(array_compact(positions.symbol)),
                               symbol -> int(array_position(positions.symbol, symbol) - 1))"""
    )


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots to one row per symbol held, repeating the balance. ``position_no`` is -1 if none is held."""
    positions = snapshots.withColumn(
        "position_no", F.explode_outer(_first_position_indices())
    )
    column_aliases = {
        "unrealized_pnl": "position_unrealized_pnl",
        "timestamp": "position_timestamp",
    }
    return positions.selectExpr(
        "snapshot_id",
        "coalesce(position_no, -1) AS position_no",
        "account_id",
        "updated_at",
        "balance.*",
        *(
            f"positions[position_no].{name} AS {column_aliases.get(name, name)}"
            for name in snapshots.schema["positions"].dataType.elementType.names
        ),
    )


def with_required_margin(snapshots: DataFrame) -> DataFrame:
    """Add ``position_count``, ``required_margin``, ``equity`` and ``over_limit`` (required margin exceeds equity)."""

    def add_margin(acc: Column, index: Column) -> Column:
        position = F.get("positions", index)
        return acc + F.abs(F.zeroifnull(position["notional"])) / leverage_limit(
            position["symbol"]
        )

    return snapshots.withColumns(
        {
            "position_count": F.zeroifnull(F.array_size(_first_position_indices())),
            "required_margin": F.zeroifnull(
                F.aggregate(_first_position_indices(), F.lit(0.0), add_margin)
            ),
            "equity": F.col("balance.margin_balance"),
        }
    ).withColumn("over_limit", F.expr("required_margin > equity"))


def extract_signals(events: DataFrame) -> DataFrame:
    """Filter executor events to signals and flatten their fields."""
    signals = events.filter("kind = 'signal'")
    return signals.select(
        "event_id", "account_id", "exchange_id", "symbol", "timestamp", "sig.*"
    )


def with_account_state(
    signals: DataFrame, snapshots: DataFrame, *extra_columns: str
) -> DataFrame:
    """As-of join each signal to its account's latest balance and position in that symbol, with nulls if missing."""
    state = snapshots.selectExpr(
        *(
            "account_id",
            "updated_at",
            "snapshot_id",
            "can_trade",
            "balance.available_balance",
        ),
        "balance.margin_balance AS equity",
        "transform(positions, held -> struct(held.symbol, held.side, held.contracts, held.notional)) AS positions",
        *extra_columns,
    )
    account_feed = Feed(
        "account",
        state,
        state.drop("account_id").columns,
        time="updated_at",
        tie="snapshot_id",
    )
    position = F.get(
        F.filter("account.positions", lambda pos: pos["symbol"] == perpetual_symbol()),
        0,
    )
    return (
        asof_join(signals, [account_feed], Timeline(("account_id",), tie="event_id"))
        .withColumn("held", position)
        .selectExpr(
            *signals.columns,
            "account.snapshot_id",
            "timestamp - account.updated_at AS snapshot_age_ms",
            *(
                f"account.{name}"
                for name in ("can_trade", "available_balance", "equity", *extra_columns)
            ),
            "held.side AS position_side",
            "held.contracts",
            "held.notional AS position_notional",
        )
    )
