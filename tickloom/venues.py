"""Venue-specific feed and archive settings. Start here when adding support for a new venue."""

from collections.abc import Callable
from dataclasses import dataclass

from tickloom.schemas import SPOT, SWAP

# Column order of the official daily CSV files. Header rows and extra columns do not need to be declared.
MAKER_FLAG_LAYOUT = (
    "trade_id",
    "price",
    "amount",
    "cost",
    "timestamp",
    "buyer_is_maker",
)
TAKER_SIDE_LAYOUT = ("instrument", "trade_id", "side", "price", "amount", "timestamp")
CANDLE_LAYOUT = ("open_time", "open", "high", "low", "close", "volume", "close_time")


@dataclass(frozen=True)
class VenueDialect:
    """Feed and archive settings for a single venue and market type."""

    # Whether order book updates have a meaningful nonce, and whether it is always sent. A missing nonce is stored as 0.
    has_nonce: bool = True
    always_sends_nonce: bool = True
    # Whether trade messages include padding entries with no price or size, which are not real trades.
    pads_trades: bool = False
    # JSON path to the trade sequence number, and the constant stored for venues that do not send one.
    trade_sequence_path: str | None = None
    fixed_trade_sequence: int | None = None
    # A missing index price is stored as 0.
    always_sends_index_price: bool = True
    funding_in_mark_price: bool = False
    trade_archive_layout: tuple[str, ...] = MAKER_FLAG_LAYOUT
    # Number of days after a trading day until its archives are complete.
    archive_delay_days: int = 1


DEFAULT_DIALECT = VenueDialect()
_OPAL = VenueDialect(
    always_sends_index_price=False,
    trade_archive_layout=TAKER_SIDE_LAYOUT,
    archive_delay_days=2,
)

DIALECTS = {
    ("basalt", SPOT): VenueDialect(funding_in_mark_price=True),
    ("basalt", SWAP): VenueDialect(
        funding_in_mark_price=True, pads_trades=True, fixed_trade_sequence=0
    ),
    ("karst", SPOT): VenueDialect(has_nonce=False),
    ("karst", SWAP): VenueDialect(
        always_sends_nonce=False, pads_trades=True, trade_sequence_path=".info.seq"
    ),
    ("opal", SPOT): _OPAL,
    ("opal", SWAP): _OPAL,
}


def build_dialect_sql(expr_builder: Callable[[VenueDialect], object]) -> str:
    """Build SQL that selects each dialect's ``expr_builder`` expression by ``exchange_id`` and ``mkt_type``."""
    default = str(expr_builder(DEFAULT_DIALECT))
    conditions_by_sql: dict[str, list[str]] = {}
    for (venue, market), dialect in DIALECTS.items():
        conditions_by_sql.setdefault(str(expr_builder(dialect)), []).append(
            f"(exchange_id = '{venue}' AND mkt_type = '{market}')"
        )
    branches = [
        f"WHEN {' OR '.join(conditions)} THEN {sql}"
        for sql, conditions in conditions_by_sql.items()
        if sql != default
    ]
    return f"CASE {' '.join(branches)} ELSE {default} END" if branches else default
