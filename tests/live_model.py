"""Naive reference implementation of the live features and signals that processes one message at a time."""

import itertools
import json
import random
from collections import defaultdict
from collections.abc import Iterable, Iterator

from tests.builders import MIDNIGHT_MS, book, feed_row, make_message, trade

MARKETS = ("spot", "swap")
BUFFERED_FEEDS = [
    f"{feed}_{market}" for feed in ("orderbook", "trades") for market in MARKETS
]


def _top_of_book(record: dict) -> list[float]:
    return [
        (record[name] or [0.0])[0]
        for name in ("bid_prices", "bid_volumes", "ask_prices", "ask_volumes")
    ]


def _order_flow(old: dict, new: dict) -> float:
    (old_bid, old_bid_vol, old_ask, old_ask_vol), (bid, bid_vol, ask, ask_vol) = (
        _top_of_book(old),
        _top_of_book(new),
    )
    bid_term = (
        bid_vol
        if bid > old_bid
        else bid_vol - old_bid_vol if bid == old_bid else -old_bid_vol
    )
    ask_term = (
        -ask_vol
        if ask < old_ask
        else old_ask_vol - ask_vol if ask == old_ask else old_ask_vol
    )
    return bid_term + ask_term


def _compute_features(buffers: dict[str, list[dict]]) -> dict:
    bid, bid_vol, ask, ask_vol = _top_of_book(buffers["orderbook_swap"][-1])
    features = {
        "feature_ts": max(
            buffers[f"orderbook_{market}"][-1]["timestamp"] for market in MARKETS
        ),
        "best_bid": bid,
        "best_ask": ask,
        "spread_swap": ask - bid,
        "micro_price_swap": (bid * ask_vol + ask * bid_vol) / (bid_vol + ask_vol),
    }
    for name, field in (
        ("mark_price", "mark_price"),
        ("open_interest", "open_interest_amount"),
    ):
        features[name] = (
            float(buffers[f"{name}_swap"][-1][field])
            if buffers[f"{name}_swap"]
            else None
        )
    for market in MARKETS:
        books, trades = buffers[f"orderbook_{market}"], buffers[f"trades_{market}"]
        features[f"mid_price_{market}"] = (
            books[-1]["bid_prices"][0] + books[-1]["ask_prices"][0]
        ) / 2
        for depth in (1, 5):
            bid_vol = sum(books[-1]["bid_volumes"][:depth])
            ask_vol = sum(books[-1]["ask_volumes"][:depth])
            features[f"{market}_obi_l{depth}"] = (bid_vol - ask_vol) / (
                bid_vol + ask_vol
            )
        for seconds in (1, 2):
            recent_books, recent_trades = (
                [
                    entry
                    for entry in entries
                    if entry["timestamp"] >= entries[-1]["timestamp"] - seconds * 1_000
                ]
                for entries in (books, trades)
            )
            features[f"{market}_ob_ofi_{seconds}s"] = sum(
                itertools.starmap(_order_flow, itertools.pairwise(recent_books))
            )
            features[f"{market}_trade_flow_{seconds}s"] = sum(
                float(entry["price"])
                * float(entry["amount"])
                * (1 if entry["side"] == "buy" else -1)
                for entry in recent_trades
            )
    return features


def _replay_messages(
    valid_messages: Iterable[dict],
) -> Iterator[tuple[dict, dict[str, list[dict]]]]:
    """Yield each accepted record with its instrument's updated feed buffers."""
    buffers_by_instrument = defaultdict(lambda: defaultdict(list))
    for row in sorted(valid_messages, key=lambda row: row["msg_id"]):
        record = json.loads(row["doc"]) | row
        feed = row["target_table"]
        if feed.startswith(("funding", "liquidations")) or (
            feed.startswith("orderbook") and min(_top_of_book(record)) <= 0
        ):
            continue
        record["timestamp"] = int(record["timestamp"])
        buffers = buffers_by_instrument[record["exchange_id"], record["symbol"]]
        buffers[feed].append(record)
        while buffers[feed][0]["timestamp"] < record["timestamp"] - 3_000:
            del buffers[feed][0]
        yield record, buffers


def expected_features(valid_messages: Iterable[dict]) -> list[dict]:
    """Return the features and ``published_ms`` after each ``valid_messages`` query row, once buffers are warmed up."""
    return [
        {
            **{
                name: record[name]
                for name in ("msg_id", "exchange_id", "symbol", "published_ms")
            },
            **_compute_features(buffers),
        }
        for record, buffers in _replay_messages(valid_messages)
        if all(
            buffers[name]
            and buffers[name][-1]["timestamp"] - buffers[name][0]["timestamp"] >= 2_000
            for name in BUFFERED_FEEDS
        )
    ]


def expected_entries(valid_messages: Iterable[dict]) -> dict[int, int]:
    """Map the message id of each entry in the final state to its position in its buffer."""
    final_state = {
        record["symbol"]: buffers
        for record, buffers in _replay_messages(valid_messages)
    }
    all_buffers = (
        entries for buffers in final_state.values() for entries in buffers.values()
    )
    return {
        entry["msg_id"]: position
        for entries in all_buffers
        for position, entry in enumerate(entries)
    }


def expected_signal_ids(features: Iterable[dict]) -> list[int]:
    """Return the ids of the messages that trigger a signal."""
    cooldown_until, signal_ids = defaultdict(int), []
    for row in features:
        instrument = row["exchange_id"], row["symbol"]
        bid_heavy = row["swap_obi_l1"] > 0.85 and row["spot_obi_l1"] > 0.7
        positive_flow = row["swap_ob_ofi_1s"] > 0 and row["swap_trade_flow_1s"] > 0
        if (
            bid_heavy
            and positive_flow
            and cooldown_until[instrument]
            <= row["published_ms"]
            <= row["feature_ts"] + 3_000
        ):
            signal_ids.append(row["msg_id"])
            cooldown_until[instrument] = row["published_ms"] + 3_000
    return signal_ids


def random_messages(seed: int, count: int) -> list[dict]:
    """Generate bus messages skewed toward one instrument, with sparse ids.

    Includes many late events, tied timestamps, zero-volume quotes and corrupt payloads.
    """
    rng = random.Random(seed)
    now = MIDNIGHT_MS - 20_000
    messages = []
    for index in range(count):
        now += rng.choice([0, 50, 50, 100]) + 5_000 * (index % 700 == 699)
        event_ms = (
            now
            - rng.choices([0, 500, 1_000, 2_500, 60_000], weights=[80, 8, 5, 5, 2])[0]
        )
        series = {
            "symbol": rng.choice(["BTC/USDT"] * 3 + ["ETH/USDT"]),
            "mkt_type": rng.choice(MARKETS),
        }
        bid = 100.0 + rng.randrange(3)
        feed, record = rng.choices(
            [
                (
                    "orderbook",
                    book(
                        0,
                        event_ms,
                        bid,
                        rng.choice([0, 1, 20, 30, 40]),
                        bid + rng.randrange(3),
                        1.0,
                        **series,
                    ),
                ),
                (
                    "trades",
                    trade(
                        rng.randrange(count),
                        event_ms,
                        rng.choice(["buy", "buy", "sell", ""]),
                        bid,
                        0.5,
                        **series,
                    ),
                ),
                (
                    "mark_price",
                    feed_row(0, event_ms, mark_price=bid, index_price=0.0, **series),
                ),
            ],
            weights=[10, 10, 1],
        )[0]
        message = make_message(
            index * 10**9, feed, record, now - rng.choice([0, 0, 0, 400])
        )
        messages.append(
            {**message, "data": message["data"][:40]}
            if rng.random() < 0.02
            else message
        )
    return messages
