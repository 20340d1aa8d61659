"""Data quality checks for the store: reconciliation against official archives, feed summaries and gap detection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import integer
from tickloom.functions.time import DAY_MS, MINUTE_MS, floor_to, utc_day
from tickloom.functions.trades import NUMERIC_ID
from tickloom.operators.relational import first_per_key, lookup_join, union_all
from tickloom.operators.running import highest, running
from tickloom.operators.timeline import Timeline
from tickloom.schemas import SERIES_KEY, SPOT, SWAP
from tickloom.session import materialize

SERIES_DAY_KEY = (*SERIES_KEY, "archive_date")

# Idle time after which a feed's collector reconnects, and after which a feed is considered unhealthy.
FEED_TIMEOUTS_MS = {
    "orderbook": MINUTE_MS,
    "trades": MINUTE_MS,
    "mark_price": 2 * MINUTE_MS,
    "funding_rate": 10 * MINUTE_MS,
}
UNHEALTHY_AFTER_MS = 2 * MINUTE_MS


def _stored_by_archive_day(stored_df: DataFrame, official_df: DataFrame) -> DataFrame:
    """Match stored trades to an ``archive_date``: by id range for spot markets and by timestamp for swaps."""
    numeric_id = integer("trade_id")
    id_ranges_df = materialize(
        official_df.groupBy(*SERIES_DAY_KEY).agg(
            F.expr(f"min({numeric_id}) AS first_id"),
            F.expr(f"max({numeric_id}) AS last_id"),
        )
    )
    swap_df = stored_df.filter(f"mkt_type = '{SWAP}'").withColumn(
        "archive_date", utc_day("timestamp")
    )

    # Bin the ids to turn the range join into an equi-join. The bin width is the series' largest daily id range, so
    # each day spans at most two bins.
    spot_ranges_df = id_ranges_df.filter(
        f"mkt_type = '{SPOT}' AND first_id IS NOT NULL"
    )
    bin_widths_df = spot_ranges_df.groupBy(*SERIES_KEY).agg(
        F.expr(
            f"greatest(max(coalesce(try_subtract(last_id, first_id), {2**62})), 1) AS bin_width"
        )
    )
    bins_df = spot_ranges_df.join(bin_widths_df, list(SERIES_KEY)).selectExpr(
        *id_ranges_df.columns,
        "explode(sequence(first_id div bin_width, last_id div bin_width)) AS id_bin",
    )
    spot_df = lookup_join(stored_df, bin_widths_df, SERIES_KEY).selectExpr(
        "*", f"{numeric_id} div bin_width AS id_bin"
    )
    spot_df = lookup_join(spot_df, bins_df, [*SERIES_KEY, "id_bin"]).filter(
        f"{numeric_id} BETWEEN first_id AND last_id"
    )
    return lookup_join(
        swap_df, id_ranges_df, SERIES_DAY_KEY, "left_semi", materialized=True
    ).unionByName(spot_df.select(*swap_df.columns))


def reconcile_trades(
    official_df: DataFrame, stored_df: DataFrame, decimals: int = 8
) -> DataFrame:
    """Reconcile stored trades against official trades for each series and archive date.

    ``passed`` is true when no official id is missing and the row counts match. Prices and amounts that differ after
    rounding to ``decimals`` places are counted as mismatches but do not fail the check.
    """
    key_columns = ["trade_id", *SERIES_DAY_KEY]
    official_df = materialize(
        first_per_key(
            official_df.select("line_id", *key_columns, "price", "amount"),
            key_columns,
            ["line_id"],
        )
    )
    stored_df = _stored_by_archive_day(
        stored_df.select(*SERIES_KEY, "timestamp", "trade_id", "price", "amount"),
        official_df,
    )

    def build_mismatch_sql(column: str) -> str:
        min_max_differ = (
            f"round(min({column}), {decimals}) <> round(max({column}), {decimals})"
        )
        return f"count({column}) < count(*) OR (min({column}) <> max({column}) AND {min_max_differ})"

    per_id_df = (
        union_all(
            [
                official_df.selectExpr("*", "true AS is_official"),
                stored_df.selectExpr("*", "false AS is_official"),
            ]
        )
        .groupBy(*key_columns)
        .agg(
            F.expr("bool_or(is_official) AS is_official"),
            F.expr("count_if(NOT is_official) AS copies"),
            F.expr(
                f"{build_mismatch_sql('price')} OR {build_mismatch_sql('amount')} AS differs"
            ),
        )
    )
    return (
        per_id_df.groupBy(*SERIES_DAY_KEY)
        .agg(
            F.expr("count_if(is_official) AS official_rows"),
            F.expr("sum(copies) AS stored_rows"),
            F.expr("count_if(copies = 0) AS missing_ids"),
            F.expr("count_if(NOT is_official) AS extra_ids"),
            F.expr("sum(greatest(copies - 1, 0)) AS repeated_rows"),
            F.expr(
                "count_if(is_official AND copies > 0 AND differs) AS mismatched_ids"
            ),
        )
        .selectExpr("*", "missing_ids = 0 AND official_rows = stored_rows AS passed")
    )


def feed_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, time range and numeric trade id range per feed, market and venue."""
    combined_df = union_all(
        df.selectExpr(
            f"'{feed}' AS feed",
            "mkt_type",
            "exchange_id",
            "timestamp",
            f"{NUMERIC_ID if 'trade_id' in df.columns else 'bigint(NULL)'} AS numeric_id",
        )
        for feed, df in feeds.items()
    )
    return combined_df.groupBy("feed", "mkt_type", "exchange_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(timestamp) AS min_timestamp"),
        F.expr("max(timestamp) AS max_timestamp"),
        F.expr("min(numeric_id) AS min_trade_id"),
        F.expr("max(numeric_id) AS max_trade_id"),
    )


def feed_silences(
    feeds: Mapping[str, DataFrame], timeouts_ms: Mapping[str, int] = FEED_TIMEOUTS_MS
) -> DataFrame:
    """Find gaps between consecutive receive times in each series that exceed the feed's timeout.

    Such a gap cannot fit in a bin as wide as the timeout, so only each bin's first and last timestamps are shuffled.
    """
    bins_df = (
        union_all(
            df.withColumn(
                "bin", floor_to("local_timestamp", timeouts_ms[feed])
            ).selectExpr(
                "bin",
                f"'{feed}' AS feed",
                *SERIES_KEY,
                f"{timeouts_ms[feed]} AS timeout_ms",
                "local_timestamp",
            )
            for feed, df in feeds.items()
        )
        .groupBy("bin", "feed", *SERIES_KEY, "timeout_ms")
        .agg(
            F.min("local_timestamp").alias("silent_until"),
            F.max("local_timestamp").alias("last_received"),
        )
    )
    timeline = Timeline(("feed", *SERIES_KEY), "bin", None, DAY_MS)
    return (
        running(
            materialize(bins_df),
            timeline,
            include_current=False,
            silent_from=highest("last_received"),
        )
        .filter("silent_until - silent_from > timeout_ms")
        .selectExpr(
            "feed",
            *SERIES_KEY,
            "silent_from",
            "silent_until",
            "silent_until - silent_from AS silence_ms",
        )
        .selectExpr("*", f"silence_ms > {UNHEALTHY_AFTER_MS} AS unhealthy")
    )
