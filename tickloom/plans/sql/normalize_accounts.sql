WITH entries AS (
    SELECT snapshot_id, generate_subscripts(positions, 1) - 1 AS position_no, unnest(positions) AS held
    FROM account_snapshots
), kept AS (
    FROM entries
    WHERE held.symbol IS NOT NULL
    QUALIFY position_no = min(position_no) OVER (PARTITION BY snapshot_id, held.symbol)
)
SELECT snapshot_id, coalesce(position_no, -1)::INT AS position_no, account_id, updated_at, balance.*,
       held.symbol, held.side, held.contracts, held.contract_size, held.entry_price, held.mark_price,
       held.break_even_price, held.notional, held.unrealized_pnl AS position_unrealized_pnl, held.initial_margin,
       held.maintenance_margin, held.liquidation_price, held.margin_mode, held.timestamp AS position_timestamp
FROM account_snapshots LEFT JOIN kept USING (snapshot_id)
