WITH reports AS (
    FROM record_orders
    QUALIFY row_number() OVER (PARTITION BY account_id, order_id ORDER BY ts DESC, event_id DESC) = 1
)
SELECT account_id, order_id, r.event_id IS NOT NULL AS has_report, r.status, r.amount AS order_amount,
       count(f.event_id) AS fill_count, coalesce(sum(f.amount), 0) AS filled_amount,
       sum(f.price * f.amount) / sum(f.amount) AS avg_fill_price, coalesce(sum(f.fee_cost), 0) AS fee_cost
FROM reports r FULL JOIN (FROM executions WHERE order_id IS NOT NULL) f USING (account_id, order_id)
GROUP BY ALL
