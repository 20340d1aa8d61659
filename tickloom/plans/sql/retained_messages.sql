SELECT *, (row_number() OVER (PARTITION BY stream_key ORDER BY msg_id DESC))::INT AS recency
FROM (SELECT DISTINCT stream_key, msg_id, make_timestamp(epoch_us(published_at)) AS published_at FROM stream_messages)
QUALIFY recency <= 1000
