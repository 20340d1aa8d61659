SELECT DISTINCT msg_id, target_table, epoch_ms(published_at) AS published_ms, try_cast(data AS JSON) AS doc
FROM validate_messages JOIN stream_messages USING (msg_id)
WHERE status = 'ok'
