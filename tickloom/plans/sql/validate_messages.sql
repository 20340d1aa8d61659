WITH messages AS (
    SELECT DISTINCT msg_id, try_cast(data AS JSON) AS doc, split(stream_key, ':') AS parts,
           if(len(parts) >= 5, parts[-1] || '_' || parts[3], NULL) AS target_table
    FROM stream_messages
), faults AS (
    SELECT msg_id,
           min(name) FILTER ((doc ->> name) IS NULL AND name NOT IN ('trade_sequence', 'local_timestamp')) AS missing,
           min(name) FILTER ((doc ->> name) IS NOT NULL AND NOT CASE type
               WHEN 'text' THEN json_type(doc -> name) = 'VARCHAR'
               WHEN 'integer' THEN regexp_full_match(doc ->> name, '-?\d+(\.0*)?')
               WHEN 'number' THEN try_cast(doc ->> name AS DOUBLE) IS NOT NULL
               ELSE json_type(doc -> name) = 'ARRAY'
                    AND list_count(try_cast(doc -> name AS DOUBLE[])) = json_array_length(doc -> name) END) AS mistyped
    FROM messages JOIN record_fields USING (target_table)
    WHERE json_type(doc) = 'OBJECT'
    GROUP BY msg_id
)
SELECT msg_id, target_table,
       CASE WHEN target_table IS NULL THEN 'bad_key'
            WHEN target_table NOT IN (SELECT target_table FROM record_fields) THEN 'unknown_feed'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN mistyped IS NOT NULL THEN 'bad_type'
            ELSE 'ok' END AS status,
       coalesce(missing, mistyped) AS bad_field
FROM messages LEFT JOIN faults USING (msg_id)
