-- The elements of the payloads that are JSON arrays.
SELECT * EXCLUDE (payload, doc), (generate_subscripts(doc -> '$[*]', 1) - 1)::INT AS item_no,
       unnest(doc -> '$[*]') AS item
FROM payload_documents
