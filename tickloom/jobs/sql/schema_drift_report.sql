WITH messages AS (FROM bronze_ticks),
fields AS (
    SELECT ingestion_time, unnest(map_entries(CASE WHEN is_object THEN raw_json END::JSON::MAP(VARCHAR, JSON))) AS field
    FROM $typed_messages
)
SELECT
    field.key AS field_name,
    CASE coalesce(json_type(field.value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_kind,
    count(*) AS messages,
    min(ingestion_time) AS first_seen,
    max(ingestion_time) AS last_seen,
    field_name IN (
        'event_id', 'symbol', 'event_time', 'price', 'volume', 'bid', 'ask', 'exchange', 'sequence_number',
        'producer_time', 'anomaly_hint'
    ) AS declared
FROM fields
GROUP BY 1, 2
