-- The rows of `messages` with the tick fields of their raw_json.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND ltrim(raw_json) LIKE '{%' THEN raw_json END AS doc FROM messages
)
SELECT
    * EXCLUDE (doc),
    doc IS NOT NULL AS is_object,
    doc ->> 'event_id' AS event_id,
    doc ->> 'symbol' AS symbol,
    CASE WHEN (doc ->> 'event_time') LIKE '____-__-_____:__:__%'
         THEN TRY_CAST(doc ->> 'event_time' AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN isfinite(TRY_CAST(doc ->> 'price' AS DOUBLE)) THEN TRY_CAST(doc ->> 'price' AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(doc ->> 'volume', '-?\d+') THEN TRY_CAST(doc ->> 'volume' AS BIGINT) END AS volume,
    CASE WHEN isfinite(TRY_CAST(doc ->> 'bid' AS DOUBLE)) THEN TRY_CAST(doc ->> 'bid' AS DOUBLE) END AS bid,
    CASE WHEN isfinite(TRY_CAST(doc ->> 'ask' AS DOUBLE)) THEN TRY_CAST(doc ->> 'ask' AS DOUBLE) END AS ask,
    doc ->> 'exchange' AS exchange,
    CASE WHEN regexp_full_match(doc ->> 'sequence_number', '-?\d+')
         THEN TRY_CAST(doc ->> 'sequence_number' AS BIGINT) END AS sequence_number,
    CASE WHEN (doc ->> 'producer_time') LIKE '____-__-_____:__:__%'
         THEN TRY_CAST(doc ->> 'producer_time' AS TIMESTAMPTZ) END AS producer_time,
    doc ->> 'anomaly_hint' AS anomaly_hint
FROM objects
