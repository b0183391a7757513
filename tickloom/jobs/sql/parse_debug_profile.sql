WITH messages AS (FROM bronze_ticks),
objects AS (SELECT *, CASE WHEN is_object THEN raw_json END AS doc FROM $typed_messages)
SELECT
    count(*) AS bronze_rows_checked,
    count(event_id) AS parsed_event_ids,
    count(symbol) AS parsed_symbols,
    count(doc ->> 'event_time') AS parsed_event_time_strings,
    count(event_time) FILTER (regexp_full_match(doc ->> 'event_time', '.{10}T.{8}\.\d{1,6}Z')) AS parsed_event_timestamps,
    count(*) FILTER (json_type(doc, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS parsed_prices,
    count(volume) FILTER (json_type(doc, 'volume') IN ('BIGINT', 'UBIGINT')) AS parsed_volumes
FROM objects
