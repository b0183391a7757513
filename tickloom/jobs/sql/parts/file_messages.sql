SELECT
    *, $close AS ingestion_time, 'files' AS source_type,
    NULL::VARCHAR AS topic, NULL::INTEGER AS kafka_partition, NULL::BIGINT AS kafka_offset
FROM (SELECT file_name, modified_time, unnest(regexp_split_to_array(body, '\r?\n')) AS raw_json FROM tick_files)
WHERE regexp_matches(raw_json, '\S')
