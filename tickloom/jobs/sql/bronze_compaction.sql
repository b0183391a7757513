SELECT
    ingestion_time::DATE AS ingestion_date,
    sum(copies)::BIGINT AS bronze_rows,
    count(*) AS distinct_rows,
    coalesce(sum(copies * strlen(raw_json)), 0)::BIGINT AS payload_bytes,
    max(ingestion_time) AS latest_ingestion_time
FROM (SELECT *, count(*) AS copies FROM bronze_ticks GROUP BY ALL)
GROUP BY ALL
