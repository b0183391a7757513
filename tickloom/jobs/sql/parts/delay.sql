CAST(epoch(date_trunc('second', ingestion_time)) - epoch(date_trunc('second', event_time)) AS BIGINT)
