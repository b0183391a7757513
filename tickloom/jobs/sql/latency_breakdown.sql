WITH lags AS (
    SELECT
        *,
        epoch_us(producer_time) - epoch_us(event_time) AS producer_lag,
        epoch_us(ingestion_time) - epoch_us(producer_time) AS load_lag
    FROM silver_ticks
)
SELECT
    source_type,
    date_trunc('hour', ingestion_time) AS ingestion_hour,
    count(*) AS tick_count,
    count(producer_time) AS timed_count,
    list_sort(list(producer_lag))[(timed_count * 50 + 99) // 100] AS producer_lag_p50,
    list_sort(list(producer_lag))[(timed_count * 95 + 99) // 100] AS producer_lag_p95,
    list_sort(list(load_lag))[(timed_count * 50 + 99) // 100] AS load_lag_p50,
    list_sort(list(load_lag))[(timed_count * 95 + 99) // 100] AS load_lag_p95,
    count(*) FILTER ($delay >= 60) AS delayed_ticks,
    count(*) FILTER ($delay >= 60 AND producer_lag >= 60000000) AS delayed_at_source
FROM lags
GROUP BY 1, 2
