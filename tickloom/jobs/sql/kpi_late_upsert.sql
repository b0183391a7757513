WITH loaded AS (FROM parsed_ticks ANTI JOIN silver_ticks USING (event_id)),
ticks AS (SELECT *, false AS is_new FROM silver_ticks UNION ALL SELECT *, true FROM $first_valid_copies),
actions AS (
    SELECT
        date_trunc('minute', event_time) AS window_start,
        symbol,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
    FROM ticks
    GROUP BY 1, 2
)
SELECT * FROM $minute_kpis JOIN actions USING (window_start, symbol)
