WITH loaded AS (FROM parsed_ticks),
versions AS (
    SELECT *, 'kept' AS merge_action FROM silver_ticks
    UNION ALL
    SELECT *, CASE WHEN event_id IN (SELECT event_id FROM silver_ticks) THEN 'replaced' ELSE 'inserted' END
    FROM $first_valid_copies
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY producer_time NULLS LAST, merge_action <> 'kept') = 1
