WITH messages AS (FROM bronze_ticks)
SELECT * FROM $loaded_ticks
