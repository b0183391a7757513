WITH messages AS $broker_messages, ticks AS $clean_ticks
SELECT * FROM $anomalies
