WITH messages AS $file_messages, ticks AS $clean_ticks
SELECT * FROM $health
