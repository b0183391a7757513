WITH loaded AS $loaded_ticks
SELECT * FROM $first_valid_copies
