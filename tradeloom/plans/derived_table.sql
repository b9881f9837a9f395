SELECT * EXCLUDE (message) FROM message_values
