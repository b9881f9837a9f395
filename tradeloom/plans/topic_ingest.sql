SELECT * EXCLUDE (topic) FROM landed WHERE topic = 'trades_stream'
