SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM price_topic
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
