-- One topic record per (topic, partition, offset).
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType
FROM envelopes
