-- Raw records of the seven subscribed topics, one per identity.
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType
FROM envelopes
WHERE topic IN ('Financial', 'Trend', 'Tweet.AAPL', 'Tweet.MSFT', 'Tweet.GOOGL', 'Tweet.GS', 'Tweet.WMT')
