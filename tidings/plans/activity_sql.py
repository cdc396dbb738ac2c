"""The topic activity jobs stated in DuckDB SQL, for tests."""

from tidings.operators.records_sql import INGEST_POSTS_SQL
from tidings.schema import SUBSCRIBED_TOPICS

HOURLY_ACTIVITY_SQL = f"""
WITH posts AS ({INGEST_POSTS_SQL})
SELECT topic, date_trunc('hour', timestamp) AS hour, count(*) AS posts,
       count(DISTINCT user_screen_name) AS authors,
       sum(coalesce(favorite_count, 0)::BIGINT + coalesce(quote_count, 0) + coalesce(reply_count, 0)
           + coalesce(retweet_count, 0))::BIGINT AS engagement
FROM posts GROUP BY 1, 2
"""

USER_PROFILES_SQL = f"""
WITH posts AS ({INGEST_POSTS_SQL}), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_screen_name
                               ORDER BY timestamp DESC, topic DESC, partition DESC, "offset" DESC) AS place,
         count(*) OVER (PARTITION BY user_screen_name) AS posts,
         min(timestamp) OVER (PARTITION BY user_screen_name) AS first_seen,
         max(timestamp) OVER (PARTITION BY user_screen_name) AS last_seen
  FROM posts WHERE user_screen_name IS NOT NULL
)
SELECT user_screen_name, user_name, user_favourites_count, user_followers_count, user_friends_count,
       user_statuses_count, posts, first_seen, last_seen
FROM ordered WHERE place = 1
"""

AUTHOR_SESSIONS_SQL = f"""
WITH posts AS ({INGEST_POSTS_SQL}), paused AS (
  SELECT user_screen_name, topic, timestamp, row_number() OVER w AS place,
         coalesce(timestamp - lag(timestamp) OVER w >= INTERVAL 30 MINUTE, true) AS starts
  FROM posts WHERE user_screen_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_screen_name ORDER BY timestamp, topic, partition, "offset")
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_screen_name ORDER BY place) AS session FROM paused
)
SELECT user_screen_name, min(timestamp) AS started, max(timestamp) AS ended, count(*) AS posts, count(DISTINCT topic) AS topics
FROM numbered GROUP BY user_screen_name, session
"""

LOST_RECORDS_SQL = f"""
WITH present AS (
  SELECT DISTINCT topic, partition, "offset", timestamp FROM envelopes
  WHERE topic IN ({", ".join(f"'{t}'" for t in SUBSCRIBED_TOPICS)})
), paired AS (
  SELECT *, lead("offset") OVER w AS next, lead(timestamp) OVER w AS until
  FROM present WINDOW w AS (PARTITION BY topic, partition ORDER BY "offset")
)
SELECT topic, partition, "offset" + 1 AS first_offset, next - 1 AS last_offset, next - "offset" - 1 AS records,
       timestamp AS since, until
FROM paired WHERE next > "offset" + 1
"""

FEED_DELAY_SQL = f"""
WITH posts AS ({INGEST_POSTS_SQL}), dated AS (
  SELECT topic, timestamp, CASE
    WHEN regexp_full_match(created_at, '-?[0-9]+') THEN TRY_CAST(created_at AS BIGINT)
    ELSE epoch_ms(coalesce(try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y'),
                           try_strptime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(created_at, '%Y-%m-%d %H:%M:%S')))
    END AS written FROM posts
), delays AS (
  SELECT topic, timestamp, floor(epoch_us(timestamp) / 1000)::BIGINT - written AS delay FROM dated
)
SELECT topic, timestamp::DATE AS day, count(*) AS posts, count(*) - count(delay) AS undated,
       quantile_disc(delay, 0.5) AS median_ms, quantile_disc(delay, 0.95) AS p95_ms
FROM delays GROUP BY ALL
"""

RELATED_TICKERS_SQL = f"""
WITH posts AS ({INGEST_POSTS_SQL}), named AS (
  SELECT DISTINCT topic, partition, "offset", user_screen_name AS author, upper(word[2:]) AS ticker
  FROM (SELECT *, unnest(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}_$]+')) AS word FROM posts)
  WHERE regexp_full_match(word, '\\$[A-Za-z]+')
), alone AS (SELECT ticker, count(*) AS n FROM named GROUP BY 1)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS posts, count(DISTINCT a.author) AS authors,
       count(*)::DOUBLE * (SELECT count(DISTINCT (topic, partition, "offset")) FROM named) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM named a JOIN named b ON (a.topic, a.partition, a."offset") = (b.topic, b.partition, b."offset") AND a.ticker < b.ticker
JOIN alone x ON x.ticker = a.ticker JOIN alone y ON y.ticker = b.ticker
GROUP BY 1, 2
"""

_FIELDS = (
    "created_at user_name user_screen_name user_favourites_count user_followers_count user_friends_count"
    " user_statuses_count favorite_count quote_count reply_count retweet_count text timestamp"
).split()

RECONCILE_STORE_SQL = f"""
WITH posts AS ({INGEST_POSTS_SQL}), stored AS (
  SELECT topic, partition, "offset", count(*) AS documents FROM stored_posts
  WHERE partition IS NOT NULL AND "offset" IS NOT NULL GROUP BY ALL
), wrong AS (
  SELECT DISTINCT s.topic, s.partition, s."offset" FROM stored_posts s JOIN posts p USING (topic, partition, "offset")
  WHERE {" OR ".join(f"s.{f} IS DISTINCT FROM p.{f}" for f in _FIELDS)}
), met AS (
  SELECT topic, partition, "offset", coalesce(documents, 0) AS documents,
         CASE WHEN documents IS NULL THEN 'missing' WHEN p.topic IS NULL THEN 'unmatched'
              WHEN w.topic IS NOT NULL THEN 'differs' WHEN documents > 1 THEN 'repeated' END AS status
  FROM posts p FULL JOIN stored s USING (topic, partition, "offset") LEFT JOIN wrong w USING (topic, partition, "offset")
)
SELECT topic, partition, "offset", documents::BIGINT AS documents, status FROM met WHERE status IS NOT NULL
"""
