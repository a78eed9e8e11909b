"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL states exactly.

Each constant computes the same rows as the job of the same name, over views
named after the stored tables. Tests compare the Spark jobs with them.
"""

# Mean positivity per (batch, user); null users form one group per batch.
USER_AVG_POSITIVITY = """
SELECT "timestamp" AS batch_ts, userId, avg(CAST(positivity AS DOUBLE)) AS avg_positivity
FROM indexed_docs GROUP BY "timestamp", userId
"""

# Mean negativity per (batch, user); null users form one group per batch.
USER_AVG_NEGATIVITY = """
SELECT "timestamp" AS batch_ts, userId, avg(CAST(negativity AS DOUBLE)) AS avg_negativity
FROM indexed_docs GROUP BY "timestamp", userId
"""

# Both means per (batch, user) for users with an id.
USER_SENTIMENT = """
SELECT "timestamp" AS batch_ts, userId,
       avg(CAST(negativity AS DOUBLE)) AS avg_negativity, avg(CAST(positivity AS DOUBLE)) AS avg_positivity
FROM indexed_docs WHERE userId IS NOT NULL GROUP BY "timestamp", userId
"""

# Routing fields of every document.
PROJECT_ROUTING = """
SELECT doc_id, platform, userId, groupId FROM indexed_docs
"""

_DECISION_ROWS = """
WITH means AS (
  SELECT "timestamp" AS batch_ts, userId,
         avg(CAST(negativity AS DOUBLE)) AS avg_negativity, avg(CAST(positivity AS DOUBLE)) AS avg_positivity
  FROM indexed_docs WHERE userId IS NOT NULL GROUP BY "timestamp", userId)
SELECT d.doc_id, m.batch_ts, m.userId, m.avg_negativity, m.avg_positivity, d.platform, d.groupId
FROM indexed_docs d JOIN means m ON d."timestamp" = m.batch_ts AND d.userId = m.userId
"""

# Decision rows: each document of a known user with the user's batch means.
MESSAGE_USER_SENTIMENT = _DECISION_ROWS

# Decision rows of users whose mean positivity is strictly below their mean negativity.
FLAG_NEGATIVE_USERS = f"""
SELECT * FROM ({_DECISION_ROWS}) WHERE avg_positivity < avg_negativity
"""

# Each flagged (batch, user) once, with both means and the message count.
FLAGGED_USERS = """
SELECT "timestamp" AS batch_ts, userId,
       avg(CAST(positivity AS DOUBLE)) AS avg_positivity, avg(CAST(negativity AS DOUBLE)) AS avg_negativity,
       count(*) AS n_messages
FROM indexed_docs WHERE userId IS NOT NULL GROUP BY "timestamp", userId
HAVING avg(CAST(positivity AS DOUBLE)) < avg(CAST(negativity AS DOUBLE))
"""

# One ban action per document of a flagged user.
BAN_ACTIONS = f"""
SELECT doc_id, batch_ts, platform, userId, 'ban' AS message, groupId
FROM ({_DECISION_ROWS}) WHERE avg_positivity < avg_negativity
"""

# Ban actions without repeats within a batch.
DISTINCT_BAN_ACTIONS = f"""
SELECT DISTINCT batch_ts, platform, userId, message, groupId FROM ({BAN_ACTIONS})
"""

# Ban actions where a user is the pair (platform, userId).
BAN_ACTIONS_PLATFORM_SCOPED = """
WITH means AS (
  SELECT "timestamp" AS batch_ts, platform, userId,
         avg(CAST(negativity AS DOUBLE)) AS an, avg(CAST(positivity AS DOUBLE)) AS ap
  FROM indexed_docs WHERE userId IS NOT NULL AND platform IS NOT NULL
  GROUP BY "timestamp", platform, userId)
SELECT d.doc_id, m.batch_ts, d.platform, d.userId, 'ban' AS message, d.groupId
FROM indexed_docs d
JOIN means m ON d."timestamp" = m.batch_ts AND d.platform = m.platform AND d.userId = m.userId
WHERE m.ap < m.an
"""

# One row per group of identical documents: smallest id and the group size.
DEDUPE_INDEX_DOCUMENTS = """
SELECT min(doc_id) AS doc_id, platform, userId, message, groupId, positivity, negativity, "timestamp",
       count(*) AS n_copies
FROM indexed_docs
GROUP BY platform, userId, message, groupId, positivity, negativity, "timestamp"
"""

# Lexicon entries with a finite valence in [-4, 4].
LOAD_LEXICON = """
SELECT token, valence FROM sentiment_lexicon
WHERE token IS NOT NULL AND valence IS NOT NULL AND NOT isnan(valence) AND valence BETWEEN -4 AND 4
"""

# Rules of a known kind whose valence is given exactly for idioms, with their word count.
LOAD_LEXICON_RULES = """
SELECT phrase, kind, valence, CAST(len(string_split(phrase, ' ')) AS INTEGER) AS n_words
FROM lexicon_rules
WHERE phrase IS NOT NULL AND kind IN ('booster', 'dampener', 'negator', 'idiom')
  AND ((kind = 'idiom') = (valence IS NOT NULL))
"""

# Every stored payload, as stored.
EXTRACT_PAYLOAD = """
SELECT payload AS value FROM chat_feed
"""

# One row per topic record (copies of a record are identical rows).
DEDUPE_FEED_RECORDS = """
SELECT DISTINCT kafka_partition, kafka_offset, record_key, payload, broker_ts FROM chat_feed
"""

# Runs of offsets without a record, with the 15-second arrival batches of the records on either side.
ARCHIVE_GAPS = """
WITH placed AS (
  SELECT kafka_partition, kafka_offset, min(time_bucket(INTERVAL '15 seconds', broker_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS batch
  FROM chat_feed GROUP BY ALL
), neighbours AS (
  SELECT *, lag(kafka_offset) OVER w AS before, lag(batch) OVER w AS batch_before
  FROM placed WINDOW w AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
)
SELECT kafka_partition, before + 1 AS first_missing, kafka_offset - 1 AS last_missing, kafka_offset - before - 1 AS n_missing,
       batch_before, batch AS batch_after
FROM neighbours WHERE kafka_offset > before + 1
"""
