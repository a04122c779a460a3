"""Reference SQL for the data checks, over ``votes``, ``candidates`` and
``poll_config``. Tests run it on DuckDB and compare."""

from polltally.plans.posts_sql import WHITE_SPACE_CLASS

LABEL_VARIANTS = """
WITH pairs AS (
  SELECT ticker, fund, count(*) AS votes, min(id) AS first_id
  FROM votes WHERE ticker IS NOT NULL AND fund IS NOT NULL GROUP BY ticker, fund)
SELECT ticker, fund, votes, first_id, count(*) OVER (PARTITION BY ticker) AS variants FROM pairs
"""

REPEAT_VOTERS = """
SELECT twitter_id, count(*) AS votes, count(DISTINCT ticker) AS candidates,
       min(id) AS first_id, max(id) AS last_id
FROM votes WHERE twitter_id IS NOT NULL AND twitter_id <> ''
GROUP BY twitter_id HAVING count(*) >= 2
"""

REPEATED_POSTS = """
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids,
       ticker, twitter_id, tweet_at
FROM votes GROUP BY ticker, twitter_id, name, fund, comment, tweet_at
HAVING count(*) >= 2
"""

VOTES_OUTSIDE_WINDOW = """
WITH parsed AS (
  SELECT id, ticker, tweet_at,
         CASE WHEN regexp_full_match(tweet_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tweet_at, '%Y-%m-%d %H:%M:%S') END AS t
  FROM votes)
SELECT id, ticker, tweet_at,
       CASE WHEN t IS NULL THEN 'unparsed'
            WHEN t < (SELECT CAST(timezone('UTC', opens_at) AS TIMESTAMP) FROM poll_config) THEN 'before'
            ELSE 'after' END AS status
FROM parsed
WHERE t IS NULL
   OR t < (SELECT CAST(timezone('UTC', opens_at) AS TIMESTAMP) FROM poll_config)
   OR t > (SELECT CAST(timezone('UTC', closes_at) AS TIMESTAMP) FROM poll_config)
"""

UNMATCHED_VOTES = """
SELECT v.ticker, count(*) AS c, min(v.id) AS first_id, arg_min_null(v.fund, v.id) AS label
FROM votes v
WHERE v.ticker IS NULL OR NOT EXISTS (SELECT 1 FROM candidates k WHERE k.ticker = v.ticker)
GROUP BY v.ticker
"""

UNUSED_CANDIDATES = """
SELECT k.ticker, k.name FROM candidates k
WHERE NOT EXISTS (SELECT 1 FROM votes v WHERE v.ticker = k.ticker)
"""

CANDIDATE_LABEL_DRIFT = """
WITH seen AS (
  SELECT ticker, arg_min_null(fund, id) AS first_name, count(*) AS votes
  FROM votes WHERE ticker IS NOT NULL GROUP BY ticker)
SELECT k.ticker, k.name AS stored_name, s.first_name, s.votes
FROM candidates k JOIN seen s ON k.ticker = s.ticker
WHERE k.name IS DISTINCT FROM s.first_name
"""

RANKING_DISTINCT_VOTERS = """
WITH counted AS (
  SELECT v.ticker, count(DISTINCT NULLIF(v.twitter_id, '')) AS voters, count(*) AS c,
         any_value(k.name) AS name
  FROM votes v JOIN candidates k ON v.ticker = k.ticker GROUP BY v.ticker)
SELECT ticker, rank() OVER (ORDER BY voters DESC) AS r, voters, c, name FROM counted
"""

COMMENT_STATS_BY_CANDIDATE = """
WITH known AS (
  SELECT v.* FROM votes v JOIN candidates k ON v.ticker = k.ticker),
counted AS (
  SELECT ticker, comment,
         CASE WHEN comment IS NULL THEN NULL
              ELSE CAST((strlen(comment) - strlen(replace(comment, '%0D%0A', ''))) / 6 + 1 AS INTEGER) END AS n
  FROM known)
SELECT ticker, count(*) AS c, count(*) FILTER (WHERE comment <> '') AS with_comment,
       coalesce(sum(n), 0) AS lines, max(n) AS max_lines
FROM counted GROUP BY ticker
"""

VOTE_VALIDATION = """
SELECT id, reason FROM (
  SELECT id,
    CASE WHEN ticker IS NULL THEN 'null ticker'
         WHEN fund IS NULL THEN 'null fund'
         WHEN ticker <> CASE WHEN strpos(fund, ' ') > 0 THEN substr(fund, 1, strpos(fund, ' ') - 1) ELSE fund END
              THEN 'key mismatch'
         WHEN tweet_at IS NULL
              OR NOT regexp_full_match(tweet_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              OR try_strptime(tweet_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad time'
         WHEN name IS NULL OR twitter_id IS NULL OR comment IS NULL THEN 'null text'
    END AS reason
  FROM votes)
WHERE reason IS NOT NULL
"""

REPEATED_POST_MEMBERS = """
WITH g AS (
  SELECT ticker, twitter_id, name, fund, comment, tweet_at, count(*) AS copies, min(id) AS first_id
  FROM votes GROUP BY ALL HAVING count(*) >= 2)
SELECT g.first_id, v.id, g.copies FROM votes v JOIN g
  ON v.ticker IS NOT DISTINCT FROM g.ticker AND v.twitter_id IS NOT DISTINCT FROM g.twitter_id
 AND v.name IS NOT DISTINCT FROM g.name AND v.fund IS NOT DISTINCT FROM g.fund
 AND v.comment IS NOT DISTINCT FROM g.comment AND v.tweet_at IS NOT DISTINCT FROM g.tweet_at
"""

DAILY_VOTES = """
SELECT v.ticker, CAST(substr(v.tweet_at, 1, 10) AS DATE) AS day, count(*) AS c
FROM votes v JOIN candidates k ON v.ticker = k.ticker
WHERE regexp_full_match(v.tweet_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(v.tweet_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

RANKING_IN_WINDOW = """
WITH timely AS (
  SELECT v.* FROM votes v, poll_config p
  WHERE regexp_full_match(v.tweet_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(v.tweet_at, '%Y-%m-%d %H:%M:%S')
        BETWEEN CAST(timezone('UTC', p.opens_at) AS TIMESTAMP) AND CAST(timezone('UTC', p.closes_at) AS TIMESTAMP)),
counted AS (
  SELECT t.ticker, count(*) AS c, any_value(k.name) AS name
  FROM timely t JOIN candidates k ON t.ticker = k.ticker GROUP BY t.ticker)
SELECT ticker, rank() OVER (ORDER BY c DESC) AS r, c, name FROM counted
"""

COMMENT_TERMS = f"""
WITH known AS (
  SELECT v.ticker, v.comment FROM votes v JOIN candidates k ON v.ticker = k.ticker
  WHERE v.comment IS NOT NULL),
words AS (
  SELECT ticker, unnest(regexp_split_to_array(replace(comment, '%0D%0A', ' '),
                                              '{WHITE_SPACE_CLASS}+')) AS term FROM known),
counted AS (
  SELECT ticker, term, count(*) AS n FROM words WHERE term <> '' GROUP BY ticker, term)
SELECT ticker, pos, term, n FROM (
  SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY n DESC, term) AS pos, term, n FROM counted)
WHERE pos <= 10
"""

SWITCHED_VOTERS = """
SELECT * FROM (
  SELECT twitter_id, count(*) AS votes, min(id) AS first_id, arg_min_null(ticker, id) AS first_ticker,
         max(id) AS last_id, arg_max_null(ticker, id) AS last_ticker
  FROM votes WHERE twitter_id IS NOT NULL AND twitter_id <> '' GROUP BY twitter_id)
WHERE first_ticker IS DISTINCT FROM last_ticker
"""

LATE_VOTE_SHARE = """
WITH known AS (
  SELECT v.ticker,
         CASE WHEN regexp_full_match(v.tweet_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(v.tweet_at, '%Y-%m-%d %H:%M:%S') END AS t
  FROM votes v JOIN candidates k ON v.ticker = k.ticker),
counted AS (
  SELECT ticker, count(*) AS c,
         count(*) FILTER (WHERE t < (SELECT CAST(timezone('UTC', opens_at) AS TIMESTAMP) FROM poll_config)) AS before,
         count(*) FILTER (WHERE t > (SELECT CAST(timezone('UTC', closes_at) AS TIMESTAMP) FROM poll_config)) AS after,
         count(*) FILTER (WHERE t IS NULL) AS unparsed
  FROM known GROUP BY ticker)
SELECT ticker, c, before, after, unparsed, (before + after + unparsed) / c AS outside_share FROM counted
"""
