"""Reference SQL for the leaderboard and report jobs, over tables named
``votes`` and ``candidates``. Tests run it on DuckDB and compare."""

RANKED_TALLY = """
WITH tally AS (
  SELECT v.ticker, count(*) AS c, any_value(k.name) AS name
  FROM votes v JOIN candidates k ON v.ticker = k.ticker
  GROUP BY v.ticker)
SELECT ticker, c, name, rank() OVER (ORDER BY c DESC) AS r FROM tally
"""

RANKING = f"""
SELECT r, c, name FROM ({RANKED_TALLY}) ORDER BY r, ticker
"""

RANKING_BY_KEY = f"""
SELECT r, c, ticker FROM ({RANKED_TALLY}) ORDER BY r, ticker
"""

ALL_VOTES = """
SELECT id, ticker, twitter_id, name, fund, comment, tweet_at FROM votes
"""

VOTE_COUNTS = """
SELECT ticker, count(*) AS c FROM votes WHERE ticker IS NOT NULL GROUP BY ticker
"""

LABELLED_COUNTS = """
SELECT v.ticker, count(*) AS c, any_value(k.name) AS name
FROM votes v JOIN candidates k ON v.ticker = k.ticker
GROUP BY v.ticker
"""

COMPETITION_RANK = f"""
SELECT ticker, c, name, r FROM ({RANKED_TALLY})
"""

FIRST_SEEN_CANDIDATES = """
SELECT ticker, arg_min_null(fund, id) AS name FROM votes WHERE ticker IS NOT NULL GROUP BY ticker
"""

TALLY_BY_NAME = f"""
SELECT c, name FROM ({LABELLED_COUNTS}) ORDER BY c DESC, ticker
"""

ORDER_TALLY = f"""
SELECT row_number() OVER (ORDER BY c DESC, ticker) AS pos, ticker, c, name
FROM ({LABELLED_COUNTS}) ORDER BY pos
"""

LABEL_VOTES = """
SELECT v.id, v.ticker, k.name AS label, v.fund, v.twitter_id, v.name, v.comment, v.tweet_at
FROM votes v JOIN candidates k ON v.ticker = k.ticker
"""

ATTACH_STANDING = f"""
SELECT v.id, v.ticker, t.c, t.r FROM votes v JOIN ({RANKED_TALLY}) t ON v.ticker = t.ticker
"""

DETAIL_ROWS = f"""
SELECT v.id, t.r, t.c, v.ticker, t.name AS fund, v.name, v.twitter_id, v.comment, v.tweet_at
FROM votes v JOIN ({RANKED_TALLY}) t ON v.ticker = t.ticker
"""

DETAIL_REPORT = f"""
SELECT r, c, ticker, fund, name, twitter_id, comment, tweet_at FROM ({DETAIL_ROWS})
ORDER BY c DESC, ticker, tweet_at NULLS FIRST, id
"""

COMMENT_LISTING = f"""
SELECT c, fund, name, twitter_id, comment, tweet_at FROM ({DETAIL_ROWS})
ORDER BY c DESC, ticker, tweet_at NULLS FIRST, id
"""

ORDER_DETAIL = f"""
SELECT row_number() OVER (ORDER BY c DESC, ticker, tweet_at NULLS FIRST, id) AS pos,
       id, c, ticker, tweet_at
FROM ({DETAIL_ROWS}) ORDER BY pos
"""

NEW_CANDIDATES = """
SELECT v.ticker, arg_min_null(v.fund, v.id) AS name
FROM votes v WHERE v.ticker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM candidates k WHERE k.ticker = v.ticker)
GROUP BY v.ticker
"""

MERGE_CANDIDATES = f"""
SELECT ticker, name, false AS is_new FROM candidates
UNION ALL
SELECT ticker, name, true AS is_new FROM ({NEW_CANDIDATES})
"""

SECTION_LABEL = f"""
SELECT ticker, r, CAST(r AS VARCHAR) || '_' || ticker AS section FROM ({RANKED_TALLY})
"""

SECTION_HEADERS = f"""
SELECT CAST(r AS VARCHAR) || '_' || ticker AS section, r, name AS fund, c
FROM ({RANKED_TALLY}) ORDER BY c DESC, ticker
"""

SECTION_ROW_NUMBERS = f"""
SELECT CAST(r AS VARCHAR) || '_' || ticker AS section,
       row_number() OVER (PARTITION BY ticker ORDER BY tweet_at NULLS FIRST, id) AS row_no,
       id, ticker, tweet_at
FROM ({DETAIL_ROWS})
"""

CANDIDATE_SECTION = f"""
SELECT row_number() OVER (ORDER BY tweet_at NULLS FIRST, id) AS row_no,
       id, r, c, name, twitter_id, comment, tweet_at
FROM ({DETAIL_ROWS}) WHERE ticker = 'Z9A0417K' ORDER BY row_no
"""

TIE_GROUPS = f"""
SELECT r, any_value(c) AS c, count(*) AS tied, r + count(*) AS next_r
FROM ({RANKED_TALLY}) GROUP BY r ORDER BY r
"""

REPORT_HEADINGS = f"""
SELECT r AS "順位", c AS "票数", name AS "ファンド名" FROM ({RANKED_TALLY}) ORDER BY r, ticker
"""

REPORT_EXPORT = f"""
SELECT CAST(r AS VARCHAR) || '_' || ticker AS section,
       row_number() OVER (PARTITION BY ticker ORDER BY tweet_at NULLS FIRST, id) AS row_no,
       r, c, ticker, fund, name AS "名前", twitter_id AS "ID",
       replace(comment, '%0D%0A', chr(10)) AS "コメント", tweet_at AS "時刻"
FROM ({DETAIL_ROWS})
"""

COMMENT_SEARCH = f"""
SELECT id, r, c, ticker, fund, replace(comment, '%0D%0A', chr(10)) AS comment, tweet_at
FROM ({DETAIL_ROWS}) WHERE strpos(comment, '低コスト') > 0
ORDER BY c DESC, ticker, tweet_at NULLS FIRST, id
"""

# Ranks of all candidates at every second in which a vote was cast.
STANDING_WHEN_CAST = """
WITH cast_votes AS (
  SELECT v.id, v.ticker, v.tweet_at AS t FROM votes v JOIN candidates k ON v.ticker = k.ticker
  WHERE regexp_full_match(v.tweet_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(v.tweet_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), before AS (
  SELECT s.t, v.ticker, count(*) AS c FROM (SELECT DISTINCT t FROM cast_votes) s JOIN cast_votes v ON v.t < s.t GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY t ORDER BY c DESC) AS r, count(*) OVER (PARTITION BY t) AS listed FROM before
), listed AS (SELECT t, max(listed) AS n FROM ranked GROUP BY t)
SELECT v.id, v.ticker, coalesce(r.c, 0) AS c_before, coalesce(r.r, coalesce(l.n, 0) + 1) AS r_before
FROM cast_votes v LEFT JOIN ranked r ON v.t = r.t AND v.ticker = r.ticker LEFT JOIN listed l ON v.t = l.t
"""
