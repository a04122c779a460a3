"""Reference SQL for the post-text jobs, over ``posts``, ``votes`` and
``poll_config`` (DuckDB dialect). Tests run it and compare."""

# Unicode White_Space characters, the set that line trimming removes.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_TRIM = f"regexp_replace(l, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"
_TRIMMED = f"list_transform(string_split(text, chr(10)), lambda l: {_TRIM})"
_KEPT = f"list_filter({_TRIMMED}, lambda l: l <> '')"

SPLIT_TRIM_LINES = f"""
SELECT post_id, CASE WHEN text IS NULL THEN NULL ELSE {_TRIMMED} END AS lines FROM posts
"""

DROP_BLANK_LINES = f"""
SELECT post_id, lines, CAST(len(lines) AS INTEGER) AS n_lines
FROM (SELECT post_id, CASE WHEN text IS NULL THEN NULL ELSE {_KEPT} END AS lines FROM posts)
"""

DROP_LINK_LINES = f"""
SELECT post_id,
       CASE WHEN text IS NULL THEN NULL ELSE list_filter({_KEPT}, lambda l: strpos(l, c.page_url) = 0) END AS lines,
       CASE WHEN text IS NULL THEN NULL
            ELSE CAST(len(list_filter({_KEPT}, lambda l: strpos(l, c.page_url) > 0)) AS INTEGER) END AS dropped
FROM posts, poll_config c
"""

ENCODE_LINES = f"""
SELECT post_id,
       CASE WHEN text IS NULL THEN NULL
            ELSE array_to_string(list_filter({_KEPT}, lambda l: strpos(l, c.page_url) = 0), '%0D%0A') END AS encoded
FROM posts, poll_config c
"""

EXTRACT_CHOICE = """
WITH s AS (SELECT post_id, string_split(coalesce(text, ''), chr(10)) AS l FROM posts)
SELECT post_id, coalesce(list_filter(list_transform(range(1, len(l) + 1),
         lambda i: CASE WHEN l[i] <> '' AND strpos(l[i], '\U0001F947') > 0 AND i < len(l) AND l[i + 1] <> ''
                   THEN l[i + 1] END), lambda x: x IS NOT NULL)[1], '') AS fund
FROM s
"""

_COMMENT_FOLD = f"""substr(list_reduce(list_prepend('0', list_filter(list_transform(
      string_split(coalesce(text, ''), chr(10)), lambda l: {_TRIM}), lambda l: l <> '')),
    lambda acc, t: CASE
      WHEN strpos(t, '→') > 0 THEN '1' || CASE WHEN split_part(t, '→', 2) <> '' AND strpos(t, c.page_url) = 0
                                             THEN split_part(t, '→', 2) ELSE substr(acc, 2) END
      WHEN substr(acc, 1, 1) = '1' AND strpos(t, c.page_url) = 0
        THEN '1' || CASE WHEN substr(acc, 2) = '' THEN t ELSE substr(acc, 2) || '%0D%0A' || t END
      ELSE acc END), 2)"""

EXTRACT_COMMENT = f"""
SELECT post_id, {_COMMENT_FOLD} AS comment FROM posts, poll_config c
"""

COMPLETE_AUTHORS = """
SELECT post_id,
       CASE WHEN coalesce(name, '') <> '' AND coalesce(twitter_id, '') <> '' THEN name ELSE '' END AS name,
       CASE WHEN coalesce(name, '') <> '' AND coalesce(twitter_id, '') <> '' THEN twitter_id ELSE '' END AS twitter_id
FROM posts
"""

CANDIDATE_KEY = """
SELECT id, fund, CASE WHEN strpos(fund, ' ') > 0 THEN substr(fund, 1, strpos(fund, ' ') - 1) ELSE fund END AS key
FROM votes
"""

DECODE_LINES = """
SELECT id, replace(comment, '%0D%0A', chr(10)) AS text FROM votes
"""

LINE_COUNT = """
SELECT id, CAST((strlen(comment) - strlen(replace(comment, '%0D%0A', ''))) / 6 + 1 AS INTEGER) AS n FROM votes
"""

POSTS_TO_VOTES = f"""
WITH p AS (SELECT DISTINCT ON (post_id) * FROM posts ORDER BY post_id),
s AS (
  SELECT p.*, c.page_url, string_split(coalesce(text, ''), chr(10)) AS l FROM p, poll_config c),
v AS (
  SELECT post_id AS id,
         coalesce(list_filter(list_transform(range(1, len(l) + 1),
           lambda i: CASE WHEN l[i] <> '' AND strpos(l[i], '\U0001F947') > 0 AND i < len(l) AND l[i + 1] <> ''
                     THEN l[i + 1] END), lambda x: x IS NOT NULL)[1], '') AS fund,
         {_COMMENT_FOLD.replace('c.page_url', 's.page_url')} AS comment,
         CASE WHEN coalesce(name, '') <> '' AND coalesce(twitter_id, '') <> '' THEN twitter_id ELSE '' END AS twitter_id,
         CASE WHEN coalesce(name, '') <> '' AND coalesce(twitter_id, '') <> '' THEN name ELSE '' END AS name,
         tweet_at
  FROM s)
SELECT id, CASE WHEN strpos(fund, ' ') > 0 THEN substr(fund, 1, strpos(fund, ' ') - 1) ELSE fund END AS ticker,
       twitter_id, name, fund, comment, tweet_at
FROM v
"""
