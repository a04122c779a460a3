"""Reference SQL for the page jobs that need no HTML parsing, over
``listing_pages`` (DuckDB dialect). Tests run it and compare."""

_QUERY = r"regexp_extract(url, '\?([^#]*)', 1)"
PAGE_NO = (f"CASE WHEN url IS NULL THEN NULL "
           f"WHEN NOT regexp_matches({_QUERY}, '(^|&)page=') THEN 1 "
           f"ELSE TRY_CAST(regexp_extract({_QUERY}, '(^|&)page=([^&]*)', 2) AS INTEGER) END")

PAGE_SCAN = f"""
SELECT page_id, {PAGE_NO} AS page_no, url, timezone('UTC', fetched_at) AS fetched_at, status, html
FROM listing_pages
"""

PAGE_REFETCH_DEDUP = f"""
WITH p AS (SELECT *, {PAGE_NO} AS page_no FROM listing_pages),
r AS (
  SELECT *, row_number() OVER (PARTITION BY page_no ORDER BY fetched_at DESC, page_id DESC) AS rn,
         count(DISTINCT page_id) OVER (PARTITION BY page_no) AS fetches
  FROM p)
SELECT page_no, page_id, url, timezone('UTC', fetched_at) AS fetched_at, status, html, fetches
FROM r WHERE rn = 1
"""
