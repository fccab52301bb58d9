"""Reference SQL of the news-store jobs, for DuckDB over the tables as views.

Merges are written as "last update per key" windows and a full outer join;
the expiry checks take the store's newest cache time as 'now', as the jobs do.
"""

from holdwise.plans.news_sql import published

STORE_ROWS = f"""
SELECT update_id, code, sha256(link) AS link_hash, substr(coalesce(title, ''), 1, 10240) AS title, link,
  coalesce(summary, '') AS summary, coalesce(content, '') AS content, coalesce(source, '') AS source,
  {published('published_raw')} AS published_at, timezone('UTC', batch_at) AS cached_at, keywords
FROM store_updates
"""

ROWS = f"""rows AS ({STORE_ROWS}),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code, link_hash ORDER BY update_id DESC) AS rn
                        FROM rows) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code, link_hash ORDER BY update_id) AS rn
                         FROM rows) WHERE rn = 1),
dated AS (SELECT code, link_hash, arg_max(published_at, update_id) AS published_at
          FROM rows WHERE published_at IS NOT NULL GROUP BY code, link_hash),
store AS (SELECT code, link_hash, title, link, summary, content, source, timezone('UTC', published_at) AS published_at,
                 timezone('UTC', cached_at) AS cached_at, keywords FROM news_store)"""

UPSERT_REFRESH = f"""
WITH {ROWS}
SELECT coalesce(s.code, l.code) AS code, coalesce(s.link_hash, l.link_hash) AS link_hash,
  CASE WHEN l.code IS NULL THEN s.title ELSE l.title END AS title,
  coalesce(s.link, f.link) AS link,
  CASE WHEN l.code IS NULL THEN s.summary ELSE l.summary END AS summary,
  CASE WHEN l.code IS NULL THEN s.content ELSE l.content END AS content,
  CASE WHEN l.code IS NULL THEN s.source ELSE l.source END AS source,
  coalesce(d.published_at, s.published_at) AS published_at,
  CASE WHEN l.code IS NULL THEN s.cached_at ELSE l.cached_at END AS cached_at,
  CASE WHEN l.code IS NULL THEN s.keywords ELSE l.keywords END AS keywords
FROM store s
FULL OUTER JOIN last l ON s.code = l.code AND s.link_hash = l.link_hash
LEFT JOIN first f ON f.code = l.code AND f.link_hash = l.link_hash
LEFT JOIN dated d ON d.code = l.code AND d.link_hash = l.link_hash
"""

UPSERT_KEEP_HEADLINE = f"""
WITH {ROWS}
SELECT coalesce(s.code, l.code) AS code, coalesce(s.link_hash, l.link_hash) AS link_hash,
  CASE WHEN s.code IS NULL THEN f.title ELSE s.title END AS title,
  CASE WHEN s.code IS NULL THEN f.link ELSE s.link END AS link,
  CASE WHEN l.code IS NULL THEN s.summary ELSE l.summary END AS summary,
  CASE WHEN l.code IS NULL THEN s.content ELSE l.content END AS content,
  CASE WHEN s.code IS NULL THEN f.source ELSE s.source END AS source,
  CASE WHEN l.code IS NULL THEN s.published_at ELSE l.published_at END AS published_at,
  CASE WHEN l.code IS NULL THEN s.cached_at ELSE l.cached_at END AS cached_at,
  CASE WHEN l.code IS NULL THEN s.keywords ELSE l.keywords END AS keywords
FROM store s
FULL OUTER JOIN last l ON s.code = l.code AND s.link_hash = l.link_hash
LEFT JOIN first f ON f.code = l.code AND f.link_hash = l.link_hash
"""

SINK_STORE = f"""
WITH {ROWS}
SELECT code, link_hash, title, link, summary, content, source, published_at, cached_at, keywords FROM last
"""

LINK_HASH = """
SELECT code, link_hash, sha256(link) AS computed, sha256(link) = link_hash AS ok FROM news_store
"""

STORE_TTL_FILTER = """
WITH a AS (SELECT max(cached_at) AS as_of FROM news_store)
SELECT code, link_hash, title, link, timezone('UTC', published_at) AS published_at,
  timezone('UTC', cached_at) AS cached_at,
  row_number() OVER (PARTITION BY code ORDER BY published_at DESC NULLS LAST, link_hash) AS rank
FROM news_store, a WHERE cached_at >= as_of - INTERVAL 24 HOUR
"""

STORE_FRESHNESS = """
WITH a AS (SELECT max(cached_at) AS as_of FROM news_store),
codes AS (SELECT code FROM holdings UNION SELECT code FROM news_store),
stats AS (SELECT code, max(cached_at) AS newest, count(*) AS stored FROM news_store GROUP BY code)
SELECT c.code, timezone('UTC', s.newest) AS newest_cached, coalesce(s.stored, 0) AS stored,
  coalesce(s.newest >= a.as_of - INTERVAL 12 HOUR, false) AS fresh
FROM codes c LEFT JOIN stats s USING (code), a
"""

STORE_TOP_K = """
SELECT code, CAST(rank AS INTEGER) AS rank, link_hash, title, link, source, published_at, summary, content FROM (
  SELECT code, link_hash, title, link, source, timezone('UTC', published_at) AS published_at, summary, content,
    row_number() OVER (PARTITION BY code ORDER BY coalesce(published_at, cached_at) DESC, link_hash) AS rank
  FROM news_store) WHERE rank <= 30
"""

SCAN_STORE = """
SELECT code, link_hash, title, link, summary, content, source, timezone('UTC', published_at) AS published_at,
  timezone('UTC', cached_at) AS cached_at, keywords
FROM news_store WHERE code IN (SELECT code FROM watchlist)
"""

NEWS_STORE_HISTORY = f"""
WITH {ROWS},
batches AS (SELECT batch_id, row_number() OVER (ORDER BY min(update_id)) AS seq FROM store_updates GROUP BY batch_id),
numbered AS (SELECT b.seq, b.batch_id, r.* FROM rows r JOIN store_updates u USING (update_id) JOIN batches b USING (batch_id)),
written AS (
  SELECT 0 AS seq, CAST(NULL AS BIGINT) AS batch_id, code, link_hash, title, link, summary, content, source, published_at, cached_at, keywords
  FROM store
  UNION ALL
  SELECT n.seq, n.batch_id, code, link_hash, title, link, summary, content, source,
    (SELECT arg_max(d.published_at, d.update_id) FROM numbered d WHERE d.code = n.code AND d.link_hash = n.link_hash AND d.seq = n.seq
     AND d.published_at IS NOT NULL), cached_at, keywords
  FROM numbered n QUALIFY row_number() OVER (PARTITION BY code, link_hash, seq ORDER BY update_id DESC) = 1),
held AS (SELECT * REPLACE (last_value(published_at IGNORE NULLS) OVER key AS published_at, first_value(link) OVER key AS link)
         FROM written WINDOW key AS (PARTITION BY code, link_hash ORDER BY seq)),
pairs AS (SELECT a.*, b.seq AS earlier, b.title AS b_title, b.summary AS b_summary, b.content AS b_content, b.source AS b_source,
            b.published_at AS b_published_at, b.keywords AS b_keywords
          FROM held a ASOF LEFT JOIN held b ON a.code = b.code AND a.link_hash = b.link_hash AND a.seq > b.seq)
SELECT CAST(seq AS BIGINT) AS seq, batch_id,
  CAST((SELECT min(seq) FROM held h WHERE h.code = p.code AND h.link_hash = p.link_hash AND h.seq > p.seq) AS BIGINT) AS until_seq,
  CASE WHEN seq = 0 THEN 'stored' WHEN earlier IS NULL THEN 'inserted' ELSE 'updated' END AS action,
  CASE WHEN earlier IS NULL THEN '' ELSE concat_ws(',',
    CASE WHEN title IS DISTINCT FROM b_title THEN 'title' END, CASE WHEN summary IS DISTINCT FROM b_summary THEN 'summary' END,
    CASE WHEN content IS DISTINCT FROM b_content THEN 'content' END, CASE WHEN source IS DISTINCT FROM b_source THEN 'source' END,
    CASE WHEN published_at IS DISTINCT FROM b_published_at THEN 'published_at' END,
    CASE WHEN keywords IS DISTINCT FROM b_keywords THEN 'keywords' END) END AS changed,
  code, link_hash, title, link, summary, content, source, published_at, cached_at, keywords
FROM pairs p
"""

REFERENCE_SQL = {
    "stream_store_upsert": UPSERT_REFRESH,
}
