"""Reference SQL of the news and article jobs, for DuckDB over the tables as views.

Matching here takes one-word keywords by token equality and tries the boundary
regex for every other keyword on the items that contain it as a substring.
"""

from holdwise.plans.ownership_sql import CATS, MONTHLY_SUMMARY, day_of, utrim

WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"


def strip_tbk(x: str) -> str:
    return utrim(f"replace({x}, 'Tbk.', '')")


def clean_name(x: str) -> str:
    once = f"regexp_replace({strip_tbk(x)}, '(^|{NON_WORD})(?i:tbk)({NON_WORD}|$)', '\\1\\2', 'g')"
    twice = f"regexp_replace({once}, '(^|{NON_WORD})(?i:tbk)({NON_WORD}|$)', '\\1\\2', 'g')"
    return utrim(twice)


def published(x: str) -> str:
    t = utrim(x)
    rfc = (f"regexp_replace(regexp_replace(regexp_replace({t}, '^[A-Za-z]{{3}},\\s*', ''), "
           f"'\\s+GMT$', ' +0000'), '\\s+', ' ', 'g')")
    iso = f"regexp_replace({t}, 'Z$', '+00:00')"
    return ("timezone('UTC', coalesce("
            f"try_strptime({rfc}, '%d %b %Y %H:%M:%S %z'), try_strptime({rfc}, '%d %b %Y %H:%M %z'), "
            f"try_strptime({iso}, '%Y-%m-%dT%H:%M:%S%z'), try_strptime({iso}, '%Y-%m-%dT%H:%M:%S.%f%z')))")


CURRENT = f"""listed AS (SELECT {utrim('code')} AS code, company_name, row_pos FROM companies WHERE code IS NOT NULL),
cur AS (SELECT code, company_name AS raw_name FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY row_pos DESC) AS rn FROM listed) WHERE rn = 1)"""

KEYWORDS = CURRENT + f""",
named AS (SELECT code, CASE WHEN {strip_tbk('raw_name')} <> '' THEN {clean_name('raw_name')} END AS clean FROM cur),
kw0 AS (
  SELECT code, code AS keyword FROM named
  UNION SELECT code, code FROM watchlist
  UNION SELECT code, clean FROM named WHERE clean IS NOT NULL
  UNION SELECT code, t FROM (
    SELECT code, unnest(regexp_extract_all(clean, '{WORD}+')) AS t FROM named WHERE clean IS NOT NULL)
    WHERE length(t) > 2
  UNION SELECT code, {utrim('k')} FROM (SELECT code, unnest(string_split(extra_keywords, ',')) AS k FROM watchlist)
    WHERE {utrim('k')} <> ''),
kw AS (SELECT code, keyword FROM kw0 WHERE keyword IS NOT NULL)"""

ITEMS = f"""items AS (
  SELECT item_id, feed_url, feed_pos, item_pos, fetched_at, published_raw, source,
    {utrim('title')} AS t, {utrim('link')} AS l, coalesce({utrim('summary')}, '') AS s,
    lower({utrim('title')} || ' ' || coalesce({utrim('summary')}, '')) AS text
  FROM news_items)"""

MATCHES = KEYWORDS + ",\n" + ITEMS + f""",
kwl AS (SELECT code, lower(keyword) AS k, regexp_full_match(lower(keyword), '{WORD}+') AS simple FROM kw WHERE keyword <> ''),
pats AS (SELECT code, k,
  CASE WHEN regexp_matches(k, '^{WORD}') THEN '(^|{NON_WORD})' ELSE '{WORD}' END
  || regexp_replace(k, '([.^$|?*+()\\[\\]{{}}\\\\-])', '\\\\\\1', 'g')
  || CASE WHEN regexp_matches(k, '{WORD}$') THEN '({NON_WORD}|$)' ELSE '{WORD}' END AS pat
  FROM kwl WHERE NOT simple),
toks AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(text, '{WORD}+')) AS tok FROM items),
pairs AS (
  SELECT DISTINCT k.code, t.item_id FROM toks t JOIN kwl k ON k.simple AND t.tok = k.k
  UNION
  SELECT DISTINCT p.code, i.item_id FROM items i JOIN pats p
    ON CASE WHEN contains(i.text, p.k) THEN regexp_matches(i.text, p.pat) ELSE false END)"""

FIRSTS = MATCHES + f""",
firsts AS (
  SELECT * FROM (
    SELECT p.code, i.*, row_number() OVER (PARTITION BY p.code, i.t, i.l
                                           ORDER BY i.fetched_at, i.feed_pos, i.item_pos, i.item_id) AS rn
    FROM pairs p JOIN items i USING (item_id)) WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY published_at DESC NULLS LAST, fetched_at, feed_pos,
                                                          item_pos, item_id) AS rank
  FROM (SELECT *, {published('published_raw')} AS published_at FROM firsts))"""

SCAN_COMPANIES = f"""
WITH {CURRENT}
SELECT code, {strip_tbk('raw_name')} AS company_name FROM cur
"""

CLEAN_COMPANY_NAME = f"""
SELECT row_pos, {clean_name('company_name')} AS clean_name FROM companies
"""

EXPAND_ALIASES = f"""
WITH {KEYWORDS}
SELECT code, string_agg(keyword, ', ' ORDER BY lower(keyword), keyword) AS keywords, CAST(count(*) AS INTEGER) AS n
FROM kw GROUP BY code
"""

SPLIT_EXTRA_KEYWORDS = f"""
SELECT DISTINCT code, {utrim('k')} AS keyword
FROM (SELECT code, unnest(string_split(extra_keywords, ',')) AS k FROM watchlist)
WHERE {utrim('k')} <> ''
"""

LOOKUP_COMPANY = f"""
WITH {CURRENT}
SELECT h.code, {strip_tbk('c.raw_name')} AS company_name
FROM (SELECT DISTINCT code FROM holdings) h LEFT JOIN cur c USING (code)
"""

SEARCH_QUERIES = f"""
WITH {CURRENT}, named AS (SELECT code, {strip_tbk('raw_name')} AS name FROM cur),
q AS (SELECT code, name, CASE WHEN name IS NULL THEN code ELSE code || ' ' || name END AS query FROM named)
SELECT code, query, replace(url_encode(query), '%20', '+') AS encoded,
  CASE WHEN name IS NULL THEN '"' || code || '"' ELSE '"' || code || '" OR "' || name || '"' END AS or_form
FROM q
"""

SELECT_SOURCES = """
SELECT item_id, feed_url, title, link FROM news_items
"""

MATCH_NEWS = f"""
WITH {MATCHES}
SELECT code, item_id FROM pairs
"""

FOUND = MATCHES + """,
found AS (
  SELECT DISTINCT k.code, k.k, t.item_id FROM toks t JOIN kwl k ON k.simple AND t.tok = k.k
  UNION
  SELECT DISTINCT p.code, p.k, i.item_id FROM items i JOIN pats p
    ON CASE WHEN contains(i.text, p.k) THEN regexp_matches(i.text, p.pat) ELSE false END)"""

KEYWORD_AUDIT = f"""
WITH {FOUND},
words AS (SELECT DISTINCT code, k FROM kwl),
counted AS (SELECT *, count(*) OVER (PARTITION BY code, item_id) AS n FROM found)
SELECT w.code, w.k AS keyword, count(c.item_id) AS items, count(CASE WHEN c.n = 1 THEN 1 END) AS only_items,
  (SELECT count(*) FROM words o WHERE o.k = w.k) AS codes
FROM words w LEFT JOIN counted c ON c.code = w.code AND c.k = w.k GROUP BY w.code, w.k
"""

NEWS_SUBJECTS = f"""
WITH {FOUND},
sets AS (SELECT item_id, code, list(k) AS ks, count(*) AS matched, count(*) OVER (PARTITION BY item_id) AS candidates
         FROM found GROUP BY item_id, code)
SELECT item_id, code, matched, candidates FROM sets s
WHERE NOT EXISTS (SELECT 1 FROM sets o WHERE o.item_id = s.item_id AND o.matched > s.matched AND list_has_all(o.ks, s.ks))
"""

OWNERSHIP_ALERTS = f"""
WITH {FIRSTS},
lines AS (SELECT DISTINCT ON (file_name, row_no) *, {day_of('date_text')} AS day FROM holdings),
dates AS (SELECT code, CAST(date_trunc('month', day) AS DATE) AS month, max(day) AS snapshot_date FROM lines WHERE day IS NOT NULL
          GROUP BY ALL),
periods AS (SELECT *, lag(snapshot_date) OVER (PARTITION BY code ORDER BY month) AS previous_date FROM dates),
last_lines AS (SELECT p.month, l.* FROM lines l JOIN periods p ON l.code = p.code AND l.day = p.snapshot_date),
balances AS (""" + " UNION ALL ".join(
    f"SELECT code, month, '{s}' AS side, '{c.upper()}' AS category, CAST(sum(coalesce({s}_{c}, 0)) AS BIGINT) AS shares "
    "FROM last_lines GROUP BY code, month" for s in ("local", "foreign") for c in CATS) + """),
moves AS (SELECT *, shares - lag(shares) OVER (PARTITION BY code, side, category ORDER BY month) AS change FROM balances),
framed AS (SELECT *, count(change) OVER earlier AS n, avg(change) OVER earlier AS usual, stddev_samp(change) OVER earlier AS spread
           FROM moves WINDOW earlier AS (PARTITION BY code, side, category ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
alerts AS (SELECT * FROM framed JOIN periods USING (code, month) WHERE n = 12 AND abs(change - usual) > 3 * spread),
told AS (SELECT a.code, a.month, count(*) AS stories, list(r.t ORDER BY r.rank)[1:5] AS headlines
         FROM (SELECT DISTINCT code, month, previous_date, snapshot_date FROM alerts) a JOIN ranked r
           ON r.code = a.code AND CAST(r.published_at AS DATE) > a.previous_date AND CAST(r.published_at AS DATE) <= a.snapshot_date
         GROUP BY a.code, a.month)
SELECT code, month, side, category, snapshot_date, change, usual, CASE WHEN spread <> 0 THEN (change - usual) / spread END AS score,
  coalesce(stories, 0) AS stories, coalesce(headlines, []) AS headlines
FROM alerts LEFT JOIN told USING (code, month)
"""

COMPANY_NEWS = f"""
WITH {FIRSTS}
SELECT code, rank, item_id, t AS title, l AS link, published_at FROM ranked
"""

TOP_NEWS = f"""
WITH {FIRSTS}
SELECT code, rank, item_id FROM ranked WHERE rank <= 25
"""

DEDUPE_NEWS = f"""
WITH {ITEMS}
SELECT title, link, item_id, copies FROM (
  SELECT t AS title, l AS link, item_id, count(*) OVER (PARTITION BY t, l) AS copies,
    row_number() OVER (PARTITION BY t, l ORDER BY fetched_at, feed_pos, item_pos, item_id) AS rn
  FROM items) WHERE rn = 1
"""

ORDER_NEWS = f"""
SELECT item_id, published_at,
  row_number() OVER (ORDER BY published_at DESC NULLS LAST, fetched_at, feed_pos, item_pos, item_id) AS rank
FROM (SELECT *, {published('published_raw')} AS published_at FROM news_items)
"""

PARSE_PUBLISHED = f"""
SELECT item_id, published_raw, {published('published_raw')} AS published_at FROM news_items
"""

NEWS_DIGEST = f"""
SELECT item_id,
  CASE WHEN coalesce({utrim('title')}, '') = '' THEN '(tanpa judul)' ELSE {utrim('title')} END AS headline,
  coalesce(link, '') AS link,
  coalesce(source, '') || ' • ' || coalesce(published_raw, '') AS byline
FROM news_items
"""

FEED_HEALTH = f"""
WITH stats AS (
  SELECT feed_url, count(*) AS items, count(DISTINCT CASE WHEN link <> '' THEN link END) AS distinct_links,
    CAST(sum(CASE WHEN coalesce({utrim('title')}, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_titles,
    CAST(sum(CASE WHEN {published('published_raw')} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates,
    timezone('UTC', max(fetched_at)) AS last_fetch
  FROM news_items GROUP BY feed_url)
SELECT f.label, f.feed_url, coalesce(items, 0) AS items, coalesce(distinct_links, 0) AS distinct_links,
  coalesce(empty_titles, 0) AS empty_titles, coalesce(bad_dates, 0) AS bad_dates, last_fetch
FROM feed_sources f LEFT JOIN stats USING (feed_url)
"""

NEWS_MENTIONS_MONTHLY = f"""
WITH {MATCHES},
summary AS ({MONTHLY_SUMMARY}),
fc AS (SELECT code, month, "foreign" - lag("foreign") OVER (PARTITION BY code ORDER BY month) AS foreign_change
       FROM summary),
stories AS (
  SELECT code, month, count(*) AS stories FROM (
    SELECT DISTINCT p.code, CAST(date_trunc('month', i.fetched_at) AS DATE) AS month, i.t, i.l
    FROM pairs p JOIN items i USING (item_id)) GROUP BY code, month)
SELECT s.code, s.month, s.stories, CAST(fc.foreign_change AS BIGINT) AS foreign_change
FROM stories s LEFT JOIN fc USING (code, month)
"""

FILTER_HTML_RESPONSES = """
SELECT link, status, content_type, html, timezone('UTC', fetched_at) AS fetched_at FROM article_responses
WHERE link <> '' AND status < 400 AND contains(content_type, 'text/html')
"""

REFERENCE_SQL = {
    "scan_companies": SCAN_COMPANIES,
    "clean_company_name": CLEAN_COMPANY_NAME,
    "expand_aliases": EXPAND_ALIASES,
    "split_extra_keywords": SPLIT_EXTRA_KEYWORDS,
    "lookup_company": LOOKUP_COMPANY,
    "search_queries": SEARCH_QUERIES,
    "select_sources": SELECT_SOURCES,
    "match_news": MATCH_NEWS,
    "company_news": COMPANY_NEWS,
    "keyword_audit": KEYWORD_AUDIT,
    "news_subjects": NEWS_SUBJECTS,
    "ownership_alerts": OWNERSHIP_ALERTS,
    "top_news": TOP_NEWS,
    "dedupe_news": DEDUPE_NEWS,
    "order_news": ORDER_NEWS,
    "parse_published": PARSE_PUBLISHED,
    "news_digest": NEWS_DIGEST,
    "feed_health": FEED_HEALTH,
    "news_mentions_monthly": NEWS_MENTIONS_MONTHLY,
    "filter_html_responses": FILTER_HTML_RESPONSES,
}
