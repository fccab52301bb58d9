"""Reference SQL of the ownership jobs, for DuckDB over the tables as views.

Each constant states in plain SQL what the job of the same name returns; the
tests run it and compare rows.  Shared fragments come first.
"""

# Unicode white space, as in holdwise.functions.text.SPACE_CLASS.
SPACE = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def utrim(x: str) -> str:
    return f"regexp_replace({x}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def month_of(x: str) -> str:
    return f"CAST(date_trunc('month', {day_of(x)}) AS DATE)"


def day_of(x: str) -> str:
    t = utrim(x)
    return (
        "CAST(coalesce("
        rf"CASE WHEN regexp_full_match({t}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime({t}, '%d/%m/%Y') END, "
        rf"CASE WHEN regexp_full_match({t}, '\d{{1,2}}-[A-Za-z]{{3}}-\d{{4}}') THEN try_strptime({t}, '%d-%b-%Y') END, "
        rf"CASE WHEN regexp_full_match({t}, '\d{{2}}-[A-Za-z]{{3}}-\d{{2}}') THEN try_strptime({t}, '%d-%b-%y') END"
        ") AS DATE)"
    )


CATS = ["is", "cp", "pf", "ib", "id", "mf", "sc", "fd", "ot"]


def side_sum(side: str) -> str:
    return " + ".join(f"coalesce({side}_{c}, 0)" for c in CATS)


LABEL_CASE = ("CASE category WHEN 'IS' THEN 'insurance' WHEN 'CP' THEN 'corporate' WHEN 'PF' THEN 'pension fund' "
              "WHEN 'IB' THEN 'financial institution' WHEN 'ID' THEN 'individual' WHEN 'MF' THEN 'mutual fund' "
              "WHEN 'SC' THEN 'securities company' WHEN 'FD' THEN 'foundation' WHEN 'OT' THEN 'others' END")

DATED = f"dated AS (SELECT *, {month_of('date_text')} AS month FROM holdings)"

LONG = "long AS (" + " UNION ALL ".join(
    f"SELECT code, month, '{s}' AS side, '{c.upper()}' AS category, coalesce({s}_{c}, 0) AS shares FROM dated "
    "WHERE month IS NOT NULL" for s in ("local", "foreign") for c in CATS) + ")"

SUMS = ("sums AS (SELECT code, month, side, category, CAST(sum(shares) AS BIGINT) AS shares "
        "FROM long GROUP BY code, month, side, category)")

OWNERSHIP_CHANGE_REPORT = f"""
WITH {DATED}, {LONG}, {SUMS},
framed AS (
  SELECT *,
    CAST(sum(shares) OVER (PARTITION BY code, month, side) AS BIGINT) AS side_total,
    shares - coalesce(lag(shares) OVER (PARTITION BY code, side, category ORDER BY month), shares) AS delta
  FROM sums
)
SELECT code, month, side, category, {LABEL_CASE} AS category_label,
  shares, CAST(delta AS BIGINT) AS delta, side_total,
  CASE WHEN side_total = 0 THEN NULL ELSE CAST(shares AS DOUBLE) / CAST(side_total AS DOUBLE) * 100 END AS pct,
  CASE WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status
FROM framed
"""

FLAT_REPORT = f"""
WITH report AS ({OWNERSHIP_CHANGE_REPORT})
SELECT code, side, category_label, strftime(month, '%b %Y') AS month_label, delta, shares,
  CASE WHEN pct IS NULL THEN NULL ELSE printf('%.2f', pct) || '%' END AS pct_text
FROM report
"""

FORMAT_REPORT = f"""
WITH report AS ({OWNERSHIP_CHANGE_REPORT})
SELECT code, month, side, category, format('{{:,}}', shares) AS shares_text, format('{{:,}}', delta) AS delta_text,
  CASE WHEN pct IS NULL THEN NULL ELSE printf('%.2f', pct) || '%' END AS pct_text
FROM report
"""

LABEL_CATEGORIES_POSITIONAL = f"""
WITH {DATED}, {LONG}, {SUMS}
SELECT code, month, side, category,
  CASE category WHEN 'IS' THEN 'individual' WHEN 'CP' THEN 'corporate' WHEN 'PF' THEN 'mutual fund'
    WHEN 'IB' THEN 'financial institution' WHEN 'ID' THEN 'insurance' WHEN 'MF' THEN 'securities company'
    WHEN 'SC' THEN 'pension fund' WHEN 'FD' THEN 'foundation' WHEN 'OT' THEN 'others' END AS category_label,
  shares
FROM sums
"""

LABEL_SERIES = f"""
WITH {DATED}, {LONG}, {SUMS}
SELECT code, month, CASE side WHEN 'local' THEN 'Local' ELSE 'Foreign' END || ' - ' || {LABEL_CASE} AS label, shares
FROM sums
"""

MONTHLY_SUMMARY = f"""
WITH {DATED}
SELECT code, month, CAST(sum({side_sum('local')}) AS BIGINT) AS "local",
  CAST(sum({side_sum('foreign')}) AS BIGINT) AS "foreign",
  CAST(sum({side_sum('local')}) + sum({side_sum('foreign')}) AS BIGINT) AS total
FROM dated WHERE month IS NOT NULL GROUP BY code, month
"""

SUMMARY_ROLLUP = f"""
WITH summary AS ({MONTHLY_SUMMARY})
SELECT code, strftime(month, '%Y-%m') AS month_label, "local", "foreign", total FROM summary
UNION ALL
SELECT code, 'TOTAL', CAST(sum("local") AS BIGINT), CAST(sum("foreign") AS BIGINT), CAST(sum(total) AS BIGINT)
FROM summary GROUP BY code
"""

SIDE_TOTALS = f"""
SELECT file_name, row_no, code, date_text, CAST({side_sum('local')} AS BIGINT) AS local_total,
  CAST({side_sum('foreign')} AS BIGINT) AS foreign_total
FROM holdings
"""

CATEGORY_SERIES = f"""
WITH {DATED},
sums AS (SELECT code, month, CAST(sum(coalesce(local_id, 0)) AS BIGINT) AS shares
         FROM dated WHERE month IS NOT NULL GROUP BY code, month)
SELECT code, month, shares, CAST(row_number() OVER (PARTITION BY code ORDER BY month) AS INTEGER) AS month_rank
FROM sums
"""

ORDER_MONTHS = f"""
WITH {DATED},
months AS (SELECT DISTINCT code, month FROM dated WHERE month IS NOT NULL)
SELECT code, month, CAST(dense_rank() OVER (PARTITION BY code ORDER BY month) AS INTEGER) AS month_rank,
  strftime(month, '%b %Y') AS month_label
FROM months
"""

PARSE_MONTH = f"""
SELECT file_name, row_no, date_text, {month_of('date_text')} AS month,
  strftime({month_of('date_text')}, '%b %Y') AS month_label
FROM holdings
"""

DISTINCT_CODES = """
SELECT code, CAST(row_number() OVER (ORDER BY code COLLATE "C") AS INTEGER) AS rank
FROM (SELECT DISTINCT code FROM holdings)
"""

FILTER_CODE = """
SELECT * FROM holdings WHERE code IN (SELECT code FROM watchlist)
"""

LATEST = f"""{DATED},
latest AS (SELECT code, max(month) AS latest FROM dated WHERE month IS NOT NULL GROUP BY code),
latest_rows AS (SELECT d.* FROM dated d JOIN latest l ON d.code = l.code AND d.month = l.latest)"""

LATEST_MONTH = f"""
WITH {LATEST}
SELECT file_name, row_no, code, date_text, month FROM latest_rows
"""

LATEST_CATEGORY_MIX = f"""
WITH {LATEST.replace('dated AS', 'dated0 AS').replace('FROM holdings)', 'FROM holdings), dated AS (SELECT * FROM dated0)')},
long AS (""" + " UNION ALL ".join(
    f"SELECT code, month, '{s}' AS side, '{c.upper()}' AS category, coalesce({s}_{c}, 0) AS shares FROM latest_rows"
    for s in ("local", "foreign") for c in CATS) + f"""),
sums AS (SELECT code, month, side, category, CAST(sum(shares) AS BIGINT) AS shares FROM long
         GROUP BY code, month, side, category),
framed AS (SELECT *, sum(shares) OVER (PARTITION BY code, side) AS side_total FROM sums)
SELECT code, month, side, category, {LABEL_CASE} AS category_label, shares,
  CASE WHEN side_total = 0 THEN NULL ELSE CAST(shares AS DOUBLE) / CAST(side_total AS DOUBLE) * 100 END AS pct
FROM framed
"""

LATEST_SIDE_MIX = f"""
WITH {LATEST},
sums AS (SELECT code, month, CAST(sum({side_sum('local')}) AS BIGINT) AS l,
           CAST(sum({side_sum('foreign')}) AS BIGINT) AS f FROM latest_rows GROUP BY code, month)
SELECT code, month, 'local' AS side, l AS shares,
  CASE WHEN l + f = 0 THEN NULL ELSE CAST(l AS DOUBLE) / CAST(l + f AS DOUBLE) END AS fraction FROM sums
UNION ALL
SELECT code, month, 'foreign', f, CASE WHEN l + f = 0 THEN NULL ELSE CAST(f AS DOUBLE) / CAST(l + f AS DOUBLE) END
FROM sums
"""

SHARE_OF_REPORTED_TOTAL = f"""
WITH {LATEST}
""" + " UNION ALL ".join(
    f"SELECT file_name, row_no, code, '{s}' AS side, '{c.upper()}' AS category, "
    f"CAST(coalesce({s}_{c}, 0) AS BIGINT) AS shares, "
    f"CASE WHEN reported_total IS NULL OR reported_total = 0 THEN NULL "
    f"ELSE CAST(coalesce({s}_{c}, 0) AS DOUBLE) / CAST(reported_total AS DOUBLE) * 100 END AS pct FROM latest_rows"
    for s in ("local", "foreign") for c in CATS)

COMBINED = f"""{DATED},
combined AS (""" + " UNION ALL ".join(
    f"SELECT code, month, '{c.upper()}' AS category, coalesce(local_{c}, 0) + coalesce(foreign_{c}, 0) AS shares, "
    "coalesce(reported_total, 0) AS rt FROM dated WHERE month IS NOT NULL" for c in CATS) + """),
csums AS (SELECT code, month, category, CAST(sum(shares) AS BIGINT) AS shares, CAST(sum(rt) AS BIGINT) AS total
          FROM combined GROUP BY code, month, category)"""

COMBINED_CATEGORY_SUMS = f"""
WITH {COMBINED}
SELECT code, month, category, {LABEL_CASE} AS category_label, shares, total AS reported_total_sum FROM csums
"""

COMBINED_CHANGE_TABLE = f"""
WITH {COMBINED},
framed AS (SELECT *, shares - coalesce(lag(shares) OVER (PARTITION BY code, category ORDER BY month), shares)
           AS delta FROM csums)
SELECT code, month, category, {LABEL_CASE} AS category_label, shares, total,
  CASE WHEN total = 0 THEN NULL ELSE CAST(shares AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS pct,
  CAST(delta AS BIGINT) AS delta,
  CASE WHEN delta > 0 THEN 'up' WHEN delta < 0 THEN 'down' ELSE 'flat' END AS status
FROM framed
"""

HOLDINGS_QUALITY_CHECK = f"""
SELECT file_name, count(*) AS rows,
  CAST(sum(CASE WHEN {month_of('date_text')} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_dates,
  CAST(sum(""" + " + ".join(f"(CASE WHEN {s}_{c} IS NULL THEN 1 ELSE 0 END)" for s in ("local", "foreign")
                              for c in CATS) + """) AS BIGINT) AS null_cells,
  CAST(sum(CASE WHEN reported_total IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_totals,
  count(*) - count(DISTINCT row_no) AS repeated
FROM holdings GROUP BY file_name
"""

FOREIGN_FLOW_LEADERS = f"""
WITH summary AS ({MONTHLY_SUMMARY}),
changes AS (SELECT code, month, "foreign" - lag("foreign") OVER (PARTITION BY code ORDER BY month) AS change
            FROM summary),
ranked AS (
  SELECT month, 'rise' AS direction, code, change,
    row_number() OVER (PARTITION BY month ORDER BY change DESC, code COLLATE "C") AS rank
  FROM changes WHERE change > 0
  UNION ALL
  SELECT month, 'fall', code, change, row_number() OVER (PARTITION BY month ORDER BY change ASC, code COLLATE "C")
  FROM changes WHERE change < 0)
SELECT month, direction, CAST(rank AS INTEGER) AS rank, code, CAST(change AS BIGINT) AS change
FROM ranked WHERE rank <= 10
"""

MONTHLY_CATEGORY_SUMS = f"""
WITH {DATED}
SELECT code, month, """ + ", ".join(f"CAST(sum(coalesce({s}_{c}, 0)) AS BIGINT) AS {s}_{c}"
                                   for s in ("local", "foreign") for c in CATS) + """
FROM dated WHERE month IS NOT NULL GROUP BY code, month
"""

UNPIVOT_HOLDINGS = f"""
WITH {DATED}, {LONG}, {SUMS}
SELECT code, month, side, category, shares FROM sums
"""

MONTH_END_BALANCES = f"""
WITH rows AS (SELECT code, {day_of('date_text')} AS day, file_name, row_no, {side_sum('local')} AS l, {side_sum('foreign')} AS f FROM holdings),
dated AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM rows WHERE day IS NOT NULL),
lines AS (SELECT DISTINCT ON (file_name, row_no) * FROM dated),
ends AS (SELECT code, month, max(day) AS snapshot_date, CAST(count(DISTINCT day) AS INTEGER) AS snapshots FROM lines GROUP BY code, month)
SELECT e.code, e.month, e.snapshot_date,
  (SELECT CAST(sum(l) AS BIGINT) FROM lines x WHERE x.code = e.code AND x.day = e.snapshot_date) AS local,
  (SELECT CAST(sum(f) AS BIGINT) FROM lines x WHERE x.code = e.code AND x.day = e.snapshot_date) AS foreign,
  e.snapshots,
  CAST((SELECT sum(l + f) FROM dated x WHERE x.code = e.code AND x.month = e.month)
       - (SELECT sum(l + f) FROM lines x WHERE x.code = e.code AND x.day = e.snapshot_date) AS BIGINT) AS overstated
FROM ends e
"""

# A run is told by the number of months before it that do not go its way.
ACCUMULATION_STREAKS = f"""
WITH report AS ({OWNERSHIP_CHANGE_REPORT}),
numbered AS (SELECT *, row_number() OVER series AS n, lag(shares) OVER series AS before, max(month) OVER (PARTITION BY code) AS latest
             FROM report WINDOW series AS (PARTITION BY code, side, category ORDER BY month)),
moves AS (SELECT *, n - row_number() OVER (PARTITION BY code, side, category, status ORDER BY month) AS run FROM numbered WHERE status <> 'flat')
SELECT code, side, category, min(month) AS start_month, max(month) AS end_month, status AS direction, CAST(count(*) AS INTEGER) AS months,
  CAST(sum(delta) AS BIGINT) AS change,
  CASE WHEN arg_min(before, month) <> 0 THEN CAST(sum(delta) AS DOUBLE) / CAST(arg_min(before, month) AS DOUBLE) * 100 END AS pct_change,
  max(month) = any_value(latest) AS current
FROM moves GROUP BY code, side, category, status, run
"""

STREAM_MONTHLY_SUMMARY = MONTHLY_SUMMARY

REFERENCE_SQL = {
    "ownership_change_report": OWNERSHIP_CHANGE_REPORT,
    "flat_report": FLAT_REPORT,
    "format_report": FORMAT_REPORT,
    "label_categories_positional": LABEL_CATEGORIES_POSITIONAL,
    "label_series": LABEL_SERIES,
    "monthly_summary": MONTHLY_SUMMARY,
    "summary_rollup": SUMMARY_ROLLUP,
    "side_totals": SIDE_TOTALS,
    "category_series": CATEGORY_SERIES,
    "order_months": ORDER_MONTHS,
    "parse_month": PARSE_MONTH,
    "distinct_codes": DISTINCT_CODES,
    "filter_code": FILTER_CODE,
    "latest_month": LATEST_MONTH,
    "latest_category_mix": LATEST_CATEGORY_MIX,
    "latest_side_mix": LATEST_SIDE_MIX,
    "share_of_reported_total": SHARE_OF_REPORTED_TOTAL,
    "combined_category_sums": COMBINED_CATEGORY_SUMS,
    "combined_change_table": COMBINED_CHANGE_TABLE,
    "holdings_quality_check": HOLDINGS_QUALITY_CHECK,
    "foreign_flow_leaders": FOREIGN_FLOW_LEADERS,
    "stream_monthly_summary": STREAM_MONTHLY_SUMMARY,
    "monthly_category_sums": MONTHLY_CATEGORY_SUMS,
    "unpivot_holdings": UNPIVOT_HOLDINGS,
    "month_end_balances": MONTH_END_BALANCES,
    "accumulation_streaks": ACCUMULATION_STREAKS,
}
