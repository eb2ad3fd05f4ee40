"""Reference SQL (DuckDB dialect) for the scoring jobs.

Each constant states, over the landed tables registered as views under their
own names, what the job of the same name returns.  Tests run them in DuckDB
and compare with the Spark job.  Shared steps are written once as CTE text.
"""

from __future__ import annotations

# Landed rows that pass validation, typed.
VALID_NAV_ROWS = r"""
valid AS (
  SELECT account_id,
         CAST(strptime(report_date, '%Y%m%d') AS DATE) AS date,
         CAST(regexp_replace(total, '^\s+|\s+$', '', 'g') AS DOUBLE) AS nav,
         fetched_at, row_id
  FROM nav_rows
  WHERE account_id IS NOT NULL AND account_id <> ''
    AND report_date IS NOT NULL AND regexp_full_match(report_date, '[0-9]{8}')
    AND try_strptime(report_date, '%Y%m%d') IS NOT NULL AND report_date NOT LIKE '0000%'
    AND total IS NOT NULL
    AND regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
)"""

# One clean NAV per account and date: the latest delivery, ties to the larger row id.
CLEAN_NAV = VALID_NAV_ROWS + r""",
nav AS (
  SELECT account_id, date, nav, fetched_at, row_id FROM valid
  QUALIFY row_number() OVER (PARTITION BY account_id, date ORDER BY fetched_at DESC, row_id DESC) = 1
)"""

BENCHMARK_CLOSES_CTE = r"""
closes AS (
  SELECT quote_date AS date, max(close) AS close FROM index_quotes
  WHERE symbol = 'MKT500' AND quote_date >= DATE '2026-01-08' AND close IS NOT NULL
  GROUP BY quote_date
)"""

# Scoring-period NAV with unfunded days filled, its lags and log returns.
RETURNS_CTE = CLEAN_NAV + "," + BENCHMARK_CLOSES_CTE + r""",
base AS (
  SELECT n.account_id, n.date, CASE WHEN n.nav = 0 THEN 1000000.0 ELSE n.nav END AS nav, c.close
  FROM nav n LEFT JOIN closes c ON c.date = n.date
  WHERE n.date >= DATE '2026-02-07'
),
lagged AS (
  SELECT *, lag(nav) OVER w AS pn, lag(close) OVER w AS pc, row_number() OVER w AS i
  FROM base WINDOW w AS (PARTITION BY account_id ORDER BY date)
),
rets AS (
  SELECT *,
    CASE WHEN nav / pn > 0 AND nav / pn < 'infinity'::DOUBLE THEN ln(nav / pn) END AS r,
    CASE WHEN close / pc > 0 AND close / pc < 'infinity'::DOUBLE THEN ln(close / pc) END AS b
  FROM lagged
)"""

# Running metrics per account and date.
METRICS_CTE = RETURNS_CTE + r""",
run AS (
  SELECT *,
    count(r) OVER g AS nr, product(1 + r) OVER g AS p, stddev_samp(r) OVER g AS sd,
    regr_count(r, b) OVER g AS rn, regr_intercept(r, b) OVER g AS ra,
    regr_slope(r, b) OVER g AS rs, regr_avgy(r, b) OVER g AS ry
  FROM rets
  WINDOW g AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m1 AS (
  SELECT account_id, date, nav, close AS benchmark_close, r AS daily_return, b AS benchmark_return,
    CASE WHEN i >= 2 AND nr = i - 1 THEN
      CASE WHEN p < 0 AND i - 1 > 1 THEN NULL ELSE pow(p, 1.0 / (i - 1)) - 1 END END AS gmrr,
    CASE WHEN i >= 3 AND nr = i - 1 THEN sd END AS vol,
    CASE WHEN i >= 3 AND rn >= 1 THEN coalesce(CASE WHEN NOT isnan(ra) THEN ra END, ry) END AS alpha,
    CASE WHEN i >= 3 AND rn >= 2 AND NOT isnan(rs) THEN rs END AS beta
  FROM run
),
metrics AS (
  SELECT *, gmrr - 0.0369 / 252 AS excess_return,
    CASE WHEN gmrr IS NULL OR vol IS NULL THEN NULL
         WHEN vol = 0 THEN CASE WHEN gmrr - 0.0369 / 252 > 0 THEN 'infinity'::DOUBLE
                                WHEN gmrr - 0.0369 / 252 < 0 THEN '-infinity'::DOUBLE END
         ELSE (gmrr - 0.0369 / 252) / vol END AS sharpe
  FROM m1
)"""

LOAD_NAV_ROWS = "WITH " + CLEAN_NAV + "\nSELECT account_id, date, nav, fetched_at, row_id FROM nav"

NAV_REJECTS = r"""
SELECT row_id, account_id, report_date, total,
  CASE WHEN account_id IS NULL OR account_id = '' THEN 'account'
       WHEN report_date IS NULL OR NOT regexp_full_match(report_date, '[0-9]{8}')
            OR try_strptime(report_date, '%Y%m%d') IS NULL OR report_date LIKE '0000%' THEN 'date'
       ELSE 'total' END AS reason
FROM nav_rows
WHERE account_id IS NULL OR account_id = ''
   OR report_date IS NULL OR NOT regexp_full_match(report_date, '[0-9]{8}')
   OR try_strptime(report_date, '%Y%m%d') IS NULL OR report_date LIKE '0000%'
   OR total IS NULL
   OR NOT regexp_full_match(regexp_replace(total, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
"""

NAV_CONFLICTS = "WITH " + VALID_NAV_ROWS + r"""
SELECT account_id, date, count(*) AS deliveries, count(DISTINCT nav) AS distinct_totals,
  arg_min(nav, (fetched_at, -row_id)) AS first_nav, arg_max(nav, (fetched_at, row_id)) AS last_nav
FROM valid GROUP BY account_id, date HAVING count(DISTINCT nav) >= 2
"""

BENCHMARK_CLOSES = "WITH " + BENCHMARK_CLOSES_CTE + "\nSELECT date, close FROM closes"

INDEX_RETURNS = r"""
WITH c AS (SELECT symbol, quote_date AS date, max(close) AS close FROM index_quotes
           WHERE close IS NOT NULL GROUP BY symbol, quote_date),
l AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS pc FROM c)
SELECT symbol, date, close,
  CASE WHEN close / pc > 0 AND close / pc < 'infinity'::DOUBLE THEN ln(close / pc) END AS index_return
FROM l
"""

LOG_RETURNS = "WITH " + RETURNS_CTE + "\nSELECT account_id, date, r AS daily_return FROM rets"

BENCHMARK_RETURNS = ("WITH " + RETURNS_CTE +
                     "\nSELECT account_id, date, close AS benchmark_close, b AS benchmark_return FROM rets")

SCORE_ACCOUNTS = "WITH " + METRICS_CTE + r"""
SELECT account_id, date, nav, benchmark_close, daily_return, benchmark_return, gmrr, vol,
       alpha, beta, excess_return, sharpe FROM metrics"""

RUNNING_GMRR = "WITH " + METRICS_CTE + "\nSELECT account_id, date, gmrr FROM metrics"
RUNNING_VOLATILITY = "WITH " + METRICS_CTE + "\nSELECT account_id, date, vol FROM metrics"
RUNNING_SHARPE = "WITH " + METRICS_CTE + "\nSELECT account_id, date, excess_return, sharpe FROM metrics"
RUNNING_ALPHA_BETA = "WITH " + METRICS_CTE + "\nSELECT account_id, date, alpha, beta FROM metrics"

RUNNING_EXCESS_GMRR = "WITH " + RETURNS_CTE + r""",
x AS (
  SELECT *, count(r) OVER g AS nr, product(1 + r - 0.0369 / 252) OVER g AS p
  FROM rets WINDOW g AS (PARTITION BY account_id ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT account_id, date,
  CASE WHEN i >= 2 AND nr = i - 1 THEN
    CASE WHEN p < 0 AND i - 1 > 1 THEN NULL ELSE pow(p, 1.0 / (i - 1)) - 1 END END AS excess_gmrr
FROM x"""

GEOMETRIC_MEAN_RETURN = "WITH " + RETURNS_CTE + r"""
SELECT account_id,
  CASE WHEN count(r) = count(*) AND NOT (product(1 + r) < 0 AND count(*) > 1)
       THEN pow(product(1 + r), 1.0 / count(*)) - 1 END AS gmrr
FROM rets WHERE i > 1 GROUP BY account_id"""

VOLATILITY = "WITH " + RETURNS_CTE + r"""
SELECT account_id, CASE WHEN count(r) = count(*) AND count(*) >= 2 THEN stddev_samp(r) END AS vol
FROM rets WHERE i > 1 GROUP BY account_id"""

PERIOD_SUMMARY = "WITH " + RETURNS_CTE + r""",
s AS (
  SELECT account_id, count(*) AS n_returns,
    CASE WHEN product(1 + r) < 0 AND count(*) > 1 THEN NULL
         ELSE pow(product(1 + r), 1.0 / count(*)) - 1 END AS gmrr,
    CASE WHEN count(*) >= 2 THEN stddev_samp(r) END AS vol
  FROM rets WHERE r IS NOT NULL GROUP BY account_id
)
SELECT account_id, n_returns, gmrr, gmrr - 0.0369 / 252 AS excess_return, vol,
  CASE WHEN gmrr IS NULL OR vol IS NULL THEN NULL
       WHEN vol = 0 THEN CASE WHEN gmrr - 0.0369 / 252 > 0 THEN 'infinity'::DOUBLE
                              WHEN gmrr - 0.0369 / 252 < 0 THEN '-infinity'::DOUBLE END
       ELSE (gmrr - 0.0369 / 252) / vol END AS sharpe
FROM s"""

BENCHMARK_FIT = "WITH " + RETURNS_CTE + r""",
f AS (
  SELECT account_id, regr_count(r, b) AS n_pairs, regr_intercept(r, b) AS a, regr_slope(r, b) AS s
  FROM rets GROUP BY account_id
)
SELECT account_id, n_pairs, round(a * 252, 3) AS alpha, round(s, 3) AS beta
FROM f WHERE n_pairs >= 2 AND s IS NOT NULL AND NOT isnan(s)"""

ALIGN_RETURNS = "WITH " + RETURNS_CTE + r""",
c AS (SELECT quote_date AS date, max(close) AS close FROM index_quotes
      WHERE symbol = 'MKT500' AND close IS NOT NULL GROUP BY quote_date),
ir AS (SELECT date, CASE WHEN close / lag(close) OVER (ORDER BY date) > 0
                         THEN ln(close / lag(close) OVER (ORDER BY date)) END AS index_return FROM c)
SELECT rets.account_id, rets.date, rets.r AS account_return, ir.index_return
FROM rets JOIN ir ON ir.date = rets.date
WHERE rets.r IS NOT NULL AND ir.index_return IS NOT NULL"""

ON_REPORT_DATES = "WITH " + CLEAN_NAV + r""",
kept AS (
  SELECT account_id, date, CASE WHEN nav = 0 THEN 1000000.0 ELSE nav END AS nav FROM nav
  WHERE date BETWEEN DATE '2026-02-13' AND DATE '2026-08-07' AND dayofweek(date) = 5
),
l AS (SELECT *, lag(nav) OVER (PARTITION BY account_id ORDER BY date) AS pn FROM kept)
SELECT account_id, date, nav,
  CASE WHEN nav / pn > 0 AND nav / pn < 'infinity'::DOUBLE THEN ln(nav / pn) END AS period_return
FROM l"""

# Running alpha and beta of every account against each index symbol, as CTE text
# to follow RETURNS_CTE.
MULTI_BENCHMARK_CTE = r"""
ic AS (SELECT symbol, quote_date AS date, max(close) AS close FROM index_quotes
       WHERE quote_date >= DATE '2026-01-08' AND close IS NOT NULL GROUP BY symbol, quote_date),
syms AS (SELECT DISTINCT symbol FROM index_quotes WHERE symbol IS NOT NULL),
per AS (
  SELECT r0.account_id, r0.date, r0.r, s.symbol, ic.close
  FROM rets r0 CROSS JOIN syms s LEFT JOIN ic ON ic.symbol = s.symbol AND ic.date = r0.date
),
pl AS (SELECT *, lag(close) OVER w AS pc, row_number() OVER w AS j
       FROM per WINDOW w AS (PARTITION BY account_id, symbol ORDER BY date)),
pb AS (SELECT *, CASE WHEN close / pc > 0 AND close / pc < 'infinity'::DOUBLE
                      THEN ln(close / pc) END AS b FROM pl),
g AS (
  SELECT *, regr_count(r, b) OVER w AS rn, regr_intercept(r, b) OVER w AS ra,
         regr_slope(r, b) OVER w AS rs, regr_avgy(r, b) OVER w AS ry
  FROM pb WINDOW w AS (PARTITION BY account_id, symbol ORDER BY date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
mb AS (
  SELECT account_id, date, symbol, b AS benchmark_return,
    CASE WHEN j >= 3 AND rn >= 1 THEN coalesce(CASE WHEN NOT isnan(ra) THEN ra END, ry) END AS alpha,
    CASE WHEN j >= 3 AND rn >= 2 AND NOT isnan(rs) THEN rs END AS beta
  FROM g
)"""

MULTI_BENCHMARK_ALPHA_BETA = ("WITH " + RETURNS_CTE + "," + MULTI_BENCHMARK_CTE +
                              "\nSELECT account_id, date, symbol, benchmark_return, alpha, beta FROM mb")

# Daily yields by tenor from the first t-chart table of each rate page:
# header cells name the tenors (spaces to underscores), later rows give a
# MM/DD/YY date and one cell per tenor; N/A or a blank cell is a null rate.
RATES_CTE = r"""
yield_tables AS (
  SELECT page_id, regexp_extract(
    html, '(?is)<table[^>]*class\s*=\s*["'']?[^"''>]*\bt-chart\b[^>]*>(.*?)</table>', 1) AS tbl
  FROM yield_pages
),
yield_rows AS (
  SELECT page_id, regexp_extract_all(tbl, '(?is)<tr[^>]*>(.*?)</tr>', 1) AS rws FROM yield_tables
),
yield_cells AS (
  SELECT list_transform(regexp_extract_all(rws[1], '(?is)<t[hd][^>]*>(.*?)</t[hd]>', 1),
           lambda c: regexp_replace(regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'),
                                                   '^\s+|\s+$', '', 'g'), '\s+', '_', 'g')) AS head,
         unnest(rws[2:]) AS rw
  FROM yield_rows WHERE len(rws) > 1
),
yield_vals AS (
  SELECT head, list_transform(regexp_extract_all(rw, '(?is)<t[hd][^>]*>(.*?)</t[hd]>', 1),
           lambda c: regexp_replace(regexp_replace(c, '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')) AS vals
  FROM yield_cells
),
yield_long AS (SELECT head, vals, unnest(range(2, len(head) + 1)) AS k FROM yield_vals),
rates AS (
  SELECT CAST(try_strptime(vals[1], '%m/%d/%y') AS DATE) AS date, head[k] AS tenor,
         CASE WHEN vals[k] IS NULL OR vals[k] IN ('', 'N/A') THEN NULL
              ELSE TRY_CAST(vals[k] AS DOUBLE) END AS rate_pct
  FROM yield_long
),
rate_3mo AS (
  SELECT date, max(rate_pct) AS rate_pct FROM rates
  WHERE tenor = '3_mo' AND rate_pct IS NOT NULL AND date IS NOT NULL GROUP BY date
)"""

PARSE_YIELD_PAGES = "WITH " + RATES_CTE + "\nSELECT date, tenor, rate_pct FROM rates"

FIXED_RISK_FREE_RATE = "WITH " + RATES_CTE + r"""
SELECT date AS quote_date, rate_pct, rate_pct / 100 / 252 AS rf_daily FROM rate_3mo
WHERE date <= DATE '2026-02-07' ORDER BY date DESC LIMIT 1"""

ACCOUNT_LEDGER = "WITH " + CLEAN_NAV + "," + BENCHMARK_CLOSES_CTE + "," + RATES_CTE + r""",
rep AS (SELECT account_id, date, nav FROM nav WHERE date >= DATE '2026-02-07'),
span AS (SELECT account_id, min(date) AS lo, max(date) AS hi FROM rep GROUP BY account_id),
keys AS (
  SELECT account_id, date FROM rep
  UNION
  SELECT s.account_id, c.date FROM span s JOIN closes c ON c.date BETWEEN s.lo AND s.hi
),
led AS (
  SELECT k.account_id, k.date, round(rep.nav, 2) AS nav, q.rate_pct AS rate_3mo,
         round(c.close, 2) AS benchmark_close
  FROM keys k
  LEFT JOIN rep ON rep.account_id = k.account_id AND rep.date = k.date
  LEFT JOIN closes c ON c.date = k.date
  LEFT JOIN rate_3mo q ON q.date = k.date
),
lg AS (
  SELECT *, lag(nav) OVER w AS pn, lag(benchmark_close) OVER w AS pc
  FROM led WINDOW w AS (PARTITION BY account_id ORDER BY date)
)
SELECT account_id, date, nav, rate_3mo, benchmark_close,
  CASE WHEN nav / pn > 0 AND nav / pn < 'infinity'::DOUBLE THEN ln(nav / pn) END AS nav_return,
  CASE WHEN benchmark_close / pc > 0 AND benchmark_close / pc < 'infinity'::DOUBLE
       THEN ln(benchmark_close / pc) END AS benchmark_return
FROM lg"""

UNNEST_STATEMENTS = "WITH " + METRICS_CTE + r"""
SELECT account_id, date, nav, daily_return, gmrr, vol, sharpe,
       CAST(count(*) OVER (PARTITION BY account_id) AS INTEGER) AS n_days
FROM metrics"""
