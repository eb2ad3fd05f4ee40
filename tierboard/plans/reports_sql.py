"""Reference SQL (DuckDB dialect) for the report jobs over standings and metrics.

Built on the shared CTE text of ``scoring_sql`` and ``standings_sql``; the
tests run each statement in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from tierboard.plans.scoring_sql import MULTI_BENCHMARK_CTE, RATES_CTE, RETURNS_CTE
from tierboard.plans.standings_sql import CLEAN_ROSTER_CTE, PARTICIPANTS_CTE, STANDINGS_CTE

# Each participant's last scored row, and its per-symbol alpha and beta on that row.
LAST_ROWS_CTE = STANDINGS_CTE + "," + MULTI_BENCHMARK_CTE + r""",
last AS (SELECT * FROM pm QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY date DESC) = 1),
last_fits AS (
  SELECT mb.account_id, mb.symbol, mb.alpha, mb.beta
  FROM mb JOIN last ON last.account_id = mb.account_id AND last.date = mb.date
)"""

# Each participant's report rows: metrics, that day's rank and profile.
REPORTS_CTE = STANDINGS_CTE + r""",
prof AS (SELECT account_id, trader_name, website, organization
         FROM roster_clean WHERE account_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY account_id, trader_name
                                    ORDER BY website DESC NULLS LAST, organization DESC NULLS LAST) = 1),
reports AS (
  SELECT pm.*, s.tier, s.tier_rank, s.rank_label, s.overall_rank, prof.website, prof.organization
  FROM pm
  LEFT JOIN standings s ON s.trader_name = pm.trader_name AND s.date = pm.date
  LEFT JOIN prof ON prof.account_id = pm.account_id AND prof.trader_name = pm.trader_name
),
latest AS (SELECT * FROM standings WHERE date = (SELECT max(date) FROM standings))"""

_FINITE = "{x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) < 'infinity'::DOUBLE"

TOP_TIER_HISTORY = "WITH " + REPORTS_CTE + r""",
top AS (SELECT trader_name FROM latest WHERE overall_rank <= 10),
hist AS (SELECT * FROM reports WHERE trader_name IN (SELECT trader_name FROM top)),
vals AS (SELECT 'sharpe' AS metric, date, trader_name, sharpe AS value FROM hist
         UNION ALL SELECT 'gmrr', date, trader_name, gmrr FROM hist),
full_days AS (SELECT metric, date FROM vals GROUP BY metric, date
              HAVING count(value) = (SELECT count(*) FROM top))
SELECT v.metric, v.date, v.trader_name, v.value FROM vals v
JOIN full_days f ON f.metric = v.metric AND f.date = v.date"""

HONORABLE_MENTIONS = "WITH " + LAST_ROWS_CTE + r""",
scores AS (
  SELECT 'return' AS category, trader_name, excess_return AS score, -excess_return AS k FROM last
  UNION ALL SELECT 'volatility', trader_name, vol, vol FROM last
  UNION ALL SELECT 'alpha_' || f.symbol, l.trader_name, f.alpha, -f.alpha
            FROM last_fits f JOIN last l ON l.account_id = f.account_id
  UNION ALL SELECT 'beta_' || f.symbol, l.trader_name, abs(f.beta), abs(f.beta)
            FROM last_fits f JOIN last l ON l.account_id = f.account_id
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY k, trader_name) AS place
  FROM scores WHERE """ + _FINITE.format(x="score") + r"""
)
SELECT category, CAST(place AS INTEGER) AS place, trader_name, score FROM placed WHERE place <= 5"""

LEADER_HISTORY = "WITH " + LAST_ROWS_CTE + r""",
keys AS (
  SELECT 'excess_return' AS metric, trader_name, -excess_return AS k FROM last
  WHERE """ + _FINITE.format(x="excess_return") + r"""
  UNION ALL SELECT 'vol', trader_name, vol FROM last WHERE """ + _FINITE.format(x="vol") + r"""
  UNION ALL SELECT 'nav', trader_name, -nav FROM last WHERE """ + _FINITE.format(x="nav") + r"""
),
chosen AS (
  SELECT * FROM (SELECT metric, trader_name,
                        row_number() OVER (PARTITION BY metric ORDER BY k, trader_name) AS place
                 FROM keys) c WHERE place <= 10
),
vals AS (
  SELECT 'excess_return' AS metric, trader_name, date, excess_return AS value FROM pm
  UNION ALL SELECT 'vol', trader_name, date, vol FROM pm
  UNION ALL SELECT 'nav', trader_name, date, nav FROM pm
)
SELECT v.metric, v.trader_name, CAST(c.place AS INTEGER) AS place, v.date, v.value
FROM vals v JOIN chosen c ON c.metric = v.metric AND c.trader_name = v.trader_name"""

FULL_RANKING = "WITH " + LAST_ROWS_CTE + r"""
SELECT l.trader_name, f.symbol, l.sharpe, l.gmrr, l.vol, f.alpha, f.beta
FROM last l JOIN last_fits f ON f.account_id = l.account_id
WHERE l.account_id IN (SELECT account_id FROM trader_key WHERE participating AND account_id IS NOT NULL)
ORDER BY l.sharpe DESC NULLS LAST, l.trader_name, f.symbol"""

PARTICIPANT_SUMMARY = "WITH " + RETURNS_CTE + "," + CLEAN_ROSTER_CTE + r""",
s AS (
  SELECT account_id,
    CASE WHEN product(1 + r) < 0 AND count(*) > 1 THEN NULL
         ELSE pow(product(1 + r), 1.0 / count(*)) - 1 END AS gmrr,
    CASE WHEN count(*) >= 2 THEN stddev_samp(r) END AS vol
  FROM rets WHERE r IS NOT NULL GROUP BY account_id
),
summary AS (
  SELECT account_id, gmrr, vol,
    CASE WHEN gmrr IS NULL OR vol IS NULL THEN NULL
         WHEN vol = 0 THEN CASE WHEN gmrr - 0.0369 / 252 > 0 THEN 'infinity'::DOUBLE
                                WHEN gmrr - 0.0369 / 252 < 0 THEN '-infinity'::DOUBLE END
         ELSE (gmrr - 0.0369 / 252) / vol END AS sharpe
  FROM s
),
roster_rows AS (SELECT DISTINCT * FROM roster_clean WHERE account_id IS NOT NULL)
SELECT coalesce(s.account_id, r.account_id) AS account_id, r.trader_name, r.organization,
       s.gmrr, s.vol, s.sharpe
FROM summary s FULL OUTER JOIN roster_rows r ON r.account_id = s.account_id"""

PANEL_MISMATCHES = "WITH " + PARTICIPANTS_CTE + r""",
x AS (
  SELECT *, count(r) OVER g AS nr2, product(1 + r - 0.0369 / 252) OVER g AS px
  FROM rets WINDOW g AS (PARTITION BY account_id ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ex AS (
  SELECT account_id, date,
    CASE WHEN i >= 2 AND nr2 = i - 1 THEN
      CASE WHEN px < 0 AND i - 1 > 1 THEN NULL ELSE pow(px, 1.0 / (i - 1)) - 1 END END AS excess_gmrr
  FROM x
),
c AS (
  SELECT pm.trader_name, count(ex.excess_gmrr) AS a, count(pm.vol) AS b, count(pm.nav) AS c3,
         count(pm.excess_return) AS d, count(pm.daily_return) AS e, count(pm.sharpe) AS f
  FROM pm LEFT JOIN ex ON ex.account_id = pm.account_id AND ex.date = pm.date
  GROUP BY pm.trader_name
),
lists AS (
  SELECT trader_name, list_filter([
    CASE WHEN a = 0 THEN 'cumulative_eod_excess_returns' END,
    CASE WHEN b = 0 THEN 'cumulative_vol' END,
    CASE WHEN c3 = 0 THEN 'eod_account_value' END,
    CASE WHEN d = 0 THEN 'eod_excess_returns' END,
    CASE WHEN e = 0 THEN 'eod_returns' END,
    CASE WHEN f = 0 THEN 'sharpes' END], lambda v: v IS NOT NULL) AS missing
  FROM c
)
SELECT trader_name, missing FROM lists WHERE len(missing) BETWEEN 1 AND 5"""

TRADER_HISTORY = "WITH " + REPORTS_CTE + r"""
SELECT date, nav, daily_return, gmrr, vol, sharpe, rank_label, overall_rank FROM reports
WHERE trader_name = (SELECT trader_name FROM latest WHERE overall_rank = 1)
ORDER BY date DESC"""

EXCESS_SHARPE_REPORT = "WITH " + RETURNS_CTE + "," + CLEAN_ROSTER_CTE + "," + RATES_CTE + r""",
rr AS (
  SELECT r0.account_id, r0.r, q.rate_pct / 100 / 252 AS rf
  FROM (SELECT * FROM rets WHERE i > 1) r0 ASOF LEFT JOIN rate_3mo q ON r0.date >= q.date
),
agg AS (
  SELECT account_id, count(*) AS n, count(r) AS k, count(rf) AS kr, product(1 + r - rf) AS p,
         stddev_samp(r) AS vol
  FROM rr GROUP BY account_id
),
sc AS (
  SELECT account_id, vol,
    CASE WHEN p < 0 AND n > 1 THEN NULL ELSE pow(p, 1.0 / n) - 1 END AS excess_gmrr
  FROM agg WHERE n >= 2 AND k = n AND kr = n
),
scored AS (
  SELECT account_id, excess_gmrr, vol,
    CASE WHEN excess_gmrr IS NULL OR vol IS NULL THEN NULL
         WHEN vol = 0 THEN CASE WHEN excess_gmrr > 0 THEN 'infinity'::DOUBLE
                                WHEN excess_gmrr < 0 THEN '-infinity'::DOUBLE END
         ELSE excess_gmrr / vol END AS sharpe
  FROM sc
),
roster_rows AS (SELECT * FROM roster_clean WHERE account_id IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY account_id
                                           ORDER BY trader_name DESC NULLS LAST, organization DESC NULLS LAST) = 1)
SELECT coalesce(s.account_id, r.account_id) AS account_id, r.trader_name, r.organization,
       s.excess_gmrr, s.vol, s.sharpe
FROM scored s FULL OUTER JOIN roster_rows r ON r.account_id = s.account_id
WHERE s.sharpe IS NOT NULL AND NOT isnan(s.sharpe) AND abs(s.sharpe) < 'infinity'::DOUBLE
ORDER BY s.sharpe DESC, 1"""

# HTML text with & < > " ' escaped, & first.
_ESCAPE = ("replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
           "'\"', '&quot;'), '''', '&#39;')")
# Rounded to 4 significant digits; infinities and null pass through.
_SIGNIF4 = ("CASE WHEN {x} IS NULL OR isinf({x}) OR isnan({x}) OR {x} = 0 THEN {x} "
            "ELSE round({x}, CAST(3 - floor(log10(abs({x}))) AS INTEGER)) END")

LATEST_SCOREBOARD = "WITH " + REPORTS_CTE + r""",
sites AS (SELECT DISTINCT trader_name, website FROM reports),
board AS (
  SELECT l.*, s.website
  FROM latest l LEFT JOIN sites s ON s.trader_name = l.trader_name
)
SELECT rank_label, overall_rank,
  CASE WHEN regexp_matches(website, '^https?://')
       THEN '<a href="' || {site} || '">' || {name} || '</a>'
       ELSE {name} END AS trader,
  CASE WHEN gmrr IS NOT NULL THEN printf('%.4f', gmrr * 100) || '%' END AS gmrr_pct,
  {sharpe} AS sharpe,
  strftime(date, '%a, %d %b %Y') AS date_label
FROM board ORDER BY overall_rank""".format(
    site=_ESCAPE.format(x="website"),
    name=_ESCAPE.format(x="trader_name"), sharpe=_SIGNIF4.format(x="sharpe"))
