"""Reference SQL (DuckDB dialect) for the ranking jobs; see ``scoring_sql``."""

from __future__ import annotations

from tierboard.plans.scoring_sql import CLEAN_NAV, METRICS_CTE

# The roster with fields trimmed and empty or NA values as null.
CLEAN_ROSTER_CTE = r"""
roster_clean AS (
  SELECT
    CASE WHEN t1 IN ('', 'NA') THEN NULL ELSE t1 END AS account_id,
    CASE WHEN t2 IN ('', 'NA') THEN NULL ELSE t2 END AS trader_name,
    CASE WHEN t3 IN ('', 'NA') THEN NULL ELSE t3 END AS discord_username,
    CASE WHEN t4 IN ('', 'NA') THEN NULL ELSE t4 END AS website,
    CASE WHEN t5 IN ('', 'NA') THEN NULL ELSE t5 END AS organization
  FROM (SELECT regexp_replace(account_id, '^\s+|\s+$', '', 'g') AS t1,
               regexp_replace(trader_name, '^\s+|\s+$', '', 'g') AS t2,
               regexp_replace(discord_username, '^\s+|\s+$', '', 'g') AS t3,
               regexp_replace(website, '^\s+|\s+$', '', 'g') AS t4,
               regexp_replace(organization, '^\s+|\s+$', '', 'g') AS t5
        FROM roster) r
)"""

# Participants: one account per roster name, and participant metrics rows.
PARTICIPANTS_CTE = METRICS_CTE + "," + CLEAN_ROSTER_CTE + r""",
pairs AS (
  SELECT DISTINCT account_id, trader_name FROM roster_clean
  WHERE account_id IS NOT NULL AND trader_name IS NOT NULL
    AND account_id IN (SELECT account_id FROM metrics)
),
own_account AS (SELECT trader_name, min(account_id) AS account_id FROM pairs GROUP BY trader_name),
parts AS (SELECT min(trader_name) AS trader_name, account_id FROM own_account GROUP BY account_id),
pm AS (SELECT m.*, p.trader_name FROM metrics m JOIN parts p ON p.account_id = m.account_id)"""

STANDINGS_CTE = PARTICIPANTS_CTE + r""",
days AS (SELECT date FROM pm GROUP BY date HAVING count(sharpe) > 0),
field AS (SELECT * FROM pm WHERE date IN (SELECT date FROM days)),
pos AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY gmrr DESC NULLS LAST, account_id) AS p
        FROM field),
tiered AS (SELECT *, (p - 1) // 10 + 1 AS tier FROM pos),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date, tier ORDER BY sharpe DESC NULLS LAST, p)
                     AS tier_rank FROM tiered),
standings AS (
  SELECT date, trader_name, account_id, gmrr, vol, sharpe, CAST(tier AS INTEGER) AS tier,
         CAST(tier_rank AS INTEGER) AS tier_rank, CAST(tier AS VARCHAR) || '.' || CAST(tier_rank AS VARCHAR) AS rank_label,
         CAST((tier - 1) * 10 + tier_rank AS INTEGER) AS overall_rank
  FROM ranked
)"""

STANDINGS_COLUMNS = ("date, trader_name, account_id, gmrr, vol, sharpe, tier, tier_rank, "
                     "rank_label, overall_rank")

DAILY_STANDINGS = "WITH " + STANDINGS_CTE + f"\nSELECT {STANDINGS_COLUMNS} FROM standings"

LATEST_STANDINGS = "WITH " + STANDINGS_CTE + f"""
SELECT {STANDINGS_COLUMNS} FROM standings
WHERE date = (SELECT max(date) FROM standings) ORDER BY tier, tier_rank"""

TOP_TRADERS = "WITH " + STANDINGS_CTE + """
SELECT overall_rank, trader_name, gmrr, sharpe FROM standings
WHERE date = (SELECT max(date) FROM standings) AND overall_rank <= 5 ORDER BY overall_rank"""

SCORING_DATES = "WITH " + PARTICIPANTS_CTE + """
SELECT date, count(*) AS n_traders, count(sharpe) AS n_with_sharpe FROM pm
GROUP BY date HAVING count(sharpe) > 0"""

FIND_TIES = "WITH " + STANDINGS_CTE + """,
k AS (SELECT * FROM standings WHERE gmrr IS NOT NULL AND sharpe IS NOT NULL),
g AS (SELECT date, gmrr, sharpe, count(*) AS group_size FROM k GROUP BY date, gmrr, sharpe
      HAVING count(*) >= 2)
SELECT k.date, k.trader_name, k.gmrr, k.sharpe, g.group_size
FROM k JOIN g ON g.date = k.date AND g.gmrr = k.gmrr AND g.sharpe = k.sharpe"""

PARTICIPATING_TRADERS = "WITH " + STANDINGS_CTE + f"""
SELECT {STANDINGS_COLUMNS} FROM standings
WHERE account_id IN (SELECT account_id FROM trader_key WHERE participating)"""

ASSIGN_BRACKETS = "WITH " + PARTICIPANTS_CTE + r""",
days AS (SELECT date, count(*) AS n FROM pm GROUP BY date HAVING count(sharpe) > 0),
pos AS (SELECT pm.*, days.n, row_number() OVER (PARTITION BY pm.date
          ORDER BY excess_return DESC NULLS LAST, account_id) AS p
        FROM pm JOIN days ON days.date = pm.date),
b AS (SELECT *, least((p - 1) // 10 + 1, greatest(n // 10, 1)) AS bracket FROM pos),
r AS (SELECT *, row_number() OVER (PARTITION BY date, bracket ORDER BY sharpe DESC NULLS LAST, p)
                AS bracket_rank FROM b)
SELECT date, trader_name, CAST(bracket AS INTEGER) AS bracket, CAST(bracket_rank AS INTEGER) AS bracket_rank,
       CAST(bracket AS VARCHAR) || '-' || CAST(bracket_rank AS VARCHAR) AS label
FROM r"""

ONE_ACCOUNT_PER_TRADER = "WITH " + CLEAN_NAV + "," + CLEAN_ROSTER_CTE + """
SELECT trader_name, min(account_id) AS account_id, count(DISTINCT account_id) AS n_accounts
FROM roster_clean
WHERE account_id IS NOT NULL AND trader_name IS NOT NULL
  AND account_id IN (SELECT account_id FROM nav)
GROUP BY trader_name"""

CLEAN_ROSTER = "WITH " + CLEAN_ROSTER_CTE + """
SELECT account_id, trader_name, discord_username, website, organization FROM roster_clean"""

TRADER_REPORTS = "WITH " + STANDINGS_CTE + """,
prof AS (SELECT account_id, trader_name, max(website) AS website, max(organization) AS organization
         FROM roster_clean WHERE account_id IS NOT NULL GROUP BY account_id, trader_name)
SELECT pm.trader_name, pm.date, pm.account_id, pm.nav, pm.benchmark_close, pm.daily_return,
       pm.benchmark_return, pm.gmrr, pm.vol, pm.alpha, pm.beta, pm.excess_return, pm.sharpe,
       s.tier, s.tier_rank, s.rank_label, s.overall_rank, prof.website, prof.organization
FROM pm
LEFT JOIN standings s ON s.trader_name = pm.trader_name AND s.date = pm.date
LEFT JOIN prof ON prof.account_id = pm.account_id AND prof.trader_name = pm.trader_name"""

# Data-quality checks over the trader key.
DUPLICATE_TRADER_NAMES = """
SELECT tradername, count(*) AS n_rows FROM trader_key
WHERE account_id IS NOT NULL AND coalesce(status, '') NOT IN ('deleted', 'pending deletion')
GROUP BY tradername HAVING count(*) >= 2"""

DUPLICATE_ACCOUNT_IDS = """
SELECT account_id, count(*) AS n_rows FROM trader_key
WHERE account_id IS NOT NULL AND coalesce(status, '') NOT IN ('deleted', 'pending deletion')
GROUP BY account_id HAVING count(*) >= 2"""

TRADERS_WITH_MANY_ACCOUNTS = """
SELECT tradername, count(DISTINCT coalesce(account_id, chr(0) || 'null')) AS n_accounts
FROM trader_key WHERE status = 'active'
GROUP BY tradername HAVING count(DISTINCT coalesce(account_id, chr(0) || 'null')) >= 2"""

EMAILS_WITH_MANY_ACCOUNTS = """
SELECT email_ibkr, count(DISTINCT coalesce(account_id, chr(0) || 'null')) AS n_accounts
FROM trader_key WHERE status = 'active' AND email_ibkr IS NOT NULL
GROUP BY email_ibkr HAVING count(DISTINCT coalesce(account_id, chr(0) || 'null')) >= 2"""

COMMON_TRADERS = "WITH " + CLEAN_NAV + "," + CLEAN_ROSTER_CTE + r"""
SELECT DISTINCT trader_name FROM roster_clean
WHERE account_id IS NOT NULL AND trader_name IS NOT NULL
  AND account_id IN (SELECT account_id FROM nav)
INTERSECT
SELECT regexp_replace(tradername, '^\s+|\s+$', '', 'g') FROM trader_key
WHERE participating AND coalesce(status, '') NOT IN ('deleted', 'pending deletion')
  AND tradername IS NOT NULL"""
