"""Reference SQL (DuckDB dialect) for the sign-up and account jobs.

Each statement states what a job returns over the landed tables, registered
as views under their own names; the tests run it in DuckDB and compare the
rows with the Spark job's.  The XML jobs have no statement here: they are
checked against a plain XML parser instead.
"""

from __future__ import annotations

# Every form entry as landed: page, position on the page, the entry as a map,
# and its identity, the sorted list of its non-null (field, value) pairs.
LANDED_ENTRIES_CTE = r"""
pages AS (
  SELECT page_id,
         CASE WHEN json_valid(body)
              THEN from_json(body, '{"Entries":["MAP(VARCHAR,VARCHAR)"]}').Entries END AS entries
  FROM form_pages
),
landed AS (
  SELECT page_id, pos, entry,
         list_sort(list_filter(map_entries(entry), lambda x: x.value IS NOT NULL)) AS entry_key
  FROM (SELECT page_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS pos
        FROM pages WHERE entries IS NOT NULL) u
  WHERE entry IS NOT NULL
),
distinct_entries AS (
  SELECT map_from_entries(entry_key) AS entry FROM (SELECT DISTINCT entry_key FROM landed) d
)"""

FORM_ENTRIES_CTE = LANDED_ENTRIES_CTE + r""",
entries AS (
  SELECT TRY_CAST(entry['EntryId'] AS BIGINT) AS entry_id, entry['Field635'] AS email,
         entry['Field5'] AS trader_name, entry['Field532'] AS discord_username,
         entry['Field126'] AS website, entry['Field4'] AS organization
  FROM distinct_entries
)"""

# Trimming removes leading and trailing spaces, tabs and line breaks.
PROFILES_CTE = LANDED_ENTRIES_CTE + r""",
profiles AS (
  SELECT TRY_CAST(entry['EntryId'] AS BIGINT) AS entry_id,
         entry['Field1'] AS first_name, entry['Field2'] AS last_name,
         entry['Field635'] AS email, entry['Field5'] AS trader_name,
         entry['Field532'] AS chat, entry['Field126'] AS website,
         entry['Field10'] AS graduate_program, entry['Field118'] AS gender,
         entry['Field120'] AS major, entry['Field124'] AS grad_year,
         entry['Field534'] AS agreement,
         NULLIF(concat_ws(', ', NULLIF(entry['Field432'], ''), NULLIF(entry['Field433'], ''),
                          NULLIF(entry['Field434'], '')), '') AS work_situation,
         regexp_replace(entry['Field4'], '^\s+|\s+$', '', 'g') AS university,
         CASE WHEN lower(regexp_replace(entry['Field116'], '^\s+|\s+$', '', 'g'))
                   IN ('united states', 'usa', 'u.s.', 'us') THEN 'United States'
              ELSE regexp_replace(entry['Field116'], '^\s+|\s+$', '', 'g') END AS country
  FROM distinct_entries
)"""

# Latest record per account: latest fetch, then smallest e-mail with nulls
# last, then the remaining fields, for a full order.
LATEST_ACCOUNTS_CTE = r"""
latest AS (
  SELECT account_id, name, master_name, primary_email FROM (
    SELECT *, row_number() OVER (
      PARTITION BY account_id
      ORDER BY fetched_at DESC, primary_email ASC NULLS LAST, name ASC NULLS FIRST,
               master_name ASC NULLS FIRST, currency ASC NULLS FIRST,
               date_opened ASC NULLS FIRST) AS rn
    FROM account_info) a
  WHERE rn = 1
)"""

# Override rules applied one after another by seq: from each address, follow
# the earliest rule matching the current address with a later seq.
CLEANED_ACCOUNTS_CTE = LATEST_ACCOUNTS_CTE + r""",
rules AS (
  SELECT seq, registrants_email AS f, ibkr_info_email AS t FROM email_rules
  WHERE registrants_email IS NOT NULL AND ibkr_info_email IS NOT NULL
),
chain AS (
  WITH RECURSIVE walk(orig, cur, s) AS (
    SELECT DISTINCT primary_email, primary_email, CAST(NULL AS BIGINT) FROM latest
    WHERE primary_email IS NOT NULL
    UNION ALL
    SELECT w.orig, r.t, r.seq FROM walk w JOIN rules r
      ON r.f = w.cur AND (w.s IS NULL OR r.seq > w.s)
    WHERE NOT EXISTS (SELECT 1 FROM rules r2 WHERE r2.f = w.cur AND (w.s IS NULL OR r2.seq > w.s)
                      AND r2.seq < r.seq)
  )
  SELECT orig, arg_max(cur, coalesce(s, -9223372036854775807)) AS final_email FROM walk GROUP BY orig
),
cleaned AS (
  SELECT l.account_id, l.name, l.master_name, coalesce(c.final_email, l.primary_email) AS primary_email
  FROM latest l LEFT JOIN chain c ON c.orig = l.primary_email
  WHERE l.account_id NOT IN (SELECT ignore FROM email_rules WHERE ignore IS NOT NULL)
)"""

PARSE_FORM_ENTRIES = "WITH " + FORM_ENTRIES_CTE + """
SELECT entry_id, email, trader_name, discord_username, website, organization FROM entries"""

REGISTRANT_ENTRY_COUNTS = "WITH " + LANDED_ENTRIES_CTE + """,
firsts AS (SELECT page_id FROM (
  SELECT page_id, row_number() OVER (PARTITION BY entry_key ORDER BY page_id, pos) AS rn FROM landed) f
  WHERE rn = 1),
new_per_page AS (SELECT page_id, count(*) AS n_new FROM firsts GROUP BY 1)
SELECT p.page_id, CAST(coalesce(len(p.entries), 0) AS INTEGER) AS n_entries,
       CAST(coalesce(n.n_new, 0) AS INTEGER) AS n_new
FROM pages p LEFT JOIN new_per_page n ON n.page_id = p.page_id"""

REGISTRANT_PROFILES = "WITH " + PROFILES_CTE + """
SELECT entry_id, first_name, last_name, email, trader_name, chat, website, graduate_program,
       gender, major, grad_year, agreement, work_situation, university, country FROM profiles"""

# A share rounded to three significant digits.
_SIGNIF3 = ("CASE WHEN {x} = 0 THEN 0.0 "
            "ELSE round({x}, CAST(2 - floor(log10(abs({x}))) AS INTEGER)) END")

REGISTRATION_SUMMARY = "WITH " + PROFILES_CTE + f""",
t AS (SELECT CAST(coalesce(sum(len(entries)), 0) AS BIGINT) AS total FROM pages),
c AS (SELECT count(*) FILTER (WHERE graduate_program IS NOT NULL AND graduate_program <> '') AS g,
             count(*) FILTER (WHERE major IS NOT NULL AND major <> '') AS u FROM profiles)
SELECT t.total, CAST(c.g AS BIGINT) AS graduate, CAST(c.u AS BIGINT) AS undergraduate,
       CASE WHEN t.total > 0 THEN {_SIGNIF3.format(x='c.g / t.total')} END AS grad_share,
       CASE WHEN t.total > 0 THEN {_SIGNIF3.format(x='c.u / t.total')} END AS undergrad_share
FROM t, c"""

ORGANIZATION_COUNTS = "WITH " + PROFILES_CTE + """
SELECT university, count(*) AS n FROM profiles WHERE university IS NOT NULL GROUP BY university"""

COUNTRY_COUNTS = "WITH " + PROFILES_CTE + """
SELECT country, count(*) AS n FROM profiles WHERE country IS NOT NULL GROUP BY country"""

DISTINCT_ORGANIZATIONS = "WITH " + PROFILES_CTE + """
SELECT DISTINCT university FROM profiles WHERE university IS NOT NULL ORDER BY university"""

INVITE_BATCHES = "WITH " + PROFILES_CTE + """,
e AS (SELECT DISTINCT email FROM profiles WHERE email IS NOT NULL),
n AS (SELECT email, row_number() OVER (ORDER BY email) AS p, count(*) OVER () AS total FROM e)
SELECT CAST((p - 1) // 10 + 1 AS INTEGER) AS batch, CAST(count(*) AS INTEGER) AS n_addresses,
       string_agg(email, ', ' ORDER BY email) AS addresses, CAST(max(total) AS BIGINT) AS total
FROM n GROUP BY 1 ORDER BY 1"""

CLEANED_ACCOUNTS = "WITH " + CLEANED_ACCOUNTS_CTE + """
SELECT account_id, name, master_name, primary_email FROM cleaned"""

RECONCILE_ROSTER = "WITH " + FORM_ENTRIES_CTE + "," + CLEANED_ACCOUNTS_CTE + """
SELECT a.account_id, e.trader_name, e.discord_username, e.website, e.organization
FROM cleaned a JOIN entries e ON a.primary_email = e.email"""

EMAILS_WITHOUT_ACCOUNT = "WITH " + FORM_ENTRIES_CTE + """
SELECT email FROM entries WHERE email IS NOT NULL
EXCEPT
SELECT primary_email FROM account_info"""

ADDRESS_LISTS = "WITH " + FORM_ENTRIES_CTE + "," + CLEANED_ACCOUNTS_CTE + """
SELECT 'matched' AS list_name, a.primary_email AS address
FROM cleaned a JOIN entries e ON a.primary_email = e.email
UNION ALL
SELECT 'unmatched', email
FROM (SELECT email FROM entries WHERE email IS NOT NULL EXCEPT SELECT primary_email FROM account_info)"""

REGISTRATION_STATUS = "WITH " + PROFILES_CTE + "," + LATEST_ACCOUNTS_CTE + """
SELECT p.entry_id, p.email, p.trader_name, l.account_id, l.name AS account_name
FROM profiles p LEFT JOIN latest l ON l.primary_email = p.email"""

CHAT_HANDLES_BY_ACCOUNT = "WITH " + PROFILES_CTE + """
SELECT entry_id, chat,
       coalesce(email IN (SELECT primary_email FROM account_info WHERE primary_email IS NOT NULL),
                false) AS has_account
FROM profiles WHERE chat IS NOT NULL"""

EXPORT_ACCOUNTS_CSV = """
SELECT account_id, name, master_name, primary_email, currency, date_opened FROM account_info"""
