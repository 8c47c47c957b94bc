"""Reference SQL (DuckDB) for the customer-view jobs, over ``customers`` and ``accounts`` views."""

ACCOUNT_ENTRY = """struct_pack(
    type := CASE WHEN type IN ('CSL', 'LDDS', 'LIVRET_A', 'CTO', 'PEA', 'PEA_PME', 'CURRENT_ACCOUNT', 'UNKNOWN')
                 THEN type ELSE 'UNKNOWN' END,
    account_id := account_id,
    balance := balance,
    status := CASE WHEN status IN ('AWAITING_FIRST_PAYMENT', 'ACTIVE', 'CLOSED', 'UNKNOWN')
                   THEN status ELSE 'UNKNOWN' END)"""

ACCOUNT_EVENTS = f"""
acc AS (
  SELECT DISTINCT ON (seq) seq, rec_key, rec_ts, account_id, {ACCOUNT_ENTRY} AS entry
  FROM accounts
  WHERE rec_key IS NOT NULL
    AND NOT (type IS NULL AND account_id IS NULL AND balance IS NULL AND status IS NULL)
)"""

LATEST_PROFILES = """
cust AS (SELECT DISTINCT ON (seq) * FROM customers WHERE rec_key IS NOT NULL),
prof AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY seq DESC) AS rn FROM cust) WHERE rn = 1
)"""

LATEST_CUSTOMERS = f"""
WITH {LATEST_PROFILES}
SELECT rec_key AS customer_key, id, first_name, last_name, seq FROM prof WHERE NOT is_tombstone
"""

ACCOUNTS_PER_CUSTOMER = f"""
WITH {ACCOUNT_EVENTS}
SELECT rec_key AS customer_key, list(entry ORDER BY seq) AS accounts, count(*) AS nb_events
FROM acc GROUP BY rec_key
"""

CUSTOMER_VIEW = f"""
WITH {LATEST_PROFILES}, {ACCOUNT_EVENTS},
lists AS (SELECT rec_key, list(entry ORDER BY seq) AS accounts FROM acc GROUP BY rec_key)
SELECT p.rec_key AS customer_key, p.id, p.first_name, p.last_name, l.accounts
FROM prof p JOIN lists l USING (rec_key) WHERE NOT p.is_tombstone
"""

CUSTOMER_VIEW_CHANGELOG_ROWS = f"""
{LATEST_PROFILES}, {ACCOUNT_EVENTS},
events AS (
  SELECT seq, rec_key, struct_pack(is_tombstone := is_tombstone, id := id, first_name := first_name,
         last_name := last_name) AS profile, NULL AS entry
  FROM cust
  UNION ALL
  SELECT seq, rec_key, NULL AS profile, entry FROM acc
),
w AS (
  SELECT seq, rec_key, entry,
    last_value(profile IGNORE NULLS) OVER (PARTITION BY rec_key ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p,
    count(entry) OVER (PARTITION BY rec_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
    list_filter(list(entry) OVER (PARTITION BY rec_key ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda x: x IS NOT NULL) AS l
  FROM events
),
flags AS (
  SELECT *, (p IS NOT NULL AND NOT p.is_tombstone AND n > 0) AS live FROM w
),
cl AS (
  SELECT *, coalesce(lag(live) OVER (PARTITION BY rec_key ORDER BY seq), false) AS live_before FROM flags
)"""

CUSTOMER_VIEW_CHANGELOG = f"""
WITH {CUSTOMER_VIEW_CHANGELOG_ROWS}
SELECT seq, rec_key AS customer_key, NOT live AS is_tombstone,
       CASE WHEN live THEN p.id END AS id, CASE WHEN live THEN p.first_name END AS first_name,
       CASE WHEN live THEN p.last_name END AS last_name, CASE WHEN live THEN l END AS accounts
FROM cl WHERE live OR live_before
"""

LATEST_ACCOUNT_STATE_ROWS = f"""
st AS (
  SELECT rec_key AS customer_key, account_id, entry, n AS nb_events, first_seen, last_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY rec_key, account_id ORDER BY seq DESC) AS rn,
           count(*) OVER (PARTITION BY rec_key, account_id) AS n,
           min(rec_ts) OVER (PARTITION BY rec_key, account_id) AS first_seen,
           max(rec_ts) OVER (PARTITION BY rec_key, account_id) AS last_seen
    FROM (SELECT DISTINCT ON (seq) seq, rec_key, rec_ts, account_id, {ACCOUNT_ENTRY} AS entry FROM accounts
          WHERE rec_key IS NOT NULL AND account_id IS NOT NULL)
  ) WHERE rn = 1
)"""

LATEST_ACCOUNT_STATE = f"""
WITH {LATEST_ACCOUNT_STATE_ROWS}
SELECT customer_key, account_id, entry.type AS type, entry.balance AS balance, entry.status AS status,
       nb_events, first_seen, last_seen
FROM st
"""

ORPHAN_ACCOUNT_LISTS = f"""
WITH {LATEST_PROFILES}, {ACCOUNT_EVENTS},
a AS (SELECT rec_key, count(*) AS n, max(seq) AS last_seq FROM acc GROUP BY rec_key)
SELECT a.rec_key AS customer_key, CASE WHEN p.rec_key IS NULL THEN 'never_seen' ELSE 'deleted' END AS reason,
       a.n AS nb_account_records, a.last_seq AS last_account_seq
FROM a LEFT JOIN prof p USING (rec_key)
WHERE p.rec_key IS NULL OR p.is_tombstone
"""

CUSTOMER_ACCOUNT_SUMMARY = f"""
WITH {LATEST_PROFILES}, {ACCOUNT_EVENTS}, {LATEST_ACCOUNT_STATE_ROWS},
keys AS (SELECT DISTINCT rec_key FROM acc),
s AS (SELECT customer_key, count(*) AS nb_accounts,
             count(*) FILTER (WHERE entry.type = 'CURRENT_ACCOUNT') AS nb_current_accounts,
             count(*) FILTER (WHERE entry.status = 'CLOSED') AS nb_closed
      FROM st GROUP BY customer_key)
SELECT p.rec_key AS customer_key, p.first_name, p.last_name,
       coalesce(s.nb_accounts, 0) AS nb_accounts, coalesce(s.nb_current_accounts, 0) AS nb_current_accounts,
       coalesce(s.nb_closed, 0) AS nb_closed
FROM prof p JOIN keys k USING (rec_key) LEFT JOIN s ON s.customer_key = p.rec_key
WHERE NOT p.is_tombstone
"""

BALANCE_BY_CURRENCY = f"""
WITH {LATEST_ACCOUNT_STATE_ROWS},
o AS (SELECT entry.balance AS b,
             coalesce(regexp_full_match(entry.balance.value, '-?[0-9]+(\\.[0-9]+)?'), false) AS readable
      FROM st WHERE entry.status <> 'CLOSED')
SELECT b.currency AS currency, sum(CASE WHEN readable THEN TRY_CAST(b.value AS DECIMAL(38, 9)) END) AS total_balance,
       count(*) AS nb_accounts, count(*) FILTER (WHERE NOT readable) AS nb_unreadable
FROM o GROUP BY 1
"""


CUSTOMER_VIEW_AS_OF = (
    CUSTOMER_VIEW.replace("FROM customers WHERE rec_key IS NOT NULL",
                          "FROM customers WHERE rec_key IS NOT NULL AND rec_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'")
    .replace("  WHERE rec_key IS NOT NULL\n    AND NOT (type IS NULL",
             "  WHERE rec_key IS NOT NULL AND rec_ts <= TIMESTAMPTZ '2026-03-16 00:00:00+00'\n    AND NOT (type IS NULL")
)

CUSTOMER_VIEW_ENTRIES = f"""
WITH {LATEST_PROFILES}, {ACCOUNT_EVENTS}
SELECT p.rec_key AS customer_key, p.id, p.first_name, p.last_name,
       row_number() OVER (PARTITION BY a.rec_key ORDER BY a.seq) AS position, a.seq,
       a.entry.type AS type, a.entry.account_id AS account_id, a.entry.balance AS balance, a.entry.status AS status
FROM prof p JOIN acc a ON a.rec_key = p.rec_key
WHERE NOT p.is_tombstone
"""
