"""Reference SQL (DuckDB) for the log reports and typed-log loaders."""

INGEST_TRANSACTIONS = """
SELECT seq, rec_key, rec_ts, customer_id,
       CASE WHEN type IN ('SEPA_TRANSFER', 'INSTANT_PAYMENT_TRANSFER', 'CARD_PAYMENT', 'DEBIT', 'CHECK', 'UNKNOWN')
            THEN type ELSE 'UNKNOWN' END AS type, label, amount, payment_ts
FROM (SELECT DISTINCT ON (seq) * FROM transactions)
WHERE rec_key IS NOT NULL AND customer_id IS NOT NULL AND type IS NOT NULL AND label IS NOT NULL
  AND amount IS NOT NULL AND amount.value IS NOT NULL AND amount.currency IS NOT NULL AND payment_ts IS NOT NULL
"""

INGEST_CUSTOMERS = """
SELECT seq, rec_key, rec_ts, is_tombstone, id, first_name, last_name
FROM (SELECT DISTINCT ON (seq) * FROM customers)
WHERE rec_key IS NOT NULL AND (is_tombstone OR (id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL))
"""

INGEST_ACCOUNTS = """
SELECT seq, rec_key, rec_ts,
       CASE WHEN type IN ('CSL', 'LDDS', 'LIVRET_A', 'CTO', 'PEA', 'PEA_PME', 'CURRENT_ACCOUNT', 'UNKNOWN')
            THEN type ELSE 'UNKNOWN' END AS type, account_id, balance,
       CASE WHEN status IN ('AWAITING_FIRST_PAYMENT', 'ACTIVE', 'CLOSED', 'UNKNOWN') THEN status ELSE 'UNKNOWN' END
         AS status
FROM (SELECT DISTINCT ON (seq) * FROM accounts)
WHERE rec_key IS NOT NULL AND type IS NOT NULL AND account_id IS NOT NULL AND balance IS NOT NULL
  AND balance.value IS NOT NULL AND balance.currency IS NOT NULL AND status IS NOT NULL
"""

INGEST_CARD_REPLIES = """
SELECT seq, rec_key, rec_ts, request_id,
       CASE WHEN order_status IN ('IN_PROGRESS', 'ORDERED', 'DELIVERY_IN_PROGRESS', 'DELIVERED', 'TECHNICAL_ERROR',
                                  'UNKNOWN') THEN order_status ELSE 'UNKNOWN' END AS order_status
FROM (SELECT DISTINCT ON (seq) * FROM card_replies)
WHERE rec_key IS NOT NULL AND request_id IS NOT NULL AND order_status IS NOT NULL
"""

CONFORM_RECORDS = """
WITH v AS (
  SELECT 'transactions' AS table_name, 'type' AS column_name, type AS original, seq,
         ['SEPA_TRANSFER', 'INSTANT_PAYMENT_TRANSFER', 'CARD_PAYMENT', 'DEBIT', 'CHECK', 'UNKNOWN'] AS symbols,
         'UNKNOWN' AS dflt FROM transactions
  UNION ALL SELECT 'accounts', 'type', type, seq,
         ['CSL', 'LDDS', 'LIVRET_A', 'CTO', 'PEA', 'PEA_PME', 'CURRENT_ACCOUNT', 'UNKNOWN'], 'UNKNOWN' FROM accounts
  UNION ALL SELECT 'accounts', 'status', status, seq, ['AWAITING_FIRST_PAYMENT', 'ACTIVE', 'CLOSED', 'UNKNOWN'],
         'UNKNOWN' FROM accounts
  UNION ALL SELECT 'card_replies', 'order_status', order_status, seq,
         ['IN_PROGRESS', 'ORDERED', 'DELIVERY_IN_PROGRESS', 'DELIVERED', 'TECHNICAL_ERROR', 'UNKNOWN'], 'UNKNOWN'
         FROM card_replies
  UNION ALL SELECT 'retry_commands', 'card_type', to_retry.card_type, seq, ['BASIC', 'INTERMEDIATE', 'PREMIUM', 'UNKNOW'],
         'UNKNOW' FROM retry_commands
)
SELECT table_name, column_name, original,
       CASE WHEN list_contains(any_value(symbols), original) THEN original ELSE any_value(dflt) END AS conformed,
       count(DISTINCT seq) AS nb_records
FROM v WHERE original IS NOT NULL GROUP BY 1, 2, 3
"""


CUSTOMER_PAYMENT_OVERVIEW = """
WITH cust AS (SELECT DISTINCT ON (seq) * FROM customers WHERE rec_key IS NOT NULL),
prof AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rec_key ORDER BY seq DESC) AS rn FROM cust)
         WHERE rn = 1 AND NOT is_tombstone),
acc AS (SELECT DISTINCT ON (seq) * FROM accounts WHERE rec_key IS NOT NULL
        AND NOT (type IS NULL AND account_id IS NULL AND balance IS NULL AND status IS NULL)),
view_keys AS (SELECT p.rec_key, p.first_name, p.last_name FROM prof p WHERE p.rec_key IN (SELECT rec_key FROM acc)),
ips AS (SELECT DISTINCT ON (seq) * FROM transactions WHERE rec_key IS NOT NULL AND type = 'INSTANT_PAYMENT_TRANSFER'),
m AS (SELECT account_id, n, payment_ts AS last_ts FROM (
        SELECT rec_key AS account_id, payment_ts, count(*) OVER (PARTITION BY rec_key) AS n,
               row_number() OVER (PARTITION BY rec_key ORDER BY seq DESC) AS rn FROM ips) WHERE rn = 1),
va AS (SELECT DISTINCT rec_key, account_id FROM acc WHERE account_id IS NOT NULL),
j AS (SELECT va.rec_key, count(*) AS nb_accounts, count(m.account_id) AS nb_paying_accounts,
             coalesce(sum(m.n), 0) AS nb_instant_payments, max(m.last_ts) AS last_payment_timestamp
      FROM va LEFT JOIN m USING (account_id) GROUP BY 1)
SELECT v.rec_key AS customer_key, v.first_name, v.last_name, coalesce(j.nb_accounts, 0) AS nb_accounts,
       coalesce(j.nb_paying_accounts, 0) AS nb_paying_accounts, coalesce(j.nb_instant_payments, 0) AS nb_instant_payments,
       j.last_payment_timestamp
FROM view_keys v LEFT JOIN j USING (rec_key)
"""
