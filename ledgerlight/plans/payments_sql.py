"""Reference SQL (DuckDB) for the payment-metrics jobs, over a ``transactions`` view."""

KEYED_INSTANT_PAYMENTS = """
ips AS (
  SELECT DISTINCT ON (seq) seq, rec_key, rec_ts, customer_id, payment_ts, amount
  FROM transactions
  WHERE rec_key IS NOT NULL AND type = 'INSTANT_PAYMENT_TRANSFER'
)"""

INSTANT_PAYMENT_METRICS = f"""
WITH {KEYED_INSTANT_PAYMENTS},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY rec_key) AS n,
         row_number() OVER (PARTITION BY rec_key ORDER BY seq DESC) AS rn
  FROM ips
)
SELECT rec_key AS account_id, customer_id, n AS nb_of_instant_payment, payment_ts AS last_payment_timestamp
FROM ranked WHERE rn = 1
"""

METRICS_CHANGELOG = f"""
WITH {KEYED_INSTANT_PAYMENTS}
SELECT seq, rec_key AS account_id, customer_id,
       row_number() OVER (PARTITION BY rec_key ORDER BY seq) AS nb_of_instant_payment,
       payment_ts AS last_payment_timestamp
FROM ips
"""

BACKDATED_INSTANT_PAYMENTS = f"""
WITH {KEYED_INSTANT_PAYMENTS},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY rec_key) AS n, max(payment_ts) OVER (PARTITION BY rec_key) AS mx,
         row_number() OVER (PARTITION BY rec_key ORDER BY seq DESC) AS rn
  FROM ips
)
SELECT rec_key AS account_id, payment_ts AS last_payment_timestamp, mx AS max_payment_timestamp,
       (epoch_us(mx) - epoch_us(payment_ts)) / 1e6 AS lag_seconds, n AS nb_of_instant_payment
FROM ranked WHERE rn = 1 AND payment_ts < mx
"""

INSTANT_PAYMENTS_BY_CUSTOMER = """
WITH r AS (
  SELECT DISTINCT ON (seq) * FROM transactions
  WHERE type = 'INSTANT_PAYMENT_TRANSFER' AND customer_id IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM r
),
agg AS (
  SELECT customer_id, count(*) AS nb_of_instant_payment, count(DISTINCT rec_key) AS nb_of_accounts,
         min(rec_ts) AS first_seen
  FROM r GROUP BY customer_id
)
SELECT a.customer_id, nb_of_instant_payment, nb_of_accounts, payment_ts AS last_payment_timestamp, first_seen
FROM agg a JOIN ranked USING (customer_id) WHERE rn = 1
"""

DAILY_INSTANT_PAYMENTS = f"""
WITH {KEYED_INSTANT_PAYMENTS}
SELECT rec_key AS account_id, CAST(timezone('UTC', payment_ts) AS DATE) AS payment_day,
       count(*) AS nb_of_instant_payment,
       count(*) FILTER (WHERE CAST(timezone('UTC', rec_ts) AS DATE) > CAST(timezone('UTC', payment_ts) AS DATE))
         AS late_arrivals
FROM ips WHERE payment_ts IS NOT NULL
GROUP BY 1, 2
"""

TOP_INSTANT_PAYMENT_ACCOUNTS = f"""
WITH {KEYED_INSTANT_PAYMENTS},
c AS (SELECT rec_key AS account_id, count(*) AS n FROM ips GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, account_id) AS INTEGER) AS rank, account_id,
       n AS nb_of_instant_payment, n / (SELECT sum(n) FROM c) AS share
FROM c ORDER BY rank LIMIT 100
"""

INSTANT_PAYMENT_AMOUNTS = f"""
WITH {KEYED_INSTANT_PAYMENTS},
r AS (SELECT *, coalesce(regexp_full_match(amount.value, '-?[0-9]+(\\.[0-9]+)?'), false) AS readable FROM ips)
SELECT rec_key AS account_id, amount.currency AS currency,
       sum(CASE WHEN readable THEN TRY_CAST(amount.value AS DECIMAL(38, 9)) END) AS total_amount,
       count(*) FILTER (WHERE readable) AS nb_readable,
       count(*) FILTER (WHERE NOT readable) AS nb_unreadable
FROM r GROUP BY 1, 2
"""

PAYMENTS_WITH_HOLDER = """
WITH tx AS (SELECT DISTINCT ON (seq) * FROM transactions),
c AS (SELECT DISTINCT ON (seq) * FROM customers WHERE rec_key IS NOT NULL)
SELECT tx.seq, tx.rec_key AS account_id, tx.customer_id, tx.type, tx.amount, tx.payment_ts,
       CASE WHEN NOT c.is_tombstone THEN c.seq END AS profile_seq,
       CASE WHEN NOT c.is_tombstone THEN c.first_name END AS first_name,
       CASE WHEN NOT c.is_tombstone THEN c.last_name END AS last_name
FROM tx ASOF LEFT JOIN c ON tx.customer_id = c.rec_key AND tx.seq > c.seq
"""
