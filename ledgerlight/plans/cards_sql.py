"""Reference SQL (DuckDB) for the card jobs, over ``customers``, ``accounts`` and ``card_replies`` views.

Cards are found literally from the view change log: a (customer, account)
pair gets its card at the first live change row whose list holds the
account as a current account.
"""

from ledgerlight.plans.customers_sql import CUSTOMER_VIEW_CHANGELOG_ROWS

CARDS = f"""
{CUSTOMER_VIEW_CHANGELOG_ROWS},
hits AS (
  SELECT c.seq, c.rec_key, c.p.first_name AS first_name, c.p.last_name AS last_name, a.account_id,
         row_number() OVER (PARTITION BY c.rec_key, a.account_id ORDER BY c.seq) AS rn
  FROM cl c JOIN acc a ON a.rec_key = c.rec_key AND a.seq <= c.seq
  WHERE c.live AND a.entry.type = 'CURRENT_ACCOUNT' AND a.account_id IS NOT NULL
),
cards AS (
  SELECT seq, md5(rec_key || '@' || account_id) AS id, rec_key AS holder_id, account_id AS attached_account_id,
         'BASIC' AS card_type, true AS is_virtual, 'IN_PROGRESS' AS order_status,
         first_name AS holder_first_name, last_name AS holder_last_name
  FROM hits WHERE rn = 1
),
rep AS (
  SELECT *, CASE WHEN order_status IN ('IN_PROGRESS', 'ORDERED', 'DELIVERY_IN_PROGRESS', 'DELIVERED',
                                       'TECHNICAL_ERROR', 'UNKNOWN') THEN order_status ELSE 'UNKNOWN' END AS status,
         string_split(regexp_replace(request_id, '@+$', ''), '@') AS parts
  FROM (SELECT DISTINCT ON (seq) * FROM card_replies)
),
audited AS (
  SELECT r.*, k.id AS card_id, k.holder_first_name, k.holder_last_name,
    CASE WHEN r.request_id IS NULL OR len(r.parts) <> 3 THEN 'malformed'
         WHEN r.rec_key IS NULL OR r.rec_key <> r.parts[1] THEN 'key_mismatch'
         WHEN k.id IS NULL THEN 'unknown_card'
         WHEN r.parts[3] <> k.id THEN 'card_id_mismatch'
         ELSE 'ok' END AS outcome
  FROM rep r LEFT JOIN cards k
    ON len(r.parts) = 3 AND k.holder_id = r.rec_key AND k.attached_account_id = r.parts[2] AND k.seq < r.seq
       AND r.parts[1] = r.rec_key
),
applied AS (
  SELECT a.seq, k.id, k.holder_id, k.attached_account_id, k.card_type, k.is_virtual, a.status AS order_status,
         k.holder_first_name, k.holder_last_name
  FROM audited a JOIN cards k ON k.id = a.card_id
  WHERE a.outcome IN ('ok', 'card_id_mismatch') AND a.status <> 'TECHNICAL_ERROR'
),
commands AS (
  SELECT a.seq, a.rec_key, a.rec_ts, a.request_id, k.card_type, k.is_virtual, k.attached_account_id,
         k.holder_first_name, k.holder_last_name
  FROM audited a JOIN cards k ON k.id = a.card_id
  WHERE a.outcome IN ('ok', 'card_id_mismatch') AND a.order_status = 'TECHNICAL_ERROR'
),
current AS (
  SELECT k.holder_id, k.attached_account_id, k.id, k.card_type, k.is_virtual,
         coalesce(l.order_status, k.order_status) AS order_status, k.holder_first_name, k.holder_last_name,
         coalesce(l.seq, k.seq) AS last_seq
  FROM cards k LEFT JOIN (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY holder_id, attached_account_id ORDER BY seq DESC) AS rn
                   FROM applied) WHERE rn = 1
  ) l USING (holder_id, attached_account_id)
),
released AS (
  SELECT * FROM (
    SELECT *, make_timestamp((epoch_us(rec_ts) // 30000000 + 1) * 30000000) AS released_at,
           row_number() OVER (PARTITION BY request_id, epoch_us(rec_ts) // 30000000 ORDER BY seq) AS rn
    FROM commands
  ) WHERE rn = 1
)"""

ISSUE_CARDS = f"WITH {CARDS}\nSELECT * FROM cards"

FIRST_CARD_ORDERS = f"""WITH {CARDS}
SELECT seq, holder_id AS rec_key, holder_id || '@' || attached_account_id || '@' || id AS request_id, card_type,
       is_virtual, attached_account_id, holder_first_name, holder_last_name
FROM cards"""

REPLY_AUDIT = f"WITH {CARDS}\nSELECT seq, rec_key, request_id, order_status, outcome FROM audited"

MATCH_REPLIES = f"""WITH {CARDS}
SELECT seq, rec_key, parts[2] AS account_part, parts[3] AS card_part, card_id AS matched_card_id,
       CASE WHEN card_id IS NOT NULL THEN parts[3] = card_id END AS card_id_matches
FROM audited WHERE outcome IN ('unknown_card', 'card_id_mismatch', 'ok')"""

APPLY_REPLIES = f"WITH {CARDS}\nSELECT * FROM applied"

STRICT_APPLY_REPLIES = f"""WITH {CARDS}
SELECT p.* FROM applied p JOIN audited a USING (seq) WHERE a.outcome = 'ok'"""

CURRENT_CARDS = f"WITH {CARDS}\nSELECT * FROM current"

CARD_EVENTS = f"""WITH {CARDS}
SELECT seq, holder_id AS rec_key, id, holder_id, attached_account_id, card_type, is_virtual, order_status FROM cards
UNION ALL
SELECT seq, holder_id AS rec_key, id, holder_id, attached_account_id, card_type, is_virtual, order_status FROM applied"""

RETRY_COMMANDS_FROM_REPLIES = f"""WITH {CARDS}
SELECT seq, rec_key, rec_ts, struct_pack(request_id := request_id, card_type := card_type, is_virtual := is_virtual,
       attached_account_id := attached_account_id, holder_first_name := holder_first_name,
       holder_last_name := holder_last_name) AS to_retry
FROM commands"""

RETRY_JOB = f"""WITH {CARDS}
SELECT released_at, request_id, rec_key, seq, card_type, is_virtual, attached_account_id, holder_first_name,
       holder_last_name
FROM released"""

ALL_CARD_ORDERS = f"""WITH {CARDS}
SELECT 'first' AS origin, seq, holder_id AS rec_key, holder_id || '@' || attached_account_id || '@' || id AS request_id,
       card_type, is_virtual, attached_account_id, holder_first_name, holder_last_name,
       CAST(NULL AS TIMESTAMPTZ) AS released_at
FROM cards
UNION ALL
SELECT 'retry', seq, rec_key, request_id, card_type, is_virtual, attached_account_id, holder_first_name,
       holder_last_name, released_at
FROM released"""

CARD_STATUS_COUNTS = f"""WITH {CARDS}
SELECT order_status, count(*) AS nb_cards, count(DISTINCT holder_id) AS nb_customers FROM current GROUP BY 1"""

CARD_STATUS_HISTORY = f"""WITH {CARDS},
h AS (SELECT holder_id, attached_account_id, list(order_status ORDER BY seq) AS l FROM applied GROUP BY 1, 2),
e AS (SELECT k.holder_id, k.attached_account_id, count(*) AS n FROM audited a JOIN cards k ON k.id = a.card_id
      WHERE a.outcome IN ('ok', 'card_id_mismatch') AND a.status = 'TECHNICAL_ERROR' GROUP BY 1, 2)
SELECT k.holder_id, k.attached_account_id, k.id, list_concat(['IN_PROGRESS'], coalesce(h.l, [])) AS statuses,
       coalesce(e.n, 0) AS nb_technical_errors, list_contains(list_concat(['IN_PROGRESS'], coalesce(h.l, [])), 'DELIVERED')
       AS delivered
FROM cards k LEFT JOIN h USING (holder_id, attached_account_id) LEFT JOIN e USING (holder_id, attached_account_id)"""

ERROR_REPLY_BURSTS = """
SELECT request_id, count(*) AS nb_errors, min(rec_ts) AS first_error, max(rec_ts) AS last_error,
       count(DISTINCT rec_key) AS nb_keys
FROM (SELECT DISTINCT ON (seq) * FROM card_replies WHERE order_status = 'TECHNICAL_ERROR' AND request_id IS NOT NULL)
GROUP BY request_id HAVING count(*) >= 2
"""

CARDS_ON_CLOSED_ACCOUNTS = f"""WITH {CARDS},
last_acc AS (
  SELECT * FROM (
    SELECT rec_key, account_id, entry.status AS status, max(rec_ts) OVER (PARTITION BY rec_key, account_id) AS last_seen,
           row_number() OVER (PARTITION BY rec_key, account_id ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT ON (seq) seq, rec_key, rec_ts, account_id,
          CASE WHEN status IN ('AWAITING_FIRST_PAYMENT', 'ACTIVE', 'CLOSED', 'UNKNOWN') THEN status ELSE 'UNKNOWN' END
            AS entry_status,
          struct_pack(status := CASE WHEN status IN ('AWAITING_FIRST_PAYMENT', 'ACTIVE', 'CLOSED', 'UNKNOWN')
                                     THEN status ELSE 'UNKNOWN' END) AS entry
          FROM accounts WHERE rec_key IS NOT NULL AND account_id IS NOT NULL)
  ) WHERE rn = 1
)
SELECT c.holder_id, c.attached_account_id, c.id, c.order_status, l.last_seen AS closed_seen_at
FROM current c JOIN last_acc l ON l.rec_key = c.holder_id AND l.account_id = c.attached_account_id
WHERE l.status = 'CLOSED'"""

ISSUE_TIMES = """
arrivals AS (
  SELECT seq, rec_ts FROM customers UNION SELECT seq, rec_ts FROM accounts
)"""

CARD_DELIVERY_LATENCY = f"""WITH {CARDS}, {ISSUE_TIMES},
first_delivery AS (
  SELECT holder_id, attached_account_id, min(seq) AS dseq FROM applied WHERE order_status = 'DELIVERED' GROUP BY 1, 2
)
SELECT k.holder_id, k.attached_account_id, i.rec_ts AS issued_at, r.rec_ts AS delivered_at,
       (epoch_us(r.rec_ts) - epoch_us(i.rec_ts)) / 1e6 AS latency_seconds
FROM cards k JOIN first_delivery d USING (holder_id, attached_account_id)
JOIN arrivals i ON i.seq = k.seq
JOIN (SELECT DISTINCT seq, rec_ts FROM card_replies) r ON r.seq = d.dseq"""

STUCK_CARD_ORDERS = f"""WITH {CARDS}, {ISSUE_TIMES},
errs AS (SELECT rec_key, attached_account_id, count(*) AS n FROM commands GROUP BY 1, 2),
rel AS (SELECT rec_key, attached_account_id, max(released_at) AS last_release FROM released GROUP BY 1, 2)
SELECT k.holder_id, k.attached_account_id, k.id, i.rec_ts AS issued_at, coalesce(e.n, 0) AS nb_technical_errors,
       r.last_release
FROM cards k JOIN arrivals i ON i.seq = k.seq
LEFT JOIN errs e ON e.rec_key = k.holder_id AND e.attached_account_id = k.attached_account_id
LEFT JOIN rel r ON r.rec_key = k.holder_id AND r.attached_account_id = k.attached_account_id
WHERE NOT EXISTS (SELECT 1 FROM applied p WHERE p.holder_id = k.holder_id AND p.attached_account_id = k.attached_account_id)"""

CARD_ISSUE_FROM_VIEW_LOG = """
WITH entries AS (
  SELECT seq, rec_key, first_name, last_name, unnest(accounts) AS entry
  FROM customers_with_accounts WHERE rec_key IS NOT NULL AND NOT is_tombstone
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rec_key, entry.account_id ORDER BY seq) AS rn
  FROM entries WHERE entry.type = 'CURRENT_ACCOUNT' AND entry.account_id IS NOT NULL
)
SELECT seq, md5(rec_key || '@' || entry.account_id) AS id, rec_key AS holder_id, entry.account_id AS attached_account_id,
       'BASIC' AS card_type, true AS is_virtual, 'IN_PROGRESS' AS order_status,
       first_name AS holder_first_name, last_name AS holder_last_name
FROM ranked WHERE rn = 1
"""
