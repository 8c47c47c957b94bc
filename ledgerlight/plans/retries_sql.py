"""Reference SQL (DuckDB) for the retry scheduler, over a ``retry_commands`` view."""

TICKED = """
cmd AS (
  SELECT *, epoch_us(rec_ts) // 30000000 AS slot,
         CASE WHEN to_retry.card_type IN ('BASIC', 'INTERMEDIATE', 'PREMIUM', 'UNKNOW') THEN to_retry.card_type
              ELSE 'UNKNOW' END AS card_type
  FROM (SELECT DISTINCT ON (seq) * FROM retry_commands)
  WHERE rec_key IS NOT NULL AND to_retry IS NOT NULL AND to_retry.request_id IS NOT NULL
),
held AS (
  SELECT *, count(*) OVER (PARTITION BY to_retry.request_id, slot) AS nb,
         row_number() OVER (PARTITION BY to_retry.request_id, slot ORDER BY seq) AS rn
  FROM cmd
)"""

RELEASE_RETRIES = f"""
WITH {TICKED}
SELECT make_timestamp((slot + 1) * 30000000) AS released_at, to_retry.request_id AS request_id, rec_key, seq,
       card_type, to_retry.is_virtual AS is_virtual, to_retry.attached_account_id AS attached_account_id,
       to_retry.holder_first_name AS holder_first_name, to_retry.holder_last_name AS holder_last_name
FROM held WHERE rn = 1
"""

REPEATED_RETRY_REQUESTS = f"""
WITH {TICKED}
SELECT to_retry.request_id AS request_id, count(*) AS nb_releases,
       make_timestamp((min(slot) + 1) * 30000000) AS first_release,
       make_timestamp((max(slot) + 1) * 30000000) AS last_release, sum(nb) AS nb_commands
FROM held WHERE rn = 1 GROUP BY 1 HAVING count(*) >= 2
"""

RETRY_RELEASES_PER_TICK = f"""
WITH {TICKED}
SELECT make_timestamp((slot + 1) * 30000000) AS tick, count(*) AS nb_commands,
       count(DISTINCT to_retry.request_id) AS nb_released, count(DISTINCT rec_key) AS nb_customers
FROM cmd GROUP BY slot
"""

PENDING_RETRIES = f"""
WITH {TICKED},
w AS (
  SELECT *, row_number() OVER (PARTITION BY to_retry.request_id ORDER BY seq) AS r1
  FROM cmd
  WHERE rec_ts >= make_timestamp((epoch_us(TIMESTAMPTZ '2026-03-16 12:00:10+00') // 30000000) * 30000000)
    AND rec_ts <= TIMESTAMPTZ '2026-03-16 12:00:10+00'
)
SELECT to_retry.request_id AS request_id, rec_key, seq, rec_ts, card_type, to_retry.is_virtual AS is_virtual,
       to_retry.attached_account_id AS attached_account_id, to_retry.holder_first_name AS holder_first_name,
       to_retry.holder_last_name AS holder_last_name,
       make_timestamp((epoch_us(TIMESTAMPTZ '2026-03-16 12:00:10+00') // 30000000 + 1) * 30000000) AS next_tick
FROM w WHERE r1 = 1
"""
