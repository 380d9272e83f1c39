"""Plain-SQL statements of what the ingest, publication and payout jobs return, for DuckDB
over the landing tables registered as views under their own names."""

from __future__ import annotations

from rewardloom.plans.equivalent_sql import _ISO, _K, _L, _R

CAUGHT_UP_ROWS = "WITH " + _K + f""",
cursor AS (SELECT max(wt) AS c FROM good_fetch WHERE requested_at < TIMESTAMPTZ '2026-03-08 09:30:00Z'),
span AS (
  SELECT unnest(generate_series(c, TIMESTAMP '2026-03-08 09:20:00', INTERVAL 10 MINUTE)) AS w FROM cursor
),
hole AS (SELECT min(w) AS h FROM span WHERE w NOT IN (SELECT wa FROM latest_fetch))
SELECT block_height, block_timestamp_iso8601, keeper_address, instruction_type, transaction_id, date, window_id
FROM k JOIN span ON strftime(w, '%Y%m%dT%H%M%S') = window_id
WHERE w < coalesce((SELECT h FROM hole), TIMESTAMP '9999-01-01')"""

RESPONSE_ACCOUNTS = "WITH " + _K + f""",
checked AS (
  SELECT i.fetch_id, l.fetch_id IS NOT NULL AND coalesce(try_strptime(i.block.timestamp.iso8601, {_ISO}) > l.wa
         AND try_strptime(i.block.timestamp.iso8601, {_ISO}) <= l.wt, false) AS lands
  FROM instructions i LEFT JOIN latest_fetch l USING (fetch_id)
),
ids AS (SELECT fetch_id FROM fetches UNION SELECT fetch_id FROM instructions)
SELECT ids.fetch_id, count(lands) AS received_rows, count(*) FILTER (WHERE lands) AS landed_rows,
       count(*) FILTER (WHERE NOT lands) AS quarantined_rows
FROM ids LEFT JOIN checked USING (fetch_id) GROUP BY ids.fetch_id"""

API_REQUESTS = f"""
WITH numbered AS (
  SELECT *, coalesce(http_status = 200 AND errors IS NULL, false) AS good,
         row_number() OVER (PARTITION BY window_after ORDER BY requested_at, fetch_id) AS n
  FROM fetches
),
sizes AS (SELECT fetch_id, count(*) AS n_rows FROM instructions GROUP BY fetch_id)
SELECT strptime(window_after, {_ISO}) AS window_after, n AS request_no, a.fetch_id, http_status, good,
       CASE WHEN good THEN coalesce(n_rows, 0) END AS response_rows
FROM numbered a LEFT JOIN sizes s USING (fetch_id)
WHERE n <= 10 AND NOT EXISTS (
  FROM numbered b WHERE b.window_after = a.window_after AND b.n < a.n AND b.good)"""

_TOTALS = _R + """,
active AS (SELECT keeper_address, date, sum(daily_keeper_reward) AS reward FROM r GROUP BY ALL),
total AS (
  SELECT c.date AS as_of_date, keeper_address, sum(reward) AS total_keeper_reward
  FROM completed_day c JOIN active a ON a.date <= c.date GROUP BY ALL
)"""

PUBLISHED_DAYS = "WITH " + _TOTALS + """,
latest AS (SELECT max(date) AS day FROM completed_day)
SELECT 'keeper_transactions' AS table_name, date AS day, count(*) AS row_count,
       count(DISTINCT keeper_address) AS keepers, NULL::DOUBLE AS reward FROM k GROUP BY date
UNION ALL
SELECT 'rewards_daily', date, count(*), count(DISTINCT keeper_address), sum(daily_keeper_reward) FROM r GROUP BY date
UNION ALL
SELECT 'rewards_total', as_of_date, count(*), count(DISTINCT keeper_address), sum(total_keeper_reward)
FROM total GROUP BY as_of_date
UNION ALL
SELECT 'keeper_stats', day, count(DISTINCT keeper_address), count(DISTINCT keeper_address), NULL
FROM k JOIN latest ON date <= day GROUP BY day"""

REPLIES_AS_ASKED = "WITH " + _TOTALS + """
SELECT query_id, asked_at, address, t.as_of_date, total_keeper_reward
FROM wallet_queries q JOIN total t ON t.keeper_address = q.address AND t.as_of_date = (
  SELECT max(as_of_date) FROM total WHERE as_of_date < CAST(q.asked_at AS DATE))
WHERE command = 'rewards'"""

PAYOUT = f"""
WITH earned AS (
  WITH {_R}
  SELECT keeper_address, sum(daily_keeper_reward) AS earned FROM r WHERE date <= DATE '2026-03-21' GROUP BY ALL
),
paid AS (
  WITH fetches AS (SELECT * FROM main.fetches WHERE requested_at < TIMESTAMPTZ '2026-03-15 12:00:00Z'), {_R}
  SELECT keeper_address, sum(daily_keeper_reward) AS paid FROM r WHERE date <= DATE '2026-03-14' GROUP BY ALL
),
owed AS (
  SELECT coalesce(e.keeper_address, p.keeper_address) AS keeper_address, coalesce(earned, 0) AS earned,
         coalesce(paid, 0) AS paid
  FROM earned e FULL JOIN paid p ON e.keeper_address = p.keeper_address
)
SELECT *, CASE WHEN abs(earned - paid) < 0.0001 THEN 0 ELSE earned - paid END AS due FROM owed"""

_BY_CLASS = _R.replace("PARTITION BY instruction_type", "PARTITION BY instruction_type = 'ConsumeEvents'").replace(
    "ORDER BY date_time, block_height, transaction_id", "ORDER BY date_time, block_height, transaction_id, instruction_type")

GAP_RULE_IMPACT = f"""
WITH by_type AS (WITH {_R} SELECT keeper_address, sum(daily_keeper_reward) AS t FROM r GROUP BY ALL),
by_class AS (WITH {_BY_CLASS} SELECT keeper_address, sum(daily_keeper_reward) AS c FROM r GROUP BY ALL)
SELECT keeper_address, coalesce(t, 0) AS reward_by_type, coalesce(c, 0) AS reward_by_class,
       CASE WHEN abs(coalesce(c, 0) - coalesce(t, 0)) < 0.0001 THEN 0 ELSE coalesce(c, 0) - coalesce(t, 0) END AS change
FROM by_type JOIN by_class USING (keeper_address)"""

REWARD_STATEMENT = "WITH " + _R + """,
line AS (
  SELECT CAST(date_time AS DATE) AS date, keeper_address,
         CASE WHEN instruction_type = 'ConsumeEvents' THEN 'ConsumeEvents' ELSE 'OtherEvents' END AS reward_class,
         transaction_id, instruction_type, date_time, seconds_since_last_txn
  FROM lag
)
SELECT l.*, coalesce(seconds_since_last_txn, 0) / nullif(total_time_overall, 0)::DOUBLE * daily_total_reward AS reward
FROM line l JOIN (SELECT DISTINCT date, instruction_type AS reward_class, total_time_overall, daily_total_reward FROM r)
     USING (date, reward_class)"""

UPKEEP_DELAYS = "WITH " + _L + """,
wait AS (
  SELECT CAST(date_time AS DATE) AS date, instruction_type, date_time,
         CASE WHEN seconds_since_last_txn > 0 THEN seconds_since_last_txn END AS w FROM lag
)
SELECT date, instruction_type, count(w) AS waits, quantile_disc(w, 0.5) AS median_wait,
       quantile_disc(w, 0.95) AS p95_wait, max(w) AS longest_wait,
       min(date_time) FILTER (WHERE w = longest) AS longest_wait_end
FROM (SELECT *, max(w) OVER (PARTITION BY date, instruction_type) AS longest FROM wait)
GROUP BY date, instruction_type"""
