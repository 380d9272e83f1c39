"""Plain-SQL statements of what the core reports return, written for DuckDB over
the landing tables registered as views under their own names.

They restate each report's rules independently of the Spark code (a global
window where Spark uses stitched partitions, direct ``count(DISTINCT ...)``
where Spark pre-aggregates), and the test suite compares both on small data.
"""

from __future__ import annotations

_ISO = "'%Y-%m-%dT%H:%M:%SZ'"
_ISO_RE = r"'\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z'"

# Building blocks, each a list of CTEs ending in a named relation.
_FETCHES = f"""
good_fetch AS (
  SELECT fetch_id,
         strptime(window_after, {_ISO}) AS wa,
         strptime(window_till, {_ISO}) AS wt,
         requested_at,
         row_number() OVER (PARTITION BY window_after ORDER BY requested_at DESC, fetch_id DESC) AS newest
  FROM fetches
  WHERE http_status = 200 AND errors IS NULL
),
latest_fetch AS (SELECT fetch_id, wa, wt FROM good_fetch WHERE newest = 1),
main_program AS (
  SELECT program.id AS pid FROM instructions WHERE program.id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, pid LIMIT 1
)"""

_TYPE_CASE = """CASE left(i.data.base58, 5)
    WHEN 'HRDyP' THEN 'ConsumeEvents' WHEN 'BNuyR' THEN 'CachePrices'
    WHEN 'CruFm' THEN 'CacheRootBanks' WHEN 'QioWX' THEN 'CachePerpMarkets'
    WHEN 'SCnns' THEN 'UpdateFunding' WHEN 'Y8jvF' THEN 'UpdateRootBank'
    WHEN '5QCjN' THEN 'CancelAllPerpOrders' WHEN 'BcYfW' THEN 'PlacePerpOrder'
    WHEN '' THEN '' ELSE 'other' END"""

_K = _FETCHES + f""",
landed AS (
  SELECT i.*, {_TYPE_CASE} AS itype,
         CASE WHEN regexp_full_match(i.block.timestamp.iso8601, {_ISO_RE})
              THEN strptime(i.block.timestamp.iso8601, {_ISO}) END AS t
  FROM instructions i JOIN latest_fetch l ON i.fetch_id = l.fetch_id
  WHERE CASE WHEN regexp_full_match(i.block.timestamp.iso8601, {_ISO_RE})
             THEN strptime(i.block.timestamp.iso8601, {_ISO}) END > l.wa
    AND CASE WHEN regexp_full_match(i.block.timestamp.iso8601, {_ISO_RE})
             THEN strptime(i.block.timestamp.iso8601, {_ISO}) END <= l.wt
),
k AS (
  SELECT DISTINCT block.height AS block_height,
         block.timestamp.iso8601 AS block_timestamp_iso8601,
         transaction.feePayer AS keeper_address,
         itype AS instruction_type,
         transaction.signature AS transaction_id,
         CAST(t AS DATE) AS date,
         strftime(TIMESTAMP '1970-01-01 00:00:00'
                  + to_seconds(CAST(floor((epoch(t) - 1) / 600) * 600 AS BIGINT)),
                  '%Y%m%dT%H%M%S') AS window_id
  FROM landed
  WHERE transaction.success AND program.id = (SELECT pid FROM main_program)
    AND itype IN ('ConsumeEvents', 'CachePrices', 'CacheRootBanks', 'CachePerpMarkets',
                  'UpdateFunding', 'UpdateRootBank')
)"""

_L = _K + f""",
lag AS (
  SELECT keeper_address, instruction_type, transaction_id, block_height, date_time,
         date_diff('second',
                   lag(date_time) OVER (PARTITION BY instruction_type
                                        ORDER BY date_time, block_height, transaction_id),
                   date_time) AS seconds_since_last_txn
  FROM (SELECT *, strptime(block_timestamp_iso8601, {_ISO}) AS date_time FROM k)
)"""

_R = _L + """,
landed_day AS (SELECT DISTINCT CAST(wa AS DATE) AS date FROM good_fetch),
completed_day AS (SELECT date FROM landed_day WHERE date < (SELECT max(date) FROM landed_day)),
rate_text AS (
  SELECT date AS raw_date, count(*) AS rate_rows,
         min(consume_events_reward) AS c, min(other_events_reward) AS o,
         count(consume_events_reward) AS nc, count(other_events_reward) AS no,
         try_strptime(date, '%Y-%m-%d')::DATE AS d
  FROM reward_rates GROUP BY date
),
ok_rate AS (
  SELECT d AS date, c AS consume_events_reward, o AS other_events_reward
  FROM rate_text r
  WHERE d IS NOT NULL AND rate_rows = 1 AND nc = 1 AND no = 1
    AND (SELECT count(*) FROM rate_text r2 WHERE r2.d = r.d) = 1
),
per_keeper AS (
  SELECT CAST(date_time AS DATE) AS date, keeper_address,
         CASE WHEN instruction_type = 'ConsumeEvents' THEN 'ConsumeEvents' ELSE 'OtherEvents' END AS cls,
         CAST(sum(coalesce(seconds_since_last_txn, 0)) AS BIGINT) AS secs
  FROM lag GROUP BY ALL
),
share AS (
  SELECT date, keeper_address, cls AS instruction_type,
         secs AS total_time_by_address_instruction_type,
         CAST(sum(secs) OVER (PARTITION BY date, cls) AS BIGINT) AS total_time_overall,
         CASE WHEN sum(secs) OVER (PARTITION BY date, cls) <> 0
              THEN secs::DOUBLE / sum(secs) OVER (PARTITION BY date, cls) END AS pct_of_time
  FROM per_keeper
),
r AS (
  SELECT s.keeper_address, s.instruction_type, s.total_time_by_address_instruction_type,
         s.total_time_overall, s.pct_of_time,
         CASE WHEN s.instruction_type = 'ConsumeEvents' THEN o.consume_events_reward
              ELSE o.other_events_reward END AS daily_total_reward,
         s.pct_of_time * (CASE WHEN s.instruction_type = 'ConsumeEvents' THEN o.consume_events_reward
                               ELSE o.other_events_reward END) AS daily_keeper_reward,
         s.date
  FROM share s JOIN completed_day c ON s.date = c.date
  LEFT JOIN ok_rate o ON s.date = o.date
)"""

KEEPER_TRANSACTIONS = "WITH " + _K + """
SELECT block_height, block_timestamp_iso8601, keeper_address, instruction_type, transaction_id,
       date, window_id FROM k"""

TXN_TIME_LAG = "WITH " + _L + "\nSELECT * FROM lag"

DAILY_REWARDS_ALL_DAYS = "WITH " + _R + "\nSELECT * FROM r"

DAILY_REWARDS_ON_REPORT_DAY = "WITH " + _R + """
SELECT keeper_address, instruction_type, total_time_by_address_instruction_type,
       total_time_overall, pct_of_time, daily_total_reward, daily_keeper_reward, date
FROM share s LEFT JOIN ok_rate o USING (date)
CROSS JOIN LATERAL (SELECT
   CASE WHEN s.instruction_type = 'ConsumeEvents' THEN o.consume_events_reward
        ELSE o.other_events_reward END AS daily_total_reward)
CROSS JOIN LATERAL (SELECT s.pct_of_time * daily_total_reward AS daily_keeper_reward)
WHERE date = DATE '2026-03-13'"""

DAILY_TIME_SHARE_ON_REPORT_DAY = "WITH " + _R + """
SELECT keeper_address, instruction_type, total_time_by_address_instruction_type,
       total_time_overall, pct_of_time
FROM share WHERE date = DATE '2026-03-13'"""

TOTAL_REWARDS_AS_OF_DAY = "WITH " + _R + """
SELECT DATE '2026-03-20' AS as_of_date, keeper_address, sum(daily_keeper_reward) AS total_keeper_reward
FROM r WHERE date <= DATE '2026-03-20' GROUP BY keeper_address"""

VALIDATED_FETCHES = f"""
SELECT fetch_id,
       strptime(window_after, {_ISO}) AS window_after,
       strptime(window_till, {_ISO}) AS window_till,
       requested_at,
       coalesce(http_status = 200 AND errors IS NULL, false) AS good,
       CASE WHEN http_status = 200 AND errors IS NULL THEN 'ok'
            WHEN errors IS NOT NULL THEN 'errors'
            ELSE 'http_' || CAST(http_status AS VARCHAR) END AS reason,
       CASE WHEN http_status = 200 AND errors IS NULL THEN
            CAST(row_number() OVER (PARTITION BY window_after, (http_status = 200 AND errors IS NULL)
                                    ORDER BY requested_at, fetch_id) AS INTEGER) END AS good_rank
FROM fetches"""

COMPLETED_DAYS = "WITH " + _R + "\nSELECT date FROM completed_day"

CLASSIFIED_INSTRUCTIONS = f"""
SELECT fetch_id, transaction.signature AS transaction_signature,
       left(i.data.base58, 5) AS data_prefix,
       {_TYPE_CASE} AS instruction_type,
       {_TYPE_CASE} IN ('ConsumeEvents', 'CachePrices', 'CacheRootBanks', 'CachePerpMarkets',
                        'UpdateFunding', 'UpdateRootBank') AS is_keeper_type
FROM instructions i"""

REWARD_RATES_VALIDATED = r"""
WITH per_text AS (
  SELECT date AS raw_date, count(*) AS rate_rows,
         any_value(consume_events_reward) AS c, any_value(other_events_reward) AS o,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(date, '%Y-%m-%d')::DATE END AS d
  FROM reward_rates GROUP BY date
),
judged AS (
  SELECT *, CASE WHEN d IS NULL THEN 'bad_date'
                 WHEN rate_rows > 1 OR count(*) OVER (PARTITION BY d) > 1 THEN 'duplicate'
                 WHEN c IS NULL OR o IS NULL THEN 'missing_value'
                 ELSE 'ok' END AS status
  FROM per_text
)
SELECT raw_date, d AS date, rate_rows,
       CASE WHEN status = 'ok' THEN c END AS consume_events_reward,
       CASE WHEN status = 'ok' THEN o END AS other_events_reward,
       status
FROM judged"""

FETCH_RETRY_SUMMARY = f"""
WITH v AS (
  SELECT *, strptime(window_after, {_ISO}) AS wa, strptime(window_till, {_ISO}) AS wt,
         coalesce(http_status = 200 AND errors IS NULL, false) AS good
  FROM fetches
)
SELECT wa AS window_after, count(*) AS attempts,
       count(*) FILTER (WHERE NOT good) AS failed,
       count(*) FILTER (WHERE good) AS good_fetches,
       min(requested_at) AS first_requested_at,
       min(requested_at) FILTER (WHERE good) AS first_good_at,
       max(requested_at) FILTER (WHERE good) AS latest_good_at,
       CAST(floor((epoch_us(min(requested_at) FILTER (WHERE good)) - epoch_us(max(wt))) / 1000000)
            AS BIGINT) AS land_delay_seconds,
       coalesce(bool_or(good AND run_kind = 'backfill'), false) AS backfilled
FROM v GROUP BY wa"""

WINDOW_MANIFEST = "WITH " + _K + """,
span AS (SELECT min(wa) AS lo, max(wt) AS hi FROM good_fetch),
grid AS (SELECT unnest(generate_series(lo, hi - INTERVAL 10 MINUTE, INTERVAL 10 MINUTE)) AS window_start
         FROM span),
per_window AS (SELECT wa, count(*) AS n FROM good_fetch GROUP BY wa),
kept AS (SELECT window_id, count(*) AS n FROM k GROUP BY window_id)
SELECT g.window_start, g.window_start + INTERVAL 10 MINUTE AS window_end,
       strftime(g.window_start, '%Y%m%dT%H%M%S') AS window_id,
       CAST(g.window_start AS DATE) AS date,
       coalesce(p.n, 0) AS good_fetches,
       CASE WHEN coalesce(p.n, 0) > 0 THEN coalesce(kc.n, 0) END AS row_count
FROM grid g
LEFT JOIN per_window p ON p.wa = g.window_start
LEFT JOIN kept kc ON kc.window_id = strftime(g.window_start, '%Y%m%dT%H%M%S')"""

UNCLASSIFIED_PREFIXES = "WITH " + _K + """
SELECT left(data.base58, 5) AS data_prefix, any_value(itype) AS instruction_type,
       count(*) AS instruction_rows,
       count(DISTINCT transaction.signature) AS distinct_transactions,
       count(DISTINCT transaction.feePayer) AS fee_payers
FROM landed
WHERE transaction.success AND program.id = (SELECT pid FROM main_program) AND itype IN ('other', '')
GROUP BY left(data.base58, 5)"""

DAILY_CLASS_TOTALS = "WITH " + _L + """
SELECT CAST(date_time AS DATE) AS date,
       CASE WHEN instruction_type = 'ConsumeEvents' THEN 'ConsumeEvents' ELSE 'OtherEvents' END AS reward_class,
       CAST(sum(coalesce(seconds_since_last_txn, 0)) AS BIGINT) AS total_time_overall,
       count(DISTINCT keeper_address) AS keepers,
       count(*) AS txn_rows,
       count(*) FILTER (WHERE seconds_since_last_txn IS NULL) AS null_gaps,
       sum(coalesce(seconds_since_last_txn, 0)) > 86400 AS over_day
FROM lag GROUP BY 1, 2"""

KEEPER_SHARE_CONCENTRATION = "WITH " + _R + """
SELECT date, instruction_type AS reward_class, count(*) AS keepers,
       first(keeper_address ORDER BY pct_of_time DESC, keeper_address) AS top_keeper,
       max(pct_of_time) AS top_share,
       sum(pct_of_time * pct_of_time) AS hhi,
       CASE WHEN sum(pct_of_time * pct_of_time) > 0 THEN 1.0 / sum(pct_of_time * pct_of_time) END
           AS effective_keepers
FROM r WHERE pct_of_time IS NOT NULL
GROUP BY 1, 2"""

# Every statement keyed by the report it restates.
BY_REPORT = {
    "keeper_transactions": KEEPER_TRANSACTIONS,
    "txn_time_lag": TXN_TIME_LAG,
    "daily_rewards_all_days": DAILY_REWARDS_ALL_DAYS,
    "daily_rewards": DAILY_REWARDS_ON_REPORT_DAY,
    "daily_time_share": DAILY_TIME_SHARE_ON_REPORT_DAY,
    "total_rewards_as_of": TOTAL_REWARDS_AS_OF_DAY,
    "validated_fetches": VALIDATED_FETCHES,
    "completed_days": COMPLETED_DAYS,
    "classified_instructions": CLASSIFIED_INSTRUCTIONS,
    "reward_rates_validated": REWARD_RATES_VALIDATED,
    "fetch_retry_summary": FETCH_RETRY_SUMMARY,
    "window_manifest": WINDOW_MANIFEST,
    "unclassified_prefixes": UNCLASSIFIED_PREFIXES,
    "daily_class_totals": DAILY_CLASS_TOTALS,
    "keeper_share_concentration": KEEPER_SHARE_CONCENTRATION,
}
