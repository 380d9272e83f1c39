"""Declared schemas of every input and published dataset.

Inputs are always read with these schemas instead of inferred ones, so a file
with missing or extra fields is read the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import types as T

INSTRUCTIONS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("program", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("parsedName", T.StringType()),
    ])),
    T.StructField("action", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ])),
    T.StructField("data", T.StructType([T.StructField("base58", T.StringType())])),
    T.StructField("external", T.BooleanType()),
    T.StructField("transaction", T.StructType([
        T.StructField("signature", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("transactionIndex", T.LongType()),
        T.StructField("feePayer", T.StringType()),
    ])),
    T.StructField("log", T.StructType([
        T.StructField("logs", T.StringType()),
        T.StructField("instruction", T.StringType()),
        T.StructField("result", T.StringType()),
    ])),
    T.StructField("accountsCount", T.LongType()),
    T.StructField("block", T.StructType([
        T.StructField("height", T.LongType()),
        T.StructField("timestamp", T.StructType([T.StructField("iso8601", T.StringType())])),
    ])),
])

FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("window_after", T.StringType()),
    T.StructField("window_till", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("errors", T.StringType()),
    T.StructField("run_kind", T.StringType()),
])

RAW_OBJECTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("generation", T.LongType()),
    T.StructField("content_type", T.StringType()),
])

REWARD_RATES = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("consume_events_reward", T.DoubleType()),
    T.StructField("other_events_reward", T.DoubleType()),
])

WALLET_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("command", T.StringType()),
    T.StructField("address", T.StringType()),
])

WINDOW_FILES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

INPUTS: dict[str, T.StructType] = {
    "instructions": INSTRUCTIONS,
    "fetches": FETCHES,
    "raw_objects": RAW_OBJECTS,
    "reward_rates": REWARD_RATES,
    "wallet_queries": WALLET_QUERIES,
    "window_files": WINDOW_FILES,
    "events": EVENTS,
}

# Flat instruction rows as landed by ingest (the 17 leaves plus the fetch id).
FLAT_INSTRUCTION_COLUMNS = (
    "fetch_id", "program_id", "program_name", "program_parsedName", "action_name",
    "action_type", "data_base58", "external", "transaction_signature",
    "transaction_success", "transaction_transactionIndex", "transaction_feePayer",
    "log_logs", "log_instruction", "log_result", "accountsCount", "block_height",
    "block_timestamp_iso8601",
)

KEEPER_TRANSACTION_COLUMNS = (
    "block_height", "block_timestamp_iso8601", "keeper_address", "instruction_type",
    "transaction_id",
)

INGEST_COLUMNS = KEEPER_TRANSACTION_COLUMNS + ("date", "window_id")

DAILY_SHARE_COLUMNS = (
    "keeper_address", "instruction_type", "total_time_by_address_instruction_type",
    "total_time_overall", "pct_of_time",
)

DAILY_REWARD_COLUMNS = DAILY_SHARE_COLUMNS + (
    "daily_total_reward", "daily_keeper_reward", "date",
)

TOTAL_REWARD_COLUMNS = ("as_of_date", "keeper_address", "total_keeper_reward")

REWARD_STAT_COLUMNS = (
    "first_keeper_day", "number_of_days_keeping",
    "avg_daily_consume_events_reward", "avg_daily_other_events_reward",
    "best_consume_events_reward", "best_other_events_reward",
    "worst_consume_events_reward", "worst_other_events_reward",
    "avg_daily_consume_events_pct_of_time", "avg_daily_other_events_pct_of_time",
    "best_consume_events_pct_of_time", "best_other_events_pct_of_time",
    "worst_consume_events_pct_of_time", "worst_other_events_pct_of_time",
)

TXN_COUNT_COLUMNS = (
    "total_transactions_confirmed", "CachePerpMarkets_txns", "CachePrices_txns",
    "CacheRootBanks_txns", "UpdateRootBank_txns", "UpdateFunding_txns",
    "ConsumeEvents_txns", "total_sol_burn",
)

KEEPER_STATS_COLUMNS = ("keeper_address",) + REWARD_STAT_COLUMNS + TXN_COUNT_COLUMNS
