"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardloom.config import CONSUME_CLASS, DEFAULT, OTHER_CLASS, UNKNOWN_TYPE, RewardConfig

# Block and window times arrive as text in exactly this shape.
ISO_SECOND_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
WINDOW_ID_FORMAT = "yyyyMMdd'T'HHmmss"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_iso_second(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` text as a UTC timestamp; NULL unless it matches exactly.

    Once the shape is checked, Spark's own string-to-timestamp cast reads it (the
    ``Z`` suffix makes it UTC whatever the session zone); it is cheaper than a
    pattern-based parse and rejects impossible dates such as February 30.
    """
    return F.when(text.rlike(ISO_SECOND_PATTERN), text.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a DATE; NULL when it is not a real calendar day."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def format_iso_second(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def window_start(ts: Column, cfg: RewardConfig = DEFAULT) -> Column:
    """Start of the ``(after, till]`` window holding ``ts``: the greatest boundary
    strictly before it, counted from midnight UTC."""
    width = cfg.window_seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor((micros - F.lit(1)) / F.lit(width)) * F.lit(width))


def window_end(start: Column, cfg: RewardConfig = DEFAULT) -> Column:
    return start + F.make_dt_interval(secs=F.lit(cfg.window_seconds))


def window_id(start: Column) -> Column:
    """Label of a window: its start as ``yyyyMMdd'T'HHmmss``."""
    return F.date_format(start, WINDOW_ID_FORMAT)


def on_window_boundary(ts: Column, cfg: RewardConfig = DEFAULT) -> Column:
    return F.unix_micros(ts) % F.lit(cfg.window_seconds * 1_000_000) == 0


def data_prefix(payload: Column, cfg: RewardConfig = DEFAULT) -> Column:
    """The first characters of the payload that name the instruction."""
    return F.substring(payload, 1, cfg.prefix_length)


def instruction_type(prefix: Column, cfg: RewardConfig = DEFAULT) -> Column:
    """Exact, case-sensitive prefix lookup; anything unknown (or NULL) is ``other``."""
    pairs = []
    for key, value in cfg.prefixes.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), prefix), F.lit(UNKNOWN_TYPE))


def is_keeper_type(itype: Column, cfg: RewardConfig = DEFAULT) -> Column:
    return F.coalesce(itype.isin(*cfg.keeper_types), F.lit(False))


def reward_class(itype: Column) -> Column:
    """ConsumeEvents keeps its own pool; every other type (and NULL) is OtherEvents."""
    return F.when(itype == F.lit(CONSUME_CLASS), F.lit(CONSUME_CLASS)).otherwise(F.lit(OTHER_CLASS))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down, as BIGINT."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def format_amount(value: Column, decimals: int = 2) -> Column:
    """Number with comma thousands separators, correctly rounded with ties to even;
    NULL prints ``n/a``."""
    return F.coalesce(F.format_number(value, decimals), F.lit("n/a"))


def format_percent(share: Column) -> Column:
    """A share as a percentage with one decimal (0.875 -> ``87.5%``); NULL prints ``n/a``."""
    text = F.regexp_replace(F.format_number(share * F.lit(100.0), 1), ",", "")
    return F.coalesce(F.concat(text, F.lit("%")), F.lit("n/a"))


def format_day(day: Column) -> Column:
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit("n/a"))
