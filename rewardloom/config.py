"""Domain constants of the keeper-reward program, gathered in one frozen object.

Every operator takes a :class:`RewardConfig` (defaulting to :data:`DEFAULT`), so a
deployment for another program or fee level changes values here and nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Instruction payload prefixes (first five base58 characters) and the
# instruction type each one names. The empty payload maps to the empty string.
INSTRUCTION_PREFIXES: Mapping[str, str] = MappingProxyType({
    "5QCjN": "CancelAllPerpOrders",
    "BNuyR": "CachePrices",
    "BcYfW": "PlacePerpOrder",
    "CruFm": "CacheRootBanks",
    "HRDyP": "ConsumeEvents",
    "QioWX": "CachePerpMarkets",
    "SCnns": "UpdateFunding",
    "Y8jvF": "UpdateRootBank",
    "": "",
})

# The six instruction types that count as keeper work, in the column order of the
# per-type transaction counts of the keeper profile.
KEEPER_TYPES: tuple[str, ...] = (
    "CachePerpMarkets",
    "CachePrices",
    "CacheRootBanks",
    "UpdateRootBank",
    "UpdateFunding",
    "ConsumeEvents",
)

# Reward classes: ConsumeEvents is paid from its own pool, every other keeper
# type from the shared "other" pool.
CONSUME_CLASS = "ConsumeEvents"
OTHER_CLASS = "OtherEvents"
REWARD_CLASSES: tuple[str, ...] = (CONSUME_CLASS, OTHER_CLASS)

UNKNOWN_TYPE = "other"


@dataclass(frozen=True)
class RewardConfig:
    """Parameters of one keeper-reward program."""

    prefix_length: int = 5
    prefixes: Mapping[str, str] = field(default_factory=lambda: INSTRUCTION_PREFIXES)
    keeper_types: tuple[str, ...] = KEEPER_TYPES
    # Ingest window width in seconds; windows are (after, till] and aligned to midnight UTC.
    window_seconds: int = 600
    # Fee paid per confirmed transaction, in SOL.
    fee_per_transaction: float = 0.000005


DEFAULT = RewardConfig()
