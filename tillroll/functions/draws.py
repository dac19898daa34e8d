"""Deterministic random sampling.

Each value is derived from a hash of a seed, a salt and the row key. Unlike `rand`, it does not depend
on partitioning, so a retried task or a larger cluster produces the same values.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import date_add, datediff, greatest, lit, pmod, xxhash64

from tillroll.functions.numbers import from_cents
from tillroll.schemas import PRICE

_FRACTION_STEPS = 2**53


@dataclass(frozen=True)
class UniformSampler:
    """Sample uniform values for the row identified by `key`. Different salts give independent samples."""

    seed: int
    key: Column

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Sample an integer from 0 (inclusive) to `upper_bound` (exclusive)."""
        hashed = xxhash64(lit(f"{self.seed}:{salt}"), self.key.cast("bigint"))
        return pmod(hashed, lit(upper_bound))

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Sample an integer from `low` to `high`, inclusive."""
        return self.below(salt, high - low + 1) + low

    def chance(self, salt: str, probability: float) -> Column:
        """Return true with the given probability. A higher probability selects a superset of the keys."""
        return self.below(salt, _FRACTION_STEPS) < int(probability * _FRACTION_STEPS)

    def price(self, salt: str, low_cents: int, high_cents: int) -> Column:
        """Sample a two-decimal price from `low_cents` to `high_cents`, inclusive."""
        return from_cents(self.integer(salt, low_cents, high_cents)).cast(PRICE)

    def date(self, salt: str, start_date: Column, end_date: Column) -> Column:
        """Sample a date from `start_date` to `end_date`, inclusive. Return `start_date` if the range is empty."""
        num_days = greatest(datediff(end_date, start_date), lit(0)) + 1
        return date_add(start_date, self.below(salt, num_days).cast("int"))
