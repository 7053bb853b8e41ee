"""Deterministic, hash-based random sampling.

Each draw depends only on its key, so it is stable across repartitioning and task retries.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodmark.functions import ColumnOrName, as_column

MAX_LABEL_LENGTH = 10


def split_bucket(key: ColumnOrName) -> Column:
    """Hash the key to a bucket from 0 to 99, using MD5 so other tools can reproduce it."""
    digest = F.md5(F.concat(F.lit("split:"), as_column(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


class Draw:
    """A pseudorandom number per row. Sample from it once, and derive further draws with `of`."""

    def __init__(self, *key: Column | str | int):
        self._bits = F.xxhash64(*(F.lit(part) for part in key))

    def of(self, salt: str) -> "Draw":
        """Derive an independent draw for the same row."""
        return Draw(self._bits, salt)

    def below(self, upper_bound: int) -> Column:
        """Sample an integer uniformly from 0 to `upper_bound` - 1."""
        return F.pmod(self._bits, upper_bound)

    def happens(self, probability: float | Column) -> Column:
        """Return true with the given probability."""
        return self.below(2**32) < probability * 2**32

    def one_of(self, choices: Sequence[str]) -> Column:
        """Sample uniformly from `choices`."""
        return F.get(F.lit(list(choices)), self.below(len(choices)).cast("int"))

    def weighted(self, weights: Mapping[int, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its value."""
        sample = self.below(sum(weights.values()))
        cumulative_weights = zip(weights, itertools.accumulate(weights.values()))
        return F.coalesce(
            *(F.when(sample < bound, choice) for choice, bound in cumulative_weights)
        )

    def ipv4_address(self) -> Column:
        """Generate a dotted IPv4 address with four uniformly distributed octets."""
        octets = (
            F.pmod(F.shiftright(self._bits, shift), 256) for shift in (24, 16, 8, 0)
        )
        return F.concat_ws(".", *octets)

    def label(self) -> Column:
        """Generate 1 to `MAX_LABEL_LENGTH` uniformly sampled mixed-case alphanumeric characters."""
        # Base64 of random bytes with `+` and `/` removed is uniform over alphanumeric characters.
        encoded = F.base64(F.unhex(F.md5(self._bits.cast("string"))))
        alphanumeric = F.replace(F.replace(encoded, F.lit("+")), F.lit("/"))
        return F.substring(
            alphanumeric, 1, self.below(MAX_LABEL_LENGTH).cast("int") + 1
        )
