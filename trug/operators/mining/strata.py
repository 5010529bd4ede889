"""Stratified baskets and support thresholds over a small number of strata.

Counting an itemset per stratum costs no more than counting it overall. A single mining run can therefore cover
several editions, folds or classes, and returns exact counts even in strata where an itemset is not frequent.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trug.arguments import check_fraction
from trug.functions.measures import exact_product


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float to its intended fraction, removing floating-point error: 1/3 for 1 / 3 and 7/100 for 0.07."""
    return Fraction(str(value)).limit_denominator(10**15)


def min_count(support: float, num_baskets: int, floor: int = 1) -> int:
    """Return the minimum count out of ``num_baskets`` that meets ``support``, with a lower bound of ``floor``."""
    return max(floor, math.ceil(to_exact_fraction(support) * num_baskets))


def min_count_column(support: float, num_baskets: Column, floor: int = 1) -> Column:
    """Return :func:`min_count` as a column expression."""
    fraction = to_exact_fraction(support)
    scaled = exact_product(num_baskets, F.lit(fraction.numerator)) + (
        fraction.denominator - 1
    )
    return F.greatest(
        F.lit(floor), F.call_function("div", scaled, F.lit(fraction.denominator))
    )


@dataclass(frozen=True)
class Strata:
    """Stratified basket ``rows``: ``items``, ``stratum`` (0 to ``count`` - 1) and ``weight`` (baskets per row)."""

    rows: DataFrame
    count: int
    weighted: bool

    @classmethod
    def of(
        cls,
        baskets: DataFrame,
        stratum: Column | None = None,
        num_strata: int = 1,
        weight: str | None = None,
    ) -> "Strata":
        """Stratify ``baskets`` by the ``stratum`` expression, defaulting to a single stratum."""
        rows = baskets.select(
            "items",
            (F.lit(0) if stratum is None else stratum).cast("int").alias("stratum"),
            (F.lit(1) if weight is None else F.col(weight))
            .cast("bigint")
            .alias("weight"),
        )
        return cls(rows, num_strata, weight is not None)

    @classmethod
    def stack(cls, *basket_dfs: DataFrame) -> "Strata":
        """Union the basket DataFrames, assigning each to its own stratum."""
        stratum_dfs = [
            cls.of(df, F.lit(stratum)).rows for stratum, df in enumerate(basket_dfs)
        ]
        return cls(reduce(DataFrame.union, stratum_dfs), len(basket_dfs), False)

    def totals(self, value: Column) -> Column:
        """Return an aggregate expression that sums ``value`` per stratum into an array."""
        sums = [
            F.sum(F.when(F.col("stratum") == stratum, value))
            for stratum in range(self.count)
        ]
        return F.array(*[F.coalesce(total, F.lit(0)) for total in sums])


@dataclass(frozen=True)
class Threshold:
    """Minimum support threshold. An itemset's count across ``strata`` must be at least ``floor`` and at least
    ``support`` times the number of baskets in ``share_of`` (which defaults to ``strata``).
    """

    support: float
    strata: tuple[int, ...] = (0,)
    share_of: tuple[int, ...] | None = None
    floor: int = 1

    def __post_init__(self):
        check_fraction("support", self.support)

    def min_count(self, sizes: Sequence[int]) -> int:
        """Return the minimum required count, given the number of baskets in each stratum."""
        return min_count(
            self.support,
            sum(sizes[stratum] for stratum in self.share_of or self.strata),
            self.floor,
        )


@dataclass(frozen=True)
class FrequencyTest:
    """Checks whether per-stratum counts meet any threshold. Anti-monotone: if an itemset passes, so do its subsets."""

    thresholds: Sequence[Threshold]
    sizes: Sequence[int]

    def on_rows(self, counts: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the frequent rows in a count matrix with one column per stratum."""
        masks = [
            counts[:, list(t.strata)].sum(axis=1) >= t.min_count(self.sizes)
            for t in self.thresholds
        ]
        return reduce(or_, masks)

    def on_column(self, counts: Column) -> Column:
        """Return the filter condition for an array column with one count per stratum."""
        conditions = [
            sum(counts[stratum] for stratum in t.strata) >= t.min_count(self.sizes)
            for t in self.thresholds
        ]
        return reduce(or_, conditions)
