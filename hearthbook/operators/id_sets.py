"""Exact sets of integer ids for testing membership without shuffling wide rows.

A set is stored as a bitmap of 64-bit words, with one bit per id. Sequential ids share words, so a
set of tens of millions is still small enough for Spark to broadcast. Sparse ids take a word each,
and a set that is too large to broadcast falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.sources.storage import materialise

_WORD = "_word"
_BITS = "_bits"
_MEMBER = "_member"


class IdSet:
    """A bitmap of non-null ids, materialised so that Spark plans joins using its actual size."""

    def __init__(self, words: DataFrame) -> None:
        self._words = materialise(words)

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdSet:
        """Build a set from the distinct non-null values of ``column``."""
        return cls(
            df.dropna(subset=column)
            .groupBy(_word(column))
            .agg(F.bit_or(_bit_mask(column)).alias(_BITS))
        )

    def __xor__(self, other: IdSet) -> IdSet:
        """Return the symmetric difference of the two sets."""
        return IdSet(
            self._words.union(other._words)
            .groupBy(_WORD)
            .agg(F.bit_xor(_BITS).alias(_BITS))
        )

    def mark(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` indicating whether the row's ``column`` is in the set."""
        is_member = F.coalesce(
            F.col(_BITS).bitwiseAND(_bit_mask(column)) != 0, F.lit(False)
        )
        joined = df.select("*", _word(column)).join(self._words, _WORD, "left")
        return joined.withColumn(output_column, is_member).drop(_WORD, _BITS)

    def inside(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is in the set (a semi join)."""
        return self.mark(df, column, _MEMBER).filter(F.col(_MEMBER)).drop(_MEMBER)

    def outside(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` is null or not in the set (an anti join)."""
        return self.mark(df, column, _MEMBER).filter(~F.col(_MEMBER)).drop(_MEMBER)


def _word(column: str) -> Column:
    return F.shiftright(F.col(column).cast("bigint"), 6).alias(_WORD)


def _bit_mask(column: str) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col(column).bitwiseAND(63).cast("int")
    )
