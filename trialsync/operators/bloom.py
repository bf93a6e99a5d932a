"""A distributed Bloom filter, stored as a table so that no task or process holds all of it.

Each value sets a few bits in one 64-bit word (a blocked Bloom filter). The filter is built by
aggregating on the word index and probed with a join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.operators.joins import join_lookup
from trialsync.storage.files import write_table

# Allocating 16 bits per value and setting 6 gives a false positive rate of about 0.4%.
_TEXTS_PER_WORD = 4
_BITS_PER_TEXT = 6


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``word_count`` words, storing the non-zero ones as (``word_no``, ``bits``)."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> "BloomFilter":
        """Build a filter from a string column. Duplicates only lower the false positive rate."""
        word_count = df.count() // _TEXTS_PER_WORD + 1
        bits = F.bit_or(_bits(column)).alias("bits")
        return cls(df.groupBy(_word_index(column, word_count)).agg(bits), word_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BloomFilter":
        """Load a filter written by :meth:`save`."""
        stored = spark.read.parquet(path)
        first_row = stored.select("word_count").first()
        return cls(stored.drop("word_count"), first_row.word_count if first_row else 1)

    def save(self, path: str) -> "BloomFilter":
        """Write the filter to ``path`` and return a filter backed by the saved table."""
        stored = write_table(
            self.words.withColumn("word_count", F.lit(self.word_count)), path
        )
        return BloomFilter(stored.drop("word_count"), self.word_count)

    def screen(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add ``flag_column``, true for every value in the filter and for rare false positives."""
        probes = df.select(
            "*", _word_index(column, self.word_count), _bits(column).alias("mask")
        )
        all_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
        return join_lookup(probes, self.words, ["word_no"]).select(
            *df.columns, all_set.alias(flag_column)
        )


def _word_index(column: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("word"), column), F.lit(word_count)).alias("word_no")


def _bits(column: str) -> Column:
    hashed = F.xxhash64(F.lit("bits"), column)
    positions = (
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_TEXT)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos) for pos in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
