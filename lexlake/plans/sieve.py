"""A bounded-size Bloom filter that keeps unmatched wide rows out of a join's shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, lit

from lexlake.plans.sizing import get_source_bytes

# Each row is a 1,024-bit block. The largest filter is 128 MB and holds 134 million keys.
MIN_ROWS, MAX_ROWS = 1 << 16, 1 << 20
KEYS_PER_ROW = 128
# Inputs up to this size have too few keys to justify a distinct count.
UNCOUNTED_BYTES = 32 << 20
_WORDS_PER_ROW = 16

_WORD = f"int(shiftright(_sieve_hash, 32) & {_WORDS_PER_ROW - 1})"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright(_sieve_hash, {shift}) & 63))"
    for shift in (40, 46, 52)
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over a table's keys, stored as a DataFrame of at most ``MAX_ROWS`` rows.

    That bound makes it safe to broadcast. It is sized from the key count and has no false negatives, but its false
    positive rate is up to about 3%, so an exact join must follow. With too many keys it becomes a no-op (``is_open``):
    every row passes at no cost, and the optimizer removes any scan for rejected rows. Keys are SQL expressions and
    must have the same types on both sides.
    """

    words: DataFrame | None
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> BloomFilter:
        hashes = df.selectExpr(_key_hash_sql(keys))
        num_blocks = MIN_ROWS
        if get_source_bytes(df) > UNCOUNTED_BYTES:
            required_blocks = (
                hashes.agg(approx_count_distinct("_sieve_hash")).first()[0]
                // KEYS_PER_ROW
            )
            if required_blocks > MAX_ROWS:
                return cls(None, 0)
            num_blocks = min(
                max(1 << (2 * required_blocks).bit_length(), MIN_ROWS), MAX_ROWS
            )
        bitmasks = hashes.selectExpr(
            f"_sieve_hash & {num_blocks - 1} _sieve_row",
            f"{_WORD} word",
            f"{_BITS} bits",
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {word}, bits, 0))" for word in range(_WORDS_PER_ROW)
        )
        return cls(
            broadcast(
                bitmasks.groupBy("_sieve_row").agg(
                    expr(f"array({words_sql}) AS _sieve_words")
                )
            ),
            num_blocks,
        )

    @property
    def is_open(self) -> bool:
        return self.words is None

    def mark(self, df: DataFrame, flag_col: str, *keys: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether the filter might contain the row's key."""
        if self.is_open:
            return df.withColumn(flag_col, lit(True))
        join_condition = expr(f"(_sieve_hash & {self.n_rows - 1}) = _sieve_row")
        joined = df.selectExpr("*", _key_hash_sql(keys)).join(
            self.words, join_condition, "left"
        )
        input_columns = "* EXCEPT (_sieve_hash, _sieve_row, _sieve_words)"
        return joined.selectExpr(
            input_columns,
            f"({_BITS}) & ~coalesce(_sieve_words[{_WORD}], 0) = 0 AS {flag_col}",
        )

    def passed(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.mark(df, "_passed", *keys).filter("_passed").drop("_passed")

    def stopped(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.mark(df, "_passed", *keys).filter("NOT _passed").drop("_passed")


def _key_hash_sql(keys: tuple[str, ...]) -> str:
    return f"xxhash64({', '.join(keys)}) AS _sieve_hash"
