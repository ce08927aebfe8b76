"""Fuzzy hashing with the perfect binary Golay code, using Spark expressions and a small lookup table.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Flipping one bit
therefore leaves that codeword within distance 4, a radius that contains at most six codewords.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, shiftleft, shiftright

WORD_BITS, CHECK_BITS = 23, 11
INDEX_BITS = WORD_BITS - CHECK_BITS
COVERING_RADIUS = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def explode_nearby_codewords(df: DataFrame, word_col: str, radius: int) -> DataFrame:
    """Emit a row per codeword within Hamming distance ``radius`` of ``word_col``, with its 12-bit ``codeword`` index."""
    bit_syndromes = [_syndrome(1 << bit) for bit in range(WORD_BITS)]
    error_patterns = [
        pattern
        for weight in range(radius + 1)
        for pattern in combinations(range(WORD_BITS), weight)
    ]
    syndrome_table = pa.table(
        {
            "syndrome": [
                reduce(xor, (bit_syndromes[bit] for bit in pattern), 0)
                for pattern in error_patterns
            ],
            "error": [sum(1 << bit for bit in pattern) for pattern in error_patterns],
        }
    )

    def compute_parity(check_bit: int) -> Column:
        mask = sum(
            1 << bit for bit in range(WORD_BITS) if bit_syndromes[bit] >> check_bit & 1
        )
        return bit_count(col(word_col).bitwiseAND(mask)) % 2

    return (
        df.withColumn(
            "syndrome",
            sum(shiftleft(compute_parity(bit), bit) for bit in range(CHECK_BITS)),
        )
        .join(broadcast(df.sparkSession.createDataFrame(syndrome_table)), "syndrome")
        .withColumn(
            "codeword", shiftright(col(word_col).bitwiseXOR(col("error")), CHECK_BITS)
        )
        .drop("syndrome", "error")
    )


def _syndrome(word: int) -> int:
    """Return ``word`` modulo the generator polynomial over GF(2). The result is zero for codewords."""
    while word.bit_length() > CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << (
            word.bit_length() - _GENERATOR_POLYNOMIAL.bit_length()
        )
    return word
