"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, The Computer Journal, 2000).

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
Decoding a word and its 23 neighbours gives one or six codewords. Two words within Hamming distance 2
share a neighbour, and therefore a codeword.
"""

from functools import cache, reduce
from itertools import combinations
from operator import add, xor

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, shiftleft, shiftright, transform

from fleetloom.llm.expressions import nested_literal

WORD_BITS = 23
INDEX_BITS = 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101


def nearby_indices(word: Column) -> Column:
    """Return the indices of the codewords that `word` (up to 23 bits) and its neighbours decode to."""
    syndrome_bits = [
        shiftleft(
            bit_count(word.bitwiseAND(_parity_mask(check_bit))).bitwiseAND(1), check_bit
        )
        for check_bit in range(_CHECK_BITS)
    ]
    corrections = nested_literal(_index_corrections(), "array<array<long>>")[
        reduce(add, syndrome_bits)
    ]
    return transform(
        corrections,
        lambda correction: correction.bitwiseXOR(shiftright(word, _CHECK_BITS)),
    )


def _syndrome(word: int) -> int:
    """Return `word` modulo the generator polynomial, which is 0 for codewords."""
    while word.bit_length() > _CHECK_BITS:
        word ^= _GENERATOR << word.bit_length() - _CHECK_BITS - 1
    return word


def _parity_mask(check_bit: int) -> int:
    """Return the mask of word bits whose parity gives bit `check_bit` of the syndrome."""
    return sum(
        1 << bit for bit in range(WORD_BITS) if _syndrome(1 << bit) >> check_bit & 1
    )


@cache
def _index_corrections() -> list[list[int]]:
    """Return, for each syndrome, the XOR masks that map a word's upper 12 bits to its nearby codewords' indices."""
    flips = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = [
        reduce(xor, bits, 0)
        for weight in range(4)
        for bits in combinations(flips, weight)
    ]
    error_by_syndrome = {_syndrome(error): error for error in error_patterns}
    flip_syndromes = [(flip, _syndrome(flip)) for flip in (0, *flips)]
    return [
        sorted(
            {
                (flip ^ error_by_syndrome[syndrome ^ delta]) >> _CHECK_BITS
                for flip, delta in flip_syndromes
            }
        )
        for syndrome in range(1 << _CHECK_BITS)
    ]
