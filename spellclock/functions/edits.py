"""Edit distance and word comparison expressions that operate on Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signature hashes characters into 32 buckets, each with one bit in the low half and one in the high half.
_BOTH_HALVES_LOW_BITS = 0x1_0000_0001
_LOW_HALF_MASK = 0xFFFF_FFFF


def letter_signature(word_col: str) -> Column:
    """Return a word's 64-bit signature: a letter's first occurrence sets a low bit and its second a high bit."""
    letter_mask = f"shiftleft({_BOTH_HALVES_LOW_BITS}, ascii(letter) & 31)"
    allowed_mask = f"(shiftleft(bits, 32) | {_LOW_HALF_MASK})"
    return F.expr(
        f"aggregate(split({word_col}, ''), 0L, (bits, letter) -> bits | ({letter_mask} & {allowed_mask}))"
    )


def may_be_within_distance(left: str, right: str, max_distance: str | int) -> Column:
    """Check whether two letter signature columns are compatible with an edit distance of at most `max_distance`.

    An edit sets at most one bit and clears at most one, so this prefilter has no false negatives. It rejects
    about 90% of non-matching pairs at the cost of two bit counts.
    """
    return F.expr(
        f"bit_count({left} & ~{right}) <= {max_distance} AND bit_count({right} & ~{left}) <= {max_distance}"
    )


def bounded_levenshtein(left: str, right: str, max_distance: int) -> Column:
    """Return the Levenshtein distance between two word columns, or null if it exceeds `max_distance`."""
    distances = ", ".join(f"{distance}L" for distance in range(max_distance + 1))
    # Spark returns -1 above the threshold. Unlike `nullif`, the array lookup evaluates the distance only once.
    return F.expr(
        f"get(array({distances}), levenshtein({left}, {right}, {max_distance}))"
    )


def char_at(word: Column, position: Column) -> Column:
    """Return the code point at a 1-based position, or an empty string past the end of the word."""
    return F.substr(word, position, F.lit(1))


def first_mismatch_position(left: Column, right: Column) -> Column:
    """Return the first 1-based position at which two words differ, or 0 if they are equal."""
    matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda x, y: x.eqNullSafe(y)
    )
    return F.array_position(matches, False).cast("int")


def transpose_at(word: Column, position: Column) -> Column:
    """Swap the character at a 1-based position with the next character."""
    return F.overlay(word, F.reverse(F.substr(word, position, F.lit(2))), position, 2)


def is_swap(left: Column, right: Column) -> Column:
    """Check whether two words differ by exactly one transposition of adjacent, distinct characters."""
    transposed = transpose_at(left, first_mismatch_position(left, right))
    return (F.length(left) == F.length(right)) & (left != right) & (transposed == right)


def strip_common_affixes(word: Column, other: Column) -> Column:
    """Remove the prefix and suffix that `word` shares with `other`."""
    prefix_len = first_mismatch_position(word, other) - 1
    max_suffix_len = F.least(F.length(word), F.length(other)) - prefix_len
    suffix_len = F.least(
        first_mismatch_position(F.reverse(word), F.reverse(other)) - 1, max_suffix_len
    )
    return F.when(word == other, "").otherwise(
        F.substr(word, prefix_len + 1, F.length(word) - prefix_len - suffix_len)
    )


def collapse_repeated_chars(word: Column | str) -> Column:
    """Collapse each run of a repeated character to a single character."""
    return F.regexp_replace(word, r"(.)\1++", "$1")
