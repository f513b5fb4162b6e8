"""An exact edit-distance join with the dictionary that does not require a matching first letter.

If a dictionary word is split into k + 1 segments, at least one is unchanged after k edits, and its shift is bounded
by the edits on either side of it (Li et al., "Pass-Join", 2011). These segments are the join keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.edits import (
    bounded_levenshtein,
    letter_signature,
    may_be_within_distance,
)
from spellclock.operators.dictionary import Dictionary
from spellclock.sources.workspace import repartition_by_keys


def find_neighbours(
    words: DataFrame, dictionary: Dictionary, max_distance: int
) -> DataFrame:
    """Find every `correct_word` within `max_distance` of each word, with its `edit_distance`. May return duplicates."""
    num_segments = max_distance + 1
    alignments = [
        f"struct({length_diff}, {segment_index}, {shift})"
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    probes_df = (
        repartition_by_keys(
            words.filter(F.length("word") <= dictionary.longest + max_distance), "word"
        )
        .withColumn("letters", letter_signature("word"))
        .selectExpr(
            "*", f"inline(array({', '.join(alignments)})) AS (growth, piece_no, shift)"
        )
        .selectExpr("*", "length(word) - growth AS correct_length")
    )
    entries_df = dictionary.entries.selectExpr(
        "*", f"explode(sequence(0, {max_distance})) AS piece_no"
    )
    distance = bounded_levenshtein("word", "correct_word", max_distance)
    pairs_df = dictionary.join(
        probes_df.withColumn(
            "piece", _extract_segment("word", num_segments, shift="shift")
        ),
        entries_df.withColumn(
            "piece", _extract_segment("correct_word", num_segments, shift="0")
        ),
        ["lang", "correct_length", "piece_no", "piece"],
        condition=may_be_within_distance("letters", "correct_letters", max_distance)
        & distance.isNotNull(),
        rows_per_word=num_segments,
    )
    return pairs_df.select(
        *words.columns, "correct_word", distance.alias("edit_distance")
    )


def _extract_segment(word_col: str, num_segments: int, shift: str) -> Column:
    """Extract segment `piece_no` from `word_col`, using the boundaries for `correct_length` offset by `shift`."""
    start = f"piece_no * correct_length DIV {num_segments}"
    end = f"(piece_no + 1) * correct_length DIV {num_segments}"
    return F.expr(
        f"substr({word_col}, int({start} + {shift} + 1), int({end} - {start}))"
    )
