"""Detect benchmark contamination in training documents using a positional inverted index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.llm.positional_index import PositionalIndex
from spellclock.operators.lookup import Lookup


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's n-gram overlap (n = `window`) with a benchmark of `item_id`, `text` rows.

    Returns one row per indexed row: `doc_id`, `n_words`, `n_hit` (words covered by any match), the matched `items`
    (ids as strings, sorted) and the `spans` of the matches. See `PositionalIndex.search` for the matching rules.

    Null texts on either side count as empty, and texts are never truncated. Documents with null or duplicate ids keep
    their own rows. Duplicate items count once; an item with a null id counts toward `n_hit` but is omitted from
    `items`. Other columns are ignored. An empty index returns no rows, and an empty benchmark produces no matches.
    """
    matches_by_doc = (
        index.search(benchmark, window, slop)
        .groupBy("shard", "slot")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        )
    )
    joined = index.documents().join(matches_by_doc, ["shard", "slot"], "left")
    joined = joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("items", "spans")}
    )
    return joined.select(
        "doc_id",
        "n_words",
        _count_covered_words("spans").alias("n_hit"),
        "items",
        "spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Return the documents that have no benchmark match, preserving all columns.

    Rows with duplicate or null ids are evaluated separately if their texts differ. Null and empty texts are kept.
    """
    join_key = F.xxhash64("doc_id", "text")
    matches = PositionalIndex.build(
        docs.select(join_key.alias("doc_id"), "text")
    ).search(benchmark, window, slop)
    return Lookup(matches.groupBy("doc_id").count(), ["doc_id"], "count").without(
        docs, doc_id=join_key
    )


def _count_covered_words(spans_col: str) -> Column:
    """Count the words covered by the union of the spans, which must be sorted by start position."""

    def make_state(word_count: Column, max_end: Column) -> Column:
        return F.struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["words"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(spans_col, make_state(F.lit(0), F.lit(0)), merge_span)["words"]
