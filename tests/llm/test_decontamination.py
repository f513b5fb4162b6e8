"""Tests for phrase and proximity search in the positional index, validated against a brute-force reference."""

from random import Random

from spellclock.llm.decontamination import measure_contamination, drop_contaminated
from spellclock.llm.positional_index import PositionalIndex
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, "item_id BIGINT, text STRING")
    )


def test_hits_match_brute_force_across_shards_and_item_blocks(spark):
    rng = Random(0)
    items = [
        (item_id, prose(rng, rng.choice((3, 9, 10, 11, 30)), 300))
        for item_id in range(25)
    ]
    texts = EDGE_CASE_TEXTS + [prose(rng, 2000, 2), items[0][1][:10], items[0][1][10:]]
    for _, item_text in items * 3:
        words = item_text.upper().split()
        texts.append(
            f"{prose(rng, 20, 300)} {', '.join(words[rng.randrange(2) :])}. {prose(rng, 5, 300)}"
        )
    items += [
        (100, None),
        (101, "?"),
        (102, "again " * 12),
        (103, prose(rng, 15, 2)),
        (None, "one two"),
        items[1],
    ]
    rows = [*enumerate(texts), (None, items[2][1]), (20, texts[20])]

    index = PositionalIndex.build(documents(spark, rows), shard_bytes=2000)
    expected = brute_force.find_benchmark_hits([text for _, text in rows], items, 10)
    report = measure_contamination(index, benchmark(spark, items), 10)
    assert_same_rows(
        report.drop("spans"),
        [(doc_id, *hits) for (doc_id, _), hits in zip(rows, expected)],
    )
    multi_block_hits = index.search(benchmark(spark, items), 10, block_bytes=1000)
    assert_same_rows(multi_block_hits, index.search(benchmark(spark, items), 10))


def test_persisted_index_matches_ordered_words_within_slop(spark, tmp_path):
    texts = ["a b c", "z a x b y c", "a x x b y c", "c b a", "a b", "c", "a a b b c"]
    PositionalIndex.build(
        documents(spark, enumerate(texts)).coalesce(1), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    items = benchmark(spark, [(1, "A, b; c")])
    assert_same_rows(
        index.search(items, 3).select("doc_id", "start", "end"), [(0, 0, 3)]
    )
    assert_same_rows(
        index.search(items, 3, slop=2).select("doc_id", "start", "end"),
        [(0, 0, 3), (1, 1, 6), (6, 0, 5)],
    )


def test_drops_only_contaminated_rows(either_spark):
    clean_rows = [(1, None), (2, ""), (3, "b a"), (None, "a")]
    contaminated_rows = [(3, "a b"), (None, "x A-B"), (4, "a b")]
    decontaminated = drop_contaminated(
        documents(either_spark, clean_rows + contaminated_rows * 2),
        benchmark(either_spark, [(1, "a b")]),
    )
    assert_same_rows(decontaminated, documents(either_spark, clean_rows))


def test_empty_tables_and_shard_without_tokens_return_no_matches(spark):
    assert (
        measure_contamination(
            PositionalIndex.build(documents(spark, [])), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
    for items in ([], [(1, "a")]):
        report = measure_contamination(
            PositionalIndex.build(documents(spark, [(1, None)])),
            benchmark(spark, items),
        )
        assert_same_rows(report, [(1, 0, 0, [], [])])
