"""Tests for tokenization and sequence packing: lossless round trips and packing efficiency."""

import os
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spellclock.llm.packing.genetics import Island
from spellclock.llm.packing.pieces import tokenize_pieces
from spellclock.llm.packing.sequences import EvolutionConfig, pack_sequences
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, with_conflicting_columns

# Best-fit decreasing packs these into 11 bins of capacity 100; the optimum is 9.
HARD_LENGTHS = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_sequences(rows, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_round_trip_through_packing(spark, name, word_by_word):
    rng = Random(0)
    parts = [*"aΣé'^s1😀İ\u0301\x1c\x85\xa0\v\n    ", "it's", "<|endoftext|>", " ^ "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "a " * 63,
        "a " * 64,
        "long " * 5000,
        " ".join(f"w{i}" for i in range(500)),
    ]
    pieces_df = tokenize_pieces(
        documents(spark, enumerate(texts)),
        get_tokenizer_path(name),
        64,
        1,
        word_by_word,
    )
    rows = pack_sequences(pieces_df, 64, EvolutionConfig(shard_pieces=200)).collect()

    token_ids = defaultdict(list)
    for row in sorted(rows):
        assert (row.start, row.length) == (
            len(token_ids[row.doc_id]),
            len(row.ids) // 4,
        ) and row.start == 64 * row.piece
        token_ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert list(token_ids.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert count_sequences(rows, 64) <= 1.02 * sum(row.length for row in rows) / 64


def test_genetic_algorithm_finds_optimum_missed_by_best_fit_decreasing(spark):
    (greedy_packing,) = Island(
        np.array(HARD_LENGTHS), 100, np.random.default_rng(0)
    ).founders(1)
    assert greedy_packing.max() + 1 == 11
    pieces_df = make_df(spark, [(length,) for length in HARD_LENGTHS], "length BIGINT")
    assert (
        count_sequences(
            pack_sequences(pieces_df, 100, EvolutionConfig(offspring=400)).collect(),
            100,
        )
        == 9
    )


@pytest.mark.parametrize(("length", "fewest"), [(10, 20), (1, 2)])
def test_fills_remaining_capacity_across_shards(spark, length, fewest):
    pieces_df = spark.range(200).withColumn("length", F.lit(length))
    rows = pack_sequences(pieces_df, 100, EvolutionConfig(shard_pieces=25)).collect()
    assert sorted(row.id for row in rows) == list(range(200))
    assert count_sequences(rows, 100) == fewest


def test_crossover_produces_valid_packing_and_inherits_a_donor_bin():
    rng = np.random.default_rng(0)
    lengths = rng.integers(10, 60, 200)
    island = Island(lengths, 100, rng)
    recipient = np.arange(200)
    donor = island.founders(1)[0]
    child = island.cross(recipient, donor)
    assert (
        child.min() == 0
        and np.bincount(child).all()
        and np.bincount(child, lengths).max() <= 100
    )
    bin_sets = [
        {tuple(np.flatnonzero(packing == bin_id)) for bin_id in set(packing)}
        for packing in (child, donor, recipient)
    ]
    assert bin_sets[0] & bin_sets[1] - bin_sets[2]


def test_tokenizes_rows_with_null_and_duplicate_doc_ids(spark):
    docs_df = documents(spark, [(None, None), (1, ""), (1, "")])
    pieces_df = tokenize_pieces(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), 8, 1, word_by_word=True
    )
    assert_same_rows(
        pieces_df.drop("ids"), [(None, 0, 0, 1), (1, 0, 0, 1), (1, 0, 0, 1)]
    )


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = with_conflicting_columns(
        make_df(
            spark,
            [(None, "old"), (5, "old"), (5, "old")],
            "length BIGINT, offset STRING",
        )
    )
    packed_df = pack_sequences(pieces_df, 10)
    assert count_sequences(packed_df.collect(), 10) == 1
    assert packed_df.columns == [
        *pieces_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert pack_sequences(pieces_df.filter("length > 5"), 10).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_sequences(pieces_df, 4)
