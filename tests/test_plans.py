"""Tests for the physical plan properties that the jobs depend on at scale."""

import re

from spellclock.inputs import load_prepared
from spellclock.learning.queries import list_real_word_errors
from spellclock.operators.pairing import pair_differences
from spellclock.operators.queries import clean_post_text, user_window_coverage
from spellclock.operators.scoring import join_token_verdicts, word_verdicts
from spellclock.operators.signed_rank import compare_buckets
from spellclock.plans.output import StudyOutput
from spellclock.sources.schemas import SCORED_POSTS_SCHEMA
from spellclock.words.queries import sample_mistakes_for_review, top_misspellings
from tests.builders import DAY_1, low_broadcast_session, make_df
from tests.compare import plan_of


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan).group(1))
    )


def test_activity_count_prunes_columns_and_pushes_down_filters(spark, awkward_dir):
    plan = plan_of(user_window_coverage(spark, awkward_dir), "formatted")
    assert get_scanned_columns(plan) == {
        "day",
        "lang",
        "user_id",
        "timestamp_ms",
        "utc_offset",
    }
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(lang,nl\).*IsNotNull\(utc_offset\)", plan
    )


def test_text_cleaning_avoids_python_udfs_and_shuffles(spark, awkward_dir):
    plan = plan_of(clean_post_text(spark, awkward_dir))
    assert "Python" not in plan and "Exchange" not in plan


def test_compare_buckets_prunes_columns_and_partitions_and_avoids_single_partition(
    spark, tmp_path
):
    scored_table = StudyOutput(spark, str(tmp_path)).scored
    scored_table.replace(make_df(spark, [{"day": DAY_1}], SCORED_POSTS_SCHEMA))
    plan = plan_of(
        compare_buckets(pair_differences(scored_table.read([DAY_1]))), "formatted"
    )
    assert get_scanned_columns(plan) == {"user_id", "time_bucket", "mistake_ratio"}
    assert re.search(f"PartitionFilters: .*{DAY_1}", plan)
    assert "SinglePartition" not in plan and "Python" not in plan


def test_top_n_and_sampling_apply_partial_window_limit_before_shuffle(
    spark, awkward_dir
):
    for query in (top_misspellings, sample_mistakes_for_review):
        assert re.search(
            r"WindowGroupLimit .*Partial", plan_of(query(spark, awkward_dir))
        )


def test_posts_are_scanned_and_tokenised_once_with_low_broadcast_limit(
    spark, awkward_dir
):
    session = low_broadcast_session(spark)
    cleaned_df, dictionary = load_prepared(session, awkward_dir)
    token_verdicts_df = join_token_verdicts(
        cleaned_df, word_verdicts(cleaned_df, dictionary)
    )
    for plan in map(
        plan_of, (token_verdicts_df, list_real_word_errors(session, awkward_dir))
    ):
        assert "key_lane" in plan
        assert (
            len(re.findall(r"Scan ExistingRDD\[.*clean_text", plan))
            == plan.count("regexp_extract_all")
            == 1
        )
