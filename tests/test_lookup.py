"""Tests for joining per-key aggregates back to skewed data."""

import pytest
from pyspark.sql import functions as F

from spellclock.operators.lookup import Lookup
from tests.builders import low_broadcast_session, make_df
from tests.compare import assert_same_rows, plan_of

# Two hot keys (the lookup filter excludes key 1), a hot null key and many low-frequency keys.
KEYS = [0] * 3000 + [1] * 2000 + [None] * 2000 + list(range(2, 1002)) * 2


def skewed_rows(spark):
    return make_df(spark, enumerate(KEYS), "row BIGINT, key BIGINT").repartition(
        20, "row"
    )


def aggregate_by_key(df):
    return df.groupBy("key").agg(
        F.count("*").alias("weight"), F.max("row").alias("last_row")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(either_spark, how):
    skewed_df = skewed_rows(either_spark)
    is_even = F.col("key") % 2 == 0
    joined_df = Lookup(
        aggregate_by_key(skewed_df), ["key"], "weight", where=is_even
    ).join(skewed_df, how)
    assert_same_rows(
        joined_df,
        skewed_df.join(
            aggregate_by_key(skewed_df).filter(is_even).drop("weight"), "key", how
        ),
    )


def test_hot_keys_do_not_skew_partitions_despite_oversized_lookup_row(spark):
    session = low_broadcast_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 20)
    skewed_df = skewed_rows(session)
    lookup_df = aggregate_by_key(skewed_df).withColumn(
        "note", F.when(F.col("key") == 500, "x" * 10_000)
    )
    joined_df = Lookup(lookup_df, ["key"], "weight", where=F.col("key") % 2 == 0).join(
        skewed_df, "left"
    )
    partitions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("last_row"))
        .collect()
    )
    assert sum(partition.rows for partition in partitions) == len(KEYS)
    assert max(partition.rows for partition in partitions) < len(KEYS) / 15


def test_lookup_is_broadcast_only_within_size_limit(spark):
    def get_join_plan(session):
        df = skewed_rows(session).filter("key > 1")
        return plan_of(Lookup(aggregate_by_key(df), ["key"], "weight").join(df))

    assert "Broadcast" in get_join_plan(spark)
    assert "Broadcast" not in get_join_plan(low_broadcast_session(spark))
