"""UTC offset prediction from a user's posting times and language.

Two distributions are estimated from users outside the holdout set: posting activity over the local day, and offsets
given the post language and profile language. Bayes' rule gives each user's posterior over offsets, and the
prediction is the offset that minimises the expected circular error.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.clock import epoch_millis
from spellclock.functions.shares import histogram
from spellclock.learning.training import is_held_out
from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import materialize

# Times of day and offsets are binned into 15-minute slots, modulo 24 hours.
SLOT_SECONDS = 900
SLOTS_PER_DAY = 96

# The daily activity curve is smoothed over this many slots on either side.
SMOOTHING_SLOTS = 2

# Posts come in bursts, so each is weighted as less than one independent observation.
POST_WEIGHT = 0.4

# Pseudocount, in users, for smoothing a group's offset distribution towards that of its parent group.
PRIOR_USERS = 5


def predict_offsets(posts: DataFrame, min_posts: int = 10) -> DataFrame:
    """Return the most often reported offset, if any, and the predicted offset for users with at least `min_posts` timestamped posts."""
    offset_slot = F.pmod(
        F.round(F.col("known_offset") / SLOT_SECONDS), SLOTS_PER_DAY
    ).cast("int")
    users = materialize(_build_activity_profiles(posts, min_posts)).withColumn(
        "shift", F.when(~F.col("held_out"), offset_slot)
    )
    lang_lookup = _count_offsets_by_group(users, "by_lang", "lang")
    lang_pair_lookup = _count_offsets_by_group(users, "by_langs", "lang", "user_lang")
    predicted = _build_predictor(*_aggregate_offsets_and_activity(users))(
        "by_slot", "by_lang", "by_langs"
    )
    return lang_pair_lookup.join(lang_lookup.join(users)).select(
        "user_id", "known_offset", "held_out", predicted.alias("predicted_offset")
    )


def _build_activity_profiles(posts: DataFrame, min_posts: int) -> DataFrame:
    """Return each user's post counts per UTC slot (`by_slot`) and most frequent offset, language and profile language."""
    slot = (F.floor(epoch_millis() / (1000 * SLOT_SECONDS)) % SLOTS_PER_DAY).cast("int")
    binned_posts = (
        posts.withColumn("slot", slot)
        .dropna(subset=["user_id", "slot"])
        .fillna("", ["lang", "user_lang"])
    )
    histograms = (
        binned_posts.groupBy("user_id", "slot")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("num_posts"),
            histogram("slot", "count", SLOTS_PER_DAY).alias("by_slot"),
        )
        .where(F.col("num_posts") >= min_posts)
    )
    offsets = _mode_per_user(
        binned_posts.dropna(subset="utc_offset"), "utc_offset"
    ).toDF("user_id", "known_offset")
    profiles = histograms.join(
        _mode_per_user(binned_posts, "lang", "user_lang"), "user_id"
    ).join(offsets, "user_id", "left")
    return profiles.withColumn("held_out", is_held_out("user_id"))


def _mode_per_user(df: DataFrame, *columns: str) -> DataFrame:
    """Return each user's most frequent combination of values in `columns`, choosing the smallest on ties."""
    sort_key = F.struct((-F.col("count")).alias("rarity"), *columns)
    modes = (
        df.groupBy("user_id", *columns)
        .count()
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("best"))
    )
    return modes.select("user_id", "best.*").drop("rarity")


def _count_offsets_by_group(
    users: DataFrame, output_col: str, *group_cols: str
) -> Lookup:
    """Build a lookup of each group's training user counts per offset, stored in the array column `output_col`."""
    offset_counts = users.groupBy(*group_cols, "shift").count()
    histograms = offset_counts.groupBy(*group_cols).agg(
        histogram("shift", "count", SLOTS_PER_DAY).alias(output_col),
        F.sum("count").alias("members"),
    )
    return Lookup(histograms, group_cols, "members")


def _aggregate_offsets_and_activity(users: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return training user counts per offset and their activity per local slot, computed from a 96 x 96 grid of sums."""
    train_df = users.dropna(subset="shift").select(
        "shift", "num_posts", F.posexplode("by_slot").alias("slot", "posts")
    )
    grid = train_df.groupBy("shift", "slot").agg(
        F.sum(F.col("posts") / F.col("num_posts")).alias("users")
    )
    offset_counts = np.full(SLOTS_PER_DAY, 1 / SLOTS_PER_DAY)
    activity = np.full(SLOTS_PER_DAY, 1 / SLOTS_PER_DAY)
    for row in sorted(grid.collect()):
        offset_counts[row.shift] += row.users
        activity[(row.slot + row.shift) % SLOTS_PER_DAY] += row.users
    return offset_counts, activity


def _build_predictor(
    offset_counts: np.ndarray, activity: np.ndarray
) -> Callable[..., Column]:
    slots = np.arange(SLOTS_PER_DAY)
    circular_distances = np.minimum(
        (slots[:, None] - slots) % SLOTS_PER_DAY,
        (slots - slots[:, None]) % SLOTS_PER_DAY,
    )
    log_activity = np.log((circular_distances <= SMOOTHING_SLOTS) @ activity)[
        (slots[:, None] + slots) % SLOTS_PER_DAY
    ]

    @F.pandas_udf("int")
    def predict_offset(
        by_slot: pd.Series, by_lang: pd.Series, by_langs: pd.Series
    ) -> pd.Series:
        prior = offset_counts[None, :]
        for counts in (by_lang, by_langs):
            prior = np.stack(counts) + PRIOR_USERS * prior / prior.sum(
                axis=1, keepdims=True
            )
        log_posterior = np.log(prior) + POST_WEIGHT * np.stack(by_slot) @ log_activity
        best_slot = (
            np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
            @ circular_distances
        ).argmin(axis=1)
        return pd.Series(
            np.where(
                best_slot > SLOTS_PER_DAY // 2, best_slot - SLOTS_PER_DAY, best_slot
            )
            * SLOT_SECONDS
        )

    return predict_offset
