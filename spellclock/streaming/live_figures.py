"""Incremental aggregates that handle out-of-order and arbitrarily late posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.functions.clock import (
    MILLIS_PER_HOUR,
    MILLIS_PER_MINUTE,
    epoch_millis,
    millis_to_timestamp_ntz,
)
from spellclock.operators.activity import (
    USER_DAY_KEY,
    bucket_coverage_mask,
    eligible_posts,
    has_study_language,
)
from spellclock.operators.dictionary import Dictionary
from spellclock.operators.lookup import Lookup, build_key_lookup
from spellclock.operators.scoring import (
    POST_KEY,
    join_token_verdicts,
    mistake_ratio,
    word_counts,
    word_verdicts,
)
from spellclock.operators.sessions import merge_spans, posting_spans
from spellclock.operators.vocabulary import with_clean_text
from spellclock.rules import DEFAULT_RULES, StudyRules
from spellclock.sources.merged_table import DeltaTable, CopyOnWriteTable
from spellclock.sources.workspace import materialize, materialize_with_metrics
from spellclock.streaming.coverage import Coverage
from spellclock.streaming.job import BatchLog, TableJob

COUNT_COLUMNS = ("num_posts", "num_words", "num_mistakes")
AVERAGE_KEY = (*USER_DAY_KEY, "time_bucket")


class HourlyMistakes(TableJob):
    """Counts posts, checked words and mistakes per UTC hour and language. Each word is checked once per batch."""

    SCHEMA = "hour_start TIMESTAMP_NTZ, lang STRING, num_posts BIGINT, num_words BIGINT, num_mistakes BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dictionary: Dictionary,
        rules: StudyRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root)
        self._dictionary = dictionary
        self._rules = rules
        self._hours = CopyOnWriteTable(
            spark, f"{root}/hours", self.SCHEMA, F.year("hour_start")
        )

    def read(self) -> DataFrame:
        """Return the current hourly counts with their mistake rate."""
        return self._hours.read().withColumn("mistake_rate", mistake_ratio())

    def process(self, posts: DataFrame, batch_id: int) -> None:
        """Merge the batch's counts into the hourly totals by event time."""
        if self._hours.has(batch_id):
            return
        match_rules = self._rules.match
        hour_start = millis_to_timestamp_ntz(
            F.floor(epoch_millis() / MILLIS_PER_HOUR) * MILLIS_PER_HOUR
        )
        with_hour = posts.filter(has_study_language(exact=True)).withColumn(
            "hour_start", hour_start
        )
        cleaned = with_clean_text(with_hour.dropna(subset="hour_start"), self._rules)
        cleaned = materialize(cleaned.select("hour_start", "lang", "clean_text"))
        tokens = join_token_verdicts(
            cleaned,
            word_verdicts(cleaned, self._dictionary, match_rules),
            match_rules.min_word_len,
        )
        self._hours.merge(
            batch_id,
            tokens.groupBy("hour_start", "lang").agg(*word_counts()),
            self._add_up,
        )

    @staticmethod
    def _add_up(existing: DataFrame, updates: DataFrame) -> DataFrame:
        grouped = existing.unionByName(updates).groupBy("hour_start", "lang")
        return grouped.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))


class BucketAverages(TableJob):
    """Maintains average mistake ratios per day, user and time bucket, matching a batch run after every micro-batch.

    A new post can make its user active, and a duplicate ID changes the pooled ratio of earlier rows. Each text is
    therefore checked once, on arrival, and its counts are logged. A micro-batch selects only the logged rows for
    the IDs it affects, and writes deltas to the sums from which the averages are computed.
    """

    SCHEMA = "day STRING, user_id BIGINT, time_bucket STRING, num_posts BIGINT, ratio_sum DOUBLE"
    POST_COUNTS = """
        day STRING, id BIGINT, user_id BIGINT, time_bucket STRING, buckets INT,
        num_posts BIGINT, num_words BIGINT, num_mistakes BIGINT
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dictionary: Dictionary,
        rules: StudyRules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root)
        self._dictionary = dictionary
        self._rules = rules
        self._counts = BatchLog(spark, f"{root}/post_counts", self.POST_COUNTS)
        self._coverage = Coverage(spark, f"{root}/coverage", rules.min_buckets)
        self._averages = DeltaTable(
            spark,
            f"{root}/averages",
            self.SCHEMA,
            F.col("day"),
            AVERAGE_KEY,
            num_posts=F.sum,
            ratio_sum=F.sum,
        )

    def read(self) -> DataFrame:
        """Return the current averages."""
        average = (F.col("ratio_sum") / F.col("num_posts")).alias("avg_mistake_ratio")
        return self._averages.read().select(*AVERAGE_KEY, "num_posts", average)

    def process(self, posts: DataFrame, batch_id: int) -> None:
        """Log the batch's per-post counts and update the affected averages."""
        if self._averages.has(batch_id):
            return
        match_rules = self._rules.match
        group_cols = (*POST_KEY, "user_id", "time_bucket")
        cleaned = with_clean_text(
            eligible_posts(posts, self._rules.exact_languages), self._rules
        )
        cleaned, metrics = materialize_with_metrics(
            cleaned.select(*group_cols, "hour", "lang", "clean_text"),
            days=F.collect_set("day"),
        )
        tokens = join_token_verdicts(
            cleaned,
            word_verdicts(cleaned, self._dictionary, match_rules),
            match_rules.min_word_len,
        )
        new_counts = materialize(
            tokens.groupBy(*group_cols).agg(
                bucket_coverage_mask().alias("buckets"), *word_counts()
            )
        )
        days = metrics["days"]
        self._counts.append(new_counts, batch_id)
        self._coverage.add(new_counts, days, batch_id)
        self._averages.add(
            batch_id, self._moves(self._affected(new_counts, days, batch_id)), days
        )

    def _affected(
        self, new_counts: DataFrame, days: list[str], batch_id: int
    ) -> DataFrame:
        """Return active users' rows for each ID with a new or newly active row, adding a `counted_before` flag."""
        prior_counts = self._counts.read(days, before=batch_id).dropna(subset="id")
        newly_active_rows = self._coverage.newly_active(
            new_counts, days, batch_id
        ).join(prior_counts, "left_semi")
        affected_keys = build_key_lookup(
            new_counts.unionByName(newly_active_rows), POST_KEY
        )
        old_rows = affected_keys.join(prior_counts, "left_semi").withColumn(
            "is_old", F.lit(True)
        )
        affected = materialize(
            old_rows.unionByName(
                new_counts.dropna(subset="id").withColumn("is_old", F.lit(False))
            )
        )
        active_rows = self._coverage.active_among(affected, days).join(affected)
        return active_rows.withColumn(
            "counted_before", F.col("is_old") & (F.col("active_since") < batch_id)
        )

    @staticmethod
    def _moves(affected: DataFrame) -> DataFrame:
        """Compute deltas to the sums (new minus previous contribution), skipping rows whose ratio is unchanged."""
        pooled_ratios = affected.groupBy(*POST_KEY).agg(
            F.expr("try_divide(sum(num_mistakes), sum(num_words)) AS ratio"),
            F.expr(
                "try_divide(sum(num_mistakes * int(counted_before)), sum(num_words * int(counted_before))) AS old"
            ),
            F.count("*").alias("rows"),
        )
        scored = Lookup(
            pooled_ratios, POST_KEY, "rows", where=F.col("ratio").isNotNull()
        ).join(affected)
        old_ratio = F.when(F.col("counted_before"), F.col("old"))
        return (
            scored.filter(~old_ratio.eqNullSafe(F.col("ratio")))
            .groupBy(*AVERAGE_KEY)
            .agg(
                F.sum(F.col("num_posts") * old_ratio.isNull().cast("int")).alias(
                    "num_posts"
                ),
                F.sum(
                    F.col("num_posts") * (F.col("ratio") - F.zeroifnull(old_ratio))
                ).alias("ratio_sum"),
            )
        )


class PostingSessions(TableJob):
    """Sessionizes each user's posts. A late post may extend a session or merge two.

    Sessions are partitioned by UTC date, so a batch rewrites only the affected partitions. Sessions that span
    midnight are merged on read.
    """

    SCHEMA = (
        "user_id BIGINT, date DATE, first_ms BIGINT, last_ms BIGINT, num_posts BIGINT"
    )

    def __init__(
        self, spark: SparkSession, root: str, max_gap_minutes: int = 30
    ) -> None:
        super().__init__(spark, root)
        self._max_gap = max_gap_minutes * MILLIS_PER_MINUTE
        self._sessions = CopyOnWriteTable(
            spark, f"{root}/sessions", self.SCHEMA, F.col("date")
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return merge_spans(self._sessions.read(), self._max_gap).select(
            "user_id",
            millis_to_timestamp_ntz(F.col("first_ms")).alias("session_start"),
            millis_to_timestamp_ntz(F.col("last_ms")).alias("session_end"),
            "num_posts",
        )

    def process(self, posts: DataFrame, batch_id: int) -> None:
        """Merge the batch's posting times into the stored sessions."""
        spans = posting_spans(posts, self._max_gap).withColumn(
            "date", millis_to_timestamp_ntz(F.col("first_ms")).cast("date")
        )
        self._sessions.merge(batch_id, spans.drop("slot"), self._unite)

    def _unite(self, existing: DataFrame, spans: DataFrame) -> DataFrame:
        return merge_spans(
            existing.unionByName(spans), self._max_gap, ("user_id", "date")
        )
