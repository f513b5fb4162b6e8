"""Study configuration and its default values."""

from dataclasses import dataclass

# The languages that have a word list.
LANGUAGES = ("en", "nl")

# Compare mean ratios at this many decimal places so that floating-point summation order cannot break a tie.
DECIMALS = 12


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a word to candidate dictionary spellings with the same first character.

    `tasks` overrides the session's parallelism for the search. It does not affect results.
    """

    min_word_len: int = 4
    max_length_diff: int = 1
    max_edit_dist: int = 3
    tasks: int | None = None

    def __post_init__(self) -> None:
        if self.min_word_len < 1 or self.max_length_diff < 0 or self.max_edit_dist < 0:
            raise ValueError(
                f"the word length must be positive and the limits must not be negative: {self}"
            )


@dataclass(frozen=True)
class StudyRules:
    """Post filtering and text cleaning options for the study.

    Attributes:
        min_buckets: the minimum number of time buckets in which an author must have posted that day.
        exact_languages: accept only the tags `en` and `nl`, not every tag that starts with `nl` or ends with `en`.
        by_word: remove only the hashtag or mention itself, not the text that follows it on the line.
        strip_links: remove links instead of tokenizing them as words.
        match: the spell checker's thresholds.
    """

    min_buckets: int = 2
    exact_languages: bool = False
    by_word: bool = False
    strip_links: bool = False
    match: MatchRules = MatchRules()


DEFAULT_MATCH = MatchRules()
DEFAULT_RULES = StudyRules()
STRICT_RULES = StudyRules(
    min_buckets=3, exact_languages=True, by_word=True, strip_links=True
)
