"""Text cleaning and tokenisation expressions, shared by posts and dictionary entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the four information separators.
WHITE_SPACE = r"\p{IsWhite_Space}\x1C-\x1F"

# Any non-whitespace character. Listing printable ASCII first skips the Unicode property lookup for most input.
TOKEN_CHARACTER = f"[!-~[^{WHITE_SPACE}]]"

# Letters, numbers and the underscore. U+10000 is already a letter, but Java lookbehind only steps by whole code
# points if the pattern itself contains a character outside the Basic Multilingual Plane.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00010000]"

# Patterns removed during cleaning.
LINK = rf"https?://{TOKEN_CHARACTER}+"
REPOST_MARK = rf"RT(?<!{WORD_CHARACTER}RT)(?!{WORD_CHARACTER})"
PUNCTUATION = r"\p{Punct}"
PUNCTUATION_OR_TAG = rf"\p{{Punct}}(?:(?<=[#@]){TOKEN_CHARACTER}+)?"
# If no whitespace follows a tag, only its # or @ is removed. The capture group preserves the remaining text in one
# match, so later tags do not each rescan to the end.
TAG_TO_LAST_SPACE = rf"[#@](?:[^\n]+[{WHITE_SPACE}]|([^\n]+))"

REPOST_PREFIX = "RT @"


def clean_text(
    text: Column | str, *, by_word: bool = False, strip_links: bool = False
) -> Column:
    """Lowercase text and remove repost markers, hashtags, mentions and ASCII punctuation.

    By default, everything from a hashtag or mention through the last whitespace on its line is removed, so
    "Hi @bo how are you?" becomes "hi you". `by_word` removes only the hashtag or mention.
    """
    if strip_links:
        stripped = F.regexp_replace(F.regexp_replace(text, LINK, ""), REPOST_MARK, "")
    else:
        stripped = F.coalesce(
            F.when(
                F.contains(text, F.lit("RT")), F.regexp_replace(text, REPOST_MARK, "")
            ),
            text,
        )
    if by_word:
        return F.regexp_replace(F.lower(stripped), PUNCTUATION_OR_TAG, "")
    return F.regexp_replace(
        F.regexp_replace(F.lower(stripped), TAG_TO_LAST_SPACE, "$1"), PUNCTUATION, ""
    )


def tokens(cleaned_text: Column | str, min_length: int = 1) -> Column:
    """Return the whitespace-delimited tokens with at least `min_length` code points, in order."""
    return F.regexp_extract_all(
        cleaned_text, F.lit(f"{TOKEN_CHARACTER}{{{min_length},}}+"), 0
    )


def token_count(cleaned_text: Column | str) -> Column:
    """Return the number of tokens, or 0 for null text."""
    return F.coalesce(F.array_size(tokens(cleaned_text)), F.lit(0))


def first_char(word: Column | str) -> Column:
    """Return the first code point of a word."""
    return F.substring(word, 1, 1)


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 of a text, to reduce shuffle size when texts are only compared for equality."""
    return F.unhex(F.sha2(text, 256))


def is_repost(text: Column | str) -> Column:
    """Check whether raw text starts with the repost prefix; false for null text."""
    return F.coalesce(F.startswith(text, F.lit(REPOST_PREFIX)), F.lit(False))
