"""Generate synthetic labelled texts to train the detector when a corpus has no PII annotations.

All values are randomly generated, not taken from real people. Unambiguous formats are PII on their own, ambiguous
formats are PII only after a context keyword such as "phone", and hard negatives are never PII.
"""

import string
import uuid
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spellclock.llm.pii.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    Span,
    iban_remainder,
    passes_luhn,
)
from spellclock.llm.tasks import distribute_library

LABELLED_TEXT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

# Template placeholders: # is a digit, N a digit from 2 to 9, ~ a hex digit, ^ an uppercase letter or digit,
# ? any letter or digit, % an integer from 0 to 255, and * a word.
_UNAMBIGUOUS_TEMPLATES = {
    "mailbox": (
        "* [at] * [dot] com",
        "*(at)*.org",
        "*.* at * dot net",
        "*[at]*[dot]co[dot]uk",
        "*## @ *.com",
    ),
    "host": (
        "2###:~~~:~~~~::~~~:~~~~",
        "fe80::~~~~:~~~:~~~~",
        "2###" + ":~~~~" * 7,
        "%[.]%[.]%[.]%",
        "%.%.%[.]%",
    ),
    "telephone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "+1 (N##) N##-####",
        "+N# N# #### ####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
        "0N### ######",
    ),
    "ssn": ("N##-##-####",),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_" + "?" * 36,
        "sk-" + "?" * 40,
        "xoxb-########-" + "?" * 24,
        "AIza" + "?" * 35,
    ),
}
_AMBIGUOUS_TEMPLATES = {
    "mailbox": ("* at *.com",),
    "account": (
        "N" + "#" * 15,
        "N### #### #### ####",
        "N###-####-####-####",
        "N" + "#" * 12,
    ),
    "telephone": ("N#########", "N## ### ####", "0#########", "N## ### ###"),
    "ssn": ("N########", "N## ## ####"),
    "secret": (
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "?" * 24,
        "?" * 42 + "==",
        "*##!*",
        "?" * 10,
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#",
    "20##0#1#",
    "1#:##:##",
    "N##.N##.N##.3##",
    "N ### ### ###",
    "N.###.###.###",
    "978-#-###-#####-#",
    "19##-20##",
    "#### #### #### #### #### ####",
    "*: *",
    "* = *",
    '*="*"',
    "* = N#####",
    "https://*.org/*/*/20##/*-*",
    "*_*_*_#_*",
    "0.#############",
    "*::*::add",
    "#.##.#",
    "*: *-*.html",
)
_PLACEHOLDER_CHARS = {
    "#": string.digits,
    "N": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "?": string.ascii_letters + string.digits,
    "%": [str(number) for number in range(256)],
}
_KEYWORD_TEMPLATES = (
    "{} ",
    "{}: ",
    "{} is ",
    "{} = ",
    "{}=",
    '{} = "',
    '"{}": "',
    "{} number ",
    "my {} is ",
    "{} no. ",
)


def generate_synthetic_texts(spark: SparkSession, n_texts: int = 8000) -> DataFrame:
    """Generate `n_texts` short texts labelled with their PII `spans`. Output is deterministic for a given `n_texts`."""
    distribute_library(spark)

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        for batch in batches:
            texts, spans = zip(
                *(
                    generate_synthetic_text(Random(seed))
                    for seed in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, pa.list_(span_type))}
            )

    return spark.range(n_texts, numPartitions=1 + n_texts // 4000).mapInArrow(
        generate_batches, LABELLED_TEXT_SCHEMA
    )


def generate_synthetic_text(rng: Random) -> tuple[str, list[Span]]:
    """Generate a text with one or two values among filler words, and return it with its PII spans."""
    text, spans = _generate_filler(rng), []
    for _ in range(rng.choice((1, 1, 2))):
        kind, keyword, value = _generate_mention(rng)
        text += (
            rng.choice(_KEYWORD_TEMPLATES).format(
                rng.choice((keyword, keyword.title(), keyword.upper()))
            )
            if keyword
            else ""
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        unit = f" {rng.choice(UNITS)}" if not kind and rng.random() < 0.2 else ""
        text += (
            value
            + '"' * text.endswith('"')
            + unit
            + rng.choice((" ", " ", " ", ", ", "\n"))
            + _generate_filler(rng)
        )
    return text, spans


def _generate_mention(rng: Random) -> tuple[str | None, str | None, str]:
    """Return a random mention as its kind (None if not PII), optional preceding keyword, and value."""
    draw = rng.random()
    non_pii_keyword = rng.choice(NON_PII_KEYWORDS)
    if draw < 0.35:
        kind = rng.choice([*_UNAMBIGUOUS_TEMPLATES, "account"])
        value = (
            _generate_valid_account(rng)
            if kind == "account"
            else _fill_template(rng, rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]))
        )
        if (
            kind in ("telephone", "ssn")
            and value[0] not in "+("
            and rng.random() < 0.25
        ):
            return None, non_pii_keyword, value
        return kind, rng.choice((None, rng.choice(CONTEXT_KEYWORDS[kind]))), value
    if draw < 0.8:
        kind = rng.choice([*_AMBIGUOUS_TEMPLATES, "secret"])
        value = _fill_template(rng, rng.choice(_AMBIGUOUS_TEMPLATES[kind]))
        value = value.upper() if kind == "secret" and rng.random() < 0.2 else value
        if rng.random() < 0.5:
            return kind, rng.choice(CONTEXT_KEYWORDS[kind]), value
        return None, rng.choice((None, non_pii_keyword)), value
    value = (
        str(uuid.UUID(int=rng.getrandbits(128)))
        if draw > 0.98
        else _fill_template(rng, rng.choice(_HARD_NEGATIVE_TEMPLATES))
    )
    return None, rng.choice((None, None, non_pii_keyword)), value


def _generate_valid_account(rng: Random) -> str:
    """Generate a card number or IBAN with valid check digits."""
    if rng.random() < 0.5:
        body = _fill_template(rng, "N" + "#" * 14)
        number, separator = next(
            body + digit for digit in string.digits if passes_luhn(body + digit)
        ), rng.choice(" .-")
    else:
        country = rng.choice(("DE", "ES", "FR", "GB", "NL"))
        body = _fill_template(rng, "^^^^" + "#" * rng.choice((10, 14, 16)))
        number, separator = (
            f"{country}{98 - iban_remainder(f'{country}00{body}'):02d}{body}",
            " ",
        )
    return rng.choice(("", separator)).join(
        number[start : start + 4] for start in range(0, len(number), 4)
    )


def _fill_template(rng: Random, template: str) -> str:
    return "".join(
        (
            _generate_word(rng)
            if char == "*"
            else rng.choice(_PLACEHOLDER_CHARS.get(char, char))
        )
        for char in template
    )


def _generate_filler(rng: Random) -> str:
    return "".join(
        _generate_word(rng) + rng.choice(("", "", "", ",", ".")) + " "
        for _ in range(rng.randrange(7))
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
