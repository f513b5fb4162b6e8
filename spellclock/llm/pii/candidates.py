"""Generate candidate PII spans with high recall and extract their format and context features."""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

# Rule-based kinds are identified by format alone; the rest are scored by the model.
RULE_BASED_KINDS = ("email", "ip", "card", "phone")
MODEL_SCORED_KINDS = ("mailbox", "host", "account", "telephone", "ssn", "secret")
KINDS = RULE_BASED_KINDS + MODEL_SCORED_KINDS

# Keywords that typically precede each model-scored kind.
CONTEXT_KEYWORDS = {
    "mailbox": ("contact", "email", "mail", "reach", "write"),
    "host": ("address", "client", "host", "ip", "server"),
    "account": ("account", "amex", "bank", "card", "iban", "mastercard", "visa"),
    "telephone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "téléphone",
        "teléfono",
        "whatsapp",
    ),
    "ssn": ("social", "ssn", "taxpayer"),
    "secret": (
        "apikey",
        "auth",
        "bearer",
        "credential",
        "key",
        "passwd",
        "password",
        "pwd",
        "secret",
        "token",
    ),
}
# Keywords that precede non-PII codes and numbers, and units that follow quantities.
NON_PII_KEYWORDS = (
    "build",
    "checksum",
    "commit",
    "date",
    "hash",
    "invoice",
    "isbn",
    "item",
    "order",
    "price",
    "ref",
    "release",
    "revision",
    "section",
    "serial",
    "sha",
    "sku",
    "ticket",
    "total",
    "tracking",
    "version",
)
UNITS = (
    "bytes",
    "dollars",
    "eur",
    "euros",
    "kg",
    "km",
    "people",
    "times",
    "units",
    "usd",
    "views",
)

# Prefilter: patterns run only on lines that match this, so other lines and texts are skipped.
TRIGGER = r"(?i)[0-9@=:]|[ (\[{]dot[ )\]}]|[(\[{]at[)\]}]"
CONTEXT_CHARS, CONTEXT_WORDS = 60, 4


class Span(NamedTuple):
    """A text span given as code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> list[int]:
    """Return the ASCII digits in `value` as integers."""
    return [int(char) for char in value if "0" <= char <= "9"]


def passes_luhn(value: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    digits = extract_digits(value)
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN, which is 1 if its check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_dotted_quad(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


# Lookbehinds and possessive quantifiers don't change the matches. They keep matching linear on long alphanumeric runs.
_STRICT_PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_dotted_quad),
    "card": (
        regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

_AT = r"(?: ?[(\[{]at[)\]}] ?| at | @ |@)"
_DOT = r"(?: ?[(\[{]dot[)\]}] ?| dot |\.)"
_CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern, regex.ASCII))
    for kind, pattern in (
        (
            "mailbox",
            rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}}",
        ),
        ("host", r"(?<![\d.])\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
        ("host", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        (
            "account",
            r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\d)",
        ),
        ("account", r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?\b"),
        (
            "telephone",
            r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})[ ./-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",
        ),
        ("telephone", r"(?<![\w+])0\d(?:[ .-]\d\d){4}(?!\w)"),
        ("ssn", r"(?<!\d)\d{3}[ -]?\d\d[ -]?\d{4}(?!\d)"),
        ("secret", r"""(?<=[=:] {0,3}["']?)(?!//)[^\s"',;=:]{6,4096}+={0,2}"""),
        ("secret", r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+\d[\w+/-]*+={0,2}"),
    )
]
_TRIGGER = regex.compile(TRIGGER)
_WORD = regex.compile(r"\p{L}+")
_GROUP = regex.compile(r"[^\W_]+")
# Prefix patterns for API keys of well-known services and for dates.
_KEY_PREFIX = regex.compile(r"AIza|AKIA|gh[ops]_|glpat-|sk[-_]|xox[bp]-")
_DATE = regex.compile(r"(?:19|20)\d\d[ ./-]?[01]\d[ ./-]?[0-3]\d")


def find_candidate_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return rule-based spans (leftmost, non-overlapping within a kind) and candidate spans, which may overlap."""
    rule_spans, candidates = [], {}
    for start, end in _find_trigger_lines(text):
        for kind, (pattern, is_valid) in _STRICT_PATTERNS.items():
            rule_spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
                if is_valid(match[0])
            ]
        for kind, pattern in _CANDIDATE_PATTERNS:
            matches = pattern.finditer(text, start, end, overlapped=True)
            candidates.update(
                dict.fromkeys(Span(kind, *match.span()) for match in matches)
            )
    return rule_spans, list(candidates)


def features(text: str, span: Span) -> list[float]:
    """Build the model's feature vector for a candidate span."""
    kind_one_hot = [span.kind == kind for kind in MODEL_SCORED_KINDS]
    return [
        *kind_one_hot,
        *_format_features(span.kind, text[span.start : span.end]),
        *_context_features(text, span),
    ]


def _find_trigger_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _TRIGGER.search(text, end):
        start = max(text.rfind("\n", end, match.start()) + 1, end)
        end = text.find("\n", match.end()) + 1 or len(text)
        yield start, end


def _format_features(kind: str, value: str) -> list[float]:
    group_lengths = [len(group) for group in _GROUP.findall(value)] or [0]
    length = len(value)
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    return [
        length,
        len(extract_digits(value)),
        *(
            sum(map(predicate, value)) / length
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        entropy,
        *map(value.count, " .-/:@"),
        any(bracket in value for bracket in "([{"),
        "dot" in value.lower(),
        value[0] in "+0",
        _has_valid_checksum(kind, value),
        bool(_KEY_PREFIX.match(value)),
        bool(_DATE.match(value)),
    ]


def _has_valid_checksum(kind: str, value: str) -> bool:
    if kind == "account":
        return iban_remainder(value) == 1 if value[0].isalpha() else passes_luhn(value)
    if kind == "host":
        return (
            "::" in value or value.count(":") == 7
            if ":" in value
            else _is_dotted_quad(value.replace("[.]", "."))
        )
    return False


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    preceding_words = _WORD.findall(before.lower())[::-1][:CONTEXT_WORDS]

    def score_proximity(words: list[str], keywords: tuple[str, ...]) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(words, 1)
                if word in keywords
            ),
            0,
        )

    def get_boundary_features(context: str) -> list[bool]:
        """Check whether the span adjoins a word, continues past punctuation, or continues as a number past a space."""
        first, second = context.ljust(2)[:2]
        return [
            first.isalnum(),
            first in ".-/:" and second.isalnum(),
            first == " " and second in "0123456789)",
        ]

    return [
        score_proximity(preceding_words, CONTEXT_KEYWORDS[span.kind]),
        max(
            score_proximity(preceding_words, keywords)
            for kind, keywords in CONTEXT_KEYWORDS.items()
            if kind != span.kind
        ),
        score_proximity(preceding_words, NON_PII_KEYWORDS),
        score_proximity(_WORD.findall(after.lower())[:1], UNITS),
        before.rstrip(" \"'")[-1:] in ("=", ":"),
        before[-1:] in ('"', "'") and after[:1] == before[-1:],
        *get_boundary_features(before[::-1]),
        *get_boundary_features(after),
    ]
