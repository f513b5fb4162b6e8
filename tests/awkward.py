"""Small edge-case input tables: nulls, duplicates, hot keys, unusual Unicode and malformed lines.

All posts, names and links are synthetic, and the typos and corrupted lines are deliberate.
"""

import json
import random
from datetime import timedelta

from tests.builders import DAY_1, DAY_2, DAYS, archive_line, make_timestamp, post

ENGLISH_WORDS = """
    a the cat dog hello help held hell house horse mouse from form farm night light might right morning evening
    water waiter later letter better butter coffee people little should would could world word work weather
    whether because beautiful tomorrow yesterday something nothing foot ball book case note Hello it's RT ... café
""".split()
DUTCH_WORDS = [
    *"de een één huis huid muis goed goede morgen avond nacht water koffie fiets fietsen mensen lekker".split(),
    *"vandaag gisteren misschien natuurlijk voet boek kast winkel deur café ideeën 's-avonds 06-nummer".split(),
    *("ad hoc", "regen ", "", "huis"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0",
    "RT @someone: helo wrld from the house",
    "hello @bob how are you tomorow",
    "trailing tag #nigth",
    "first #x\nsecond line @y watter leter",
    "see https://example.invalid/AbC becuase",
    "éRT RTé RT_ RT 𝐀RT",
    "don’t “quote” … &amp; b_c-d",
    "ONE\u2028#two three\u2028four hous\x1cmose\u3000nothng",
    "cafe\u0301 café cafè ideeen hel😀o 😀😀😀😀",
    "football bookcase notebook voetboek boekkast",
    "jouse ouse xhouse wrold",
    "h" + "e" * 3000,
    "helo " * 700,
]
EDGE_CASE_LANG_TAGS = [
    "nl-BE",
    "zen",
    "en-gb",
    "EN",
    "en ",
    "",
    "de",
    "es",
    "und",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "-5",
    "1483228800000.0",
    "1483228800000\n",
    "١٢٣",
    "14832288000000",
    "0",
]
EDGE_CASE_OFFSETS = [None, None, 20700, -12600, 2_000_000_000, -2_000_000_000]

HOT_USER_ID = 5
HOT_POST_ID = 2**60
FIRST_ID = 2**59


def inject_typo(word: str, rng: random.Random) -> str:
    """Return the word with one random letter deleted, doubled, substituted or transposed with the next."""
    pos = rng.randrange(len(word))
    head = word[:pos]
    letter = word[pos]
    tail = word[pos + 1 :]
    edited_suffixes = [
        tail,
        letter * 2 + tail,
        rng.choice("aeost") + tail,
        tail[:1] + letter + tail[1:],
    ]
    return head + rng.choice(edited_suffixes)


def make_edge_case_posts() -> list[dict]:
    """Generate about 1,300 skewed posts: a third are by one user, and another third are duplicates of one post."""
    rng = random.Random(1)
    user_ids = [HOT_USER_ID] * 420 + [
        rng.choice([-10, 2**55 + 1, *range(6, 24)]) for _ in range(420)
    ]
    posts = [
        _random_post(FIRST_ID + i, user_id, rng) for i, user_id in enumerate(user_ids)
    ]
    posts += [post(HOT_POST_ID, 6, 13, "helo helo world", DAY_2)] * 400
    posts += [post(i, 7, 1.5 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    posts += [
        post(100 + i, 8, 1.5 * i, text, lang="nl")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    for original in rng.sample(posts[:840], 40):
        overrides = rng.choice(
            [
                {},
                {"text": "beter wether"},
                {"text": None},
                {"user_id": 9},
                {"day": DAY_2},
            ]
        )
        posts.append(
            original
            | overrides
            | {"received_at": original["received_at"] + timedelta(seconds=90)}
        )
    posts += [
        dict.fromkeys(posts[0]) | {"day": day, "received_at": make_timestamp(3, day)}
        for day in (DAY_1, "2017-01-04")
    ]
    rng.shuffle(posts)
    return posts


def make_edge_case_tables() -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(2)
    posts = make_edge_case_posts()
    return {
        "posts": posts,
        "english_words": [(word,) for word in ENGLISH_WORDS],
        "dutch_words": [
            (word,) for word in (*DUTCH_WORDS, "twee\nregels", "\ufeffmerk")
        ],
        "archive_lines": _archive_lines(posts, rng),
        "delete_notices": _delete_notices(posts, rng),
        "wordlist_edits": _wordlist_edits(),
        "word_reviews": _word_reviews(rng),
    }


def _random_post(post_id: int, user_id: int, rng: random.Random) -> dict:
    lang = rng.choice(["en", "en", "nl"])
    words = rng.choices(
        [word for word in (ENGLISH_WORDS if lang == "en" else DUTCH_WORDS) if word],
        k=rng.randint(1, 9),
    )
    text = " ".join(
        inject_typo(word, rng) if rng.random() < 0.25 else word for word in words
    )
    defaults = {
        "lang": lang,
        "verified": [True, False, None][user_id % 3],
        "utc_offset": 3600 * (user_id % 4),
    }
    defaults["time_zone"] = ["East", "West", None, "East", "West"][user_id % 5]
    edge_cases = {
        "lang": EDGE_CASE_LANG_TAGS,
        "timestamp_ms": EDGE_CASE_TIMESTAMPS,
        "utc_offset": EDGE_CASE_OFFSETS,
        "id": [None],
        "user_id": [None],
    }
    overrides = {
        name: rng.choice(values)
        for name, values in edge_cases.items()
        if rng.random() < 0.05
    }
    prefix = rng.choice(["", "", "", "", "RT @someone: ", "#tag\n"])
    return (
        post(
            post_id,
            user_id,
            rng.uniform(0, 24),
            prefix + text,
            rng.choice(DAYS),
            **defaults,
        )
        | overrides
    )


def _archive_lines(posts: list[dict], rng: random.Random) -> list[tuple]:
    valid_line = archive_line(post(1, 2, 3, "hello wrld"))
    edge_case_lines = [
        *(
            "",
            " \t",
            "{}",
            "null",
            "[]",
            "12",
            "not json",
            valid_line[:40],
            valid_line + "x",
            valid_line + valid_line,
            f"[{valid_line}]",
        ),
        json.dumps({"delete": {"status": {"id": 1, "user_id": 2}}}),
        json.dumps({"limit": {"track": 3}}),
        json.dumps(
            {
                "id": "7",
                "text": 12,
                "lang": True,
                "timestamp_ms": 1483228800000,
                "user": "nobody",
            }
        ),
        json.dumps(
            {
                "user": {"utc_offset": "3600", "verified": "yes", "id": 4},
                "text": "één",
                "id": 1.5,
            }
        ),
        json.dumps(
            {
                "ID": 3,
                "retweeted_status": json.loads(valid_line),
                "user": {"utc_offset": 2**40, "id": 4},
            }
        ),
    ]
    entries = [
        (record["day"], "00.json.bz2", archive_line(record))
        for record in posts[:700]
        if record["day"] in DAYS
    ]
    entries += [
        (day, "01.json.bz2", line)
        for day in (DAY_1, "2017-01-04")
        for line in edge_case_lines
    ]
    entries += [
        (DAY_1, "00.json.bz2.tmp", valid_line),
        ("2017-01-05", "00.json.bz2", ""),
    ]
    lines = [
        (
            f"{day[:7]}/{day[8:]}/{rng.choice(['00', '13'])}/{filename}",
            line_number,
            line,
        )
        for line_number, (day, filename, line) in enumerate(entries, start=1)
    ]
    return [
        *lines,
        ("notes.txt", 1, valid_line),
        ("2017-01/01/00/deeper/00.json.bz2", 1, valid_line),
    ]


def _delete_notices(posts: list[dict], rng: random.Random) -> list[tuple]:
    notices = [(HOT_POST_ID, 6, None, make_timestamp(14, DAY_2))] * 2 + [
        (12345678, 6, None, make_timestamp(1))
    ]
    for record in rng.sample(
        [record for record in posts if record["id"] not in (None, HOT_POST_ID)], 80
    ):
        delay = timedelta(
            hours=rng.choice([-49, -48, -1, 0, 2, 48]),
            milliseconds=rng.choice([0, 0, 500]),
        )
        user_id = rng.choice([record["user_id"]] * 4 + [None, 99])
        notices.append((record["id"], user_id, None, record["received_at"] + delay))
    return notices


def _wordlist_edits() -> list[tuple]:
    edits = [
        ("en", "Helo!", "add", make_timestamp(1)),
        ("en", "house", "remove", make_timestamp(1)),
        ("en", "coffee", "remove", make_timestamp(2)),
        ("en", "coffee", "add", make_timestamp(1)),
        ("en", "people", "remove", make_timestamp(1)),
        ("en", "people", "add", make_timestamp(1)),
        ("nl", "boekkast", "add", make_timestamp(1)),
        ("nl", "nooit", "remove", make_timestamp(1)),
        ("de", "haus", "add", make_timestamp(1)),
        ("en", "...", "add", make_timestamp(1)),
        ("en", "water", "rename", make_timestamp(1)),
        ("en", "water", "remove", None),
        (None, None, None, None),
    ]
    return [(i, *edit) for i, edit in enumerate(edits)]


def _word_reviews(rng: random.Random) -> list[tuple]:
    long_words = [word for word in ENGLISH_WORDS if len(word) > 4]
    labels = [
        ("en", inject_typo(word, rng), True, word)
        for word in rng.choices(long_words, k=150)
    ]
    labels += [
        ("en", word + rng.choice(["ing", "ed"]), False, None)
        for word in rng.choices(long_words, k=150)
    ]
    labels += [("en", "HELO", True, "Hello")] * 150
    labels += [
        ("en", "", True, None),
        ("en", None, None, None),
        ("und", "helo", True, "hello"),
        (None, "x", False, ""),
    ]
    labels += [
        ("nl", "huiz", None, None),
        ("nl", "huiz", True, None),
        ("nl", "😀 x", True, "?"),
        ("nl", "q", False, ""),
    ]
    return [(i, *label) for i, label in enumerate(labels)]
