"""Tests for URL classification by rules and path templates. All hosts are synthetic."""

from pyspark.sql import functions as F

from spellclock.llm.queries import URL_RULES
from spellclock.llm.urls import TreeSettings, classify_urls, mentions_any
from tests.builders import low_broadcast_session, make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 5000
    expected = {
        "https://Example.COM/en/1?x=/y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/#top": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://net/es/": ("example.com", "", None, "allow"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "x://net/fr/\n//": ("net", "/fr/\n//", "net/fr/", "block"),
        f"http://b.org{deep_path}": ("b.org", deep_path, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (None, ""), (None, "")]
    pages_df = with_conflicting_columns(
        make_df(spark, rows, "page_id BIGINT, url STRING")
    )
    classified_df = classify_urls(pages_df, URL_RULES, settings=TreeSettings(levels=3))
    assert_same_rows(
        classified_df.drop("template", "purity"),
        [(page_id, *expected[url]) for page_id, url in rows],
    )


def test_templates_propagate_labels_to_unlabelled_urls_on_skewed_host(spark):
    def make_slug(number: int) -> str:
        return "".join(chr(ord("g") + int(digit)) for digit in str(number))

    def make_section_rows(section: str, is_unwanted, make_leaf) -> list[tuple]:
        return [
            (
                f"http://a.org/{section}/{make_leaf(n)}",
                is_unwanted(n) if n % 2 else None,
            )
            for n in range(200)
        ]

    rows = make_section_rows("tag", lambda n: True, make_slug) + make_section_rows(
        "search", lambda n: n != 1, make_slug
    )
    rows += make_section_rows(
        "news", lambda n: False, "{}.html".format
    ) + make_section_rows("forum", lambda n: n % 4 == 1, str)
    rows += [("http://b.org/tag/x", None), ("http://c.org/tag/x", True)]
    pages_df = make_df(
        low_broadcast_session(spark),
        [(1, *row) for row in rows],
        "page_id BIGINT, url STRING, unwanted BOOLEAN",
    )
    assert_same_rows(
        classify_urls(pages_df, label=F.col("unwanted"))
        .groupBy("host", "template", "verdict")
        .count(),
        [
            ("a.org", "/{search,tag}/*", "block", 400),
            ("a.org", "/news/<n>.html", "allow", 200),
            ("a.org", "/forum/<n>", "allow", 200),
            ("b.org", "/*/*", "allow", 1),
            ("c.org", "/*/*", "allow", 1),
        ],
    )


def test_small_sections_are_classified_by_their_own_labels_despite_skew(spark):
    section = (
        F.when(F.col("id") < 900, "es").when(F.col("id") < 1800, "de").otherwise("en")
    )
    url = F.format_string("http://a.net/%s/%s", section, "id")
    pages_df = spark.range(100_000).select(
        F.col("id").alias("page_id"), url.alias("url")
    )
    assert_same_rows(
        classify_urls(pages_df, URL_RULES).groupBy("template", "verdict").count(),
        [("/es/<n>", "block", 900), ("/{de,en}/<n>", "allow", 99_100)],
    )


def test_high_cardinality_node_keeps_all_sections_and_abbreviates_template(
    either_spark,
):
    section_id = F.col("id") % 2000
    slug = F.translate(section_id.cast("string"), "0123456789", "ghijklmnop")
    url = F.format_string(
        "http://a.org/%s/%s", F.when(section_id == 0, "casino").otherwise(slug), "id"
    )
    pages_df = either_spark.range(40_000).select(
        F.col("id").alias("page_id"), url.alias("url")
    )
    assert_same_rows(
        classify_urls(pages_df, label=mentions_any("url"))
        .groupBy("template", "verdict")
        .count(),
        [("/casino/<n>", "block", 20), ("/{h,+1998}/<n>", "allow", 39_980)],
    )


def test_weak_label_requires_whole_word_match(spark):
    urls_df = make_df(
        spark,
        [("http://Spam-farm.org/",), ("http://a.org/spamalot",), (None,)],
        "url STRING",
    )
    assert_same_rows(urls_df.select(mentions_any("url")), [(True,), (None,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            make_df(spark, [], "page_id BIGINT, url STRING"), URL_RULES
        ).collect()
        == []
    )
