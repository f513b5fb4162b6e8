"""URL classification using explicit rules, falling back to a per-host tree of path templates.

Trees are built one path level at a time, for all hosts at once. Numbers and ids are replaced with placeholders,
segments too rare to represent a site section collapse into the wildcard `*`, and sibling branches with statistically
similar labels are merged, as in `/{es,fr}/<n>.html`. A template is blocked if its smoothed block rate (purity)
reaches a threshold.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.operators.lookup import Lookup
from spellclock.sources.workspace import materialize, materialize_with_metrics

WILDCARD = "*"
# Every URL row stores its template, so larger branches are abbreviated to the first segment and a count: `{aa,+250}`.
# Normalized segments contain no digits, so the abbreviated name is unique among its siblings.
MAX_LISTED_SEGMENTS = 100

# Keywords that flag a host or path as unsuitable for training data.
BLOCKLIST_WORDS = (
    "adult",
    "betting",
    "casino",
    "escort",
    "malware",
    "phishing",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = "(?<![0-9A-Za-z])[0-9A-Fa-f][0-9A-Fa-f-]{14,126}[0-9A-Fa-f](?![0-9A-Za-z])"
_COUNT_COLUMNS = ("urls", "labelled", "blocked")
_BRANCHES_SCHEMA = "array<struct<least_share: double, segments: long, labelled: double, blocked: double>>"
# Sentinel block rate for segments without labels.
_UNKNOWN_SHARE = -1.0


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    Attributes:
        levels: maximum tree depth. The last level treats the remainder of a longer path as one segment.
        min_urls: minimum URL count for a segment not to collapse into the wildcard, regardless of sibling counts.
        max_z, max_gap: siblings are merged if their block rates differ by at most `max_z` standard errors
            and at most `max_gap`.
        smoothing: weight of the host-level block rate (the prior) in a template's purity, as a label pseudo-count.
        min_purity: minimum purity at which a template is blocked.
    """

    levels: int = 6
    min_urls: int = 3
    max_z: float = 2.0
    max_gap: float = 0.25
    smoothing: float = 2.0
    min_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each (`page_id`, `url`) row as allowed or blocked.

    The longest matching rule applies, with ties broken by the longer host and then in favor of blocking. Unmatched URLs
    get their template's verdict. Templates are learned from the rule verdicts and, where no rule matches, from `label`:
    a column of `pages` that is true for unwanted pages, false for wanted pages and null if unknown.

    Returns one row per input row: `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. The host runs
    from the first `://` to a `/`, `?` or `#`, with A-Z lowercased, and the path from there to a `?` or `#`.

    A URL that is null or has no `://` gets an empty host and path. URLs are never truncated. Ids are passed through
    and may be null, and rows are not deduplicated. Hosts without labels are allowed. Other columns are ignored, and
    empty input produces empty output.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH, group), F.lit(""))
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        (F.lit(None) if label is None else label).cast("boolean").alias("label"),
    ).withColumns({"fit": _match_rule(rules), "shape": _normalize_path(F.col("path"))})
    labelled_urls = urls.withColumn(
        "label", F.coalesce(F.col("fit.verdict") == "block", F.col("label"))
    )
    template_verdict = F.when(
        F.col("purity") >= settings.min_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    scored_urls = Lookup(
        _build_templates(labelled_urls, settings), ["host", "shape"], "urls"
    ).join(urls)
    return scored_urls.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def mentions_any(column: str, words: Sequence[str] = BLOCKLIST_WORDS) -> Column:
    """Build a weak label for `classify_urls`: true if the column contains any of `words` as a whole word, else null."""
    return F.when(
        F.arrays_overlap(F.split(F.lower(column), r"\P{L}+"), F.lit(list(words))), True
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    def build_match_expr(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    return F.coalesce(
        *map(build_match_expr, ranked),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(path, _HEX_ID, "<id>"), "[0-9]+", "<n>")


def _build_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute the `template`, `purity` and URL count (`urls`) for each `host` and normalized path (`shape`)."""
    path_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("blocked"),
    )
    segments = F.split("shape", "/", settings.levels + 1)
    paths, metrics = materialize_with_metrics(
        path_counts.withColumn("template", F.lit("")),
        parts=F.max(F.array_size(segments)),
    )
    for level in range(1, metrics["parts"] or 0):
        paths = _extend_templates(
            paths.withColumn("segment", F.get(segments, level)), settings
        )

    # The host prior treats unlabelled URLs as not blocked, so a few blocked sections do not block the rest of the site.
    leaves = paths.groupBy("host", "template").agg(
        *_sum_counts(), F.count("*").alias("shapes")
    )
    smoothing = settings.smoothing
    prior = F.sum("blocked") / (F.sum("urls") + smoothing)
    host_priors = Lookup(
        leaves.groupBy("host").agg(prior.alias("prior"), F.count("*").alias("leaves")),
        ["host"],
        "leaves",
    )
    purity = F.try_divide(
        F.col("blocked") + smoothing * F.col("prior"), F.col("labelled") + smoothing
    )
    purities = host_priors.join(leaves).select(
        "host", "template", "shapes", purity.alias("purity")
    )
    return Lookup(purities, ["host", "template"], "shapes").join(
        paths.select("host", "shape", "urls", "template")
    )


def _extend_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append the branch name of each path's `segment` to its template. A null segment leaves the template unchanged."""
    node_keys = ["host", "template"]
    segment = F.col("segment")
    children = (
        paths.filter(segment.isNotNull())
        .groupBy(*node_keys, "segment")
        .agg(*_sum_counts(), F.count("*").alias("shapes"))
        .groupBy(
            *node_keys,
            F.when(F.col("urls") >= settings.min_urls, segment)
            .otherwise(WILDCARD)
            .alias("segment"),
        )
        .agg(*_sum_counts(), F.sum("shapes").alias("shapes"))
    )
    name_lookup = Lookup(
        _assign_branch_names(materialize(children), node_keys, settings),
        [*node_keys, "segment"],
        "shapes",
    )
    segment_or_wildcard = F.when(
        segment.isNotNull() & F.col("name").isNull(), WILDCARD
    ).otherwise(segment)
    collapsed_paths = (
        name_lookup.join(paths, "left")
        .withColumn("segment", segment_or_wildcard)
        .drop("name")
    )
    new_template = F.concat_ws("/", "template", "name").alias("template")
    return materialize(
        name_lookup.join(collapsed_paths, "left").select(
            "host", "shape", *_COUNT_COLUMNS, new_template
        )
    )


def _assign_branch_names(
    children: DataFrame, node_keys: list[str], settings: TreeSettings
) -> DataFrame:
    """Return the branch `name` and normalized path count (`shapes`) for each node and `segment`.

    Siblings with equal block rates are grouped first, so each node collects one entry per rate instead of per segment.
    Rates are ratios of label counts, so n labels can produce only about n^(2/3) distinct values.
    """
    children = children.withColumn(
        "share", F.coalesce(F.try_divide("blocked", "labelled"), F.lit(_UNKNOWN_SHARE))
    )
    rate_groups = F.sort_array(
        F.collect_list(
            F.struct("share", "segments", "labelled", "blocked", "most_labelled")
        )
    )
    node_branches = (
        children.groupBy(*node_keys, "share")
        .agg(
            *_sum_counts(),
            F.count("*").alias("segments"),
            F.max("labelled").alias("most_labelled"),
        )
        .groupBy(*node_keys)
        .agg(
            _merge_similar_siblings(rate_groups, settings).alias("branches"),
            F.sum("segments").alias("segments"),
        )
    )
    matched_branch = F.get(
        F.filter("branches", lambda branch: branch["least_share"] <= F.col("share")), 0
    )
    listed_segment = F.when(
        matched_branch["segments"] <= MAX_LISTED_SEGMENTS, F.col("segment")
    ).alias("spelled_out")
    members = Lookup(node_branches, node_keys, "segments").join(children)
    members = members.select(
        *node_keys,
        "segment",
        "shapes",
        matched_branch["least_share"].alias("branch"),
        listed_segment,
    )

    size = F.count("*")
    first_segment = F.min("segment")
    full_name = F.format_string(
        "{%s}", F.array_join(F.sort_array(F.collect_list("spelled_out")), ",")
    )
    short_name = F.format_string("{%s,+%s}", first_segment, size - 1)
    name = (
        F.when(size == 1, first_segment)
        .when(size <= MAX_LISTED_SEGMENTS, full_name)
        .otherwise(short_name)
    )
    names = members.groupBy(*node_keys, "branch").agg(
        name.alias("name"), size.alias("segments")
    )
    return (
        Lookup(names, [*node_keys, "branch"], "segments")
        .join(members)
        .select(*node_keys, "segment", "shapes", "name")
    )


def _merge_similar_siblings(rate_groups: Column, settings: TreeSettings) -> Column:
    """Scan sibling groups by ascending block rate, merging each into the previous branch if the rates are similar.

    The two-proportion z-test uses the largest label count of any group member as the sample size, because siblings
    grouped for having equal rates do not form a larger sample. Branches are returned by descending block rate.
    """

    def make_branch(*fields: Column) -> Column:
        return F.array(F.struct(*fields)).cast(_BRANCHES_SCHEMA)

    def merge_group(branches: Column, group: Column) -> Column:
        prev = F.get(branches, 0)
        sample_size = group["most_labelled"]
        count_fields = ("segments", "labelled", "blocked")
        n_labelled = prev["labelled"] + sample_size
        pooled_rate = F.try_divide(
            prev["blocked"] + group["share"] * sample_size, n_labelled
        )
        rate_gap = group["share"] - F.try_divide(prev["blocked"], prev["labelled"])
        std_error = F.sqrt(
            pooled_rate
            * (1 - pooled_rate)
            * F.try_divide(n_labelled, prev["labelled"] * sample_size)
        )
        is_similar = rate_gap <= F.least(
            settings.max_z * std_error, F.lit(settings.max_gap)
        )
        merged_branch = make_branch(
            prev["least_share"], *(prev[name] + group[name] for name in count_fields)
        )
        new_branch = make_branch(
            group["share"], *(group[name] for name in count_fields)
        )
        other_branches = F.slice(branches, 2, F.array_size(branches))
        return F.when(is_similar, F.concat(merged_branch, other_branches)).otherwise(
            F.concat(new_branch, branches)
        )

    return F.aggregate(rate_groups, F.array().cast(_BRANCHES_SCHEMA), merge_group)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
