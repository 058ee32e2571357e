"""Classify URLs using explicit rules and a path template tree, with built-in functions only.

Each host's paths form a tree of segments. Numbers and IDs become the wildcard ``*``. Then, from the
root down, sibling branches whose labels do not differ significantly from their parent's are also
merged into a wildcard, combining their subtrees. A path through the final tree is a *template*. It
is blocked if nearly all of its labelled pages are bad, after smoothing towards the global bad rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    when,
)

from tiffin.llm.frames import broadcast_if_small, lower_ascii
from tiffin.operators.groups import summarize
from tiffin.operators.lookups import splittable
from tiffin.runtime.scratch import Scratch, keep
from tiffin.runtime.session import configure_session

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches a long hexadecimal ID, a UUID or a number.
_VARIABLE_PATTERN = "[0-9a-fA-F][0-9a-fA-F-]{15,}|[0-9]+"
_COUNT_AGGREGATES = (
    "sum(pages) as pages",
    "sum(labelled) as labelled",
    "sum(bad) as bad",
)
# Words that advertise gambling, drugs or pornography.
SPAM_WORDS = ("adult", "bets", "betting", "casino", "pills", "porn", "viagra", "xxx")


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    Attributes:
        min_pages: Minimum sample size, in pages, for a node's branches to be merged.
        significance: Z-score threshold. A branch is not merged if its bad page count is more than
            this many standard deviations from the count expected at its parent's rate.
        smoothing: Weight, in pages, of the global bad rate used as a prior for each template.
        purity: Smoothed bad rate at or above which a template is blocked.
        passes: Maximum number of merge passes, each applying one merge per path. The last pass
            applies all deeper merges at once, so no depth is ignored.
    """

    min_pages: int = 8
    significance: float = 3.0
    smoothing: float = 2.0
    purity: float = 0.75
    passes: int = 4


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each page's ``url``, using ``is_bad`` as its label (null if unlabelled).

    Returns, per input row: ``page_id``, ``host``, ``path``; the longest matching ``rule``, with
    block rules winning ties; the ``verdict`` of the rule, falling back to that of the template;
    and the ``template`` and its ``purity``.

    A null URL, or one without ``://``, gets an empty host and path and is classified as usual.
    Paths may have any length and depth. IDs are passed through, and rows are not deduplicated.
    Without labels, no template is blocked. Extra columns are ignored, and empty input produces
    empty output.
    """
    spark = configure_session(pages.sparkSession)
    url = coalesce(col("url").cast("string"), lit(""))
    urls = keep(
        pages.select(
            "page_id",
            lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
            col("is_bad").cast("boolean"),
        ).withColumn("shape", regexp_replace("path", _VARIABLE_PATTERN, "*"))
    )
    with Scratch(spark) as scratch:
        templates = keep(
            _with_smoothed_bad_rate(
                _build_template_tree(urls, settings, scratch), settings
            )
        )
    payload_bytes = octet_length(concat("host", "shape", "template"))
    matched_rule = _match_longest_rule(rules)
    template_verdict = when(col("purity") >= settings.purity, "block").otherwise(
        "allow"
    )
    return urls.join(
        broadcast_if_small(templates, payload_bytes), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def is_likely_spam(html: Column, spam_words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak label: true if the page text contains a spam word or is over 5% symbols."""
    text = regexp_replace(html, "<[^<>]*+>", " ")
    symbol_count = length(regexp_replace(text, "[^!#$%*|]++", ""))
    has_spam_word = lower(text).rlike(rf"\b(?:{'|'.join(spam_words)})\b")
    return has_spam_word | (symbol_count > length(text) / 20)


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def _build_template_tree(
    urls: DataFrame, settings: TreeSettings, scratch: Scratch
) -> DataFrame:
    """Return one row per host and path ``shape``, with its page counts and ``template``."""
    count_exprs = (
        "count(*) as pages",
        "count(is_bad) as labelled",
        "count_if(is_bad) as bad",
    )
    shapes = summarize(urls, ["host", "shape"], *count_exprs)
    hashed_shapes = shapes.selectExpr("*", "unhex(md5(concat(host, shape))) as leaf")
    leaves = scratch.keep(
        hashed_shapes.selectExpr("*", "split(shape, '/') as segments")
    )
    for remaining_passes in reversed(range(settings.passes)):
        merges = scratch.keep(_merges(leaves, settings))
        if merges.isEmpty():
            break
        condition = (
            "depth = array_min(depths)"
            if remaining_passes
            else "array_contains(depths, depth)"
        )
        merged_segments = expr(
            f"transform(segments, (segment, depth) -> if({condition}, '*', segment))"
        )
        leaves = leaves.join(merges, "leaf", "left").withColumn(
            "segments", merged_segments
        )
        leaves = scratch.keep(leaves.drop("depths"))
    return leaves.selectExpr(
        "* except (segments)", "array_join(segments, '/') as template"
    )


def _merges(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``depths`` at which each leaf's branch can be merged into a wildcard.

    A branch can be merged if it and at least one sibling have a bad rate similar to their parent's.
    A node's ID is the XOR of the segment hashes along its path, which takes linear time to compute.
    """
    segments = (
        leaves.selectExpr(
            "* except (segments)", "posexplode(segments) as (depth, segment)"
        )
        .selectExpr("*", "xxhash64(host, depth, segment) as step")
        .selectExpr(
            "*", "bit_xor(step) over (partition by leaf order by depth) as node"
        )
        .selectExpr("*", "node ^ step as parent", "segment = '*' as wild")
    )
    nodes = summarize(segments, ["host", "parent", "node", "wild"], *_COUNT_AGGREGATES)
    parents = summarize(
        nodes,
        ["host", "parent"],
        "sum(pages) as family_pages",
        "nvl(try_divide(sum(bad), sum(labelled)), 0) as rate",
    ).filter(col("family_pages") >= settings.min_pages)
    tolerance = settings.significance * expr("sqrt(labelled * rate * (1 - rate))")
    nodes_with_parent_rate = nodes.join(splittable(parents), ["host", "parent"])
    candidates = nodes_with_parent_rate.filter(
        expr("abs(bad - labelled * rate)") <= tolerance
    )
    sibling_groups = summarize(
        candidates, ["host", "parent"], "count(*) as branches"
    ).filter("branches > 1")
    mergeable = candidates.filter("not wild").join(
        splittable(sibling_groups), ["host", "parent"], "left_semi"
    )
    segments_to_merge = segments.join(mergeable, ["host", "node"], "left_semi")
    return summarize(segments_to_merge, ["leaf"], "collect_list(depth) as depths")


def _with_smoothed_bad_rate(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each shape's template and that template's smoothed bad rate.

    The global rate is capped at 0.5 so that no template is blocked without labels.
    """
    prior_rate = min(
        0.5, leaves.selectExpr("try_divide(sum(bad), sum(labelled))").first()[0] or 0.0
    )
    smoothed_rate = try_divide(
        F.sum("bad") + settings.smoothing * prior_rate,
        F.sum("labelled") + settings.smoothing,
    )
    templates = leaves.groupBy("host", "template").agg(smoothed_rate.alias("purity"))
    return leaves.join(splittable(templates), ["host", "template"]).select(
        "host", "shape", "template", "purity"
    )
