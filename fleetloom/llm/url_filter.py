"""Filter URLs against allowlists and blocklists of any size.

Site rules match a URL's host and path, and pattern rules match the full URL. URLs are tokenized into runs
of ASCII letters and digits. An inverted index stores each rule under one token that every matching URL must
contain, choosing the token found in the fewest URLs. Joining on tokens yields a small set of candidate rules
per URL, and only their regular expressions are evaluated.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    translate,
    when,
)

from fleetloom.operators.skew import join_lookup, join_salted
from fleetloom.sources.scratch import materialize

_MAX_BROADCAST_RULES = 200_000
_TOKEN = "[a-z0-9]+"
# Skip rule tokens next to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
# Sentinel token added to every URL, used to index rules that have no whole tokens.
_ANY_URL = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from `verdict`, `host` and `path`, naming each by its concatenated host and path.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null path is
    treated as empty. Site rules take priority over pattern rules.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return sites.select(
        concat(host, path).alias("rule"),
        lit("site").alias("kind"),
        lit(1).alias("priority"),
        "verdict",
        concat(
            lit(r"^(?:[^/]*\.)?"),
            _escape_regex(host),
            lit("(?![^/])"),
            _escape_regex(path),
        ).alias("regex"),
        _whole_tokens(concat(host, lit("/"), path, lit("*"))).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build pattern rules from `verdict` and `pattern`. They match anywhere in the URL, ignoring ASCII case.

    `*` matches any text, and `^` matches a non-token character or the start or end of the URL.
    """
    pattern = col("pattern")
    regex = replace(_escape_regex(pattern), lit(r"\*"), lit(".*"))
    regex = replace(regex, lit(r"\^"), lit(r"(?:\A|\z|[^a-z0-9])"))
    return patterns.select(
        pattern.alias("rule"),
        lit("pattern").alias("kind"),
        lit(0).alias("priority"),
        "verdict",
        concat(lit("(?is)"), regex).alias("regex"),
        _whole_tokens(concat(lit("*"), pattern, lit("*"))).alias("tokens"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each page's `url`, returning `page_id`, `host`, `path`, the matched `rule`, its `kind` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path continues
    up to `?` or `#`. Both are empty if the URL is null or has no `://`. Matching rules are ranked by highest
    priority, then longest name, then block verdict, then name in descending order. If no rule matches,
    `rule` is null and the verdict is `default`. Rules with a null name or verdict are ignored.

    Returns one row per input row, including duplicates and null ids. Each distinct URL is evaluated once.
    """
    url_regex = "://([^/?#]*)([^?#]*)"
    host = _ascii_lower(regexp_extract("url", url_regex, 1))
    path = regexp_extract("url", url_regex, 2)
    page_urls = pages.select("page_id", coalesce("url", lit("")).alias("url"))

    urls = materialize(page_urls.select("url").distinct())
    tokens = array_distinct(
        regexp_extract_all(_ascii_lower(col("url")), lit(_TOKEN), 0)
    )
    postings = urls.select(
        "url", explode(array_append(tokens, _ANY_URL)).alias("token")
    )
    rule_index = materialize(index_rules(rules, postings))

    candidates = join_lookup(
        postings, rule_index, ["token"], max_broadcast=_MAX_BROADCAST_RULES
    )
    match_target = when(col("kind") == "site", concat(host, path)).otherwise(col("url"))
    matches = candidates.filter(regexp_like(match_target, col("regex")))
    best_rule = expr(
        "max(struct(priority, length(rule), verdict = 'block', rule, kind, verdict)) AS best"
    )
    best_matches = matches.groupBy("url").agg(best_rule)
    verdicts = materialize(
        best_matches.select("url", "best.rule", "best.kind", "best.verdict")
    )
    classified = join_salted(page_urls, verdicts, ["url"], "left").withColumns(
        {"host": host, "path": path}
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "kind",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, postings: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent `token` in `postings`, breaking ties by longest token."""
    rule_cols = ["rule", "kind", "priority", "verdict", "regex"]
    valid_rules = rules.filter("rule IS NOT NULL AND verdict IS NOT NULL")
    rule_tokens = materialize(
        valid_rules.select(
            *rule_cols, explode(array_append("tokens", _ANY_URL)).alias("token")
        )
    )
    token_counts = postings.groupBy("token").agg(count("*").alias("uses"))
    rarest_token = expr(
        "min_by(token, struct(coalesce(uses, 0), -length(token), token)) AS token"
    )
    return (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*rule_cols)
        .agg(rarest_token)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _whole_tokens(pattern: Column) -> Column:
    return regexp_extract_all(_ascii_lower(pattern), lit(_WHOLE_TOKEN), 0)
