"""Filter URLs by explicit allow and block rules, falling back to the host's reputation in the link graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from wattledger.functions import named
from wattledger.llm.documents import lower_ascii, text_or_empty, join_document_results
from wattledger.llm.execution import store
from wattledger.llm.link_graph import propagate_trust
from wattledger.operators.joins import attach, stack

MAX_DOMAIN_LENGTH = 253
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HYPERLINK_PATTERN = r"""(?i)href\s*+=\s*+["']?(?:https?:)?//([^\s"'<>]++)"""
_EMAIL_DOMAIN_PATTERN = r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or an empty string."""
    return lower_ascii(regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to `?` or `#`), or an empty string."""
    return regexp_extract(text_or_empty(url), _HOST_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    min_distrust: float = 0.25,
    **propagation_options: float,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `trust`, `distrust` and `verdict` to pages with `url` and `html` columns.

    `rules` has a `host`, a `path` and a `verdict` of `allow` or `block`. A rule matches its host and all
    subdomains by path prefix. The longest match takes precedence, and ties resolve to `block`.
    A null rule path is treated as empty, and rules with a null host or verdict are ignored.

    The rules also seed `propagate_trust`, which receives `propagation_options`: a host's initial trust and
    distrust are the fractions of its known URLs that are allowed and blocked. A page with no matching rule
    is blocked if its host's distrust is at least `min_distrust` and exceeds its trust.

    A URL that is null or lacks `://` has an empty host and path, is excluded from the graph, and is allowed.
    Null HTML has no links. Duplicate rows all get their URL's verdict, and other columns pass through.
    """
    url_cols = named(host=extract_host(col("url")), path=extract_path(col("url")))
    mentions = pages.select(
        extract_host(col("url")).alias("source"),
        explode(_extract_page_urls()).alias("url"),
    )
    mentions = store(
        mentions.select("source", *url_cols).filter("host != ''").distinct(),
        "mentioned_addresses",
    )
    urls_with_rules = store(
        _join_longest_matching_rule(mentions.select("host", "path").distinct(), rules),
        "ruled_addresses",
    )

    seed_aggs = named(
        trust="avg(int(verdict <=> 'allow'))", distrust="avg(int(verdict <=> 'block'))"
    )
    scores = propagate_trust(
        host_edges(mentions),
        urls_with_rules.groupBy("host").agg(*seed_aggs),
        **propagation_options,
    )
    scored_urls = attach(urls_with_rules, scores, ["host"]).withColumn(
        "doc", struct("host", "path")
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        trust, distrust = (
            coalesce(result[name], lit(0.0)) for name in ("trust", "distrust")
        )
        is_distrusted = (distrust >= min_distrust) & (distrust > trust)
        reputation_verdict = when(is_distrusted, "block").otherwise("allow")
        return {
            "host": text_or_empty(result["host"]),
            "path": extract_path(col("url")),
            "rule": result["rule"],
            "verdict": coalesce(result["verdict"], reputation_verdict),
            "trust": trust,
            "distrust": distrust,
        }

    return join_document_results(
        pages, scored_urls, build_output_columns, struct(*url_cols)
    )


def host_edges(mentions: DataFrame) -> DataFrame:
    """Build edges from each `source` to every `host` it mentions, and both ways between hosts and parent domains.

    A domain's owner is responsible for its subdomains. Top-level domains, IP addresses and hosts too
    long to be domain names get no parent-child edges.
    """
    domains = (
        mentions.select("host")
        .distinct()
        .filter(f"length(host) <= {MAX_DOMAIN_LENGTH} AND host RLIKE '[a-z]$'")
    )
    suffixes = domains.select(
        explode(_domain_suffixes(col("host"), MAX_DOMAIN_LENGTH)).alias("child")
    )
    parent_edges = suffixes.filter("child LIKE '%.%.%'").selectExpr(
        "child", "substring(child, instr(child, '.') + 1) AS parent"
    )
    link_edges = mentions.filter("source != ''").selectExpr("source", "host AS target")
    return stack(
        [
            link_edges,
            parent_edges.selectExpr(
                "stack(2, child, parent, parent, child) AS (source, target)"
            ),
        ]
    )


def _extract_page_urls() -> Column:
    """Return a page's own URL, its absolute hyperlinks, and the domains of its email addresses."""
    hyperlinks, email_domains = (
        regexp_extract_all(text_or_empty("html"), lit(pattern))
        for pattern in (_HYPERLINK_PATTERN, _EMAIL_DOMAIN_PATTERN)
    )
    outlinks = concat(
        hyperlinks, transform(email_domains, lambda domain: concat(domain, lit("/")))
    )
    return array_union(
        array("url"), transform(outlinks, lambda link: concat(lit("://"), link))
    )


def _join_longest_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's longest matching rule. Joining on host suffix takes a few lookups per URL for any blocklist size."""
    rules = rules.select(
        *named(domain=lower_ascii(col("host")), prefix=text_or_empty("path")), "verdict"
    ).dropna()
    rules = store(rules, "url_rules")
    max_labels, invalid_verdict = rules.selectExpr(
        "max(size(split(domain, '[.]')))",
        "max(verdict) FILTER (WHERE verdict NOT IN ('allow', 'block'))",
    ).first()
    if invalid_verdict is not None:
        raise ValueError(f"A rule allows or blocks; it cannot {invalid_verdict!r}")
    suffixes = urls.withColumn(
        "domain", explode(_domain_suffixes(col("host"), max_labels or 1))
    )
    rule_priority = (
        "struct(length(domain || prefix), verdict, domain || prefix AS rule)"
    )
    rules_by_url = suffixes.join(rules, "domain", "left").groupBy("host", "path")
    return rules_by_url.agg(
        expr(f"max({rule_priority}) FILTER (WHERE startswith(path, prefix)) AS best")
    ).select("host", "path", "best.rule", "best.verdict")


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's domain suffixes, including the host itself, that have at most `max_labels` labels."""
    depth = least(size(split(host, "[.]")), lit(max_labels))
    return transform(
        sequence(lit(1), depth),
        lambda num_labels: call_function(
            "substring_index", host, lit("."), -num_labels
        ),
    )
