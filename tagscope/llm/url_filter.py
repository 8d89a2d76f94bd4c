"""Filter URLs by host and path rules, and propagate block verdicts to the aliases of blocked URLs.

Redirects and canonical links identify two URLs as the same page. The connected components of those
links form the alias groups.
"""

from collections.abc import Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagscope.llm.components import connected_components
from tagscope.llm.expressions import ascii_lower
from tagscope.operators.balance import broadcast_table_if_small
from tagscope.sources.workspace import materialize

RULES_SCHEMA = "verdict string, host string, path string"
# Subdomains that conventionally redirect to or from the bare host.
MIRROR_SUBDOMAINS = ("www", "m")

# Comments and scripts are matched but not captured, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirror_labels: Sequence[str] = MIRROR_SUBDOMAINS,
) -> DataFrame:
    """Return ``page_id, host, path``, the matched ``rule``, ``verdict``, ``alias_group`` and ``inherited_rule`` per row.

    ``pages`` has ``page_id``, ``url`` and ``html``, and ``rules`` follows ``RULES_SCHEMA``. A rule
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule
    wins, and ``allow`` wins ties. A page's own rule always takes precedence, so an explicit allow is
    never overridden. A page with no matching rule is blocked if any alias is blocked, whether or not
    that alias was crawled, and is allowed otherwise.

    Aliases come from canonical links and meta refresh tags in the HTML, from ``redirects`` (``url`` and
    ``target``), and from hosts that start with one of ``mirror_labels``. Scheme and fragment are ignored
    when comparing URLs. A URL that is null or has no host gets no rule and no aliases, and null HTML
    yields no links. Rules with a null host or an unknown verdict are ignored, and a null rule path
    matches every path. Duplicate rows each produce an output row, other columns are ignored, and empty
    input gives empty output.
    """
    parsed_df = materialize(
        pages.select("page_id", "url", _extract_link_targets("html").alias("targets"))
    )
    links_df = _extract_declared_links(parsed_df).union(
        _derive_mirror_links(parsed_df, mirror_labels)
    )
    links_df = materialize(
        links_df
        if redirects is None
        else links_df.union(redirects.select("url", "target"))
    )
    urls_df = parsed_df.select("url").union(
        links_df.select(F.explode(F.array("url", "target")))
    )
    matches_df = materialize(_match_best_rules(urls_df, rules))
    components_df = connected_components(
        links_df.select(
            _normalize_url("url").alias("one"), _normalize_url("target").alias("other")
        )
    )
    groups_df = materialize(components_df.withColumnRenamed("node", "address"))

    def add_alias_group(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("address", _normalize_url("url")).join(
            groups_df, "address", "left"
        )
        return joined_df.withColumn("alias_group", F.coalesce("component", "address"))

    blocked_by_group = add_alias_group(
        matches_df.filter(F.col("verdict") == "block")
    ).groupBy("alias_group")
    blocking_rules_df = materialize(
        blocked_by_group.agg(F.min("rule").alias("blocking_rule"))
    )
    annotated_df = add_alias_group(parsed_df.join(matches_df, "url", "left")).join(
        blocking_rules_df, "alias_group", "left"
    )
    inherited_rule = F.when(F.isnull("rule"), F.col("blocking_rule"))
    return annotated_df.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(inherited_rule.isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        "alias_group",
        inherited_rule.alias("inherited_rule"),
    )


def _normalize_url(url: str) -> Column:
    """Reduce a URL to the host, path and query that identify a page. Null if there is no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.concat(
        F.nullif(extract_host(url), F.lit("")),
        path,
        F.regexp_extract(url, "://[^?#]*([^#]*)", 1),
    )


def _match_best_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url, rule, verdict`` for each distinct URL that matches a rule, joining on host suffixes."""
    valid_rules_df = materialize(
        rules.filter(
            F.col("verdict").isin("allow", "block") & (F.col("host") != "")
        ).select(
            "verdict",
            ascii_lower("host").alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
    )
    max_depth = (
        valid_rules_df.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    host_suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    url_parts_df = urls_df.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    candidates_df = url_parts_df.withColumn("domain", F.explode(host_suffixes)).join(
        broadcast_table_if_small(valid_rules_df), "domain"
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
    )
    best_matches_df = (
        candidates_df.filter(F.startswith("path", "prefix"))
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    return best_matches_df.select("url", "best.rule", "best.verdict")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S+)""", 1)
    return F.trim(F.regexp_replace(value, """^["']""", ""))


def _extract_link_targets(html: str) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        refresh_url = F.regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""",
            1,
        )
        return F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    return F.filter(F.transform(tags, extract_target), lambda url: url != "")


def _resolve_url(base: str | None, target: str) -> str | None:
    try:
        return urljoin(base or "", target.replace("&amp;", "&"))
    except ValueError:
        return None


def _extract_declared_links(parsed_df: DataFrame) -> DataFrame:
    @F.arrow_udf("string")
    def resolve_urls(bases: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, bases.to_pylist(), targets.to_pylist()), pa.string()
        )

    raw_links_df = parsed_df.select("url", F.explode("targets").alias("written"))
    return raw_links_df.select("url", resolve_urls("url", "written").alias("target"))


def _derive_mirror_links(
    parsed_df: DataFrame, mirror_labels: Sequence[str]
) -> DataFrame:
    host_labels = F.split(extract_host("url"), r"\.")
    mirrors_df = parsed_df.filter(
        F.get(host_labels, 0).isin(list(mirror_labels)) & (F.size(host_labels) > 2)
    )
    return mirrors_df.select(
        "url", F.regexp_replace("url", r"(?s)\A(.*?://)[^.]*\.", "$1").alias("target")
    )
