"""Tests for URL filtering. All hosts and pages in this module are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tagscope.llm import queries
from tagscope.llm.components import connected_components
from tagscope.llm.corpus import SCHEMAS
from tagscope.llm.url_filter import RULES_SCHEMA, filter_urls
from tagscope.sources.tables import create_local_df, table_path
from tests.llm.support import lower_ascii, with_clashing_columns
from tests.support import assert_rows

COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def reference_url_verdict(page_id, url: str | None) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_applies_longest_matching_rule_to_stored_pages(spark, data_dir):
    pages = pq.read_table(table_path(data_dir, "pages")).to_pylist()
    expected = [reference_url_verdict(page["page_id"], page["url"]) for page in pages]
    assert_rows(queries.url_verdicts(spark, data_dir).select(*COLUMNS), expected)


EDGE_CASE_URLS = [
    *(
        None,
        None,
        "",
        "example.com/en/",
        "://",
        "http:///en/",
        "http://a.com",
        "http://a.com?x=/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x",
        "http://example.com/en/x",
        "http://example.com/en/x",
        "http://example.com/EN/",
    ),
    *(
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://É.net/es/\n#/",
        "x://net/fr/?u=http://a.com/",
    ),
    "http://" + "a." * 20_000 + "net/es/" + "b" * 100_000,
]


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS, []], ids=["odd", "empty"])
def test_edge_case_urls_match_reference(spark, urls):
    bodies = [
        None,
        "",
        "<!-- <link " * 20_000,
        '<link rel=canonical href="http://[broken">',
    ]
    pages = [(i // 2 or None, url, bodies[i % 4]) for i, url in enumerate(urls)]
    pages_df = with_clashing_columns(create_local_df(spark, pages, SCHEMAS["pages"]))
    result = filter_urls(
        pages_df, create_local_df(spark, queries.URL_RULES, RULES_SCHEMA)
    )
    assert_rows(
        result.select(*COLUMNS), [reference_url_verdict(*page[:2]) for page in pages]
    )


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules = [
        *(
            ("block", "Bad.test", None),
            ("allow", "good.test", "/"),
            ("block", "tie.test", "/"),
        ),
        *(("allow", "tie.test", "/"), ("block", None, "/"), ("maybe", "f.test", "/")),
    ]
    pages = [
        (
            1,
            "http://a.test/1",
            '<LINK href="https://bad.test/never-crawled" REL="Canonical">',
        ),
        (
            2,
            "http://a.test/deep/2",
            "<meta http-equiv=refresh content=\"0; URL='../1#top'\">",
        ),
        (3, "http://good.test/3", "<link rel='canonical' href='//a.test/deep/2'/>"),
        (
            4,
            "http://b.test/4",
            '<link rel="canonical" href="http://short.test/?a=1&amp;b=2">',
        ),
        (5, "https://www.b.test/4", None),
        (
            6,
            "http://c.test/6",
            "<!-- <link rel=canonical href=http://bad.test/> --><link rel=icon href=//bad.test/>",
        ),
        (
            7,
            "http://d.test/7",
            "<script>'<link rel=canonical href=http://bad.test/>'</script>",
        ),
        (8, "http://tie.test/8", '<link rel="canonical" href="http://f.test/9">'),
        (9, "http://f.test/9", ""),
        (10, "http://a.test/1?other=page", ""),
    ]
    redirects_df = create_local_df(
        spark,
        [("http://short.test?a=1&b=2", "http://good.test/3")],
        "url string, target string",
    )
    result = filter_urls(
        create_local_df(spark, pages, SCHEMAS["pages"]),
        create_local_df(spark, rules, RULES_SCHEMA),
        redirects_df,
    )
    assert_rows(
        result.select("page_id", "rule", "verdict", "inherited_rule"),
        [
            *((page_id, None, "block", "bad.test") for page_id in (1, 2, 4, 5)),
            *((page_id, None, "allow", None) for page_id in (6, 7, 9, 10)),
            (3, "good.test/", "allow", None),
            (8, "tie.test/", "allow", None),
        ],
    )


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    hub_edges = [(5_000, leaf) for leaf in range(1_000, 3_000)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (-1, -2),
        (-2, -1),
        (700, 700),
        (None, 800),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 1_000) for node in [5_000, *range(1_000, 3_000)]),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "high long, node long")
    )
    assert_rows(components_df, [*expected, (-1, -2), (-2, -2)])
