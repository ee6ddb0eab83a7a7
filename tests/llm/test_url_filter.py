"""Tests for URL filtering. All hosts and URLs are fictitious."""

from fnmatch import fnmatchcase
from urllib.parse import quote, urljoin, urlsplit

import pytest
from hypothesis import given, settings, strategies

from frostline.llm.queries import URL_RULES
from frostline.llm.url_filter import (
    ALLOW,
    BLOCK,
    NO_PROSE_RULES,
    UrlRule,
    WildcardAutomaton,
    classify_urls,
    resolved,
)
from tests.building import values
from tests.llm.building import with_colliding_columns


def url_strategy(wildcards=""):
    paths = strategies.just("") | strategies.text("aé./" + wildcards, max_size=5).map(
        lambda path: "/" + path
    )
    return strategies.tuples(strategies.text("aé." + wildcards, max_size=5), paths)


@settings(deadline=None)
@given(
    strategies.lists(url_strategy("*?"), max_size=30),
    strategies.lists(url_strategy(), min_size=1, max_size=20),
)
def test_automaton_matches_fnmatch_reference(globs, urls):
    def find_first_match(host, path):
        matches = (
            fnmatchcase(f".{host}", f"*.{host_glob}")
            and fnmatchcase(path, f"{path_glob}*")
            for host_glob, path_glob in globs
        )
        return [*matches, True].index(True)

    automaton = WildcardAutomaton([UrlRule(BLOCK, *glob) for glob in globs])
    rule_indices = automaton.first_fits(
        [f".{host}/{path}".encode() for host, path in urls]
    )
    assert rule_indices.tolist() == [find_first_match(*url) for url in urls]


def test_automaton_state_carries_across_bitset_words():
    automaton = WildcardAutomaton(
        [UrlRule(BLOCK, f"site{i}.test", "/*/x") for i in range(500)]
    )
    encoded_urls = [f".www.site{i}.test//deep/er/x.html".encode() for i in range(502)]
    assert len(automaton.start) > 100
    assert automaton.first_fits(encoded_urls).tolist() == [*range(500), 500, 500]


def test_longest_matching_rule_applies_to_edge_case_urls(table):
    long_segment = "x" * 1_000_000
    expected = {
        "HTTP://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://É.org/example.com/de/": ("É.org", "/example.com/de/", None, ALLOW),
        "://net/\n://example.net/en/": ("net", "/\n://example.net/en/", "net/", BLOCK),
        f"ftp://example.com/de/{long_segment}": (
            "example.com",
            f"/de/{long_segment}",
            "example.com/de/",
            BLOCK,
        ),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_colliding_columns(
        table("page_id bigint, url string", enumerate(expected))
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert values(
        classified_df, "host", "path", "rule", "verdict", by="page_id"
    ) == list(expected.values())


def test_block_rule_wins_ties_and_input_rows_are_preserved(table):
    pages_df = table(
        "page_id bigint, url string",
        [(None, "http://a.test/"), (None, "http://a.test/"), (1, "http://b/")],
    )
    classified_df = classify_urls(
        pages_df, [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "?.TEST")], default=BLOCK
    )
    assert values(classified_df, "page_id", "rule", "verdict") == [
        (None, "?.TEST", BLOCK)
    ] * 2 + [(1, None, BLOCK)]
    assert classify_urls(pages_df.limit(0), URL_RULES).isEmpty()


@given(
    strategies.lists(strategies.sampled_from(["a", "b.", ".", "..", "..."]), min_size=1)
)
def test_dot_segment_resolution_matches_urllib(segments):
    path = "/" + "/".join(segments)
    assert resolved("a.test", path) == (
        "a.test",
        urlsplit(urljoin("http://a.test/", path)).path,
    )


def test_only_unreserved_characters_are_percent_decoded():
    for code in range(128):
        assert resolved("", f"/a%{code:02X}") == ("", "/a" + quote(chr(code), safe=""))


def test_url_normalisation_prevents_rule_bypass(table):
    rules = [
        *URL_RULES,
        UrlRule(BLOCK, "bücher.test", "/é"),
        UrlRule(BLOCK, "xn--caf-dma.test"),
    ]
    expected = {
        "http://example.com:8080/de/": "example.com/de/",
        "http://example.org@example.com./de/": "example.com/de/",
        "http://ex%41mple.com/%64e/": "example.com/de/",
        "http://example.com/en/%2e%2E/./de/": "example.com/de/",
        "http://example.com" + "/x/.." * 200_000 + "/de/.": "example.com/de/",
        "http://example.net/en/../private": "net/",
        "http://example.net": "net/",
        "http://xn--bcher-kva.test/%c3%A9": "bücher.test/é",
        "http://CAFÉ.test/": "xn--caf-dma.test",
        "http://example.com%2Fde%2F/": None,
        "http://example.net@[::1]:80/%ff": None,
        "http://xn--é.xn--0.test/": None,
        None: None,
    }
    classified_df = classify_urls(
        table("page_id bigint, url string", enumerate(expected)), rules, resolve=True
    )
    assert values(classified_df, "rule", by="page_id") == list(expected.values())


@pytest.mark.parametrize(
    "rule", [("deny", "a.test"), (BLOCK, "a.test/"), (BLOCK, "a.test", "en")]
)
def test_rejects_malformed_rule(rule):
    with pytest.raises(ValueError):
        UrlRule(*rule)


def test_fallback_rules_apply_only_when_no_primary_rule_matches(table):
    expected = {
        "http://example.net/en/wp-admin/": ("example.net/en/", None, ALLOW),
        "http://example.org/en/wp-admin/": (None, "*/*wp-admin/", BLOCK),
        "http://eu.ads.example.org": (None, "ads.*.*", BLOCK),
        "http://ads.example.org/calendar/2031/07/": (
            None,
            "*/*calendar/????/??/",
            BLOCK,
        ),
        "http://roads.example.org/calendar/history/": (None, None, ALLOW),
        None: (None, None, ALLOW),
    }
    classified_df = classify_urls(
        table("page_id bigint, url string", enumerate(expected)),
        URL_RULES,
        fallback=NO_PROSE_RULES,
    )
    assert values(
        classified_df, "rule", "fallback_rule", "verdict", by="page_id"
    ) == list(expected.values())
    assert len(WildcardAutomaton(NO_PROSE_RULES).start) > 2
