import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows
from tillhouse.llm.queries import URL_RULES, evaluate_url_rules
from tillhouse.llm.queries_sql import URL_VERDICTS_SQL
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, RuleTrie, classify_urls

# Synthetic URLs and their expected results: (url, host, path, rule, verdict).
CASES = [
    (
        "https://WWW.Example.NET/en/a?b=/de/",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/a", "example.net", "/EN/a", "net/", BLOCK),
    ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://example.net", "example.net", "", None, ALLOW),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    (
        "http://a.b.example.com/de/#x",
        "a.b.example.com",
        "/de/",
        "example.com/de/",
        BLOCK,
    ),
    ("ftp://org/fr/http://net/", "org", "/fr/http://net/", "org/fr/", ALLOW),
    ("http://É.net:80/\n", "É.net:80", "/\n", None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (
        "http://" + "a." * 5000 + "net" + "/" * 5000,
        "a." * 5000 + "net",
        "/" * 5000,
        "net/",
        BLOCK,
    ),
]
HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.text("/a.", max_size=5).map(lambda path: path and "/" + path[1:])


@pytest.mark.parametrize("rules_per_trie", [100, 1])
def test_classifies_example_urls(spark, as_if_large, rules_per_trie):
    pages_df = spark.createDataFrame(
        [(url, 7) for url, *_ in CASES], "url string, host int"
    )
    assert_same_rows(
        classify_urls(pages_df, URL_RULES, rules_per_trie=rules_per_trie), CASES
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=12
    ),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).winner(host, path) == max(
        matching_rules, key=lambda rule: rule.precedence, default=None
    )


def test_dataframe_rules_with_bare_hosts_and_default_block(spark):
    rules_df = spark.createDataFrame(
        [("allow", "Example.org", None)], "verdict string, host string, path string"
    )
    pages_df = spark.createDataFrame(
        [("http://me@example.org.:8080",), ("http://example.org@other.com/",)],
        "url string",
    )
    classified_df = classify_urls(pages_df, rules_df, default=BLOCK, bare_hosts=True)
    assert_same_rows(
        classified_df.select("host", "verdict"),
        [("example.org", ALLOW), ("other.com", BLOCK)],
    )


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    pages_df = spark.createDataFrame([], "url string")
    assert classify_urls(pages_df, URL_RULES).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages_df, [Rule("maybe", "org")])


def test_url_query_matches_reference_sql(spark, data_root):
    expected = duckdb.sql(
        URL_VERDICTS_SQL.replace(
            "FROM pages", f"FROM '{data_root}/sf0.01/pages.parquet'"
        )
    )
    result_df = evaluate_url_rules(spark, str(data_root / "sf0.01"))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
