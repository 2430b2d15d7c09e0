import random
from urllib.parse import urlsplit

import pytest

from tests.support import (
    assert_matches_sql,
    sort_rows,
    read_parquet_rows,
    to_sorted_tuples,
)
from wardflow.llm import queries
from wardflow.llm.url_filter import RULES_SCHEMA, filter_urls
from wardflow.operators import joins


@pytest.fixture(scope="module")
def judged(table):
    def run_url_filter(urls, rules, **options):
        pages = [dict(page_id=i, url=url) for i, url in enumerate(urls)]
        rules = table(
            RULES_SCHEMA, (dict(zip(("verdict", "host", "path"), r)) for r in rules)
        )
        result_df = filter_urls(
            table("page_id long, url string", pages), rules, **options
        )
        return [row[2:] for row in sorted(to_sorted_tuples(result_df))]

    return run_url_filter


def test_longest_matching_rule_takes_precedence(judged):
    cases = {
        "https://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/\n://org/fr/": ("net", "/\n://org/fr/", "net/", "block"),
        "https://example.net?/": ("example.net", "", None, "allow"),
        "https://É.net:80/": ("É.net:80", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [tuple(rule.values()) for rule in queries.URL_RULES]
    long_url = "http://" + "a." * 20_000 + "net" + "/b" * 20_000
    *case_results, long_url_result = judged([*cases, long_url], rules)
    assert case_results == list(cases.values())
    assert long_url_result[2:] == ("net/", "block")


def test_shuffle_join_with_prefix_collisions_matches_brute_force(judged, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(9)

    def generate_host_path(max_length):
        host = ".".join(rng.choices("abcde", k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    def reference_verdict(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        ranked = [(len(h + p), v, len(h), h + p) for v, h, p in matching_rules]
        return (max(ranked)[3], max(ranked)[1]) if ranked else (None, "block")

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path(3)) for _ in range(120)
    ]
    host_paths = [generate_host_path(4) for _ in range(500)]
    actual = judged(
        [f"http://{h}{p}" for h, p in host_paths],
        rules,
        default="block",
        prefix_bytes=1,
    )
    assert actual == [
        (*host_path, *reference_verdict(*host_path)) for host_path in host_paths
    ]


def test_handles_null_conflicting_and_empty_rules(judged):
    rules = [("block", "A.b", None), ("allow", "a.b", ""), ("block", None, "/")]
    expected = [("a.b", "", "a.b", "block"), ("c", "/", None, "allow")]
    assert sort_rows(judged(["x://a.b", "x://c/"], rules)) == expected
    assert judged(["x://c/"], []) == expected[1:]
    with pytest.raises(ValueError):
        judged([], [(None, "a", "/")])


def test_query_matches_reference_sql_and_brute_force(spark, data_root):
    result_df = queries.url_verdicts(spark, str(data_root / "sf0.1"))
    assert_matches_sql(result_df, queries.URL_VERDICTS_SQL, data_root / "sf0.1")

    expected = []
    for page in read_parquet_rows(data_root / "sf0.1", "pages"):
        host, path = (url := urlsplit(page["url"])).netloc.lower(), url.path
        matching_rules = [
            (rule["host"] + rule["path"], rule["verdict"])
            for rule in queries.URL_RULES
            if f".{host}".endswith("." + rule["host"]) and path.startswith(rule["path"])
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page["page_id"], host, path, *longest_match))
    assert to_sorted_tuples(result_df) == sort_rows(expected)
