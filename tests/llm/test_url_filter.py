import random
from unittest.mock import patch

from pyspark.sql.functions import col

from shockframe.llm import bloom
from shockframe.llm.bloom import BloomCascade
from shockframe.llm.queries import URL_RULES
from shockframe.llm.url_filter import RULES_DDL, apply_url_rules
from shockframe.workspace import create_small_df
from tests.llm.support import assert_no_python_udfs, sort_rows
from tests.support import get_physical_plan, collect_sorted_tuples


def judge(spark, urls, rules, **options):
    pages_df = create_small_df(spark, zip(urls), "url string").selectExpr(
        "*", "'old' host", "'old' key", "'old' rule"
    )
    return apply_url_rules(
        pages_df.repartition(2), create_small_df(spark, rules, RULES_DDL), **options
    )


def test_bloom_cascade_is_exact_over_universe_with_capped_level_size(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    with patch.object(bloom, "MAX_LEVEL_BITS", 8192):
        cascade = BloomCascade.build(universe_df.where("id % 50 = 0"), universe_df)
    assert len(cascade.levels) >= 3
    assert universe_df.where(cascade.levels[0].may_contain(col("key"))).count() > 1200
    assert (
        universe_df.where(cascade.contains(col("key")) != (col("id") % 50 == 0)).count()
        == 0
    )


def test_parses_urls_and_applies_expected_rules(spark):
    expected = [
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        (
            "HTTP://A.WWW.Example.COM/en/?q=/x#y",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://xwww.example.com/en/",
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "allow"),
        ("http://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            "x://É.net/es/http://b.com/",
            "É.net",
            "/es/http://b.com/",
            "net/es/",
            "block",
        ),
        (
            "http://" + "a." * 20_000 + "net/es/",
            "a." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = judge(spark, [row[0] for row in expected], URL_RULES)
    assert collect_sorted_tuples(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert verdicts_df.where("key != 'old'").isEmpty()
    assert_no_python_udfs(verdicts_df)
    assert "Join" not in get_physical_plan(verdicts_df)


def test_verdicts_match_brute_force_rule_matching(spark):
    rng = random.Random(2)

    def generate_address() -> tuple[str, str]:
        host = ".".join(rng.choices("abcde", k=rng.randint(2, 5)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(400)]
    addresses = [generate_address() for _ in range(3000)]
    expected = []
    for host, path in addresses:
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in host_rules
            if path.startswith(rule_path)
        ]
        expected.append((host, path, *max(matches, default=(0, 0, "block", None))[2:]))
    verdicts_df = judge(
        spark,
        [f"https://{host}{path}" for host, path in addresses],
        rules,
        default="block",
    )
    assert collect_sorted_tuples(
        verdicts_df.select("host", "path", "verdict", "rule")
    ) == sort_rows(expected)


def test_handles_edge_case_rules_and_empty_input(spark):
    rules = [
        ("block", "A.org", None),
        ("block", None, "/"),
        (None, "b.org", "/"),
        ("block", "b.or", "g/"),
    ]
    verdicts_df = judge(spark, ["http://a.org", "http://b.org/"], rules)
    assert collect_sorted_tuples(verdicts_df.select("rule", "verdict")) == [
        (None, "allow"),
        ("a.org", "block"),
    ]
    assert collect_sorted_tuples(
        judge(spark, ["http://a.org/"], []).select("rule", "verdict")
    ) == [(None, "allow")]
    assert judge(spark, [], URL_RULES).count() == 0
