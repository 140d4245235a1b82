"""Allow or block URLs by host and path rules, without joining the corpus to the rules table.

A rule matches its host and all subdomains if its path is a prefix of the URL's path. Each URL therefore
has a few *candidate keys*, each a host suffix plus a path prefix, that could match a rule. The keys of
all URLs form the universe of a Bloom filter cascade, which gives an exact membership test for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from shockframe.llm.bloom import KEY, BloomCascade
from shockframe.llm.expressions import let, long_array

ALLOW, BLOCK = "allow", "block"
RULES_DDL = "verdict string, host string, path string"
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each row's ``url`` against ``rules``, adding or replacing ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``verdict`` ('allow' or 'block'), ``host`` and ``path``. A null or empty path covers
    the whole host; any other path must start with '/'. Malformed rules are ignored. ``rule`` is the host
    and path of the longest matching rule, or null if none matches, in which case ``default`` applies.
    Ties go to the longer host, and 'block' takes precedence if a rule is listed with both verdicts.

    The host extends from the first '://' to the next '/', '?' or '#' and is lowercased (A-Z only). The path extends
    from there to '?' or '#'. Both are empty if the URL is null or has no '://'. No rows are dropped.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be '{ALLOW}' or '{BLOCK}'")
    url = coalesce(col("url"), lit(""))
    parsed = pages.withColumns(
        {
            "host": _lower_case(regexp_extract(url, URL_PARTS_PATTERN, 1)),
            "path": regexp_extract(url, URL_PARTS_PATTERN, 2),
        }
    )
    valid_rules = _prepare_rules(rules)
    keys = _candidate_keys(
        *valid_rules.agg(collect_set("n_labels"), collect_set("path_length")).first()
    )
    has_rule = BloomCascade.build(
        valid_rules, parsed.select(explode(keys).alias(KEY))
    ).contains
    is_blocked = BloomCascade.build(
        valid_rules.where(col("verdict") == BLOCK), valid_rules
    ).contains

    def get_verdict(rule: Column) -> Column:
        return (
            when(rule.isNull(), default).when(is_blocked(rule), BLOCK).otherwise(ALLOW)
        )

    matches = transform(
        F.filter(keys, has_rule),
        lambda key, index: struct(length(key), index, key.alias(KEY)),
    )
    return parsed.withColumn("rule", array_max(matches)[KEY]).withColumn(
        "verdict", let(col("rule"), get_verdict)
    )


def _lower_case(host: Column) -> Column:
    return translate(host, UPPER_CASE, UPPER_CASE.lower())


def _prepare_rules(rules: DataFrame) -> DataFrame:
    host = _lower_case(col("host"))
    path = coalesce(col("path"), lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return rules.where(col("verdict").isin(ALLOW, BLOCK) & is_valid).select(
        concat(host, path).alias(KEY),
        "verdict",
        size(split(host, r"\.")).alias("n_labels"),
        length(path).alias("path_length"),
    )


def _candidate_keys(label_counts: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Build a row's candidate keys, shortest host first, using only suffix and prefix lengths found in the rules."""
    host, path = col("host"), col("path")
    suffixes = transform(
        long_array(sorted(label_counts) or [1]),
        lambda n: call_function("substring_index", host, lit("."), -n),
    )
    prefix_lengths = F.filter(
        long_array(sorted(path_lengths) or [0]), lambda n: n <= length(path)
    )

    def append_path_prefixes(suffix: Column) -> Column:
        return transform(prefix_lengths, lambda n: concat(suffix, left(path, n)))

    return flatten(transform(array_distinct(suffixes), append_path_prefixes))
