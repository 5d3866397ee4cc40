"""Longest-match URL rule lookup against a short list or a DataFrame of any size. Uses no Python UDFs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.llm.frames import materialise_to_staging
from heliovane.operators.joins import attach

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"not a rule: {self}")


def _match_rules_from_list(rules: Sequence[UrlRule], places: DataFrame) -> DataFrame:
    """Evaluate every rule against every row, without a shuffle."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict,
            rule.host + rule.path,
        ),
    )
    rule_array = F.array(
        *(
            F.struct(F.lit(rule.verdict), F.lit(rule.host), F.lit(rule.path))
            for rule in sorted_rules
        )
    )
    dot = F.lit(".")

    def matches_url(rule: Column) -> Column:
        return F.col("path").startswith(rule["path"]) & F.concat(dot, "host").endswith(
            F.concat(dot, rule["host"])
        )

    matching_rules = F.filter(
        rule_array.cast("array<struct<verdict:string,host:string,path:string>>"),
        matches_url,
    )
    return places.withColumn("fit", F.get(matching_rules, 0))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one ``verdict`` per ``domain`` and path ``prefix``. Raise if a row is not a valid :class:`UrlRule`."""
    verdict, host, path = (
        F.col(name).cast("string") for name in ("verdict", "host", "path")
    )
    validation_error = F.raise_error(
        F.concat(F.lit("not a rule: "), F.to_json(F.struct("verdict", "host", "path")))
    )
    validated_host = F.when(verdict.isin(ALLOW, BLOCK) & (host != ""), host).otherwise(
        validation_error
    )
    keys = validated_host.alias("domain"), F.coalesce(path, F.lit(UrlRule.path)).alias(
        "prefix"
    )
    return materialise_to_staging(
        rules.groupBy(*keys).agg(F.min(verdict).alias("verdict")), "rules"
    )


def _count_host_labels(host_col: str) -> Column:
    return F.regexp_count(host_col, F.lit(r"\.")) + 1


def _match_rules_from_table(rules: DataFrame, places: DataFrame) -> DataFrame:
    """Equi-join distinct URLs to rules on host suffix and path, truncated to each of the domain's prefix lengths.

    The join produces only matching pairs, however many URLs and rules share a host. Lookups per host are
    bounded by the maximum rule domain depth, and prefix lengths per domain by the longest prefix.
    """
    max_depth = rules.agg(F.max(_count_host_labels("domain"))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth)))
    domains = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    url_domains_df = (
        places.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
    )

    prefix_lengths_df = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = F.transform(valid_lengths, lambda length: F.left(F.col("path"), length))
    join_keys_df = attach(url_domains_df, prefix_lengths_df, ["domain"]).select(
        "host", "path", "domain", F.explode(prefixes).alias("prefix")
    )

    rule_name = F.concat("domain", "prefix")
    rule = F.struct(
        "verdict", F.col("domain").alias("host"), F.col("prefix").alias("path")
    )
    longest_match = F.min_by(
        rule, F.struct(-F.length(rule_name), "verdict", rule_name)
    ).alias("fit")
    matches_df = (
        join_keys_df.join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(longest_match)
    )
    return attach(places, matches_df, ["host", "path"], "left")


def build_rule_matcher(
    rules: Sequence[UrlRule] | DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds a ``fit`` column: the longest rule matching ``host`` and ``path``, or null.

    Ties are broken by verdict (allow first), then by rule name. A list is inlined into the query plan, which
    suits a hand-written policy. A DataFrame of ``verdict``, ``host`` and ``path`` is joined, which scales to
    millions of rules; it may contain duplicates, and a null path defaults to ``/``. Both give the same result.
    """
    if isinstance(rules, DataFrame):
        return partial(_match_rules_from_table, _deduplicate_rules(rules))
    return partial(_match_rules_from_list, rules)
