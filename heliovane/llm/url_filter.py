"""URL allowlist and blocklist filtering, with blocks propagated to page aliases. Uses no Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.llm import urls
from heliovane.llm.frames import materialise_to_staging
from heliovane.llm.graph import connected_components
from heliovane.llm.url_rules import ALLOW, UrlRule, build_rule_matcher
from heliovane.operators.joins import attach


def _parse_pages(pages_df: DataFrame) -> DataFrame:
    """Extract each page's URL components and its resolved canonical and refresh targets."""
    url = F.col("url").cast("string")
    links = urls.declared_targets(F.col("html").cast("string"))
    return pages_df.select(
        "page_id",
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
        urls.address_of(url).alias("address"),
        F.transform(links, lambda link: urls.resolve_link(url, link)).alias("targets"),
    )


def _build_alias_edges(
    parsed_df: DataFrame, redirects_df: DataFrame | None, infer_redirects: bool
) -> DataFrame:
    """Build edges between addresses of the same page. Pages without a target are included with a null ``dst``."""
    edges_df = parsed_df.select(
        F.col("address").alias("src"), F.explode_outer("targets").alias("dst")
    )
    if redirects_df is not None:
        edges_df = edges_df.union(
            redirects_df.select(
                *(urls.address_of(F.col(name)) for name in ("from_url", "to_url"))
            )
        )
    if not infer_redirects:
        return edges_df
    nodes_df = edges_df.select(F.explode(F.array("src", "dst")).alias("address"))
    return edges_df.union(
        nodes_df.select("address", urls.infer_redirect(F.col("address")))
    )


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    redirects_df: DataFrame | None = None,
    infer_redirects: bool = True,
) -> DataFrame:
    """Assign an allow or block verdict to each page, given its ``page_id``, ``url`` and ``html``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule``.

    A page gets the verdict of its longest matching ``rule``. An unmatched page inherits its verdict from
    its aliases: all addresses in its connected component of the undirected graph of canonical links,
    refresh redirects, crawler redirects in ``redirects_df`` (``from_url``, ``to_url``) and, unless
    disabled, redirects from :func:`~heliovane.llm.urls.infer_redirect`. It is blocked if a rule blocks
    an alias and no rule allows one, so an explicit allow takes precedence; ``alias_rule`` records the
    deciding rule. Aliases count even if they were never fetched. Pages with no direct or inherited
    match are allowed. ``rules`` is a list or DataFrame; see :func:`~heliovane.llm.url_rules.build_rule_matcher`.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Null
    ``html`` has no links. Every input row produces one output row, including duplicate rows and URLs.
    """
    match_rules = build_rule_matcher(rules)
    parsed_df = materialise_to_staging(_parse_pages(pages_df), "parsed-pages")
    components_df = connected_components(
        _build_alias_edges(parsed_df, redirects_df, infer_redirects)
    )

    node_url = F.concat(F.lit("://"), "node")
    aliases_df = components_df.select(
        "component",
        urls.extract_host(node_url).alias("host"),
        urls.extract_path(node_url).alias("path"),
    )
    # Rule structs sort by verdict first, so min() prefers allow over block.
    component_rules_df = (
        match_rules(aliases_df)
        .groupBy("component")
        .agg(F.min("fit").alias("alias_fit"))
        .dropna()
    )
    alias_rules_df = attach(components_df, component_rules_df, ["component"]).select(
        F.col("node").alias("address"), "alias_fit"
    )

    direct_rule = F.col("fit")
    inherited_rule = F.when(direct_rule.isNull(), F.col("alias_fit"))
    joined_df = match_rules(parsed_df).join(alias_rules_df, "address", "left")
    return joined_df.select(
        "page_id",
        "host",
        "path",
        F.concat(direct_rule["host"], direct_rule["path"]).alias("rule"),
        F.coalesce(
            direct_rule["verdict"], inherited_rule["verdict"], F.lit(ALLOW)
        ).alias("verdict"),
        F.concat(inherited_rule["host"], inherited_rule["path"]).alias("alias_rule"),
    )
