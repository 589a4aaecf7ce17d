"""Apply allow and block rules to URLs and propagate them to each page's aliases.

Redirects and canonical links indicate that two URLs refer to the same page. They form the edges of
a graph whose connected components are the alias classes. A URL's verdict is, in order of precedence:

1. the action of the longest rule that matches the URL itself;
2. allow, if a rule allows any of its aliases;
3. block, if a rule blocks any of its aliases;
4. the default.

Implemented entirely with DataFrame functions.
"""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.llm.text import ascii_lower, select_exact_columns, to_valid_utf8
from linkready.llm.urls import (
    normalize_url,
    canonicalize_address,
    declared_aliases,
    extract_host,
    path_of,
    resolve_url,
)
from linkready.scaling.components import connected_components
from linkready.scaling.joins import lookup_join, size_aware_join
from linkready.scaling.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules from (action, host, path) triples."""
    triples = F.explode(
        F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    )
    rules_df = spark.range(1, numPartitions=1).select(triples)
    return rules_df.selectExpr("col[0] AS action", "col[1] AS host", "col[2] AS path")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
    assume_conventions: bool = False,
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages` (`page_id`, `url`, `html`).

    `rules` has `action`, `host` and `path`, and may be a blocklist of any size. Edges come from
    canonical links and meta refresh tags in the HTML, and from the crawler's `redirects` (`url`,
    `target`). Rules apply to every alias, crawled or not, in both its raw and its normalized form
    (see `normalize_url`). With `assume_conventions`, redirects common to most sites are also
    inferred; see `canonicalize_address`.

    The result has `page_id`, `host`, `path`, the directly matched `rule` or null, `verdict`,
    `decided_by` (rule, alias or default) and `alias_class`, the minimum normalized URL among the
    aliases. A URL that is null or has no `://` gets an empty host and path, no aliases and the
    default verdict. Null HTML declares no aliases, and URLs and HTML are never truncated. Duplicate
    rows and null ids are preserved, and other columns are ignored.
    """
    url = F.col("url")
    crawled = materialize(
        select_exact_columns(pages, "page_id", "url", "html").select(
            "page_id",
            to_valid_utf8("url").alias("url"),
            declared_aliases(to_valid_utf8("html")).alias("targets"),
        ),
        "crawled",
    )
    links = crawled.selectExpr("url", "explode(targets) AS target")
    if redirects is not None:
        links = links.union(select_exact_columns(redirects, "url", "target"))
    links = links.select("url", resolve_url(url, F.col("target")).alias("target"))
    links = materialize(links.filter(extract_host(url) != "").distinct(), "links")

    nodes = [
        normalize_url(url),
        *[canonicalize_address(normalize_url(url))] * assume_conventions,
    ]
    url_variants = F.array_compact(
        F.array(url, *(F.concat(F.lit("https://"), n) for n in nodes))
    )
    urls = crawled.select("url").union(links.selectExpr("explode(array(url, target))"))
    urls = urls.select(F.explode(url_variants).alias("url")).distinct()
    rule_matches = materialize(
        match_rules(urls, rules).withColumn("node", normalize_url(url)), "judged-urls"
    )
    edges = links.select(
        normalize_url(url).alias("a"), normalize_url(F.col("target")).alias("b")
    )
    if assume_conventions:
        edges = edges.union(
            rule_matches.select("node", canonicalize_address(F.col("node")))
        )

    components = connected_components(edges, edges_per_task=0)
    urls_with_class = lookup_join(
        rule_matches, components, ["node"], salt_nulls_by="url"
    ).selectExpr(
        "* EXCEPT (node, component)", "coalesce(component, node) AS alias_class"
    )
    urls_with_class = materialize(urls_with_class, "classed-urls")
    inherited_actions = (
        urls_with_class.filter("action IS NOT NULL")
        .groupBy("alias_class")
        .agg(F.expr(f"IF(any(action = '{ALLOW}'), '{ALLOW}', '{BLOCK}') AS inherited"))
    )
    verdicts = lookup_join(
        urls_with_class, inherited_actions, ["alias_class"], salt_nulls_by="url"
    )
    return lookup_join(crawled.drop("targets"), verdicts, ["url"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("action", "inherited", F.lit(default)).alias("verdict"),
        F.expr(
            "nvl2(action, 'rule', nvl2(inherited, 'alias', 'default')) AS decided_by"
        ),
        "alias_class",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` with its `host`, `path`, and best-matching `rule` and `action`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence, and ties resolve to allow. A null path matches all paths. Rules
    without a host, or with an action other than allow or block, are ignored.

    Each path is truncated to every prefix length in its domain's rules, and the prefixes are used
    as join keys. This avoids a per-domain cross join on sites with many URLs and many rules.
    """
    rules = materialize(
        select_exact_columns(rules, "action", "host", "path")
        .filter(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))
        .select("action", ascii_lower(F.col("host")), to_valid_utf8("path"))
        .toDF("action", "domain", "prefix")
        .distinct(),
        "url-rules",
    )
    max_depth = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    domains_expr = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    parsed_urls = urls.select("url", extract_host(F.col("url")), path_of(F.col("url")))
    url_domains = parsed_urls.toDF("url", "host", "path").selectExpr(
        "*", f"explode(array_distinct({domains_expr})) AS domain"
    )
    prefix_lengths = rules.selectExpr("domain", "length(prefix) AS width").distinct()
    prefixes = size_aware_join(url_domains, prefix_lengths, ["domain"]).selectExpr(
        "*", "left(path, width) AS prefix"
    )
    rank_fields = f"length(domain || prefix), action = '{ALLOW}', domain || prefix AS rule, action"
    return (
        size_aware_join(prefixes, rules, ["domain", "prefix"])
        .groupBy("url", "host", "path")
        .agg(
            F.expr(
                f"max(struct({rank_fields})) FILTER (WHERE action IS NOT NULL) AS best"
            )
        )
        .select("url", "host", "path", "best.rule", "best.action")
    )
