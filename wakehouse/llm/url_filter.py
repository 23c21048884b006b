"""Allow or block URLs using explicit rules and host reputation, with DataFrame operations only.

Reputation uses a hierarchical beta-binomial model: a host's bad-page rate has a beta prior centered on the rate of its
registered domain, the domain's on that of its suffix, and the suffix's on the global rate. The dispersion at each level
is estimated from the labels by the method of moments. Hosts with few labels are therefore shrunk toward their parent,
while hosts with many rely on their own pages. A host is blocked only when its posterior lower bound is too high.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakehouse.llm.corpus import Workspace
from wakehouse.session import create_small_dataframe
from wakehouse.sources.scratch import checkpoint

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    *("ac.uk", "co.uk", "gov.uk", "org.uk"),
    *("co.in", "co.jp", "co.kr", "co.nz", "co.za"),
    *("com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr"),
)
HOST_LEVELS = ("suffix", "domain", "host")

# Clamp the estimated dispersion so that the parent's prior is worth between 2 and 200 labelled pages.
_LEAST_SCATTER, _MOST_SCATTER = 1 / 201, 1 / 3
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_low")


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no match."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small rule table for `classify_urls` from (verdict, host, path) tuples. Verdicts: 'allow' or 'block'."""
    return create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: DataFrame,
    max_bad_rate: float = 0.5,
    z_score: float = 1.645,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low` to each row based on its `url`.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties resolved
    in favor of 'block'. If no rule matches, a URL is blocked when its host's `bad_rate_low` exceeds `max_bad_rate`;
    see `host_reputation` for how this is estimated from `outcomes`.

    Every row is classified, including duplicates. Input columns are preserved unless they share a name with an added
    column. A null URL or one without `://` has an empty host and path. Rules containing a null are ignored.
    """
    parsed = pages.drop(*_OUTPUT_COLUMNS).select(
        F.struct("*").alias("row"),
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    hosts = host_reputation(parsed.select("host"), outcomes, z_score, suffixes)
    # Spark's skew join optimization splits a very large host's partition only if the other side is a plain table.
    parsed = parsed.join(
        checkpoint(hosts.join(_rules_by_host(hosts, rules), "host", "left")), "host"
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        parsed.withColumn(
            "best",
            F.expr("array_max(filter(rules, rule -> startswith(path, rule.path)))"),
        )
        .withColumns(
            {
                "rule": F.col("best.rule"),
                "verdict": F.coalesce("best.verdict", reputation_verdict),
            }
        )
        .select("row.*", *_OUTPUT_COLUMNS)
    )


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    z_score: float = 1.645,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the reputation of each `host` in `hosts` or in `outcomes` (rows of `url` and a boolean `bad`).

    Returns one row per host with its `domain`, `suffix`, `labelled` and `bad` page counts, posterior mean `bad_rate`,
    and lower bound `bad_rate_low`, which is `z_score` standard deviations below the mean. Null outcomes count as
    unlabelled; with no labels at all, the rate is 1/2.
    """
    labelled = outcomes.select(
        extract_host(F.col("url")).alias("host"), F.col("bad").cast("boolean")
    )
    counts = labelled.unionByName(hosts.select("host"), allowMissingColumns=True).where(
        "host IS NOT NULL"
    )
    counts = counts.groupBy("host").agg(
        F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
    )
    sums = {name: F.sum(name) for name in ("labelled", "bad")}

    with Workspace(hosts.sparkSession) as workspace:
        counts, metrics = workspace.keep_and_measure(
            _with_domain_and_suffix(counts, suffixes), **sums
        )
        total = metrics["labelled"] or 0
        bad = metrics["bad"] or 0
        root_prior = {
            "parent_labelled": total,
            "parent_rate": (bad + 1) / (total + 2),
            "parent_weight": total + 2.0,
        }
        parents = None
        for depth in range(len(HOST_LEVELS)):
            nodes = counts.groupBy(*HOST_LEVELS[: depth + 1]).agg(
                *(value.alias(name) for name, value in sums.items())
            )
            if parents is None:
                nodes = nodes.withColumns(
                    {name: F.lit(value) for name, value in root_prior.items()}
                )
            else:
                nodes = nodes.join(parents, list(HOST_LEVELS[:depth]))
            nodes = _apply_shrinkage(nodes, workspace)
            parent_exprs = (
                "labelled AS parent_labelled",
                "bad_rate AS parent_rate",
                "weight AS parent_weight",
            )
            parents = nodes.selectExpr(*HOST_LEVELS[: depth + 1], *parent_exprs)
        low = F.expr(
            f"greatest(bad_rate - {float(z_score)} * sqrt(bad_rate * (1 - bad_rate) / (weight + 1)), 0)"
        )
        return checkpoint(
            nodes.select(
                *reversed(HOST_LEVELS),
                "labelled",
                "bad",
                "bad_rate",
                low.alias("bad_rate_low"),
            )
        )


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered `domain` and the `suffix`, stripping userinfo and port. An IP address is its own domain."""
    name = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?$", "")
    is_ip_address = name.rlike(r"^(\[.*|[\d.]*)$")
    has_two_label_suffix = F.substring_index(name, ".", -2).isin(list(suffixes))

    def last_labels(n: int) -> Column:
        return F.when(
            has_two_label_suffix, F.substring_index(name, ".", -n - 1)
        ).otherwise(F.substring_index(name, ".", -n))

    return hosts.withColumns(
        {
            "domain": F.when(is_ip_address, name).otherwise(last_labels(2)),
            "suffix": F.when(is_ip_address, "").otherwise(last_labels(1)),
        }
    )


def _apply_shrinkage(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each node's posterior `bad_rate` and its `weight`, the effective sample size in pages."""
    # Only nodes with labelled siblings are informative about the dispersion around their parent.
    informative = "labelled > 0 AND labelled < parent_labelled"
    variance = "parent_rate * (1 - parent_rate)"
    nodes, metrics = workspace.keep_and_measure(
        nodes,
        excess=F.expr(
            f"sum(IF({informative}, pow(bad - labelled * parent_rate, 2) / labelled - {variance}, 0))"
        ),
        scale=F.expr(f"sum(IF({informative}, (labelled - 1) * {variance}, 0))"),
    )
    dispersion = (
        metrics["excess"] / metrics["scale"] if metrics["scale"] else _LEAST_SCATTER
    )
    dispersion = min(max(dispersion, _LEAST_SCATTER), _MOST_SCATTER)
    # The prior variance combines this level's dispersion with the uncertainty of the parent's estimate.
    strength = 1 / (dispersion + (1 - dispersion) / (F.col("parent_weight") + 1)) - 1
    weight = F.col("labelled") + strength
    return nodes.withColumns(
        {
            "bad_rate": (F.col("bad") + strength * F.col("parent_rate")) / weight,
            "weight": weight,
        }
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` for each host and its parent domains as structs. The maximum struct takes precedence."""
    rules = rules.select("verdict", "host", "path").dropna()
    rules = rules.withColumn(
        "host", F.translate("host", ascii_uppercase, ascii_lowercase)
    ).distinct()
    rules = rules.selectExpr(
        "host AS scope",
        "struct(length(host || path) AS size, verdict, host || path AS rule, path) AS rule",
    )
    scopes = "transform(labels, (label, place) -> array_join(slice(labels, place + 1, size(labels)), '.'))"
    # DNS names have at most 127 labels, so no rule can match more than that.
    labels = F.split(F.substring_index("host", ".", -127), r"\.").alias("labels")
    host_scopes = hosts.select("host", labels).select(
        "host", F.explode(F.expr(scopes)).alias("scope")
    )
    return (
        host_scopes.join(rules, "scope")
        .groupBy("host")
        .agg(F.collect_list("rule").alias("rules"))
    )
