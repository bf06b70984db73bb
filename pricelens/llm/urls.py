"""URL filtering using explicit allow and block rules, with host reputation as a fallback."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import text_or_default
from pricelens.llm.arrays import sigmoid
from pricelens.llm.frames import unique_column_name
from pricelens.operators.joins import lookup_evenly, with_group_values
from pricelens.sources.tables import create_small_table
from pricelens.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Second-level labels that form a public suffix with a two-letter country code, as in co.uk or com.ar.
COUNTRY_REGISTRIES = "ac ad biz co com edu go gob gouv gov govt info ltd mil ne net nom or org plc sch web".split()
# Shared hosting domains where anyone can register a subdomain.
HOSTED_SUFFIXES = (
    "blogspot.com github.io gitlab.io herokuapp.com netlify.app pages.dev vercel.app web.app wixsite.com wordpress.com"
).split()
RULES_SCHEMA = "verdict string, host string, path string"

# Minimum and maximum prior strength, as a pseudo-count of pages.
_PRIOR_PAGES = 2.0, 1000.0
# Cap on the effective page count a host contributes to its domain and suffix, so one large host can't dominate.
_HOST_PAGES = 50
_LOG_ODDS_STEPS = np.sinh(np.linspace(-12, 12, 257))


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlPolicy:
    """URL filter settings. A host is blocked if its bad-page rate exceeds ``max_bad_share`` at the given confidence.

    ``rules`` may be a DataFrame of any size with the fields of ``UrlRule`` as columns. ``suffixes`` may be a DataFrame
    with a ``suffix`` column, such as the plain entries of the Public Suffix List. Every top-level domain also counts as
    a suffix, as does any of the ``COUNTRY_REGISTRIES`` followed by a country code.
    """

    rules: Sequence[UrlRule] | DataFrame = ()
    max_bad_share: float = 0.5
    confidence: float = 0.95
    suffixes: Sequence[str] | DataFrame = tuple(HOSTED_SUFFIXES)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    raw_host = F.regexp_extract(text_or_default(url), "://([^/?#]*)", 1)
    return F.translate(raw_host, ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``, or an empty string."""
    return F.regexp_extract(text_or_default(url), "://[^/?#]*+([^?#]*)", 1)


def extract_main_text(html: Column) -> Column:
    """Extract a page's approximate visible text, excluding its head, scripts, navigation and footer."""
    boilerplate_pattern = (
        r"(?is)<(head|script|style|nav|footer)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)"
    )
    return F.regexp_replace(
        F.regexp_replace(html, boilerplate_pattern, " "), r"<[^<>]*>|&#?\w+;", " "
    )


def classify_urls(
    pages: DataFrame, page_labels: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound`` for each ``url``.

    ``page_labels`` has ``url`` and ``bad`` columns; every row with a non-null ``bad`` is counted. The longest matching
    rule takes precedence, with ties going to the longer host and then to block rules. If no rule matches, the host is
    blocked when the posterior lower bound of its bad-page rate exceeds the threshold. Unlabelled hosts inherit from
    their domain or suffix. Null URLs and URLs without ``://`` get an empty host, which is classified like any other.
    If there are no labels, both share columns are null and only rules can block. Duplicate rows get the same verdict,
    empty input returns no rows, and URLs are never truncated.
    """
    url, (reputation_col, rule_col, key_col) = F.col("url"), (
        unique_column_name(pages, stem) for stem in ("reputation", "fitting", "key")
    )
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    labelled = page_labels.select("url", F.col("bad").cast("boolean"))
    reputations = materialize(
        compute_host_reputations(labelled.union(unlabelled), policy)
    )
    url_parts = extract_host(url).alias("host"), path_of(url).alias("path")
    matched_rules = _match_longest_rules(
        pages.select(*url_parts), reputations, policy.rules
    )
    enriched_pages = with_group_values(
        pages.withColumn(key_col, F.struct(*url_parts)),
        matched_rules.toDF(key_col, rule_col),
        [key_col],
    )
    reputations = reputations.select(
        F.col("host").alias(key_col),
        F.struct("bad_share", "bad_share_bound").alias(reputation_col),
    )
    enriched_pages = with_group_values(
        enriched_pages.withColumn(key_col, extract_host(url)), reputations, [key_col]
    )
    reputation_verdict = F.when(
        F.col(reputation_col)["bad_share_bound"] > policy.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    verdict_exprs = {
        "rule": F.col(rule_col)["name"],
        "verdict": F.coalesce(F.col(rule_col)["verdict"], reputation_verdict),
    }
    share_exprs = {
        name: F.col(reputation_col)[name] for name in ("bad_share", "bad_share_bound")
    }
    parsed_pages = enriched_pages.withColumns(
        {"host": F.col(key_col), "path": path_of(url)}
    )
    return parsed_pages.withColumns(verdict_exprs | share_exprs).drop(
        key_col, reputation_col, rule_col
    )


def _join_host_suffixes(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join materialized ``hosts`` to the ``suffixes`` whose ``ending`` equals the host ``name`` or a parent domain."""
    suffixes = materialize(suffixes)
    hostname = F.col("name")
    max_depth = suffixes.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
    depth = F.explode(
        F.sequence(
            F.lit(1), F.least(F.size(F.split(hostname, r"\.")), F.lit(max_depth))
        )
    )
    candidates = hosts.withColumn("labels", depth).withColumn(
        "ending", F.expr("substring_index(name, '.', -labels)")
    )
    return lookup_evenly(candidates, suffixes, ["ending"], candidates, "inner")


def _match_longest_rules(
    urls: DataFrame, hosts: DataFrame, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Return the name and verdict of the longest matching rule for each distinct ``host`` and ``path`` with a match.

    Each path is looked up once per distinct prefix length in its host's rules, regardless of the number of rules.
    """
    if not isinstance(rules, DataFrame):
        rules = create_small_table(hosts.sparkSession, RULES_SCHEMA, rules)
    rules = rules.select(
        "verdict", F.col("host").alias("ending"), F.col("path").alias("start")
    ).dropna()
    prefix_lengths = rules.select(
        "ending", F.length("start").alias("length")
    ).distinct()
    by_host = _join_host_suffixes(
        hosts.selectExpr("host AS name"), prefix_lengths
    ).groupBy(F.col("name").alias("host"))
    host_probes = materialize(
        by_host.agg(F.collect_list(F.struct("ending", "length")).alias("tries"))
    )
    candidates = with_group_values(urls, host_probes, ["host"]).select(
        "host", "path", F.inline("tries")
    )
    candidates = materialize(candidates.withColumn("start", F.left("path", "length")))
    rule_name = F.concat("ending", "start")
    rule = F.struct(
        F.length(rule_name).alias("size"),
        F.length("ending").alias("host_size"),
        "verdict",
        rule_name.alias("name"),
    )
    matches = lookup_evenly(candidates, rules, ["ending", "start"], candidates, "inner")
    return materialize(matches.groupBy(F.struct("host", "path")).agg(F.max(rule)))


def compute_host_reputations(
    page_labels: DataFrame, policy: UrlPolicy = UrlPolicy()
) -> DataFrame:
    """Compute each host's labelled and bad page counts, and the posterior mean and lower bound of its bad-page rate.

    The model uses hierarchical beta priors: a suffix's prior is centered on the global rate, a registered domain's on
    its suffix's rate, and a host's on its domain's rate. Each prior excludes the child's own pages to avoid double
    counting, and its strength is estimated per level from the dispersion among children.
    """
    by_host = page_labels.groupBy(extract_host(F.col("url")).alias("host"))
    hosts = by_host.agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
    hosts = materialize(
        _with_domain_and_suffix(materialize(hosts), policy).withColumn("web", F.lit(""))
    )
    weight = _HOST_PAGES / (_HOST_PAGES + F.col("pages") - 1)

    def aggregate_counts(*key_cols: str) -> DataFrame:
        """Aggregate each node's page counts and the weighted ``passed_*`` counts it contributes to its parent."""
        weighted_counts = {
            f"passed_{name}": F.sum(weight * F.col(name)) for name in ("pages", "bad")
        }
        node_counts = {
            name: (
                F.sum(name) if "host" in key_cols else weighted_counts[f"passed_{name}"]
            )
            for name in ("pages", "bad")
        }
        return hosts.groupBy(*key_cols).agg(
            *(
                total.alias(name)
                for name, total in (node_counts | weighted_counts).items()
            )
        )

    nodes = aggregate_counts("web").withColumns(
        {"alpha": F.col("bad") + 1.0, "mass": F.col("pages") + 2.0}
    )
    for parent, child in (("web", "suffix"), ("suffix", "domain"), ("domain", "host")):
        children = lookup_evenly(
            aggregate_counts(parent, child),
            nodes.select(parent, "alpha", "mass"),
            [parent],
            hosts,
        )
        leave_one_out_mass = F.col("mass") - F.col("passed_pages")
        children = materialize(
            children.withColumn(
                "expected", (F.col("alpha") - F.col("passed_bad")) / leave_one_out_mass
            )
        )
        # Prior strength is bounded by both the dispersion among children and the parent's effective sample size.
        strength = 1 / (1 / _prior_strength(children) + 1 / leave_one_out_mass)
        posterior = {
            "alpha": strength * F.col("expected") + F.col("bad"),
            "mass": strength + F.col("pages"),
        }
        nodes = children.withColumns(posterior)

    has_labels = F.lit(not hosts.filter("pages > 0").isEmpty())
    lower_bound = beta_lower_bound(
        F.col("alpha"), F.col("mass") - F.col("alpha"), policy.confidence
    )
    share_exprs = {
        "bad_share": F.col("alpha") / F.col("mass"),
        "bad_share_bound": lower_bound,
    }
    share_cols = (
        F.when(has_labels, share).alias(name) for name, share in share_exprs.items()
    )
    return nodes.select("host", "pages", "bad", *share_cols)


def _with_domain_and_suffix(hosts: DataFrame, policy: UrlPolicy) -> DataFrame:
    """Add the registered ``domain`` and ``suffix``, ignoring userinfo, port and trailing dot. An IP is its own domain."""
    suffixes = policy.suffixes
    hostname = F.col("name")
    if not isinstance(suffixes, DataFrame):
        suffixes = create_small_table(
            hosts.sparkSession, "suffix string", zip(suffixes)
        )
    normalized_hosts = hosts.withColumn(
        "name", F.regexp_replace("host", r"^.*@|\.?(:\d*)?\z", "")
    )
    suffix_matches = _join_host_suffixes(
        normalized_hosts, suffixes.selectExpr("suffix AS ending")
    )
    suffix_matches = suffix_matches.groupBy("host").agg(F.max("labels").alias("labels"))
    default_depth = F.when(
        hostname.rlike(rf"(\A|\.)({'|'.join(COUNTRY_REGISTRIES)})\.[a-z]{{2}}\z"), 2
    ).otherwise(1)
    hosts_with_depth = normalized_hosts.join(suffix_matches, "host", "left").withColumn(
        "labels", F.greatest("labels", default_depth)
    )
    is_ip_address = hostname.rlike(r"^([\d.]*\z|\[)")
    domain = F.when(is_ip_address, hostname).otherwise(
        F.expr("substring_index(name, '.', -labels - 1)")
    )
    suffix = F.when(is_ip_address, "").otherwise(
        F.expr("substring_index(name, '.', -labels)")
    )
    return hosts_with_depth.select(
        *hosts.columns, domain.alias("domain"), suffix.alias("suffix")
    )


def _prior_strength(children: DataFrame) -> float:
    """Estimate the prior strength as a pseudo-count of pages, using the beta-binomial method of moments."""
    pages = F.col("pages")
    expected = F.col("expected")
    dispersion = (F.col("bad") - pages * expected) ** 2 / (
        pages * expected * (1 - expected)
    )
    correlation = F.try_divide(
        F.sum((dispersion - 1) / pages), F.sum((pages - 1) / pages)
    )
    rho = children.filter("pages > 1").agg(correlation).first()[0]
    min_strength, max_strength = _PRIOR_PAGES
    return (
        min_strength
        if rho is None
        else max(1 / max(rho, 1 / (max_strength + 1)) - 1, min_strength)
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the ``1 - confidence`` beta quantile by integrating over a log-odds grid that widens in the tails."""

    @F.arrow_udf("double")
    def quantile(alphas: pa.Array, betas: pa.Array) -> pa.Array:
        a, b = (
            np.maximum(shape.to_numpy(), 1e-9)[:, None] for shape in (alphas, betas)
        )
        edges = np.log(a / b) + np.minimum(np.sqrt(1 / a + 1 / b), 1) * _LOG_ODDS_STEPS
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        widths = np.diff(edges)
        log_density = a * midpoints - (a + b) * np.logaddexp(0, midpoints)
        masses = (
            widths * np.exp(log_density - log_density.max(axis=1, keepdims=True))
            + 1e-200
        )
        remaining_mass = (1 - confidence) * masses.sum(axis=1, keepdims=True) - (
            masses.cumsum(axis=1) - masses
        )
        return pa.array(
            sigmoid(
                edges[:, 0]
                + (widths * np.clip(remaining_mass / masses, 0, 1)).sum(axis=1)
            )
        )

    return quantile(alpha, beta)
