import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import queries, urls
from pricelens.llm.urls import (
    UrlPolicy,
    beta_lower_bound,
    compute_host_reputations,
    classify_urls,
    extract_main_text,
)
from tests.builders import collect_multiset, collect_by_key
from tests.llm.corpus import with_conflicting_columns

OUTCOMES_SCHEMA = "url string, bad boolean"

# Synthetic URLs mapped to their expected host, path, rule and verdict.
URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?x=/b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?to=http://net/es/": ("example.com", "", None, "allow"),
    "x://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", "block"),
    "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def labelled(host, n_bad, n_good):
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def test_longest_matching_rule_takes_precedence(table):
    pages = with_conflicting_columns(
        table("url string", zip([*URL_RULE_CASES, *URL_RULE_CASES]))
    )
    classified = classify_urls(
        pages,
        table(OUTCOMES_SCHEMA, [("http://example.org/", None)]),
        queries.URL_POLICY,
    )
    expected = {
        (url, *fields, None, "mine"): 2 for url, fields in URL_RULE_CASES.items()
    }
    assert (
        collect_multiset(
            classified, "url", "host", "path", "rule", "verdict", "bad_share", "key"
        )
        == expected
    )


def test_large_rule_set_matches_brute_force(spark, table, as_if_large):
    rng = random.Random(0)

    def random_address(n_labels, path_length):
        return ".".join(f"h{rng.randrange(12)}" for _ in range(n_labels)), "".join(
            rng.choices("/ab𝒜", k=path_length)
        )

    verdicts = rng.choices(["allow", "block"], k=100_000)
    rules = [
        (verdict, *random_address(rng.randint(3, 4), rng.randint(1, 6)))
        for verdict in verdicts
    ]
    addresses = {
        random_address(rng.randint(2, 5), rng.randint(0, 7)) for _ in range(60)
    }
    expected = {}
    for host, path in addresses:
        matching_rules = (
            rule
            for rule in rules
            if path.startswith(rule[2]) and f".{host}".endswith(f".{rule[1]}")
        )
        ranked = (
            (len(host_suffix + path_prefix), len(host_suffix), verdict)
            for verdict, host_suffix, path_prefix in matching_rules
        )
        expected[f"x://{host}/{path}"] = max(ranked, default=(0, 0, "allow"))[2]
    policy = UrlPolicy(
        table(
            urls.RULES_SCHEMA,
            [(verdict, host, f"/{path}") for verdict, host, path in rules],
        )
    )
    classified = classify_urls(
        table("url string", zip(expected)), table(OUTCOMES_SCHEMA), policy
    )
    assert (
        collect_by_key(classified, "url", "verdict") == expected
        and 10 < list(expected.values()).count("block") < 50
    )


def test_host_reputations_match_hierarchical_reference(table, monkeypatch):
    monkeypatch.setattr(urls, "_prior_strength", lambda _: 5.0)
    # Synthetic hosts mapped to their suffix, domain, bad page count and good page count.
    hosts = {
        "www.a.com.ar": ("com.ar", "a.com.ar", 90, 2),
        "m.a.com.ar": ("com.ar", "a.com.ar", 1, 1),
        "b.com.ar": ("com.ar", "b.com.ar", 0, 7),
        "x.town.k12.us": ("town.k12.us", "x.town.k12.us", 3, 0),
        "y.town.k12.us": ("town.k12.us", "y.town.k12.us", 0, 4),
        "www.site.us": ("us", "site.us", 2, 9),
    }

    def pooled_counts(level, name):
        host_counts = [
            np.array([n_bad, n_bad + n_good])
            for h, (*ancestors, n_bad, n_good) in hosts.items()
            if ["", *ancestors, h][level] == name
        ]
        return sum(counts * 50 / (49 + counts[1]) for counts in host_counts)

    expected = {}
    for host, (suffix, domain, n_bad, n_good) in hosts.items():
        posterior = pooled_counts(0, "") + [1, 2]
        for level, name in enumerate([suffix, domain, host], 1):
            prior_counts = posterior - pooled_counts(level, name)
            posterior = prior_counts / (prior_counts[1] / 5 + 1) + (
                pooled_counts(level, name) if level < 3 else [n_bad, n_bad + n_good]
            )
        expected[host] = posterior[0] / posterior[1]
    outcomes = table(
        OUTCOMES_SCHEMA,
        [
            row
            for host, (*_, n_bad, n_good) in hosts.items()
            for row in labelled(host, n_bad, n_good)
        ],
    )
    reputations = compute_host_reputations(
        outcomes,
        UrlPolicy(suffixes=table("suffix string", [("k12.us",), ("town.k12.us",)])),
    )
    assert collect_by_key(reputations, "host", "bad_share") == pytest.approx(expected)


def test_small_samples_are_shrunk_and_unseen_hosts_inherit_reputation(
    table, as_if_large
):
    outcomes = [row for i in range(8) for row in labelled(f"h{i}.spam.co.uk", 19, 1)]
    outcomes += [
        row for i in range(40) for row in labelled(f"h{i}.site{i % 8}.co.uk", 1, 19)
    ]
    outcomes += labelled("unlucky.site0.co.uk", 1, 0) + labelled(
        "hacked.site1.co.uk", 300, 10
    )
    expected = {
        "h0.spam.co.uk": "block",
        "user@new.spam.co.uk:8080": "block",
        "hacked.site1.co.uk": "block",
        "unlucky.site0.co.uk": "allow",
        "h1.site1.co.uk": "allow",
        "other.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    classified = classify_urls(
        table("url string", [(f"http://{host}/",) for host in expected]),
        table(OUTCOMES_SCHEMA, outcomes),
    )
    assert collect_by_key(classified, "host", "verdict") == expected


def test_shrinkage_estimates_have_lower_error_than_raw_rates(table):
    rng = np.random.default_rng(0)
    domains = enumerate(rng.beta(2, 4, 30))
    rate_by_host = {
        f"h{i}.d{d}.example": rng.beta(40 * mean, 40 * (1 - mean))
        for d, mean in domains
        for i in range(15)
    }
    bad_counts = {host: rng.binomial(6, rate) for host, rate in rate_by_host.items()}
    reputations = compute_host_reputations(
        table(
            OUTCOMES_SCHEMA,
            [row for h, n in bad_counts.items() for row in labelled(h, n, 6 - n)],
        )
    ).toPandas()
    true_rates = reputations.host.map(rate_by_host)
    assert ((reputations.bad_share - true_rates) ** 2).mean() < (
        (reputations.bad / reputations.pages - true_rates) ** 2
    ).mean() / 3
    assert 0.9 <= (reputations.bad_share_bound <= true_rates).mean() < 1


def test_lower_bound_approximates_beta_quantile(table):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.5, 2.0, 30.0, 900.0)
        for beta in (0.5, 3.0, 200.0)
    ]
    bounds = table("a double, b double", shapes).select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for alpha, beta, bound in bounds.collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(alpha, beta, 100_000), 0.05),
            abs=0.01,
        )


def test_extract_main_text_strips_markup_and_boilerplate(table):
    html = '<head><script>t="</p>"</script></head><header>a</header><NAV>menu</NAV><p>b&amp;c<!-- <p>x --></p><style>p'
    assert table("html string", [(html,)]).select(
        extract_main_text(F.col("html"))
    ).first()[0].split() == ["a", "b", "c"]


def test_url_verdicts_returns_one_row_per_page(spark, tiny_data_dir):
    verdicts = queries.url_verdicts(spark, tiny_data_dir).toPandas()
    pages = queries.read_corpus_table(spark, tiny_data_dir, "pages")
    assert verdicts.page_id.is_unique and len(verdicts) == pages.count()
    assert (
        set(verdicts.verdict) == {"allow", "block"}
        and (verdicts.bad_share_bound < verdicts.bad_share).all()
    )
