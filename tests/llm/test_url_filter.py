"""Test URL rules against a brute-force reference and host reputation against known rates, using synthetic data."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallygrid.llm import urls
from tallygrid.llm.reputation import beta_quantiles, fit_reputation
from tallygrid.llm.url_filter import RULES_SCHEMA, UrlFilter
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_NAMES, with_clashing_columns
from tests.support import make_df, collect_sorted

PAGE_SCHEMA = "page_id bigint, url string"


def reputation_of(spark, counts: dict[str, tuple[int, int]]):
    """Fit a reputation model from ``(bad, good)`` page counts per host."""
    rows = [
        (f"https://{host}/", i < bad)
        for host, (bad, good) in counts.items()
        for i in range(bad + good)
    ]
    return fit_reputation(
        make_df(
            spark,
            [*rows, ("https://unlabelled.example/", None)],
            "url string, bad boolean",
        )
    )


def rate_hosts(spark, reputation, hosts) -> dict:
    return {
        row.host: row
        for row in reputation.rate(make_df(spark, zip(hosts), "host string")).collect()
    }


def test_longest_matching_rule_takes_precedence(unbroadcast):
    rng = random.Random(0)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "É"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "".join(rng.choices(["/", "/x", "/X", "y"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(80)
    ]
    rules += [("allow", "tie.example", "/"), ("block", "tie.example", "/")]
    suffixes = rng.choices(["", "?/x", "#://b"], k=600)
    random_urls = [
        f"http://{random_host().replace('a', rng.choice('aA'))}{random_path()}{suffix}"
        for suffix in suffixes
    ]
    edge_case_urls = [
        None,
        "",
        "a.b/x",
        "://",
        "x?y://a/x",
        "http://u@a:80/x",
        "http://a\n/x\n",
        "http://tie.example/",
    ]
    pages = [
        *enumerate(
            [*random_urls, *edge_case_urls, f"http://{'a.' * 200_000}b/{'x' * 500_000}"]
        ),
        (None, random_urls[0]),
        (0, random_urls[0]),
    ]
    url_filter = UrlFilter(
        make_df(unbroadcast, [*rules, ("block", None, None)], RULES_SCHEMA),
        reputation_of(unbroadcast, {}),
    )
    result_df = url_filter.judge(
        make_df(unbroadcast, pages, PAGE_SCHEMA).withColumn("host", F.lit("clash"))
    )
    expected = [
        (page_id, *brute_force.apply_url_rules(url, rules)) for page_id, url in pages
    ]
    assert sorted(map(repr, (row[:5] for row in collect_sorted(result_df)))) == sorted(
        repr((*row[:4], row[4] or "allow")) for row in expected
    )
    assert {row[4] for row in expected} == {"allow", "block", None}


def test_blocking_requires_sufficient_evidence_and_rules_override_reputation(spark):
    counts = {
        f"{host}.site{site}.example": (site % 3, 30)
        for site in range(20)
        for host in ("www", "blog", "shop")
    }
    counts |= {f"{n}.spam.example": (19, 1) for n in range(8)}
    counts |= {"once.site1.example": (1, 0), "hacked.site2.example": (9000, 1000)}
    hosts = [
        "once.site1",
        "www.site2",
        "new.site2",
        "unheard",
        "1.spam",
        "hacked.site2",
        "new.spam",
        "2.spam",
    ]
    pages_df = with_clashing_columns(
        make_df(
            spark,
            enumerate(f"http://{host}.example:80/" for host in hosts),
            PAGE_SCHEMA,
        )
    )
    url_filter = UrlFilter(
        make_df(spark, [("allow", "1.SPAM.example:80", None)], RULES_SCHEMA),
        reputation_of(spark, counts),
    )
    assert collect_sorted(url_filter.drop_blocked(pages_df).drop("url")) == [
        (n, *CLASHING_NAMES) for n in range(5)
    ]
    assert url_filter.judge(pages_df.limit(0)).isEmpty()
    with pytest.raises(ValueError, match="neither allow nor block"):
        UrlFilter(
            make_df(spark, [("deny", "example", "/")], RULES_SCHEMA),
            url_filter.reputation,
        ).judge(pages_df)


def test_shrinkage_recovers_simulated_rates_better_than_raw_proportions(unbroadcast):
    rng = np.random.default_rng(0)
    true_rates = {}
    counts = {}

    def sample_rate(mean: float, concentration: float) -> float:
        return float(
            np.clip(
                rng.beta(mean * concentration, (1 - mean) * concentration),
                1e-3,
                1 - 1e-3,
            )
        )

    for suffix in range(12):
        suffix_rate = sample_rate(0.35, 40)
        for domain in range(30):
            domain_rate = sample_rate(suffix_rate, 5)
            for subdomain in range(6):
                host, n_pages = f"h{subdomain}.d{domain}.s{suffix}x", int(
                    rng.choice([0, 1, 3, 10, 60])
                )
                true_rates[host] = sample_rate(domain_rate, 20)
                n_bad = int(rng.binomial(n_pages, true_rates[host]))
                counts[host] = (n_bad, n_pages - n_bad)
    reputation = reputation_of(unbroadcast, counts)
    assert [
        reputation.concentration[level] for level in ("machine", "domain")
    ] == pytest.approx([20, 5], rel=0.3)

    estimates = rate_hosts(unbroadcast, reputation, true_rates)
    seen = [host for host in true_rates if sum(counts[host])]
    assert all(estimates[host].n_labelled == sum(counts[host]) for host in true_rates)
    shrinkage_mse = np.mean(
        [(estimates[host].bad_rate - true_rates[host]) ** 2 for host in seen]
    )
    assert shrinkage_mse < 0.25 * np.mean(
        [(counts[host][0] / sum(counts[host]) - true_rates[host]) ** 2 for host in seen]
    )
    unseen = true_rates.keys() - seen
    assert np.mean(
        [(estimates[host].bad_rate - true_rates[host]) ** 2 for host in unseen]
    ) < 0.5 * np.var([*true_rates.values()])
    assert (
        0.93
        < np.mean(
            [true_rates[host] >= estimates[host].lower_bound for host in true_rates]
        )
        < 0.98
    )


@pytest.mark.parametrize("share", [0.05, 0.5])
def test_beta_quantiles_match_closed_form_and_empirical_quantiles(share):
    shape_params = np.array([1e-9, 0.01, 0.2, 1, 3, 40, 1e9])
    ones = np.ones(7)
    assert beta_quantiles(shape_params, ones, share) == pytest.approx(
        share ** (1 / shape_params), abs=0.005
    )
    assert beta_quantiles(ones, shape_params, share) == pytest.approx(
        1 - (1 - share) ** (1 / shape_params), abs=0.005
    )
    a, b = (grid.ravel() for grid in np.meshgrid(shape_params[2:], shape_params[2:]))
    empirical_quantiles = np.quantile(
        np.random.default_rng(0).beta(a, b, (300_000, len(a))), share, axis=0
    )
    assert beta_quantiles(a, b, share) == pytest.approx(empirical_quantiles, abs=0.005)


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "me@shop.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "www.someone.github.io": ("someone.github.io", "github.io"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "[2001:db8::1]:80": ("[2001:db8::1]", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    hostname = urls.extract_hostname(F.col("host"))
    domain_and_suffix = F.struct(
        urls.extract_registered_domain(hostname, urls.extract_public_suffix(hostname)),
        urls.extract_public_suffix(hostname),
    )
    assert (
        dict(
            make_df(spark, zip(expected), "host string")
            .select("host", domain_and_suffix)
            .collect()
        )
        == expected
    )


def test_suffix_list_supports_wildcards_exceptions_and_idns(spark, tmp_path):
    rules = [
        "// a comment",
        "",
        "zz",
        "*.city.zz",
        "!hall.city.zz remark",
        "*.yy",
        "!www.yy",
        "bücher.zz",
    ]
    (tmp_path / "list").write_text("\n".join(rules), "utf-8")
    expected = {
        "a.shop.zz": "shop.zz",
        "city.zz": "city.zz",
        "a.shop.ward.city.zz": "shop.ward.city.zz",
        "a.hall.city.zz": "hall.city.zz",
        "a.shop.any.yy": "shop.any.yy",
        "a.www.yy": "www.yy",
        "a.shop.bücher.zz": "shop.bücher.zz",
        "a.shop.xn--bcher-kva.zz": "shop.xn--bcher-kva.zz",
    }
    domain = urls.extract_registered_domain(
        F.col("host"),
        urls.extract_public_suffix(
            F.col("host"), urls.read_suffix_list(tmp_path / "list")
        ),
    )
    assert (
        dict(
            make_df(spark, zip(expected), "host string")
            .select("host", domain)
            .collect()
        )
        == expected
    )
