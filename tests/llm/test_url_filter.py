import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import collect_sorted_by_id, create_df, read_parquet_rows
from trialsync.llm.jobs import URL_RULES, url_verdicts
from trialsync.llm.url_filter import ALLOW, BLOCK, Rule, host_posteriors, classify_urls

OUTCOME_SCHEMA = "url string, bad boolean"


def run_url_filter(spark, urls, outcomes=(), **options):
    pages_df = create_df(spark, enumerate(urls), "page_id long, url string")
    colliding_columns = ("host", "verdict", "bad_rate", "_key_hash")
    pages_df = pages_df.withColumns({name: F.lit("own") for name in colliding_columns})
    return collect_sorted_by_id(
        classify_urls(pages_df, create_df(spark, outcomes, OUTCOME_SCHEMA), **options),
        "page_id",
    )


def make_labelled_urls(host, bad, good):
    return [(f"https://{host}/", True)] * bad + [(f"https://{host}/", False)] * good


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "://net/fr/a://b\n": ("net", "/fr/a://b\n", "net/fr/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://É.net:80/es/": ("É.net:80", "/es/", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
        f"http://{'a.' * 50_000}org/": (f"{'a.' * 50_000}org", "/", None),
    }
    rows = run_url_filter(spark, cases, rules=URL_RULES)
    assert [(row["host"], row["path"], row["rule"]) for row in rows] == list(
        cases.values()
    )
    assert [row["page_id"] for row in rows if row["verdict"] != ALLOW] == [1, 4]


def test_reputation_propagates_down_domain_hierarchy(spark):
    # Synthetic hosts: one bad domain and several good ones under a two-label suffix.
    outcomes = [(None, True), ("no host", True), ("https://a.good0.co.uk/", None)]
    for subdomain in "abcd":
        outcomes += make_labelled_urls(f"{subdomain}.spam.co.uk", bad=19, good=1)
        for domain_no in range(6):
            outcomes += make_labelled_urls(
                f"{subdomain}.good{domain_no}.co.uk", bad=1, good=19
            )
    outcomes += make_labelled_urls("clean.spam.co.uk", 0, 60) + make_labelled_urls(
        "hacked.good0.co.uk", 60, 0
    )
    outcomes += make_labelled_urls("unlucky.good1.co.uk", 1, 0)
    expected = {
        "https://a.spam.co.uk/": BLOCK,
        "https://me@A.spam.co.uk.:8080/": BLOCK,
        "https://hacked.good0.co.uk/": BLOCK,
        "https://clean.spam.co.uk/": ALLOW,
        "https://unlucky.good1.co.uk/": ALLOW,
        "https://10.0.0.1/": ALLOW,
        "https://b.spam.co.uk/help": ALLOW,
        "https://a.good2.co.uk/tie": BLOCK,
    }
    rules = [
        Rule(ALLOW, "uk", "/help"),
        Rule(ALLOW, "uk", "/tie"),
        Rule(BLOCK, "uk", "/tie"),
    ]
    unseen_urls = [
        "https://new.spam.co.uk/",
        "https://new.good3.co.uk/",
        "https://new.good3.co.uk/",
    ]
    *rows, spam_row, good_row, duplicate_row = run_url_filter(
        spark, [*expected, *unseen_urls], outcomes, rules=rules
    )
    assert [row["verdict"] for row in rows] == list(expected.values())
    assert (
        spam_row["bad_rate"] > 0.5
        and good_row["bad_rate"] == duplicate_row["bad_rate"] < 0.1
    )


def test_prior_strength_and_lower_bound_match_beta_distribution(spark):
    rng = np.random.default_rng(0)
    bad_counts = rng.binomial(30, rng.beta(3, 9, size=400)).tolist()
    outcomes = [
        row
        for n, k in enumerate(bad_counts)
        for row in make_labelled_urls(f"h{n}.site.org", k, 30 - k)
    ]
    hosts_df = create_df(spark, [("h0.site.org",), ("new.site.org",)], "host string")
    seen, unseen = collect_sorted_by_id(
        host_posteriors(hosts_df, create_df(spark, outcomes, OUTCOME_SCHEMA)), "host"
    )
    assert unseen["strength"] == pytest.approx(12, rel=0.25)
    assert unseen["mean"] == pytest.approx(np.mean(bad_counts) / 30, abs=1e-3)
    posterior_mean = (unseen["strength"] * unseen["mean"] + bad_counts[0]) / (
        unseen["strength"] + 30
    )
    assert seen["mean"] == pytest.approx(posterior_mean, abs=1e-3)

    samples = rng.beta(
        *seen["strength"] * np.array([seen["mean"], 1 - seen["mean"]]), 100_000
    )
    (row,) = run_url_filter(spark, ["https://h0.site.org/"], outcomes)
    assert row["bad_rate_bound"] == pytest.approx(np.quantile(samples, 0.05), abs=0.015)


def estimate_prior_strength_reference(labels, depth):
    """Return Kleinman's prior strength estimate for one level of (suffix, domain, host)."""
    labels_by_parent = defaultdict(lambda: defaultdict(list))
    excess_variance = 0
    max_excess_variance = 0
    for host_parts, bad in labels:
        labels_by_parent[host_parts[:depth]][host_parts[depth]].append(bad)
    for siblings in (list(children.values()) for children in labels_by_parent.values()):
        n_pages, pooled_rate = sum(map(len, siblings)), np.mean(
            np.concatenate(siblings)
        )
        variance = pooled_rate * (1 - pooled_rate)
        dof = len(siblings) - 1
        excess_variance += (
            sum(len(group) * (np.mean(group) - pooled_rate) ** 2 for group in siblings)
            - variance * dof
        )
        max_excess_variance += variance * (
            n_pages - sum(len(group) ** 2 for group in siblings) / n_pages - dof
        )
    return (
        min(max(max_excess_variance / excess_variance - 1, 2), 1000)
        if excess_variance > 0
        else 1000
    )


def test_rates_and_verdicts_match_three_level_reference_model(spark):
    rng, labels, hosts = random.Random(0), [], {}
    for suffix, suffix_rate in (("org", 0.1), ("co.il", 0.35), ("net", 0.7)):
        for domain in "abcde":
            domain_rate = suffix_rate + rng.uniform(-0.25, 0.25)
            for subdomain in ("www", "m", "shop", "new"):
                host_rate, n_pages = domain_rate + rng.uniform(
                    -0.2, 0.2
                ), rng.randrange(40)
                hosts[f"{subdomain}.{domain}.{suffix}"] = host_parts = (
                    suffix,
                    domain,
                    subdomain,
                )
                labels += [
                    (host_parts, rng.random() < host_rate) for _ in range(n_pages)
                ]
    labels = [label for label in labels if label[0][2] != "new"]
    prior_strengths = [
        2,
        *(estimate_prior_strength_reference(labels, depth) for depth in range(3)),
    ]
    outcomes = [
        (f"https://{'.'.join(host_parts[::-1])}/", bad) for host_parts, bad in labels
    ]
    rows = run_url_filter(
        spark, [f"https://{host}/" for host in hosts], outcomes, suffixes=["co.il"]
    )
    for host_parts, row in zip(hosts.values(), rows, strict=True):
        mean, z = 0.5, 1.6448536
        for shared_depth, prior_strength in enumerate(prior_strengths):
            level_labels = [
                bad
                for other_parts, bad in labels
                if len(commonprefix([host_parts, other_parts])) == shared_depth
            ]
            weight = prior_strength + len(level_labels)
            mean = (prior_strength * mean + sum(level_labels)) / weight
        # Wilson lower bound: the smaller rate from which the mean is z standard errors away.
        lower_bound = min(
            np.roots([weight + z * z, -2 * weight * mean - z * z, weight * mean**2])
        )
        assert (row["bad_rate"], row["bad_rate_bound"]) == pytest.approx(
            (mean, lower_bound)
        )
        assert (row["verdict"], row["_key_hash"]) == (
            BLOCK if lower_bound > 0.5 else ALLOW,
            "own",
        )
    assert {row["verdict"] for row in rows} == {ALLOW, BLOCK}


def test_empty_input_returns_no_rows(spark):
    assert not run_url_filter(spark, [])


def test_job_classifies_all_pages_without_python_udfs(spark, corpus, capsys):
    result_df = url_verdicts(spark, str(corpus))
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
    rows = collect_sorted_by_id(result_df, "page_id")
    assert len(rows) == len(read_parquet_rows(corpus, "pages"))
    assert {row["verdict"] for row in rows} == {ALLOW, BLOCK}
    assert all(0 < row["bad_rate_bound"] < row["bad_rate"] < 1 for row in rows)
