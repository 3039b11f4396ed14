import random
import re
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadflow.llm import queries, url_filter
from tests.llm.support import (
    PAGES_SCHEMA,
    write_data_dir,
    sort_rows,
    generate_text,
    stored,
    table,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.overlap

OUTCOMES_SCHEMA = pa.schema({"url": pa.string(), "bad": pa.bool_()})
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/x?a#b",
    "http://notexample.com/en/",
    "http://a.www.example.com/EN/",
    "http://x.net/es",
    "http://x.net?u=http://y.net/es/",
    "http://user@x.net:80/fr/",
    "http://É.net/fr/\nmore",
    "http://[::1]:80/",
    "http://" + "a." * 50_000 + "net/es/",
]


def expected(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_match = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        best_match and best_match.host + best_match.path,
        best_match and best_match.verdict,
    )


def make_labelled_urls(host, n_bad, n_good):
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def test_url_rules_match_reference_implementation(spark, sample_dir, tmp_path):
    edge_cases = [
        *enumerate(EDGE_CASE_URLS, 5000),
        (None, "http://x.net/fr/"),
        (None, "http://x.net/fr/", "<script" * 20_000),
    ]
    rows = stored(sample_dir, "pages", *PAGES_SCHEMA.names) + edge_cases
    result = queries.url_verdicts(
        spark, write_data_dir(table(spark, PAGES_SCHEMA, rows), tmp_path, "pages")
    ).collect()
    assert sort_rows((*r[:4], r.rule and r.verdict) for r in result) == sort_rows(
        expected(*r[:2]) for r in rows
    )
    assert {row.verdict for row in result} == {"allow", "block"}


def test_hosts_with_few_labels_fall_back_to_domain_prior(spark):
    outcomes = [
        row
        for d in range(20)
        for h in range(3)
        for row in make_labelled_urls(f"h{h}.d{d}.co.uk", h, 30)
    ]
    outcomes += [
        row for h in range(6) for row in make_labelled_urls(f"h{h}.junk.co.uk", 29, 1)
    ]
    outcomes += (
        make_labelled_urls("unlucky.d0.co.uk", 1, 0)
        + make_labelled_urls("rogue.d1.co.uk", 60, 0)
        + [(None, None)]
    )
    expected_verdicts = {
        "h0.d0.co.uk": "allow",
        "unlucky.d0.co.uk": "allow",
        "rogue.d1.co.uk": "block",
        "h0.junk.co.uk": "block",
        "unseen.junk.co.uk:8080": "block",
        "unseen.elsewhere.test": "allow",
    }
    pages = table(
        spark, PAGES_SCHEMA, [(0, f"https://{host}/") for host in expected_verdicts]
    )
    classified_df = url_filter.classify_urls(
        pages, table(spark, OUTCOMES_SCHEMA, outcomes)
    )
    assert (
        dict(collect_sorted_tuples(classified_df, "host", "verdict"))
        == expected_verdicts
    )


def test_shrinkage_reduces_mse_and_lower_bound_holds(spark):
    rng = random.Random(0)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain in range(60):
        mean = rng.betavariate(3, 5)
        for host in (f"h{i}.d{domain}.org" for i in range(10)):
            true_rates[host], n = rng.betavariate(
                20 * mean, 20 * (1 - mean)
            ), rng.randrange(2, 20)
            n_bad = sum(rng.random() < true_rates[host] for _ in range(n))
            raw_rates[host] = n_bad / n
            outcomes += make_labelled_urls(host, n_bad, n - n_bad)
    hosts = url_filter.compute_host_reputation(
        table(spark, OUTCOMES_SCHEMA, outcomes)
    ).collect()
    raw_mse = fmean((raw_rates[host] - rate) ** 2 for host, rate in true_rates.items())
    assert (
        fmean((row.bad_share - true_rates[row.host]) ** 2 for row in hosts)
        < 0.4 * raw_mse
    )
    assert fmean(row.lower_bound <= true_rates[row.host] for row in hosts) > 0.92


@pytest.mark.parametrize("confidence", [0.9, 0.95])
def test_lower_bound_matches_quantile_of_skewed_posteriors(spark, confidence):
    shapes_df = spark.createDataFrame(
        product([0.01, 0.5, 1.0, 4.0, 30.0, 1e9], [0.4, 1.0, 3.0, 30.0, 1e9]),
        ["a", "b"],
    )
    bounds_df = shapes_df.withColumn(
        "bound", url_filter.beta_lower_bound(F.col("a"), F.col("b"), confidence)
    )
    for alpha, beta, bound in bounds_df.collect():
        samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
        assert bound == pytest.approx(np.quantile(samples, 1 - confidence), abs=0.025)


def test_pages_are_labelled_by_their_visible_text(spark):
    hidden_html = f"<head><title>{'# ' * 99}</title></head><script>{'| ' * 99}</script><!-- {'$ ' * 99} -->"
    rows = [
        (1, "good", f"{hidden_html}<p>{generate_text(0, 40)}</p>"),
        (2, "junk", "<p>buy now</p>" * 40),
        (3, "lost"),
    ]
    outcomes = url_filter.label_pages(table(spark, PAGES_SCHEMA, rows))
    assert collect_sorted_tuples(outcomes, "url", "bad") == [
        ("good", False),
        ("junk", True),
        ("lost", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert url_filter.classify_urls(
        table(spark, PAGES_SCHEMA, []), table(spark, OUTCOMES_SCHEMA, [])
    ).isEmpty()
