"""URL filtering by host reputation, with manual override rules.

Most hosts have too few labeled pages for a reliable estimate, so each host's bad-page rate gets a beta
prior from its registered domain, each domain's from its public suffix, and each suffix's from the whole
crawl. The prior strength at each level is estimated from the variance between its members. A host is blocked
only when the lower bound of its posterior exceeds the threshold.

IDs may be null or duplicated, URLs and pages are never truncated, extra columns are ignored regardless of
name, and empty input produces empty output.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm import quality
from roadflow.llm.columns import ascii_lower, null_to_empty
from roadflow.llm.staging import stage
from roadflow.operators.common import salted_join

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the Public Suffix List for full coverage.
COMMON_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# Bounds on prior strength, as a pseudocount of pages.
_WEAKEST, _STRONGEST = 2.0, 1000.0
# Minimum gamma shape parameter; below this, the cube-root normal approximation breaks down.
_FEWEST_PAGES = 0.2
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_HIDDEN_HTML_PATTERN = (
    r"<(?is:(script|style|head|nav)\b.*?(?:</\1\s*+>|\z)|!--.*?(?:-->|\z))"
)
_LINE_TAG_PATTERN = r"</?(?i:br|div|h[1-6]|li|p|tr)\b[^<>]*+>"
_MARKUP_PATTERN = r"[<&](?:(?<=<)[^<>]*+>|(?<=&)#?\w++;)"


class UrlRule(NamedTuple):
    """A fixed ``verdict`` for paths with the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def label_pages(
    pages: DataFrame, policy: quality.QualityPolicy = quality.STANDARD
) -> DataFrame:
    """Label each ``url`` as ``bad`` when the visible text of its ``html`` fails a quality policy.

    Pages with null ``html`` were not fetched and get a null label.
    """
    lines = F.regexp_replace(
        F.regexp_replace("html", _HIDDEN_HTML_PATTERN, " "), _LINE_TAG_PATTERN, "\n"
    )
    text = F.regexp_replace(lines, _MARKUP_PATTERN, " ")
    page = F.struct("url", F.col("html").isNotNull().alias("fetched"))
    ledger_df = quality.ledger(
        pages.select(page.alias("page"), text.alias("text")), key="page"
    )
    return ledger_df.select(
        "page.url", F.when(F.col("page.fetched"), ~policy.accepts()).alias("bad")
    )


def compute_host_reputation(
    page_labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Compute the posterior mean ``bad_share`` and its ``lower_bound`` for each ``host`` in ``page_labels``.

    ``page_labels`` has ``url`` and ``bad`` columns. Each row with a non-null ``bad`` is one observation, and
    unlabeled hosts fall back to their prior. Priors are leave-one-out estimates from the parent level, to avoid
    double-counting pages. The true rate exceeds the bound with the given ``confidence``.
    """
    hosts = stage(
        page_labels.groupBy(extract_host("url").alias("host"))
        .agg(F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad"))
        .select("*", *_extract_domain_and_suffix(F.col("host"), suffixes))
    )
    count_aggs = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    domains = stage(hosts.groupBy("domain", "suffix").agg(*count_aggs))
    n_labelled, n_bad = (count or 0 for count in domains.agg(*count_aggs).first())
    global_prior = {
        "parent_alpha": F.lit(n_bad + 1.0),
        "parent_weight": F.lit(n_labelled + 2.0),
    }
    posteriors = _with_beta_posterior(
        domains.groupBy("suffix").agg(*count_aggs).withColumns(global_prior)
    )
    for members, parent_key in ((domains, "suffix"), (hosts, "domain")):
        parents = posteriors.selectExpr(
            parent_key, "alpha AS parent_alpha", "weight AS parent_weight"
        )
        posteriors = _with_beta_posterior(salted_join(members, parents, parent_key))
    alpha, weight = F.col("alpha"), F.col("weight")
    lower_bound = beta_lower_bound(alpha, weight - alpha, confidence)
    return posteriors.select(
        *hosts.columns,
        (alpha / weight).alias("bad_share"),
        lower_bound.alias("lower_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the one-sided lower bound of a beta distribution for a ``confidence`` in [0.5, 1).

    The posterior of a host with few pages is too skewed for a normal approximation. However, its odds are a ratio
    of two gamma variables, whose cube roots are close to normal (Paulson, "An Approximate Normalization of
    the Analysis of Variance Distribution", 1942), so the bound is found by solving a quadratic.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    z = NormalDist().inv_cdf(confidence)
    bad_variance, good_variance = (
        1 / (9 * F.greatest(shape, F.lit(_FEWEST_PAGES))) for shape in (alpha, beta)
    )
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    const_term = bad_mean**2 - z**2 * bad_variance
    root = const_term / (
        bad_mean * good_mean
        + z * F.sqrt(good_variance * const_term + good_mean**2 * bad_variance)
    )
    odds = root**3 * good_variance / bad_variance
    return F.when(const_term > 0, odds / (1 + odds)).otherwise(0.0)


def classify_urls(
    pages: DataFrame,
    page_labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Return each page's ``host``, ``path``, matched ``rule`` and ``verdict``, with the host's reputation.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is
    blocked when its host's ``lower_bound`` exceeds ``max_bad_share``. Null URLs and those without ``://``
    are grouped under the empty host. Every input row produces one output row.
    """
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    unlabelled = pages.select("url", F.lit(None).cast("boolean"))
    reputation = compute_host_reputation(
        page_labels.select("url", "bad").union(unlabelled), confidence, suffixes
    )
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return (
        salted_join(urls, reputation, "host")
        .withColumn("fit", _match_longest_rule(rules))
        .select(
            *urls.columns,
            "fit.rule",
            F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
            *("domain", "suffix", "n_labelled", "bad_share", "lower_bound"),
        )
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_domain_and_suffix(
    host: Column, suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Extract the registered ``domain`` and public ``suffix``. An IP address is its own domain, with no suffix."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )
    n_labels = F.lit(1)
    for depth in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        n_labels = F.when(
            F.substring_index(hostname, ".", -depth).isin(*suffixes), depth
        ).otherwise(n_labels)
    domain, suffix = (
        F.call_function("substring_index", hostname, F.lit("."), -n)
        for n in (n_labels + 1, n_labels)
    )
    is_ip_address = hostname.rlike(r"\A(?:\[|[0-9.]++\z)")
    return (
        F.when(is_ip_address, hostname).otherwise(domain).alias("domain"),
        F.when(is_ip_address, "").otherwise(suffix).alias("suffix"),
    )


def _with_beta_posterior(members: DataFrame) -> DataFrame:
    """Add each member's beta posterior as ``alpha`` and ``weight`` (alpha + beta).

    Beta-binomial variance is ``1 + (n - 1) / (strength + 1)`` times the binomial variance. The prior strength
    is estimated from this by the method of moments, pooling all members of the level.
    """
    n, n_bad = F.col("n_labelled"), F.col("n_bad")
    leave_one_out_mean = (F.col("parent_alpha") - n_bad) / (F.col("parent_weight") - n)
    members = stage(members.withColumn("prior", leave_one_out_mean))
    prior = F.col("prior")
    variance = prior * (1 - prior)
    excess_var, max_excess_var = (
        members.filter(n > 1)
        .agg(F.sum((n_bad - n * prior) ** 2 / n - variance), F.sum((n - 1) * variance))
        .first()
    )
    if not max_excess_var:
        strength = _WEAKEST
    else:
        strength = (
            min(max(max_excess_var / excess_var - 1, _WEAKEST), _STRONGEST)
            if excess_var > 0
            else _STRONGEST
        )
    return members.withColumns(
        {"alpha": n_bad + strength * prior, "weight": n + strength}
    )
