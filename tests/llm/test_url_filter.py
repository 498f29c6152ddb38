from collections import Counter
from functools import partial
from math import comb

import numpy as np
import pytest

from clausemill.llm import relational, reputation, url_filter
from clausemill.llm.reputation import beta_quantiles, fit_reputation
from clausemill.llm.url_filter import Rule, classify_urls
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.builders import has_own_columns, table, with_clashing_columns

# All hosts and labels in this file are synthetic test data.
OUTCOMES = "host string, bad boolean"
PAGES = "page_id long, url string"
HOST_SCATTER, DOMAIN_SCATTER = 0.1, 0.4


@pytest.fixture(scope="module")
def true_rates() -> dict[str, float]:
    """Hosts that follow the model. The fifth host of each domain stays without labels."""
    rng, rates = np.random.default_rng(2), {}

    def sample_rate(mean: float, dispersion: float) -> float:
        return rng.beta(
            mean * (1 / dispersion - 1) + 1e-9, (1 - mean) * (1 / dispersion - 1) + 1e-9
        )

    for domain_id in range(600):
        suffix, mean = [("test", 0.15), ("co.uk", 0.3), ("invalid", 0.6)][domain_id % 3]
        domain_rate = sample_rate(mean, DOMAIN_SCATTER)
        rates |= {
            f"h{host}.d{domain_id}.{suffix}": sample_rate(domain_rate, HOST_SCATTER)
            for host in range(5)
        }
    return rates


@pytest.fixture(scope="module")
def outcomes(true_rates) -> list[tuple[str, bool]]:
    rng = np.random.default_rng(3)
    labelled = [host for host in true_rates if not host.startswith("h4")]
    rows = [
        (host, bool(sample < true_rates[host]))
        for host in labelled
        for sample in rng.random(rng.integers(1, 12))
    ]
    return (
        rows
        + [(f"{name}.shared.test", False) for name in "abcd" * 10]
        + [("huge.shared.test", True)] * 8000
    )


@pytest.fixture(scope="module")
def model(spark, outcomes):
    invalid_rows = [(None, True), ("", True), ("h0.d0.test", None)]
    return fit_reputation(
        with_clashing_columns(
            table(spark, outcomes + invalid_rows, OUTCOMES), "pages", "site", "domain"
        )
    )


def collect_url_verdicts(spark, model, urls: list, *args, **options) -> list[dict]:
    pages = with_clashing_columns(
        table(spark, list(enumerate(urls)), PAGES), "page", "found", "host", "verdict"
    )
    return sorted(
        collect_dicts(classify_urls(pages, model, *args, **options)),
        key=lambda row: row["page_id"],
    )


def test_quantiles_match_closed_forms():
    shapes = [(1, 1), (2, 5), (40, 3), (1, 300), (250, 700)]
    for probability, quantiles in zip(
        (0.05, 0.9), beta_quantiles(*np.array(shapes, float).T, (0.05, 0.9))
    ):
        for (alpha, beta), rate in zip(shapes, quantiles):
            trials = alpha + beta - 1
            cdf = sum(
                comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
                for k in range(alpha, trials + 1)
            )
            assert cdf == pytest.approx(probability, abs=5e-4)
    [[q_skewed, q_narrow]] = beta_quantiles(
        np.array([0.01, 1e10]), np.array([1, 1e10]), [0.95]
    )
    assert q_skewed**0.01 == pytest.approx(0.95, abs=5e-4) and (
        q_narrow - 0.5
    ) * 8e10**0.5 == pytest.approx(1.645, abs=0.005)


def test_shrinkage_recovers_dispersion_and_outperforms_raw_rates(
    spark, model, outcomes, true_rates
):
    assert model.scatter["site"] == pytest.approx(HOST_SCATTER, abs=0.1)
    assert model.scatter["domain"] == pytest.approx(DOMAIN_SCATTER, abs=0.15)
    rows = collect_url_verdicts(spark, model, [f"http://{host}" for host in true_rates])
    truth = np.array(list(true_rates.values()))
    labelled = np.array([row["labelled_pages"] > 0 for row in rows])
    mean, low, high = (
        np.array([row[name] for row in rows])
        for name in ("bad_rate", "bad_rate_low", "bad_rate_high")
    )
    bad_counts = Counter(host for host, is_bad in outcomes if is_bad)
    raw_rates = np.array(
        [
            bad_counts[row["host"]] / row["labelled_pages"]
            for row in rows
            if row["labelled_pages"]
        ]
    )
    assert np.mean((mean - truth)[labelled] ** 2) < 0.6 * np.mean(
        (raw_rates - truth[labelled]) ** 2
    )
    assert np.mean((low - 0.01 <= truth) & (truth <= high + 0.01)) > 0.85
    blocked = np.array([row["verdict"] == "block" for row in rows])
    assert np.array_equal(blocked, low > 0.5) and np.mean(truth[blocked] > 0.5) > 0.95
    assert (
        np.mean(blocked[labelled & (truth > 0.9)]) > 0.85 and blocked[~labelled].any()
    )


def test_high_volume_bad_host_does_not_block_sibling_hosts(spark, model):
    hosts = [
        "me:secret@HUGE.shared.test.:8080",
        "a.shared.test",
        "new.shared.test",
        "10.0.0.1",
        "[::1]:80",
    ]
    urls = [f"https://{host}/" for host in hosts]
    rows = collect_url_verdicts(spark, model, urls)
    assert [row["verdict"] for row in rows] == ["block", *["allow"] * 4] and rows[2][
        "bad_rate"
    ] < 0.35
    assert [
        row["verdict"]
        for row in collect_url_verdicts(spark, model, urls, cautious=True)
    ][:2] == ["block", "allow"]
    assert (
        collect_url_verdicts(
            spark, model, ["http://never.seen.invalid"], cautious=True
        )[0]["verdict"]
        == "block"
    )


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark, model):
    lines = [
        "allow test/",
        "block a.test/en/",
        "allow www.a.test/en/",
        "block test/x",
        "allow test/x",
        "block b.test",
    ]
    long_path = "/" + "é" * 200_000
    cases = {
        "http://huge.shared.test/": ("huge.shared.test", "/", "test/", "allow"),
        "http://huge.shared.test?q=/": ("huge.shared.test", "", None, "block"),
        "HTTP://M.A.Test/en/1#/top": ("m.a.test", "/en/1", "a.test/en/", "block"),
        "x://www.a.test/en/?u=http://b.test/": (
            "www.a.test",
            "/en/",
            "www.a.test/en/",
            "allow",
        ),
        "://Éaa.test/EN/": ("Éaa.test", "/EN/", "test/", "allow"),
        "http://test/x\ny": ("test", "/x\ny", "test/x", "block"),
        f"http://b.test{long_path}": ("b.test", long_path, "b.test", "block"),
        **dict.fromkeys(["a.test/en/", "", None], ("", "", None, "allow")),
    }
    rows = collect_url_verdicts(
        spark, model, [*cases] * 2, [Rule.parse(line) for line in lines]
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == [*cases.values()] * 2
    assert all(
        has_own_columns(row) and row["page"] == row["found"] == "mine" for row in rows
    )


def test_salted_join_matches_broadcast_join(spark, model, true_rates, monkeypatch):
    urls = [f"http://{host}" for host in [*true_rates, *["huge.shared.test"] * 1500]]
    expected = collect_url_verdicts(spark, model, urls)
    for module in (reputation, url_filter):
        monkeypatch.setattr(
            module, "lookup_join", partial(relational.lookup_join, max_broadcast_rows=0)
        )
    assert_same_rows(collect_url_verdicts(spark, model, urls), expected)


def test_handles_empty_labels_and_pages(spark):
    prior_only_model = fit_reputation(table(spark, [], OUTCOMES))
    [row] = collect_dicts(
        classify_urls(table(spark, [(None, "http://a.test")], PAGES), prior_only_model)
    )
    assert (row["bad_rate"], row["verdict"]) == (0.5, "allow") and collect_url_verdicts(
        spark, prior_only_model, []
    ) == []


@pytest.mark.parametrize(
    "line", ["permit a.test", "block A.test", "block /path", "block"]
)
def test_rejects_malformed_rules(line):
    with pytest.raises(ValueError):
        Rule.parse(line)
