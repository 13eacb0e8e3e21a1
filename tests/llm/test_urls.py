import random

import numpy as np
import pytest

from tests.llm.corpora import collect_and_check_passthrough, with_conflicting_columns
from wattledger.llm.link_graph import propagate_trust
from wattledger.llm.queries import URL_RULES
from wattledger.llm.urls import filter_urls

RULE_SCHEMA = "verdict string, host string, path string"
# All URLs in this file are synthetic.
URL_RULE_CASES = {
    "http://WWW.Example.com/en/A?x#y": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.b.example.com/en/": (
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
    "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "x://net/es/://y\nz": ("net", "/es/://y\nz", "net/es/", "block"),
    "http://other.com?/en/": ("other.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://É.org#/": ("É.org", "", None, "allow"),
    "file:///en/": ("", "/en/", None, "allow"),
    f"http://{'a.' * 50_000}net/fr/": (
        f"{'a.' * 50_000}net",
        "/fr/",
        "net/fr/",
        "block",
    ),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def pages(frame):
    return lambda rows: with_conflicting_columns(
        frame("url string, html string, verdict int", rows)
    )


def test_longest_matching_rule_takes_precedence(spark, pages):
    rows = collect_and_check_passthrough(
        filter_urls(
            pages([(url, None) for url in URL_RULE_CASES] * 2), spark.sql(URL_RULES)
        )
    )
    assert len(rows) == 2 * len(URL_RULE_CASES)
    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == URL_RULE_CASES


def test_hosts_are_penalized_for_outbound_links(frame, pages):
    rules = [
        ("allow", "good.test", "/"),
        ("block", "spam.test", None),
        ("allow", "spam.test", ""),
        (None, "x.test", "/"),
    ]
    html_by_host = {
        "good.test": '<a href="https://vouched.test/a">',
        "vouched.test": "<A HREF='//spam.test/b'> <a href=/relative>",
        "farm.test": "write to sales@spam.test" + " filler" * 100_000,
        "spam.test": '<a href="http://victim.test">',
        "victim.test": "",
        "x.test": None,
    }
    pages_df = pages([(f"http://{host}/", html) for host, html in html_by_host.items()])
    rows = collect_and_check_passthrough(
        filter_urls(pages_df, frame(RULE_SCHEMA, rules))
    )
    assert {row["host"] for row in rows if row["verdict"] == "block"} == {
        "spam.test",
        "farm.test",
    }


def test_blocks_link_farm_regardless_of_size(frame, pages):
    rules = [("allow", "good.test", "/"), ("block", "spam.test", "/")]
    farm = {f"farm{n}.test": "spam.test" for n in range(400)} | {
        f"feeder{n}.test": "farm0.test" for n in range(100)
    }
    outlinks = farm | {
        "good.test": "vouched.test",
        "vouched.test": "spam.test",
        "apart.test": "good.test",
    }
    pages_df = pages(
        [
            (f"http://{host}/", f'<a href="http://{target}/">')
            for host, target in outlinks.items()
        ]
    )
    rows = collect_and_check_passthrough(
        filter_urls(pages_df, frame(RULE_SCHEMA, rules))
    )
    assert {row["host"] for row in rows if row["verdict"] == "block"} == set(farm)


def reference_trust_scores(
    links: list[tuple], trusted, blocked, damping: float = 0.5
) -> tuple[np.ndarray, np.ndarray]:
    """Compute trust and distrust scores from the matrix of expected random-walk visits between hosts."""
    num_hosts = len(trusted)
    adjacency = np.array(
        [
            [a != b and (a, b) in links for b in range(num_hosts)]
            for a in range(num_hosts)
        ],
        float,
    )
    visits = np.linalg.inv(
        np.eye(num_hosts)
        - damping * adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    )
    return trusted @ visits, visits @ blocked


def test_scores_match_pagerank_solution_on_graph_with_hub(frame):
    rng, size = random.Random(0), 40
    links = [(rng.randrange(size), rng.randrange(size)) for _ in range(80)] + [
        (n, 0) for n in range(0, size, 2)
    ] * 2
    edges = frame(
        "source string, target string",
        [(str(a), str(b)) for a, b in links] + [(None, "1")],
    )
    seeds = frame(
        "host string, trust double, distrust double",
        [("1", 1.0, None), ("2", 0.5, 0.5), ("0", 0.0, 1.0)],
    )
    by_host = {
        row.host: row
        for row in propagate_trust(edges, seeds, damping=0.6, tolerance=1e-3).collect()
    }

    trust, distrust = reference_trust_scores(
        links,
        np.pad([0, 1, 0.5], (0, size - 3)),
        np.pad([1, 0, 0.5], (0, size - 3)),
        0.6,
    )
    scores = np.array(
        [by_host[str(n)][1:] if str(n) in by_host else (0, 0) for n in range(size)]
    )
    assert np.abs(scores[:, 0] - trust).sum() <= 1e-3 * trust.sum()
    assert np.abs(scores[:, 1] - distrust).max() <= 1e-3


def test_blocked_subdomain_does_not_block_sibling_subdomains(frame, pages):
    tenants = [
        (f"http://{name}.blogs.test/", "")
        for name in ("bad", *(f"good{n}" for n in range(50)))
    ]
    referrers = [
        (f"http://fan{n}.test/", '<a href="http://bad.blogs.test/">') for n in range(60)
    ]
    rows = collect_and_check_passthrough(
        filter_urls(
            pages(tenants + referrers),
            frame(RULE_SCHEMA, [("block", "bad.blogs.test", "/")]),
        )
    )
    assert {row["url"] for row in rows if row["verdict"] == "allow"} == {
        url for url, _ in tenants[1:]
    }


def test_verdicts_match_dense_solver_on_random_pages(frame, pages):
    rng = random.Random(1)
    hosts = [f"d{n}.test" for n in range(20)] + [
        f"s{n}.d{n % 5}.test" for n in range(15)
    ]
    rules = [("block", hosts[n], "/a") for n in (0, 7, 8, 9)] + [
        ("allow", hosts[n], "/") for n in (1, 10)
    ]

    def get_rule_verdict(host_index: int, path: str) -> str | None:
        base_domain = hosts[host_index % 5 if host_index >= 20 else host_index]
        return next(
            (
                verdict
                for verdict, domain, prefix in rules
                if domain == base_domain and path.startswith(prefix)
            ),
            None,
        )

    addresses = [
        (host_index, path) for host_index in range(len(hosts)) for path in ("/a", "/b")
    ]
    outlinks = {
        page: rng.sample(addresses, rng.randrange(3))
        for page in rng.sample(addresses, 55)
    }
    known_pages = {
        *outlinks,
        *(target for targets in outlinks.values() for target in targets),
    }
    links = [
        (page[0], target[0]) for page, targets in outlinks.items() for target in targets
    ]
    links += [
        edge for n, _ in known_pages if n >= 20 for edge in ((n, n % 5), (n % 5, n))
    ]
    rule_verdicts = [
        [get_rule_verdict(*page) for page in known_pages if page[0] == n] or [None]
        for n in range(len(hosts))
    ]
    seeds = (
        [verdicts.count(verdict) / len(verdicts) for verdicts in rule_verdicts]
        for verdict in ("allow", "block")
    )
    trust, distrust = reference_trust_scores(links, *seeds)

    def build_url(host_index: int, path: str) -> str:
        return f"http://{hosts[host_index]}{path}"

    pages_df = pages(
        [
            (
                build_url(*page),
                "".join(
                    f'<a href="{build_url(*target)}">' for target in outlinks[page]
                ),
            )
            for page in outlinks
        ]
    )
    rows = collect_and_check_passthrough(
        filter_urls(pages_df, frame(RULE_SCHEMA, rules), tolerance=1e-5)
    )
    score_verdicts = np.where(
        (distrust >= 0.25 - 1e-12) & (distrust > trust), "block", "allow"
    )
    assert {
        row["url"]: (row["verdict"], row["trust"], row["distrust"]) for row in rows
    } == {
        build_url(n, path): pytest.approx(
            (get_rule_verdict(n, path) or score_verdicts[n], trust[n], distrust[n]),
            abs=1e-4,
        )
        for n, path in outlinks
    }
    assert {
        score_verdicts[n] for n, path in outlinks if not get_rule_verdict(n, path)
    } == {"allow", "block"}


def test_handles_empty_input_and_rejects_unknown_verdicts(frame, pages):
    assert (
        collect_and_check_passthrough(filter_urls(pages([]), frame(RULE_SCHEMA))) == []
    )
    with pytest.raises(ValueError, match="maybe"):
        filter_urls(pages([]), frame(RULE_SCHEMA, [("maybe", "a.test", "/")]))
