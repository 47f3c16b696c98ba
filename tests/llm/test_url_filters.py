"""Address rules against a plain reading of them, and mined rules on made-up addresses."""

import itertools

import pytest

from cropstar.llm import url_filters as uf


@pytest.fixture(scope="module")
def pages(spark):
    def make(urls):
        return spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)],
                                     "page_id long, url string, host string, rule string")
    return make


def _listed(host, path):
    fits = [r for r in uf.HOST_RULES if f".{host}".endswith("." + r.split("/")[0])
            and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def test_verdicts(pages):
    hosts = ["a.example.org", "example.org", "notexample.org", "B.Example.COM", "com", "x.net", "y.net", "org.net"]
    paths = ["/es/5", "/en/17?x=1", "/en/2#top", "/fr/3", "/de/4/", "", "?q=/es/", "/ES/1"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "example.org/es/1", "://", "a://b://c/d", "http://example.org/es/1\n2", urls[0]]
    rows = uf.judge_pages(pages(urls)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        address = urls[r.page_id] or ""
        rest = address.partition("://")[2]
        whole = rest.partition("#")[0].partition("?")[0]
        host, slash, path = whole.partition("/")
        assert (r.host, r.path) == (host.lower(), slash + path)
        assert r.rule == _listed(r.host, r.path)
        assert r.verdict == uf.HOST_RULES[r.rule] if r.rule else r.verdict in (uf.ALLOW, uf.BLOCK)
    assert uf.judge_pages(pages([])).count() == 0


def test_learned_rules_reach_unlisted_hosts(pages):
    """Made-up addresses: listed hosts block casino pages, whatever their language."""
    rules = {"bad.org/": uf.BLOCK, "good.org/": uf.ALLOW}
    urls = [f"http://{host}.org/{lang}/{topic}/{i}" for i in range(40) for lang in ("en", "de")
            for host, topic in (("bad", "casino"), ("good", "news"))]
    new = ["http://new.net/fr/casino/1", "http://new.net/en/news/2", "http://new.net/fr/maps", "no address"]
    rows = uf.judge_pages(pages(urls + new), rules).where(f"page_id >= {len(urls)}").orderBy("page_id").collect()
    assert [r.verdict for r in rows] == [uf.BLOCK, uf.ALLOW, uf.ALLOW, uf.ALLOW]
    assert [r.learned_rule for r in rows] == ["path:casino", "path:news", None, None]


def test_a_rule_needs_all_its_tokens(pages):
    rules = [uf.TokenRule(frozenset({"host:net", "path:a"}), uf.BLOCK, 1.0, 0.5),
             uf.TokenRule(frozenset({"path:b"}), uf.ALLOW, 0.9, 0.5)]
    split = uf.split_address(pages(["http://x.net/a", "http://x.com/a", "http://net/b/a", "http://x/b", "http://a/net"]))
    found = [r.m for r in split.select("page_id", uf.matching_rule(rules).alias("m")).orderBy("page_id").collect()]
    assert found == [0, None, 0, 1, None]
