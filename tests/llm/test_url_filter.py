import re

from metroflux.llm.url_filter import judge_urls

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]


def page(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), re.match(r"[^?#]*", rest[len(host) :])[0]


def canonical(url):
    host, path = page(url)
    return re.sub(r"^(www|m)\.", "", host) + re.sub(r"(\.html)?/*$", "", path)


def plain_verdict(url, listed):
    host, path = page(url)
    fits = [r for r in RULES if (host + "/").endswith("." + r[0].split("/")[0] + "/") or host == r[0].split("/")[0]]
    fits = [r for r in fits if path.startswith("/" + r[0].split("/", 1)[1])]
    rule, verdict = max(fits, key=lambda r: len(r[0]), default=(None, "block" if canonical(url) in listed else "allow"))
    return host, path, rule, verdict


def test_rules_and_list(spark):
    urls = [
        None, "", "no scheme", "http://", "://x.org", "http://EXAMPLE.com/en/1?x=/es/", "https://www.example.com/en/2", "http://a.www.example.com/en/",
        "http://example.com", "http://notexample.com/en/", "http://com/", "http://x.net/es/7#top", "http://x.net/es", "ftp://m.bad.org/a.html?q",
        "http://bad.org/a/", "http://bad.org/ab", "http://bad.org?a", "HTTP://Bad.ORG/A", "http://x.org/http://bad.org/a", "http://x.net\n/es/1",
    ] + [f"http://site{n % 7}.org/{n}" for n in range(400)]
    listed = ["https://www.bad.org/a", "http://bad.org/a", None, "junk"] + [f"http://site{n % 7}.org/{n}.html" for n in range(0, 400, 3)]
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, block int")
    known = {canonical(u) for u in listed} - {""}
    want = {i: plain_verdict(u, known) for i, u in enumerate(urls)}
    for blocks in (1 << 12, 2):  # the second filter is full, so that the exact join has to sort out everything
        found = judge_urls(pages, spark.createDataFrame([(u,) for u in listed], "url string"), RULES, blocks).collect()
        assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in found} == want
        assert len(found) == len(urls)


def test_empty_list_and_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages, pages.select("url").limit(0), []).first().verdict == "allow"
    assert judge_urls(pages.limit(0), pages.select("url"), []).count() == 0
