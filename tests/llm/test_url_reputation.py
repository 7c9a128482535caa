"""URL parts, rules and host reputations."""

from tidewatch.llm.url_reputation import RULES, host_reputations, judge_urls, page_outcomes


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])
    tail = rest[end:]
    stop = min([tail.index(c) for c in "?#" if c in tail] + [len(tail)])
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), tail[:stop]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else (None, None)


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/1?x#y", "http://example.org/en/12", "http://example.org/en/2", "https://x.com/fr/a", "ftp://x.com/de/", "http://com/fr/", "http://acom/fr/", "http://org", "http://É.org?u=http://b.com/fr/", "a\nb://h.net/p\nq?z", "http://notexample.org/es/", "://", "http://x.com#/fr/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([], "host string, good int")
    rows = {r.page_id: r for r in judge_urls(pages, outcomes).collect()}
    assert len(rows) == len(urls)
    for i, url in enumerate(urls):
        host, path = plain_parts(url)
        rule, verdict = plain_rule(host, path)
        assert (rows[i].host, rows[i].path, rows[i].rule, rows[i].verdict) == (host, path, rule, verdict or "allow"), url


def test_hosts_are_shrunk_and_only_surely_bad_ones_blocked(spark):
    counts = {"bad.a.net": (200, 4), "new.a.net": (1, 0), "good.a.net": (300, 290), "x.b.net": (50, 48), "y.c.info": (80, 79), "p.d.co.uk": (40, 38), "q.e.co.uk": (30, 1)}
    outcomes = spark.createDataFrame([(h, int(i < good)) for h, (n, good) in counts.items() for i in range(n)] + [("bad.a.net", None)], "host string, good int")
    found = {r.host: r for r in host_reputations(outcomes).collect()}
    assert {h: (r.n, r.good) for h, r in found.items()} == counts
    assert 0.02 < found["bad.a.net"]["mean"] < 0.1
    assert found["new.a.net"]["mean"] > 0.2
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate([*counts, "unseen.net"])], "page_id long, url string")
    blocked = {r.host for r in judge_urls(pages, outcomes).where("verdict = 'block'").collect()}
    assert blocked == {"bad.a.net", "q.e.co.uk"}


def test_outcomes_count_visible_words(spark):
    text = " ".join(["word"] * 20)
    rows = [("http://a.net/", f"<p>{text}</p>"), ("http://a.net/", f"<script>{text}</script><!-- {text} --> few"), (None, None)]
    pages = spark.createDataFrame(rows, "url string, html string")
    assert [tuple(r) for r in page_outcomes(pages).collect()] == [("a.net", 1), ("a.net", 0), ("", 0)]
