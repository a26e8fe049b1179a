import random

from pyspark.sql import functions as F

from shelfcast.llm.url_filter import RULES, build_trie, filter_urls, longest_match


def by_hand(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for verdict, rule in RULES:
        own, _, begin = rule.partition("/")
        if ("." + host).endswith("." + own) and path.startswith("/" + begin):
            fits.append((len(own), len(begin), verdict, rule))
    best = max(fits, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def test_verdicts_equal_trying_every_rule(spark):
    pick = random.Random(1)
    urls = [None, "", "example.org/es/", "http://", "x://EXAMPLE.org", "http://org/", "http://a.org?x=/es/", "http://org.com/fr", "http://notexample.org/es/"]
    for _ in range(500):
        host = ".".join(pick.choices(["example", "a", "org", "com", "EXAMPLE"], k=pick.randint(1, 4)))
        urls.append(f"http://{host}" + "/".join(["", *pick.choices(["es", "en", "1", "123", "fr", "de", "", "x"], k=pick.randint(0, 4))]) + pick.choice(["", "?q", "#/es/"]))
    rows = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string").withColumns({"host": F.lit(1), "url_filter_place": F.lit(2)})).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert tuple(r.url_filter) == by_hand(r.url), r.url
        assert (r.host, r.url_filter_place) == (1, 2)


def test_longest_rule_wins_and_block_wins_ties():
    trie = build_trie([("allow", "a.org/x/"), ("block", "a.org/x/"), ("allow", "a.org/x/y"), ("block", "b.a.org/")])
    assert longest_match(trie, "a.org", "/x/z") == ("block", "a.org/x/")
    assert longest_match(trie, "c.a.org", "/x/yz/1") == ("allow", "a.org/x/y")
    assert longest_match(trie, "b.a.org", "/x/y") == ("block", "b.a.org/")
    assert longest_match(trie, "org", "/") is None
