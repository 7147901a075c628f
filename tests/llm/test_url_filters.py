"""Rules against a plain reading of URLs, and the trees on URLs that they have not seen."""

import random

from daybook.llm import url_filters


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:]
    return host, path[: min([path.index(c) for c in "?#" if c in path], default=len(path))]


def rule_of(host, path, rules):
    fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.host + r.path), default=None)


# URLs made up for the test
def made_up_urls(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(4, 9)))
    for _ in range(n):
        if rng.random() < 0.2:
            yield f"http://{word()}-{word()}-{rng.randint(10, 99)}.example.net/{rng.randint(10**6, 10**9)}?a=1&b={rng.random()}", 1
        else:
            yield f"https://www.{word()}.example.net/{word()}/{word()}", 0


def test_rules_and_odd_urls(spark):
    urls = [
        "http://a.ORG/x", "http://org", "http://org/", "https://example.org/es/1", "https://www.Example.ORG/en/12?q#f", "x://com/de/",
        "http://notexample.org/es/", "http://www.example.com/fr/3", "http://a.com?x=/de/", "http://a.com#/de/", "a://b://com/de/",
        "http://\u00c4\u0130.com/de/x\ny", "", None, "no scheme", "://", "://x.com/de/" + "a" * 100_000, "://" + "b" * 100_000,
    ]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, host string")
    labelled = spark.createDataFrame([("http://a.net/", 0), (None, 1), ("http://b.net", None)], "url string, unwanted int")
    found = url_filters.url_verdicts(table, labelled).collect()
    assert len(found) == len(urls) * 2
    for r in found:
        host, path = parts((urls * 2)[r.page_id])
        rule = rule_of(host, path, url_filters.SITE_RULES)
        assert (r.host, r.path) == (host, path)
        assert (r.rule, r.verdict) == ((rule.host + rule.path, rule.verdict) if rule else (None, "allow"))
    assert url_filters.url_verdicts(table.limit(0), labelled.limit(0)).count() == 0


def test_trees_judge_unseen_urls(spark):
    labelled = spark.createDataFrame(list(made_up_urls(600, 1)), "url string, unwanted int")
    unseen = list(made_up_urls(300, 2))
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(unseen)], "page_id long, url string")
    found = {r.page_id: r.verdict == "block" for r in url_filters.url_verdicts(pages, labelled, rules=()).collect()}
    assert sum(found[i] == bool(bad) for i, (_, bad) in enumerate(unseen)) >= 0.95 * len(unseen)


def test_words_of_hosts_label_urls(spark):
    table = spark.createDataFrame([("http://m.casino-win.example.com/",), ("http://tracking.example.com/casino",), (None,)], "url string")
    assert {r.url: r.unwanted for r in url_filters.labelled_by_words(table).collect()} == {
        "http://m.casino-win.example.com/": 1, "http://tracking.example.com/casino": 0, None: 0,
    }
