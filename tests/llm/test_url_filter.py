"""URL rules against a plain search, and cascades against the keys they were built for."""

import random
import re

import numpy as np

from cohortlens.llm import url_filter
from cohortlens.llm.url_filter import UrlFilter, build_cascade, is_listed


def by_hand(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_cascade_is_exact_for_its_keys():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, (60_000, 2)).astype(np.uint64)
    for listed in (1, 1000, 30_000):
        levels = build_cascade(keys[:listed], keys[listed:], min(0.5, listed / len(keys)))
        assert is_listed(levels, keys).tolist() == [True] * listed + [False] * (len(keys) - listed)
        assert listed < 1000 or sum(level.bits for level in levels) < 20 * listed


def test_verdicts_equal_a_search_through_the_rules(spark, tmp_path, monkeypatch):
    # Several small parts take the same way as a long list.
    monkeypatch.setattr(url_filter, "PART_KEYS", 7)
    random.seed(4)
    labels, folders = ["net", "com", "a", "b", "é"], ["", "/", "/en/", "/en/x", "/de", "/%20"]
    hosts = [".".join(random.choices(labels, k=random.randint(1, 4))) for _ in range(40)]
    rules = {(random.choice(hosts), random.choice(folders)): random.choice(["allow", "block"]) for _ in range(30)}
    rules = [(h, p, v) for (h, p), v in rules.items()]
    urls = [f"{random.choice(['http', 'x'])}://{random.choice(hosts).upper()}{random.choice(folders)}{random.choice(['', '?q=/en/', '#f', '/a://b'])}"
            for _ in range(1500)]
    urls += [None, "", "no scheme/en/", "http://", "http:///en/", "http://a.net:80/en/", "http://net\n/en/", "http://a." + "b." * 5000 + "net/"] * 2
    table = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, keys int")
    listed = spark.createDataFrame([*rules, *rules[:5], (None, "/", "block"), ("", "/", "block")], "host string, path string, verdict string")
    made = UrlFilter(table, listed, str(tmp_path))
    assert made.parts > 2
    got = {r.page_id: tuple(r)[1:] for r in made.judge(table, "page_id").collect()}
    assert got == {i: by_hand(u, rules) for i, u in enumerate(urls)}
    assert made.judge(table.limit(0), "page_id").count() == 0


def test_no_rules_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert tuple(UrlFilter(pages, rules.limit(0), str(tmp_path)).judge(pages, "page_id").first()) == (1, "a.net", "/", None, "allow")
    assert UrlFilter(pages.limit(0), rules, str(tmp_path)).judge(pages.limit(0), "page_id").count() == 0
