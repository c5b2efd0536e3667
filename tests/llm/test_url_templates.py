import re
import time
from transferlens.llm import url_templates
from transferlens.llm.queries import table

SCHEMA = "page_id long, url string, host string, template string, row long, n int"


def verdicts(df):
    return url_templates.url_verdicts(df).select("page.page_id", "host", "path", "rule", "template", "allowed").collect()


def made(spark, urls):
    return spark.createDataFrame([(i, u, "x", None, 7, 1) for i, u in enumerate(urls)], SCHEMA)


def by_rules(url):
    """Host, path and deciding rule, rule by rule."""
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].translate(str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})), parts[2]) if parts else ("", "")
    fits = [r for r in url_templates.RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best


def test_varying_segments_become_wildcards(spark):
    names = ["".join(chr(97 + (i * k) % 26) for k in (1, 3, 5)) for i in range(40)]
    urls = [f"http://site.net/user/{n}/posts" for n in names] + [f"http://site.net/help/{n}" for n in ("faq", "terms")] * 8
    found = {r.path: r.template for r in verdicts(made(spark, urls))}
    assert {found[f"/user/{n}/posts"] for n in names} == {"/user/*/posts"}
    assert found["/help/faq"] == "/help/faq"


def test_branches_alike_are_judged_together(spark):
    # Made up: pages that rules block lie in two sections of many hosts; another section is allowed.
    rules = (url_templates.UrlRule("bad.net", "/", False), url_templates.UrlRule("good.net", "/", True))
    urls = [f"http://bad.net/{s}/{i}" for s in ("casino", "pills") for i in range(40)] + [f"http://good.net/news/{i}" for i in range(80)]
    asked = [f"http://other.net/{s}/{i}" for s in ("casino", "pills", "news") for i in range(5)]
    rows = url_templates.url_verdicts(made(spark, urls + asked), rules).filter("host = 'other.net'").collect()
    assert len(rows) == len(asked) and all(r.allowed == r.path.startswith("/news") for r in rows)


def test_very_deep_paths(spark):
    deep = "http://a.net" + "/a" * 100_000
    start = time.time()
    found = verdicts(made(spark, [deep, deep + "/b", "http://a.net/a"]))
    assert {len(r.template) for r in found} == {2, 200_000, 200_002} and time.time() - start < 120
