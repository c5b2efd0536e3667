"""URL filters: fixed rules, and path templates judged by the pages that rules decide.

A page's path becomes a template: segments that vary from page to page are
wildcards. The templates of a host form a tree. Pages that a rule decides label
its nodes, and a node's purity, its share of blocked pages, is smoothed towards
that of the node above. Branches that are alike are merged. Pages that no rule
fits are judged by their template.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferlens.llm.common import ascii_lower
from transferlens.session import staged


class UrlRule(NamedTuple):
    """Decides the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


RULES = (
    UrlRule("org", "/", True),
    UrlRule("example.org", "/es/", False),
    UrlRule("example.org", "/en/1", False),
    UrlRule("com", "/fr/", True),
    UrlRule("com", "/de/", False),
)


def with_templates(pages: DataFrame) -> DataFrame:
    """Adds ``template``: the path with ``*`` for each segment that few pages of the host have at that place.

    A segment of its own is one that at least the square root of those pages
    share, so sections stay and names, titles and numbers go.
    """
    pages = staged(pages.withColumn("row", F.monotonically_increasing_id()), "url-pages")
    segments = pages.select("row", "host", F.posexplode(F.filter(F.split("path", "/"), lambda s: s != "")).alias("place", "segment"))
    values = staged(segments.groupBy("host", "place", "segment").agg(F.count("*").cast("double").alias("n")), "url-segments")
    totals = values.groupBy("host", "place").agg(F.sum("n").alias("total"))
    # Written before it is joined, so that a segment that very many pages share can be spread over tasks.
    fixed = staged(values.join(totals, ["host", "place"]).filter("n * n >= total").select("host", "place", "segment", F.lit(True).alias("fixed")), "url-fixed")
    marked = segments.join(fixed, ["host", "place", "segment"], "left").select("row", "place", F.when(F.col("fixed"), F.col("segment")).otherwise("*").alias("part"))
    parts = marked.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "part"))).alias("parts"))
    templates = parts.select("row", F.array_join(F.transform("parts", lambda p: p["part"]), "/").alias("template"))
    out = pages.join(templates, "row", "left").drop("row")
    return staged(out.withColumn("template", F.concat(F.lit("/"), F.coalesce("template", F.lit("")))), "url-templates")


def blocked_shares(counts: DataFrame, smoothing: float, different: float) -> DataFrame:
    """``host``, ``template`` and the smoothed share ``blocked`` of each template in ``counts`` (with ``n`` decided pages, ``bad`` of them blocked).

    A template's branch has a node for its first segment on any host, one for
    its host and one for each longer path. Nodes are told apart by hashes.
    """
    counts = staged(counts.withColumn("t", F.monotonically_increasing_id()), "url-counts")
    total = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = total.bad / total.n if total.n else 0.0
    branch = Window.partitionBy("t").orderBy("depth")
    steps = counts.select("t", "n", "bad", F.xxhash64("host").alias("h"), F.posexplode(F.split("template", "/")).alias("depth", "part"))
    steps = steps.withColumn("node", F.xxhash64("h", "depth", F.bit_xor(F.xxhash64("depth", "part")).over(branch)))
    steps = steps.withColumn("above", F.coalesce(F.lag("node").over(branch), "node"))
    anywhere = F.xxhash64(F.lit("any host"), F.get(F.split("template", "/"), F.lit(1)))
    tops = counts.select("t", "n", "bad", F.lit(-1).alias("depth"), anywhere.alias("node"), anywhere.alias("above"))
    nodes = staged(steps.select(*tops.columns).unionByName(tops), "url-nodes")

    # Branches from one node with about the same share of blocked pages are merged: they are judged by all their pages.
    purity = nodes.groupBy("depth", "above", "node").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    purity = purity.withColumn("alike", F.round(4 * (F.col("bad") + smoothing * F.lit(overall)) / (F.col("n") + smoothing)))
    merged = purity.groupBy("depth", "above", "alike").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    merged = staged(purity.select("depth", "above", "alike", "node").join(merged, ["depth", "above", "alike"]).select("depth", "node", "n", "bad"), "url-branches")

    def smoothed(above: Column, node: Column) -> Column:
        n, bad = node["n"], node["bad"]
        apart = F.abs(bad - n * above) > different * F.sqrt(n * above * (1 - above) + 0.25)
        return F.when(apart, (bad + smoothing * above) / (n + smoothing)).otherwise(above)

    found = nodes.select("t", "depth", "node").join(merged, ["depth", "node"])
    found = found.groupBy("t").agg(F.array_sort(F.collect_list(F.struct("depth", "n", "bad"))).alias("branch"))
    shares = found.select("t", F.aggregate("branch", F.lit(float(overall)), smoothed).alias("blocked"))
    return staged(counts.join(shares, "t").select("host", "template", "blocked"), "url-judged")


def url_verdicts(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, smoothing: float = 10.0, different: float = 1.96, max_blocked: float = 0.5) -> DataFrame:
    """``page``, all columns of ``pages`` as a struct, with ``host``, ``path``, ``rule``, ``template`` and ``allowed``.

    Of the rules that fit, the longest decides. Else the template does: it is
    rejected if its smoothed share of blocked pages is over ``max_blocked``.
    A branch counts as the node above while it is less than ``different``
    standard errors from it.

    * A null url, or one without ``://``, has an empty host and path; no rule fits it.
    * Where rules decide no page at all, everything else is allowed.
    * Repeated rows and ids count and are judged one by one; an empty table gives an empty table.
    """
    found = lambda pattern: F.coalesce(F.regexp_extract("page.url", pattern, 1), F.lit(""))
    out = pages.select(F.struct("*").alias("page"))
    out = out.select("page", ascii_lower(found(r"(?s)^.*?://([^/?#]*)")).alias("host"), found(r"(?s)^.*?://[^/?#]*([^?#]*)").alias("path"))
    fitting = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")),
        )
        for r in rules
    ]
    out = with_templates(out.withColumn("fit", F.array_max(F.array(*fitting))))
    blocked = F.coalesce(F.sum((~F.col("fit.allow")).cast("int")), F.lit(0))
    counts = out.groupBy("host", "template").agg(F.count("fit").alias("n"), blocked.alias("bad"))
    out = out.join(blocked_shares(counts, smoothing, different), ["host", "template"], "left")
    allowed = F.coalesce("fit.allow", F.col("blocked") <= max_blocked, F.lit(True))
    return out.select("page", "host", "path", F.col("fit.rule").alias("rule"), "template", allowed.alias("allowed"))
