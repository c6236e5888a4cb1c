"""Rules against a plain reading of them; the models against direct formulas and held-out URLs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from deliverylens.llm import url_filter as uf


def slow_parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:cut], rest[cut:]
    path = rest[:min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    return "".join(c.lower() if c in uf.UPPER else c for c in host), path


URLS = [None, "", "no scheme/en/", "http://A.Com/x?y#z", "https://example.com/en/1", "https://m.example.com/en/",
        "https://www.example.com/en/1", "http://www.example.com/EN/1", "http://x.net/es/1", "http://x.net/de/1", "http://com?/",
        "http://com/", "http://telecom/", "ftp://b.org", "http://É.com/é/\n", "x://y://z.com/a", "http://a.com#/en/"]


def test_hosts_paths_and_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(3, URLS[3], "x")]
    got = uf.filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path = slow_parts(URLS[r.page_id])
        fits = [x for x in uf.RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        rule = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.host + rule.path)
        assert r.verdict == rule.verdict if rule else r.verdict in ("allow", "block")
    assert uf.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_models_match_the_formula(spark):
    rng = random.Random(1)
    texts = [("allow" if i % 2 else "block", "".join(rng.choice("ab./" if i % 2 else "abz-") for _ in range(9))) for i in range(60)]
    df = spark.createDataFrame(texts, "verdict string, url string")
    got = {r.gram: r.ratio for r in uf.log_ratios(df.withColumn("grams", uf._grams(1)), 1).collect()}
    code = {c: i + 1 for i, c in enumerate(uf.KNOWN)}
    follow = {}
    for v, t in texts:
        for a, b in zip([0, *map(code.get, t)], map(code.get, t)):
            for context in ((), (a,)):
                seen = follow.setdefault((v, context), {})
                seen[b] = seen.get(b, 0) + 1

    def p(v, context, c):
        lower = p(v, context[1:], c) if context else 1 / uf.SYMBOLS
        seen = follow.get((v, context), {})
        n = sum(seen.values())
        return (seen.get(c, 0) + len(seen) * lower) / (n + len(seen)) if n else lower

    assert len(got) == uf.SYMBOLS ** 2
    for gram, ratio in got.items():
        a, c = divmod(gram, uf.SYMBOLS)
        assert ratio == pytest.approx(math.log(p("allow", (a,), c) / p("block", (a,), c)))


def test_queries_fragments_and_urls_without_a_scheme_are_scored(spark):
    texts = ["good", "evil"]
    rows = [f"https://{'a.com' if n % 2 == 0 else 'b.org'}/{n}?{texts[n % 2] * 4}#{texts[n % 2]}" for n in range(200)]
    probes = [f"{start}{text * 4}" for start in ("https://c.net/?", "https://c.net/#", "c.net/") for text in texts]
    rules = (uf.Rule("allow", "a.com", "/"), uf.Rule("block", "b.org", "/"))
    got = uf.filter_urls(spark.createDataFrame(list(enumerate(rows + probes)), "page_id long, url string"), rules).collect()
    assert [r.score > 0 for r in sorted(got, key=lambda r: r.page_id)[200:]] == [True, False] * 3


def test_held_out_urls_are_told_apart(spark, root):
    pages = spark.read.parquet(f"{root}/pages.parquet")
    rules = (uf.Rule("allow", "net", "/en/"), uf.Rule("block", "net", "/es/"), uf.Rule("block", "net", "/fr/"))
    got = uf.filter_urls(pages, rules).where("host like '%.org'").withColumn("other", F.expr("path rlike '^/(es|fr)/'"))
    right = got.where("path rlike '^/(es|fr|en)/'").select((F.col("other") == (F.col("verdict") == "block")).cast("int").alias("x"))
    assert right.agg(F.avg("x")).first()[0] > 0.9
