import numpy as np

from meterlens.llm.char_model import Alphabet, count_grams, log_chances
from meterlens.llm.url_filter import judge_urls, unseen_by_rules
from pyspark.sql import functions as F


def test_rules_and_odd_urls(spark):
    urls = ["http://Example.COM/en/1?x#y", "https://www.example.com/en/2", "http://a.www.example.com/en/", "http://b.com",
            "http://notexample.com/en/x", "http://q.net/fr/1", "http://q.net/frx", "http://x.org/a://b/c", None, "", "no scheme/com/",
            "http://x.net?u=http://a.com/"]
    pages = spark.createDataFrame([(i, u, "h", 1.0) for i, u in enumerate(urls)], "page_id long, url string, host string, score double")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [got[i]["rule"] for i in range(12)] == [
        "example.com/en/", "www.example.com/en/", "www.example.com/en/", None, "com/", "net/fr/", None, None, None, None, None, None]
    assert [got[i].verdict for i in (0, 1, 2, 4, 5)] == ["block", "allow", "allow", "allow", "block"]
    assert (got[0].host, got[0].path) == ("example.com", "/en/1") and (got[7].host, got[7].path) == ("x.org", "/a://b/c")
    assert all((got[i].host, got[i].path) == ("", "") for i in (8, 9, 10)) and got[11].host == "x.net"
    assert all(r.verdict in ("allow", "block") for r in got.values())
    assert judge_urls(pages.limit(0)).count() == 0


def test_models_tell_held_out_urls_apart(spark):
    good = [f"http://site{i}.com/news/article-{'abc'[i % 3]}" for i in range(200)]
    bad = [f"http://q{i}.net/es/xxqz-{'zqx'[i % 3]}qz" for i in range(200)]
    new = [f"http://w{i}.org/news/article-x" for i in range(50)] + [f"http://w{i}.org/xxqz-qzzq" for i in range(50)]
    pages = spark.createDataFrame(list(enumerate(good + bad + new)), "page_id long, url string")
    verdicts = [r.verdict for r in judge_urls(pages).orderBy("page_id").collect()][400:]
    assert verdicts == ["allow"] * 50 + ["block"] * 50


def test_models_do_not_see_what_rules_go_by(spark):
    cases = [("a.news.com", "/x/y/z9", "com/", "a.news/y/z0"), ("example.com", "/en/Story", "example.com/en/", "/story"),
             ("w.q.net", "/es/a/b12", "net/es/", "w.q/a/b0"), ("w.q.org", "/de/a", None, "w.q/a"), ("", "", None, "/"), ("com", "/a", "com/", "/a")]
    rows = spark.createDataFrame([c[:3] for c in cases], "host string, path string, rule string")
    got = [r[0] for r in rows.coalesce(1).select(unseen_by_rules(*map(F.col, rows.columns))).collect()]
    assert got == [c[3] for c in cases]


def test_urls_that_read_alike_are_allowed(spark):
    # Nothing but the parts that the rules name differs between allowed and blocked URLs.
    urls = [f"http://s{i}{end}/story-{i % 7}" for i in range(400) for end in (".com/a", ".net/es")] + [f"http://t{i}.org/a/story-1" for i in range(60)]
    verdicts = [r.verdict for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert verdicts[800:] == ["allow"] * 60


def test_counts_and_chances(spark):
    rows = spark.createDataFrame([("abab",), ("b",), (None,)], "t string")
    letters = Alphabet("ab")
    counts = count_grams(rows.coalesce(1), F.col("t"), letters, 2)["all"]
    assert counts[1, 2] == 2 and counts[2, 1] == 1 and counts[0, 1] == 1 and counts[0, 2] == 1 and counts[2, 0] == 2
    assert np.allclose(np.exp(log_chances(counts)).sum(axis=-1), 1)
