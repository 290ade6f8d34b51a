"""URL filters and preference pairs, on small rows made up for the tests."""

from pyspark.sql import functions as F

from curata.llm import preferences, url_reputation


def test_urls_are_judged_by_rule_and_then_by_reputation(spark):
    urls = [
        (1, "https://a.Example.net/en/1?x=/de/"), (2, "http://b.example.net/de/2#top"), (3, "no scheme"), (4, None),
        (5, "https://bad.org/x"), (6, "https://www.bad.org/x"), (7, "https://good.org"), (8, "https://new.org/fr/1"), (9, "x://"),
        *((100 + i, "https://bad.org/hot") for i in range(50)),
    ]
    pages = spark.createDataFrame([(i, url, "mine") for i, url in urls], "page_id long, url string, _size string")
    marks = [("bad.org", True)] * 40 + [("good.org", False)] * 60 + [("once.org", True)] + [(None, True), ("good.org", None)]
    outcomes = spark.createDataFrame(marks, "host string, bad boolean")
    judged = url_reputation.judge_urls(pages.drop("_size"), outcomes, ["net/"], ["example.net/en/", "org/fr/"])
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert found[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[2] == ("b.example.net", "/de/2", "net/", "block")
    assert found[3] == found[4] == found[9] == ("", "", None, "allow")
    assert found[5] == ("bad.org", "/x", None, "block") and found[100][3] == "block"
    assert found[7][3] == "allow" and found[8] == ("new.org", "/fr/1", "org/fr/", "allow")
    assert len(found) == len(urls)
    bounds = {r.host: r.lower for r in url_reputation.host_reputations(outcomes).collect()}
    assert bounds["bad.org"] > 0.5 > bounds["once.org"] > bounds["good.org"]
    assert url_reputation.judge_urls(pages.drop("_size"), outcomes.limit(0), ["net/"], []).count() == len(urls)


def test_new_hosts_are_judged_by_the_levels_above_them(spark):
    urls = ["https://new.bad.org/x", "https://new.good.org/x", "https://other.com/x", "https://fresh.worse/x", "https://first.unseen/x", "x"]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    marks = [(f"{name}.bad.org", True) for name in "abcd" for _ in range(20)] + [("good.org", False)] * 80 + [("fine.com", False)] * 80
    marks += [(f"{name}.worse", True) for name in "abcd" for _ in range(20)]
    outcomes = spark.createDataFrame(marks, "host string, bad boolean")
    found = {r.url: r.verdict for r in url_reputation.judge_urls(pages, outcomes, [], []).collect()}
    assert found == dict(zip(urls, ["block", "allow", "allow", "block", "allow", "allow"]))
    alone = {r.host: r.lower for r in url_reputation.host_reputations(outcomes).collect()}
    joined = {r.host: r.lower for r in url_reputation.host_reputations(outcomes, others=spark.createDataFrame([("new.bad.org",)], "host string")).collect()}
    assert alone == {host: joined[host] for host in alone} and joined.keys() - alone.keys() == {"new.bad.org"}


def test_prompt_is_the_longest_common_prefix(spark):
    # These chat turns are made up for the test.
    rows = [
        *((1, side, 0, "system", "be kind") for side in ("chosen", "rejected")),
        *((1, side, 1, "user", "hello") for side in ("chosen", "rejected")),
        (1, "chosen", 2, "assistant", "hello you"), (1, "rejected", 2, "assistant", "what"), (1, "chosen", 3, "user", "thanks"),
        (1, "chosen", 2, "assistant", "hello you"),
        *((2, side, 0, "user", "equal sides") for side in ("chosen", "rejected")),
        (3, "chosen", 0, "user", "one side only"),
        (4, "chosen", None, None, None), (4, "rejected", 0, "user", "x"), (None, "chosen", 0, "user", "x"), (5, None, 0, "user", "x"),
    ]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string").withColumn("rows", F.lit("own"))
    found = {(r.pair_id, r.part, r.turn, r.segment, r.trained) for r in preferences.preference_segments(turns).collect()}
    assert found == {
        (1, "prompt", 0, "<|system|>\nbe kind<|end|>\n", False),
        (1, "prompt", 1, "<|user|>\nhello<|end|>\n", False),
        (1, "chosen", 2, "<|assistant|>\nhello you<|end|>\n", True),
        (1, "chosen", 3, "<|user|>\nthanks<|end|>\n", False),
        (1, "rejected", 2, "<|assistant|>\nwhat<|end|>\n", True),
        (4, "chosen", None, "<|user|>\n<|end|>\n", False),
        (4, "rejected", 0, "<|user|>\nx<|end|>\n", False),
    }
    assert preferences.preference_segments(turns.limit(0)).count() == 0
