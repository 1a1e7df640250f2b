"""URL verdicts: rules, and trees on URLs that no rule fits."""

from __future__ import annotations

from racemart.llm import urls

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/de/": "block"}


def judged(spark, addresses: list[str | None], rules: dict[str, str] = RULES) -> dict:
    pages = spark.createDataFrame([(i, url, "x", "y") for i, url in enumerate(addresses)], "page_id long, url string, host string, label string")
    return {row["page_id"]: row for row in urls.judge(pages, rules).collect()}


def test_rules(spark):
    rows = judged(spark, [
        "https://A.Example.ORG/es/1?x=1", "http://example.org/en/12#a", "http://example.org/en/2", "http://notexample.org/es/1",
        "http://b.com/de/", "http://example.org", None, "no address", "http://x.net?q=://y/z",
    ])
    assert [rows[i]["rule"] for i in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "org/", "com/de/", None, None, None, None]
    assert [rows[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (rows[0]["host"], rows[0]["path"]) == ("a.example.org", "/es/1")
    assert [(rows[i]["host"], rows[i]["path"]) for i in (5, 6, 7, 8)] == [("example.org", ""), ("", ""), ("", ""), ("x.net", "")]
    assert {rows[i]["verdict"] for i in range(9)} <= {"allow", "block"}


def test_trees_learn_lexical_signs(spark):
    good = [f"http://site{i}.{end}/articles/story-{'abcdefgh'[i % 8]}" for i in range(40) for end in ("org", "net")]
    bad = [f"http://site{i}.{end}/de/{i * 7919}?id={i * 104729}&ref={i * 31}&sid={i}" for i in range(40) for end in ("com", "net")]
    rows = judged(spark, good + bad, {"org/": "allow", "com/de/": "block"})
    free = {i: row for i, row in rows.items() if row["rule"] is None}
    right = sum(row["verdict"] == ("allow" if i < len(good) else "block") for i, row in free.items())
    assert len(free) == 80 and right >= 76


def test_no_rules_and_no_pages(spark):
    assert {row["verdict"] for row in judged(spark, ["http://a.org/", None], {}).values()} == {"allow"}
    assert judged(spark, []) == {}
