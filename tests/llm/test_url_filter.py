"""Rules and the model of the URL filter."""

import pytest

from papyra.llm import url_filter

# addresses made up for the test
BLOCKED = ["poker", "cash-poker", "win-slots", "win-cash", "casino", "poker-win", "casino-slots", "bets", "poker-bets", "slots-win", "big-casino", "free-slots", "bets-casino", "win-poker"]
ALLOWED = ["river", "harbour", "school", "bakery", "library", "museum", "weather", "city-news", "gardens", "history", "old-library", "city-museum", "news", "garden-weather"]
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"), ("allow", "net/"), ("block", "a.org/fr")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"http://{name}.example.{end}/en/{k}", label) for names, label in ((BLOCKED[:12], 1), (ALLOWED[:12], 0)) for k, name in enumerate(names) for end in ("com", "org")]
    return url_filter.fit_url_model(spark.createDataFrame([*rows, ("http://x/", None), (None, 0)], "url string, blocked int"), share=0.5)


def test_rules_and_parts(spark, model):
    cases = {
        "HTTP://WWW.Example.NET/en/a?b=/c": ("www.example.net", "/en/a", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net": ("example.net", "", None, None),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://a.example.com/de/#/fr": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://b.a.org/fr/x": ("b.a.org", "/fr/x", "a.org/fr", "block"),
        "http://a.org?http://b.net/": ("a.org", "", None, None),
        "net/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None), "://": ("", "", None, None),
        "http://a\nb.net/\n": ("a\nb.net", "/\n", "net/", "block"),
        "http://é.com/" + "long/" * 20_000: ("é.com", "/" + "long/" * 20_000, None, None),
    }
    rows = [(i, url, "old", 1) for i, url in enumerate([*cases, *cases])]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "id int, url string, Host string, row int"), model, RULES).collect()
    assert len(got) == len(rows)
    for row in got:
        host, path, rule, verdict = cases[row.url]
        assert (row.host, row.path, row.rule, row.row) == (host, path, rule, 1) and row.verdict in ([verdict] if verdict else ["allow", "block"])


def test_unseen_hosts_are_told_apart(spark, model):
    urls = spark.createDataFrame([(f"https://m.{name}.example.net/fr/{k}", label) for names, label in ((BLOCKED[12:], "block"), (ALLOWED[12:], "allow"))
                                  for k, name in enumerate(names)], "url string, wanted string")
    judged = url_filter.judge_urls(urls, model)
    assert [r.verdict for r in judged.collect()] == [r.wanted for r in urls.collect()]
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_one_label_is_refused(spark):
    with pytest.raises(ValueError):
        url_filter.fit_url_model(spark.createDataFrame([("http://a/", 1)], "url string, blocked int"), share=0.5)
