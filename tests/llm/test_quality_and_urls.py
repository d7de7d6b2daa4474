"""Quality rules and URL verdicts on texts and addresses made up for the test."""

from __future__ import annotations

import random
import re

from caseflow.llm import quality, urls

GOOD = "the river rose for days and nobody in the village thought of leaving it until the last boat was gone"


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_measures_match_plain_counts():
    draw = random.Random(2)
    for _ in range(300):
        text = "".join(draw.choices(["a", "b ", "a b a b ", "\n", "\x1c", "\xa0", "é#", "|", "a\tb\n"], k=draw.randrange(40)))
        assert quality.measures(text)[:5] == plain_measures(text)
    assert quality.measures(None)[:5] == (0, 0, 0, 0, 0)


def test_rules_outvote_each_other(documents):
    draw = random.Random(1)
    good = [" ".join(draw.sample(GOOD.split(), 20)) + "." for _ in range(60)]
    bad = [" ".join(f"{w.upper()}*#$!!" for w in draw.sample(GOOD.split(), 18)) for _ in range(15)]
    rows = [*enumerate(good + bad), (500, None), (501, ""), (502, "short text"), (503, "one two three four five six " * 40)]
    got = {r.row.doc_id: r.kept for r in quality.assess(documents(rows).selectExpr("*", "1 AS kept", "2 AS m")).collect()}
    assert sorted(i for i, kept in got.items() if kept) == list(range(60))
    assert quality.assess(documents([])).count() == 0


def test_url_parts_rules_and_model(spark):
    known = {
        None: ("", "", None), "": ("", "", None), "no-scheme.example.net/en/": ("", "", None),
        "https://A.Example.NET/en/x?q=/de/": ("a.example.net", "/en/x", "example.net/en/"),
        "http://example.net/de/#top": ("example.net", "/de/", "net/"), "http://badexample.com/de/": ("badexample.com", "/de/", None),
        "x://example.org": ("example.org", "", None), "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/"),
        "http://a://b/c": ("a:", "//b/c", None), "http://www.É.org/fr/": ("www.É.org", "/fr/", "org/fr/"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(known)], "page_id long, url string").selectExpr("*", "1 AS rule")
    model = urls.train(urls.labelled_urls(spark))
    got = {r.id: r for r in urls.judge(pages, model, urls.RULES).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(known))] == list(known.values())
    assert all(r.verdict == urls.RULES[r.rule] for r in got.values() if r.rule)
    unseen = {"https://mega-casino.info/a": "block", "https://cheap-pills-online.info/en/5": "block", "https://free-bets.info/q": "block",
              "https://www.botanic-garden.info/en/5": "allow", "https://news.mountain-press.info/fr/2": "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(unseen)], "page_id long, url string")
    assert {r.id: r.verdict for r in urls.judge(pages, model, {}).collect()} == dict(enumerate(unseen.values()))


def test_ordinary_sites_are_kept(spark):
    sites = """github.com/apache/spark en.wikipedia.org/wiki/Tea www.bbc.co.uk/news www.essex.ac.uk/study www.nytimes.com/section/world
    stackoverflow.com/questions/11 www.gov.uk/browse/tax arxiv.org/abs/1706.03762 www.spiegel.de/politik www.lemonde.fr/sport docs.python.org/3
    www.nhs.uk/conditions/flu www.allrecipes.com/recipe/7 www.ikea.com/gb www.who.int/news medium.com/@anna/notes www.reuters.com/markets
    www.rathaus-bonn.de www.adac.de/reise www.sussex.gov/libraries""".split()
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(sites)], "page_id long, url string")
    judged = urls.judge(pages, urls.train(urls.labelled_urls(spark)), {}).collect()
    assert [r.host for r in judged if r.verdict == "block"] == []
    assert urls.judge(pages.limit(0), urls.train(urls.labelled_urls(spark)), {}).count() == 0
