import random
import re

from tidewater.llm.url_rules import DEFAULT_RULES, RuleAutomaton, judge_urls


def fits(rule: str, text: str) -> bool:
    """The rule as a regular expression."""
    host, _, path = rule.partition("/")
    glob = lambda part, wild: "".join({"*": wild + "*", "?": wild}.get(c, re.escape(c)) for c in part)
    pattern = r"[^/]*\." + glob(host, "[^/]") + ("/" + glob(path, ".") if "/" in rule else "")
    return re.match(pattern, text, re.DOTALL) is not None


def test_automaton_agrees_with_regular_expressions():
    pick = random.Random(5)
    rules = ["".join(pick.choices("ab.*?", k=pick.randint(1, 5))) + "/" + "".join(pick.choices("ab/*?", k=pick.randint(0, 5))) for _ in range(60)]
    texts = ["." + "".join(pick.choices("ab./", k=pick.randint(0, 14))) for _ in range(600)] + ["", "."]
    found = RuleAutomaton(rules).matches(texts)
    for k, rule in enumerate(rules):
        assert found[:, k].tolist() == [fits(rule, t) for t in texts], rule
    assert found.any() and not found.all()


def test_verdicts(spark):
    cases = [
        ("https://net/", "net", "/", "net/", "block"),
        ("http://www.Example.NET/en/a?b#c", "www.example.net", "/en/a", "example.net/en/", "allow"),
        ("http://example.net/de", "example.net", "/de", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("x://a.example.com/de/1", "a.example.com", "/de/1", "example.com/de/", "block"),
        ("x://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
        ("x://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"),
        ("x://a?u=http://c.net/", "a", "", None, "allow"),
        ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("x://ÄB.net/\n" + "y" * 100_000, "Äb.net", "/\n" + "y" * 100_000, "net/", "block"),
    ]
    pages = spark.createDataFrame([(k, c[0], "old", "old") for k, c in enumerate(cases * 2)], "page_id int, url string, rule string, verdict string")
    judged = judge_urls(pages)
    assert judged.columns == ["page_id", "url", "rule", "verdict", "host", "path"]
    assert [tuple(r) for r in judged.orderBy("page_id").select("url", "host", "path", "rule", "verdict").collect()] == cases * 2
    assert judge_urls(pages.limit(0)).count() == 0
    assert judge_urls(pages, DEFAULT_RULES, otherwise="block").where("url = ''").first()["verdict"] == "block"
