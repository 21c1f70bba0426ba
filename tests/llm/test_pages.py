"""Operators on web pages; all pages and addresses are made up for the tests."""

from logferry.llm.html_text import main_text, with_main_text
from logferry.llm.url_filter import RULES, Rule, judge_urls

PAGE = """<html><head><title>t</title><script>var x = "<p>no</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy &amp; save.</div>
<article><h1>A &lt;title&gt;</h1><p>First <b>bold</b>
 text.<br>More.<p>Second&nbsp;one.</p><div class="comments"><p>I disagree.</p></div></article>
<footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A <title>\nFirst bold text. More.\nSecond one."


def test_page_without_article_uses_ratios():
    text = "A sentence of some length, with commas, that reads like the text of an article. " * 3
    assert main_text(f"<div><span>x</span></div><div><p>{text}</p></div><ul><li>a</li><li>b</li></ul>") == text.strip()
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_text_outside_a_teaser_article_is_kept():
    text = "A sentence of some length, with commas, that reads like the text of an article. " * 3
    found = main_text(f"<article><p>Read this.</p></article><div><p>{text}</p><p>{text}</p></div><ul><li>a</li><li>b</li></ul>")
    assert found.count(text.strip()) == 2 and not found.endswith("b")


def test_short_texts_of_an_unmarked_article_are_kept():
    text = "A sentence of some length, with commas, that reads like the text of an article. " * 3
    menu = "<ul><li><a href='/'>Home</a></li><li>News</li></ul>"
    found = main_text(f"{menu}<div><h2>A heading of a text</h2><p>{text}</p><ul><li>one</li><li>two</li></ul><h3>More</h3><p>{text}</p></div>{menu}")
    assert found.split("\n") == ["A heading of a text", text.strip(), "one", "two", "More", text.strip()]


def test_null_pages_have_empty_text(spark):
    frame = spark.createDataFrame([(1, None), (2, PAGE)], "page_id long, html string")
    assert [(r.page_id, r.n_chars) for r in with_main_text(frame).orderBy("page_id").collect()] == [(1, 0), (2, len(main_text(PAGE)))]
    assert with_main_text(frame.limit(0)).count() == 0


def test_longest_fitting_rule_decides(spark):
    urls = {
        "http://A.Example.org/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://example.org/en/12#a": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"),
        "http://org": ("org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "http://x.net\n/a": ("x.net\n", "/a", None, "allow"),
        None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(frame).orderBy("page_id").collect()]
    assert found == list(urls.values())
    assert judge_urls(frame.limit(0)).count() == 0


def test_templates_of_known_bad_pages_are_blocked(spark):
    urls = [f"http://a.net/shop/{i}" for i in range(40)] + [f"http://a.net/news/{i}" for i in range(40)]
    rules = [Rule("block", "a.net", f"/shop/{i}") for i in range(1, 4)] + [Rule("allow", "a.net", f"/news/{i}") for i in range(1, 4)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule IS NULL")
    verdicts = {(r.template.split("/")[0], r.verdict) for r in found.collect()}
    assert verdicts == {("shop", "block"), ("news", "allow")}
    assert len(RULES) == 5


def test_branches_without_known_pages_do_not_take_over_their_siblings_share(spark):
    urls = [f"http://a.net/{lang}/{i}" for lang in ("de", "en", "es") for i in range(40)] + [f"http://a.net/{i}/x" for i in range(3)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [Rule("block", "a.net", "/de/1")])
    verdicts = {(r.path.split("/")[1], r.verdict) for r in found.where("rule IS NULL").collect()}
    assert verdicts == {("de", "block"), *((x, "allow") for x in ("en", "es", "0", "1", "2"))}


def test_templates_tell_deep_paths_apart(spark):
    urls = [f"http://a.net/a/b/c/d/{kind}/{i}" for kind in ("shop", "news") for i in range(40)]
    rules = [Rule("block", "a.net", "/a/b/c/d/shop/1"), Rule("allow", "a.net", "/a/b/c/d/news/1")]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule IS NULL")
    assert {(r.path.split("/")[5], r.verdict) for r in found.collect()} == {("shop", "block"), ("news", "allow")}
