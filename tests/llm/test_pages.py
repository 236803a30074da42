"""URL rules and main-text extraction on made-up pages."""

from ledgermatch.llm.main_text import blocks_of, extract_main_text, train
from ledgermatch.llm.training_pages import labelled_pages
from ledgermatch.llm.url_filter import filter_urls, site_rule


def test_the_longest_site_rule_wins(spark):
    urls = {"http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
            "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
            "http://x.net/es/a#b": ("x.net", "/es/a", "net/es/", "block"), "http://x.net/es": ("x.net", "/es", None, "allow"),
            "http://casino-one.org/": ("casino-one.org", "/", None, "block"), "http://b.com": ("b.com", "", None, "allow"),
            "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_a_long_rule_list_gives_what_trying_every_rule_gives(spark):
    sites = [f"site{k}.org/{'ab'[k % 2] * (k % 3)}" for k in range(100_000)] + ["org/", "x.site5.org/b"]
    urls = [f"http://{sub}site{k}.org/{path}" for k in (0, 1, 4, 5, 99_999, 100_000) for sub in ("", "x.", "my") for path in ("", "aab", "bb")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.rule for r in filter_urls(pages, [site_rule(s, "block") for s in sites]).collect()}
    for k, url in enumerate(urls):
        host, path = url[7:].split("/")
        fits = [s for s in sites if path.startswith(s.split("/")[1]) and f".{host}".endswith("." + s.split("/")[0])]
        assert found[k] == max(fits, key=len)


def test_main_text_of_unseen_layouts(spark):
    labeller = train(labelled_pages())
    right = total = 0
    for html in labelled_pages(100, seed=50):
        blocks = blocks_of(html)
        right += sum(b[3] == label for b, label in zip(blocks, labeller.labels(blocks)))
        total += len(blocks)
    assert right / total > 0.97
    page = ('<html><head><title>T</title><script>"</p>"</script></head><body><nav><ul><li><a href="/a">Menu</a></ul></nav>'
            '<article><h1>A &amp; B</h1><p>First  <b>bold</b>\n text.<p>Second one, which is unclosed.</article>'
            '<footer>&copy; owner</footer></body></html>')
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<<>&")], "page_id long, html string")
    found = {r.page_id: r.main_text for r in extract_main_text(pages, labeller).collect()}
    assert found[1] == "A & B\n\nFirst bold text.\n\nSecond one, which is unclosed."
    assert found[2] == found[3] == ""


def test_only_skipped_elements_take_their_content_along():
    page = ('<title-bar>Bar</title-bar><p>One<svg-icon name="x"></svg-icon></p><p>Two <svg viewBox="0 0 1 1"/>three</p>'
            '<SVG/><p>Four</p><svg a="/"><text>drawn</text></svg ><script>code</script x><p>Five</p><title>T</title>')
    assert [b[0] for b in blocks_of(page)] == ["Bar", "One", "Two three", "Four", "Five"]


def test_markup_is_read_as_browsers_read_it():
    page = ("<p>One <a href=http://x/it's>isn't</a> lost</p><!--><p>Two</p><!---><p>Three</p><!-- a > b --!><p>Four</p>"
            "<p title = \"a > b\" it's>Five</p><p title=\"it's\" lang='\">'>Six</p><!-- <p>hidden</p>")
    assert [b[0] for b in blocks_of(page)] == ["One isn't lost", "Two", "Three", "Four", "Five", "Six"]
