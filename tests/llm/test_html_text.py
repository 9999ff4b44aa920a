from hearth.llm.html_text import extract_main_text, parse

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>%s
<footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    page = parse(PAGE % """<article><h1>A &amp; B</h1><p>one<b>two</b>
      three&nbsp;<br>four<p>five<div class="ad">Buy</div><script>var t="</p>";</script><!-- <p>no -->
      <form>Sign up</form><ul><li>six<li>seven</ul><section class="comments"><article>Nice!</article></section>
      </article>""")
    assert page.text(set()) == "A & B\n\nonetwo three four\n\nfive\n\nsix\n\nseven"


def test_main_text_without_a_mark_of_its_own():
    comments = '<div class="comments"><article class="comment">Nice, and much longer!</article></div>'
    assert parse(PAGE % f"<div><p>Main text</p></div>{comments}").text(set()) == "Main text"
    assert parse(PAGE % '<div><p>Main text</p></div><article class="comment">Nice!</article>').text(set()) == "Main text"
    assert parse(PAGE % '<div class="main-header">Top</div><div class="content"><p>Body</p></div>').text(
        set()) == "Top\n\nBody"
    assert parse(PAGE % '<div>Top</div><div id="main"><p>Body</p></div>').text(set()) == "Body"
    # The article counts although what holds it looks like a part without text.
    assert parse(PAGE % '<form><article><p>Main text</p></article></form>').text(set()) == "Main text"
    assert parse(PAGE % '<div class="with-sidebar"><article>Main text</article></div>').text(set()) == "Main text"


def test_cut_and_wrong_markup_is_read_as_far_as_it_goes():
    assert parse("<article><p>a < b</i></div><p>c &lt; d &am").text(set()) == "a < b\n\nc < d &am"
    assert parse("<article><p>a</p><p cla").text(set()) == "a"
    assert parse("<article><p>a</p><script>x").text(set()) == "a"
    assert parse("").text(set()) == ""


def test_subtrees_on_many_pages_of_a_host_are_template(spark):
    body = "<div><p>Welcome to the site</p></div><div><p>Text number {}</p><p>More of {}</p></div>"
    rows = [(k, f"http://one.example/{k}", body.format(k, k)) for k in range(12)]
    rows += [(99, "http://other.example/1", body.format(0, 0))]
    # The same passage in many articles is no template.
    rows += [(200 + k, f"http://one.example/a{k}", f"<article><p>Quoted</p><p>{k}</p></article>") for k in range(12)]
    rows += [(None, None, None), (7, "http://one.example/7", body.format(7, 7))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr(
        "*", "'x' as host", "'x' as page", "'x' as template")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert texts[3] == "Text number 3\n\nMore of 3" and texts[7] == "Text number 7\n\nMore of 7"
    assert texts[99].startswith("Welcome") and texts[205] == "Quoted\n\n5" and texts[None] == ""
    assert extract_main_text(pages.limit(0)).count() == 0


def test_names_that_say_what_a_text_is_about_stay():
    assert parse(PAGE % """<article><h2 id="social-effects">Social effects</h2><h2 id="comments">Comments</h2>
      <p>one</p><div class="related-work">Others found the same</div><div class="related-posts">More</div>
      <div class="share-buttons">Share</div></article>""").text(set()) == (
        "Social effects\n\nComments\n\none\n\nOthers found the same")


def test_boxes_that_a_site_repeats_inside_articles_are_template(spark):
    box, own = '<div class="box">Sign up today</div>', "<p>{0}</p><p>Quoted everywhere</p><div>Longer own text {0}</div>"
    article = lambda k, more: f"<article>{own.format(f'Number {k}')}{more}</article>"
    rows = [(k, f"http://one.example/{k}", article(k, box)) for k in range(8)]
    # Two pages don't make a template, nor does an article that several pages carry in a box.
    rows += [(20 + k, f"http://two.example/{k}", article(k, box if k < 2 else "")) for k in range(6)]
    rows += [(40 + k, f"http://three.example/{k}", f"<article><div>The same article</div></article><nav>{k}</nav>")
             for k in range(5)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    plain = "Number {0}\n\nQuoted everywhere\n\nLonger own text Number {0}"
    for k in range(8):
        assert texts[k] == plain.format(k)
    assert texts[20] == plain.format(0) + "\n\nSign up today" and texts[25] == plain.format(5)
    assert all(texts[40 + k] == "The same article" for k in range(5))


def test_very_long_pages(spark):
    long = "<article>" + "<p>word</p>" * 60_000 + "<div>" * 3_000 + "end"
    pages = spark.createDataFrame([(1, "http://one.example", long)], "page_id bigint, url string, html string")
    assert extract_main_text(pages).first().text == "\n\n".join(["word"] * 60_000 + ["end"])
