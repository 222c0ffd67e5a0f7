import pytest

from loanlens.llm import articles, layouts

# The pages are made up for these tests.
BLOG = """<!doctype html><html><head><title>Canals</title><style>.a{}</style></head><body class="home page">
<div id="cookie-notice"><p>We use cookies to improve your visit. You can change this at any time in your browser.</p><button>Accept</button></div>
<header class="site-header"><a href="/">The Barge</a><nav><ul><li><a href="/a">Boats</a><li><a href="/b">Locks</a></ul></nav></header>
<div class="wrapper"><main><article class="post">
<h1>How a lock&nbsp;works</h1>
<div class="entry-content"><p>A lock lifts boats from one level to the next &amp; back again.
It has two gates, and water runs in by its own weight.</p>
<div class="advert">Buy paint for your boat today. It lasts for years and dries in an hour.</div>
<h2>Filling</h2><p>The upper sluice opens first. <a href="/s">Sluices</a> are small doors in the gate.<br>Then the boat rises.</p>
<ul><li>Close the lower gate.<li>Open the upper sluice.</ul>
<aside class="related"><h3>Read next</h3><ul><li><a href="/x">Tunnels</a><li><a href="/y">Bridges</a></ul></aside>
<p>When the levels are equal, the upper gate opens with a gentle push.</p></div>
</article>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>I worked on a lock for twenty years, and this is just how we did it every day.</p></div>
<div class="comment"><p>Thank you for this clear text! My children now want to see one, so we will go in spring.</p></div>
<form><label>Your comment</label><textarea>Type here</textarea><button>Send</button></form></section></main>
<aside class="sidebar"><p>The Barge is written by people who live on boats.</p></aside></div>
<footer>&copy; The Barge. All rights reserved.</footer><script>var a = "</p><p>no text";</script></body></html>"""
BLOG_TEXT = """How a lock works
A lock lifts boats from one level to the next & back again. It has two gates, and water runs in by its own weight.
Filling
The upper sluice opens first. Sluices are small doors in the gate. Then the boat rises.
Close the lower gate.
Open the upper sluice.
When the levels are equal, the upper gate opens with a gentle push."""

OLD = """<html><body><div id=menu><a href=1>Home</a> | <a href=2>News</a> | <a href=3>Contact</a></div>
<h1>Flood report</h1><P>The river rose by two metres during the night.<P>By noon the water had gone down again, and the road was open.
<div class=footer>Page last changed in May.</div>"""


@pytest.fixture(scope="module")
def model():
    return articles.train()


def test_main_text_of_whole_pages(model):
    old = "Flood report\nThe river rose by two metres during the night.\nBy noon the water had gone down again, and the road was open."
    assert model.texts([BLOG, OLD]) == [BLOG_TEXT, old]


def test_pages_that_were_not_trained_on(model):
    """Of what is kept and of what should be, at least 95 % of the characters are the same."""
    right = kept = wanted = 0
    for html in layouts.labelled_pages(200, seed=77):
        page = articles.Page(html)
        truth = articles.marked(page)
        main = articles.Forest([page], model.numbers).log_odds(model.weights, model.pairs)[0] > 0
        for node, text, _ in page.texts:
            right += len(text) * (truth[node] and main[node])
            kept += len(text) * main[node]
            wanted += len(text) * truth[node]
    assert right / kept > 0.95 and right / wanted > 0.95


def test_message_passing_equals_summing_over_all_labels(model):
    page = articles.Page("<body><div class=menu>a<p>b</div><article>c<ul><li>d</ul></article>")
    forest = articles.Forest([page], model.numbers)
    odds, joint = forest.log_odds(model.weights, model.pairs)
    n = len(page.tags)
    own = [sum(model.weights[t] for k, t in zip(forest.nodes, forest.traits, strict=True) if k == node) for node in range(n)]
    total, main, both = 0.0, [0.0] * n, [0.0] * n
    for states in range(1 << n):
        label = [states >> k & 1 for k in range(n)]
        score = sum(own[k] * label[k] for k in range(n)) + sum(model.pairs[label[page.parents[k]], label[k]] for k in range(1, n))
        chance = 2.718281828459045**score
        total += chance
        for k in range(n):
            main[k] += chance * label[k]
            both[k] += chance * label[k] * (k > 0 and label[page.parents[k]])
    for k in range(n):
        assert 1 / (1 + 2.718281828459045 ** -odds[k]) == pytest.approx(main[k] / total)
        assert k == 0 or joint[k, 1, 1] == pytest.approx(both[k] / total)


def test_broken_markup_is_read_once():
    for html in ("<!--" * 50_000, '<a b="' * 50_001, "<a " * 50_000, "<div>" * 5_000 + "x", "<p><b>" * 50_000, "a < b > c &amp &#x110000; &", "</p></x><"):
        articles.Page(html)
    assert [t for _, t, _ in articles.Page("1 < 2<p title='a > b'>c</p><!-- <p>d</p> --><script>e</script>").texts] == ["1 < 2", "c"]


def test_rows_keep_their_columns(spark, model):
    rows = [(1, "u", BLOG, "old text", 5), (None, None, None, None, None), (2, "", "", "", 0), (1, "u", BLOG, "old text", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, `a.b` int")
    found = articles.extract_articles(pages, model)
    assert found.columns == ["page_id", "url", "a.b", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, "u", 5, BLOG_TEXT)] * 2 + [(None, None, None, ""), (2, "", 0, "")], key=str)
    assert articles.extract_articles(pages.limit(0), model).count() == 0
