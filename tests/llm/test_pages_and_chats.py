"""Main text of web pages and reply order of conversations; pages and chat turns are made up."""

from wagerwatch.llm.quotes import reply_ordered
from wagerwatch.llm.wrappers import main_text


def test_article_without_its_surroundings(spark):
    def page(body, extra=""):
        return (f"<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a>Home</a></nav>"
                f"<div class='cookie-notice'>Cookies!</div><article><h1>Head &amp; line</h1>{body}"
                f"<div class='ad'>Buy</div><form>Name <input></form>{extra}</article><aside>More</aside>"
                "<footer>&copy;</footer></body></html>")

    plain = "<html><body><div id=menu>Menu</div><div class=content><p>Some <b>lo</b>ng text<p>goes here</div></body></html>"
    rows = [(1, "https://a.org/1", page("<p>One\n two.<p>Three")), (2, "https://a.org/2", page("<p>Four</p>" * 3)),
            (3, "https://a.org/3", page("<p>Five</p>", "<section class='comments'>Me too</section>")),
            (4, "http://b.org/", plain), (5, None, None), (5, "http://b.org/x", ""), (6, "http://c.org", "<p>cut <b")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [
        (1, "Head & line One two. Three"), (2, "Head & line Four Four Four"), (3, "Head & line Five"),
        (4, "Some long text goes here"), (5, ""), (5, ""), (6, "cut <b")]


def test_pages_of_other_layouts_keep_their_text(spark):
    article = "<body><div class=intro>Our site</div><article><p>News of the day</article></body>"
    post = "<body><div class=intro>Our site</div><div id=post-{0}><p>All about {0} and more</div></body>"
    rows = [(1, "http://a.org/1", article), (2, "http://a.org/2", article), (3, "http://a.org/3", post.format("owls")),
            (4, "http://b.org/4", post.format("cats")), (5, "http://b.org/5", post.format("dogs")),
            (6, None, article), (7, None, post.format("bees")), (8, "http://b.org/8", "<body><nav>Menu</nav></body>")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [
        (1, "News of the day"), (2, "News of the day"), (3, "All about owls and more"), (4, "All about cats and more"),
        (5, "All about dogs and more"), (6, "News of the day"), (7, "All about bees and more"), (8, "")]


def test_articles_beside_a_sidebar_keep_their_text(spark):
    page = ("<body><div class='{}'><article><p>All the news</p><div class=share>Share</div></article>"
            "<div class=sidebar>More</div><div id=comments><article>Me too</article></div></div></body>")
    rows = [(1, "http://a.org/1", page.format("content-sidebar-wrap").replace("Me too", "Hi")),
            (2, "http://b.org/2", page.format("plain")),
            (3, "http://c.org/3", "<body><div id=main class=has-sidebar><article>Long read</article><aside>x</aside></div>"),
            (4, "http://d.org/4", "<body><div class=post>A post of its own</div><div id=comments><article>Hm</article></div>")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts == {1: "All the news", 2: "All the news", 3: "Long read", 4: "A post of its own"}


def test_replies_follow_what_they_quote(spark):
    rows = [("c", 0, "user", "Hello there.\nHow are you?"), ("c", 1, "bot", "Another topic"),
            ("c", 2, "bot", "> how are you\nFine."), ("c", 3, "user", ">> Hello there.\n>> How are you?\n> Fine.\nGood!"),
            ("c", 4, "user", "> never said\nHm"), ("d", 0, "user", "> Fine.\nOther chat"), ("d", None, None, None),
            (None, 1, "user", "> Fine.\nx"), ("c", 1, "bot", "Another topic")]
    found = reply_ordered(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")).collect()
    assert sorted((tuple(r)[:2] + tuple(r)[3:] for r in found), key=str) == sorted([
        ("c", 0, "Hello there.\nHow are you?", None, 0, 0), ("c", 1, "Another topic", None, 1, 0),
        ("c", 1, "Another topic", None, 1, 0), ("c", 2, "Fine.", 0, 0, 1), ("c", 3, "Good!", 2, 0, 2),
        ("c", 4, "Hm", None, 4, 0), ("d", 0, "Other chat", None, 0, 0), ("d", None, "", None, None, 0),
        (None, 1, "x", None, 1, 0)], key=str)


def test_quotes_of_repeated_messages_mean_the_latest(spark):
    rows = [(0, "Shall we go?"), (1, "Yes"), (2, "Is it far?\nReally"), (3, "yes"), (4, "> yes\nGood"), (5, "Yes."),
            (6, "Really"), (7, "> Is it far?\n> Really\nNo"), (8, "> Yes\nFine")]
    found = reply_ordered(spark.createDataFrame([("c", turn, "user", text) for turn, text in rows],
                                                "conv_id string, turn int, role string, text string")).collect()
    assert {r["turn"]: r["parent_turn"] for r in found if r["parent_turn"] is not None} == {4: 3, 7: 2, 8: 5}
