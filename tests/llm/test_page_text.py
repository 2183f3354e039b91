"""All pages here are made up for the tests."""

from fleetpulse.llm.page_text import extract_text

SCHEMA = "page_id long, html string, text string"
PAGES = {
    # A layout that the training pages don't have.
    """<!doctype html><html><head><title>Owls &amp; more</title><style>p{}</style><body><div role="navigation"><a href=/a>One</a><a href=/b>Two</a></div>
    <div class="cookie-banner">We keep cookies. <button>Fine</button></div><main><h1>Owls &amp; more</h1><p>Owls
    hunt\tby   night, and <b>most</b> of them<br>hear better than they see.<p>They are quiet.<script>var x = "<p>no</p>";</script>
    <!-- a comment --></main><aside>Other birds that people like to read about on this site</aside>
    <ol class="comment-list"><li>I saw one last night near the old barn behind our house.</li></ol><footer>&copy; Birds</footer>""": "Owls & more\nOwls hunt by night, and most of them hear better than they see.\nThey are quiet.",
    # Class names that tell a post's tags and the page's layout.
    """<body class="home right-sidebar"><article class="post type-post tag-economy comments-open"><p>Eggs cost more again this week.</p><p>The hens of the valley lay less in the cold, and feed is dear.</p></article>
    <div class="post-comments"><p>We keep our own hens now and have more eggs than we can eat.</p></div>""": "Eggs cost more again this week.\nThe hens of the valley lay less in the cold, and feed is dear.",
    """<div class="content has-sidebar"><div class="post tag-search"><p>The lost dog is home.</p><p>A miller found it by the weir on Sunday and gave it some bread.</p></div></div>
    <div class="sidebar"><p>Ask at our desk for help with lost and found things of all kinds.</p></div>""": "The lost dog is home.\nA miller found it by the weir on Sunday and gave it some bread.",
    # A page that stands in one form as a whole.
    """<body><form action="/page.aspx"><div class="menu"><a href="/">Home</a> <a href="/b">Boats</a></div><div id="content"><h1>The ferry rests</h1><p>The ferry stays in the harbour until
    the storm is over, its owner said on Friday.</p><p>Mail comes by road.</p></div><div class="footer"><p>Made by the harbour office for all who live here.</p></div></form>""": "The ferry rests\nThe ferry stays in the harbour until the storm is over, its owner said on Friday.\nMail comes by road.",
    # Stray quotation marks in tags.
    """<article><p>Read <a href=/it's>the whole story</a> of the well.</p><p class=x">It's deep, and nobody has seen its ground.</p></article>""": "Read the whole story of the well.\nIt's deep, and nobody has seen its ground.",
    # Sections named after what they are about.
    """<main><h1>The inn</h1><section id="menu"><h2>What they cook</h2><p>There is soup on every day of the week and fish on Fridays.</p></section>
    <section id="search"><p>The inn is hard to find, so ask at the mill for the way.</p></section><section id="comments"><p>We ate there twice and liked the soup very much indeed.</p></section></main>""": "The inn\nWhat they cook\nThere is soup on every day of the week and fish on Fridays.\nThe inn is hard to find, so ask at the mill for the way.",
    # Reader comments under a French and a German article.
    """<article><h1>Le vieux pont</h1><p>Le pont de pierre sera fermé tout l'hiver pour des travaux.</p></article><div class="commentaires"><p>Il était temps, car les pierres tombent depuis des années.</p></div>""": "Le vieux pont\nLe pont de pierre sera fermé tout l'hiver pour des travaux.",
    """<article><p>Die Mühle mahlt wieder, und das Brot wird billiger.</p><section id="kommentare"><p>Das freut mich sehr, denn ich backe jede Woche zwei Brote.</p></section></article>""": "Die Mühle mahlt wieder, und das Brot wird billiger.",
    "": "",
    "<p>": "",
    "Only some plain text without any markup at all": "Only some plain text without any markup at all",
    "<article><p>An unfinished page that ends in the mid": "An unfinished page that ends in the mid",
    "<article><p>1 &lt; 2 &#233; and then some more words &am": "1 < 2 é and then some more words &am",
}


def test_pages(spark):
    rows = [(i, x, "clash") for i, x in enumerate(PAGES)] + [(90, None, "clash"), (91, "<article>" + "<p>Words in a very long page.</p>" * 20_000, ""), (0, next(iter(PAGES)), "")]
    got = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    want = dict(enumerate(PAGES.values())) | {90: "", 91: "\n".join(["Words in a very long page."] * 20_000)}
    for x in got:
        assert x.text == want[x.row.page_id]
        assert x.n_chars == len(x.text)
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []
