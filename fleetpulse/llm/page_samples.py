"""Small labelled pages, made up to train the text extractor: a ``+`` before a block marks main text."""

PAGES = [
    """<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><div class="ad">Buy two lamps and pay for one this week only.</div>
    <article><h1>+Rain ends a dry month</h1><p>+After five weeks without a drop the valley saw heavy rain on Monday, and farmers spoke of relief.</p><p>+At last.</p>
    <p>+The wells had been low since spring, the <a href="/w">water board</a> said in its weekly report on the state of the region.</p></article>
    <footer>&copy; Valley Post &middot; All rights are reserved by the owners of this page.</footer></body></html>""",
    """<html><body><header><a href="/">The Lantern</a><p>News from the harbour since the old days of sail</p></header><div id="cookie-notice"><p>We use cookies to make this site work better for all readers.</p>
    <button>Accept</button></div><main><h1>+How to mend a net</h1><p>+Lay the net flat.</p><p>+Cut away the torn meshes until only whole knots are left, and count the rows on both sides of the hole.</p>
    <ul><li>+A needle</li><li>+Twine of the same strength</li></ul><p>+Then knot row by row.</p></main><aside><h3>Most read</h3><ul><li><a href="/1">Ten knots to know</a></li><li><a href="/2">Boats for sale</a></li></ul></aside>
    <section class="comments"><h3>Two comments</h3><p>I tried this on my own net last week and it held very well, many thanks for the clear guide.</p><p>Nice!</p></section></body></html>""",
    """<html><body><div class="menu"><a href="/a">Start</a> <a href="/b">About us</a> <a href="/c">Contact</a></div><div class="content"><h2>+A walk round the lake</h2>
    <p>+The path begins at the mill and follows the shore for two hours, with a bench at every bend.</p><blockquote>+Nobody hurries here.</blockquote><p>+Dogs must be on a lead.</p>
    <div class="share">Share this page with your friends</div><div class="related"><p>You may also like these walks in the hills near the town</p></div></div>
    <form action="/s"><label>Your address</label><p>Leave your address and we will write to you once a month with new walks.</p></form><div class="footer"><p>Made by the lake council with help from many people.</p></div></body></html>""",
    """<html><body><table><tr><td><a href="/x">Index</a></td><td><a href="/y">Archive</a></td></tr></table><h1>+On bread</h1><p>+Flour, water, salt and time are all that a good loaf needs, and time is what most of us lack these days.</p>
    <p>+Wait.</p><p>+Let the dough rest overnight in a cool place and bake it in the morning while the oven is at its hottest.</p><p><a href="/p">Previous page</a> <a href="/q">Next page</a></p></body></html>""",
    """<html><body><article><header><h1>+The clock tower stands still</h1></header><p>+For the first time in ninety years the hands have stopped.</p><p><a href="/clock">+Read how it was built</a></p><p>+The council wants to repair it by June.</p>
    <div class="advert"><p>New clocks for every room, now at half the price in our town shop.</p></div><p>+Until then the bells are silent.</p><footer><p>Filed under town news by the desk on a quiet Sunday evening</p></footer>
    <div id="comments"><p>My grandfather wound that clock every week for thirty years, and it never lost a minute.</p></div></article></body></html>""",
    """<div class="sidebar"><h4>Weather</h4><p>Sunny with some clouds in the north and a light wind from the sea.</p></div><div class="post"><p>+Today I planted beans.</p><p>+They need warm soil, a pole to climb and little else, which is why I like them more than peas.</p></div>
    <div class="newsletter"><p>Get our letter every Friday with tips for the garden and the kitchen.</p></div>""",
    """<html><body class="single has-sidebar"><div id="site-header"><p>The Mill Gazette, read in the valley since the first wheel turned</p></div><article class="post type-post tag-economy tag-search"><h1>+Flour gets dearer</h1>
    <p>+The mill asks a tenth more for each sack from next week on, as the harvest was small.</p><p>+Bakers are worried.</p><div class="post-tags"><p>Filed under flour, harvest, prices and other things of the valley</p></div></article>
    <div class="comment-list"><p>Then I will bake with rye again, as my mother did in the lean years.</p></div></body></html>""",
    """<html><body><div class="content has-sidebar"><div class="post type-post tag-social"><h2>+A bridge for walkers</h2><p>+The new bridge opens in spring and spares walkers the long way round by the ford.</p><p>+It is made of oak.</p></div></div>
    <div class="right-sidebar"><p>Our shop has maps of all the paths in the valley and the hills.</p></div></body></html>""",
]
