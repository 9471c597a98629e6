import pytest

from deskmetrics.llm import page_text as pages

CASES = [
    ("<article><h1>A title</h1><p>One &amp; <b>two</b>\n three.<p>Four</article>", "A title\nOne & two three.\nFour"),
    ("<nav>menu</nav><article><p>Text<br>goes on</p><aside>note</aside></article><footer>end</footer>", "Text goes on"),
    ("<body><header>site</header><main><p>Only main</p><form>ask</form></main></body>", "Only main"),
    ("<div class='cookie-notice'>ok?</div><div><p>No article</p></div><div id='comments'><p>first!</p></div>", "No article"),
    ("<article><p>Kept</p><section class='comments'><article><p>reader</p></article></section></article>", "Kept"),
    ("<article><p>a</p><script>var t='</p>';</script><ul><li>b<li>c</ul></article>", "a\nb\nc"),
    ("<article><p>cut &am", "cut &am"), ("<article><p><b>open<p>next</article>", "open\nnext"),
    ("<article class='post comments-open'><p>Open</p></article>", "Open"), ("<article class='notice'><p>Is one</p></article>", "Is one"),
    ("<div class='site no-sidebar'><p>Wide</p><div class='site-footer'>end</div></div>", "Wide"),
    ("<div class='search'><nav>menu</nav><article><p>Held</p></article></div>", "Held"),
    ("<body><form><nav>menu</nav><article><p>In a form</p><form>ask</form></article></form></body>", "In a form"),
    ("<body><form><nav>menu</nav><main><p>Main in a form</p></main></form></body>", "Main in a form"),
    ("<body><form><nav>menu</nav><div><p>All in a form</p></div></form></body>", "All in a form"),
    ("<main><h1>Top</h1><div class='overlay'><article><p>Under it</p></article></div></main>", "Under it"),
    ("<article><p>Own</p></article><div class='promo'><article><p>Teaser</p></article></div>", "Own"),
    ("<main><p>Own</p><div class='post-comments'><article><p>reader</p></article></div></main>", "Own"),
    ("<div class='related'><article><p>Only one</p></article></div>", "Only one"),
    ("plain text", "plain text"), ("", ""), (None, ""), ("<p", ""), ("<article></article>", ""),
]


@pytest.mark.parametrize("html, text", CASES)
def test_main_text(html, text):
    assert pages.main_text(html) == text


def site(spark, n):
    """Made-up pages of one host whose teaser carries no telling mark-up, and a page of another host."""
    rows = [(i, f"https://Site.example/{i}", f"<body><div><span>Read our other stories</span></div><div><p>Story {i} text</p></div></body>") for i in range(n)]
    return spark.createDataFrame([*rows, (n, "http://other.example", "<div>Read our other stories</div>")], "page_id bigint, url string, html string")


def test_parts_that_recur_on_a_site_are_removed(spark):
    found = site(spark, 30)
    texts = {r.page_id: r.text for r in pages.page_text(found, pages.site_templates(found)).collect()}
    assert texts == {i: f"Story {i} text" for i in range(30)} | {30: "Read our other stories"}


TEASER = "<div><span>Read our other stories</span></div>"
# Made-up pages of one site, with {i} for the page's number, and their texts.
SITES = [
    ("<main><p>Story {i}</p>" + TEASER + "<p>Closed on Monday</p></main>", "Story {i}"),
    ("<main><header><h1>Title {i}</h1></header><section><p>Closed on Monday</p></section>Text</main>", "Title {i}\nText"),
    ("<article><h2>Summary</h2><p>Story {i}</p>" + TEASER + "<ul><li>Top ten<li>New</ul><p>The end</p></article>", "Summary\nStory {i}\nThe end"),
    ("<article><p>Story {i}</p><section>More<h2>Method</h2><p>We <b>asked</b></p></section></article>", "Story {i}\nMethod\nWe asked"),
    ("<div>Page {i}</div><article><div>The same <ul><li>text</ul></div></article>", "The same\ntext"),
    ("<div>Page {i}</div><main><div>The same</div><p>text</p></main>", "The same\ntext"),
    ("<form><p>Story {i}</p>" + TEASER + "</form>", "Story {i}"),
]


@pytest.mark.parametrize("html, text", SITES)
def test_templates_inside_the_article(spark, html, text):
    rows = [(i, "https://site.example/", html.replace("{i}", str(i))) for i in range(12)]
    found = spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1)
    texts = {r.page_id: r.text for r in pages.page_text(found, pages.site_templates(found)).collect()}
    assert texts == {i: text.replace("{i}", str(i)) for i in range(12)}


def test_pages_without_telling_tags_keep_their_own_part(spark):
    """Made-up pages whose menu, advert and footer have new words on each page and no names."""
    frame = ("<body><div><ul><li><a>go {i}</a></li><li><a>see {i}</a></li></ul></div><div>Buy {i}</div>{own}"
             "<div>Printed in {i}</div></body>")
    owns = [("<div><h1>Title {i}</h1><p>Story {i}</p><ul><li><a>source {i}</a></li></ul></div>", "Title {i}\nStory {i}\nsource {i}"),
            ("<div>A story {i} that<br>has no <b>paragraphs</b></div>", "A story {i} that has no paragraphs"),
            ("<div><div><h2>Title {i}</h2></div><div>The longer story {i}</div></div>", "Title {i}\nThe longer story {i}"),
            ("<div><p>Own story {i}</p><p>Said on many pages</p></div>", "Own story {i}\nSaid on many pages")]
    rows = [(i, f"https://site{i % 4}.example/", frame.replace("{own}", owns[i % 4][0]).replace("{i}", str(i))) for i in range(48)]
    found = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in pages.page_text(found, pages.site_templates(found)).collect()}
    assert texts == {i: owns[i % 4][1].replace("{i}", str(i)) for i in range(48)}


def test_few_pages_have_no_templates(spark):
    found = site(spark, 4)
    assert pages.site_templates(found).isEmpty()


def test_odd_rows(spark):
    rows = [(1, None, None, 5), (None, "no address", "<p>a</p>", 5), (2, "http://x.example", "", 5), (2, "http://x.example", "", 5),
            (3, "http://x.example", "<div>" * 20_000 + "deep", 5), (4, "http://x.example", "<p>" + "long " * 200_000, 5)]
    found = spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")
    texts = pages.page_text(found, pages.site_templates(found)).collect()
    assert sorted(len(r.text) for r in texts) == [0, 0, 0, 1, 4, 999_999]
    assert pages.page_text(found.where("false"), pages.site_templates(found.where("false"))).count() == 0
