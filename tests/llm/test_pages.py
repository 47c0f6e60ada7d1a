from html.parser import HTMLParser

from shelfwise.llm.jobs import PAGE_RULES, page_main_text, page_url_verdicts
from shelfwise.llm.page_text import INLINE, VOID, main_text, read_page
from shelfwise.llm.url_rules import judge_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/x">Menu</a></ul></nav>
<!-- ad <p>no</p> --><div class="ad">Buy</div><div>Site %s slogan</div><article><h1>A &amp; B</h1><p><b>Bold text<br>here.<p>Next
  part</p><script>var t="</p>";</script><div class="comments"><p>First!</p></div></article><footer>&copy; us</footer></body></html>"""


def test_blocks():
    assert read_page(PAGE % 1)[0] == ["Site 1 slogan", "A & B", "Bold text here.", "Next part"]
    for page, want in {"": [], "plain": ["plain"], "<p>a<p>b": ["a", "b"], "</div></p>x": ["x"], "<script>x": [], "1 < 2 <": ["1 < 2 <"], "<!-- x": [],
                       "<ul><li>a<li>b<ul><li>c</ul></ul>d": ["a", "b", "c", "d"], "<header>h</header><main><header>t</header>m</main>": ["t", "m"],
                       "<div>" * 3000 + "deep": ["deep"], "<p title='a>b'>c&nbsp;&#233;</p>": ["c é"]}.items():
        assert read_page(page)[0] == want, page[:50]


def test_what_recurs_on_a_host_is_left_out(spark):
    rows = [(k, f"http://a.org/{k}", (PAGE % "same").replace("here", f"here {k}")) for k in range(5)] + [(k, f"http://b.org/{k}", PAGE % "same") for k in range(10, 13)]
    rows += [(20, None, None), (21, "x", ""), (None, "http://a.org/n", PAGE % "same")]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = "A & B\nBold text here.\nNext part"
    assert [got[k] for k in (0, 4, 10, 12, 20, 21, None)] == [own.replace("here", "here 0"), own.replace("here", "here 4"), f"Site same slogan\n{own}", f"Site same slogan\n{own}", "", "", f"Site same slogan\n{own}"]
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_names_do_not_remove_the_article():
    own = "<h1>Title</h1><p>The text of the page.</p>"
    for page in (f'<body class="home no-sidebar">{own}</body>', f'<body class="search">{own}</body>', f'<div class="content with-sidebar">{own}</div>',
                 f'<article class="post has-comments">{own}</article>', f'<article class="comments">{own}</article>', f"<form><div>{own}</div></form>",
                 f'<form><nav>Menu</nav><article>{own}</article></form>', f'<div id="banner"><main>{own}</main></div>',
                 f'<div class="cookie-banner">We use cookies</div>{own}<form>Your name</form>',
                 f'<article>{own}<div class="comments"><article>First!</article></div><form><p>Reply</p></form></article>'):
        assert read_page(page)[0] == ["Title", "The text of the page."], page


def test_an_article_loses_only_what_is_foreign_to_it():
    for inner, want in {'<h1 class="header">Title</h1>': ["Title"], '<p class="related">More on this</p>': ["More on this"],
                        '<section id="search"><p>How to search</p></section>': ["How to search"], '<h2 class="ad">Ads explained</h2>': ["Ads explained"],
                        '<p>One <span class="ad">buy <span>now</span></span>two</p>': ["One two"], '<p>See <a class="advert" href="/x">an offer</a></p><p>Next</p>': ["See", "Next"],
                        '<p>One <b class="ad">never closed</p><p>Next</p>': ["One", "Next"], '<a class="advert"><div>An offer</div></a>Text': ["Text"],
                        '<div class="ad">Buy</div><nav>Menu</nav><div class="comments">First!</div>': []}.items():
        assert read_page(f"<article>{inner}</article>")[0] == want, inner


def test_time_grows_with_the_page():
    """Many unclosed elements and as many end tags of others."""
    import time

    start = time.process_time()
    assert read_page("<div>" * 20_000 + "</section>" * 20_000 + "x")[0] == ["x"]
    assert time.process_time() - start < 5


class Article(HTMLParser):
    """The text of a page's articles, read in a plain way that is enough for well-formed pages."""

    def __init__(self, page):
        super().__init__()
        self.open, self.blocks, self.words = [], [], []
        self.feed(page or "")
        self.end()

    def end(self):
        self.blocks += [x for x in [" ".join("".join(self.words).split())] if x]
        self.words = []

    def handle_starttag(self, tag, attrs):
        if tag not in VOID:
            self.open.append((tag, dict(attrs).get("class")))
        if tag not in INLINE and tag not in VOID - {"hr"}:
            self.end()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end()
        while self.open and self.open.pop()[0] != tag:
            pass

    def handle_data(self, data):
        tags = [t for t, _ in self.open]
        if "article" in tags and not {"script", "style", "nav", "form", "aside", "footer"} & {*tags} and not any(c in ("ad", "comments") for _, c in self.open):
            self.words.append(data)


def test_all_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html").collect()
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_main_text(spark, data_dir).collect()}
    want = {r["page_id"]: "\n".join(Article(r["html"]).blocks) for r in pages}
    assert got == {k: (t, len(t)) for k, t in want.items()}


def test_copies_and_chance_repeats_stay(spark):
    """Copies of one page are no sign of a template, nor is a paragraph on a few of many pages."""
    page = "<body><div>All about our little town</div><div><p>%s is a long story of its own.</p><p>%s</p></div></body>"
    rows = [(k, f"http://copies.org/?session={k}", page % ("This", "The end.")) for k in range(8)]
    rows += [(100 + k, f"http://big.org/{k}", page % (f"Number {k}", "The end." if k < 6 else f"End {k}.")) for k in range(40)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {got[k] for k in range(8)} == {"All about our little town\nThis is a long story of its own.\nThe end."}
    assert [got[100], got[139]] == ["Number 0 is a long story of its own.\nThe end.", "Number 39 is a long story of its own.\nEnd 39."]


def test_a_recurring_element_with_most_of_the_text_stays():
    page = "<body><div>Menu</div><div><p>Opening hours of the shop</p><p>Monday to Friday</p></div><p>Visit %s</p></body>"
    hashes = set(read_page(page % 1)[1]) & set(read_page(page % 2)[1])
    assert read_page(page % 3, hashes)[0] == ["Opening hours of the shop", "Monday to Friday", "Visit 3"]
    assert read_page(page % 1, set(read_page(page % 1)[1]))[0] == ["Menu", "Opening hours of the shop", "Monday to Friday", "Visit 1"]


def by_hand(url, rules, default="allow"):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host), slash + path
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, default))
    return host, path, best[2], best[3]


def test_url_verdicts(spark, data_dir):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    got = {r["page_id"]: tuple(r)[1:] for r in page_url_verdicts(spark, data_dir).collect()}
    assert got == {k: by_hand(u, PAGE_RULES) for k, u in urls.items()}


def test_nested_rules_over_many_ranges(spark):
    hosts = ["example.org", "www.example.org", "WWW.Example.ORG", "myexample.org", "org", "a.b.c.net", "b.c.net", "c.net", "xc.net", "", "net", "é.net", "a.org:80"]
    paths = ["", "/", "/en/1", "/en/12?x=/es/", "/es/#a", "/a/b/c", "?q=://x/y", "#f"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] * 3 + [None, "", "no scheme", "a://b://c/d", "http://a.org/x\ny"]
    rules = [*PAGE_RULES, ("net", "/", "block"), ("c.net", "/a/", "allow"), ("b.c.net", "/", "block"), ("b.c.net", "/a/b", "allow"), ("net", "/a/b/c", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame([*rules, rules[0], (None, "/", "block")], "host string, path string, verdict string")
    for rows, ranges in ((10, 1000), (10, 3), (10**6, 1000)):
        got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, table, range_rows=rows, most_ranges=ranges).collect()}
        assert got == {k: by_hand(u, rules) for k, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), table).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, table.limit(0), "block").collect()} == {"block"}
