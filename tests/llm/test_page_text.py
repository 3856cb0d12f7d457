import random

from odd_texts import clashing, prose

from subfunnel.llm import page_text as p


def plain_length(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(14))] for _ in range(2))
        pairs = p.common_lines(a, b)
        assert len(pairs) == plain_length(a, b) and all(a[i] == b[j] for i, j in pairs)
        assert all(x < y and z < w for (x, z), (y, w) in zip(pairs, pairs[1:], strict=False))


# Made-up markup: every kind of furniture around one article.
ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice"><div>We use cookies</div></div><div class='ad'>Buy</div>
<main><article><header><h1>Title &amp; more</h1></header><p>One <b>bold</b>\n  word&nbsp;here<br>and on<p>Two &lt;three&gt; a < b
<div class="related">See also</div><form><label>Mail</label></form><ul><li>item</li></ul><!-- no <p>text</p> --></article>
<section id="comments"><p>First!</p></section></main><aside>Side</aside><footer>&copy; us</footer></body></html>"""


def test_furniture_is_told_from_the_article():
    kept = [t for t, kind in p.page_lines(ARTICLE) if kind == p.KEPT]
    assert kept == ["Title & more", "One bold word here and on", "Two <three> a < b", "item"]
    assert [t for t, kind in p.page_lines(ARTICLE) if kind == p.FREE] == []
    for odd in (None, "", "<", "<p", "plain", "<!-- open", "<script>x", "<nav><p>menu<article>text", '<a title="x>y">z</a>', "</div></p>", "<p>" * 5000):
        assert [t for t, kind in p.page_lines(odd) if kind != p.DROPPED] == {"plain": ["plain"], "<": ["<"], "<p": ["<p"], "<nav><p>menu<article>text": ["text"], '<a title="x>y">z</a>': ["z"]}.get(odd, [])


def test_lines_shared_by_neighbours_go_wherever_the_ranges_are_cut(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for k in range(120):
        host = ["big.example", "big.example", "small.example"][k % 3]
        own = [" ".join(prose(rng, 12).split()) for _ in range(3)]
        html = f"<div>Menu of {host}</div><div>News</div>" + "".join(f"<p>{t}</p>" for t in own) + f"<div>About {host}</div>"
        rows.append((k, f"https://{host}/a/{k:03}?q={k}", html))
        want[k] = "\n".join(own)
    rows += [(500, None, None), (501, "https://lone.example/", "<p>alone</p>"), (502, "https://lone.example/x", ""), (None, "", "<p>no id</p>")]
    want |= {500: "", 501: "alone", 502: "", None: "no id"}
    pages = clashing(spark.createDataFrame(rows, "page_id long, url string, html string"), "text", "host", "lines")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    for merged in ("true", "false"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        assert {r.page_id: r.text for r in p.extract_main_text(pages).collect()} == want
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert p.extract_main_text(pages.union(pages)).count() == 2 * len(rows)
    assert p.extract_main_text(pages.where("false")).count() == 0


def kept_lines(html):
    return [t for t, kind in p.page_lines(html) if kind != p.DROPPED]


def test_elements_end_where_html_ends_them():
    # Made-up pages with adverts that are never closed.
    assert kept_lines('<article><p>a</p><p class="ad">x<p>real text<p>more</article>') == ["a", "real text", "more"]
    assert kept_lines('<ul><li class=ad>x<ul><li>y</ul>z<li>real</ul>') == ["real"]
    assert kept_lines('<ul><li class=ad>x</ul><p>real') == ["real"]
    assert kept_lines('<dl><dt class=ad>x<dd>real<dd class=ad>y</dl>more') == ["real", "more"]
    assert kept_lines('<table><tr><td class=ad>x<table><tr><td>y</table><td>real<tr class=ad><td>z<tr><td>more</table>') == ["real", "more"]
    assert kept_lines('<section><div class=ad><p>x</section>real') == ["real"]
    assert kept_lines('<div><span class=ad>x<span>y</span>z</span>real <span>text</span></div>') == ["real text"]
    assert kept_lines("<p title=it's>Hello</p><p title='a>b' class=\"ad\">x</p><p a==\"'>you</p>") == ["Hello", "you"]
    assert kept_lines("<div>" * 50_000 + "deep" + "</div></p>" * 50_000 + "end") == ["deep", "end"]


def test_copies_of_unmarked_pages_keep_their_text(spark):
    rng = random.Random(10)
    own = [[" ".join(prose(rng, 40).split()) for _ in range(4)] for _ in range(4)]

    def page(paragraphs):
        return "<div>Menu of the site</div>" + "".join(f"<p>{t}</p>" for t in paragraphs) + "<div>About the site</div>"

    near = [*own[1][:3], own[1][3] + " changed"]
    rows = [("http://a.example/1", page(own[0])), ("http://a.example/2", page(own[1])), ("https://a.example/2", page(own[1])), ("http://a.example/2?x=1", page(near)), ("http://a.example/3", page(own[2]))]
    rows += [("http://b.example/1", page(own[3])), ("https://b.example/1", page(own[3]))]
    pages = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "page_id long, url string, html string")
    got = [r.text.split("\n") for r in p.extract_main_text(pages).orderBy("page_id").collect()]
    assert got[:5] == [own[0], own[1], own[1], near, own[2]]
    # Nothing else of this site is known, so its menu can't be told.
    assert got[5] == got[6] == ["Menu of the site", *own[3], "About the site"]


def test_very_long_pages_are_aligned_in_little_memory():
    import tracemalloc

    lines = list(range(20_000))
    tracemalloc.start()
    pairs = p.common_lines(lines, [*lines[:10_000], -1, *lines[10_000:]])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs) == len(lines) and peak < 30e6
