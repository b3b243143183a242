import random

from tidemark.llm.main_text import main_texts, page_lines, shared_lines


def text(html):
    return " ".join(page_lines(html)[0])


def test_article_without_its_surroundings():
    # Made up for the test.
    page = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t="</p><article>";</script></head>
    <body class="has-sidebar"><nav><ul><li>Home</li></ul></nav><div class="cookie-notice">We use cookies</div><header>Site</header>
    <article class="post"><header><h1>A &amp; B</h1></header><p>One<b>two</b>\n three&nbsp;&lt;p&gt; 1 < 2<br>four<!-- <p>no</p> -->
    <p class="ad">Buy<p>five<form><input value=">">Mail</form><div class='x ad-slot'>Buy <div>more</div></div>
    <section id="comments"><article>First!</article></section><p title="a > b">six</article>
    <aside>More</aside><div class="ads">Buy</div><footer>&copy; us</footer></body></html>"""
    assert text(page) == "A & B Onetwo three <p> 1 < 2 four five six"


def test_broken_markup():
    assert text("") == text("<p>") == text("<!-- open <p>x</p>") == text("<script>x") == ""
    assert text("plain &amp text </b> <i>here") == "plain & text here"
    assert text("<article><p><b>a<br><p>b</p></article><p>c</p>") == "a b"
    assert text("<article>" + "<p><b>x<br>" * 50_000) == " ".join("x" * 50_000)


def longest(a, b):
    """Length of the longest common subsequence, by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        previous, row = row, [0]
        for j, y in enumerate(b):
            row.append(previous[j] + 1 if x == y else max(previous[j + 1], row[j]))
    return row[-1]


def test_alignment_is_a_longest_common_subsequence():
    chance = random.Random(4)
    for _ in range(200):
        a, b = (chance.sample("abcdefghij", chance.randint(0, 10)) for _ in "ab")
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        assert len(shared) == longest(a, b)
        rest = iter(b)
        assert all(line in rest for line in shared)
    assert shared_lines(["x"] * 100_000, ["x"] * 50_000) == set(range(50_000))


def test_template_of_undeclared_articles_is_deleted(spark):
    # Made up for the test: one host whose pages share a template, copies, pages without URL or html.
    body = "<div>Welcome</div><div>{}</div><div>All rights reserved</div>"
    story = lambda i: f"Story {i} tells of {i * 7} things that no other page has."
    rows = [(i, f"https://a.example/news/{i}", body.format(story(i))) for i in range(10, 40)]
    rows += [(100 + i, f"https://b.example/{i}", body.format("The same story on every page of this host.")) for i in range(3)]
    rows += [(200, None, body.format(story(1))), (201, "not a url", "<p>One page</p>"), (202, "https://a.example/x", None), (203, "https://a.example/x", ""), (204, None, None), (10, "https://a.example/news/10", "<article>Declared</article><div>Welcome</div>")]
    table = spark.createDataFrame([(*r, "no", 1) for r in rows], "page_id long, url string, html string, text string, lines int").repartition(3)
    found = sorted(tuple(r) for r in main_texts(table).coalesce(1).collect())
    whole = lambda t: f"Welcome {t} All rights reserved"
    right = [(i, f"https://a.example/news/{i}", story(i)) for i in range(10, 40)]
    right += [(100 + i, f"https://b.example/{i}", whole("The same story on every page of this host.")) for i in range(3)]
    right += [(200, None, whole(story(1))), (201, "not a url", "One page"), (202, "https://a.example/x", ""), (203, "https://a.example/x", ""), (204, None, ""), (10, "https://a.example/news/10", "Declared")]
    assert sorted(found, key=str) == sorted(((*r, len(r[2])) for r in right), key=str)
    assert main_texts(table.limit(0)).collect() == []


def test_text_beside_a_declared_article_is_told_from_the_template(spark):
    # Made up for the test: a series whose articles share a line, with a headline above each article.
    page = "<div>The Daily Example</div><h1>Part {0}</h1><article><p>A series in parts.</p><p>Part {0} tells of {1} things.</p></article><div>All rights reserved</div>"
    rows = [(i, f"https://a.example/series/{i}", page.format(i, i * 7)) for i in range(10, 30)]
    rows += [(50, "https://b.example/alone", page.format(50, 1)), (51, None, page.format(51, 1))]
    found = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).coalesce(1).collect()}
    right = {i: f"Part {i} A series in parts. Part {i} tells of {i * 7} things." for i in range(10, 30)}
    assert found == right | {i: f"A series in parts. Part {i} tells of 1 things." for i in (50, 51)}
