from landfall.llm.articles import extract_articles, main_text

LONG = "Words of the story, with commas, run on for a while, so that the block counts as a paragraph."


def test_keeps_the_article_only():
    page = f"""<html><head><title>T</title><style>p{{x}}</style></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="cookie-notice"><p>{LONG} cookies</p></div>
    <div id="content"><h2>Heading &amp; more</h2><p>{LONG}<p>Second <b>bo</b>ld,<br>line &lt;3 {LONG}</p>
    <form><p>{LONG} form</p></form><script>if (a < b) "</p>"</script><p>End, {LONG}</p></div>
    <div class="comments"><p>{LONG} reader</p></div><div class='ad'>{LONG}</div><footer>{LONG}</footer></body>"""
    assert main_text(page) == f"Heading & more {LONG} Second bold, line <3 {LONG} End, {LONG}"


def test_link_lists_score_low():
    links = "".join(f'<li><a href="/{k}">Another story, number {k}, with a long title</a></li>' for k in range(40))
    page = f"<body><div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div></body>"
    assert main_text(page) == f"{LONG} {LONG}"


def test_siblings_in_sections_are_kept():
    page = f"<main><h2>One</h2><section><p>{LONG}</p></section><section><p>{LONG} B</p></section></main>"
    assert main_text(page) == f"One {LONG} {LONG} B"


def test_names_of_layouts_do_not_hide_the_article():
    story = f"<p>{LONG}</p><p>{LONG} B</p>"
    for mark in ('style="overflow:hidden"', 'class="overflow-hidden"', 'class="content has-sidebar"', 'class="widget"', "data-x='hidden'"):
        assert main_text(f"<body><div {mark}>{story}</div><div class='sidebar'><p>{LONG}</p></div></body>") == f"{LONG} {LONG} B"
    for mark in ("hidden", 'hidden=""', 'style="display: none"', "aria-hidden=true", 'class="post-comments"', 'id="comments"'):
        assert main_text(f"<body><div><p>{LONG}</p></div><div {mark}>{story}{story}</div></body>") == LONG


def test_short_parts_of_the_article_are_kept():
    links = "<ul><li><a href=/1>Another story</a></li><li><a href=/2>One more</a></li></ul>"
    rest = "<section><p>The end.</p></section><ul><li>Item</li></ul><blockquote>Quote</blockquote><table><tr><td>7</td></tr></table>"
    page = f"<main><section>{f'<p>{LONG}</p>' * 3}</section>Loose words{rest}{links}</main>"
    assert main_text(page) == f"{LONG} {LONG} {LONG} Loose words The end. Item Quote 7"


def test_a_form_around_the_page():
    story = f"<div><p>{LONG}</p><form><p>Your name</p></form><p>{LONG} B</p><select><option>One</select></div>"
    assert main_text(f"<body><form action='/x' class=main-form><nav>Menu</nav>{story}</form></body>") == f"{LONG} {LONG} B"


def test_quotes_in_tags():
    for tag in ("<p title=it's>", '<p class="a"">', "<p '>", '<p title="a > b" x=\'"\'>', '<p data-x = "a>b">', "<p title=a'b'c>"):
        assert main_text(f"<div>{tag}{LONG}</p><p title=it's>{LONG} B</p></div>") == f"{LONG} {LONG} B"


def test_articles_within_the_article():
    story = f"<p>{LONG}</p><p>{LONG} B</p>"
    for mark in ("class=comment", 'class="reader-comment" id=c1', "hidden", 'id="reply-1"', "aria-hidden='true'"):
        assert main_text(f"<article class='post'>{story}<article {mark}>{story}{story}</article></article>") == f"{LONG} {LONG} B"
    assert main_text(f"<article>{story}<article class=part><p>More</p></article></article>") == f"{LONG} {LONG} B More"


def test_odd_pages():
    assert [main_text(x) for x in (None, "", "<p>", "<!-- only", "<nav>menu</nav>", "</div></p>")] == [""] * 6
    assert main_text("plain text, no tags") == "plain text, no tags"
    assert main_text("<div>" * 3000 + LONG) == LONG
    assert main_text(f"<article><p>{'long, ' * 200_000}</p></article>").count("long,") == 200_000


def test_all_rows_and_columns_stay(spark):
    rows = [(1, "u", "<p>a, b</p>", "old"), (1, "u", "<p>a, b</p>", "old"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(extract_articles(df).select("page_id", "url", "text").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "u", "a, b"), (1, "u", "a, b"), (None, None, "")]
    assert extract_articles(df.limit(0)).count() == 0
