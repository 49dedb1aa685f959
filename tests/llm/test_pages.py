"""Archives and main texts of made-up pages."""

from __future__ import annotations

import base64
import hashlib

from skylanes.llm import main_text, warc

PAGES = [
    (1, "https://a.test/1", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (3, "https://a.test/3\r\nX: y", "é\r\n\r\nWARC/1.1\r\n"),
    (4, "", None),
    (5, "https://a.test/5", ""),
    (6, "https://a.test/6", "long " * 500_000),
]


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string").repartition(3)
    warc.write_archives(pages, scratch)
    read = spark.read.format("warc").load(scratch)
    rows = {int(r.record_id[10:-1]): r for r in read.collect()}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        row = rows[page_id]
        assert row.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row.payload_bytes == len(payload)
        assert row.payload == (None if row.record_type == "revisit" else payload)
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: "<urn:page:2>", 4: "<urn:page:5>"}
    revisits = spark.read.format("warc").schema("record_id string").load(scratch)
    assert revisits.columns == ["record_id"]
    assert read.where("record_type = 'revisit'").select("record_id").count() == 2


def test_main_text_by_consensus(spark):
    around = "<nav><a>menu</a></nav><div class='cookie-notice'>we use</div>{}<footer>end</footer>"
    body = "<article><h1>T &amp; t</h1><p>One<br> two <b>three</b><p>Four</article>"
    comments = "<article><p>Text</p><div class='comments'><p>nice!</p></div></article>"
    pages = spark.createDataFrame(
        [
            (1, "http://h.test/1", around.format(body)),
            (2, "http://h.test/2", around.format("<div><p>stray words of a far longer block</p></div>" + body)),
            (3, "http://h.test/3", around.format(comments)),
            (4, None, None),
            (5, "x", "plain <script>var a='</p>'</script> text <!-- no --> here"),
            (6, "x", ""),
        ],
        "page_id bigint, url string, html string",
    )
    texts = {r.page_id: r.text for r in main_text.with_main_text(pages).collect()}
    assert texts == {1: "T & t\n\nOne two three\n\nFour", 2: "T & t\n\nOne two three\n\nFour", 3: "Text", 4: "", 5: "plain text here", 6: ""}


def test_class_names_do_not_hide_the_article():
    text = "<p>Text of the page</p>"
    for page in (
        f'<body class="has-sidebar">{text}</body>',
        f'<body class="sidebar"><nav>menu</nav>{text}</body>',
        f'<div class="content no-sidebar">{text}</div>',
        f'<article class="post comments-open">{text}</article>',
        f'<div class="widget">{text}</div><div class="ad-box">buy</div>',
        f'<article>{text}</article><div class="ad">an advert longer than the article</div>',
    ):
        assert [b.text for b in main_text.page_blocks(page)] == ["Text of the page"], page


def test_headings_and_paragraphs_beside_the_body_stay():
    body = f"<div class='body'><p>{'long text ' * 40}</p></div>"
    article = f"<article><h2>Title</h2><div>{body}</div><p>The end</p></article>"
    for page in (f"<body><div>Tags: one</div>{article}</body>", f"<body>{article}</body>"):
        path = main_text.main_path(main_text.page_blocks(page))
        assert path == "/body/article"
        assert main_text.extract(page, path) == "\n\n".join(["Title", ("long text " * 40).strip(), "The end"])
