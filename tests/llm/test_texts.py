"""Quality, fingerprints, main text and the pipeline on made-up texts."""

import hashlib
import random
import time

import corpus_pipeline
from wardstat.llm.fingerprints import fingerprint_edits
from wardstat.llm.jobs import held_out
from wardstat.llm.layouts import page
from wardstat.llm.main_text import Page, extract_main_text, main_texts, train as train_pages
from wardstat.llm.quality import score, train


def test_quality_on_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.1"
    docs, labels = spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet")
    model = train(docs, labels.filter(~held_out()))
    judged = score(docs, model).join(labels, "doc_id").filter(held_out() & (labels["quality"].isNotNull()))
    assert judged.filter("predicted = quality").count() >= 0.97 * judged.count()


def test_quality_of_odd_rows(spark, corpus):
    no_labels = spark.createDataFrame([], "doc_id long, quality int")
    found = score(corpus, train(corpus, no_labels)).collect()
    assert len(found) == corpus.count() and all(0 <= x.score <= 1 for x in found)
    assert all(x.predicted == 1 for x in found)


def test_edits(spark, corpus):
    rows = sorted({(x.doc_id, x.text or "") for x in corpus.filter("doc_id is not null and doc_id <> 6").collect()})
    expected = {i: hashlib.sha256((a[: len(a) - len(a) // 2] + b[: len(a) // 2]).encode()).hexdigest() for (i, a), (_, b) in zip(rows, rows[1:] + rows[:1])}
    found = fingerprint_edits(corpus.filter("doc_id <> 6")).collect()
    assert {x.doc_id: x.edited_sha256 for x in found} == expected
    texts = dict(rows)
    assert len({(texts[x.doc_id], x.fingerprint) for x in found}) == len(set(texts.values()))
    assert fingerprint_edits(corpus).count() == corpus.count()


def test_edits_of_short_texts(spark):
    """Half of each text stays, so about half of its fingerprint does; a shared stretch of 23 bytes always shows."""
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=size)) for size in range(30, 241)]
    found = fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(0 < x.near_edited < 1 for x in found if x.n_chars >= 46)
    for low, high in ((30, 60), (60, 120), (120, 241)):
        near = [x.near_edited for x in found if low <= x.n_chars < high]
        assert 0.3 < sum(near) / len(near) < 0.6


def test_main_text_of_unseen_layouts():
    shared = total = 0
    pages = [page(seed) for seed in range(9000, 9150)]
    for (html, mark), text in zip(pages, main_texts([x for x, _ in pages], train_pages())):
        parsed = Page(html, mark)
        main = " ".join("".join(run if i < 0 or parsed.marked[i] else " " for i, run in parsed.runs).split())
        shared += text == main
        total += 1
    assert shared >= 0.9 * total


def test_main_text_of_odd_pages(spark):
    html = '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four</article><script>"<p>no</p>"</script>'
    pages = spark.createDataFrame([(1, html, "x"), (2, None, "x"), (3, "", "x"), (4, "<<p", "x")], "page_id long, html string, text string")
    found = {x.page_id: x.text for x in extract_main_text(pages).collect()}
    assert found[1] == "A & B one two three four" and found[2] == found[3] == ""


def test_main_text_after_tags_left_open():
    """Made-up pages: what follows an element without an end tag is still read."""
    story = "<article>" + "".join(f"<p>The ward was quiet on day {i}, and the nurses had time to write their notes.</p>" for i in range(8)) + "</article>"
    nav = '<nav><a href="/">Home</a> <a href="/b">More</a></nav>'
    pages = [f"<html><head><title>Ward</title></head><body>{nav}{story}</body></html>", f"<html><head><title>Ward</title><meta charset=utf-8><body>{nav}{story}"]
    pages += [f"<html><body>{nav}<div><{tag}>Go</div>{story}</body></html>" for tag in ("button", "object", "svg")]
    pages += [f"<html><body>{nav}<select><option>One<option>Two{story}</body></html>", f"<html><body>{nav}<button>Go{story}<button>Stop</button></body></html>"]
    pages += [f"<html><body>{nav}<button><div>Go</div></button>{story}</body></html>"]
    texts = main_texts(pages, train_pages())
    assert texts[0].count("The ward was quiet") == 8 and set(texts) == {texts[0]}
    assert main_texts([f"<body><script>{story}"], train_pages()) == [""]


def test_main_text_outside_elements():
    bare = "The ward was quiet all day, and the nurses had time to write their notes."
    pages = [f"{bare} <b>So</b> they did.<p>{bare}</p>{bare}", f"{bare} 1 < 2"]
    assert main_texts(pages, train_pages()) == [f"{bare} So they did. {bare} {bare}", f"{bare} 1 < 2"]


def test_pipeline_keeps_one_of_each_group(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    good = corpus_pipeline.keep_quality(spark, docs, tables)
    alone = corpus_pipeline.keep_one_of_similar(spark, good, tables)
    assert alone.columns == docs.columns and 0 < alone.count() < good.count() < docs.count()
    assert alone.dropDuplicates(["text"]).count() == alone.count()
    assert corpus_pipeline.run(spark, tables).count() > 0


ARTICLE = "<h1>The bridge opens in spring</h1>" + "".join(f"<p>Sentence {i} of this report says something about the bridge, at some length.</p>" for i in range(6))
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact</a></li></ul></nav>'
ASIDE = '<aside class="sidebar"><h3>Related</h3><ul><li><a href="/1">One thing</a></li><li><a href="/2">Another</a></li></ul></aside>'
FOOTER = '<footer><p>Copyright <a href="/l">Legal notice</a></p></footer>'
#: Made-up pages as sites build them, each around the same article.
PAGES = {
    "names of other parts on the body": f'<html><body class="single single-post has-sidebar">{MENU}<article>{ARTICLE}</article>{ASIDE}{FOOTER}</body></html>',
    "an id on the body": f'<body id="top">{MENU}<div class="content">{ARTICLE}</div>{FOOTER}</body>',
    "names of other parts on the article": f'<body>{MENU}<article class="post has-tags">{ARTICLE}</article>{FOOTER}</body>',
    "an open dialog": f'<body class="modal-open">{MENU}<main>{ARTICLE}</main>{ASIDE}{FOOTER}</body>',
    "several wrappers": f'<body class="page with-comments"><div class="site header-fixed"><div class="row sidebar-right">{MENU}<div><div class="post tags">{ARTICLE}</div></div>{ASIDE}</div></div>{FOOTER}</body>',
    "no element around the article": f"<body>{MENU}{ARTICLE}{FOOTER}</body>",
    "an apostrophe in an attribute": f"<body>{MENU}<article>{ARTICLE.replace('<p>', '<p title=Don' + chr(39) + 't>', 1)}</article>{FOOTER}</body>",
    "German adverts": f"<body>{MENU}<article>{ARTICLE}<div class='werbung'><p>Kaufen Sie jetzt unsere neuen Produkte zum halben Preis.</p></div></article>{FOOTER}</body>",
    "German comments": f"<body>{MENU}<article>{ARTICLE}</article><div class='kommentare'><h3>Kommentare</h3><div><p>Das finde ich gar nicht gut, was hier steht.</p></div></div>{FOOTER}</body>",
    "tags within a script": f'<body>{MENU}<script>for(i=0;i<n;i++){{s="</p>"}}</script><article>{ARTICLE}</article>{FOOTER}</body>',
}


def test_main_text_of_ordinary_pages():
    wanted = " ".join(ARTICLE.replace("<", " <").replace(">", "> ").replace("<h1>", "").replace("</h1>", "").replace("<p>", "").replace("</p>", "").split())
    assert dict(zip(PAGES, main_texts(list(PAGES.values()), train_pages()))) == dict.fromkeys(PAGES, wanted)


def test_broken_markup_is_read_in_one_pass():
    model = train_pages(50)
    for broken in ('<a b="x ', "<a ", "<p title='", "<!x", "<script>", "<b c=", "<!--"):
        began = time.monotonic()
        main_texts([broken * (1_000_000 // len(broken))], model)
        assert time.monotonic() - began < 10
