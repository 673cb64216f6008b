import os
import re
import time
from itertools import product

from tessera.llm import jobs
from tessera.llm.labelled_pages import labelled_pages
from tessera.llm.main_text import LABELS, MAIN, block_labels, describe, extract_main_text, read_blocks, train

MODEL = train(labelled_pages())
WORDS = "some words of prose "


def test_marginals_equal_summing_over_all_labels():
    blocks, _ = read_blocks("<nav><ul><li>a</ul></nav><div><h1>t</h1><p>some text of some length</div><footer>f</footer>")
    weights = [0.0] * len(blocks)
    total = 0.0
    for labels in product(LABELS, repeat=len(blocks) - 1):
        labels, p = (0, *labels), 1.0
        for i, b in enumerate(blocks[1:], 1):
            p *= MODEL.follow[labels[b.parent]][labels[i]]
            for d in describe(b):
                p *= 2.718281828459045 ** MODEL.fit.get(d, (0.0,) * 4)[labels[i]]
        total += p
        weights = [w + p * (x in MAIN) for w, x in zip(weights, labels, strict=True)]
    assert all(abs(w / total - m) < 1e-9 for w, m in zip(weights, MODEL.marginals(blocks), strict=True))


def test_adverts_forms_and_comments_inside_the_article_go():
    # Made-up pages; what has to go is in capitals.
    pages = [
        f'''<nav><ul><li><a href="/">HOME</a></li></ul></nav><article><h1>Title</h1><p>{WORDS * 10}</p><div class="ad">BUY {WORDS}</div>
        <p>{WORDS * 5}</p><form><p>SIGN up now please</p><button>GO</button></form><p>end</p><section class="comments"><h2>COMMENTS</h2>
        <div class="comment"><p>NICE {WORDS * 12}</p></div></section></article><footer>FOOT</footer>''',
        f"<header>HEAD</header><aside><p>ASIDE {WORDS * 60}</p><p>MORE {WORDS * 40}</p></aside><article><p>{WORDS * 3} end</p></article>",
        f'''<div id=page><div class="top-nav"><a href=a>MENU</a></div><div class="blog-post"><h2>Title</h2><div>{WORDS * 30}</div>
        <div class="google-ads">ADS {WORDS * 9}</div><ul><li>one</li><li>end</li></ul><div id="disqus_thread"><p>USER {WORDS * 30}</p></div></div></div>''',
    ]
    for page in pages:
        text = MODEL.extract(page)
        assert not re.search("[A-Z]{2}", text) and "some words" in text and text.endswith("end")


def test_new_layouts_are_mostly_right():
    wrong = total = 0
    for page in labelled_pages(200, seed=77):
        blocks, texts = read_blocks(page)
        main = MODEL.marginals(blocks)
        wrong += sum((main[i] > 0.5) != (label in MAIN) for i, label in enumerate(block_labels(blocks)) if any(i == b for b, _ in texts))
        total += len(texts)
    assert wrong < 0.03 * total


def test_odd_pages():
    extract = MODEL.extract
    assert extract(None) == extract("") == extract("<script>x</script>") == ""
    page = '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three<p>x &lt; y</article><footer>end</footer>'
    assert extract(page) == "A & B one two three x < y"
    assert isinstance(extract("<a href='" * 2000), str)


def test_unclosed_elements_take_time_in_proportion():
    start = time.monotonic()
    for tag in ("<div>", "<p><b>", "<ul><li>", "<b>"):
        assert isinstance(MODEL.extract(tag * 100_000 + "text" + "</i>" * 1000), str)
    assert time.monotonic() - start < 60


def test_clashing_names_and_no_pages(spark):
    df = spark.createDataFrame([(1, "<article><p>a b</p></article>", "old"), (2, None, None)], "id int, html string, text string")
    found = extract_main_text(df, "html", "text")
    assert found.columns == ["id", "html", "text"] and {r.id: r.text for r in found.collect()} == {1: "a b", 2: ""}
    assert extract_main_text(df.limit(0), "html", "text").count() == 0


def test_stored_pages_yield_their_articles(spark, data_root):
    import html

    base = os.path.join(data_root, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    for r in jobs.page_texts(spark, base).collect():
        article = re.search("<article>(.*?)</article>", pages[r.page_id], re.DOTALL)[1]
        text = html.unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article)))
        assert r.text == " ".join(text.split()) and r.n_chars == len(r.text)
