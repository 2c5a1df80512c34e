"""Text operators on small made-up rows, against plain or library versions."""

import os
import time

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_file

from bazaar.llm import html_text, language, quality, sentencepiece_codec, toxicity, url_filter
from bazaar.llm.queries import URL_RULES, tokenizer_model

ODD_TEXTS = [None, "", " ", "!!!", "a", "word " * 30_000, "é è\u0000\n\t日本語 🙂", "word " * 3, "word " * 3]


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string" + "".join(f", {k} {'int' if isinstance(v[0], int) else 'string'}" for k, v in more.items()))


def test_toxicity_learns_words_and_keeps_clean_rows(spark):
    # Made-up texts; "grumble" stands for an insult.
    texts = [f"the quiet river number{i} runs" + (" grumble" if i % 3 == 0 else "") for i in range(300)]
    docs = frame(spark, texts, score=["x"] * 300)
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels.unionByName(labels.limit(1)))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scored[i] >= 0.5) == (i % 3 == 0) for i in range(300))
    left = toxicity.without_toxic(docs, model)
    assert left.columns == docs.columns and left.count() == 200


@pytest.mark.parametrize("train, score", [(toxicity.train_toxicity, toxicity.score_toxicity), (quality.train_quality, quality.score_quality)])
def test_scores_of_odd_texts_and_empty_tables(spark, train, score):
    docs = frame(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(1, None, None), (4, 1, 1), (5, 0, 0), (99, 1, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    got = score(docs, train(docs, labels)).collect()
    assert len(got) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)
    untrained = train(docs, labels.limit(0))
    assert {r.score for r in score(docs, untrained).collect()} == {0.5}
    assert score(docs.limit(0), untrained).count() == 0


def test_language_of_clear_and_odd_texts(spark):
    texts = [("the and of with this " if i % 2 else "ein und der für nicht ") * 20 for i in range(400)]
    docs = frame(spark, texts, lang=["en" if i % 2 else "de" for i in range(400)])
    network = language.train_language(docs.where("doc_id < 300"))
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, network).collect()}
    assert all(got[i] == ("en" if i % 2 else "de") for i in range(300, 400))
    odd = language.identify_languages(frame(spark, ODD_TEXTS), network).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, True, False, False, False, False, False]
    assert all(0 <= r.score <= 1 for r in odd)
    assert language.with_known_language(frame(spark, ODD_TEXTS), network, 0.0001).count() == 5
    assert language.identify_languages(docs.limit(0), language.train_language(docs.limit(0))).count() == 0


def test_repeated_and_rare_languages_are_learned(spark):
    two = spark.range(20_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'the cat and the dog sat with this man ', 'der hund und die katze sind nicht hier ') AS text", "IF(id % 2 = 0, 'en', 'de') AS lang")
    found = language.identify_languages(two, language.train_language(two)).join(two, "doc_id")
    assert found.where("lang_pred != lang").count() == 0
    rare = [(i, f"le chat et la maison {i}", "fr") for i in range(6)]
    more = two.unionByName(spark.createDataFrame(rare, "doc_id bigint, text string, lang string"))
    assert language.train_language(more).languages == ["de", "en", "fr"]


def test_tokens_equal_the_library_and_spans_rebuild_the_text(spark):
    model = tokenizer_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = sentencepiece_codec.encode_texts(frame(spark, ODD_TEXTS), model).orderBy("doc_id").collect()
    for row, text in zip(got, ODD_TEXTS, strict=True):
        ids = library.encode(text or "")
        assert row.ids == ids and row.decoded == library.decode(ids)
        raw = (text or "").encode("utf-8")
        assert b"".join(raw[a:b] for a, b in zip(row.begins, row.ends)) == raw


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_replaces_the_longest_key(rule):
    compiled = model_file.ModelProto.FromString(sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    proto = model_file.ModelProto.FromString(tokenizer_model())
    proto.normalizer_spec.precompiled_charsmap = compiled.normalizer_spec.precompiled_charsmap
    codec = sentencepiece_codec.Codec(proto.SerializeToString())
    for text in ["ﬁn Ⅷ é É\t㌔", "ｶﾞ ①  x", "plain"]:
        ids, begins, ends = codec.encode(text)
        assert ids.tolist() == codec.library.encode(text)
        assert begins[0] == 0 and ends[-1] == len(text.encode("utf-8")) and (begins[1:] >= begins[:-1]).all()


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=x>Menu</a></ul></nav>
<div class="cookie-notice">We use cookies, a long notice about many cookies indeed.</div>
<article><h1>Head</h1><p>First  &amp; long paragraph<br>of the article <b>with</b> text.<script>x()</script> More.<p>Second.</p>
<aside>Elsewhere</aside><section class="comments"><p>A reader's comment, long enough to look like text.</p></section></article>
<footer>&copy; someone</footer>"""


def test_main_text_leaves_out_what_is_not_the_article(spark):
    assert html_text.main_text(PAGE) == "Head\nFirst & long paragraph of the article with text. More.\nSecond."
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "just text"), (5, "<nav>menu</nav>"), (6, "<p>" + "x " * 100_000)], "page_id int, html string")
    got = {r.page_id: r.t for r in pages.select("page_id", html_text.extract_text(F.col("html")).alias("t")).collect()}
    assert [got[2], got[3], got[4], got[5]] == ["", "", "just text", ""] and len(got[6]) == 199_999


LONG = "A paragraph of the article that is long enough to stand out from the menus around it, as most of them are."


def test_dense_lines_are_the_content_of_pages_without_article():
    links = "".join(f"<div><a href=x>Link {i}</a></div>" for i in range(12))
    page = f"<body><div>{links}</div><div><h1>Head</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><div>{links}</div></body>"
    assert html_text.main_text(page) == f"Head\n{LONG}\nShort.\n{LONG}"


def test_every_section_with_content_is_kept():
    nested = f"<nav>Menu</nav><main><h1>Head</h1><p>Introduction.</p><article><p>{LONG}</p></article><article><p>{LONG}</p><p>End.</p></article></main>"
    assert html_text.main_text(nested) == f"Head\nIntroduction.\n{LONG}\n{LONG}\nEnd."
    assert html_text.main_text(f"<article><p>{LONG}</p></article><div>Between</div><article><p>{LONG}</p></article>") == f"{LONG}\n{LONG}"


@pytest.mark.parametrize("wrapper", ["div class=has-sidebar", "div class='page no-sidebar'", "div id=site-header-fixed", "form action=x"])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_marks_on_a_wrapper_do_not_hide_the_content(wrapper, element):
    comments = f"<section class=comments><article><p>Comment. {LONG}</p></article></section>"
    page = f"<body><{wrapper}><nav>Menu</nav><{element}><h1>Head</h1><p>{LONG}</p><p>{LONG}</p></{element}>{comments}<div class=sidebar>Elsewhere</div></{wrapper.split()[0]}></body>"
    assert html_text.main_text(page) == f"Head\n{LONG}\n{LONG}"


@pytest.mark.parametrize("named", ["h2 id=search-algorithms", "h2 id=social", "p class='related work'", "blockquote class=notice"])
def test_headings_and_paragraphs_of_an_article_stay_whatever_their_name(named):
    page = f"<nav>Menu</nav><article><h1>Head</h1><p>{LONG}</p><{named}>Named part</{named.split()[0]}><p>{LONG}</p><div class=share>Share this</div></article>"
    assert html_text.main_text(page) == f"Head\n{LONG}\nNamed part\n{LONG}"


def test_many_comments_take_linear_time():
    # Made-up reader comments.
    page = f"<article><p>{LONG}</p></article>" + "<div class=comment><p>I think so too.</p></div>" * 40_000
    start = time.monotonic()
    assert html_text.main_text(page) == LONG
    assert time.monotonic() - start < 10


def test_unrelated_pages_do_not_share_a_decision(spark):
    links = [("http://forum.net/view?id=1", "http://shop.com/de/1"), ("http://www.com/about", "http://shop.com/de/2"), ("http://www.alias.net/a#x", "http://shop.com/de/3")]
    hidden = '<!-- <link rel=canonical href="http://shop.com/de/4"> --><p>x</p>'
    rows = [(1, "http://forum.net/view?id=2", ""), (2, "http://m.com/about", ""), (3, "http://quiet.net/", hidden), (4, "http://forum.net/view?id=1#top", ""), (5, "https://alias.net/a/", None), (6, None, hidden)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("address", F.lit("clash"))
    found = url_filter.page_links(pages).unionByName(spark.createDataFrame(links, "src string, dst string"))
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, found, URL_RULES).collect()}
    assert got == {1: "allow", 2: "allow", 3: "allow", 4: "block", 5: "block", 6: "allow"}
    assert url_filter.judge_urls(pages.limit(0), url_filter.page_links(pages.limit(0)), URL_RULES).count() == 0


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame(
        [
            (1, "http://A.example.org/es/1?x"), (2, "https://example.org/en/2"), (3, "http://shop.com/de/7"), (4, "http://mirror.net/7"),
            (5, "http://other.net/7"), (6, "http://news.com/fr/1"), (7, "http://both.net/1#t"), (8, None), (9, "no url"), (10, "http://both.net/1"),
            (11, "https://www.mirror.net/7/"), (12, "http://notorg/x"), (13, "http://example.org"),
            (14, "http://moved.net/a"),
        ],
        "page_id int, url string",
    )
    links = spark.createDataFrame(
        [("http://mirror.net/7", "http://shop.com/de/7"), ("http://other.net/7", "http://mirror.net/7"), ("http://both.net/1", "http://news.com/fr/1"), ("http://both.net/1", "http://shop.com/de/8"), (None, "http://x.net"), ("http://moved.net/a", "http://gone.com/de/a")],
        "src string, dst string",
    )
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, links, URL_RULES).collect()}
    assert got == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/2", "org/", "allow"), 3: ("shop.com", "/de/7", "com/de/", "block"),
        4: ("mirror.net", "/7", None, "block"), 5: ("other.net", "/7", None, "block"), 6: ("news.com", "/fr/1", "com/fr/", "allow"),
        7: ("both.net", "/1", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("both.net", "/1", None, "allow"),
        11: ("www.mirror.net", "/7/", None, "block"), 12: ("notorg", "/x", None, "allow"), 13: ("example.org", "", None, "allow"),
        14: ("moved.net", "/a", None, "block"),
    }


def test_links_are_read_from_pages(spark):
    html = '<link href="http://a.b/1" rel="canonical"><meta http-equiv=refresh content="0; url=http://c.d/2">'
    pages = spark.createDataFrame([("http://x.y/", html), ("http://x.z/", None)], "url string, html string")
    assert sorted(r.dst for r in url_filter.page_links(pages).collect()) == ["http://a.b/1", "http://c.d/2"]


def test_relative_links_are_resolved(spark):
    cases = {
        "/de/7": "http://shop.com/de/7", "//other.com/de/7": "http://other.com/de/7", "7.html": "http://shop.com/fr/a/7.html", "../de/7?x=/../y": "http://shop.com/fr/de/7?x=/../y",
        "../../../de/./7": "http://shop.com/de/7", "?page=2": "http://shop.com/fr/a/b?page=2", "..": "http://shop.com/fr/", "https://x.org/1": "https://x.org/1", "mailto:a@b.c": None,
    }
    rows = [("http://shop.com/fr/a/b?q=/c/d", f'<link rel=canonical href="{target}">') for target in cases]
    rows += [("http://shop.com", '<link rel=canonical href="de/7">'), ("http://shop.com/", '<base href="/de/"><link rel=canonical href="8">'), (None, '<link rel=canonical href="/de/7">')]
    found = sorted(r.dst for r in url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect())
    assert found == sorted([url for url in cases.values() if url] + ["http://shop.com/de/7", "http://shop.com/de/8"])


def test_a_relative_link_shares_the_decision_of_its_target(spark):
    pages = spark.createDataFrame([(1, "http://shop.com/old", '<link rel="canonical" href="/de/7">'), (2, "http://shop.com/else", "")], "page_id int, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, url_filter.page_links(pages), URL_RULES).collect()}
    assert got == {1: "block", 2: "allow"}


def test_tokenizer_folder_comes_from_the_environment():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
