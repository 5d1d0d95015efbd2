"""Learned models by their accuracy on held-out rows, main text by example, and the whole pipeline."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spindle.llm import languages, main_text, quality
from spindle.plans.tables import table

from .rows import documents


def test_languages_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = languages.document_languages(spark, tables).where("held_out").join(table(spark, tables, "documents"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100


def test_quality_of_held_out_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    rows = quality.document_quality(spark, tables).where("held_out").join(table(spark, tables, "labels"), "doc_id").collect()
    assert sum(r.quality == r.predicted for r in rows) >= 0.9 * len(rows) > 40


def test_models_take_odd_texts_and_no_training_rows(spark):
    docs = documents(spark)
    model = languages.train_languages(docs)
    found = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].ambiguous for i in (0, 1, 2, 15)) and found[5].lang_pred == "x"
    untrained = languages.train_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, untrained).collect()} == {"und"}
    network = quality.train_quality(docs, docs.limit(0).selectExpr("doc_id", "1 AS quality"))
    assert {r.score for r in quality.score_quality(docs, network).collect()} == {0.5}


def test_only_texts_of_picked_rows_are_read_for_training(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality.QualityNetwork, "fit", lambda self, texts, good: fitted.append(texts.to_pylist()))
    docs = spark.range(500).selectExpr("id AS doc_id", "if(id < 400, concat('text ', id), null) AS text").repartition(3)
    labels = spark.range(100, 900).selectExpr("id AS doc_id", "cast(if(id % 7 = 0, null, id % 2) AS int) AS quality")
    quality.train_quality(docs, labels.union(labels), rows=50)
    quality.train_quality(docs, labels, rows=50)
    assert fitted[0] == fitted[1] and len(fitted[0]) == 50
    assert all(t is None or int(t[5:]) >= 100 and int(t[5:]) % 7 for t in fitted[0])


def test_a_rare_language_can_be_predicted(spark):
    words = {"a": "the house and the tree", "b": "das Haus und der Baum", "c": "la maison et les arbres"}
    rows = [(i, f"{words[k]} {i % 50}", k) for i, k in enumerate(["a"] * 3000 + ["b"] * 3000 + ["c"] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_languages(docs, rows=90)
    assert {r.lang_pred for r in languages.identify_languages(docs.where("lang = 'c'"), model).collect()} == {"c"}


def test_codewords_of_many_languages_lie_apart():
    code = languages.codewords(200)
    apart = (code.shape[1] - code @ code.T) / 2
    assert (apart + 99 * np.eye(200)).min() >= 5


def test_models_and_pages_of_empty_tables(spark):
    none = documents(spark).limit(0)
    assert quality.score_quality(none, quality.QualityNetwork()).count() == 0
    assert languages.identify_languages(none, languages.train_languages(documents(spark))).count() == 0
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_a_long_text_is_scored_to_its_end(spark):
    network = quality.QualityNetwork()
    network.p["out"][:] = 1
    import pyarrow as pa
    plain = "a" * (quality.SEGMENT * quality.HALF + 99)
    first, second = network.score(pa.array([plain, plain + "#$%&" * 8]))
    assert second > first


# Made-up pages: the notice has no telling name, but reads alike on all pages of the site.
PAGE = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><div class='x1'><p>Sale ends soon</p></div>"
        "<nav><a>Home</a></nav><div class=post><h1>Title {0}</h1><p>Fish &amp;\n chips {0}<br>now<p>Second <b>bold</b></div>"
        "<div class='comments'>me {0} too</div><form>Name</form><footer>{0}</footer>")


def test_main_text_of_pages(spark):
    rows = [(i, "http://a.example/x", PAGE.format(i)) for i in range(8)]
    rows += [(8, "http://b.example", PAGE.format(8)), (9, None, None), (10, "", ""), (11, "x", "plain < text"),
             (12, "http://a.example/", "<article>One<aside>no</aside><p>Two</p></article><p>Three</p>")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    article = "Title {0}\nFish & chips {0} now\nSecond bold"
    assert all(got[i] == article.format(i) for i in range(8))
    assert got[8] == "Sale ends soon\n" + article.format(8)  # a single page says nothing about its site
    assert [got[i] for i in range(9, 13)] == ["", "", "plain < text", "One\nTwo"]


# Made-up pages whose names of roles only mention a part, or stand around the article.
@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><p>{}</p><div class=sidebar>menu</div>",
    "<article class='post no-comments'><p>{}</p></article><div class=comments><article>me too</article></div>",
    "<body><form id=f><div class=post><p>{}</p></div><div class=search>find</div></form>",
    "<div class=search><main><p>{}</p></main></div><p>Top",
    "<a>Skip</a><div class='page with-header'><div>{}</div><div class=comments>me too</div></div>",
    "<div class=widget><article>{}</article></div>",
])
def test_what_holds_the_article_is_no_aside(page):
    article = "Fish and chips are served until the last guest has left the harbour, and not a minute longer."
    assert main_text.main_text(page.format(article)).removeprefix("Skip\n") == article


@pytest.mark.parametrize("part", [
    "<header class='entry-header'><h1>{}</h1></header>", "<div class='post-header'><h1>{}</h1></div>",
    "<p class='share-price'>{}</p>", "<section class='related-work'><p>{}</p></section>", "<p title=it's>{}</p>",
    "<h2 class=share>{}</h2>", "<p>{}<span class='ad'>Buy <span>now</span> cheap</span></p>", "<p>{}</p><div class='comment-list'>me too</div>",
])
def test_parts_of_an_article_stay(part):
    page = "<body><nav>menu</nav><article>" + part + "<p>It's the last.</p></article><div class=share>tell</div>"
    assert main_text.main_text(page.format("Fish and chips")) == "Fish and chips\nIt's the last."


def test_deeply_nested_pages_take_time_in_proportion():
    began = time.monotonic()
    assert main_text.main_text("<div class=x>a" * 20_000 + "</section>" * 20_000).count("a") == 20_000
    assert time.monotonic() - began < 5


def test_teasers_do_not_replace_an_unmarked_article():
    teasers = "".join(f"<article><h3>Teaser {k}</h3></article>" for k in range(9))
    post = "Fish and chips are served until the last guest has left the harbour."
    assert post in main_text.main_text(f"<div class=post><p>{post}</p></div>{teasers}").split("\n")
    assert main_text.main_text(f"<article><p>{post}</p></article><div>More</div>") == post


def test_pipeline_keeps_clean_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = table(spark, tables, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, tables).cache()
        assert docs.columns == columns and before * 0.6 < docs.count() <= before, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}


def test_near_duplicates_without_ids_or_with_equal_ones(spark):
    long = [" ".join(f"w{k}n{i}" for i in range(60)) for k in range(4)]
    rows = [(None, long[0]), (None, long[1]), (3, long[2]), (3, long[2]), (3, long[3]), (None, long[0]), (4, long[0] + " end"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit(1))
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted((r.text or "").removesuffix(" end") for r in kept.collect()) == sorted(["", *long]) and kept.columns == docs.columns
