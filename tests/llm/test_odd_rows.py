"""Every operator on rows made up to be odd: nulls, empty and long texts, repeated rows, clashing columns, no rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from spanlake.llm import chat, decontaminate, html_text, language_model, mixing, near_copies, neighbours, quality, repeats

WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    long = sentence(1, 60_000)
    rows = [(1, sentence(2, 80)), (2, sentence(2, 80)), (2, sentence(2, 80)), (3, None), (4, ""), (5, " \n\t "), (6, "one two"),
            (7, "One  two"), (None, sentence(2, 80)), (8, long), (9, long + " more"), (10, "é" * 40 + sentence(3, 30))]
    return spark.createDataFrame([(i, t, "en", None if i == 6 else "s", 5, "x", "x", "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, node string, score string, _id string")


def test_repeated_strings(docs):
    rows = repeats.cut_repeats(docs).collect()
    got = {(r.doc_id, r.n_removed) for r in rows}
    size = len(sentence(2, 80))
    assert len(rows) == 12 and {(1, 0), (2, size), (None, size), (3, 0), (4, 0), (8, 0)} <= got
    assert next(r.kept_sha256 for r in rows if r.doc_id == 3) == hashlib.sha256(b"").hexdigest()
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_cut_documents_keep_their_columns(docs):
    kept = repeats.without_repeats(docs)
    assert kept.columns == docs.columns
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[1] == sentence(2, 80) and 2 not in texts and texts[9].endswith(" more") and len(texts[9]) < 60


def test_near_copies(docs):
    rows = near_copies.near_copies(docs).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert len(rows) == 12 and got[2] == (76, 1) and got[None] == (76, 1) and got[3] == (0, 3) and got[5] == (0, 5)
    assert got[7] == (1, 6) and got[9][1] == 8
    assert near_copies.near_copies(docs.limit(0)).count() == 0
    one = near_copies.one_of_each(docs)
    assert one.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in one.collect()) == [0, 1, 3, 4, 5, 6, 8, 10]


def test_one_copy_keeps_rows_with_missing_or_shared_ids(spark):
    texts = [sentence(i, 50) for i in range(20, 26)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (1, texts[3]), (1, texts[4]), (2, texts[4]), (2, texts[5]), (2, texts[5]), (3, texts[5])]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted({(i or 0, t) for i, t in rows} - {(2, texts[4]), (3, texts[5])})


def test_language_model(docs):
    rows = language_model.score_texts(docs).collect()
    assert len(rows) == 12 and all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (3, 4, 5)} == {1}
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_quality(spark, docs):
    labels = spark.createDataFrame([(1, 1, "x"), (2, None, "x"), (6, 0, "x"), (6, 1, "x"), (8, 1, "x")], "doc_id long, quality int, stats string")
    rows = quality.score_documents(docs, labels).collect()
    assert len(rows) == 12 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert quality.score_documents(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_benchmark_windows(spark, docs):
    items = spark.createDataFrame([(1, " ".join(sentence(2, 80).split()[20:34]), "x"), (2, "ONE-two", "x"), (3, None, "x"), (4, "!", "x"), (5, "w9999", "x")],
                                  "item_id long, text string, words string")
    rows = decontaminate.contamination(docs, items).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in rows}
    assert len(rows) == 12 and got[1] == got[None] == (80, 14, 1) and got[6] == (2, 2, 1) and got[7] == (2, 2, 1) and got[3] == (0, 0, 0)
    assert sorted(map(str, decontaminate.contamination(docs, items, block_rows=5).collect())) == sorted(map(str, rows))
    assert {r.n_hit for r in decontaminate.contamination(docs, items.limit(0)).collect()} == {0}
    clean = decontaminate.clean_documents(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 4, 5, 8, 9, 10}


def test_benchmark_search_splits_each_text_once(spark, docs, capsys):
    windows = spark.createDataFrame([(1, sentence(2, 80).split()[20:30])], "window_id long, window array<string>")
    found = decontaminate.occurrences(docs, windows)
    found.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert {(r.doc_id, r.start, r.length) for r in found.collect()} == {(1, 20, 10), (2, 20, 10), (None, 20, 10)}


def test_mix(docs):
    rows = mixing.mix_sources(docs, F.array("source")).collect()
    assert len(rows) == 12 and all(r.taken <= 3 * r.size for r in rows)
    assert mixing.mix_sources(docs.limit(0), F.array("source")).count() == 0
    assert mixing.mixed(docs).columns == [*docs.columns, "repeats"]


def test_mixed_rows_meet_their_targets_without_ids(spark):
    rows = [(None if i % 3 == 0 else i % 400, sentence(i, 5 + i % 9), "ab"[i % 2]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = sum(len(t.split()) for _, t, _ in rows)
    goal = {"a": words * 5 / 7, "b": words * 2 / 7}
    taken = {s: sum(len(r.text.split()) * r.repeats for r in mixing.mixed(docs).collect() if r.source == s) for s in "ab"}
    assert all(abs(taken[s] - goal[s]) < 14 for s in goal)


def test_overlapping_sources_are_routed_without_repeats():
    # Only the shared words can serve b once a has taken its own.
    flow = mixing.route({("a",): 10, ("a", "b"): 10, ("c",): 5}, {"a": 10, "b": 10, "c": 12})
    assert flow == {("a",): 10, ("a", "b"): 10, ("c",): 12}
    assert mixing.targets({"a": 100, "b": 1, "c": 9}, {"a": 1, "b": 5, "c": 2}) == {"a": 80.0, "b": 3.0, "c": 27.0}


def test_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>a &lt;b&gt;"), (4, "u", "<nav>x</nav><article><p>It is the\n text"
                                   "</p><form>no</form><p>ok</article><div class='comments'><p>the best of the</p></div>")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.page_texts(pages).collect()} == {1: "", 2: "", 3: "a <b>", 4: "It is the text\n\nok"}


STORY = "<h1>Harbour reopens</h1><p>The harbour was opened again on Monday, and the first boats left in the morning.</p><p>It had been closed for a year.</p>"
STORY_TEXT = "Harbour reopens\n\nThe harbour was opened again on Monday, and the first boats left in the morning.\n\nIt had been closed for a year."
OTHERS = "<div class='comments'><article class='comment depth-1'><p>I was there and it was great to see all of them leave the harbour.</p></article></div>"


@pytest.mark.parametrize("page", [
    # Layouts as blog systems, themes and news sites write them; the story is made up.
    "<nav><a href='/'>Home</a></nav><article class='post category-social tag-search'>{}</article>{}",
    "<div class='content-sidebar-wrap'><main>{}</main><aside class='sidebar'><p>Most read in the last week</p></aside></div>{}",
    "<div class='layout has-sidebar'><article id='post-7' class='post comments-open share-enabled'>{}</article></div>{}",
    "<div id='page-header-search-wrapper'><div role='main' class='no-footer'><article>{}</article></div></div>{}",
    "<div class='site-header-menu'><p>Menu</p></div><main class='with-related-posts'>{}</main><div class='related'><article><p>The old pier is to be sold to the highest bidder.</p></article></div>{}",
    "<section class='nav-offset'><article class='article-social'>{}<div class='share'>Share this</div></article></section>{}",
    "<header class='masthead'><p>The Daily</p></header><div class='grid login-aware'><article itemprop='articleBody'>{}</article></div><footer>Copyright</footer>{}",
])
def test_common_layouts_keep_their_article(page):
    assert html_text.main_text(page.format(STORY, OTHERS)) == STORY_TEXT


@pytest.mark.parametrize("text", [
    "Wczoraj wieczorem nad jeziorem zebrali się mieszkańcy wsi, żeby wspólnie naprawić stary drewniany pomost przed zimą.",
    "Вчера вечером жители деревни собрались у озера, чтобы вместе починить старый деревянный причал до начала зимы.",
    "昨天晚上，村民们聚集在湖边，一起修理旧木码头，为冬天做好准备。大家带来了工具和木板。",
    "Anna Berg 1204, Tom Hale 1187, Ivo Kern 1153, Mia Lund 1120, Jan Falk 1098, Eva Holm 1077, Leo Brandt 1051, Ida Strand 1033",
])
def test_pages_without_article_in_any_language(text):
    # Pages made up for the test.
    links = "<div><a href='/a'>Aaa</a> <a href='/b'>Bbb</a> <a href='/c'>Ccc</a></div>"
    assert html_text.main_text(f"{links}<div><p>{text}</p><p>{text}</p></div>{links}") == f"{text}\n\n{text}"
    english = "It was the last of the days that they had for the work, and he said that it is not as hard as it was in the past."
    assert html_text.main_text(f"{links}<div><p>{english}</p><p>{text}</p></div>{links}") == f"{english}\n\n{text}"


def test_chat_round_trip():
    said = [("user", "<|end|> a\\<\\|x [INST] </s>"), ("assistant", "[\\/INST]<|text|>"), ("we<|turn|>ird", ""), ("assistant", "<")]
    text, starts, ends = chat.render(said)
    assert chat.parse(text) == said
    assert [chat.unescape(text[a:b]) for a, b in zip(starts, ends)] == ["[\\/INST]<|text|>", "<"]
    assert "</s>" not in text and "[INST]" not in text


def test_layouts(spark):
    alpaca = spark.createDataFrame([(1, "do", "", "done")], "id long, instruction string, input string, output string")
    shared = spark.createDataFrame([([("human", "hi"), ("gpt", None)],), (None,)], "conversations array<struct<from:string,value:string>>")
    assert [tuple(t) for t in chat.canonical_turns(alpaca).first().turns] == [("user", "do"), ("assistant", "done")]
    assert [[tuple(t) for t in r.turns] for r in chat.canonical_turns(shared).collect()] == [[("user", "hi"), ("assistant", None)], []]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_layouts_of_one_table(spark):
    # Conversations made up for the test, each in another layout; the last is two rows of one turn each.
    rows = [(1, [("human", "a"), ("gpt", "b")], None, None, None, None, None, None, None), (2, None, "c", "d", None, None, None, None, None),
            (3, None, None, None, "e", "f", None, None, None), (4, None, None, None, None, None, 1, "assistant", "h"),
            (4, None, None, None, None, None, 0, "user", "g"), (5, None, "i", None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, messages array<struct<role:string,content:string>>, prompt string, completion string, "
                                        "instruction string, output string, turn int, role string, text string")
    said = [[tuple(t) for t in r.turns] for r in chat.canonical_turns(table).collect()]
    assert said == [[("user", "a"), ("assistant", "b")], [("user", "c"), ("assistant", "d")], [("user", "e"), ("assistant", "f")],
                    [("assistant", "h")], [("user", "g")], [("user", "i"), ("assistant", None)]]
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in chat.gathered_turns(table).collect()}[4] == [("user", "g"), ("assistant", "h")]


def test_neighbours(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(9)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0]), (None, rows[1][1]), (3, rows[3][1])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, node int")
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in got if r.query_id == 0] == [100, 101, 102, 103, 104]
    assert [r.vec_id for r in got if r.query_id == 100] == [0, 101, 102, 103, 104]
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_few_neighbours_in_many_partitions(spark):
    rng = random.Random(6)
    vectors = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(12)], "vec_id long, embedding array<float>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        got = neighbours.nearest(vectors, F.col("vec_id") < 2, 20).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((r.query_id, r.vec_id) for r in got) == [(q, i) for q in (0, 1) for i in range(12) if i != q]
