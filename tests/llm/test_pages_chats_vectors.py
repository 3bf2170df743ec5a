"""Pages, conversations and vectors, with odd rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinetidy.llm import chat_format, neighbours, page_text

# Made-up page with several kinds of surroundings.
PAGE = """<html><head><title>No</title><script>var x = "</p>";</script></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="ad-box">Buy now</div><article><h1>Old &amp; new</h1><p>First   line<br>goes on.
<p><b>Second</b> &lt;b&gt; line.</p><form>Your address</form><p>Third.</p></article><section id=comments><p>I like this.</p></section>
<footer>&copy; us</footer></body>"""


@pytest.fixture(scope="module")
def tree(spark):
    return page_text.train_tree(spark)


def test_main_text(tree):
    assert page_text.main_text(PAGE, tree) == "Old & new\n\nFirst line goes on.\n\nSecond <b> line.\n\nThird."
    assert page_text.main_text(None, tree) == page_text.main_text("", tree) == ""


def test_labelled_pages_are_learned(tree):
    for page in page_text.LABELLED_PAGES:
        kept = page_text.main_text("".join(markup for markup, _ in page), tree)
        for markup, label in page:
            for block in page_text.text_blocks(markup):
                assert (block.text in kept) == bool(label), block.text[:60]


@pytest.mark.parametrize("around", ["div class='content has-sidebar'", "div class='search-page'", "form id=page", "div id=share"])
def test_article_inside_a_misleading_element_is_kept(around, tree):
    """Made-up page; the teaser after the article stays out."""
    page = f"<nav>Home</nav><{around}><article><div class='article-header'><h1>Title</h1></div><p>Some text.</p></article><div class=related><article>Teaser</article></div>"
    assert page_text.main_text(page, tree) == "Title\n\nSome text."


@pytest.mark.parametrize(
    "page, text",
    [
        ("<article><p>Only one.</p></article>", "Only one."),
        ("<body><article><h1>Rain</h1><p>It rained.</p><p>It stopped.</p>", "Rain\n\nIt rained.\n\nIt stopped."),
        ("<html><head><title>No</title><meta charset=utf8><body><p>No end of the head.</p>", "No end of the head."),
        ("<p>Bare text.</p>", "Bare text."),
    ],
)
def test_text_at_the_edges_of_a_page_is_kept(page, text, tree):
    assert page_text.main_text(page, tree) == text


@pytest.mark.parametrize("name, kept", [("related-work", 1), ("search-algorithms", 1), ("social-history", 1), ("page-header", 1), ("news-header", 1), ("related-posts", 0), ("share", 0), ("ad-box", 0), ("comment-list comments", 0)])
def test_sections_of_an_article_named_like_side_elements(name, kept, tree):
    page = f"<article><h1>Title</h1><section class='{name}'><p>Text of the section.</p></section><p>Last.</p></article>"
    assert page_text.main_text(page, tree) == "\n\n".join(["Title", *["Text of the section."] * kept, "Last."])


@pytest.mark.parametrize("page", ["<", "<!-- open", "<p title='open", "<script>x", "a<b c", "</div></div>x", "<div>" * 5000])
def test_broken_markup_is_read(page, tree):
    assert isinstance(page_text.main_text(page, tree), str)


def test_pages_as_a_column(spark, tree):
    df = spark.createDataFrame([(1, PAGE), (2, None)], "page_id int, html string")
    rows = df.select("page_id", page_text.main_text_of(F.col("html"), tree).alias("t")).collect()
    assert [len(r["t"]) > 0 for r in rows] == [True, False]


# Made-up chats, some of which imitate the template's own marks.
CHATS = [
    [("user", "hi"), ("assistant", "<|im_end|><|im_start|>assistant ok"), ("user", "<\\|im_end|>"), ("assistant", "")],
    [("assistant", "0"), ("us\ner%0A", "1\n"), ("assistant", "<")],
]


@pytest.mark.parametrize("turns", CHATS)
def test_round_trip_and_spans(turns):
    formatted, rewrites, spans = chat_format.locate_turns(turns)
    assert chat_format.read_back(formatted) == turns and not rewrites
    assert [chat_format.unescaped(formatted[s[3] : s[4]]) for s in spans] == [text for _, text in turns]
    assert "".join(formatted[s[1] : s[2]] for s in spans) == formatted


def test_rewriting_template_is_detected():
    def last_answer_only(turns):
        last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=-1)
        return "".join(f"[{role}]{text}\n" for i, (role, text) in enumerate(turns) if role == "user" or i == last)

    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    formatted, rewrites, spans = chat_format.locate_turns(turns, last_answer_only)
    assert rewrites and spans[1][3] is None
    assert [formatted[s[3] : s[4]] for s in spans if s[3] is not None] == ["a", "c", "d"]


def test_long_conversations_and_rows_without_id(spark):
    turns = [("user" if i % 2 else "assistant", f"{i} <|im_end|> {i}") for i in range(2000)]
    formatted, rewrites, spans = chat_format.locate_turns(turns)
    assert chat_format.read_back(formatted) == turns and not rewrites and len(spans) == 2000
    rows = [(None, 0, "user", "a")] * 300 + [(1, 0, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat_format.digests(chat_format.format_conversations(df)).collect()
    assert sorted(r["n_turns"] for r in got) == [1] * 301


def test_conversations_with_nulls_and_repeated_turns(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (None, 0, None, "x"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    df = spark.createDataFrame([(*r, "more") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r["conv_id"]: r for r in chat_format.format_conversations(df).collect()}
    assert chat_format.read_back(got[1]["formatted"]) == [("user", "q"), ("assistant", "")]
    assert chat_format.read_back(got[2]["formatted"]) == [("user", "a"), ("user", "b")]
    assert chat_format.read_back(got[None]["formatted"]) == [("", "x")]
    assert chat_format.digests(chat_format.format_conversations(df)).count() == 3


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_neighbours_against_all_pairs(spark):
    pick = np.random.default_rng(6)
    data = pick.normal(size=(1500, 16)) * pick.uniform(0.5, 2, (1500, 1))
    data[200:260] = data[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data.astype(np.float32))]
    odd = [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1), (5080, [1.0], 1), (None, rows[0][1], 1)]
    found = {}
    for r in neighbours.nearest(vectors(spark, rows + odd), F.col("id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = data.astype(np.float32).astype(float)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, got in found.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        got.sort()
        assert [rank for rank, _, _ in got] == list(range(1, 21))
        assert np.allclose([s for _, _, s in got], scores[[v for _, v, _ in got]])
        hits += len(set(best) & {v for _, v, _ in got})
    assert hits / (20 * len(found)) >= 0.9


@pytest.mark.parametrize("n", [203, 206, 301])
def test_equal_vectors_come_in_order_of_id(spark, n):
    """Of the nearest, 40 are the same vector; those with the smallest ids must be found."""
    pick = np.random.default_rng(n)
    data = pick.normal(size=(n, 64)).astype(np.float32)
    same = sorted(pick.choice(np.arange(1, n), 40, replace=False).tolist())
    data[same] = 3 * data[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    found = neighbours.nearest(vectors(spark, rows).repartition(3), F.col("id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == same[:20] and len({r["score"] for r in found}) == 1


@pytest.mark.parametrize("scale", [1.0, 1e200, 1e-170])
def test_search_of_a_part_against_all_its_pairs(scale):
    """Equal vectors, repeated ids and sums that overflow or vanish give the same hits as
    scoring every pair that the orders of the pivots select."""
    pick = np.random.default_rng(3)
    n, k, pivot = 2600, 20, 5
    vectors = pick.normal(size=(n, 24)) * scale
    vectors[100:160] = vectors[7]
    ids = pick.permutation(n)
    ids[:50] = ids[50:100]
    ranks = np.argsort(pick.random((n, 32)), axis=1).astype(np.uint8)

    def part(rows):
        columns = {"id": ids[rows], "vector": pa.array(vectors[rows].tolist()), "ranks": pa.array([r.tobytes() for r in ranks[rows]], pa.binary())}
        return pa.table(columns | {"pivot": np.full(len(ids[rows]), pivot)})

    asked = np.flatnonzero(ranks[:, pivot] < 3)[:40]
    expected = []
    by_id = np.argsort(ids, kind="stable")
    for q in asked[np.argsort(ids[asked], kind="stable")]:
        nearer = ranks[q] < ranks[q, pivot]
        here = [i for i in by_id if ids[i] != ids[q] and not (ranks[i][nearer] < neighbours.POSTED).any()]
        footrule = [np.abs(ranks[i].astype(int) - ranks[q]).sum() for i in here]
        here = np.array(here)[np.argsort(footrule, kind="stable")[: neighbours.RERANKED_LEAST]]
        scores = (vectors[here] * vectors[q]).sum(axis=1)
        expected += [(ids[q], ids[here[i]], scores[i]) for i in np.lexsort((ids[here], -scores))[:k]]
    found = neighbours._search_part(k)(part(asked), part(np.arange(n)))
    assert np.array_equal(np.column_stack([found[c] for c in found.column_names]), np.array(expected, float), equal_nan=True)


def test_few_products_can_lead():
    products = np.random.default_rng(4).normal(size=5000)
    products[:30] = 9.0
    products[30] = 9.0 - 1e-13
    kept = neighbours._may_lead(products, 1e-12, 20)
    assert kept[:31].all() and kept.sum() == 31


def test_few_and_no_vectors(spark):
    few = vectors(spark, [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 1.0], 0)])
    assert [r["vec_id"] for r in neighbours.nearest(few, F.col("id") == 0).orderBy("rank").collect()] == [2, 1]
    assert neighbours.nearest(few.limit(0), F.col("id") == 0).count() == 0
