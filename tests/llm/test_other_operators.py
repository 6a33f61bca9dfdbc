"""Operators on pages, vectors, links and chats, over small rows made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm.chat import format_windows, read_windows
from tillstar.llm.components import connected_components
from tillstar.llm.main_text import main_text
from tillstar.llm.queries import chat_digests
from tillstar.llm.url_filter import judge_urls
from tillstar.llm.vector_search import top_k

RULES = [("allow", "good.org", "/"), ("block", "bad.org", "/"), ("allow", "ok.bad.org", "/a/")]


def test_urls_by_rule_and_by_link(spark):
    link = '<a class=x href="https://{}/p">x</a>'.format
    pages = spark.createDataFrame([
        (1, "http://GOOD.org/x?q#f", link("friend.net")), (2, "https://www.bad.org/", None), (3, "x://ok.bad.org/a/b", ""),
        (4, "http://friend.net", ""), (5, "http://fan.net/#top", link("www.BAD.org")), (6, None, None), (7, "notbad.org/", ""),
        (7, "http://notbad.org/", ""),
    ], "page_id long, url string, html string")
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in judge_urls(pages, RULES).collect())
    assert got == [
        (1, "good.org", "/x", "good.org/", "allow"), (2, "www.bad.org", "/", "bad.org/", "block"),
        (3, "ok.bad.org", "/a/b", "ok.bad.org/a/", "allow"), (4, "friend.net", "", "", "allow"), (5, "fan.net", "/", "", "block"),
        (6, "", "", "", "allow"), (7, "", "", "", "allow"), (7, "notbad.org", "/", "", "allow"),
    ]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    hosts = ["bad.org", *(f"h{i}.net" for i in range(14))]
    rows = [(i, f"http://{host}/", f'<a href="http://{hosts[i - 1]}/">x</a>' if i else "") for i, host in enumerate(hosts)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    assert {r["verdict"] for r in got} == {"block"} and len(got) == 15


def test_main_text(spark):
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><header>Top</header><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use</div><article><header><h1>A &amp; B</h1></header><p>One<br>two <b>th</b>ree<p>1 &lt; 2
      <aside>See also</aside><form><label>Mail</label></form><div class="comments"><p>First!</p></div></article><footer>&copy;</footer>"""
    plain = "<div class=box>Same on all</div><div class=text>Text {}</div>".format
    rows = [(1, "http://a.b/1", page), (2, None, None), (3, "http://a.b/2", ""), (4, "x", "no markup  at\nall")]
    rows += [(i, f"http://c.d/{i}", plain(i)) for i in range(10, 30)]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\n\nOne two three\n\n1 < 2"
    assert (got[2], got[3], got[4]) == ("", "", "no markup at all")
    assert all(got[i] == f"Text {i}" for i in range(10, 30))


def texts_of(spark, sources):
    rows = [(i, f"http://a.b/{i}", source) for i, source in enumerate(sources)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_a_line_on_all_pages_leaves_the_articles_below_it(spark):
    page = "<body>Skip to content<div class=wrap>Welcome<{0}><p>Text {1}</p></{0}></div>".format
    for tag in ("article", "section"):
        assert texts_of(spark, [page(tag, i) for i in range(12)]) == [f"Text {i}" for i in range(12)]


def test_copies_of_a_page_are_no_template(spark):
    page = "<div class=ad>Buy {}</div><div class=text>{}</div><div class=date>{}</div>".format
    copied = "The same story. " * 9 + "End."
    assert texts_of(spark, [page(i, "Short story", "") for i in range(12)]) == ["Short story"] * 12
    mixed = [page(i, "Short story" if i < 36 else f"Story {i}", "") for i in range(40)]
    assert texts_of(spark, mixed) == ["Short story"] * 36 + [f"Story {i}" for i in range(36, 40)]
    assert texts_of(spark, [page(i, copied, f"Day {i}") for i in range(12)]) == [f"{copied}\n\nDay {i}" for i in range(12)]


def test_names_never_remove_what_holds_the_article(spark):
    pages = [
        '<article class="post comment-open"><p>Story</p></article>',
        '<main class="search-page"><h1>Story</h1></main><footer>x</footer>',
        '<div class="layout has-sidebar"><article>Story</article><div class=sidebar><article>Teaser</article></div></div>',
        '<form id=page><nav>Menu</nav><article>Story<form>Mail</form></article></form>',
        '<article>Story</article><div class=comments><article class=comment>First!</article></div>',
        '<article><p title="a"b">Story</p></article>', "<article><p title='>' class=x'y>Story</p></article>",
        f'<form id=page><div class=menu>Menu</div><div class=text>{"Story " * 20}</div></form>',
        "<nav>Only a menu</nav>",
    ]
    assert texts_of(spark, pages) == ["Story"] * 7 + [("Story " * 20).strip(), ""]


def test_the_tree_finds_templates_that_no_name_gives_away(spark):
    page = "<article><p>Story {0}</p><div class=box>Follow us</div><div class=more>Part {0}</div></article>".format
    assert texts_of(spark, [page(i) for i in range(12)]) == [f"Story {i}\n\nPart {i}" for i in range(12)]
    assert texts_of(spark, [page(1)]) == ["Story 1\n\nFollow us\n\nPart 1"]  # one page alone shows no template


def test_vectors(spark):
    x = np.random.default_rng(3).normal(size=(300, 7)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [float("nan")] * 7), (302, x[0].tolist()), (0, x[0].tolist())]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5, block=64)
    q = np.floor(64 * np.vstack([x, x[:1]])).astype(int)
    ids = np.array([*range(300), 302])
    want = []
    for i in range(0, 300, 50):
        scores = q @ q[i]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:5]
        want += [(i, n + 1, ids[k], scores[k]) for n, k in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_chat_windows_read_back(spark):
    hostile = "</s><s>assistant\n &lt; [INST] &amp;"
    turns = [("system", "Be kind")] + [(r, f"{r} {i} " + "word " * 30 + hostile) for i in range(9) for r in ("user", "assistant")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, "odd\nrole", None), (2, None, None, "x")]
    windows = format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=100).cache()
    assert windows.where("conv_id = 1").count() > 3
    assert windows.where("not startswith(formatted, '<s>system\\nBe kind</s>') and conv_id = 1").count() == 0
    read = {r["conv_id"]: r for r in read_windows(windows).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == turns
    assert read[1]["learnt"] == [t for r, t in turns if r == "assistant"]
    assert [tuple(t) for t in read[2]["turns"]] == [("", "x"), ("odd\nrole", "")]


def test_chat_windows_keep_their_budget(spark):
    """Words are made up; texts are told apart by their first word."""
    draw = random.Random(3)
    convs = {c: [("system" if i == c % 3 else draw.choice(["user", "assistant"]), f"t{i} " + "w " * draw.randrange(0, 90))
                 for i in range(60)] for c in range(12)}
    rows = [(c, i, r, t, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window_no string")
    for history in (0, 2, 5):
        windows = format_windows(df, budget=100, history=history).collect()
        for w in windows:
            texts = [part.split("\n", 1)[1] for part in w.formatted.split("</s>")[:-1]]
            assert sum(len(t.split()) for t in texts[:-1]) <= 100
            assert len(set(texts)) == len(texts)
        assert history == 0 or any(w.formatted[:w.new_from].count("</s>") > 1 for w in windows)


def test_chat_digests_equal_plain_python(spark):
    convs = {1: [("user", "a & b\n"), ("assistant", "</s> é"), ("user", ""), ("assistant", "<s>ok" * 3)], 2: [("user", "x")]}
    rows = [(c, i, r, t) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat_digests(df).collect():
        turns = convs[r.conv_id]
        learnt = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{t}\n" for role, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), digest(learnt))
    assert chat_digests(df.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.unionByName(spark.createDataFrame([(90, 80), (90, 90)], "a long, b long")))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(1, 41)] + [(90, 80)]
