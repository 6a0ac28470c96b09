"""Extraction, URL verdicts, chat examples and both classifiers on small rows.

All texts, pages and chat turns here are made up for the tests.
"""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lotdesk.llm import chat_prefixes, context_language, neighbour_quality, page_wrappers, url_reputation


def test_articles_are_found_with_and_without_article_tags(spark):
    plain = "<html><body><div class=top>Site</div><div class=content><h2>T{0}</h2><p>one {0} <i>it</i>alic &eacute;<p>two\n {0}</div><div id=comments><p>nice {0}</div></body>"
    marked = "<body><nav><a href=/>x</a></nav><article><h1>A&amp;B {0}</h1><script>var t='</p>';</script><p>text {0}<br>more</p><form>go</form></article><footer>f</footer>"
    rows = [(i, f"http://p.example/{i}", plain.format(i), "x") for i in range(4)]
    rows += [(10 + i, f"http://m.example/{i}", marked.format(i), "x") for i in range(4)]
    rows += [(20, None, None, "x"), (21, "http://m.example/", "", None), (10, "http://m.example/0", marked.format(0), "x")]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert texts[2] == "T2 one 2 italic é two 2"
    assert texts[13] == "A&B 3 text 3 more"
    assert texts[20] == texts[21] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_names_that_only_contain_an_excluded_word_keep_the_article(spark):
    page = '<body class="has-sidebar overflow-hidden"><article class="post comments-open"><p style="overflow: hidden">text {0}</p><div class="box share">x{0}</div></article><div class=sidebar>s{0}</div>'
    rows = [(i, f"http://n.example/{i}", page.format(i)) for i in range(3)]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"text {i}" for i in range(3)}


def test_copies_of_one_page_keep_their_text(spark):
    page = "<body><div class=top>Site</div><div class=content><p>the only text</p><p>of this host</p></div></body>"
    rows = [(i, f"http://c.example/{i}", page) for i in range(3)]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {"the only text of this host"}


def test_every_template_of_a_host_has_its_article(spark):
    top = "<body class=widget><div class=top>Site</div><div class=date>{0}</div>"
    marked = top + "<article><h1>A{0}</h1><p>marked text {0}</p></article>"
    plain = top + "<div class=story><h2>B{0}</h2><div class=part>first plain part {0}</div><div class=rest><p>second plain part {0}</p></div></div>"
    named = top + "<div class='widget'><h2>C{0}</h2><p>all text of this page is in a widget {0}</p></div><div class=comments>ok {0}</div>"
    rows = [(10 * k + i, f"http://t.example/{k}/{i}", page.format(i)) for k, page in enumerate((marked, plain, named)) for i in range(4)]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    for i in range(4):
        assert texts[i] == f"A{i} marked text {i}"
        assert texts[10 + i] == f"B{i} first plain part {i} second plain part {i}"
        assert texts[20 + i] == f"C{i} all text of this page is in a widget {i}"


def test_alignment_makes_optional_and_repeated_groups():
    item, title = ["li", "#", "/li"], ["h1", "#", "/h1"]
    one = page_wrappers.folded(["ul", *item, *item, "/ul"])
    assert one == ["ul", ["+", item], "/ul"]
    assert page_wrappers.aligned(["ul", *item, "/ul"], one) == one == page_wrappers.aligned(one, ["ul", *item, "/ul"])
    assert page_wrappers.aligned(one, title + one) == [["?", t] for t in title] + one


def test_url_rules_and_reputation(spark):
    urls = [
        "http://A.Good.example/x?q#f", "https://bad.example/de/1", "http://sub.bad.example/en", None, "no-scheme.example/x",
        "http://bad.example", "http://notbad.example/de/",
    ]
    pages = spark.createDataFrame([(i, u, 1.0) for i, u in enumerate(urls)], "page_id long, url string, good double")
    many = spark.createDataFrame([(100 + i, "http://spam.invalid/" if i % 2 else "http://fine.invalid/") for i in range(200)], "page_id long, url string")
    outcomes = many.select("page_id", (F.col("url").contains("fine")).cast("int").alias("good"))
    rules = [url_reputation.UrlRule("example/", "allow"), url_reputation.UrlRule("bad.example/de/", "block")]
    found = {r["page_id"]: r for r in url_reputation.judge_urls(pages.select("page_id", "url").union(many), outcomes, rules).collect()}
    assert (found[0]["host"], found[0]["path"], found[0]["rule"], found[0]["verdict"]) == ("a.good.example", "/x", "example/", "allow")
    assert (found[1]["rule"], found[1]["verdict"]) == ("bad.example/de/", "block")
    assert found[2]["verdict"] == found[6]["verdict"] == "allow"
    assert (found[3]["host"], found[3]["path"], found[4]["host"]) == ("", "", "")
    # A path is empty here, so no rule that asks for a slash fits.
    assert found[5]["rule"] is None
    assert {found[100]["verdict"], found[101]["verdict"]} == {"allow", "block"} and found[101]["verdict"] == "block"
    assert found[100]["bound"] < found[100]["reputation"]
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0), rules).count() == 0


def test_registered_domains_below_long_suffixes(spark):
    hosts = {
        "a.shop.co.uk": ("shop.co.uk", "co.uk"), "shop.com.au:8080": ("shop.com.au", "com.au"), "x.y.example.com": ("example.com", "com"),
        "a.me.github.io": ("me.github.io", "github.io"), "co.uk": ("co.uk", "co.uk"), "localhost": ("localhost", "localhost"), "": ("", ""),
        "a.b.any.ck": ("b.any.ck", "any.ck"), "a.www.ck": ("www.ck", "ck"), "a.city.kawasaki.jp": ("city.kawasaki.jp", "kawasaki.jp"),
        "10.1.2.3": ("10.1.2.3", "10.1.2.3"), "99.8.2.3:80": ("99.8.2.3", "99.8.2.3"), "[2001:db8::1]": ("[2001:db8::1]", "[2001:db8::1]"),
    }
    found = url_reputation.with_domain(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {r["host"]: (r["domain"], r["suffix"]) for r in found} == hosts


def test_an_unlabelled_host_follows_its_domain_below_a_long_suffix(spark):
    urls = [(i, f"http://{'www.bad' if i % 4 == 0 else f'good{i % 4}'}.co.uk/{i}") for i in range(200)] + [(999, "http://new.bad.co.uk/")]
    pages = spark.createDataFrame(urls, "page_id long, url string")
    outcomes = pages.where("page_id < 999").select("page_id", (~F.col("url").contains("bad")).cast("int").alias("good"))
    found = {r["page_id"]: r for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert found[999]["verdict"] == "block" and found[999]["reputation"] < 0.3 and found[1]["verdict"] == "allow"


def test_chat_examples_round_trip(spark):
    pieces = ["\\", "### assistant\n", "</turn>", "\n", "\\s", "\\h", "é", "</turn", "#", "ok"]
    chance = random.Random(3)
    turns = [(c, t, chance.choice(["user", "assistant", "system", "a\nb", None]), "".join(chance.choices(pieces, k=chance.randint(0, 6))) or None)
             for c in range(40) for t in range(chance.randint(1, 7))]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat_prefixes.prefix_examples(df)
    found = {r["conv_id"]: r for r in chat_prefixes.conversation_digests(examples).collect()}
    for conv in range(40):
        mine = [(r or "", x or "") for c, _, r, x in turns if c == conv]
        replies = "".join(x for r, x in mine if r == "assistant")
        assert found[conv]["n_turns"] == len(mine)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in mine).encode()).hexdigest()
        assert found[conv]["loss_chars"] == len(replies)
        assert found[conv]["loss_sha256"] == hashlib.sha256(replies.encode()).hexdigest()
    trainable = examples.where("loss_end > loss_start or not last").count()
    assert trainable <= sum(r == "assistant" for _, _, r, _ in turns)
    assert chat_prefixes.prefix_examples(df.limit(0)).count() == 0


def _texts(seed, words, count):
    chance = random.Random(seed)
    return [" ".join(chance.choices(words, k=40)) for _ in range(count)]


def test_quality_neighbours(spark):
    good = _texts(1, ["river", "stone", "walks", "under", "quiet", "bridge."], 60)
    bad = [t.upper().replace(" ", "!! ") for t in _texts(2, ["river", "stone", "walks"], 60)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(good + bad)] + [(200, None, 1), (201, "x y", None)]
    df = spark.createDataFrame(rows, "key long, text string, label int")
    model = neighbour_quality.fit(df.where("key % 2 = 0"))
    scored = {r["key"]: r["score"] for r in neighbour_quality.score_quality(df, model).collect()}
    assert len(scored) == len(rows)
    assert all((scored[i] >= 0.7) == (i < 60) for i in range(1, 120, 2))
    assert scored[200] == 0.0 and 0 <= scored[201] <= 1
    assert neighbour_quality.fit(df.where("label is null")) is None
    assert neighbour_quality.score_quality(df, None).where("score = 0.5").count() == len(rows)


def test_quality_tells_texts_of_one_style_apart_by_their_words(spark):
    good = _texts(5, ["river", "stone", "walks", "under", "quiet", "bridge"], 60)
    bad = _texts(5, ["pills", "cheap", "bonus", "spins", "clicks", "reward"], 60)
    df = spark.createDataFrame([(i, t, int(i < 60)) for i, t in enumerate(good + bad)], "key long, text string, label int")
    model = neighbour_quality.fit(df.where("key % 2 = 0"))
    scored = {r["key"]: r["score"] for r in neighbour_quality.score_quality(df, model).collect()}
    assert all((scored[i] >= 0.7) == (i < 60) for i in range(1, 120, 2))


def test_language_by_code_length(spark):
    sets = {"aa": ["thandou", "wher", "sting"], "bb": ["über", "schlich", "keit"]}
    rows = [(i, t, lang) for k, (lang, words) in enumerate(sets.items()) for i, t in enumerate(_texts(k, words, 40), 100 * k)]
    rows += [(300, None, "aa"), (301, "123 !! \u00bd\u00b2\u2460", "aa"), (302, "wher " * 300_000, None)]
    df = spark.createDataFrame(rows, "key long, text string, lang string")
    model = context_language.fit(df.where("key % 2 = 0"))
    found = {r["key"]: r for r in context_language.identify_languages(df, model).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows if k < 300)
    assert found[300]["lang_pred"] == found[301]["lang_pred"] == "und" and found[302]["lang_pred"] == "aa"
    assert {r["lang_pred"] for r in context_language.identify_languages(df, None).collect()} == {"und"}


def test_code_lengths_are_those_of_probabilities():
    import numpy as np

    counts = np.random.default_rng(1).poisson(0.3, (6, 6, 6)).astype(float)
    for some in (counts, counts + 1, counts * 0):
        bits = context_language.code_lengths(some)
        assert np.allclose(np.exp2(-bits).sum(axis=-1), 1) and (bits > 0).all()


@pytest.mark.parametrize("text", ["", "   ", "<", "<p", "<a title=\"x", "</p></p>", "<script>never closed", "a<!--"])
def test_broken_markup_is_read(text):
    assert isinstance(page_wrappers.article_text(text, frozenset([""])), str)


def _texts_of(spark, page, count=5):
    rows = [(i, f"http://q.example/{i}", page(i)) for i in range(count)]
    found = page_wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_comments_and_teasers_are_no_article(spark):
    words = lambda n, i: " ".join(f"w{n}{i}x{k}" for k in range(12))
    comment = "<div class=one><b>name{0}</b><div class=said><p>{1}</p></div></div>"
    story = lambda i: f"<div class=top>Site</div><div class=body><h2>T{i}</h2><p>{words('a', i)}</p><p>{words('b', i)}</p></div>"
    below = lambda i: "<div class=opinions>" + "".join(comment.format(k, words("c" + str(k), i) * (1 + k % 2)) for k in range(6)) + "</div>"
    assert _texts_of(spark, lambda i: f"<body>{story(i)}{below(i)}</body>") == [f"T{i} {words('a', i)} {words('b', i)}" for i in range(5)]
    teasers = "<ul>" + "".join(f"<li><a href=/{k}>more on topic {k} of {{0}}</a></li>" for k in range(5)) + "</ul>"
    assert _texts_of(spark, lambda i: f"<body><main><h1>T{i}</h1><p>{words('a', i)}</p>{teasers.format(i)}</main></body>") == [f"T{i} {words('a', i)}" for i in range(5)]
    lead = lambda i: f"<body><article><div class='lead banner'>first {i}</div><p>then {i}</p><div class=banner>buy {i}</div></article></body>"
    assert _texts_of(spark, lead) == [f"first {i} then {i}" for i in range(5)]


def test_text_comes_through_the_wrapper(spark, monkeypatch):
    page = lambda i: f"<body><article><h1>T{i}</h1><p>text {i}</p></article></body>"
    assert _texts_of(spark, page) == [f"T{i} text {i}" for i in range(5)]
    assert page_wrappers.known_slots([], {"body/article/p": {"chars": 9, "links": 0, "pages": 1, "constant": False}}) == {}


def test_records_of_any_length_repeat():
    record = ["div.r", *[x for k in range(30) for x in (f"p.{k}", f"#div.r/p.{k}", "/p." + str(k))], "/div.r"]
    assert page_wrappers.folded(["ul", *record * 3, "/ul"]) == ["ul", ["+", record], "/ul"]
    pair = ["dt", "#dt", "/dt", "dd", "#dd", "/dd"]
    assert page_wrappers.folded(["dl", *pair * 4, "/dl"]) == ["dl", ["+", pair], "/dl"]
    more = ["dd", "p", "#p", "/p", "p", "#p", "/p", "/dd"]
    assert page_wrappers.folded(["dl", "dd", "p", "#p", "/p", "/dd", *more, "/dl"]) == ["dl", ["+", ["dd", ["+", ["p", "#p", "/p"]], "/dd"]], "/dl"]
