"""Subwords, fingerprints, personal data and page text, on rows built here."""

import hashlib
import os
import random

import sentencepiece

from keyledger.llm.article_text import extract_articles, main_text
from keyledger.llm.fingerprints import fingerprint_edits
from keyledger.llm.personal_data import base_spans, estimate, find_personal_data
from keyledger.llm.subwords import decode_ids, encode_texts

DOCS = "doc_id long, text string"


def test_ids_equal_the_models_own_for_every_chunk_size(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    r = random.Random(1)
    words = "the quick international überraschung 漢字仮名 12345 don't foo_bar http://x.org/a?b=1 aaaaaaaa \n\n x".split(" ")
    texts = [None, "", " ", "a▁b c", "  lead", "trail "]
    for i in range(20):
        texts += [(" ", "  ")[i % 2].join("".join(r.choices(words, k=r.choice([1, 1, 30]))) for _ in range(12)), "".join(r.choices(words, k=40))]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    for size in (25, 64, 1 << 17):
        got = {x["doc_id"]: x for x in decode_ids(encode_texts(docs, model, chunk_chars=size), model).collect()}
        assert [got[i]["decoded"] for i in range(len(texts))] == texts
        assert all(list(got[i]["ids"]) == own.encode(t) for i, t in enumerate(texts) if t is not None and "▁" not in t)


def test_edits_follow_the_next_document(spark):
    r = random.Random(4)
    rows = [(i * 3, " ".join(f"t{r.randrange(5000)}" for _ in range(r.randint(1, 300)))) for i in range(60)]
    rows += [(500, None), (501, ""), (502, "é漢字"), (503, rows[0][1])]
    got = {x["doc_id"]: x for x in fingerprint_edits(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (after or "")[:half]
        assert got[i]["n_chars"] == len(text) and got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[503]["fingerprint"] and got[503]["near_next"] == 1.0
    long = [got[i] for i, t in rows[:60] if len(t) > 600]
    assert min(x["near_edited"] for x in long) > max(x["near_next"] for x in long[:-1])


def test_base_spans():
    # Made-up contact data and a card number that only passes the checksum.
    text = "x a.b@c-d.org, 10.0.0.255 1.2.3.256 é 4111 1111 1111 1111 4111111111111112 +1 (301) 555-0341. +12 a@b@c.de"
    assert [(kind, text[a:b]) for a, kind, b in base_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("phone", "+1 (301) 555-0341"), ("email", "b@c.de")]
    assert base_spans("n 4111 1111 1111 1111.") == [(2, "card", 21)]


def test_votes_add_spans_in_other_forms(spark):
    # Made-up phone numbers without a country code, and digits that are none.
    rows = [(i, f"please call: ({200 + i}) 555-{1000 + i}") for i in range(60)] + [(100 + i, f"{100 + i}.111.1111") for i in range(20)] + [(200, None), (201, "")]
    got = {x["doc_id"]: x for x in find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(got[i]["n_added"] for i in range(60)) == 60 and got[0]["spans"] == "phone:13:27"
    assert got[200]["spans"] == got[201]["spans"] == "" and got[200]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_reliable_labelers_outweigh_others():
    import pandas as pd
    # Labelers 0 to 2 agree with each other, the fourth votes at random.
    table = pd.DataFrame([(0b0111, 50), (0b1111, 50), (0b0000, 50), (0b1000, 50)], columns=["bits", "n"])
    assert [round(p) for p in estimate(table)] == [1, 1, 0, 0]


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Site</header><nav><ul><li><a>Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><p>One<b>two</b>
 three<br>four<p>Five<form>mail?</form><div class="ad">Buy</div></article><section id="comments"><p>me too</p></section><aside>x</aside><footer>f</footer></body></html>"""


def test_article_without_what_stands_beside_it():
    assert main_text(PAGE) == "A & B Onetwo three four Five"
    assert main_text("plain &lt;text") == "plain <text" and main_text("") == ""


def test_article_keeps_what_only_sounds_like_its_surroundings():
    for page, text in [
        ('<p>Hello <svg class="i"/> big world</p><p>Second.</p>', "Hello big world Second."),
        ("<title-bar>x</title-bar><p>Body</p>", "x Body"),
        ('<h2 id="related-work">Related work</h2><h2 id="comments">On comments</h2>', "Related work On comments"),
        ('<div class="entry-header"><h1>Title</h1></div><div class="header">By A</div>', "Title By A"),
        ('<p class="social-security">Body text.</p><p data-role="menu">More.</p>', "Body text. More."),
        ('<p>One <span class="share"><span>x</span>y</span> two</p>', "One two"),
        ('<p>Text</p><div class="user-comments"><p>me too</p></div><section id="comment-12">no</section><div class="relatedPosts">z</div>', "Text"),
    ]:
        assert main_text(f"<body><article>{page}</article></body>") == text
        assert main_text(f"<main>{page}</main>") == text


def test_template_text_is_learned_from_pages_of_a_host(spark):
    rows = [(i, "http://h.org/%d" % i, f"<div class=x1>Our own notice</div><div class=x2><p>Story number {i}</p><p>It ends.</p></div>") for i in range(8)]
    rows += [(100, None, None), (101, "http://h.org/", "")]
    got = {x["page_id"]: (x["text"], x["n_chars"]) for x in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == ("Story number 3 It ends.", 23) and got[100] == got[101] == ("", 0)


def articles(spark, rows):
    return {x["page_id"]: x["text"] for x in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_only_the_templates_own_text_goes_and_all_pages_count(spark):
    rows = [(i, f"http://h.org/{i}", f"<h2>{'Summary' if i < 3 else f'Part {i}'}</h2><p>Story {i}</p>") for i in range(40)]
    rows += [(100 + i, f"http://h.org/n{i}", f"<div class=x1>{'Closed today' if i < 9 else 'Open again'}</div><p>News {i}</p>") for i in range(10)]
    rows += [(200 + i, None, f"<h2>Same</h2><p>Text {i}</p>") for i in range(5)] + [(300 + i, "http://copies.org/", "<p>One page</p>") for i in range(5)]
    got = articles(spark, rows)
    assert got[0] == "Summary Story 0" and got[30] == "Part 30 Story 30"
    assert got[100] == "News 0" and got[109] == "Open again News 9"
    assert got[200] == "Same Text 0" and got[300] == "One page"


def test_unmarked_menus_go(spark):
    rows = [(i, f"http://h.org/{i}", "<ul>" + "".join(f"<li><a>{x}</a></li>" for x in ("Home", "News", "About") if x != ("Home", "News", "About", "")[i % 4])
             + f"</ul><div><p>Story {i}</p><p>It ends.</p></div>") for i in range(12)]
    assert articles(spark, rows) == {i: f"Story {i} It ends." for i in range(12)}


def test_leaks_are_the_same_when_nothing_is_small_enough_to_broadcast(spark, monkeypatch):
    from keyledger.llm import decontaminate
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"x {item} y"), (2, item.replace("w9", "other")), (3, "clean words only"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", "nobody has this long passage of words at all here"), ("c", "clean words")], "item_id string, text string")
    found = []
    for limit in (decontaminate.BROADCAST_BYTES, 0):
        monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", limit)
        found.append({r["doc_id"]: r["leaked_items"] for r in decontaminate.mark_leaks(docs, items).collect()})
    assert found[0] == found[1] == {1: ["a"], 2: ["a"], 3: ["c"], 4: []}
