"""Toxicity, quality and URL models on rows built here; accuracy is taken on rows not learned from."""

import random

from keyledger.llm.quality import score_quality
from keyledger.llm.toxicity import score_toxicity, train_toxicity
from keyledger.llm.url_filter import filter_urls

# Made-up words stand for insults.
RUDE = ["grobbel", "snarfig", "plunkert", "dwazzo"]


def texts(n, seed):
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    for i in range(n):
        toxic = i % 5 == 0
        text = r.choices(words, k=r.randint(20, 200))
        for _ in range(3 * toxic):
            text.insert(r.randrange(len(text)), r.choice(RUDE))
        yield i, " ".join(text), int(toxic)


def test_toxicity_on_unseen_texts(spark):
    known = spark.createDataFrame(list(texts(1500, 1)), "id long, text string, label int")
    model = train_toxicity(known, known)
    docs = spark.createDataFrame(list(texts(500, 2)) + [(900, None, 0), (901, "", 0)], "id long, text string, score int")
    rows = score_toxicity(docs, model).collect()
    truth = {i: t for i, _, t in texts(500, 2)} | {900: 0, 901: 0}
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert sum((r["score"] >= 0.7) == truth[r["id"]] for r in rows) >= 0.98 * len(rows)


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "id long, text string, label int")
    model = train_toxicity(none, none)
    assert score_toxicity(spark.createDataFrame([(1, "word")], "id long, text string"), model).first()["score"] == 0.5


def test_quality_on_unseen_texts(spark):
    r = random.Random(5)
    rows = []
    for i in range(600):
        good = i % 4 > 0
        words = [f"word{r.randrange(900)}" for _ in range(r.randint(20, 80))]
        text = " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)
        rows.append((i, text, f"s{i % 7}", "en"))
    rows += [(1000, None, None, None), (1001, "", "s1", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600, 3)], "id long, label int")
    got = {x["doc_id"]: x["score"] for x in score_quality(docs, labels).collect()}
    assert len(got) == 602
    assert sum((got[i] >= 0.5) == (i % 4 > 0) for i in range(600) if i % 3) >= 390
    assert {x["score"] for x in score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_quality_learns_from_unlabelled_documents_of_every_source(spark):
    """No label covers the sources "fine" and "spam"; the metadata view learns them from what the content view is sure of."""
    r = random.Random(8)
    rows = []
    for i in range(1500):
        good, labelled = i % 3 > 0, i < 700
        words = [f"word{r.randrange(900)}" for _ in range(r.randint(20, 80))]
        text = " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)
        usual = r.random() < 0.9  # of the labelled sources, each has a few texts of the other kind
        source = ("good site" if good == usual else "bad site") if labelled else ("fine" if good else "spam")
        rows.append((i, text, source, "en"))
    # Empty texts say nothing by themselves.
    rows += [(2000, "", "fine", "en"), (2001, "", "spam", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(700)] * 2, "id long, label int")
    first, again = ({x["doc_id"]: x["score"] for x in score_quality(docs, labels).collect()} for _ in range(2))
    assert first == again
    assert sum((first[i] >= 0.5) == (i % 3 > 0) for i in range(700, 1500)) >= 790
    assert first[2000] > first[2001] + 0.01


def test_quality_of_repeated_and_missing_rows(spark):
    schema = "doc_id long, text string, source string, lang string"
    labels = spark.createDataFrame([(1, 1), (2, 0)], "id long, label int")
    docs = spark.createDataFrame([(1, "A text.", "s", "en"), (1, "A text.", "s", "en"), (2, "B!!", "s", None), (None, None, None, None)], schema)
    assert sorted(str(x["doc_id"]) for x in score_quality(docs, labels).collect()) == ["1", "1", "2", "None"]
    assert score_quality(docs.limit(0), labels).collect() == []


RULES = [("allow", "org", "/"), ("block", "bad.org", "/x/")]


def test_rules_decide_first(spark):
    urls = ["https://A.Bad.org/x/1?q=/y", "http://bad.org/X/", "http://notbad.org/x/", "http://org", "no address", None, "ftp://site.org/a#b", "http://bad.org/x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, RULES).collect()}
    assert got[0] == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert got[1] == ("bad.org", "/X/", "org/", "allow")
    assert got[2] == ("notbad.org", "/x/", "org/", "allow")
    assert got[3][:3] == ("org", "", None) and got[4][:3] == ("", "", None) and got[5][:3] == ("", "", None)
    assert got[6] == ("site.org", "/a", "org/", "allow") and len(got) == 8


def test_models_judge_the_rest(spark):
    r = random.Random(2)
    urls = [f"http://h{i % 9}.good.org/story/{r.randrange(999)}" for i in range(200)] + [f"http://h{i % 9}.bad.org/x/casino-{r.randrange(999)}" for i in range(200)]
    open_urls = ["http://new.com/story/12", "http://new.com/x/casino-77"]
    pages = spark.createDataFrame(list(enumerate(urls + open_urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in filter_urls(pages, RULES).where("rule is null").collect()}
    assert got == {400: "allow", 401: "block"}


def test_models_read_queries_and_addresses_without_a_scheme(spark):
    r = random.Random(5)
    urls = [f"http://good.org/view?id=story-{r.randrange(999)}" for _ in range(200)] + [f"http://bad.org/x/view?id=casino-{r.randrange(999)}" for _ in range(200)]
    open_urls = ["http://new.com/view?id=story-12", "http://new.com/view?id=casino-77", "new.com/view?id=story-12", "new.com/view?id=casino-77"]
    pages = spark.createDataFrame(list(enumerate(urls + open_urls)), "page_id long, url string")
    got = {r["page_id"]: r["score"] for r in filter_urls(pages, RULES).where("rule is null").collect()}
    assert got[400] > got[401] and got[402] > got[403]
