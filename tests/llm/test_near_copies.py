"""Near copies, repeated lines and benchmark passages, on small rows built here."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from keyledger.llm.components import components
from keyledger.llm.decontaminate import mark_leaks
from keyledger.llm.jaccard_join import jaccard_components
from keyledger.llm.line_dedup import drop_repeated_runs

DOCS = "doc_id long, text string"


def prose(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abdegiklmnoprstu") for _ in range(r.randint(3, 9))) for _ in range(n)]


def shingles(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    home = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = {i: low if h == high else h for i, h in home.items()}
    return {i: (len(sets[i]), home[i]) for i in sets}


def corpus():
    rows, r = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One  TWO"), (5, "one two three")], random.Random(3)
    for base in range(6):
        words = prose(base, (12, 60, 150, 400, 900, 3000)[base])
        for copy in range(25):  # a cloud of edits, so that many copies are linked through others only
            edited = list(words)
            for _ in range(r.randint(0, max(1, len(words) // 30))):
                edited[r.randrange(len(edited))] = f"x{r.randrange(10 ** 6)}"
            rows.append((len(rows), " ".join(edited)))
    return rows


def test_components_match_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(docs).collect()}
    assert got == expected_components(rows)


def test_empty_table_of_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert jaccard_components(none).count() == 0
    assert drop_repeated_runs(none).count() == 0
    assert mark_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_later_copies_of_a_passage_go(spark):
    passage = [" ".join(prose(50 + i, 20)) for i in range(3)]  # 60 words in three lines
    short = " ".join(prose(90, 30))
    rows = [(1, "\n".join(["first", *passage, short])), (2, "\n".join(["before", passage[0], "", *passage[1:], "after", short])),
            (3, "\n".join(passage[:2])), (4, None), (5, ""), (6, "\n".join(passage))]
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("before\nafter\n" + short, 4), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0), 6: ("", 3)}


def test_a_line_repeated_within_one_document_keeps_one_run(spark):
    line = " ".join(prose(7, 25))
    got = drop_repeated_runs(spark.createDataFrame([(1, "\n".join([line] * 6))], DOCS)).first()
    assert got["text"] == "\n".join([line] * 2)


def test_words_are_counted_and_not_the_spaces_between_them(spark):
    padded, indented = "total" + " " * 49 + "12", "\n".join(" " * 16 + x for x in ("a = 1", "b = 2", "return a"))
    tabbed = "\t".join(prose(8, 60))
    rows = [(i, "\n".join([f"text {i}", block])) for i, block in enumerate((padded, padded, indented, indented, tabbed, tabbed))]
    got = {r["doc_id"]: r["lines_removed"] for r in drop_repeated_runs(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 1}


@pytest.mark.parametrize("change", [None, 5, 7])
def test_passages_with_changed_words_are_found(spark, change):
    item = prose(11, 30)
    copy = [w if not change or i % change else "other" for i, w in enumerate(item)]
    rows = [(1, " ".join(prose(1, 40) + copy + prose(2, 40))), (2, " ".join(prose(3, 90))), (3, None), (4, ""), (5, " ".join(copy[:14]).upper())]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {r["doc_id"]: r["leaked_items"] for r in mark_leaks(spark.createDataFrame(rows, DOCS), items).collect()}
    assert got == {1: [7], 2: [], 3: [], 4: [], 5: [7]}


def test_passages_are_found_wherever_the_changed_words_stand(spark):
    items, rows = [], []
    for size, changes in ((8, 1), (9, 1), (10, 2), (11, 2), (12, 2), (13, 2)):
        item = prose(100 + size, size)
        items.append((size, " ".join(item)))
        for places in itertools.combinations(range(size), changes):
            copy = ["other" if i in places else w for i, w in enumerate(item)]
            rows.append((size * 1000 + len(rows), " ".join(["before", *copy, "after"])))
    found = mark_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows) and [r["doc_id"] for r in found if r["leaked_items"] != [r["doc_id"] // 1000]] == []


def test_short_items_and_scripts_without_spaces_are_found(spark):
    # Made-up benchmark questions.
    items = [(1, "What is the capital of France?"), (2, "法国的首都是哪里？"), (3, "水在标准大气压下的沸点是多少摄氏度"), (4, "日本で一番高い山は何ですか。"), (5, "?!"), (6, "Name it")]
    rows = [(1, "so, what is the capital of france"), (2, "What is the capital of Spain?"), (3, "问：法国的首都是哪里?答"), (4, "请问水在标准大气压下的沸点是几少摄氏度呢"),
            (5, "「日本で一番高い山は何ですか」"), (6, "法国的人口是多少"), (7, "name"), (8, "name it"), (9, "?!")]
    found = mark_leaks(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: r["leaked_items"] for r in found} == {1: [1], 2: [], 3: [2], 4: [3], 5: [4], 6: [], 7: [], 8: [6], 9: []}


def test_whole_repeated_runs_go(spark):
    """Random documents of few distinct lines, against a search of all runs of 50 words."""
    r = random.Random(12)
    lines = [" ".join(prose(200 + i, r.choice((5, 12, 30, 60)))) for i in range(14)]
    docs = {i: r.sample(lines, r.randint(1, 8)) for i in range(60)}
    for i in range(60, 120):  # later documents repeat stretches of earlier ones
        source = docs[r.randrange(60)]
        a = r.randrange(len(source))
        stretch = source[a:a + r.randint(1, 6)]
        docs[i] = [x for x in r.sample(lines, 3) if x not in stretch] + stretch
    first, gone = {}, {i: set() for i in docs}
    for i, text in docs.items():
        for a, b in itertools.combinations(range(len(text) + 1), 2):
            run = tuple(text[a:b])
            if sum(len(x.split()) for x in run) >= 50 and first.setdefault(run, i) != i:
                gone[i] |= set(range(a, b))
    want = {i: "\n".join(x for k, x in enumerate(text) if k not in gone[i]) for i, text in docs.items()}
    rows = spark.createDataFrame([(i, "\n".join(x)) for i, x in docs.items()], DOCS)
    assert {x["doc_id"]: x["text"] for x in drop_repeated_runs(rows).collect()} == want


def test_a_large_cloud_of_copies_that_do_not_all_link(spark, monkeypatch):
    from keyledger.llm import jaccard_join
    monkeypatch.setattr(jaccard_join, "LEAF", 16)
    r, words = random.Random(8), prose(77, 120)
    rows = []
    for i in range(240):
        edited = list(words)
        for _ in range(r.randint(0, 9)):
            edited[r.randrange(len(edited))] = f"x{r.randrange(10 ** 6)}"
        rows.append((i, " ".join(edited)))
    got = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in jaccard_components(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == expected_components(rows)
