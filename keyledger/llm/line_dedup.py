"""Removes passages that repeat across documents, as runs of whole lines.

Every line has an id, the hash of its text, and a document is the sequence of
its line ids. Prefix doubling names the suffixes of all sequences: the name of
2, 4, 8 ... lines is made from two names of half that length. Both lie in the
same document, so no step needs a shuffle. Suffixes with one name form an
interval of the suffix array whose longest common prefix is at least the run
that the name stands for.

A run counts when it has ``min_words`` words, parted by any white space, and
each suffix is named at the fewest lines that reach them. A maximal repeated run
is the union of the shortest counting runs in it, those that begin at each of its
lines and those that end there, and each of them repeats as well. Runs that end
at a line are the same search on the reversed sequence, and only documents that
share a run at all are searched again. The first copy by document id and line
stays; later copies are deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.tables import saved


def _doubled(values: str, half: int, join: Callable[[Column, Column], Column]) -> Column:
    """Values of twice as many lines, from those of ``half`` lines, while both halves exist."""
    both = F.slice(values, 1, F.greatest(F.size(values) - half, F.lit(0)))
    return F.transform(both, lambda x, i: join(x, F.get(values, i + half)))


def _named_runs(texts: DataFrame, min_words: int, backward: bool = False) -> DataFrame:
    """(id, first, last, name) of the shortest counting run from every line that has one, or to every line."""
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(x).alias("name"), F.size(F.filter(F.split(x, r"\s+"), lambda w: w != "")).alias("words")))
    lines = F.filter(lines, lambda x: x.words > 0)
    rows = texts.where("id is not null").select("id", (F.reverse(lines) if backward else lines).alias("l"))
    # Names and word counts of 2**k lines from each line on, as long as they all exist.
    levels = max(1, min_words.bit_length())
    rows = rows.select("id", F.col("l.at").alias("at"), F.col("l.name").alias("n0"), F.col("l.words").alias("w0"))
    for k in range(1, levels):
        rows = rows.withColumns({
            f"n{k}": _doubled(f"n{k - 1}", 1 << (k - 1), lambda x, y: F.xxhash64(x, y)),
            f"w{k}": _doubled(f"w{k - 1}", 1 << (k - 1), lambda x, y: x + y)})
    rows = rows.select("id", "at", F.array(*(f"n{k}" for k in range(levels))).alias("names"),
                       F.array(*(f"w{k}" for k in range(levels))).alias("sums"))

    def step(s, k):
        """Take 2**k more lines if the run stays short of min_words with them."""
        more = F.get(F.get("sums", k), s.to)
        return F.when(s.words + more < min_words, F.struct(
            (s.to + F.pow(F.lit(2), k).cast("int")).alias("to"), (s.words + more).alias("words"),
            F.xxhash64(s["name"], F.get(F.get("names", k), s.to)).alias("name"))).otherwise(s)

    def run(i):
        short = F.aggregate(F.array(*map(F.lit, reversed(range(levels)))), F.struct(
            i.cast("int").alias("to"), F.lit(0).alias("words"), F.lit(43 if backward else 42).cast("long").alias("name")), step)
        # One more line reaches min_words, unless the document ends first.
        return F.transform(F.array(short), lambda s: F.struct(
            F.get("at", i).alias("first"), F.get("at", s.to).alias("last"), F.xxhash64(s["name"], F.get(F.get("names", F.lit(0)), s.to)).alias("name")))[0]

    runs = F.transform("at", lambda _, i: run(i))
    # The outer form keeps the optimizer from naming all runs again to test for empty lists.
    found = rows.select("id", F.explode_outer(runs).alias("r")).where("r.last is not null")
    return found.select("id", F.least("r.first", "r.last").alias("first"), F.greatest("r.first", "r.last").alias("last"), "r.name")


def repeated_lines(texts: DataFrame, min_words: int = 50) -> DataFrame:
    """(id, cuts): for each document of ``texts(id, text)`` that has later copies, their line ranges."""
    runs = saved(_named_runs(texts, min_words), "line-runs")
    shared = runs.groupBy("name").agg(F.count("*").alias("copies")).where("copies > 1")
    again = saved(runs.join(shared, "name", "left_semi").select("id").distinct(), "line-run-documents")
    runs = runs.union(saved(_named_runs(texts.join(again, "id", "left_semi"), min_words, backward=True), "line-runs-back"))
    original = runs.groupBy("name").agg(F.min(F.struct("id", "first", "last")).alias("o"), F.count("*").alias("copies")) \
        .where("copies > 1").select("name", "o")
    # Within the first copy's own document only runs beyond it are copies.
    later = runs.join(original, "name").where("id != o.id or first > o.last").select("id", "first", "last").distinct()
    by_line = Window.partitionBy("id").orderBy("first", "last")
    reach = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    parted = later.withColumn("new", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(0)))
    parted = parted.withColumn("part", F.sum("new").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
    return parted.groupBy("id", "part").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("cuts"))


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                       count_col: str = "lines_removed") -> DataFrame:
    """``docs`` without later copies of line runs of ``min_words`` words or more.

    All columns stay; the text loses the copied lines, and ``count_col``
    tells how many (a column of that name is replaced). Blank lines neither
    break a run nor count in it, and go when they lie within one. Shorter
    repeats, null and empty texts, rows with a null id, and rows that repeat
    with the same id and text stay as they are. Ids are whole numbers or
    strings, distinct but for repeated rows.
    """
    cuts = repeated_lines(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), min_words)
    names = [c for c in docs.columns if c != count_col]
    both = docs.select(*names, F.col(id_col).alias("__id")).join(cuts.withColumnsRenamed({"id": "__id", "cuts": "__cuts"}), "__id", "left")
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("__cuts", lambda c: i.between(c.first, c.last)))
    changed = F.col("__cuts").isNotNull()
    return both.select(
        *(F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in names),
        F.coalesce(F.aggregate("__cuts", F.lit(0), lambda t, c: t + c.last - c.first + 1), F.lit(0)).alias(count_col))
