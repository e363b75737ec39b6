"""Finds documents that hold passages of benchmark items, also with some words changed.

Spaced seeds hash a few words at fixed places of a window and ignore the rest,
so a window still matches when the ignored words differ. Each hit puts an item
at a place in a document, and only there are the words compared one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places of a window that must agree. Wherever the changed words of a passage stand, one of these fits between them.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
LEAST = 8             # words of the shortest item that may have changed words
SPAN, SHARE = 13, 0.8  # a passage: this many words, and the share of them that must agree
BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 64 << 20  # largest lookup side sent to all executors


# Punctuation and spaces beyond ASCII, or a character of a script that puts no spaces between words.
UNSPACED = (r"[[\p{P}\p{Z}]&&[^\x00-\x7F]]"
            r"|([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])")


def _words(text: str) -> Column:
    """The lower-cased words, split at white space and punctuation; the ends may hold an empty one.

    In scripts without spaces every character is a word.
    """
    lower = F.lower(F.col(text))
    spaced = F.when(F.octet_length(lower) > F.length(lower), F.regexp_replace(lower, UNSPACED, " $1 ")).otherwise(lower)
    return F.split(spaced, r"[\s\p{Punct}]+")


def _hash(places: Sequence[int], at: Column) -> Column:
    """Hash of the words at ``places`` of the window that begins at ``at``."""
    return F.xxhash64(F.lit(sum(1 << p for p in places)), *(F.get("words", at + p) for p in places))


def _seeds(rows: DataFrame, seeds: Sequence[Sequence[int]], *keys: str) -> DataFrame:
    """``keys``, place and hash of every window of ``words`` under every seed."""
    # The outer form keeps the optimizer from splitting every text again to test for empty lists.
    placed = rows.select(*keys, "words", F.posexplode_outer("words").alias("at", "word"))
    hashed = F.array(*(F.struct("at", _hash(seed, F.col("at")).alias("seed")) for seed in seeds))
    return placed.select(*keys, F.inline(hashed))


def _small(df: DataFrame, words: str | None = None) -> DataFrame:
    """Marks a lookup side for broadcast if its rows and bytes are few enough, else leaves a shuffled join.

    A row counts as 50 bytes, and the strings of its list ``words`` on top.
    """
    size = F.lit(50) if words is None else 50 + 16 * F.size(words) + F.octet_length(F.concat_ws("", F.col(words).cast("array<string>")))
    rows, total = df.limit(BROADCAST_ROWS + 1).agg(F.count(F.lit(1)), F.sum(size.cast("bigint"))).first()
    return F.broadcast(df) if rows <= BROADCAST_ROWS and (total or 0) <= BROADCAST_BYTES else df


def leaked_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(id, item) for every document of ``docs(id, text)`` that holds a passage of ``items(item, text)``.

    A passage is a stretch of 13 words, or the whole of a shorter item, of
    which 80 % stand at the same place in the document. Of items of fewer than
    8 words all must: one other word makes them another phrase.
    """
    items = items.where("item is not null and text is not null") \
        .select("item", F.filter(_words("text"), lambda w: w != "").alias("words")).where(F.size("words") > 0)
    short = items.where(F.size("words") < LEAST)
    sizes = [r["n"] for r in short.select(F.size("words").alias("n")).distinct().collect()]  # at most 7 numbers
    whole = F.coalesce(*(F.when(F.size("words") == n, _hash(range(n), F.lit(0))) for n in range(1, LEAST)))
    wanted = _seeds(items.where(F.size("words") >= LEAST), SEEDS, "item").withColumnRenamed("at", "from") \
        .unionByName(short.select("item", F.lit(0).alias("from"), whole.alias("seed"))).distinct()
    texts = docs.where("id is not null and text is not null").select("id", "text")
    seeds = dict.fromkeys([*SEEDS, *(tuple(range(n)) for n in sorted(sizes))])
    found = _seeds(texts.select("id", _words("text").alias("words")), list(seeds), "id")
    hits = found.join(_small(wanted), "seed").select("id", "item", (F.col("at") - F.col("from")).alias("start")).distinct()
    hits = hits.checkpoint()
    # Only documents with hits are read again.
    near = texts.join(_small(hits.select("id").distinct()), "id", "left_semi").select("id", _words("text").alias("words"))
    size = F.least(F.size("item_words"), F.lit(SPAN))
    same = F.transform("item_words", lambda w, j: F.when(F.when(F.col("start") + j >= 0, F.get("words", F.col("start") + j)) == w, 1).otherwise(0))
    passage = F.exists(F.sequence(F.lit(1), F.size("same") - size + 1), lambda i: F.aggregate(
        F.slice("same", i, size), F.lit(0), lambda t, x: t + x) >= F.when(size < LEAST, size).otherwise(F.ceil(size * F.lit(SHARE))))
    return hits.join(near, "id").join(_small(items.withColumnRenamed("words", "item_words"), "item_words"), "item").select("id", "item", same.alias("same"), "item_words") \
        .where(passage).select("id", "item").distinct()


def mark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               found_col: str = "leaked_items") -> DataFrame:
    """``docs`` with ``found_col``, the sorted ids of benchmark items found in each whole text.

    The list is empty for clean documents, null and empty texts, and rows with
    a null id. All other columns stay; one named ``found_col`` is replaced.
    """
    leaks = leaked_items(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                         benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")))
    lists = leaks.groupBy(F.col("id").alias("__id")).agg(F.array_sort(F.collect_set("item")).alias("__items")).checkpoint()
    names = [c for c in docs.columns if c != found_col]
    empty = F.array().cast(lists.schema["__items"].dataType)
    return docs.select(*names, F.col(id_col).alias("__id")).join(_small(lists, "__items"), "__id", "left").select(
        *names, F.coalesce("__items", empty).alias(found_col))
