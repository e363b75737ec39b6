"""URL filter: host and path rules, and character models for what they leave open.

The URLs that the rules decide train two character models, one of accepted
and one of rejected URLs. Each predicts a character from up to five before
it, falling back on shorter contexts as far as the longer ones are rare. A URL
is accepted when the mean log-likelihood difference per character reaches the
threshold that best separates the URLs decided by rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyledger.llm.tables import saved

ORDER = 5       # characters of context
WEIGHT = 4.0    # observations that the shorter context's estimate counts as
ALPHABET = 128  # characters thought equally likely before any is seen
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

Rule = tuple[str, str, str]  # verdict, host, path


def _parts(urls: DataFrame) -> DataFrame:
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return urls.withColumn("host", F.translate(F.regexp_extract(rest, r"\A[^/?#]*", 0), UPPER, LOWER)) \
        .withColumn("path", F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1))


def _decided(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds the longest rule that fits, and its verdict."""
    fits = [F.when(((F.col("host") == h) | F.col("host").endswith("." + h)) & F.col("path").startswith(p),
                   F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in rules]
    best = F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return urls.withColumn("best", best).withColumn("rule", F.col("best.rule")).withColumn("ruled", F.col("best.verdict")).drop("best")


def _log_ratios(seen: DataFrame) -> DataFrame:
    """ln P(accepted) - ln P(rejected) of each window's last character given the rest.

    ``seen(gram, yes, no)`` has every window of the URLs with its counts in the
    two training sets. Counts of shorter contexts are sums of the longer ones.
    """
    known = None
    for k in range(ORDER + 1):
        counts = seen.groupBy(F.expr(f"substring(gram, {ORDER - k + 1})").alias("g")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        context = counts.groupBy(F.expr(f"substring(g, 1, {k})").alias("c")).agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
        level = counts.withColumn("c", F.expr(f"substring(g, 1, {k})")).join(context, "c")
        if known is None:
            level = level.withColumn("below_yes", F.lit(1 / ALPHABET)).withColumn("below_no", F.lit(1 / ALPHABET))
        else:
            level = level.withColumn("s", F.expr("substring(g, 2)")).join(known, "s")
        known = level.select(F.col("g").alias("s"), *(
            ((F.col(x) + WEIGHT * F.col("below_" + x)) / (F.col("all_" + x) + WEIGHT)).alias("below_" + x) for x in ("yes", "no")))
    return known.select(F.col("s").alias("gram"), (F.log("below_yes") - F.log("below_no")).alias("ratio"))


def _threshold(scored: DataFrame) -> float | None:
    """Mean difference that separates accepted from rejected training URLs best.

    It lies midway between the two steps of the histogram where the shares part
    best. The histogram has at most 4,001 steps.
    """
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) * 100).cast("int")
    bins = scored.where("ruled is not null").groupBy(step.alias("step")).agg(
        F.count_if(F.col("ruled") == "allow").alias("yes"), F.count_if(F.col("ruled") == "block").alias("no"))
    below, whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    gain = F.coalesce(F.sum("no").over(below), F.lit(0)) / F.sum("no").over(whole) \
        - F.coalesce(F.sum("yes").over(below), F.lit(0)) / F.sum("yes").over(whole)
    both = (F.sum("no").over(whole) > 0) & (F.sum("yes").over(whole) > 0)
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")), F.col("step"))) / 200
    best = bins.select("step", middle.alias("middle"), F.when(both, gain).alias("gain")).where("gain is not null") \
        .orderBy(F.desc("gain"), "step").first()
    return best["middle"] if best else None


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict for every URL: ``page_id, host, path, rule, verdict, score``.

    ``rules`` are (verdict, host, path); a rule fits its host and subdomains
    when the path starts with the rule's, and the longest fitting rule wins.
    Null URLs and those without ``://`` have an empty host and path. ``score``
    is the mean log-likelihood difference per character of the whole URL. Where the rules accept
    or reject nothing at all, there is nothing to learn from and URLs without
    a rule are accepted. Rows with repeated or null ids each get a row.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = _decided(_parts(urls), rules).withColumn("url", F.coalesce("url", F.lit("")))
    # Equal addresses are scored once; their number weighs in the counts.
    text = F.concat(F.lit("\x02" * ORDER), "url", F.lit("\x03"))
    address = urls.groupBy("url", "ruled").agg(F.count("*").alias("n")).withColumn("text", text)
    grams = address.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("text") - ORDER))) \
        .select("url", "ruled", "n", F.expr(f"substring(text, at, {ORDER + 1})").alias("gram"))
    seen = grams.groupBy("gram").agg(F.sum(F.when(F.col("ruled") == "allow", F.col("n")).otherwise(0)).alias("yes"),
                                     F.sum(F.when(F.col("ruled") == "block", F.col("n")).otherwise(0)).alias("no"))
    ratios = _log_ratios(saved(seen, "url-grams"))
    scored = saved(grams.join(ratios, "gram").groupBy("url", "ruled").agg(F.avg("ratio").alias("score")), "url-scores")
    least = _threshold(scored)
    open_verdict = F.when(F.col("score") >= least, "allow").otherwise("block") if least is not None else F.lit("allow")
    return urls.join(scored.select("url", "score"), "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", open_verdict).alias("verdict"), "score")
