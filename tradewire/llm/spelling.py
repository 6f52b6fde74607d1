"""Spelling variants: words one edit apart, grouped under their most frequent spelling.

Each word is marked with a terminator and written in all its rotations, so that any place in it
can come last. Words that differ in one character share the rotation that ends in it, up to that
character. A word with one character less is that shared part itself. Sorting all rotations brings
such words together, and a scan of each group gives every word its neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewire.llm.batches import saved

TERMINATOR = "\0"


def rotations(word: Column) -> Column:
    """All rotations of a word as (part, last): whole ones, with an empty `last`, and those that
    end in each of its characters, cut before it."""
    size = F.length(word)

    def turned(after: Column, before: Column, last: Column) -> Column:
        part = F.concat(F.substring(word, after, size), F.lit(TERMINATOR), F.substring(word, F.lit(1), before))
        return F.struct(part.alias("part"), last.alias("last"))

    whole = F.transform(F.sequence(F.lit(0), size), lambda i: turned(i + 1, i, F.lit("")))
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: turned(i + 1, i - 1, F.substring(word, i, F.lit(1))))
    return F.concat(whole, cut)


def neighbours(words: DataFrame) -> DataFrame:
    """The words of `words` (distinct word, n) that have others one inserted, deleted or replaced
    character away, with n_near, their number, and `near`, the most frequent (ties: the smallest)."""
    turned = words.select("n", F.explode(rotations(F.col("word"))).alias("r")).select("r.*", "n")
    group = Window.partitionBy("part")
    # A rotation without company is dropped in the first scan; the second reuses its order.
    shared = turned.withColumn("members", F.count(F.lit(1)).over(group)).where("members > 1")
    # The word before and after the place where its rotation was cut.
    after, before = (F.substring_index("part", TERMINATOR, k) for k in (1, -1))
    own, cut = F.struct((-F.col("n")).alias("less"), F.concat(before, "last", after).alias("word")), F.col("last") != ""
    # Leaving out either of two equal neighbours gives the same word: only the first counts.
    first = cut & (F.col("last") != F.right("part", F.lit(1)))
    scanned = shared.select("part", own.alias("own"), cut.alias("cut"), first.alias("first")).withColumns({
        "top": F.min(F.when(F.col("cut"), F.col("own"))).over(group),
        "n_cut": F.count(F.when(F.col("cut"), 1)).over(group),
        "whole": F.min(F.when(~F.col("cut"), F.col("own"))).over(group),
        "longer": F.min(F.when(F.col("first"), F.col("own"))).over(group),
        "n_longer": F.count(F.when(F.col("first"), 1)).over(group),
    }).withColumn("second", F.min(F.when(F.col("cut") & (F.col("own") != F.col("top")), F.col("own"))).over(group))
    replaced = F.when(F.col("own") == F.col("top"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(F.col("first"), F.col("whole"))
    best = F.when(F.col("cut"), F.least(replaced, shorter)).otherwise(F.col("longer"))
    near = F.when(F.col("cut"), F.col("n_cut") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("n_longer"))
    found = scanned.select("own.word", best.alias("near"), near.alias("n_near")).where("n_near > 0")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("near").alias("near"))


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Give each word (distinct word, n) the spelling it is likely meant to be.

    `form` is the most frequent word one edit away (ties: the first in code-point order) if it
    occurs at least `ratio` times as often, and `root` the last word reached by following forms,
    the word itself if it has none. Returns word, form, root, n, n_near (words one edit away) and
    form_n. A null or empty word, or a null n, is left out. Words may not hold the character NUL.
    """
    words = saved(words.select("word", F.col("n").cast("long").alias("n")).where("word <> '' AND n IS NOT NULL"), "words")
    likely = F.when(-F.col("near.less") >= ratio * F.col("n"), F.struct("near.word", (-F.col("near.less")).alias("n")))
    known = saved(words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), likely.alias("form")
    ), "spellings")
    roots = known.where("form IS NOT NULL").select("word", F.col("form.word").alias("root"))
    while True:
        # Each round doubles the steps taken; a step multiplies n by the ratio, so there are few.
        higher = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(higher, "root", "left").select("word", "root", "next"), "spelling_roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return known.join(roots, "word", "left").select(
        "word", F.col("form.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("form.n").alias("form_n")
    )


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """The runs of at least `shortest` Latin letters in a text, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Most words are in lower case already.
    return F.transform(runs, lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, capitals, capitals.lower())))


def count_words(words: DataFrame, least: int = 1) -> DataFrame:
    """The distinct words of `words` (word) found at least `least` times, with their number n."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
