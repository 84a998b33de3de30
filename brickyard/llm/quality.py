"""Quality verdicts on texts: counting rules, then how far a text is from its language.

The rules count words, symbols, repeated lines and repeated runs of words.  Texts that
pass them are compared with a reference of their language, learned from all texts of
that language: the shares of character classes and of the most common short words.  The
Jensen-Shannon distance of two such histograms lies between 0 (equal) and 1 (nothing in
common).  Menus, lists of links, shouting and symbol noise lie far from prose in one of
the two.  Short texts give unreliable histograms and are not judged by them.

Everything is a built-in Spark expression; texts are never shuffled.

A null text counts as an empty one: it has no words and fails the rules.  Texts without
a language are compared by their characters alone, with all texts.  Repeated rows are judged alike;
an empty table gives an empty result.  A text of any length counts whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.llm.common import table
from brickyard.operators.components import cut

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
RUN = 5  # words of a repeated run
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words in repeated runs
COMMON = 30  # common words per language
COMMON_LENGTH = 5  # the commonest words of a language are short
MIN_CHARS = 200  # shorter texts are not judged by their characters
MIN_RUNS = 100  # texts with fewer runs of letters are not judged by their words
# Limits set on labelled texts: prose stays below them, menus and symbol noise above.
MAX_CHARS_DISTANCE = 0.27
MAX_WORDS_DISTANCE = 0.3
BROADCAST_LANGUAGES = 10_000  # references take up to 2 kB each
# Character classes in the order they are taken out of a text; what is left is the last class.
CLASSES = {"small letters": r"\p{Ll}+", "white space": r"\s+", "capitals": r"\p{Lu}+",
           "sentence marks": r"[.,;:?'\"()¿¡«»’-]+", "digits": r"\p{N}+"}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def class_counts(text: Column) -> Column:
    """Characters of each class of a text."""

    def counts(rest: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(rest))
        return let(F.regexp_replace(rest, patterns[0], ""), lambda left: F.concat(
            F.array(F.length(rest) - F.length(left)), counts(left, patterns[1:])))

    return counts(text, list(CLASSES.values()))


def total(numbers: Column, kind: str = "double") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda sum_, n: sum_ + n)


def repeated_words(words: Column) -> Column:
    """Words that stand in a run of ``RUN`` words found at least twice, the first time included."""
    last = F.size(words) - RUN

    def covered(places: Column) -> Column:
        # Each run adds the words up to the next one's start.
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-RUN).alias("at")),
                           lambda state, at: F.struct((state.n + F.least(F.lit(RUN), at - state.at)).alias("n"),
                                                      at.alias("at")))["n"]

    def again(sorted_: Column) -> Column:
        return F.filter(sorted_, lambda run, i: (F.get(sorted_, i - 1).run == run.run)
                        | (F.get(sorted_, i + 1).run == run.run))

    def count(runs: Column) -> Column:
        numbered = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        places = let(F.sort_array(numbered), lambda s: F.sort_array(F.transform(again(s), lambda r: r.at)))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(places)).otherwise(0)

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(RUN)]))

    return F.when(last >= 0, let(let(F.transform(words, lambda w: F.xxhash64(w)), runs), count)).otherwise(0)


def letter_runs(text: Column) -> Column:
    """Number of words in the sense of histograms: runs of letters."""
    return F.regexp_count(text, F.lit(r"\p{L}+"))


def short_words(text: Column) -> Column:
    """Runs of letters short enough to be common words, in lower case."""
    return F.filter(F.split(F.lower(text), r"\P{L}+"), lambda w: F.length(w).between(1, COMMON_LENGTH))


def references(docs: DataFrame) -> DataFrame:
    """A reference per language of ``docs`` (lang, text), and one of all texts' characters under null.

    ``chars`` are shares of character classes, ``common`` the commonest short words and
    ``words`` their shares among all words.
    """
    # What a language adds to its own reference and to that of all texts.
    either = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    places = range(len(CLASSES) + 1)
    sums = docs.select("lang", class_counts(F.col("text")).alias("chars"), letter_runs(F.col("text")).alias("runs"))
    for target in (F.col("lang"), either):
        sums = (sums.select(target.alias("lang"), "chars", "runs").groupBy("lang")
                .agg(F.array(*[F.sum(F.col("chars")[i]) for i in places]).alias("chars"), F.sum("runs").alias("runs")))
    counted = (docs.where("lang is not null").select("lang", F.explode(short_words(F.col("text"))).alias("word"))
               .groupBy("lang", "word").agg(F.count("*").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON)
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("top")))
    return (sums.join(common, "lang", "left")
            .select("lang", shares(F.col("chars")).alias("chars"), F.col("top.word").alias("common"),
                    F.transform("top.n", lambda n: n / F.col("runs")).alias("words")))


def shares(counts: Column) -> Column:
    """Counts as parts of their sum; all 0 if that is 0."""
    return let(total(counts), lambda all_: F.transform(counts, lambda n: F.when(all_ > 0, n / all_).otherwise(0.0)))


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares; what they lack of 1 is a bin of its own."""

    def part(share: Column, middle: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)

    def both(p: Column, q: Column) -> Column:
        return (part(p, (p + q) / 2) + part(q, (p + q) / 2)) / 2

    rest = both(F.greatest(F.lit(0.0), 1 - total(one)), F.greatest(F.lit(0.0), 1 - total(other)))
    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(one, other, both)) + rest))


def signals(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Counts of the rules and distances from the reference, a row per row of ``docs`` (key, lang, text).

    ``known`` holds the references.  A distance is null where the text is too short for it.
    """
    text, words = F.col("text"), F.col("w")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    found = let(short_words(text), lambda short: F.transform("common", lambda word: (
        F.size(short) - F.size(F.array_remove(short, word))) / F.greatest(F.lit(1), F.col("runs"))))
    known = F.broadcast(known) if known.count() <= BROADCAST_LANGUAGES else known
    joined = docs.join(known.withColumnRenamed("lang", "known"), F.col("lang").eqNullSafe(F.col("known")), "left")
    return (joined.withColumn("w", F.filter(F.split(text, f"{SPACE}+"), lambda word: word != ""))
            .withColumn("runs", letter_runs(text)).withColumn("c", class_counts(text)).withColumn("l", lines)
            .select("key", F.size(words).cast("long").alias("n_words"),
                    total(F.transform(words, F.length), "long").alias("word_chars"),
                    (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long")
                    .alias("n_symbols"),
                    (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"),
                    repeated_words(words).cast("long").alias("n_repeat_words"),
                    F.when(F.length(text) >= MIN_CHARS, distance(shares(F.col("c")), F.col("chars")))
                    .alias("chars_distance"),
                    F.when(F.col("runs") >= MIN_RUNS, let(found, lambda shares_: distance(shares_, F.col("words"))))
                    .alias("words_distance")))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          known: DataFrame | None = None) -> DataFrame:
    """Signals of every text with ``base_failed``, the verdict of the rules, and ``kept``, that of all.

    ``known`` are references from an earlier corpus; without them ``docs`` are their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = cut(references(rows.select("lang", "text")) if known is None else known)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    far = ((F.coalesce("chars_distance", F.lit(0.0)) > MAX_CHARS_DISTANCE)
           | (F.coalesce("words_distance", F.lit(0.0)) > MAX_WORDS_DISTANCE))
    return (signals(rows, known).withColumn("base_failed", failed).withColumn("kept", ~failed & ~far)
            .withColumnRenamed("key", key))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judge(table(spark, folder, "documents"))
