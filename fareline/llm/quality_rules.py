"""Quality rules: counts that betray bad text, and likeness to trusted text."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.words import words_column

BUCKETS = 1 << 15
TRUSTED_DOCUMENTS = 20_000
LEAST_SCORE = -0.25
_WINDOW = 5


def judge_quality(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int = BUCKETS,
    trusted_documents: int = TRUSTED_DOCUMENTS,
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """Judge each document by simple counts and by a log-likelihood ratio of hashed n-grams.

    Words and word pairs are hashed into a fixed number of buckets.  One multinomial over
    the buckets is counted on trusted documents, one on the whole corpus.  A document's
    score is its mean log-ratio of the two per n-gram; it is kept from least_score on.

    documents has doc_id and text; trusted has the doc_id of good documents, of which the
    given number with the smallest hashes is used.  Other columns are ignored.  Returns one
    row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept.  A null or empty text has no words and fails.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = (
        trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_documents)
    )
    hashed = _hashed(docs)
    grams = hashed.join(F.broadcast(chosen.withColumn("good", F.lit(1))), "doc_id", "left").select(
        F.coalesce("good", F.lit(0)).alias("good"), F.explode(_buckets(buckets)).alias("bucket")
    )
    ratios = F.lit(_log_ratios(grams, buckets))

    scored = _repeats(hashed.withColumn("buckets", _buckets(buckets)))
    total = F.aggregate("buckets", F.lit(0.0), lambda sum_, b: sum_ + F.get(ratios, b))
    base_failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    score = F.when(F.size("buckets") > 0, total / F.size("buckets"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), score.alias("score")
    ).withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= least_score, F.lit(False)))


def quality_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with labelled good documents as trusted text."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where("quality = 1 and toxic = 0"))


def _hashed(docs: DataFrame) -> DataFrame:
    """Documents with their words as hashes, and the counts that need the words themselves."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return (
        docs.withColumn("words", words_column(F.col("text")))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
        )
    )


def _buckets(buckets: int) -> Column:
    """The buckets of a document's words and word pairs."""

    def gram(word: Column, i: Column) -> Column:
        following = F.get("hashes", i + 1)
        single = F.pmod(word, F.lit(buckets)).cast("int")
        pair = F.when(following.isNotNull(), F.pmod(F.xxhash64(word, following), F.lit(buckets)).cast("int"))
        return F.array(single, pair)

    return F.array_compact(F.flatten(F.transform("hashes", gram)))


def _log_ratios(grams: DataFrame, buckets: int) -> list[float]:
    """For each bucket the log of its share in trusted text over its share in all text; one row per bucket at most."""
    counts = {r["bucket"]: (r["good"], r["n"]) for r in grams.groupBy("bucket").agg(F.sum("good").alias("good"), F.count("*").alias("n")).collect()}
    good, n = (sum(c[k] for c in counts.values()) + buckets for k in (0, 1))
    return [math.log((g + 1) / good) - math.log((c + 1) / n) for g, c in (counts.get(b, (0, 0)) for b in range(buckets))]


def _repeats(hashed: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside runs of five that the text holds at least twice.

    Equal runs are neighbours once sorted.  Each repeated run then covers the words up to
    the next one, five at most.
    """
    last = F.size("hashes") - _WINDOW
    run = lambda i: F.struct(F.xxhash64(*(F.get("hashes", i + k) for k in range(_WINDOW))).alias("hash"), i.alias("at"))
    runs = F.when(last >= 0, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run)))
    twice = lambda x, i: (x["hash"] == F.get("runs", i - 1)["hash"]) | (x["hash"] == F.get("runs", i + 1)["hash"])
    covered = lambda sum_, at: F.struct(
        (sum_["n"] + F.least(at + _WINDOW - sum_["end"], F.lit(_WINDOW))).alias("n"), (at + _WINDOW).alias("end")
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return (
        hashed.withColumn("runs", runs)
        .withColumn("repeated", F.sort_array(F.transform(F.filter("runs", twice), lambda x: x["at"])))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate("repeated", start, covered)["n"], F.lit(0)).cast("long"))
    )
