"""Quality rules for documents, in column expressions only.

Base rules look at one document; the line rule looks across documents: a line
that too many documents of one host carry is page furniture, is removed, and a
document left with too little of its own is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.storage import stored
from rankwise.llm.text import let, words

WINDOW = 8
SALTS = 16


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules.

    A line is removed from a host's documents when over `line_docs` of them
    carry it, however many the host has. A document is rejected when it has under
    `min_words` words, over `repeat_share` of them repeated, or under
    `own_share` of them left after line removal.
    """

    min_words: int = 20
    repeat_share: float = 0.3
    line_docs: int = 10
    own_share: float = 0.3


def repeated_words(tokens: Column) -> Column:
    """How many words lie in eight-word windows that occur more than once in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, i: F.coalesce(F.least(F.lit(WINDOW), F.get(starts, i + 1) - p), F.lit(WINDOW))
        )
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def starts_of_repeats(ordered: Column) -> Column:
        repeats = F.filter(
            ordered,
            lambda e, i: (e["h"] == F.get(ordered, i + 1)["h"]) | ((i > 0) & (e["h"] == F.get(ordered, i - 1)["h"])),
        )
        return F.sort_array(F.transform(repeats, lambda e: e["i"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(let(ordered, starts_of_repeats), covered)
        )

    def runs(w: Column, length: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - length), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(length)))
        )

    def over_windows(w: Column) -> Column:
        """Most texts repeat no half window, and so no window."""
        return let(
            runs(w, WINDOW // 2),
            lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), F.lit(0)).otherwise(let(runs(w, WINDOW), count)),
        )

    return let(tokens, lambda w: F.when(F.size(w) > WINDOW, over_windows(w)).otherwise(F.lit(0)))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def line_keys(text: Column) -> Column:
    """Per line, the hash of it in lower case without outer spaces; null for a blank line."""
    return F.transform(
        F.split(F.lower(text), "\n"), lambda x: let(F.trim(x), lambda t: F.when(t != "", F.xxhash64(t)))
    )


def removed_lines(docs: DataFrame, host: str, text: str, limits: Limits) -> DataFrame:
    """Per text with lines that go: `host`, `body` (a hash of the text), `keys` of these lines and `gone`, their words.

    Documents with equal texts count once. A line that most documents of a host
    carry is dealt over several tasks, each of which gets a copy of its key.
    """
    held = F.arrays_zip(
        line_keys(F.col(text)).alias("key"), F.transform(F.split(F.col(text), "\n"), lambda x: F.size(words(x))).alias("words")
    )
    # The outer form spares Spark a filter that would split every text twice.
    lines = stored(
        docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("body"), F.posexplode_outer(held).alias("line", "held"))
        .select("host", "body", "line", "held.*")
        .filter("key is not null")
    )
    frequent = stored(
        lines.groupBy("host", "key").agg(F.count_distinct("body").alias("docs")).filter(F.col("docs") > limits.line_docs).select("host", "key")
    )
    salted = lines.withColumn("salt", F.pmod("body", F.lit(SALTS))).alias("l")
    copies = frequent.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))).alias("f")
    same = F.col("l.host").eqNullSafe(F.col("f.host")) & (F.col("l.key") == F.col("f.key")) & (F.col("l.salt") == F.col("f.salt"))
    going = salted.join(copies, same, "left_semi").select("host", "body", "line", "key", "words").distinct()
    return going.groupBy("host", "body").agg(F.collect_set("key").alias("keys"), F.sum("words").alias("gone"))


def measures(text: Column) -> Column:
    """The counts of one text that the base rules go by."""

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            repeated_lines(text).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    return let(words(text), of_words)


def without_lines(text: Column, keys: Column) -> Column:
    """`text` without the lines that `keys` name."""
    lines = F.split(text, "\n")
    return let(line_keys(text), lambda of: F.array_join(F.filter(lines, lambda _, i: ~F.coalesce(F.array_contains(keys, F.get(of, i)), F.lit(False))), "\n"))


def assess(docs: DataFrame, limits: Limits = Limits(), host: str = "source", text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """Judge every document.

    Returns one row per row of `docs`: `doc`, the row as it came (or only its columns
    `carry`), and `quality` with `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`,
    `n_repeat_words`, `own_words` (left after line removal), `base_failed`, `kept`
    and, where the text is carried, `text` without removed lines. A null text counts
    as empty and is rejected; rows with a null host form a host of their own;
    repeated rows are judged alike; texts of any length are read whole. Texts that
    are not carried stay out of the shuffle.
    """
    columns = docs.columns if carry is None else carry
    removed = stored(removed_lines(docs, host, text, limits))
    body = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"), F.col(host).alias("of"), F.xxhash64(text).alias("hash"), measures(body).alias("m")
    )
    with_text = text in columns
    # A merge join at any size: where texts move, they do so once, whether or not the other side is small.
    joined = measured.join(removed.hint("merge") if with_text else removed, F.col("of").eqNullSafe(F.col("host")) & (F.col("hash") == F.col("body")), "left")
    base_failed = (F.col("m.n_words") < limits.min_words) | (100 * F.col("m.n_repeat_words") > 100 * limits.repeat_share * F.col("m.n_words"))
    own = F.col("m.n_words") - F.coalesce("gone", F.lit(0))
    left = F.when(F.col("keys").isNull(), F.col(f"doc.{text}")).otherwise(without_lines(F.col(f"doc.{text}"), F.col("keys"))) if with_text else None
    quality = [own.alias("own_words"), base_failed.alias("base_failed"), (~base_failed & (own >= limits.own_share * F.col("m.n_words"))).alias("kept")]
    return joined.select("doc", F.struct("m.*", *quality, *([left.alias("text")] if with_text else [])).alias("quality"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for all documents."""
    judged = assess(spark.read.parquet(f"{source_dir}/documents.parquet"), carry=["doc_id"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "own_words")
    return judged.select("doc.doc_id", *(f"quality.{n}" for n in names))
