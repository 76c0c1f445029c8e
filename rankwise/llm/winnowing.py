"""Finding benchmark passages in documents by winnowing, in column expressions only.

Of every run of `size` words, the smallest hash of its shorter runs is its mark.
Neighbouring runs mostly share their mark, so a text has few marks, and two texts
that share a run of `size` words always share its mark. Marks find the candidates;
hits are then extended to every run of `size` words that is the same in both.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm.storage import stored
from rankwise.llm.text import let

SIZE = 10
# All ASCII characters but letters and digits, upper case included. One by one, as Java
# looks single characters up in a table but tries ranges in turn.
SEPARATORS = "[" + "".join(rf"\x{n:02X}" for n in range(128) if chr(n) not in ascii_lowercase + digits) + "]+"
# Word counts of texts travel under so many small marks of their own, which no hash is likely to have.
COUNTS = 1000


def plain_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.filter(F.split(F.coalesce(lower, F.lit("")), SEPARATORS), lambda w: w != "")


def marked_runs(words: Column, size: int) -> Column:
    """The marks of a text in order, each with `start`, the word at which the first of its runs starts,
    and `runs`, the hashes of all runs of `size` words that follow each other and have this mark.

    A last one without `runs` has the number of words as its `start`.
    """
    part = (size + 1) // 2
    apart = size - part

    def parts(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - part), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(part))))

    def marks(p: Column) -> Column:
        least = lambda i: F.least(*(F.get(p, i + k) for k in range(apart + 1))) if apart else F.get(p, i)
        return F.transform(F.sequence(F.lit(0), F.size(p) - 1 - apart), least)

    def groups(p: Column, m: Column) -> Column:
        def group(s: Column, start: Column, n: Column) -> Column:
            end = F.coalesce(F.get(s, n + 1), F.size(m)) - 1
            runs = F.transform(F.sequence(start, end), lambda i: F.xxhash64(F.get(p, i), F.get(p, i + apart)))
            return F.struct(F.get(m, start).alias("mark"), start.alias("start"), runs.alias("runs"))

        first = F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: (i == 0) | (F.get(m, i) != F.get(m, i - 1)))
        return let(first, lambda s: F.transform(s, lambda start, n: group(s, start, n)))

    def of_words(w: Column) -> Column:
        count = F.struct(
            F.pmod(F.xxhash64(F.get(w, F.lit(0))), F.lit(COUNTS)).alias("mark"),
            F.size(w).alias("start"),
            F.lit(None).cast("array<long>").alias("runs"),
        )
        found = let(parts(w), lambda p: let(marks(p), lambda m: groups(p, m)))
        return F.when(F.size(w) >= size, F.concat(found, F.array(count))).otherwise(F.array(count))

    return let(words, of_words)


def _marked(rows: DataFrame, words: Column, size: int, *keep: Column) -> DataFrame:
    """The marks of each row. The outer form spares Spark a filter that would work them out twice."""
    return rows.select(*keep, F.explode_outer(marked_runs(words, size)).alias("m")).select("*", "m.*").drop("m")


def item_runs(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """Each run of each item: `size`, `mark`, `run`, `item`. An item of fewer words is one run."""
    rows = stored(items.select(F.col(item_col).alias("item"), plain_words(F.col(text_col)).alias("words")).filter(F.size("words") > 0))
    length = F.least(F.lit(size), F.size("words"))
    sizes = [r[0] for r in rows.select(length).distinct().collect()]  # at most `size` numbers
    found = rows.select(F.lit(0).alias("size"), F.lit(0).cast("long").alias("mark"), F.lit(0).cast("long").alias("run"), "item").limit(0)
    for n in sizes:
        runs = _marked(rows.filter(length == n), F.col("words"), n, F.col("item"))
        found = found.unionByName(runs.select(F.lit(n).alias("size"), "mark", F.explode("runs").alias("run"), "item"))
    return stored(found.distinct())


def covered(spans: Column) -> Column:
    """How many words lie in at least one of the `spans` (`start`, `end`: int), which are in order."""
    start = F.struct(F.lit(0).alias("until"), F.lit(0).alias("total"))

    def add(acc: Column, x: Column) -> Column:
        new = F.greatest(x["end"] - F.greatest(acc["until"], x["start"]), F.lit(0))
        return F.struct(F.greatest(acc["until"], x["end"]).alias("until"), (acc["total"] + new).alias("total"))

    return F.aggregate(spans, start, add, lambda acc: acc["total"])


def contamination(
    docs: DataFrame, items: DataFrame, size: int = SIZE,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """How much of each document stands word for word in benchmark items.

    Items are compared in runs of `size` words; an item of fewer words is one run.
    Returns one row per row of `docs`: the id, `n_words`, `n_hit` (words inside
    any such run) and `items` (the distinct ids of these items, as sorted text;
    an item without an id is listed as ""). Null and empty texts have no words.
    Repeated rows get the same result; rows with equal ids and different texts,
    and rows without an id, are documents of their own. Texts of any length are
    compared whole.
    """
    runs = item_runs(items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text")), "item", "text", size)
    # Most runs of a passage belong to the same items: these are looked up once for each such set.
    owners = stored(runs.groupBy("size", "run").agg(F.struct(F.count("*").alias("n"), F.bit_xor(F.xxhash64("item")).alias("x"), F.min("item").alias("least")).alias("owner")))
    first = owners.groupBy("owner").agg(F.min(F.struct("size", "run")).alias("f")).select("owner", "f.*")
    owned = first.join(runs, ["size", "run"]).select("owner", "item")

    # One pass over the texts for each run length; the last also brings the word counts.
    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("body")]
    near = None
    lengths = sorted({size, *(r[0] for r in runs.select("size").distinct().collect())})
    for n in lengths:
        marks = runs.filter(F.col("size") == n).select("mark").distinct()
        if n == size:
            marks = marks.unionByName(docs.sparkSession.range(COUNTS).select(F.col("id").alias("mark")))
        some = _marked(docs, plain_words(F.col(text_col)), n, *key).join(marks, "mark", "left_semi")
        some = some.select("id", "body", F.lit(n).alias("size"), "start", "runs")
        near = some if near is None else near.unionByName(some)
    near = stored(near)
    each = near.filter("runs is not null").select("id", "body", "size", "start", F.posexplode("runs").alias("n", "run"))
    hits = stored(each.join(owners, ["size", "run"]).select("id", "body", (F.col("start") + F.col("n")).alias("start"), "size", "owner"))

    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    words_hit = hits.groupBy("id", "body").agg(covered(spans).alias("n_hit"))
    listed = hits.select("id", "body", "owner").distinct().join(owned, "owner").groupBy("id", "body").agg(F.sort_array(F.collect_set("item")).alias("items"))

    def same(a: str, b: str) -> Column:
        return F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.body") == F.col(f"{b}.body"))

    both = words_hit.alias("w").join(listed.alias("l"), same("w", "l")).select("w.id", "w.body", "n_hit", "items").alias("r")
    counted = near.filter("runs is null").select("id", "body", F.col("start").cast("long").alias("n_words")).alias("d")
    return counted.join(both, same("d", "r"), "left").select(
        F.col("d.id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages of ten words and more in all documents."""
    docs, items = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
