"""Corpus operators against brute force, on small documents made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.llm import language_model, minhash, mixing, packing, quality, ring, simhash, suffixes, templates, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string"


def prose(seed: int, words: int) -> str:
    """Made-up words; line breaks every fifteen words."""
    draw = random.Random(seed)
    parts = ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 8))) for _ in range(words)]
    return "\n".join(" ".join(parts[i : i + 15]) for i in range(0, words, 15))


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, short, long and repeated texts, null sources and a repeated row."""
    texts = [None, "", " \n\t", "one", prose(1, 6000), "x " * 400] + [prose(n, 30 + 7 * n) for n in range(2, 60)]
    texts += [prose(9, 93), prose(9, 93) + " more", prose(40, 310)]
    rows = [(n, t, "en", None if n % 7 == 0 else f"s{n % 3}", None, "clash") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[8:9], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_ring_fills_shards_evenly_and_moves_little(spark, docs, empty):
    one_key = spark.range(300).select(F.lit(5).cast("long").alias("doc_id"))
    many = spark.range(3000).withColumnRenamed("id", "doc_id")
    for df in (docs, one_key, many, empty):
        rows = ring.assign(df, "doc_id", 4).collect()
        assert len(rows) == df.count()
        sizes = Counter(r["shard"] for r in rows)
        assert not rows or max(sizes.values()) - min(sizes[s] for s in range(4)) <= 1
        for shard, size in sizes.items():
            assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    four, five = ({r["doc_id"]: r["shard"] for r in ring.assign(many, "doc_id", n).collect()} for n in (4, 5))
    assert np.mean([four[k] != five[k] for k in four]) < 0.4


def test_quality_measures_match_plain_counts(docs, empty):
    rows = quality.assess(docs).collect()
    assert len(rows) == docs.count() and quality.assess(empty).count() == 0
    for r in rows:
        words = (r["doc"]["text"] or "").split()
        grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        held = {i + k for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for k in range(8)}
        q = r["quality"]
        assert (q["n_words"], q["n_repeat_words"]) == (len(words), len(held))
        lines = [x for x in (r["doc"]["text"] or "").split("\n") if x.split()]
        assert (q["word_chars"], q["n_dup_lines"]) == (sum(map(len, words)), len(lines) - len(set(lines)))
        assert q["n_symbols"] == sum((r["doc"]["text"] or "").count(c) for c in "#*$%&|<>")
        assert q["base_failed"] == (len(words) < 20 or 100 * len(held) > 30 * len(words))


def test_furniture_lines_go_and_documents_of_nothing_else_are_rejected(spark):
    line = "read all about our cookies and the partners that we share them with today"
    rows = [(n, f"{line}\n{prose(100 + n, 60)}", "en", "host", 0, "") for n in range(30)] + [(99, f"{line}\n{line} \nshort tail of words here for the end", "en", "host", 0, "")]
    got = {r["doc"]["doc_id"]: r["quality"] for r in quality.assess(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[n]["kept"] and got[n]["text"] == prose(100 + n, 60) for n in range(30))
    assert not got[99]["kept"]


def test_furniture_lines_go_from_large_hosts_too(spark):
    line = "all rights reserved by the owners of this page"
    rows = [(n, prose(n, 30) + (f"\n{line}" if n < 12 else ""), "en", None, 0, "") for n in range(1500)]
    got = quality.assess(spark.createDataFrame(rows, SCHEMA)).select("doc.doc_id", "quality.text").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {n: prose(n, 30) for n in range(1500)}


def test_lines_of_a_recurring_template_are_dropped_but_once(spark, docs, empty):
    rows = [(n, f"{prose(n, 40)}\nPosted by user{n} on day {n * 37} with 12 replies", "en", "s", 0, "") for n in range(20)]
    got = {r["doc"]["doc_id"]: r["text"] for r in templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {n: rows[0][1] if n == 0 else prose(n, 40) for n in range(20)}
    kept = templates.drop_recurring(docs).collect()
    assert len(kept) == docs.count() and all(r["text"] == r["doc"]["text"] for r in kept)
    assert templates.drop_recurring(empty).count() == 0


@pytest.mark.parametrize("count", [500, 5000])
def test_fields_with_frequent_values_stay_variable(spark, count):
    # Made-up notices; those of the small template have field values that the large one makes frequent.
    draw = random.Random(count)
    names, cities = ([prose(n, 1) for n in range(a, a + 100)] for a in (0, 100))
    texts = [f"Posted here by {draw.choice(names)} from {draw.choice(cities)} in our news section today" for _ in range(count)]
    texts += [f"Posted here by {draw.choice(names)} near {draw.choice(cities)} at their local office yesterday" for _ in range(12)]
    rows = [(n, t, "en", "s", 0, "") for n, t in enumerate(texts)]
    got = templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).filter("dropped = 0").collect()
    assert {r["doc"]["doc_id"] for r in got} == {0, count}


def test_leaves_do_not_depend_on_each_other(spark):
    # Made-up notices whose fields are too mixed for a template of their own.
    draw = random.Random(4)
    alone = [(n, "Sold at once " + " ".join(draw.choice("abc") for _ in range(6)), "en", "s", 0, "") for n in range(40)]
    other = [(100 + n, f"Call us now for offer {prose(n, 1)} today", "en", "s", 0, "") for n in range(20)]

    def dropped(rows):
        return {r["doc"]["doc_id"]: r["dropped"] for r in templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()}

    together = dropped(alone + other)
    assert dropped(alone) == {n: together[n] for n in range(40)}
    assert sum(together[100 + n] for n in range(20)) == 19


def test_a_template_of_rows_without_id_is_kept_once(spark):
    rows = [(None, f"Posted by user{n} on day {n} with many replies\n{prose(n, 20)}", "en", "s", 0, "") for n in range(15)]
    got = templates.drop_recurring(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["dropped"] for r in got) == [0] + [1] * 14


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = simhash.near_duplicates(docs, 3, 2).collect()
    marks = [(r["doc_id"], int(r["fingerprint"], 16)) for r in rows]
    label = {i: i for i, _ in marks}
    for _ in marks:
        label = {i: min(label[j] for j, b in marks if (a ^ b).bit_count() <= 2) for i, a in marks}
    assert {r["doc_id"]: r["component_id"] for r in rows} == label and len(rows) == docs.count()
    assert simhash.near_duplicates(empty, 3, 2).count() == 0


def test_rows_without_id_link_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle: text.cast("long"))
    rows = [(7, "0"), (None, "3"), (4, "15"), (None, "4080"), (9, "-1")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 2).collect()
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(7, 4), (None, 4), (4, 4), (None, None), (9, 9)}


@pytest.mark.parametrize("bits", [1, 2, 3, 5])
def test_anchors_join_every_pair_within_the_threshold(spark, bits):
    draw = random.Random(bits)
    base = [draw.getrandbits(64) for _ in range(20)]
    near = [b ^ sum(1 << p for p in draw.sample(range(64), draw.randint(1, bits + 1))) for b in base for _ in range(6)]
    marks = sorted(set(base + near))
    rows = [(n, m - (1 << 64) if m >> 63 else m) for n, m in enumerate(marks)]
    got = {(r["a"], r["b"]) for r in simhash.links(spark.createDataFrame(rows, "node long, bits long"), bits).collect()}
    assert got == {(i, j) for i, a in enumerate(marks) for j, b in enumerate(marks) if i < j and (a ^ b).bit_count() <= bits}


def test_likeness_estimates_shared_shingles(docs):
    pairs = docs.select("text", F.substr("text", F.lit(1), (F.length("text") * 0.6).cast("int")).alias("cut"))
    rows = pairs.select("text", "cut", minhash.likeness(minhash.fingerprint(F.col("text")), minhash.fingerprint(F.col("cut"))).alias("near"), minhash.likeness(minhash.fingerprint(F.col("text")), minhash.fingerprint(F.col("text"))).alias("same")).collect()

    def grams(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    errors = [r["near"] - len(grams(r["text"]) & grams(r["cut"])) / len(grams(r["text"]) | grams(r["cut"])) for r in rows if len(grams(r["text"])) > 60]
    assert abs(np.mean(errors)) < 0.05 and max(map(abs, errors)) < 0.2
    assert all(r["same"] == 1 for r in rows)


def test_packing_returns_every_token_once(docs, empty):
    import os

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    marked = [(-1, "One <|endoftext|> two  <|endoftext|>\n<|endoftext|><|endoftext |> end"), (-2, "<|endoftext|>")]
    single = docs.select("doc_id", "text").dropDuplicates(["doc_id"]).union(docs.sparkSession.createDataFrame(marked, "doc_id long, text string"))
    rows = packing.pack(single, ranks).collect()
    coder = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc in single.collect():
        pieces = sorted((r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] == doc["doc_id"])
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*coder.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
    windows = Counter()
    for r in rows:
        windows[r["sequence_id"]] += r["length"]
    assert max(windows.values()) <= 1024 and packing.pack(empty, ranks).count() == 0


def test_long_texts_have_the_same_tokens_in_parts(monkeypatch):
    monkeypatch.setattr(packing, "_SLICE", 50)
    text = prose(3, 400) + "  two  spaces <|endoftext|> \n\n " + prose(4, 50)
    assert len(list(packing.slices(text))) > 5 and "".join(packing.slices(text)) == text


def test_mix_meets_targets_with_whole_copies(docs, empty):
    rows = mixing.document_mix(docs).collect()
    count = Counter((r["doc_id"], r["source"]) for r in docs.collect())
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"] * count[r["id"], r["source"]]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert sorted(map(str, mixing.document_mix(docs.repartition(7)).collect())) == sorted(map(str, rows))
    assert mixing.document_mix(empty).count() == 0


def test_repeated_passages_are_found(spark, docs, empty):
    shared = prose(77, 55)
    rows = [(n, f"{prose(200 + n, 40)} {shared} {prose(300 + n, 20 + n)}", "", "", 0, "") for n in range(5)] + [(9, prose(8, 200), "", "", 0, "")]
    got = suffixes.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r["doc_id"], r["first_word"], r["end_word"]) for r in got} == {(n, 40, 95) for n in range(5)}
    assert {8, 13, 44, 64, 65, 66} <= {r["doc_id"] for r in suffixes.repeated_passages(docs).collect()}
    assert suffixes.repeated_passages(empty).count() == 0


def test_passages_cover_all_repeats_of_fifty_words(spark):
    """Copies cut out of one another at random, against every run of fifty words."""
    draw = random.Random(5)
    sources = [prose(700 + n, 150).split() for n in range(6)]
    texts = {}
    for n in range(60):
        words = prose(800 + n, draw.randint(0, 30)).split()
        for _ in range(3):
            source, first = draw.choice(sources), draw.randint(0, 100)
            words += source[first : first + draw.randint(20, 90)] + prose(draw.randint(10000, 99999), draw.randint(1, 9)).split()
        texts[n] = words

    def repeated(length):
        runs = Counter(tuple(w[i : i + length]) for w in texts.values() for i in range(len(w) - length + 1))
        return {(n, i + k) for n, w in texts.items() for i in range(len(w) - length + 1) if runs[tuple(w[i : i + length])] > 1 for k in range(length)}

    rows = [(n, " ".join(w), "", "", 0, "") for n, w in texts.items()]
    got = suffixes.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    covered = {(r["doc_id"], k) for r in got for k in range(r["first_word"], r["end_word"])}
    assert repeated(50) <= covered and len(covered - repeated(suffixes.HEAD)) <= 0.01 * len(covered)
    assert min(r["n_words"] for r in got) >= 50


def test_adjoining_passages_keep_the_documents_of_each(spark):
    one, two = prose(78, 60), prose(79, 60)
    texts = {1: one, 5: two, 6: two, 9: f"{one} {two}"}
    rows = [(n, f"{prose(400 + n, 30)} {t} {prose(500 + n, 30)}", "", "", 0, "") for n, t in texts.items()]
    got = suffixes.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["class_id"], r["doc_id"], r["first_word"], r["end_word"], r["class_word"]) for r in got) == [
        (1, 1, 30, 90, 30), (1, 9, 30, 90, 30), (5, 5, 30, 90, 30), (5, 6, 30, 90, 30), (5, 9, 90, 150, 30)
    ]


def test_scores_count_like_a_plain_model(docs, empty):
    single = docs.dropDuplicates(["doc_id"])
    role = (F.col("doc_id") % 3).cast("int")
    rows = {r["doc_id"]: r for r in language_model.scores(single, role, share_tokens=4000).collect()}
    texts = {r["doc_id"]: [*(r["text"] or "").split(), "\n"] for r in single.collect()}
    seen = Counter(w for i, words in texts.items() if i % 3 for w in words)
    total = sum(seen.values())
    main = Counter(w for i, words in texts.items() if i % 3 == 1 for w in words)
    pairs, main_pairs = (Counter(p for i, words in texts.items() if i % 3 in roles for p in zip(["\n", *words], words)) for roles in ((1, 2), (1,)))

    def word(w, counts):
        return (counts[w] + 0.5) / (sum(counts.values()) + 0.5 * (len(seen) + 1))

    # The weights by expectation-maximisation over single tokens of the deleted documents.
    held = [(int(np.log2(main[a] + 1)), main_pairs[a, b] / max(main[a], 1), word(b, main))
            for i, words in texts.items() if i % 3 == 2 for a, b in zip(["\n", *words], words)]
    weight = {level: 0.5 for level, _, _ in held}
    for _ in range(200):
        parts = {level: [] for level in weight}
        for level, pair, one in held:
            parts[level].append(weight[level] * pair / (weight[level] * pair + (1 - weight[level]) * one))
        weight = {level: min(np.mean(p), 1 - 1e-6) for level, p in parts.items()}

    def mixed(a, b):
        level = int(np.log2(seen[a] + 1))
        near = max((n for n in weight if 0 < n <= level), default=min((n for n in weight if n), default=0))
        share = weight[near] if seen[a] else 0
        return share * pairs[a, b] / max(seen[a], 1) + (1 - share) * word(b, seen)

    for i, words in texts.items():
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words)
        # Ratios are kept in steps of 1/32 binary order while weights are learned.
        assert rows[i]["score"] == pytest.approx(sum(np.log10(mixed(a, b)) for a, b in zip(["\n", *words], words)), rel=0.005)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["train_tokens"] == total
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(w in seen for w in words))
    assert language_model.scores(empty, F.lit(1)).count() == 0


def test_totals_of_any_size_keep_their_value():
    for numbers in ([], [0, 0], [1, 255], [3, 1 << 33, (1 << 50) + 1]):
        data = language_model.sized(np.array(numbers, np.uint64))
        assert language_model.wide(data[1:], data[0]).tolist() == numbers


def test_contexts_more_frequent_than_any_in_learning_keep_their_pairs():
    held = np.zeros((6, 2 * language_model.SPREAD + 2))
    held[0, 0], held[2, -1], held[3, 0], held[3, -1] = 5, 9, 4, 4
    weight = language_model.learn(held)
    assert weight[0] == 0 and weight[1] == weight[2] > weight[3] > 0 and weight[4] == weight[5] == weight[3]


def test_toxicity_is_learned_from_labels(spark, empty):
    # Made-up words stand for insults.
    rows = [(n, prose(500 + n, 80) + (" zzqqzz wwkkww" if n % 2 else ""), "", "", 0, "") for n in range(200)] + [(900, None, "", "", 0, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(n, n % 2) for n in range(100)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(df, labels)
    got = {r["doc_id"]: r["s"] for r in df.select("doc_id", toxicity.score(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(got[n] >= 0.5) == (n % 2 == 1) for n in range(100, 200)]) > 0.95 and 0 <= got[900] <= 1
    nothing = toxicity.train(empty, labels.limit(0))
    assert df.select(toxicity.score(F.col("text"), nothing).alias("s")).filter("s < 0.5").count() == 201


def test_near_dedup_keeps_one_row_of_each_group_whatever_the_ids(spark):
    import corpus_pipeline

    a, b, c, d = (prose(n, 80) for n in range(600, 604))
    rows = [(n, t, "", "", 0, "") for n, t in [(1, a), (1, b), (2, b), (None, c), (3, c), (None, d), (None, d)]]
    got = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in got) == sorted([("1", a), ("1", b), ("3", c), ("None", d)])


def test_pipeline_stages_keep_the_columns_of_documents(spark, docs, empty):
    import corpus_pipeline

    odd = docs.withColumn("a.dot", F.lit(1)).withColumn("tags", F.create_map(F.lit("k"), F.lit("v")))
    for df in (odd, empty):
        docs = df
        for name, stage in corpus_pipeline.STAGES:
            df = corpus_pipeline.stored(stage(spark, df, ""))
            assert name == "packing" or df.columns == docs.columns
