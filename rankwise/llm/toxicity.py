"""Toxicity scores by a linear classifier over character n-grams with naive Bayes scaling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (4, 5)
FEATURE_BITS = 18
_BLOCK = 1 << 20


@dataclass(frozen=True)
class Model:
    """Per hashed n-gram its log-count ratio and its weight, and an intercept."""

    ratio: np.ndarray
    weights: np.ndarray
    intercept: float

    def logit(self, text: str | None) -> float:
        grams, density = features(text)
        return float(self.weights[grams] @ scaled(grams, density, self.ratio)) + self.intercept


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character n-grams of a text, each once and in order, and how many there are per 1,000 bytes.

    Letters A-Z count as lower case; every text gets an outer space on both sides.
    """
    data = np.frombuffer(b" " + (text or "").encode().lower() + b" ", np.uint8)
    grams, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for start in range(0, len(data), _BLOCK):
        part = data[start : start + _BLOCK + max(LENGTHS) - 1].astype(np.uint32)
        for length in LENGTHS:
            size = min(len(part) - length + 1, _BLOCK)
            if size > 0:
                mixed = np.full(size, length, np.uint32)
                for i in range(length):
                    mixed = (mixed ^ part[i : i + size]) * np.uint32(16777619)
                found, count = np.unique((mixed * np.uint32(2654435769)) >> np.uint32(32 - FEATURE_BITS), return_counts=True)
                grams.append(found)
                counts.append(count)
    held, places = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(places, np.concatenate(counts), len(held))
    return held.astype(np.int32), (1000 * total / len(data)).astype(np.float32)


def scaled(grams: np.ndarray, density: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Densities times their log-count ratios, as a vector of length one, so that long texts weigh as short ones."""
    values = ratio[grams] * density
    return values / max(float(np.linalg.norm(values)), 1e-9)


def fit(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float, epochs: int = 15, step: float = 3.0
) -> Model:
    """Logistic regression on features scaled by their log-count ratio between the classes.

    `share` is the true share of toxic documents, to which the intercept is set
    since examples may hold the classes in other proportions. Without examples of
    both classes every text scores `share`.
    """
    size = 1 << FEATURE_BITS
    prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    toxic = int(labels.sum())
    if not 0 < toxic < len(labels):
        return Model(np.zeros(size, np.float32), np.zeros(size, np.float32), prior)
    sums = [np.ones(size), np.ones(size)]
    for (grams, density), label in zip(examples, labels):
        sums[label][grams] += density
    ratio = (np.log(sums[1] / sums[1].sum()) - np.log(sums[0] / sums[0].sum())).astype(np.float32)
    inputs = [scaled(grams, density, ratio) for grams, density in examples]
    weights, intercept = np.zeros(size, np.float32), 0.0
    order = np.random.default_rng(0)
    for epoch in range(epochs):
        pace = step / (1 + 0.3 * epoch)
        for n in order.permutation(len(examples)):
            grams = examples[n][0]
            logit = np.clip(weights[grams] @ inputs[n] + intercept, -30, 30)
            error = labels[n] - 1 / (1 + np.exp(-logit))
            weights[grams] += np.float32(pace * error) * inputs[n]
            intercept += pace * error
    balance = np.log(toxic / (len(labels) - toxic))
    return Model(ratio, weights, float(intercept - balance + prior))


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 1500) -> Model:
    """Fit on labelled documents: `docs` has `doc_id` and `text`, `labels` has `doc_id` and `toxic`.

    At most `rows_per_class` documents of each class are used, chosen by a hash
    of their id; only their n-grams' numbers and densities reach the driver. Rows with a null id
    or label are not used.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = [known.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for c in (0, 1)]

    @F.pandas_udf("grams binary, density binary")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        held = (features(t) for t in texts)
        return pd.DataFrame([(g.tobytes(), d.tobytes()) for g, d in held], columns=["grams", "density"])

    # At most 2 * rows_per_class ids.
    sample = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "toxic", encoded("text").alias("held"))
    rows = sorted(sample.collect(), key=lambda r: (r["doc_id"], r["toxic"], r["held"]))
    examples = [(np.frombuffer(r["held"]["grams"], np.int32), np.frombuffer(r["held"]["density"], np.float32)) for r in rows]
    return fit(examples, np.array([r["toxic"] for r in rows], int), share)


def score(text: Column, model: Model) -> Column:
    """The probability that each text is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            logits = np.array([model.logit(t) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return of(text)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that never saw the labels of a held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, spark.read.parquet(f"{source_dir}/labels.parquet").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
