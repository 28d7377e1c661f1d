"""Toxicity scores for documents, learned from document labels alone.

A document is a bag of sentences, toxic if any one of them is. Each sentence gets a
probability from a logistic model of its words and their beginnings, and the
document's score is their noisy-or: one minus the chance that no sentence is toxic.
Training fits the sentence model to the documents' labels through the noisy-or, so
the model can then say which sentences offend.

The model is fitted on a bounded sample of labelled documents
(``TRAINING_DOCUMENTS``) and scores every whole text. Null and empty texts have no
sentence and score 0. Rows are scored one by one, so repeated rows and ids are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm import words
from isobar.llm.tables import column, filled_text, map_batches

#: Labelled documents, chosen by a hash of their id, that the model is fitted on.
TRAINING_DOCUMENTS = 8_000
REJECTED_SCORE = 0.7
FEATURE_BITS = 20
#: Bias of a model that has seen no toxic document.
NO_TOXICITY = -12.0
#: Besides the whole word, its first bytes are features: they catch inflected and compound forms.
BEGINNINGS = (6, 5, 4)
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features of a batch (words × features), their sentences, the documents' first sentences, and where words start."""
    raw, bounds = words.text_bytes(texts)
    starts, ends = words.word_spans(raw, bounds, words.PUNCTUATION)
    hashes = words.hash_spans(raw, starts, ends, *[np.minimum(ends, starts + n) for n in BEGINNINGS])
    hashes = hashes ^ np.arange(hashes.shape[1], dtype=np.uint64)
    features = (words.mix(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    # A sentence is numbered by the ends before it; sentences never run over a text's end.
    breaks = np.zeros(len(raw) + 1, dtype=np.int32)
    breaks[1:] = _SENTENCE_ENDS[raw]
    np.add.at(breaks, bounds[:-1], 1)
    breaks = np.cumsum(breaks, dtype=np.int64)
    return features, breaks[starts], breaks[bounds[:-1]], starts


def _sentence_scores(model_weights: np.ndarray, bias: float, features: np.ndarray, sentence: np.ndarray):
    """Distinct sentences and the logit of each."""
    ids, first = np.unique(sentence, return_index=True)
    if not len(ids):
        return ids, first, np.zeros(0)
    return ids, first, bias + np.add.reduceat(model_weights[features].sum(axis=1, dtype=np.float64), first)


def fit(docs: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, rounds: int = 300, rate: float = 0.05) -> Model:
    """Fit the sentence model to labelled documents, each given as (features, sentence of each word)."""
    kept = [i for i, (f, _) in enumerate(docs) if len(f)]
    size, n_toxic = 1 << FEATURE_BITS, max(1, int(toxic[kept].sum()))
    counts = np.zeros((2, size), dtype=np.int64)
    for i in kept:
        counts[int(toxic[i])][np.unique(docs[i][0])] += 1
    # Only what is clearly more frequent in toxic documents can raise a score.
    rates = (counts[1] + 0.5) / n_toxic, (counts[0] + 0.5) / max(1, len(kept) - n_toxic)
    telling = np.flatnonzero((counts[1] >= 3) & (rates[0] > 3 * rates[1]))
    column_of = np.full(size, -1, dtype=np.int64)
    column_of[telling] = np.arange(len(telling))
    rows, columns, owner, n_sentences = [], [], [], 0
    for d, i in enumerate(kept):
        features, sentence = docs[i]
        _, local = np.unique(sentence, return_inverse=True)
        found = column_of[features]
        at = found >= 0
        rows.append(np.repeat(local + n_sentences, features.shape[1]).reshape(features.shape)[at])
        columns.append(found[at])
        owner.append(np.full(local[-1] + 1, d))
        n_sentences += int(local[-1]) + 1
    if not kept or not len(telling):
        return Model(np.zeros(size, dtype=np.float32), NO_TOXICITY)
    cells = np.unique(np.concatenate(rows) * len(telling) + np.concatenate(columns))
    row, col, owner, y = cells // len(telling), cells % len(telling), np.concatenate(owner), toxic[kept].astype(np.float64)
    weights, bias = np.full(len(telling), 0.5), -5.0
    moments = np.zeros((2, len(telling) + 1))
    for step in range(1, rounds + 1):
        logit = bias + np.bincount(row, weights[col], n_sentences)
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-9)), len(kept)))
        # d log-likelihood / d logit of a sentence under the noisy-or.
        slope = p * np.where(y > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)[owner]
        gradient = np.append(np.bincount(col, slope[row], len(telling)) / len(kept) - 2e-5 * weights, slope.sum() / len(kept))
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = np.maximum(0, weights + change[:-1]), bias + change[-1]
    full = np.zeros(size, dtype=np.float32)
    full[telling] = weights
    return Model(full, float(bias))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> Model:
    """Fit a model to labelled documents that are not held out."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").where(~held_out(F.col("doc_id")))
    sample = usable.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(bound)
    # At most ``bound`` rows of two numbers, so it is safe to broadcast.
    rows = docs.select(column(docs, "doc_id", "long"), column(docs, "text", "string")).join(F.broadcast(sample), "doc_id")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, sentence, _, starts = sentences(texts := filled_text(batch.column("text")))
        edges = np.searchsorted(starts, words.text_bytes(texts)[1])
        parts = list(zip(edges, edges[1:]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array([features[a:b].tobytes() for a, b in parts], pa.binary()),
             pa.array([sentence[a:b].astype(np.int32).tobytes() for a, b in parts], pa.binary())],
            ["doc_id", "toxic", "features", "sentence"],
        )

    found = map_batches(rows.select("doc_id", F.col("toxic").cast("int"), "text"), run, "doc_id long, toxic int, features binary, sentence binary")

    def learn(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        numbers = lambda name: [np.frombuffer(x.as_buffer(), np.int32) for x in sample[name]]
        docs = [(f.reshape(-1, len(BEGINNINGS) + 1), s) for f, s in zip(numbers("features"), numbers("sentence"))]
        model = fit(docs, sample["toxic"].to_numpy())
        used = np.flatnonzero(model.weights)
        # The bias is the weight of no feature.
        return pa.table({"feature": np.append(used, -1).astype(np.int32), "weight": np.append(model.weights[used], model.bias).astype(np.float64)})

    # One task fits the model: the sample is bounded, and the driver gets the weights alone.
    learned = found.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(learn, "feature int, weight double").toArrow()
    feature, weight = learned["feature"].to_numpy(), learned["weight"].to_numpy()
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    weights[feature[feature >= 0]] = weight[feature >= 0]
    return Model(weights, float(weight[feature < 0].sum()) if len(weight) else NO_TOXICITY)


def score(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Add ``score`` and the ``offending`` sentences to whole texts.

    ``offending`` holds the code-point start and the probability of each sentence
    that is likelier toxic than not, in order.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model.weights, model.bias))
    # Texts are large, so they go to the function once.
    place = keep.index("text") if "text" in keep else len(keep)
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], *[column(docs, "text", "string").alias("_text")][: place == len(keep)])
    found = "score double, offending array<struct<start:long,probability:double>>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[: len(keep)]), found])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = filled_text(batch.column(place))
        features, sentence, first_of, starts = sentences(texts)
        ids, first, logit = _sentence_scores(*shared.value, features, sentence)
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        owner = np.searchsorted(first_of, ids, side="right") - 1
        total = -np.expm1(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
        raw, bounds = words.text_bytes(texts)
        offending = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(p > 0.5):
            begin = bounds[owner[i]]
            characters = int(((raw[begin : starts[first[i]]] & 0xC0) != 0x80).sum())
            offending[owner[i]].append({"start": characters, "probability": float(p[i])})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("probability", pa.float64())]))
        columns = [*(batch.column(i) for i in range(len(keep))), pa.array(np.clip(total, 0, 1)), pa.array(offending, kind)]
        return pa.RecordBatch.from_arrays(columns, [*keep, "score", "offending"])

    return map_batches(rows, run, schema)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model fitted on the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECTED_SCORE).cast("int").alias("predicted"), "offending"
    )
