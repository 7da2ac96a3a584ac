"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
#: Texts are taken in blocks of this many characters, which bounds a task's memory.
BLOCK = 1 << 18
#: The model holds BUCKETS numbers for each language; more languages than this are an error.
MAX_LANGUAGES = 1_000


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of the lower-cased text, block by block."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    for low in range(0, len(codes), BLOCK):
        part = codes[low:low + BLOCK + max(ORDERS) - 1]
        found = []
        value = np.zeros(len(part), np.uint64)
        for order in range(1, max(ORDERS) + 1):
            # value[i]: hash of the n-gram that starts at i
            value = value[:len(part) - order + 1] * np.uint64(0x9E3779B97F4A7C15) + part[order - 1:] + np.uint64(1)
            if order in ORDERS:
                mixed = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                found.append((mixed >> np.uint64(40))[:BLOCK].astype(np.int64) % BUCKETS)
        yield np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of each bucket (rows) in each language (columns)
    priors: np.ndarray


def train(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """The model of ``docs`` (text, lang); rows without a text or language teach nothing.

    Tasks count n-grams by language; Spark adds the counts up. The driver gets
    one number for each language and bucket.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                total[BUCKETS] += 1  # documents
                for grams in hashed_ngrams(text):
                    total[:BUCKETS] += np.bincount(grams, minlength=BUCKETS)
        for lang, total in counts.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": total[used]})

    rows = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = rows.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.limit(MAX_LANGUAGES * (BUCKETS + 1) + 1).toArrow().to_pandas()
    languages = sorted(table["lang"].unique())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    grid = np.zeros((BUCKETS + 1, len(languages)))
    grid[table["bucket"], np.searchsorted(languages, table["lang"])] = table["n"]
    grams, documents = grid[:BUCKETS] + smoothing, grid[BUCKETS]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)), np.log(documents / max(1.0, documents.sum())))


def _score(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Log likelihood of each text in each language: the weights of its n-grams, summed by text."""
    total = np.tile(model.priors, (len(texts), 1))
    held: list[np.ndarray] = []
    owners: list[int] = []

    def add() -> None:
        starts = np.cumsum([0] + [len(x) for x in held[:-1]])
        np.add.at(total, owners, np.add.reduceat(model.weights[np.concatenate(held)], starts, axis=0))
        held.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for grams in hashed_ngrams(text):
            held.append(grams)
            owners.append(i)
            if sum(map(len, held)) > 4 * BLOCK:
                add()
    if held:
        add()
    return total


def identify(docs: DataFrame, model: LanguageModel, *keep: Column) -> DataFrame:
    """lang_pred and score for every row of ``docs`` (doc_id, text), after doc_id and the columns ``keep``.

    The score is the language's posterior probability. A text that is null or
    has no letter, and every text if the model knows no language, is ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    readable = F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}")
    rows = docs.select("doc_id", *keep, F.when(readable, F.col("text")).alias("text"))
    others = [f for f in rows.schema.fields if f.name != "text"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch["text"].to_pylist()
            known = np.array([t is not None and bool(model.languages) for t in texts], bool)
            names, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
            if known.any():
                total = _score([t for t, k in zip(texts, known, strict=True) if k], model)
                names[known] = np.array(model.languages, object)[total.argmax(axis=1)]
                scores[known] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            columns = [batch[f.name] for f in others] + [pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in others] + ["lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", lang_pred string, score double"
    return rows.mapInArrow(predict, schema)
