"""Quality classifier trained on weak labels.

Two properties count against a document: junk (symbols, capitals, tables and
repetition instead of prose) and abuse. For each, a set of simple labellers
votes on every document, a label model estimates their accuracies from the
patterns of votes in the whole corpus, and its posterior labels train a linear
scorer over hashed features. The scorer then judges every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.llm.label_model import fit_label_model
from accesslake.session import written

FEATURES = 1 << 17
#: Scorers are fitted on about this many documents, drawn by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
#: Word lists of abuse are learned from at most this many labelled documents.
LABELLED_DOCUMENTS = 50_000
#: Entries of a word list, the labelled documents an entry needs, and its share of abusive ones.
LIST_SIZE, LIST_SUPPORT, LIST_SHARE = 400, 5, 0.85
STEM = 6


def described(docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, the columns ``keep`` and what labellers and features measure in ``docs`` (doc_id, text); a null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id", *keep,
        F.length(text).alias("chars"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s.,;:!?'-]+", "")).alias("symbols"),
        F.split(F.lower(text), r"[^\p{L}\p{N}]+").alias("all_words"),
    ).withColumn("words", F.array_distinct("all_words"))
    size = F.greatest(F.col("chars"), F.lit(1))
    return counted.select(
        "doc_id", *keep, "words", F.size("all_words").alias("n_words"),
        (F.col("capitals") / size).alias("capitals"), (F.col("symbols") / size).alias("symbols"),
        (F.size("words") / F.size("all_words")).alias("variety"),
        F.transform("words", lambda w: F.substring(w, 1, STEM)).alias("stems"),
    )


def _votes(low: Column, high: Column) -> Column:
    """1 above the upper bound, 0 below the lower one, no opinion between."""
    return F.when(high, 1).when(low, 0).otherwise(-1)


def junk_votes() -> dict[str, Column]:
    expected = F.pow(F.greatest("n_words", F.lit(1)).cast("double"), F.lit(-0.2))  # variety falls with length
    return {
        "symbols": _votes(F.col("symbols") < 0.01, F.col("symbols") > 0.04),
        "capitals": _votes(F.col("capitals") < 0.1, F.col("capitals") > 0.3),
        "variety": _votes(F.col("variety") > 0.6 * expected, F.col("variety") < 0.3 * expected),
        "prose": _votes((F.col("symbols") < 0.01) & (F.col("capitals") < 0.1), (F.col("symbols") > 0.02) | (F.col("capitals") > 0.2)),
    }


def word_list(described_docs: DataFrame, labels: DataFrame, entries: str, part: int | None = None) -> list[str]:
    """Entries (of ``words`` or ``stems``) that mark abusive documents in the labelled sample, or in one half of it."""
    sample = labels.where(F.col("toxic").isNotNull())
    if part is not None:
        sample = sample.where(F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == part)
    rows = described_docs.join(sample.select("doc_id", "toxic"), "doc_id")
    counts = rows.select("toxic", F.explode(F.array_distinct(entries)).alias("entry")).groupBy("entry").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    strong = counts.where((F.col("bad") >= LIST_SUPPORT) & (F.col("bad") >= LIST_SHARE * F.col("n")) & (F.length("entry") > 3))
    return [r["entry"] for r in strong.orderBy(F.desc("bad"), "entry").limit(LIST_SIZE).collect()]


def abuse_votes(described_docs: DataFrame, labels: DataFrame) -> dict[str, Column]:
    """Labellers that look for listed words and word beginnings; the lists come from different labelled documents."""
    def found(column: str, entries: list[str]) -> Column:
        return F.arrays_overlap(column, F.array(*map(F.lit, entries)).cast("array<string>")).cast("int") if entries else F.lit(-1)

    return {
        "words_a": found("words", word_list(described_docs, labels, "words", 0)),
        "words_b": found("words", word_list(described_docs, labels, "words", 1)),
        "stems_a": found("stems", word_list(described_docs, labels, "stems", 0)),
        "stems_b": found("stems", word_list(described_docs, labels, "stems", 1)),
    }


def features(described_docs: DataFrame, *keep: str) -> DataFrame:
    """doc_id, ``keep`` and the hashed features: words, word beginnings, and each measurement's rough size."""
    sizes = [F.concat(F.lit(f"{name}="), F.round(10 * F.sqrt(name)).cast("int").cast("string"))
             for name in ("symbols", "capitals", "variety")]
    terms = F.concat("words", F.transform("stems", lambda w: F.concat(F.lit("^"), w)), F.array(*sizes))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features")
    return hashed.transform(described_docs.select("doc_id", *keep, terms.alias("terms"))).drop("terms")


def _fitted(training: DataFrame, aspect: str) -> LogisticRegressionModel:
    """A scorer whose soft labels are the posteriors: each document counts for both classes, by its chance of each."""
    both = F.array(F.struct(F.lit(1.0).alias("label"), F.col(aspect).alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (1 - F.col(aspect)).alias("weight")))
    rows = training.select("features", F.inline(both)).where("weight > 0.001")
    return LogisticRegression(weightCol="weight", regParam=0.002, maxIter=60).fit(rows)


@dataclass(frozen=True)
class QualityModel:
    scorers: dict[str, LogisticRegressionModel]  # by property: junk, abuse


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the scorers on ``docs`` (doc_id, text).

    ``labels`` (doc_id, toxic) only serve to list words of abuse; at most
    LABELLED_DOCUMENTS of them are used. Vote patterns are counted over all
    documents. Without documents the model is empty and rejects nothing.
    """
    known = labels.where(F.col("toxic").isNotNull())
    share = min(1.0, LABELLED_DOCUMENTS / max(1, known.count()))
    # documents are drawn before they are measured
    drawn = _draw("doc_id", "labelled") < share
    labelled = docs.where(drawn).select("doc_id", "text").join(known.where(drawn).select("doc_id", "toxic"), "doc_id")
    sample = described(labelled, "toxic").select("doc_id", "toxic", "words", "stems")
    sample = written(sample, "quality-labelled")
    aspects = {"junk": junk_votes(), "abuse": abuse_votes(sample.drop("toxic"), sample.select("doc_id", "toxic"))}

    def voted(some: DataFrame) -> DataFrame:
        return described(some).select("*", *(v.alias(f"{a}_{n}") for a, votes in aspects.items() for n, v in votes.items()))

    columns = {a: [f"{a}_{n}" for n in votes] for a, votes in aspects.items()}
    # at most three opinions for each labeller, whatever the number of documents
    patterns = voted(docs).groupBy(*columns["junk"], *columns["abuse"]).count().toPandas()
    total = int(patterns["count"].sum())
    if not total:
        return QualityModel({})
    for aspect, names in columns.items():
        votes, counts = patterns[names].to_numpy(np.int64), patterns["count"].to_numpy(np.float64)
        patterns[aspect] = fit_label_model(votes, counts).posterior(votes)
    beliefs = docs.sparkSession.createDataFrame(patterns.drop(columns="count"))
    chosen = docs.where(_draw("doc_id", "training") < min(1.0, TRAINING_DOCUMENTS / total))
    votes = [c for names in columns.values() for c in names]
    # null-safe equality: plain equality would add a filter on the votes, which measures every text again
    same = reduce(and_, (F.col(f"voted.{c}").eqNullSafe(F.col(f"known.{c}")) for c in votes))
    judged = voted(chosen).alias("voted").join(F.broadcast(beliefs.alias("known")), same).drop(*(F.col(f"known.{c}") for c in votes))
    training = written(features(judged, *aspects), "quality-training")
    return QualityModel({aspect: _fitted(training, aspect) for aspect in aspects})


def _draw(column: str, purpose: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) for each document."""
    return F.pmod(F.xxhash64(column, F.lit(purpose)), F.lit(1 << 40)) / float(1 << 40)


def judge(docs: DataFrame, model: QualityModel, *keep: str) -> DataFrame:
    """doc_id, ``keep``, junk and abuse (chances), score (of being good, 0 to 1) and kept for every row of ``docs`` (doc_id, text).

    A document is rejected when either chance is above one half. Null and empty
    texts have nothing against them and are kept.
    """
    scored = features(described(docs, *keep), "n_words", *keep)
    for aspect, scorer in model.scorers.items():
        scorer.setProbabilityCol("probability").setPredictionCol("").setRawPredictionCol("")
        scored = scorer.transform(scored).withColumn(aspect, vector_to_array("probability")[1]).drop("probability")
    chances = [F.when(F.col("n_words") > 1, F.col(a)).otherwise(0.0).alias(a) if a in model.scorers else F.lit(0.0).alias(a)
               for a in ("junk", "abuse")]
    score = 1 - F.greatest("junk", "abuse")
    return scored.select("doc_id", *keep, *chances).select("doc_id", *keep, "junk", "abuse", score.alias("score"), (score >= 0.5).alias("kept"))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a classifier trained on them keeps, unchanged."""
    model = train_quality(docs.select("doc_id", "text"), labels)
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return judge(rows, model, "row").where("kept").select("row.*")
