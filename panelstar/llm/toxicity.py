"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated.

The lexicon is learned from labelled rows: words, and beginnings of words, that occur in many
different contexts of toxic texts and hardly elsewhere. Every text then becomes a short vector:
how dense such words are, how close they stand to second-person words, how many are spelled
with digits or signs, and its rates of capitals and punctuation. Labels serve for training only;
language, source and ids are never features.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelstar.session import cut_lineage

#: Labelled rows that the lexicon, the trees and the calibration are fitted on: about so many at
#: most, chosen by a hash of the text.
TRAINING_ROWS = 6_000
#: Scores from here on count as toxic.
REJECTED = 0.7
#: Lengths, in letters, of the word beginnings that may join the lexicon.
BEGINNINGS = (4, 5, 6)
#: Second-person words of the covered languages.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos"
    " tú ti usted ustedes vosotros".split()
)
#: Digits and signs that stand in for letters.
_PLAIN = str.maketrans("013457@$!", "oieastasi")
_WORD = re.compile(r"[\w@$!]*\w")
FEATURES = ("hits", "density", "near_person", "obfuscated", "capitals", "punctuation", "exclaims")


class Toxicity(NamedTuple):
    """A fitted model: learned lexicon entries, trees and calibration."""

    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def text_features(text: str, lexicon: frozenset[str], openings: frozenset[str]) -> list[float]:
    """The feature vector of one text. ``openings`` are the entries' first four letters."""
    words = _WORD.findall(text.lower())
    plain = [x.translate(_PLAIN) if not x.isalpha() else x for x in words]
    hits = [
        i
        for i, x in enumerate(plain)
        if x[:4] in openings and (x in lexicon or any(x[:n] + "*" in lexicon for n in BEGINNINGS))
    ]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6]) for i in hits)
    hidden = sum(plain[i] != words[i] for i in hits)
    size = len(text) or 1
    letters = text.encode("utf-8", "surrogatepass")
    capitals = len(letters) - len(letters.translate(None, bytes(range(65, 91))))
    marks = len(letters) - len(letters.translate(None, b"!\"#$%&'()*+,-./:;<=>?@[]^_{|}~"))
    return [
        math.log1p(len(hits)),
        len(hits) / (len(words) or 1),
        near / (len(hits) or 1),
        hidden / (len(hits) or 1),
        capitals / size,
        marks / size,
        text.count("!") / size,
    ]


def features(text: Column, lexicon: frozenset[str]) -> Column:
    """The feature vector of each text; a null text counts as empty."""
    openings = frozenset(x[:4].rstrip("*") for x in lexicon)

    @F.pandas_udf("array<double>")
    def vectors(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(x or "", lexicon, openings) for x in texts], dtype=object)

    return vectors(text)


def learn_lexicon(training: DataFrame, base_rate: float) -> frozenset[str]:
    """Words, and word beginnings marked by ``*``, that speak for a toxic text.

    Copies of a text repeat its words beside the same neighbours, so an entry's support is the
    number of different words that it follows in toxic texts. It must be more than chance would
    give over some 100,000 candidate words, and 19 of 20 texts that hold it must be toxic.
    """
    texts = training.select(
        "toxic", F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}]{2,}', 0)").alias("words")
    )

    def entries(word: Column) -> Column:
        starts = [F.concat(F.substring(word, 1, n), F.lit("*")) for n in BEGINNINGS]
        longer = [F.when(F.length(word) > n, x) for n, x in zip(BEGINNINGS, starts, strict=True)]
        return F.array_compact(F.array(word, *longer))

    held = F.array_distinct(F.flatten(F.transform(F.array_distinct("words"), entries)))
    shares = (
        texts.select("toxic", F.explode(held).alias("entry")).groupBy("entry").agg(F.avg("toxic").alias("share"))
    )
    neighbours = F.arrays_zip(F.expr("slice(words, 2, size(words))").alias("word"), F.col("words").alias("before"))
    contexts = (
        texts.where("toxic = 1")
        .select(F.explode(neighbours).alias("pair"))
        .where("pair.word is not null")
        .select(F.col("pair.before").alias("before"), F.explode(entries(F.col("pair.word"))).alias("entry"))
        .groupBy("entry")
        .agg(F.count_distinct("before").alias("contexts"))
    )
    needed = max(4, math.ceil(5 / -math.log10(min(max(base_rate, 0.01), 0.5))))
    found = contexts.where(F.col("contexts") >= needed).join(shares.where("share >= 0.95"), "entry")
    return frozenset(r["entry"] for r in found.collect())


def fit_toxicity(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Toxicity:
    """Fit on ``text`` and ``toxic`` of about `rows` rows at most, chosen by a hash of the text.

    Rows without text or label do not count. Without both labels there is nothing to learn, and
    every text gets the share of toxic rows as its score.
    """
    known = labelled.select("text", F.col("toxic").cast("double").alias("toxic")).dropna()
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)
    training = cut_lineage(known.where(chosen))
    rate = training.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < rate < 1:
        return Toxicity(frozenset(), None, None, rate)
    lexicon = learn_lexicon(training, rate)
    vectors = cut_lineage(
        training.select("toxic", features(F.col("text"), lexicon).alias("features")).coalesce(2)
    )
    vectors = vectors.select("toxic", array_to_vector("features").alias("features"))
    trees = GBTClassifier(
        labelCol="toxic", featuresCol="features", maxDepth=3, maxIter=12, stepSize=0.3, seed=7
    ).fit(vectors)
    scored = trees.transform(vectors).select("toxic", vector_to_array("probability")[1].alias("raw"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(scored)
    return Toxicity(lexicon, trees, calibration, rate)


def with_toxicity(docs: DataFrame, model: Toxicity, name: str = "score") -> DataFrame:
    """`docs` with a score from 0 to 1 in column `name`; all other columns stay."""
    if model.trees is None:
        return docs.withColumn(name, F.lit(float(model.base_rate)))
    vectors = docs.select(
        F.struct(*docs.columns).alias("row"), features(F.col("text"), model.lexicon).alias("vector")
    ).withColumn("features", array_to_vector("vector"))
    raw = model.trees.transform(vectors).withColumn("raw", vector_to_array("probability")[1])
    scored = model.calibration.setFeaturesCol("raw").setPredictionCol("calibrated").transform(
        raw.drop("prediction")
    )
    kept = [x for x in docs.columns if x != name]
    return scored.select(*[F.col("row")[x].alias(x) for x in kept], F.col("calibrated").alias(name))


def held_out() -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(spark: SparkSession, source_dir: str) -> Toxicity:
    """The model of the labelled documents of a source folder that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    return fit_toxicity(docs.where(~held_out()).join(labels.where(~held_out()), "doc_id"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calibrated toxicity of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(docs, fit_on_labels(spark, source_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= REJECTED).cast("int").alias("predicted"),
    )
