"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The feature lexicon is learned from the labelled data, so it covers the same languages as that data.
Training uses a bounded sample. Scoring reads each text once and needs no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from tripflow.llm.corpus import unpack_row_struct, row_struct
from tripflow.llm.simhash import shingle_hashes
from tripflow.llm.toxicity_features import WordWeights, distinct_terms, extract_features
from tripflow.llm.workers import apply_row_udf, encode_utf8
from tripflow.operators.dedup import first_per_key
from tripflow.sources import files
from tripflow.sources.scratch import materialize, staged

_MODEL_METADATA_FILE = "model.json"
_NUM_FOLDS = 4

# Z-score for the lower bound on a term's toxicity rate. It is conservative because so many terms are tested.
_WILSON_Z_SCORE = 3.0
_MIN_TERM_WEIGHT = 0.15

# A fold is held out for calibration only if it has at least this many rows of each class.
_MIN_CALIBRATION_ROWS = 25
_TRAINING_ROWS_PER_TASK = 50_000

# Isotonic regression is a step function. Blending in the raw score at this weight preserves ranking within a step.
_TIE_BREAK = 1e-3


def _with_raw_score(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("raw")
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A model trained by :func:`fit_toxicity`. If it has no trees, every text scores ``base_rate``."""

    base_rate: float
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory, so that other corpora can be scored without the labels."""
        if self.trees:
            self.trees.save(files.join(model_dir, "trees"))
            self.calibration.save(files.join(model_dir, "calibration"))
        metadata = {
            "base_rate": self.base_rate,
            "lexicon": self.lexicon,
            "has_trees": bool(self.trees),
        }
        files.write_metadata(
            spark, files.join(model_dir, _MODEL_METADATA_FILE), metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ToxicityModel:
        if not (
            metadata := files.read_metadata(
                spark, files.join(model_dir, _MODEL_METADATA_FILE)
            )
        ):
            raise FileNotFoundError(f"no toxicity model is saved in {model_dir}")
        if not metadata["has_trees"]:
            return cls(metadata["base_rate"], metadata["lexicon"])
        trees = GBTClassificationModel.load(files.join(model_dir, "trees"))
        calibration = IsotonicRegressionModel.load(files.join(model_dir, "calibration"))
        return cls(metadata["base_rate"], metadata["lexicon"], trees, calibration)

    def _scored(self, docs: DataFrame) -> DataFrame:
        if self.trees is None:
            return docs.select(row_struct(), lit(self.base_rate).alias("score"))
        weights = docs.sparkSession.sparkContext.broadcast(WordWeights(self.lexicon))
        features = apply_row_udf(
            lambda text: extract_features(text, weights.value),
            "array<double>",
            encode_utf8(),
        )
        featurized = docs.select(
            row_struct(), array_to_vector(features).alias("features")
        )
        calibrated = self.calibration.transform(_with_raw_score(self.trees, featurized))
        return calibrated.withColumn(
            "score", (1 - _TIE_BREAK) * col("prediction") + _TIE_BREAK * col("raw")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column holding the probability that the text is toxic.

        Null and empty texts are scored like any other, and identical texts get identical scores.
        """
        return unpack_row_struct(self._scored(docs), "score")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unpack_row_struct(self._scored(docs).filter(col("score") < threshold))


def _compute_minhash(text: bytes) -> int:
    """Return the MinHash of the text's five-word shingles, which near-duplicates usually share."""
    return int(shingle_hashes(text, 5).min(initial=2**64 - 1)) >> 1


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids, deduplicating by MinHash and label to avoid inflating term weights."""
    valid_labels = labels.filter(col("toxic").isNotNull()).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    # Take the smallest random keys. Pre-filter keys far above the cutoff, or every task would send its own full top-k.
    random_key = xxhash64(lit(seed), "doc_id")
    prefilter_fraction = (2 * max_rows + 100) / max(doc_labels.count(), 1)
    sampled_labels = (
        doc_labels.filter(random_key / 2.0**64 + 0.5 <= prefilter_fraction)
        .orderBy(random_key)
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    keyed = texts.withColumn(
        "family", apply_row_udf(_compute_minhash, "long", encode_utf8())
    ).withColumn("key", struct("family", "label"))
    fold = pmod("family", lit(_NUM_FOLDS)).alias("fold")
    return staged(
        first_per_key(keyed, "key", ["doc_id", "text"]).select(
            "family", fold, "label", "text"
        )
    )


def _term_weight(toxic_count: Column, doc_count: Column, base_rate: float) -> Column:
    """Return the Wilson lower bound of a term's toxicity rate, rescaled so that ``base_rate`` maps to 0 and 1 to 1."""
    margin = _WILSON_Z_SCORE * sqrt(
        zeroifnull(try_divide(toxic_count * (doc_count - toxic_count), doc_count))
        + _WILSON_Z_SCORE**2 / 4
    )
    return (
        (toxic_count + _WILSON_Z_SCORE**2 / 2 - margin)
        / (doc_count + _WILSON_Z_SCORE**2)
        - base_rate
    ) / (1 - base_rate)


def _learn_lexicons(
    sample: DataFrame, base_rate: float, max_terms: int
) -> list[dict[str, float]]:
    """Return the full-sample lexicon, followed by an out-of-fold lexicon for each fold."""
    terms = sample.withColumn(
        "terms", apply_row_udf(distinct_terms, "array<string>", encode_utf8())
    )
    subsets = [lit(True), *(col("fold") != fold for fold in range(_NUM_FOLDS))]
    weight_cols = [
        _term_weight(
            count_if(subset & (col("label") == 1)), count_if(subset), base_rate
        )
        for subset in subsets
    ]
    top_terms = (
        terms.select("fold", "label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(array(*weight_cols).alias("weights"))
        .filter(array_max("weights") >= _MIN_TERM_WEIGHT)
        .orderBy(array_max("weights").desc(), "term")
        .take(max_terms)
    )
    return [
        {
            term: weights[i]
            for term, weights in top_terms
            if weights[i] >= _MIN_TERM_WEIGHT
        }
        for i in range(len(subsets))
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 20_000,
    trees: int = 20,
    max_depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, ``toxic``), using a random sample of at most ``max_training_rows`` ids.

    Null labels and labels with no matching document are ignored; an id with conflicting labels counts as
    toxic. The lexicon has at most ``max_terms`` terms. Training features use out-of-fold lexicons to avoid
    target leakage, so they behave as they will on unseen text. Unless the sample is very small, one fold
    is held out from tree training for calibration. If the sample has only one class, the model always
    returns that label as the score; if it is empty, the score is 0.
    """
    sample = _sample_training_data(docs, labels, max_training_rows, seed)
    counts = Counter(
        {
            (fold, label): count
            for fold, label, count in sample.groupBy("fold", "label").count().collect()
        }
    )
    base_rate = sum(counts[fold, 1] for fold in range(_NUM_FOLDS)) / max(
        counts.total(), 1
    )
    if base_rate in (0, 1):
        return ToxicityModel(base_rate, {})

    lexicon, *out_of_fold_lexicons = _learn_lexicons(sample, base_rate, max_terms)
    weights = docs.sparkSession.sparkContext.broadcast(
        [WordWeights(fold_lexicon) for fold_lexicon in out_of_fold_lexicons]
    )
    features = apply_row_udf(
        lambda text, fold: extract_features(text, weights.value[fold]),
        "array<double>",
        encode_utf8(),
        "fold",
    )
    featurized = materialize(
        sample.select(
            "family", "fold", "label", array_to_vector(features).alias("features")
        )
    )
    num_partitions = math.ceil(counts.total() / _TRAINING_ROWS_PER_TASK)
    dataset = featurized.coalesce(num_partitions).sortWithinPartitions(
        "family", "label"
    )

    training_set = calibration_set = dataset
    if min(counts[0, 0], counts[0, 1]) >= _MIN_CALIBRATION_ROWS:
        training_set = dataset.filter(col("fold") != 0)
        calibration_set = dataset.filter(col("fold") == 0)
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        maxBins=128,
        minInstancesPerNode=3,
        seed=seed,
    )
    gbt_model = classifier.fit(training_set)
    calibration = IsotonicRegression(featuresCol="raw").fit(
        _with_raw_score(gbt_model, calibration_set)
    )
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration)
