"""Document quality classifier trained as a Bradley-Terry ranking model.

A text's *strength* is a sum of piecewise linear functions of its features, and one text is
preferred to another with probability sigmoid(difference of strengths). Preference pairs are either
supplied or derived from labels, with good documents preferred to bad ones. Strengths are only
relative, so the acceptance threshold is set at a quantile of the strengths of the whole corpus.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, count, count_if, isnotnull, lit

from kerbtime.llm.corpus import bounded_sample, select_id_and_text, materialise
from kerbtime.llm.logistic import fit_logistic, sigmoid
from kerbtime.llm.text_features import FEATURES, feature_matrix, text_features
from kerbtime.llm.words import map_texts

# Quantiles used as the piecewise linear knots of each feature. Low-quality text is in the tails.
KNOT_QUANTILES = (0.002, 0.02, 0.1, 0.5, 0.9, 0.98, 0.998)
# Histogram bins across the possible strength range. Quantiles are accurate to within one bin.
STRENGTH_STEPS = 20_000


@dataclass(frozen=True)
class RankingOptions:
    """Training options for the quality classifier.

    max_labelled: maximum number of labelled documents to train on, sampled by hash.
    pairs: number of preference pairs sampled from those documents.
    ridge: L2 penalty on the weights, relative to a loss in which each document counts once.
    accept_at: score, between 0 and 1, assigned to a document exactly at the threshold.
    reject_share: quantile used as the threshold. By default it minimises the cost over all labels,
        where rejecting a good document costs 1 - accept_at and accepting a bad one costs accept_at.
    """

    max_labelled: int = 20_000
    pairs: int = 60_000
    ridge: float = 1.0
    accept_at: float = 0.3
    reject_share: float | None = None

    def __post_init__(self):
        if not (0 < self.accept_at < 1 and 0 <= (self.reject_share or 0) <= 1):
            raise ValueError("needs 0 < accept_at < 1 and 0 <= reject_share <= 1")


@dataclass(frozen=True)
class Ranking:
    """Piecewise linear ranking model: one column of knots per feature, one weight per segment."""

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Compute the strength of each feature row. Identical rows get identical strengths."""
        return (_piecewise_linear_basis(features, self.knots) * self.weights).sum(
            axis=1
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A ranking model, its strength threshold and the fraction of the training corpus below it."""

    ranking: Ranking
    threshold: float
    rejected_share: float
    accept_at: float

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1 based only on the full text. Null is treated as empty."""
        intercept = math.log(self.accept_at / (1 - self.accept_at)) - self.threshold

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(self.ranking.strengths(feature_matrix(texts)) + intercept)
            )

        return map_texts(score_batch, text, "double")

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Keep rows with accepted `text`, with all columns. Identical texts get the same result."""
        return docs.filter(self.score("text") >= self.accept_at)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, options: RankingOptions = RankingOptions()
) -> QualityClassifier:
    """Train on documents (`doc_id`, `text`) and labels (`doc_id`, `quality` 0 or 1) for a subset.

    Null, unmatched and conflicting labels are ignored, and duplicate labels count once. Documents
    without an id or label still count towards the quantile. Unless both classes are present, there
    are no preference pairs and every document is accepted. Other columns are ignored.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    corpus = materialise(_extract_features(docs).join(valid_labels, "doc_id", "left"))

    labelled = corpus.filter(isnotnull("label"))
    sample = bounded_sample(labelled, options.max_labelled, "doc_id", "features")
    features = _to_feature_matrix(sample["features"].combine_chunks())
    is_positive = sample["label"].to_numpy() == 1
    ranking = fit_ranking(
        features, *_sample_preference_pairs(is_positive, options.pairs), options.ridge
    )
    return QualityClassifier(
        ranking,
        *_compute_quantile_threshold(corpus, ranking, options),
        options.accept_at,
    )


def train_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    options: RankingOptions = RankingOptions(),
) -> QualityClassifier:
    """Train on pairs (`winner_id`, `loser_id`) to reject the bottom `reject_share` of `docs`.

    A pair is ignored if either id is null, unmatched or maps to several distinct texts. Duplicate
    pairs count once, and two opposite pairs form a tie. At most `max_labelled` / 2 pairs are used;
    if there are none, every document is accepted. Other columns are ignored.
    """
    options = replace(options, reject_share=reject_share)
    corpus = materialise(_extract_features(docs))
    unambiguous = (
        corpus.groupBy("doc_id")
        .agg(F.min("features").alias("features"), F.max("features").alias("greatest"))
        .filter("features = greatest")
        .drop("greatest")
    )
    sides = ("winner", "loser")
    id_columns = ("winner_id", "loser_id")
    pairs = preferences.select(*id_columns).filter("winner_id <> loser_id").distinct()
    for side, join_key in zip(sides, id_columns):
        pairs = pairs.join(unambiguous.toDF(join_key, side), join_key)

    sample = bounded_sample(materialise(pairs), options.max_labelled // 2, *id_columns)
    features = np.vstack(
        [_to_feature_matrix(sample[side].combine_chunks()) for side in sides]
    )
    ranking = fit_ranking(
        features, *np.split(np.arange(len(features)), 2), options.ridge
    )
    threshold_and_share = _compute_quantile_threshold(
        corpus.withColumn("label", lit(None)), ranking, options
    )
    return QualityClassifier(ranking, *threshold_and_share, options.accept_at)


def fit_ranking(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float = 1.0
) -> Ranking:
    """Fit a Bradley-Terry model to pairs where row `winners[i]` is preferred to row `losers[i]`."""
    if not len(winners):
        return Ranking(np.zeros((1, features.shape[1])), np.zeros(0))
    knots = np.quantile(features, KNOT_QUANTILES, axis=0)
    basis = _piecewise_linear_basis(features, knots)
    differences = basis[winners]
    differences -= basis[losers]
    targets = np.ones(len(winners))
    sample_weights = targets * len(features) / len(winners)
    return Ranking(
        knots,
        fit_logistic(
            differences, targets, sample_weights, np.zeros(basis.shape[1]), ridge
        ),
    )


def _extract_features(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).select(
        "doc_id", text_features("text").alias("features")
    )


def _sample_preference_pairs(
    is_positive: np.ndarray, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly pair winner and loser indices, using each document in a class equally often."""
    if is_positive.all() or not is_positive.any():
        return np.zeros(0, int), np.zeros(0, int)
    losers = np.random.default_rng(0).permutation(
        np.resize(np.flatnonzero(~is_positive), num_pairs)
    )
    return np.resize(np.flatnonzero(is_positive), num_pairs), losers


def _compute_quantile_threshold(
    corpus: DataFrame, ranking: Ranking, options: RankingOptions
) -> tuple[float, float]:
    """Return the strength at the chosen corpus quantile and the fraction of documents below it."""
    bin_width = np.abs(ranking.weights).sum() / STRENGTH_STEPS
    if bin_width == 0:
        return -1.0, 0.0

    @arrow_udf("bigint")
    def assign_bin(features: pa.Array) -> pa.Array:
        return pa.array(
            np.rint(ranking.strengths(_to_feature_matrix(features)) / bin_width).astype(
                np.int64
            )
        )

    label = col("label")
    histogram = corpus.groupBy(assign_bin("features").alias("step")).agg(
        count("*"), count_if(label == 1), count_if(label == 0)
    )
    bins, *counts = np.array(sorted(histogram.collect())).T
    # Threshold i lies just below the i-th non-empty bin; the last one lies above all bins.
    total_below, positives_below, negatives_below = (
        np.append(0, np.cumsum(column)) for column in counts
    )
    thresholds = (
        np.concatenate([[bins[0] - 1], (bins[:-1] + bins[1:]) / 2, [bins[-1] + 1]])
        * bin_width
    )
    if options.reject_share is None:
        costs = (
            1 - options.accept_at
        ) * positives_below - options.accept_at * negatives_below
        best = np.flatnonzero(costs == costs.min())
        index = best[
            np.abs(
                thresholds[best] - (thresholds[best[0]] + thresholds[best[-1]]) / 2
            ).argmin()
        ]
    else:
        index = (
            np.searchsorted(
                total_below, options.reject_share * total_below[-1], "right"
            )
            - 1
        )
    return float(thresholds[index]), float(total_below[index] / total_below[-1])


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into its clipped offset within each segment, scaled by its knot range."""
    knot_range = np.where(knots[-1] > knots[0], knots[-1] - knots[0], 1)
    segment_offsets = np.clip(features[:, None, :], knots[:-1], knots[1:]) - knots[:-1]
    return (segment_offsets / knot_range).reshape(
        len(features), (len(knots) - 1) * features.shape[1]
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
