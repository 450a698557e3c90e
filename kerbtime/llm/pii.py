"""Detect and redact personal data (PII) with weak supervision, using only built-in Spark functions.

Email and IP addresses, card numbers and phone numbers that match a validated pattern are always
reported. In addition, regex, gazetteer and context labelers vote on every candidate span. There is
no ground truth, so expectation-maximisation estimates each labeler's reliability from their
agreement across the corpus. The resulting soft labels train the classifier that makes the final
prediction for each candidate.

Training only needs the frequency of each combination of votes and traits. The number of
combinations is bounded, a few hundred in practice, so it takes one aggregation and a single scan.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from kerbtime.llm.corpus import sanitise_text
from kerbtime.llm.logistic import fit_logistic, sigmoid
from kerbtime.llm.pii_rules import (
    CANDIDATE_PATTERNS,
    VALIDATED_PATTERNS,
    LABELERS,
    TRAITS,
    find_candidate_spans,
    has_digit_or_at_sign,
)
from kerbtime.llm.spans import let, replace_spans, prefix_scan

# Prior reliability of each labeler, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
# Agreement alone cannot distinguish all correct from all wrong, so clip reliability above chance.
RELIABILITY_RANGE = (0.6, 0.99)
# Probability that a candidate is PII when every labeler abstains.
NO_VOTE_PRIOR = 0.3

_RIDGE = 10.0
_MOST_PASSES = 100_000
_TOLERANCE = 1e-7
_FEATURE_COUNT = len(LABELERS) + len(CANDIDATE_PATTERNS) + len(TRAITS)


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier holding the estimated labeler reliabilities and feature weights."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans in the text as (`kind`, `start`, `end`, `certain`), sorted by start.

        Offsets are in code points and `end` is exclusive. Spans of different kinds may overlap. At
        the same start, validated matches (`certain`) come first, in `VALIDATED_PATTERNS` order.
        Null is treated as empty text.
        """
        return let(sanitise_text(text), self._spans)

    def redact(self, text: Column | str) -> Column:
        """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Null stays null.

        Overlapping spans are merged into one replacement, and all other characters are unchanged.
        """

        def make_placeholder(span: Column) -> Column:
            return concat(lit("["), upper(span["kind"]), lit("]"))

        def redact_text(sanitised: Column) -> Column:
            return replace_spans(sanitised, self._spans(sanitised), make_placeholder)

        return when(isnotnull(text), let(sanitise_text(text), redact_text))

    def _spans(self, text: Column) -> Column:
        def to_ranked_spans(
            matches: Column, rank: int, kind: str | None = None
        ) -> Column:
            return transform(
                matches,
                lambda match: struct(
                    match["start"].alias("start"),
                    lit(rank).alias("rank"),
                    match["end"].alias("end"),
                    (lit(kind) if kind else match["kind"]).alias("kind"),
                    lit(kind is not None).alias("certain"),
                ),
            )

        def find_spans(has_digit_or_at: Column) -> Column:
            patterns = enumerate(VALIDATED_PATTERNS.items())
            validated = (
                to_ranked_spans(pattern.matches(text), rank, kind)
                for rank, (kind, pattern) in patterns
            )
            accepted = F.filter(
                find_candidate_spans(text, has_digit_or_at), self._accepts
            )
            predicted = to_ranked_spans(accepted, len(VALIDATED_PATTERNS))
            return concat(
                when(has_digit_or_at, concat(*validated)).otherwise(array()), predicted
            )

        return let(
            sort_array(let(has_digit_or_at_sign(text), find_spans)), _drop_covered_spans
        )

    def _accepts(self, candidate: Column) -> Column:
        terms = zip_with(
            _extract_features(candidate), lit(list(self.weights)), lambda x, w: x * w
        )
        log_odds = aggregate(terms, lit(0.0), lambda total, term: total + term)
        return ~candidate["kind"].isin(*VALIDATED_PATTERNS) & (log_odds > 0)


def train_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Train on the votes for all candidates in `text`, using the priors if there are none."""
    candidates = let(
        sanitise_text("text"),
        lambda text: find_candidate_spans(text, has_digit_or_at_sign(text)),
    )
    feature_counts = (
        docs.select(explode(candidates).alias("candidate"))
        .groupBy(_extract_features(col("candidate")).alias("features"))
        .count()
    )
    table = np.array(
        sorted([*features, count] for features, count in feature_counts.collect()),
        float,
    )
    table = table.reshape(-1, _FEATURE_COUNT + 1)
    return fit_span_classifier(table[:, :-1], table[:, -1])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Train a classifier on all rows and return `doc_id` and the detected `spans` for each row.

    Null or empty text has no spans. Null and duplicate ids pass through, and duplicate texts each
    count in training. Other columns are ignored, and empty input gives empty output. No text is
    shuffled.
    """
    return docs.select(
        "doc_id", train_span_classifier(docs).spans("text").alias("spans")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Redact the spans `find_personal_data` detects in `text`, keeping all rows and columns."""
    return docs.withColumn("text", train_span_classifier(docs).redact("text"))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes; row i of `votes` occurs `counts[i]` times.

    Assumes that labeler errors are independent and that both classes are equally likely.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    for _ in range(_MOST_PASSES):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))[:, None]
        correct_votes = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        updated = np.clip(
            (correct_votes + PRIOR_RELIABILITY * PRIOR_VOTES) / total_votes,
            *RELIABILITY_RANGE,
        )
        delta = np.abs(updated - reliabilities).max()
        reliabilities = updated
        if delta < _TOLERANCE:
            break
    return reliabilities


def fit_span_classifier(features: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    """Fit labeler reliabilities, then the classifier, from distinct feature rows and their counts.

    Half of each row's weight goes to copies with one vote masked. This teaches the classifier to
    use the kind and traits when a labeler abstains, instead of just reproducing the votes.
    """
    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    num_votes = np.count_nonzero(votes, axis=1)
    soft_labels = np.where(
        num_votes > 0, sigmoid(votes @ _log_odds(reliabilities)), NO_VOTE_PRIOR
    )

    rows, columns = np.nonzero(votes)
    masked = features[rows]
    masked[np.arange(len(rows)), columns] = 0
    kind_priors = np.full(len(CANDIDATE_PATTERNS), _log_odds(NO_VOTE_PRIOR))
    weights = fit_logistic(
        np.vstack([features, masked]),
        np.concatenate([soft_labels, soft_labels[rows]]),
        np.concatenate(
            [
                np.where(num_votes > 0, counts / 2, counts),
                counts[rows] / num_votes[rows] / 2,
            ]
        ),
        np.concatenate([_log_odds(reliabilities), kind_priors, np.zeros(len(TRAITS))]),
        _RIDGE,
    )
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist())), tuple(weights.tolist())
    )


def _log_odds(probs: np.ndarray | float) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)


def _extract_features(candidate: Column) -> Column:
    """Build the feature vector: labeler votes, one-hot encoded kind, then trait flags."""
    kinds = (candidate["kind"].eqNullSafe(kind) for kind in CANDIDATE_PATTERNS)
    traits = (candidate[field].rlike(pattern) for field, pattern in TRAITS.values())
    flags = (flag.cast("int") for flag in (*kinds, *traits))
    return array(*(labeler(candidate) for labeler in LABELERS.values()), *flags)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop predicted spans fully contained in a validated span. `spans` must be sorted."""
    validated_ends = transform(
        spans, lambda span: span["end"] * span["certain"].cast("int")
    )
    uncovered = let(
        prefix_scan(validated_ends, greatest),
        lambda max_ends: F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        ),
    )
    field_names = ("kind", "start", "end", "certain")
    return transform(
        uncovered, lambda span: struct(*(span[n].alias(n) for n in field_names))
    )
