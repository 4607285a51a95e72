"""Quality filtering by weak supervision: rules vote or abstain, and a label model weights the votes.

No labels are needed. Expectation-maximisation uses agreement between rules to estimate each rule's
accuracy on good and bad documents (Dawid and Skene, 1979). Documents are filtered on their
posterior probability of being good, so a single unreliable negative vote does not remove one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, struct, when

from forgeboard.llm.corpus import with_struct_fields
from forgeboard.llm.text_signals import COUNTS, text_signals

GOOD, ABSTAIN, BAD = 1, 0, -1

# Documents that violate these limits are dropped regardless of the rules' votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Fitting collects one row per vote pattern to the driver, up to 3 ** MAX_RULES rows.
MAX_RULES = 12

# Priors, weighted by a pseudo-count of documents: most documents are good, a rule rarely votes
# against a good document, and a bad document triggers only some of the rules.
_PRIOR_WEIGHT = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.4


@dataclass(frozen=True)
class LabelingRule:
    """Votes GOOD if the signal is <= ``good``, BAD if it is >= ``bad``, and otherwise abstains."""

    signal: str
    good: float
    bad: float

    def vote(self, signals: Column) -> Column:
        value = signals[self.signal]
        return (
            when(signals["n_words"] == 0, ABSTAIN)
            .when(value >= self.bad, BAD)
            .when(value <= self.good, GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols_per_word", good=0.1, bad=0.25),
    LabelingRule("exclamations_per_word", good=0.1, bad=0.25),
    LabelingRule("punctuation_share", good=0.08, bad=0.15),
    LabelingRule("digit_share", good=0.15, bad=0.4),
    LabelingRule("letterless_share", good=0.15, bad=0.3),
    LabelingRule("irregular_share", good=0.2, bad=0.4),
    LabelingRule("capitals_share", good=0.2, bad=0.5),
    LabelingRule("word_length", good=10, bad=15),
    LabelingRule("top_word_share", good=0.2, bad=0.3),
    LabelingRule("repeat_share", good=0.3, bad=0.5),
    LabelingRule("dup_line_share", good=0.3, bad=0.6),
    LabelingRule("monotony", good=0.25, bad=0.4),
)


@dataclass(frozen=True)
class LabelModel:
    """The fitted class prior and each rule's accuracy on good and bad documents."""

    rules: tuple[LabelingRule, ...]
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self, signals: Column) -> Column:
        """Return the posterior probability that a document with these signals is good."""
        weights = _vote_log_odds(
            np.array(self.accuracy_on_good), np.array(self.accuracy_on_bad)
        )
        log_odds = lit(_logit(self.good_share))
        for rule, good_weight, bad_weight in zip(self.rules, *weights):
            weight_by_vote = lit([float(bad_weight), 0.0, float(good_weight)])
            log_odds += weight_by_vote[rule.vote(signals) - BAD]
        return 1 / (1 + exp(-log_odds))

    def verdict(self, signals: Column, min_probability: float = 0.5) -> Column:
        """Return a struct of ``COUNTS``, ``base_failed``, ``kept`` and the ``quality`` posterior."""
        n_words = signals["n_words"]
        quality = self.probability(signals)
        is_repetitive = 100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        return struct(
            *(signals[name].alias(name) for name in COUNTS),
            base_failed.alias("base_failed"),
            (~base_failed & (quality >= min_probability)).alias("kept"),
            quality.alias("quality"),
        )


def fit_label_model(
    df: DataFrame, signals: Column, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from all rows, aggregated into counts per vote pattern."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    votes = [
        rule.vote(col("signals")).alias(f"vote_{i}") for i, rule in enumerate(rules)
    ]
    pattern_counts = df.select(signals.alias("signals")).groupBy(*votes).count()
    table = np.array(sorted(pattern_counts.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    good_share, sensitivity, specificity = _expectation_maximisation(
        table[:, :-1], table[:, -1]
    )
    return LabelModel(
        tuple(rules),
        good_share,
        tuple(sensitivity.tolist()),
        tuple(specificity.tolist()),
    )


def with_rule_predictions(
    signals_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> DataFrame:
    """Fit a label model on a materialized ``signals`` column and replace it with the predictions.

    Each row is scored on its own full text, and duplicate rows each count in the fit. Null or empty
    text has no words and fails the base check. Other columns are preserved, including nulls, unless
    a prediction field has the same name. Empty input produces empty output.
    """
    signals = col("signals")
    model = fit_label_model(signals_df, signals, rules)
    return with_struct_fields(signals_df, model.verdict(signals)).drop("signals")


def filter_passing_docs(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> DataFrame:
    """Return the rows that ``with_rule_predictions`` would mark as ``kept``, unchanged.

    Signals are computed twice, to fit and to filter, to avoid shuffling or materializing the text.
    """
    model = fit_label_model(docs, text_signals(), rules)
    signals_df = docs.select(struct("*").alias("row"), text_signals().alias("signals"))
    return signals_df.where(model.verdict(col("signals"))["kept"]).select("row.*")


def _expectation_maximisation(
    votes: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-7,
    max_iter: int = 10_000,
) -> tuple[float, np.ndarray, np.ndarray]:
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)
    has_vote = good_votes + bad_votes

    def smooth_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    # Initialize the posterior so that each negative vote halves the probability of being good.
    posterior = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(max_iter):
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        good_share = float(
            smooth_rate(good_counts.sum(), counts.sum(), _PRIOR_GOOD_SHARE)
        )
        sensitivity = smooth_rate(
            good_counts @ good_votes, good_counts @ has_vote, _PRIOR_ON_GOOD
        )
        specificity = smooth_rate(
            bad_counts @ bad_votes, bad_counts @ has_vote, _PRIOR_ON_BAD
        )
        # Treat a worse-than-chance rule as uninformative: use the same vote rate for both classes.
        below_chance = sensitivity + specificity < 1
        pooled_rate = smooth_rate(counts @ good_votes, counts @ has_vote, 0.5)
        sensitivity, specificity = np.where(
            below_chance, [pooled_rate, 1 - pooled_rate], [sensitivity, specificity]
        )

        good_weights, bad_weights = _vote_log_odds(sensitivity, specificity)
        log_odds = (
            _logit(good_share) + good_votes @ good_weights + bad_votes @ bad_weights
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
            break
    return good_share, sensitivity, specificity


def _vote_log_odds(
    sensitivity: np.ndarray, specificity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contribution of each rule's GOOD and BAD votes to the log-odds of being good."""
    return np.log(sensitivity / (1 - specificity)), np.log(
        (1 - sensitivity) / specificity
    )


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
