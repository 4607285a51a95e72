"""Training and inference helpers for MLlib linear models.

An *example* is a row with feature columns and a ``label``. The label is null in the rows to be
scored, which prevents their outcomes from leaking into the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from forgeboard.operators.joins import join_spread
from forgeboard.runtime.scratch import stash

# Light regularization keeps the fit well defined under collinearity or perfect separation.
_REG_PARAM = 1e-3


def with_target_encoding(
    examples: DataFrame,
    group_col: str,
    output_col: str,
    mean_label: float,
    caution: float,
) -> DataFrame:
    """Add ``output_col``, a smoothed target encoding of ``group_col`` relative to ``mean_label``.

    ``caution`` is the smoothing pseudo-count that shrinks small groups towards 0. Unseen groups
    get 0. Labelled rows use leave-one-out encoding to prevent target leakage.
    """
    residual = f"(label - {float(mean_label)}D)"
    group_stats = examples.groupBy(group_col).agg(
        expr(f"sum({residual}) AS group_sum"), expr("count(label) AS group_size")
    )
    encoded = f"(group_sum - zeroifnull({residual})) / (group_size - nvl2(label, 1, 0) + {caution})"
    joined = join_spread(examples, group_stats, [group_col], "left")
    return joined.selectExpr(
        *examples.columns, f"zeroifnull({encoded}) AS {output_col}"
    )


def classify(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a logistic regression and return unlabelled rows with P(label = 1) as ``estimate``."""
    train_df, predict_df, fallback = _split_train_predict(
        examples, features, default=0.5
    )
    if fallback is not None:
        return predict_df.withColumn("estimate", lit(fallback))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5, family="binomial").fit(
        train_df
    )
    return model.transform(predict_df).withColumn(
        "estimate", vector_to_array("probability")[1]
    )


def regress(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a linear regression and return unlabelled rows with the prediction as ``estimate``."""
    train_df, predict_df, fallback = _split_train_predict(
        examples, features, default=0.0
    )
    if fallback is not None:
        return predict_df.withColumn("estimate", lit(fallback))
    regression = LinearRegression(
        regParam=_REG_PARAM, solver="normal", predictionCol="estimate"
    )
    return regression.fit(train_df).transform(predict_df)


def _split_train_predict(
    examples: DataFrame, features: Sequence[str], default: float
) -> tuple[DataFrame, DataFrame, float | None]:
    """Assemble feature vectors and return (labelled rows, unlabelled rows, fallback prediction).

    ``features`` are SQL expressions. The fallback is ``default`` if there are no labels, the label
    itself if it is constant, and None otherwise.
    """
    feature_array = expr(
        f"array({', '.join(f'double({feature})' for feature in features)})"
    )
    examples = stash(examples).withColumn("features", array_to_vector(feature_array))
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    fallback = (
        None
        if min_label != max_label
        else default if min_label is None else float(min_label)
    )
    return (
        examples.where("label IS NOT NULL"),
        examples.where("label IS NULL"),
        fallback,
    )
