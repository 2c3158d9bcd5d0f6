"""Predict the probability that a price target is bullish from its analyst, firm and company."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerfold.functions.periods import utc_midnight
from tickerfold.session import checkpoint
from tickerfold.tables import get_arrival_order_columns

_FEATURE_COLUMNS = ("analyst_name", "analyst_company", "symbol")
# Inverse variance of the prior on each weight. Larger values shrink weights with few observations more strongly.
_PRIOR_PRECISION = 2.0


def predict(
    price_targets: DataFrame, cutoff: date, max_iter: int = 20, n_features: int = 2**18
) -> DataFrame:
    """Train on price targets published before ``cutoff`` and predict a ``probability`` for each later one.

    The model is a logistic regression with one weight per analyst, firm and company. Feature hashing bounds the model
    size and avoids a join, so skewed companies add no cost. Values with colliding hashes share a weight, so set
    ``n_features`` to several times the number of distinct values. Each weight takes eight bytes.
    """
    order_cols = get_arrival_order_columns(price_targets.columns)
    labelled_df = checkpoint(
        price_targets.dropna(
            subset=["published_date", "price_target", "price_when_posted"]
        )
        .selectExpr(
            *order_cols,
            *_FEATURE_COLUMNS,
            "bullish",
            f"published_date < {utc_midnight(cutoff)} AS past",
        )
        .fillna("", list(_FEATURE_COLUMNS))
    )
    train_df = labelled_df.filter("past")
    inference_df = labelled_df.filter("NOT past")
    n_train = train_df.count()
    if not n_train:
        return inference_df.selectExpr(
            *order_cols, "symbol", "bullish", "0.5D AS probability"
        )

    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features", numFeatures=n_features
    )
    regression = LogisticRegression(
        labelCol="bullish",
        family="binomial",
        regParam=_PRIOR_PRECISION / n_train,
        standardization=False,
        maxIter=max_iter,
    )
    scored = regression.fit(hasher.transform(train_df)).transform(
        hasher.transform(inference_df)
    )
    return scored.select(
        *order_cols,
        "symbol",
        "bullish",
        vector_to_array(col("probability"))[1].alias("probability"),
    )
