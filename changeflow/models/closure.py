"""Predict the probability of account closure from the balance and transaction count in the full load."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import in_load_file, is_delete
from changeflow.functions.money import is_finite
from changeflow.operators.joins import lookup_join
from changeflow.session import create_small_df

FEATURES = ("log_balance", "log_txns")
# L2 regularisation strength: the objective is the mean log loss plus this times the sum of squared weights.
L2_PENALTY = 0.0005


def build_closure_examples(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build one training example per account in the full load: `id`, the features and the `was_closed` label."""
    load_seq = F.when(in_load_file(), F.col("seq"))
    loaded_accounts = (
        accounts.filter(F.col("id").isNotNull() & (in_load_file() | is_delete()))
        .groupBy("id")
        .agg(
            F.max_by(F.struct("account_number", "balance"), load_seq).alias("loaded"),
            F.max(is_delete()).alias("was_closed"),
        )
        .filter("loaded IS NOT NULL")
        .select("id", "loaded.*", "was_closed")
    )
    txn_counts = (
        transactions.filter(in_load_file())
        .groupBy("account_number")
        .agg(F.count_distinct("id").alias("txns"))
    )
    balance = F.col("balance")
    return lookup_join(
        loaded_accounts,
        txn_counts,
        ["account_number"],
        like=accounts.filter(in_load_file()),
    ).select(
        "id",
        F.when(is_finite(balance) & (balance > 0), F.log1p(balance))
        .otherwise(0.0)
        .alias("log_balance"),
        F.log1p(F.zeroifnull("txns")).alias("log_txns"),
        "was_closed",
    )


def fit_closure_model(examples: DataFrame) -> DataFrame:
    """Fit an L2-regularised logistic regression on the unscaled features and return the `weight` of each `term`.

    If the examples contain only one class, the intercept is infinite, so that class is predicted for every account.
    """
    any_closed, all_closed = examples.agg(
        F.max("was_closed"), F.min("was_closed")
    ).first()
    if any_closed == all_closed:
        weights = [float("inf" if any_closed else "-inf"), *(0.0 for _ in FEATURES)]
    else:
        training_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples.withColumn("label", F.col("was_closed").cast("double")))
        # MLlib halves its regularisation parameter.
        model = LogisticRegression(
            regParam=2 * L2_PENALTY, standardization=False, tol=1e-9, maxIter=200
        ).fit(training_df)
        weights = [model.intercept, *map(float, model.coefficients)]
    terms = zip(("intercept", *FEATURES), weights, strict=True)
    return create_small_df(examples.sparkSession, terms, "term string, weight double")


def score_closure(accounts: DataFrame, model: DataFrame) -> DataFrame:
    """Add the predicted closure `probability` to `accounts`, which must contain the feature columns."""
    weights = dict(model.collect())
    margin = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights["intercept"])
    )
    return accounts.withColumn("probability", 1 / (1 + F.exp(-margin)))
