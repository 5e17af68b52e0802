"""Additive models over categorical features: one weight per value, summed into a score.

Each model is a plain table, so it can be stored and read like any other, applied entirely within
Spark's generated code, and explained by its largest weights.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.models.newton import solve
from ticketlake.operators.grouping import with_row_numbers
from ticketlake.schema import DOUBLE, TEXT, columns
from ticketlake.session import materialise
from ticketlake.sources.literal import create_literal_df
from ticketlake.sources.store import Store, Table

# Each weight is regularised toward zero as if this many observations had shown no effect.
_PRIOR_ROWS = 40.0
_INTERCEPT = "intercept"
_WEIGHTS_SCHEMA = columns(term=TEXT, weight=DOUBLE)


@dataclass(frozen=True)
class Scorecard:
    """An intercept and a table with the ``weight`` of each ``term``, such as ``severity=P1``.

    Weights are relative to the average training row, so an unseen value is scored as average.
    """

    intercept: float
    weights: DataFrame

    def save(self, store: Store, name: str) -> None:
        """Save the model as a table of terms and weights, atomically replacing any existing one."""
        intercept = create_literal_df(
            store.spark, [(_INTERCEPT, self.intercept)], _WEIGHTS_SCHEMA
        )
        with store.change() as transaction:
            transaction.replace(
                Table(name, _WEIGHTS_SCHEMA), self.weights.unionByName(intercept)
            )

    @classmethod
    def load(cls, store: Store, name: str) -> "Scorecard":
        """Load a saved model."""
        stored = store.read(Table(name, _WEIGHTS_SCHEMA))
        is_intercept = F.col("term") == _INTERCEPT
        if not (intercept := stored.filter(is_intercept).first()):
            raise FileNotFoundError(f"no model {name!r} in {store.folder.location}")
        return cls(intercept.weight, stored.filter(~is_intercept))

    def apply(self, df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        """Add a ``score`` column and a ``parts`` array with each feature's value and weight."""
        scored, contributions = df, []
        for name, value in features.items():
            lookup = self.weights.toDF(f"_term_{name}", f"_weight_{name}")
            scored = scored.join(
                lookup, term(name, value) == F.col(f"_term_{name}"), "left"
            )
            weight = F.coalesce(f"_weight_{name}", F.lit(0.0))
            contributions.append((weight, F.lit(name), value.cast("string")))
        score = sum((weight for weight, _, _ in contributions), F.lit(self.intercept))
        structs = [
            F.struct(
                weight.alias("weight"), name.alias("attribute"), value.alias("value")
            )
            for weight, name, value in contributions
        ]
        return scored.select(
            *df.columns, score.alias("score"), F.array(*structs).alias("parts")
        )


def term(name: str, value: Column) -> Column:
    """Format a term as ``name=value``, or just ``name`` if the value is null."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def fit(
    df: DataFrame, features: Mapping[str, Column], label: Column, logistic: bool
) -> Scorecard:
    """Fit a logistic regression of ``label`` if ``logistic`` is set, otherwise a linear one.

    Rows are weighted equally and every feature value gets a weight; the prior shrinks the weights
    of rare values. Rows with identical features are aggregated before running the solver.
    """
    feature_cols = [value.alias(name) for name, value in features.items()]
    terms = F.array(*(term(name, F.col(name)) for name in features))
    aggregated = materialise(
        df.select(*feature_cols, label.cast("double").alias("label"))
        .filter(F.col("label").isNotNull())
        .groupBy(*features)
        .agg(F.count("*").cast("double").alias("rows"), F.avg("label").alias("label"))
        .select(terms.alias("terms"), "rows", "label")
    )
    sums = aggregated.agg(F.sum("rows"), F.sum(F.col("rows") * F.col("label"))).first()
    total, label_sum = (value or 0 for value in sums)
    if logistic:
        bias = math.log((label_sum + 0.5) / (total - label_sum + 0.5))
    else:
        bias = label_sum / max(total, 1)
    if not total:
        return Scorecard(bias, create_literal_df(df.sparkSession, [], _WEIGHTS_SCHEMA))

    by_term = aggregated.select(F.explode("terms").alias("term"), "rows").groupBy(
        "term"
    )
    vocabulary = materialise(
        with_row_numbers(by_term.agg((F.sum("rows") / total).alias("share")))
    )
    train_df = materialise(_index_terms(aggregated, vocabulary, len(features)))
    weights = solve(train_df, vocabulary.count(), bias, logistic, _PRIOR_ROWS)
    fitted = pa.table({"number": np.arange(len(weights)), "weight": weights})
    return _centre_weights(
        bias, vocabulary.join(df.sparkSession.createDataFrame(fitted), "number")
    )


def _index_terms(df: DataFrame, vocabulary: DataFrame, num_features: int) -> DataFrame:
    index_cols = [f"number_{i}" for i in range(num_features)]
    for i, name in enumerate(index_cols):
        lookup = vocabulary.select("term", F.col("number").alias(name))
        df = df.withColumn("term", F.col("terms")[i]).join(lookup, "term")
    return df.select(
        F.sort_array(F.array(*index_cols)).alias("numbers"), "rows", "label"
    )


def _centre_weights(intercept: float, weights: DataFrame) -> Scorecard:
    """Centre each feature's weights by moving their weighted mean into the intercept."""
    feature = F.substring_index("term", "=", 1)
    means = dict(
        weights.groupBy(feature).agg(F.sum(F.col("weight") * F.col("share"))).collect()
    )
    mean = F.map_from_arrays(F.lit(list(means)), F.lit(list(means.values())))[feature]
    centred = weights.select("term", (F.col("weight") - mean).alias("weight"))
    return Scorecard(intercept + sum(means.values()), materialise(centred))
