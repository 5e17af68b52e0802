"""Case-mix adjustment for comparing dealers and markets that handle different kinds of tickets."""

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import lifecycle
from ticketlake.functions.clock import hours_between
from ticketlake.functions.numbers import count_where
from ticketlake.models.scorecard import term
from ticketlake.operators.grouping import global_aggregate
from ticketlake.session import materialise
from ticketlake.sources.literal import create_literal_df

_SPEED_FACTORS = ("dealer_id", "severity", "category")
_RAKED_FIELDS = ("severity", "category", "channel")
_NO_LIMIT = 2**31 - 1


def dealer_adjusted_speed(tickets: DataFrame) -> DataFrame:
    """Return each dealer's resolution time as a ratio to the geometric mean; above 1 is slower.

    The adjusted factor is the dealer's effect in a ridge regression of log hours on dealer,
    severity and category. The regression runs on one weighted row per combination.
    """
    has_duration = F.col("resolved_at") > F.col("created_at")
    log_hours = F.log(hours_between("created_at", "resolved_at"))
    aggregated = materialise(
        tickets.where(lifecycle.all_not_null(*_SPEED_FACTORS) & has_duration)
        .groupBy(*_SPEED_FACTORS)
        .agg(F.count("*").alias("rows"), F.sum(log_hours).alias("log_hours"))
    )
    mean_log_hours = F.sum("log_hours") / F.sum("rows")
    mean = aggregated.agg(mean_log_hours).first()[0]
    if mean is None:
        schema = (
            "dealer_id string, resolved long, raw_factor double, adjusted_factor double"
        )
        return create_literal_df(tickets.sparkSession, [], schema)

    model = _fit_effects(
        aggregated.withColumn("label", F.col("log_hours") / F.col("rows") - mean)
    )
    dealers = model.transform(
        aggregated.groupBy("dealer_id")
        .agg(
            F.sum("rows").alias("resolved"),
            F.exp(mean_log_hours - mean).alias("raw_factor"),
        )
        .withColumn("terms", F.array(term("dealer_id", F.col("dealer_id"))))
    )
    effect = F.col("prediction")
    mean_effect = global_aggregate(
        dealers, F.sum(effect * F.col("resolved")) / F.sum("resolved")
    )
    return dealers.select(
        "dealer_id",
        "resolved",
        "raw_factor",
        F.exp(effect - mean_effect).alias("adjusted_factor"),
    )


def mix_adjusted_breach_rate(
    tickets: DataFrame, field_values: DataFrame, num_iterations: int = 20
) -> DataFrame:
    """Return each market's breach rate, raked to the target severity, category and channel mix.

    Raking (iterative proportional fitting) runs on counts per combination of target values, so
    the number of combinations bounds each market's group size, regardless of ticket volume.
    """
    aggregated = (
        tickets.where(F.col("sla_breached").isNotNull())
        .groupBy("market", *_RAKED_FIELDS)
        .agg(
            F.count("*").alias("tickets"), count_where("sla_breached").alias("breached")
        )
    )
    targets = field_values.where(F.col("expected_share") > 0)
    for name in _RAKED_FIELDS:
        shares = targets.where(F.col("field_name") == name).select(
            "field_value", "expected_share"
        )
        aggregated = aggregated.join(shares.toDF(name, f"{name}_share"), name)

    def rake(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = pdf["tickets"].to_numpy()
        breaches = pdf["breached"].to_numpy()
        margins = [
            (
                np.unique(pdf[name], return_inverse=True)[1],
                pdf[f"{name}_share"].to_numpy(),
            )
            for name in _RAKED_FIELDS
        ]
        weights = counts.astype(float)
        for _ in range(num_iterations):
            for codes, target_shares in margins:
                weights *= (
                    target_shares / np.bincount(codes, weights / weights.sum())[codes]
                )
        return pd.DataFrame(
            {
                "market": [pdf["market"].iloc[0]],
                "tickets": counts.sum(),
                "raw_rate": breaches.sum() / counts.sum(),
                "adjusted_rate": np.average(breaches / counts, weights=weights),
            }
        )

    schema = "market string, tickets long, raw_rate double, adjusted_rate double"
    return aggregated.groupBy("market").applyInPandas(rake, schema)


def _fit_effects(aggregated: DataFrame) -> PipelineModel:
    """Fit a ridge regression that predicts the sum of the effects of a row's ``terms``.

    Free text can produce arbitrarily many categories that occur in only one group. Their effects
    can be eliminated analytically by giving such a group of n rows the weight n / (n + 1). These
    categories are therefore left out of the features, and the other effects remain exact.

    The L2 penalty is applied as one zero-label pseudo-observation per effect, so it behaves the
    same under both of Spark's solvers.
    """
    row_count = F.col("rows")
    is_repeated = F.count("*").over(Window.partitionBy("category")) > 1
    dealer, severity, category = (term(name, F.col(name)) for name in _SPEED_FACTORS)
    train_df = materialise(
        aggregated.select(
            F.array_compact(
                F.array(dealer, severity, F.when(is_repeated, category))
            ).alias("terms"),
            F.when(is_repeated, row_count)
            .otherwise(row_count / (row_count + 1))
            .alias("weight"),
            "label",
        )
    )
    terms = train_df.select(F.explode("terms").alias("term")).distinct()
    penalties = terms.select(F.array("term"), F.lit(1.0), F.lit(0.0))
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_NO_LIMIT
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, tol=1e-15, maxIter=2_000
    )
    return Pipeline(stages=[encoder, regression]).fit(train_df.union(penalties))
