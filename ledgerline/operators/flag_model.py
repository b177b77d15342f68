"""A flag-propensity model trained and applied with DataFrame aggregations and joins.

The model is additive in log-odds, in the manner of naive Bayes: every feature value gets
a weight, the smoothed log-odds of a flag among training rows with that value minus the
overall log-odds. A row's score is the overall log-odds plus the weights of its values,
passed through the logistic function. Training is one grouping per feature; scoring is
one join per feature. A feature's weight table is broadcast only when its size in bytes is
below a limit, otherwise the join shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Prior strength: a value seen in n training rows is shrunk toward the overall rate as
# if it had this many extra rows at that rate.
SMOOTHING = 50.0
# Largest weight table that is broadcast to every task, in bytes: Spark's default broadcast threshold.
BROADCAST_BYTES = 10 * 1024 * 1024
# What a row takes beside its value's text: the weight, the text's length and place, the null bits.
ROW_BYTES = 32
NULL_VALUE = "<null>"


def default_features() -> dict[str, Column]:
    """Feature values as text: amount magnitude (half and whole powers of two), codes,
    merchant, region, UTC hour and weekday, and the type paired with the amount magnitude."""
    log_usd = F.log2(F.greatest(F.col("amount_usd"), F.lit(0.01)))
    return {
        "amount_band": F.floor(log_usd * 2).cast("string"),
        "currency": F.col("currency"),
        "transaction_type": F.col("transaction_type"),
        "merchant": F.col("merchant"),
        "region": F.col("region"),
        "hour": F.col("processing_hour").cast("string"),
        "weekday": F.dayofweek("processing_date").cast("string"),
        "type_amount": F.concat_ws("|", F.col("transaction_type"), F.floor(log_usd).cast("string")),
    }


def _with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return df.withColumns({f"f_{k}": F.coalesce(v.cast("string"), F.lit(NULL_VALUE)) for k, v in features.items()})


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def train(labelled: DataFrame, label: str = "is_flagged", features: Mapping[str, Column] | None = None) -> dict:
    """Fit the weights in one pass: every row is unfolded into (feature, value) pairs and
    one grouping counts rows and flags per pair.

    The per-value counts are checkpointed (they are small: one row per distinct value) so
    the overall rate and the weights do not re-read the training rows.
    """
    features = dict(features or default_features())
    rows = _with_features(labelled, features).select(F.col(label).cast("double").alias("_y"), *[f"f_{k}" for k in features])
    pairs = F.array(*[F.struct(F.lit(k).alias("feature"), F.col(f"f_{k}").alias("value")) for k in features])
    stats = (
        rows.select("_y", F.inline(pairs))
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("k"))
        .checkpoint()
    )
    first = next(iter(features))
    totals = stats.filter(F.col("feature") == F.lit(first)).agg(F.sum("n"), F.sum("k")).first()
    n_all, k_all = (totals[0] or 0), (totals[1] or 0.0)
    prior = (k_all + 1.0) / (n_all + 2.0)
    smoothed = (F.col("k") + F.lit(SMOOTHING * prior)) / (F.col("n") + F.lit(SMOOTHING))
    prior_logit = math.log(prior / (1.0 - prior))
    weights = stats.select("feature", "value", (_logit(smoothed) - F.lit(prior_logit)).alias("w"))
    size = F.sum(F.octet_length("value") + ROW_BYTES)
    sizes = {r["feature"]: r["size"] for r in stats.groupBy("feature").agg(size.alias("size")).collect()}
    return {"features": features, "weights": weights, "prior_logit": prior_logit, "sizes": sizes}


def score(rows: DataFrame, model: dict, out_col: str = "flag_probability") -> DataFrame:
    """Add the flag probability in [0, 1]; values unseen in training add nothing.

    One left join per feature; a feature's weights are broadcast when they take
    at most ``BROADCAST_BYTES``, otherwise the join shuffles on the value.
    """
    features = model["features"]
    scored = _with_features(rows, features)
    for name in features:
        side = (
            model["weights"]
            .filter(F.col("feature") == F.lit(name))
            .select(F.col("value").alias(f"v_{name}"), F.col("w").alias(f"w_{name}"))
        )
        if model["sizes"].get(name, 0) <= BROADCAST_BYTES:
            side = F.broadcast(side)
        scored = scored.join(side, scored[f"f_{name}"] == side[f"v_{name}"], "left").drop(f"v_{name}")
    total = F.lit(model["prior_logit"])
    for name in features:
        total = total + F.coalesce(F.col(f"w_{name}"), F.lit(0.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
    drop = [f"f_{n}" for n in features] + [f"w_{n}" for n in features]
    return scored.withColumn(out_col, prob).drop(*drop)


def roc_auc(df: DataFrame, score_col: str, label_col: str, grid: float = 1e-4) -> DataFrame:
    """Area under the ROC curve from per-score counts; ties count half.

    Scores are first snapped to a grid of width ``grid``, so at most 1/grid + 1 rows reach
    the final ordered window, however many rows were scored.
    """
    snapped = F.round(F.col(score_col) / F.lit(grid)).cast("long").alias("_s")
    per_score = df.select(snapped, label_col).groupBy("_s").agg(
        F.count_if(F.col(label_col)).alias("pos"), F.count_if(~F.col(label_col)).alias("neg")
    )
    below = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("wins"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    return totals.select((F.col("wins") / (F.col("p") * F.col("n"))).alias("auc"))
