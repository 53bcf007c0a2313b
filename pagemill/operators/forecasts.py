"""Models for load planning that predict download durations, failures and page counts."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagemill.functions.units import elapsed_ms, utc_hour_of_day
from pagemill.operators.skew import skew_join
from pagemill.operators.transfers import attempts, is_accepted
from pagemill.scratch import materialize, materialize_and_measure, new_temp_path

# MLlib requires an iteration limit, but only the convergence tolerance should stop the fit.
_UNLIMITED = 2**31 - 1
TOLERANCE = 1e-4
# Strength of the failure model's ridge penalty, in attempts, so its effect shrinks as the log grows.
PRIOR_ATTEMPTS = 5.0

_CATEGORICAL_FEATURES = ["mirror", "worker", "attempt", "hour"]


def _prepare_attempts(
    transfer_log: DataFrame, train_before: Column, *columns: str
) -> DataFrame:
    enriched_log = transfer_log.withColumns(
        {
            "hour": utc_hour_of_day("started_at"),
            "held_out": F.col("started_at") >= train_before,
        }
    )
    return attempts(enriched_log, *_CATEGORICAL_FEATURES, "held_out", *columns)


def _compress_to_weighted_points(downloads: DataFrame) -> DataFrame:
    """Replace each group of downloads with the same categorical features by two weighted points.

    The points preserve the group's means, size variance and covariance, so least squares gives
    exactly the same fit as on the original rows.
    """
    moments = downloads.groupBy(*_CATEGORICAL_FEATURES).agg(
        F.expr("count(*) / 2 AS weight"),
        F.expr("avg(log_bytes) AS x"),
        F.expr("avg(label) AS y"),
        F.expr("stddev_pop(log_bytes) AS dx"),
        F.expr(
            "coalesce(try_divide(covar_pop(log_bytes, label), stddev_pop(log_bytes)), 0) AS dy"
        ),
    )
    points = "stack(2, x - dx, y - dy, x + dx, y + dy) AS (log_bytes, label)"
    return materialize(
        moments.selectExpr(*_CATEGORICAL_FEATURES, "weight", points), "cases"
    )


def _fit_feature_pipeline(train_df: DataFrame, *numeric_cols: str) -> PipelineModel:
    """Fit a pipeline that one-hot encodes the categories in ``train_df`` and ignores unseen ones."""
    token_exprs = ", ".join(f"'{name}=' || {name}" for name in _CATEGORICAL_FEATURES)
    max_vocab_size = len(_CATEGORICAL_FEATURES) * train_df.count()
    stages = [
        SQLTransformer(
            statement=f"SELECT *, array_compact(array({token_exprs})) AS names FROM __THIS__"
        ),
        CountVectorizer(
            inputCol="names", outputCol="indicators", vocabSize=max_vocab_size
        ),
        VectorAssembler(inputCols=["indicators", *numeric_cols], outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_durations(transfer_log: DataFrame, train_before: Column) -> DataFrame:
    """Train on attempts before ``train_before`` and predict download durations for later ones.

    Size, mirror, worker and hour affect the duration multiplicatively, so the model is log-linear.
    It is trained on a summary per feature combination, so iteration cost does not grow with the log.
    """
    with_duration = transfer_log.withColumn(
        "actual_ms", elapsed_ms("started_at", "finished_at")
    )
    valid_df = with_duration.filter(is_accepted()).filter(
        "n_bytes > 0 AND actual_ms > 0"
    )
    downloads, train_stats = materialize_and_measure(
        _prepare_attempts(valid_df, train_before, "actual_ms", "n_bytes"),
        "downloads",
        rows=F.expr("count_if(NOT held_out)"),
    )
    downloads = downloads.selectExpr(
        "*", "ln(actual_ms) AS label", "ln(n_bytes) AS log_bytes"
    )
    holdout_df = downloads.filter("held_out")
    if not train_stats["rows"]:
        return holdout_df.selectExpr(
            "transfer_id", "actual_ms", "double(NULL) AS predicted_ms"
        )

    regression = LinearRegression(
        weightCol="weight",
        solver="l-bfgs",
        regParam=1e-4,
        maxIter=_UNLIMITED,
        tol=TOLERANCE,
    )
    train_df = _compress_to_weighted_points(downloads.filter("NOT held_out"))
    feature_pipeline = _fit_feature_pipeline(train_df, "log_bytes")
    model = regression.fit(feature_pipeline.transform(train_df))
    # Durations are whole milliseconds stored in 64 bits, so clamp predictions to that range.
    predicted_ms = (
        f"exp(least(greatest(prediction, 0), {63 * math.log(2)})) AS predicted_ms"
    )
    scored = model.transform(feature_pipeline.transform(holdout_df))
    return scored.selectExpr("transfer_id", "actual_ms", predicted_ms)


def predict_failures(transfer_log: DataFrame, train_before: Column) -> DataFrame:
    """Train on attempts before ``train_before`` and predict the failure probability of all attempts.

    Attempts with the same features are aggregated into weighted rows for training and scored once,
    so the cost of the logistic regression does not grow with the log.
    """
    attempts_df, train_stats = materialize_and_measure(
        _prepare_attempts(transfer_log, train_before).selectExpr(
            "*", "NOT accepted AS failed"
        ),
        "attempts",
        rows=F.expr("count_if(NOT held_out)"),
        failure_rate=F.expr("avg(if(held_out, NULL, int(failed)))"),
    )
    passthrough_cols = ["transfer_id", "held_out", "failed"]
    if train_stats["failure_rate"] in (None, 0, 1):
        return attempts_df.select(
            *passthrough_cols,
            F.lit(train_stats["failure_rate"]).cast("double").alias("p_fail"),
        )

    train_df = attempts_df.filter("NOT held_out").groupBy(
        *_CATEGORICAL_FEATURES, F.expr("double(failed) AS label")
    )
    train_df = materialize(train_df.count(), "cases")
    feature_pipeline = _fit_feature_pipeline(train_df)
    regression = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_ATTEMPTS / train_stats["rows"],
        standardization=False,
        maxIter=_UNLIMITED,
        tol=TOLERANCE,
    )
    # Save and reload: a freshly fitted model references the session, which cannot be sent to tasks.
    model_path = new_temp_path(transfer_log.sparkSession, "failure-model")
    regression.fit(feature_pipeline.transform(train_df)).save(model_path)
    model = LogisticRegressionModel.load(model_path)
    p_fail = vector_to_array(F.col("probability"))[1]
    # A struct makes the join key null-safe, so rows with a null worker still match.
    join_key = F.struct(*_CATEGORICAL_FEATURES).alias("circumstances")
    scored = model.transform(
        feature_pipeline.transform(
            attempts_df.select(*_CATEGORICAL_FEATURES).distinct()
        )
    )
    probabilities = materialize(
        scored.select(join_key, p_fail.alias("p_fail")), "chances"
    )
    return skew_join(
        attempts_df.select(*passthrough_cols, join_key),
        probabilities,
        ["circumstances"],
    ).select(*passthrough_cols, "p_fail")


def predict_page_counts(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Regress ``n_records`` on ``n_bytes`` in ``archives`` to predict ``manifest`` page counts."""
    regression_stats = archives.selectExpr(
        "if(min(n_bytes) = max(n_bytes), 0, regr_slope(n_records, n_bytes)) AS slope",
        "avg(n_bytes) AS mean_bytes",
        "avg(n_records) AS mean_pages",
    )
    coefficients = regression_stats.selectExpr(
        "slope", "mean_pages - slope * mean_bytes AS intercept"
    ).first()
    prediction = "intercept + slope * size_bytes"
    return manifest.select(
        "archive",
        "size_bytes",
        F.lit(coefficients.slope).cast("double").alias("slope"),
        F.lit(coefficients.intercept).cast("double").alias("intercept"),
    ).selectExpr("*", f"if({prediction} < 0, 0, {prediction}) AS predicted_pages")
