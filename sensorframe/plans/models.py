"""Jobs that train, evaluate, persist and apply the survey outcome models.

Training is the expensive step (one forest per outcome plus one per fold),
so a fitted bundle is kept for the life of the Spark application, keyed by
the survey file it came from, and shared by the jobs that need it. Jobs that
only predict fit the forests they ask and leave out the folds.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.operators import models, regression
from sensorframe.plans import survey as survey_jobs
from sensorframe.session import work_path
from sensorframe.sources.export import written
from sensorframe.sources.tables import read_table

_TRAINED: dict[tuple, tuple] = {}
_FITTED: dict[tuple, models.OutcomeModels] = {}


def _survey_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Number, size and latest change of the survey's files, as Spark's own reader lists them."""
    files = read_table(spark, data_dir, "sleep_survey").select("_metadata.*").select(
        "file_path", "file_size", "file_modification_time").distinct()
    stamp = files.agg(F.count(F.lit(1)), F.sum("file_size"), F.max("file_modification_time").cast("string")).first()
    return spark.sparkContext.applicationId, data_dir, *stamp


def survey_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed survey with the derived model inputs."""
    return survey_jobs.model_inputs(survey_jobs.survey_table(spark, data_dir))


def trained(spark: SparkSession, data_dir: str):
    """(models, training summary, out-of-fold predictions) for the folder's survey, fitted once."""
    key = _survey_signature(spark, data_dir)
    if key not in _TRAINED:
        known = _FITTED[key].models if key in _FITTED else None
        _TRAINED[key] = models.train_outcome_models(survey_model_table(spark, data_dir), fitted=known)
    return _TRAINED[key]


def outcome_forests(spark: SparkSession, data_dir: str, targets=presets.TARGETS) -> models.OutcomeModels:
    """The forests of ``targets`` that :func:`trained` has, each fitted once, but no residual spreads."""
    key = _survey_signature(spark, data_dir)
    bundle = _TRAINED[key][0] if key in _TRAINED else _FITTED.get(key)
    known = bundle.models if bundle else {}
    if missing := [t for t in targets if t not in known]:
        bundle = models.fit_outcome_models(survey_model_table(spark, data_dir), missing)
        bundle.models |= known
        _FITTED[key] = bundle
    return dataclasses.replace(bundle, models={t: bundle.models[t] for t in targets}, residual_std={})


def outcome_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one forest per outcome: rows kept, inputs, cross-validated RMSE and R², residual spread.

    The saved models are loaded again and must predict the same as the fitted ones.
    """
    bundle, summary, _ = trained(spark, data_dir)
    back = model_roundtrip(spark, bundle, survey_model_table(spark, data_dir), work_path(spark, "outcome_models"))
    if back.where("max_abs_diff = 0").count() < len(bundle.models):
        raise ValueError("the saved outcome models do not predict what the fitted ones do")
    return summary


def baseline_compare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated forest against a leave-fold-out mean predictor per outcome."""
    return models.baseline_compare(trained(spark, data_dir)[2])


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 inputs by impurity importance in each outcome forest."""
    return models.feature_importance(outcome_forests(spark, data_dir))


def model_roundtrip(spark: SparkSession, bundle: models.OutcomeModels, rows: DataFrame, folder: str,
                    key: str = "id") -> DataFrame:
    """Save, reload and re-score; report what was read back and the largest prediction change.

    Both model sets score the same rows in one pass: inputs are filled with the
    saved medians for the original models and with the medians read back for
    the loaded ones, so the comparison needs no join.
    """
    models.save_models(bundle, folder)
    loaded = models.load_models(folder)
    raw = rows.select(key, *[F.col(c).cast("double").alias(f"_raw_{c}") for c in bundle.inputs])

    def score(df: DataFrame, b: models.OutcomeModels, prefix: str) -> DataFrame:
        df = df.withColumns({c: F.coalesce(F.col(f"_raw_{c}"), F.lit(b.medians.get(c)).cast("double"))
                             for c in b.inputs})
        for t, model in b.models.items():
            df = model.transform(df).drop("_features").withColumnRenamed(f"pred_{t}", f"{prefix}{t}")
        return df

    both = score(score(raw, bundle, "_before_"), loaded, "_after_")
    found = [t for t in loaded.models if t in bundle.models]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.max(F.abs(F.col(f"_before_{t}") - F.col(f"_after_{t}"))).alias(f"d_{t}") for t in found]
    diff = both.agg(*aggs).first()
    out = [(t, len(loaded.inputs), float(loaded.residual_std[t]), int(diff.n), float(diff[f"d_{t}"] or 0.0))
           for t in found]
    return spark.createDataFrame(
        out, "target string, n_features int, residual_std double, n_rows_compared bigint, max_abs_diff double")


def model_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the outcome models and confirm identical predictions on the survey."""
    bundle = trained(spark, data_dir)[0]
    rows = survey_model_table(spark, data_dir)
    return model_roundtrip(spark, bundle, rows, work_path(spark, "outcome_models"))


def model_scoring_job(spark: SparkSession, data_dir: str, noise_seed: int | None = None) -> DataFrame:
    """Sleep outcome labels for every session from its environment features."""
    from sensorframe.plans.sessions import exposure_indices, sessions_table
    inputs = exposure_indices(sessions_table(spark, data_dir))
    inputs = inputs.withColumn("age", F.col("age_numeric"))
    # Noise is as wide as the residuals, which take cross-validation.
    bundle = outcome_forests(spark, data_dir) if noise_seed is None else trained(spark, data_dir)[0]
    return models.score_labels(bundle, inputs, "session_index", noise_seed)


# What an undisturbed night looks like to the outcome models, by what is put right.
REMEDIES = {"temperature": {"temp_optimal_fraction": 1.0}, "light": {"light_event_count": 0, "light_disruption_score": 0.0},
            "sound": {"sound_above_55db_minutes": 0}, "humidity": {"humidity_out_of_range_minutes": 0}}


def remedy_gains(sessions: DataFrame, bundle: models.OutcomeModels) -> DataFrame:
    """(session_index, remedy, baseline, remedied, gain): predicted sleep efficiency as it is and with disturbances put right.

    Predictions are raw: no noise, clipping or rounding.
    """
    from sensorframe.plans.sessions import exposure_indices
    cases = {"none": {}} | REMEDIES | {"all": {c: v for remedy in REMEDIES.values() for c, v in remedy.items()}}
    changed = sorted(cases["all"])
    rows = sessions.withColumn("case", F.explode(F.array(*[
        F.struct(F.lit(name).alias("remedy"), *[(F.lit(to[c]) if c in to else F.col(c)).cast("double").alias(c) for c in changed])
        for name, to in cases.items()])))
    rows = rows.withColumns({c: F.col(f"case.{c}") for c in changed}).withColumn("session_index", F.struct("session_index", "case.remedy"))
    inputs = exposure_indices(rows).withColumn("age", F.col("age_numeric"))
    only = dataclasses.replace(bundle, models={"sleep_efficiency": bundle.models["sleep_efficiency"]})
    scores = models.raw_predictions(only, inputs, "session_index").select("session_index.*", F.col("pred_sleep_efficiency").alias("score"))
    asked = F.col("remedy") != "none"
    both = scores.groupBy("session_index").agg(F.max(F.when(~asked, F.col("score"))).alias("baseline"),
                                               F.collect_list(F.when(asked, F.struct("remedy", "score"))).alias("cases"))
    return both.select("session_index", "baseline", F.inline("cases").alias("remedy", "remedied")).select(
        "session_index", "remedy", "baseline", "remedied", (F.col("remedied") - F.col("baseline")).alias("gain"))


def bedroom_remedy_gains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bedroom disturbance costs each session most sleep."""
    from sensorframe.plans.sessions import sessions_table
    return remedy_gains(sessions_table(spark, data_dir), outcome_forests(spark, data_dir, ["sleep_efficiency"]))


LINEAR_INPUTS = ("age", "gender", "smoking", "sleep_duration", "caffeine", "alcohol", "exercise")


def linear_fit(imputed: DataFrame, y: str = "sleep_efficiency", predictors=LINEAR_INPUTS) -> dict[str, float]:
    """OLS coefficients, leaving out predictors that are NULL in every row."""
    present = imputed.agg(*[F.count(c).alias(c) for c in predictors]).first().asDict()
    used = [c for c in predictors if present[c] > 0]
    return regression.ols_fit(imputed, y, used)


def _imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_jobs.survey_median_impute_job(spark, data_dir)


def linear_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares of sleep efficiency on the imputed survey inputs, one row per term."""
    return regression.coefficients_frame(spark, linear_fit(_imputed(spark, data_dir)))


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the linear fit's sleep-efficiency predictions on the survey."""
    imputed = _imputed(spark, data_dir)
    coef = linear_fit(imputed)
    pairs = imputed.select(F.lit("sleep_efficiency").alias("target"), F.col("sleep_efficiency").alias("actual"),
                           regression.predict_linear(coef).alias("predicted"))
    return regression.regression_metrics(pairs)



def session_efficiency_model(sessions: DataFrame, seed: int = presets.FOREST_SEED, trees: int = 100, top: int = 15) -> DataFrame:
    """Fit a forest of sleep efficiency on the 29 features of four fifths of the sessions, and test it on the rest.

    ``sessions`` has one row per session. Returns one row: sizes, accuracy on
    held-out sessions and the inputs that matter most.
    """
    inputs, target, key = list(presets.FEATURE_COLUMNS), "sleep_efficiency", "session_index"
    rows = sessions.select(key, *[F.col(c).cast("double").alias(c) for c in inputs], target).fillna(0.0, inputs)
    rows = models.dealt_by_key(rows.where(F.col(target).isNotNull()), key)
    test = models.fold_of(key, 5, seed) == 0
    fitted = models.forest_pipeline(inputs, target, trees, seed).fit(rows.where(~test))
    pairs = fitted.transform(rows.where(test)).select(
        F.lit(target).alias("target"), F.col(target).alias("actual"), F.col(f"pred_{target}").alias("predicted"))
    weights = fitted.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(inputs, weights), key=lambda p: (-p[1], p[0]))[:top]
    best = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(w).alias("importance")) for name, w in ranked])
    return regression.regression_metrics(pairs).select(
        F.lit(rows.count()).cast("bigint").alias("n_sessions"), F.col("n").alias("n_test"), "rmse", "r2", "mae",
        "mean_residual", best.alias("top_inputs"))


def session_efficiency_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well bedroom features alone predict sleep efficiency, and which of them do."""
    from sensorframe.plans.sessions import sessions_table
    return session_efficiency_model(sessions_table(spark, data_dir))


def survey_holdout_residuals(survey_inputs: DataFrame, target: str = "sleep_efficiency", seed: int = presets.FOREST_SEED) -> DataFrame:
    """Actual and predicted outcome of every fourth surveyed night, from a forest trained on the other nights."""
    nights, _ = models.prepare_training(survey_inputs)
    nights = models.dealt_by_key(nights.select("id", *presets.MODEL_INPUTS, target), "id")
    test = models.fold_of("id", 4, seed) == 0
    fitted = models.forest_pipeline(presets.MODEL_INPUTS, target, seed=seed).fit(nights.where(~test))
    actual, predicted = F.col(target).cast("double"), F.col(f"pred_{target}")
    return fitted.transform(nights.where(test)).select(
        "id", actual.alias("actual"), predicted.alias("predicted"), (actual - predicted).alias("residual"))


def survey_holdout_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual of every held-out survey night; their accuracy is written as a table beside them."""
    residuals = written(survey_holdout_residuals(survey_model_table(spark, data_dir)), "survey_residuals")
    written(regression.regression_metrics(residuals.withColumn("target", F.lit("sleep_efficiency"))), "survey_accuracy")
    return residuals


def room_night_scores(nights: DataFrame, sessions: DataFrame, trees: int = 100, seed: int = presets.FOREST_SEED) -> DataFrame:
    """Predicted sleep efficiency of each night, from a forest trained on labelled sessions.

    Inputs are the features that both tables have; missing ones count as 0. A
    night without temperature or without light gets no prediction.
    """
    target, key = "sleep_efficiency", "session_index"
    inputs = [c for c in presets.FEATURE_COLUMNS if c in nights.columns and c in sessions.columns]
    rows = sessions.where(F.col(target).isNotNull()).select(key, target, *[F.col(c).cast("double").alias(c) for c in inputs])
    fitted = models.forest_pipeline(inputs, target, trees, seed).fit(models.dealt_by_key(rows.fillna(0.0, inputs), key))
    measured = F.col("temp_mean").isNotNull() & F.col("light_mean").isNotNull()
    asked = nights.select("room_id", "sensor_id", "night_date", "n_steps", measured.alias("_measured"),
                          *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in inputs])
    return fitted.transform(asked).select("room_id", "sensor_id", "night_date", "n_steps",
                                          F.when(F.col("_measured"), F.col(f"pred_{target}")).alias("predicted_efficiency"))


def room_night_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well people would sleep in each real night of the room log, by a forest trained on the labelled sessions."""
    from sensorframe.plans.room import room_night_features_job
    from sensorframe.plans.sessions import sessions_table
    return room_night_scores(room_night_features_job(spark, data_dir), sessions_table(spark, data_dir))
