"""Outcome models: regression forests per sleep outcome, cross-validation, persistence and scoring.

The training table is small relative to the logs (one row per surveyed
night), but every step is still a Spark job: medians and fold metrics are
aggregates, folds are a keyed hash of the id (stable under repartitioning),
and forests are Spark ML pipelines. The per-target fits are independent and
are submitted concurrently.
"""

from __future__ import annotations

import json
import math
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.errors import AnalysisException
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe import presets
from sensorframe.functions.columns import keyed_normal
from sensorframe.operators.labels import normalize_shares
from sensorframe.sources.export import written


@dataclass
class OutcomeModels:
    """Fitted forests per target with the metadata needed to score new rows."""

    inputs: list[str]
    medians: dict[str, float | None]
    models: dict[str, PipelineModel] = field(default_factory=dict)
    residual_std: dict[str, float] = field(default_factory=dict)
    n_rows: int = 0


def prepare_training(df: DataFrame, inputs=presets.MODEL_INPUTS, targets=presets.TARGETS):
    """Drop rows missing any target, then fill NULL inputs with exact column medians (one aggregate)."""
    kept = df.na.drop(subset=list(targets))
    medians = kept.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in inputs]).first().asDict()
    filled = kept.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
                               for c in inputs})
    return filled, medians


def fold_of(key: str | Column, folds: int = presets.CV_FOLDS, seed: int = presets.FOREST_SEED) -> Column:
    """Fold number 0 … folds−1 from a hash of the key and seed."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(folds)).cast("int")


def dealt_by_key(df: DataFrame, key: str, partition_rows: int = presets.FOREST_PARTITION_ROWS) -> DataFrame:
    """``df`` in partitions and an order that depend on its rows alone, as forests sample by both.

    There is one partition per ``partition_rows`` rows, and a few for any table.
    """
    partitions = max(presets.FOREST_PARTITIONS, math.ceil(df.count() / partition_rows))
    return df.repartition(partitions, key).sortWithinPartitions(key, *[c for c in df.columns if c != key])


def forest_pipeline(inputs, target: str, trees: int = presets.FOREST_TREES, seed: int = presets.FOREST_SEED,
                    max_depth: int = presets.FOREST_MAX_DEPTH) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="_features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="_features", labelCol=target, predictionCol=f"pred_{target}",
                                   numTrees=trees, seed=seed, maxDepth=max_depth, featureSubsetStrategy="all",
                                   minInstancesPerNode=1, maxBins=32, maxMemoryInMB=1024, cacheNodeIds=True)
    return Pipeline(stages=[assembler, forest])


def _parallel(fn, items, workers: int = 8):
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def _held_out(model: PipelineModel, data: DataFrame, target: str, fold: int) -> DataFrame:
    held = model.transform(data.filter(F.col("_fold") == fold))
    return held.select(F.col("_fold").alias("fold"), F.col(target).cast("double").alias("actual"),
                       F.col(f"pred_{target}").alias("predicted"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validated_predictions(train: DataFrame, target: str, inputs, key: str = "id",
                                folds: int = presets.CV_FOLDS, **forest_args) -> DataFrame:
    """Held-out predictions of a forest trained on the other folds, for every fold: (fold, actual, predicted)."""
    data = train.withColumn("_fold", fold_of(key, folds))

    def fit_fold(f):
        model = forest_pipeline(inputs, target, **forest_args).fit(data.filter(F.col("_fold") != f))
        return _held_out(model, data, target, f)

    return _union(_parallel(fit_fold, list(range(folds))))


def fold_metrics(pred: DataFrame) -> DataFrame:
    """RMSE and R² per fold (R² against the fold's own variance)."""
    e = F.col("actual") - F.col("predicted")
    return pred.groupBy("fold").agg(F.sqrt(F.avg(e * e)).alias("rmse"),
                                    (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop("actual"))).alias("r2"))


def _training_rows(survey_inputs: DataFrame, targets, inputs, key: str, partition_rows: int) -> tuple[DataFrame, dict]:
    """(rows that forests train on, dealt by their key, and the medians that fill their missing inputs)."""
    train, medians = prepare_training(survey_inputs, inputs, targets)
    return dealt_by_key(train.select(key, *inputs, *targets), key, partition_rows), medians


def fit_outcome_models(survey_inputs: DataFrame, wanted=presets.TARGETS, targets=presets.TARGETS, inputs=presets.MODEL_INPUTS,
                       key: str = "id", trees: int = presets.FOREST_TREES, seed: int = presets.FOREST_SEED,
                       max_depth: int = presets.FOREST_MAX_DEPTH,
                       partition_rows: int = presets.FOREST_PARTITION_ROWS) -> OutcomeModels:
    """The forests of :func:`train_outcome_models` for the ``wanted`` targets, without cross-validation.

    They train on the rows that have all ``targets``. Residual spreads stay unknown.
    """
    train, medians = _training_rows(survey_inputs, targets, inputs, key, partition_rows)
    train = train.persist()
    bundle = OutcomeModels(inputs=list(inputs), medians=medians, n_rows=train.count())
    fits = _parallel(lambda t: forest_pipeline(inputs, t, trees, seed, max_depth).fit(train), list(wanted))
    bundle.models = dict(zip(wanted, fits))
    train.unpersist()
    return bundle


def train_outcome_models(survey_inputs: DataFrame, targets=presets.TARGETS, inputs=presets.MODEL_INPUTS,
                         key: str = "id", trees: int = presets.FOREST_TREES, seed: int = presets.FOREST_SEED,
                         max_depth: int = presets.FOREST_MAX_DEPTH,
                         folds: int = presets.CV_FOLDS,
                         partition_rows: int = presets.FOREST_PARTITION_ROWS,
                         fitted: dict[str, PipelineModel] | None = None) -> tuple[OutcomeModels, DataFrame, dict]:
    """Fit one forest per target on all kept rows and cross-validate it.

    A forest draws its samples partition by partition, so rows are dealt by
    their key to one partition per ``partition_rows`` rows and sorted inside: the
    same rows give the same models, whatever came before. ``max_depth`` bounds how
    finely a tree may split them. Targets in ``fitted`` already have their forest from
    :func:`fit_outcome_models` and are only cross-validated.

    Returns the models, the training summary (target, n_rows, n_features,
    cv_rmse, cv_r2, residual_std) and the out-of-fold predictions per target.
    """
    train, medians = _training_rows(survey_inputs, targets, inputs, key, partition_rows)
    train = train.persist()
    n_rows = train.count()
    args = {"trees": trees, "seed": seed, "max_depth": max_depth}
    data = train.withColumn("_fold", fold_of(key, folds))
    # Every fit (one per target on all rows, one per target and fold) is an
    # independent Spark ML job; submitting them together keeps the executors
    # busy through each fit's sequential phases.
    fits = {(t, None): model for t, model in (fitted or {}).items()}
    jobs = [(t, None) for t in targets if (t, None) not in fits] + [(t, f) for t in targets for f in range(folds)]

    def fit(job):
        t, f = job
        rows = train if f is None else data.filter(F.col("_fold") != f)
        return job, forest_pipeline(inputs, t, **args).fit(rows)

    workers = 2 * survey_inputs.sparkSession.sparkContext.defaultParallelism
    fits |= dict(_parallel(fit, jobs, workers))
    held_out = _union([_held_out(fits[(t, f)], data, t, f).withColumn("target", F.lit(t)) for t in targets for f in range(folds)])
    oof = written(held_out, "held_out")
    e = F.col("actual") - F.col("predicted")
    per_fold = oof.groupBy("target", "fold").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop("actual"))).alias("r2"))
    cv = per_fold.groupBy("target").agg(F.avg("rmse").alias("cv_rmse"), F.avg("r2").alias("cv_r2"))
    spread = oof.groupBy("target").agg(F.stddev_pop(e).alias("residual_std"))
    summary = {r.target: r for r in cv.join(spread, "target").collect()}
    bundle = OutcomeModels(inputs=list(inputs), medians=medians, n_rows=n_rows)
    predictions, rows = {}, []
    for t in targets:
        bundle.models[t] = fits[(t, None)]
        predictions[t] = oof.filter(F.col("target") == t).drop("target")
        m = summary[t]
        rows.append((t, n_rows, len(inputs), m.cv_rmse, m.cv_r2, m.residual_std))
        bundle.residual_std[t] = float(m.residual_std)
    table = survey_inputs.sparkSession.createDataFrame(
        rows, "target string, n_rows bigint, n_features int, cv_rmse double, cv_r2 double, residual_std double")
    train.unpersist()
    return bundle, table, predictions


def baseline_compare(predictions: dict[str, DataFrame]) -> DataFrame:
    """Leave-fold-out mean predictor against the forest per target; R² averaged over folds, then floored at 0."""
    parts = []
    for t, oof in predictions.items():
        per_fold = oof.groupBy("fold").agg(F.sum("actual").alias("s"), F.count(F.lit(1)).alias("c"))
        everything = Window.partitionBy()
        other = per_fold.select("fold", ((F.sum("s").over(everything) - F.col("s"))
                                         / (F.sum("c").over(everything) - F.col("c"))).alias("_mean_other"))
        scored = oof.join(F.broadcast(other), "fold")
        eb = F.col("actual") - F.col("_mean_other")
        em = F.col("actual") - F.col("predicted")
        folds = scored.groupBy("fold").agg(
            F.sqrt(F.avg(eb * eb)).alias("b_rmse"), F.sqrt(F.avg(em * em)).alias("m_rmse"),
            (F.lit(1.0) - F.try_divide(F.avg(eb * eb), F.var_pop("actual"))).alias("b_r2"),
            (F.lit(1.0) - F.try_divide(F.avg(em * em), F.var_pop("actual"))).alias("m_r2"))
        agg = folds.agg(F.avg("b_rmse").alias("baseline_rmse"), F.avg("m_rmse").alias("model_rmse"),
                        F.greatest(F.lit(0.0), F.avg("b_r2")).alias("baseline_r2"),
                        F.greatest(F.lit(0.0), F.avg("m_r2")).alias("model_r2"))
        parts.append(agg.select(F.lit(t).alias("target"), "baseline_rmse", "model_rmse", "baseline_r2", "model_r2",
                                (F.lit(100.0) * (F.col("baseline_rmse") - F.col("model_rmse"))
                                 / F.col("baseline_rmse")).alias("rmse_gain_pct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_importance(bundle: OutcomeModels, top: int = 15) -> DataFrame:
    """Top impurity importances per target, ranked, ties by name."""
    rows = []
    for t, model in bundle.models.items():
        imp = model.stages[-1].featureImportances.toArray()
        ranked = sorted(zip(bundle.inputs, imp), key=lambda p: (-p[1], p[0]))[:top]
        rows += [(t, i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)]
    return _session().createDataFrame(rows, "target string, rank int, feature string, importance double")


METADATA_FILE = "metadata.json"


def save_models(bundle: OutcomeModels, folder: str) -> None:
    """Write each forest with Spark ML persistence and the input order, medians and residual stds as JSON."""
    _parallel(lambda item: item[1].write().overwrite().save(os.path.join(folder, item[0])),
              list(bundle.models.items()))
    meta = {"inputs": bundle.inputs, "medians": bundle.medians, "residual_std": bundle.residual_std,
            "targets": list(bundle.models), "n_rows": bundle.n_rows}
    spark = _session()
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(folder, METADATA_FILE))


def _first_line(path: str):
    """First line of a text file or folder; None where there is nothing. Other failures are raised."""
    try:
        return _session().read.text(path).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_models(folder: str, targets=presets.TARGETS) -> OutcomeModels:
    """Load metadata (required) and every target's forest; one that is absent is skipped, a damaged one is an error."""
    text = _first_line(os.path.join(folder, METADATA_FILE))
    if text is None:
        raise FileNotFoundError(f"model metadata missing under {folder}")
    meta = json.loads(text[0])
    bundle = OutcomeModels(inputs=meta["inputs"], medians=meta["medians"], residual_std=meta["residual_std"],
                           n_rows=meta.get("n_rows", 0))

    def load(t):
        path = os.path.join(folder, t)
        absent = t not in meta["targets"] and _first_line(os.path.join(path, "metadata")) is None
        return t, None if absent else PipelineModel.load(path)

    for t, model in _parallel(load, list(targets)):
        if model is not None:
            bundle.models[t] = model
    return bundle


def _session():
    from pyspark.sql import SparkSession
    return SparkSession.builder.getOrCreate()


def raw_predictions(bundle: OutcomeModels, df: DataFrame, key: str) -> DataFrame:
    """One column ``pred_<target>`` per fitted target; inputs filled with the training medians."""
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(bundle.medians.get(c)).cast("double"))
                             for c in bundle.inputs})
    out = filled.select(key, *bundle.inputs)
    for t, model in bundle.models.items():
        stage = model.transform(out).drop("_features")
        out = stage
    return out.select(key, *[f"pred_{t}" for t in bundle.models])


def score_labels(bundle: OutcomeModels, inputs: DataFrame, key: str = "session_index", noise_seed: int | None = None,
                 targets=presets.TARGETS) -> DataFrame:
    """Predict, optionally add keyed N(0, residual std) noise, then clip and rescale the stage shares."""
    pred = raw_predictions(bundle, inputs, key) if bundle.models else inputs.select(key)
    vals = {}
    for t in targets:
        if t in bundle.models:
            v = F.col(f"pred_{t}")
            if noise_seed is not None:
                v = v + F.lit(bundle.residual_std.get(t, 0.0)) * keyed_normal(noise_seed, F.col(key), f"noise_{t}")
        else:
            v = F.lit(presets.TARGET_FALLBACKS[t])
        vals[t] = v
    lo, hi = presets.EFFICIENCY_RANGE
    eff = F.bround(F.least(F.lit(hi), F.greatest(F.lit(lo), vals["sleep_efficiency"])), 4)
    aw = F.least(F.lit(float(presets.AWAKENINGS_RANGE[1])),
                 F.greatest(F.lit(float(presets.AWAKENINGS_RANGE[0])), F.bround(vals["awakenings"], 0))).cast("int")
    labelled = pred.select(key, eff.alias("sleep_efficiency"), aw.alias("awakenings"),
                           vals["rem_pct"].alias("rem_pct"), vals["deep_pct"].alias("deep_pct"))
    return normalize_shares(labelled).select(key, "sleep_efficiency", "awakenings", "rem_pct", "deep_pct", "light_pct")

