"""Modeling queries: NULL screen, cross-sectional preprocessing, purged folds,
fold metrics of a stand-in signal, cross-validated MLlib return models,
scoring, model artifacts and the weekly training job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.operators import features as feat
from quantpanel.operators import labels as lab
from quantpanel.operators import models
from quantpanel.operators import preprocess as prep
from quantpanel.operators import validation as val
from quantpanel.plans.common import BENCHMARK, clean
from quantpanel.session import materialize, run_dir

FEATURES = feat.FEATURES


def features_and_returns(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What training rows are made of, whatever the benchmark."""
    return feat.feature_matrix(bars), lab.forward_return(bars, 5)


def _dataset(bars: DataFrame) -> DataFrame:
    return _labelled(*features_and_returns(bars), BENCHMARK)


def _labelled(features: DataFrame, returns: DataFrame, benchmark: str) -> DataFrame:
    return lab.training_dataset(features, lab.excess_return(returns, benchmark, 5))


def null_ratio_screen(spark: SparkSession, data_dir: str, max_na: float = 0.10) -> DataFrame:
    """Share of NULLs per feature over every clean bar and whether it passes."""
    cols = feat.feature_columns(clean(spark, data_dir), liquidity_warmup_null=True)
    return prep.null_ratios(cols, FEATURES, max_na)


def winsorized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features clipped per bar time to their 5% and 95% quantiles."""
    return prep.winsorize(_dataset(clean(spark, data_dir)), FEATURES)


def cross_sectional_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorized training features standardized per bar time."""
    return prep.cross_sectional(_dataset(clean(spark, data_dir)), FEATURES)


def training_rows(spark: SparkSession, data_dir: str, until: date | None = None,
                  benchmark: str = BENCHMARK, parts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The standardized training rows, stored once for folds and fits; with
    ``until``, from bars up to that date only.  ``parts`` are the ``features_and_returns``
    of the folder's clean bars, if they are at hand."""
    if parts is None:
        bars = clean(spark, data_dir)
        if until is not None:
            bars = bars.filter(F.to_date("bar_time") <= F.lit(until))
        parts = features_and_returns(bars)
    return materialize(prep.cross_sectional(_labelled(*parts, benchmark), FEATURES))


def purged_kfold_split(spark: SparkSession, data_dir: str, k: int = 3, gap: int = 5) -> DataFrame:
    """Time-ordered folds of the training dates with purged neighbours."""
    bars = clean(spark, data_dir)
    return val.purged_kfold(_dataset(bars), k, gap)


def _signal_predictions(train: DataFrame, folds: DataFrame) -> DataFrame:
    valid = val.fold_rows(train, folds, "validate")
    return valid.select("fold", *feat.KEYS, "y_excess", (-F.col("momentum")).alias("prediction"))


def signal_fold_metrics(spark: SparkSession, data_dir: str, k: int = 3,
                        gap: int = 5) -> DataFrame:
    """Per fold IC, R-squared and MSE of the stand-in signal (negative
    standardized momentum) against the excess-return target."""
    train = training_rows(spark, data_dir)
    folds = materialize(val.purged_kfold(train, k, gap))
    return _fold_table(train, folds, _signal_predictions(train, folds))


def _fold_table(train: DataFrame, folds: DataFrame, predictions: DataFrame) -> DataFrame:
    n_train = (val.fold_rows(train, folds, "train").groupBy("fold")
               .agg(F.count("*").cast("bigint").alias("n_train")))
    metrics = val.fold_metrics(predictions)
    return (metrics.join(n_train, "fold", "left")
            .select("fold", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
                    "n_validate", "ic", "r2", "mse"))


def signal_cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean IC, IC spread, mean R-squared and MSE of the stand-in signal."""
    train = training_rows(spark, data_dir)
    folds = materialize(val.purged_kfold(train, 3, 5))
    summary = val.cv_summary(val.fold_metrics(_signal_predictions(train, folds)))
    counts = train.agg(F.count("*").cast("bigint").alias("n_rows"),
                       F.countDistinct("symbol").cast("bigint").alias("n_symbols"))
    return summary.select(
        "n_folds", "ic_mean", "ic_std", "r2_mean", "mse_mean",
        counts.select("n_rows").scalar().alias("n_rows"),
        counts.select("n_symbols").scalar().alias("n_symbols"))


def feature_signal_report(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (1, 5, 10, 20, 60)) -> DataFrame:
    """How well each feature ranks later returns, to choose features and a horizon to train on."""
    bars = clean(spark, data_dir)
    names = {h: lab.forward_return_name(h) for h in horizons}
    returns = bars.select(*feat.KEYS, *[lab.forward_return_col(h).alias(name) for h, name in names.items()])
    features = feat.feature_matrix(bars).where(F.col("symbol") != BENCHMARK)
    return val.feature_signals(features, returns, FEATURES, names)


def cross_validate(spark: SparkSession, data_dir: str, spec: models.TreeEnsemble,
                   final_fit: bool = True):
    """Standardized rows, folds, out-of-fold predictions, fold metrics and the
    final model (fitted on every row) of one configuration."""
    train = training_rows(spark, data_dir)
    folds = materialize(val.purged_kfold(train))
    preds, model = models.cv_fits(train, folds, spec, final=final_fit)
    preds = materialize(preds)
    table = _fold_table(train, folds, preds)
    return train, folds, preds, table, model


def gbt_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold quality of cross-validated boosted trees; the final model is
    fitted on all rows and stored for scoring."""
    spec = models.ENSEMBLES["gbt"]
    train, _, _, table, model = cross_validate(spark, data_dir, spec)
    _store(spark, model, spec, table, "gbt_return_model")
    return table


def random_forest_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold quality of a cross-validated random forest; the final model is
    fitted on all rows and stored for scoring."""
    spec = models.ENSEMBLES["random_forest"]
    train, _, _, table, model = cross_validate(spark, data_dir, spec)
    _store(spark, model, spec, table, "random_forest_return_model")
    return table


def _store(spark, model, spec, table, job):
    path = run_dir(spark, job)
    models.save_bundle(models.bundle(model, spec, val.cv_summary(table).first().asDict()), path)
    return path


def cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of boosted trees for every training row."""
    spec = models.ENSEMBLES["gbt"]
    _, _, preds, _, _ = cross_validate(spark, data_dir, spec, final_fit=False)
    return preds


def _final_model(spark: SparkSession, data_dir: str, spec: models.TreeEnsemble):
    return models.fit_final(training_rows(spark, data_dir), spec)


def score_features(features: DataFrame, bundle_model, feature_columns: list[str]) -> DataFrame:
    """Standardize feature rows per bar time exactly as for training, then score."""
    present = [c for c in feature_columns if c in features.columns]
    ready = prep.cross_sectional(features, present)
    return models.score(bundle_model, ready, feature_columns)


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every feature row from boosted trees fitted on all training rows."""
    spec = models.ENSEMBLES["gbt"]
    model = _final_model(spark, data_dir, spec)
    fm = feat.feature_matrix(clean(spark, data_dir))
    return score_features(fm, model, FEATURES)


def newest_feature_rows(features: DataFrame) -> DataFrame:
    """The feature rows at the newest bar time, benchmark included.

    Features are cut to each symbol's newest row (one row per symbol, stored
    once) before the newest time is found, so the feature windows run once
    and only the newest cross-section is standardized and scored: scaling is
    per bar time, so its scores equal those of scoring every row.
    """
    from quantpanel.operators.portfolio import latest_per_symbol
    latest = materialize(latest_per_symbol(features))
    return latest.filter(F.col("bar_time") == latest.select(F.max("bar_time")).scalar())


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores at the newest bar time, the daily expected returns."""
    from quantpanel.operators.portfolio import latest_scores
    spec = models.ENSEMBLES["gbt"]
    model = _final_model(spark, data_dir, spec)
    newest = newest_feature_rows(feat.feature_matrix(clean(spark, data_dir)))
    return latest_scores(score_features(newest, model, FEATURES), BENCHMARK)


def model_artifact_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a fitted model with its metadata, reload it, and score the feature
    rows with both; one row per feature row with both scores and whether the
    reloaded model reproduces the stored one."""
    spec = models.ENSEMBLES["gbt"]
    model = _final_model(spark, data_dir, spec)
    path = run_dir(spark, "model_artifact")
    models.save_bundle(models.bundle(model, spec, {}), path)
    loaded = models.load_bundle(spark, path)
    fm = materialize(feat.feature_matrix(clean(spark, data_dir)))
    a = score_features(fm, model, FEATURES).withColumnRenamed("score", "score_fitted")
    b = score_features(fm, loaded.model, loaded.feature_columns).withColumnRenamed(
        "score", "score_reloaded")
    return (a.join(b, feat.KEYS).withColumn("model_type", F.lit(loaded.model_type))
            .withColumn("preprocessing", F.lit(loaded.preprocessing))
            .withColumn("same_score", F.col("score_fitted") == F.col("score_reloaded")))


def walk_forward_backtest(spark: SparkSession, data_dir: str,
                          spec: models.TreeEnsemble = models.ENSEMBLES["gbt"]) -> DataFrame:
    """The return model over all history: refitted yearly on the past only, its
    best-scored assets held, their excess returns chained."""
    scores = materialize(models.walk_forward_scores(training_rows(spark, data_dir), spec))
    return val.held_returns(scores, BENCHMARK)


def weekly_model_training(spark: SparkSession, data_dir: str, model_type: str = "gbt",
                          out_dir: str | None = None, dry_run: bool = False,
                          allow_weak: bool = False, benchmark: str = BENCHMARK) -> DataFrame:
    """The weekly job: features and labels from all bars, cross-validation, a
    final fit, the gate, and the artifacts (model, metadata, report, snapshot)."""
    from quantpanel.plans.jobs import run_weekly_training
    return run_weekly_training(spark, data_dir, model_type=model_type, out_dir=out_dir,
                               dry_run=dry_run, allow_weak=allow_weak, benchmark=benchmark).result


def training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of a weekly training run: rows, symbols, folds, metrics, run
    time and the gate decision."""
    from quantpanel.plans.jobs import run_weekly_training
    return run_weekly_training(spark, data_dir).report

