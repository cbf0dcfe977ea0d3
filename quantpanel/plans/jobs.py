"""The weekly training job and the daily rebalance job.

Both compose the operators into one run over a data folder and write their
artifacts under an output folder (by default a fresh folder under the
cluster's shared checkpoint folder).  Time is an argument, never the wall
clock, except for the recorded run duration.
"""

from __future__ import annotations

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quantpanel.operators import features as feat
from quantpanel.operators import models
from quantpanel.operators import portfolio as port
from quantpanel.operators import quality
from quantpanel.operators import rebalance as reb
from quantpanel.operators import risk
from quantpanel.operators import validation as val
from quantpanel.operators.performance import symbol_sectors
from quantpanel.plans import accounts as acct_plans
from quantpanel.plans import bars as bar_plans
from quantpanel.plans import modeling
from quantpanel.plans.common import BENCHMARK, clean, table
from quantpanel.session import materialize, run_dir
from quantpanel.sources import bars as bar_ops
from quantpanel.sources import broker

WEEKLY_RESULT = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_folds", T.IntegerType()),
    T.StructField("ic_mean", T.DoubleType()), T.StructField("ic_std", T.DoubleType()),
    T.StructField("r2_mean", T.DoubleType()), T.StructField("mse_mean", T.DoubleType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("model_type", T.StringType())])

REPORT = T.StructType([
    T.StructField("n_rows", T.LongType()), T.StructField("n_symbols", T.LongType()),
    T.StructField("n_folds", T.IntegerType()), T.StructField("ic_mean", T.DoubleType()),
    T.StructField("ic_std", T.DoubleType()), T.StructField("r2_mean", T.DoubleType()),
    T.StructField("mse_mean", T.DoubleType()), T.StructField("run_seconds", T.DoubleType()),
    T.StructField("accepted", T.BooleanType())])


@dataclass
class WeeklyRun:
    result: DataFrame
    report: DataFrame
    out_dir: str | None
    model_path: str | None


def run_weekly_training(spark: SparkSession, data_dir: str, model_type: str = "gbt",
                        out_dir: str | None = None, dry_run: bool = False,
                        allow_weak: bool = False, snapshot_days: int = 365,
                        spec: models.TreeEnsemble | None = None, benchmark: str = BENCHMARK,
                        parts: tuple[DataFrame, DataFrame] | None = None) -> WeeklyRun:
    """Build the training rows, cross-validate, gate, fit the final model and
    record the run.  A dry run fits and validates but writes nothing.  ``spec``
    replaces the usual settings of ``model_type``; excess returns are measured by
    ``benchmark``.  For ``parts`` see ``modeling.training_rows``."""
    started = time.time()
    spec = spec or models.ENSEMBLES[model_type]
    train = modeling.training_rows(spark, data_dir, benchmark=benchmark, parts=parts)
    counts = train.agg(F.count("*").alias("n"), F.countDistinct("symbol").alias("s")).first()
    if counts.n == 0:
        result = spark.createDataFrame(
            [("no_data", 0, 0, None, None, None, None, None, False, model_type)], WEEKLY_RESULT)
        report = spark.createDataFrame(
            [(0, 0, None, None, None, None, None, time.time() - started, False)], REPORT)
        return WeeklyRun(result, report, None, None)
    folds = materialize(val.purged_kfold(train))
    preds, model = models.cv_fits(train, folds, spec, final=not dry_run)
    preds = materialize(preds)
    passes, _ = val.gate_columns(F.col("ic_mean"), F.col("r2_mean"), F.col("ic_std"),
                                 **(val.WEAK_GATE if allow_weak else val.STRICT_GATE))
    summary = val.cv_summary(val.fold_metrics(preds)).withColumn("accepted", passes).first()
    accepted = summary.accepted
    model_path = None
    target = None if dry_run else (out_dir or run_dir(spark, "weekly_training"))
    if not dry_run:
        metrics = {k: summary[k] for k in ("ic_mean", "ic_std", "r2_mean", "mse_mean", "n_folds")}
        bundle = models.bundle(model, spec, metrics)
        model_path = f"{target}/model"
        models.save_bundle(bundle, model_path)
        meta = {"created_at": bundle.created_at, "model_type": spec.kind,
                "feature_columns": bundle.feature_columns, "metrics": metrics,
                "accepted": accepted, "artifact_uri": model_path}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{target}/model_meta")
        snapshot = bar_ops.snapshot_rows(table(spark, data_dir, "bar_feed"), snapshot_days)
        bar_ops.write_snapshot(snapshot, f"{target}/snapshot")
    run_seconds = time.time() - started
    row = (int(counts.n), int(counts.s), int(summary.n_folds), summary.ic_mean, summary.ic_std,
           summary.r2_mean, summary.mse_mean)
    report = spark.createDataFrame([(*row, run_seconds, accepted)], REPORT)
    if target:
        report.coalesce(1).write.mode("overwrite").json(f"{target}/training_report")
    result = spark.createDataFrame([("ok", *row, accepted, spec.kind)], WEEKLY_RESULT)
    return WeeklyRun(result, report, target, model_path)


def most_traded(bars: DataFrame) -> list[str]:
    """The usual benchmark and, of the other symbols, the one with the largest total volume."""
    volumes = bars.where(F.col("symbol") != BENCHMARK).groupBy("symbol").agg(F.sum("volume").alias("volume"))
    return [BENCHMARK, *(r.symbol for r in volumes.orderBy(F.desc("volume"), "symbol").take(1))]


def weekly_training_by_benchmark(spark: SparkSession, data_dir: str, benchmarks: list[str] | None = None,
                                 spec: models.TreeEnsemble | None = None) -> DataFrame:
    """The weekly training, run in full for each benchmark, to choose what excess returns are
    measured by.  Each run stores its own model; a benchmark without bars gives ``no_data``.

    Features and returns are the same for all benchmarks and are stored once.  Two runs go on
    at a time, as growing trees and small jobs leave most of a cluster idle.
    """
    bars = clean(spark, data_dir)
    benchmarks = most_traded(bars) if benchmarks is None else benchmarks
    features, returns = map(materialize, modeling.features_and_returns(bars))

    def trained(name: str) -> tuple:
        run = run_weekly_training(spark, data_dir, spec=spec, benchmark=name, parts=(features, returns))
        return name, *run.result.drop("model_type").first()

    with ThreadPoolExecutor(max_workers=2) as pool:
        rows = list(pool.map(trained, dict.fromkeys(benchmarks)))
    schema = T.StructType([T.StructField("benchmark", T.StringType()), *WEEKLY_RESULT.fields[:-1]])
    return spark.createDataFrame(rows, schema).fillna(0, ["n_folds"])


def train_and_register(spark: SparkSession, data_dir: str, registry: DataFrame | None = None,
                       out_dir: str | None = None, dry_run: bool = False,
                       spec: models.TreeEnsemble = models.ENSEMBLES["gbt"]) -> DataFrame:
    """Run the weekly training and return the model registry with its model added.

    ``registry`` is what an earlier run returned, by default the folder's ``model_runs``.
    The run is dated by the newest bar.  A model that passes the weak gate gets the next
    ``model_id``, and the new registry is written under ``out_dir``; a dry run, a run
    without training rows and a rejected model leave the registry as it is.
    """
    target = out_dir or run_dir(spark, "weekly_training")
    registry = registry if registry is not None else table(spark, data_dir, "model_runs")
    run = run_weekly_training(spark, data_dir, out_dir=target, dry_run=dry_run, allow_weak=True, spec=spec)
    if run.model_path is None or not run.result.first().accepted:
        return registry
    next_id = (registry.agg(F.max("model_id")).first()[0] or 0) + 1
    run_time = table(spark, data_dir, "bar_feed").agg(F.unix_micros(F.max("bar_time"))).first()[0]
    metrics = F.struct("ic_mean", "ic_std", "r2_mean", "mse_mean", "n_folds")
    row = run.result.select(
        F.lit(next_id).cast("long").alias("model_id"), F.timestamp_micros(F.lit(run_time)).alias("created_at"), "model_type",
        F.array(*map(F.lit, feat.FEATURES)).alias("feature_columns"), metrics.alias("metrics"),
        F.lit(run.model_path).alias("artifact_uri"))
    registry.unionByName(row).write.parquet(f"{target}/registry")
    return spark.read.parquet(f"{target}/registry")


def weekly_model_training_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model registry after a weekly training run, for the daily gate to read."""
    return train_and_register(spark, data_dir)


def run_daily_rebalance(spark: SparkSession, data_dir: str, model_path: str | None = None,
                        out_dir: str | None = None, run_date: date | None = None,
                        max_model_age_days: int = 6, max_assets: int = 50, tolerance: float = 0.05,
                        spec: models.TreeEnsemble = models.ENSEMBLES["gbt"],
                        registry: DataFrame | None = None) -> DataFrame:
    """The daily job for ``run_date``, by default the last session of the calendar.

    Gates on the calendar and the age of the newest model in ``registry`` (by
    default the folder's ``model_runs``), merges new
    API bars into the snapshot, scores the latest features, builds every
    account's target portfolio, derives and checks orders, and writes the
    report.  A closed day is skipped and touches no order; a stale model fails the run.
    Without ``model_path`` a model of ``spec`` is fitted once the gates
    have passed.  Bars after the run date are not used; the account exports are
    taken as they are.  Accounts whose run cannot proceed get their open orders
    listed for cancellation.  When a stage fails, the error and the open orders
    of all accounts are written under ``failure`` before the error is raised.
    Returns one row per account; ``model_uri`` is the model that scored.
    """
    target = out_dir or run_dir(spark, "daily_rebalance")
    days = table(spark, data_dir, "trading_days")
    as_of = run_date or days.select(F.max("session_date")).first()[0]
    bal = acct_plans.balances(spark, data_dir)
    orders = table(spark, data_dir, "broker_orders")
    stage = "gates"

    def record_failure(error: str, message: str) -> None:
        """Leave what went wrong, and the open orders of all accounts to cancel."""
        spark.createDataFrame([(as_of, stage, error, message)], "run_date date, stage string, error string, message string") \
            .coalesce(1).write.mode("overwrite").parquet(f"{target}/failure/error")
        reb.cancel_list(bal.select("account_id"), orders).withColumn("run_date", F.lit(as_of).cast("date")) \
            .write.mode("overwrite").parquet(f"{target}/failure/cancellations")

    try:
        day = quality.trading_day_gate(days).filter(F.col("check_date") == F.lit(as_of)).first()
        registered = registry if registry is not None else table(spark, data_dir, "model_runs")
        fresh = (quality.model_freshness(days, registered, max_model_age_days)
                 .filter(F.col("session_date") == F.lit(as_of)).first())
        counts = {"gate_open": int(bool(day and day.is_open)), "model_valid": int(bool(fresh and fresh.is_valid))}
        gates_ok = all(counts.values())
        if counts["gate_open"] and not gates_ok:
            stage = "model_age"
            record_failure("StaleModel", f"no model of the last {max_model_age_days} days is registered")
        stage = "cancellations"
        # On a closed day nothing is run, so nothing is cancelled either.
        failing = (reb.failing_accounts(table(spark, data_dir, "account_snapshots")) if gates_ok
                   else bal.select("account_id").where(F.lit(bool(counts["gate_open"]))))
        reb.cancel_list(failing, orders).write.mode("overwrite").parquet(f"{target}/cancellations")
        cancel = spark.read.parquet(f"{target}/cancellations")
        if gates_ok:
            stage = "model"
            if model_path is None:
                model_path = f"{target}/model"
                model = models.fit_final(modeling.training_rows(spark, data_dir, until=as_of), spec)
                models.save_bundle(models.bundle(model, spec, {}), model_path)
            stage = "rebalance"
            summary, made = rebalance_accounts(spark, data_dir, model_path, target, as_of, bal, max_assets, tolerance)
            counts.update(made)
        else:
            model_path = None
            summary = bal.select("account_id", F.lit("halted" if counts["gate_open"] else "skipped").alias("status"),
                                 *[F.lit(0).cast("bigint").alias(c) for c in
                                   ("n_deltas", "n_ready", "n_skipped", "n_errors")],
                                 F.lit(None).cast("boolean").alias("reconcile_valid"),
                                 F.lit(None).cast("double").alias("max_deviation"))
        stage = "report"
        report = acct_plans.daily_account_report(spark, data_dir)
        report.write.mode("overwrite").parquet(f"{target}/daily_report")
        n_cancel = cancel.groupBy("account_id").agg(F.count("*").cast("bigint").alias("n_to_cancel"))
        out = (summary.join(n_cancel, "account_id", "left")
               .withColumn("n_to_cancel", F.coalesce("n_to_cancel", F.lit(0)).cast("bigint"))
               .withColumn("run_date", F.lit(as_of).cast("date"))
               .withColumn("gates_passed", F.lit(gates_ok))
               .withColumn("model_uri", F.lit(model_path).cast("string"))
               .withColumn("stage_counts", F.lit(json.dumps(counts))))
        out.write.mode("overwrite").parquet(f"{target}/run_summary")
    except Exception as error:
        record_failure(type(error).__name__, str(error))
        raise
    return spark.read.parquet(f"{target}/run_summary")


def daily_run_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_hour: int = 13) -> DataFrame:
    """Replay the daily job's gates for every calendar date, and what failed runs cancel.

    An open order is cancelled by the first failed run after it was submitted: its day
    leads to that run through the calendar.  Writes the error record and the cancel list
    of the failed runs, and returns one row per date.
    """
    target = out_dir or run_dir(spark, "daily_run_replay")
    days = table(spark, data_dir, "trading_days")
    runs = materialize(quality.replayed_runs(
        quality.trading_day_gate(days), quality.model_freshness(days, table(spark, data_dir, "model_runs")),
        table(spark, data_dir, "bar_feed").select(F.min("received_at")).scalar(), run_hour))
    failed = runs.where("status = 'failed'")
    message = F.when(F.col("failed_stage") == "model_age", "the newest model is too old").otherwise("no bars had arrived")
    failed.select("run_date", F.col("failed_stage").alias("stage"), message.alias("message")) \
        .write.mode("overwrite").parquet(f"{target}/failures")
    submitted = F.to_date("submitted_at")
    after_run = F.col("submitted_at") > F.to_timestamp(F.concat(submitted.cast("string"), F.lit(f" {run_hour:02d}:00:00")))
    first_day = runs.agg(F.min("run_date")).first()[0]
    next_run = F.greatest(F.when(after_run, F.date_add(submitted, 1)).otherwise(submitted), F.lit(first_day).cast("date"))
    (broker.unique_orders(table(spark, data_dir, "broker_orders")).where(F.col("status").isin(broker.OPEN_STATUSES))
     .select("account_id", "order_id", next_run.alias("run_date"))
     .join(runs.select("run_date", "next_failed"), "run_date").where("next_failed IS NOT NULL")
     .select(F.col("next_failed").alias("run_date"), "account_id", "order_id")
     .write.mode("overwrite").parquet(f"{target}/cancellations"))
    cancelled = spark.read.parquet(f"{target}/cancellations").groupBy("run_date").agg(F.count("*").alias("n_cancelled"))
    return runs.join(cancelled, "run_date", "left").select(
        "run_date", "status", "failed_stage", F.coalesce("n_cancelled", F.lit(0)).cast("long").alias("n_cancelled"))


def rebalance_accounts(spark: SparkSession, data_dir: str, model_path: str, target: str, as_of: date,
                       bal: DataFrame, max_assets: int, tolerance: float) -> tuple[DataFrame, dict[str, int]]:
    """Score, build portfolios, and write targets, orders and their check under
    ``target``.  Returns the outcome per account and the rows of each stage."""
    def kept(df, name):
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    merged = materialize(bar_plans.snapshot_merge(spark, data_dir).filter(F.to_date("bar_time") <= F.lit(as_of)))
    bars = merged.dropna(subset=bar_ops.BAR_VALUES)
    per_symbol = materialize(port.latest_per_symbol(feat.feature_matrix(bars), count_col="_n_rows"))
    newest = per_symbol.filter(F.col("bar_time") == per_symbol.select(F.max("bar_time")).scalar())
    fitted = models.load_bundle(spark, model_path)
    scored = modeling.score_features(newest.drop("_n_rows"), fitted.model, fitted.feature_columns)
    latest = materialize(port.latest_scores(scored, BENCHMARK))
    selected = materialize(port.select_top_assets(latest, max_assets))
    cov = materialize(risk.ledoit_wolf(materialize(risk.return_panel(bars, 252, BENCHMARK)), restrict_to=selected))
    book = acct_plans.book(spark, data_dir)
    solutions = materialize(port.solve_problems(
        bal.filter(F.col("equity") > 0), selected, cov, port.current_weights(book, bal),
        symbol_sectors(table(spark, data_dir, "listings")), max_assets))
    targets = kept(port.finalize_weights(solutions), "target_weights").select("account_id", "symbol", "weight")
    deltas = kept(reb.order_deltas(targets, book, bal, reb.last_close(bars)), "order_deltas")
    tickets = kept(reb.order_tickets(deltas), "order_tickets")
    checked = kept(reb.reconcile_positions(targets, book, bal, tolerance), "reconciliation")
    n_features = per_symbol.agg(F.sum("_n_rows")).first()[0] or 0
    return (reb.rebalance_summary(bal, deltas, tickets, checked),
            {"bars": merged.count(), "features": int(n_features), "scores": latest.count()})


def daily_rebalance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with a return model fitted on the folder's own bars."""
    return run_daily_rebalance(spark, data_dir)


def daily_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report record of every account."""
    return acct_plans.daily_account_report(spark, data_dir)
