"""Classifiers: species from measurements (pyspark.ml) and price direction per ticker.

Species models are single pipelines fitted on the whole training set:
labels are indexed by descending frequency over all usable rows, features
are assembled unscaled in column order, and the fitted pipeline keeps the
label index so predictions decode to label strings.

Direction models are one per ticker.  The label is a function of open and
close, which are also features, so these models show the mechanics of
training and scoring, not a forecast.  Each ticker's rows go to one task of a
grouped map, where a small tree or logistic model is fitted and scored, so
thousands of tickers train in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import direction, hash_bucket, hash_split, is_number, normalized_label
from ..plans.ingest import ingest_specimen_drops
from ..plans.quotes import current_bars
from ..plans.specimens import MEASURES, holdout_split_of, specimens, usable_measures
from ..session import scratch_path
from ..storage import saved
from .evaluate import accuracy_report, misclassified
from .many_labels import ManyLabelRegression
from .small_models import fit_logistic, fit_tree, logistic_proba, tree_proba

SEED = 42


@dataclass
class ClassifierRun:
    """A fitted pipeline (label index included) and its scored test rows."""

    model: PipelineModel
    scored: DataFrame

    def results(self) -> DataFrame:
        return self.scored.select("specimen_id", "label", "predicted",
                                  (F.col("label") == F.col("predicted")).alias("correct"))

    def misclassified(self) -> DataFrame:
        """Wrong test rows with their features and class probabilities."""
        return misclassified(self.scored).select(
            "specimen_id", "label", "predicted", vector_to_array("features").alias("features"),
            vector_to_array("probability").alias("probability"))

    def accuracy(self) -> DataFrame:
        return accuracy_report(self.scored)


def labeled_specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable specimens (no NULL or NaN measure, shape present) with the normalized label and split."""
    rows = specimens(spark, base_dir).where(usable_measures() & F.col("shape").isNotNull())
    return holdout_split_of(rows.withColumn("label", normalized_label("shape")))


def fit_species_classifier(spark: SparkSession, base_dir: str, estimator) -> ClassifierRun:
    """Index labels on all usable rows, fit the pipeline on the train rows and score the test rows."""
    rows = labeled_specimens(spark, base_dir).persist()  # read by the label index and by every round of the fit
    assembler = VectorAssembler(inputCols=MEASURES, outputCol="features")
    try:
        indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(rows)
        decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
        pipeline = Pipeline(stages=[indexer, assembler, estimator.setLabelCol("label_index").setFeaturesCol("features"),
                                    decode])
        model = pipeline.fit(rows.where(F.col("split") == "train"))
    finally:
        rows.unpersist()
    scored = model.transform(rows.where(F.col("split") == "test"))
    return ClassifierRun(model, scored)


def species_estimator(kind: str, seed: int = SEED) -> DecisionTreeClassifier | ManyLabelRegression:
    """A 'tree' (Gini impurity, depth at most 5, 32 bins) or a 'logistic' regression (L2 0.001, 100 iterations)."""
    if kind == "tree":
        return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=seed)
    return ManyLabelRegression(family="multinomial", maxIter=100, regParam=0.001, elasticNetParam=0.0, standardization=True, fitIntercept=True)


def species_tree(spark: SparkSession, base_dir: str, seed: int = SEED) -> ClassifierRun:
    """Decision tree on the four measures."""
    return fit_species_classifier(spark, base_dir, species_estimator("tree", seed))


def species_logistic(spark: SparkSession, base_dir: str) -> ClassifierRun:
    """Multinomial logistic regression with intercept on the standardized measures."""
    return fit_species_classifier(spark, base_dir, species_estimator("logistic"))


def specimen_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of the species decision tree: label, decoded prediction and whether it is right."""
    return species_tree(spark, base_dir).results()


def specimen_logistic_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows of the species logistic regression: label, decoded prediction and whether it is right."""
    return species_logistic(spark, base_dir).results()


CLASSIFIERS = ("tree", "logistic")
FITS_AT_ONCE = 3


def cross_validated(rows: DataFrame, n_folds: int = 5) -> DataFrame:
    """Errors of each species classifier on every fold, predicted by a model of the other folds; ``chosen`` marks the one with fewer.

    ``rows`` has specimen_id, label and the measures; copies of a specimen share a
    fold.  The indexed rows are written once for all fits.
    """
    fold = hash_bucket(F.concat(F.lit("42:"), F.col("specimen_id").cast("string"))) % n_folds
    indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(rows)
    indexed = saved(indexer.transform(rows).select("label_index", *MEASURES, fold.cast("int").alias("fold")), "folds")
    indexed = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(indexed)
    sizes = dict(indexed.groupBy("fold").count().collect())

    def tested(kind: str, fold: int) -> tuple[str, int, int, int, int, float]:
        n_test = sizes[fold]
        n_train, errors = sum(sizes.values()) - n_test, n_test
        if n_train:
            model = species_estimator(kind).setLabelCol("label_index").setFeaturesCol("features").fit(indexed.where(F.col("fold") != fold))
            errors = model.transform(indexed.where(F.col("fold") == fold)).where("prediction <> label_index").count()
        return kind, fold, n_train, n_test, errors, 1 - errors / n_test

    with ThreadPool(FITS_AT_ONCE) as pool:  # the short rounds of one fit leave room for those of others
        found = pool.starmap(inheritable_thread_target(rows.sparkSession)(tested), [(kind, fold) for kind in CLASSIFIERS for fold in sorted(sizes)], 1)
    best = min(CLASSIFIERS, key=lambda kind: sum(row[4] for row in found if row[0] == kind))
    return rows.sparkSession.createDataFrame([(*row, row[0] == best) for row in found],
                                             "classifier string, fold int, n_train bigint, n_test bigint, n_errors bigint, accuracy double, chosen boolean")


def choose_species_classifier(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Cross-validate both classifiers, save the better one fitted on all specimens at ``path``, and return the comparison."""
    found = cross_validated(labeled_specimens(spark, base_dir).select("specimen_id", "label", *MEASURES))
    chosen = found.where("chosen").first()
    if chosen:
        save_species_classifier(spark, base_dir, path, chosen["classifier"])
    return found


def specimen_classifier_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of the species tree and the logistic regression by fold; the better one is saved."""
    return choose_species_classifier(spark, base_dir, scratch_path(spark, "species-classifier"))


def save_species_classifier(spark: SparkSession, base_dir: str, path: str, kind: str = "tree", seed: int = SEED) -> None:
    """Fit a species classifier on all usable specimens and save it with its label index."""
    rows = labeled_specimens(spark, base_dir).select("label", *MEASURES).persist()
    try:
        indexer = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc").fit(rows)
        estimator = species_estimator(kind, seed).setLabelCol("label_index").setFeaturesCol("features")
        model = Pipeline(stages=[indexer, VectorAssembler(inputCols=MEASURES, outputCol="features"), estimator]).fit(rows)
    finally:
        rows.unpersist()
    model.write().overwrite().save(path)


def score_by_position(rows: DataFrame, path: str, first: int, keep: list[str]) -> DataFrame:
    """``keep`` and the species predicted by the saved tree from the four columns that start at position ``first``.

    Rows with a missing measure get NULL; labels never take part.
    """
    indexer, assembler, tree = PipelineModel.load(path).stages
    measures = rows.columns[first:first + len(MEASURES)]
    complete = F.forall(F.array(*measures), lambda x: x.isNotNull() & ~F.isnan(x))
    filled = rows.select(*keep, complete.alias("_complete"), *[F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).alias(m)
                                                               for c, m in zip(measures, MEASURES, strict=True)])
    labels = F.array(*[F.lit(label) for label in indexer.labels])
    scored = tree.transform(assembler.transform(filled))
    return scored.select(*keep, F.when(F.col("_complete"), F.get(labels, F.col("prediction").cast("int"))).alias("predicted"))


def score_landed_specimens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Species predicted for the landed measurement rows by a tree that was trained, saved and loaded again."""
    root = scratch_path(spark, "landed-specimens")
    save_species_classifier(spark, base_dir, f"{root}/model")
    landed = ingest_specimen_drops(spark, base_dir)
    first = landed.columns.index("line_no") + 1  # file_name and line_no come before the fields
    score_by_position(landed, f"{root}/model", first, ["file_name", "line_no", "shape"]).write.parquet(f"{root}/scored")
    return spark.read.parquet(f"{root}/scored")


# --- Direction per ticker --------------------------------------------------------

PRICE_FEATURES = ["open", "high", "low", "close"]

DIRECTION_SCHEMA = ("ticker string, trade_date date, direction int, predicted int, correct boolean, "
                    "open double, high double, low double, close double, probability array<double>")


def labeled_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bars with all four prices usable, the direction label and the hash split."""
    bars = current_bars(spark, base_dir)
    for c in PRICE_FEATURES:
        bars = bars.where(is_number(c))
    key = F.concat(F.lit("42:"), F.col("ticker"), F.lit(":"), F.date_format("trade_date", "yyyy-MM-dd"))
    return bars.select("ticker", "trade_date", *PRICE_FEATURES, direction("open", "close").alias("direction"),
                       hash_split(key).alias("split"))


def _per_ticker(kind: str):
    def fit_and_score(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        cols = ["ticker", "trade_date", "direction", "predicted", "correct", *PRICE_FEATURES, "probability"]
        if test.empty:
            return pd.DataFrame(columns=cols)
        Xt = test[PRICE_FEATURES].to_numpy(dtype=float)
        if train.empty:
            proba = np.full((len(test), 2), 0.5)
        else:
            X = train[PRICE_FEATURES].to_numpy(dtype=float)
            y = train["direction"].to_numpy(dtype=int)
            if kind == "tree":
                proba = tree_proba(fit_tree(X, y, 2, max_depth=5, max_bins=32), Xt)
            elif len(np.unique(y)) < 2:
                proba = np.tile(np.eye(2)[y[0]], (len(test), 1))
            else:
                proba = logistic_proba(fit_logistic(X, y.astype(float), reg=0.001, max_iter=100), Xt)
        if kind == "tree":
            predicted = proba.argmax(axis=1)
        else:
            predicted = (proba[:, 1] > 0.5).astype(int)
        out = test[["ticker", "trade_date", "direction", *PRICE_FEATURES]].copy()
        out["predicted"] = predicted.astype("int32")
        out["correct"] = out["predicted"].to_numpy() == out["direction"].to_numpy()
        out["probability"] = list(proba)
        out["direction"] = out["direction"].astype("int32")
        return out[cols]
    return fit_and_score


def direction_models(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Scored test rows of one model per ticker (``kind`` 'tree' or 'logistic')."""
    rows = labeled_bars(spark, base_dir)
    return rows.groupBy("ticker").applyInPandas(_per_ticker(kind), DIRECTION_SCHEMA)


def quote_direction_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker decision tree (Gini, depth 5, 32 bins) on the day's prices; test rows scored."""
    return direction_models(spark, base_dir, "tree").select("ticker", "trade_date", "direction", "predicted", "correct")


def quote_direction_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-ticker binomial logistic regression (L2 0.001, 100 iterations, threshold 0.5); test rows scored."""
    return direction_models(spark, base_dir, "logistic").select("ticker", "trade_date", "direction", "predicted",
                                                                "correct")


FORECAST_SCHEMA = "ticker string, trade_date date, next_direction int, predicted int"


def _forecast(days: pd.DataFrame) -> pd.DataFrame:
    train, test = days[days["trains"]], days[~days["trains"]]
    labels = train["next_direction"].to_numpy(dtype=float)
    found = test[["ticker", "trade_date", "next_direction"]].copy()
    if len(np.unique(labels)) < 2:
        found["predicted"] = labels[0] if len(labels) else None
    else:
        model = fit_logistic(train[PRICE_FEATURES].to_numpy(dtype=float), labels)
        found["predicted"] = logistic_proba(model, test[PRICE_FEATURES].to_numpy(dtype=float))[:, 1] > 0.5
    return found.astype({"next_direction": "Int32", "predicted": "Int32"})


def forecast_next_day(bars: DataFrame, train_tenths: int = 7) -> DataFrame:
    """Each ticker's newer days with the direction of its next bar and the one that a model of its older days predicts.

    Of a ticker's days that have a next bar, in order of date, the first
    ``train_tenths`` tenths fit its logistic regression and the others are predicted.  A prediction uses that
    day's own prices only.  With one direction in the older days it is that one, without older days it is NULL.
    """
    for c in PRICE_FEATURES:
        bars = bars.where(is_number(c))
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    known = bars.select("ticker", "trade_date", *PRICE_FEATURES, F.lead(direction("open", "close")).over(by_date).alias("next_direction"))
    known = known.where(F.col("next_direction").isNotNull())
    trains = 10 * F.row_number().over(by_date) <= train_tenths * F.count("*").over(Window.partitionBy("ticker"))
    return known.withColumn("trains", trains).groupBy("ticker").applyInPandas(_forecast, FORECAST_SCHEMA)


def quote_next_day_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of the next trading day's direction, for the newest three tenths of each ticker's days."""
    return forecast_next_day(current_bars(spark, base_dir))


def forecast_report(scored: DataFrame) -> DataFrame:
    """Accuracy of a forecast with its error and total counts, and the share of the commoner direction, which needs no model."""
    rising = F.avg((F.col("next_direction") == 1).cast("int"))
    return accuracy_report(scored, "next_direction").crossJoin(scored.agg(F.greatest(rising, 1 - rising).alias("commoner_share")))


def direction_misclassified(scored: DataFrame) -> DataFrame:
    """Wrong test rows with their four features and class probabilities."""
    return scored.where(~F.col("correct"))


def direction_accuracy(scored: DataFrame) -> DataFrame:
    return accuracy_report(scored, label="direction", predicted="predicted")
