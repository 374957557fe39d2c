"""Tabular mortality models: boosted trees, logistic regression, forest.

Every model is an MLlib ``PipelineModel`` over the 12 coded feature columns, so the
same object scores feature tables, request batches and request streams.
"""

from __future__ import annotations

import functools
import json
import math
import uuid

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.ml import boosting
from cohortlens.ml.boosting import boost
from cohortlens.ml.common import (FEATURES_VEC, LABEL, BoostedTrees, Forest, boosting_partitions, death_probability,
                                  few_partitions, held, run_together, scaling_stage, spread)
from cohortlens.operators import metrics
from cohortlens.operators.encoding import stratified_split, with_balanced_weight
from cohortlens.operators.features import MODEL_INPUTS
from cohortlens.session import checkpoint_dir, file_system

# Boosting settings: rounds, depth, learning rate, row and column sampling,
# and the early-stopping patience in rounds.
BOOST_ROUNDS = 200
BOOST_DEPTH = 6
BOOST_RATE = 0.1
BOOST_SAMPLING = 0.8
BOOST_PATIENCE = 20
SEED = 42
VALIDATION_FRACTION = 0.2
# A forest's nodes grow with its training rows and live on the driver, so it is
# fitted to about this many rows at most.
FOREST_ROWS = 200_000


def _label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.col(LABEL).cast("double"))


def assembler(inputs=MODEL_INPUTS, prefix: str = "") -> VectorAssembler:
    """Vector assembler over the model inputs (optionally prefixed columns)."""
    return VectorAssembler(inputCols=[f"{prefix}{c}" for c in inputs], outputCol=FEATURES_VEC,
                           handleInvalid="keep")


def best_round(losses: list[float], patience: int = BOOST_PATIENCE) -> tuple[int, bool]:
    """(rounds to keep, stopped): the best round before ``patience`` rounds without gain."""
    best, best_i = math.inf, -1
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            return best_i + 1, True
    return best_i + 1, False


NODES = ("treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
         "rawCount: long, gain: double, leftChild: int, rightChild: int, "
         "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>")


def boosted_model(spark: SparkSession, trees: list[boosting.Tree], edges: list, rate: float) -> BoostedTrees:
    """Fitted trees as MLlib's boosted classifier, which it loads from its own storage format."""
    path = f"{checkpoint_dir(spark)}/boosted-{uuid.uuid4().hex}"

    def facts(kind: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{kind}", "timestamp": 0, "sparkVersion": spark.version,
                           "uid": kind.rsplit(".", 1)[1], "paramMap": {"impurity": "variance"},
                           "defaultParamMap": {}, **more})

    whole = facts("classification.GBTClassificationModel", numFeatures=len(edges), numTrees=len(trees))
    each = facts("regression.DecisionTreeRegressionModel")
    nodes = [node for i, tree in enumerate(trees) for node in boosting.saved_nodes(i, tree, edges, rate)]
    spark.createDataFrame([(whole,)], "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame([(i, each, rate) for i in range(len(trees))], "_1 int, _2 string, _3 double") \
        .coalesce(1).write.parquet(f"{path}/treesMetadata")
    spark.createDataFrame(nodes, NODES, verifySchema=False).coalesce(1).write.parquet(f"{path}/data")
    model = BoostedTrees(spark.sparkContext._jvm.org.apache.spark.ml.classification.GBTClassificationModel.load(path))
    folder, fs = file_system(spark, path)
    fs.delete(folder, True)
    return model


def first_rounds(model: BoostedTrees, rounds: int) -> BoostedTrees:
    """The model as it was after ``rounds`` rounds; later trees don't change earlier ones."""
    java, gateway = model._java_obj, SparkContext._active_spark_context._gateway
    ml = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(java.trees()[:rounds], model.treeWeights)):
        trees[i], weights[i] = tree, float(weight)
    return BoostedTrees(ml.classification.GBTClassificationModel(
        java.uid(), trees, weights, model.numFeatures, 2))


def _boosting_rows(train: DataFrame, number: int, inputs, validate: bool = True) -> DataFrame:
    """Row set ``number``: labelled inputs, a fifth of them marked for validation."""
    if validate:
        inner = stratified_split(train.select("Id", LABEL), seed=SEED + 1, test_fraction=VALIDATION_FRACTION)
        train = train.drop("_inner").join(inner.dropDuplicates(["Id"]).select("Id", F.col("fold").alias("_inner")), "Id")
    marked = (F.col("_inner") == "test").cast("int") if validate else F.lit(0)
    return _label(train).select("Id", F.lit(number).alias("rows"), marked.alias("validation"), "label",
                                *[F.col(c).cast("double").alias(c) for c in inputs])


def _boost(rows: DataFrame, inputs, fits: list[boosting.Fit]) -> list[tuple[BoostedTrees, list[float]]]:
    """Fit all models in the same passes over the stored rows; each comes with its validation losses."""
    each = math.ceil(len(fits) / len({f.rows for f in fits}))
    # A pass does the work of several, so it is worth more tasks.
    dealt = spread(rows, partitions=lambda n: boosting_partitions(4 * n * each)).checkpoint()
    found = boost(dealt, list(inputs), fits)
    spark = rows.sparkSession
    models = run_together(spark, [functools.partial(boosted_model, spark, trees, edges, fit.rate)
                                  for fit, (trees, _, edges) in zip(fits, found)])
    return [(model, losses) for model, (_, losses, _) in zip(models, found)]


def train_boosted_together(sets: list[DataFrame], candidates: list[tuple[int, float]], inputs=MODEL_INPUTS,
                           max_rounds: int = BOOST_ROUNDS, patience: int = BOOST_PATIENCE
                           ) -> list[list[tuple[PipelineModel, dict]]]:
    """Boosted trees for every row set and every pair of depth and learning rate.

    Positives weigh n_negative / n_positive.  Log-loss on a validation fold of the
    set is evaluated after every round, and the rounds up to the best one before
    ``patience`` rounds without gain are kept.
    """
    rows = functools.reduce(DataFrame.unionByName, [_boosting_rows(own, i, inputs) for i, own in enumerate(sets)])
    fits = [boosting.Fit(i, max_rounds, depth, rate, patience, BOOST_SAMPLING, SEED)
            for i in range(len(sets)) for depth, rate in candidates]
    found = []
    for model, losses in _boost(rows, inputs, fits):
        rounds, stopped = best_round(losses, patience) if losses else (max_rounds, False)
        rounds = max(1, rounds)
        info = {"rounds": rounds, "stopped": stopped, "validation_logloss": losses[rounds - 1] if losses else None}
        found.append((PipelineModel(stages=[assembler(inputs), first_rounds(model, rounds)]), info))
    return [found[i:i + len(candidates)] for i in range(0, len(found), len(candidates))]


def train_boosted(train: DataFrame, inputs=MODEL_INPUTS, max_rounds: int = BOOST_ROUNDS,
                  patience: int = BOOST_PATIENCE, depth: int = BOOST_DEPTH,
                  rate: float = BOOST_RATE) -> tuple[PipelineModel, dict]:
    """Boosted trees with early stopping on a validation fold of the training rows."""
    return train_boosted_together([train], [(depth, rate)], inputs, max_rounds, patience)[0][0]


def fit_rounds(train: DataFrame, rounds: int, inputs=MODEL_INPUTS, depth: int = BOOST_DEPTH,
               rate: float = BOOST_RATE) -> PipelineModel:
    """Boosted trees of a fixed number of rounds."""
    fit = boosting.Fit(0, rounds, depth, rate, rounds, BOOST_SAMPLING, SEED)
    model, _ = _boost(_boosting_rows(train, 0, inputs, validate=False), inputs, [fit])[0]
    return PipelineModel(stages=[assembler(inputs), model])


def auc_of(model: PipelineModel, rows: DataFrame) -> float | None:
    """The model's AUC on labelled rows; None when they lack a class."""
    found = metrics.roc_auc(death_probability(model, rows), LABEL, "probability").first()
    return found["auc"] if found else None


def cross_validate(train: DataFrame, candidates: list[tuple[int, float]], part: str = "part",
                   **settings) -> list[float | None]:
    """Mean AUC over the folds in ``part`` for every pair of depth and learning rate.

    Each fold is scored by a model that was fitted, and stopped early, on the other
    folds alone.  Folds with one class only are left out of the mean.
    """
    parts = sorted(r[0] for r in train.select(part).distinct().collect())

    own = [F.col(part) == p for p in parts]
    models = train_boosted_together([train.where(~o) for o in own], candidates, **settings)
    # Candidate by candidate, as their means are taken.
    found = run_together(train.sparkSession, [functools.partial(auc_of, models[i][c][0], train.where(own[i]))
                                              for c in range(len(candidates)) for i in range(len(parts))])
    means = []
    for i in range(len(candidates)):
        known = [auc for auc in found[i * len(parts):(i + 1) * len(parts)] if auc is not None]
        means.append(sum(known) / len(known) if known else None)
    return means


def scaling_stats(train: DataFrame, inputs=MODEL_INPUTS) -> dict[str, tuple[float, float]]:
    """Training mean and population deviation per input (0 deviation -> 1)."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(inputs)],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                      for i, c in enumerate(inputs)]).first()
    out = {}
    for i, c in enumerate(inputs):
        mu, sd = row[f"m{i}"] or 0.0, row[f"s{i}"]
        out[c] = (mu, sd if sd else 1.0)
    return out


def train_logistic(train: DataFrame, inputs=MODEL_INPUTS, max_iter: int = 1000,
                   c: float = 1.0) -> PipelineModel:
    """Balanced L2 logistic regression (penalty C) on z-scored inputs.

    MLlib minimises ``mean_w(logloss) + regParam/2 |w|^2``; with
    ``regParam = 1 / (C * sum(w))`` that has the same optimum as
    ``|w|^2 / 2 + C * sum(w * logloss)``.  Balanced weights sum to n.
    """
    weighted = with_balanced_weight(train)
    total_w = weighted.agg(F.sum("weight")).first()[0]
    scale = scaling_stage(scaling_stats(train, inputs))
    vec = assembler(inputs, prefix="z_")
    lr = LogisticRegression(featuresCol=FEATURES_VEC, labelCol="label", weightCol="weight",
                            regParam=1.0 / (c * total_w), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-10)
    with held(spread(_label(weighted))) as rows:
        return Pipeline(stages=[scale, vec, lr]).fit(rows)


class ForestClassifier(RandomForestClassifier):
    """MLlib's random forest, fitted to a ``Forest``."""

    def _create_model(self, java_model) -> Forest:
        return Forest(java_model)


def train_forest(train: DataFrame, inputs=MODEL_INPUTS, trees: int = 100,
                 depth: int = 30, max_rows: int = FOREST_ROWS) -> PipelineModel:
    """Balanced random forest on unscaled inputs, square-root feature sampling.

    It is fitted to a seeded sample of about ``max_rows`` labelled rows, or to all
    if there are fewer.
    """
    share = F.lit(float(max_rows)) / F.greatest(F.col("_n"), F.lit(max_rows))
    drawn = F.pmod(F.xxhash64(F.lit(SEED), F.col("Id")), F.lit(1_000_000)) < share * 1_000_000
    sampled = train.crossJoin(F.broadcast(train.agg(F.count("*").alias("_n")))).where(drawn).drop("_n")
    rf = ForestClassifier(featuresCol=FEATURES_VEC, labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth,
                          featureSubsetStrategy="sqrt", seed=SEED)
    # Every partition keeps statistics of all nodes of a pass, so few partitions mean less to add up.
    with held(spread(_label(with_balanced_weight(sampled)), partitions=few_partitions)) as rows:
        return Pipeline(stages=[assembler(inputs), rf]).fit(rows)
