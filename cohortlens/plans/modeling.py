"""Jobs for model inputs, metrics, trained models, explanations and audits."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.ml import tabular, text_model, treeshap
from cohortlens.ml.common import StoredPipeline, death_probability, run_together, split_metrics

from cohortlens.functions.columns import dashboard_risk_tier, outcome_label, patient_age
from cohortlens.operators import encoding, flags, metrics, reports
from cohortlens.operators import features as feat
from cohortlens.plans.cohort import features_table, source
from cohortlens.plans.store import Store

# Numeric feature columns scored on their own by feature_auc.
AUC_FEATURES = ("AGE", "GENDER", "HEALTHCARE_EXPENSES", "INCOME", "ICU_VISITS",
                "CONDITION_COUNT", "MEDICATION_COUNT", "DIASTOLIC_BLOOD_PRESSURE", "HEART_RATE",
                "SYSTOLIC_BLOOD_PRESSURE")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.age_outcome(source(spark, data_dir, "patients"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of race and ethnicity labels ('unknown' for NULL)."""
    return encoding.category_codes(source(spark, data_dir, "patients", ["RACE", "ETHNICITY"]))


def one_hot_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race and ethnicity as the model's fixed 0/1 indicator columns."""
    return encoding.one_hot(source(spark, data_dir, "patients", ["Id", "RACE", "ETHNICITY"]))


def coded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with race and ethnicity replaced by their codes."""
    f = features_table(spark, data_dir)
    return encoding.apply_codes(f, encoding.category_codes(f))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored model inputs (cohort mean, population deviation) in long form."""
    coded = coded_features(spark, data_dir)
    z = encoding.standardize(coded, encoding.scaling_stats(coded))
    return encoding.to_long(z, "Id", feat.MODEL_INPUTS)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train/test fold per patients row, stratified by outcome."""
    return encoding.stratified_split(_labels(spark, data_dir))


def class_weight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts with balanced and positive-class weights."""
    return encoding.class_weights(_labels(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each numeric feature as a mortality score."""
    f = features_table(spark, data_dir)
    long = encoding.to_long(f.withColumn("_y", F.col("DECEASED")), "_y", AUC_FEATURES,
                            value="score")
    return metrics.roc_auc(long, "_y", "score", ["feature"])


def age_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of age as a mortality score."""
    return metrics.roc_curve(_labels(spark, data_dir), "DECEASED", "AGE")


def age_auc_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of age within each race group, with the best-worst gap."""
    pats = source(spark, data_dir, "patients", ["BIRTHDATE", "DEATHDATE", "RACE"])
    rows = pats.where(F.col("RACE").isNotNull()).select(
        F.col("RACE").alias("group"), patient_age("BIRTHDATE", "DEATHDATE").alias("AGE"),
        outcome_label("DEATHDATE").alias("DECEASED"))
    per_group = metrics.roc_auc(rows, "DECEASED", "AGE", ["group"])
    return metrics.auc_disparity(per_group)


def patient_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-language risk drivers per patient."""
    return flags.risk_flags(features_table(spark, data_dir))


def risk_flag_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of 'any risk flag' as a screen for death."""
    return metrics.classification_report(flags.flagged(features_table(spark, data_dir)),
                                         "DECEASED", "flagged")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 (C = 1) logistic regression on the whole standardised cohort.

    Minimises ``|w|^2 / 2 + sum(weight * logloss)`` with an unpenalised
    intercept; MLlib's objective with ``regParam = 1 / sum(weight)`` and no
    internal standardisation has the same optimum.
    """
    coded = coded_features(spark, data_dir)
    z = encoding.standardize(coded, encoding.scaling_stats(coded))
    weighted = encoding.with_balanced_weight(z)
    total_w = weighted.agg(F.sum("weight")).first()[0]
    vec = VectorAssembler(inputCols=list(feat.MODEL_INPUTS), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / total_w, elasticNetParam=0.0, standardization=False,
                            maxIter=10000, tol=1e-14)
    model = lr.fit(vec.transform(weighted).withColumn("label", F.col("DECEASED").cast("double")))
    rows = [(c, float(w)) for c, w in zip(feat.MODEL_INPUTS, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


# ---------------------------------------------------------------- trained models

BOOSTED = "models/boosted"
BOOSTED_TREES = "models/boosted_trees"
LOGISTIC = "models/logistic"
FOREST = "models/forest"
MODEL_NAMES = {"boosted": "Boosted Trees", "logistic": "Logistic Regression",
               "forest": "Random Forest"}


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded feature rows with their train/test fold (seed 42, 20% test)."""
    coded = coded_features(spark, data_dir)
    folds = encoding.stratified_split(_labels(spark, data_dir)).dropDuplicates(["Id"])
    return coded.join(folds.select("Id", "fold"), "Id")


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows that all tabular models are fitted to and tested on."""
    return Store(spark, data_dir).table("model_input", lambda: split_features(spark, data_dir))


def ensure_boosted(spark: SparkSession, data_dir: str) -> Store:
    """Train and store the boosted model, its importances and scores, once per snapshot."""
    store = Store(spark, data_dir)
    if store.has_model(BOOSTED):
        return store
    stored_rows = model_input(spark, data_dir)
    train = stored_rows.where(F.col("fold") == "train")
    model, info = tabular.train_boosted(train)
    gbt = model.stages[-1]
    importances = gbt.featureImportances.toArray().tolist()
    imp = spark.createDataFrame([(f, float(v)) for f, v in zip(feat.MODEL_INPUTS, importances)],
                                "feature string, importance double")
    ordered = [F.col("importance").desc(), F.col("feature").asc()]
    ranked = imp.select("feature", "importance", F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"))
    inputs = spark.createDataFrame([(c, i) for i, c in enumerate(feat.MODEL_INPUTS)], "feature string, position int")
    features = features_table(spark, data_dir)
    raw = features.select("Id", F.col("RACE").alias("RACE_LABEL"), F.col("ETHNICITY").alias("ETHNICITY_LABEL"))
    scored = death_probability(model, stored_rows)
    keep = scored.select("Id", "DECEASED", "fold", "probability")
    labelled = keep.join(raw.dropDuplicates(["Id"]), "Id")
    run_together(spark, [partial(store.save_model, BOOSTED_TREES, gbt),
                         partial(store.write, "boosted_importance", ranked),
                         partial(store.write, "boosted_features", inputs),
                         partial(store.write, "category_codes", encoding.category_codes(features)),
                         partial(store.write, "boosted_scores", labelled)])
    # The model counts as trained once it is saved, so everything else comes first.
    store.save_model(BOOSTED, model, info)
    return store


def train_mortality_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (once) the boosted model and report train and test AUC."""
    store = ensure_boosted(spark, data_dir)
    return store.table("boosted_metrics", lambda: split_metrics(store.read("boosted_scores")))


TUNED = "models/boosted_tuned"
# Depths and learning rates that tuning chooses from, the simplest first.
CANDIDATES = [(3, 0.1), (3, 0.3), (6, 0.1), (6, 0.3)]
TUNING_FOLDS = 3


def tune_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose depth and learning rate by cross-validation, then refit, test and store the winner.

    Only the training rows take part in the choice.
    """
    store = Store(spark, data_dir)

    def build() -> DataFrame:
        rows = model_input(spark, data_dir)
        train = rows.where(F.col("fold") == "train")
        folds = encoding.stratified_folds(train, TUNING_FOLDS, seed=tabular.SEED)
        parts = store.write("boosted_tuning_folds", train.join(folds, "Id"))
        _, means = run_together(spark, [partial(ensure_boosted, spark, data_dir),
                                        partial(tabular.cross_validate, parts, CANDIDATES)])
        # The first of the best is also the simplest of them.
        best = max(range(len(CANDIDATES)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
        depth, rate = CANDIDATES[best]
        model, info = tabular.train_boosted(train, depth=depth, rate=rate)
        store.save_model(TUNED, model, {**info, "max_depth": depth, "learning_rate": rate})
        auc = tabular.auc_of(model, rows.where(F.col("fold") == "test"))
        return spark.createDataFrame(
            [(d, r, mean, i == best, auc if i == best else None) for i, ((d, r), mean) in enumerate(zip(CANDIDATES, means))],
            "max_depth int, learning_rate double, mean_auc double, chosen boolean, test_auc double")

    return store.table("boosted_tuning", build)


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised split-gain importance of each input of the boosted model."""
    return ensure_boosted(spark, data_dir).read("boosted_importance")


def _test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_boosted(spark, data_dir).read("boosted_scores").where(F.col("fold") == "test")


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted model at the 0.5 threshold on the test fifth."""
    test = _test_scores(spark, data_dir).withColumn(
        "pred", (F.col("probability") >= 0.5).cast("int"))
    return metrics.classification_report(test, "DECEASED", "pred")


def model_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the boosted model on the test fifth."""
    return metrics.roc_curve(_test_scores(spark, data_dir), "DECEASED", "probability")


def fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual vs predicted mortality by race and by ethnicity, whole cohort."""
    store = ensure_boosted(spark, data_dir)
    scored = store.read("boosted_scores")
    parts = []
    for attribute, col in (("race", "RACE_LABEL"), ("ethnicity", "ETHNICITY_LABEL")):
        report = (scored.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.avg("DECEASED").alias("actual_mortality"),
            F.avg("probability").alias("predicted_mortality"),
            F.count(F.lit(1)).alias("count")))
        stored = store.write(f"fairness_{attribute}", report)
        parts.append(stored.select(F.lit(attribute).alias("attribute"),
                                   F.col(col).alias("group"), "actual_mortality",
                                   "predicted_mortality", "count"))
    return parts[0].unionByName(parts[1])


def model_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed death rate in probability deciles of the boosted model.

    Class weights inflate the model's probabilities; this table shows by how
    much, over every feature row.
    """
    scored = ensure_boosted(spark, data_dir).read("boosted_scores")
    return metrics.calibration_bins(scored, "DECEASED", "probability", 10)


def group_auc_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-model AUC per race group on held-out patients, with the gap."""
    test = _test_scores(spark, data_dir).where(F.col("RACE_LABEL").isNotNull())
    per_group = metrics.roc_auc(test.withColumnRenamed("RACE_LABEL", "group"),
                                "DECEASED", "probability", ["group"])
    return metrics.auc_disparity(per_group)


def group_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted model's AUC with a 95 % interval within each race and ethnicity group."""
    scores = calibrate_mortality_scores(spark, data_dir).where(F.col("model") == MODEL_NAMES["boosted"])
    people = source(spark, data_dir, "patients", ["Id", "RACE", "ETHNICITY"]).dropDuplicates(["Id"])
    groups = F.explode(F.array(*[F.struct(F.lit(c.lower()).alias("attribute"), F.col(c).alias("group"))
                                 for c in ("RACE", "ETHNICITY")]))
    rows = scores.join(people, "Id").select("DECEASED", "raw_probability", groups.alias("g")) \
        .select("DECEASED", "raw_probability", "g.*").where(F.col("group").isNotNull())
    return metrics.auc_intervals(rows, "DECEASED", "raw_probability", ["attribute", "group"])


def group_parity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly the boosted model flags patients across race and ethnicity groups."""
    scored = ensure_boosted(spark, data_dir).read("boosted_scores")
    return metrics.group_parity(scored.select(
        "DECEASED", "probability", F.col("RACE_LABEL").alias("race"), F.col("ETHNICITY_LABEL").alias("ethnicity")),
        "DECEASED", "probability", ["race", "ethnicity"])


def ensure_baselines(spark: SparkSession, data_dir: str) -> Store:
    """Train and store the logistic and forest baselines on the boosted split."""
    store = Store(spark, data_dir)
    train = model_input(spark, data_dir).where(F.col("fold") == "train")

    def fit(path: str, name: str, trainer) -> None:
        if not store.has_model(path):
            store.save_model(path, trainer(train), {"model": name})

    run_together(spark, [partial(ensure_boosted, spark, data_dir),
                         partial(fit, LOGISTIC, "logistic", tabular.train_logistic),
                         partial(fit, FOREST, "forest", tabular.train_forest)])
    return store


def train_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC leaderboard on the test fifth: forest, boosted trees, logistic regression."""
    store = ensure_baselines(spark, data_dir)

    def build():
        test = store.read("model_input").where(F.col("fold") == "test")
        parts = []
        for key, path in (("forest", FOREST), ("boosted", BOOSTED), ("logistic", LOGISTIC)):
            scored = death_probability(StoredPipeline(store.model_path(path)), test)
            auc = metrics.roc_auc(scored, "DECEASED", "probability")
            parts.append(auc.select(F.lit(MODEL_NAMES[key]).alias("Model"),
                                    F.col("auc").alias("AUC")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return store.table("model_leaderboard", build)


def explain_mortality_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-patient, per-feature tree attributions (log-odds) with feature values."""
    store = ensure_boosted(spark, data_dir)

    def build():
        trees = treeshap.load_trees(spark, store.model_path(BOOSTED_TREES))
        rows = store.read("model_input")
        return treeshap.attributions(rows, trees, list(feat.MODEL_INPUTS))

    return store.table("boosted_attributions", build)


def mean_abs_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over all patients."""
    store = Store(spark, data_dir)
    shap = explain_mortality_attributions(spark, data_dir)

    def build():
        agg = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_shap"))
        ordered = [F.col("mean_shap").desc(), F.col("feature").asc()]
        return agg.select("feature", "mean_shap",
                          F.row_number().over(Window.orderBy(*ordered)).cast("int").alias("rank"))

    return store.table("mean_abs_attribution", build)


def attribution_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature within each race group, ranked."""
    shap = explain_mortality_attributions(spark, data_dir)
    race = features_table(spark, data_dir).where(F.col("RACE").isNotNull()).select("Id", F.col("RACE").alias("group"))
    agg = shap.join(race.dropDuplicates(["Id"]), "Id").groupBy("group", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("shap")).alias("mean_shap"))
    order = Window.partitionBy("group").orderBy(F.col("mean_shap").desc(), "feature")
    return agg.withColumn("rank", F.row_number().over(order))


# ---------------------------------------------------------------- text and fusion

TEXT = "models/text"
STACKER = "models/stacker"
BLEND_WEIGHTS = (0.7, 0.3)
STACK_INPUTS = ("p_boosted", "p_text")


def text_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored notes, labels and folds that text models are fitted to and tested on."""
    from cohortlens.plans.notes import note_patient_labels

    def build() -> DataFrame:
        rows = note_patient_labels(spark, data_dir).withColumn(
            "_key", F.concat_ws("|", F.col("note_id").cast("string"), F.col("Id")))
        folds = encoding.stratified_split(rows.select("_key", "DECEASED"), key="_key")
        return rows.join(folds.dropDuplicates(["_key"]).select("_key", "fold"), "_key").drop("_key")

    return Store(spark, data_dir).table("text_input", build)


def ensure_text(spark: SparkSession, data_dir: str) -> Store:
    """Train and store the note-text model, its vocabulary and top terms, once."""
    store = Store(spark, data_dir)
    if store.has_model(TEXT):
        return store
    stored = text_input(spark, data_dir)
    train = stored.where(F.col("fold") == "train")
    model, vocab = text_model.train_text_model(train)
    store.write("text_vocabulary", vocab)
    coef = spark.createDataFrame(text_model.coefficients(model), "word string, coefficient double")
    store.write("text_top_terms", reports.top_by(coef, "coefficient", 15, "word"))
    scored = death_probability(model, stored.withColumn("text", F.col("transcription")))
    store.write("text_scores", scored.select("note_id", "Id", "DECEASED", "fold", "probability"))
    store.save_model(TEXT, model, {"input": "text"})
    return store


def train_notes_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (once) the TF-IDF text model; train and test AUC."""
    store = ensure_text(spark, data_dir)
    return store.table("text_metrics", lambda: split_metrics(store.read("text_scores")))


def text_model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text model at the 0.5 threshold on its test notes, as a classification report."""
    test = ensure_text(spark, data_dir).read("text_scores").where(F.col("fold") == "test")
    pred = test.withColumn("pred", (F.col("probability") >= 0.5).cast("int"))
    return metrics.classification_report(pred, "DECEASED", "pred")


def text_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 terms with the largest signed coefficient of the text model."""
    return ensure_text(spark, data_dir).read("text_top_terms")


def patient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Id, DECEASED, fold, p_boosted, p_text, text`` for every feature row."""
    from cohortlens.plans.notes import patient_note_text

    store = ensure_text(spark, data_dir)
    ensure_boosted(spark, data_dir)

    def build():
        boosted = store.read("boosted_scores").select(
            "Id", "DECEASED", "fold", F.col("probability").alias("p_boosted"))
        texts = patient_note_text(spark, data_dir)
        model = StoredPipeline(store.model_path(TEXT))
        p_text = death_probability(model, texts, "p_text").select("Id", "p_text", "text")
        return boosted.join(p_text, "Id", "left")

    return store.table("patient_scores", build)


# Patients are scored by models fitted to the other folds.
CROSS_FOLDS = 3


def cross_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Id, DECEASED, p_boosted, p_text, text`` of every patient, each scored without their own data.

    That holds for early stopping too: each boosted model settles on its number of
    rounds within the folds that it is fitted to.  The models of all patients are
    fitted at the same time.
    """
    from cohortlens.plans.notes import patient_note_text

    def build() -> DataFrame:
        fold = F.pmod(F.xxhash64(F.lit(tabular.SEED), F.col("Id")), F.lit(CROSS_FOLDS))
        patients = model_input(spark, data_dir).dropDuplicates(["Id"]).withColumn("part", fold)
        notes = text_input(spark, data_dir).withColumn("part", fold)
        texts = patient_note_text(spark, data_dir).dropDuplicates(["Id"]).withColumn("part", fold).checkpoint()

        parts = range(CROSS_FOLDS)

        def boosted() -> list[DataFrame]:
            fitted = tabular.train_boosted_together([patients.where(F.col("part") != p) for p in parts],
                                                    [(tabular.BOOST_DEPTH, tabular.BOOST_RATE)])
            return [death_probability(model, patients.where(F.col("part") == p), "p_boosted")
                    .select("Id", "DECEASED", "p_boosted") for p, [(model, _)] in zip(parts, fitted)]

        def read(part: int) -> DataFrame:
            model, _ = text_model.train_text_model(notes.where(F.col("part") != part))
            return death_probability(model, texts.where(F.col("part") == part), "p_text").select("Id", "p_text", "text")

        whole = [partial(ensure, spark, data_dir) for ensure in (ensure_boosted, ensure_text)]
        scored, *texts_read = run_together(spark, [boosted, *(partial(read, p) for p in parts), *whole])[:1 + CROSS_FOLDS]
        return reduce(DataFrame.unionByName, [a.join(b, "Id") for a, b in zip(scored, texts_read)])

    return Store(spark, data_dir).table("cross_scores", build)


def ensure_stacker(spark: SparkSession, data_dir: str) -> Store:
    """Fit and store the stacker on cross-fitted scores of every patient.

    A balanced logistic regression with the usual L2 penalty (C = 1), which keeps
    the weights of two correlated inputs moderate.
    """
    store = Store(spark, data_dir)
    if store.has_model(STACKER):
        return store
    scores = cross_scores(spark, data_dir)
    folds = encoding.stratified_split(scores.select("Id", "DECEASED"))
    stored = store.write("stacker_input", scores.join(folds.select("Id", "fold"), "Id"))
    weighted = encoding.with_balanced_weight(stored.where(F.col("fold") == "train"))
    vec = VectorAssembler(inputCols=list(STACK_INPUTS), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=100,
                            regParam=1.0 / weighted.agg(F.sum("weight")).first()[0], standardization=False)
    model = Pipeline(stages=[vec, lr]).fit(weighted.withColumn("label", F.col("DECEASED").cast("double")))
    store.save_model(STACKER, model, {"inputs": ",".join(STACK_INPUTS),
                                      "trained_on": "cross-fitted scores, stacker train fold"})
    return store


CALIBRATION = "models/calibration"


def calibrate_mortality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of death that match observed rates, from cross-fitted scores.

    Class weights inflate the models' scores.  An isotonic regression per model
    maps them to observed death rates without changing their order; the fitted
    curves are stored and can be applied to new scores.
    """
    scores = cross_scores(spark, data_dir)
    store = Store(spark, data_dir)
    parts = []
    for name, column, rows in (("Boosted Trees", "p_boosted", scores),
                               ("NLP", "p_text", scores.where(F.trim("text") != ""))):
        raw = rows.select("Id", F.lit(name).alias("model"), "DECEASED", F.col(column).alias("raw_probability"))
        key = f"{CALIBRATION}/{column}"
        if not store.has_model(key):
            curve = IsotonicRegression(featuresCol="raw_probability", labelCol="label", predictionCol="probability")
            store.save_model(key, curve.fit(raw.withColumn("label", F.col("DECEASED").cast("double"))), {"input": column})
        parts.append(IsotonicRegressionModel.load(store.model_path(key)).transform(raw))
    return parts[0].unionByName(parts[1])


def _blend(a: str = "p_boosted", b: str = "p_text"):
    return F.lit(BLEND_WEIGHTS[0]) * F.col(a) + F.lit(BLEND_WEIGHTS[1]) * F.col(b)


def train_fusion_stacker(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of boosted, text, fixed blend and stacked scores on the stacker's test rows."""
    store = ensure_stacker(spark, data_dir)

    def build():
        model = StoredPipeline(store.model_path(STACKER))
        test = death_probability(model, store.read("stacker_input").where(F.col("fold") == "test"),
                                 "p_fusion").withColumn("p_blend", _blend())
        parts = []
        for name, col in (("Boosted Trees", "p_boosted"), ("NLP", "p_text"),
                          ("Blend 0.7/0.3", "p_blend"), ("Fusion", "p_fusion")):
            auc = metrics.roc_auc(test, "DECEASED", col)
            parts.append(auc.select(F.lit(name).alias("Model"), F.col("auc").alias("AUC"),
                                    F.lit("stacker test").alias("split")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return store.table("fusion_comparison", build).select("Model", "AUC")


def stacker_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the stacked model's two inputs and its intercept."""
    store = ensure_stacker(spark, data_dir)
    lr = PipelineModel.load(store.model_path(STACKER)).stages[-1]
    rows = [(name, float(w)) for name, w in zip(STACK_INPUTS, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "input string, coefficient double")


def blend_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: boosted, text and 0.7/0.3 blended probability."""
    scores = patient_scores(spark, data_dir).dropDuplicates(["Id"])
    return scores.select("Id", "p_boosted", "p_text", _blend().alias("p_blend"))


def ensemble_patient_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored model's probability per patient, with percent and risk tier."""
    store = ensure_stacker(spark, data_dir)
    ensure_baselines(spark, data_dir)
    base = store.read("model_input").dropDuplicates(["Id"])
    scores = patient_scores(spark, data_dir).dropDuplicates(["Id"]).select(
        "Id", "p_boosted", "p_text", "text")
    rows = base.join(scores, "Id")
    logistic = death_probability(StoredPipeline(store.model_path(LOGISTIC)), rows, "p_logistic")
    forest = death_probability(StoredPipeline(store.model_path(FOREST)), logistic, "p_forest")
    fused = death_probability(StoredPipeline(store.model_path(STACKER)), forest, "p_fusion")
    blank = F.trim(F.coalesce(F.col("text"), F.lit(""))) == ""
    pairs = F.array(
        F.struct(F.lit("Boosted Trees").alias("model"), F.col("p_boosted").alias("probability")),
        F.struct(F.lit("Logistic Regression").alias("model"), F.col("p_logistic").alias("probability")),
        F.struct(F.lit("Random Forest").alias("model"), F.col("p_forest").alias("probability")),
        F.struct(F.lit("Fusion").alias("model"), F.col("p_fusion").alias("probability")),
        F.when(~blank, F.struct(F.lit("NLP").alias("model"), F.col("p_text").alias("probability"))))
    long = fused.select("Id", F.explode(F.array_compact(pairs)).alias("s")).select("Id", "s.*")
    pct = F.least(F.greatest(F.col("probability") * 100.0, F.lit(0.0)), F.lit(99.9))
    return long.select("Id", "model", "probability", pct.alias("percent"),
                       dashboard_risk_tier("probability").alias("tier"))
