"""Loan jobs over ``loan_applications`` (every field as text): encoding,
class balance, correlations, feature choice, a reproducible file split,
three tuned classifiers, saved-model scoring and models as tables."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.scalar import line_unit
from skein.operators import loans as L
from skein.session import cut_lineage, input_tag, shared_dir, work_path
from skein.sources.tables import path_exists, read_table, write_csv, write_table

#: Encoded fields that only the course of a loan fills in.
KNOWN_LATER = {"pymnt_plan_double", "out_prncp_double", "total_pymnt_double", "total_rec_prncp_double",
               "total_rec_int_double", "total_rec_late_fee_double", "recoveries_double",
               "collection_recovery_fee_double"}
MODEL_NAMES = ("logistic", "svm", "tree")
GRIDS = {
    "logistic": ("regParam", [0.1, 0.01]),
    "svm": ("regParam", [0.01, 0.1, 1.0]),
    "tree": ("maxDepth", [1, 2, 5, 10, 20, 30]),
}


def raw_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan export, every field as text."""
    return read_table(spark, data_dir, "loan_applications")


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans encoded into 27 numeric features and the good-loan label."""
    return L.clean_loans(raw_loans(spark, data_dir))


def loan_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good loans, other loans and the total, repeats counted."""
    enc = clean_loans(spark, data_dir)
    return enc.agg(F.count_if(F.col("label") == 1.0).alias("good"),
                   F.count_if(F.col("label") != 1.0).alias("other"),
                   F.count(F.lit(1)).alias("total"))


def loan_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman matrices of the encoded columns over complete rows, NULL for constants."""
    rows = L.complete_rows(clean_loans(spark, data_dir)).persist()
    try:
        out = None
        constant = L.constant_columns(rows, L.ENCODED)
        for method in ("pearson", "spearman"):
            part = L.correlation_rows(spark, L.correlation_matrix(rows, L.ENCODED, method),
                                      L.ENCODED, method, constant)
            out = part if out is None else out.unionByName(part)
        return out
    finally:
        rows.unpersist()


def loan_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features chosen greedily by rank correlation with the label, skipping near-duplicates."""
    rows = L.complete_rows(clean_loans(spark, data_dir))
    matrix = L.correlation_matrix(rows, L.ENCODED, "spearman")
    chosen = L.greedy_selection(matrix, L.ENCODED, "label")
    return spark.createDataFrame(chosen, "feature string, rank int, rho_label double")


def loan_purpose_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purposes indexed by falling frequency, ties in code-point order.

    Counting is one distributed aggregation; only the small table of
    distinct purposes is ordered to assign indexes."""
    from pyspark.sql import Window
    counts = (raw_loans(spark, data_dir).filter(F.col("purpose").isNotNull())
              .groupBy("purpose").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.orderBy(F.col("rows").desc(), F.col("purpose"))
    return counts.select("purpose", "rows", (F.row_number().over(w) - 1).cast("int").alias("idx"))


# ------------------------------------------------------------------ splits

def _hash_unit(seed: int, id_col: str = "id") -> Column:
    return line_unit(seed, F.col(id_col))


def split_loan_file(spark: SparkSession, data_dir: str, test_rows: int = 1000,
                    seed: int = 0) -> DataFrame:
    """Train/test split with about ``test_rows`` test rows.

    Each id goes to test when its seeded hash falls below
    min(1, test_rows / n), so copies of a row land together and reruns give
    the same split.  Both parts are written as CSV with a header.
    """
    raw = raw_loans(spark, data_dir)
    n = raw.count()
    p = min(1.0, test_rows / n) if n else 0.0
    labelled = raw.withColumn("split", F.when(_hash_unit(seed) < F.lit(p), "test")
                              .otherwise("train"))
    out = work_path(spark, "loan_split")
    for part in ("train", "test"):
        write_csv(labelled.filter(F.col("split") == part).drop("split"), f"{out}/{part}")
    return labelled.select("id", "split")


def train_test(spark: SparkSession, data_dir: str, train_share: float = 0.9,
               seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """90/10 reproducible split by id, encoded, rows with a NULL feature left out."""
    enc = clean_loans(spark, data_dir)
    full = L.complete_rows(enc)
    u = _hash_unit(seed)
    return full.filter(u < train_share), full.filter(u >= train_share)


# ------------------------------------------------------------------ classifiers

def _estimator(name: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC,
                                           LogisticRegression)
    from pyspark.ml.feature import VectorAssembler
    clf = {"logistic": LogisticRegression(featuresCol="features", labelCol="label"),
           "svm": LinearSVC(featuresCol="features", labelCol="label"),
           "tree": DecisionTreeClassifier(featuresCol="features", labelCol="label",
                                          seed=0)}[name]
    return Pipeline(stages=[VectorAssembler(inputCols=L.FEATURES, outputCol="features"), clf]), clf


def tune(train: DataFrame, name: str, folds: int = 3, seed: int = 0):
    """3-fold grid search on area under ROC; returns (best model, grid rows)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    pipe, clf = _estimator(name)
    param, values = GRIDS[name]
    grid = ParamGridBuilder().addGrid(clf.getParam(param), values).build()
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed,
                        parallelism=4,
                        evaluator=BinaryClassificationEvaluator(labelCol="label",
                                                                metricName="areaUnderROC"))
    model = cv.fit(train)
    best = max(range(len(values)), key=lambda i: model.avgMetrics[i])
    rows = [(name, param, float(v), float(m), i == best)
            for i, (v, m) in enumerate(zip(values, model.avgMetrics))]
    return model.bestModel, rows


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    import sys
    tag = input_tag(spark, f"{data_dir.rstrip('/')}/loan_applications.parquet", L,
                    sys.modules[__name__])
    return f"{shared_dir(spark)}/loan_models/{tag}"


def _fit_all(spark: SparkSession, data_dir: str):
    train, test = train_test(spark, data_dir)
    train = train.persist()
    try:
        fitted = {name: tune(train, name) for name in MODEL_NAMES}
        balance = train.agg(F.count_if(F.col("label") == 1.0).alias("good"),
                            F.count(F.lit(1)).alias("total")).first()
    finally:
        train.unpersist()
    return fitted, test, balance


def loan_default_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and fit the three classifiers, save them, and report per-label
    precision, recall and F1 on the held-out rows.  Also writes each
    model's confusion matrix, the metrics and the training class balance."""
    fitted, test, balance = _fit_all(spark, data_dir)
    models = _model_dir(spark, data_dir)
    out = work_path(spark, "loan_models")
    metrics = None
    for name, (model, _) in fitted.items():
        model.write().overwrite().save(f"{models}/{name}")
        scored = model.transform(test).select("label", "prediction")
        write_table(L.confusion_matrix(scored), f"{out}/confusion/{name}")
        m = L.class_metrics(scored).select(F.lit(name).alias("model"), "*")
        metrics = m if metrics is None else metrics.unionByName(m)
    write_table(metrics, f"{out}/metrics")
    spark.createDataFrame([(balance["good"], balance["total"] - balance["good"],
                            balance["total"])], "good long, other long, total long") \
        .write.mode("overwrite").parquet(f"{out}/train_balance")
    return spark.read.parquet(f"{out}/metrics")


def loan_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-validated area under ROC for every grid value."""
    train, _ = train_test(spark, data_dir)
    train = train.persist()
    try:
        rows = [r for name in MODEL_NAMES for r in tune(train, name)[1]]
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, param string, value double, "
                                       "mean_auc double, chosen boolean")


def _saved_model(spark: SparkSession, data_dir: str, name: str):
    """The tuned classifier ``name`` of ``loan_default_models``; fitted, by itself, if it isn't stored."""
    from pyspark.ml import PipelineModel
    path = f"{_model_dir(spark, data_dir)}/{name}"
    if not path_exists(spark, path):
        train = train_test(spark, data_dir)[0].persist()
        try:
            tune(train, name)[0].write().overwrite().save(path)
        finally:
            train.unpersist()
    return PipelineModel.load(path)


def score_saved_loan_model(spark: SparkSession, data_dir: str,
                           model: str = "logistic") -> DataFrame:
    """Load a saved model, encode every loan and write its predicted label.

    Rows with a NULL feature are left out and their number is written next
    to the predictions."""
    if model not in MODEL_NAMES:
        raise ValueError(f"unknown model {model!r}")
    fitted = _saved_model(spark, data_dir, model)
    enc = clean_loans(spark, data_dir)
    usable = L.complete_rows(enc)
    out = work_path(spark, f"loan_scores_{model}")
    preds = fitted.transform(usable).select("id", "prediction")
    write_csv(preds, f"{out}/predictions", single_file=True)
    left_out = enc.count() - usable.count()
    spark.createDataFrame([(left_out,)], "left_out long").write.mode("overwrite") \
        .json(f"{out}/left_out")
    return spark.read.option("header", True).schema("id long, prediction double") \
        .csv(f"{out}/predictions")


def export_logistic_table(model) -> list[tuple[str, float]]:
    """A fitted logistic pipeline as (term, weight) rows: one per feature
    and one named '(intercept)'."""
    lr = model.stages[-1]
    rows = [(f, float(w)) for f, w in zip(L.FEATURES, lr.coefficients.toArray())]
    return rows + [("(intercept)", float(lr.intercept))]


def score_with_table(encoded: DataFrame, table: DataFrame) -> DataFrame:
    """Score rows from a (term, weight) table: probability is the sigmoid of
    intercept + weights . features.  The table has one row per feature
    (bounded by the schema), so it is read once and inlined as constants."""
    weights = dict(table.select("term", "weight").collect())
    margin = F.lit(weights.get("(intercept)", 0.0))
    for f in L.FEATURES:
        margin = margin + F.lit(weights.get(f, 0.0)) * F.col(f).cast("double")
    prob = 1.0 / (1.0 + F.exp(-margin))
    return encoded.select("id", prob.alias("probability"),
                          F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def loan_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tuned logistic model as a coefficient table, store it, and
    score every complete cleaned loan in bulk from that table."""
    fitted = _saved_model(spark, data_dir, "logistic")
    out = work_path(spark, "loan_model_table")
    table = spark.createDataFrame(export_logistic_table(fitted), "term string, weight double")
    write_table(table, f"{out}/model")
    return score_with_table(L.complete_rows(clean_loans(spark, data_dir)),
                            spark.read.parquet(f"{out}/model"))


def loan_risk_at_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each loan of the newest year turns out good, by a model of all
    earlier years that knows only what an application holds.

    A field that is missing or can't be read counts as 0 and sets a flag of its own, so no
    loan is left out.  The model and the area under the ROC curve are stored."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    loans = clean_loans(spark, data_dir)
    known = [x for x in L.FEATURES if x not in KNOWN_LATER and x != "issue_dInt"]
    # Incomes and balances spread over powers of ten.
    fields = [F.signum(c) * F.log1p(F.abs(c)) for c in (F.coalesce(F.col(x).cast("double"), F.lit(0.0)) for x in known)]
    loans = cut_lineage(loans.select(
        "id", "label", F.col("issue_dInt").alias("year"), *[c.alias(x) for x, c in zip(known, fields)],
        *[F.isnull(x).cast("double").alias(f"{x}_missing") for x in known]))
    newest = loans.agg(F.max("year")).first()[0]
    inputs = [*known, *[f"{x}_missing" for x in known]]
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="raw"),
                             StandardScaler(inputCol="raw", outputCol="features"),
                             LogisticRegression(regParam=0.01)]).fit(loans.filter(F.col("year") < newest))
    out = work_path(spark, "loan_risk")
    model.write().save(f"{out}/model")
    scored = cut_lineage(model.transform(loans.filter(F.col("year") == newest).dropDuplicates(["id"])).select(
        "id", "label", vector_to_array("probability")[1].alias("good_probability")))
    area = BinaryClassificationEvaluator(rawPredictionCol="good_probability").evaluate(scored)
    spark.createDataFrame([(area,)], "area_under_roc double").write.json(f"{out}/quality")
    return scored


NODE_COLUMNS = "node_id int, feature string, threshold double, left_id int, right_id int, prediction double"


def export_tree_nodes(model) -> list[tuple]:
    """A fitted tree pipeline as rows of ``NODE_COLUMNS``, from the root down.

    A row goes left if its feature is at most the threshold; leaves have a prediction."""
    rows, ahead = [], [model.stages[-1]._call_java("rootNode")]
    for node_id, node in enumerate(ahead):
        if node.subtreeDepth():
            split = node.split()
            rows.append((node_id, L.FEATURES[split.featureIndex()], split.threshold(), len(ahead), len(ahead) + 1, None))
            ahead += [node.leftChild(), node.rightChild()]
        else:
            rows.append((node_id, None, None, None, None, node.prediction()))
    return rows


def score_with_nodes(encoded: DataFrame, table: DataFrame) -> DataFrame:
    """``id``, ``label``, the ``leaf`` that each row reaches and its ``prediction``.

    The tree is read once and sent to the tasks, where all rows of a batch go down one
    level at a time."""
    nodes = table.orderBy("node_id").toPandas()
    column = np.array([L.FEATURES.index(x) if isinstance(x, str) else -1 for x in nodes["feature"]])
    threshold, left, right, prediction = (nodes[x].to_numpy("float64") for x in (
        "threshold", "left_id", "right_id", "prediction"))

    def walk(batches):
        for rows in batches:
            values = rows[L.FEATURES].to_numpy("float64")
            at = np.zeros(len(rows), np.int64)
            while len(inner := np.flatnonzero(column[at] >= 0)):
                node = at[inner]
                goes_left = values[inner, column[node]] <= threshold[node]
                at[inner] = np.where(goes_left, left[node], right[node])
            yield rows[["id", "label"]].assign(leaf=at, prediction=prediction[at])

    return encoded.select("id", "label", *L.FEATURES).mapInPandas(
        walk, "id bigint, label double, leaf int, prediction double")


def loan_model_table_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tuned decision tree as a table of nodes, score every complete cleaned
    loan from that table, and count the loans that reach each node.

    The node table, the predictions and the number of rows left out are stored."""
    out = work_path(spark, "loan_model_tree")
    write_table(spark.createDataFrame(export_tree_nodes(_saved_model(spark, data_dir, "tree")), NODE_COLUMNS),
                f"{out}/model")
    nodes = spark.read.parquet(f"{out}/model")
    encoded = clean_loans(spark, data_dir)
    write_table(score_with_nodes(L.complete_rows(encoded), nodes), f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    spark.createDataFrame([(encoded.count() - scored.count(),)], "left_out long").write.json(f"{out}/left_out")

    tree = nodes.collect()
    above = {child: r["node_id"] for r in tree for child in (r["left_id"], r["right_id"])}
    ways = []
    for node in (r["node_id"] for r in tree if r["feature"] is None):
        leaf = node
        while node is not None:
            ways.append((leaf, node))
            node = above.get(node)
    leaves = scored.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("good"))
    counts = (leaves.join(spark.createDataFrame(ways, "leaf int, node_id int"), "leaf").groupBy("node_id")
              .agg(F.sum("n").alias("loans"), F.sum("good").alias("good_loans")))
    return nodes.join(counts, "node_id", "left").na.fill(0, ["loans", "good_loans"])


# ------------------------------------------------------------------ checking SQL

_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _safe_int(x: str) -> str:
    return f"COALESCE(CASE WHEN regexp_full_match({x}, {_INT}) THEN TRY_CAST({x} AS INTEGER) END, 0)"


def _safe_double(x: str) -> str:
    return f"COALESCE(CASE WHEN regexp_full_match({x}, {_DEC}) THEN TRY_CAST({x} AS DOUBLE) END, 0.0)"


def _year(x: str) -> str:
    return (f"CASE WHEN {x} IS NOT NULL AND len(string_split({x}, '-')) = 2 THEN "
            f"{_safe_int(f'split_part({x}, chr(45), 2)')} ELSE 2015 END")


def _flag(x: str, v: str, t: str) -> str:
    return f"CAST(CASE WHEN {x} = '{v}' THEN 1 ELSE 0 END AS {t})"


_FIRST_TERM = "split_part(trim(term), ' ', 1)"
_EMP_FIRST = "split_part(emp_length, ' ', 1)"
_CLEAN_COLS = [
    f"CASE WHEN regexp_full_match({_FIRST_TERM}, {_INT}) THEN TRY_CAST({_FIRST_TERM} AS INTEGER) "
    "END AS termInt",
    "ascii(grade) - 65 AS gradeInt",
    "CASE WHEN sub_grade IS NULL THEN NULL WHEN regexp_full_match(substr(sub_grade, 2, 1), "
    "'[0-9]') THEN CAST(substr(sub_grade, 2, 1) AS INTEGER) ELSE 0 END AS subgradeInt",
    "CASE WHEN loan_status IN ('Current', 'Fully Paid') THEN 1.0 ELSE 0.0 END AS label",
    "CASE WHEN emp_length IS NULL THEN NULL WHEN emp_length = '10+ years' THEN 11 "
    "WHEN emp_length = '< 1 year' THEN 1 WHEN emp_length = 'n/a' THEN 0 "
    f"WHEN len(string_split(emp_length, ' ')) = 2 THEN {_safe_int(_EMP_FIRST)} ELSE 0 END "
    "AS emp_length_int",
    f"{_safe_double('annual_inc')} AS annual_incInt",
    f"{_year('issue_d')} AS issue_dInt",
    f"{_flag('verification_status', 'Not Verified', 'DOUBLE')} AS verification_status_double",
    f"{_flag('pymnt_plan', 'y', 'DOUBLE')} AS pymnt_plan_double",
    f"{_safe_double('dti')} AS dti_double",
    f"CAST({_safe_int('delinq_2yrs')} AS DOUBLE) AS delinq_2yrs_int",
    f"{_safe_int("replace(zip_code, 'x', '')")} AS zip_code_int",
    f"{_year('earliest_cr_line')} AS earliest_cr_line_int",
    f"CAST({_safe_int('inq_last_6mths')} AS DOUBLE) AS inq_last_6mths_int",
    f"{_safe_int('open_acc')} AS open_acc_int",
    f"{_safe_int('pub_rec')} AS pub_rec_int",
    f"{_safe_double('revol_bal')} AS revol_bal_double",
    f"{_safe_double('revol_util')} AS revol_util_double",
    f"{_safe_int('total_acc')} AS total_acc_int",
] + [f"{_safe_double(c)} AS {c}_double" for c in (
    "out_prncp", "total_pymnt", "total_rec_prncp", "total_rec_int", "total_rec_late_fee",
    "recoveries", "collection_recovery_fee")] + [
    f"{_safe_int('policy_code')} AS policy_code_int",
    f"{_flag('application_type', 'Individual', 'INTEGER')} AS application_type_int",
]

CLEAN_LOANS_SQL = "SELECT id, " + ", ".join(_CLEAN_COLS) + " FROM loan_applications"

LOAN_CLASS_BALANCE_SQL = (
    f"SELECT count(*) FILTER (WHERE label = 1.0) AS good, count(*) FILTER (WHERE label <> 1.0) "
    f"AS other, count(*) AS total FROM ({CLEAN_LOANS_SQL})")

LOAN_PURPOSE_INDEX_SQL = (
    "SELECT purpose, rows, (row_number() OVER (ORDER BY rows DESC, purpose) - 1)::INTEGER AS idx "
    "FROM (SELECT purpose, count(*) AS rows FROM loan_applications WHERE purpose IS NOT NULL "
    "GROUP BY purpose)")

SPLIT_LOAN_FILE_SQL = (
    "SELECT id, CASE WHEN (('0x' || substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT "
    "/ 4294967296.0) < least(1.0, 1000.0 / (SELECT count(*) FROM loan_applications)) "
    "THEN 'test' ELSE 'train' END AS split FROM loan_applications")


def _corr_sql() -> str:
    cols = L.ENCODED
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    ranks = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) "
                      f"/ 2.0 AS {c}" for c in cols)
    parts = []
    for method, src in (("pearson", "rows"), ("spearman", "ranked")):
        for a in cols:
            for b in cols:
                parts.append(
                    f"SELECT '{method}' AS method, '{a}' AS a, '{b}' AS b, CASE WHEN "
                    f"stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL ELSE "
                    f"corr({a}, {b}) END AS r FROM {src}")
    return (f"WITH rows AS (SELECT * FROM ({CLEAN_LOANS_SQL}) WHERE {complete}), "
            f"ranked AS (SELECT {ranks} FROM rows) " + " UNION ALL ".join(parts))


LOAN_FEATURE_CORRELATIONS_SQL = _corr_sql()
