"""Loan jobs: encoder, counts and correlations against checking SQL;
classifiers against the majority class; a reloaded model and a model table
score the same as the fitted model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skein.operators import loans as L
from skein.plans import loans as LP
from tests.oracle import assert_same, duck

CASES = [
    (LP.clean_loans, LP.CLEAN_LOANS_SQL),
    (LP.loan_class_balance, LP.LOAN_CLASS_BALANCE_SQL),
    (LP.loan_purpose_index, LP.LOAN_PURPOSE_INDEX_SQL),
    (LP.split_loan_file, LP.SPLIT_LOAN_FILE_SQL),
    (LP.loan_feature_correlations, LP.LOAN_FEATURE_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_checking_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), sql, data_dir)


def test_encoder_values(spark):
    # Made-up loan rows for the test.
    row = {"id": 1, "term": " 36 months", "grade": "F", "sub_grade": "B3",
           "loan_status": "Fully Paid", "emp_length": "10+ years", "annual_inc": "3.5",
           "issue_d": "DEC-2018", "verification_status": "Not Verified", "pymnt_plan": "y",
           "zip_code": "98xx", "earliest_cr_line": "2016-04-01", "application_type": "INDIVIDUAL",
           "delinq_2yrs": "unknown", "open_acc": " 5"}
    cols = {src for src, _, _ in L.CLEAN_SPEC} | {"id"}
    full = {c: row.get(c) for c in cols}
    schema = ", ".join(f"{c} {'long' if c == 'id' else 'string'}" for c in sorted(cols))
    df = spark.createDataFrame([tuple(full[c] for c in sorted(cols))], schema)
    r = L.clean_loans(df).first()
    assert (r.termInt, r.gradeInt, r.subgradeInt, r.label) == (36, 5, 3, 1.0)
    assert (r.emp_length_int, r.annual_incInt, r.issue_dInt) == (11, 3.5, 2018)
    assert (r.verification_status_double, r.pymnt_plan_double, r.zip_code_int) == (1.0, 1.0, 98)
    assert (r.earliest_cr_line_int, r.application_type_int) == (2015, 0)
    assert r.delinq_2yrs_int == 0.0 and r.open_acc_int == 0 and r.dti_double == 0.0


def test_feature_selection_follows_the_rule(spark, sf001):
    got = LP.loan_feature_selection(spark, sf001).orderBy("rank").collect()
    corr = {(r[1], r[2]): r[3] for r in duck(sf001).execute(
        LP.LOAN_FEATURE_CORRELATIONS_SQL).fetchall() if r[0] == "spearman"}
    chosen = []
    for r in got:
        assert abs(r.rho_label - corr[(r.feature, "label")]) < 1e-6
        assert abs(r.rho_label) >= 0.1
        assert all(abs(corr[(r.feature, c)]) <= 0.8 for c in chosen)
        chosen.append(r.feature)
    assert chosen


def test_models_split_and_saved_scoring(spark, sf01):
    metrics = LP.loan_default_models(spark, sf01).collect()
    assert len(metrics) == 6
    _, test = LP.train_test(spark, sf01)
    n = test.count()
    majority = max(test.filter(F.col("label") == 1.0).count(), test.filter(F.col("label") == 0.0).count()) / n
    by_model = {}
    for r in metrics:
        assert abs(r.f1 - (2 * r.precision * r.recall / (r.precision + r.recall)
                           if r.precision + r.recall else 0.0)) < 1e-9
        by_model.setdefault(r.model, 0)
        by_model[r.model] += r.tp
    for model, correct in by_model.items():
        assert correct / n >= majority - 0.02, model
    saved = {r.id: r.prediction for r in LP.score_saved_loan_model(spark, sf01).collect()}
    fitted = LP._saved_model(spark, sf01, "logistic")
    enc = L.complete_rows(LP.clean_loans(spark, sf01))
    direct = {r.id: r.prediction for r in fitted.transform(enc).select("id", "prediction").collect()}
    assert saved == direct
    table = {r.id: r.prediction for r in LP.loan_model_table(spark, sf01).collect()}
    assert table == direct


def test_tuning_grid(spark, sf001):
    rows = LP.loan_model_tuning(spark, sf001).collect()
    assert len(rows) == 11
    for m in LP.MODEL_NAMES:
        assert sum(r.chosen for r in rows if r.model == m) == 1
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)


def test_node_table_predicts_what_the_tree_predicts(spark, sf001):
    complete = L.complete_rows(LP.clean_loans(spark, sf001))
    model = LP._estimator("tree")[0].fit(complete)
    nodes = spark.createDataFrame(LP.export_tree_nodes(model), LP.NODE_COLUMNS)
    children = [c for r in nodes.collect() for c in (r.left_id, r.right_id) if c is not None]
    assert sorted([0, *children]) == sorted(r.node_id for r in nodes.collect())
    got = LP.score_with_nodes(complete, nodes).groupBy("id", "prediction").count()
    want = model.transform(complete).groupBy("id", "prediction").count()
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert want.select("prediction").distinct().count() == 2


def test_risk_at_application_ignores_what_comes_later(spark, sf001, tmp_path):
    later = ["loan_status", "pymnt_plan", "out_prncp", "total_pymnt", "total_rec_prncp", "total_rec_int",
             "total_rec_late_fee", "recoveries", "collection_recovery_fee", "last_pymnt_amnt"]
    raw = spark.read.parquet(f"{sf001}/loan_applications.parquet")
    first = {r.id: r.good_probability for r in LP.loan_risk_at_application(spark, sf001).collect()}
    scored = F.col("id").isin(list(first))
    raw.withColumns({c: F.when(scored, F.lit("7")).otherwise(F.col(c)) for c in later}) \
        .write.parquet(f"{tmp_path}/loan_applications.parquet")
    again = {r.id: r.good_probability for r in LP.loan_risk_at_application(spark, str(tmp_path)).collect()}
    assert again.keys() == first.keys() and all(0 <= p <= 1 for p in first.values())
    assert all(abs(again[i] - first[i]) < 1e-6 for i in first)


@pytest.mark.parametrize("job,name", [(LP.loan_model_table_tree, "tree"), (LP.loan_model_table, "logistic")])
def test_a_model_table_fits_only_its_own_classifier(spark, odd, monkeypatch, job, name):
    fitted = []

    def fit(train, name):
        fitted.append(name)
        raise InterruptedError

    monkeypatch.setattr(LP, "path_exists", lambda *_: False)
    monkeypatch.setattr(LP, "tune", fit)
    with pytest.raises(InterruptedError):
        job(spark, odd)
    assert fitted == [name]
