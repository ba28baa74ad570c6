"""Loan-table cleaning, profiling and classification.

The encoder is one ``select`` of built-in expressions built from a column
spec (input, encoder, output, type), so it stays inside whole-stage code
generation.  Correlations use ``pyspark.ml.stat.Correlation`` (distributed
ranks for Spearman, ties averaged); only the k x k matrix reaches the driver,
where the greedy feature choice reads it.  Classifiers are ``pyspark.ml``
pipelines tuned with ``CrossValidator``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.scalar import DECIMAL_RE, SIGNED_INT_RE

GOOD_STATUSES = ["Current", "Fully Paid"]


def safe_int(c: Column, kind: str = "int") -> Column:
    """Optional sign and digits gives the value; anything else, NULL or
    overflow gives 0."""
    return F.coalesce(F.when(c.rlike(SIGNED_INT_RE), c.try_cast(kind)), F.lit(0).cast(kind))


def safe_double(c: Column) -> Column:
    """A plain decimal number gives its value; anything else gives 0.0."""
    return F.coalesce(F.when(c.rlike(DECIMAL_RE), c.try_cast("double")), F.lit(0.0))


def term_months(c: Column) -> Column:
    first = F.substring_index(F.trim(c), " ", 1)
    return F.when(first.rlike(SIGNED_INT_RE), first.try_cast("int"))


def grade_ordinal(c: Column) -> Column:
    return F.when(c.isNotNull(), F.ascii(c) - 65)


def subgrade_digit(c: Column) -> Column:
    second = F.substring(c, 2, 1)
    return F.when(c.isNotNull(), F.when(second.rlike("^[0-9]$"), second.cast("int"))
                  .otherwise(F.lit(0)))


def employment_years(c: Column) -> Column:
    parts = F.split(c, " ", -1)
    two_words = F.when(F.size(parts) == 2, safe_int(F.get(parts, 0))).otherwise(F.lit(0))
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(c == "10+ years", F.lit(11)).when(c == "< 1 year", F.lit(1))
            .when(c == "n/a", F.lit(0)).otherwise(two_words))


def year_from_label(c: Column, default: int = 2015) -> Column:
    """``MON-yyyy`` gives the year (0 if not a number); any other shape,
    NULL included, gives ``default``."""
    parts = F.split(c, "-", -1)
    return F.when(c.isNotNull() & (F.size(parts) == 2), safe_int(F.get(parts, 1))) \
        .otherwise(F.lit(default))


def status_label(c: Column) -> Column:
    return F.when(c.isin(GOOD_STATUSES), F.lit(1.0)).otherwise(F.lit(0.0))


def equals_flag(c: Column, value: str, kind: str) -> Column:
    return F.when(c.eqNullSafe(F.lit(value)), F.lit(1)).otherwise(F.lit(0)).cast(kind)


def zip_prefix(c: Column) -> Column:
    return safe_int(F.translate(c, "x", ""))


# (input column, output column, expression builder) in output order.
CLEAN_SPEC: list[tuple[str, str, object]] = [
    ("term", "termInt", term_months),
    ("grade", "gradeInt", grade_ordinal),
    ("sub_grade", "subgradeInt", subgrade_digit),
    ("loan_status", "label", status_label),
    ("emp_length", "emp_length_int", employment_years),
    ("annual_inc", "annual_incInt", safe_double),
    ("issue_d", "issue_dInt", year_from_label),
    ("verification_status", "verification_status_double",
     lambda c: equals_flag(c, "Not Verified", "double")),
    ("pymnt_plan", "pymnt_plan_double", lambda c: equals_flag(c, "y", "double")),
    ("dti", "dti_double", safe_double),
    ("delinq_2yrs", "delinq_2yrs_int", lambda c: safe_int(c).cast("double")),
    ("zip_code", "zip_code_int", zip_prefix),
    ("earliest_cr_line", "earliest_cr_line_int", year_from_label),
    ("inq_last_6mths", "inq_last_6mths_int", lambda c: safe_int(c).cast("double")),
    ("open_acc", "open_acc_int", safe_int),
    ("pub_rec", "pub_rec_int", safe_int),
    ("revol_bal", "revol_bal_double", safe_double),
    ("revol_util", "revol_util_double", safe_double),
    ("total_acc", "total_acc_int", safe_int),
    ("out_prncp", "out_prncp_double", safe_double),
    ("total_pymnt", "total_pymnt_double", safe_double),
    ("total_rec_prncp", "total_rec_prncp_double", safe_double),
    ("total_rec_int", "total_rec_int_double", safe_double),
    ("total_rec_late_fee", "total_rec_late_fee_double", safe_double),
    ("recoveries", "recoveries_double", safe_double),
    ("collection_recovery_fee", "collection_recovery_fee_double", safe_double),
    ("policy_code", "policy_code_int", safe_int),
    ("application_type", "application_type_int", lambda c: equals_flag(c, "Individual", "int")),
]

ENCODED = [out for _, out, _ in CLEAN_SPEC]
FEATURES = [c for c in ENCODED if c != "label"]


def clean_loans(raw: DataFrame, id_col: str = "id") -> DataFrame:
    """Encode raw text loans into 27 numeric features and the label."""
    return raw.select(F.col(id_col), *[fn(F.col(src)).alias(dst) for src, dst, fn in CLEAN_SPEC])


def complete_rows(encoded: DataFrame, cols: Sequence[str] = ENCODED) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return encoded.filter(cond)


def correlation_matrix(df: DataFrame, cols: Sequence[str], method: str) -> list[list[float]]:
    """The k x k Pearson or Spearman matrix of ``cols`` (NaN for constants)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(
        df.select(*[F.col(c).cast("double") for c in cols]))
    m = Correlation.corr(vec, "_v", method).first()[0]
    return m.toArray().tolist()


def constant_columns(df: DataFrame, cols: Sequence[str]) -> set[str]:
    """Columns whose minimum equals their maximum (one aggregation)."""
    row = df.agg(*[(F.min(c) == F.max(c)).alias(c) for c in cols]).first()
    return {c for c in cols if row[c] is not False}


def correlation_rows(spark: SparkSession, matrix: list[list[float]], cols: Sequence[str],
                     method: str, constant: set[str] = frozenset()) -> DataFrame:
    """Long form of a matrix; NULL for NaN and for pairs with a constant column."""
    rows = [(method, a, b, None if (v is None or math.isnan(v) or a in constant
                                     or b in constant) else float(v))
            for i, a in enumerate(cols) for j, b in enumerate(cols) for v in [matrix[i][j]]]
    return spark.createDataFrame(rows, "method string, a string, b string, r double")


def greedy_selection(matrix: list[list[float]], cols: Sequence[str], target: str,
                     stop_below: float = 0.1, redundant_above: float = 0.8) -> list[tuple]:
    """Visit features by falling |rho| with the target (ties in column
    order), stop at the first below ``stop_below``; choose each unless its
    |rho| with a chosen feature exceeds ``redundant_above``.  Constant
    columns (NaN correlations) are never chosen."""
    t = list(cols).index(target)
    cands = [(i, matrix[i][t]) for i, c in enumerate(cols) if c != target]
    cands = [(i, r) for i, r in cands if r is not None and not math.isnan(r)]
    cands.sort(key=lambda ir: (-abs(ir[1]), ir[0]))
    chosen: list[int] = []
    out = []
    for i, r in cands:
        if abs(r) < stop_below:
            break
        if any(abs(matrix[i][j]) > redundant_above for j in chosen):
            continue
        chosen.append(i)
        out.append((cols[i], len(chosen), float(r)))
    return out


def class_metrics(scored: DataFrame, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn, precision, recall and F1 for each label value, from one
    aggregation of the confusion counts (0 when a denominator is 0)."""
    labels = F.array(F.lit(0.0), F.lit(1.0))
    per = scored.select(F.explode(labels).alias("cls"), F.col(label).alias("_y"),
                        F.col(prediction).alias("_p"))
    agg = per.groupBy("cls").agg(
        F.count_if((F.col("_y") == F.col("cls")) & (F.col("_p") == F.col("cls"))).alias("tp"),
        F.count_if((F.col("_y") != F.col("cls")) & (F.col("_p") == F.col("cls"))).alias("fp"),
        F.count_if((F.col("_y") == F.col("cls")) & (F.col("_p") != F.col("cls"))).alias("fn"))
    p = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))) \
        .otherwise(0.0)
    r = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))) \
        .otherwise(0.0)
    return agg.select(F.col("cls").alias("label"), F.col("tp").cast("bigint"),
                      F.col("fp").cast("bigint"), F.col("fn").cast("bigint"),
                      p.alias("precision"), r.alias("recall")) \
        .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                 2 * F.col("precision") * F.col("recall")
                                 / (F.col("precision") + F.col("recall"))).otherwise(0.0))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Count for each (actual, predicted) pair of 0.0/1.0, zero-filled."""
    grid = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"))
                     for a in (0.0, 1.0) for b in (0.0, 1.0)])
    counts = scored.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .count()
    cells = scored.sparkSession.range(1).select(F.inline(grid))
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).alias("count"))


# Raw columns kept and encodings added for the two smaller feature sets.
PRESETS = {
    "four": ["loan_amnt", "termInt", "gradeInt", "subgradeInt"],
    "ten": ["loan_amnt", "int_rate", "installment", "termInt", "gradeInt", "subgradeInt",
            "emp_length_int", "annual_incInt", "verification_status_double",
            "pymnt_plan_double"],
}


def append_features(raw: DataFrame, preset: str = "ten") -> DataFrame:
    """Keep the raw columns and add the encodings a preset needs."""
    wanted = set(PRESETS[preset])
    return raw.withColumns({dst: fn(F.col(src)) for src, dst, fn in CLEAN_SPEC if dst in wanted})


def index_category(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Category to index, the most frequent first, ties in code-point order
    (NULLs get no index).  Counting is one distributed aggregation; only the
    table of distinct categories is ordered, then joined back."""
    from pyspark.sql import Window
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("_n").desc(), F.col(col))
    idx = counts.select(col, (F.row_number().over(w) - 1).cast("double")
                        .alias(out or f"{col}_index"))
    return df.join(idx, col, "left")
