"""Models learned from the lending data with Spark ML.

* :func:`default_risk_classifier` - a logistic-regression default score for
  every staged application, trained on past outcomes (defaulted vs. repaid or
  performing) with a held-out test split by ``application_id``.
* :func:`customer_kmeans_segments` - five customer segments from standardised
  mean score, mean debt ratio and income. Spark ML's k-means gives the start;
  a few exact Lloyd steps on DataFrames then make every centre the mean of its
  members and every customer's centre its nearest one.

Training and scoring run distributed (tree aggregation inside Spark ML, plain
projections for scoring); only model coefficients and the k centres reach the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanpulse.config import as_date, ensure_checkpoint_dir
from loanpulse.functions import age_years

#: Loan statuses with a known outcome: defaulted (1) or repaid/performing (0).
DEFAULT_LABELS = {"defaulted": 1.0, "approved": 0.0, "disbursed": 0.0, "closed": 0.0}

_NUMERIC_FEATURES = [
    "f_score",
    "f_ratio",
    "f_log_amount",
    "f_log_income",
    "f_log_customer_income",
    "f_rate",
    "f_amount_to_income",
    "f_age",
]


def _at_least_zero(amount):
    """Negative amounts as zero; a missing amount stays missing."""
    return F.when(amount > 0, amount).when(amount <= 0, F.lit(0.0))


def application_features(staged_applications: DataFrame, products: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Feature columns per staged application (no outcome or review columns used)."""
    prod = products.select(F.col("product_id").alias("_pid"), "product_type", "base_interest_rate")
    cust = customers.select(
        F.col("customer_id").alias("_cid"),
        F.col("annual_income").alias("_cust_income"),
        age_years("date_of_birth", F.lit(as_date(as_of))).alias("_age"),
    )
    apps = staged_applications.join(prod, F.col("product_id") == F.col("_pid"), "left").join(
        cust, F.col("customer_id") == F.col("_cid"), "left"
    )
    score = F.col("credit_score").cast("double")
    clipped = F.when((score >= 300) & (score <= 850), score)
    amount = F.col("requested_amount").cast("double")
    income = F.col("annual_income").cast("double")
    return apps.select(
        "application_id",
        "loan_status",
        clipped.alias("f_score"),
        F.col("debt_to_income_ratio").cast("double").alias("f_ratio"),
        F.log1p(_at_least_zero(amount)).alias("f_log_amount"),
        F.log1p(_at_least_zero(income)).alias("f_log_income"),
        F.log1p(_at_least_zero(F.col("_cust_income").cast("double"))).alias("f_log_customer_income"),
        F.col("base_interest_rate").cast("double").alias("f_rate"),
        F.try_divide(amount, F.when(income > 0, income)).alias("f_amount_to_income"),
        F.col("_age").cast("double").alias("f_age"),
        F.coalesce(F.lower(F.trim("employment_status")), F.lit("unknown")).alias("c_employment"),
        F.coalesce(F.col("product_type"), F.lit("unknown")).alias("c_product_type"),
    )


def _label(status_col):
    expr = None
    for status, value in DEFAULT_LABELS.items():
        expr = F.when(status_col == status, value) if expr is None else expr.when(status_col == status, value)
    return expr


def is_test_row(application_id) -> F.Column:
    """Held-out rows: application ids divisible by five."""
    return (F.col(application_id) % 5) == 0


def fit_default_model(features: DataFrame, reg_param: float = 0.001):
    """Fit the default-risk pipeline on labelled, non-test rows."""
    labelled = features.withColumn("label", _label(F.col("loan_status"))).where(F.col("label").isNotNull())
    train = labelled.where(~is_test_row("application_id"))
    imputed = [c + "_i" for c in _NUMERIC_FEATURES]
    stages = [
        Imputer(inputCols=_NUMERIC_FEATURES, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=["c_employment", "c_product_type"], outputCols=["i_employment", "i_product"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["i_employment", "i_product"], outputCols=["o_employment", "o_product"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=imputed + ["o_employment", "o_product"]
            + [c + "_missing" for c in _NUMERIC_FEATURES],
            outputCol="features",
            handleInvalid="keep",
        ),
        LogisticRegression(maxIter=100, regParam=reg_param, elasticNetParam=0.0, standardization=True),
    ]
    with_flags = train
    for c in _NUMERIC_FEATURES:
        with_flags = with_flags.withColumn(c + "_missing", F.col(c).isNull().cast("double"))
    return Pipeline(stages=stages).fit(with_flags)


def score_applications(model, features: DataFrame) -> DataFrame:
    """``(application_id, default_score)`` for every row of ``features``."""
    df = features
    for c in _NUMERIC_FEATURES:
        df = df.withColumn(c + "_missing", F.col(c).isNull().cast("double"))
    scored = model.transform(df)
    return scored.select("application_id", vector_to_array("probability")[1].alias("default_score"))


def default_risk_classifier(staged_applications: DataFrame, products: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Default score in [0, 1] (higher is riskier) for every staged application.

    The features are checkpointed to the shared folder once, so fitting and
    scoring do not each repeat the de-duplication and joins behind them.
    """
    ensure_checkpoint_dir(staged_applications.sparkSession)
    features = application_features(staged_applications, products, customers, as_of).checkpoint()
    model = fit_default_model(features)
    return score_applications(model, features)


def held_out_auc(scores: DataFrame, staged_applications: DataFrame) -> float:
    """Area under the ROC curve of the score on held-out labelled rows."""
    labelled = staged_applications.select("application_id", _label(F.col("loan_status")).alias("label")).where(
        F.col("label").isNotNull() & is_test_row("application_id")
    )
    joined = scores.join(labelled, "application_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="default_score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(joined)


# ---------------------------------------------------------------- k-means

_SEGMENT_FEATURES = ["avg_credit_score", "avg_debt_to_income_ratio", "annual_income"]


def _farthest(z: DataFrame, centres: list[list[float]], cols: list[str]) -> list[float] | None:
    """The customer farthest from its centre, or None if all lie on theirs."""
    _, best = _nearest(centres, cols)
    row = z.select(best.alias("far"), *cols).orderBy(F.desc("far"), *cols).first()
    return [float(row[c]) for c in cols] if row and row["far"] > 0 else None


def _nearest(centres: list[list[float]], cols: list[str]):
    """Column expressions: index of the nearest centre and the squared distance to it."""
    dists = [
        sum((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre))
        for centre in centres
    ]
    best = F.least(*dists)
    idx = None
    for i, d in enumerate(dists):
        idx = F.when(d == best, F.lit(i)) if idx is None else idx.when(d == best, F.lit(i))
    return idx, best


def customer_kmeans_segments(profile: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers with all three features: segment (0..k-1) and distance to its centre.

    Centres are refined until they stay where they are, so each is the mean of
    its members. A segment that loses all members starts anew at the customer
    farthest from its centre.
    """
    base = profile.where(
        F.col("avg_credit_score").isNotNull()
        & F.col("avg_debt_to_income_ratio").isNotNull()
        & F.col("annual_income").isNotNull()
    ).select("customer_id", *[F.col(c).cast("double").alias(c) for c in _SEGMENT_FEATURES])
    moments = base.agg(
        *[F.avg(c).alias("m_" + c) for c in _SEGMENT_FEATURES],
        *[F.stddev_pop(c).alias("s_" + c) for c in _SEGMENT_FEATURES],
    ).first()
    cols = ["z_" + c for c in _SEGMENT_FEATURES]
    z = base.select(
        "customer_id",
        *[
            ((F.col(c) - F.lit(moments["m_" + c])) / F.lit(moments["s_" + c] or 1.0)).alias("z_" + c)
            for c in _SEGMENT_FEATURES
        ],
    ).checkpoint()

    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features")
    model = kmeans.fit(VectorAssembler(inputCols=cols, outputCol="features").transform(z))
    centres = [list(map(float, c)) for c in model.clusterCenters()]

    moved = 1.0
    while moved > 1e-12:
        idx, _ = _nearest(centres, cols)
        means = (
            z.select(idx.alias("segment"), *cols)
            .groupBy("segment")
            .agg(*[F.avg(c).alias(c) for c in cols])
            .collect()
        )
        new = [list(c) for c in centres]
        for row in means:
            new[row["segment"]] = [float(row[c]) for c in cols]
        empty = set(range(len(centres))) - {row["segment"] for row in means}
        if means and empty and (far := _farthest(z, centres, cols)):
            new[min(empty)] = far
        moved = max(abs(a - b) for ca, cb in zip(centres, new) for a, b in zip(ca, cb))
        centres = new

    idx, best = _nearest(centres, cols)
    return z.select("customer_id", idx.cast("int").alias("segment"), F.sqrt(best).alias("distance"))


def segment_quality(segments: DataFrame) -> dict:
    """Number of segments and members per segment (for reports and tests)."""
    rows = segments.groupBy("segment").count().collect()
    return {int(r["segment"]): int(r["count"]) for r in rows}
