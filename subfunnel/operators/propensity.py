"""Propensity models on Spark ML: which users will convert or renew.

Categorical attributes, with NULL as a value of its own, are hashed into a fixed
number of features; a regularised logistic regression is trained on
a deterministic four-fifths split of users and evaluated on the held-out
fifth.  Training and scoring are distributed Spark ML stages.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.workspace import checkpointed

NULL_TOKEN = "<null>"
EMPTY_TOKEN = "<empty>"
HOLDOUT_BUCKETS = 5
HASHED_FEATURES = 1 << 12
# L2 strengths tried on the validation split.
REGULARISATION_GRID = (0.003, 0.03, 0.3, 3.0)


def _category(c: str) -> F.Column:
    """Category text with NULL and the empty string as their own named levels."""
    v = F.col(c).cast("string")
    return F.when(v.isNull(), F.lit(NULL_TOKEN)).when(v == F.lit(""), F.lit(EMPTY_TOKEN)).otherwise(v)


def holdout_flag(key: str, seed: int = 7) -> F.Column:
    """True for about one user in five, stable across runs and partitionings."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(HOLDOUT_BUCKETS)) == 0


def fit_and_score(
    examples: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
    key: str = "user_id",
    label: str = "label",
    regs: Sequence[float] = REGULARISATION_GRID,
    seed: int = 11,
) -> tuple[DataFrame, DataFrame]:
    """Train on the non-held-out rows and score every example.

    Returns (scores: key, score), (evaluation: one row with held-out AUC, log
    loss, the log loss of predicting the training label rate, and row counts).
    """
    filled = examples.select(
        key, F.col(label).cast("double").alias(label),
        *[_category(c).alias(c) for c in categorical],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric],
        holdout_flag(key).alias("_holdout"),
    )
    filled = checkpointed(filled)  # read by every fit and evaluation below
    # Hashing needs no list of the values, which for dirty text has no bound.
    hashed = FeatureHasher(inputCols=[*categorical, *numeric], outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol=label, elasticNetParam=0.0, maxIter=100)
    train = filled.where(~F.col("_holdout"))
    # Regularisation strength chosen on a validation split of the training users only.
    search = TrainValidationSplit(
        estimator=Pipeline(stages=[hashed, lr]),
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(regs)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol=label, metricName="logLoss"),
        trainRatio=0.8,
        seed=seed,
        parallelism=len(regs),
    )
    model = search.fit(train).bestModel
    scored = model.transform(filled).withColumn("score", vector_to_array("probability")[1])
    held = scored.where(F.col("_holdout"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=label, metricName="areaUnderROC").evaluate(held)
    rate = train.select(F.avg(label)).scalar()
    train_rows = train.select(F.count("*")).scalar()
    eps = 1e-15
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    q = F.least(F.greatest(rate, F.lit(eps)), F.lit(1 - eps))
    y = F.col(label)
    ev = held.agg(
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("holdout_log_loss"),
        F.avg(-(y * F.log(q) + (1 - y) * F.log(1 - q))).alias("baseline_log_loss"),
        F.count("*").alias("holdout_rows"),
        F.first(train_rows).alias("train_rows"),
    ).withColumn("holdout_auc", F.lit(float(auc)))
    return scored.select(key, "score"), ev
