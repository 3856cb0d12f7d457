"""Retention models over the trial cohort: sBG fit and projection, Kaplan-Meier, bootstrap."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_payment, is_trial
from subfunnel.operators import churn_model, cleaning, funnel, value
from subfunnel.plans.funnels import S, clean_rollup, population_funnel
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.sources.tables import payment_events

# Payment horizons of the sBG projection (five weeks, six months, a year).
SBG_HORIZONS = [5, 26, 52]
KM_STEPS = 12
# Bootstrap defaults: replicates, two-sided confidence and the generator seed.
BOOTSTRAP_REPLICATES = 2000
BOOTSTRAP_CONFIDENCE = 0.95
BOOTSTRAP_SEED = 20240101

FIT_SCHEMA = "trials long, alpha double, beta double, log_likelihood double"


def sbg_churn_fit(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood sBG parameters of the trial-cohort funnel."""
    f = population_funnel(spark, root, "cohort").coalesce(1)
    return f.mapInPandas(churn_model.fit_batches(list(S)), FIT_SCHEMA)


def sbg_ltv_projection(spark: SparkSession, root: str) -> DataFrame:
    """Expected payments and LTV per trial over 5, 26 and 52 weeks from the fitted sBG model."""
    fitted = sbg_churn_fit(spark, root)

    def project(batches):
        for pdf in batches:
            rows = []
            for _, r in pdf.iterrows():
                surv = churn_model.survival(float(r["alpha"]), float(r["beta"]), max(SBG_HORIZONS))
                for h in SBG_HORIZONS:
                    e = float(np.sum(surv[:h]))
                    rows.append((h, e, float(value.NET_PROCEEDS) * e))
            yield pd.DataFrame(rows, columns=["horizon_payments", "expected_payments", "ltv_per_trial"])

    return fitted.mapInPandas(project, "horizon_payments int, expected_payments double, ltv_per_trial double")


def kaplan_meier_retention(spark: SparkSession, root: str, steps: int = KM_STEPS) -> DataFrame:
    """Survival by payment number, treating members without time to renew as censored.

    A member could have made floor((E - trial_date) / 7) payments by the last
    observed event day E; with fewer, it churned at step count + 1, otherwise
    it is censored.  One pass builds the per-member rollup; at-risk and churn
    counts for all steps come from a single aggregation.
    """
    clean = cleaning.clean_events(payment_events(spark, root))
    last_day = clean.select(F.max("event_date")).scalar()
    members = (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.when(is_trial(), F.col("event_date"))).alias("trial_date"),
             F.count_if(is_payment()).alias("n"))
        .where(F.col("trial_date").isNotNull())
    )
    m = members.select("n", (F.col("n") < F.floor(F.datediff(last_day, F.col("trial_date")) / F.lit(7))).alias("churned"))
    aggs = []
    for k in range(1, steps + 1):
        ch = F.col("churned") & (F.col("n") == k - 1)
        aggs += [(F.count_if(F.col("n") >= k) + F.count_if(ch)).alias(f"r{k}"), F.count_if(ch).alias(f"c{k}")]
    g = m.agg(*aggs)
    rows, surv = [], None
    for k in range(1, steps + 1):
        factor = F.lit(1.0) - F.try_divide(F.col(f"c{k}").cast("double"), F.col(f"r{k}").cast("double"))
        surv = factor if surv is None else surv * factor
        rows.append(F.struct(F.lit(k).alias("payment_number"), F.col(f"r{k}").alias("at_risk"),
                             F.col(f"c{k}").alias("churned"), surv.alias("survival")))
    return g.select(F.inline(F.array(*rows)))


KAPLAN_MEIER_RETENTION_SQL = f"""WITH {CLEAN_CTE},
e AS (SELECT MAX(event_date) AS e FROM clean),
m AS (SELECT user_id, MIN(event_date) FILTER (WHERE payment_type = 'free_trial') AS trial_date,
             COUNT(*) FILTER (WHERE payment_type = 'recurrent') AS n
      FROM clean WHERE user_id IS NOT NULL GROUP BY user_id),
c AS (SELECT n, n < floor((e.e - trial_date) / 7) AS churned FROM m, e WHERE trial_date IS NOT NULL),
k AS (SELECT CAST(range AS INTEGER) AS payment_number FROM range(1, {KM_STEPS + 1})),
s AS (SELECT k.payment_number,
        (SELECT COUNT(*) FROM c WHERE n >= k.payment_number OR (churned AND n = k.payment_number - 1)) AS at_risk,
        (SELECT COUNT(*) FROM c WHERE churned AND n = k.payment_number - 1) AS churned
      FROM k)
SELECT payment_number, at_risk, churned,
  CASE WHEN COUNT(*) FILTER (WHERE at_risk = 0) OVER w > 0 THEN NULL
       ELSE exp(SUM(ln(1 - CAST(churned AS DOUBLE) / NULLIF(at_risk, 0))) OVER w) END AS survival
FROM s WINDOW w AS (ORDER BY payment_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def cohort_ltv_bootstrap_interval(
    spark: SparkSession,
    root: str,
    replicates: int = BOOTSTRAP_REPLICATES,
    confidence: float = BOOTSTRAP_CONFIDENCE,
    seed: int = BOOTSTRAP_SEED,
) -> DataFrame:
    """Percentile bootstrap interval of cohort LTV (3.49 x expected payments).

    Cohort LTV depends on the members only through how many reached each
    capped payment count 0..5, so resampling members with replacement is
    exactly a multinomial draw over those six groups.  Spark reduces the
    cohort to the six counts; the replicates are drawn from that one row.
    """
    r = funnel.funnel_counts(clean_rollup(spark, root), "cohort").coalesce(1)
    depth = len(S) - 1
    proceeds = float(value.ROUNDED_NET_PROCEEDS)

    def ltv_of(levels: np.ndarray) -> np.ndarray:
        # levels[..., j] = members whose capped count is j; returns LTV per row.
        reach = np.cumsum(levels[..., ::-1], axis=-1)[..., ::-1]  # reach[k] = members with count >= k
        e = np.zeros(levels.shape[:-1])
        for k in range(depth, 0, -1):
            base = reach[..., k - 1]
            c = np.divide(reach[..., k], base, out=np.zeros_like(e, dtype=float), where=base > 0)
            e = c * (1.0 + e) if k < depth else c
        return proceeds * e

    def boot(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                n = [int(row[c]) for c in S]
                levels = np.array([n[j] - (n[j + 1] if j < depth else 0) for j in range(depth + 1)], dtype=float)
                total = int(levels.sum())
                point = float(ltv_of(levels))
                if total == 0:
                    out.append((0, point, None, None, replicates, confidence))
                    continue
                rng = np.random.default_rng(seed)
                draws = rng.multinomial(total, levels / total, size=replicates).astype(float)
                ltvs = ltv_of(draws)
                lo, hi = np.quantile(ltvs, [(1 - confidence) / 2, 1 - (1 - confidence) / 2])
                out.append((total, point, float(lo), float(hi), replicates, confidence))
            yield pd.DataFrame(out, columns=["trials", "ltv", "lower", "upper", "replicates", "confidence"])

    return r.mapInPandas(boot, "trials long, ltv double, lower double, upper double, replicates int, confidence double")
