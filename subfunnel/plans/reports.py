"""The exported tables of the trial-cohort funnel."""

from pyspark.sql import DataFrame, SparkSession

from subfunnel.operators import reports
from subfunnel.plans.funnels import population_funnel
from subfunnel.plans.sql import COHORT_FUNNEL_CTE


def sankey_edges(spark: SparkSession, root: str) -> DataFrame:
    """Ten retained/churned edges of the trial cohort for a flow diagram."""
    return reports.sankey_edges(population_funnel(spark, root, "cohort"))


SANKEY_EDGES_SQL = f"""WITH {COHORT_FUNNEL_CTE}
SELECT 'Trial' AS source, '1st Payment' AS target, n1 AS value, c1 AS conversion_rate FROM r
UNION ALL SELECT 'Trial', 'Churn after Trial', n0 - n1, 1 - c1 FROM r
UNION ALL SELECT '1st Payment', '2nd Payment', n2, c2 FROM r
UNION ALL SELECT '1st Payment', 'Churn after 1st', n1 - n2, 1 - c2 FROM r
UNION ALL SELECT '2nd Payment', '3rd Payment', n3, c3 FROM r
UNION ALL SELECT '2nd Payment', 'Churn after 2nd', n2 - n3, 1 - c3 FROM r
UNION ALL SELECT '3rd Payment', '4th Payment', n4, c4 FROM r
UNION ALL SELECT '3rd Payment', 'Churn after 3rd', n3 - n4, 1 - c4 FROM r
UNION ALL SELECT '4th Payment', '5th Payment', n5, c5 FROM r
UNION ALL SELECT '4th Payment', 'Churn after 4th', n4 - n5, 1 - c5 FROM r"""


def summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen metric rows of the trial-cohort funnel, rates and LTV."""
    return reports.summary_metrics(population_funnel(spark, root, "cohort"))


SUMMARY_METRICS_SQL = f"""WITH {COHORT_FUNNEL_CTE}
SELECT 'Trials' AS "Metric", CAST(n0 AS DOUBLE) AS "Value" FROM r
UNION ALL SELECT '1st payment', n1 FROM r UNION ALL SELECT '2nd payment', n2 FROM r
UNION ALL SELECT '3rd payment', n3 FROM r UNION ALL SELECT '4th payment', n4 FROM r
UNION ALL SELECT '5th payment', n5 FROM r
UNION ALL SELECT 'CR1', c1 FROM r UNION ALL SELECT 'CR2', c2 FROM r UNION ALL SELECT 'CR3', c3 FROM r
UNION ALL SELECT 'CR4', c4 FROM r UNION ALL SELECT 'CR5', c5 FROM r
UNION ALL SELECT 'Expected payments', c1 * (1 + c2 * (1 + c3 * (1 + c4 * (1 + c5)))) FROM r
UNION ALL SELECT 'Expected LTV', 3.49 * (c1 * (1 + c2 * (1 + c3 * (1 + c4 * (1 + c5))))) FROM r"""
