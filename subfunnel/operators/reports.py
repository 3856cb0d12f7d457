"""Reshaping a funnel row into the exported tables.

Both tables are produced by one generator over the single funnel row, so they
cost nothing beyond the funnel itself and keep their row order.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.ratios import ratio
from subfunnel.operators.funnel import expected_payments
from subfunnel.operators.value import ROUNDED_NET_PROCEEDS
from subfunnel.schema import STAGE_COLUMNS

# Node labels of the flow diagram: the stages, then where churned users go.
STAGE_LABELS = ["Trial", "1st Payment", "2nd Payment", "3rd Payment", "4th Payment", "5th Payment"]
CHURN_LABELS = ["Churn after Trial", "Churn after 1st", "Churn after 2nd", "Churn after 3rd", "Churn after 4th"]
# Metric labels of the summary table, in export order.
COUNT_METRICS = ["Trials", "1st payment", "2nd payment", "3rd payment", "4th payment", "5th payment"]


def sankey_edges(funnel: DataFrame, names: Sequence[str] = STAGE_COLUMNS) -> DataFrame:
    """Two edges per step: retained (nk, ck) then churned (n(k-1) - nk, 1 - ck).

    Rates are 0 on an empty stage, so an empty stage has churn rate 1 and a
    zero-weight edge; zero-weight edges are kept.
    """
    depth = len(names) - 1
    if depth > len(CHURN_LABELS):
        raise ValueError(f"flow labels exist for at most {len(CHURN_LABELS)} steps")
    edges = []
    for k in range(1, depth + 1):
        c = ratio(names[k], names[k - 1], on_zero="zero")
        edges.append(F.struct(F.lit(STAGE_LABELS[k - 1]).alias("source"), F.lit(STAGE_LABELS[k]).alias("target"),
                              F.col(names[k]).cast("long").alias("value"), c.alias("conversion_rate")))
        edges.append(F.struct(F.lit(STAGE_LABELS[k - 1]).alias("source"), F.lit(CHURN_LABELS[k - 1]).alias("target"),
                              (F.col(names[k - 1]) - F.col(names[k])).cast("long").alias("value"),
                              (F.lit(1.0) - c).alias("conversion_rate")))
    return funnel.select(F.inline(F.array(*edges)))


def summary_metrics(
    funnel: DataFrame, names: Sequence[str] = STAGE_COLUMNS, proceeds: Decimal = ROUNDED_NET_PROCEEDS
) -> DataFrame:
    """Thirteen (Metric, Value) rows: counts, CR1..CR5, expected payments, LTV."""
    depth = len(names) - 1
    rates = [ratio(names[k], names[k - 1], on_zero="zero") for k in range(1, depth + 1)]
    e = expected_payments(rates)
    items = [(COUNT_METRICS[k], F.col(names[k]).cast("double")) for k in range(depth + 1)]
    items += [(f"CR{k}", rates[k - 1]) for k in range(1, depth + 1)]
    items += [("Expected payments", e), ("Expected LTV", F.lit(float(proceeds)) * e)]
    return funnel.select(
        F.inline(F.array(*[F.struct(F.lit(m).alias("Metric"), v.alias("Value")) for m, v in items]))
    )
