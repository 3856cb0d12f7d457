"""Pricing and the lifetime-value variants.

Four LTV definitions exist and each is kept under its own name:

* ``ltv_steps``           net proceeds x running product of mixed-population
                          step rates, unrounded, NULL once a stage is empty.
* ``expected_ltv``        all-users reach probabilities, each amount rounded to
                          cents on its own; an empty stage is an error.
* ``cohort_ltv``          expected payments of the trial cohort x 3.49.
* ``capped_average_ltv``  mean over users of min(rows, 5) x net proceeds, over
                          raw rows.

No variant discounts future payments or reads a price from the events.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.ratios import guard_nonzero, round_decimal_half_up, round_ratio_half_up
from subfunnel.operators.funnel import expected_payments, step_rates

# Weekly list price, store commission and the resulting net proceeds per payment.
WEEKLY_PRICE = Decimal("4.99")
STORE_COMMISSION = Decimal("0.30")
NET_PROCEEDS = WEEKLY_PRICE * (1 - STORE_COMMISSION)  # 3.493
# Net proceeds as the notebook rounds them before multiplying.
ROUNDED_NET_PROCEEDS = Decimal("3.49")
PAYMENT_CAP = 5


def net_proceeds(price: Decimal = WEEKLY_PRICE, commission: Decimal = STORE_COMMISSION) -> Decimal:
    """Price less the store's share, exact."""
    return Decimal(price) * (1 - Decimal(commission))


def ltv_step_columns(names: Sequence[str], proceeds: Decimal = NET_PROCEEDS) -> tuple[list[Column], Column]:
    """step_k = m x c1 x ... x ck (left to right, doubles), and their sum.

    A NULL rate (empty stage) makes that step, every later step and the total
    NULL, as plain multiplication propagates NULL.
    """
    rates = step_rates(names, on_zero="null", what="LTV steps")
    steps, acc = [], F.lit(float(proceeds))
    for c in rates:
        acc = acc * c
        steps.append(acc)
    total = steps[0]
    for s in steps[1:]:
        total = total + s
    return steps, total


def ltv_steps(funnel: DataFrame, names: Sequence[str], proceeds: Decimal = NET_PROCEEDS) -> DataFrame:
    """Every step's amount and the total (see ltv_step_columns)."""
    steps, total = ltv_step_columns(names, proceeds)
    return funnel.select(*[s.alias(f"step_{k}") for k, s in enumerate(steps, start=1)], total.alias("ltv"))


def expected_ltv(funnel: DataFrame, names: Sequence[str], proceeds: Decimal = NET_PROCEEDS) -> DataFrame:
    """Rounded per-step and total expected LTV over the all-users funnel.

    step_k = round(m * nk / n0, 2) and expected_ltv = round(m * sum(nk) / n0, 2)
    are computed exactly and rounded on their own, so the steps need not add
    up to the total.  Any empty stage before the last fails the job.
    """
    depth = len(names) - 1
    guard = list(names[:depth])
    total = F.col(names[1])
    for k in range(2, depth + 1):
        total = total + F.col(names[k])
    cols = [F.lit(round_decimal_half_up(proceeds, 2)).alias("dev_proceeds")]
    for k in range(1, depth + 1):
        cols.append(guard_nonzero(round_ratio_half_up(names[k], names[0], 2, proceeds), guard, "expected LTV").alias(f"step_{k}"))
    cols.append(guard_nonzero(round_ratio_half_up(total, names[0], 2, proceeds), guard, "expected LTV").alias("expected_ltv"))
    return funnel.select(*cols)


def expected_payments_column(names: Sequence[str]) -> Column:
    """Expected paid steps per trial member, rates 0 on an empty stage."""
    return expected_payments(step_rates(names, on_zero="zero"))


def cohort_ltv(funnel: DataFrame, names: Sequence[str], proceeds: Decimal = ROUNDED_NET_PROCEEDS) -> DataFrame:
    """Expected payments of the trial cohort times the (rounded) net proceeds."""
    return funnel.select((F.lit(float(proceeds)) * expected_payments_column(names)).alias("ltv"))


def capped_average_ltv(raw: DataFrame, cap: int = PAYMENT_CAP, proceeds: Decimal = NET_PROCEEDS) -> DataFrame:
    """m x mean over users of min(rows, cap), counting every raw row.

    Trials, refunds, odd payment types and repeats all count; NULL ids are one
    user.  NULL on an empty table.
    """
    per_user = raw.groupBy("user_id").agg(F.count("*").alias("rows"))
    return per_user.agg((F.lit(float(proceeds)) * F.avg(F.least(F.col("rows"), F.lit(cap)))).alias("ltv"))
