"""Funnel counts, step conversion rates, reach and drop-off.

A funnel is computed from a user rollup (see ``users.user_rollup``) as one
aggregation of conditional counts: no join, no scalar subquery, and a global
funnel needs only the rollup shuffle plus a single-partition final merge.

Notation: n0 is the base, nk the number of users with at least k payments,
ck = nk / n(k-1).  Three populations exist and they differ on dirty data:

* ``mixed``      n0 = users with a trial; nk counted over all users.
* ``all_users``  n0 = all users; nk over all users.
* ``cohort``     n0 = users with a trial; nk over those same users, where the
                 NULL id is a member whose count is always 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.ratios import guard_nonzero, ratio
from subfunnel.schema import STAGE_COLUMNS

POPULATIONS = ("mixed", "all_users", "cohort")


def stage_names(depth: int) -> list[str]:
    """Column names of stages 0..depth."""
    if depth == len(STAGE_COLUMNS) - 1:
        return list(STAGE_COLUMNS)
    return [f"n{k}" for k in range(depth + 1)]


def funnel_counts(
    rollup: DataFrame,
    population: str = "cohort",
    depth: int = 5,
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Stage counts n0..n_depth per segment (one row when ``by`` is empty).

    ``rollup`` has columns by..., user_id, recurrent_count, has_trial.  With
    the cohort population and segments, only segments with members appear;
    the other populations keep every segment present in the rollup.
    """
    if population not in POPULATIONS:
        raise ValueError(f"population must be one of {POPULATIONS}, got {population!r}")
    names = list(names) if names is not None else stage_names(depth)
    n = F.col("recurrent_count")
    src = rollup
    if population == "cohort":
        src = rollup.where(F.col("has_trial"))
        base = F.count("*")
        member = F.col("user_id").isNotNull()
    elif population == "mixed":
        base = F.count_if(F.col("has_trial"))
        member = F.lit(True)
    else:
        base = F.count("*")
        member = F.lit(True)
    aggs = [base.alias(names[0])] + [F.count_if(member & (n >= F.lit(k))).alias(names[k]) for k in range(1, depth + 1)]
    return src.groupBy(*by).agg(*aggs)


def step_rates(names: Sequence[str], on_zero: str = "null", what: str = "step conversion") -> list[Column]:
    """c1..cK over funnel columns ``names`` (n0..nK), with a zero policy."""
    return [ratio(names[k], names[k - 1], on_zero, what) for k in range(1, len(names))]


def expected_payments(rates: Sequence[Column]) -> Column:
    """c1 * (1 + c2 * (1 + ... * (1 + cK))): expected paid steps per member.

    This is the finite sum of the reach probabilities p1 + ... + pK written in
    nested form; with non-empty stages it equals the members' mean of
    min(count, K).
    """
    acc = None
    for c in reversed(list(rates)):
        acc = c if acc is None else c * (F.lit(1.0) + acc)
    return acc if acc is not None else F.lit(0.0)


def reach_probabilities(names: Sequence[str], on_zero: str = "error", what: str = "reach probability") -> list[Column]:
    """pk = nk / n0 for k = 1..K, as the running product of step rates.

    The product telescopes, but it is only defined when every earlier stage is
    non-empty, so each pk is guarded by n0..n(k-1) as well.
    """
    out = []
    for k in range(1, len(names)):
        p = F.col(names[k]).cast("double") / F.col(names[0]).cast("double")
        if on_zero == "error":
            p = guard_nonzero(p, list(names[:k]), what)
        elif on_zero == "null":
            cond = None
            for d in names[:k]:
                c = F.col(d) == 0
                cond = c if cond is None else cond | c
            p = F.when(cond, F.lit(None).cast("double")).otherwise(p)
        else:
            raise ValueError("reach probabilities support on_zero 'error' or 'null'")
        out.append(p)
    return out


def stage_dropoff(funnel: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Users lost at each step: drop_k = n(k-1) - nk."""
    names = list(names) if names is not None else list(STAGE_COLUMNS)
    return funnel.select(*[(F.col(names[k - 1]) - F.col(names[k])).alias(f"drop_{k}") for k in range(1, len(names))])
