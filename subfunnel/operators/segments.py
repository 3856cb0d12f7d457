"""Per-event segment labels such as the marketing region."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.regions import DEFAULT_REGION, DEFAULT_REGIONS, region_of


def assign_region(
    clean: DataFrame,
    groups: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
    default: str = DEFAULT_REGION,
    keep: Sequence[str] = ("user_id", "payment_type"),
) -> DataFrame:
    """Label every event with the region of its own country.

    The label is per row, so a user whose rows name two countries lands in
    two regions.  Output: user_id, region, payment_type (plus ``keep``).
    """
    cols = [F.col(keep[0]), region_of("country", groups, default).alias("region")] + [F.col(c) for c in keep[1:]]
    return clean.select(*cols)
