"""Marketing regions of countries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default marketing regions: exact English country names per group, in the
# order they are tested (first match wins).  Anything else, NULL included,
# falls into DEFAULT_REGION.
DEFAULT_REGIONS: dict[str, list[str]] = {
    "Tier1": ["Australia", "Canada", "United Kingdom", "United States"],
    "RW": [
        "Austria", "Belgium", "Denmark", "Finland", "France", "Germany", "Iceland", "Ireland",
        "Italy", "Luxembourg", "Netherlands", "New Zealand", "Norway", "Sweden", "Switzerland",
    ],
    "Spanish": [
        "Bolivia", "Chile", "Dominican Republic", "Ecuador", "Panama", "Paraguay", "Puerto Rico",
        "Spain", "Uruguay", "Venezuela",
    ],
}
DEFAULT_REGION = "Other"


def mapped_countries(groups: Mapping[str, Sequence[str]] = DEFAULT_REGIONS) -> list[str]:
    """Every country name that some group names."""
    return [c for names in groups.values() for c in names]


def region_of(
    country: str | Column = "country",
    groups: Mapping[str, Sequence[str]] = DEFAULT_REGIONS,
    default: str = DEFAULT_REGION,
) -> Column:
    """Region label of a country column: case-sensitive, untrimmed, first match wins."""
    c = F.col(country) if isinstance(country, str) else country
    expr = None
    for region, names in groups.items():
        cond = c.isin(list(names))
        expr = F.when(cond, F.lit(region)) if expr is None else expr.when(cond, F.lit(region))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
