"""Data-quality profiles of the raw event table.

Every profile runs over uncleaned rows.  Counts per category go through a
partial aggregation before the shuffle; distinct-user counts per category are
first reduced to distinct (category, user) pairs, which Spark also combines
map-side, so no single hot user or category is ever gathered into one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subfunnel.functions.predicates import dated_before_install
from subfunnel.functions.regions import DEFAULT_REGIONS, mapped_countries
from subfunnel.schema import EVENT_COLUMNS


def row_count(events: DataFrame) -> DataFrame:
    """total_rows: every stored row, repeats included."""
    return events.agg(F.count("*").alias("total_rows"))


def null_profile(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """One row with <column>_nulls for each column, in one pass."""
    return events.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in columns])


def distinct_users_by(events: DataFrame, dim: str, alias: str = "users") -> DataFrame:
    """Exact distinct non-NULL users per value of ``dim`` (NULL is a value)."""
    return events.groupBy(dim).agg(F.count_distinct("user_id").alias(alias))


def users_by_theme(events: DataFrame) -> DataFrame:
    """Distinct non-NULL users per system theme, NULL theme included."""
    return distinct_users_by(events, "system_theme")


def duplicate_events(events: DataFrame, keys: Sequence[str] = ("user_id", "event_date")) -> DataFrame:
    """Keys held by more than one row, whatever the other columns say."""
    return events.groupBy(*keys).agg(F.count("*").alias("duplicate_count")).where(F.col("duplicate_count") > 1)


def refund_distribution(events: DataFrame) -> DataFrame:
    """Rows per refund value (true, false, NULL)."""
    return events.groupBy("refund").agg(F.count("*").alias("count_rows"))


def category_counts(events: DataFrame, dim: str, alias: str = "cnt") -> DataFrame:
    """Rows per exact value of ``dim``, most frequent first, ties by value, NULL last."""
    return events.groupBy(dim).agg(F.count("*").alias(alias)).orderBy(F.col(alias).desc(), F.col(dim).asc_nulls_last())


def date_coverage(events: DataFrame) -> DataFrame:
    """Earliest and latest install and event dates."""
    return events.agg(
        F.min("install_date").alias("min_install_date"),
        F.max("install_date").alias("max_install_date"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
    )


def clean_user_count(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL users."""
    return clean.agg(F.count_distinct("user_id").alias("users"))


def preview_rows(events: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` unchanged rows, for a quick look."""
    return events.limit(n)


def unmapped_country_values(events: DataFrame, groups=DEFAULT_REGIONS) -> DataFrame:
    """Country values no region names (exact text), with row and user counts."""
    names = mapped_countries(groups)
    return (
        events.where(~F.coalesce(F.col("country").isin(names), F.lit(False)))
        .groupBy("country")
        .agg(F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"))
    )


def refund_rate_by_country(events: DataFrame) -> DataFrame:
    """Share of recurrent payment rows refunded, per country, raw rows."""
    from subfunnel.functions.predicates import is_payment

    return (
        events.where(is_payment())
        .groupBy("country")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(F.col("refund").eqNullSafe(True)).alias("refunded"),
            F.count_if(F.col("refund").isNull()).alias("unknown"),
        )
        .withColumn("refund_rate", F.col("refunded").cast("double") / F.col("payments").cast("double"))
    )


def payment_data_audit(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """All raw-table checks as one long (check, item, value) table, in one scan.

    Level 1 is a grouping-sets aggregation: each row is counted once per set
    -- (theme, user), (user, event day), refund, product, payment type and the
    whole table -- and combined map-side before the shuffle.  Level 2 reduces
    those groups to one row per output category (distinct users per theme,
    keys held more than once, row sums), and a generator turns each level-2
    row into its output rows.  The plan is linear: one scan, two shuffles.
    One more row of weight 0 gives an empty table its totals.
    """
    keys = ["system_theme", "user_id", "event_date", "refund", "subscription_name", "payment_type"]
    sets = {
        "theme": ["system_theme", "user_id"],
        "dup": ["user_id", "event_date"],
        "refund": ["refund"],
        "subscription_name": ["subscription_name"],
        "payment_type": ["payment_type"],
        "total": [],
    }
    # grouping_id has bit (n - 1 - i) set when keys[i] is not grouped.
    gid = {name: sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols) for name, cols in sets.items()}
    base = events.select(
        *keys,
        *[F.col(c).isNull().alias(f"_null_{i}") for i, c in enumerate(columns)],
        dated_before_install().alias("_early"),
        F.lit(1).alias("_weight"),
    )
    counted = [F.lit(False)] * (len(columns) + 1)
    none = events.sparkSession.range(1).select(*[F.lit(None).cast(events.schema[k].dataType).alias(k) for k in keys], *counted, F.lit(0))
    base = base.union(none)
    level1 = base.groupingSets(list(sets.values()), *keys).agg(
        F.sum("_weight").alias("_rows"),
        *[F.count_if(F.col(f"_null_{i}")).alias(f"_nulls_{i}") for i in range(len(columns))],
        F.count_if(F.col("_early")).alias("_early_rows"),
        F.grouping_id().alias("_gid"),
    )
    level2 = level1.groupBy("_gid", "system_theme", "refund", "subscription_name", "payment_type").agg(
        F.count_if(F.col("user_id").isNotNull()).alias("_users"),
        F.count_if(F.col("_rows") > 1).alias("_dups"),
        F.sum("_rows").alias("_rows"),
        *[F.sum(f"_nulls_{i}").alias(f"_nulls_{i}") for i in range(len(columns))],
        F.sum("_early_rows").alias("_early_rows"),
    )

    def item(check: str, it, v) -> F.Column:
        return F.struct(F.lit(check).alias("check"), (it if isinstance(it, F.Column) else F.lit(it)).cast("string").alias("item"),
                        F.col(v).cast("long").alias("value"))

    total_items = [item("rows", None, "_rows")]
    total_items += [item("nulls", c, f"_nulls_{i}") for i, c in enumerate(columns)]
    total_items.append(item("before_install", None, "_early_rows"))
    g = F.col("_gid")
    rows = (
        F.when(g == gid["theme"], F.array(item("theme_users", F.col("system_theme"), "_users")))
        .when(g == gid["dup"], F.array(item("duplicate_keys", None, "_dups")))
        .when(g == gid["refund"], F.array(item("refund", F.lower(F.col("refund").cast("string")), "_rows")))
        .when(g == gid["subscription_name"], F.array(item("subscription_name", F.col("subscription_name"), "_rows")))
        .when(g == gid["payment_type"], F.array(item("payment_type", F.col("payment_type"), "_rows")))
        .otherwise(F.array(*total_items))
    )
    # A theme whose rows all have a NULL id is reported with 0 users, as in users_by_theme.
    return level2.where((F.col("_rows") > 0) | g.isin(gid["total"], gid["dup"])).select(F.inline(rows))
