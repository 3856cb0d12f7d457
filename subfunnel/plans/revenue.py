"""Revenue and payment-timing jobs over clean payment rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subfunnel.functions.predicates import is_payment, is_trial, week_start
from subfunnel.operators import cleaning
from subfunnel.operators.value import NET_PROCEEDS, WEEKLY_PRICE
from subfunnel.plans.sql import CLEAN_CTE
from subfunnel.sources.tables import PRICE_HISTORY, payment_events, read_table

# Renewal gaps, in days, that count as "about a week".
NORMAL_GAP_DAYS = (6, 8)

# A day is odd if its ratio to usual payments is further from that of the days before than so many times
# their median deviation, which is taken to be MIN_SPREAD larger than it is. At least MIN_RATIOS days have to be known.
RATIO_DAYS = 28
MIN_RATIOS = 14
ODD_DEVIATIONS = 5.19
MIN_SPREAD = 0.02


def _clean_payments(spark, root):
    return cleaning.clean_events(payment_events(spark, root)).where(is_payment())


def daily_revenue(payments: DataFrame, with_users: bool = True) -> DataFrame:
    """Per event day: payments, optionally paying users, gross and net revenue."""
    aggs = [F.count("*").alias("payments")]
    if with_users:
        aggs.append(F.count_distinct("user_id").alias("paying_users"))
    d = payments.groupBy("event_date").agg(*aggs)
    return d.select(
        "event_date", *[a for a in ("payments", "paying_users") if a in d.columns],
        (F.lit(WEEKLY_PRICE) * F.col("payments")).cast("double").alias("gross_revenue"),
        (F.lit(NET_PROCEEDS) * F.col("payments")).cast("double").alias("net_revenue"),
    )


def daily_net_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily kept payments, paying users, gross (4.99) and net (3.493) revenue."""
    return daily_revenue(_clean_payments(spark, root))


DAILY_NET_REVENUE_SQL = f"""WITH {CLEAN_CTE}
SELECT event_date, COUNT(*) AS payments, COUNT(DISTINCT user_id) AS paying_users,
  CAST(4.99 * COUNT(*) AS DOUBLE) AS gross_revenue, CAST(3.493 * COUNT(*) AS DOUBLE) AS net_revenue
FROM clean WHERE payment_type = 'recurrent' GROUP BY event_date"""


def weekly_active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Paying subscribers per Monday-started week and how many paid for the first time."""
    pay = _clean_payments(spark, root).select("user_id", "event_date", week_start("event_date").alias("week"))
    per_week = pay.groupBy("week").agg(F.count("*").alias("payments"), F.count_distinct("user_id").alias("subscribers"))
    first = (
        pay.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_date").alias("first_date"))
        .groupBy(week_start("first_date").alias("week"))
        .agg(F.count("*").alias("new_subscribers"))
    )
    return per_week.join(first, "week", "left").select(
        "week", "subscribers", F.coalesce("new_subscribers", F.lit(0)).cast("long").alias("new_subscribers"), "payments"
    )


WEEKLY_ACTIVE_SUBSCRIBERS_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT user_id, event_date, date_trunc('week', event_date)::DATE AS week FROM clean WHERE payment_type = 'recurrent'),
w AS (SELECT week, COUNT(DISTINCT user_id) AS subscribers, COUNT(*) AS payments FROM p GROUP BY week),
n AS (SELECT date_trunc('week', MIN(event_date))::DATE AS week, user_id FROM p WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT w.week, w.subscribers, (SELECT COUNT(*) FROM n WHERE n.week = w.week) AS new_subscribers, w.payments FROM w"""


def time_to_first_payment(spark: SparkSession, root: str) -> DataFrame:
    """Users per whole-day gap between earliest trial and earliest payment."""
    clean = cleaning.clean_events(payment_events(spark, root)).where(F.col("user_id").isNotNull())
    per_user = clean.groupBy("user_id").agg(
        F.min(F.when(is_trial(), F.col("event_date"))).alias("trial_date"),
        F.min(F.when(is_payment(), F.col("event_date"))).alias("pay_date"),
    )
    return (
        per_user.where(F.col("trial_date").isNotNull() & F.col("pay_date").isNotNull())
        .groupBy(F.datediff("pay_date", "trial_date").alias("days"))
        .agg(F.count("*").alias("users"))
    )


TIME_TO_FIRST_PAYMENT_SQL = f"""WITH {CLEAN_CTE},
u AS (SELECT user_id, MIN(event_date) FILTER (WHERE payment_type = 'free_trial') AS t,
             MIN(event_date) FILTER (WHERE payment_type = 'recurrent') AS p
      FROM clean WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(p - t AS INTEGER) AS days, COUNT(*) AS users FROM u WHERE t IS NOT NULL AND p IS NOT NULL GROUP BY 1"""


def payment_interval_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Renewals not about a week after the previous payment, same-day repeats included.

    Payments are counted per (user, day) before anything else. Gaps between
    different days come from these pairs, ordered per user -- at most one row per
    calendar day, however many rows a shared id holds. A day with n payments
    gives n - 1 repeats, made from the count.
    """
    pay = _clean_payments(spark, root).where(F.col("user_id").isNotNull())
    days = pay.groupBy("user_id", "event_date").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("user_id").orderBy("event_date")
    lo, hi = NORMAL_GAP_DAYS
    dated = days.withColumn("_before", F.lag("event_date").over(w)).withColumn("_gap", F.datediff("event_date", "_before"))
    odd_gap = F.coalesce((F.col("_gap") < lo) | (F.col("_gap") > hi), F.lit(False))
    # Payment 1 of a day is seen against the day before, the others against the first one.
    numbered = dated.withColumn("_first", F.when(odd_gap, 1).otherwise(2)).where(F.col("_first") <= F.col("_n"))
    each = numbered.select("user_id", "event_date", "_before", "_gap", F.explode(F.sequence(F.col("_first").cast("long"), "_n")).alias("_k"))
    first = F.col("_k") == 1
    return each.select(
        "user_id", "event_date",
        F.when(first, F.col("_before")).otherwise(F.col("event_date")).alias("prev_event_date"),
        F.when(first, F.col("_gap")).otherwise(0).alias("gap_days"),
    )


PAYMENT_INTERVAL_ANOMALIES_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT user_id, event_date, LAG(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS prev_event_date
      FROM clean WHERE payment_type = 'recurrent' AND user_id IS NOT NULL)
SELECT user_id, event_date, prev_event_date, CAST(event_date - prev_event_date AS INTEGER) AS gap_days
FROM p WHERE prev_event_date IS NOT NULL AND (event_date - prev_event_date < 6 OR event_date - prev_event_date > 8)"""


def install_cohort_revenue_triangle(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue per install week and week since install, with the cohort's trial users.

    week_offset = floor((event_date - install_date) / 7) of each clean payment
    row; cohort_trials = distinct non-NULL users with a clean trial row
    installed that week; net_revenue = 3.493 x payments; revenue_per_trial =
    net_revenue / cohort_trials (NULL without trial users).  Only weeks with
    payments appear.
    """
    clean = cleaning.clean_events(payment_events(spark, root)).withColumn("install_week", week_start("install_date"))
    offset = F.floor(F.datediff("event_date", "install_date") / F.lit(7)).cast("int")
    pay = (
        clean.where(is_payment())
        .select("install_week", offset.alias("week_offset"))
        .groupBy("install_week", "week_offset")
        .agg(F.count("*").alias("payments"))
    )
    trials = (
        clean.where(is_trial() & F.col("user_id").isNotNull())
        .groupBy("install_week")
        .agg(F.count_distinct("user_id").alias("cohort_trials"))
    )
    net = (F.lit(NET_PROCEEDS) * F.col("payments")).cast("double")
    return pay.join(trials, "install_week", "left").select(
        "install_week", "week_offset", F.coalesce("cohort_trials", F.lit(0)).cast("long").alias("cohort_trials"),
        "payments", net.alias("net_revenue"),
        F.try_divide(net, F.col("cohort_trials").cast("double")).alias("revenue_per_trial"),
    )


INSTALL_COHORT_REVENUE_TRIANGLE_SQL = f"""WITH {CLEAN_CTE},
c AS (SELECT *, date_trunc('week', install_date)::DATE AS install_week FROM clean),
p AS (SELECT install_week, CAST(floor((event_date - install_date) / 7) AS INTEGER) AS week_offset, COUNT(*) AS payments
      FROM c WHERE payment_type = 'recurrent' GROUP BY 1, 2),
t AS (SELECT install_week, COUNT(DISTINCT user_id) AS cohort_trials FROM c
      WHERE payment_type = 'free_trial' AND user_id IS NOT NULL GROUP BY 1)
SELECT p.install_week, p.week_offset, COALESCE(t.cohort_trials, 0) AS cohort_trials, p.payments,
  CAST(3.493 * p.payments AS DOUBLE) AS net_revenue,
  CASE WHEN COALESCE(t.cohort_trials, 0) = 0 THEN NULL ELSE CAST(3.493 * p.payments AS DOUBLE) / t.cohort_trials END AS revenue_per_trial
FROM p LEFT JOIN t ON p.install_week = t.install_week"""


def _median(values: Column) -> Column:
    """The middle of an array's numbers, or the mean of the middle two."""
    n, ordered = F.size(values), F.sort_array(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def odd_revenue_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose revenue is out of line with the same weekdays before and with the course of the last four weeks.

    Usual are the median payments of the same weekday in the four weeks before. The day's ratio to that is compared
    with the median ratio of the last 28 days and its usual deviation. Medians keep a
    single spike or outage from moving the baseline. Events are counted per day first; everything after runs on one row per day.
    """
    counts = _clean_payments(spark, root).groupBy("event_date").agg(F.count("*").alias("payments"))
    calendar = counts.agg(F.explode(F.sequence(F.min("event_date"), F.max("event_date"))).alias("event_date"))
    by_day = Window.orderBy("event_date")
    before = by_day.rowsBetween(-RATIO_DAYS, -1)
    same_weekday = F.array(*[F.lag("payments", 7 * k).over(by_day) for k in range(1, 5)])
    usual = F.when(F.lag("payments", 28).over(by_day).isNotNull(), _median(same_weekday))
    days = (
        calendar.join(counts, "event_date", "left").na.fill(0)
        .withColumn("usual", usual)
        .withColumn("ratio", F.try_divide(F.col("payments"), F.col("usual")))
        .withColumn("ratios", F.collect_list("ratio").over(before))  # undefined ones are NULL and left out
        .where(F.col("ratio").isNotNull() & (F.size("ratios") >= MIN_RATIOS))
        .withColumn("centre", _median(F.col("ratios")))
        .withColumn("spread", _median(F.transform("ratios", lambda r: F.abs(r - F.col("centre")))))
    )
    net = F.lit(float(NET_PROCEEDS))
    return days.select(
        "event_date", (net * F.col("payments")).alias("net_revenue"), (net * F.col("usual") * F.col("centre")).alias("expected_revenue"),
        (F.abs(F.col("ratio") - F.col("centre")) > ODD_DEVIATIONS * (F.col("spread") + MIN_SPREAD)).alias("odd"),
    )


ODD_REVENUE_DAYS_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT event_date FROM clean WHERE payment_type = 'recurrent'),
d AS (SELECT UNNEST(generate_series((SELECT MIN(event_date) FROM p), (SELECT MAX(event_date) FROM p), INTERVAL 1 DAY))::DATE AS day),
n AS (SELECT day, (SELECT COUNT(*) FROM p WHERE event_date = day) AS payments FROM d),
u AS (SELECT n.day, n.payments, (SELECT median(b.payments) FROM n b WHERE n.day - b.day IN (7, 14, 21, 28) HAVING COUNT(*) = 4) AS usual FROM n),
r AS (SELECT *, CASE WHEN usual > 0 THEN payments / usual END AS ratio FROM u),
c AS (SELECT r.*, (SELECT median(b.ratio) FROM r b WHERE r.day - b.day BETWEEN 1 AND 28) AS centre,
        (SELECT COUNT(b.ratio) FROM r b WHERE r.day - b.day BETWEEN 1 AND 28) AS known FROM r),
s AS (SELECT c.*, (SELECT median(abs(b.ratio - c.centre)) FROM r b WHERE c.day - b.day BETWEEN 1 AND 28) AS spread FROM c)
SELECT day AS event_date, 3.493::DOUBLE * payments AS net_revenue, 3.493::DOUBLE * usual * centre AS expected_revenue,
  abs(ratio - centre) > 5.19 * (spread + 0.02) AS odd
FROM s WHERE ratio IS NOT NULL AND known >= 14"""


def price_periods(prices: DataFrame) -> DataFrame:
    """``plan``, ``net`` (price less the store's share) and the days ``valid_from`` up to, not including, ``valid_to``."""
    following = F.lead("valid_from").over(Window.partitionBy("subscription_name").orderBy("valid_from"))
    return prices.select("subscription_name", "valid_from", "price_usd", "store_commission").distinct().select(
        F.col("subscription_name").alias("plan"), (F.col("price_usd") * (1 - F.col("store_commission"))).cast("decimal(18,4)").alias("net"),
        "valid_from", F.coalesce(following, F.lit("9999-12-31").cast("date")).alias("valid_to"),
    )


def revenue_price_volume_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each month's change in net revenue per plan, split into the number of payments and their price.

    Every payment earns the price of its plan on its day; those older than the first price, or of an unknown plan, are
    counted apart. The number's part is what the change in payments would have earned at the month before's average; the rest is
    price. Payments are counted per plan and day before prices are joined to them, and amounts are exact decimals.
    """
    daily = _clean_payments(spark, root).groupBy("subscription_name", "event_date").agg(F.count("*").alias("n"))
    prices = price_periods(read_table(spark, root, PRICE_HISTORY))
    priced = daily.join(
        prices, (F.col("subscription_name") == F.col("plan")) & (F.col("event_date") >= F.col("valid_from")) & (F.col("event_date") < F.col("valid_to")), "left"
    )
    month = F.trunc("event_date", "month").alias("month")
    monthly = priced.groupBy("subscription_name", month).agg(
        F.sum(F.when(F.col("net").isNotNull(), F.col("n"))).alias("payments"), F.sum(F.when(F.col("net").isNull(), F.col("n"))).alias("unpriced"),
        F.sum(F.col("n").cast("decimal(19,0)") * F.col("net")).cast("decimal(24,4)").alias("net_revenue"),
    )
    first, last = (daily.agg(F.trunc(f("event_date"), "month")).scalar() for f in (F.min, F.max))
    grid = daily.select("subscription_name").distinct().select("subscription_name", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    same = grid["subscription_name"].eqNullSafe(monthly["subscription_name"]) & (grid["month"] == monthly["month"])
    zero = F.lit(0).cast("decimal(24,4)")
    filled = grid.join(monthly, same, "left").select(
        grid["month"], grid["subscription_name"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("payments", "unpriced")], F.coalesce("net_revenue", zero).alias("net_revenue")
    )
    by_month = Window.partitionBy("subscription_name").orderBy("month")
    before = {c: F.lag(c, 1).over(by_month) for c in ("payments", "net_revenue")}
    changes = filled.withColumns({"paid_before": F.coalesce(before["payments"], F.lit(0)), "net_before": F.coalesce(before["net_revenue"], zero)})
    change = (F.col("net_revenue") - F.col("net_before")).cast("decimal(24,4)")
    # Rounded once, in whole ten-thousandths: a decimal quotient would be rounded before.
    more = (F.col("payments") - F.col("paid_before")).cast("decimal(19,0)")
    whole = (F.abs(more) * (F.col("net_before") * 10_000).cast("decimal(24,0)") * 2 + F.col("paid_before")).cast("decimal(38,0)")
    rounded = F.call_function("div", whole, F.nullif(F.col("paid_before") * 2, F.lit(0)).cast("decimal(20,0)"))
    volume = F.coalesce((F.signum(more).cast("int") * rounded / F.lit(10_000).cast("decimal(5,0)")).cast("decimal(24,4)"), change)
    return changes.select("month", "subscription_name", "payments", "unpriced", "net_revenue", change.alias("change"), volume.alias("volume_effect")).withColumn(
        "price_effect", (F.col("change") - F.col("volume_effect")).cast("decimal(24,4)")
    )


REVENUE_PRICE_VOLUME_BRIDGE_SQL = f"""WITH {CLEAN_CTE},
p AS (SELECT subscription_name, date_trunc('month', event_date)::DATE AS month,
        (SELECT arg_max(price_usd * (1 - store_commission), valid_from) FROM price_history h
         WHERE h.subscription_name = clean.subscription_name AND h.valid_from <= clean.event_date) AS net
      FROM clean WHERE payment_type = 'recurrent'),
g AS (SELECT subscription_name, UNNEST(generate_series((SELECT MIN(month) FROM p), (SELECT MAX(month) FROM p), INTERVAL 1 MONTH))::DATE AS month
      FROM (SELECT DISTINCT subscription_name FROM p)),
m AS (SELECT g.month, g.subscription_name, COUNT(net) AS payments, COUNT(p.month) - COUNT(net) AS unpriced, CAST(COALESCE(SUM(net), 0) AS DECIMAL(24, 4)) AS net_revenue
      FROM g LEFT JOIN p ON p.month = g.month AND p.subscription_name IS NOT DISTINCT FROM g.subscription_name GROUP BY g.month, g.subscription_name),
b AS (SELECT *, COALESCE(LAG(payments) OVER w, 0) AS n0, COALESCE(LAG(net_revenue) OVER w, 0) AS r0 FROM m WINDOW w AS (PARTITION BY subscription_name ORDER BY month)),
v AS (SELECT *, CAST(net_revenue - r0 AS DECIMAL(24, 4)) AS change,
        CASE WHEN n0 > 0 THEN CAST(sign(payments - n0) * ((2 * abs(payments - n0) * CAST(r0 * 10000 AS HUGEINT) + n0) // (2 * n0)) AS DECIMAL(28, 4)) / 10000 END AS effect FROM b)
SELECT month, subscription_name, payments, unpriced, net_revenue, change, CAST(COALESCE(effect, change) AS DECIMAL(24, 4)) AS volume_effect,
  change - CAST(COALESCE(effect, change) AS DECIMAL(24, 4)) AS price_effect FROM v"""
