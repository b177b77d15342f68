"""Jobs that relate each transaction to what held before it: earlier purchases and exchange rates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import config
from ledgerline.plans.pipeline import ENRICHED_TABLE_SCHEMA, LOG_CTES, checked, enriched, enriched_log, log_records
from ledgerline.session import RunFolders
from ledgerline.sources.tables import read_back, write_partitioned

#: Rates to US dollars as (currency, valid from, rate); None is the beginning of time.
RATE_CHANGE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
RATE_HISTORY = [(currency, None, rate) for currency, rate in config.USD_RATES.items()] + [
    ("EUR", RATE_CHANGE, 1.10),
    ("GBP", RATE_CHANGE, 1.25),
    ("JPY", RATE_CHANGE, 0.0068),
    ("CAD", RATE_CHANGE, 0.73),
    ("AUD", RATE_CHANGE, 0.66),
]
#: Microseconds of an hour.
HOUR = 3_600_000_000
RESTATED_SCHEMA = T.StructType(
    [*ENRICHED_TABLE_SCHEMA.fields[:-2], T.StructField("rate", T.DoubleType()), *ENRICHED_TABLE_SCHEMA.fields[-2:]]
)


def trace_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund with the account's latest earlier purchase at the same merchant.

    ``exceeds`` says whether the refund is larger than that purchase. Purchases at the same instant
    go by partition and offset. The rows of an account and merchant are searched day by day, and each
    day starts from the last purchase of the days before, so a busy account is spread over many tasks.
    """
    rows = enriched_log(spark, data_dir).filter(F.col("transaction_type").isin("PURCHASE", "REFUND"))
    rows = rows.select("partition", "offset", "account_id", "merchant", "event_ts", "amount_usd", "transaction_type", "processing_date")
    # The largest of these structs is the latest purchase, and of several the first by position.
    place = F.struct("event_ts", (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"), "amount_usd")
    rows = rows.withColumn("bought", F.when((F.col("transaction_type") == "PURCHASE") & F.col("merchant").isNotNull(), place))

    day = ["account_id", "merchant", "processing_date"]
    earlier = Window.partitionBy(*day).orderBy(F.unix_micros("event_ts")).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("account_id", "merchant").orderBy("processing_date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*day).agg(F.max("bought").alias("last")).select(*day, F.max("last").over(before).alias("carried"))
    refunds = rows.withColumn("today", F.max("bought").over(earlier)).filter(F.col("transaction_type") == "REFUND")
    traced = refunds.join(days, day, "left").withColumn("found", F.coalesce("today", "carried"))
    return traced.select(
        "partition",
        "offset",
        "account_id",
        "merchant",
        "event_ts",
        "amount_usd",
        (-F.col("found.p")).alias("purchase_partition"),
        (-F.col("found.o")).alias("purchase_offset"),
        F.col("found.event_ts").alias("purchase_ts"),
        F.col("found.amount_usd").alias("purchase_usd"),
        (F.col("amount_usd") > F.col("found.amount_usd")).alias("exceeds"),
    )


def account_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of its account just before each transaction, for a risk model.

    A transaction's history is the account's rows with a strictly earlier event time. Counts and sums over
    the last hour or day are differences of running totals at two points in time. The totals run within one
    hour of an account, and each hour starts from those of the hours before, so a busy account is
    spread over as many tasks as it has hours.
    """
    rows = enriched_log(spark, data_dir).select("partition", "offset", "account_id", "merchant", "event_ts", "amount_usd")
    usd = F.col("amount_usd").cast("decimal(30,12)")  # sums of decimals are exact, so are their differences
    ends = F.array(*[F.struct((F.unix_micros("event_ts") - hours * HOUR).alias("at"), F.lit(hours).alias("back")) for hours in (0, 1, 24)])
    points = rows.select("partition", "offset", "account_id", usd.alias("usd"), F.inline(ends))
    points = points.withColumn("hour", F.floor(F.col("at") / HOUR))
    own = F.col("back") == 0
    totals = {"n": F.count_if(own), "usd_sum": F.sum(F.when(own, F.col("usd"))), "last": F.max(F.when(own, F.col("at")))}

    slot = ["account_id", "hour"]
    earlier = Window.partitionBy(*slot).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy(*slot).agg(*[total.alias(name) for name, total in totals.items()])
    carried = hours.select(*slot, F.sum("n").over(before).alias("n0"), F.sum("usd_sum").over(before).alias("usd0"), F.max("last").over(before).alias("last0"))
    known = points.select("partition", "offset", "back", *slot, *[total.over(earlier).alias(name) for name, total in totals.items()]).join(carried, slot)

    def at(hours: int, value: Column) -> Column:
        return F.max(F.when(F.col("back") == hours, value))

    n = F.coalesce("n", F.lit(0)) + F.coalesce("n0", F.lit(0))
    spent = F.coalesce("usd_sum", F.lit(0)) + F.coalesce("usd0", F.lit(0))
    found = known.groupBy("partition", "offset").agg(
        (at(0, n) - at(1, n)).alias("tx_1h"),
        (at(0, n) - at(24, n)).alias("tx_24h"),
        (at(0, spent) - at(24, spent)).cast("double").alias("usd_24h"),
        at(0, F.coalesce("last", "last0")).alias("last"),
    )
    first = rows.groupBy("account_id", "merchant").agg(F.min("event_ts").alias("first_ts"))
    told = rows.drop("amount_usd").join(found, ["partition", "offset"]).join(first, ["account_id", "merchant"], "left")
    return told.select(
        "partition", "offset", "account_id", "event_ts", "tx_1h", "tx_24h", "usd_24h",
        ((F.unix_micros("event_ts") - F.col("last")) / 1e6).alias("secs_since_last"),
        F.when(F.col("merchant").isNotNull(), F.col("event_ts") <= F.col("first_ts")).alias("new_merchant"),
    )


def at_historic_rates(rows: DataFrame, history: Sequence[tuple[str, dt.datetime | None, float]]) -> DataFrame:
    """``rows`` with the ``rate`` in force at each event time, and ``amount_usd`` at that rate.

    A currency without a rate at that time, and US dollars always, have the rate 1. The rates go to the
    rows, which stay where they are: dealt out by currency, they would meet in a handful of tasks.
    """
    rates = rows.sparkSession.createDataFrame(list(history), "currency string, valid_from timestamp, rate double")
    rates = rates.groupBy("currency").agg(F.sort_array(F.collect_list(F.struct("valid_from", "rate"))).alias("rates"))
    in_force = F.filter("rates", lambda r: r["valid_from"].isNull() | (r["valid_from"] <= F.col("event_ts")))
    rate = F.when(F.col("currency") != "USD", F.try_element_at(in_force, F.lit(-1))["rate"])
    rated = rows.join(F.broadcast(rates), "currency", "left").withColumn("rate", F.coalesce(rate, F.lit(config.FALLBACK_RATE)))
    return rated.withColumn("amount_usd", F.col("amount") * F.col("rate")).drop("rates")


def restate_fx_rates(
    spark: SparkSession,
    data_dir: str,
    history: Sequence[tuple[str, dt.datetime | None, float]] = RATE_HISTORY,
    output: str | None = None,
) -> DataFrame:
    """Write the enriched table anew with US-dollar amounts at the rate of each event time.

    Everything else, risk scores included, stays as it was. Returns position, rate and amount as written.
    """
    path = output or RunFolders(spark, "restated-rates").output("enriched")
    rows = at_historic_rates(enriched(checked(log_records(spark, data_dir)), carried=True), history)
    write_partitioned(rows.select(*RESTATED_SCHEMA.fieldNames()), path, ["processing_date", "region"])
    return read_back(spark, path, RESTATED_SCHEMA).select("partition", "offset", "currency", "event_ts", "rate", "amount_usd")


# --- The same results stated in SQL (DuckDB) --------------------------------------------

TRACE_REFUNDS_SQL = f"""WITH {LOG_CTES},
refunds AS (SELECT *, row_number() OVER () AS id FROM enriched WHERE transaction_type = 'REFUND')
SELECT r."partition", r."offset", r.account_id, r.merchant, r.event_ts, r.amount_usd,
       p."partition" AS purchase_partition, p."offset" AS purchase_offset, p.event_ts AS purchase_ts,
       p.amount_usd AS purchase_usd, r.amount_usd > p.amount_usd AS exceeds
FROM refunds r LEFT JOIN enriched p
  ON p.transaction_type = 'PURCHASE' AND p.account_id = r.account_id AND p.merchant = r.merchant AND p.event_ts < r.event_ts
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.event_ts DESC, p."partition", p."offset") = 1"""

RESTATE_FX_RATES_SQL = f"""WITH {LOG_CTES},
rated AS (
  SELECT *, CASE WHEN event_ts < TIMESTAMP '2026-03-05' THEN
      CASE currency WHEN 'EUR' THEN 1.08::DOUBLE WHEN 'GBP' THEN 1.27::DOUBLE WHEN 'JPY' THEN 0.0067::DOUBLE
                    WHEN 'CAD' THEN 0.74::DOUBLE WHEN 'AUD' THEN 0.65::DOUBLE ELSE 1::DOUBLE END
    ELSE
      CASE currency WHEN 'EUR' THEN 1.10::DOUBLE WHEN 'GBP' THEN 1.25::DOUBLE WHEN 'JPY' THEN 0.0068::DOUBLE
                    WHEN 'CAD' THEN 0.73::DOUBLE WHEN 'AUD' THEN 0.66::DOUBLE ELSE 1::DOUBLE END
    END AS rate
  FROM enriched
)
SELECT "partition", "offset", currency, event_ts, rate, amount * rate AS amount_usd FROM rated"""

ACCOUNT_RISK_FEATURES_SQL = f"""WITH {LOG_CTES}
SELECT e."partition", e."offset", e.account_id, e.event_ts,
       count(*) FILTER (WHERE h.event_ts >= e.event_ts - INTERVAL 1 HOUR) AS tx_1h,
       count(*) FILTER (WHERE h.event_ts >= e.event_ts - INTERVAL 24 HOUR) AS tx_24h,
       coalesce(sum(h.amount_usd) FILTER (WHERE h.event_ts >= e.event_ts - INTERVAL 24 HOUR), 0) AS usd_24h,
       (epoch_us(e.event_ts) - epoch_us(max(h.event_ts))) / 1e6 AS secs_since_last,
       CASE WHEN e.merchant IS NOT NULL THEN count(*) FILTER (WHERE h.merchant = e.merchant) = 0 END AS new_merchant
FROM enriched e LEFT JOIN enriched h ON h.account_id = e.account_id AND h.event_ts < e.event_ts
GROUP BY e."partition", e."offset", e.account_id, e.event_ts, e.merchant"""
