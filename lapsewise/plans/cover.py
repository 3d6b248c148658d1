"""Days of cover of the policy register: what a year of cover costs in claims, and renewal outcomes that later cover contradicts.

A holder's covered days are kept as one number a month with a bit for each day. Overlapping policies merge by a bitwise OR, most of which
Spark does before it shuffles, so a holder with a large share of all policies costs a few rows a task.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.plans.renewals import DAYS_PER_YEAR, DECIDED, LAST_YEAR, holder_retention_cohorts, no_nan, word
from lapsewise.session import stage
from lapsewise.sources.tables import read_table

AUDITED_UNTIL = date(2031, 12, 1)  # it is too early to judge policies that end later
DAYS_TO_RETURN = 30


def by_month(df: DataFrame, first: Column, last: Column) -> DataFrame:
    """One row per calendar month that the days from ``first`` to ``last`` touch, with those days as bits, the month's first one the lowest."""
    spans = df.withColumns({"first": first, "last": last}).where("first <= last")
    spans = spans.withColumn("month", F.explode(F.expr("sequence(trunc(first, 'month'), trunc(last, 'month'), interval 1 month)")))
    bits = F.expr("shiftleft(1L, day(least(last, last_day(month)))) - shiftleft(1L, day(greatest(first, month)) - 1)")
    return spans.withColumn("days", bits).drop("first", "last")


def covered_days(policies: DataFrame, until: date) -> DataFrame:
    """The days up to ``until`` on which a holder is insured: ``holder_ref, month, days``, in the bits of ``by_month``."""
    known = policies.where("holder_ref IS NOT NULL AND policy_start <= policy_end").select("holder_ref", "policy_start", "policy_end")
    spans = by_month(known, F.col("policy_start"), F.least("policy_end", F.lit(until)))
    return spans.groupBy("holder_ref", "month").agg(F.bit_or("days").alias("days"))


def claim_cost_by_cohort(spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR) -> DataFrame:
    """Claims paid and days of cover by the holders' first year of cover and calendar year, beside the cohort's retention.

    Days under several policies and repeated claims count once.
    """
    policies = read_table(spark, data_dir, "policies")
    cover = stage(covered_days(policies, date(last_year, 12, 31)), "covered-days")
    cohorts = stage(cover.groupBy("holder_ref").agg(F.year(F.min("month")).alias("cohort_year")), "first-years")
    insured = (cover.groupBy("holder_ref", F.year("month").alias("year")).agg(F.sum(F.bit_count("days")).alias("n"))
               .join(cohorts, "holder_ref").groupBy("cohort_year", "year").agg(F.sum("n").alias("covered_days")))

    claims = read_table(spark, data_dir, "claims").drop("claim_id").distinct()
    paid = claims.groupBy("policy_id", F.year("claim_date").alias("year")).agg(F.sum(no_nan("settlement_amount")).alias("paid"))
    by_holder = paid.join(policies.select("policy_id", "holder_ref"), "policy_id").groupBy("holder_ref", "year").agg(F.sum("paid").alias("paid"))
    costs = by_holder.join(cohorts, "holder_ref").groupBy("cohort_year", "year").agg(F.sum("paid").alias("paid"))

    grid = holder_retention_cohorts(spark, data_dir, last_year).join(insured, ["cohort_year", "year"], "left").join(costs, ["cohort_year", "year"], "left")
    return grid.select("cohort_year", "year", "n_holders", "retention", F.coalesce("covered_days", F.lit(0)).cast("bigint").alias("covered_days"),
                       F.coalesce("paid", F.lit(0.0)).alias("claims_paid"),
                       F.try_divide(DAYS_PER_YEAR * F.coalesce("paid", F.lit(0.0)), F.col("covered_days")).alias("cost_per_cover_year"))


def renewal_outcome_audit(spark: SparkSession, data_dir: str, until: date = AUDITED_UNTIL, days: int = DAYS_TO_RETURN) -> DataFrame:
    """Policies that are said to have lapsed while their holder stayed insured, or to be renewed while the holder was gone.

    A holder stayed who is insured on any of the ``days`` after the policy's end, under whatever policy. Each holder and day of an end is
    looked up once, however many policies share it.
    """
    policies = read_table(spark, data_dir, "policies")
    audited = policies.where(F.col("holder_ref").isNotNull() & (F.col("policy_end") <= F.lit(until)) & word("renewal_status").isin(*DECIDED))
    ends = audited.select("holder_ref", "policy_end").distinct()
    after = by_month(ends, F.date_add("policy_end", 1), F.date_add("policy_end", days)).withColumnRenamed("days", "wanted")
    found = after.join(covered_days(policies, until + timedelta(days)), ["holder_ref", "month"]).withColumn("both", F.col("days").bitwiseAND(F.col("wanted")))
    # The zeros below the lowest bit are the days of the month before the first covered one.
    first = found.where("both != 0").select("holder_ref", "policy_end", F.expr("date_add(month, bit_count((both & -both) - 1))").alias("day"))
    returns = first.groupBy("holder_ref", "policy_end").agg(F.min("day").alias("next_cover"))
    lapsed, stayed = word("renewal_status") == "lapsed", F.col("next_cover").isNotNull()
    finding = F.when(lapsed & stayed, "lapsed_but_insured").when(~lapsed & ~stayed, "renewed_but_gone")
    judged = audited.join(returns, ["holder_ref", "policy_end"], "left").withColumn("finding", finding)
    return judged.where("finding IS NOT NULL").select("policy_id", "holder_ref", "policy_end", "finding", "next_cover")
