"""Renewal outcomes and claims of the policy register: features, checks and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions import normalize_category, trim_ws
from lapsewise.plans.features import with_city_tier
from lapsewise.session import SALT_BUCKETS, conf_int, publish, source_tag, stage
from lapsewise.sources.tables import read_table
from lapsewise.streaming.holders import latest_versions

LAST_YEAR = 2031
DAYS_PER_YEAR = 365.25
DECIDED = ("lapsed", "renewed")


def word(column: str) -> Column:
    """A free-text answer without outer white space and case."""
    return F.lower(trim_ws(column))


def no_nan(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def features_at_end(spark: SparkSession, data_dir: str, chosen: Column) -> DataFrame:
    """The chosen policies that have an end date, with what was known of their holders on that day.

    A policy's history is all policies of its holder, or itself where the holder is unknown. Claims count up to the
    policy's end, so nothing from after it leaks in. They are summed per history and day first, so a holder with a large
    share of all claims costs a few rows.
    """
    own = F.coalesce(F.concat(F.lit("h"), "holder_ref"), F.concat(F.lit("p"), F.col("policy_id").cast("string")))
    policies = stage(read_table(spark, data_dir, "policies").withColumn("history", own), "policy-histories")
    claims = read_table(spark, data_dir, "claims").where("claim_date IS NOT NULL").groupBy("policy_id", "claim_date").agg(F.count("*").alias("n"))
    days = claims.join(policies.select("policy_id", "history"), "policy_id").groupBy("history", "claim_date").agg(F.sum("n").alias("n"))
    ended = policies.where(F.col("policy_end").isNotNull() & chosen)
    # One row per history and day of an end: the claims up to that day.
    ends = ended.select("history", "policy_end").distinct()
    counts = (ends.join(days, (ends["history"] == days["history"]) & (F.col("claim_date") <= F.col("policy_end")))
              .groupBy(ends["history"], "policy_end").agg(F.sum("n").alias("n_claims")))
    starts = policies.groupBy("history").agg(F.min("policy_start").alias("first_start"))
    per_end = stage(ends.join(starts, "history").join(counts, ["history", "policy_end"], "left"), "history-ends")
    years = F.coalesce(F.greatest(F.date_diff("policy_end", "first_start") / DAYS_PER_YEAR, F.lit(1.0)), F.lit(1.0))
    rows = (ended.join(per_end, ["history", "policy_end"])
            .withColumns({"n_claims": F.coalesce("n_claims", F.lit(0)).cast("bigint"), "policy_duration": years}))

    holders = read_table(spark, data_dir, "policyholders")
    cities = with_city_tier(holders.select("row_no", normalize_category("city").alias("city_norm"))).select("row_no", "city_tier")
    tiers = stage(latest_versions(holders).select("holder_ref", "row_no").join(cities, "row_no").drop("row_no"), "holder-tiers")
    return rows.join(tiers, "holder_ref", "left").withColumns({
        "claim_frequency_ratio": F.col("n_claims") / F.col("policy_duration"),
        "no_claim_years": F.col("policy_duration") / (1 + F.col("n_claims")),
        "family_floater_flag": F.coalesce(F.lower("policy_type").contains("family"), F.lit(False)).cast("int"),
        "city_tier": F.coalesce("city_tier", F.lit("tier_3")), "sum_insured": no_nan("sum_insured")})


def decided_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy that has ended, all its columns, with its features and observed ``churn`` (1: lapsed, 0: renewed)."""
    lapsed = (word("renewal_status") == "lapsed").cast("int")
    return features_at_end(spark, data_dir, word("renewal_status").isin(*DECIDED)).withColumn("churn", lapsed)


def renewal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and observed churn (1: lapsed, 0: renewed) of every policy that has ended."""
    return publish(decided_policies(spark, data_dir).select(
        "policy_id", "policy_end", "n_claims", "claim_frequency_ratio", "policy_duration", "no_claim_years", "family_floater_flag", "city_tier",
        "sum_insured", "churn"), f"renewal_features/{source_tag(data_dir)}")


def claims_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faults of the delivered claims; sound claims go to the clean table, the others with their faults to quarantine.

    Repeats are found by partial aggregation over all columns, so a claim delivered a million times costs one row per
    task; a policy with a large share of all claims is spread by a salt.
    """
    claims = read_table(spark, data_dir, "claims")
    same = [c for c in claims.columns if c != "claim_id"]
    salts = conf_int(spark, SALT_BUCKETS, 32)
    salted = claims.withColumns({"_key": F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in same)), "_salt": F.pmod(F.xxhash64("claim_id"), F.lit(salts))})
    groups = claims.groupBy(*same).agg(F.min("claim_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = stage(salted.join(groups.select(F.xxhash64(*(F.struct(F.col(c).isNull(), c) for c in same)).alias("_key"), "first")
                                .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))), ["_key", "_salt"])
                    .where("claim_id > first").select("claim_id", F.lit(True).alias("repeated")), "repeated-claims")
    policies = read_table(spark, data_dir, "policies").select("policy_id", "policy_start", "policy_end", F.lit(True).alias("known"))
    used = salted.select("policy_id", "_salt").distinct().join(policies, "policy_id")
    joined = salted.drop("_key").join(used, ["policy_id", "_salt"], "left").join(repeats, "claim_id", "left")
    outside = F.col("claim_date").isNull() | (F.col("claim_date") < F.col("policy_start")) | (F.col("claim_date") > F.col("policy_end"))
    faults = {
        "unknown_policy": F.col("known").isNull(),
        "outside_cover": F.col("known").isNotNull() & outside,
        "overpaid": no_nan("settlement_amount") > no_nan("claim_amount"),
        "paid_unapproved": (no_nan("settlement_amount") > 0) & ~F.coalesce(word("claim_status") == "approved", F.lit(False)),
        "repeat": F.col("repeated"),
    }
    checked = stage(joined.select(*claims.columns, F.array_compact(F.array(*(F.when(c, F.lit(n)) for n, c in faults.items()))).alias("faults")), "checked-claims")
    tag = source_tag(data_dir)
    publish(checked.where("size(faults) = 0").drop("faults"), f"clean_claims/{tag}")
    quarantined = publish(checked.where("size(faults) > 0"), f"quarantined_claims/{tag}")
    return quarantined.select("claim_id", F.explode("faults").alias("fault"), "policy_id")


def holder_retention_cohorts(spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR) -> DataFrame:
    """Holders by the year of their first policy, and how many of them are insured on the last day of each year since."""
    policies = read_table(spark, data_dir, "policies").where("holder_ref IS NOT NULL AND policy_end >= policy_start")
    # The last days of the years from the start to the end of a policy that it covers.
    covered = F.filter(F.sequence(F.year("policy_start"), F.year("policy_end")),
                       lambda y: F.make_date(y, F.lit(12), F.lit(31)).between(F.col("policy_start"), F.col("policy_end")) & (y <= last_year))
    holders = policies.select("holder_ref", F.year("policy_start").alias("start"), F.explode_outer(covered).alias("year"))
    years = stage(holders.groupBy("holder_ref", "year").agg(F.min("start").alias("start")), "insured-years")
    cohorts = stage(years.groupBy("holder_ref").agg(F.min("start").alias("cohort_year")).where(F.col("cohort_year") <= last_year), "holder-cohorts")
    sizes = cohorts.groupBy("cohort_year").agg(F.count("*").alias("n_holders"))
    insured = years.where("year IS NOT NULL").join(cohorts, "holder_ref").groupBy("cohort_year", "year").agg(F.count("*").alias("n_insured"))
    grid = sizes.withColumn("year", F.explode(F.sequence("cohort_year", F.lit(last_year))))
    return grid.join(insured, ["cohort_year", "year"], "left").select(
        "cohort_year", "year", "n_holders", F.coalesce("n_insured", F.lit(0)).cast("bigint").alias("n_insured"),
        (F.coalesce("n_insured", F.lit(0)) / F.col("n_holders")).alias("retention"))
