"""The feature table: align three keyless sources by position, derive a synthetic
risk-based churn label and six behavioural features per policyholder.

Flow (each arrow is a distributed step; statistics reach the driver as scalars):

    holders, medical, plans --positions--> cyclic alignment --stage--> base table
    base --min/max--> scaled risk score --exact median--> churn label
    base --city counts (pre-aggregated, broadcast or salted join)--> city tier
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions import (
    gaussian_noise,
    keyword_flag,
    normalize_category,
    safe_ratio,
    to_binary,
    to_number,
    unit_normal,
    weighted_sum,
)
from lapsewise.functions.numeric import bucket_labels
from lapsewise.operators.align import attach_group_count, cyclic_align, prefix_columns
from lapsewise.operators.ordering import exact_percentiles, with_position
from lapsewise.session import publish, source_tag, stage
from lapsewise.sources.csv import csv_scan
from lapsewise.sources.plan_workbook import read_plan_workbooks
from lapsewise.sources.tables import MEDICAL_PROFILES, PLAN_SHEET, POLICYHOLDERS, read_table

# Weights of the min-max scaled risk inputs in the risk score, in the order
# premium burden, smoker, diabetes, chronic disease, pre-existing conditions.
RISK_WEIGHTS = {
    "premium": 40.0,
    "smoker": 2.0,
    "diabetes": 1.2,
    "chronic_disease": 1.2,
    "pre_existing_conditions": 1.0,
}
RISK_INPUTS = tuple(RISK_WEIGHTS)
NOISE_STD = 0.2
NOISE_SEED = 42

# City tiers by rows sharing a city: 1-2 rows tier_3, 3-10 tier_2, more tier_1.
CITY_TIER_EDGES = (-1.0, 2.0, 10.0, float("inf"))
CITY_TIER_LABELS = ("tier_3", "tier_2", "tier_1")

FEATURE_COLUMNS = (
    "claim_frequency_ratio",
    "policy_duration",
    "engagement_score",
    "no_claim_years",
    "family_floater_flag",
    "city_tier",
)
LABEL = "churnlabel"
FEATURE_TABLE_COLUMNS = ("row_no", *FEATURE_COLUMNS, LABEL)

MEDICAL_PREFIX = "med_"
PLAN_PREFIX = "ds11_"


@dataclass
class Aligned:
    table: DataFrame
    n_holders: int
    n_medical: int | None
    n_plans: int | None


def aligned(
    spark: SparkSession,
    data_dir: str | Mapping[str, DataFrame],
    holder_cols: list[str | Column] | None = None,
    medical_cols: list[str] | None = None,
    plan_cols: list[str | Column] | None = None,
    with_medical: bool = True,
    with_plans: bool = True,
) -> Aligned:
    """Holders with their positions, and the medical and plan rows at ``p mod n``.

    ``data_dir`` is a folder of tables, or the tables themselves by name. Side columns are
    prefixed ``med_`` and ``ds11_``. Only the named columns are read, so the scans prune
    everything else; those given as expressions are worked out before rows are aligned, for
    a side row only once. An empty side table is an error.
    """
    from concurrent.futures import ThreadPoolExecutor

    def load(name: str, cols: list[str | Column] | None) -> DataFrame:
        df = read_table(spark, data_dir, name) if isinstance(data_dir, str) else data_dir[name]
        return df.select(*cols) if cols is not None else df

    # the three position jobs are independent: submit them together
    jobs = {"policyholders": (holder_cols, "position")}
    if with_medical:
        jobs["medical_profiles"] = (medical_cols, "_lw_pos")
    if with_plans:
        jobs["plan_sheet"] = (plan_cols, "_lw_pos")
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(with_position, load(name, cols), "row_no", out)
                   for name, (cols, out) in jobs.items()}
        done = {name: f.result() for name, f in futures.items()}
    table, n_h = done["policyholders"]
    n_m = n_p = None
    if with_medical:
        med_pos, n_m = done["medical_profiles"]
        if n_m == 0:
            raise ValueError("medical_profiles has no rows; every holder needs a medical row")
    if with_plans:
        plan_pos, n_p = done["plan_sheet"]
        if n_p == 0:
            raise ValueError("plan_sheet has no rows; every holder needs a plan row")
    if with_medical:
        table = cyclic_align(table, prefix_columns(med_pos, MEDICAL_PREFIX, keep=["_lw_pos"]), n_m,
                             side_position="_lw_pos")
    if with_plans:
        table = cyclic_align(table, prefix_columns(plan_pos, PLAN_PREFIX, keep=["_lw_pos"]), n_p,
                             side_position="_lw_pos")
    return Aligned(table, n_h, n_m, n_p)


def aligned_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder with all medical and plan columns of its cyclically aligned rows."""
    a = aligned(spark, data_dir)
    cols = (
        list(POLICYHOLDERS.fieldNames())
        + ["position"]
        + [f"{MEDICAL_PREFIX}{c}" for c in MEDICAL_PROFILES.fieldNames()]
        + [f"{PLAN_PREFIX}{c}" for c in PLAN_SHEET.fieldNames()]
    )
    return a.table.select(*cols)


def holder_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based position of every register row by row_no."""
    holders = read_table(spark, data_dir, "policyholders").select("row_no")
    return with_position(holders, "row_no")[0].select("row_no", "position")


# ---------------------------------------------------------------------------------------
# Column expressions over the aligned table


def holder_inputs() -> list[Column]:
    """What features take from a holder's row, with its text normalised."""
    return [F.col("row_no"), F.col("age"), F.col("income_lpa"), F.col("region"), to_binary("smoker").alias("smoker"),
            normalize_category("city").alias("city_norm")]


def plan_inputs() -> list[Column]:
    """The numbers and flags that features take from a plan row, read from its text.

    Every plan goes to many holders, so ``aligned`` gets these instead of the text.
    """
    return [
        F.col("row_no"),
        *(to_number(c).alias(c) for c in _PLAN_NUMBERS),
        to_binary("pre_existing_conditions").alias("pre_existing_conditions"),
        keyword_flag(["recommended_policy", "policy_tier"], "family").alias("family_floater_flag"),
    ]


def risk_input_columns() -> dict[str, F.Column]:
    """The five raw risk inputs (premium burden and four yes/no flags)."""
    income = to_number("income_lpa", dtype=POLICYHOLDERS["income_lpa"].dataType) * F.lit(100000.0)
    med_premium = to_number(f"{MEDICAL_PREFIX}premiumprice", dtype=MEDICAL_PROFILES["premiumprice"].dataType)
    plan_annual = F.col(f"{PLAN_PREFIX}monthly_premium") * F.lit(12.0)
    return {
        "premium": safe_ratio(med_premium + plan_annual, income),
        "smoker": F.col("smoker"),
        "diabetes": to_binary(f"{MEDICAL_PREFIX}diabetes", dtype=MEDICAL_PROFILES["diabetes"].dataType),
        "chronic_disease": to_binary(
            f"{MEDICAL_PREFIX}anychronicdiseases", dtype=MEDICAL_PROFILES["anychronicdiseases"].dataType
        ),
        "pre_existing_conditions": F.col(f"{PLAN_PREFIX}pre_existing_conditions"),
    }


def duration_columns() -> dict[str, F.Column]:
    """Policy duration, claim frequency ratio and claim-free years."""
    age = to_number("age", dtype=POLICYHOLDERS["age"].dataType)
    plan_age = F.col(f"{PLAN_PREFIX}age")
    claims = F.col(f"{PLAN_PREFIX}oi")
    duration = F.greatest(age - F.lit(0.75) * plan_age, F.lit(1.0))
    den = F.lit(1.0) + claims
    return {
        "policy_duration": duration,
        "claim_frequency_ratio": safe_ratio(claims, duration),
        "no_claim_years": F.when(den == 0, F.lit(None).cast("double")).otherwise(
            F.greatest(duration / den, F.lit(0.0))
        ),
    }


def engagement_column(no_claim_years: F.Column) -> F.Column:
    tier = F.col(f"{PLAN_PREFIX}policy_tier_encoded")
    provider = F.col(f"{PLAN_PREFIX}provider_type_encoded")
    return (
        no_claim_years
        + (tier + F.lit(1.0)) * F.lit(0.6)
        + (provider + F.lit(1.0)) * F.lit(0.4)
    )


def city_tier_column(count_col: str) -> F.Column:
    return bucket_labels(F.col(count_col).cast("double"), CITY_TIER_EDGES, CITY_TIER_LABELS, "tier_3")


_MEDICAL_COLS = ["row_no", "premiumprice", "diabetes", "anychronicdiseases"]
_PLAN_NUMBERS = ("age", "oi", "monthly_premium", "policy_tier_encoded", "provider_type_encoded")


@dataclass
class FeatureBase:
    """The staged per-holder table every feature job starts from."""

    table: DataFrame
    n_rows: int


def feature_base(spark: SparkSession, data_dir: str | Mapping[str, DataFrame], also: Sequence[str] = ()) -> FeatureBase:
    """Align the sources, compute every row-local input once and write it to the checkpoint folder.

    ``also`` names further columns of ``holder_inputs`` to keep. Others aren't carried through the shuffles that align the sources.
    """
    a = aligned(spark, data_dir, holder_inputs(), _MEDICAL_COLS, plan_inputs())
    risk = risk_input_columns()
    dur = duration_columns()
    t = a.table.select(
        "row_no",
        *also,
        *[risk[c].alias(c) for c in RISK_INPUTS],
        gaussian_noise("row_no", NOISE_STD, NOISE_SEED).alias("noise"),
        dur["claim_frequency_ratio"].alias("claim_frequency_ratio"),
        dur["policy_duration"].alias("policy_duration"),
        engagement_column(dur["no_claim_years"]).alias("engagement_score"),
        dur["no_claim_years"].alias("no_claim_years"),
        F.col(f"{PLAN_PREFIX}family_floater_flag").alias("family_floater_flag"),
        "city_norm",
    )
    return FeatureBase(stage(t, "feature-base"), a.n_holders)


def min_max_scaled(df: DataFrame, cols: list[str] | tuple[str, ...], suffix: str = "_scaled") -> DataFrame:
    """Add ``(x - min) / (max - min)`` per column, 0.0 everywhere for a constant column."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}")]
    row = df.agg(*aggs).first()
    out = df
    for c in cols:
        lo, hi = row[f"mn_{c}"], row[f"mx_{c}"]
        if lo is None or hi is None or lo == hi:
            scaled = F.lit(0.0)
        else:
            scaled = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        out = out.withColumn(f"{c}{suffix}", scaled)
    return out


def with_risk_score(base: DataFrame) -> DataFrame:
    scaled = min_max_scaled(base, RISK_INPUTS)
    score = weighted_sum([(F.col(f"{c}_scaled"), w) for c, w in RISK_WEIGHTS.items()])
    return scaled.withColumn("risk_score", score)


def with_churn_label(scored: DataFrame, n_rows: int) -> DataFrame:
    noisy = scored.withColumn("noisy_score", F.col("risk_score") + F.col("noise"))
    median = exact_percentiles(noisy, ["noisy_score"], 0.5, counts={"noisy_score": n_rows})["noisy_score"]
    median_lit = F.lit(median).cast("double")
    return noisy.withColumn("median", median_lit).withColumn(
        LABEL, F.coalesce(F.col("noisy_score") > median_lit, F.lit(False)).cast("int")
    )


def with_city_tier(df: DataFrame, city_col: str = "city_norm") -> DataFrame:
    counted = attach_group_count(df, city_col, out="city_rows", salt_col="row_no")
    return counted.withColumn("city_tier", city_tier_column("city_rows"))


def labelled_features(spark: SparkSession, data_dir: str | Mapping[str, DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Every per-holder column of the feature job (inputs, scores, label, features), and those named in ``also``."""
    base = feature_base(spark, data_dir, also)
    return with_city_tier(with_churn_label(with_risk_score(base.table), base.n_rows))


def features_of(holders: DataFrame, medical: DataFrame, plans: DataFrame) -> DataFrame:
    """The feature table of a caller's own tables, which have the columns of the register, the profiles and the plan sheet."""
    tables = {"policyholders": holders, "medical_profiles": medical, "plan_sheet": plans}
    return feature_table(holders.sparkSession, tables)


def features_from_files(spark: SparkSession, holders_csv: str, medical_csv: str, plan_workbooks: str) -> DataFrame:
    """The feature table from two CSV files and a folder of plan workbooks, whose headers may be spelt freely."""
    return features_of(csv_scan(spark, holders_csv, POLICYHOLDERS), csv_scan(spark, medical_csv, MEDICAL_PROFILES),
                       read_plan_workbooks(spark, plan_workbooks, as_text=True))


def feature_table(spark: SparkSession, data_dir: str | Mapping[str, DataFrame]) -> DataFrame:
    """Six behavioural features and the synthetic churn label per holder, key row_no."""
    return labelled_features(spark, data_dir).select(*FEATURE_TABLE_COLUMNS)


# ---------------------------------------------------------------------------------------
# Jobs over parts of the pipeline


def risk_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible N(0, 0.2^2) noise per holder row, keyed by row_no."""
    holders = read_table(spark, data_dir, "policyholders").select("row_no")
    z = unit_normal("row_no", NOISE_SEED)
    return holders.select("row_no", z.alias("z"), (F.lit(NOISE_STD) * z).alias("noise"))


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium burden and the four yes/no risk flags per holder."""
    a = aligned(spark, data_dir, ["row_no", "income_lpa", to_binary("smoker").alias("smoker")], _MEDICAL_COLS, plan_inputs())
    risk = risk_input_columns()
    return a.table.select("row_no", *[risk[c].alias(c) for c in RISK_INPUTS])


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled risk inputs and their weighted risk score per holder."""
    risk = stage(risk_features(spark, data_dir), "risk-features")
    return with_risk_score(risk).select(
        "row_no", *[f"{c}_scaled" for c in RISK_INPUTS], "risk_score"
    )


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noisy risk score, its exact median and the label 1 above the median."""
    base = feature_base(spark, data_dir)
    return with_churn_label(with_risk_score(base.table), base.n_rows).select(
        "row_no", "noisy_score", "median", LABEL
    )


def city_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised city, rows sharing it and the resulting tier per holder."""
    holders = read_table(spark, data_dir, "policyholders").select(
        "row_no", normalize_category("city").alias("city_norm")
    )
    return with_city_tier(holders).select("row_no", "city_norm", "city_rows", "city_tier")


def _plan_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return aligned(spark, data_dir, ["row_no", "age"], None, plan_inputs(), with_medical=False).table


def policy_duration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy duration, claim frequency ratio and claim-free years per holder."""
    dur = duration_columns()
    return _plan_aligned(spark, data_dir).select(
        "row_no", *[dur[c].alias(c) for c in ("policy_duration", "claim_frequency_ratio", "no_claim_years")]
    )


def engagement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-free years plus weighted plan tier and provider codes per holder."""
    dur = duration_columns()
    return _plan_aligned(spark, data_dir).select(
        "row_no", engagement_column(dur["no_claim_years"]).alias("engagement_score")
    )


def family_floater_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for holders whose aligned plan mentions a family cover."""
    return _plan_aligned(spark, data_dir).select("row_no", F.col(f"{PLAN_PREFIX}family_floater_flag").alias("family_floater_flag"))


def churn_rate_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, mean engagement score and mean policy duration per city tier."""
    ft = feature_table(spark, data_dir)
    return ft.groupBy("city_tier").agg(
        F.count(F.lit(1)).alias("n_holders"),
        F.sum(F.col(LABEL)).cast("long").alias("n_churned"),
        (F.sum(F.col(LABEL)) / F.count(F.lit(1))).alias("churn_rate"),
        F.avg("engagement_score").alias("mean_engagement_score"),
        F.avg("policy_duration").alias("mean_policy_duration"),
    )


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and share per (city tier, family flag, smoker flag) segment."""
    lf = labelled_features(spark, data_dir)
    seg = lf.groupBy("city_tier", "family_floater_flag", "smoker").agg(
        F.count(F.lit(1)).alias("n_holders"),
        F.sum(F.col(LABEL)).cast("long").alias("n_churned"),
    )
    total = F.lit(lf.count())
    return seg.select(
        "city_tier", "family_floater_flag", "smoker", "n_holders", "n_churned",
        (F.col("n_churned") / F.col("n_holders")).alias("churn_rate"),
        (F.col("n_holders") / total).alias("share"),
    )


def region_churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate, mean premium burden and mean engagement per sales region."""
    lf = labelled_features(spark, data_dir, ["region"])
    return lf.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_holders"),
        (F.sum(F.col(LABEL)) / F.count(F.lit(1))).alias("churn_rate"),
        F.avg("premium").alias("mean_premium"),
        F.avg("engagement_score").alias("mean_engagement_score"),
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five feature rows by row_no, with the whole table's row and null counts."""
    ft = feature_table(spark, data_dir)
    cols = ["row_no", *FEATURE_COLUMNS, LABEL]
    nulls = sum(
        (F.sum(F.when(F.col(c).isNull() | _nan(ft, c), 1).otherwise(0)) for c in cols), F.lit(0)
    )
    stats = ft.agg(F.count(F.lit(1)).alias("n_rows"), nulls.cast("long").alias("n_null")).first()
    return (
        ft.orderBy("row_no")
        .limit(5)
        .withColumn("n_rows", F.lit(int(stats["n_rows"])).cast("long"))
        .withColumn("n_null", F.lit(int(stats["n_null"])).cast("long"))
        .select(*cols, "n_rows", "n_null")
    )


def _nan(df: DataFrame, c: str) -> F.Column:
    from pyspark.sql.types import DoubleType, FloatType

    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.isnan(F.col(c))
    return F.lit(False)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature job: feature table written to the output folder, handbook statistics beside it."""
    from lapsewise.plans.workbooks import handbook_summary

    tag = source_tag(data_dir)
    publish(handbook_summary(spark, data_dir), f"handbook_summary/{tag}")
    return publish(feature_table(spark, data_dir), f"feature_table/{tag}")
