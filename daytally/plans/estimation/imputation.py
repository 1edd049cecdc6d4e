"""Compute the report using multiple imputation.

The standard report drops respondents with no employment status, assigns a missing sex or age to the default label, and
skips classes with a null cell. This module imputes those values several times by sampling from models fitted on the
other respondents:

* Missing answers are sampled from a naive Bayes model of status, sex and age, conditioned on the observed answers, the
  hours of fully observed classes and a few auxiliary variables.
* A day's unallocated minutes are split into blocks. Each block is randomly assigned to a class with null cells, in
  proportion to the time similar respondents spend on the missing activities.

Each imputation fits its models with its own random weights (a Bayesian bootstrap) to account for model uncertainty.
The reports are then pooled using Rubin's rules.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import (
    CLASSES,
    UNCLASSIFIED,
    activity_columns,
    class_of_name,
)
from daytally.functions.clock import MINUTES_PER_DAY
from daytally.functions.draws import uniform
from daytally.functions.respondents import (
    GROUP,
    GROUP_SOURCE_COLUMNS,
    group_labels,
    in_labor_force,
    is_weekend,
)
from daytally.functions.wide import array_sum, constant_array
from daytally.operators.cells import column_name_at, to_sparse_days
from daytally.operators.summary import unpivot_class_hours
from daytally.plans.quality.repair import column_means
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table

IMPUTATIONS = 10
SEED = 1
OUTSIDE_LABOR_FORCE = "outside the labor force"
PARTS = (*CLASSES, UNCLASSIFIED)
# Approximate block size for assigning unallocated minutes, based on the duration of a typical activity.
STRETCH_MINUTES = 100
# Additive smoothing for the naive Bayes counts and the column means, so that unseen values have nonzero probability.
PRIOR_COUNT, PRIOR_MINUTES = 0.5, 1e-6


def impute_summaries(
    diaries: DataFrame, num_imputations: int = IMPUTATIONS, seed: int = SEED
) -> DataFrame:
    """Return a complete summary per `imputation`, with `was_imputed` flagging respondents who had missing values."""
    days = materialize(_observed_days(diaries))
    replicated = days.withColumn(
        "imputation", F.explode(F.sequence(F.lit(1), F.lit(num_imputations)))
    )
    has_labels = F.expr(" AND ".join(f"{label} IS NOT NULL" for label in GROUP))
    replicated = replicated.withColumn("was_imputed", ~has_labels | F.col("has_gaps"))
    donors = replicated.where(has_labels).withColumn(
        "weight", -F.log(uniform(f"{seed}/model", "tucaseid", "imputation"))
    )

    # At most eighteen combinations of status, sex and age per imputation.
    complete_weight = F.when(~F.col("has_gaps"), F.col("weight"))
    group_stats = materialize(
        donors.groupBy("imputation", *GROUP).agg(
            F.sum("weight").alias("group_weight"),
            *[
                (
                    F.sum(complete_weight * F.greatest(part, F.lit(0)))
                    / F.sum(complete_weight)
                ).alias(f"usual_{part}")
                for part in PARTS
            ],
        )
    )
    labeled = replicated.where(has_labels).unionByName(
        _impute_labels(replicated.where(~has_labels), donors, group_stats, seed)
    )
    labor_force = labeled.where(F.col("working") != OUTSIDE_LABOR_FORCE).dropna(
        subset=list(GROUP)
    )
    imputed = _impute_minutes(labor_force.where("has_gaps"), group_stats, seed)
    return (
        labor_force.where(~F.col("has_gaps"))
        .unionByName(imputed)
        .select(
            "imputation",
            "tucaseid",
            "was_imputed",
            *GROUP,
            *[(F.col(part) / 60).alias(part) for part in CLASSES],
        )
    )


def _observed_days(diaries: DataFrame) -> DataFrame:
    """Return each respondent's answers, with the observed minutes and missing share for each of `PARTS`."""
    codes = activity_columns(diaries.columns)
    parts = [class_of_name(code) for code in codes]
    days = materialize(to_sparse_days(diaries, codes, *_answer_columns()))
    means = [mean + PRIOR_MINUTES for mean in column_means(days, len(codes))]
    part_means = {
        part: sum(
            mean for mean, column_part in zip(means, parts) if column_part == part
        )
        for part in PARTS
    }
    column_shares = constant_array(
        [mean / part_means[part] for mean, part in zip(means, parts)], "double"
    )

    def annotate_cell(cell: Column) -> Column:
        return F.struct(
            column_name_at(parts, cell["position"]).alias("part"),
            F.coalesce(cell["value"], F.lit(0)).alias("known"),
            F.when(cell["value"].isNull(), column_shares[cell["position"]])
            .otherwise(0.0)
            .alias("missing"),
        )

    def sum_field(part: str, field: str) -> Column:
        return array_sum(F.filter("cells", lambda cell: cell["part"] == part)[field])

    totals = {part: sum_field(part, "known") for part in PARTS}
    totals |= {f"missing_{part}": sum_field(part, "missing") for part in PARTS}
    days = (
        days.withColumn("cells", F.transform("cells", annotate_cell))
        .withColumns(totals)
        .drop("cells")
    )
    return days.withColumn(
        "has_gaps", F.greatest(*[f"missing_{part}" for part in PARTS]) > 0
    )


def _answer_columns() -> list[Column]:
    """Return the three group labels (null if unanswered) and the `related` array of auxiliary predictors."""
    working, *other_labels = [
        F.when(F.isnotnull(source_col), label)
        for source_col, label in zip(GROUP_SOURCE_COLUMNS, group_labels())
    ]
    labels = [
        F.when(~in_labor_force(), OUTSIDE_LABOR_FORCE).otherwise(working),
        *other_labels,
    ]
    predictors = F.array(
        is_weekend(),
        F.col("tehruslt") != -1,
        F.col("teschenr") != -1,
        F.col("trchildnum") > 0,
    )
    return [
        *[label.alias(name) for name, label in zip(GROUP, labels)],
        predictors.cast("array<int>").alias("related"),
    ]


def _explode_predictors(days: DataFrame) -> DataFrame:
    """Return one row per day and non-null predictor, with its index (`clue`) and value (`level`).

    The first predictor is a constant, so every day has at least one row.
    """
    hours = [
        F.when(
            F.col(f"missing_{label}") == 0,
            F.ceil(F.least(F.greatest(F.col(label) / 60, F.lit(0)), F.lit(24))),
        )
        for label in CLASSES
    ]
    predictors = F.concat(F.array(F.lit(0), *hours).cast("array<int>"), "related")
    return days.select("*", F.posexplode(predictors).alias("clue", "level")).where(
        F.col("level").isNotNull()
    )


def _impute_labels(
    recipients: DataFrame, donors: DataFrame, group_stats: DataFrame, seed: int
) -> DataFrame:
    """Sample the missing labels of `recipients`. Labels stay null if no donor matches the observed ones."""
    # The row count is bounded by imputations x groups x predictors x levels (at most 25 per predictor).
    counts = (
        _explode_predictors(donors)
        .groupBy("imputation", *GROUP, "clue", "level")
        .agg(F.sum("weight").alias("weight"))
    )
    model = counts.join(group_stats, ["imputation", *GROUP]).select(
        "imputation",
        "clue",
        "level",
        "weight",
        "group_weight",
        F.struct(*GROUP).alias("candidate"),
    )
    num_observed_predictors = F.size(F.array_compact("related")) + reduce(
        add, [(F.col(f"missing_{label}") == 0).cast("int") for label in CLASSES]
    )
    evidence = _explode_predictors(
        recipients.withColumn("known_clues", num_observed_predictors)
    )
    evidence = evidence.join(F.broadcast(model), ["imputation", "clue", "level"])
    for label in GROUP:
        evidence = evidence.where(
            F.col(label).isNull() | (F.col(label) == F.col("candidate")[label])
        )

    # The constant first predictor supplies the prior. Sample from the posterior using the Gumbel-max trick.
    log_counts = F.sum(F.log1p(F.col("weight") / PRIOR_COUNT))
    log_posterior = log_counts - F.max(F.col("known_clues") * F.log1p("group_weight"))
    gumbel_noise = -F.log(
        -F.log(uniform(f"{seed}/answers", "tucaseid", "imputation", "candidate"))
    )
    sampled_labels = (
        evidence.groupBy("tucaseid", "imputation", "candidate")
        .agg((log_posterior + gumbel_noise).alias("score"))
        .groupBy("tucaseid", "imputation")
        .agg(F.max_by("candidate", "score").alias("drawn"))
    )
    joined = recipients.join(sampled_labels, ["tucaseid", "imputation"], "left")
    return joined.withColumns(
        {label: F.coalesce(label, F.col("drawn")[label]) for label in GROUP}
    ).drop("drawn")


def _impute_minutes(
    recipients: DataFrame, group_stats: DataFrame, seed: int
) -> DataFrame:
    """Randomly distribute each recipient's unallocated minutes among the `PARTS` that have null cells."""
    unallocated_minutes = F.greatest(
        MINUTES_PER_DAY - F.greatest(reduce(add, map(F.col, PARTS)), F.lit(0)), F.lit(0)
    )
    weights = [
        F.col(f"missing_{part}")
        * (F.coalesce(f"usual_{part}", F.lit(0.0)) + PRIOR_MINUTES)
        for part in PARTS
    ]
    cdf = F.array(
        F.lit(0.0),
        *[
            reduce(add, weights[: index + 1]) / reduce(add, weights)
            for index in range(len(PARTS))
        ],
    )
    block_ids = F.sequence(
        F.lit(1), F.greatest(F.ceil(F.col("open") / STRETCH_MINUTES), F.lit(1))
    )
    draws = F.transform(
        block_ids,
        lambda block_id: uniform(f"{seed}/minutes", "tucaseid", "imputation", block_id),
    )
    days = (
        recipients.join(F.broadcast(group_stats), ["imputation", *GROUP], "left")
        .withColumns({"open": unallocated_minutes, "borders": cdf})
        .withColumn("lots", draws)
    )

    def allocate_minutes(index: int) -> Column:
        matching_draws = F.filter(
            "lots",
            lambda draw: (draw >= F.col("borders")[index])
            & (draw < F.col("borders")[index + 1]),
        )
        return F.col("open") * F.size(matching_draws) / F.size("lots")

    return days.withColumns(
        {
            part: F.col(part) + allocate_minutes(index)
            for index, part in enumerate(PARTS)
        }
    ).select(recipients.columns)


def pool_reports(summaries: DataFrame) -> DataFrame:
    """Pool group means across imputations using Rubin's rules.

    `standard_error` combines the within-imputation and between-imputation variances. `imputation_share` is the
    fraction of the total variance due to missing data. Counts are averaged over imputations.
    """
    keys = [*GROUP, "activity_class"]
    reports = (
        unpivot_class_hours(summaries)
        .groupBy("imputation", *keys)
        .agg(
            F.count("*").alias("respondents"),
            F.count_if("was_imputed").alias("imputed"),
            F.avg("hours").alias("mean"),
            (F.var_samp("hours") / F.count("*")).alias("sampling_variance"),
        )
    )
    between_variance = (1 + 1 / F.count("*")) * F.var_samp("mean")
    total_variance = F.avg("sampling_variance") + between_variance
    return reports.groupBy(*keys).agg(
        F.avg("respondents").alias("respondents"),
        F.avg("imputed").alias("imputed_respondents"),
        F.avg("mean").alias("mean_hours"),
        F.sqrt(total_variance).alias("standard_error"),
        F.try_divide(between_variance, total_variance).alias("imputation_share"),
    )


def multiple_imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with missing answers and minutes imputed. Standard errors include imputation uncertainty."""
    return pool_reports(impute_summaries(read_table(spark, data_dir, "diaries")))
