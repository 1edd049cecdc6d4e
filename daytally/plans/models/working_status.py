"""Classify respondents as employed or unemployed using only their diary day."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import PAID_WORK
from daytally.functions.clock import MINUTES_PER_DAY
from daytally.functions.respondents import in_labor_force, is_employed, is_weekend
from daytally.functions.wide import array_sum, constant_array
from daytally.notices import notify
from daytally.operators.ordered import rank_histogram
from daytally.plans.models.day_shapes import category_columns, category_minutes
from daytally.plans.models.holdout import TEST, TRAIN, split_label
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table, create_literal_df

# L2 penalty, large enough to keep coefficients finite when a feature separates the labels perfectly.
RIDGE = 1e-3


@dataclass(frozen=True)
class ModelMetrics:
    """Test set metrics. `baseline_error` is the mean squared error of always predicting the training positive rate."""

    test_respondents: int
    area_under_roc: float | None
    mean_squared_error: float | None
    baseline_error: float | None


def score_respondents(diaries: DataFrame) -> DataFrame:
    """Fit logistic regression on 'train' and return each respondent's `split`, `label` and employment `probability`."""
    label = F.when(in_labor_force(), is_employed().cast("double")).alias("label")
    weekend = F.when(is_weekend(), 1.0).otherwise(0.0).alias("weekend")
    days = category_minutes(
        diaries, split_label(in_labor_force(), "unlabelled"), label, weekend
    )
    features = _features(list(category_columns(diaries.columns)))
    days = materialize(
        days.select("tucaseid", "split", "label", features.alias("features"))
    )
    probability = _fit(days.where(F.col("split") == TRAIN))
    return days.select("tucaseid", "split", "label", probability.alias("probability"))


def _features(categories: list[str]) -> Column:
    """Build the feature array: hours per category, a weekend flag, paid-work features and their weekend interactions.

    The interaction terms let a weekday without work carry more weight than a weekend day without work.
    """
    minutes = {
        category: F.least(F.col(category), F.lit(MINUTES_PER_DAY))
        for category in categories
    }
    work_minutes = minutes.get(PAID_WORK, F.lit(0))
    work_features = [(work_minutes > 0).cast("double"), F.log1p(work_minutes)]
    weekend = F.col("weekend")
    hours = [total / 60 for total in minutes.values()]
    return F.array(
        *hours,
        weekend,
        *work_features,
        *[weekend * feature for feature in work_features]
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over `features`."""
    count, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    examples = train_df.select(
        "label", array_to_vector(F.col("features")).alias("features")
    )
    model = LogisticRegression(regParam=RIDGE, tol=1e-4).fit(examples)
    terms = F.zip_with(
        "features",
        constant_array(model.coefficients.toArray(), "double"),
        lambda x, weight: x * weight,
    )
    return 1 / (1 + F.exp(-model.intercept - array_sum(terms)))


def evaluate_predictions(predictions: DataFrame) -> ModelMetrics:
    """Compute `ModelMetrics` for the output of `score_respondents`. ROC AUC is exact, with ties counted as half."""
    test_df = predictions.where(F.col("split") == TEST)
    label = F.col("label")
    base_rate = predictions.where(F.col("split") == TRAIN).agg(F.avg(label)).scalar()
    count, mse, baseline_mse = (
        test_df.withColumns(
            {
                "own": F.pow(label - F.col("probability"), 2),
                "constant": F.pow(label - base_rate, 2),
            }
        )
        .agg(F.count("*"), F.avg("own"), F.avg("constant"))
        .first()
    )
    histogram = test_df.groupBy("probability").agg(
        F.sum(label).alias("positives"), F.count_if(label == 0).alias("negatives")
    )
    concordant_pairs = F.col("positives") * (F.col("below") + F.col("negatives") / 2)
    ranked = rank_histogram(histogram, [], "probability", count="negatives")
    (auc,) = ranked.agg(
        F.try_divide(F.sum(concordant_pairs), F.sum("positives") * F.sum("negatives"))
    ).first()
    return ModelMetrics(count, auc, mse, baseline_mse)


def predict_working_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of employment for all respondents, including those with no reported status."""
    predictions = score_respondents(read_table(spark, data_dir, "diaries"))
    notify("working status model: %s", evaluate_predictions(predictions))
    return predictions.drop("label")


def working_status_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the employment classifier's metrics on the test set."""
    metrics = evaluate_predictions(
        score_respondents(read_table(spark, data_dir, "diaries"))
    )
    schema = "test_respondents bigint, area_under_roc double, mean_squared_error double, baseline_error double"
    return create_literal_df(spark, [tuple(vars(metrics).values())], schema)
