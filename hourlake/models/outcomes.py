"""Models that predict a request's viewability, click probability and price.

Each is a linear model over hashed 'field=value' tokens, so there is no vocabulary to build, and
null or unseen values need no special handling. Rows with identical tokens are aggregated into one
weighted example before training, so each optimiser pass scans far fewer rows than the log has.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from hourlake.fields import FIELD_KINDS, FieldKind
from hourlake.functions.text import map_items
from hourlake.operators.events import EVENT_KEYS
from hourlake.operators.prices import paid_rows
from hourlake.operators.transform import select_typed
from hourlake.scratch import store, temporary_folder, create_scratch_folder
from hourlake.sources.tables import read_table

Model = LogisticRegressionModel | LinearRegressionModel

# Queries train on the days before this date and score the rest.
QUERY_FIRST_SCORED_DAY = date(2024, 4, 8)

_HASH_BUCKETS = 2**16
_MAX_ITERATIONS = 40
# Natural logarithms of the smallest and largest positive doubles, rounded towards zero.
_LOG_RANGE = (-744, 709)


@dataclass(frozen=True)
class Outcome:
    """A prediction target and its feature columns, ``inputs``.

    ``observed(log, *names)`` returns the labelled rows with the named columns and ``label``,
    plus the label's logarithm for a price target.
    ``penalty`` is the precision of a normal prior on each weight (L2 regularisation). It does not
    scale with the log size, so rare values gain weight as observations accumulate.
    """

    label: str
    inputs: tuple[str, ...]
    observed: Callable[..., DataFrame]
    is_chance: bool
    penalty: float


def _select_measurable_rows(log: DataFrame, *names: str) -> DataFrame:
    typed_df = select_typed(log, *names, "viewable", "measurable")
    return typed_df.filter("measurable = 1 AND viewable IN (0, 1)").drop("measurable")


def _select_impression_rows(log: DataFrame, *names: str) -> DataFrame:
    typed_df = select_typed(log, *names, "click", "impressions")
    return typed_df.filter("impressions > 0 AND click IN (0, 1)").drop("impressions")


_PLACEMENT_FEATURES = ("adunitname", "siteid", "devicecategory")

VIEWABILITY = Outcome(
    label="viewable",
    inputs=(*_PLACEMENT_FEATURES, "browser", "requestedadunitsizes", "lazy", "refresh"),
    observed=_select_measurable_rows,
    is_chance=True,
    penalty=10.0,
)
CLICK = Outcome(
    label="click",
    inputs=(*_PLACEMENT_FEATURES, "country", "advertiserid", "creativesize", "ctmap"),
    observed=_select_impression_rows,
    is_chance=True,
    penalty=20.0,
)
PRICE = Outcome(
    label="cpm",
    inputs=(
        *_PLACEMENT_FEATURES,
        "country",
        "useridentifierstatus",
        "abgroup",
        "refresh",
    ),
    observed=paid_rows,
    is_chance=False,
    penalty=5.0,
)
OUTCOMES = {"viewability": VIEWABILITY, "click": CLICK, "price": PRICE}


def train(log: DataFrame, outcome: Outcome, model_path: str) -> Model:
    """Fit a model of ``outcome`` on the log and save it to the new folder ``model_path``.

    Binary targets use logistic regression; prices use least squares on the log-transformed price.
    """
    with temporary_folder(log.sparkSession, "training") as folder:
        examples_df = store(
            _build_training_examples(log, outcome), f"{folder}/examples"
        )
        total_weight = examples_df.agg(F.sum("weight")).first()[0]
        model = _build_estimator(outcome, total_weight).fit(
            _hash_features(examples_df, _HASH_BUCKETS)
        )
    model.save(model_path)
    return model


def load(outcome: Outcome, model_path: str) -> Model:
    model_class = (
        LogisticRegressionModel if outcome.is_chance else LinearRegressionModel
    )
    return model_class.load(model_path)


def predict(
    df: DataFrame, outcome: Outcome, model: Model, keep: list[str] = EVENT_KEYS
) -> DataFrame:
    """Score raw or typed rows; return ``keep`` columns and ``probability`` or ``predicted_cpm``."""
    typed_df = select_typed(df, *dict.fromkeys([*keep, *outcome.inputs]))
    scored_df = model.transform(
        _hash_features(_with_tokens(typed_df, outcome), model.numFeatures)
    )
    if outcome.is_chance:
        return scored_df.select(
            *keep, vector_to_array(col("probability"))[1].alias("probability")
        )
    price_expr = "exp(least(greatest(prediction, {}), {}))".format(*_LOG_RANGE)
    return scored_df.selectExpr(*keep, f"{price_expr} AS predicted_{outcome.label}")


def backtest(
    log: DataFrame, outcome: Outcome, split_date: date, model_path: str
) -> DataFrame:
    """Train on the days before ``split_date`` and return predictions and labels for the rest."""
    is_training = col("data_date") < split_date
    model = train(log.filter(is_training), outcome, model_path)
    holdout_df = outcome.observed(
        log.filter(~is_training), *EVENT_KEYS, *outcome.inputs
    )
    return predict(holdout_df, outcome, model, keep=[*EVENT_KEYS, outcome.label])


def _build_estimator(
    outcome: Outcome, total_weight: float
) -> LogisticRegression | LinearRegression:
    params = {
        "weightCol": "weight",
        "regParam": outcome.penalty / total_weight,
        "standardization": False,
        "maxIter": _MAX_ITERATIONS,
        "tol": 1e-4,
    }
    if outcome.is_chance:
        return LogisticRegression(family="binomial", **params)
    return LinearRegression(solver="l-bfgs", **params)


def _build_training_examples(log: DataFrame, outcome: Outcome) -> DataFrame:
    tokenized_df = _with_tokens(outcome.observed(log, *outcome.inputs), outcome)
    weight = count("*").cast("double").alias("weight")
    if outcome.is_chance:
        label = col(outcome.label).cast("double").alias("label")
        examples_df = tokenized_df.groupBy("tokens", label).agg(weight)
    else:
        examples_df = tokenized_df.groupBy("tokens").agg(
            avg(f"log_{outcome.label}").alias("label"), weight
        )
    # Half-weight pseudo-examples for labels 0 and 1 keep the fit defined on single-label or empty data.
    prior_df = log.sparkSession.sql(
        "SELECT array('prior') AS tokens, explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    return examples_df.unionByName(prior_df)


def _with_tokens(typed_df: DataFrame, outcome: Outcome) -> DataFrame:
    """Add a ``tokens`` array with one token per scalar field, list element and map value."""

    def build_tokens_expr(name: str) -> str:
        if FIELD_KINDS[name] is FieldKind.MAP:
            return f"coalesce({map_items(name)}, array('{name}'))"
        if FIELD_KINDS[name] is FieldKind.LIST:
            elements = (
                f"transform(`{name}`, element -> concat_ws('=', '{name}', element))"
            )
            return f"coalesce(array_distinct({elements}), array('{name}'))"
        return f"array(concat_ws('=', '{name}', string(`{name}`)))"

    return typed_df.withColumn(
        "tokens", expr(f"concat({', '.join(map(build_tokens_expr, outcome.inputs))})")
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features
    ).transform(df)


def _run_backtest(spark: SparkSession, data_dir: str, outcome: Outcome) -> DataFrame:
    log = read_table(spark, data_dir, "ad_log")
    model_path = create_scratch_folder(spark, "model")
    return backtest(log, outcome, QUERY_FIRST_SCORED_DAY, model_path)


def viewability_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a viewability model, then score the holdout days."""
    return _run_backtest(spark, data_dir, VIEWABILITY)


def click_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a click probability model, then score the holdout days."""
    return _run_backtest(spark, data_dir, CLICK)


def cpm_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a CPM model, then score the holdout days."""
    return _run_backtest(spark, data_dir, PRICE)
