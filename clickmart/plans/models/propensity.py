"""Purchase propensity: predict at session start whether the session will include a purchase."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    log2,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from clickmart.functions.agents import device_type
from clickmart.functions.text import empty_as_null, normalize_label
from clickmart.operators.events import device_events
from clickmart.operators.sessions import merge_sessions, number_sessions, session_pieces
from clickmart.plans.models.holdout import DEFAULT_CUTOFF, day_start_micros
from clickmart.schemas import CART_ADD, PURCHASE
from clickmart.session import materialize_with_metrics, scratch_folder
from clickmart.sources.tables import read_table

FEATURES = (
    "first_kind",
    "source",
    "signed_in",
    "device_type",
    "past_sessions",
    "past_carts",
    "past_purchases",
)

# L2 regularization strength, expressed as the precision of a Gaussian prior on the weights.
_PRIOR_PRECISION = 4.0


def build_session_features(events: DataFrame) -> DataFrame:
    """Return each session's ``FEATURES`` and first purchase time (``bought_at``).

    Features use only data available at session start: one of the session's earliest events and
    the device's previous sessions.
    """
    event_type = col("collection")
    signed_in = empty_as_null("user_id_db").isNotNull().alias("signed_in")
    partial_sessions = session_pieces(
        device_events(events),
        F.min(struct("at", event_type, "utm_source", signed_in, "user_agent")).alias(
            "opening"
        ),
        F.min(when(event_type == PURCHASE, col("at"))).alias("bought_at"),
        count_if(event_type == CART_ADD).alias("carts"),
    )
    sessions = merge_sessions(
        number_sessions(partial_sessions),
        F.min("opening").alias("opening"),
        F.min("bought_at").alias("bought_at"),
        F.sum("carts").alias("carts"),
    )
    device_window = Window.partitionBy("device_id").orderBy("session_number")
    history_window = device_window.rowsBetween(Window.unboundedPreceding, -1)

    def log2_history_bucket(count: Column) -> Column:
        return floor(log2(zeroifnull(count.over(history_window)) + 1))

    features = {
        "first_kind": col("opening.collection"),
        "source": normalize_label("opening.utm_source"),
        "signed_in": col("opening.signed_in"),
        "device_type": device_type(col("opening.user_agent")),
        "past_sessions": log2_history_bucket(F.count("*")),
        "past_carts": log2_history_bucket(F.sum("carts")),
        "past_purchases": log2_history_bucket(F.count("bought_at")),
    }
    categorical_cols = (features[name].cast("string").alias(name) for name in FEATURES)
    return sessions.select("device_id", "session_start", "bought_at", *categorical_cols)


def predict_purchases(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Fit a logistic regression on data before ``cutoff`` and score the holdout sessions.

    All features are categorical, so identical examples are pre-aggregated and training iterates
    over a small weighted table. Feature hashing lets the model score unseen categories.
    """
    is_train = unix_micros("session_start") < day_start_micros(cutoff)
    label = coalesce(col("bought_at") < day_start_micros(cutoff), lit(False))
    sessions, metrics = materialize_with_metrics(
        build_session_features(events),
        "sessions",
        early=count_if(is_train),
        buying=count_if(label),
    )
    holdout = sessions.filter(~is_train)
    if 0 < metrics["buying"] < metrics["early"]:
        hasher = FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=2**14
        )
        examples = sessions.filter(is_train).groupBy(
            *FEATURES, label.cast("int").alias("label")
        )
        model = _fit_and_save_model(
            hasher.transform(examples.count()), metrics["early"], model_path
        )
        holdout = model.transform(hasher.transform(holdout))
        probability = vector_to_array(col("probability"))[1]
    else:
        # Training requires both classes, so fall back to the Laplace-smoothed purchase rate.
        probability = lit((metrics["buying"] + 1) / (metrics["early"] + 2))
    purchased = isnotnull("bought_at").alias("purchased")
    return holdout.select(
        "device_id", "session_start", purchased, probability.alias("probability")
    )


def _fit_and_save_model(
    examples: DataFrame, num_sessions: int, path: str
) -> LogisticRegressionModel:
    """Fit, save and reload the model. The reloaded copy holds no SparkSession reference."""
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / num_sessions,
        standardization=False,
        tol=1e-5,
    )
    estimator.fit(examples).save(path)
    return LogisticRegressionModel.load(path)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the purchase probability and actual outcome of each session from ``cutoff`` on."""
    work_dir = work_dir or scratch_folder(spark, "propensity")
    return predict_purchases(
        read_table(spark, data_dir, "raw_events"), cutoff, f"{work_dir}/model"
    )
