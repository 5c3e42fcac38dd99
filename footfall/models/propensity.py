"""Purchase propensity model for sessions, using only features available at session start."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.aggregates import coalesce_zero
from footfall.functions.clicks import (
    ADD_TO_CART,
    PURCHASE,
    extract_campaign,
    event_time_if_type,
)
from footfall.functions.time import whole_seconds_between
from footfall.operators.catalog import enrich
from footfall.operators.sessions import GAP_MINUTES, SessionRule, session_id
from footfall.runtime import create_literal_df
from footfall.schemas import DOUBLE, schema_of

FEATURES = [
    "purchase_habit",
    "cart_habit",
    "experience",
    "recency",
    "channel",
    "entry_campaign",
    "entry_category",
    "entry_unpriced",
]

# Size of the hashed feature vector, which fixes the model size regardless of feature cardinality.
NUM_FEATURES = 1024
REGULARIZATION = 0.001

# Number of equal-width probability bins used to compute ROC AUC.
PROBABILITY_STEPS = 10_000


def build_session_features(
    clicks: DataFrame,
    catalog: DataFrame,
    accounts: DataFrame,
    gap_minutes: int = GAP_MINUTES,
) -> DataFrame:
    """Build each session's features, with its first purchase time as ``purchased_at``.

    To avoid target leakage, features use only the account, the user's previous sessions and the
    session's first click, excluding its event type.
    """
    rule = SessionRule(gap_minutes)
    first_event_exprs = {
        "entry": F.struct(
            "event_time", "product_id", extract_campaign("url").alias("campaign")
        ),
        "purchased_at": event_time_if_type(PURCHASE),
        "carted_at": event_time_if_type(ADD_TO_CART),
    }
    slots = rule.slots(
        clicks, *[F.min(expr).alias(name) for name, expr in first_event_exprs.items()]
    )
    sessions = rule.merge(
        slots, *[F.min(name).alias(name) for name in first_event_exprs]
    )

    history_window = (
        Window.partitionBy("user_id")
        .orderBy("session_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def smoothed_log_odds(outcome_col: str) -> Column:
        """Return the smoothed log odds of the outcome over the user's previous sessions."""
        positives = F.count(outcome_col).over(history_window)
        return F.log(
            (positives + 1.5) / (F.col("session_number") - 1 - positives + 1.5)
        )

    idle_hours = (
        whole_seconds_between(
            F.max("session_end").over(history_window), "session_start"
        )
        / 3600
    )
    with_history = sessions.select(
        session_id(),
        "user_id",
        "session_start",
        "purchased_at",
        "entry.product_id",
        F.col("entry.campaign").alias("entry_campaign"),
        smoothed_log_odds("purchased_at").alias("purchase_habit"),
        smoothed_log_odds("carted_at").alias("cart_habit"),
        (1 - 1 / F.sqrt("session_number")).alias("experience"),
        coalesce_zero(1 / (1 + idle_hours)).alias("recency"),
    )
    return (
        enrich(with_history, catalog)
        .withColumns(
            {"entry_category": F.col("category"), "entry_unpriced": F.isnull("price")}
        )
        .join(accounts.select("user_id", "channel"), "user_id", "left")
        .select("session_id", "user_id", "session_start", "purchased_at", *FEATURES)
    )


def train(session_features: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a logistic regression using only sessions and purchases before ``cutoff``."""
    purchased = F.coalesce(F.col("purchased_at") < cutoff, F.lit(False))
    examples = session_features.filter(F.col("session_start") < cutoff).select(
        *FEATURES, purchased.cast(DOUBLE).alias("label")
    )
    # One example per class with null features keeps the odds finite for a store with no history.
    prior = create_literal_df(
        session_features.sparkSession, [(0.0,), (1.0,)], schema_of(label=DOUBLE)
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=NUM_FEATURES
        ),
        LogisticRegression(regParam=REGULARIZATION, probabilityCol="chances"),
    ]
    return Pipeline(stages=stages).fit(
        examples.unionByName(prior, allowMissingColumns=True)
    )


def score(model: PipelineModel, session_features: DataFrame) -> DataFrame:
    """Return each session's predicted purchase ``probability`` and its ``purchased`` label."""
    return model.transform(session_features).select(
        "session_id",
        "user_id",
        F.col("purchased_at").isNotNull().alias("purchased"),
        vector_to_array("chances")[1].alias("probability"),
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Return one row with ``auc`` and calibration (``mean_probability``, ``purchased_share``)."""
    bins = scores.groupBy(
        F.floor(F.col("probability") * PROBABILITY_STEPS).alias("step")
    ).agg(
        F.count_if("purchased").cast(DOUBLE).alias("won"),
        F.count_if(~F.col("purchased")).cast(DOUBLE).alias("lost"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = F.sum("lost").over(Window.orderBy("step")) - F.col("lost") / 2
    session_count = coalesce_zero(F.sum(F.col("won") + F.col("lost")))
    return bins.withColumn("right_pairs", F.col("won") * negatives_below).agg(
        session_count.cast("long").alias("sessions"),
        F.try_divide(F.sum("right_pairs"), F.sum("won") * F.sum("lost")).alias("auc"),
        F.try_divide(F.sum("expected"), session_count).alias("mean_probability"),
        F.try_divide(F.sum("won"), session_count).alias("purchased_share"),
    )
