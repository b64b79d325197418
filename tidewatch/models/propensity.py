"""Predict a session's purchase propensity from its first three events."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tidewatch.functions.millis import EVENT_ORDER
from tidewatch.functions.scoring import is_event_type
from tidewatch.functions.values import holds
from tidewatch.operators.series import limit_per_partition
from tidewatch.operators.sessions import SESSION, session_steps
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.storage import Folder

INITIAL_EVENT_COUNT = 3

# Event types and devices used to build features from a session's initial events.
_COUNTED_TYPES = ("ADD_TO_CART", "LOGIN", "SIGNUP", "SUBSCRIPTION")
_DEVICES = ("desktop", "tablet")
_REGULARISATION = 0.01


def build_session_features(
    events: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the features (``signals``) and label (``purchased``) for each session.

    Only sessions that start with ``INITIAL_EVENT_COUNT`` non-purchase events are included.
    """
    steps = session_steps(events, rules=rules).withColumn(
        "is_purchase", is_event_type("PURCHASE")
    )
    # Keep at most four rows per session: the initial events and the first purchase.
    window_spec = Window.partitionBy(*SESSION, "is_purchase").orderBy(*EVENT_ORDER)
    initial_event = when(
        ~col("is_purchase"), struct(*EVENT_ORDER, "event_type", "device")
    )
    sessions = (
        limit_per_partition(
            steps.filter(~col("after_purchase")), window_spec, INITIAL_EVENT_COUNT
        )
        .groupBy(*SESSION)
        .agg(
            sort_array(collect_list(initial_event)).alias("opening"),
            F.max("is_purchase").alias("purchased"),
            *(count_if(is_event_type(name)).alias(name) for name in _COUNTED_TYPES),
        )
        .filter(size("opening") == INITIAL_EVENT_COUNT)
    )
    last_event = col("opening")[INITIAL_EVENT_COUNT - 1]
    features = [
        *map(col, _COUNTED_TYPES),
        last_event["event_type"] == "ADD_TO_CART",
        *(holds(last_event["device"] == device) for device in _DEVICES),
    ]
    feature_array = array(*(feature.cast("double") for feature in features))
    return sessions.select(*SESSION, "purchased", feature_array.alias("signals"))


def train(sessions: DataFrame, folder: Folder) -> None:
    """Fit a logistic regression and save it to ``folder``. Does nothing if the input is empty."""
    examples = _to_weighted_rows(sessions, "signals").withColumn(
        "features", array_to_vector("signals")
    )
    if not sessions.isEmpty():
        regression = LogisticRegression(
            family="binomial", weightCol="weight", regParam=_REGULARISATION
        )
        regression.fit(examples).save(folder.path)


def score(sessions: DataFrame, folder: Folder) -> DataFrame:
    """Add the predicted purchase ``probability``, or 0 if ``folder`` has no model."""
    if not folder.exists():
        return sessions.withColumn("probability", lit(0.0))
    model = LogisticRegressionModel.load(folder.path)
    scored = model.transform(
        sessions.withColumn("features", array_to_vector("signals"))
    )
    return scored.select(
        *sessions.columns, vector_to_array("probability")[1].alias("probability")
    )


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return ranking (AUC) and calibration metrics for the ``scored`` sessions."""
    metrics = scored.agg(
        count("*").alias("sessions"),
        avg(col("purchased").cast("double")).alias("purchase_share"),
        avg("probability").alias("mean_probability"),
    ).first()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="weight"
    )
    has_both_classes = metrics["purchase_share"] not in (None, 0.0, 1.0)
    auc = (
        evaluator.evaluate(_to_weighted_rows(scored, "probability"))
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "auc": auc}


def _to_weighted_rows(sessions: DataFrame, column: str) -> DataFrame:
    """Collapse duplicate examples into weighted rows for MLlib, as feature cardinality is low."""
    label = col("purchased").cast("double").alias("label")
    return sessions.groupBy(column, label).agg(
        count("*").cast("double").alias("weight")
    )
