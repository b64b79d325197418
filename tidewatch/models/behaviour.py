"""Behavioural user segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log1p,
    sqrt,
)

from tidewatch.functions.scoring import is_event_type, segment
from tidewatch.rules import DEFAULT_RULES, Rules
from tidewatch.storage import Folder

# Event types whose counts make up a user's feature vector.
_FEATURE_EVENT_TYPES = ("PAGE_VIEW", "CLICK", "SEARCH", "ADD_TO_CART", "PURCHASE")


def build_user_features(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each user's log-scaled event count features (``point``) and rule-based segment."""
    return events.groupBy("user_id").agg(
        count("*").alias("event_count"),
        segment(count("*"), F.max(is_event_type("PURCHASE")), rules).alias(
            "rule_segment"
        ),
        array(
            *(log1p(count_if(is_event_type(name))) for name in _FEATURE_EVENT_TYPES)
        ).alias("point"),
    )


def train(
    users: DataFrame, folder: Folder, num_clusters: int = 4, seed: int = 1
) -> None:
    """Fit a k-means model and save it to ``folder``. Does nothing if the input is empty."""
    points = users.groupBy("point").agg(count("*").alias("weight"))
    if not users.isEmpty():
        kmeans = KMeans(
            k=num_clusters, weightCol="weight", seed=seed, maxIter=100, tol=1e-2
        )
        kmeans.fit(_with_features(points)).save(folder.path)


def assign(users: DataFrame, folder: Folder) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid, or null if ``folder`` has no model."""
    if not folder.exists():
        return users.withColumn("cluster_no", lit(None).cast("int"))
    model = KMeansModel.load(folder.path).setPredictionCol("cluster_no")
    return model.transform(_with_features(users)).drop("features")


def with_centroid_distance(assignments: DataFrame) -> DataFrame:
    """Add each user's Euclidean distance from the mean feature vector of their cluster."""
    dims = range(len(_FEATURE_EVENT_TYPES))
    point, centroid = col("point"), col("centre")
    centroids = assignments.groupBy("cluster_no").agg(
        array(*(avg(point[dim]) for dim in dims)).alias("centre")
    )
    distance = sqrt(sum((point[dim] - centroid[dim]) ** 2 for dim in dims))
    return assignments.join(broadcast(centroids), "cluster_no").select(
        *assignments.columns, distance.alias("centre_distance")
    )


def _with_features(users: DataFrame) -> DataFrame:
    return users.withColumn("features", array_to_vector("point"))
