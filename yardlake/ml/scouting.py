"""Unsupervised analysis: receiver route clustering and play similarity search."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlake.ml import labels
from yardlake.ml.features import FEATURES
from yardlake.ml.forest import sort_deterministically
from yardlake.operators.neighbours import nearest_neighbours
from yardlake.operators.sequences import with_row_numbers
from yardlake.plans.silver import is_in_play, has_coordinates
from yardlake.schema import PLAY_KEY, RECEIVER, SAMPLE_KEY, TRACK_KEY
from yardlake.session import concurrently
from yardlake.storage.scratch import checkpoint

ROUTE_FAMILIES = 6
MIN_ROUTE_SAMPLES = 5
SHAPE_COLUMNS = ("mid_depth", "mid_width", "end_depth", "end_width")

_RESTARTS = 3
_MAX_ITERATIONS = 40
# A standard deviation this small relative to a feature's magnitude is rounding noise, so the
# feature is treated as constant.
_RELATIVE_TOLERANCE = 1e-12


def compute_route_shapes(samples: DataFrame) -> DataFrame:
    """Compute each receiver's absolute x and y displacement at the route's midpoint and end."""
    receiver_samples = samples.filter(
        (F.col("position") == RECEIVER) & is_in_play() & has_coordinates()
    )
    waypoints = {"mid": "(length + 1) div 2", "end": "length"}
    axes = {"depth": "x_coord", "width": "y_coord"}

    def value_at(row_number: str, column: str) -> str:
        return f"max(if(number = {row_number}, {column}, NULL))"

    return (
        with_row_numbers(
            receiver_samples.select(*SAMPLE_KEY, *axes.values()), TRACK_KEY, "event_ms"
        )
        .filter(F.col("length") >= MIN_ROUTE_SAMPLES)
        .groupBy(*TRACK_KEY)
        .agg(
            *(
                F.expr(
                    f"abs({value_at(row_number, column)} - {value_at('1', column)}) AS {waypoint}_{axis}"
                )
                for waypoint, row_number in waypoints.items()
                for axis, column in axes.items()
            )
        )
    )


def cluster_routes(samples: DataFrame, num_clusters: int = ROUTE_FAMILIES) -> DataFrame:
    """Assign each route a k-means ``cluster``, using the best of several seeded restarts."""
    routes = checkpoint(compute_route_shapes(samples))
    route_count = routes.count()
    if not route_count:
        return routes.withColumn("cluster", F.lit(0))
    vectors = routes.withColumn("features", array_to_vector(F.array(*SHAPE_COLUMNS)))
    training = sort_deterministically(vectors, TRACK_KEY, route_count)

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
        )
        # Spark's default solver fails when there are fewer routes than clusters.
        return estimator.setSolver("row").fit(training)

    models = concurrently(
        samples.sparkSession, fit, range(labels.SEED, labels.SEED + _RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training).drop("features")


def similar_plays(features: DataFrame, k: int = 5) -> DataFrame:
    """Find each play's exact ``k`` nearest neighbours, with features scaled to unit variance."""
    plays = checkpoint(labels.filter_identified_plays(features))
    stddevs = plays.agg(*map(_nonzero_stddev, FEATURES)).first()
    scaled_features = [
        (F.col(name) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, stddev in zip(FEATURES, stddevs)
    ]
    points = plays.select(F.struct(*PLAY_KEY).alias("id"), *scaled_features)
    return nearest_neighbours(points, FEATURES, k).selectExpr(
        "id.*",
        "place",
        "neighbour.game_id AS similar_game_id",
        "neighbour.play_id AS similar_play_id",
        "distance",
    )


def _nonzero_stddev(feature: str) -> Column:
    stddev = F.stddev_pop(feature)
    return F.when(stddev > _RELATIVE_TOLERANCE * F.max(F.abs(feature)), stddev)
