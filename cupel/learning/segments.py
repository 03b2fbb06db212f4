"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from cupel.session import create_local_dataframe
from cupel.storage.warehouse import Warehouse

MEASURES = ("recency_days", "order_count", "sales_amount")
NUM_SEGMENTS = 5

_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)
# The fit has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005
_MAX_ITERATIONS = 100


class CustomerSegmentModel:
    """A k-means model persisted in ``gold.customer_segment_model`` as one row of scaling parameters and centroids."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("gold", "customer_segment_model")

    def fit(
        self, buyers: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
    ) -> None:
        """Fit and save the model, scanning ``buyers`` many times. Segment 0 has the lowest spend."""
        log_cols = _log_transform_measures()
        means, stddevs, count = buyers.agg(
            array(*map(avg, log_cols)),
            array(
                *(
                    when(F.min(col) < F.max(col), stddev_pop(col)).otherwise(0.0)
                    for col in log_cols
                )
            ),
            F.count("*"),
        ).first()
        centroids = []
        if count:
            features = buyers.select(
                array_to_vector(array(*_standardise_features(means, stddevs))).alias(
                    "features"
                )
            )
            model = KMeans(
                k=num_segments, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS
            ).fit(features)
            centroids = sorted(
                (centroid.tolist() for centroid in model.clusterCenters()),
                key=lambda c: c[::-1],
            )
        self.table.replace(
            create_local_dataframe(
                buyers.sparkSession, [(means, stddevs, centroids)], _MODEL_SCHEMA
            )
        )

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest saved centroid. Buyers need not be in the training set."""
        means, stddevs, centroids = self.table.read().first()
        features = _standardise_features(means, stddevs)
        distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
                for centroid in centroids
            )
        ).cast("array<double>")
        return buyers.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def _log_transform_measures() -> list[Column]:
    """Log-transform the measures so that a few very large accounts do not dominate the clustering."""
    return [log1p(greatest(name, lit(0))) for name in MEASURES]


def _standardise_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, mean, stddev in zip(
            _log_transform_measures(), means, stddevs, strict=True
        )
    ]
