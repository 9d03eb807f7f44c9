"""K-means segmentation of students by course engagement."""

from functools import partial
from itertools import chain

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.enrolment import FACT
from rollbook.functions.metrics import is_finite
from rollbook.sources.lakehouse import Lakehouse
from rollbook.sources.scratch import materialise

_ACTIVITY_COLUMNS = {
    "average_hours": "time_spent_on_course_hrs",
    "average_posts": "forum_posts",
    "average_messages": "messages_sent",
}
_MAX_ITERATIONS = 1000
_MAX_RESTARTS = 20


def student_engagement_segments(
    spark: SparkSession, tables_dir: str, k: int = 4
) -> DataFrame:
    """Return each student's average hours, posts and messages per course, with one of ``k`` k-means segments.

    Features are log-transformed with ln(1 + x) so that a few highly active outliers do not dominate the clustering.
    Segments are numbered from 1 in ascending order of centroid hours.
    """
    fact_df = Lakehouse(spark, tables_dir).read(FACT)
    averages_df = fact_df.groupBy("student_id").agg(
        *(F.avg(column).alias(name) for name, column in _ACTIVITY_COLUMNS.items())
    )
    log_features = [
        F.when(is_finite(x) & (x > 0), F.log1p(x)).otherwise(0.0)
        for x in map(F.col, _ACTIVITY_COLUMNS)
    ]
    students_df = materialise(averages_df, "engagement").withColumn(
        "features", array_to_vector(F.array(*log_features))
    )
    if students_df.isEmpty():
        return averages_df.withColumn("segment", F.lit(1))

    model = _fit_kmeans(students_df.select("features"), k)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    clusters_by_hours = sorted(range(len(centroids)), key=centroids.__getitem__)
    segment_numbers = F.lit(
        [clusters_by_hours.index(cluster) + 1 for cluster in range(len(centroids))]
    )
    return model.transform(students_df).select(
        *averages_df.columns, F.get(segment_numbers, "prediction").alias("segment")
    )


def _fit_kmeans(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, restarting from ``k`` random distinct points while an avoidable empty cluster remains.

    Raises ``ArithmeticError`` if the model does not converge or still has too few clusters after all restarts.
    """
    # The block solver fails when there are fewer distinct points than clusters.
    build_kmeans = partial(KMeans, k=k, maxIter=_MAX_ITERATIONS, solver="row")
    model = build_kmeans(tol=1e-3, seed=0).fit(features_df)
    if _count_non_empty_clusters(model) < k:
        distinct_points_df = features_df.groupBy("features").count()
        max_clusters = distinct_points_df.limit(k).count()
        build_restart_kmeans = partial(
            build_kmeans, tol=0.0, initMode="random", weightCol="count"
        )
        candidates = chain(
            [model],
            (
                build_restart_kmeans(seed=seed).fit(distinct_points_df)
                for seed in range(_MAX_RESTARTS)
            ),
        )
        if not (
            model := next(
                (
                    candidate
                    for candidate in candidates
                    if _count_non_empty_clusters(candidate) == max_clusters
                ),
                None,
            )
        ):
            raise ArithmeticError(
                f"a segment is still empty after {_MAX_RESTARTS} restarts"
            )
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the segments did not settle within {_MAX_ITERATIONS} iterations"
        )
    return model


def _count_non_empty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
