"""Marketing segmentation using k-means instead of fixed bands."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.functions.dates import age
from hearthbook.operators.joins import lookup
from hearthbook.rules import VALUATION_DATE
from hearthbook.sources.book import SourceCatalog, Source
from hearthbook.sources.storage import prepare_job_folder, materialise, run_concurrently

_NUM_INITIALIZATIONS = 4
_POINTS_PER_TASK = 100_000


def cluster_points(
    df: DataFrame, features: Sequence[str], num_clusters: int
) -> DataFrame:
    """Assign a ``cluster_id`` to each distinct point in ``df``, scaling features to unit variance.

    Duplicate points are collapsed into one weighted point, so iterations don't rescan the input.
    The lowest-cost model across several initialisations is kept, and clusters are numbered in
    centroid sort order.
    """
    points_df = materialise(
        df.groupBy(*features).agg(F.count("*").cast("double").alias("weight"))
    )
    point_count = points_df.count()
    if point_count == 0:
        return points_df.select(*features, F.lit(0).alias("cluster_id"))
    stddevs = df.agg(
        *(F.stddev_pop(feature).cast("float") for feature in features)
    ).first()
    scaled_features = F.array(
        *(
            F.col(feature) / (stddev or 1.0)
            for feature, stddev in zip(features, stddevs)
        )
    )
    # Seeded initialisation is only reproducible with deterministic partitioning and row order.
    points_df = (
        points_df.repartition(point_count // _POINTS_PER_TASK + 1, *features)
        .sortWithinPartitions(*features)
        .withColumn("features", array_to_vector(scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            weightCol="weight",
            seed=seed,
            initSteps=4,
            maxIter=200,
            tol=2e-3,
        ).fit(points_df)

    models = run_concurrently(df.sparkSession, fit, range(_NUM_INITIALIZATIONS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(points_df).select(
        *features, F.get(cluster_ids, F.col("prediction")).alias("cluster_id")
    )


def customer_clusters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    count: int = 4,
    as_of: date = VALUATION_DATE,
) -> DataFrame:
    """Cluster customers by age and credit score, and write each cluster's size and means to ``clusters``."""
    features = ["age", "credit_score"]
    customers_df = (
        SourceCatalog(spark, source)["customer_info"]
        .filter(
            F.col("credit_score").isNotNull() & (F.col("birth_date") < F.lit(as_of))
        )
        .select("customer_id", age("birth_date", as_of).alias("age"), "credit_score")
    )
    members_df = lookup(
        customers_df, cluster_points(customers_df, features, count), features, "inner"
    )
    folder = prepare_job_folder(
        spark, output, "customer_clusters", source, count, as_of
    )
    members_df = folder.write(
        "members", members_df.select("customer_id", *features, "cluster_id")
    )
    means = (F.avg(feature).alias(f"mean_{feature}") for feature in features)
    folder.write(
        "clusters",
        members_df.groupBy("cluster_id").agg(
            F.count("*").alias("customer_count"), *means
        ),
    )
    return members_df
