"""Customer segmentation by orders, units and revenue.

Implements k-means with one aggregation per iteration. Clusters are initialised from revenue
quantiles, which `pyspark.ml` does not support, so segments are reproducible and at least as compact
as the quantile buckets.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from ordermill.functions.money import sum_money
from ordermill.sources.workspace import materialize

_FEATURE_COLUMNS = {"x": "qtd_pedidos", "y": "quantidade_total", "z": "receita"}

Point = tuple[float, ...]


def segment_customers(
    sales: DataFrame, num_segments: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Return each buyer's totals and `segmento`, numbered from 1 by ascending mean revenue.

    Features are log-transformed and standardised. Clustering stops once the fraction of customers
    reassigned in an iteration is at most `tolerance`. No segment is empty unless there are fewer
    distinct points than segments.
    """
    points = _standardise_features(
        sales.groupBy("cliente_id").agg(
            count_distinct("pedido_id").alias("qtd_pedidos"),
            F.sum("quantidade").alias("quantidade_total"),
            sum_money("valor_total").cast("double").alias("receita"),
        )
    )
    num_clusters = (
        points.select(*_FEATURE_COLUMNS).distinct().limit(num_segments).count()
    )
    quantiles = points.approxQuantile(
        "receita", [i / num_segments for i in range(1, num_segments)], 1e-4
    )
    assignment = sum(
        ((col("receita") > quantile).cast("int") for quantile in quantiles), lit(0)
    )
    cluster_stats = _summarise_clusters(points, assignment, assignment)

    # Every iteration that reassigns a customer lowers the total squared distance, so this converges.
    while num_clusters:
        centroids = [
            tuple(row[feature] for feature in _FEATURE_COLUMNS) for row in cluster_stats
        ]
        while len(centroids) < num_clusters:
            centroids.append(_find_farthest_point(points, centroids))
        previous_assignment = assignment
        assignment = _nearest_centroid(centroids)
        cluster_stats = _summarise_clusters(points, assignment, previous_assignment)
        reassigned_fraction = sum(row.moved for row in cluster_stats) / sum(
            row.members for row in cluster_stats
        )
        if len(cluster_stats) == num_clusters and reassigned_fraction <= tolerance:
            break

    clusters_by_revenue = [
        row.cluster for row in sorted(cluster_stats, key=lambda row: row.revenue)
    ]
    segment = array_position(
        lit(clusters_by_revenue).cast("array<int>"), assignment
    ).cast("int")
    return points.select(
        "cliente_id", *_FEATURE_COLUMNS.values(), segment.alias("segmento")
    )


def _standardise_features(totals: DataFrame) -> DataFrame:
    log_features = {
        feature: log1p(greatest(measure, lit(0)))
        for feature, measure in _FEATURE_COLUMNS.items()
    }
    points = materialize(totals.withColumns(log_features))
    stats_exprs = (
        struct(avg(c), stddev_pop(c), F.min(c) < F.max(c)) for c in _FEATURE_COLUMNS
    )
    return points.withColumns(
        {
            feature: (col(feature) - mean) / stddev if has_variance else lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(
                _FEATURE_COLUMNS, points.agg(*stats_exprs).first()
            )
        }
    )


def _summarise_clusters(
    points: DataFrame, assignment: Column, previous_assignment: Column
) -> list[Row]:
    assigned_df = points.withColumns(
        {"cluster": assignment, "previous": previous_assignment}
    )
    summaries = assigned_df.groupBy("cluster").agg(
        count("*").alias("members"),
        expr("count_if(cluster <> previous) AS moved"),
        avg("receita").alias("revenue"),
        *(avg(feature).alias(feature) for feature in _FEATURE_COLUMNS),
    )
    return sorted(summaries.collect())


def _squared_distances(centroids: list[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(_FEATURE_COLUMNS, centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> Point:
    """Return the point farthest from its nearest centroid, to seed a new cluster."""
    farthest = points.agg(
        F.max(struct(array_min(_squared_distances(centroids)), *_FEATURE_COLUMNS))
    ).first()[0]
    return tuple(farthest[feature] for feature in _FEATURE_COLUMNS)
