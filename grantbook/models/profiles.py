"""Nearest neighbours and clustering of communes by size and household income, to compare funding among peers."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from grantbook.analysis.equity import add_funding_totals
from grantbook.functions.numbers import or_zero, ratio
from grantbook.operators.joins import join_lookup
from grantbook.operators.neighbours import find_nearest_neighbours
from grantbook.reports.totals import commune_totals
from grantbook.session import run_concurrently
from grantbook.workspace import checkpoint

FEATURES = ("households", "median_income", "gini", "pension_share", "benefit_share")
NUM_PEERS = 5
NUM_CLUSTERS = 5

# k-means can converge to a poor local minimum, so it is fitted with several seeds and the lowest-cost model is kept.
SEEDS = (1, 2, 3)


def standardised_profiles(income: DataFrame) -> DataFrame:
    """Return the communes whose five features are all positive, scaled to zero mean and unit variance.

    The household count is log-transformed so that the few large cities do not dominate the distances. A
    constant feature becomes 0.
    """
    max_features = income.groupBy("commune_code").agg(
        *(F.max(name).alias(name) for name in FEATURES)
    )
    complete = max_features.filter(least(*map(or_zero, FEATURES)) > 0)
    profiles = checkpoint(complete.withColumn("households", log("households")))
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES
    }
    moments = profiles.agg(
        *(struct(avg(name), stddevs[name]) for name in FEATURES)
    ).first()
    return profiles.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )


def find_comparable_communes(
    ledger: DataFrame, income: DataFrame, num_peers: int = NUM_PEERS
) -> DataFrame:
    """Return each funded commune's nearest peers, funded or not, with the amounts that both received."""
    profiles = standardised_profiles(income)
    totals = checkpoint(commune_totals(ledger).drop("projects"))
    funded = profiles.join(totals, "commune_code", "left_semi")
    neighbours = find_nearest_neighbours(
        funded, profiles, "commune_code", FEATURES, num_peers
    ).join(totals, "commune_code")
    return join_lookup(
        neighbours, totals.toDF("neighbour", "peer_amount"), ["neighbour"]
    ).select(
        "commune_code",
        "list_pos",
        col("neighbour").alias("peer_code"),
        "distance",
        "amount",
        or_zero("peer_amount").alias("peer_amount"),
    )


def cluster_communes(
    ledger: DataFrame, income: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each commune's k-means cluster, numbered by ascending income, with its funding and the cluster mean."""
    points = standardised_profiles(income).select(
        "commune_code", array_to_vector(array(*FEATURES)).alias("features")
    )
    communes = checkpoint(
        add_funding_totals(_assign_clusters(points, num_clusters), ledger)
    )
    cluster_means = communes.groupBy("cluster_no").agg(
        ratio(F.sum("amount"), count("*")).alias("cluster_mean_amount")
    )
    return join_lookup(communes, cluster_means, ["cluster_no"]).select(
        "commune_code", "cluster_no", "amount", "cluster_mean_amount"
    )


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    if points.isEmpty():
        return points.select("commune_code", lit(0).alias("cluster_no"))
    fit_jobs = {
        str(seed): partial(
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=2e-3).fit, points
        )
        for seed in SEEDS
    }
    model = min(
        run_concurrently(points.sparkSession, fit_jobs).values(),
        key=lambda candidate: candidate.summary.trainingCost,
    )
    centroid_incomes = [
        centroid[FEATURES.index("median_income")] for centroid in model.clusterCenters()
    ]
    clusters_by_income = sorted(
        range(len(centroid_incomes)), key=centroid_incomes.__getitem__
    )
    cluster_no = array_position(lit(clusters_by_income), col("prediction")) - 1
    return model.transform(points).select(
        "commune_code", cluster_no.cast("int").alias("cluster_no")
    )
