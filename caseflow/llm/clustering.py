"""Centroid clustering of embeddings in exact integer arithmetic.

Components are scaled to integers, so distances, sums and centroids are exact: the result does not
depend on how the rows are partitioned or on the order of additions. Every round assigns each vector
to its nearest centroid by an expression over the centroids as literals, and sums the components of
each cluster as plain columns. Only one row of sums a cluster reaches the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.shared import small_table, table, written


def integers(vector: Column, dim: int, scale: int) -> Column:
    """`floor(scale * x)` of each component; null unless there are `dim` components, all finite.

    Larger values than squared distances in 64 bits allow (2**27 after scaling, for 64 components)
    count as that bound; no real embedding comes near it.
    """
    most = float(2 ** ((61 - (dim - 1).bit_length()) // 2))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale))))
    return F.when((F.size(vector) == dim) & finite, scaled)


def total(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0).cast("long"), lambda a, b: a + b)


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Struct of `beyond` and the number `cluster` of the nearest centroid; ties go to the smaller number.

    `beyond` is the squared distance less the vector's own squared length, which is the same for all
    centroids: (x - y)² is x² + y(y - 2x).
    """
    fixed = F.expr("array(" + ", ".join("array(" + ", ".join(f"{x}L" for x in c) + ")" for c in centroids) + ")")
    return F.array_min(F.transform(fixed, lambda c, i: F.struct(
        total(F.zip_with(vector, c, lambda x, y: y * (y - x - x))).alias("beyond"), i.alias("cluster"))))


def clusters(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 40, rounds: int = 5,
             dim: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, list[list[int]]]:
    """`id`, `cluster` and squared `distance` of every usable vector, and the final centroids.

    The first centroids are the `k` vectors whose SHA-256 of `seed:id` is smallest. A cluster that
    loses all its vectors keeps its centroid. Null vectors, those of another length and those with a
    null or non-finite component are left out. Repeated rows each count; with fewer than `k` vectors
    there are as many clusters as vectors, and an empty table gives an empty result.
    """
    usable = written(vectors.select(F.col(id_col).alias("id"), integers(F.col(vector_col), dim, scale).alias("v"))
                     .where("v IS NOT NULL"), "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = [list(r.v) for r in usable.orderBy(order, "v").limit(k).collect()]
    if not centroids:
        return usable.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    assigned = usable.withColumn("near", nearest(F.col("v"), centroids))
    sums = F.expr("array(" + ", ".join(f"sum(v[{i}])" for i in range(dim)) + ")")
    for _ in range(rounds):
        for cluster, n, totals in assigned.groupBy("near.cluster").agg(F.count("*"), sums).collect():
            centroids[cluster] = [t // n for t in totals]
        assigned = usable.withColumn("near", nearest(F.col("v"), centroids))
    distance = F.col("near.beyond") + total(F.transform("v", lambda x: x * x))
    return written(assigned.select("id", "near.cluster", distance.alias("distance")), "clusters"), centroids


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = clusters(table(spark, sf_dir, "embeddings"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    rows = [(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)] or [(0, 0, 0, "")]
    facts = small_table(spark, rows, ["cluster", "cluster_inertia", "inertia", "centroid_sha256"])
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", F.col("cluster_inertia").cast("long"),
        F.col("inertia").cast("long"), "centroid_sha256")
