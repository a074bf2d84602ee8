"""Minimum-trace (MinT) reconciliation of hierarchical forecasts, with a shrinkage estimate of the error covariance.

Implements Wickramasuriya, Athanasopoulos and Hyndman, "Optimal forecast reconciliation for
hierarchical and grouped time series through trace minimization" (2019). The textbook form inverts a
nodes-by-nodes matrix. This implementation gives the same result in time linear in the number of nodes:

* With a diagonal covariance, the optimal coherent forecast needs one aggregation per level going up
  the tree and one join per level going down.
* The covariances add a low-rank matrix whose rank is the number of scored days. By the Woodbury
  identity, they are handled by running the past errors through the same two passes and solving one
  days-by-days linear system.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    posexplode,
    size,
    transform,
)

from dockcast.functions import vectors
from dockcast.functions.columns import array_literal
from dockcast.functions.quantities import coalesce_zero
from dockcast.operators.joins import lookup_join
from dockcast.session import materialize

# Variance floor, so that a node with zero error gets a large but finite weight.
MIN_VARIANCE = 1e-3
# Shrinkage floor, which keeps the covariance matrix invertible.
MIN_SHRINKAGE = 0.01


def _upward_pass(nodes: DataFrame, depth: int, length: int) -> list[DataFrame]:
    """Estimate each node from its own subtree and return the tree's levels, root first.

    The estimate (``belief``) is the inverse-variance weighted mean of the node's ``values`` and the sum of
    its children's estimates (``below``). ``doubt`` is the variance of that estimate.
    """
    leaves = nodes.filter(size("path") == depth)
    levels = [leaves.withColumns({"belief": col("values"), "doubt": col("variance")})]
    node_weight = col("doubt_below") / (col("doubt_below") + col("variance"))
    estimate = vectors.add_scaled(
        "below", node_weight, vectors.difference("values", "below")
    )
    child_aggs = [
        vectors.sum_vectors("belief", length).alias("below"),
        F.sum("doubt").alias("doubt_below"),
    ]
    for parent_depth in reversed(range(depth)):
        child_totals = (
            levels[0]
            .groupBy(F.slice("path", 1, parent_depth).alias("path"))
            .agg(*child_aggs)
        )
        parents = nodes.filter(size("path") == parent_depth).join(child_totals, "path")
        levels.insert(
            0,
            materialize(
                parents.withColumns(
                    {"belief": estimate, "doubt": node_weight * col("variance")}
                )
            ),
        )
    return levels


def _downward_pass(levels: list[DataFrame]) -> DataFrame:
    """Return all nodes with ``coherent``, the vectors closest to ``values`` (weighted by 1 / variance) that add up.

    The difference between a parent's final value and the sum of its children's estimates is distributed
    to the children in proportion to their estimates' variance (``doubt``).
    """
    adjustment = vectors.divided(
        vectors.difference("coherent", "below"), col("doubt_below")
    )
    coherent = vectors.add_scaled("belief", col("doubt"), "pull")
    coherent_levels = [levels[0].withColumn("coherent", col("belief"))]
    for parent_depth, level in enumerate(levels[1:]):
        parent_adjustments = coherent_levels[-1].select(
            col("path").alias("parent"), adjustment.alias("pull")
        )
        children = level.withColumn("parent", F.slice("path", 1, parent_depth))
        with_adjustment = lookup_join(
            children, parent_adjustments, ["parent"], spread_by=["path"]
        )
        coherent_levels.append(
            with_adjustment.withColumn("coherent", coherent).drop("belief", "pull")
        )
    return reduce(
        DataFrame.unionByName,
        (
            level.select("path", "variance", "values", "coherent")
            for level in coherent_levels
        ),
    )


def _gram_matrix(nodes: DataFrame, vector_col: str, length: int) -> np.ndarray:
    """Sum the outer product of ``vector_col`` with itself over all nodes, weighted by 1 / variance."""
    entries = nodes.select(
        vector_col, "variance", posexplode(vector_col).alias("slot", "entry")
    )
    weighted = entries.withColumn("weight", col("entry") / col("variance"))
    matrix = np.zeros((length, length))
    for row_index, row in (
        weighted.groupBy("slot")
        .agg(vectors.sum_vectors(vector_col, length, weight="weight"))
        .collect()
    ):
        matrix[row_index] = row
    return matrix


def estimate_shrinkage_intensity(nodes: DataFrame, num_days: int) -> float:
    """Estimate the Schaefer-Strimmer shrinkage intensity: the fraction of observed error correlation that is noise.

    The sums over all pairs of nodes are computed from the days-by-days Gram matrix of the errors.
    """
    gram = _gram_matrix(nodes, "errors", num_days)
    squared_z_scores = vectors.divided(
        vectors.elementwise_product("errors", "errors"), col("variance")
    )
    # The Gram matrix also pairs each node with itself; those terms are not correlations and are subtracted.
    self_terms = nodes.agg(
        coalesce_zero(F.sum(vectors.dot(squared_z_scores, squared_z_scores))).alias(
            "fourths"
        ),
        coalesce_zero(F.sum(F.pow(vectors.total(squared_z_scores), 2))).alias(
            "correlations"
        ),
    ).first()
    fourth_moments = (np.diag(gram) ** 2).sum() - self_terms.fourths
    squared_correlations = (gram**2).sum() - self_terms.correlations
    if squared_correlations <= 0:
        return 1.0
    return float(
        np.clip(
            (num_days * fourth_moments - squared_correlations)
            / ((num_days - 1) * squared_correlations),
            MIN_SHRINKAGE,
            1.0,
        )
    )


def reconcile_forecasts(
    nodes: DataFrame, *, depth: int, errors: int, targets: int
) -> DataFrame:
    """Return ``path`` and ``reconciled`` for a complete hierarchy whose leaf paths all have length ``depth``.

    Each node must have a ``base`` forecast for ``targets`` days and its last ``errors`` forecast errors.
    """
    variance = greatest(vectors.dot("errors", "errors") / errors, lit(MIN_VARIANCE))
    nodes = nodes.select(
        "path",
        "errors",
        variance.alias("variance"),
        concat("errors", "base").alias("values"),
    )
    shrinkage = estimate_shrinkage_intensity(nodes, errors)
    projected = _downward_pass(
        _upward_pass(nodes.drop("errors"), depth, errors + targets)
    )

    residuals = projected.withColumn("gap", vectors.difference("values", "coherent"))
    gram = (
        _gram_matrix(residuals, "gap", errors + targets)
        * (1 - shrinkage)
        / (shrinkage * errors)
    )
    # Ridge regression of each target day's projection residuals on those of the past days' errors.
    loadings = np.linalg.solve(
        np.eye(errors) + gram[:errors, :errors], gram[:errors, errors:]
    )
    target_weights = array_literal(
        np.vstack([-loadings, np.eye(targets)]).T.tolist(), "array<double>"
    )
    reconciled = transform(
        target_weights, lambda weights: vectors.dot("coherent", weights)
    )
    return projected.select("path", reconciled.alias("reconciled"))
