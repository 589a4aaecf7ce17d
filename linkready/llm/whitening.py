"""PCA whitening of embeddings, producing uncorrelated components with unit variance.

Spark computes the mean in one pass and the outer products of the centred vectors in a second. Tasks
emit only partial sums, whose size depends on the dimension alone. `spectral_split` computes the
eigenvectors of the covariance matrix, which are broadcast to project every row without a shuffle.
"""

import math
from dataclasses import dataclass, replace
from itertools import count, islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.llm.batches import Batches, map_batches, sizes_to_offsets, slice_batches
from linkready.llm.spectral_split import eigenpairs
from linkready.llm.text import select_exact_columns
from linkready.scaling.scratch import temporary_table
from linkready.scaling.workers import add_package_to_worker_path
from linkready.sources.tables import create_small_table, store

MAX_DIMENSIONS = 4096
# An explained variance ratio below this is rounding noise, which whitening would amplify.
MIN_EXPLAINED_VARIANCE = 1e-11

_COMPONENTS_SCHEMA = "component int, variance double, direction array<double>"
_SUMMARY_SCHEMA = (
    "n long, sums array<double>, total_variance double, identity_error double"
)


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on `n` distinct vectors with element-wise totals `sums`.

    `components` holds one unit vector per row, in descending order of variance. `identity_error` is
    the measured maximum absolute difference between the whitened covariance and the identity matrix.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_components: int | None = None,
        max_dimensions: int = MAX_DIMENSIONS,
    ) -> "Whitening":
        """Fit up to `n_components` components on the deduplicated `embedding` vectors.

        Vectors that are null or contain a null or non-finite value are ignored. Only vectors of the
        most common dimension are used, with ties going to the larger one. A dimension above
        `max_dimensions` raises ValueError, as the covariance matrix must fit in memory.
        Zero-variance directions are dropped, so an empty table or a single vector yields no
        components. Components with equal variance form an arbitrary orthonormal basis of their
        subspace. Each component's largest-magnitude entry is positive.
        """
        spark = embeddings.sparkSession
        distinct = (
            select_exact_columns(embeddings, "embedding")
            .filter(is_finite("embedding"))
            .distinct()
        )
        with temporary_table(spark, distinct, "distinct-vectors") as materialized:
            dim_counts = materialized.groupBy(
                F.size("embedding").alias("length")
            ).count()
            n, dim = dim_counts.selectExpr("max(struct(count, length))").first()[0] or (
                0,
                0,
            )
            if dim > max_dimensions:
                raise ValueError(
                    f"the vectors have {dim} dimensions; raise max_dimensions"
                )

            vectors = materialized.filter(f"size(embedding) = {dim}")
            sums = _sum_by_row(
                vectors.selectExpr("0 AS row", "embedding AS values"), (1, dim)
            )[0]
            cov = covariance(vectors, sums / max(n, 1), n)
            total_var = float(np.trace(cov))
            pairs = takewhile(
                lambda pair: pair[0] > MIN_EXPLAINED_VARIANCE * total_var,
                eigenpairs(cov),
            )
            pairs = list(islice(pairs, n_components))
            axes = [axis * np.sign(axis[np.abs(axis).argmax()]) for _, axis in pairs]
            variances = np.array([variance for variance, _ in pairs])
            model = cls(
                n, sums, np.reshape(axes, (len(axes), dim)), variances, total_var
            )

            whitened = vectors.select(model._projection(spark).alias("embedding"))
            errors = covariance(whitened, np.zeros(len(axes)), n) - np.eye(len(axes))
        return replace(model, identity_error=float(np.abs(errors).max(initial=0)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`, bit for bit. An incomplete save raises an error."""
        [(n, sums, *metrics)] = spark.read.parquet(f"{path}/summary").take(2)
        table = spark.read.parquet(f"{path}/components").toArrow().sort_by("component")
        components = _as_matrix(table["direction"].combine_chunks(), len(sums))
        return cls(
            n, np.array(sums), components, table["variance"].to_numpy(), *metrics
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory. Only vectors whitened by the same model are comparable."""
        components = zip(count(1), self.variances, self.components)
        store(
            create_small_table(spark, components, _COMPONENTS_SCHEMA),
            f"{path}/components",
        )
        summary = self.n, self.sums, self.total_variance, self.identity_error
        store(create_small_table(spark, [summary], _SUMMARY_SCHEMA), f"{path}/summary")

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(self, embeddings: DataFrame) -> DataFrame:
        """Return `vec_id`, `embedding` and the `whitened` vector for every input row.

        Duplicates and null ids are kept. `whitened` is null for vectors that `fit` would ignore.
        Other columns are ignored regardless of name, and an empty input returns no rows.
        """
        df = select_exact_columns(embeddings, "vec_id", "embedding")
        return df.withColumn("whitened", self._projection(df.sparkSession))

    def _projection(self, spark: SparkSession) -> Column:
        add_package_to_worker_path(spark)
        weights = self.components.T / np.sqrt(self.variances)
        broadcast_params = spark.sparkContext.broadcast(
            (self.sums / max(self.n, 1), weights)
        )

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, matrix = broadcast_params.value
            whitened = (_as_matrix(vectors.drop_null(), len(mean)) - mean) @ matrix
            sizes = vectors.is_valid().to_numpy(zero_copy_only=False) * matrix.shape[1]
            offsets = sizes_to_offsets(sizes).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        is_valid = is_finite("embedding") & (F.size("embedding") == len(self.sums))
        return whiten(F.when(is_valid, F.col("embedding")))


def is_finite(column: str) -> Column:
    """Return true if the array column contains only finite numbers; false or null otherwise."""
    nan, pos_inf, neg_inf = (
        F.array_contains(column, x) for x in (math.nan, math.inf, -math.inf)
    )
    return ~(nan | pos_inf | neg_inf)


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Compute the population covariance of the `n` vectors in `embedding` around their `mean`."""

    def sum_outer_products(batches: Batches) -> Batches:
        products = np.zeros((len(mean), len(mean)))
        for batch in slice_batches(batches, "embedding"):
            centred = _as_matrix(batch["embedding"], len(mean)) - mean
            products += centred.T @ centred
        if products.any():
            yield pa.record_batch(
                {"row": np.arange(len(mean)), "values": list(products)}
            )

    partial_sums = map_batches(
        vectors, sum_outer_products, [], "row long, values array<double>"
    )
    return _sum_by_row(partial_sums, (len(mean), len(mean))) / max(n, 1)


def _sum_by_row(df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum `values` element-wise for each `row` index and collect the result as a matrix."""
    cells = (
        df.selectExpr("row", "posexplode(values)")
        .groupBy(F.expr(f"row * {shape[1]} + pos AS cell"))
        .agg(F.expr("sum(double(col)) AS total"))
        .toArrow()
    )
    matrix = np.zeros(shape)
    matrix.put(cells["cell"].to_numpy(), cells["total"].to_numpy())
    return matrix


def _as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)
