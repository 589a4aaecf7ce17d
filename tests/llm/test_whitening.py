import math
from dataclasses import astuple

import numpy as np
import pytest

from linkready.llm import queries
from linkready.llm.spectral_split import eigenpairs, polar_factor
from linkready.llm.whitening import Whitening
from tests.llm.support import make_docs_df
from tests.support import get_physical_plan

INVALID_EMBEDDINGS = [
    None,
    [1.0, None] * 3,
    [math.nan] * 6,
    [0.0, math.inf] * 3,
    [-math.inf] * 6,
]
SPECTRA = {
    "spread": np.linspace(-3, 9, 64),
    "graded": 10.0 ** -np.arange(20),
    "repeated": [5, 5, 5, 2, 2, 0, 0, 0, 0],
    "nearly equal": 1 + 1e-13 * np.arange(12),
    "shift on an eigenvalue": [1, 2, 3],
    "equal": [7, 7],
    "zero": [0, 0, 0],
    "single": [4],
}


def make_embeddings_df(spark, rows, element_type="double"):
    conflicting_columns = ("whitened", "n", "row", "values", "deviation")
    return make_docs_df(
        spark,
        rows,
        f"vec_id long, embedding array<{element_type}>",
        conflicting_columns,
    )


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
@pytest.mark.parametrize("is_diagonal", [False, True])
def test_eigenpairs_are_accurate_to_double_precision(spectrum, is_diagonal):
    size = len(spectrum)
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size))).Q
    matrix = np.diag(np.array(spectrum, float))
    matrix = matrix if is_diagonal else rotation @ matrix @ rotation.T
    eigenvalues, eigenvectors = map(np.array, zip(*eigenpairs(matrix)))
    assert eigenvalues == pytest.approx(sorted(spectrum, reverse=True), abs=1e-13)
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(size), abs=1e-13)
    assert eigenvectors.T * eigenvalues @ eigenvectors == pytest.approx(
        matrix, abs=1e-12
    )


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(2).normal(size=(20, 20))
    u, _, vt = np.linalg.svd(matrix)
    assert polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-12)


def test_whitens_vectors_with_large_mean_and_preserves_invalid_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 1e8
    invalid_vectors = [*INVALID_EMBEDDINGS, [], [1.0] * 5000]
    rows = [*enumerate(vectors.tolist()), *[(0, vectors[0].tolist())] * 100]
    embeddings_df = make_embeddings_df(
        spark, rows + [(None, vector) for vector in invalid_vectors]
    )
    model = Whitening.fit(embeddings_df)
    assert (model.n, sum(model.explained)) == (200, pytest.approx(1))
    assert model.identity_error < 1e-9

    result_df = model.transform(embeddings_df)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = [(vec_id, whitened) for vec_id, _, whitened in result_df.collect()]
    assert len(actual) == 307 and actual.count((None, None)) == len(invalid_vectors)
    whitened = np.array([dict(actual)[n] for n in range(200)])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(6), abs=1e-6)
    with pytest.raises(ValueError, match="max_dimensions"):
        Whitening.fit(embeddings_df, max_dimensions=5)


def run_whitening_report(spark, input_dir, vectors):
    make_embeddings_df(spark, enumerate(vectors), "float").write.parquet(
        f"{input_dir}/embeddings.parquet"
    )
    return sorted(queries.whitened_embeddings(spark, str(input_dir)).collect())


@pytest.mark.parametrize("n_vectors", [0, 1, 30])
def test_model_save_load_round_trip_is_exact(spark, tmp_path, n_vectors):
    vectors = np.random.default_rng(5).normal(size=(n_vectors, 12))
    model = Whitening.fit(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))), 11
    )
    model.save(spark, tmp_path)
    for loaded, saved in zip(astuple(Whitening.load(spark, tmp_path)), astuple(model)):
        assert np.array_equal(loaded, saved)


def test_report_matches_dense_eigendecomposition(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(60, 6)).astype(
        np.float32
    ) * np.arange(1, 7)
    vectors = np.vstack(
        [vectors, vectors[:9], np.zeros((1, 6)), -np.zeros((1, 6))]
    ).astype("f4")
    report = run_whitening_report(
        spark, tmp_path, [*vectors.tolist(), *INVALID_EMBEDDINGS]
    )

    quantized = np.floor(256 * vectors.astype(float)).astype(int)
    distinct = np.unique(quantized, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert [row[:4] for row in report] == [
        (vec_id, component, 61, ((n * x - sums) ** 2).sum())
        for vec_id, x in enumerate(quantized)
        for component in (1, 2, 3, 4)
    ]
    whitened, explained, errors = np.array([row[4:] for row in report]).T.reshape(
        3, -1, 4
    )
    expected = ((quantized - sums / n) @ eigenvectors / np.sqrt(eigenvalues))[:, :-5:-1]
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-9
    )
    assert (
        np.allclose(explained, eigenvalues[:-5:-1] / eigenvalues.sum())
        and errors.max() < 1e-12
    )


def test_whitens_equal_variances_and_drops_zero_variance_components(spark, tmp_path):
    square_vertices = [[x, y, 1.0] for x in (0.0, 1.0) for y in (0.0, 1.0)]
    report = run_whitening_report(spark, tmp_path, square_vertices)
    assert [row.explained for row in report] == pytest.approx([0.5] * 8)
    assert report[0].identity_error < 1e-12


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    report = run_whitening_report(spark, tmp_path, [[0.0], [3e38]])
    assert [(row.deviation, round(row.whitened, 9)) for row in report] == [
        (None, -1),
        (None, 1),
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS, [[1.0, 2.0]] * 3])
def test_input_without_variance_returns_no_components(spark, tmp_path, vectors):
    assert run_whitening_report(spark, tmp_path, vectors) == []
