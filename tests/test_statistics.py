"""Test statistics against NumPy, Spark ML and tabulated critical values."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import ChiSquareTest, Correlation

from featureloom.errors import NotEnoughRows
from featureloom.jobs import statistics as jobs
from featureloom.jobs.inputs_sql import VECTOR_ENTRIES
from featureloom.operators.features.pca import PrincipalComponents
from featureloom.operators.stats import chi_square, correlation
from featureloom.operators.stats.distributions import chi_square_tail
from featureloom.operators.stats.moments import vector_moments
from featureloom.operators.stats.ranks import coarsen_for_quantiles
from featureloom.settings import ROWS_PER_TASK
from tests.support import assert_same_rows, rows, run_sql, session_settings, values


@pytest.fixture
def labelled_vectors(spark):
    """Return labelled vectors of small integers with many ties, alternating dense and sparse."""
    matrix = (
        np.random.default_rng(0)
        .integers(0, [3, 2, 4, 9], (60, 4))
        .astype(float)
        .tolist()
    )
    examples = [
        (
            n,
            label,
            (
                Vectors.sparse(3, dict(enumerate(entries)))
                if n % 2
                else Vectors.dense(entries)
            ),
        )
        for n, (label, *entries) in enumerate(matrix)
    ]
    return spark.createDataFrame(examples, ["id", "label", "v"])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_pca_matches_numpy_svd(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = f"""
        SELECT vector_id, list(value ORDER BY slot) FROM ({VECTOR_ENTRIES})
        WHERE width = 12 GROUP BY vector_id"""
    ids, matrix = map(np.array, zip(*run_sql(data_dir, query).fetchall()))
    _, singular, directions = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    components = np.array([d * np.sign(d[np.abs(d).argmax()]) for d in directions[:3]])
    variance_ratios = singular**2 / np.sum(singular**2)

    projections = [
        (n, *p) for n, p in zip(ids.tolist(), (matrix @ components.T).tolist())
    ]
    loadings = [
        (c + 1, s, float(v), float(variance_ratios[c]))
        for (c, s), v in np.ndenumerate(components)
    ]
    assert_same_rows(rows(jobs.pca(spark, data_dir)), projections, 1e-7)
    assert_same_rows(rows(jobs.pca_components(spark, data_dir)), loadings)


def test_pca_loadings_raise_on_zero_variance(spark):
    components = PrincipalComponents.fit(
        spark.range(9).selectExpr("array(.1D, 7D) v"), "v", 2, 1
    )
    with pytest.raises(NotEnoughRows):
        components.loadings(spark)


def test_moments_of_wide_vectors_match_numpy(spark):
    matrix = np.random.default_rng(0).normal(1e4, 1, (200, 100))
    matrix[:, 5] = 0.1
    moments = vector_moments(
        spark.createDataFrame(matrix.tolist(), "array<double>"), "value", 100
    )
    assert moments.n_rows == 200 and not moments.covariance[5].any()
    assert np.allclose(moments.mean, matrix.mean(axis=0), rtol=1e-13)
    assert np.allclose(moments.covariance, np.cov(matrix.T, ddof=0), rtol=0, atol=1e-10)


@pytest.mark.parametrize("odd_one", [[1.0], [1.0, 2.0, 3.0]])
def test_vector_moments_rejects_mismatched_width(spark, odd_one):
    with pytest.raises(ValueError, match="width is not 2"):
        vector_moments(
            spark.createDataFrame([[1.0, 2.0], odd_one], "array<double>"), "value", 2
        )


def test_correlations_match_spark_ml(labelled_vectors):
    matrices = {
        "pearson": correlation.pearson_matrix(labelled_vectors, "v", 3),
        "spearman": correlation.spearman_matrix(labelled_vectors, "id", "v", 3),
    }
    for method, matrix in matrices.items():
        expected = Correlation.corr(labelled_vectors, "v", method).first()[0].toArray()
        assert values(matrix, "correlation") == pytest.approx(expected.ravel())


def test_chi_square_matches_spark_ml(labelled_vectors):
    results = chi_square.chi_square_of_slots(labelled_vectors, "v", "label")
    expected = ChiSquareTest.test(labelled_vectors, "v", "label", flatten=True)
    assert_same_rows(
        [(r.feature, r.p_value, r.dof, r.statistic) for r in results], rows(expected)
    )


def test_coarsening_preserves_bin_edges_and_chi_square_results(spark):
    df = spark.range(0, 30_001, numPartitions=5).selectExpr(
        "sin(id) AS smooth",
        "IF(id % 3 = 0, 0D, tan(id)) AS tied",
        "sin(id) > cos(3 * id) AS label",
    )
    columns = ["smooth", "tied"]
    expected = chi_square.chi_square_of_bins(df, columns, "label", n_bins=3)
    with session_settings(spark, {ROWS_PER_TASK.key: 1000}):
        assert (
            coarsen_for_quantiles(df, columns, 3).select("smooth").distinct().count()
            < 300
        )
        coarsened = chi_square.chi_square_of_bins(df, columns, "label", n_bins=3)
    assert [bins for _, bins in coarsened] == [bins for _, bins in expected]
    assert_same_rows(
        [result for result, _ in coarsened], [result for result, _ in expected]
    )


def test_chi_square_handles_high_cardinality_features(spark):
    df = spark.range(50_000).selectExpr("array(id) AS v", "id % 2 AS label")
    (result,) = chi_square.chi_square_of_slots(df, "v", "label")
    assert (result.statistic, result.dof) == (pytest.approx(50_000), 49_999)
    assert result.p_value == pytest.approx(0.4979, abs=1e-4)


@pytest.mark.parametrize(
    ("statistic", "dof", "tail"),
    [
        (3.841459, 1, 0.05),
        (9.210340, 2, 0.01),
        (1.145476, 5, 0.95),
        (149.449253, 100, 0.001),
    ],
)
def test_chi_square_tail_matches_critical_values(statistic, dof, tail):
    assert chi_square_tail(statistic, dof) == pytest.approx(tail, rel=1e-6)
