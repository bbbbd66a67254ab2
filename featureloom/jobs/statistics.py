"""Correlations, independence tests, feature selection and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureloom.functions.numeric import is_binary
from featureloom.functions.vectors import dense_vector, is_finite_array, vector_element
from featureloom.jobs import inputs
from featureloom.jobs.base import job
from featureloom.jobs.inputs import N_COMPONENTS, SENSOR_FEATURES, VECTOR_WIDTH
from featureloom.operators.features.pca import PrincipalComponents
from featureloom.operators.stats import chi_square, correlation
from featureloom.operators.text.tokens import regex_tokenize
from featureloom.plans.storage import local_frame
from featureloom.sources.tables import read_table

N_SIGNALS = 8

_MATRIX_COLUMNS = "slot_a int, slot_b int, correlation double"
_TEST_COLUMNS = "n_rows bigint, statistic double, dof bigint, p_value double"


@job(_MATRIX_COLUMNS)
def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the feature vectors."""
    vectors = inputs.load_feature_arrays(spark, data_dir, VECTOR_WIDTH)
    return correlation.pearson_matrix(vectors, "features", VECTOR_WIDTH)


@job(_MATRIX_COLUMNS)
def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation matrix of the feature vectors."""
    vectors = inputs.load_feature_arrays(spark, data_dir, VECTOR_WIDTH)
    return correlation.spearman_matrix(vectors, "vector_id", "features", VECTOR_WIDTH)


@job("station_id bigint, n_rows bigint, pearson double, spearman double")
def station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations of temperature and power per station."""
    readings = inputs.load_finite_readings(
        spark, data_dir, ["temperature", "solarpower"]
    )
    return correlation.correlation_by(
        readings, "station_id", "temperature", "solarpower"
    )


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_labelled_impressions(spark, data_dir).filter(
        is_finite_array("signals", N_SIGNALS)
    )


@job("slot int, statistic double, dof bigint, p_value double")
def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square independence test of each categorical impression signal against clicks."""
    results = chi_square.chi_square_of_slots(
        _load_signals(spark, data_dir), "signals", "clicked"
    )
    return local_frame(spark, results, f"slot int, {_TEST_COLUMNS}")


@job("impression_id bigint, clicked double, slot int, value double")
def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top impression signal by chi-square test against clicks."""
    impressions = _load_signals(spark, data_dir)
    selector = chi_square.ChiSquareSelector.fit(
        impressions, "signals", "clicked", n_slots=1
    )
    vectors = impressions.withColumn("signals", dense_vector("signals"))
    return selector.transform(vectors, "signals", "selected").withColumns(
        {"slot": F.lit(selector.slots[0]), "value": vector_element("selected", 0)}
    )


@job(
    "feature string, n_rows bigint, edge_low double, edge_high double, statistic double, "
    "dof bigint, p_value double"
)
def binned_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin numeric sensor columns into exact tertiles and test each against the time of day."""
    readings = read_table(spark, data_dir, "sensor_readings")
    results = chi_square.chi_square_of_bins(
        readings, SENSOR_FEATURES, "time_of_day", n_bins=3
    )
    schema = f"feature string, {_TEST_COLUMNS}, edge_low double, edge_high double"
    return local_frame(
        spark, ((*result, *tertiles.edges) for result, tertiles in results), schema
    )


@job("term string, n_positive bigint, n_negative bigint, statistic double")
def term_chi_square_select(
    spark: SparkSession, data_dir: str, n_terms: int = 50
) -> DataFrame:
    """Select the top terms by chi-square statistic of term presence against the label."""
    labelled = inputs.texts(spark, data_dir).filter(is_binary("label"))
    samples = regex_tokenize(labelled, "text", "terms")
    term_stats = chi_square.chi_square_of_terms(samples, "terms", "label")
    return term_stats.orderBy(F.desc("statistic"), "term").limit(n_terms)


@job("vector_id bigint, pc1 double, pc2 double, pc3 double")
def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the feature vectors onto their top three principal components."""
    vectors = inputs.load_feature_arrays(spark, data_dir, VECTOR_WIDTH)
    components = PrincipalComponents.fit(
        vectors, "features", VECTOR_WIDTH, N_COMPONENTS
    )
    return components.transform(vectors, "features", "projected").withColumns(
        {
            f"pc{slot + 1}": vector_element("projected", slot)
            for slot in range(N_COMPONENTS)
        }
    )


@job("component int, slot int, loading double, explained_share double")
def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance ratios of the top three principal components."""
    vectors = inputs.load_feature_arrays(spark, data_dir, VECTOR_WIDTH)
    return PrincipalComponents.fit(
        vectors, "features", VECTOR_WIDTH, N_COMPONENTS
    ).loadings(spark)
