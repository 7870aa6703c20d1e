import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """``EDGE_CASE_ROWS`` with extra columns that collide with the operators' internal names."""
    return make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
