import pytest
from pyspark.sql import functions as F

from tests.llm.texts import DOCUMENTS_SCHEMA, INTERNAL_COLUMN_NAMES, edge_case_documents


@pytest.fixture(scope="session")
def cluttered(frame):
    """Return a DataFrame factory that adds columns colliding with the operators' internal names."""
    extra_columns = dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("extra"))
    return lambda rows, schema: frame(rows, schema).withColumns(extra_columns)


@pytest.fixture(scope="session")
def odd_docs(cluttered):
    return cluttered(edge_case_documents(), DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame([], DOCUMENTS_SCHEMA)
