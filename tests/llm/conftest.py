import re

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from patronage.llm.corpus import read_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls in every column, empty and long texts, duplicate rows and IDs, and column name conflicts."""
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir):
    return [
        tuple(row)
        for row in read_documents(spark, sample_dir)
        .select("doc_id", "text", "source")
        .collect()
    ]


@pytest.fixture
def collect_natively(monkeypatch):
    """Return a collect function that rejects plans with Python execution, Cartesian products or nested loop joins.

    Intermediate Parquet writes are checked too.
    """
    original_write = DataFrameWriter.parquet

    def assert_native_plan(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
        return df

    def checked_write(writer, *args):
        assert_native_plan(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return lambda df: assert_native_plan(df).collect()
