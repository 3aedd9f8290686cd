"""Fixtures for building small test corpora."""

import pyarrow as pa
import pytest


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from tuples, ``(doc_id, text)`` by default."""

    def create_df(rows, schema="doc_id long, text string"):
        rows, column_names = list(rows), [
            field.split()[0] for field in schema.split(", ")
        ]
        arrays = {
            name: [row[index] for row in rows]
            for index, name in enumerate(column_names)
        }
        return spark.createDataFrame(pa.table(arrays), schema)

    return create_df
