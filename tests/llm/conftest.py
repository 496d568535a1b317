import pytest

from tests.llm.corpus import COLLIDING_COLUMN_VALUES, DOCUMENT_SCHEMA


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame from (id, text, source) rows, adding columns with colliding names."""
    return lambda rows: table(
        DOCUMENT_SCHEMA, [(*row, *COLLIDING_COLUMN_VALUES) for row in rows]
    )


@pytest.fixture
def embeddings(table):
    """Return a factory that builds a DataFrame from (id, vector) rows, adding columns with colliding names."""
    schema = "vec_id long, embedding array<float>, score string, shard int, low int"
    return lambda rows: table(schema, [(*row, "x", 1, 2) for row in rows])
