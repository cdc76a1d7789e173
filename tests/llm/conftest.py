import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table of small rows; columns that operators use inside must not disturb them."""
    def build(texts, first=1, **columns):
        rows = [(first + i, t, *(c[i] for c in columns.values()), "x", 0) for i, t in enumerate(texts)]
        kinds = {"lang": "string", "source": "string"}
        extra = "".join(f", {name} {kinds.get(name, 'long')}" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{extra}, id string, fp int")
    return build
