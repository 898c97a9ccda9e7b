import pytest


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with its other columns filled in."""
    def build(rows, extra=""):
        full = [(doc_id, text, "en", "made-up", len(text or "")) for doc_id, text in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, n_chars long")
    return build
