"""Small documents for the corpus operators; all texts are made up for the tests."""
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, start string"


@pytest.fixture
def docs(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source), with extra columns named like results."""
    def build(*rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), 0.5, "x") for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return build
