import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from rows of (text, lang, source)."""
    def make(rows, first_id=0):
        rows = [(r, "en", "a") if r is None or isinstance(r, str) else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, src, None if t is None else len(t)) for i, (t, lang, src) in enumerate(rows, first_id)],
            DOCUMENT)
    return make
