import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_number string, word string"

# All texts here are made up for the tests.
LONG = " ".join(f"w{i * i % 977}" for i in range(5000))
SHARED = " ".join(f"shared{i}" for i in range(40))


def make_docs(spark, texts, start=0):
    rows = [(start + i, t, "en", "host", None, "extra", "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, short, very long and repeated texts, a repeated row and a null id."""
    texts = [None, "", " \t\n", "one", "one ", "Zwei wörter", LONG, LONG + " tail", LONG, "a b é\U0001f600", f"x {SHARED} y", f"z {SHARED}"]
    docs = make_docs(spark, texts)
    return docs.unionByName(docs.where("doc_id = 3")).unionByName(docs.where("doc_id = 5").selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:]))
