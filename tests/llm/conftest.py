import pytest

#: Documents made up for the tests: nulls, empty texts, equal texts, repeated rows and shared ids.
ROWS = [
    (1, "The cat sat on the mat. It was warm there.", "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, None),
    (4, "The cat sat on the mat. It was warm there.", "en", "b"),
    (4, "The cat sat on the mat. It was warm there.", "en", "b"),
    (5, "Été, l'herbe est verte\net il fait chaud !", "fr", "b"),
    (None, "Nobody numbered this text.", "en", "c"),
    (None, "Nobody numbered this text.", "en", "c"),
    (7, "   \t \n ", None, "c"),
    (8, "word " * 30000, "en", "a"),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(docs):
    """The documents with more columns, named as the operators name theirs."""
    from pyspark.sql import functions as F

    names = ["digest", "salt", "row", "rank", "key", "score", "Text_Hash", "repeats", "doc", "place", "size", "ids",
             "quality", "gone_id"]
    return docs.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
