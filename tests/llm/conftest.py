import pytest

# Texts made up for these tests: odd cases that every operator must take.
LONG = "wide river bends north again. " * 4000
ODD_TEXTS = [None, "", "   \n\n", "one", "É́ ß 漢字  end", LONG, LONG, "x" * 30_000, "\x00 a  b\t\tc \n"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents of the given texts, numbered from 0, with extra columns named like operators' own."""
    schema = "doc_id long, text string, node long, bits string, n_lines string, shard string, found string, own0 string"

    def make(texts, ids=None):
        rows = [(i if ids is None else ids[i], text, 7, None, "x", "s", None, "y") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, schema)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """The odd texts, with the last row there twice."""
    docs = make_docs(ODD_TEXTS)
    return docs.unionByName(docs.where("doc_id = 8"))
