import pytest

from ordersmith.sources.tables import read_table

#: Made-up rows every document operator must take: nulls, blanks, repeats, an id used twice, clashing extra columns.
ODD_ROWS = [
    (1, "The same line\nonly here 1\n  THE SAME LINE ", "en", "a"),
    (2, "the same line\nonly here 2", "en", "a"),
    (3, "the same line", "de", None),
    (4, None, "en", "b"),
    (5, "", None, "b"),
    (6, " \n\t\n\x0b", "fr", "c"),
    (7, "Überfluß " * 2000, "de", "a"),
    (8, "repeated row", "en", "a"),
    (8, "repeated row", "en", "a"),
    (8, "other text under the same id", "en", "a"),
    (None, "no id", "en", None),
    (None, None, None, None),
    (9, "w\x1cx\xa0y z 漢字 \U0001f600", "es", "é"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(*r, None, "x", 1, 2) for r in ODD_ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "size string, shard int, target int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def landed(spark, small_dir):
    return read_table(spark, small_dir, "documents")
