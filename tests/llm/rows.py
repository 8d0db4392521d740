"""Small tables for the corpus operators; all texts are made up for the tests."""

SCHEMA = "doc_id long, text string, n_words string, spans int, component string"
PASSAGE = " ".join(f"w{i}" for i in range(40))


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(doc_id, text, "x", 1, None) for doc_id, text in rows], SCHEMA)


ODD_ROWS = [
    (1, PASSAGE),
    (2, "start " + PASSAGE + " end"),
    (3, None),
    (4, ""),
    (5, " \t\n "),
    (6, PASSAGE.upper()),
    (7, PASSAGE),
    (7, PASSAGE),
    (8, "short text"),
    (9, "short  text"),
    (None, PASSAGE),
    (None, None),
    (10, "été naïve 東京 " * 50),
    (11, "x" * 20_000),
    (12, "word " * 30_000),
]
