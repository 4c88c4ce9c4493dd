import pytest

from invented import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, words string, lines int"


@pytest.fixture(scope="session")
def rows():
    """Invented documents: prose, copies, near copies, repeated ids, nulls, empty and very long texts."""
    texts = [prose(i, 80) for i in range(12)]
    texts += [texts[0], texts[0], texts[1].replace("river", "rivers", 1), texts[2] + " end",
              "Shared Passage " + prose(99, 60), "other start " + prose(99, 60), "é" * 300, "a b c " * 60, "ab" * 400]
    texts += [None, "", " \n\t", "!!!", "one", "two words", "All rights reserved", prose(5, 4000), "x" * 5000]
    found = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    # the same id twice, once with the same text; a row without an id; nulls beside a text
    found += [(3, texts[3], "en", "s0", 1), (3, "quite another text", None, None, None), (None, texts[4], None, None, 0)]
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 7, "w", 1) for r in rows], SCHEMA).repartition(3).cache()
