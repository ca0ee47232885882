import os

import pytest

# Invented texts: nulls, blanks, repeated rows, a long text, other scripts, and a column named like a result.
PASSAGE = " ".join(f"shared{n}" for n in range(60))


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows():
    return [
        (1, "alpha beta gamma.\n" + PASSAGE + "\nomega"),
        (2, "other start\n" + PASSAGE + "\nother end"),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, "Released under the MIT License."),
        (6, "Released under the MIT License."),
        (None, "no id but words, and more words than ten stand here now"),
        (7, "Été ñandú Straße, ΑΣ! don't <|endoftext|> 12 34  x"),
        (8, " ".join(f"w{n % 997}" for n in range(30_000))),
        (9, " ".join(f"w{n % 997}" for n in range(30_000))),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    rows = [(i, t, "own", -1.0) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, score double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
