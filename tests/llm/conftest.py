import random

import pytest

SCHEMA = "doc_id long, text string, doc string, id int, label int, size int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Invented texts with nulls, empty and long ones, copies, near copies and shared passages."""
    rng = random.Random(7)
    passage, base = sentence(rng, 60), sentence(rng, 400)
    near = base.split()
    near[200] = "changed"
    return [None, "", " \n\t ", "one", "One", "o n e", "two words", "a b c. D e f!", base, base, base + " ",
            " ".join(near), sentence(rng, 30) + "\n" + passage, passage + " " + sentence(rng, 20),
            passage, passage, " ".join(["line"] * 120), " ".join(["line"] * 70), sentence(rng, 20_000),
            "İΣς <|endoftext|> 'S it's .,. a.,", *(sentence(rng, rng.randint(1, 200)) for _ in range(30))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns named like the operators' own; one row repeats, two have no id."""
    rows = [(i * 3 % 101, t, "x", 1, None, 2) for i, t in enumerate(texts)]
    rows += [rows[8], (None, texts[8], None, None, None, None), (None, "alone", "y", 2, 3, 4)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
