"""Small document tables for the text operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, size long, row string, rank int"


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages and odd cases."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    base, passage = prose(300), prose(70)
    edited = base.split(" ")
    edited[100] = "other"
    return [
        base,
        base,
        " ".join(edited),
        f"{prose(80)}\n{passage}\n{prose(60)}",
        f"{prose(40)} {passage}",
        "la " * 400,
        None,
        "",
        " \n\t ",
        "one two",
        "One TWO",
        prose(6000),
        *[prose(rng.randint(5, 200)) for _ in range(20)],
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids and with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
