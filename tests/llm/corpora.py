"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row_key",
    "row",
    "kept",
    "size",
    "key",
    "n_words",
    "host",
    "spans",
    "node",
    "a.b",
]


def make_corpus(spark, rows, **columns):
    """Build a DataFrame from (doc_id, text) pairs, plus ``columns`` and ``CONFLICTING_COLUMNS``."""
    table = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    table |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    table |= {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(table)).repartition(3)


def random_text(seed, num_words):
    """Generate random words. Texts from different seeds have negligible n-gram overlap."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéü"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def edge_case_rows():
    """Return rows covering nulls, blank and very long texts, duplicate rows and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (None, random_text("no id", 70)),
        (None, None),
        (903, random_text("long", 30_000)),
        (904, random_text("twice", 60)),
        (904, random_text("twice", 60)),
        (905, random_text("one id", 60)),
        (905, random_text("two texts", 60)),
        (-906, "\x00 ΟΔΟΣ İ 😀 漢字 é \x1c"),
    ]
