"""Small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ren", "sa", "tu", "vo", "ne", "di", "por"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "x"),
    (5, "1234 ... 5678"),
    (6, "Ünïcödé 日本語のテキスト 🙂 and\x00a nul, it's <|endoftext|> here.\r\n"),
    (7, generate_text(1, 40)),
    (7, generate_text(1, 40)),
    (None, generate_text(2, 30)),
    (-(2**63), generate_text(3, 12)),
    (2**63 - 1, "y" * 5_000),
    (8, generate_text(4, 200_000)),
]


def table(spark, rows, columns=DOCUMENT_SCHEMA):
    return spark.createDataFrame(rows, columns).coalesce(2)


def with_conflicting_columns(documents, *column_names):
    """Add constant string columns with the given names, plus one with a dot in its name."""
    extra_columns = [f"'own' as `{name}`" for name in (*column_names, "a.b")]
    return documents.selectExpr("*", *extra_columns)


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
