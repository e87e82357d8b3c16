"""Build small test corpora. All text is synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "score",
    "words",
    "start",
    "position",
    "fingerprint",
    "a.b",
)


def table(spark, rows, schema, num_partitions=3):
    """Create a DataFrame from tuples in ``schema`` order. Omitted trailing columns are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(
        num_partitions
    )


def documents(spark, rows):
    """Create a documents DataFrame that also includes the conflicting columns."""
    return table(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"'own' AS `{c}`" for c in CONFLICTING_COLUMN_NAMES)
    )


def make_text(seed, num_words, vocabulary=5000):
    """Generate text from consonant-only words that match no pattern or word list."""
    rng = random.Random(seed)
    digits_to_consonants = str.maketrans("0123456789", "ghjklmnqrv")
    return " ".join(
        f"z{rng.randrange(vocabulary)}".translate(digits_to_consonants)
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id=1000):
    """Return rows covering nulls in each column, empty and long text, duplicate rows and ids, and boundary ids."""
    return [
        (first_id, None, "en", "web"),
        (first_id + 1, "", None, "web"),
        (first_id + 2, " \t\r\n", "en", None),
        (first_id + 3, "Ünï 😀 İß ΣΑΣ\x00x", "de", ""),
        (first_id + 4, make_text("long", 70_000), "en", "books"),
        *[(first_id + 5, make_text("twice", 30), "en", "web")] * 2,
        (first_id + 6, make_text("one id", 30), "en", "web"),
        (first_id + 6, make_text("two texts", 30), "en", "web"),
        (None, make_text("no id", 30), "en", "web"),
        (None, make_text("no id either", 30), "en", "web"),
        (2**63 - 1, make_text("last", 30), "en", "web"),
        (-(2**63), make_text("first", 30), "en", "web"),
    ]


def plain(rows):
    """Assert that the conflicting columns are unchanged, then return each row's four document columns."""
    assert all(row[4:] == ("own",) * len(CONFLICTING_COLUMN_NAMES) for row in rows)
    return [tuple(row[:4]) for row in rows]
