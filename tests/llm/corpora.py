"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
import string

import pyarrow as pa

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "document text_hash words hash kept score spans label first group row length offset stratum "
    "cutoffs contaminated new_text _salt"
).split()


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length=120, vocabulary=3000):
    """Generate multiline text from synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)

    def generate_word():
        word_rng = random.Random(int(vocabulary ** rng.random()))
        return "".join(word_rng.choices("aeiouébcdfglmnprst", k=word_rng.randint(2, 8)))

    return "".join(
        generate_word() + rng.choice(" " * 15 + "\n") for _ in range(length)
    ).strip()


def make_edge_case_rows(long_text_words=30_000):
    """Return rows with null, empty, blank, non-ASCII and long texts, a duplicate and a null id."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "ÉCOLE École\u00a0école 😀 İ \x00 e\u0301 <|endoftext|> It's"),
        (9006, prose("long", long_text_words)),
        (9007, prose("repeated")),
        (9007, prose("repeated")),
        (None, prose("no id")),
        (-(2**62), "ha " * 400),
    ]


def documents(spark, rows, num_partitions=3, **extra_columns):
    """Build a documents DataFrame that includes `CONFLICTING_COLUMNS` and any extra columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([None] * len(rows), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(
        num_partitions
    )
