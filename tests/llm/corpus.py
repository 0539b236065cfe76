"""Helpers for building small test corpora. All texts, credentials and PII are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import to_tuples

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = "row facts found fields spans kept measured removed place part size slot runs node group"


def generate_text(seed, n_words, vocabulary=100_000):
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "ghiékmoñsu")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\ufeffÉa 😀 a\u00a0b \x00 İ ſecret=abcdefg\n\n" + "x" * 70,
    generate_text("twin", 30),
    generate_text("twin", 30),
    generate_text("long", 30_000),
]


def create_documents_df(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame. By default, IDs start at 0 and metadata columns are null."""
    nulls = [None] * len(texts)
    values = [
        range(len(texts)) if ids is None else ids,
        texts,
        nulls,
        sources or nulls,
        nulls,
    ]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    table = pa.table([*map(pa.array, values, types)], DOCUMENT_SCHEMA.split()[::2])
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(docs):
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), lit("mine"))
    )


def collect_by_doc_id(df, *columns):
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that it is unique."""
    rows = to_tuples(df.select("doc_id", *columns))
    assert len({row[0] for row in rows}) == len(rows)
    return {doc_id: tuple(values) for doc_id, *values in rows}
