"""Small synthetic corpora for the tests."""

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.frames import create_df

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "key",
    "blob",
    "host",
    "range",
    "line",
    "document",
    "count",
    "a.b c",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    rng = Random(str(seed))
    return " ".join(f"w{int(vocab_size ** rng.random()):x}" for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique out-of-vocabulary words."""
    rng, words = Random(str(seed)), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(32):x}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "ÄPFEL äpfel und Birnen \x1c \x00 😀😀 \u0085",
    "﻿a b c d e\r\na b c d e\r\n\n \n \na b c d e\n",
    "la " * 40,
    "z" * 30_000,
    generate_text("long", 30_000),
]


def assign_doc_ids(texts: list[str | None], first: int = 0) -> list[tuple]:
    return list(enumerate(texts, first))


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(result: DataFrame) -> list[tuple]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    table = result.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CONFLICTING_COLUMNS)
    return [
        tuple(row.values())
        for row in table.drop_columns(CONFLICTING_COLUMNS).to_pylist()
    ]


def write_table(spark, data_dir, name: str, schema: str, rows: list[tuple]) -> str:
    create_df(spark, schema, rows).repartition(2).write.parquet(
        f"{data_dir}/{name}.parquet"
    )
    return str(data_dir)


def write_documents(spark, data_dir, rows: list[tuple]) -> str:
    """Write (doc_id, text) or (doc_id, text, source) rows to the `documents` table."""
    full_rows = [
        (doc_id, text, "xx", rest[0] if rest else "s", None)
        for doc_id, text, *rest in rows
    ]
    return write_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA, full_rows)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if roots[a] != roots[b]:
                roots[a] = roots[b] = min(roots[a], roots[b])
                changed = True
    return roots
