"""Test data and helpers. All data is synthetic, including the deliberately corrupted text."""

import os
import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ka ri to mu sha ne yo ki ra no".split(),
    "bb": "sch ung ver eit ber lich gen zu pf ach".split(),
    "cc": "eau que oi ré ment ion elle ou aux ç".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "it's  two   spaces \n\nand.More,\u00a0x\u2003 y\x1c z",
    "<|endoftext|> inside<|startoftext|>",
    "e\u0301 \u0301 ΟΔΟΣ İstanbul straße",
    "日本語のテキスト \U0001f9f5\U0001f9f6 \x00\ufffd",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """digest identity row kept keep_id group_size fingerprint component_id lang_pred score
    rejected ids pieces piece length offset n_tokens license key file node vector block""".split()


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate deterministic text in a synthetic language, with punctuation and line breaks."""
    rng = random.Random(f"{seed} {language}")
    return "".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    ).strip()


def table(spark, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_exprs = (
        f"'mine' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_exprs, "'mine' AS `dotted.name`")


def make_edge_case_documents() -> list[tuple]:
    """Return rows with edge-case and very long texts, a null ID, a duplicate row and a reused ID."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 60_000),
                *(generate_text(n, 40) for n in range(5)),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (None, generate_text(7, 30)),
        (rows[-2][0], generate_text(8, 30)),
    ]


def reference_component_labels(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
