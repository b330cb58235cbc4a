"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
_part _range anchor block class_id content count dropped_id found ids keep_id kept key lane length license place rank_no
row score size slot start
""".split()
SYLLABLES = {
    "aa": "ka ki ku ma mi no to shi ra yu".split(),
    "bb": "ber sch ung ein ach tz ge ü lich der".split(),
    "cc": "ção os nh ão de ri lu es qua ve".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate sentences of eight synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from tuples in schema order; omitted trailing columns are null."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions in operators, using a map type that cannot be sorted or hashed."""
    return df.withColumns(
        {
            name: F.create_map(F.lit(name), F.lit(1))
            for name in (*CONFLICTING_COLUMNS, "a.b")
        }
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 40),
    -1: "",
    0: "",
    1: " \t\r\n",
    2: "x",
    3: generate_text(1, 40),
    4: generate_text(1, 40).replace(" ", " \n"),
    5: "?!… 🙂",
    6: "12345 67890",
    7: "日本語の文です。" * 20
    + "\x00 e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE} İß it's",
    8: generate_text(2, 40_000),
    9: "z" * 70_000,
    10: generate_text(3, 30),
    11: "An earlier text under a shared id.",
    2**63 - 1: generate_text(2, 40_000) + " The end.",
}
# Raw rows that normalise to EDGE_CASE_TEXTS, including a null text, a null id, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "aa", "web")
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id != 0
    ),
    (0, None, None, None),
    (None, generate_text(4, 30), "aa", "web"),
    (10, EDGE_CASE_TEXTS[10], "aa", "web"),
    (11, "The later text under a shared id.", "aa", "web"),
]
