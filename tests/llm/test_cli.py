import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import cli
from tests.llm.corpus import replace_random_words, make_documents_df, generate_text

TEXT = generate_text(1, 96)
# The licence notice is synthetic test data and grants no rights.
ROWS = [
    (1, TEXT, "aa", "web"),
    (2, TEXT, "aa", "web"),
    (3, replace_random_words(TEXT, 1, 4), "aa", "web"),
    (4, f"{generate_text(2, 96)} Released under the MIT License.", "aa", "site=books"),
    (5, "12 34", "aa", "logs"),
]
TOKENIZER_ARGS = "--tokenizer {tokenizers}/byte_bpe_50k.json --end-id 2"
# Each case is (command, SQL filter on its output, doc ids expected to match).
COMMANDS = [
    ("languages", "true", {1, 2, 3, 4}),
    ("languages --report --labelled {docs}", "lang_pred = 'und'", {5}),
    ("licenses", "license = 'MIT'", {4}),
    ("exact-dedup", "true", {1, 3, 4, 5}),
    ("near-dedup --report --threshold 0.5", "class_id = 1", {1, 2, 3}),
    ("sentence-dedup --sentences 2", "text = ''", {2}),
    ("suffix-dedup --match-bytes 60", "size(removed) > 0", {2, 3}),
    ("mix --weight site=books=1", "true", {4}),
    (
        f"pack --max-length 16 {TOKENIZER_ARGS}",
        "length = 16 AND start = 16",
        {1, 2, 3, 4},
    ),
    (f"store-tokens {TOKENIZER_ARGS}", "n_tokens = 3", {5}),
]


def run(spark, command: str, input_path, output_path) -> None:
    cli.run(
        spark,
        cli.build_parser().parse_args(
            [*command.split(), "--input", str(input_path), "--output", str(output_path)]
        ),
    )


@pytest.fixture(scope="module")
def docs_path(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("commands") / "docs"
    make_documents_df(spark, ROWS, partitions=1).write.parquet(str(path))
    return path


@pytest.mark.parametrize(
    "case", range(len(COMMANDS)), ids=[command.split()[0] for command, *_ in COMMANDS]
)
def test_each_command_applies_its_options(case, side_by_side, docs_path):
    def check(spark, case):
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        (command, condition, expected), output_path = COMMANDS[
            case
        ], docs_path.with_name(f"output-{case}")
        run(
            spark,
            command.format(docs=docs_path, tokenizers=os.environ["TOKENIZER_DIR"]),
            docs_path,
            output_path,
        )
        output_df = spark.read.parquet(
            str(
                output_path / "index"
                if command.startswith("store-tokens")
                else output_path
            )
        )
        assert {row.doc_id for row in output_df.filter(condition).collect()} == expected

    side_by_side(check)


def test_search_reads_queries_from_separate_table(spark, tmp_path):
    vectors_path = tmp_path / "vectors"
    queries_path = tmp_path / "queries"
    output_path = tmp_path / "found"
    pq.write_table(
        pa.table(
            {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]]}
        ),
        vectors_path,
    )
    pq.write_table(pa.table({"vec_id": [9], "embedding": [[0.0, 1.0]]}), queries_path)
    run(spark, f"search --top 2 --queries {queries_path}", vectors_path, output_path)
    assert sorted(spark.read.parquet(str(output_path)).collect()) == [
        (9, 1, 2, 1024 * 1024),
        (9, 2, 3, 1024 * 512),
    ]


def test_rejects_existing_output_path(spark, docs_path):
    with pytest.raises(SystemExit, match="exists already"):
        run(spark, "exact-dedup", docs_path, docs_path)
