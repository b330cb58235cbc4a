"""Check the corpus operators for task skew when one text, passage or source accounts for a third of the documents."""

from functools import partial

import pytest

from shoptrail.llm.exact_dedup import exact_copies
from shoptrail.llm.mixing import fair_schedule, compute_tempered_targets
from shoptrail.llm.near_dedup import Similarity, near_duplicates
from shoptrail.llm.queries import packing_report
from shoptrail.llm.sentence_dedup import remove_repeated_spans
from shoptrail.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import make_documents_df, generate_text
from tests.test_scale import measure_max_task_share

OPERATORS = {
    "exact_copies": exact_copies,
    "near_duplicates": partial(near_duplicates, similarity=Similarity(block_docs=100)),
    "repeated_sentences": remove_repeated_spans,
    "repeated_bytes": partial(remove_repeated_bytes, crowd=100),
    "source_mix": lambda docs: fair_schedule(docs, compute_tempered_targets(docs)),
    "packing": packing_report,
}


@pytest.fixture(scope="module")
def skewed_docs(spark, tmp_path_factory) -> str:
    """Write equal numbers of exact duplicates of one text, near duplicates of it, and unrelated documents."""
    passage = generate_text(-1, 32)
    path = str(tmp_path_factory.mktemp("skewed") / "documents")
    texts = (
        (passage, f"{passage} end{n}", generate_text(n, 32))[n % 3]
        for n in range(18_000)
    )
    rows = [
        (n, text, "aa", "hot" if n % 3 == 0 else str(n % 20))
        for n, text in enumerate(texts)
    ]
    make_documents_df(spark, rows).write.parquet(path)
    return path


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_does_not_cause_task_skew(name, side_by_side, skewed_docs):
    def check(spark, name):
        return measure_max_task_share(
            spark, lambda: OPERATORS[name](spark.read.parquet(skewed_docs))
        )

    assert side_by_side(check) < 0.2
