from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from shoptrail.llm.mixing import fair_schedule, compute_tempered_targets
from shoptrail.plans.scratch import get_scratch_root
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    replace_random_words,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
DROPPED_EDGE_CASE_IDS = {
    "language_id": {-1, 0, 1, 5, 6},
    "exact_dedup": {None, 0, 3, 4},
    "near_dedup": {None, 0, 1, 3, 4, 2**63 - 1},
    "packing": {None},
}


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    languages = list(SYLLABLES) * 60
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, "small" if n < 36 else "large")
        for n, lang in enumerate(languages)
    ]
    rows_to_drop = [
        (-1, "1 2 3", "aa", "small"),
        (200, clean_rows[0][1].replace(" ", "\n"), "aa", "small"),
        (201, replace_random_words(clean_rows[1][1], 1, 1), "bb", "small"),
    ]
    make_documents_df(spark, clean_rows + rows_to_drop).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scratch_dirs_before = set(Path(get_scratch_root(spark)).glob("*/"))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id").collect()
    packed_ids = {chunk.doc_id for chunk in chunks}
    # Weights of sqrt(36) and sqrt(144) split the 180 clean documents into quotas of 60 and 120; the small source has only 36.
    assert Counter(
        row[3] for row in clean_rows + rows_to_drop if row[0] in packed_ids
    ) == {"small": 36, "large": 120}
    assert packed_ids.isdisjoint(row[0] for row in rows_to_drop)
    assert len(set(Path(get_scratch_root(spark)).glob("*/")) - scratch_dirs_before) == 1

    clean_df = make_documents_df(spark, clean_rows)
    slots = collect_by_doc_id(
        fair_schedule(clean_df, compute_tempered_targets(clean_df)), "slot"
    )
    assert chunks == sorted(
        chunks, key=lambda chunk: (-chunk.length, slots[chunk.doc_id])
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_table(stage, rows, side_by_side):
    def check(spark, stage, rows):
        docs_df = with_conflicting_columns(make_documents_df(spark, rows))
        result_df = STAGES[stage](spark, docs_df, "")
        output_rows = result_df.collect()
        output_ids = {row.doc_id for row in output_rows}
        if stage == "mixing":
            # The source with 14 of the 15 documents has a quota of 12, and the null source contributes its only one.
            assert None not in output_ids and len(output_rows) == len(output_ids) == (
                13 if rows else 0
            )
        else:
            assert output_ids == {row[0] for row in rows} - DROPPED_EDGE_CASE_IDS[stage]
        if stage != "packing":
            input_rows = docs_df.collect()
            assert result_df.dtypes == docs_df.dtypes and all(
                row in input_rows for row in output_rows
            )

    side_by_side(check)
