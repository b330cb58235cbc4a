from shoptrail.llm import queries
from shoptrail.llm.sentence_dedup import SpanRule, remove_repeated_spans
from shoptrail.llm.text import sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)


def brute_force_sentence_dedup(texts: dict[int, str]) -> dict:
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        normalized, removed_indices = [
            " ".join(sentence.split()) for sentence in sentences(text)
        ], set()
        for start, end in SpanRule().spans(list(map(len, normalized))):
            if (span := " ".join(normalized[start:end])) in seen:
                removed_indices.update(range(start, end))
            seen.add(span)
        remaining_text = "".join(
            sentence
            for i, sentence in enumerate(normalized)
            if i not in removed_indices
        )
        expected[doc_id] = (
            len(normalized),
            len(removed_indices),
            "".join(remaining_text.split()),
        )
    return expected


def collect_results(result_df) -> dict:
    rows = collect_by_doc_id(result_df, "n_sentences", "n_removed", "text")
    return {
        doc_id: (count, removed, "".join(text.split()))
        for doc_id, (count, removed, text) in rows.items()
    }


def test_sentence_splitting_preserves_text():
    parts = ["\n One, 2.5 times. ", '"Two?" ', "Three\n\n", "四。", "Five... ", "six"]
    assert sentences("".join(parts)) == parts
    assert sentences(" \n") == []


def test_span_rule_extends_short_spans_and_emits_long_sentences_alone():
    rule = SpanRule(sentences=3, min_chars=50, long_chars=200)
    assert list(rule.spans([20, 20, 10, 19, 30])) == [(0, 3), (1, 5), (2, 5)]
    assert list(rule.spans([200, 5, 194])) == [(0, 1), (0, 2), (0, 3)]


def test_removes_duplicate_spans_and_keeps_first_occurrence(spark):
    passage = generate_text(1, 32)
    opening = generate_text(2, 8)
    closing = generate_text(3, 8)
    texts = {
        1: f"{opening} {passage}",
        2: f"{closing} {passage}\n{opening}",
        3: f"{generate_text(1, 16)} {generate_text(4, 8)}",
        4: f"{generate_text(5, 24)}\n{generate_text(5, 24)}",
        5: "Yes. No. So.",
        6: "Yes. No. So.",
        7: passage.replace(" ", "  "),
    }
    expected = texts | {
        2: f"{closing}\n{opening}",
        4: f"{generate_text(5, 24)}\n",
        7: "",
    }
    assert (
        collect_by_doc_id(
            remove_repeated_spans(make_documents_df(spark, texts.items())), "text"
        )
        == expected
    )


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_results(
        queries.repeated_sentences(spark, sample_dir)
    ) == brute_force_sentence_dedup(sample_texts)


def test_handles_edge_case_documents(odd_docs):
    assert collect_results(
        remove_repeated_spans(odd_docs)
    ) == brute_force_sentence_dedup(EDGE_CASE_TEXTS)


def test_handles_empty_table(no_docs):
    assert collect_results(remove_repeated_spans(no_docs)) == {}
