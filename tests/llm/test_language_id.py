import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.llm import language_id, queries
from shoptrail.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)

LANGUAGES = list(SYLLABLES)
IDS_WITHOUT_LETTERS = {-1, 0, 1, 5, 6}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 30, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
        for seed in range(300)
    ]
    rows += [(300, "ж", "aa"), (301, "я", None), (302, None, "dd"), (303, "123", "dd")]
    return train_language_model(
        make_documents_df(spark, rows), TrainingConfig(max_examples=150)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    held_out_ids = {
        doc["doc_id"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    predictions = collect_by_doc_id(
        queries.predicted_languages(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    assert {
        doc_id for doc_id, (is_held_out, _, _) in predictions.items() if is_held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                predictions[doc["doc_id"]][1] == doc["lang"]
                for doc in docs
                if doc["doc_id"] in held_out_ids
            ]
        )
        >= 0.97
    )

    relabelled = [
        doc | {"lang": "xx"} if doc["doc_id"] in held_out_ids else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert (
        collect_by_doc_id(
            queries.predicted_languages(spark, str(tmp_path)),
            "held_out",
            "lang_pred",
            "score",
        )
        == predictions
    )


def test_model_is_sparse_and_idf_includes_unsampled_documents(model):
    assert model.languages == ("aa", "bb", "cc")
    assert len(model.weights) < 0.8 * np.count_nonzero(model.idf < model.idf.max())
    doc_frequencies = np.round(302 / np.exp(model.idf - 1) - 1)
    assert doc_frequencies[language_id._ngram_counts("ж")[0]].min() == 1
    assert doc_frequencies[language_id._ngram_counts("я")[0]].min() == 0


def test_calibrated_scores_match_accuracy(spark):
    # Every fourth label is deliberately wrong, so the best achievable accuracy is 75%.
    label_offsets = [1, 0, 0, 0, 2, 0, 0, 0]
    rows = [
        (
            n,
            generate_text(n, 30, LANGUAGES[n % 3]),
            LANGUAGES[(n + label_offsets[n % 8]) % 3],
        )
        for n in range(900)
    ]
    regularised_model = train_language_model(
        make_documents_df(spark, rows), TrainingConfig(l2=100.0)
    )
    texts = [
        generate_text(-seed, 30, lang)
        for seed in range(1000, 1020)
        for lang in LANGUAGES
    ]
    assert (
        np.mean(
            [
                replace(regularised_model, temperature=1.0).predict(text)[1]
                for text in texts
            ]
        )
        < 0.65
    )
    assert np.mean(
        [regularised_model.predict(text)[1] for text in texts]
    ) == pytest.approx(0.75, abs=0.07)


def test_learns_hundreds_of_labels(spark):
    # Each rare language is synthetic and uses three ideographs unique to it.
    rare_rows = [
        (
            n,
            "".join(chr(0x4E00 + 3 * n + offset) for offset in range(3)) * 9,
            f"x{n:03}",
        )
        for n in range(210)
    ]
    common_rows = [
        (n, generate_text(n, 30, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(210, 300)
    ]
    multi_example_rows = common_rows + [
        (n + 1000 * i, text[i:], lang)
        for n, text, lang in rare_rows[:205]
        for i in range(5)
    ]
    rows = multi_example_rows + rare_rows[205:]
    trained_model = train_language_model(make_documents_df(spark, rows))
    assert set(trained_model.languages) == {lang for *_, lang in rows}
    assert all(trained_model.predict(text)[0] == lang for _, text, lang in rows)
    # One example is enough to learn a language, but not to predict it with high confidence.
    assert all(
        trained_model.predict(text)[1] > language_id.MIN_SCORE
        for _, text, _ in multi_example_rows
    )


def test_rejects_more_labels_than_max_examples(spark):
    docs_df = make_documents_df(
        spark,
        [(n, generate_text(n, 10, lang), lang) for n, lang in enumerate(LANGUAGES)],
    )
    with pytest.raises(ValueError, match="more lang labels than max_examples=2"):
        train_language_model(docs_df, TrainingConfig(max_examples=2))


def test_prediction_uses_full_text(model):
    assert model.predict(f"{'ka ' * 5000} {generate_text(1, 5000, 'bb')}")[0] == "bb"


def test_unknown_scripts_are_rejected(spark, model):
    docs_df = make_documents_df(
        spark,
        enumerate([generate_text(1, 5, "cc"), "это совсем другой язык", "1 + 1", None]),
    )
    assert set(collect_by_doc_id(drop_unidentified(docs_df, model), "text")) == {0}


def test_handles_edge_case_rows(odd_docs, model):
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == IDS_WITHOUT_LETTERS


def test_model_trained_on_empty_table_predicts_undetermined(no_docs, odd_docs):
    empty_model = train_language_model(no_docs)
    assert identify_languages(no_docs, empty_model).count() == 0
    assert {row[1:] for row in identify_languages(odd_docs, empty_model).collect()} == {
        ("und", 0.0)
    }
    assert drop_unidentified(odd_docs, empty_model).count() == len(
        EDGE_CASE_ROWS
    ) - len(IDS_WITHOUT_LETTERS)
