from shoptrail.llm.tables import exclude_documents, get_write_order
from shoptrail.plans import groups
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.test_scale import collect_tasks_by_stage


def test_write_order_is_preserved_when_a_task_writes_multiple_files(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(120, numPartitions=3).write.option("maxRecordsPerFile", 7).parquet(path)
    df = spark.read.parquet(path)
    ordered_df = df.select("id", get_write_order(df).alias("turn")).orderBy("turn")
    assert [row.id for row in ordered_df.collect()] == list(range(120))


def test_write_order_is_none_for_non_file_sources(spark):
    assert get_write_order(spark.range(3)) is None


def test_excluding_a_few_documents_does_not_shuffle_the_rest(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "documents")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = [generate_text(seed, 500) for seed in range(200)]
    make_documents_df(session, enumerate(texts)).write.parquet(path)
    stages = collect_tasks_by_stage(
        session,
        lambda: exclude_documents(
            session.read.parquet(path), session.range(3).toDF("doc_id")
        ),
    )
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for tasks in stages.values()
        for task in tasks
    )
    assert shuffle_bytes < sum(map(len, texts)) / 10


def test_prefilter_false_positives_do_not_exclude_other_documents(spark, monkeypatch):
    monkeypatch.setattr(groups, "SIEVE_WORDS", 1)
    docs = with_conflicting_columns(
        make_documents_df(spark, ((n, str(n)) for n in range(300)))
    )
    remaining_df = exclude_documents(docs, spark.range(40).toDF("doc_id"))
    assert remaining_df.columns == docs.columns and collect_by_doc_id(
        remaining_df, "text"
    ) == {n: str(n) for n in range(40, 300)}
