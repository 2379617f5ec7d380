"""Physical plan checks: pruning, pushdown, partial aggregation, no Python on hot paths."""

from __future__ import annotations

from wordtally.plans import corpus, documents, launch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan(spark, tables):
    p = plan(corpus.word_count_lines(spark, tables))
    # Only the three needed columns are read, and nulls are filtered at the scan.
    assert "ReadSchema: struct<file_path:string,byte_offset:bigint,line:string>" in p
    assert "IsNotNull(line)" in p
    # Partial aggregation before the word shuffle, and no Python evaluation.
    assert "partial_count" in p
    assert "Python" not in p and "ArrowEval" not in p


def test_documents_plan(spark, tables):
    p = plan(documents.word_count_documents(spark, tables))
    # Only the text is read.
    assert "ReadSchema: struct<text:string>" in p
    assert "lang" not in p and "n_chars" not in p
    assert "partial_count" in p and "Python" not in p


def test_launch_plan_has_no_shuffle_or_python(spark, tables):
    p = plan(launch.launch_check(spark, tables))
    assert "Exchange" not in p and "Python" not in p


def test_join_small_broadcasts_only_when_measured_small(spark):
    from wordtally.operators.joins import join_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(join_small(big, small, "k"))
        fallback = join_small(big, small, "k", limit_bytes=0)
        assert "BroadcastHashJoin" not in plan(fallback)
        assert fallback.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_flagship_shuffles(spark, tables, workdir):
    # One file or many: the same shuffles, by line key and by word.
    lines = spark.read.parquet(f"{tables}/corpus_lines.parquet")
    lines.repartition(32, "file_path", "byte_offset").write.parquet(f"{workdir}/corpus_lines.parquet")
    for where in (tables, workdir):
        p = plan(corpus.word_count_lines(spark, where))
        assert p.count("Exchange hashpartitioning") == 2 and p.count("Exchange rangepartitioning") == 1
        assert "hashpartitioning(file_path" in p and "REPARTITION" not in p
    assert sorted(tuple(r) for r in corpus.word_count_lines(spark, workdir).collect()) == sorted(
        tuple(r) for r in corpus.word_count_lines(spark, tables).collect()
    )
