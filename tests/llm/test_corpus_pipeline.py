import corpus_pipeline


def test_stages_take_effect(spark, data_dir, make_docs, odd_texts):
    folder = f"{data_dir}/sf0.001"
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    docs = make_docs([*odd_texts, benchmark])
    last = len(odd_texts)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_after = stage(spark, docs, folder)
        assert docs_after.columns == docs.columns
        docs = spark.createDataFrame(docs_after.collect(), docs.schema)
        kept[name] = {r["doc_id"] for r in docs.collect()}
    without_letters = {k for k, t in enumerate(odd_texts) if not any(c.isalpha() for c in t or "")}
    assert kept["language"] == set(range(last + 1)) - without_letters
    assert 12 not in kept["near_copies"] and 0 in kept["near_copies"]
    assert last in kept["near_copies"] and last not in kept["benchmark"]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count()


def test_whole_run(spark, data_dir):
    assert corpus_pipeline.run(spark, f"{data_dir}/sf0.001").count() > 100


def test_stages_take_an_empty_table(spark, data_dir, make_docs):
    docs = make_docs(["a"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0
