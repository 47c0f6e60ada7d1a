import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, scratch_dir):
    """Made-up documents: clean ones, a near copy, a benchmark passage and junk."""
    text = lambda k, n=120: "\n".join(" ".join(f"w{k}x{i}y{j}" for j in range(12)) for i in range(n // 12))
    item = " ".join(f"q{k}" for k in range(30))
    rows = [(k, text(k)) for k in range(30)]
    rows += [(40, f"{text(40)}\n{item}"), (41, "too short"), (42, "again and again and again and " * 30), (43, text(3)), (44, None), (45, f"{text(45)}\n{text(5)}")]
    docs = spark.createDataFrame([(d, t, "en", "s", len(t or "")) for d, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch_dir)
        assert left.columns == docs.columns
    kept = {r["doc_id"]: r["text"] for r in left.collect()}
    assert set(range(30)) | {45} <= set(kept) <= set(range(30)) | {43, 45}
    assert kept[45] == text(45) and all(kept[k] == text(k) for k in range(30))
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(kept)


def test_odd_tables(spark, scratch_dir):
    """Repeated rows leave one document, a copy loses its lines, other columns stay, and an empty table gives an empty result."""
    text = lambda k: "\n".join(" ".join(f"w{k}x{i}y{j}" for j in range(12)) for i in range(10))
    rows = [(1, text(1)), (1, text(1)), (2, text(2)), (3, text(1)), (None, text(9)), (4, "")]
    docs = spark.createDataFrame([(d, t, 7, "x", len(t), "y") for d, t in rows], "doc_id long, text string, item_id int, _w string, n_chars long, quality string")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    left, none = docs, docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left, none = stage(spark, left, scratch_dir), stage(spark, none, scratch_dir)
        assert left.columns == none.columns == docs.columns
    kept = [(r["doc_id"], r["text"]) for r in left.collect()]
    assert sorted(kept, key=str) == sorted([(1, text(1)), (2, text(2)), (3, ""), (None, text(9))], key=str)
    assert none.count() == 0 and corpus_pipeline.STAGES[-1][1](spark, none, scratch_dir).count() == 0
