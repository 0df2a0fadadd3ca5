"""The corpus pipeline from raw documents to packed pieces."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count))


def tables(spark, folder, rows, items):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_clean_documents_are_packed_and_others_go(spark, tmp_dir):
    item, notice = prose(1, 40), "This made-up notice stands on every site"
    # Made-up documents: ten clean ones with a shared line, a copy, a benchmark leak, one that is too short, and one without text.
    texts = [prose(10 + i, 120) + f"\n{notice}" for i in range(12)]
    texts += [texts[0], prose(50, 60) + " " + item + " " + prose(51, 60), "too short", None]
    rows = [(i, text, "en", f"site{i}", None) for i, text in enumerate(texts)] + [(3, prose(60, 120), None, None, None)]
    pieces = corpus_pipeline.run(spark, tables(spark, tmp_dir, rows, [(0, item), (1, None)])).collect()
    assert {piece.doc_id for piece in pieces} == set(range(12))
    # The unique text that shares id 3 with another one stays too.
    assert sum(piece.start == 0 for piece in pieces) == 13
    assert all(piece.offset + piece.length <= 1024 for piece in pieces)


def test_empty_tables(spark, tmp_dir):
    assert corpus_pipeline.run(spark, tables(spark, tmp_dir, [], [])).count() == 0
