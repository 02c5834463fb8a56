import pytest

import corpus_pipeline
from footfall.llm.corpus import read_table
from footfall.llm.tables import materialize
from tests.llm.corpora import collect_multiset, mutate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def fresh_prose(spark, small_dir):
    """Build unseen, in-distribution texts by reversing the word order of high-quality documents."""
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = docs.join(labels, "doc_id").filter(
        "quality = 1 AND lang = 'en' AND NOT text RLIKE '[0-9]'"
    )
    texts = [row.text for row in high_quality_df.orderBy("doc_id").collect()]
    unique_lines = dict.fromkeys(line for text in texts for line in text.split("\n"))
    words = " ".join(unique_lines).split()[::-1]
    return [" ".join(words[start::40][:300]) for start in range(8)]


def test_each_stage_processes_previous_stage_output(spark, small_dir, fresh_prose):
    clean, duplicate, passage, first, second, pii_text, low_quality, null_id_text = (
        fresh_prose
    )
    # The email address is synthetic.
    injected_rows = [
        (-1, clean),
        (-3, duplicate),
        (-3, duplicate),
        (-2, mutate_text(duplicate, 2, 1)),
        (-4, f"{first}\n{passage}"),
        (-5, f"{passage}\n{second}"),
        (-6, f"{pii_text} kim@mail.example"),
        (-7, low_quality.upper().replace(" ", "!! ")),
        (-8, None),
        (-9, ""),
        (None, null_id_text),
    ]
    corpus = read_table(spark, small_dir, "documents")
    injected_df = spark.createDataFrame(
        [(*row, None, None, None) for row in injected_rows], corpus.schema
    )
    docs = corpus.union(injected_df)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, with_conflicting_columns(docs), small_dir))
        assert docs.dtypes == corpus.dtypes
        rows_by_stage[name] = (
            docs.filter("ifnull(doc_id, -1) < 0").orderBy("doc_id").collect()
        )

    assert [row.doc_id for row in rows_by_stage["quality"]] == [
        None,
        -6,
        -5,
        -4,
        -3,
        -3,
        -2,
        -1,
    ]
    assert [row.doc_id for row in rows_by_stage["near_duplicates"]] == [
        None,
        -6,
        -5,
        -4,
        -3,
        -1,
    ]
    expected = [
        null_id_text,
        f"{pii_text} [EMAIL]",
        f"\n{second}",
        f"{first}\n",
        duplicate,
        clean,
    ]
    assert [row.text for row in rows_by_stage["personal_data"]] == expected
    assert docs.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(docs), small_dir
    )
    assert packed_df.filter("start = 0").count() == docs.count()


def test_removes_repeats_of_at_least_51_words_even_under_400_bytes(spark, small_dir):
    long, short = (
        " ".join(f"{x}{i:02d}" for i in range(n)) for x, n in (("a", 51), ("b", 50))
    )
    texts = [f"<{long}>", f"[{long}]", f"<{short}>", f"[{short}]", long]
    rows = [(i, text, None, None, len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, read_table(spark, small_dir, "documents").schema)
    result = corpus_pipeline.cut_repeated_passages(spark, docs, small_dir)
    assert collect_multiset(result, "doc_id", "text") == dict.fromkeys(
        enumerate(["<>", "[]", *texts[2:4]]), 1
    )


def test_empty_corpus_returns_empty_output(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
