import numpy as np
import pytest
from pyspark.sql.functions import expr

from footfall.llm import queries
from footfall.llm.calibration import fit_platt_scaling, sigmoid
from footfall.llm.corpus import read_table
from footfall.llm.quality import fit_quality
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
)


def make_low_quality_text(seed):
    return make_text(150, seed).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_platt_scaling_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < sigmoid(2 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((2, -1), abs=0.1)


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    held_out = queries.quality_scores(spark, large_dir).where("held_out")
    scored = held_out.join(labels, "doc_id").toPandas()
    assert len(scored) > 500
    assert (scored.predicted == scored.quality).groupby(
        scored.quality
    ).mean().min() > 0.93
    assert ((scored.score - scored.quality) ** 2).mean() < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    scores = queries.quality_scores(spark, small_dir)
    labels = read_table(spark, small_dir, "labels").join(
        scores["doc_id", "held_out"], "doc_id"
    )
    flipped_labels = labels.withColumn(
        "quality", expr("IF(held_out, 1 - quality, quality)")
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_multiset(
        queries.quality_scores(spark, str(tmp_path)), "*"
    ) == collect_multiset(scores, "*")


def test_edge_case_rows_are_scored_on_full_text(spark):
    train_rows = [
        (i, make_text(150, i) if i % 2 else make_low_quality_text(i))
        for i in range(120)
    ]
    labels = [(i, i % 2) for i in range(120)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (901, 1),
        (5000, 0),
    ]
    rows = [
        *train_rows,
        *make_edge_case_rows(),
        (999, make_text(400, 1) + make_low_quality_text(2) * 100),
    ]
    docs = documents(spark, rows)
    scored = fit_quality(docs, make_labels_df(spark, labels)).score(docs).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scores[901] == scores[902] == 0 and scores[905] > 0.7 and scores[999] < 0.3


@pytest.mark.parametrize(
    "quality, low, high", [(None, 0.5, 0.5), (1, 0.7, 1), (0, 0, 0.3)]
)
def test_handles_single_class_or_null_labels(spark, quality, low, high):
    docs = documents(spark, [(i, make_text(100, i)) for i in range(40)])
    model = fit_quality(docs, make_labels_df(spark, [(i, quality) for i in range(40)]))
    assert all(low <= row.score <= high for row in model.score(docs).collect())


def test_empty_input_returns_empty_output(spark):
    docs = documents(spark, [])
    assert fit_quality(docs, make_labels_df(spark, [])).score(docs).isEmpty()
