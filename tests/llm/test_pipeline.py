"""Every stage of the corpus pipeline on rows without ids, with repeated ids, and on odd texts. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, doc string, part long"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """A folder with labels for the first documents."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 7, "x", 1) for i, t in rows], COLUMNS)


def kept(frame):
    return sorted(((r["doc_id"], r["text"]) for r in frame.collect()), key=str)


def test_quality_judges_each_row_by_its_text(spark, tables_dir):
    good = [(1, text(1)), (None, text(2)), (3, text(3))]
    bad = [(3, "too short"), (None, "same " * 90), (4, ""), (5, None), (None, None)]
    found = corpus_pipeline.drop_low_quality(spark, table(spark, good + bad), tables_dir)
    assert found.columns == table(spark, []).columns
    assert kept(found) == sorted(good, key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark, tables_dir):
    near = text(4, 200)
    group = [(None, near), (1, near + " end"), (1, near), (1, near), (2, near + " other end")]
    alone = [(1, text(5)), (None, text(6)), (None, None), (9, "")]
    found = kept(corpus_pipeline.drop_near_copies(spark, table(spark, group + alone), tables_dir))
    assert len(found) == 1 + len(alone) and set(alone) < set(found)
    equal = kept(corpus_pipeline.drop_near_copies(spark, table(spark, [(3, text(7))] * 3), tables_dir))
    assert equal == [(3, text(7))]


def test_rows_without_id_are_mixed_apart(spark, tables_dir):
    rows = [(None, text(i, 30)) for i in range(400)]
    both = table(spark, rows).union(table(spark, [(i, text(1000 + i, 30)) for i in range(1200)]).withColumn("source", F.lit("other")))
    counts = {}
    for _, t in kept(corpus_pipeline.mix(spark, both, tables_dir)):
        counts[t] = counts.get(t, 0) + 1
    assert len({counts.get(t, 0) for _, t in rows}) > 2


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, tables_dir, tokenizer_dir, stage):
    odd = [(None, None), (None, ""), (1, text(8)), (1, text(8)), (2, "\n\n"), (2, text(9, 3000))]
    for rows in (odd, []):
        found = stage(spark, table(spark, rows), tables_dir)
        assert found.count() >= 0 and (rows or found.count() == 0)


def test_run_ends_in_sequences(spark, tables_dir, tokenizer_dir):
    table(spark, [(i, text(i)) for i in range(30)] + [(40, text(3))]).write.parquet(f"{tables_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, tables_dir).collect()
    # Mixing draws each document 0, 1 or more times, with mean 1; one of the equal texts is gone.
    assert 8 <= len({r["doc_id"] for r in pieces}) <= 30 and not {3, 40} <= {r["doc_id"] for r in pieces}
    assert sum(len(r["ids"]) for r in pieces) > 0
