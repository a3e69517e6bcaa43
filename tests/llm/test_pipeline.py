"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, lines, prose
from tests.support.rows import create_df, collect_rows, collect_values
from vouchline.sources.scratch import materialize

BENCHMARK_ITEM = prose("item", 30)
SHARED_PASSAGE = "\n".join(lines("shared", 20))
CLEAN_ROWS = [(doc_id, prose(doc_id, 60)) for doc_id in range(100)]
# The insults are synthetic test data.
TOXIC_ROWS = [
    (doc_id, f"dimwit {prose(doc_id, 60)} buffoon") for doc_id in range(100, 120)
]
SHARED_PASSAGE_ROWS = [
    (doc_id, f"{prose(doc_id, 200)}\n{SHARED_PASSAGE}") for doc_id in (200, 201)
]
NEAR_DUPLICATE_ROWS = [(300, prose("copy", 500)), (301, prose("copy", 500).upper())]
CONTAMINATED_ROWS = [(400, f"{prose(400, 40)} {BENCHMARK_ITEM} {prose(401, 40)}")]


def write_corpus(spark, corpus_dir, rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.withColumn("lang", lit(None).cast("string")).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id >= 100)) for doc_id, _ in rows if doc_id in range(20, 115)
    ]
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    benchmark = create_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + SHARED_PASSAGE_ROWS
        + NEAR_DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS
        + [(None, "no id")]
    )
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, corpus_dir))
        removed_ids[name] = set(collect_values(input_docs, "doc_id")) - set(
            collect_values(docs, "doc_id")
        )
        assert name == "packing" or docs.dtypes == input_docs.dtypes
        if name == "line_dedup":
            first, second = collect_rows(
                docs.filter("doc_id IN (200, 201)"), "doc_id", "text", "n_chars"
            )
            assert (
                SHARED_PASSAGE in first[1]
                and SHARED_PASSAGE not in second[1]
                and second[2] == len(second[1])
            )
    assert removed_ids == {
        "toxicity": set(dict(TOXIC_ROWS)),
        "line_dedup": set(),
        "simhash_near_dedup": {301, 9002, 9003, 9007, None},
        "decontamination": {400},
        "packing": set(),
    }


@pytest.mark.parametrize("corpus", ["sample", "empty"])
def test_run_packs_documents_without_truncation(spark, tmp_path, small_dir, corpus):
    corpus_dir = small_dir if corpus == "sample" else write_corpus(spark, tmp_path, [])
    segments = corpus_pipeline.run(spark, corpus_dir)
    token_counts = collect_rows(segments.groupBy("doc_id", "doc_tokens").sum("length"))
    assert all(
        doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in token_counts
    )
    assert len(token_counts) in (range(140, 195) if corpus == "sample" else [0])
