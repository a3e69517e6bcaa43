"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source table directory. Every
stage except the last preserves the input columns, regardless of their names, and modifies only
``text`` and ``n_chars``.

Texts are never truncated, and empty input produces empty output. Null and empty texts are never
classified as toxic and are treated as duplicates of each other, so one of them is retained. For
duplicates, ties and repeated rows, a single row with the lowest ``doc_id`` is retained. Rows with
a null ID are dropped during near-duplicate removal.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vouchline.llm.decontamination import drop_contaminated
from vouchline.llm.line_dedup import remove_repeated_chunks
from vouchline.llm.queries import (
    pack_for_training,
    read_benchmark,
    read_documents,
    read_labels,
)
from vouchline.llm.simhash import drop_near_duplicates
from vouchline.llm.toxicity import drop_toxic, train_toxicity
from vouchline.sources.scratch import materialize, materialized


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity(docs, read_labels(spark, sf_dir)))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each repeated run of lines and recompute ``n_chars``.

    No documents are dropped, even if their text becomes empty. ``n_chars`` is null for null text.
    """
    deduplicated = remove_repeated_chunks(docs)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 4."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment with its position in a 2,048-token sequence."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents and return the packed segments.

    Each stage's output is materialized as Parquet in the shared scratch directory and released
    once the next stage has read it and materialized its own output.
    """
    docs = read_documents(spark, sf_dir)
    with ExitStack() as stack:
        for _, stage in STAGES[:-1]:
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(spark, stage(spark, docs, sf_dir))
                )
        _, last_stage = STAGES[-1]
        return materialize(last_stage(spark, docs, sf_dir))
