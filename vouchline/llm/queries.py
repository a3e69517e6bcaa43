"""Jobs that run each corpus operator with production settings on the tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from vouchline.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    token_files,
    toxicity,
)
from vouchline.llm.secret_examples import build_synthetic_findings
from vouchline.llm.secret_patterns import HIGH_CONFIDENCE_KINDS
from vouchline.llm.tokenizing import Vocabulary
from vouchline.sources.folders import Folder
from vouchline.sources.scratch import create_scratch_folder

# A table below this size may be a single Parquet row group, which only one task can read.
_SMALL_TABLE_BYTES = 64 << 20


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it to use all cores if it is a single small file."""
    path = f"{source_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    if len(docs.inputFiles()) == 1 and Folder(spark, path).size() < _SMALL_TABLE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def read_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the evaluation items that training data must not contain."""
    return spark.read.parquet(f"{source_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{source_dir}/labels.parquet")


def predict_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, training on three of four folds and holding out the other."""
    docs = read_documents(spark, source_dir)
    is_held_out = _is_in_fold(2, folds=4)
    predictions = language.identify_languages(
        docs, language.train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def export_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = create_scratch_folder(spark, "tokens").path
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0)
    token_files.write_token_files(read_documents(spark, source_dir), path, vocabulary)
    exported = token_files.read_token_files(spark, path)
    return exported.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def detect_license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    templates = licenses.get_standard_templates(spark)
    return licenses.scan_licenses(read_documents(spark, source_dir), templates)


def pack_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return each piece's position and checksum."""
    return pack_for_training(read_documents(spark, source_dir))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack the given documents, with the same settings and output as :func:`pack_corpus`."""
    packed = packing.pack_documents(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=1)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.placed("doc_id", "start", "length", checksum, "doc_tokens")


def detect_secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of high-confidence ones."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    model = secret_scan.train_secret_model(build_synthetic_findings(spark))
    return secret_scan.scan_secrets(read_documents(spark, source_dir), model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def find_near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_documents(spark, source_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    docs = read_documents(spark, source_dir)
    return decontamination.find_leaks(docs, read_benchmark(spark, source_dir))


def evaluate_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails on those alone, and whether it passes all rules."""
    docs = read_documents(spark, source_dir)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.apply_rules(
        docs, quality.order_rules(docs), report=metric_names
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < quality.MIN_WORDS) | (
        100 * n_repeat_words > quality.MAX_REPEATED_PERCENT * n_words
    )
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def compute_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, training on four of five label folds and holding out the other."""
    docs = read_documents(spark, source_dir)
    is_held_out = _is_in_fold(0, folds=5)
    model = toxicity.train_toxicity(
        docs, read_labels(spark, source_dir).filter(~is_held_out)
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def deduplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text without the runs of lines that occur earlier in the corpus."""
    texts = read_documents(spark, source_dir).select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(texts)


def _is_in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
