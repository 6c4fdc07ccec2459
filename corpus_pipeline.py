"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with ``documents``,
``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.llm.bpe import BpeCodec
from matchledger.llm.decontamination import drop_contaminated
from matchledger.llm.near_duplicates import drop_near_duplicates
from matchledger.llm.quality_classifier import (
    CLEAN,
    QualityClassifier,
    labels_to_grades,
)
from matchledger.llm.queries import tokenizer_file
from matchledger.llm.secrets import redact_secrets
from matchledger.sources.scratch import materialize
from matchledger.sources.tables import read_table


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents classified as more likely clean than junk or toxic."""
    ratings = labels_to_grades(read_table(spark, sf_dir, "labels"))
    return QualityClassifier.fit(docs, ratings).select(docs, CLEAN)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, as the surrounding text may leak answers."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its id, language, source, token ids and token count."""
    encoded = BpeCodec.compile(docs, tokenizer_file()).encode(docs)
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "token_ids", n_tokens)


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
