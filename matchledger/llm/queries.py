"""Queries that run the text operators on a data directory, replacing large outputs with digests.

The directory holds ``documents``, ``benchmark``, ``labels``, ``pages`` and ``conversations``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.llm import chat
from matchledger.llm.bpe import BpeCodec
from matchledger.llm.decontamination import find_contamination
from matchledger.llm.main_text import extract_main_text
from matchledger.llm.near_duplicates import groups_with_link_counts
from matchledger.llm.quality_classifier import (
    CLEAN,
    QualityClassifier,
    labels_to_grades,
)
from matchledger.llm.quality_rules import evaluate_quality
from matchledger.llm.repeated_passages import remove_repeated_passages
from matchledger.llm.secrets import BASE_RULES, find_secrets
from matchledger.llm.spans import total_length
from matchledger.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from matchledger.sources.tables import read_table, read_tables

URL_RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the word-level BPE vocabulary path in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count and matched items."""
    docs, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the rules or trees trained on them."""
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(urls, URL_RULES).drop("url")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return sizes and digests of the parsed turns and loss-span text."""
    formatted = chat.format_reply_trees(chat.as_reply_chains(turns)).withColumns(
        {
            "turns": chat.read_turns(F.col("formatted")),
            "loss": F.array_join(
                chat.texts_under(F.col("formatted"), F.col("loss_spans")), ""
            ),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return formatted.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest of base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        _digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels and predict each document's grade and probability of being clean."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    classifier = QualityClassifier.fit(docs, labels_to_grades(labels))
    return classifier.grade(docs.select("doc_id", "text"), CLEAN).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its perplexity and whether it is kept."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    codec = BpeCodec.compile(docs, tokenizer_file(tokenizer_dir))
    return codec.round_trip(docs).select(
        "doc_id",
        F.floor(F.length("packed_ids") / 4).alias("n_tokens"),
        _digest(F.col("packed_ids")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle and link counts, and the lowest id in its group."""
    return groups_with_link_counts(read_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_blocks", "n_repeated")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes each document repeats from earlier ones, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("spans")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        _digest(F.col("kept")).alias("kept_sha256"),
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("bigint")


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)
