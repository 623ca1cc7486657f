"""Every corpus operator applied to the whole tables of a folder.

Each function takes ``(spark, tables_dir)`` and returns one row per document,
page, conversation or piece, with checksums instead of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.chat_windows import chat_windows, read_back
from shoplake.llm.decontamination import contamination
from shoplake.llm.frequent_lines import drop_frequent_lines
from shoplake.llm.host_reputation import UrlRule, filter_urls, with_address
from shoplake.llm.near_duplicates import near_duplicates
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality_classifier import score_quality
from shoplake.llm.quality_rules import judge
from shoplake.llm.repeated_passages import remove_repeats
from shoplake.llm.sharding import assign_shards
from shoplake.llm.tables import read
from shoplake.llm.toxicity import learn_severity, score_severity

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a good document, by co-trained views of text and metadata."""
    return score_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that passages of earlier documents cover, and a checksum of the words kept."""
    cut = remove_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    words = r"trim(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' '))"
    return cut.selectExpr("doc_id", "_n_words AS n_words", "_n_removed AS n_removed", f"sha2({words}, 256) AS kept_sha256")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words inside benchmark phrases, and a checksum of the items that occur."""
    found = contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.selectExpr(
        "doc_id", "n_words", "n_hit", "bigint(size(items)) AS n_items", "sha2(array_join(items, ','), 256) AS items_sha256", "contaminated"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, decided by its key alone."""
    placed = assign_shards(read(spark, tables_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Pages whose document is labelled: the number in a page's path is that of its document."""
    document = F.expr("try_cast(regexp_extract(path, '/([0-9]+)', 1) AS bigint)").alias("doc_id")
    return with_address(pages).select("page_id", document).join(labels, "doc_id").selectExpr("page_id", "quality AS good")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page, by URL rule or host reputation."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, labelled_pages(pages, read(spark, tables_dir, "labels")), URL_RULES)


def conversation_checksums(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and describe what can be read back from them."""
    return read_back(chat_windows(conversations)).selectExpr(
        "conversation AS conv_id",
        "bigint(n_turns) AS n_turns",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(formatted_chars) AS formatted_chars",
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = read(spark, tables_dir, "documents")
    return score_severity(documents, learn_severity(documents, read(spark, tables_dir, "labels")))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned quality rules."""
    return judge(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    packed = pack_documents(read(spark, tables_dir, "documents"), tokenizer_path())
    return packed.selectExpr("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group")


def documents_without_frequent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that ten or more documents share, dropped from every document, and a checksum of what is left."""
    cleaned = drop_frequent_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
