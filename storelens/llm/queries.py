"""Queries that run each corpus operator on a full table, read from ``<data_dir>/<table>.parquet``.

Jobs that write files use ``root`` if given, or scratch space that lasts until the application ends.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import find_leaks
from storelens.llm.line_frequency import apply_quality_rules
from storelens.llm.line_templates import drop_template_lines
from storelens.llm.rows import sanitize_text
from storelens.llm.sentence_pieces import encode_pieces
from storelens.llm.sharding import assign_shards
from storelens.llm.simhash import near_duplicate_groups
from storelens.llm.style_tree import extract_main_text
from storelens.llm.token_files import read_token_files, write_token_files
from storelens.llm.warc import read_archives, write_archives
from storelens.sources.scratch import create_scratch_dir

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return drop_template_lines(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document spans that match a benchmark item. Uncontaminated documents are omitted."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding site boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and flags, accounting for per-source boilerplate."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return apply_quality_rules(docs).drop("text", "source")


def archived_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), root or create_scratch_dir(spark)
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = read_archives(files, payloads=False)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, balancing sizes and co-locating identical texts."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(sanitize_text()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(sanitize_text()).alias("text_crc32"),
        F.unhex(F.sha2(sanitize_text(), 256)).alias("digest"),
    )
    sharded = assign_shards(
        doc_sizes, num_shards, size="size", group="digest", order="doc_id"
    )
    # Shard boundaries shift when a shard is added, so grown_shard is left null.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_file: str = PIECE_MODEL
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return encode_pieces(docs, model_file).drop("text")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    tokenizer_file: str = WORD_TOKENIZER,
) -> DataFrame:
    """Write all documents to seekable token files, read them back, and summarise each document."""
    docs = read_table(spark, data_dir, "documents")
    folder = root or create_scratch_dir(spark)
    records = read_token_files(
        write_token_files(docs, folder, tokenizer_file, END_ID), packed=True
    )
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
