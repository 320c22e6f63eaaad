"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages but
the last preserve the input schema and recompute ``n_chars`` when ``text`` changes. See each stage's
operator for how nulls, ties, duplicate rows and empty inputs are handled. Extra columns pass
through unchanged unless their names collide with columns added by the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.decontamination import drop_contaminated
from storelens.llm.line_frequency import apply_quality_rules
from storelens.llm.line_templates import drop_template_lines
from storelens.llm.queries import PIECE_MODEL, read_table
from storelens.llm.rows import WORD_PATTERN
from storelens.llm.sentence_pieces import encode_pieces
from storelens.llm.simhash import drop_near_duplicates
from storelens.sources.scratch import RollingCheckpoint, scratch_scope


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's inputs and nest the rest in a ``row`` struct to avoid name collisions."""
    return docs.select(
        "text", *columns, F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(docs: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, updating ``text`` and, if present, ``n_chars``."""
    row = F.col("row").withField("text", F.col("text"))
    row_schema = docs.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", F.length("text").cast(row_schema["n_chars"].dataType)
        )
    return docs.select(row.alias("row")).select("row.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate; drop short, repetitive, boilerplate-heavy and null texts."""
    return _unpack_rows(
        apply_quality_rules(_pack_rows(docs, "doc_id", "source")).filter("kept")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each repeated line template only in its first document; drop documents this empties."""
    deduped_df = drop_template_lines(_pack_rows(docs, "doc_id"), keep_first=True)
    return _unpack_rows(
        deduped_df.filter(
            (F.col("n_lines_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids``, verified by a round-trip decode."""
    return encode_pieces(docs, PIECE_MODEL).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet in the shared directory.

    When a stage finishes, its intermediate tables and the previous checkpoint are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
