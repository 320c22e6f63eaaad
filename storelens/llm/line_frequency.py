"""Quality rules that remove per-host boilerplate lines and flag low-quality documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import rows
from storelens.llm.text_measures import MEASURES, measure_texts
from storelens.llm.workers import batched_text_udf
from storelens.operators.joins import lookup_join
from storelens.schemas import to_ddl
from storelens.sources.scratch import materialize, materialize_result


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line frequency and document quality.

    A line is removed if it appears in more than ``max_line_share`` of its host's documents, or in
    more than ``max_line_documents``. Lines in at most ``free_line_documents`` are always kept.

    A document is ``depleted`` if it loses more than ``max_lost_share`` of its characters.
    Independently of line removal, it must have at least ``min_words`` words, with at most
    ``max_repeat_percent`` of them in repeated windows.
    """

    free_line_documents: int = 5
    max_line_share: float = 0.005
    max_line_documents: int = 1000
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def _normalise_line(line: Column) -> Column:
    """Lowercase, replace numbers with 0, and collapse whitespace and punctuation to one space."""
    cleaned = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", " ")
    return F.trim(F.regexp_replace(cleaned, "[0-9]+", "0"))


def _frequent_lines(docs: DataFrame, host: Column, rules: QualityRules) -> DataFrame:
    """Collect the ``number`` and ``chars`` of over-threshold ``lines`` per document ``key``."""
    exploded = rows.explode_lines(
        docs, key=rows.document_key(host), host=F.xxhash64(host)
    )
    hashed = exploded.withColumns(
        {"chars": F.length("line"), "line": F.xxhash64(_normalise_line(F.col("line")))}
    )
    lines = materialize(hashed).filter(F.col("line") != F.xxhash64(F.lit("")))

    doc_count = F.count_distinct("key.content")
    host_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    repeated = lookup_join(
        line_counts.filter(F.col("documents") > rules.free_line_documents),
        host_counts,
        ["host"],
    )
    limit = F.least(
        F.col("host_documents") * rules.max_line_share, F.lit(rules.max_line_documents)
    )
    frequent = materialize(
        repeated.filter(F.col("documents") > limit).select("host", "line")
    )
    return (
        lookup_join(lines, frequent, ["host", "line"], "inner")
        .groupBy("key")
        .agg(F.collect_set(F.struct("number", "chars")).alias("lines"))
    )


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove each host's frequent lines from ``text`` and add quality metrics and flags.

    Adds the ``MEASURES`` of the original text, ``base_failed`` (too short or too repetitive),
    ``n_lines_removed``, ``depleted`` and ``kept`` (neither flag is set). Only hashes are shuffled
    to count lines. Documents are counted by content, so exact duplicates don't inflate frequencies.

    All rows are returned, and duplicate rows get identical results. Other columns are preserved
    unless an added column has the same name. Null text stays null and fails like empty text. Null
    hosts are grouped as one host, and ids may be null or non-unique. Lines with no letters or
    digits are always kept, as are lines exactly at the threshold. Texts are never truncated. Empty
    input produces empty output.
    """
    annotations = materialize_result(
        lambda: _frequent_lines(docs, F.col(host_col), rules)
    )
    temp_col = rows.unused_column_name(docs, "_own")
    stats = F.col(temp_col)
    measure_udf = batched_text_udf(
        docs.sparkSession, measure_texts, to_ddl(dict.fromkeys(MEASURES, "long"))
    )
    stats_struct = F.struct(
        rows.document_key(F.col(host_col)).alias("key"),
        F.length(rows.sanitize_text()).alias("chars"),
        measure_udf(rows.sanitize_text()).alias("measures"),
    )

    def build_quality_columns(annotation: Column) -> dict[str, Column]:
        measures = {measure: stats["measures"][measure] for measure in MEASURES}
        n_words = measures["n_words"]
        n_repeats = measures["n_repeat_words"]
        failed = (n_words < rules.min_words) | (
            100 * n_repeats > rules.max_repeat_percent * n_words
        )
        removed_chars = F.aggregate(
            annotation["lines"]["chars"], F.lit(0), lambda acc, x: acc + x
        )
        depleted = F.coalesce(
            removed_chars > stats["chars"] * rules.max_lost_share, F.lit(False)
        )
        return {
            "text": rows.remove_lines(F.col("text"), annotation["lines"]["number"]),
            **measures,
            "base_failed": failed,
            "n_lines_removed": F.coalesce(
                F.array_size(annotation["lines"]), F.lit(0)
            ).cast("long"),
            "depleted": depleted,
            "kept": ~failed & ~depleted,
        }

    # The explode blocks predicate pushdown, so filtering on the flags won't re-evaluate the UDF.
    with_stats = docs.withColumn(temp_col, F.explode(F.array(stats_struct)))
    return rows.join_annotations(
        with_stats, stats["key"], annotations.hint("merge"), build_quality_columns
    ).drop(temp_col)
