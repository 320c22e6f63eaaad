"""Line deduplication with a log-template parse tree, based on He et al., "Drain" (2017).

The tree has a fixed depth. Lines are routed to a leaf by token count, then by leading tokens, and
tokens that vary within a leaf are replaced with ``<*>``. Drain does this line by line, so its
templates depend on input order and each leaf needs a single process. This implementation infers
templates from token counts, which are order-independent and scale to leaves of any size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.rows import (
    WORD_PATTERN,
    join_annotations,
    document_key,
    let,
    explode_lines,
    remove_lines,
)
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import materialize, materialize_result

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for parsing lines and detecting recurring templates.

    ``similarity`` is the fraction of a line's tokens that its template must keep. A template is
    recurring if it appears in at least ``min_documents`` texts, counting exact duplicates once.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 1
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(f"not a usable tree: {self}")


def _tokens(line_col: str) -> Column:
    return F.regexp_extract_all(line_col, F.lit(WORD_PATTERN), 0)


def _mask_tokens(tokens: Column) -> Column:
    """Replace tokens that contain a digit (counts, dates, ids) with the wildcard."""
    return F.transform(
        tokens, lambda token: F.when(token.rlike("[0-9]"), WILDCARD).otherwise(token)
    )


def _distinct_document_count() -> Column:
    return F.count_distinct("key.content").alias("documents")


def _candidate_lines(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return masked lines (``form``) from leaves with enough documents for a template to recur."""
    prefix = _mask_tokens(F.slice("tokens", 1, config.leading_tokens))
    lines = (
        explode_lines(docs, key=document_key())
        .withColumn("tokens", _tokens("line"))
        .select(
            "key", "number", "line", F.xxhash64(F.size("tokens"), prefix).alias("leaf")
        )
    )
    counts = lines.groupBy("leaf").agg(_distinct_document_count())
    frequent = materialize(
        counts.filter(F.col("documents") >= config.min_documents).select("leaf")
    )
    masked_line = F.array_join(_mask_tokens(_tokens("line")), " ").alias("form")
    candidates = materialize(
        lookup_join(lines, frequent, ["leaf"], "inner").select(
            "key", "number", "leaf", masked_line
        )
    )
    return candidates.filter(F.trim(F.replace("form", F.lit(WILDCARD))) != "")


def _infer_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """Infer a ``template`` per ``form_id``, masking all but the highest-support tokens."""
    form_counts = lines.groupBy("leaf", "form").agg(_distinct_document_count())
    exploded_tokens = F.posexplode(F.split("form", " ")).alias("place", "token")
    tokens = (
        form_counts.withColumn("form_id", F.xxhash64("form"))
        .select("form_id", "leaf", "documents", exploded_tokens)
        .withColumn("cell", F.xxhash64("leaf", "place", "token"))
    )
    support = tokens.groupBy("cell").agg(F.sum("documents").alias("support"))

    min_kept_tokens = F.ceil(F.round(F.size("tokens") * similarity, 6)).cast("int")
    cutoff = F.element_at(F.sort_array("tokens.support", asc=False), min_kept_tokens)

    def build_template(min_support: Column) -> Column:
        literals = F.transform(
            "tokens", lambda x: F.when(x["support"] >= min_support, x["token"])
        )
        return F.array_join(literals, " ", null_replacement=WILDCARD)

    return (
        lookup_join(tokens, support, ["cell"], "inner")
        .groupBy("form_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "token", "support"))).alias(
                "tokens"
            )
        )
        .select("form_id", let(cutoff, build_template).alias("template"))
    )


def _mine_templates(
    docs: DataFrame, config: TemplateConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return occurrences, recurring templates and template texts, joinable on ``template_id``."""
    lines = _candidate_lines(docs, config)
    templates = _infer_templates(lines, config.similarity)
    templates = materialize(templates.withColumn("template_id", F.xxhash64("template")))
    hashed_lines = lines.select("key", "number", F.xxhash64("form").alias("form_id"))
    occurrences = lookup_join(
        hashed_lines, templates.drop("template"), ["form_id"], "inner"
    )
    counts = occurrences.groupBy("template_id").agg(
        _distinct_document_count(), F.min("key").alias("first")
    )
    return (
        occurrences,
        counts.filter(F.col("documents") >= config.min_documents),
        templates,
    )


def recurring_templates(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return each recurring ``template`` with its ``documents`` count and ``first_doc_id``."""
    _, recurring, templates = _mine_templates(docs, config)
    template_texts = templates.select("template_id", "template").distinct()
    joined = recurring.join(template_texts, "template_id")
    return joined.select(
        "template", "documents", F.col("first.id").alias("first_doc_id")
    )


def _lines_to_drop(
    docs: DataFrame, config: TemplateConfig, keep_first: bool
) -> DataFrame:
    occurrences, recurring, _ = _mine_templates(docs, config)
    to_drop = lookup_join(occurrences, recurring, ["template_id"], "inner")
    if keep_first:
        to_drop = to_drop.filter(F.col("key.content") != F.col("first.content"))
    return to_drop.groupBy("key").agg(F.collect_set("number").alias("numbers"))


def drop_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig(), keep_first: bool = False
) -> DataFrame:
    """Remove lines that match a recurring template from ``text`` and add ``n_lines_dropped``.

    With ``keep_first``, a template's lines are kept in the document with the smallest ``doc_id``
    (nulls first, ties broken by text hash) and in its exact duplicates.

    All rows are returned, and duplicate rows get identical results. Other columns are preserved,
    except that an existing ``n_lines_dropped`` is overwritten. Null and empty texts are unchanged,
    as are blank lines and lines whose tokens all contain digits. Texts are never truncated. Empty
    input produces empty output.
    """
    annotations = materialize_result(lambda: _lines_to_drop(docs, config, keep_first))
    # Annotations grow linearly with the corpus, so use a sort-merge join rather than a broadcast.
    return join_annotations(
        docs,
        document_key(),
        annotations.hint("merge"),
        lambda annotation: {
            "text": remove_lines(F.col("text"), annotation["numbers"]),
            "n_lines_dropped": F.coalesce(
                F.array_size(annotation["numbers"]), F.lit(0)
            ).cast("long"),
        },
    )
