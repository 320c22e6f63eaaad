"""Extract main text with a site style tree (Yi, Liu and Li, "Eliminating Noisy Information", 2003).

Pages from the same host are merged node by node. Nodes with the same presentation and text across
pages are boilerplate, and nodes that vary are content. The tree is a DataFrame with one row per
host and path, built by aggregation, so no task ever holds a whole site. Pages with the same nodes
share a layout; subtrees are pruned once per layout, and the keep mask is joined back to the pages.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.dom import NO_HEADING, Page, stable_hash
from storelens.llm.rows import join_annotations, unused_column_name, sanitize_text
from storelens.llm.urls import extract_host
from storelens.llm.workers import text_struct_udf, map_batches, records
from storelens.operators.joins import lookup_join
from storelens.sources.scratch import materialize

_NODE_KEYS = ["host", "path"]
_FRAGMENT_END = re.compile(r" [|·•–—] ")

_OUTLINE_SCHEMA = """layout long, wording long,
    nodes array<struct<
        path: long, parent: int, core: boolean, heading: int, style: long, chars: long>>,
    fragments array<struct<path: long, fragment: long, chars: long>>"""
_CONTENT_SCHEMA = "layout long, blocks array<struct<node: int, text: string>>"


@dataclass(frozen=True)
class PruningConfig:
    """Pruning settings. A subtree is pruned if its importance (0 to 1) is below ``threshold``.

    Importance is ``attenuation`` times the length-weighted importance of the subtree's contents,
    plus ``1 - attenuation`` times its presentation entropy. A container with a fixed layout
    therefore lowers the score of its contents.

    Unmarked comments and rotating ads vary across pages just as articles do. On a page without
    article markup, the article is therefore taken to be the smallest subtree that contains the top
    heading and ``article_share`` of the remaining information. Everything outside it is pruned too.
    """

    threshold: float = 0.5
    attenuation: float = 0.9
    article_share: float = 0.4


def _layout_hash(page: Page) -> int:
    return stable_hash(
        str([(node.path, node.core, node.heading) for node in page.nodes])
    )


def _parse_outline(html: str) -> dict[str, Any]:
    """Parse a page into the nodes and text fragments used to build its site's style tree.

    Digits are stripped before hashing so that a changed date does not count as new content.
    """
    page = Page(html)
    nodes = [
        {
            "path": node.path,
            "parent": node.parent,
            "core": node.core,
            "heading": node.heading,
            "style": stable_hash(str([*node.children.items()])),
            "chars": 0,
        }
        for node in page.nodes
    ]
    char_counts = Counter()
    for block in page.blocks:
        node = nodes[block.node]
        for text in _FRAGMENT_END.split(block.text) if block.telling else ():
            text_key = text.encode().translate(None, b"0123456789").decode()
            char_counts[node["path"], stable_hash(text_key)] += len(text)
            node["chars"] += len(text)
    fragments = [(*fragment_key, chars) for fragment_key, chars in char_counts.items()]
    text_key = stable_hash(str(fragments))
    return {
        "layout": _layout_hash(page),
        "wording": text_key,
        "nodes": nodes,
        "fragments": fragments,
    }


def _parse_content(html: str) -> dict[str, Any]:
    page = Page(html)
    blocks = [(block.node, block.text) for block in page.blocks if block.telling]
    return {"layout": _layout_hash(page), "blocks": blocks}


def _site_key() -> Column:
    """Return the URL host, or an HTML hash so that a page without a host is its own site."""
    return F.coalesce(
        extract_host(F.col("url")),
        F.concat(F.lit("#"), F.xxhash64(sanitize_text("html"))),
    )


def _distinct_outlines(pages: DataFrame) -> DataFrame:
    """Parse and deduplicate outlines, as duplicate pages would make articles look boilerplate."""
    outline = text_struct_udf(pages.sparkSession, _parse_outline, _OUTLINE_SCHEMA)(
        sanitize_text("html")
    )
    outlines = pages.select(_site_key().alias("host"), outline.alias("page")).select(
        "host", "page.*"
    )
    grouped = outlines.groupBy("host", "layout", "wording")
    return materialize(
        grouped.agg(
            F.min("nodes").alias("nodes"), F.min("fragments").alias("fragments")
        )
    )


def _merge(outlines: DataFrame) -> DataFrame:
    """Aggregate page outlines into a site style tree.

    Entropies use the node's page count as the log base, which normalises them to [0, 1].
    """
    style_stats = (
        outlines.select("host", F.inline("nodes"))
        .groupBy(*_NODE_KEYS, "style")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
        .groupBy(*_NODE_KEYS)
        .agg(
            F.sum("pages").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum(F.col("pages") * F.log("pages")).alias("alike"),
        )
    )
    fragment_stats = (
        outlines.select("host", F.inline("fragments"))
        .groupBy(*_NODE_KEYS, "fragment")
        .agg((F.sum("chars") * F.log(F.count("*"))).alias("spread"))
        .groupBy(*_NODE_KEYS)
        .agg(F.sum("spread").alias("spread"))
    )

    def compute_diversity(repetition_col: str, weight_col: str) -> Column:
        redundancy = F.try_divide(repetition_col, F.col(weight_col) * F.log("pages"))
        return F.round(1 - F.coalesce(redundancy, F.lit(0.0)), 9)

    return style_stats.join(fragment_stats, _NODE_KEYS, "left").select(
        *_NODE_KEYS,
        "pages",
        (F.col("chars") / F.col("pages")).alias("mean_chars"),
        compute_diversity("alike", "pages").alias("presentation"),
        F.when(F.col("chars") > 0, compute_diversity("spread", "chars"))
        .otherwise(0.0)
        .alias("content"),
    )


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Compute ``pages``, ``mean_chars`` and two importance scores per ``host`` and node ``path``.

    ``presentation`` is the entropy of the node's child layouts. ``content`` is one minus the mean
    entropy of its text fragments' distribution across pages.
    """
    return _merge(_distinct_outlines(pages))


def _flag_important_nodes(
    nodes: list[dict[str, Any]], pruning: PruningConfig
) -> list[bool]:
    """Return a keep mask by propagating importance bottom-up and pruning top-down.

    The path to the most informative node is never pruned.
    """

    def compute_importance(node: dict[str, Any], content_score: float) -> float:
        return (
            pruning.attenuation * content_score
            + (1 - pruning.attenuation) * node["presentation"]
        )

    chars = [node["mean_chars"] for node in nodes]
    scores = [node["mean_chars"] * node["content"] for node in nodes]
    max_score = max(scores)
    protected = [
        node["core"] or score == max_score for node, score in zip(nodes, scores)
    ]
    reachable = [True] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        importance = compute_importance(node, scores[index] / (chars[index] or 1))
        reachable[index] = protected[index] or importance >= pruning.threshold
        chars[node["parent"]] += chars[index]
        scores[node["parent"]] += chars[index] * importance
        protected[node["parent"]] |= protected[index]
    for index, node in enumerate(nodes):
        reachable[index] &= reachable[node["parent"]]
    return [
        is_reachable
        and (
            node["core"]
            or compute_importance(node, node["content"]) >= pruning.threshold
        )
        for node, is_reachable in zip(nodes, reachable)
    ]


def _restrict_to_article(
    nodes: list[dict[str, Any]], keep_mask: list[bool], min_share: float
) -> list[bool]:
    """Restrict ``keep_mask`` to the article subtree. Return it unchanged if there is no heading."""
    subtree_scores = [
        keep * node["mean_chars"] * node["content"]
        for node, keep in zip(nodes, keep_mask)
    ]
    for index in range(len(nodes) - 1, 0, -1):
        subtree_scores[nodes[index]["parent"]] += subtree_scores[index]
    candidate_roots = [0] * len(nodes)
    for index, node in enumerate(nodes):
        candidate_roots[index] = (
            index
            if subtree_scores[index] >= min_share * subtree_scores[0]
            else candidate_roots[node["parent"]]
        )

    heading_indices = [
        i
        for i, node in enumerate(nodes)
        if subtree_scores[i] and node["heading"] < NO_HEADING
    ]
    if not heading_indices or any(node["core"] for node in nodes):
        return keep_mask
    # Use the first highest-level heading, deprioritising page-wide ones such as the site name.
    article_root = candidate_roots[
        min(
            heading_indices,
            key=lambda i: (
                nodes[i]["heading"],
                subtree_scores[candidate_roots[i]] == subtree_scores[0],
            ),
        )
    ]
    article_mask = [False] * len(nodes)
    for index, node in enumerate(nodes):
        article_mask[index] = index == article_root or article_mask[node["parent"]]
    return [keep and in_article for keep, in_article in zip(keep_mask, article_mask)]


def _prune_partition(
    batches: Iterator[pa.RecordBatch], pruning: PruningConfig
) -> Iterator[dict[str, Any]]:
    for layout in records(batches):
        importance_mask = _flag_important_nodes(layout["nodes"], pruning)
        keep_mask = _restrict_to_article(
            layout["nodes"], importance_mask, pruning.article_share
        )
        yield {"key": layout["key"], "kept": keep_mask}


def _prune_layouts(outlines: DataFrame, pruning: PruningConfig) -> DataFrame:
    distinct_layouts = outlines.groupBy("host", "layout").agg(
        F.min("nodes").alias("nodes")
    )
    nodes = distinct_layouts.select(
        "host", "layout", F.posexplode("nodes").alias("number", "node")
    )
    scored_nodes = lookup_join(
        nodes.select("host", "layout", "number", "node.*"), _merge(outlines), _NODE_KEYS
    )
    node = F.struct(
        "number", "parent", "core", "heading", "mean_chars", "presentation", "content"
    )
    scored_layouts = scored_nodes.groupBy(F.struct("host", "layout").alias("key")).agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )
    schema = "key struct<host: string, layout: long>, kept array<boolean>"
    return map_batches(
        scored_layouts, partial(_prune_partition, pruning=pruning), schema
    )


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Extract each page's article into ``text``, one block per line, using ``url`` and ``html``.

    HTML entities are decoded and whitespace is collapsed. Elements whose markup identifies them as
    non-article content, such as menus, link lists and comments, have zero importance however much
    they vary. This is the only signal available for a single-page host. A node exactly at the
    threshold is kept.

    All rows are preserved, including duplicates. Existing columns are kept, except that ``text`` is
    overwritten. Null or empty HTML produces empty text, and a page with a null URL is treated as
    its own site. Pages are parsed in full regardless of length or depth. Empty input returns an
    empty DataFrame.
    """
    annotations = materialize(_prune_layouts(_distinct_outlines(pages), pruning))
    page_col = unused_column_name(pages, "_page")
    page = F.col(page_col)
    parsed = pages.withColumn(
        page_col,
        text_struct_udf(pages.sparkSession, _parse_content, _CONTENT_SCHEMA)(
            sanitize_text("html")
        ),
    )

    def build_main_text(annotation: Column) -> dict[str, Column]:
        blocks = F.filter(
            page["blocks"], lambda block: annotation["kept"][block["node"]]
        )
        return {"text": F.array_join(blocks["text"], "\n")}

    join_key = F.struct(_site_key().alias("host"), page["layout"].alias("layout"))
    parsed = parsed.withColumn(page_col, page.withField("key", join_key))
    return join_annotations(parsed, page["key"], annotations, build_main_text).drop(
        page_col
    )
