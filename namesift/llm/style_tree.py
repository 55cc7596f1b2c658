"""Extract the main text of web pages with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged node by node. A site's template has the same structure and text on
every page, while its content varies. Two entropy-based scores measure this variation:

- ``presentation`` is the entropy of a node's styles, the sequences of its direct child elements;
- ``content`` is the fraction of its text outside links, with each block discounted by the entropy
  of its distribution across pages.

Both use the page count as the log base, so they range from 0 to 1, and their weighted average is
the node's *importance*. Subtrees with low importance are pruned. Adverts and teasers also vary, but
contain little text. Outside the main content region, nodes are therefore also pruned if their
*information* (importance times characters per page) is small relative to the main text's. The
region covers all sections of the main text, and nothing in it or in a node marked up as an article
is removed for being short.

Entropy cannot distinguish long comments from content, and gives no signal for a host with only one
or two pages. So nodes marked up as boilerplate get importance 0, and articles get importance 1.

The tree is a table built by aggregations, so no task has to hold all the pages of a host.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    explode,
    inline,
    log,
    lower,
    regexp_extract,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
)

from namesift.llm.columns import or_empty, row_key
from namesift.llm.html_outline import ARTICLE, FURNITURE, Outline, parse_outline
from namesift.llm.tasks import arrow_function, iter_slices, unpack_texts
from namesift.operators.skew import broadcast_or_salted_join
from namesift.workspace import materialise

IMPORTANCE_THRESHOLD = 0.3
PRESENTATION_WEIGHT = 0.2
MIN_INFORMATION_SHARE = 0.5

# With fewer distinct pages than this, repeated text may be duplicate content, not a template.
MIN_PAGES = 3

SLICE_BYTES = 2 << 20

_HOST = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_NUMBER = re.compile(r"[0-9]+")
_TAG = re.compile(r"[a-z]*")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Page features: for each node, one row for its style (chars = 0) and one per distinct text block.
_FEATURES_TYPE = (
    "array<struct<path: string, role: string, feature: long, chars: long, prose: long>>"
)
_ARROW_FEATURES_TYPE = pa.list_(
    pa.struct(
        {"path": pa.string(), "role": pa.string()}
        | {name: pa.int64() for name in ("feature", "chars", "prose")}
    )
)


def build_site_style_tree(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return one row per ``host`` and node ``path``, for inspecting why text is kept or removed.

    Each row has the number of distinct ``pages`` containing the node, its ``presentation`` and
    ``content`` entropy, the ``importance`` and ``information`` of its own text, and the importance
    of its whole subtree (``branch``).
    """
    return _aggregate_nodes(_extract_features(pages, trust_markup))


def extract_main_text(
    pages: DataFrame, threshold: float = IMPORTANCE_THRESHOLD, trust_markup: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` of nodes with importance >= ``threshold``.

    Character references are decoded, whitespace in a block is collapsed, and blocks are joined with
    newlines in document order. A page whose ``html`` is null or has no useful content gets an empty
    string. Pages without a ``url`` count as one host. If ``trust_markup`` is false, only entropy is
    used.
    """
    features = materialise(_extract_features(pages, trust_markup), "page-features")
    node_score = struct(
        "path",
        when(col("importance") >= threshold, col("information")).alias("information"),
        (col("branch") < threshold).alias("weak_branch"),
    )
    nodes = _aggregate_nodes(features).select(
        "host", "path", node_score.alias("verdict")
    )
    affects_pruning = (col("verdict.information") > 0) | col("verdict.weak_branch")
    node_scores = materialise(nodes.filter(affects_pruning), "style-tree")
    paths = explode(array_distinct("features.path")).alias("path")
    scores_by_page = (
        broadcast_or_salted_join(
            features.select("page", "host", paths),
            node_scores,
            ["host", "path"],
            ["page"],
        )
        .groupBy("page")
        .agg(collect_set("verdict").alias("verdicts"))
    )

    def compress_blocks(htmls: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        outlines = _parse_outlines(htmls, trust_markup)
        blocks = (
            [(b.node.path, b.tag, b.text) for b in outline.blocks]
            for outline in outlines
        )
        serialised = (
            json.dumps(page_blocks, ensure_ascii=False).encode()
            for page_blocks in blocks
        )
        return pa.array(map(compress, serialised), pa.binary())

    def prune_pages(blocks: pa.Array, node_scores: pa.Array) -> pa.Array:
        rows = zip(unpack_texts(blocks), node_scores)
        return pa.array(
            (
                _prune_boilerplate(json.loads(payload), scores.as_py() or [])
                for payload, scores in rows
            ),
            pa.string(),
        )

    # Re-parsing is cheaper than materialising all the text. Only text is shuffled, never markup.
    blocks = arrow_function(compress_blocks, "binary")(_html_bytes()).alias("blocks")
    keyed_pages = pages.select("page_id", "url", _page_key(), blocks)
    text = arrow_function(prune_pages, "string")("blocks", "verdicts")
    return keyed_pages.join(scores_by_page, "page", "left").select(
        "page_id", "url", text.alias("text")
    )


def _html_bytes() -> Column:
    return or_empty("html").cast("binary")


def _parse_outlines(htmls: pa.Array, trust_markup: bool) -> Iterator[Outline]:
    return (
        parse_outline(html.as_py().decode(errors="replace"), trust_markup)
        for html in htmls
    )


def _page_key() -> Column:
    return row_key("page_id", "url", "html").alias("page")


def _extract_features(pages: DataFrame, trust_markup: bool) -> DataFrame:
    def extract_batch_features(htmls: pa.Array) -> pa.Array:
        chunks = (
            _parse_outlines(htmls[rows], trust_markup)
            for rows in iter_slices(htmls, SLICE_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.array(map(_extract_page_features, chunk), _ARROW_FEATURES_TYPE)
                for chunk in chunks
            ]
        )

    return pages.select(
        _page_key(),
        regexp_extract(lower(trim(or_empty("url"))), _HOST, 1).alias("host"),
        arrow_function(extract_batch_features, _FEATURES_TYPE)(_html_bytes()).alias(
            "features"
        ),
    )


def _extract_page_features(page: Outline) -> list[tuple]:
    roles = {node.path: node.role for node in page.nodes}
    styles = {
        node.path: "" if node.role == FURNITURE else " ".join(node.style)
        for node in page.nodes
    }
    char_counts, prose_counts = Counter(), Counter()
    for block in page.blocks:
        if block.node.role != FURNITURE:
            # Normalise numbers, since many template lines differ only in dates and counters.
            feature = block.node.path, _hash_text(_NUMBER.sub("0", block.text))
            char_counts[feature] += len(block.text)
            prose_counts[feature] += block.prose
    return [
        (path, roles[path], _hash_text(style), 0, 0) for path, style in styles.items()
    ] + [
        (path, roles[path], text_hash, count, prose_counts[path, text_hash])
        for (path, text_hash), count in char_counts.items()
    ]


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _aggregate_nodes(features: DataFrame) -> DataFrame:
    # Deduplicate pages so that a repeated article is not mistaken for a template.
    distinct_pages = features.select("host", "features").distinct()
    is_style, n = col("is_style"), col("n")
    feature_counts = (
        distinct_pages.select("host", inline("features"))
        .groupBy(
            "host", "path", "role", "feature", (col("chars") == 0).alias("is_style")
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("chars").alias("chars"),
            F.sum("prose").alias("prose"),
        )
    )
    num_pages = F.sum(when(is_style, n))
    log_pages = when(num_pages >= MIN_PAGES, log(num_pages)).otherwise(math.inf)
    informative_chars = F.sum("prose") - F.sum(col("prose") * log(n)) / log_pages
    nodes = feature_counts.groupBy("host", "path", "role").agg(
        num_pages.alias("pages"),
        F.sum("chars").alias("chars"),
        (1 - F.sum(when(is_style, n * log(n))) / num_pages / log_pages).alias(
            "presentation"
        ),
        try_divide(informative_chars, F.sum("chars")).alias("content"),
    )
    entropy_score = PRESENTATION_WEIGHT * col("presentation") + (
        1 - PRESENTATION_WEIGHT
    ) * col("content")
    role = col("role")
    importance = (
        when(role == FURNITURE, 0.0).when(role == ARTICLE, 1.0).otherwise(entropy_score)
    )
    information = importance * col("chars") / col("pages")
    return _with_subtree_stats(
        nodes.withColumns({"importance": importance, "information": information})
    )


def _with_subtree_stats(nodes: DataFrame) -> DataFrame:
    segments = split("path", "/")
    ancestors = transform(
        segments, lambda _, i: array_join(F.slice(segments, 1, i + 1), "/")
    )
    is_subtree_root = col("path") == col("ancestor")
    node_columns = ("pages", "presentation", "content", "importance", "information")
    weighted_importance = F.sum(col("importance") * col("chars"))
    return (
        nodes.withColumn("ancestor", explode(ancestors))
        .groupBy("host", "ancestor")
        .agg(
            *[
                F.max(when(is_subtree_root, col(name))).alias(name)
                for name in node_columns
            ],
            try_divide(weighted_importance, F.sum("chars")).alias("branch"),
        )
        .withColumnRenamed("ancestor", "path")
    )


def _prune_boilerplate(blocks: list[list[str]], node_scores: list[dict]) -> str:
    """Return page text without unimportant nodes and subtrees or low-information side content."""
    block_paths = {path for path, _, _ in blocks}
    information = {
        node["path"]: node["information"] for node in node_scores if node["information"]
    }
    important_paths = sorted(block_paths & information.keys())
    if not important_paths:
        return ""
    main_path = max(important_paths, key=information.get)
    pruned_paths = {
        node["path"] for node in node_scores if node["weak_branch"]
    } - _path_prefixes(main_path)
    blocks = [
        b
        for b in blocks
        if b[0] in information and not pruned_paths & _path_prefixes(b[0])
    ]
    region = _find_content_region(main_path, blocks)
    min_information = MIN_INFORMATION_SHARE * information[main_path]
    return "\n".join(
        text
        for path, _, text in blocks
        if region in _path_prefixes(path)
        or f":{ARTICLE}/" in f"{path}/"
        or information[path] >= min_information
    )


def _find_content_region(main_path: str, blocks: list[list[str]]) -> str:
    """Find the smallest subtree with the main text, its title, sections and enclosing article."""
    containers = [
        path
        for path in _path_prefixes(main_path)
        if _parse_tag(path.rpartition("/")[2]) in ("article", "main")
    ]
    article_path = max(containers, key=len, default=main_path)
    return min(
        article_path,
        _find_titled_subtree(main_path, blocks),
        *_find_section_parents(main_path, blocks),
        key=len,
    )


def _find_section_parents(main_path: str, blocks: list[list[str]]) -> Iterator[str]:
    """Yield the lowest common ancestor of the main text and each other section.

    A section is a ``section`` element, or a sibling with the same tag and a heading. A sibling with
    the same name needs no heading, except at the top of the tree, where it may be a layout column.
    """
    segments = main_path.split("/")
    for path, is_heading in {(path, tag in _HEADINGS) for path, tag, _ in blocks}:
        for depth, (segment, other) in enumerate(zip(segments, path.split("/"))):
            if segment != other:
                same_name = (
                    depth > 1 and segment.partition("[")[0] == other.partition("[")[0]
                )
                if (
                    same_name
                    or _parse_tag(other) == "section"
                    or is_heading
                    and _parse_tag(other) == _parse_tag(segment)
                ):
                    yield "/".join(segments[:depth])
                break


def _parse_tag(segment: str) -> str:
    return _TAG.match(segment)[0]


def _find_titled_subtree(main_path: str, blocks: list[list[str]]) -> str:
    """Find the smallest subtree with the main text and a title, or else the main text's parent."""
    for heading in ("h1", "h2"):
        common_ancestors = [
            _path_prefixes(main_path) & _path_prefixes(path)
            for path, tag, _ in blocks
            if tag == heading
        ]
        if common_ancestors:
            return max(set().union(*common_ancestors), key=len)
    return main_path.rpartition("/")[0] or main_path


def _path_prefixes(path: str) -> set[str]:
    return set(accumulate(path.split("/"), "{}/{}".format))
