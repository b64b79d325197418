"""Main-text extraction from web pages using per-site style trees.

The block trees of all pages on a host are merged into one tree, where each node represents a
position in the site's layout. A node's importance measures how much it varies across pages, both in
*presentation* (its sequence of children) and in *content* (its text). Both are measured by entropy
and aggregated bottom-up, and subtrees with no important node are pruned from every page (Yi, Liu
and Li, "Eliminating Noisy Information in Web Pages for Data Mining", 2003).

Ads and reader comments vary as much as articles do, and a single page has nothing to be compared
with, so blocks are also dropped when the page's own markup identifies them as boilerplate.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Container, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_set,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    floor,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tidewatch.llm.arrays import each_value
from tidewatch.llm.columns import utf8_bytes
from tidewatch.llm.groups import get_arrow_schema, apply_per_group
from tidewatch.llm.html_blocks import parse_page
from tidewatch.storage import materialize, empty_dataframe

# Tags, and words in a class, id or role attribute, that mark a block as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe".split()
)
_ARTICLE_TAGS = ("article", "main")
_ARTICLE = "article"
_FURNITURE = "furniture"
_HEADER = "header"
_PLAIN_TEXT = "plain text"
# Siblings with these tags share a node, since their count depends on the text, not the layout.
_BODY_TEXT_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile("[a-z]+")
# Fraction of a node's importance that comes from its children when it has a single presentation.
_ATTENUATION = 0.9
_LINK_DENSITY_THRESHOLD = 0.8
_ELEMENT_CACHE_SIZE = 4096
_PAGE_BATCH_SIZE = 256
_NODE_BATCH_SIZE = 50_000
_OUTLINE_SCHEMA = (
    "site long, html_hash long, wording long, longest long, longest_at long, "
    "uses array<struct<node: long, parent: long, depth: int, is_text: boolean, feature: long>>"
)
_SCORED_NODE_SCHEMA = (
    "site long, node long, parent long, depth int, stories long, "
    "importance double, is_template boolean"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as part of a site's template.

    The subtree must appear on at least ``min_pages`` distinct pages, regardless of the site's size,
    and none of its nodes may exceed ``max_importance``.
    For reference, a block that rotates through 100 texts on 1,000 pages has importance 2/3.
    """

    min_pages: int = 3
    max_importance: float = 0.7


def extract_main_text(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    max_broadcast_nodes: int = 500_000,
) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each page (``url``, ``html``).

    Character references are decoded, whitespace is collapsed, and the remaining blocks are joined
    in page order. Template nodes are broadcast if there are at most ``max_broadcast_nodes``.
    Otherwise a shuffle join gives each page only the template nodes it contains.

    Null or empty HTML yields an empty string, and malformed markup is parsed on a best-effort
    basis. A page whose URL is null or has no host is cleaned using only its own markup. Pages on
    the same host are deduplicated by their text outside marked boilerplate, and near-duplicates of
    an article count once per shared text, so neither causes an article to be classified as
    template. Every row of ``pages`` is returned, and empty input yields no rows.
    """
    outlines = _outline_pages(pages)
    template_nodes = (
        _build_style_trees(outlines, thresholds)
        .filter("is_template")
        .select("site", "node")
    )
    keyed_pages = pages.select(*_page_key(), struct("*").alias("page"))
    nodes_by_site = defaultdict(set)
    if template_nodes.count() <= max_broadcast_nodes:
        for site, node in zip(*map(each_value, template_nodes.toArrow().columns)):
            nodes_by_site[site].add(node)
        keyed_pages = keyed_pages.withColumn("noise", lit(None).cast("array<long>"))
    else:
        occurrences = outlines.select("site", "html_hash", inline("uses")).filter(
            ~col("is_text")
        )
        by_page = occurrences.join(
            template_nodes.hint("merge"), ["site", "node"]
        ).groupBy("site", "html_hash")
        nodes_by_page = by_page.agg(collect_set("node").alias("noise"))
        # Heavily duplicated pages skew this join. Spark can only split the skewed partitions if no
        # aggregate feeds the join directly.
        keyed_pages = keyed_pages.join(
            materialize(nodes_by_page).hint("merge"), ["site", "html_hash"], "left"
        )
    broadcast_nodes = pages.sparkSession.sparkContext.broadcast(nodes_by_site)

    def extract_text_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        describe = lru_cache(_ELEMENT_CACHE_SIZE)(_describe_element)

        def extract_page_text(
            html: bytes, site: int | None, joined_nodes: list[int] | None
        ) -> bytes:
            nodes = (
                set(joined_nodes)
                if joined_nodes
                else broadcast_nodes.value.get(site, ())
            )
            return _Page(html, describe).text_without(nodes).encode()

        for columns in batches:
            texts = map(extract_page_text, *map(each_value, columns))
            yield pa.array(texts, pa.string(), size=len(columns[0]))

    text = arrow_udf(extract_text_batches, "string")(
        utf8_bytes("page.html"), "site", "noise"
    )
    return keyed_pages.select(col("page").withField("text", text).alias("page")).select(
        "page.*"
    )


def build_site_style_trees(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    max_task_nodes: int = _NODE_BATCH_SIZE,
) -> DataFrame:
    """Return one row per ``site`` and ``node`` with its ``importance`` (0 to 1) and ``is_template``
    flag. Nodes on fewer than ``min_pages`` pages are not scored and are omitted.

    Trees are scored in partitions of about ``max_task_nodes``, which does not affect the result.
    """
    return _build_style_trees(_outline_pages(pages), thresholds, max_task_nodes)


def _outline_pages(pages: DataFrame) -> DataFrame:
    """Compute and materialize the outline of each page whose URL has a host."""
    keyed_pages = pages.select(*_page_key(), utf8_bytes("html").alias("html"))
    build_outlines = partial(
        _iter_outline_batches,
        layout=get_arrow_schema(pages.sparkSession, _OUTLINE_SCHEMA),
    )
    return materialize(
        keyed_pages.filter(col("site").isNotNull()).mapInArrow(
            build_outlines, _OUTLINE_SCHEMA
        )
    )


def _deduplicate_pages(outlines: DataFrame) -> DataFrame:
    """Return each distinct page's features (``uses``) and near-duplicate group key (``story``).

    The key is the hash of the page's longest text, provided other pages have a different longest
    text at that node. Otherwise that text is static, such as a disclaimer, and the page forms its
    own group.
    """
    outline = F.min(struct("longest_at", "longest", "uses")).alias("outline")
    pages = (
        outlines.groupBy("site", "wording")
        .agg(outline)
        .select("site", "wording", "outline.*")
    )
    longest_varies = (F.min("longest") != F.max("longest")).alias("varies")
    node_variation = materialize(
        outlines.groupBy("site", "longest_at").agg(longest_varies)
    )
    story_key = when(col("varies"), col("longest")).otherwise(col("wording"))
    return pages.join(node_variation, ["site", "longest_at"]).select(
        "site", story_key.alias("story"), "uses"
    )


def _build_style_trees(
    outlines: DataFrame,
    thresholds: TemplateThresholds,
    max_task_nodes: int = _NODE_BATCH_SIZE,
) -> DataFrame:
    occurrences = _deduplicate_pages(outlines).select("site", "story", inline("uses"))
    node_keys = ["site", "node", "parent", "depth"]
    is_text = col("is_text")
    story_count = count_distinct("story")
    node_counts = (
        occurrences.filter(~is_text)
        .groupBy(node_keys)
        .agg(F.count("*").alias("pages"), story_count.alias("stories"))
    )
    frequent_nodes = node_counts.filter(
        (col("pages") >= thresholds.min_pages) & (col("stories") >= 2)
    )

    feature_counts = occurrences.groupBy(*node_keys, "is_text", "feature").agg(
        story_count.alias("count")
    )
    nodes = feature_counts.groupBy(node_keys).agg(
        count_if(~is_text).alias("styles"),
        _mean_log_count(~is_text).alias("style_repeats"),
        _mean_log_count(is_text).alias("text_repeats"),
    )
    # With the node's story count as the log base, "presentation" is the entropy of its styles and
    # "content" is one minus the mean entropy of each text's distribution over those stories.
    node_metrics = nodes.join(frequent_nodes.drop("pages"), node_keys).withColumns(
        {
            "presentation": 1 - col("style_repeats") / log("stories"),
            "content": 1 - col("text_repeats") / log("stories"),
        }
    )
    partitioned_nodes = _partition_nodes(materialize(node_metrics), max_task_nodes)
    return _score_trees(materialize(partitioned_nodes), thresholds.max_importance)


def _partition_nodes(nodes: DataFrame, target_size: int) -> DataFrame:
    """Assign each node a scoring ``step``, numbered bottom-up, and a partition key (``portion``).

    A wide level gets its own step, split into partitions of about ``target_size`` nodes. Narrow
    levels share a step and a partition, so deeply nested markup does not cost a shuffle per level.
    """
    bottom_up = Window.partitionBy("site").orderBy(desc("depth"))
    width = col("count")
    running_total = F.sum("count").over(bottom_up)
    batch_range = struct(
        floor((running_total - width) / target_size), ceil(running_total / target_size)
    )
    levels = nodes.groupBy("site", "depth").count().withColumn("stretch", batch_range)
    step = dense_rank().over(Window.partitionBy("site").orderBy("stretch"))
    levels = levels.select(
        "site", "depth", step.alias("step"), ceil(width / target_size).alias("parts")
    )
    partition_key = xxhash64("site", pmod("node", "parts"))
    return nodes.join(materialize(levels), ["site", "depth"]).withColumn(
        "portion", partition_key
    )


def _score_trees(nodes: DataFrame, max_importance: float) -> DataFrame:
    """Score nodes bottom-up, one step at a time, joining child aggregates to each parent."""
    schema = StructType.fromDDL(_SCORED_NODE_SCHEMA)
    score = partial(
        _score_partition, max_importance=max_importance, columns=schema.names
    )
    scored_steps = [empty_dataframe(nodes.sparkSession, schema)]
    for step in range(1, (nodes.agg(F.max("step")).first()[0] or 0) + 1):
        child_totals = (
            scored_steps[-1]
            .groupBy("site", col("parent").alias("node"))
            .agg(
                F.sum(col("importance") * col("stories")).alias("child_weight"),
                F.sum("stories").alias("child_stories"),
                bool_or(~col("is_template")).alias("holds_content"),
            )
        )
        step_nodes = nodes.filter(col("step") == step).join(
            child_totals, ["site", "node"], "left"
        )
        step_nodes = step_nodes.fillna(
            {"child_weight": 0.0, "child_stories": 0, "holds_content": False}
        )
        scored_steps.append(
            materialize(
                apply_per_group(step_nodes, "portion", score, _SCORED_NODE_SCHEMA)
            )
        )
    return reduce(DataFrame.union, scored_steps).drop("parent", "stories")


class _Page:
    """A parsed page with its blocks mapped to nodes of the site's style tree."""

    def __init__(self, html: bytes, describe: Callable[[str, str], tuple[bytes, str]]):
        self._blocks, self._texts = parse_page(html.decode(errors="replace"))
        self._looks, self._roles = zip(
            *(describe(b.tag, b.attributes) for b in self._blocks)
        )
        self._nodes = [0]
        sibling_counts = defaultdict(int)
        for block, signature in zip(self._blocks[1:], self._looks[1:]):
            # A node ID hashes the parent, the signature (tag and classes), and the position among
            # siblings with the same signature.
            sibling_counts[block.parent, signature] += block.tag not in _BODY_TEXT_TAGS
            seed = self._nodes[block.parent] + sibling_counts[block.parent, signature]
            self._nodes.append(_hash(signature, seed))

    def identity(self) -> tuple[int, int, int]:
        """Return (full text hash, longest text hash, its node ID), ignoring marked boilerplate."""
        _, in_boilerplate = self._surroundings(self._wrappers())
        texts = [
            (block, text) for block, text in self._texts if not in_boilerplate[block]
        ]
        block, longest_text = max(texts, key=lambda item: len(item[1]), default=(0, ""))
        full_text = "\n".join(text for _, text in texts)
        return (
            _hash(full_text.encode()),
            _hash(longest_text.encode()),
            self._nodes[block],
        )

    def uses(self) -> list[tuple[int, int, int, bool, int]]:
        """Return (node, parent, depth, is_text, feature hash) for each presentation and text."""
        children = [[] for _ in self._blocks]
        node_keys = [(0, 0, 0)]
        for block, node, signature in zip(
            self._blocks[1:], self._nodes[1:], self._looks[1:]
        ):
            children[block.parent].append(signature)
            parent, _, depth = node_keys[block.parent]
            node_keys.append((node, parent, depth + 1))
        styles = {
            key: _hash(b"/".join(signatures))
            for key, signatures in zip(node_keys, children)
        }
        texts = dict.fromkeys(
            (node_keys[block], _hash(text.encode())) for block, text in self._texts
        )
        return [(*key, False, style) for key, style in styles.items()] + [
            (*key, True, text) for key, text in texts
        ]

    def text_without(self, template_nodes: Container[int]) -> str:
        """Return the page's text, excluding blocks at ``template_nodes`` and marked boilerplate.

        Blocks too rare to be scored are kept, even when nested inside the template.
        """
        wrappers = self._wrappers()
        in_article, in_boilerplate = self._surroundings(wrappers)
        keep_mask = [True]
        for index in range(1, len(self._blocks)):
            parent = self._blocks[index].parent
            role = self._roles[index]
            # An article's plain paragraphs are not template just because near-duplicates repeat them.
            is_protected = (
                index in wrappers or role == _PLAIN_TEXT and in_article[parent]
            )
            is_template = self._nodes[index] in template_nodes and not (
                is_protected and keep_mask[parent]
            )
            keep_mask.append(not in_boilerplate[index] and not is_template)

        sizes = defaultdict(int)
        for block, text in self._texts:
            sizes[block] += len(text) * keep_mask[block]
        content_blocks = {
            block for block, size in sizes.items() if size and in_article[block]
        }
        non_article_blocks = {
            block
            for block, size in sizes.items()
            if not in_article[block]
            and self._blocks[block].linked < _LINK_DENSITY_THRESHOLD * size
        }
        # Trust the article markup unless most of the text is outside it and there are no wrappers.
        if (
            sum(map(sizes.get, non_article_blocks))
            > sum(map(sizes.get, content_blocks))
            and not wrappers
        ):
            content_blocks |= non_article_blocks
        return " ".join(text for block, text in self._texts if block in content_blocks)

    def _surroundings(self, wrappers: set[int]) -> tuple[list[bool], list[bool]]:
        """Return two per-block masks: inside a marked article, and inside marked boilerplate."""
        in_article, in_boilerplate = [False], [False]
        for index in range(1, len(self._blocks)):
            parent = self._blocks[index].parent
            role = self._roles[index]
            is_boilerplate = (
                role == _FURNITURE or role == _HEADER and not in_article[parent]
            )
            in_boilerplate.append(
                in_boilerplate[parent] or is_boilerplate and index not in wrappers
            )
            in_article.append(in_article[parent] or role == _ARTICLE)
        return in_article, in_boilerplate

    def _wrappers(self) -> set[int]:
        """Return the indices of ``main`` elements, articles containing an ``h1``, and their
        ancestors. These are never boilerplate, regardless of their tags or attributes.
        """
        wrappers, nearest_article = set(), [0]
        for index, block in enumerate(self._blocks[1:], 1):
            nearest_article.append(
                index
                if self._roles[index] == _ARTICLE
                else nearest_article[block.parent]
            )
            ancestor = {"main": index, "h1": nearest_article[index]}.get(block.tag, 0)
            while ancestor and ancestor not in wrappers:
                wrappers.add(ancestor)
                ancestor = self._blocks[ancestor].parent
        return wrappers


def _host_hash(url_col: str) -> Column:
    """Return a hash of the URL's host, or null if it has none."""
    host = regexp_extract(
        lower(url_col), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)", 1
    )
    return when(host != "", xxhash64(host))


def _page_key() -> list[Column]:
    return [
        _host_hash("url").alias("site"),
        xxhash64(utf8_bytes("html")).alias("html_hash"),
    ]


def _hash(content: bytes, seed: int = 0) -> int:
    return xxh3_64_intdigest(content, seed) >> 1


def _describe_element(tag: str, attributes: str) -> tuple[bytes, str]:
    """Return an element's signature (tag and classes) and the role implied by its markup."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(attribute, "") for attribute in ("class", "id", "role"))
    words = {tag, *_NAME_WORD_PATTERN.findall(names)}
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        role = _FURNITURE
    elif tag in _ARTICLE_TAGS or values.get("role") in _ARTICLE_TAGS:
        role = _ARTICLE
    elif tag in _BODY_TEXT_TAGS and not names.strip():
        role = _PLAIN_TEXT
    else:
        role = _HEADER if "header" in words else ""
    return (
        " ".join(
            [tag, *sorted(_NAME_WORD_PATTERN.findall(values.get("class", "")))]
        ).encode(),
        role,
    )


def _iter_outline_batches(
    batches: Iterator[pa.RecordBatch], layout: pa.Schema
) -> Iterator[pa.RecordBatch]:
    describe = lru_cache(_ELEMENT_CACHE_SIZE)(_describe_element)
    for batch in batches:
        for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
            chunk = batch.slice(start, _PAGE_BATCH_SIZE)
            pages = [_Page(html, describe) for html in each_value(chunk["html"])]
            columns = [*zip(*(p.identity() for p in pages)), [p.uses() for p in pages]]
            yield pa.record_batch([chunk["site"], chunk["html_hash"], *columns], layout)


def _mean_log_count(condition: Column) -> Column:
    """Return the count-weighted mean log story count of the features matching ``condition``."""
    count = when(condition, col("count"))
    return F.sum(count * log(count)) / F.sum(count)


def _score_partition(
    nodes: pa.Table, max_importance: float, columns: list[str]
) -> pa.Table:
    """Propagate importance up from the deepest level, whose child aggregates are already joined."""
    rows = nodes.sort_by([("depth", "descending"), ("node", "ascending")]).to_pylist()
    pending = {(row["site"], row["node"]): row for row in rows}
    for row in rows:
        del pending[row["site"], row["node"]]
        weighted_sum = row["child_weight"]
        story_count = row["child_stories"]
        if row["content"] is not None:
            weighted_sum = weighted_sum + row["content"] * row["stories"]
            story_count = story_count + row["stories"]
        child_importance = weighted_sum / story_count if story_count else 0.0
        # A text-only node takes its importance entirely from its content.
        is_leaf = row["styles"] == 1 and not row["child_stories"]
        attenuation = 1.0 if is_leaf else _ATTENUATION ** row["styles"]
        row["importance"] = (1 - attenuation) * row[
            "presentation"
        ] + attenuation * child_importance
        is_important = max(row["importance"], row["content"] or 0.0) > max_importance
        row["is_template"] = not is_important and not row["holds_content"]
        if parent := pending.get((row["site"], row["parent"])):
            parent["child_weight"] += row["importance"] * row["stories"]
            parent["child_stories"] += row["stories"]
            parent["holds_content"] |= not row["is_template"]
    return pa.Table.from_pylist(rows).select(columns)
