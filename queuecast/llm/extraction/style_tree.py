"""Site style trees (Yi, Liu and Li, 2003): the merged layout trees of each host's pages, scored by entropy.

A node has low presentation importance if its children have the same arrangement on every page, and low content
importance if its text blocks repeat across pages. Ads and teasers have different text on every page, but occupy
a slot of fixed extent (block count), so their extent has much lower entropy than that of the article body.

Trees are merged by counting each node's arrangements, blocks and extents, which avoids skew even if one host has
a third of all pages. HTML is only shuffled if the noisy nodes across all hosts are too large to broadcast.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from queuecast.llm.extraction.dom import LayoutNode, Page, parse_page
from queuecast.llm.shards import broadcast_if_small
from queuecast.storage.scratch import materialize, temporary

HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# Weight of a node's subtree in its composite importance, applied once per distinct arrangement.
ATTENUATION = 0.9
# A subtree with at least this fraction of its site's informative text is never pruned as a whole.
ESSENTIAL_CONTENT_SHARE = 0.1
# A node inside a declared article must appear on at least this many pages to be pruned.
MIN_PAGES_IN_ARTICLE = 4
# The body node must exceed this fraction of its site's informative text and reach this extent entropy (about ln 3).
BODY_SHARE, MIN_BODY_ENTROPY = 0.5, 1.0
# The body node and the template slots outside it must appear on at least this fraction of the site's pages.
TEMPLATE_SHARE = 0.8

ARRANGEMENT, BLOCK, EXTENT = range(3)
OBSERVATION_TYPE = pa.struct(
    dict(
        kind=pa.int8(),
        node=pa.int64(),
        parent=pa.int64(),
        label=pa.string(),
        value=pa.int64(),
        characters=pa.int64(),
        declared=pa.bool_(),
    )
)
OUTLINE_TYPE = pa.struct(
    dict(article=pa.int64(), observations=pa.list_(OBSERVATION_TYPE))
)
NODE_SCHEMA = (
    "site string, node long, parent long, label string, pages long, "
    "presentation double, content double, extent double, composite double, importance double"
)


def build_style_trees(
    pages: DataFrame, threshold: float = 0.3, min_share: float = 0.002
) -> DataFrame:
    """Materialize a table of each site's nodes with their `presentation`, `content` and `composite` importance.

    `importance` determines whether a node's own text is kept. It is the content importance, capped by the score
    of any enclosing prunable subtree. A prunable node outside the site's body is also capped by the ratio of its
    `extent` entropy to the body's, unless it contains a title or is inside a declared article.

    Pages are deduplicated by article. Nodes found on only one page are not part of a template: they implicitly
    score 1 and are omitted. Nodes on less than `min_share` of their site's pages use their content importance and
    have a null `composite`, which bounds the tree size per task. If none of a site's text reaches `threshold`, its
    pages are near-duplicates and all nodes score 1.
    """

    @F.arrow_udf(from_arrow_type(OUTLINE_TYPE))
    def build_outlines(html_batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(
                    [_build_page_outline(parse_page(html.as_py() or ""))], OUTLINE_TYPE
                )
                for html in html_batch
            ]
        )

    outlines = (
        pages.where(_extract_site() != "")
        .select(_extract_site(), build_outlines("html").alias("outline"))
        .select("site", "outline.*")
    )
    observations = outlines.dropDuplicates(["site", "article"]).select(
        "site", F.inline("observations")
    )
    with temporary(
        _aggregate_observations(observations).where("pages > 1"), "style-nodes"
    ) as nodes:
        site_stats = materialize(_compute_site_stats(nodes, threshold), "sites")
        nodes_with_stats = nodes.join(
            broadcast_if_small(site_stats, 3 * site_stats.count()), "site"
        )
        is_common = F.col("pages") >= min_share * F.col("site_pages")
        common_nodes = (
            nodes_with_stats.where(is_common)
            .groupBy("site")
            .applyInArrow(_compute_tree_importance, NODE_SCHEMA)
        )
        fallback_scores = {
            "composite": F.lit(None),
            "importance": F.when(F.col("varies"), F.col("content")).otherwise(1.0),
        }
        rare_nodes = (
            nodes_with_stats.where(~is_common)
            .withColumns(fallback_scores)
            .select(*common_nodes.columns)
        )
        return materialize(common_nodes.union(rare_nodes), "style-trees")


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame | None = None,
    threshold: float = 0.3,
    trust_markup: bool = True,
) -> DataFrame:
    """Add a `text` column with all blocks of `html` that remain after pruning, one per line.

    Nodes whose importance in `trees` (built from `pages` by default) is below `threshold` are pruned.
    Entropy cannot detect boilerplate that varies in both text and extent, such as comments, or any boilerplate on
    a single-page host. With `trust_markup`, nodes that the page's markup identifies as boilerplate are also pruned.

    Null or empty HTML yields an empty string, and a page whose `url` has no host belongs to no site. Duplicate
    rows are preserved, other columns may be null, and an existing `text` column is overwritten.
    """
    trees = build_style_trees(pages, threshold) if trees is None else trees
    noisy_nodes = trees.where(F.col("importance") < threshold)
    common_nodes = noisy_nodes.where("composite IS NOT NULL")
    rare_nodes = noisy_nodes.where("composite IS NULL")

    @F.arrow_udf("string")
    def extract_texts(html_batch: pa.Array, noise_maps: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_extract_page_text, trust_markup), html_batch, noise_maps),
            pa.string(),
            size=len(html_batch),
        )

    keyed_pages = pages.select(
        _extract_site(), _hash_page(), F.struct("*").alias("row")
    )
    keyed_pages = keyed_pages.join(
        _aggregate_noisy_nodes(common_nodes, ["site"], "site_noise"), "site", "left"
    )
    noise_map = F.col("site_noise")
    if not rare_nodes.isEmpty():
        # The number of rare nodes per site is unbounded, so join each page only to the ones it contains.
        page_noise = _aggregate_noisy_nodes(
            _join_nodes_to_pages(rare_nodes, pages), ["site", "page"], "page_noise"
        )
        keyed_pages = keyed_pages.join(page_noise, ["site", "page"], "left")
        noise_map = F.coalesce(
            F.map_concat(noise_map, "page_noise"), noise_map, "page_noise"
        )
    return keyed_pages.select(
        F.col("row")
        .withField("text", extract_texts("row.html", noise_map))
        .alias("row")
    ).select("row.*")


def _extract_site() -> Column:
    return F.regexp_extract(F.lower("url"), HOST_PATTERN, 1).alias("site")


def _hash_page() -> Column:
    return F.xxhash64("html").alias("page")


def _aggregate_noisy_nodes(
    noisy_nodes: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Build a node-to-page-count map per join key, and broadcast the result if it is small enough."""
    noise_maps = noisy_nodes.groupBy(*keys).agg(
        F.map_from_entries(F.collect_set(F.struct("node", "pages"))).alias(output_col)
    )
    materialized = materialize(noise_maps, "noise")
    return broadcast_if_small(
        materialized, 2 * (materialized.agg(F.sum(F.size(output_col))).first()[0] or 0)
    )


def _join_nodes_to_pages(nodes: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each node to every `page` that contains it. Only pages from sites in `nodes` are parsed."""

    @F.arrow_udf("array<long>")
    def extract_node_keys(html_batch: pa.Array) -> pa.Array:
        keys = (
            [node.key for node in parse_page(html.as_py() or "").branches]
            for html in html_batch
        )
        return pa.array(keys, pa.list_(pa.int64()), size=len(html_batch))

    sites = nodes.select("site").distinct()
    site_pages = pages.select(_extract_site(), "html").join(
        broadcast_if_small(sites, sites.count()), "site"
    )
    page_nodes = site_pages.select(
        "site", _hash_page(), extract_node_keys("html").alias("nodes")
    )
    page_nodes = page_nodes.select(
        "site", "page", F.explode_outer("nodes").alias("node")
    )
    return page_nodes.join(
        broadcast_if_small(nodes.select("site", "node", "pages"), 3 * nodes.count()),
        ["site", "node"],
    )


def _build_page_outline(page: Page) -> tuple[int, list[tuple]]:
    """Return the article hash and observations of each node's distinct blocks, extent and arrangement.

    Digits are ignored when comparing blocks. Nodes that markup identifies as boilerplate count as zero characters.
    """
    article_nodes = page.article_by_markup()
    subtree_chars = Counter()
    blocks = {
        (node, _hash(text.encode().translate(None, b"0123456789"))): text
        for node, text in page.blocks
    }
    observations = []
    for (node, block_hash), text in blocks.items():
        characters = len(text) * (node in article_nodes)
        subtree_chars[node] += characters
        observations.append(
            (BLOCK, node.key, None, None, block_hash, characters, False)
        )
    for node, extent in Counter(node for node, _ in page.blocks).items():
        is_declared_content = node.in_article or node.in_main or node.has_title
        observations.append(
            (EXTENT, node.key, None, None, extent, 0, is_declared_content)
        )
    for node in reversed(page.branches):
        subtree_chars[node.parent] += subtree_chars[node]
        parent_key = node.parent and node.parent.key
        arrangement = _hash(" ".join(node.children).encode())
        observations.append(
            (
                ARRANGEMENT,
                node.key,
                parent_key,
                node.label,
                arrangement,
                subtree_chars[node],
                False,
            )
        )
    return (
        _hash(
            "\n".join(
                text for node, text in page.blocks if node in article_nodes
            ).encode()
        ),
        observations,
    )


def _hash(content: bytes) -> int:
    return xxh3_64_intdigest(content) >> 1


def _aggregate_observations(observations: DataFrame) -> DataFrame:
    """Compute entropies per site and node. Extent entropy is in nats; the others use its page count as log base."""

    def when_kind(kind: int, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    def entropy(kind: int) -> Column:
        total = F.sum(when_kind(kind, frequency))
        return F.coalesce(
            F.ln(total) - F.sum(when_kind(kind, frequency * F.ln(frequency))) / total,
            F.lit(0),
        )

    value_counts = observations.groupBy(
        "site", "node", "kind", "parent", "label", "value"
    ).agg(
        F.count("*").alias("uses"),
        F.sum("characters").alias("characters"),
        F.bool_or("declared").alias("declared"),
    )
    frequency = F.col("uses")
    characters = F.col("characters")
    page_count = F.sum(when_kind(ARRANGEMENT, frequency))
    mean_log_frequency = F.coalesce(F.avg(when_kind(BLOCK, F.ln(frequency))), F.lit(0))
    return value_counts.groupBy("site", "node").agg(
        F.max("parent").alias("parent"),
        F.max("label").alias("label"),
        page_count.alias("pages"),
        F.count("label").alias("arrangements"),
        F.try_divide(entropy(ARRANGEMENT), F.ln(page_count)).alias("presentation"),
        (1 - F.try_divide(mean_log_frequency, F.ln(page_count))).alias("content"),
        entropy(EXTENT).alias("extent"),
        F.bool_or("declared").alias("declared"),
        F.sum(when_kind(BLOCK, characters).otherwise(0)).alias("own_characters"),
        F.sum(when_kind(ARRANGEMENT, characters)).alias("characters"),
    )


def _compute_site_stats(nodes: DataFrame, threshold: float) -> DataFrame:
    """Compute `site_pages` and `varies`: whether a site has text in single-page nodes or text reaching `threshold`."""

    def get_root_value(col_name: str) -> Column:
        return F.max(F.when(F.col("parent").isNull(), F.col(col_name)))

    is_informative = (F.col("own_characters") > 0) & (F.col("content") >= threshold)
    has_variation = (
        get_root_value("characters") > F.sum("own_characters")
    ) | F.bool_or(is_informative)
    return nodes.groupBy("site").agg(
        get_root_value("pages").alias("site_pages"), has_variation.alias("varies")
    )


def _compute_tree_importance(tree: pa.Table) -> pa.Table:
    """Aggregate importance bottom-up, weighted by text length, then propagate subtree score caps top-down."""
    children: dict[int | None, list[dict]] = {}
    for node in tree.sort_by("node").to_pylist():
        children.setdefault(node["parent"], []).append(node)
    nodes = list(children[None])
    for node in nodes:
        nodes += children.setdefault(node["node"], [])

    for node in reversed(nodes):
        child_nodes = children[node["node"]]
        unlisted_chars = (
            node["characters"]
            - node["own_characters"]
            - sum(child["characters"] for child in child_nodes)
        )
        informative_chars = unlisted_chars + node["own_characters"] * node["content"]
        node["informative"] = informative_chars + sum(
            child["informative"] for child in child_nodes
        )
        subtree_score = informative_chars + sum(
            child["characters"] * child["composite"] for child in child_nodes
        )
        subtree_score = (
            subtree_score / node["characters"]
            if node["characters"]
            else node["content"]
        )
        subtree_weight = ATTENUATION ** node["arrangements"]
        node["composite"] = (1 - subtree_weight) * node[
            "presentation"
        ] + subtree_weight * subtree_score

    score_caps = {None: 1.0}
    extent_scores = _score_extent_variation(nodes)
    for node in nodes:
        is_prunable = (
            node["informative"] < ESSENTIAL_CONTENT_SHARE * nodes[0]["informative"]
        )
        score_caps[node["node"]] = min(
            score_caps[node["parent"]], node["composite"] if is_prunable else 1.0
        )
        extent_score = extent_scores.get(node["node"], 1.0) if is_prunable else 1.0
        node["importance"] = (
            min(node["content"], score_caps[node["node"]], extent_score)
            if node["varies"]
            else 1.0
        )
    base_schema = tree.select(
        [
            "site",
            "node",
            "parent",
            "label",
            "pages",
            "presentation",
            "content",
            "extent",
        ]
    ).schema
    return pa.Table.from_pylist(
        nodes,
        pa.schema([*base_schema, ("composite", "double"), ("importance", "double")]),
    )


def _score_extent_variation(nodes: list[dict]) -> dict[int, float]:
    """Score template nodes outside the body, if there is one, by relative extent entropy. Expects parents first."""

    def count_informative_chars(node: dict) -> float:
        return node["own_characters"] * node["content"]

    root = nodes[0]
    template_nodes = [
        node for node in nodes if node["pages"] >= TEMPLATE_SHARE * root["pages"]
    ]
    body = max(template_nodes, key=count_informative_chars)
    if (
        count_informative_chars(body) <= BODY_SHARE * root["informative"]
        or body["extent"] < MIN_BODY_ENTROPY
    ):
        return {}
    body_keys, scores = {body["node"]}, {}
    for node in template_nodes:
        if node["parent"] in body_keys:
            body_keys.add(node["node"])
        elif not node["declared"]:
            scores[node["node"]] = node["extent"] / body["extent"]
    return scores


def _extract_page_text(
    trust_markup: bool, html: pa.Scalar, site_noise: pa.Scalar
) -> str:
    page = parse_page(html.as_py() or "")
    noise_map = dict(site_noise.as_py() or ())

    def is_noise(node: LayoutNode) -> bool:
        if trust_markup and node.in_article:
            return (
                not node.opens_article
                and noise_map.get(node.key, 0) >= MIN_PAGES_IN_ARTICLE
            )
        return node.key in noise_map

    content_nodes = {
        node
        for node in (page.article_by_markup() if trust_markup else page.branches)
        if not is_noise(node)
    }
    return "\n".join(text for node, text in page.blocks if node in content_nodes)
