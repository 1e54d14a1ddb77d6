"""URL filtering with a path template tree per host, built and applied using only DataFrame operations.

All trees are built together, one level at a time. Under each node, rare or identifier-like segments are
replaced by a wildcard, and siblings with statistically similar labels are merged into one branch, along
with their subtrees. A template is blocked if its rate of bad labels is high enough.
Beyond the first levels, a node is only expanded if it still has good and bad paths to separate.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tonesieve.functions.numbers import ratio_or_zero
from tonesieve.llm.runtime import Store, with_lookup_fields, workspace
from tonesieve.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from tonesieve.sources.tables import materialise, create_small_dataframe

WILDCARD = "*"
# Matches all remaining segments below a leaf node.
TAIL_WILDCARD = "**"
# Every node is expanded up to this depth. Beyond it only expandable nodes are, with no depth limit.
FULL_DEPTH = 8
# Matches numbers with an optional extension, and segments containing a long number or hexadecimal string.
IDENTIFIER_PATTERN = r"^\d+(\.\w+)?$|\d{4}|[0-9a-fA-F]{16}"
# Siblings are binned by bad-label rate and compared with the best-supported sibling in their band.
PURITY_BANDS = 4
# Critical z-score for two proportions to differ at the 5% significance level.
Z_SCORE_THRESHOLD = 1.96

_NODE_KEYS = ["host", "template"]
_EXPANDABLE_NODES_SCHEMA = "host string, template string, depth int"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


@dataclass(frozen=True)
class TemplateTree:
    """Materialised path template trees for all hosts.

    ``branches`` maps a ``host``, ``template``, ``depth`` and literal ``segment`` to a ``branch``; any other
    segment maps to the wildcard. ``templates`` counts the URLs that end at each node. ``open_nodes`` lists
    the nodes expanded at a ``depth`` of ``FULL_DEPTH`` or more. ``bad_share`` is the bad-label rate across
    all labelled URLs.
    """

    branches: DataFrame
    templates: DataFrame
    open_nodes: DataFrame
    depth: int
    bad_share: float


def learn_template_tree(
    labelled: DataFrame, min_support: int = 3, max_depth: int | None = None
) -> TemplateTree:
    """Build the trees from ``url`` and the boolean ``bad`` label, which is null for unlabelled rows.

    A segment needs ``min_support`` distinct paths below it to stay literal. Paths are deduplicated per label.
    All counts use partial aggregation, so a very large host does not cause skew.
    The trees grow until no node is expandable or the optional ``max_depth`` is reached.
    """
    url = col("url")
    paths = labelled.select(
        extract_host(url).alias("host"), extract_path(url).alias("path"), "bad"
    ).distinct()
    shapes = paths.groupBy(
        "host",
        lit("").alias("template"),
        _normalise_path_segments(col("path")).alias("shape"),
    ).agg(
        count("*").alias("n_urls"),
        count("bad").alias("n_labelled"),
        count_if("bad").alias("n_bad"),
    )
    with workspace(labelled.sparkSession, "url-tree") as store:
        shapes = store(shapes)
        overall_bad_share = ratio_or_zero(F.sum("n_bad"), F.sum("n_labelled"))
        max_segments, bad_share = shapes.agg(
            F.max(size("shape")), overall_bad_share
        ).first()
        depth_limit = (
            (max_segments or 1)
            if max_depth is None
            else min(max_segments or 1, max_depth)
        )
        depth, branch_dfs, expandable_dfs, finished_dfs = 0, [], [], []
        while depth < depth_limit:
            if depth >= FULL_DEPTH:
                nodes = store(_find_expandable_nodes(shapes, depth, min_support))
                if nodes.isEmpty():
                    break
                shapes, finished = _split_active_and_finished(
                    shapes, nodes, depth, store
                )
                expandable_dfs.append(nodes)
                finished_dfs.append(finished)
            branch_dfs.append(store(_build_branches(shapes, depth, min_support, store)))
            shapes = store(_extend_templates(shapes, branch_dfs[-1], depth))
            depth += 1
        finished_dfs.append(shapes.withColumn("template", _final_template(depth)))
        return TemplateTree(
            materialise(_union_all(branch_dfs), "url-branches"),
            materialise(
                _sum_counts(_union_all(finished_dfs), _NODE_KEYS), "url-templates"
            ),
            (
                materialise(_union_all(expandable_dfs), "url-open")
                if expandable_dfs
                else create_small_dataframe(
                    labelled.sparkSession, [], _EXPANDABLE_NODES_SCHEMA
                )
            ),
            depth,
            bad_share,
        )


def filter_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    tree: TemplateTree,
    max_bad_share: float = 0.7,
    prior_weight: float = 2.0,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``bad_share`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence. If none matches, a URL is blocked when its template's
    ``bad_share`` exceeds ``max_bad_share``. That rate is smoothed towards the overall rate with ``prior_weight``
    pseudo-counts to limit the effect of small samples. A template with no bad labels never blocks. A URL that is
    null or has no ``://`` gets an empty host and path. Duplicate rows get the same result. Other columns are
    preserved unless their names collide with the output columns.
    """
    host = extract_host(col("url"))
    path = extract_path(col("url"))
    key = struct(host.alias("host"), _normalise_path_segments(path).alias("shape"))
    page_counts = pages.groupBy(key.alias("key")).agg(count("*").alias("n_pages"))
    shapes = page_counts.select("key", "n_pages", "key.*", lit("").alias("template"))
    n_bad, n_labelled = (coalesce(name, lit(0)) for name in ("n_bad", "n_labelled"))
    smoothed_share = try_divide(
        n_bad + tree.bad_share * prior_weight, n_labelled + prior_weight
    )
    template_verdict = (
        when((smoothed_share > max_bad_share) & (n_bad > 0), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    with workspace(pages.sparkSession, "url-descent") as store:
        with_templates = _assign_templates(shapes, tree, store).join(
            tree.templates, _NODE_KEYS, "left"
        )
        verdicts = with_templates.select(
            "key",
            "n_pages",
            "template",
            smoothed_share.alias("bad_share"),
            template_verdict,
        )
        verdicts = materialise(verdicts, "url-shapes")
    rule = match_longest_rule(host, path, rules)

    def build_result(lookup_row: Column) -> Column:
        return struct(
            host.alias("host"),
            path.alias("path"),
            rule["name"].alias("rule"),
            lookup_row["template"].alias("template"),
            lookup_row["bad_share"].alias("bad_share"),
            coalesce(rule["verdict"], lookup_row["verdict"]).alias("verdict"),
        )

    return with_lookup_fields(pages, key, verdicts, build_result, "n_pages")


def _normalise_path_segments(path: Column) -> Column:
    """Split a path into segments, replacing identifier-like segments with the wildcard."""
    segments = array_remove(split(path, "/"), "")
    return transform(
        segments,
        lambda segment: when(segment.rlike(IDENTIFIER_PATTERN), WILDCARD).otherwise(
            segment
        ),
    )


def _build_branches(
    shapes: DataFrame, level: int, min_support: int, store: Store
) -> DataFrame:
    """Build the literal branches of all nodes at one level. Merged siblings take their band leader's name."""
    children = _sum_counts(
        shapes.withColumn("segment", get("shape", level)).dropna(),
        [*_NODE_KEYS, "segment"],
    )
    segment_or_wildcard = when(col("n_urls") >= min_support, col("segment")).otherwise(
        WILDCARD
    )
    band = least(
        floor(PURITY_BANDS * col("n_bad") / col("n_labelled")), lit(PURITY_BANDS - 1)
    )
    siblings = _sum_counts(
        children.withColumn("segment", segment_or_wildcard), [*_NODE_KEYS, "segment"]
    )
    siblings = store(
        siblings.withColumn("band", when(col("n_labelled") > 0, band).otherwise(-1))
    )

    sort_key = struct(
        (col("segment") == WILDCARD).alias("is_wildcard"),
        "n_labelled",
        "segment",
        "n_bad",
    )
    leaders = siblings.groupBy(*_NODE_KEYS, "band").agg(F.max(sort_key).alias("leader"))
    branch = when(
        _has_similar_bad_rate(col("leader")), col("leader.segment")
    ).otherwise(col("segment"))
    return (
        siblings.join(store(leaders), [*_NODE_KEYS, "band"])
        .select(
            *_NODE_KEYS, lit(level).alias("depth"), "segment", branch.alias("branch")
        )
        .filter(col("branch") != WILDCARD)
    )


def _has_similar_bad_rate(other: Column) -> Column:
    """Return whether a two-proportion z-test finds no significant difference in bad-label rate from ``other``."""
    n = col("n_labelled")
    bad = col("n_bad")
    other_n = other["n_labelled"]
    other_bad = other["n_bad"]
    pooled = (bad + other_bad) / (n + other_n)
    std_error = sqrt(pooled * (1 - pooled) * (1 / n + 1 / other_n))
    return when(n == 0, True).otherwise(
        F.abs(bad / n - other_bad / other_n) <= Z_SCORE_THRESHOLD * std_error
    )


def _extend_templates(shapes: DataFrame, branches: DataFrame, level: int) -> DataFrame:
    """Append this level's matching branch to each ``template``. Shorter paths are left unchanged."""
    next_branch = when(col("segment").isNotNull(), coalesce("branch", lit(WILDCARD)))
    return (
        shapes.withColumn("segment", get("shape", level))
        .join(branches.filter(col("depth") == level), [*_NODE_KEYS, "segment"], "left")
        .withColumn("template", concat_ws("/", "template", next_branch))
        .select(shapes.columns)
    )


def _find_expandable_nodes(
    shapes: DataFrame, level: int, min_support: int
) -> DataFrame:
    """Return the nodes at this level whose subtrees have enough paths, both labels and more than one shape."""
    tail = F.slice("shape", level + 1, size("shape") - level)
    has_both_labels = F.sum("n_bad").between(1, F.sum("n_labelled") - 1)
    is_expandable = (
        has_both_labels
        & (F.sum("n_urls") >= min_support)
        & (F.min(tail) != F.max(tail))
    )
    nodes = (
        shapes.filter(size("shape") > level)
        .groupBy(*_NODE_KEYS)
        .agg(is_expandable.alias("is_open"))
    )
    return nodes.filter("is_open").select(*_NODE_KEYS, lit(level).alias("depth"))


def _split_active_and_finished(
    shapes: DataFrame, expandable_nodes: DataFrame, level: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Split shapes into those continuing below an expandable node and the rest, which get their final template."""
    joined = store(
        shapes.join(expandable_nodes.filter(col("depth") == level), _NODE_KEYS, "left")
    )
    is_active = col("depth").isNotNull() & (size("shape") > level)
    finished = joined.filter(~is_active).withColumn("template", _final_template(level))
    return joined.filter(is_active).drop("depth"), finished.drop("depth")


def _assign_templates(shapes: DataFrame, tree: TemplateTree, store: Store) -> DataFrame:
    """Traverse the tree to assign each shape its final ``template``."""
    finished_dfs = []
    for level in range(tree.depth):
        if level >= FULL_DEPTH:
            shapes, finished = _split_active_and_finished(
                shapes, tree.open_nodes, level, store
            )
            finished_dfs.append(finished)
        shapes = _extend_templates(shapes, tree.branches, level)
    return _union_all(
        [*finished_dfs, shapes.withColumn("template", _final_template(tree.depth))]
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _final_template(depth: int) -> Column:
    template = concat_ws("/", "template", when(size("shape") > depth, TAIL_WILDCARD))
    return when(template == "", "/").otherwise(template)


def _sum_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
