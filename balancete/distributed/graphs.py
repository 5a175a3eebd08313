"""Connected components and shortest paths for nodes linked by shared keys.

Input is a table of (`node`, `key`) string pairs. A key shared by a million nodes stays a million rows:
the pairwise edges between those nodes are never materialized.
"""

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.distributed.joins import lookup_join, materialize_lookup
from balancete.distributed.scratch import materialize, materialize_as_parquet
from balancete.distributed.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LINKS_PER_TASK = 500_000

_BFS_RESULT_SCHEMA = "node string, hops int, source string"


def find_shared_links(links: DataFrame) -> DataFrame:
    """Return the distinct links whose key has multiple nodes, with the key's minimum node as `anchor`."""
    links = materialize(links.select("node", "key").dropna().distinct())
    key_stats = links.groupBy("key").agg(
        F.min("node").alias("anchor"), F.count("*").alias("n_nodes")
    )
    return lookup_join(
        links,
        key_stats.where(F.col("n_nodes") > 1).drop("n_nodes"),
        ["key"],
        spread_by=["node"],
    )


def find_connected_components(shared_links: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for the output of `find_shared_links`. A component's id is one of its nodes.

    Accepts any table of edges from `anchor` to `node`, with string or integer node ids.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbour with the lowest hash, and the process repeats on the contracted graph. The number of iterations
    is logarithmic regardless of path length. Each task first contracts its own edges locally, which
    saves most iterations and bounds a node's degree by the number of tasks or of rows in a task.
    """
    edges = shared_links.select(F.col("anchor").alias("a"), F.col("node").alias("b"))
    node_type = shared_links.schema["node"].dataType.simpleString()
    parent_mappings = []
    for iteration in count():
        hashed_edges = edges.hint("rebalance", "a").withColumns(
            {
                f"hash_{endpoint}": F.xxhash64(endpoint, F.lit(iteration))
                for endpoint in "ab"
            }
        )
        local_roots = materialize_as_parquet(
            hashed_edges.mapInPandas(
                _find_local_components,
                f"node {node_type}, root {node_type}, root_hash long",
            )
        )
        min_hash_root = F.min(F.struct("root_hash", "root"))["root"]
        parents = materialize(
            local_roots.groupBy("node").agg(min_hash_root.alias("component"))
        )
        parent_mappings.append(parents)
        contracted_edges = materialize_lookup(
            local_roots.join(parents.toDF("node", "b"), "node")
            .join(parents.toDF("root", "a"), "root")
            .where(F.col("a") != F.col("b"))
            .select("a", "b")
            .distinct()
        )
        if contracted_edges.n_rows == 0:
            break
        edges = contracted_edges.rows

    labels = parent_mappings.pop()
    for parents in reversed(parent_mappings):
        merged = parents.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_local_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on each batch of edges, mapping every node to the lowest-hash node in its component."""
    for edges in batches:
        endpoints = pd.DataFrame(
            {"node": np.r_[edges.a, edges.b], "hash": np.r_[edges.hash_a, edges.hash_b]}
        )
        nodes = endpoints.drop_duplicates().sort_values(["hash", "node"])
        node_index = pd.Index(nodes.node)
        a = node_index.get_indexer(edges.a)
        b = node_index.get_indexer(edges.b)
        root = np.arange(len(node_index))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pd.DataFrame(
            {
                "node": node_index,
                "root": node_index[root],
                "root_hash": nodes["hash"].to_numpy()[root],
            }
        )


def find_nearest_sources(
    shared_links: DataFrame, sources: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (`node`, `hops`, `source`) for every non-source node in `shared_links` reachable from a source.

    Ties on distance go to the minimum `source`. Components with at most `links_per_task` links are searched
    locally within tasks, in a single pass. Larger ones use a distributed BFS, one hop at a time, until
    their remaining links also fit within that limit.
    """
    labelled_links = lookup_join(
        shared_links.select("node", "key"),
        find_connected_components(shared_links),
        ["node"],
        spread_by=["key"],
    )
    seeds = sources.select("node", F.col("node").alias("source"))
    links = materialize(
        lookup_join(labelled_links, seeds, ["node"], "left", spread_by=["key"])
    )
    component_sizes = materialize_lookup(
        links.groupBy("component")
        .agg(F.count("*").alias("n_links"), F.count("source").alias("n_seeded"))
        .where(F.col("n_seeded") > 0)
    )
    n_links, max_component_size = (
        value or 0
        for value in component_sizes.rows.agg(
            F.sum("n_links"), F.max("n_links")
        ).first()
    )
    links = lookup_join(links, component_sizes, ["component"], spread_by=["node"])

    n_buckets = (
        n_links // links_per_task
        + shared_links.sparkSession.sparkContext.defaultParallelism
    )
    local_results = (
        links.where(F.col("n_links") <= links_per_task)
        .select(
            "node",
            "key",
            "source",
            F.pmod(F.xxhash64("component"), n_buckets).alias("bucket"),
        )
        .groupBy("bucket")
        .applyInPandas(_run_local_bfs, _BFS_RESULT_SCHEMA)
    )
    if max_component_size <= links_per_task:
        return local_results
    large_component_links = links.where(F.col("n_links") > links_per_task).select(
        "node", "key", "source"
    )
    return reduce(
        DataFrame.unionByName,
        _run_distributed_bfs(large_component_links, links_per_task),
        local_results,
    )


def _run_local_bfs(links: pd.DataFrame) -> pd.DataFrame:
    """Run a multi-source BFS from the nodes with a `source`. Sources are queued in order, so the minimum wins ties."""
    keys_by_node = defaultdict(list)
    nodes_by_key = defaultdict(list)
    for node, key in zip(links.node, links.key):
        keys_by_node[node].append(key)
        nodes_by_key[key].append(node)
    seeds = links.dropna(subset="source").drop_duplicates("node").sort_values("source")
    queue = deque((node, 0, source) for node, source in zip(seeds.node, seeds.source))
    visited, results = set(seeds.node), []
    while queue:
        node, hops, source = queue.popleft()
        new_neighbours = {
            neighbour
            for key in keys_by_node[node]
            for neighbour in nodes_by_key.pop(key, ())
        } - visited
        visited |= new_neighbours
        entries = [(neighbour, hops + 1, source) for neighbour in new_neighbours]
        queue += entries
        results += entries
    return pd.DataFrame(results, columns=["node", "hops", "source"])


def _run_distributed_bfs(links: DataFrame, links_per_task: int) -> Iterator[DataFrame]:
    """Yield the nodes reached at each hop. In `links`, only the frontier has a `source`; earlier nodes are dropped."""
    for hops in count(1):
        frontier_keys = (
            links.where(F.col("source").isNotNull())
            .groupBy("key")
            .agg(F.min("source").alias("source"))
        )
        unvisited_links = links.where(F.col("source").isNull()).drop("source")
        adjacent_links = lookup_join(
            unvisited_links, frontier_keys, ["key"], spread_by=["node"]
        )
        frontier = materialize_lookup(
            adjacent_links.groupBy("node").agg(F.min("source").alias("source"))
        )
        if frontier.n_rows == 0:
            return
        yield frontier.rows.withColumn("hops", F.lit(hops))
        links = materialize_as_parquet(
            lookup_join(unvisited_links, frontier, ["node"], "left", spread_by=["key"])
        )
        if links.count() <= links_per_task:
            local_results = links.groupBy().applyInPandas(
                _run_local_bfs, _BFS_RESULT_SCHEMA
            )
            yield local_results.withColumn("hops", F.col("hops") + hops)
            return
