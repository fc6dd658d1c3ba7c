"""Nearest vectors by inner product, over neighbour graphs built with NN-descent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from churnmart.llm.frames import read_table
from churnmart.session import materialize

#: Neighbours of each vector in its graph, and the vectors that link back to it which are kept besides.
DEGREE, BACK = 30, 12
#: Orders by random projections that a graph starts from, and the vectors compared in each stretch of one.
ORDERS, STRETCH = 3, 1000
#: Neighbours whose neighbours are tried in each round of NN-descent.
TRIED = 12
#: A graph is done when at most this share of its neighbours is new after a round.
GRAPH_SETTLED = 0.05
#: Greedy search: vectors kept for a query, and those followed in a step.
KEPT, FOLLOWED = 100, 25
#: It starts from so many vectors on both sides of the query in each order, and from others spread over the graph.
STARTS, SPREAD = 20, 400
#: Vectors of one graph, and queries that are searched for in it at once.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 10_000
#: Numbers that one step of NumPy works on, and queries of one.
STEP_NUMBERS, STEP_QUERIES = 4_000_000, 250
#: Nearest first: the negative inner product, then the node.
FOUND = "array<struct<d: double, node: bigint>>"
_found = pa.list_(pa.struct([("d", pa.float64()), ("node", pa.int64())]))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(flat), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with that row of ``b``, summed alike wherever it is taken."""
    return np.einsum("nd,nd->n", a, b)


def codes(x: np.ndarray, seed: int, count: int) -> np.ndarray:
    """Places in one order of ``count`` vectors by random projections, in which vectors of near directions are often close."""
    size = max(0, int(np.log2(max(1, count / STRETCH))))
    x = x / np.abs(x).max(axis=1, keepdims=True)
    at = x @ np.random.default_rng(seed).standard_normal((x.shape[1], size + 1))
    return (at[:, :size] > 0) @ (2.0 ** np.arange(size)) + 0.5 + np.arctan(at[:, size]) / np.pi


def first_neighbours(x: np.ndarray, seed: int, keep: int) -> np.ndarray:
    """The ``keep`` nearest of each vector among those close to it in one order by random projections."""
    order, near = np.argsort(codes(x, seed, len(x)), kind="stable"), np.empty((len(x), keep), np.int64)
    for part in np.array_split(order, max(1, len(x) // STRETCH)):
        d = -(x[part] @ x[part].T)
        np.fill_diagonal(d, np.inf)
        near[part] = part[np.argpartition(d, keep - 1, axis=1)[:, :keep]]
    return near


def links_back(near: np.ndarray) -> np.ndarray:
    """Up to BACK vectors that have each one as a neighbour, those it is nearest to first; itself for want of more."""
    count, degree = near.shape
    to, source = near.T.ravel(), np.tile(np.arange(count), degree)
    order = np.argsort(to, kind="stable")
    to, source = to[order], source[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    back = np.repeat(np.arange(count)[:, None], BACK, axis=1)
    back[to[place < BACK], place[place < BACK]] = source[place < BACK]
    return back


def neighbour_graph(x: np.ndarray) -> np.ndarray:
    """NN-descent over the rows of ``x``: for each the places of its nearest known others, and of some it is near to.

    Each round measures the neighbours of every vector's neighbours, and keeps
    the nearest.
    """
    count, keep = len(x), min(DEGREE, len(x) - 1)
    if not keep:
        return np.zeros((count, 1), np.int64)

    def nearest(near: np.ndarray, follow: np.ndarray | None) -> np.ndarray:
        """The nearest of ``near`` and of the neighbours of ``follow``."""
        best, width = np.empty((count, keep), np.int64), near.shape[1] + (0 if follow is None else follow.shape[1] * keep)
        step = max(1, STEP_NUMBERS // (width * x.shape[1]))
        for i in range(0, count, step):
            part = slice(i, i + step)
            tried = near[part] if follow is None else np.hstack([near[part], near[follow[part]].reshape(len(near[part]), -1)])
            tried = np.sort(tried, axis=1)
            d = -(x[tried] @ x[part, :, None])[:, :, 0]
            d[tried == np.arange(count)[part, None]] = np.inf
            d[:, 1:][tried[:, 1:] == tried[:, :-1]] = np.inf
            first = np.argpartition(d, keep - 1, axis=1)[:, :keep]
            first = np.take_along_axis(first, np.argsort(np.take_along_axis(d, first, 1), axis=1), 1)
            best[part] = np.take_along_axis(tried, first, 1)
        return best

    near, number = nearest(np.hstack([first_neighbours(x, seed, keep) for seed in range(ORDERS)]), None), 0
    while True:
        # The nearest half of what is followed, and others that differ from round to round.
        other = TRIED // 2 * (1 + number % (DEGREE // (TRIED // 2) - 1))
        better = nearest(near, np.hstack([near[:, :TRIED // 2], near[:, other:other + TRIED // 2], links_back(near)[:, :TRIED // 2]]))
        old = np.sort(near + np.arange(count)[:, None] * count, axis=None)
        new = (better + np.arange(count)[:, None] * count).ravel()
        fresh = np.mean(old[np.minimum(np.searchsorted(old, new), old.size - 1)] != new)
        near, number = better, number + 1
        if fresh <= GRAPH_SETTLED:
            return np.hstack([near, links_back(near)])


def search_graph(x: np.ndarray, links: np.ndarray, queries: np.ndarray, own: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search of ``x`` for each query: the places of the ``top`` nearest found, and their negative products.

    ``own`` is a place that each search looks at in any case. Every step
    follows the nearest vectors that have not been followed yet, until all that
    are kept for a query have been. Rows are filled up with places of -1.
    """
    orders = []
    for seed in range(ORDERS):
        code = codes(x, seed, len(x))
        orders.append((order := np.argsort(code, kind="stable"), code[order]))
    # The search itself does with single precision, of numbers scaled by a power of two so that none overflows.
    scale = 2.0 ** -np.frexp(max(np.abs(x).max(), np.abs(queries).max()))[1]
    near_x, near_q = (x * scale).astype("f4"), (queries * scale).astype("f4")
    places, found = np.full((len(queries), top), -1), np.full((len(queries), top), np.inf)
    for i in range(0, len(queries), STEP_QUERIES):
        q = near_q[i:i + STEP_QUERIES]
        count = len(q)
        spread = np.arange(0, len(x), -(-len(x) // SPREAD))
        starts = [own[i:i + STEP_QUERIES, None], np.tile(spread, (count, 1))]
        seen, mark = np.zeros(count * len(x), bool), np.empty(count * len(x), np.int32)
        pool, d, done = np.full((count, KEPT), -1), np.full((count, KEPT), np.inf, "f4"), np.zeros((count, KEPT), bool)
        for seed, (order, code) in enumerate(orders):
            at = np.searchsorted(code, codes(queries[i:i + STEP_QUERIES], seed, len(x)))[:, None] + np.arange(-STARTS, STARTS)
            starts.append(order[np.clip(at, 0, len(x) - 1)])
        starts = np.hstack(starts)
        row, node = np.repeat(np.arange(count), starts.shape[1]), starts.ravel()
        while len(row):
            key = row * len(x) + node
            new = np.flatnonzero(~seen[key])
            # Of a vector reached in several ways, the last one stays.
            mark[key[new]] = new
            new = new[mark[key[new]] == new]
            seen[key[new]] = True
            row, node = row[new], node[new]
            far = -products(q.take(row, axis=0), near_x.take(node, axis=0))
            good = far <= d[row, -1]
            row, node, far = row[good], node[good], far[good]
            column = np.arange(len(row)) - np.searchsorted(row, row)
            more = column.max() + 1 if len(row) else 0
            pool, d, done = (np.hstack([old, np.full((count, more), fill, old.dtype)]) for old, fill in ((pool, -1), (d, np.inf), (done, False)))
            pool[row, KEPT + column], d[row, KEPT + column] = node, far
            order = np.lexsort((pool, d))[:, :KEPT]
            pool, d, done = (np.take_along_axis(a, order, 1) for a in (pool, d, done))
            ahead = ~done & (pool >= 0)
            ahead &= np.cumsum(ahead, axis=1) <= FOLLOWED
            done |= ahead
            row, column = np.nonzero(ahead)
            node = links[pool[row, column]].ravel()
            row = np.repeat(row, links.shape[1])
        row, column = np.nonzero(pool >= 0)
        exact = np.full(pool.shape, np.inf)
        exact[row, column] = -products(queries[i + row], x[pool[row, column]])
        order = np.lexsort((pool, exact))[:, :top]
        pool, d = np.take_along_axis(pool, order, 1), np.take_along_axis(exact, order, 1)
        size = min(top, KEPT)
        places[i:i + count, :size], found[i:i + count, :size] = pool[:, :size], d[:, :size]
    return places, found


def block_graphs(vectors: DataFrame, blocks: int) -> DataFrame:
    """``vectors`` (node, vec) dealt over ``blocks``, each a graph of its own: ``links`` are places in the block's order of nodes."""
    def linked(held: pa.Table) -> pa.Table:
        held = held.sort_by("node")
        links = neighbour_graph(matrix(held["vec"])).astype(np.int32)
        offsets = pa.array(np.arange(len(links) + 1) * links.shape[1], pa.int32())
        return held.append_column("links", pa.ListArray.from_arrays(offsets, pa.array(links.ravel())))

    kind = vectors.schema["vec"].dataType.simpleString()
    dealt = vectors.select("node", "vec", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"))
    return dealt.groupBy("block").applyInArrow(linked, f"node long, vec {kind}, block long, links array<int>")


def search_blocks(queries: DataFrame, graphs: DataFrame, blocks: int, top: int) -> DataFrame:
    """The ``top`` nearest nodes found for each query (node, vec) in all ``blocks``: node, and its list ``near``.

    Every query is searched for in every block. With very many queries the
    blocks are copied, and the queries dealt over the copies.
    """
    copies = max(1, -(-queries.count() // BLOCK_QUERIES))

    def answered(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({"node": pa.array([], pa.int64()), "near": pa.array([], _found)})
        held = held.sort_by("node")
        keys, node, links = held["node"].to_numpy(), asked["node"].to_numpy(), held["links"].combine_chunks()
        own = np.minimum(np.searchsorted(keys, node), len(keys) - 1)
        places, d = search_graph(matrix(held["vec"]), links.flatten().to_numpy().reshape(len(keys), -1), matrix(asked["vec"]), own, top)
        good = places >= 0
        entries = pa.StructArray.from_arrays([pa.array(d[good]), pa.array(keys[places[good]])], ["d", "node"])
        offsets = pa.array(np.append(0, np.cumsum(good.sum(axis=1))), pa.int32())
        return pa.table({"node": node, "near": pa.ListArray.from_arrays(offsets, entries)})

    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    asked = queries.select("node", "vec", F.pmod(F.xxhash64("node"), F.lit(copies)).alias("copy"), every(blocks).alias("block"))
    held = graphs.select("node", "vec", "links", "block", every(copies).alias("copy"))
    found = asked.groupBy("block", "copy").cogroup(held.groupBy("block", "copy")).applyInArrow(answered, f"node long, near {FOUND}")
    return found.groupBy("node").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, top).alias("near"))


def nearest_vectors(vectors: DataFrame, is_query: Column, top: int = 20) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) with ``is_query``: its ``top`` nearest rows found.

    Returns query_id, rank from 1, vec_id and score, the inner product of the
    original vectors in double precision; ties go to the smaller vec_id, and a
    query is never its own answer. Null and zero vectors, those that hold a
    null or a number that is not finite, those of another length than most,
    and rows without an id take no part.
    Equal vectors are one node of a graph, however many there are. The nodes are
    dealt over blocks with a graph each, which are built and searched apart.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False)))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    rows = rows.where(F.size("embedding") == (usual["n"] if usual else 0)).select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vec"), is_query.alias("asks")).distinct()
    # Of equal vectors, only the smallest ids can be answers.
    ranked = rows.withColumn("place", F.row_number().over(Window.partitionBy("vec").orderBy("vec_id")))
    # Nodes are numbered in order of vec_id, so that every cut among equal products keeps the smaller ids.
    nodes = ranked.where("place = 1").repartitionByRange("vec_id").sortWithinPartitions("vec_id", "vec").select(
        "vec", F.monotonically_increasing_id().alias("node"))
    nodes = materialize(nodes, "vectors").select("node", "vec")
    blocks = max(1, -(-nodes.count() // BLOCK_VECTORS))
    graphs = materialize(block_graphs(nodes, blocks), "graphs")
    members = materialize(ranked.where(F.col("place") <= top + 1).join(nodes, "vec").select("node", "vec_id"), "members")
    asked = materialize(rows.where("asks").join(nodes, "vec").select("node", F.col("vec_id").alias("query_id")), "queries")
    starts = asked.select("node").distinct().join(nodes, "node")
    # Each node stands for at least one answer, and one of them is the query itself.
    near = search_blocks(starts, graphs, blocks, top + 1).select(F.col("node").alias("own"), F.inline("near"))
    last = F.row_number().over(Window.partitionBy("own").orderBy("d", "vec_id"))
    answers = near.join(members, "node").withColumn("n", last).where(F.col("n") <= top + 1)
    mine = asked.select(F.col("node").alias("own"), "query_id").join(answers, "own").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "own").orderBy("d", "vec_id"))
    return mine.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", (-F.col("d")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` to each row whose vec_id is divisible by 20."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
