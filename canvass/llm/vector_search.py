"""Approximate nearest neighbours with one small-world graph for each shard of the vectors.

Equal vectors are indexed once. The distinct vectors are dealt over shards of
bounded size; each shard becomes one row that holds its vectors and, for each
layer of its hierarchical graph, a flat array of neighbours. Blocks of queries
wait in the tasks while the graphs of a group of shards pass by, and the nearest
of all shards are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.session import materialize, ship_with_closures

ship_with_closures(__name__)

#: Each layer has this share of the vectors of the layer below.
THINNING = 4


def link_layer(x: np.ndarray, links: int) -> np.ndarray:
    """Neighbours within one layer as an array of ``2 * links`` columns; free places hold the row's own number.

    A vector is linked to near ones that are closer to it than to each other,
    and links run both ways while there is room.
    """
    n, width = len(x), min(2 * links, len(x) - 1)
    own = np.arange(n)
    out = np.repeat(own[:, None], 2 * links, axis=1)
    if width < 1:
        return out
    norms, chosen = (x * x).sum(axis=1), []
    for at in range(0, n, 512):
        part = own[at:at + 512]
        d = norms[part, None] + norms - 2 * x[part] @ x.T
        d[np.arange(len(part)), part] = np.inf
        near = np.argpartition(d, width - 1, axis=1)[:, :width]
        gap = np.take_along_axis(d, near, axis=1)
        order = np.argsort(gap, axis=1)
        near, gap = np.take_along_axis(near, order, axis=1), np.take_along_axis(gap, order, axis=1)
        g = x[near]
        between = norms[near][:, :, None] + norms[near][:, None, :] - 2 * g @ g.transpose(0, 2, 1)
        keep = np.zeros(near.shape, bool)
        for j in range(width):
            hidden = (keep & (between[:, j] < gap[:, j, None])).any(axis=1)
            keep[:, j] = ~hidden & (keep.sum(axis=1) < links)
        for j in range(min(width, links // 2)):  # the very nearest stay in any case
            keep[:, j] = True
        rows, cols = np.nonzero(keep)
        chosen.append(np.stack([part[rows], near[rows, cols]]))
    a, b = np.concatenate(chosen, axis=1)
    # own links first, then those of others, each pair once
    pairs = np.concatenate([a * n + b, b * n + a])
    first = np.sort(np.unique(pairs, return_index=True)[1])
    a, b = np.divmod(pairs[first], n)
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < 2 * links
    out[a[fits], place[fits]] = b[fits]
    return out


def build_graph(x: np.ndarray, links: int) -> list[np.ndarray]:
    """The layers of a graph over vectors in random order: layer k links the first n / 4**k of them."""
    sizes = [len(x)]
    while sizes[-1] > 64:
        sizes.append(sizes[-1] // THINNING)
    return [link_layer(x[:n], links) for n in sizes]


def search_graph(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """For each query the rows of its ``width`` nearest found, nearest first; -1 where there are fewer."""
    rows = np.arange(len(queries))[:, None]
    norms = (x * x).sum(axis=1)
    distance = lambda found: norms[found] - 2 * np.einsum("qkd,qd->qk", x[found], queries)
    top = np.tile(np.arange(len(layers[-1])), (len(queries), 1))  # the top layer is looked through whole
    best, gap = top, distance(top)
    for level in range(len(layers) - 2, -1, -1):
        keep = width if level == 0 else min(width, 24)
        order = np.argsort(gap, axis=1)[:, :keep]
        best, gap = np.take_along_axis(best, order, axis=1), np.take_along_axis(gap, order, axis=1)
        seen = np.zeros((len(queries), len(layers[level])), bool)
        seen[rows, best] = True
        open_ = np.ones(best.shape, bool)
        while True:
            waiting = np.where(open_, gap, np.inf)
            few = min(4, best.shape[1])
            pick = np.argpartition(waiting, few - 1, axis=1)[:, :few]
            live = np.isfinite(np.take_along_axis(waiting, pick, axis=1))
            if not live.any():
                break
            np.put_along_axis(open_, pick, False, axis=1)
            busy = np.flatnonzero(live.any(axis=1))
            next_ = layers[level][np.take_along_axis(best, pick, axis=1)[busy]]
            next_ = np.sort(np.where(live[busy][:, :, None], next_, best[busy, :1][:, :, None]).reshape(len(busy), -1), axis=1)
            fresh = ~seen[busy[:, None], next_]
            fresh[:, 1:] &= next_[:, 1:] != next_[:, :-1]
            seen[busy[:, None], next_] = True
            d = np.full(next_.shape, np.inf, np.float32)
            r, c = np.nonzero(fresh)
            d[r, c] = norms[next_[r, c]] - 2 * np.einsum("kd,kd->k", x[next_[r, c]], queries[busy[r]])
            ids = np.concatenate([best, np.zeros((len(best), next_.shape[1]), best.dtype)], axis=1)
            gaps = np.concatenate([gap, np.full((len(gap), next_.shape[1]), np.inf, np.float32)], axis=1)
            ids[busy, best.shape[1]:], gaps[busy, best.shape[1]:] = next_, d
            fresh_open = np.concatenate([open_, np.ones((len(gap), next_.shape[1]), bool)], axis=1)
            size = min(keep, gaps.shape[1])
            order = np.argpartition(gaps, size - 1, axis=1)[:, :size]
            best, gap, open_ = (np.take_along_axis(v, order, axis=1) for v in (ids, gaps, fresh_open))
            open_ &= np.isfinite(gap)
    order = np.argsort(gap, axis=1)[:, :width]
    return np.where(np.isfinite(np.take_along_axis(gap, order, axis=1)), np.take_along_axis(best, order, axis=1), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared: no null, zero or non-finite vectors."""
    v = F.col("embedding").cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where("vec_id IS NOT NULL").where(good).select(F.col("vec_id").cast("long"), v.alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 8192, links: int = 16,
                       width: int = 200, query_block: int = 32_768, shard_groups: int = 64) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, its own id left out.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the Euclidean distance in double
    precision. Ties go to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no
    part. Vectors are compared with those of the same length. Repeated rows
    count once. An empty table gives no rows.

    Each block of queries goes once to each of at most ``shard_groups`` groups
    of shards, and each graph once to each block: neither is sent for every
    pair of the two, and no task holds more than one block and a few graphs.
    """
    rows = usable(vectors).withColumn("dim", F.size("vector")).distinct()
    # of equal vectors, no answer needs more than the k + 1 smallest ids
    first = rows.withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    classes = materialize(first.groupBy("dim", "vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members")), "vectors")
    sizes = {r["dim"]: r["count"] for r in classes.groupBy("dim").count().collect()}
    asked = materialize(usable(queries).withColumn("dim", F.size("vector")).distinct(), "queries")
    n_queries = asked.count()
    if not sizes or not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = F.create_map(*[F.lit(x) for dim, n in sizes.items() for x in (dim, math.ceil(n / shard_rows))])
    blocks = math.ceil(n_queries / query_block)

    def build(table: pa.Table) -> pa.Table:
        order = np.random.default_rng(7).permutation(table.num_rows)
        table = table.take(pa.array(order))
        x = np.array(table["vector"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        layers = build_graph(x.astype(np.float32), links)
        members = table["members"].combine_chunks()
        return pa.table({"dim": table["dim"][:1], "shard": table["shard"][:1], "vectors": pa.array([x.tobytes()], pa.binary()),
                         "layers": pa.array([[a.astype("<i4").tobytes() for a in layers]], pa.list_(pa.binary())),
                         "members": pa.array([members.to_pylist()], pa.list_(pa.list_(pa.int64())))})

    graphs = (classes.withColumn("shard", F.pmod(F.xxhash64("vector"), shards[F.col("dim")]).cast("int"))
              .groupBy("dim", "shard").applyInArrow(build, "dim int, shard int, vectors binary, layers array<binary>, members array<array<long>>")
              .select("dim", (F.col("shard") % shard_groups).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                      "vectors", "layers", "members"))
    groups = F.least(shards[F.col("dim")], F.lit(shard_groups))
    sent = (asked.where(shards[F.col("dim")].isNotNull())
            .select("dim", F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"),
                    F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each group and block, the queries come first and then the graphs, one after another."""
        place, ids, parts, best = None, [], [], []

        def answers() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(best), 1000):
                out = [(q, m, d) for q, found in zip(ids[at:at + 1000], best[at:at + 1000]) for d, m in found]
                yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in out], kind) for c, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                                 ["query_id", "vec_id", "score"])

        for batch in batches:
            for row, here in enumerate(zip(*(batch[c].to_pylist() for c in ("dim", "group", "block")))):
                if here != place:
                    yield from answers()
                    place, ids, parts, best = here, [], [], []
                if batch["vec_id"][row].is_valid:
                    ids.append(batch["vec_id"][row].as_py())
                    parts.append(np.array(batch["vector"][row].values))
                    best.append([])
                    continue
                x = np.frombuffer(batch["vectors"][row].as_buffer(), float).reshape(-1, here[0])
                layers = [np.frombuffer(a.as_buffer(), "<i4").reshape(-1, 2 * links) for a in batch["layers"][row]]
                members, near_x = batch["members"][row].as_py(), x.astype(np.float32)
                for at in range(0, len(ids), 512):
                    q = np.array(parts[at:at + 512])
                    for n, (v, near) in enumerate(zip(q, search_graph(near_x, layers, q.astype(np.float32), width)), at):
                        near = near[near >= 0]
                        exact = np.sqrt(((x[near] - v) ** 2).sum(axis=1))
                        best[n] = sorted(best[n] + [(d, m) for d, c in zip(exact.tolist(), near) for m in members[c] if m != ids[n]])[:k]
        yield from answers()

    # searching takes long for few bytes: a fixed number of tasks, with room for groups that fall together
    tasks = 2 * blocks * sum(min(math.ceil(n / shard_rows), shard_groups) for n in sizes.values())
    found = (sent.unionByName(graphs, allowMissingColumns=True).repartition(min(tasks, 10_000), "dim", "group", "block")
             .sortWithinPartitions("dim", "group", "block", F.col("vec_id").asc_nulls_last())
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
