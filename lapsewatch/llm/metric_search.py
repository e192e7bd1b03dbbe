"""Exact search for the vectors with the largest inner product, with M-trees.

One more component lifts all vectors to the same length, and queries get a zero there.
The largest inner product is then the smallest Euclidean distance, so a metric tree can
find it. Vectors are dealt out to trees of bounded size. Inner pages hold routing
vectors with their covering radius, leaf pages hold vectors, and both hold each entry's
distance to the routing vector above. A search visits pages by their least possible
distance, and skips entries that the triangle inequality rules out before computing
their distance. Trees and queries meet in the workers: a tree goes there once for every
``VISIT`` blocks of queries, and neither passes through the driver.
"""

from __future__ import annotations

import heapq
import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import stored, table

TREE_ROWS = 16_000
QUERY_BLOCK = 1_000
VISIT = 16  # blocks of queries that one copy of a tree serves
MOST_TASKS = 2_000
PAGE = 128
FANOUT = 16


@dataclass
class Page:
    """Entries of one page: vectors, their distances to the routing vector above, and what they lead to."""

    vectors: np.ndarray
    to_parent: np.ndarray
    radius: np.ndarray | None  # inner pages: covering radius of each child
    targets: np.ndarray  # inner pages: page numbers; leaves: vector ids


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - point).sum(axis=1))


def build(ids: np.ndarray, vectors: np.ndarray, page: int = PAGE, fanout: int = FANOUT) -> list[Page]:
    """The pages of a tree, the root first."""
    pages: list[Page] = []
    rng = np.random.default_rng(1)

    def grow(rows: np.ndarray, above: np.ndarray) -> int:
        number = len(pages)
        pages.append(None)
        if len(rows) <= page:
            pages[number] = Page(vectors[rows], distances(vectors[rows], above), None, ids[rows])
            return number
        chosen = vectors[rng.choice(rows, fanout, replace=False)]
        nearest = np.argmin([distances(vectors[rows], c) for c in chosen], axis=0)
        if np.bincount(nearest).max() == len(rows):  # all the same vector: any split will do
            nearest = np.arange(len(rows)) % fanout
        used = np.unique(nearest)
        shares = [rows[nearest == k] for k in used]
        radius = np.array([distances(vectors[s], chosen[k]).max() for k, s in zip(used, shares)])
        children = np.array([grow(s, chosen[k]) for k, s in zip(used, shares)])
        pages[number] = Page(chosen[used], distances(chosen[used], above), radius, children)
        return number

    grow(np.arange(len(ids)), vectors[0])
    return pages


def search(pages: list[Page], root: np.ndarray, own: int, query: np.ndarray, length: float, k: int) -> list[tuple[float, int]]:
    """The k best (product, id) other than ``own``, ties to smaller ids.

    ``root`` is the vector that the root's distances refer to and ``length`` the squared
    length of all vectors.
    """
    slack = 1e-6 * (1 + np.sqrt(length))  # rounding never rules out an entry that ties
    base = float(query @ query) + length
    best: list[tuple[float, int]] = []  # heap of (product, -id), the worst first
    reach = np.inf
    queue = [(0.0, 0, float(distances(root[None], query)[0]))]
    while queue:
        least, number, above = heapq.heappop(queue)
        if least > reach:
            break
        page = pages[number]
        span = 0.0 if page.radius is None else page.radius
        open_ = np.flatnonzero(np.abs(above - page.to_parent) - span <= reach)
        if page.radius is None:
            products = page.vectors[open_] @ query
            for product, i in zip(products.tolist(), page.targets[open_].tolist()):
                if i != own and (len(best) < k or (product, -i) > best[0]):
                    (heapq.heappush if len(best) < k else heapq.heapreplace)(best, (product, -i))
            if len(best) == k:
                reach = float(np.sqrt(max(base - 2 * best[0][0], 0.0))) + slack
        else:
            away = distances(page.vectors[open_], query)
            for d, r, child in zip(away.tolist(), page.radius[open_].tolist(), page.targets[open_].tolist()):
                if d - r <= reach:
                    heapq.heappush(queue, (max(d - r, 0.0), child, d))
    return [(product, -i) for product, i in sorted(best, reverse=True)]


def _lifted(rows: pd.DataFrame, dims: int, length: float) -> np.ndarray:
    out = np.zeros((len(rows), dims + 1))
    for i, v in enumerate(rows["vector"]):
        out[i, : len(v)] = v
    out[:, dims] = np.sqrt(np.maximum(length - np.square(out).sum(axis=1), 0))
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, tree_rows: int = TREE_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """For every query the k vectors with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers as doubles with
    products below 2**53. A query is never its own result; ties go to smaller ids; fewer
    vectors give fewer results. A shorter vector counts as followed by zeros.
    """
    schema = "query_id bigint, vec_id bigint, score bigint"
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    both = vectors.select("vector").unionByName(queries.select("vector"))
    length, rows, dims = *vectors.agg(F.max(square), F.count(F.lit(1))).first(), both.agg(F.max(F.size("vector"))).first()[0]
    n_queries = queries.count()
    if not rows or not n_queries:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    n_trees, n_blocks = -(-rows // tree_rows), -(-n_queries // query_block)

    def plant(part: pd.DataFrame) -> pd.DataFrame:
        points = _lifted(part, dims, length)
        pages = build(part["vec_id"].to_numpy(), points)
        return pd.DataFrame({"tree": part["tree"].iloc[:1], "pages": [pickle.dumps((points[0], pages))]})

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        points = _lifted(part, dims, 0.0)
        return pd.DataFrame({"block": part["block"].iloc[:1], "queries": [pickle.dumps((part["vec_id"].tolist(), points))]})

    def ask(tree: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(tree):
            root, pages = pickle.loads(tree["pages"].iloc[0])
            for ids, points in map(pickle.loads, asked["queries"]):
                found += [(q, i, int(score)) for q, point in zip(ids, points) for score, i in search(pages, root, q, point, length, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    trees = stored(vectors.select("vec_id", "vector", spread(n_trees).alias("tree")).groupBy("tree").applyInPandas(plant, "tree int, pages binary"))
    blocks = queries.select("vec_id", "vector", spread(n_blocks).alias("block")).groupBy("block").applyInPandas(pack, "block int, queries binary")
    # A stated set of queries meets all vectors. A join could broadcast the trees, whose files are
    # far smaller than the trees themselves where vectors are alike; grouping both sides never does.
    n_visits = -(-n_blocks // VISIT)
    tasks = min(n_trees * n_visits, MOST_TASKS)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    served = trees.withColumn("visit", each(n_visits)).repartition(tasks, "tree", "visit")
    asking = blocks.withColumn("visit", F.floor(F.col("block") / VISIT).cast("int")).withColumn("tree", each(n_trees)).repartition(tasks, "tree", "visit")
    found = served.groupBy("tree", "visit").cogroup(asking.groupBy("tree", "visit")).applyInPandas(ask, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component x of ``embedding`` as floor(scale * x).

    Vectors that are null, empty, or hold a null or a component that is not finite are left out.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
    return rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale).cast("double")).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
