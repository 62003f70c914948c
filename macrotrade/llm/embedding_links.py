"""Near-duplicate embeddings: all pairs above a cosine, found by walking two cover trees.

A cover tree is a hierarchy of nodes, each a centre with the vectors around it. A node's
children lie at least half its radius apart and cover all of its vectors, and so on down
to leaves, whose vectors all link to their centre. Two trees are walked together from
their roots: when the distance of two centres less both radii is beyond the linking
distance, nothing in the two nodes can link and the pair is dropped.

The upper levels are spread over the cluster. As long as a cell has more vectors than one
task takes, it is split around centres drawn from it. Pairs of cells follow the splits and
are dropped by the same bound, and each pair that is left is one task, which builds the
lower levels and walks them. No pair is lost: every bound uses the radius that the vectors
of a node really have.

Equal vectors are one vector with a number of copies, so copies form no pairs. In a leaf
all vectors are connected through the centre, so one link is enough to join two leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade.llm.corpus import written
from macrotrade.llm.simhash import components
from macrotrade.session import ship_package

CELL = 8192
CENTRES = 64  # expected in a cell that is split
ROWS_PER_TASK = 100_000
AT_ONCE = 512
ROUNDING = 1e-7  # more than the error of a distance computed from a cosine


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def cosine_at(distance: float) -> float:
    return 1 - distance ** 2 / 2


class Node(NamedTuple):
    centre: int
    rows: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(units: np.ndarray, rows: np.ndarray, cosine: float) -> Node:
    """The cover tree of some rows of ``units``; in a leaf all are within ``cosine`` of the first."""
    near = units[rows] @ units[rows[0]]
    radius = float(distance(near.min()))
    if near.min() >= cosine or len(rows) == 1:
        return Node(int(rows[0]), rows, radius, [])
    reach = float(distance(cosine))
    while 2 * reach < radius:
        reach *= 2
    return Node(int(rows[0]), rows, radius,
                [cover_tree(units, own, cosine) for own in net(units, rows, cosine_at(reach) + 1e-12)])


def net(units: np.ndarray, rows: np.ndarray, cosine: float) -> Iterator[np.ndarray]:
    """Rows around centres that are farther from each other than ``cosine``; a centre comes first."""
    while len(rows):
        some = rows[:AT_ONCE]
        covers = units[some] @ units[some].T >= cosine
        np.fill_diagonal(covers, True)
        chosen, covered = [], np.zeros(len(some), bool)
        for i in range(len(some)):
            if not covered[i]:
                chosen.append(i)
                covered |= covers[i]
        near = units[rows] @ units[some[chosen]].T
        near[chosen, np.arange(len(chosen))] = 2  # a centre is its own
        best, inside = near.argmax(axis=1), near.max(axis=1) >= cosine
        near_first = np.lexsort((-near[np.arange(len(rows)), best], best))
        near_first = near_first[inside[near_first]]
        yield from np.split(rows[near_first], np.flatnonzero(np.diff(best[near_first])) + 1)
        rows = rows[~inside]


class Walk:
    """Links within one tree or between two, as counts per row and pairs that connect them."""

    def __init__(self, units: np.ndarray, copies: np.ndarray, cosine: float):
        self.units, self.copies, self.cosine = units, copies, cosine
        self.reach = float(distance(cosine)) + ROUNDING
        self.n = np.zeros(len(units), np.int64)
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def run(self, a: Node, b: Node) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            if not a.children and not b.children:
                self.compare(a, b)
                continue
            left, right = a.children or [a], b.children or [b]
            far = np.array([x.radius for x in right]) + self.reach
            centres = self.units[[x.centre for x in right]]
            for i in range(0, len(left), AT_ONCE):
                some = left[i:i + AT_ONCE]
                apart = distance(self.units[[x.centre for x in some]] @ centres.T)
                near = apart <= far + np.array([[x.radius] for x in some])
                for j, k in zip(*map(np.ndarray.tolist, np.nonzero(near))):
                    if a is not b or i + j <= k:
                        todo.append((some[j], right[k]))

    def compare(self, a: Node, b: Node) -> None:
        if a is b:
            if len(a.rows) == 1:
                return
            self.pairs.append((a.rows[1:], np.full(len(a.rows) - 1, a.centre)))
        joined = a is b
        for i in range(0, len(a.rows), AT_ONCE):
            rows = a.rows[i:i + AT_ONCE]
            linked = self.units[rows] @ self.units[b.rows].T >= self.cosine
            if a is b:
                linked[np.arange(len(rows)), np.arange(i, i + len(rows))] = False
            self.n[rows] += linked @ self.copies[b.rows]
            if a is not b:
                self.n[b.rows] += self.copies[rows] @ linked
            if not joined and linked.any():
                one, other = np.unravel_index(linked.argmax(), linked.shape)
                self.pairs.append((rows[[one]], b.rows[[other]]))
                joined = True


def walk_cells(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The vectors of two cells, or of one, to (id, other, n): links to follow, and counts of links."""
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        units, ids = unit(cells["vector"]), cells["id"].to_numpy()
        walk = Walk(units, cells["copies"].to_numpy(), cosine)
        trees = [cover_tree(units, np.flatnonzero(cells["side"] == side), cosine) for side in sorted(cells["side"].unique())]
        walk.run(trees[0], trees[-1])
        one, other = (np.concatenate([np.zeros(0, np.int64), *rows]) for rows in zip(*walk.pairs)) \
            if walk.pairs else (np.zeros(0, np.int64),) * 2
        some = np.flatnonzero(walk.n)
        return pd.DataFrame({"id": np.append(ids[one], ids[some]), "other": np.append(ids[other], ids[some]),
                             "n": np.append(np.zeros(len(one), np.int64), walk.n[some])})
    return run


def nearest_centre(rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """Rows of a cell with the nearest of its centres and the distance; near ties are spread."""
    kept = rows[["id", "copies", "vector"]]
    if not len(rows):
        return kept.assign(cell=kept["id"], apart=0.0)
    targets = unit(centres["vector"])
    ids = centres["id"].to_numpy()
    best, apart = [], []
    for i in range(0, len(rows), 4096):
        near = unit(rows["vector"].iloc[i:i + 4096]) @ targets.T
        mixed = (rows["id"].to_numpy()[i:i + 4096, None] + 1) * (ids + 1) * 0x9E3779B1 % 1000003
        best.append((near + mixed * 1e-15).argmax(axis=1))
        apart.append(distance(near[np.arange(len(near)), best[-1]]))
    return kept.assign(cell=ids[np.concatenate(best)], apart=np.concatenate(apart))


def pairs_of_cells(vectors: DataFrame, cosine: float, most: int) -> tuple[DataFrame, DataFrame]:
    """Vectors (id, copies, vector) in cells of ``most`` at most, and the pairs of cells that may link.

    ``vectors`` come in a cell for each kind; these have negative names, later ones that of their centre.
    """
    kind = next(f.dataType.simpleString() for f in vectors.schema if f.name == "vector")
    shape = F.count(F.lit(1)).alias("size"), F.min("id").alias("one")
    cells = written(vectors.groupBy("cell").agg(*shape).select(
        "cell", F.col("cell").alias("parent"), "size", "one", F.lit(None).cast("double").alias("radius"),
        F.lit(None).cast(kind).alias("centre")), "cells")
    pairs = cells.select(F.col("cell").alias("a"), F.col("cell").alias("b"))
    is_large, level = F.col("size") > most, 0
    while cells.filter(is_large).limit(1).count():
        level += 1
        large = vectors.join(cells.filter(is_large).select(
            "cell", "size", "one", F.ceil(F.col("size") / ROWS_PER_TASK).alias("tasks")), "cell")
        drawn = (F.pmod(F.xxhash64("id", F.lit(level)), F.col("size")) < CENTRES) | (F.col("id") == F.col("one"))
        centres = written(large.filter(drawn).select("cell", "id", "vector", "tasks"), "centres")
        dealt = centres.withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))).drop("tasks")
        moved = written(large.withColumn("task", F.pmod(F.xxhash64("id"), F.col("tasks"))).drop("tasks", "size", "one")
                        .groupBy("cell", "task").cogroup(dealt.groupBy("cell", "task"))
                        .applyInPandas(nearest_centre, f"id long, copies long, vector {kind}, cell long, apart double"), "moved")
        split = moved.groupBy("cell").agg(*shape, F.max("apart").alias("radius")).join(
            centres.select(F.col("id").alias("cell"), F.col("cell").alias("parent"), F.col("vector").alias("centre")), "cell")
        vectors = (vectors.join(cells.filter(~is_large).select("cell"), "cell", "left_semi")
                   .unionByName(moved.drop("apart")))
        cells = written(cells.filter(~is_large).withColumn("parent", F.col("cell"))
                        .unionByName(split.select(*cells.columns)), "cells")
        side = lambda s: cells.select(F.col("parent").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ("cell", "radius", "centre")])
        both = pairs.join(side("a"), "a").join(side("b"), "b").filter("a != b OR a_cell <= b_cell")
        pairs = written(both.filter(may_meet(cosine)("a_centre", "b_centre", "a_radius", "b_radius"))
                        .select(F.col("a_cell").alias("a"), F.col("b_cell").alias("b")), "pairs")
    return vectors, pairs


def may_meet(cosine: float) -> Callable[..., Column]:
    """Whether two cells can hold vectors that link; those that were never split off may."""
    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series, a_radius: pd.Series, b_radius: pd.Series) -> pd.Series:
        reach = a_radius + b_radius + distance(cosine) + 2 * ROUNDING
        return pd.Series([x is None or y is None or bool(distance(np.dot(*unit([x, y]))) <= most)
                          for x, y, most in zip(a, b, reach)])
    return near


def link_vectors(rows: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                 within: str = "label", most: int = CELL) -> DataFrame:
    """Each row's ``key``, its number of links ``n_links`` and its ``component``.

    Rows link when their ``within`` is equal and their vectors are equally long with a
    cosine of ``cosine`` or more. Null and zero vectors, those with a null or non-finite
    component, and rows without ``within`` have no links. ``component`` is the smallest key
    reachable by links, a row's own included; rows with a null key take part. Repeated rows
    link with each other. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    ship_package(spark)
    rows = rows.select(F.col(key).alias("key"), F.col(within).alias("kind"), F.col(vector).alias("vector"))
    valid = rows.filter(F.col("kind").isNotNull() & usable(F.col("vector")))
    kinds = written(valid.select("kind", F.size("vector").alias("size")).distinct()
                    .withColumn("cell", -1 - F.monotonically_increasing_id()), "kinds")
    distinct = valid.groupBy("kind", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first"))
    distinct = written(distinct.withColumn("id", F.monotonically_increasing_id()), "vectors")
    placed = distinct.withColumn("size", F.size("vector")).join(kinds, ["kind", "size"]).select("id", "copies", "vector", "cell")
    vectors, pairs = pairs_of_cells(placed, cosine, most)
    sides = F.inline(F.array(*[F.struct(F.col(s).alias("cell"), F.lit(i).alias("side")) for i, s in enumerate("ab")]))
    sides = pairs.select("a", "b", sides).filter("side = 0 OR a != b")
    found = written(vectors.join(sides, "cell").groupBy("a", "b")
                    .applyInPandas(walk_cells(cosine), "id long, other long, n long"), "found")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = components(found.select(F.col("id").alias("a"), F.col("other").alias("b"))).select(F.col("node").alias("id"), "root")
    rooted = (distinct.join(counts, "id", "left").join(roots, "id", "left").select(
        "kind", "vector", "first", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    named = rooted.join(firsts, "root").select("kind", "vector", "n_links", "component")
    return (rows.join(named, ["kind", "vector"], "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "key").alias("component")))
