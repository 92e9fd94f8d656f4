"""Near-duplicate embeddings by hashing to the E8 lattice.

Several random projections map each vector to eight dimensions, where the nearest E8
lattice point names its cell. A vector is also placed in the neighbouring cells closest to it.
Vectors that share a cell are compared by cosine in double precision, block by block.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castellan.llm.tables import (broadcast_if_small, connected_components, in_blocks, read_table,
                                   stored)
from castellan.llm.words import mix64

COSINE = 0.93
TABLES = 5
NEIGHBOURS = 3
# Cell width against projected unit vectors: a pair at cosine 0.93 shares a cell of one table
# with probability 0.8, and of one of five tables with 0.9997.
WIDTH = 1.4
BLOCK = 2048


def _d8(x: np.ndarray) -> np.ndarray:
    """Nearest point with integer coordinates of even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest point of E8: the even-sum integers and their shift by one half."""
    whole, half = _d8(x), _d8(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


def shortest_e8() -> np.ndarray:
    """The 240 lattice vectors that lead to neighbouring cells."""
    pairs = [[s * (k == i) + t * (k == j) for k in range(8)]
             for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0]
    return np.array(pairs + halves)


def cell_keys(vectors: np.ndarray, labels: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """(vector, table, own and neighbouring cell): 64-bit names of lattice cells."""
    keys = []
    for table in range(TABLES):
        turn = np.random.Generator(np.random.PCG64([table, vectors.shape[1]])).normal(
            size=(vectors.shape[1], 8)) / WIDTH
        spot = vectors @ turn
        own = nearest_e8(spot)
        near = np.argpartition(-((spot - own) @ steps.T), NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        points = np.concatenate([own[:, None], own[:, None] + steps[near]], axis=1)
        key = np.broadcast_to(mix64(labels.astype(np.int64).view(np.uint64)
                                    + np.uint64(table << 40 | vectors.shape[1]))[:, None], points.shape[:2])
        for axis in range(8):
            key = mix64(key + (2 * points[:, :, axis]).astype(np.int64).view(np.uint64))
        keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and their cells; vectors without a direction or label are left out."""
    steps = shortest_e8()
    for batch in batches:
        rows: dict[int, list] = {}
        for vec_id, values, label in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            if label is None or not values.is_valid or values.values.null_count:
                continue
            vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if len(vector) and np.isfinite(vector).all() and vector.any():
                vector = vector / np.abs(vector).max()
                rows.setdefault(len(vector), []).append((vec_id, label, vector / np.sqrt(vector @ vector)))
        for same in rows.values():
            ids, labels, vectors = (np.array(x) for x in zip(*same))
            cells = cell_keys(vectors, labels, steps)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([v.tobytes() for v in vectors], pa.binary()),
                 pa.array(list(cells.reshape(len(ids), -1)), pa.list_(pa.int64()))],
                ["vec_id", "vector", "cells"])


def _first_met(cells: np.ndarray, i: np.ndarray, j: np.ndarray, table: int, cell: int) -> np.ndarray:
    """Whether this cell is the first that both vectors of each pair share."""
    first = np.ones(len(i), dtype=bool)
    for t in range(table + 1):
        left = np.flatnonzero(first)
        same = cells[i[left], t][:, :, None] == cells[j[left], t][:, None, :]
        if t < table:
            first[left] = ~same.any(axis=(1, 2))
        else:
            low = np.where(same.any(axis=2), cells[i[left], t], np.iinfo(np.int64).max).min(axis=1)
            first[left] = low == cell
    return first


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Per vector the links first met in this lot of cells, and the smallest vector it reaches."""
    rows = rows.sort_values(["cell", "pair", "vec_id"], kind="stable")
    ids, part, pair = (rows[c].to_numpy() for c in ("vec_id", "part", "pair"))
    cell, slot = rows["cell"].to_numpy(), rows["slot"].to_numpy()
    vectors, out = rows["vector"].to_numpy(), []
    cells = np.stack([np.asarray(c) for c in rows["cells"]]).reshape(len(rows), TABLES, NEIGHBOURS + 1)
    cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (pair[1:] != pair[:-1])) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
        block = np.frombuffer(b"".join(vectors[a:b])).reshape(b - a, -1)
        i, j = np.nonzero(np.triu(block @ block.T >= COSINE, 1))
        if part[a:b].min() != part[a:b].max():   # two parts of a large cell: only pairs across
            across = part[a + i] != part[a + j]
            i, j = i[across], j[across]
        if not len(i):
            continue
        low = np.arange(b - a)
        while True:
            before = low.copy()
            np.minimum.at(low, j, low[i])
            np.minimum.at(low, i, low[j])
            if (low == before).all():
                break
        counted = _first_met(cells[a:b], i, j, int(slot[a]) // (NEIGHBOURS + 1), int(cell[a]))
        links = np.bincount(np.concatenate([i[counted], j[counted]]), minlength=b - a)
        met = np.unique(np.concatenate([i, j]))
        out.append(pd.DataFrame({"vec_id": ids[a:b][met], "low": ids[a:b][low[met]], "n": links[met]}))
    return pd.concat(out) if out else pd.DataFrame({"vec_id": [], "low": [], "n": []}).astype("int64")


def linked_embeddings(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors with equal labels are linked at a cosine of 0.93 or more. Vectors that are null,
    empty or zero, hold null or non-finite components, or have no label are linked with
    nothing, and vectors of different lengths never are. component_id is the smallest vec_id
    reachable by links; kept marks it. A row without a vec_id is linked with nothing; rows that
    repeat a vec_id share one result. Other columns never matter; an empty table gives an empty result. A cell of more than 2048 vectors is compared
    in pairs of parts, so no task holds a whole large cell.
    """
    placed = stored(vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"))
                    .mapInArrow(_place, "vec_id long, vector binary, cells array<long>"), "lattice-placed")
    members = placed.select("vec_id", F.posexplode("cells").alias("slot", "cell"))
    found = stored(in_blocks(members, "cell", "vec_id", BLOCK).join(placed, "vec_id").groupBy("lot")
                   .applyInPandas(_compare, "vec_id long, low long, n long"), "lattice-links")
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    linked = stored(links.join(parts, links["vec_id"] == parts["node"], "left")
                    .select("vec_id", "n_links", "component"), "lattice-components")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(broadcast_if_small(linked), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")))


def embedding_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Linked groups among all embeddings of a folder."""
    return linked_embeddings(read_table(spark, folder, "embeddings"))
