"""Nearest vectors by inner product, with multiprobe p-stable hashing.

Each table cuts space into cells by random projections. A query visits its own
cell and the neighbouring ones it most likely shares with near vectors, and
what the visited cells hold is compared exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.sources.scratch import stored

TABLES, PROJECTIONS, WIDTH, PROBES = 10, 3, 1.0, 12
BLOCK = 2048
KEPT_ROWS = 500_000


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def components(vectors: DataFrame) -> type:
    """The type that holds the vectors' components exactly."""
    return np.float32 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64


class Cells:
    """Random cells of ``TABLES`` tables. Vectors are scaled by the largest
    norm and get one more coordinate that makes them unit length, so that the
    nearest vector has the largest inner product."""

    def __init__(self, dimension: int, norm: float):
        rng = np.random.default_rng(20)
        self.norm = norm
        self.directions = rng.normal(size=(dimension + 1, TABLES * PROJECTIONS))
        self.shifts = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
        self.steps = np.array(list(product((-1, 0, 1), repeat=PROJECTIONS)))

    def places(self, x: np.ndarray) -> np.ndarray:
        return ((x @ self.directions + self.shifts) / WIDTH).reshape(len(x), TABLES, PROJECTIONS)

    def codes(self, cells: np.ndarray) -> np.ndarray:
        """One number for the table and its cell."""
        return ((cells + 512).clip(0, 1023) * 1024 ** np.arange(PROJECTIONS)).sum(-1) + 1024 ** PROJECTIONS * np.arange(TABLES).reshape(TABLES, *[1] * (cells.ndim - 3))

    def of_vectors(self, x: np.ndarray) -> np.ndarray:
        x = x / self.norm
        rest = np.sqrt(np.maximum(1 - (x * x).sum(1), 0))
        return self.codes(np.floor(self.places(np.column_stack([x, rest]))).astype(np.int64))

    def of_queries(self, x: np.ndarray) -> np.ndarray:
        """Cells in order of estimated success: a step to a neighbouring cell
        costs the squared distance to it."""
        x = x / np.sqrt((x * x).sum(1, keepdims=True))
        place = self.places(np.column_stack([x, np.zeros(len(x))]))
        cell = np.floor(place)
        inside = place - cell
        cost = np.stack([inside ** 2, np.zeros_like(inside), (1 - inside) ** 2], -1)
        total = sum(cost[:, :, j, :][:, :, self.steps[:, j] + 1] for j in range(PROJECTIONS))
        best = np.argsort(total, axis=-1, kind="stable")[:, :, :PROBES]
        return self.codes((cell[:, :, None, :] + self.steps[best]).astype(np.int64)).reshape(len(x), -1)


def in_cells(vectors: DataFrame, cells: Cells, queries: bool) -> DataFrame:
    """cell, ids and vectors: blocks of about ``BLOCK`` rows of one cell. A cell
    with more rows is dealt over as many blocks as it needs, by a hash of the ids."""
    stored_as = components(vectors)

    def codes(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            x = matrix(part.column("embedding"))
            yield part, cells.of_queries(x) if queries else cells.of_vectors(x)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, code in codes(batch):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(code, return_counts=True)], ["cell", "n"])

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, code in codes(batch):
                row = pa.array(np.repeat(np.arange(len(code)), code.shape[1]))
                raw = pa.array([r.tobytes() for r in matrix(part.column("embedding")).astype(stored_as)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(code.ravel()), part.column("id").take(row), raw.take(row)], ["cell", "id", "vector"])

    large = vectors.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") > BLOCK)
    rows = vectors.mapInArrow(assign, "cell long, id long, vector binary").join(large, "cell", "left")
    block = F.coalesce(F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)), F.lit(0))
    held = rows.groupBy("cell", block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("held"))
    return held.select("cell", F.col("held.id").alias("ids"), F.col("held.vector").alias("vectors"))


def in_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """block, ids and vectors: all rows, dealt over the blocks by a hash of the ids."""
    stored_as = components(vectors)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = pa.array([r.tobytes() for r in matrix(batch.column("embedding")).astype(stored_as)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id"), raw], ["id", "vector"])

    held = (vectors.select("id", "embedding").mapInArrow(pack, "id long, vector binary")
            .groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("held")))
    return held.select("block", F.col("held.id").alias("ids"), F.col("held.vector").alias("vectors"))


def best_of(query: np.ndarray, found: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best distinct finds."""
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])
    query, found, score = query[new], found[new], score[new]
    top = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[top], found[top], score[top]


def by_query(query: np.ndarray, found: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    """One row a query, with its finds as lists. Rows of a query are adjacent."""
    ids, starts = np.unique(query, return_index=True)
    ends = pa.array(np.append(starts, len(query)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(ids), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (found, score))], ["query", "found", "score"])


def compared(pairs: DataFrame, dimension: int, types: tuple[type, type], k: int) -> DataFrame:
    """query, found and score (lists): the best finds of each query in pairs of blocks."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for batch in batches:
            for qi, qv, ci, cv in zip(*(batch.column(c) for c in ("query_ids", "query_vectors", "ids", "vectors")), strict=True):
                qi, ci = qi.values.to_numpy(), ci.values.to_numpy()
                q, c = (np.frombuffer(b"".join(v.as_py()), t).reshape(-1, dimension).astype(np.float64) for v, t in zip((qv, cv), types, strict=True))
                near = q @ c.T
                least = np.partition(near, -k, axis=1)[:, -k, None] if len(c) > k else np.full((len(q), 1), -np.inf)
                a, b = np.nonzero(near >= least - 1e-9)
                score = (q[a] * c[b]).sum(1)  # the same for equal vectors, which a matrix product does not promise
                held = [np.concatenate(x) for x in zip(held, (qi[a], ci[b], score), strict=True)]
                if len(held[0]) > KEPT_ROWS:
                    held = list(best_of(*held, k))
                    if len(held[0]) > KEPT_ROWS // 2:
                        yield by_query(*held)
                        held = [x[:0] for x in held]
        yield by_query(*best_of(*held, k))

    return pairs.mapInArrow(run, "query long, found array<long>, score array<double>")


def merged(finds: DataFrame, k: int) -> DataFrame:
    """query, found and score: the k best finds of each query, one a row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for batch in batches:
            sizes = batch.column("found").value_lengths().to_numpy()
            new = (np.repeat(batch.column("query").to_numpy(), sizes), *(batch.column(c).flatten().to_numpy() for c in ("found", "score")))
            held = list(best_of(*(np.concatenate(x) for x in zip(held, new, strict=True)), k))
            if len(held[0]):
                done = held[0] < held[0][-1]  # the last query may go on in the next batch
                yield pa.RecordBatch.from_arrays([pa.array(x[done]) for x in held], ["query", "found", "score"])
                held = [x[~done] for x in held]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["query", "found", "score"])

    return finds.repartition("query").sortWithinPartitions("query").mapInArrow(run, "query long, found long, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query, itself not
    counted: query_id, rank (from 1), vec_id, score. Ties go to the smaller id.

    Both tables have vec_id and embedding (lists of one length). Null and zero
    vectors, and those with a null or non-finite component, take no part. Equal
    vectors are indexed once, with the k + 1 smallest ids that can matter.
    Rows that repeat a vec_id count once if their vectors are equal. Every row
    is indexed; the cells visited find about 95 % of the true neighbours even
    among random directions. A query whose cells hold fewer than k others is
    compared with every vector, so it gets k rows whenever there are as many.
    No usable vectors give no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))

    all_, asked = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    size, longest, count = all_.agg(F.max(F.size("embedding")), F.max(norm), F.count(F.lit(1))).first()
    if size is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    cells = Cells(size, longest)
    first = all_.distinct().withColumn("n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    classes = first.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("members"))
    blocks = in_cells(classes.select("id", "embedding"), cells, False)
    asked = asked.distinct().select(F.col("vec_id").alias("id"), "embedding")
    types = components(asked), components(all_)

    def ranked(pairs: DataFrame) -> DataFrame:
        # k + 1 groups of equal vectors hold a query's k nearest even if it is in one.
        found = merged(compared(pairs, size, types, k + 1), k + 1).join(classes.select(F.col("id").alias("found"), "members"), "found")
        rows = found.select("query", "score", F.explode("members").alias("vec_id")).where("query != vec_id").distinct()
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            F.col("query").alias("query_id"), "rank", "vec_id", "score")

    near = stored(ranked(in_cells(asked, cells, True).toDF("cell", "query_ids", "query_vectors").join(blocks, "cell")), "neighbours")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = stored(asked.join(full, "id", "left_anti"), "neighbours")
    left = short.count()
    if not left:
        return near
    parts = -(-count // BLOCK)
    everywhere = in_blocks(short, -(-left // BLOCK)).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    rest = ranked(everywhere.join(in_blocks(classes, parts), "block"))
    return near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(rest)
