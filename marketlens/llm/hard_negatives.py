"""Hard negatives for contrastive training: exact searches of packed R-trees by inner product."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Vectors of a leaf box, boxes under one of the level above, and vectors of a whole tree.
LEAF, FAN, TREE = 128, 16, 16384
#: Vectors that one task searches, and anchors that it searches for at once.
SHARD = 4 * TREE
ANCHORS = 1024
_NONE = -(1 << 62)
_TREES = "label long, size int, ids array<long>, vectors array<int>"
_FOUND = "anchor_id long, positive_id long, positive_score long, id long, score long"


def packing_order(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Sort-tile-recursive order: sort by a coordinate, cut into slabs, and order each slab by the next one.

    Coordinates that vary most come first, so that the boxes get small where it matters.
    """
    coordinates = np.argsort(-vectors.var(axis=0), kind="stable") if len(vectors) else []

    def tile(rows: np.ndarray, at: int) -> np.ndarray:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or at == len(coordinates):
            return rows
        slabs = int(np.ceil(round(leaves ** (1 / (len(coordinates) - at)), 9)))
        rows = rows[np.argsort(vectors[rows, coordinates[at]], kind="stable")]
        step = leaf * -(-leaves // slabs)
        return np.concatenate([tile(rows[i: i + step], at + 1) for i in range(0, len(rows), step)])

    return tile(np.arange(len(vectors)), 0)


def _widened(vectors: np.ndarray, size: int) -> np.ndarray:
    """Shorter vectors filled up with zeros, which adds nothing to an inner product."""
    return np.pad(vectors, ((0, 0), (0, size - vectors.shape[1]))) if vectors.shape[1] < size else vectors


class PackedTree:
    """Vectors of one label in packing order, with the bounding boxes of every level."""

    def __init__(self, label: int, ids: np.ndarray, vectors: np.ndarray):
        self.label, self.ids, self.vectors = label, ids, vectors.astype(np.float64)
        self.norm = np.sqrt((self.vectors ** 2).sum(axis=1).max())
        self.boxes = [(np.minimum.reduceat(self.vectors, at), np.maximum.reduceat(self.vectors, at)) for at in [np.arange(0, len(ids), LEAF)]]
        while len(self.boxes[-1][0]) > FAN:
            low, high = self.boxes[-1]
            at = np.arange(0, len(low), FAN)
            self.boxes.append((np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def search(self, anchors: np.ndarray, best: Best, chosen: np.ndarray) -> None:
        """Offer ``best`` every vector that can be among the results of its ``chosen`` searches.

        Boxes wait in a queue, highest possible score first.  A box gives an
        interval for the inner product; searches leave it out if the interval
        misses their window or ends strictly below their last kept score, and a
        box that no search needs is dropped with everything in it.
        """
        size = max(anchors.shape[1], self.vectors.shape[1])
        anchors, vectors = _widened(anchors, size), _widened(self.vectors, size)
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        norm = np.sqrt((anchors ** 2).sum(axis=1).max())
        exact = np.float64 if norm * self.norm < 1 << 53 else np.int64
        slack = 1e-12 * size * norm * self.norm  # rounding must not make an interval too short
        owner = best.anchor[chosen]
        queue = []

        def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            return np.flatnonzero((most[owner] >= best.least[chosen]) & (least[owner] <= best.high[chosen]))

        def add(level: int, begin: int, end: int) -> None:
            low, high = (_widened(side[begin:end], size).T for side in self.boxes[level])
            least, most = above @ low + below @ high - slack, above @ high + below @ low + slack
            for i in range(least.shape[1]):
                live = needed(least[:, i], most[:, i])
                if len(live):
                    reach = np.minimum(most[owner[live], i], best.high[chosen[live]]).max()
                    heappush(queue, (-reach, level, begin + i, least[:, i], most[:, i]))

        add(len(self.boxes) - 1, 0, len(self.boxes[-1][0]))
        while queue:
            _, level, node, least, most = heappop(queue)
            live = needed(least, most)
            if not len(live):
                continue
            if level:
                add(level - 1, node * FAN, min((node + 1) * FAN, len(self.boxes[level - 1][0])))
                continue
            rows, row = np.unique(owner[live], return_inverse=True)
            leaf = slice(node * LEAF, (node + 1) * LEAF)
            scores = (anchors[rows].astype(exact) @ vectors[leaf].astype(exact).T)[row]
            searches, ids = chosen[live], self.ids[leaf]
            fits = (scores >= best.least[searches, None]) & (scores <= best.high[searches, None]) & (ids != best.own[searches, None])
            search, at = np.nonzero(fits)
            if len(search):
                best.offer(searches[search], scores[search, at].astype(np.int64), ids[at])


class Best:
    """The ``k`` highest scores of each search so far, ties by smaller id.

    A search has an anchor, its own id, which it never finds, and a window of scores.
    """

    def __init__(self, k: int, anchor: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.k, self.anchor, self.own, self.high = k, anchor, own, high
        self.least = low.copy()
        self.scores = np.full((len(anchor), k), _NONE)
        self.ids = np.full((len(anchor), k), np.iinfo(np.int64).max)

    def offer(self, search: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        rows = np.unique(search)
        searches = np.concatenate([np.repeat(rows, self.k), search])
        scores = np.concatenate([self.scores[rows].ravel(), score])
        ids = np.concatenate([self.ids[rows].ravel(), found])
        order = np.lexsort((ids, -scores, searches))
        at = order[np.searchsorted(searches[order], rows)[:, None] + np.arange(self.k)]
        self.scores[rows], self.ids[rows] = scores[at], ids[at]
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])


def score_window(score: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers from ``low`` to ``high`` percent of ``score``, both included."""
    whole, rest = np.divmod(score, 100)
    return whole * low - (-rest * low // 100), whole * high + rest * high // 100


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), sizes.max(initial=0)), np.int32)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return rows


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees of at most TREE vectors from rows that are sorted by label."""
    def packed(held: list[tuple]) -> pa.RecordBatch:
        size = max(part.shape[1] for _, _, part in held)
        vectors, ids = np.concatenate([_widened(part, size) for _, _, part in held]), np.concatenate([ids for _, ids, _ in held])
        order = packing_order(vectors)
        return pa.RecordBatch.from_pylist(
            [{"label": held[0][0], "size": size, "ids": ids[order], "vectors": vectors[order].ravel()}],
            pa.schema([("label", pa.int64()), ("size", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.int32()))]))

    held, count = [], 0
    for batch in batches:
        labels, ids = batch.column("label").to_numpy(), batch.column("vec_id").to_numpy()
        vectors = _matrix(batch.column("vector"))
        at = 0
        while at < len(labels):
            if held and (held[0][0] != labels[at] or count == TREE):
                yield packed(held)
                held, count = [], 0
            end = at + min(int(np.searchsorted(labels[at:], labels[at], side="right")), TREE - count)
            held.append((int(labels[at]), ids[at:end], vectors[at:end]))
            count, at = count + end - at, end
    if held:
        yield packed(held)


def _searches(same_label: bool, k: int, low: int, high: int):
    """Search the trees of each shard, which come first, for the blocks of anchors that follow them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, trees = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                value = {name: batch.column(name)[row] for name in batch.schema.names}
                if value["shard"].as_py() != shard:
                    shard, trees = value["shard"].as_py(), []
                if value["ids"].is_valid:
                    vectors = value["vectors"].values.to_numpy().reshape(-1, value["size"].as_py())
                    trees.append(PackedTree(value["label"].as_py(), value["ids"].values.to_numpy(), vectors))
                elif trees:
                    yield search(trees, value["anchors"].values)

    def search(trees: list[PackedTree], rows: pa.StructArray) -> pa.RecordBatch:
        ids, labels = rows.field("vec_id").to_numpy(), rows.field("label").to_numpy()
        positives = rows.field("positives")
        anchor = np.repeat(np.arange(len(ids)), positives.value_lengths().to_numpy())
        positive = positives.flatten()
        positive_ids, scores = positive.field("id").to_numpy(), positive.field("score").to_numpy()
        every = np.full(len(anchor), _NONE), np.full(len(anchor), -_NONE)
        best = Best(k, anchor, ids[anchor], *(every if same_label else score_window(scores, low, high)))
        anchors = _matrix(rows.field("vector")).astype(np.float64)
        for tree in trees:
            chosen = np.flatnonzero((labels[anchor] == tree.label) == same_label)
            if len(chosen):
                tree.search(anchors, best, chosen)
        at, place = np.nonzero(best.scores > _NONE)
        columns = ids[anchor[at]], positive_ids[at], scores[at], best.ids[at, place], best.scores[at, place]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return run


def _blocks(anchors: DataFrame) -> DataFrame:
    """Rows ``vec_id, label, vector, positives`` gathered into blocks of at most ANCHORS."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.StructArray] = []
        for batch in batches:
            for at in range(0, batch.num_rows, ANCHORS):
                part = batch.slice(at, ANCHORS).to_struct_array()
                if held and sum(map(len, held)) + len(part) > ANCHORS:
                    yield block(held)
                    held = []
                held.append(part)
        if held:
            yield block(held)

    def block(held: list[pa.StructArray]) -> pa.RecordBatch:
        rows = pa.concat_arrays(held)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)], ["anchors"])

    return anchors.mapInArrow(gather, f"anchors array<{anchors.schema.simpleString()}>")


def _top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each search over all shards."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Rows ``vec_id, label, vector`` that take part, with every component ``floor(scale * x)``.

    Left out are null ids and labels, null vectors, vectors with a null or
    non-finite component, and vectors so long that an inner product would not
    fit a long.  Of rows with the same id, the smallest stays.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    short = known.select("vec_id", F.col("label").cast("long"), whole.alias("vector")).where(squares < float(1 << 62))
    return short.groupBy("vec_id").agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"))).alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``rows`` has ``vec_id`` (whole number), ``label`` (whole number) and
    ``embedding`` (array of numbers); ``anchors`` is a condition on ``vec_id``.
    A score is the inner product of integer vectors (see ``integer_vectors``).
    An anchor's positives are the ``positives`` highest-scoring other rows of its
    label; ties go to the smaller id.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; searches without a result
    have no row, and other columns are ignored.

    Every row is indexed: rows are range-partitioned by label and first
    coordinate into shards, whose tasks pack trees.  Blocks of anchors then visit
    every shard, so the work is that of a query set against all rows; nothing
    is broadcast, and a task holds one shard and one block.
    """
    spark = rows.sparkSession
    base = stored(integer_vectors(rows, scale), "hard-negatives-vectors")
    count, queries = base.agg(F.count(F.lit(1)), F.count_if(F.expr(anchors))).first()
    shards = max(count // SHARD + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["label", F.try_element_at("vector", F.lit(1)), "vec_id"]
    trees = stored(
        base.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInArrow(_trees, _TREES).withColumn("shard", F.spark_partition_id()),
        "hard-negatives-trees")
    last = trees.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard")

    def search(asked: DataFrame, same_label: bool, k: int) -> DataFrame:
        blocks = _blocks(asked.coalesce(queries // ANCHORS + 1)).select(every_shard, "anchors")
        met = trees.unionByName(blocks, allowMissingColumns=True)
        dealt = met.repartition(last + 1, "shard").sortWithinPartitions("shard", F.col("ids").isNull())
        return dealt.mapInArrow(_searches(same_label, k, low, high), _FOUND)

    asked = base.where(anchors)
    unknown = F.array(F.struct(F.lit(-1).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    near = _top(search(asked.withColumn("positives", unknown), True, positives), ["anchor_id"], positives)
    lists = stored(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")), "hard-negatives-positives")
    hard = _top(search(asked.join(lists, "vec_id"), False, negatives), ["anchor_id", "positive_id"], negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
