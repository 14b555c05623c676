"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Anchors are joined with all rows by thresholds. Dimensions are ordered by their energy.
The index of a batch of rows leaves out the last dimensions of each row where their norm
alone cannot reach any anchor's threshold; partial scores add up over the indexed
dimensions, and pairs that the norms left cannot lift to the threshold are dropped. Only
the others are scored in full.

Thresholds start high, at scores seen in a sample, and are lowered for those anchors
whose windows did not fill. The sample decides on speed alone: a window counts as
filled only with rows above a threshold below which nothing was left unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from sensorlake.llm.storage import saved

#: Vector components are whole multiples of 1 / SCALE, so that scores are exact.
SCALE = 256
POSITIVES, NEGATIVES = 5, 5
#: Percent of a positive's score that its negatives reach at least.
LEAST = 80
#: Anchors held in memory at once, and rows in the sample that suggests thresholds.
BLOCK, SAMPLE = 4_096, 2_048
DIMENSIONS_TOGETHER, ANCHORS_TOGETHER, PAIRS_TOGETHER = 16, 256, 65_536
FOUND = "window long, anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def _vectors(rows: DataFrame, wide: int) -> DataFrame:
    """Usable rows with vectors of whole numbers, filled up with zeros to one length."""
    usable = F.expr("vec_id is not null and label is not null and embedding is not null and "
                    "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    return rows.where(usable).select(
        F.col("vec_id").cast("long"), "label", F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(wide) - F.size("embedding"))).alias("vector"))


def _norms_left(vectors: np.ndarray) -> np.ndarray:
    """Per row, the norm of what follows each group of dimensions; the first column is the whole norm."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], DIMENSIONS_TOGETHER), axis=1)
    return np.sqrt(np.hstack([squares[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(vectors), 1))]))


def threshold_pairs(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
    """``anchor, row, score`` of all allowed pairs whose inner product is at least ``low[anchor]``."""
    anchors_left, rows_left = _norms_left(anchors), _norms_left(rows)
    low = low - 1e-9 * (1 + anchors_left[:, 0] * rows_left[:, 0].max(initial=0))
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.nan_to_num(low[:, None] / anchors_left[:, :-1], nan=-np.inf, posinf=np.inf, neginf=-np.inf).min(axis=0)
    indexed = np.logical_and.accumulate(rows_left[:, :-1] >= reach, axis=1).sum(axis=1)
    order = np.argsort(-indexed, kind="stable")
    rows, rows_left, indexed, allowed = rows[order], rows_left[order], indexed[order], allowed[:, order]

    partial = np.zeros((len(anchors), len(rows)))
    for group, start in enumerate(range(0, anchors.shape[1], DIMENSIONS_TOGETHER)):
        listed = int(np.searchsorted(-indexed, -group))
        dimensions = slice(start, start + DIMENSIONS_TOGETHER)
        partial[:, :listed] += anchors[:, dimensions] @ rows[:listed, dimensions].T
        left = anchors_left[:, group + 1, None] * rows_left[:listed, group + 1]
        alive = np.ones(len(rows), bool)
        alive[:listed] = (partial[:, :listed] + left >= low[:, None]).any(axis=0)
        if alive.mean() < 0.9:
            rows, rows_left, indexed, order = rows[alive], rows_left[alive], indexed[alive], order[alive]
            partial, allowed = partial[:, alive], allowed[:, alive]
    partial += anchors_left[:, indexed] * rows_left[np.arange(len(rows)), indexed]
    pairs = np.argwhere((partial >= low[:, None]) & allowed)
    scores = [np.einsum("pd,pd->p", anchors[i], rows[j]) for i, j in (
        pairs[at:at + PAIRS_TOGETHER].T for at in range(0, len(pairs), PAIRS_TOGETHER))]
    scores = np.concatenate([np.zeros(0), *scores])
    keep = scores >= low[pairs[:, 0]]
    return pairs[keep, 0], order[pairs[keep, 1]], scores[keep]


def _first(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.sort_values(["window", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("window").cumcount() < k]


def _filled(rows: DataFrame, anchors: pd.DataFrame, vectors: np.ndarray, dimensions: np.ndarray,
            windows: pd.DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows of every window with a score of at least ``low``, found in one pass over all rows.

    ``windows`` has ``window, anchor`` (a position in ``anchors``), the range ``floor`` to
    ``top`` of its scores, and ``low``.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, vectors, dimensions, windows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, vectors, dimensions, windows = shared.value
        best = pd.DataFrame({"window": [], "vec_id": [], "score": []}).astype({"window": int, "vec_id": int})
        least = windows.set_index("window").low
        ids, labels = anchors.vec_id.to_numpy(), anchors.label.to_numpy()
        for batch in batches:
            if not len(batch):
                continue
            matrix = np.stack(batch.vector.to_numpy())[:, dimensions]
            row_ids, row_labels = batch.vec_id.to_numpy(), batch.label.to_numpy()
            low = np.full(len(anchors), np.inf)
            np.minimum.at(low, windows.anchor.to_numpy(), least.to_numpy())
            held = np.flatnonzero(low < np.inf)
            parts = [best]
            for at in range(0, len(held), ANCHORS_TOGETHER):
                some = held[at:at + ANCHORS_TOGETHER]
                allowed = (labels[some, None] == row_labels) == same_label
                allowed &= ids[some, None] != row_ids
                i, j, score = threshold_pairs(vectors[some], matrix, low[some], allowed)
                pairs = pd.DataFrame({"anchor": some[i], "vec_id": row_ids[j], "score": score}).merge(
                    windows[["window", "anchor", "floor", "top"]], on="anchor")
                pairs = pairs[(pairs.score >= pairs.floor) & (pairs.score <= pairs.top)]
                parts.append(_first(pairs[["window", "vec_id", "score"]], k))
            best = _first(pd.concat(parts), k)
            full = best.groupby("window").score.agg(["size", "min"])
            full = full[full["size"] == k]["min"]
            least = least.where(~least.index.isin(full.index), full.reindex(least.index))
        names = ["window", "anchor_id", "positive_id", "positive_score"]
        yield best.merge(windows[names], on="window")[names + ["vec_id", "score"]]

    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInPandas(search, FOUND).withColumn("rank", F.row_number().over(order))
    return saved(found.where(F.col("rank") <= k), "filled-windows")


def _lowering(rows: DataFrame, anchors: pd.DataFrame, vectors: np.ndarray, sample: tuple, windows: pd.DataFrame,
              same_label: bool, k: int) -> list[DataFrame]:
    """Filled windows of all anchors, by lowering the thresholds of those not yet full."""
    dimensions, ids, labels, matrix = sample
    scores = np.where(((anchors.label.to_numpy()[:, None] == labels) == same_label) & (anchors.vec_id.to_numpy()[:, None] != ids),
                      vectors @ matrix.T, -np.inf)[windows.anchor]
    scores = -np.sort(-np.where(scores <= windows.top.to_numpy()[:, None], scores, -np.inf), axis=1)
    done = []
    for rank in (0, k - 1, None):
        low = -np.inf if rank is None or rank >= scores.shape[1] else scores[windows.index, rank]
        windows = windows.assign(low=np.maximum(low, windows.floor))
        found = _filled(rows, anchors, vectors, dimensions, windows, same_label, k)
        held = found.groupBy("window").count().toPandas().set_index("window")["count"]
        short = (windows.window.map(held).fillna(0) < k) & (windows.low > windows.floor)
        if not short.any():
            return [*done, found]
        open_windows = rows.sparkSession.createDataFrame(windows.loc[short, ["window"]])
        done.append(found.join(F.broadcast(open_windows), "window", "left_anti"))
        windows = windows[short]
    return done


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` holds ``vec_id, label, embedding``; ``is_anchor`` picks anchors among them. An
    anchor's positives are its ``positives`` highest-scoring other rows with its label. A
    positive's negatives are the first ``negatives`` rows of other labels that score at
    most as high as the positive and at least ``least`` percent of that. Scores are inner
    products of components rounded down to multiples of 1 / 256, in units of 1 / 65,536;
    ties go to the smaller ``vec_id``. Windows with fewer rows return all they have.

    Rows with a null id, label or vector, or a null or infinite component, take no part.
    Shorter vectors are filled up with zeros. Rows that repeat a ``vec_id`` count each, but
    are one anchor, with the smallest label and vector. Scores beyond 2**53 are rounded.
    """
    spark = rows.sparkSession
    wide = max(rows.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    chosen = rows.select("vec_id", "label", "embedding", is_anchor.alias("is_anchor"))
    rows = saved(_vectors(chosen, wide), "vectors")
    anchors = _vectors(chosen.where("is_anchor"), wide).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = saved(anchors.select("vec_id", "row.*"), "anchors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    result = spark.createDataFrame([], FOUND.replace("window long, ", "") + ", rank int")
    last = None
    while len(sample):
        block = (anchors if last is None else anchors.where(F.col("vec_id") > last)).orderBy("vec_id").limit(BLOCK).toPandas()
        if not len(block):
            break
        last = int(block.vec_id.iloc[-1])
        matrix = np.stack(sample.vector.to_numpy())
        dimensions = np.argsort(-(matrix ** 2).sum(axis=0), kind="stable")
        vectors = np.stack(block.vector.to_numpy())[:, dimensions]
        seen = dimensions, sample.vec_id.to_numpy(), sample.label.to_numpy(), matrix[:, dimensions]
        block = block.drop(columns="vector")
        every = pd.DataFrame({"window": range(len(block)), "anchor": range(len(block)), "floor": -np.inf, "top": np.inf,
                              "anchor_id": block.vec_id, "positive_id": 0, "positive_score": 0})
        near = pd.concat([df.toPandas() for df in _lowering(rows, block, vectors, seen, every, True, positives)])
        near = near[near.score >= 0].reset_index(drop=True)
        windows = pd.DataFrame({"window": near.index, "anchor": near.window, "floor": np.ceil(near.score * least / 100),
                                "top": near.score.astype(float), "anchor_id": near.anchor_id, "positive_id": near.vec_id,
                                "positive_score": near.score})
        if len(windows):
            for found in _lowering(rows, block, vectors, seen, windows, False, negatives):
                result = result.unionByName(found.drop("window"))
    return result.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                         F.col("score").alias("negative_score"))
