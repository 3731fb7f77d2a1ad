"""Scoring with boosted trees stored as a table of nodes.

Traversing hundreds of trees node by node is slow, and so is compiling them into one SQL expression.
Instead each leaf is assigned a bit, and a lookup table per feature maps each value bin to a bitmask
of reachable leaves. A row's exit leaves are then the bitwise AND of one mask per feature, following
QuickScorer (Lucchese et al., 2015).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size
from pyspark.sql.types import ArrayType, StructType

_NODE_SCHEMA = (
    StructType()
    .add("feature", "integer")
    .add("threshold", "float")
    .add("yes_node", "integer")
    .add("no_node", "integer")
    .add("missing_node", "integer")
    .add("leaf", "float")
)
TREES_SCHEMA = StructType().add("tree_id", "long").add("nodes", ArrayType(_NODE_SCHEMA))

MAX_NODES = 1_000_000
MAX_TABLE_BYTES = 512 * 1024 * 1024

_WORD_BITS = 64
# Small enough for a batch's bitmasks to fit in the CPU cache.
_ROWS_PER_BATCH = 256


class TreeEnsemble:
    """The trees of a ``TREES_SCHEMA`` table, ordered by ``tree_id`` and broadcast after a size check.

    A value below a node's threshold goes to ``yes_node``, a null to ``missing_node`` and any other
    to ``no_node``. The margin is the sum of the leaves reached, in double precision.
    """

    def __init__(self, trees_df: DataFrame, n_features: int):
        n_nodes = trees_df.agg(F.sum(size("nodes"))).first()[0] or 0
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"the model has {n_nodes} nodes; at most {MAX_NODES} can be broadcast"
            )
        trees = trees_df.toArrow().sort_by("tree_id")["nodes"].to_pylist()
        self.n_trees = len(trees)
        self._words_before, tables = _build_bitmask_tables(trees, n_features)
        self._tables = trees_df.sparkSession.sparkContext.broadcast(tables)

    def margin(self, vector: Column) -> Column:
        """Return the margin for a feature vector given as an array of floats."""
        return self.staged_margins(vector, [self.n_trees])[0]

    def staged_margins(self, vector: Column, stages: Sequence[int]) -> Column:
        """Return an array with the margin of the first ``n`` trees for each ``n`` in ``stages``."""
        broadcast_tables = self._tables
        stage_ends = [self._words_before[n] for n in stages]

        @arrow_udf("array<double>")
        def compute_margins(vectors: pa.Array) -> pa.Array:
            thresholds, mask_tables, leaf_table = broadcast_tables.value
            matrix = (
                vectors.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(thresholds))
            )
            feature_bins = [
                np.where(
                    np.isnan(values),
                    len(edges) + 1,
                    np.searchsorted(edges, values, "right"),
                )
                for edges, values in zip(thresholds, matrix.T)
            ]
            leaf_offsets = np.arange(len(leaf_table)) * leaf_table.shape[1]
            stage_sums = np.empty((len(matrix), len(stage_ends)))
            for start in range(0, len(matrix), _ROWS_PER_BATCH):
                batch = slice(start, start + _ROWS_PER_BATCH)
                masks = mask_tables[0][feature_bins[0][batch]]
                for mask_table, bins in zip(mask_tables[1:], feature_bins[1:]):
                    masks &= mask_table[bins[batch]]
                leaf_values = leaf_table.take(
                    np.bitwise_count(masks - 1) + leaf_offsets
                )
                for stage, (start_word, end_word) in enumerate(
                    zip([0, *stage_ends], stage_ends)
                ):
                    stage_sums[batch, stage] = leaf_values[:, start_word:end_word].sum(
                        axis=1
                    )
            offsets = np.arange(len(matrix) + 1, dtype="int32") * len(stage_ends)
            return pa.ListArray.from_arrays(offsets, stage_sums.cumsum(axis=1).ravel())

        return compute_margins(vector)


def _build_bitmask_tables(
    trees: list[list[dict]], n_features: int
) -> tuple[list[int], tuple]:
    """Return the number of words used by the first ``n`` trees for each ``n``, and the scoring tables.

    Each tree starts a new 64-bit word, so at most one bit per word is set after the AND. A word
    with no bits set maps to a 65th sentinel leaf with value 0.
    """
    splits = [node for nodes in trees for node in nodes if node["leaf"] is None]
    thresholds = [
        np.unique(
            np.float32(
                [node["threshold"] for node in splits if node["feature"] == feature]
            )
        )
        for feature in range(n_features)
    ]
    word_offsets = [0]
    leaf_bits = []
    leaf_values = []
    leaf_bounds = []
    for nodes in trees:
        first_bit = word_offsets[-1] * _WORD_BITS
        for bit, (value, bounds) in enumerate(
            _iter_leaves(nodes, n_features), start=first_bit
        ):
            leaf_bits.append(bit)
            leaf_values.append(value)
            leaf_bounds.append(bounds)
        word_offsets.append(leaf_bits[-1] // _WORD_BITS + 1)
    n_words = word_offsets[-1]
    if 8 * n_words * sum(len(edges) + 2 for edges in thresholds) > MAX_TABLE_BYTES:
        raise ValueError(
            f"the model's tables would take more than {MAX_TABLE_BYTES} bytes"
        )

    leaf_bits = np.array(leaf_bits, dtype=int)
    leaf_table = np.zeros((n_words, _WORD_BITS + 1))
    leaf_table[leaf_bits // _WORD_BITS, leaf_bits % _WORD_BITS] = leaf_values
    mask_tables = []
    bounds_by_feature = (
        np.array(leaf_bounds, dtype="float32")
        .reshape(-1, n_features, 3)
        .transpose(1, 2, 0)
    )
    for edges, (low, high, accepts_null) in zip(thresholds, bounds_by_feature):
        bin_starts = np.append(np.float32(-np.inf), edges)[:, None]
        is_reachable = np.zeros((len(edges) + 2, n_words * _WORD_BITS), dtype=bool)
        is_reachable[:, leaf_bits] = np.vstack(
            [(low <= bin_starts) & (bin_starts < high), accepts_null > 0]
        )
        mask_tables.append(
            np.packbits(is_reachable, axis=1, bitorder="little").view("<u8")
        )
    return word_offsets, (thresholds, mask_tables, leaf_table)


def _iter_leaves(nodes: list[dict], n_features: int) -> Iterator[tuple[float, tuple]]:
    """Yield each leaf's value and, per feature, its ``[low, high)`` bounds and whether null reaches it."""
    stack = [(0, ((-np.inf, np.inf, True),) * n_features)]
    while stack:
        node_id, bounds = stack.pop()
        node = nodes[node_id]
        if node["leaf"] is not None:
            yield node["leaf"], bounds
            continue
        feature = node["feature"]
        threshold = node["threshold"]
        low, high, accepts_null = bounds[feature]
        child_intervals = {
            node["missing_node"]: (np.inf, -np.inf),
            node["yes_node"]: (low, min(high, threshold)),
            node["no_node"]: (max(low, threshold), high),
        }
        for child_id, interval in child_intervals.items():
            feature_bounds = (
                *interval,
                accepts_null and child_id == node["missing_node"],
            )
            stack.append(
                (child_id, (*bounds[:feature], feature_bounds, *bounds[feature + 1 :]))
            )
