"""Models for inference: plain parameters that score term vectors, independent of the training library.

The binary toxicity margin is a native Spark expression. Multiclass and random forest predictions use numpy
on Arrow batches, because Spark interprets array lambdas and would need one pass over a vector per class or
split.

A *batch function* takes the number of vectors in a batch and three arrays with the row, bucket and count of
their non-zero entries. Each is a closure over arrays, so executors need not import this package.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tonesieve.functions import vectors
from tonesieve.operators.features import vector_column_name

PREDICTION_TYPE = "struct<prediction: string, probability: double>"

# Sentinel for the bucket and child ids of a leaf node.
LEAF = -1

# Up to this many buckets, a margin is a native Spark expression over an array literal of all weights.
MAX_BUILT_IN_WIDTH = 2**16


class TreeNode(NamedTuple):
    """A decision tree node. A comment goes left if its count in ``bucket`` is at most ``threshold``."""

    tree: int
    node: int
    bucket: int
    threshold: float
    left_node: int
    right_node: int
    class_shares: Sequence[float]


@dataclass(frozen=True, eq=False)
class StoredModel(ABC):
    """Base class for stored models, holding the label kind, feature vector width and class names."""

    name: str
    label_kind: str
    num_features: int
    classes: tuple[str, ...]

    def predict(self) -> Column:
        """Return a struct of the top class, ``prediction``, and its ``probability``. Ties go to the first class."""
        predict_proba = self._chances()
        classes = pa.array(self.classes, pa.string())

        def predict_batch(*batch) -> pa.Array:
            probabilities = predict_proba(*batch)
            fields = [
                classes.take(probabilities.argmax(axis=1)),
                pa.array(probabilities.max(axis=1)),
            ]
            return pa.StructArray.from_arrays(fields, ["prediction", "probability"])

        return self._on_batches(predict_batch, PREDICTION_TYPE)

    @abstractmethod
    def _chances(self) -> Callable[..., np.ndarray]:
        """Return a batch function that computes one row of class probabilities per vector."""

    def _on_batches(
        self, batch_fn: Callable[..., pa.Array], return_type: str
    ) -> Column:
        """Apply a batch function to this model's feature vector column as an Arrow UDF."""

        def score_batch(buckets: pa.Array, counts: pa.Array) -> pa.Array:
            row = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy())
            return batch_fn(
                len(buckets),
                row,
                buckets.flatten().to_numpy(),
                counts.flatten().to_numpy(),
            )

        vector_col = vector_column_name(self.num_features)
        return arrow_udf(score_batch, return_type)(
            vectors.buckets(vector_col), vectors.counts(vector_col)
        )


@dataclass(frozen=True, eq=False)
class StoredRegression(StoredModel):
    """A logistic regression with an intercept per class, and a weight per class for each of its ``buckets``.

    ``buckets`` is sorted. All other buckets have weight 0, so a wide but sparse model stays compact.
    """

    intercepts: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def margin(self, class_index: int) -> Column:
        """Return one class's intercept plus the dot product of the term counts and its weights."""
        if self.num_features > MAX_BUILT_IN_WIDTH:
            compute_margins = self._margins()
            return self._on_batches(
                lambda *batch: pa.array(compute_margins(*batch)[:, class_index]),
                "double",
            )
        dense = np.bincount(self.buckets, self.weights[class_index], self.num_features)
        return vectors.dot(
            vector_column_name(self.num_features), dense.tolist()
        ) + float(self.intercepts[class_index])

    def _margins(self) -> Callable[..., np.ndarray]:
        """Return a batch function that computes one row of margins per vector."""
        # Pad with a zero column that all buckets without weights map to.
        intercepts = self.intercepts
        weights = np.pad(self.weights, [(0, 0), (0, 1)])
        buckets = np.append(self.buckets, self.num_features)
        is_dense = len(self.buckets) == self.num_features

        def compute_margins(n_rows, row, bucket, count) -> np.ndarray:
            positions = bucket if is_dense else np.searchsorted(buckets, bucket)
            column = np.where(buckets[positions] == bucket, positions, -1)
            dot_products = [
                np.bincount(row, count * class_weights[column], n_rows)
                for class_weights in weights
            ]
            return np.column_stack(dot_products) + intercepts

        return compute_margins

    def _chances(self) -> Callable[..., np.ndarray]:
        compute_margins = self._margins()

        def softmax(*batch) -> np.ndarray:
            margins = compute_margins(*batch)
            # Subtract the maximum margin so that exp cannot overflow, regardless of text length.
            exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
            return exp_margins / exp_margins.sum(axis=1, keepdims=True)

        return softmax


@dataclass(frozen=True, eq=False)
class StoredForest(StoredModel):
    """A random forest. Class probabilities are averaged over the leaves that a comment reaches."""

    nodes: Sequence[TreeNode]

    def nodes_visited(self) -> Column:
        """Return a comment's decision paths through all trees, as indices into ``nodes``."""
        traverse = self._descent()

        def get_decision_paths(*batch) -> pa.Array:
            paths = np.stack(list(traverse(*batch)), axis=2)
            is_new_node = np.diff(paths, axis=2, prepend=LEAF) != 0
            end_offsets = np.cumsum(is_new_node.sum(axis=(1, 2)))
            return pa.ListArray.from_arrays(
                np.append(0, end_offsets), pa.array(paths[is_new_node], pa.int32())
            )

        return self._on_batches(get_decision_paths, "array<int>")

    def _chances(self) -> Callable[..., np.ndarray]:
        traverse = self._descent()
        class_shares = np.array([node.class_shares for node in self.nodes])

        def predict_proba(*batch) -> np.ndarray:
            *_, leaves = traverse(*batch)
            return sum(class_shares[leaf] for leaf in leaves.T) / leaves.shape[1]

        return predict_proba

    def _descent(self) -> Callable[..., Iterator[np.ndarray]]:
        """Return a batch function that yields, level by level, the node index of every vector in every tree."""
        roots, left, right = self._links()
        split_bucket = np.array([node.bucket for node in self.nodes])
        threshold = np.array([node.threshold for node in self.nodes])
        width = self.num_features

        def traverse(n_rows, row, bucket, count) -> Iterator[np.ndarray]:
            # Entries are sorted by row and bucket, so counts are looked up by binary search. The appended
            # sentinel keeps the resulting indices in bounds.
            keys = np.append(row * width + bucket, n_rows * width)
            values = np.append(count, 0)
            row_offsets = np.arange(n_rows)[:, np.newaxis] * width
            node = np.tile(roots, (n_rows, 1))
            yield node
            while (is_internal := left[node] != LEAF).any():
                lookup_keys = row_offsets + split_bucket[node]
                positions = np.searchsorted(keys, lookup_keys)
                goes_left = (
                    np.where(keys[positions] == lookup_keys, values[positions], 0)
                    <= threshold[node]
                )
                node = np.where(
                    is_internal, np.where(goes_left, left[node], right[node]), node
                )
                yield node

        return traverse

    def _links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices in ``nodes`` of the roots, and of each node's left and right child."""
        index_by_id = {
            (node.tree, node.node): index for index, node in enumerate(self.nodes)
        }
        trees = sorted({node.tree for node in self.nodes})
        index_by_id |= {(tree, LEAF): LEAF for tree in trees}
        roots = [index_by_id[tree, 0] for tree in trees]
        left = [index_by_id[node.tree, node.left_node] for node in self.nodes]
        right = [index_by_id[node.tree, node.right_node] for node in self.nodes]
        referenced = [index for index in roots + left + right if index != LEAF]
        if len(set(referenced)) < len(referenced):
            raise ValueError(
                f"A node of {self.name} is reached in two ways, so its nodes do not form trees."
            )
        return np.array(roots), np.array(left), np.array(right)
