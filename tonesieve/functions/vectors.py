"""Column expressions for the sparse term-count vectors produced by ``HashingTF``."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, unwrap_udt, zip_with


def buckets(vector: Column | str) -> Column:
    """Return the indices of the non-zero buckets in ascending order."""
    return unwrap_udt(vector)["indices"]


def counts(vector: Column | str) -> Column:
    """Return the term count of each non-zero bucket."""
    return unwrap_udt(vector)["values"].cast("array<int>")


def dot(vector: Column | str, weights: Sequence[float]) -> Column:
    """Compute the dot product of a sparse term-count vector and dense weights."""
    # Catalyst constant-folds this into one array literal; ``lit(list)`` would build an expression per weight.
    weight_array = from_json(lit(json.dumps(list(weights))), "array<double>")
    products = zip_with(
        buckets(vector),
        counts(vector),
        lambda bucket, count: weight_array[bucket] * count,
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
