"""What counts as a word, as a column expression and inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from tonesieve.llm.arrays import lengths_to_offsets, concat_ranges

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text. A null text has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


class TokenisedTexts(NamedTuple):
    """The words of some texts, so that work on a word is done once however often it occurs."""

    distinct: pa.Array
    sequence: np.ndarray
    per_text: np.ndarray

    def expand(
        self, values: np.ndarray, per_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word by its ``per_word`` values. Returns them all, and how many each text has."""
        lengths = per_word[self.sequence]
        expanded = values[
            concat_ranges(lengths_to_offsets(per_word)[self.sequence], lengths)
        ]
        return expanded, np.diff(
            lengths_to_offsets(lengths)[lengths_to_offsets(self.per_text)]
        )


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Cut texts into the same words as ``words`` does."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = split.flatten().dictionary_encode()
    sequence = encoded.indices.to_numpy()
    offsets = split.offsets.to_numpy()
    empty = encoded.dictionary.index("").as_py()
    if empty >= 0:
        real = sequence != empty
        sequence = sequence[real]
        offsets = lengths_to_offsets(real)[offsets]
    return TokenisedTexts(encoded.dictionary, sequence, np.diff(offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    cells = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, cells), np.uint64, len(cells))
