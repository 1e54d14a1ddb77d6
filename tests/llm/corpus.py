"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonesieve.sources.tables import create_small_dataframe

SYLLABLES = {
    "aa": "ta ko mi ra nu se la po ki da".split(),
    "bb": "sch ung ber eit ach lich zwö grä pfl orn".split(),
    "cc": "жа ли но ск ве ду ря пт мы эх".split(),
}
# Inputs known to break text processing: null, blanks, unusual line endings, wide and combining characters.
EDGE_CASE_TEXTS = [
    *[None, "", " \t\r\n", "\n\n"],
    *["x", "12 34", "a\r\nb\v\fc\0d", "é é 😀 İ ΟΔΟΣ 漢字"],
]


def generate_text(seed, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed, n_edits: int) -> str:
    """Return a copy of ``text`` with ``n_edits`` random words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and any extra columns, with a ``row`` index."""
    schema = ", ".join(
        filter(None, ["row long, doc_id long, text string", extra_schema])
    )
    return create_small_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each set to the sentinel "mine"."""
    common_columns = "key node high low shard count rank item core region holder size start source_id a.b".split()
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*common_columns, *extra_columns]
            if name not in df.columns
        }
    )


def assert_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    """Assert that columns added by ``with_conflicting_columns`` passed through unchanged."""
    assert set(df.select("key", "node", "high", "`a.b`", *extra_columns).first()) == {
        "mine"
    }


def collect_in_input_order(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns as tuples, in input row order."""
    return [
        tuple(row)[1:]
        for row in sorted(df.select("row", *columns).collect(), key=lambda row: row[0])
    ]


def brute_force_components(ids: Sequence, is_linked) -> list[tuple]:
    """Return each row's degree and the smallest id in its component. ``is_linked`` takes two row indices."""
    indices = range(len(ids))
    neighbours = [{j for j in indices if j != i and is_linked(i, j)} for i in indices]
    component_ids = {}
    for i in (i for i in indices if i not in component_ids):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        component_ids |= dict.fromkeys(
            visited, min((ids[j] for j in visited if ids[j] is not None), default=None)
        )
    return [(len(neighbours[i]), component_ids[i]) for i in indices]
