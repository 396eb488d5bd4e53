"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tailback.sources.frames import to_arrow_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ka", "lo", "mi", "ren", "sto", "ul", "ve", "zan", "é", "or", "pi", "tü")
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two  WORDS",
    "it's  we'll\u00a0 'd x\u2003 y \u3000\n z\u0085 \u180e w\x1c \x00 ",
    "naïve café, 東京 🙂🙂. İstanbul ǅ ß!",
    "a  <|endoftext|> b\n\n <|endoftext|>.",
    "12345,678.9 $$$ a.b,c;d (e) -- 1.5% #tag",
)
# Names the operators use for their own output or temporary columns.
CONFLICTING_COLUMNS = (
    "score predicted ids n_tokens spans kept size count copies target plan computed found doc "
    "bytes copy rest node id salt label draw epoch fingerprint host verdict vector cell rank"
).split()


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of synthetic words. Different seeds share no long substring."""
    rng = random.Random(seed)
    stop_words = ("the", "and", "of", "to", "in")

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        return rng.choice(stop_words) if rng.random() < 0.3 else synthetic_word

    sentences = (
        " ".join(generate_word() for _ in range(10)) for _ in range(max(words // 10, 1))
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``rows`` with ``num_partitions`` partitions."""
    return spark.createDataFrame(
        to_arrow_table(list(rows), schema), schema
    ).repartition(num_partitions)


def create_text_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_df(spark, rows, "doc_id long, text string", num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    extra_rows = [
        (50, prose(1, 40_000)),
        (51, prose(2)),
        (51, prose(2)),
        (-7, prose(3)),
        (-7, prose(4)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows, (None, prose(5)), (None, None)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(ids: Sequence, has_edge) -> list:
    """Return the minimum ID in each row's component; ``has_edge(i, j)`` takes row indices."""
    result = [None] * len(ids)
    unvisited = set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = [
                candidate for candidate in unvisited if has_edge(node, candidate)
            ]
            unvisited.difference_update(neighbours)
            component += neighbours
        min_id = min(
            (ids[row] for row in component if ids[row] is not None), default=None
        )
        for row in component:
            result[row] = min_id
    return result
