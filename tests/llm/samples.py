"""Synthetic text and the edge-case rows that every operator must handle."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbtime.sources.literals import create_local_df

_SYLLABLES = "ba de fi go hu ka lé mi no pu ra se ti vö wa ze".split()
_VOCABULARY = [
    a + b + c for a in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for c in _SYLLABLES
]
_WEIGHTS = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "key KEY_ copy_no fingerprint score label features count batch digest spans node n_tokens ids"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _WEIGHTS, k=num_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, unusual characters, duplicate rows and IDs, and a very long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, " Two\tWÖRDS\n"),
        (9006, "no\u00a0break \x00 nul \x1c 😀 漢字 ▁ <|endoftext|> it's  \n\n end "),
        (-9007, generate_text(9007, 80)),
        (-9007, generate_text(9007, 80)),
        (9008, generate_text(9008, 70)),
        (9008, generate_text(9009, 70)),
        (None, generate_text(9010, 60)),
        (None, None),
        (2**62 + 1, generate_text(9011, 30_000)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame with up to three partitions, adding CLASHING_COLUMNS."""
    docs = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count rows for an order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def min_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
