"""Small test corpora and related helpers. All generated text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from footfall.sources.inputs import input_path

SYLLABLES = "ka lo mi nu ré st th ing ö the an ber".split()
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row id key node value data size root copies spans kept score length lane part count "
    "component_id n_tokens ids vector a.b"
).split()


def make_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_edge_case_text(num_fragments: int, seed: int) -> str:
    """Generate a random mix of whitespace, contractions, combining marks and special tokens."""
    alphabet = [*"ab  \n\t'''stmdrvell1!é中̖́\xa0\x85\x1c\0😀Σİ각가", "the", "ing"]
    special_tokens = ["<|endoftext|>", "<|startoftext|>"]
    return "".join(
        random.Random(seed).choices(alphabet + special_tokens, k=num_fragments)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t "),
        (None, make_text(90, 904)),
        (None, None),
        (905, make_text(40_000, 905)),
        (906, make_text(80, 906)),
        (906, make_text(80, 906)),
        (907, "One"),
        (907, "another text"),
        (-908, make_edge_case_text(400, 908)),
    ]


def read_sample_rows(data_dir: str, name: str) -> list[tuple]:
    """Read (id, content) pairs from the first two columns of a sample table."""
    table = pq.read_table(input_path(data_dir, name))
    return list(zip(table[0].to_pylist(), table[1].to_pylist()))


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("spare") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def collect_multiset(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def expected_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the minimum non-null id in each node's connected component; edges are index pairs."""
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
