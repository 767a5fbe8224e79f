"""Synthetic test texts and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})


def random_text(seed, num_words):
    rng = random.Random(seed)
    letters = ascii_lowercase + "éÑT"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    """Apply random edits, each deleting a word or replacing it with one or two random words."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_text(
            f"{seed}-{edit}", rng.choice([0, 1, 1, 2])
        ).split()
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE\n",
    "İstanbul ΟΔΟΣ. 😀 漢字\u00a0text\u2028more\x00zero",
    "x" * 20_000,
    "again " * 3000,
    random_text("long", 30_000),
]


def make_df(spark, schema, rows, extra_columns=()):
    """Create a DataFrame from ``rows``, adding string ``extra_columns`` to test name collisions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in extra_columns:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(tokens, n):
    count = max(len(tokens) - n + 1, min(len(tokens), 1))
    return {tuple(tokens[i : i + n]) for i in range(count)}


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}


def components(sets, threshold_pct):
    """Map each key to the smallest in its connected component, using exact Jaccard similarity."""
    inverted_index = defaultdict(list)
    for key, members in sets.items():
        for member in members:
            inverted_index[member].append(key)
    overlaps = Counter(
        pair for keys in inverted_index.values() for pair in combinations(keys, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return find_component_roots(sets, edges)
