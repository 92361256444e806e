"""Test corpora and single-machine reference implementations of the operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from runledger.llm.sql import load_reference_sql

# Synthetic texts with unusual whitespace, scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "no break space\x1cand\x85more",
    "ÀÉÎ İstanbul ΟΔΟΣ straße 梦 😀 é \x00 end",
    "  leading and trailing  \n\n",
    "x" * 5000,
]
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    words n_words kept rejected_by row place fingerprint component_id root node key start size block
    source_id reference spans n_removed class shard length ids sequence_id offset label features
    strength score digest found text_sha256 carried_2 vector copies pivot a.b
""".split()


def make_documents_df(
    spark, rows: Iterable[tuple[int | None, str | None]], num_partitions: int = 3
) -> DataFrame:
    ids, texts = list(zip(*rows)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(lit(f"my {name}").alias(name) for name in names))


def read_sample_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> list[tuple[int, str | None]]:
    return [(row["doc_id"], row["text"]) for row in read_sample_table(data_dir)]


def run_reference_sql(name: str, **tables: DataFrame) -> list[dict]:
    """Run the named reference query in DuckDB against the given tables."""
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    return connection.sql(load_reference_sql(name)).to_arrow_table().to_pylist()


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with very few repeats."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdeghklnoruvz", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_metrics(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def compute_simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_hamming_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def deduplicate_word_windows(
    rows: Iterable[tuple[int, str | None]], window_size: int = 20
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - window_size + 1):
            ngram = tuple(tokens[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return deduplicated
