"""Small test corpora. All texts in this module are synthetic."""

import random
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidewatch.llm.queries import get_reference_sql

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00\x00",
    "Ünï\u00a0cödé 漢字 🙂 İK",
    "1 2 3 !!!",
]
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "text_hash",
    "start",
    "window",
    "score",
    "n_words",
    "labels",
    "fingerprint",
    "row",
    "key",
    "site",
    "noise",
    "page",
    "cell",
    "label",
    "count",
    "removed_spans",
    "hit_words",
    "a.b",
)


def documents(spark: SparkSession, rows: list[Document]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_overlapping_documents(seed: int, count: int) -> list[Document]:
    """Generate documents with excerpts of a few passages, skewed towards one, plus edge cases."""
    rng = random.Random(seed)
    passages = [random_text(seed + n, 120).replace("w1", "é").split() for n in range(4)]

    def sample_excerpt() -> str:
        start = rng.randrange(60)
        passage = rng.choices(passages, [6, 1, 1, 1])[0]
        return " ".join(passage[start : start + rng.randrange(5, 70)])

    texts = [
        " ".join(
            rng.choice(
                [sample_excerpt(), random_text(rng.getrandbits(30), rng.randrange(40))]
            )
            for _ in range(rng.randrange(1, 5))
        )
        for _ in range(count)
    ]
    texts += [texts[0]] * 3 + [
        "la " * 300,
        "la " * 90,
        "a" * 5000,
        "a" * 60,
        *EDGE_CASE_TEXTS,
    ]
    ids = rng.sample(range(-50, 10 * len(texts)), len(texts))
    return list(zip(ids, texts))


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return (
            connection.sql(get_reference_sql(query_name)).to_arrow_table().to_pylist()
        )


def sha256_hex(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()
