"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
import string
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df
from wardflow.llm.corpus import SCHEMAS, WORD

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "É ß İ 日本語 🙂\0", "a\u00a0b\u2028c\r\n"]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "count row copies size score fingerprint kept keep_id component_id lines line_no content "
    "segment spans id_range copy start length offset weight target vertex a.b"
).split()


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def extract_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("in the way") for name in CONFLICTING_COLUMNS})


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None], sources: Mapping | None = None
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names conflict with internal ones.

    Non-empty input also gets a duplicate row and a row with a null `doc_id`.
    """
    rows = [
        (doc_id, text, None, (sources or {}).get(doc_id), None)
        for doc_id, text in texts.items()
    ]
    if rows:
        rows += [rows[0], (None, "a row without an id", "en", "nowhere", 1)]
    return with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows))


def read_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
