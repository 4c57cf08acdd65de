"""Small test corpora. All text is synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "count name value level position digest handle node run copies copy kept score size weight "
    "start length offset sequence_id ids part id label turn language _salt _handle _plan _source "
    "_copy _annotation _quality odd.name"
).split()


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def generate_text(rng: Random, num_words: int, vocab_size: int = 3000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def generate_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Generate nulls, empty and very long texts, non-Latin scripts, and duplicate rows and IDs."""
    long_text = generate_text(Random(1), 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One two  THREE\nfour Éé"),
        (4, "One two  THREE\nfour Éé"),
        (4, "the same id, another text"),
        (5, "one two three four Éé"),
        (6, "single"),
        (7, "中文 текст 🙂 no break a\x00b \x1c <|endoftext|> it's 123"),
        (None, "no id here"),
        (None, "single"),
        (-8, long_text),
        (2**62, long_text),
        (9, long_text + " more"),
    ]


def create_docs_df(spark: SparkSession, rows) -> DataFrame:
    return with_clashing_columns(create_df(spark, DOCS_SCHEMA, rows).repartition(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
