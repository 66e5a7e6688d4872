"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df, records

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"

TextRow = tuple[int | None, str | None]

_SYLLABLES = "ba ke mi no su ta ri lo ve da pu ge".split()
# Names that the operators use for output or intermediate columns, plus one that needs quoting.
_CONFLICTING_COLUMN_NAMES = """
    _part before bucket component_id copies features fields fingerprint group_size host identity ids keep_id KEPT key
    label length licences n_words name offset outline page path pick pick_key piece place predicted purity rank
    result result_ result_key root row rule Score secrets sequence_id shard size start symbol taken target template
    verdict weight words_left odd.name
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Return random synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


def make_edge_case_texts() -> list[TextRow]:
    """Return rows covering nulls, blanks, ties, duplicate rows and IDs, non-ASCII text, and very long texts and words."""
    shared_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, shared_text),
        (4, shared_text),
        (4, generate_text(2, 40)),
        (5, shared_text.replace(" ", "\t")),
        (-6, "one"),
        (None, shared_text),
        (None, generate_text(3, 30)),
        (None, None),
        (7, "Ünï\u00a0cödé 😀 文字 \x00 \x1c İ\u2003x ÀB ab\r\nAB"),
        (8, generate_text(4, 30_000)),
        (9, "x" * 200_000 + " " + generate_text(5, 25)),
        (2**40, "echo " * 3_000),
    ]


def make_texts_df(spark: SparkSession, rows: Iterable[TextRow]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMN_NAMES, lit("extra")))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, so that comparisons ignore order but respect duplicates."""
    return Counter(
        tuple(row.values()) for row in records(df.select(*columns or df.columns))
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table_name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


def write_corpus(
    data_dir: Path,
    documents: Sequence = (),
    labels: Sequence = (),
    pages: Sequence = (),
) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "pages": (PAGES_SCHEMA, pages),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)
