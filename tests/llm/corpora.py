"""Small test corpora and helpers. All texts, including the credentials in them, are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from diurnal.llm.documents import DOCUMENT_SCHEMA
from tests import rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE ",
    "Ärger ärger \U0001f326 日本語のテキスト e\u0301",
    "no\u00a0break \u00a0 \u2003 wide \u3000\u3000x  \u0085 \x1c\x1f y \x00 z",
    "it's  THEY'LL 've 12 345,6 !!\n\n  indented\n\n  indented \n\n  indented\r\n \n \n",
    "<|endoftext|> a <|endoftext|>",
    "123 456 #*$%&|<>",
    "a b c d e a b c d e f g h i j k",
    "echo echo echo echo echo echo",
    "trailing  ",
    f"é Token = '{'ab12' * 6}' passwd:short AKIA{'X' * 16} secret=secret=made-up",
    "x" * 3000 + " " + "ab" * 700,
]

TEXT = "one two three four five six"
EDGE_CASE_ROWS = [
    (1, TEXT, "en", "web", 27),
    (1, TEXT, "en", "web", 27),
    (2, TEXT, None, None, None),
    (None, TEXT, "en", "web", 27),
    (3, "", "en", "web", 0),
    (None, None, None, None, None),
]

# Column names that the operators use themselves and that could collide with input columns.
CONFLICTING_COLUMN_NAMES = """score size count row key run place payload content length kept copies fingerprint stratum rank cell
    label draw words word n ids token tokens slice digest component_id bucket start shard value findings""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[str]:
    return split_words((text or "").translate(ASCII_LOWERCASE_TABLE))


def generate_text(seed: object, n_words: int, letters: str = "aeinrst") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return rows.table(
        spark,
        ((i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)),
        DOCUMENT_SCHEMA,
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
