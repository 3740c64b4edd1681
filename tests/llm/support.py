"""Small synthetic corpora and reference implementations of the text operators."""

import random
import re
import string
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketry.llm.encoding import get_tokenizer_path
from docketry.runtime import create_small_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "size position key row score label ids start length offset count fingerprint content payload"
    " component_id kept rank vector portion n _term _piece"
).split()

# Synthetic edge cases: null, empty, whitespace-only, unusual Unicode and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "oNE  two",
    "no\u00a0break \u00a0 \u2003 wide\u3000 gap \u0085 e\u0301 \u0301 it's 'll 12,5\x00 x\n\n y  ",
    "ÉCOLE école ΟΔΟΣ 😀 漢字 <|endoftext|>",
    "w" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa ti vo an er is ol um be da fu".split()
_VOCABULARY = [
    "".join(random.Random(rank).choices(_SYLLABLES, k=1 + len(str(rank))))
    for rank in range(3000)
]
_FREQUENCIES = [1 / (rank + 3) for rank in range(len(_VOCABULARY))]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate lines of synthetic words with a Zipf-like frequency distribution."""
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=n_words)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def sample_texts(n_texts: int, longest: int = 20_000) -> list[str | None]:
    """Return the edge cases, one very long text and typical texts, with the last duplicated."""
    rng = random.Random(n_texts)
    typical_texts = [
        generate_text(rng, int(rng.lognormvariate(4.5, 1)) + 1) for _ in range(n_texts)
    ]
    return [
        *EDGE_CASE_TEXTS,
        generate_text(rng, longest),
        *typical_texts,
        typical_texts[-1],
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition and add columns whose names collide with the operators' internal columns."""
    return df.repartition(3).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("clash"))
    )


def create_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source[, lang]])`` tuples."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    schema = "doc_id bigint, text string, source string, lang string"
    return with_conflicting_columns(create_small_df(spark, padded_rows, schema))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


@cache
def _tokenizer(tokenizer_name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    tokenizer_name: str, text: str | None, end_id: int
) -> list[int]:
    """Encode the whole text directly with the ``tokenizers`` library and append ``end_id``."""
    return [
        *_tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
