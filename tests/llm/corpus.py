"""Small synthetic text corpora for tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablegate.llm.plans import PIECE_MODEL
from tablegate.llm.texts import Texts
from tablegate.llm.word_cache import resolve_tokenizer_path
from tablegate.session import create_local_df

Document = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za é ü ñ str".split()


def generate_prose(seed: int, num_words: int, words_per_line: int = 40) -> str:
    """Generate random sentences. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if starts_sentence else word
        ends_line = position % words_per_line == 0
        starts_sentence = ends_line or position == num_words or rng.random() < 0.1
        parts.append(word + "." * starts_sentence + ("\n" if ends_line else " "))
    return "".join(parts).rstrip()


# Nulls, blanks, duplicate rows, one ID with two texts, boundary IDs, rare characters, a long text.
EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (9004, generate_prose(9004, 90)),
    (9004, generate_prose(9004, 90)),
    (9005, generate_prose(9005, 60)),
    (9005, generate_prose(9006, 70)),
    (None, generate_prose(9007, 60)),
    (None, generate_prose(9005, 60)),
    (None, None),
    (-(2**63), "x"),
    (2**63 - 1, "nul \x00 İstanbul ẞ 😀𐍈 \xa0  ▁ é � 東京"),
    (9008, generate_prose(9008, 200_000)),
]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that collide with operators' internal and output columns, each set to its name."""
    names = "row_no carried_1 a.b`c found_doc_id dropped label size start KEPT score ids secrets"
    names += " found base set_id is_first contaminated n_words"
    return docs.select("*", *(F.lit(name).alias(name) for name in names.split()))


def read_table_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a table in ``data_dir`` as row tuples."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def make_texts(*texts: str | None) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


def compute_sentencepiece_digests(rows: Iterable[Document]) -> Iterable[tuple]:
    """Yield each document's ID, SentencePiece token count, and token ID and decoded text digests."""
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(ids)
        yield doc_id, len(ids), *(
            hashlib.sha256(part.encode()).hexdigest() for part in hash_inputs
        )


def assert_multiset_equal(
    actual: Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual, expected = (Counter(map(tuple, rows)) for rows in (actual, expected))
    differences = [str(row)[:200] for row in (actual - expected) + (expected - actual)]
    assert not differences
