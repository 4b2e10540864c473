"""Token totals by source, language and tokenizer, kept up to date by changes alone.

Every batch of changes is turned into signed rows: what its documents counted for before is taken back, what they
count for now is added. The sums of a batch are stored with it, so totals are the sum of a few rows per batch and no
document is ever counted anew. A batch counts once its ledger is complete; committing it again changes nothing, and a
batch that failed half-way is simply written again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkiln.llm.texts import frugal
from eventkiln.streaming.common import exists, list_children

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How the vocabularies' texts are split before byte pairs are merged."""
KEYS = ["source", "lang", "tokenizer"]


class Tokenizer(NamedTuple):
    """A named version of a byte-pair vocabulary, as the lines of a rank file."""

    version: str
    ranks: bytes


def load_tokenizer(version: str, folder: str | None = None) -> Tokenizer:
    """The rank file ``<version>.tiktoken`` of ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"), "rb") as file:
        return Tokenizer(version, file.read())


def count_tokens(changes: DataFrame, tokenizers: list[Tokenizer]) -> DataFrame:
    """``changes(doc_id, seq, deleted, source, lang, text)`` with a row per tokenizer and ``n_tokens`` for the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = {}
        for version, ranks in tokenizers:
            merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
            encodings[version] = tiktoken.Encoding(version, pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            texts = batch.column(5).to_pylist()
            for version, encoding in encodings.items():
                counts = pa.array([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], pa.int64())
                names = [*batch.schema.names[:5], "tokenizer", "n_tokens"]
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array([version] * len(texts)), counts], names)

    columns = changes.select(F.col("doc_id").cast("long"), F.col("seq").cast("long"), F.col("deleted").cast("boolean"), F.col("source").cast("string"), F.col("lang").cast("string"), F.when(~F.col("deleted"), F.col("text")).alias("text"))
    return columns.mapInArrow(frugal(run), "doc_id long, seq long, deleted boolean, source string, lang string, tokenizer string, n_tokens long")


def _committed(spark: SparkSession, store: str) -> list[str]:
    ledger = f"{store}/ledger"
    return sorted(name for name in list_children(spark, ledger) if exists(spark, f"{ledger}/{name}/_SUCCESS"))


def _read(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    paths = [f"{store}/{table}/{name}" for name in _committed(spark, store)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def commit_changes(store: str, batch: str, changes: DataFrame, tokenizers: list[Tokenizer]) -> bool:
    """Apply a batch of changes to the totals in folder ``store``; False if it was committed before.

    ``changes(doc_id, seq, deleted, source, lang, text)`` hold inserted, revised and deleted documents; of several
    changes of a document in one batch, that with the greatest ``seq`` counts. A deleted document that is not there
    changes nothing, a null text counts no tokens, a null source or language is a group of its own, and rows without
    doc_id are ignored.
    """
    spark = changes.sparkSession
    if exists(spark, f"{store}/ledger/{batch}/_SUCCESS"):
        return False
    counted = count_tokens(changes.where("doc_id is not null"), tokenizers)
    last = F.max_by(F.struct("deleted", "source", "lang", "n_tokens"), F.struct("seq", "deleted", "n_tokens", "source", "lang"))
    now = counted.groupBy("doc_id", "tokenizer").agg(last.alias("last")).select("doc_id", "tokenizer", "last.*")
    new_rows = "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long"
    before = _read(spark, store, "ledger", new_rows)
    before = before.join(changes.select(F.col("doc_id").cast("long")).distinct(), "doc_id", "left_semi").groupBy("doc_id", *KEYS)
    back = before.agg((-F.sum("n_docs")).alias("n_docs"), (-F.sum("n_tokens")).alias("n_tokens")).where("n_docs <> 0 or n_tokens <> 0")
    back = back.where(F.col("tokenizer").isin([t.version for t in tokenizers]))
    added = now.where("not deleted").select("doc_id", *KEYS, F.lit(1).cast("long").alias("n_docs"), "n_tokens")
    pending = f"{store}/pending/{batch}"
    back.unionByName(added).write.mode("overwrite").parquet(pending)
    signed = spark.read.schema(new_rows).parquet(pending)
    signed.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).write.mode("overwrite").parquet(f"{store}/totals/{batch}")
    signed.write.mode("overwrite").parquet(f"{store}/ledger/{batch}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``(source, lang, tokenizer, n_docs, n_tokens)`` over all committed batches; groups without documents are left out."""
    sums = _read(spark, store, "totals", "source string, lang string, tokenizer string, n_docs long, n_tokens long")
    return sums.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0")
