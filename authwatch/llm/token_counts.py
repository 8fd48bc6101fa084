"""Token counts of documents without encoding them.

The pieces of each distinct word are counted once for the whole collection. A
document's count is the sum of its words' frequencies times their pieces, so no
token ids are ever built for it.

NULL and empty texts have no tokens. Repeated rows are counted each; columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.llm.tables import documents
from authwatch.llm.words import Words, column, in_blocks, with_answers

TOKENIZER = "word_bpe_49k.json"
CONTEXT = 2048


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _counted(docs: pa.Table, words: Words, pieces: pa.Array) -> pa.Table:
    """Sum word frequencies times pieces per document."""
    document = np.repeat(np.arange(docs.num_rows), np.diff(words.bounds))
    size = max(len(words.distinct), 1)
    pairs, frequency = np.unique(document * size + words.codes, return_counts=True)
    weights = frequency * pieces.to_numpy()[pairs % size] if len(pairs) else frequency
    tokens = np.bincount(pairs // size, weights=weights, minlength=docs.num_rows)
    return pa.table(
        {
            "doc_id": column(docs, "doc_id"),
            "n_bytes": column(docs, "n_bytes"),
            "n_tokens": tokens.astype(np.int64),
        }
    )


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` by a tokenizer given as the text of its JSON file.

    The tokenizer must drop white space, so that no token reaches over it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pieces(words: list[bytes]) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoded = _tokenizer(shared.value).encode_batch([w.decode() for w in words], add_special_tokens=False)
        return pa.array([len(e.ids) for e in encoded], pa.int32())

    blocks = in_blocks(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return with_answers(blocks, pieces, _counted, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark, location: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether each exceeds the context length.

    ``tokenizers`` is the folder of the tokenizer files, by default TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        counts = count_tokens(documents(spark, location), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
