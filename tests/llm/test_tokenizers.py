"""Encoding, decoding and counting against the tokenizer libraries."""

import hashlib
import os

from tokenizers import Tokenizer

from authwatch.llm import byte_bpe, token_counts
from authwatch.llm.words import in_blocks
from tests.llm.texts import ODD, table

ROWS = [*ODD, (7, "a   b\n\n c <|endoftext|>hi"), (8, "it's 12 o'clock    Σ é́"), (9, "long " * 3000)]


def test_ids_and_round_trip(spark):
    ranks = byte_bpe.read_ranks()
    encoding = byte_bpe._encoding(ranks)
    found = byte_bpe.decode(byte_bpe.encode(table(spark, ROWS), ranks), ranks).collect()
    expected = sorted((i or -1, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS)
    assert sorted((r.doc_id or -1, r.ids, bytes(r.decoded)) for r in found) == expected


def test_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    found = token_counts.count_tokens(table(spark, ROWS), definition).collect()
    expected = sorted((i or -1, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS)
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in found) == expected


def test_tables_without_any_word(spark):
    ranks = byte_bpe.read_ranks()
    assert [r.ids for r in byte_bpe.encode(table(spark, [(1, None), (2, "")]), ranks).collect()] == [[], []]
    assert byte_bpe.encode(table(spark, ODD).limit(0), ranks).count() == 0


def test_long_texts_form_blocks_of_their_own(spark):
    """Long and short texts in turn, one longer than a block may be of."""
    ranks = byte_bpe.read_ranks()
    rows = [(i, f"text {i} " * (10 if i % 3 else 2000 * i)) for i in range(60)] + [(60, "a b " * 20_000_000)]
    docs = table(spark, rows)
    blocks = in_blocks(docs).selectExpr("block", "length(text) AS size").groupBy("block").sum("size").collect()
    assert len(blocks) > 3 and sorted(r[1] for r in blocks)[-2] < 2**27
    found = byte_bpe.encode(docs, ranks, decoded=True).selectExpr("doc_id", "sha2(decoded, 256) AS sum").collect()
    assert {r.doc_id: r.sum for r in found} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in rows}
