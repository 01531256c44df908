"""Token counts of documents under a SentencePiece BPE vocabulary, without encoding the documents.

No piece of such a vocabulary has a space behind another character or a line feed beside one, so
merging never crosses those places. A text therefore has as many tokens as its pre-tokens have,
and each distinct pre-token of the collection is encoded once.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.tables import identified, in_batches, stored
from aerocast.llm.terms import sums_per_document, term_counts

_PRE_TOKEN = re.compile(rb" *[^ \n]+| +|\n")
_MARK = "▁".encode()  # stands for a space in pieces, and is read as one in texts


@functools.cache
def _tokenizer(path: str):
    import sentencepiece

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [tokenizer.id_to_piece(i) for i in range(tokenizer.vocab_size())]
    if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("the vocabulary has pieces that cross pre-tokens")
    return tokenizer


def pre_tokens(data: bytes) -> list[bytes]:
    """A text's pre-tokens, each with the spaces in front of it; the text itself starts with one more."""
    return _PRE_TOKEN.findall(b" " + data.replace(_MARK, b" ")) if data else []


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """One row per distinct document: doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit).

    Args:
        docs: `doc_id` and `text`; other columns are ignored. Null and empty texts have no tokens.
            Rows equal in both columns are one document.
        model_path: the vocabulary's .model file, at the same place on every machine.
    """
    docs = identified(docs)

    def encode(columns: dict) -> dict:
        # A line feed in front is a token of its own, as is the space that the library puts first.
        texts = ["\n" + bytes(t).decode("utf-8", "surrogatepass") for t in columns["term"]]
        pieces = _tokenizer(model_path).encode(texts, num_threads=1)
        return {"term": columns["term"], "uses": columns["uses"], "n_pieces": [len(p) - 2 for p in pieces]}

    table = stored(in_batches(term_counts(docs, pre_tokens), "term binary, uses long, n_pieces int", encode), "pre-tokens")
    sums = sums_per_document(docs, pre_tokens, table, {"n_pieces": 0.0}).select("row", F.col("n_pieces").cast("long").alias("n_tokens"))
    sizes = docs.select("row", "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sizes.join(sums, "row").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
