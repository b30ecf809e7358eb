"""Count tokens per document without retaining the token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorgrid.llm.frames import CHUNK_BYTES, Worker, annotate
from doorgrid.llm.tokenizing import encoder_factory


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the tokenizer library's count for each full text.

    An Arrow function encodes batches of about ``batch_bytes`` and returns only lengths. Texts are
    split at safe boundaries, so a long text can span several batches. No shuffle is required.

    Null and empty texts have zero bytes and zero tokens. Rows are counted independently, including
    duplicates, and empty input gives empty output. Other columns pass through, nulls included, but
    any that share a name with an output column are overwritten.
    """
    make_encoder = encoder_factory(tokenizer_file)

    def make_worker() -> Worker:
        encoder = make_encoder()
        return lambda texts: ([len(text) for text in texts], encoder.count(texts))

    return annotate(
        docs, "n_bytes long, n_tokens long", make_worker, chunk_bytes=batch_bytes
    )
