"""Count tokens without producing token ids.

No token spans white space, so a text's count is the sum over its words. The
words of each Arrow batch are dictionary encoded: every distinct word is
tokenised once, its count is joined to the places where the word stands, and
the counts are summed per document. Nothing is shuffled.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORDS_AT_ONCE = 20_000
BYTES_AT_ONCE = 48 << 20


@cache
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def tokens_per_word(words: list[str], tokenizer) -> np.ndarray:
    """Tokens of each word; special strings inside a word count as the tokenizer treats them by default."""
    out = np.zeros(len(words), np.int64)
    for at in range(0, len(words), WORDS_AT_ONCE):
        some = tokenizer.encode_batch_fast(words[at:at + WORDS_AT_ONCE], add_special_tokens=False)
        out[at:at + len(some)] = [len(x) for x in some]
    return out


def tokens_per_text(texts: pa.Array, tokenizer) -> np.ndarray:
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))
    known = words.flatten().dictionary_encode()
    counts = tokens_per_word(known.dictionary.to_pylist(), tokenizer)[known.indices.to_numpy()]
    totals = np.concatenate([[0], np.cumsum(counts)])
    return totals[ends] - totals[np.concatenate([[0], ends[:-1]])]


def token_count(spark: SparkSession, tokenizer_json: str, text: str = "text") -> Column:
    """The number of tokens of a text under the tokenizer in the file ``tokenizer_json``; null and empty give 0.

    Begin, end and other added tokens don't count. The tokenizer must not join
    text across ASCII white space. The file is read on the driver and shipped.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(definition.value)
        step = -(-len(texts) // (1 + texts.nbytes // BYTES_AT_ONCE))
        return pa.array(np.concatenate(
            [tokens_per_text(texts.slice(at, step), tokenizer) for at in range(0, len(texts), step)]))

    return count(F.col(text))
