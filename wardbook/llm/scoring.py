"""Language-model scoring with byte-level context-tree weighting and a word unigram baseline."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, zeroifnull

from wardbook.llm.batches import WHITESPACE_TRANSLATION, TokenizedBatch
from wardbook.llm.context_tree import BOUNDARY, byte_ngrams, with_log_probabilities
from wardbook.llm.unit_tables import (
    UnitExtractor,
    count_units,
    hash_long_words,
    sum_unit_values,
)


def score_texts(docs: DataFrame, held_out: Column, depth: int = 4) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    ``score`` is the log10 probability of the text's UTF-8 bytes and end marker, mixing contexts of
    up to ``depth`` bytes; ``bits_per_byte`` is the equivalent code length. ``base_score`` is the
    unigram log10 probability, with add-0.5 smoothing, of its ``n_tokens`` tokens (lower-cased words
    plus an end marker). ``n_known`` of these occur among the ``train_tokens`` training tokens. To
    score one corpus against another, pass their union and hold out the one to be scored.

    A null text is treated as empty, so only its end marker is scored. A null ``held_out`` is treated
    as false. Long texts are not truncated. Duplicate rows are each counted and scored, regardless of
    id. Without training data, every byte costs eight bits. Empty input produces empty output.
    ``doc_id`` is the only input column passed through.
    """
    docs = docs.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    ngram_extractor = byte_ngrams(depth)
    token_extractor = UnitExtractor("binary", _tokenize)
    context_tree_df = with_log_probabilities(count_units(docs, ngram_extractor), depth)

    unigrams_df = count_units(docs, token_extractor)
    agg_exprs = zeroifnull(F.sum("trained")), count_if(col("trained") > 0)
    train_tokens, vocab_size = unigrams_df.agg(*agg_exprs).first()
    smoothed_prob = (col("trained") + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
    unigrams_df = unigrams_df.withColumn("value", log10(smoothed_prob))

    return sum_unit_values(
        docs,
        {
            "tokens": (token_extractor, unigrams_df),
            "bytes": (ngram_extractor, context_tree_df),
        },
    ).select(
        "doc_id",
        "held_out",
        col("tokens.units").alias("n_tokens"),
        col("tokens.known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("tokens.total").alias("base_score"),
        col("bytes.total").alias("score"),
        (-math.log2(10) * col("bytes.total") / col("bytes.units")).alias(
            "bits_per_byte"
        ),
    )


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    words = TokenizedBatch(
        [text + b" " + BOUNDARY for text in texts], WHITESPACE_TRANSLATION
    )
    return hash_long_words(words.strings()), words.first
