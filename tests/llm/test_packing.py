"""Round-trip tests for sequence packing and unit tests for Karmarkar-Karp differencing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import to_sorted_tuples
from wardbook.llm import packing, queries, tokenizing
from wardbook.llm.tables import materialize


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("remembered_bytes", [0, 10**6])
def test_per_word_encoding_matches_reference_tokenizer(
    tokenizer_file, ids_of, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(0)
    encoder = tokenizing.ByteLevelEncoder(tokenizer_file)
    fragments = [*"  \n\n\t\r.,'1é«\x00\x1c\x85\xa0\u2003\u3000語😀"]
    fragments += ["the", "s", "'ll", "<|endoftext|>"]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)
        ]
        ids, offsets = encoder.encode([text.encode() for text in texts])
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            *map(ids_of, texts)
        ]


def test_each_token_is_packed_once_and_sequences_are_nearly_full(
    spark, data_dir, ids_of
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n * 37 % 700) for n in range(200))]
    expected = [np.array([*ids_of(text), 1], "<u4") for text in texts]
    packed_counts = defaultdict(int)
    sequence_positions = defaultdict(list)
    for piece in to_sorted_tuples(queries.packed_pieces(spark, data_dir(texts))):
        doc_id, start, length, crc, doc_tokens, sequence_id, offset = piece
        assert (start, doc_tokens) == (packed_counts[doc_id], len(expected[doc_id]))
        assert crc == zlib.crc32(expected[doc_id][start : start + length])
        packed_counts[doc_id] += length
        sequence_positions[sequence_id] += range(offset, offset + length)
    assert list(packed_counts.values()) == [len(ids) for ids in expected]
    assert all(
        sorted(positions) == list(range(min(len(positions), 2048)))
        for positions in sequence_positions.values()
    )
    assert sum(packed_counts.values()) >= 0.98 * 2048 * (len(sequence_positions) - 1)


def test_sequences_contain_their_pieces_regardless_of_partitioning(
    spark, tokenizer_file
):
    docs = create_documents_df(spark, [generate_text(n, n % 25) for n in range(120)])
    pieces_df, repartitioned_pieces_df = (
        materialize(
            packing.pack_documents(
                df, tokenizer_file, 1, capacity=64, group_bytes=10_000
            )
        )
        for df in (docs, docs.repartition(5))
    )
    assert to_sorted_tuples(pieces_df) == to_sorted_tuples(repartitioned_pieces_df)
    sequences = {
        row[0]: row[1:]
        for row in to_sorted_tuples(packing.build_padded_sequences(pieces_df, 7, 64))
    }
    for piece in pieces_df.collect():
        assert sequences[piece.sequence_id][1][4 * piece.offset :].startswith(piece.ids)
    for n_tokens, ids in sequences.values():
        padding = 0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [7] * padding


def test_heavily_duplicated_row_is_distributed_across_groups(
    spark, tokenizer_file, monkeypatch, either_size
):
    monkeypatch.setattr(packing, "GROUPS_PER_TASK", 1)
    ids = [n if n % 3 else None for n in range(600)]
    docs = create_documents_df(spark, [generate_text(n or 0, 3) for n in ids], ids)
    pieces_df = packing.pack_documents(docs, tokenizer_file, 1, group_bytes=22_000)
    rows = to_sorted_tuples(
        pieces_df.filter("start = 0").select("doc_id", spark_partition_id())
    )
    assert Counter(doc_id for doc_id, _ in rows) == Counter(ids)
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 120


def test_differencing_matches_textbook_partitions():
    assert [size for size, _ in packing.difference([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [size for size, _ in packing.difference([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


def test_window_count_increases_until_all_pieces_fit():
    assert len(packing.pack_into_windows([8, 7, 6, 5, 4], capacity=16, most=9)) == 2
    assert len(packing.pack_into_windows([8, 7, 6, 5, 4], capacity=15, most=9)) == 3
    assert packing.pack_into_windows([8, 7, 6, 5, 4], capacity=15, most=2) is None
