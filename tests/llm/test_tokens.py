import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.batches import ArrayCache, BoundedCache
from millrace.llm.documents import read_table
from millrace.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    tokenize_and_chunk,
    plan_minimum_slack_packing,
    pack_pieces,
)
from millrace.llm.token_counts import count_tokens
from millrace.llm.tokenizer import load_encoder, read_model, split_pretokens
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import get_executed_plan, collect_sorted_rows

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0\u2003\u2028\u3000\u2581.,;'1Aéàß漢🙂",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
]
HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4)


@cache
def library(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file == PIECES:
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(file):
    return load_encoder(read_model(file))


@pytest.mark.parametrize("file", [PIECES, BYTES])
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(max_examples=500, deadline=None)
def test_pretoken_encoding_matches_full_text_encoding(file, texts):
    pretokens, codes, offsets = split_pretokens(
        pa.array([text.encode() for text in texts]), encoder(file).prefix
    )
    token_ids = list(encoder(file).encode(pretokens.to_pylist()))
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert [
            token for code in codes[start:stop] for token in token_ids[code]
        ] == library(file)(text)


def test_two_byte_character_encoding_matches_reference_tokenizer():
    words = [
        template.format(chr(code_point))
        for code_point in range(0x800)
        for template in ("{0}", " {0}", " r{0}s", "{0}{0}e", "и{0}α")
    ]
    assert list(encoder(BYTES).encode([word.encode() for word in words])) == list(
        map(library(BYTES), words)
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        encoder("word_bpe_49k.json")


def test_bounded_cache_returns_correct_values_and_respects_capacity():
    bounded_cache = BoundedCache(lambda keys: map(len, keys), capacity=3)
    for _ in range(2):
        assert bounded_cache(
            pa.array([b"x" * length for length in range(100)])
        ) == list(range(100))
        assert len(bounded_cache.known) <= 3


@given(
    batches=st.lists(
        st.lists(
            st.builds(
                bytes.ljust, st.binary(max_size=2), st.integers(0, 45), st.just(b"\0")
            )
        )
    )
)
@settings(deadline=None)
def test_array_cache_handles_any_key_length_and_hash_collisions(batches):
    for num_pairs, repeats in product((1, 1000), (1, 2)):
        array_cache = ArrayCache(
            lambda keys: (key * repeats for key in keys), num_pairs
        )
        for keys in batches * 2:
            assert array_cache(pa.array(keys, pa.binary())).to_pylist() == [
                key * repeats for key in keys
            ]


def test_array_cache_computes_short_keys_once():
    computed_keys = []
    array_cache = ArrayCache(lambda keys: computed_keys.extend(keys) or keys)
    keys = [b"", b"a", b"a\0", b"x" * 23, b"x" * 24]
    assert array_cache(pa.array(keys)) == array_cache(pa.array(keys))
    assert computed_keys == [*keys, b"x" * 24]


@pytest.mark.parametrize(
    "file, table_slots", [(PIECES, 1 << 18), (PIECES, 7), (BYTES, 1000)]
)
def test_token_counts_match_reference_tokenizer_on_edge_cases(spark, file, table_slots):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "no id"),
        (4, "one"),
    ]
    counts = count_tokens(documents(spark, rows), file, table_slots)
    expected = [
        (doc_id, len((text or "").encode()), len(library(file)(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(collect_sorted_rows(counts)) == Counter(expected)
    assert "Exchange" not in get_executed_plan(counts)


def test_token_count_report_matches_reference_tokenizer(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    lengths = map(len, library(PIECES)([text for _, text in rows]))
    expected = [
        (doc_id, len(text.encode()), n, n > 4096)
        for (doc_id, text), n in zip(rows, lengths)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == expected


@given(available=HISTOGRAMS, capacity=st.integers(0, 70))
@settings(deadline=None)
def test_subset_sum_solution_is_optimal(available, capacity):
    subset = solve_subset_sum(available, capacity)
    candidates = product(
        *(range(0, length * count + 1, length) for length, count in available.items())
    )
    assert sum(subset.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert subset <= Counter(available)


@given(lengths=HISTOGRAMS)
def test_packing_plan_uses_every_piece_once(lengths):
    plan = plan_minimum_slack_packing(lengths, 30)
    assert (
        Counter(
            length
            for pattern, repeats in plan
            for length in list(pattern.elements()) * repeats
        )
        == lengths
    )
    assert all(sum(pattern.elements()) <= 30 for pattern, _ in plan)


def test_packing_plan_finds_exact_fit_missed_by_greedy_at_scale():
    large_count = 10**12
    assert plan_minimum_slack_packing(
        {5: large_count, 4: 3 * large_count, 3: large_count}, 11
    )[0] == (Counter({5: 1, 3: 2}), large_count // 2)


def test_packed_sequences_round_trip_on_edge_cases(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]),
        (None, "no id"),
        *[(4, "one")] * 500,
    ]
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows), capacity=64).selectExpr(
            "*", "0 AS row", "0 AS offset"
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 64
        )

    actual = Counter()
    for piece in packed_df.collect():
        ids = struct.unpack_from(
            f"<{piece.length}I", sequences[piece.sequence_id].ids, 4 * piece.offset
        )
        actual[piece.doc_id, piece.start, piece.doc_tokens, ids] += 1
    tokenized_docs = [
        (doc_id, (*library(BYTES)(text or ""), 1)) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


@pytest.mark.parametrize(
    "n_words", [[1099] * 60, [699] * 40 + [1499] * 9 + [1023] * 4 + [3200] * 3]
)
def test_poorly_fitting_pieces_are_split_instead_of_padded(spark, n_words):
    rng = random.Random(0)
    rows = list(
        enumerate(
            " ".join(rng.choices(["the", "and", "for", "with"], k=count))
            for count in n_words
        )
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(spark, rows)).selectExpr(
            "*", "7 AS place", "8 AS part"
        )
    )
    sequences = sorted(assemble_sequences(packed_df).collect())
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {2048}

    ids_by_doc = defaultdict(list)
    for piece in sorted(packed_df.collect()):
        assert (piece.start, piece.place, piece.part) == (
            len(ids_by_doc[piece.doc_id]),
            7,
            8,
        )
        ids_by_doc[piece.doc_id] += struct.unpack_from(
            f"<{piece.length}I", sequences[piece.sequence_id].ids, 4 * piece.offset
        )
    assert ids_by_doc == {doc_id: [*library(BYTES)(text), 1] for doc_id, text in rows}
    assert collect_sorted_rows(packed_df.filter("doc_tokens = 1024"), "length") == [
        (1024,)
    ] * n_words.count(1023)


def test_pieces_are_not_split_when_slack_is_unlimited(spark):
    pieces = tokenize_and_chunk(
        documents(spark, enumerate(["the" + " the" * 1098] * 3))
    )
    placements = collect_sorted_rows(
        pack_pieces(pieces, most_slack=1), "sequence_id", "offset", "length"
    )
    assert placements == [(0, 0, 1100), (1, 0, 1100), (2, 0, 1100)]


def test_packing_report_covers_all_tokens_with_low_padding(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    ids_by_doc = {doc_id: [*library(BYTES)(text), 1] for doc_id, text in rows}
    packed_counts = Counter()
    sequences = defaultdict(list)
    report = queries.sequence_packing(spark, sample_dir)
    for (
        doc_id,
        start,
        length,
        crc,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_sorted_rows(report):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert crc == zlib.crc32(
            struct.pack(f"<{length}I", *ids_by_doc[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in ids_by_doc.items()
    }
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert packed_counts.total() > 0.99 * 2048 * len(sequences)


def test_handles_empty_input(spark):
    assert count_tokens(documents(spark, []), PIECES).count() == 0
    assert pack_pieces(tokenize_and_chunk(documents(spark, []))).count() == 0
