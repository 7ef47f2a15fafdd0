import os
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import collect_sorted
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    with_conflicting_columns,
)
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.packing_plan import ComplementIndex, plan_sequences
from tillhouse.llm.queries import TOKENIZER_FILE, packed_pieces, read_corpus_table
from tillhouse.llm.tokenizing import TOKEN_ID_DTYPE, tokenize_and_split, build_encoder


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return build_encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((gap for gap in gaps if gap >= length), default=None)
        if best_fit:
            gaps.remove(best_fit)
        gaps.append((best_fit or capacity) - length)
    return len(gaps)


def count_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.sampled_from([" ", "\n\n", "'s", "'LL", "<|endoftext|>", "12"])
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, parts):
    (encode, tokenizer), text = both_encoders, "".join(parts)
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_complement_uses_fewest_available_pieces():
    index = ComplementIndex(Counter({7: 1, 5: 1, 2: 2}))
    actual = {gap: index.complement(gap) for gap in (0, 7, 4, 11, 10, 6, 16)}
    assert actual == {
        0: (),
        7: (7,),
        4: (2, 2),
        11: (7, 2, 2),
        10: None,
        6: None,
        16: None,
    }


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_every_piece_once_within_capacity(counts):
    used = Counter()
    for lengths, num_sequences in plan_sequences(counts, 30):
        assert 0 < sum(lengths) <= 30 and num_sequences > 0
        for length in lengths:
            used[length] += num_sequences
    assert used == counts


def test_exact_complements_need_fewer_sequences_than_best_fit_alone():
    rng = Random(9)
    lengths = [rng.randint(250, 450) for _ in range(1500)]
    num_sequences = sum(
        pattern.sequences for pattern in plan_sequences(Counter(lengths), 1024)
    )
    assert num_sequences < 0.97 * best_fit_decreasing(lengths, 1024)
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_sequences({9: 1}, 8)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "a " * 14),
        (3, "a" + " a" * 15),
        (4, "long text " * 5000),
    ]
    rows += [(5, "the same")] * 500
    pieces = tokenize_and_split(
        with_conflicting_columns(make_documents(spark, rows)), tokenizer_file, 16, 2
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 16)
    assert packed.columns == [
        *pieces.columns,
        *CONFLICTING_COLUMNS,
        "sequence_id",
        "offset",
    ]
    count_sequences(packed.collect(), 16)

    sequences = dict(
        collect_sorted(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    recovered = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(packed.collect(), key=lambda piece: piece.start):
        ids = np.frombuffer(sequences[piece.sequence_id], TOKEN_ID_DTYPE)
        recovered[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    for doc_id, text in rows:
        expected[doc_id] += ids_of(text)
    assert recovered == expected
    repacked = pack_pieces(with_conflicting_columns(pieces.repartition(3)), 16)
    assert collect_sorted(repacked) == collect_sorted(packed)


def test_query_matches_reference_splits_and_packs_near_lower_bound(
    spark, medium_dir, ids_of
):
    expected = []
    for doc in read_corpus_table(spark, medium_dir, "documents").collect():
        ids = np.array(ids_of(doc.text), TOKEN_ID_DTYPE)
        for piece_index, stop in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, stop - 1024)
            expected.append(
                (doc.doc_id, piece_index, start, stop - start, crc32(ids[start:stop]))
            )
    pieces = packed_pieces(spark, medium_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert count_sequences(pieces, 1024) <= 1.01 * ceil(
        sum(p.length for p in pieces) / 1024
    )
