"""Round-trip tests for tokenization, Elias-Fano encoding, token files and sequence packing."""

from collections import Counter, defaultdict
from itertools import accumulate, product
from io import BytesIO
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support.rows import collect_rows
from vouchline.llm.elias_fano import EliasFano
from vouchline.llm.packing import find_best_fill, pack_documents, plan_sequences
from vouchline.llm.token_files import TokenShard, read_token_files, write_token_files
from vouchline.llm.tokenizing import Vocabulary

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
ROWS = [(3 * i, prose(i, i * 7 % 90)) for i in range(120)] + EDGE_CASE_ROWS
EDGE_CASE_TEXT_STRATEGY = st.text(" \n\t  　\x1c\x85'sSt1.é́Σ文🙂", max_size=30)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def vocabulary(request) -> Vocabulary:
    return Vocabulary.load(request.param, end_id=1)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.just("a <|endoftext|> b<|endoftext|>"),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    ids, offsets = vocabulary.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    model = models.BPE({"e": 0, " ": 1, "e ": 2, "a": 3}, [("e", " ")])
    assert Vocabulary(Tokenizer(model).to_str(), 9).encode([b"e a"])[0].tolist() == [
        2,
        3,
        9,
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1), min_size=1, max_size=40))
def test_elias_fano_round_trips_sorted_values(values):
    encoded = EliasFano.read(BytesIO(EliasFano.encode(sorted(values)).to_bytes()))
    assert encoded.select(range(len(values))).tolist() == sorted(values)


def test_elias_fano_has_near_optimal_size_and_supports_random_access():
    rng = np.random.default_rng(1)
    lengths = rng.geometric(1 / 1300, 50_000)
    lengths[777] = 20_000_000
    values = np.cumsum(lengths)
    indices = rng.integers(50_000, size=5000)
    encoded = EliasFano.encode(values)
    assert (encoded.select(indices) == values[indices]).all()
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < np.log2(values[-1] / len(values)) + 2.2
    )
    with pytest.raises(IndexError):
        encoded.select([len(values)])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


def test_token_files_round_trip_documents_in_id_order(
    spark, tmp_path, vocabulary, encode
):
    shuffled = Random(0).sample([*ROWS, (None, "left out")], len(ROWS) + 1)
    path = tmp_path / "a folder"
    write_token_files(documents(spark, shuffled), str(path), vocabulary, shard_tokens=1)
    expected = [(doc_id, encode(text)) for doc_id, text in sorted(ROWS)]
    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    stored_rows = collect_rows(read_token_files(spark, str(path)))
    assert [(*row[:3], unpack_token_ids(row[3])) for row in stored_rows] == [
        (doc_id, start, len(ids), ids) for (doc_id, ids), start in zip(expected, starts)
    ]

    shard_files = sorted(Path(path, "shards").glob("*.bin"))
    all_tokens = np.concatenate([np.fromfile(file, "<u2") for file in shard_files])
    assert all_tokens.tolist() == [token for _, ids in expected for token in ids]
    shard = TokenShard((path / "shards").as_uri(), shard_files[0].stem)
    assert shard.document(3).tolist() == encode(dict(ROWS)[3])
    with pytest.raises(KeyError):
        shard.document(4)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(path), vocabulary)


def test_token_files_support_large_ids_and_multiple_shards(spark, tmp_path):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[0], end_id=70_000)
    rows = [(i, "a " * 1_100_000) for i in range(3)] + [(2**63 - 1, ""), (-(2**63), "")]
    write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, shard_tokens=1000
    )
    stored_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "start", "substr(ids, -4)"
    )
    assert [
        (*row[:2], unpack_token_ids(row[2])) for row in collect_rows(stored_df)
    ] == [
        (doc_id, start, [70_000])
        for (doc_id, _), start in zip(
            sorted(rows), [0, 1, 1_100_003, 2_200_005, 3_300_007]
        )
    ]
    assert len(list(tmp_path.glob("shards/*.idx"))) == 3


def test_empty_input_produces_no_tokens_or_sequences(spark, tmp_path):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[0], end_id=0)
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert (
        pack_documents(documents(spark, []), vocabulary).sequences(pad_id=0).isEmpty()
    )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 3), max_size=5),
    st.integers(0, 50),
)
def test_best_fill_matches_exhaustive_search(counts, capacity):
    candidates = product(*(range(count + 1) for count in counts.values()))
    totals = (sum(map(int.__mul__, counts, candidate)) for candidate in candidates)
    best_fill = find_best_fill(counts, capacity)
    assert sum(best_fill.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert best_fill <= Counter(counts)


def test_packing_plan_for_billions_of_chunks_is_compact_with_minimal_padding():
    counts = {
        length: int(1e7 * np.exp(-length / 150)) + length for length in range(1, 513)
    }
    plan = list(plan_sequences(counts, 512))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 512
        packed_counts.update(
            {length: copies * repeats for length, copies in pattern.items()}
        )
    total_tokens = sum(length * count for length, count in counts.items())
    assert packed_counts == counts and len(plan) < 3 * 512
    assert 512 * sum(repeats for _, repeats in plan) < 1.0001 * total_tokens


def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary, encode):
    rows = [*ROWS, (None, "no id")]
    packing = pack_documents(documents(spark, rows), vocabulary, capacity=100)
    placements_df = packing.placed("doc_id", "start", "doc_tokens", "ids")
    sequences = defaultdict(list)
    chunk_counts = Counter()
    columns = "sequence_id", "offset", "doc_id", "start", "doc_tokens", "ids"
    for sequence_id, offset, *chunk_metadata, ids in collect_rows(
        placements_df, *columns
    ):
        assert offset == len(sequences[sequence_id])
        sequences[sequence_id] += unpack_token_ids(ids)
        chunk_counts[*chunk_metadata, *unpack_token_ids(ids)] += 1
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    assert chunk_counts == Counter(
        (doc_id, start, len(ids), *ids[start : start + 100])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )
    assert max(map(len, sequences.values())) == 100
    assert 100 * len(sequences) < 1.01 * sum(map(len, sequences.values()))

    def pad_sequence(ids: list[int]) -> list[int]:
        return ids if len(ids).bit_count() == 1 else ids + [7] * (100 - len(ids))

    sequence_rows = collect_rows(packing.sequences(pad_id=7), "sequence_id", "ids")
    assert {seq_id: unpack_token_ids(ids) for seq_id, ids in sequence_rows} == {
        seq_id: pad_sequence(ids) for seq_id, ids in sequences.items()
    }
