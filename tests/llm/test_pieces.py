import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cellpulse.llm import pieces, queries
from cellpulse.llm.piece_model import PieceModel
from cellpulse.llm.piece_search import PieceEncoder
from tests.llm.corpora import with_conflicting_columns, table, words


def load_encoders(path):
    return PieceEncoder(PieceModel.load(path)), SentencePieceProcessor(
        model_file=str(path)
    )


@pytest.fixture(scope="module")
def bpe(piece_model_file):
    return load_encoders(piece_model_file)


def serialize_piece(text, score, piece_type):
    """Serialize a vocabulary piece in the SentencePiece protobuf format."""
    body = bytes([0x0A, len(text.encode())]) + text.encode()
    body += b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
    return bytes([0x0A, len(body)]) + body


def write_model_file(directory, scores, normalizer=b"\x0a\x08identity"):
    """Write a unigram model file with a synthetic vocabulary and return its path."""
    entries = [serialize_piece("<unk>", 0, 2), serialize_piece("<s>", 0, 3)]
    entries += [serialize_piece(text, score, 1) for text, score in scores.items()]
    path = directory / "unigram.model"
    path.write_bytes(b"".join(entries) + bytes([0x1A, len(normalizer)]) + normalizer)
    return path


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    rng = random.Random(11)
    texts = {"".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(120)} | {
        "▁",
        "acb",
    }
    scores = {text: -rng.randrange(8, 64) / 8 for text in sorted(texts)}
    return write_model_file(tmp_path_factory.mktemp("pieces"), scores)


@pytest.fixture(scope="module")
def unigram(unigram_file):
    return load_encoders(unigram_file)


TEXT_FRAGMENT_LISTS = st.lists(
    st.sampled_from(
        [" ", "    ", "a", "aaa", "=", "-", "the", "ing", "\n", "▁", "日本"]
    )
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | TEXT_FRAGMENT_LISTS.map("".join), max_size=5))
def test_bpe_ids_match_sentencepiece(bpe, texts):
    encoder, reference = bpe
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert encoder.model.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abcé 🙂", max_size=30), max_size=5))
def test_unigram_ids_match_sentencepiece(unigram, texts):
    encoder, reference = unigram
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]


@pytest.mark.parametrize("model", ["bpe", "unigram"])
def test_large_batch_encoding_matches_sentencepiece(request, model):
    encoder, reference = request.getfixturevalue(model)
    rng = random.Random(18)
    texts = [
        "".join(rng.choices("aaabbcé  🧬", k=rng.randrange(60))) for _ in range(3000)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


RESERVED = ["<sep>", "<sep>>", "p>a", "\n", "Ａﬁ", "bab"]
# ASCII, full-width, combining and whitespace characters, characters removed by normalization,
# composable Hangul jamo, and fragments of the reserved pieces.
EDGE_CASE_CHARS = [
    *"abAce  ▁Ａﬁ①ｶﾞ´<>🙂\t\0\x01\xa0\u0301\u0323\u1100\u1161\u11a8\u200b"
]
EDGE_CASE_CHARS += ["<se", *RESERVED]


@pytest.mark.parametrize(
    "model, rule, trims",
    [
        ("unigram_file", "nmt_nfkc", True),
        ("unigram_file", "nfkc_cf", False),
        ("unigram_file", "identity", True),
        ("piece_model_file", "nmt_nfkc", False),
    ],
)
def test_character_maps_and_reserved_pieces(
    spark, request, tmp_path, model, rule, trims
):
    whitespace_options = {"add_dummy_prefix": True, "escape_whitespaces": True}
    normalizer = SentencePieceNormalizer(
        rule_name=rule, remove_extra_whitespaces=trims, **whitespace_options
    )
    # Fields appended to a serialized protobuf message extend or override earlier ones.
    extra_fields = [
        *(serialize_piece(text, 0, 4) for text in RESERVED),
        normalizer.serialized_model_proto(),
    ]
    path = tmp_path / "extended.model"
    path.write_bytes(
        b"".join([request.getfixturevalue(model).read_bytes(), *extra_fields])
    )

    rng = random.Random(19)
    texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(20))) for _ in range(5000)
    ]
    encoded = pieces.encode(table(spark, enumerate(texts)), PieceModel.load(path))
    ids = encoded.toArrow().sort_by("doc_id")["token_ids"].to_pylist()
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids, expected)
        if actual_ids != expected_ids
    ] == []


@pytest.mark.parametrize(
    "texts", [[], [None], ["", ""], ["e", "\u0301", "\x01", None, "ﬁ"]]
)
def test_character_map_normalizes_each_text_independently(
    tmp_path, unigram_file, texts
):
    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc", escape_whitespaces=True)
    path = tmp_path / "mapped.model"
    path.write_bytes(unigram_file.read_bytes() + normalizer.serialized_model_proto())
    normalized = PieceModel.load(path).normalize(pa.array(texts, pa.string()))
    escaped = [text.replace(" ", "▁") for text in normalized.to_pylist()]
    assert escaped == [normalizer.normalize(text or "") for text in texts]


def test_load_rejects_corrupt_and_unsupported_models(tmp_path):
    # Check a deliberately corrupted character map, then a piece of type UNUSED.
    with pytest.raises(ValueError, match="character map is damaged"):
        PieceModel.load(
            write_model_file(tmp_path, {"a": -1.0}, normalizer=b"\x12\x01x")
        )
    path = write_model_file(tmp_path, {"a": -1.0})
    path.write_bytes(path.read_bytes() + serialize_piece("aa", -1.0, 5))
    with pytest.raises(ValueError, match="no plain unigram or BPE model"):
        PieceModel.load(path)


def test_query_matches_sentencepiece(spark, corpus_dir, bpe):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id")
    result = queries.tokenized_documents(spark, corpus_dir).toArrow().sort_by("doc_id")
    expected = bpe[1].encode(docs["text"].to_pylist())
    assert result["token_ids"].to_pylist() == expected
    assert result["n_tokens"].to_pylist() == list(map(len, expected))
    assert all(result["round_trip"].to_pylist())


def test_round_trip_handles_edge_cases(spark, bpe):
    model = bpe[0].model
    long_text = " ".join(words(random.Random(12), 400_000))
    texts = [
        None,
        "",
        " ",
        "  two\r\n",
        "<s>\0🧬",
        "same",
        "same",
        "a" * 500_000,
        long_text,
        "a▁b",
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "token_ids", "n_tokens"
    )
    result = pieces.decode(
        pieces.encode(docs, model, verify=True), model, text_column="again"
    )
    columns = result.toArrow().to_pydict()
    assert columns["again"] == [*texts[:-1], "a b"]
    assert columns["round_trip"] == [None, *[True] * 8, False]
    assert columns["n_tokens"][:2] == [None, 0] and set(columns["row"]) == {"extra"}
    assert pieces.encode(docs.limit(0), model).isEmpty()


def test_decode_handles_special_and_invalid_ids(bpe):
    encoder, reference = bpe
    hello_ids = reference.encode("hello")
    space_byte_id = 3 + 0x20
    invalid_byte_id = 3 + 0xFF
    sequences = [
        [1, *hello_ids, 2],
        [0, *hello_ids],
        [space_byte_id, *hello_ids],
        [invalid_byte_id],
        [],
        [1],
        hello_ids,
    ]
    decoded = encoder.model.decode(
        pa.array(sequences + [[None], [-1], [99_999]])
    ).to_pylist()
    assert (
        decoded
        == [reference.decode(ids) for ids in sequences] + [reference.decode([0])] * 3
    )
