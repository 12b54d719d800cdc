from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourlake.llm import direct_codes, token_files, tokenizing
from hourlake.llm.direct_codes import DirectCode
from tests.llm.corpus import TextGenerator, documents, with_extra_columns

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
]
TEXT_FRAGMENTS += [
    "word",
    "é",
    "à",
    "'s",
    "'",
    "42",
    "?!",
    "漢字",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return token_files.resolve_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> tokenizing.Encoder:
    return tokenizing.Encoder(
        Path(token_files.resolve_vocabulary_path(request.param)).read_text()
    )


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_full_text_tokenization(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    tokenizer = encoder.tokenizer
    assert encoder.by_word == (tokenizer.normalizer is None)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("count", [1, 511, 512, 513, 200_000])
def test_direct_code_supports_random_access(count):
    rng = np.random.default_rng(count)
    ids = np.where(rng.random(count) < 0.5, 7, rng.integers(0, 300_000, count))
    packed = direct_codes.pack(DirectCode.of(ids).arrays())
    code = DirectCode.from_arrays(direct_codes.unpack(packed))
    positions = rng.permutation(count)
    assert (code.decode() == ids).all() and (
        code.take(positions) == ids[positions]
    ).all()
    with pytest.raises(IndexError):
        code.take([count])


def test_edge_case_rows_round_trip(spark, tmp_path, monkeypatch, vocabulary):
    monkeypatch.setattr(token_files, "SECTION_TOKENS", 200)
    monkeypatch.setattr(token_files, "_TEXT_BYTES_AT_ONCE", 300)
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 2000)
    generator = TextGenerator()
    output_dir = str(tmp_path / "tokens [1] 100%")
    rows = [(None, "no id"), (-5, None), (1, ""), (2, "twice"), (2, "twice")]
    rows += [(3, generator.text(50_000))] + [
        (i, generator.text(i % 40)) for i in range(4, 200)
    ]
    docs = with_extra_columns(documents(spark, rows[::-1]), "start", "section")
    token_files.write_token_files(docs, output_dir, vocabulary, end_id=2)
    # Simulate a partial file left by a task whose executor was lost.
    Path(output_dir, "part-00000-lost.dac").write_bytes(b"half a file")

    tokenizer, stream, expected = Tokenizer.from_file(vocabulary), [], []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    actual = sorted(
        token_files.read_token_files(spark, output_dir).collect(),
        key=lambda row: row.start,
    )
    assert list(map(tuple, actual)) == expected

    valid_positions = [
        0,
        len(stream) - 1,
        *generator.random.sample(range(len(stream)), 300),
    ]
    lookup_rows = [(pos,) for pos in (*valid_positions, -1, None, len(stream))]
    tokens = token_files.read_tokens_at(
        spark.createDataFrame(lookup_rows, "position bigint"), output_dir
    )
    assert dict(tokens.collect()) == {pos: stream[pos] for pos in valid_positions}


def test_empty_table_round_trips(spark, tmp_path, vocabulary):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path / "none"), vocabulary, 2
    )
    assert token_files.read_token_files(spark, str(tmp_path / "none")).isEmpty()
