import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hourlake.llm.words import Words, iter_slices
from tests.llm.corpus import tokenize

TEXTS = st.lists(
    st.none() | st.text("abÉß漢1 \n\t.,«—\0", max_size=40), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_folded_words_match_regex_tokenizer(texts):
    words = Words.folded(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in tokenize(text)]
    indices = np.arange(len(expected))
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert words.spelled(indices).cast(pa.string()).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )
    spans = zip(words.text_of(indices), *words.spans(indices, indices))
    assert [
        texts[text_index][start:end].lower() for text_index, start, end in spans
    ] == expected


@given(TEXTS)
@settings(deadline=None)
def test_ngrams_do_not_cross_text_boundaries(texts):
    tokenized = [(text or "").split() for text in texts]
    expected = [
        ngram for words in tokenized for ngram in zip(words, words[1:], words[2:])
    ]
    _, hashes = Words.verbatim(pa.array(texts, pa.string())).ngrams(3)
    assert len(hashes) == len(expected)
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(TEXTS)
@settings(deadline=None)
def test_trimmed_words_strip_only_surrounding_punctuation(texts):
    words = Words.trimmed(pa.array(texts, pa.string()))
    tokens = [word for text in texts for word in (text or "").lower().split()]
    actual = words.spelled(np.arange(len(words.hashes))).cast(pa.string()).to_pylist()
    assert actual == [word.strip(".,«—\0") or word for word in tokens]


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 50, None, "", "y" * 5, "z" * 500, "w"])
    batches = [texts[batch_slice].to_pylist() for batch_slice in iter_slices(texts, 40)]
    assert len(batches) == 3 and sum(batches, []) == texts.to_pylist()
