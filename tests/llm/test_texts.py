import tracemalloc

import pyarrow as pa

from tests.llm.corpus import generate_text
from tradeloom.llm.texts import TokenizedTexts


def test_word_hashes_are_position_independent():
    texts = [generate_text(1, 30_000), "", generate_text(2, 9_000, "cc")]
    words = " ".join(texts).split()
    hashes = TokenizedTexts(pa.array(texts)).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_texts_without_words_have_no_hashes():
    assert TokenizedTexts(pa.array(["", " ?"])).hashes().tolist() == []


def test_hashing_long_text_has_bounded_peak_memory():
    text = generate_text(3, 1000) * 600
    tracemalloc.start()
    try:
        TokenizedTexts(pa.array([text])).hashes()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 * len(text)
