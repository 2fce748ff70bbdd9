"""The encoder that remembers words gives the tokenizer's own ids."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlens.llm import tokens
from churnlens.llm.tokens import TokenEncoder, encoder

NAMES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PIECES = st.sampled_from(["a", "Bé", " ", "  ", "\n", "\t", ".", ",", "'s", "1", "²", "_", "́", "İ", "Σ", "中",
                          "<|endoftext|>", "<|startoftext|>", "\x1c", "\xa0", "don't", "\r\n", "ß", "œ", "ª", "×", "42", "#%", "’"])


def plain_ids(name: str, texts: list[str]) -> list[list[int]]:
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [plain.encode(t, add_special_tokens=False).ids for t in texts]


def own_ids(own: TokenEncoder, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(x, own.dtype).tolist() for x in own.encode(texts)]


@pytest.mark.parametrize("name", NAMES)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=5))
def test_same_ids(name, texts):
    own = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    plain = own._tokenizer.encode_batch(texts, add_special_tokens=False)
    assert own_ids(own, texts) == [e.ids for e in plain]


@pytest.mark.parametrize("name", NAMES)
def test_special_strings_and_many_new_words(name, monkeypatch):
    """A forgetful memory changes nothing either."""
    monkeypatch.setattr(tokens, "MEMO_CHUNKS", 600)
    own = TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    words = [f"{a}{b}{c}" for a in ("über", "Wort", "ñandú", "x") for b in ("ing", "é", "zz", "tion") for c in
             ("", ".", ",\nNext", "7", "-up", "'s", "!?", "ßA", "\n\nB")]
    texts = ["see <|endoftext|> here", "a<|startoftext|>b", *(" ".join(words[i::7]) for i in range(7))]
    for _ in range(3):
        assert own_ids(own, texts) == plain_ids(name, texts)
        texts = [t.replace("Wort", "Worte") + " end" for t in texts]


@pytest.mark.parametrize("name", NAMES)
def test_known_words_are_not_encoded_again(name):
    own = TokenEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    own.encode(["See one, two.\nThree  four (1)"])
    texts = ["See two, one.", "See one\nThree, two  four", "See four, two. (1)", ""]
    want = plain_ids(name, texts)
    own._tokenizer = None
    assert own_ids(own, texts) == want


@pytest.mark.parametrize("name", NAMES)
def test_white_space_and_marks_of_other_scripts(name):
    texts = ["a \xa0b\xa0 c 　 d　", "\n \na\n\n\nb \n", "≠ é. ́", "2×3÷4 ¼ x² º", "привет, мир   Σας.",
             "a\x85 \x1c b\t c", "", " ", "可以 。 가"]
    assert own_ids(encoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), texts) == plain_ids(name, texts)
