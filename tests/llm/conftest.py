import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Texts made up to be awkward: null, empty, white space, controls, several scripts, very long words."""
    return [
        None, "", " ", "\n\t ", "a", "One two.", "one TWO.", "x  y   z \n\n w ", "漢字 かな Größe ﬁ É é", "a b \x1c c\x00d",
        "'s don't I'LL it's", "w" * 3000, "Fine words, repeated. " * 700, "👩‍👩‍👧 ok ✅", "<|endoftext|> </w> ###",
    ]
