"""Arrays and encoders behind the corpus operators, against plain Python and the tokenizer libraries."""

import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from brasa.llm.byte_bpe import TreeEncoder
from brasa.llm.repetition import measure, shared_prefixes
from brasa.llm.tokens import Encoder, Vocabulary, shared_encoder

ODD_LETTERS = "ab'srelvt  \n\t\r1²é\xa0\x1c\x85!.世ı́"


def odd_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["", *("".join(rng.choice(ODD_LETTERS) for _ in range(rng.randrange(60))) for _ in range(count))]


def test_shared_prefixes_equal_pairwise_comparison():
    rng = random.Random(1)
    for _ in range(100):
        tokens = [rng.randrange(3) for _ in range(rng.randrange(30))]
        n = len(tokens)
        best = [max((next((k for k in range(n) if max(i, j) + k >= n or tokens[i + k] != tokens[j + k]), n)
                     for j in range(n) if j != i), default=0) for i in range(n)]
        assert shared_prefixes(np.array(tokens, np.uint64)).tolist() == best


def test_repetition_measures_equal_counted_windows():
    texts = [None, "", "one", "a b c d e f g h " * 3, "x y\nx y\n\nx  y", *odd_texts(200)]
    found = zip(*[column.to_pylist() for column in measure(pa.array(texts), 8)[:5]])
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered))


def test_tree_encoding_equals_library_and_round_trips():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = TreeEncoder(file.read(), leaf=3)
    for text in odd_texts(3000):
        ids = encoder.encode(text)
        assert ids == encoder.library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_piecewise_ids_equal_library(name, spaced):
    encoder = Encoder(Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name), spaced, 0), size=50)
    for text in ["<|endoftext|> a", "It'S I'LL 'sword ß µ ÀÉ", *odd_texts(2000)]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == array("I", ids).tobytes()


def test_tasks_of_a_process_share_an_encoder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    first = shared_encoder(Vocabulary.load(path, False, 1))
    first.encode("remembered")
    assert "remembered" in shared_encoder(Vocabulary.load(path, False, 1))
    assert shared_encoder(Vocabulary.load(path, False, 2)).vocabulary.end == 2
