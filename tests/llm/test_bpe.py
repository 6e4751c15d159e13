import random
from itertools import batched

import pytest
import tiktoken
from pyspark.errors import PythonException

from tableaudit.llm.bpe import SPLIT_PATTERN, decode, encode, serialise_model
from tableaudit.llm.queries import read_vocabulary
from tests.helpers import assert_rows, physical_plan
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, preserves_other_columns

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def test_edge_case_texts_match_tiktoken_and_round_trip(documents):
    rng, ranks = random.Random(0), read_vocabulary()
    fragments = [
        *"aae \t\n\r\x00\x1c\x85\u00a0▁\u3000'1٣é日🙂ﬁ!",
        "  ",
        "'ll",
        "<|endoftext|>",
        "<unk>",
        " the",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=doc_id % 40)) for doc_id in range(500)
    }
    texts |= {
        -1: "a" * 5001,
        -2: " " * 300 + "x",
        -3: "\n".join(token.decode(errors="ignore") for token in ranks),
    }
    texts[-4] = f"{LONG_TEXT}{''.join(texts.values())} a\U00011db0b"
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = encode(documents(texts), ranks)
    assert dict(encoded.collect()) == {
        doc_id: reference.encode_ordinary(text) for doc_id, text in texts.items()
    }
    assert dict(decode(encoded, ranks).collect()) == {
        doc_id: text.encode() for doc_id, text in texts.items()
    }
    assert "Exchange" not in physical_plan(encoded)


def test_pretokenization_matches_tiktoken_across_assigned_unicode_planes(documents):
    # The letter, digit and punctuation mark each merge with any following byte,
    # so the token IDs reveal every pre-token boundary.
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = BYTE_VOCAB | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = map(
        chr,
        [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200), 0x10FFFF],
    )
    texts = {
        n: "".join(f"a{c}1{c}!{c}" for c in batch)
        for n, batch in enumerate(batched(characters, 1000))
    }
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = encode(documents(texts), ranks).toArrow().to_pylist()
    assert [
        row["doc_id"]
        for row in encoded
        if row["token_ids"] != reference.encode_ordinary(texts[row["doc_id"]])
    ] == []
    assert len(encoded) == len(texts)


def test_lowest_rank_merges_first_and_exact_vocabulary_match_skips_merging(documents):
    ranks = BYTE_VOCAB | {b"ab": 900, b"bc": 300, b"aa": 400, b"xyz": 500}
    encoded = encode(documents({1: "abc", 2: "aaa", 3: "xyz", 4: "xyzx"}), ranks)
    assert dict(encoded.collect()) == {
        1: [97, 300],
        2: [400, 97],
        3: [500],
        4: list(b"xyzx"),
    }


def test_rejects_incomplete_vocabulary_and_unknown_token_ids(table):
    with pytest.raises(ValueError, match="single bytes"):
        serialise_model({b"a": 0})
    with pytest.raises(PythonException, match="not in the vocabulary"):
        decode(table("token_ids array<int>", ([256],)), BYTE_VOCAB).collect()
    assert_rows(
        decode(table("token_ids array<int>", (None,), ([104],)), BYTE_VOCAB),
        "decoded",
        (b"",),
        (b"h",),
    )


def test_edge_case_rows_round_trip(odd_docs, no_docs):
    ranks = BYTE_VOCAB | {b"ba": 256}
    decoded = decode(encode(odd_docs, ranks), ranks)
    assert_rows(
        decoded,
        "doc_id, decoded",
        *((doc_id, (text or "").encode()) for doc_id, text, *_ in EDGE_CASE_ROWS),
    )
    assert preserves_other_columns(decoded.collect(), "token_ids")
    assert decode(encode(no_docs, ranks), ranks).collect() == []
