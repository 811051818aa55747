"""Tests that BPE encoding matches tiktoken and decoding restores the original text."""

from collections import Counter
from hashlib import sha256
from itertools import batched, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import merges, queries
from gustline.llm.bpe import Tokenizer
from gustline.llm.merges import WIDTHS
from gustline.llm.splitting import SPLIT_PATTERN, RegexSplitter, StandardSplitter
from tests.llm.corpus import collect_row_counts, documents, make_clean_text, table

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "a",
        "it's  I'LL\r\n\r\n\tend  ",
        "<|endoftext|>",
        "\x00\x1c\x85\xa0\u2028 x",
    ],
    "😀👩‍👩‍👧 ٣٤ 漢字かな e\u0301",
    *(char * size for char in "a ." for width in WIDTHS for size in (width, width + 1)),
    *[
        "漢字" * 5000,
        "ab" * 60_000,
        make_clean_text(1, 30_000).replace(" ", ""),
        make_clean_text(2, 500_000),
    ],
]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, tokenizer, encoding):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (2, "a")]
    encoded_df = documents(spark, rows).select(
        "text", tokenizer.encode("text").alias("ids")
    )
    actual = encoded_df.select(
        "*", tokenizer.decode("ids").alias("bytes"), tokenizer.count("text").alias("n")
    ).toArrow()
    assert len(actual) == len(rows)
    for row in actual.to_pylist():
        text = row["text"] or ""
        assert row["ids"] == encoding.encode_ordinary(text)
        assert (row["bytes"], row["n"]) == (text.encode(), len(row["ids"]))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab 's1\n."), min_size=1))
def test_arbitrary_texts_match_tiktoken(tokenizer, encoding, texts):
    ids = tokenizer.encode_batch(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("alphabet", [" \n\u3000\x1c'sé1.", "'stmdrvel"])
def test_standard_splitter_matches_regex_on_all_short_texts(alphabet):
    texts = pa.array(
        [
            "".join(chars).encode()
            for size in range(6)
            for chars in product(alphabet, repeat=size)
        ]
    )
    pieces, starts = StandardSplitter()(texts)
    expected_pieces, expected_starts = RegexSplitter(SPLIT_PATTERN)(texts)
    assert pieces.equals(expected_pieces) and np.array_equal(starts, expected_starts)


def test_encodes_bucket_split_across_multiple_matrices(
    tokenizer, encoding, monkeypatch
):
    monkeypatch.setattr(merges, "MAX_CELLS", WIDTHS[-1])
    text = make_clean_text(3, 5000)
    assert tokenizer.encode_batch(pa.array([text.encode()])).to_pylist() == [
        encoding.encode_ordinary(text)
    ]


def test_custom_pattern_allows_merges_across_words():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"a ": 256, b"a b": 257}
    ids = Tokenizer(ranks, pattern=r"[^,]+|,").encode_batch(pa.array([b"a b,a c"]))
    assert ids.to_pylist() == [[257, ord(","), 256, ord("c")]]


def test_character_classes_match_tiktoken(tokenizer, encoding):
    # A trailing 's stays one piece after a letter or number; any other character absorbs the apostrophe.
    probes = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["".join(batch) for batch in batched(probes, 1000)]
    ids = tokenizer.encode_batch(
        pa.array([text.encode() for text in texts])
    ).to_pylist()
    assert [
        text[0]
        for text, actual in zip(texts, ids)
        if actual != encoding.encode_ordinary(text)
    ] == []


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", min_size=1),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, word):
    all_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(all_tokens)}
    reference = tiktoken.Encoding(
        "tiny", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [word, word * 5, word * 600, *tokens]
    ids = Tokenizer(ranks).encode_batch(pa.array([text.encode() for text in texts]))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]


def test_unknown_ids_decode_to_null(spark, tokenizer, encoding):
    id_lists = [[], None, [64, None], [-1], [50_256], [64, 65]]
    decoded_df = table(spark, "ids array<int>", [(ids,) for ids in id_lists]).select(
        tokenizer.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"",
        None,
        None,
        None,
        None,
        encoding.decode_bytes([64, 65]),
    ]


def test_round_trip_report_digests_match_tiktoken(spark, small_dir, encoding):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = (
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    assert collect_row_counts(queries.token_round_trip(spark, small_dir)) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        documents(spark, []).select(tokenizer.encode_and_decode("text")).collect() == []
    )
