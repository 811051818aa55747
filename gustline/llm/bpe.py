"""Byte-level BPE encoding and decoding as column functions. No shuffle is required."""

import base64
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gustline.functions.columns import ColumnOrName
from gustline.llm.batches import (
    to_list_array,
    flatten_lists,
    get_lengths,
    map_chunks,
    map_texts,
    lengths_to_offsets,
)
from gustline.llm.merges import BpeMerger
from gustline.llm.splitting import SPLIT_PATTERN, get_splitter

# The public multilingual rank file.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(
    filename: str = MULTILINGUAL_RANKS, directory: str | None = None
) -> dict[bytes, int]:
    """Read a file with a base64 token and its rank on each line. `directory` defaults to `TOKENIZER_DIR`."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class Tokenizer:
    """A tiktoken-compatible tokenizer that encodes each match of `pattern` independently, without special tokens.

    Null and empty texts have no tokens. Long texts and words are never truncated. Rows are processed independently,
    so duplicate rows, other columns and their names have no effect, and empty input produces empty output.
    The vocabulary is serialized with the tasks, so executors do not need the rank file.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._merger = BpeMerger(ranks)
        self._split = get_splitter(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text as token ids."""
        return map_texts(self.encode_batch, text, "array<int>")

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens in a text without building its list of ids."""
        return map_texts(self._count_batch, text, "bigint")

    def decode(self, token_ids: ColumnOrName) -> Column:
        """Decode token ids to bytes. Returns null if the list is null or contains a null or unknown id."""
        return map_chunks(self.decode_batch, token_ids, "binary")

    def encode_and_decode(self, text: ColumnOrName) -> Column:
        """Return a struct of a text's `token_ids` and their `decoded` bytes, using a single Python UDF."""

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["token_ids", "decoded"]
            )

        return map_texts(
            round_trip, text, "struct<token_ids: array<int>, decoded: binary>"
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 byte string as a list of token ids."""
        piece_ids, piece_indices, text_offsets = self._encode_pieces(texts)
        ids, piece_offsets = flatten_lists(piece_ids.take(piece_indices))
        return to_list_array(ids, piece_offsets[text_offsets])

    def decode_batch(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        joined = pc.binary_join(
            to_list_array(tokens, lengths_to_offsets(get_lengths(token_ids))), b""
        )
        return pc.if_else(token_ids.is_valid(), joined, None)

    def _count_batch(self, texts: pa.Array) -> pa.Array:
        piece_ids, piece_indices, text_offsets = self._encode_pieces(texts)
        return pa.array(
            np.diff(
                lengths_to_offsets(get_lengths(piece_ids)[piece_indices])[text_offsets]
            )
        )

    def _encode_pieces(
        self, texts: pa.Array
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the token ids per distinct piece, each occurrence's index into them, and each text's piece offset."""
        pieces, text_offsets = self._split(texts)
        distinct = pieces.dictionary_encode()
        # A piece in the vocabulary is encoded as one token, even if no sequence of merges would produce it.
        ids = pc.index_in(distinct.dictionary, self._tokens).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(ids >= 0)
        oov = np.flatnonzero(ids < 0)
        piece_ids = pa.concat_arrays(
            [
                to_list_array(ids[in_vocab], np.arange(len(in_vocab) + 1)),
                self._merger.merge(distinct.dictionary.take(oov)),
            ]
        )
        inverse_permutation = np.argsort(np.concatenate([in_vocab, oov]), kind="stable")
        return piece_ids, inverse_permutation[distinct.indices.to_numpy()], text_offsets
