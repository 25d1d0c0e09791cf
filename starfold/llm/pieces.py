"""SentencePiece encoding and decoding for BPE vocabularies.

Each word is first split into characters. Adjacent pairs that form a piece go into a priority queue,
highest score first with ties broken left to right; each merge enqueues up to two new pairs.

No merge can span two characters that are never adjacent in any piece, so texts are split into
"words" at all such boundaries without changing the result. Each distinct word is encoded once per
task, and Arrow reassembles the texts. No shuffle is required.
"""

from __future__ import annotations

import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from starfold.llm.batches import (
    split_texts,
    build_list_array,
    map_slices,
    lengths_to_offsets,
)
from starfold.llm.columns import sanitize_text
from starfold.llm.keys import with_struct_fields
from starfold.llm.piece_model import SPACE_MARK, NO_DUMMY_PREFIX_PROTO, PieceModel

# A task clears its word cache once the cached words exceed this many characters in total.
REMEMBERED_CHARACTERS = 6_000_000

_CONTINUATION_BYTES = slice(0x80, 0xC0)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    verify: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Add ``token_ids``: the encoding of each full text, without BOS/EOS tokens or sampling.

    ``with_decoded`` also adds ``decoded``, the text that those ids decode to. With ``verify``,
    each batch's uncached words and first text are checked against the sentencepiece library, and
    any mismatch fails the job.

    A null or empty text has no ids. Rows are encoded independently, so duplicates are preserved.
    Encoding a word of n characters takes O(n log n) time, even for very long words.
    """
    codec = _Codec(model, verify)

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"token_ids": codec.encode(texts)}
        if with_decoded:
            fields["decoded"] = codec.decode(fields["token_ids"])
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    output_schema = "token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(
        docs, map_slices(encode, sanitize_text(text_col), output_schema)
    )


def decode_ids(
    rows: DataFrame, model: PieceModel, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the text decoded from each list of token ids.

    Null lists, null ids and control ids produce no text, and each invalid UTF-8 byte becomes
    U+FFFD. An out-of-vocabulary id fails the job.
    """
    ids = coalesce(array_compact(col(ids_col).cast("array<int>")), F.array())
    return rows.withColumn("decoded", map_slices(_Codec(model).decode, ids, "string"))


def apply_bpe_merges(word: str, costs: dict[str, float]) -> list[str]:
    """Merge adjacent symbols until no pair forms a piece, and return the remaining symbols."""
    # Each symbol is stored at the index of its first character; its other indices hold "".
    symbols, length = list(word), len(word)
    previous = list(range(-1, length))
    heap = [
        (costs[pair], left, left + 1, left + 2)
        for left, pair in enumerate(map(add, word, word[1:]))
        if pair in costs
    ]
    heapify(heap)
    while heap:
        _, left, right, end = heappop(heap)
        if not symbols[left] or right + len(symbols[right]) != end:
            continue
        symbols[left], symbols[right], previous[end] = word[left:end], "", left
        if left and (pair := word[previous[left] : end]) in costs:
            heappush(heap, (costs[pair], previous[left], left, end))
        if end < length and (pair := symbols[left] + symbols[end]) in costs:
            heappush(heap, (costs[pair], left, end, left + len(pair)))
    return list(filter(None, symbols))


class _Codec:
    """Encodes and decodes Arrow arrays. Each task uses its own copy."""

    def __init__(self, model: PieceModel, verify: bool = False) -> None:
        self._model = model
        self._library = _ReferenceCodec(model) if verify else None
        self._separates = np.ones((256, 256), bool)
        self._separates[:, _CONTINUATION_BYTES] = False
        for pair in {pair for piece in model.ids for pair in pairwise(piece.encode())}:
            self._separates[pair] = False
        self._known: dict[str, bytes] = {}
        self._known_characters = 0
        # The second half of the table holds each piece's start-of-text form (no dummy prefix).
        start_surfaces = list(model.surfaces)
        for piece_id in model.ids.values():
            start_surfaces[piece_id] = start_surfaces[piece_id].removeprefix(b" ")
        self._surfaces = pa.array(model.surfaces + start_surfaces, pa.binary())
        self._is_visible = pa.array(map(bool, model.surfaces))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        normalized = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.utf8_replace_slice(normalized, 0, 0, " "),
        )
        words, word_offsets = split_texts(
            normalized, lambda a, b: self._separates[a, b]
        )
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = self._encode_words(distinct_words).take(dict_encoded.indices)
        encoded = build_list_array(
            ids_by_word.offsets.to_numpy()[word_offsets], ids_by_word.values
        )
        if self._library and len(texts):
            round_trip = (texts, encoded, self.decode(encoded[:1]))
            self._library.check_text(*(values[0].as_py() for values in round_trip))
        return encoded

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        visible_mask = self._is_visible.take(ids).to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(visible_mask)[
            lengths_to_offsets(id_lists.value_lengths())
        ]
        ids = ids.to_numpy()[visible_mask]
        ids[offsets[:-1][np.diff(offsets) > 0]] += len(self._is_visible)
        joined = pc.binary_join(
            build_list_array(offsets, self._surfaces.take(ids)), b""
        )
        return pa.array(map(_decode_utf8, joined.to_pylist()), pa.string())

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        if self._known_characters > REMEMBERED_CHARACTERS:
            self._known, self._known_characters = {}, 0
        uncached_words = [word for word in words if word not in self._known]
        id_lists = list(map(self._encode_word, uncached_words))
        if self._library and uncached_words:
            self._library.check_words(uncached_words, id_lists)
        self._known.update(
            zip(uncached_words, (array("i", ids).tobytes() for ids in id_lists))
        )
        self._known_characters += sum(map(len, uncached_words))
        packed = [self._known[word] for word in words]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return build_list_array(
            lengths_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )

    def _encode_word(self, word: str) -> list[int]:
        model, ids = self._model, []
        for symbol in apply_bpe_merges(word, model.costs):
            if symbol in model.ids:
                ids.append(model.ids[symbol])
            else:
                ids.extend(model.byte_ids[byte] for byte in symbol.encode())
        return ids


class _ReferenceCodec:
    """Verifies results against the sentencepiece library as the reference implementation."""

    def __init__(self, model: PieceModel) -> None:
        self._texts = SentencePieceProcessor(model_proto=model.serialized)
        self._words = SentencePieceProcessor(
            model_proto=model.serialized + NO_DUMMY_PREFIX_PROTO
        )

    def check_words(self, words: list[str], ids: list[list[int]]) -> None:
        _require_reference_match(ids, self._words.encode(words, num_threads=1))

    def check_text(self, text: str, ids: list[int], decoded: str) -> None:
        _require_reference_match(
            (ids, decoded), (self._texts.encode(text), self._texts.decode(ids))
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _require_reference_match(actual: object, expected: object) -> None:
    if actual != expected:
        raise RuntimeError(
            "a batch differs from the result of the sentencepiece library"
        )
