"""Tokenization with a ``tokenizers`` vocabulary file and a per-process word cache.

Subword tokenizers never merge across words, and most words repeat. Each batch is therefore split
into words, and only cache misses are sent to the tokenizer. The token ids match those from encoding
each full text, which is the fallback if a probe text shows that splitting changes the output.
"""

import os
import string
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from shoptrail.llm.words import hash_spans, mix64, translate

# Word cache capacity: about 50 MB in total per process.
_MEMORY_SLOTS = 1 << 21
_MEMORY_IDS = 10_000_000

_TEXTS_PER_CALL = 256

# Split before a space or newline that is not followed by whitespace, and between a letter and
# punctuation. These are the UTF-8 lead bytes of non-ASCII characters that may be whitespace.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_IS_BREAK = bytes(byte in b" \n" for byte in range(256))
_IS_VISIBLE = bytes(
    byte > 0x20 and byte not in _WIDE_SPACE_LEADS for byte in range(256)
)
_IS_LETTER = bytes(byte in string.ascii_letters.encode() for byte in range(256))
_IS_MARK = bytes(byte in b'!"#$%&()*,.:;?' for byte in range(256))

_PROBE = (
    'It\'s one, two.\nOf the  (3) "U.S." words:\n\n \tin 1 000   cafés!! A\nb '.encode()
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _WordCache:
    """Direct-mapped cache from word hash to token ids. Slot collisions evict the older entry."""

    def __init__(self, id_bytes: int) -> None:
        self._slots = np.zeros(
            _MEMORY_SLOTS, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._used = 0
        self.ids = np.empty(_MEMORY_IDS, f"u{id_bytes}")

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a cache-hit mask, plus offsets into ``ids`` and token counts, valid for hits."""
        if self._used >= _MEMORY_IDS:
            self._slots[:], self._used = 0, 0
        slots = self._slots.take(self._slot_of(hashes))
        return slots["hash"] == hashes, slots["start"], slots["count"]

    def add(self, hashes: np.ndarray, ids: Ragged) -> np.ndarray:
        """Cache each word's token ids and return their start offsets."""
        base_offset, self._used = self._used, self._used + len(ids.values)
        if self._used > len(self.ids):
            self.ids.resize(self._used, refcheck=False)
        self.ids[base_offset : self._used] = ids.values
        starts = base_offset + ids.offsets[:-1]
        self._slots[self._slot_of(hashes)] = np.rec.fromarrays(
            [hashes, starts, ids.lengths]
        )
        return starts

    @staticmethod
    def _slot_of(hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (_MEMORY_SLOTS - 1)


@dataclass
class Encoder:
    """Encodes texts as token ids. Special-token strings in the input are treated as plain text."""

    definition: str
    end_id: int

    @classmethod
    def broadcast(
        cls, spark: SparkSession, path: str, end_id: int
    ) -> "Broadcast[Encoder]":
        """Broadcast an encoder for a vocabulary file. Each process keeps its own word cache."""
        return spark.sparkContext.broadcast(cls(Path(path).read_text("utf-8"), end_id))

    @cached_property
    def id_bytes(self) -> int:
        """Number of bytes needed to store any token id: 2 or 4."""
        return (
            2
            if max(self.end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else 4
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as uint32 token ids and append ``end_id``."""
        ids = (
            self._encode_by_words(texts) if self._can_cut else self._encode_whole(texts)
        )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id).astype(
            "<u4", copy=False
        )
        return Ragged(terminated_ids, ids.offsets + np.arange(len(ids.offsets)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self.id_bytes)

    @cached_property
    def _can_cut(self) -> bool:
        probe = Ragged.from_bytes([_PROBE])
        return np.array_equal(
            self._encode_by_words(probe).values, self._encode_whole(probe).values
        )

    def _encode_whole(self, texts: Ragged) -> Ragged:
        content = texts.values.tobytes()
        bounds = pairwise(texts.offsets.tolist())
        strings = [content[start:end].decode(errors="replace") for start, end in bounds]
        ids, offsets = array("I"), [0]
        for batch_start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[batch_start : batch_start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return Ragged(np.frombuffer(ids, np.uint32), np.array(offsets))

    def _encode_by_words(self, texts: Ragged) -> Ragged:
        boundaries = _find_word_boundaries(texts)
        hashes = mix64(hash_spans(texts.values, boundaries[:-1], boundaries[1:]))
        is_cached, starts, counts = self._memory.find(hashes)

        misses = np.flatnonzero(~is_cached)
        new_hashes, first_indices, inverse = np.unique(hashes[misses], True, True)
        new_ids = self._encode_whole(
            Ragged(texts.values, boundaries).take(misses[first_indices])
        )
        starts[misses] = self._memory.add(new_hashes, new_ids)[inverse]
        counts[misses] = new_ids.lengths[inverse]

        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)]
        return Ragged(self._memory.ids[concat_ranges(starts, counts)], offsets)


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    def byte_mask(table: bytes) -> np.ndarray:
        return translate(texts, table).values.view(bool)

    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[:-2] = byte_mask(_IS_BREAK)[:-1] & byte_mask(_IS_VISIBLE)[1:]
    is_boundary[1:-1] |= byte_mask(_IS_LETTER)[:-1] & byte_mask(_IS_MARK)[1:]
    # Don't split before a text's last byte, where the lookahead reads into the next text.
    is_boundary[texts.offsets - 1] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
