"""Fast tokenization of full texts that exactly matches the output of a ``tokenizers`` file.

Byte-level BPE never merges across word boundaries. Each task therefore splits its texts into words,
tokenizes only those missing from its cache, and reassembles the token ids in Arrow.
"""

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from orderlake.llm.batches import (
    TextWorker,
    to_list_array,
    byte_view,
    split_by_size,
    lengths_to_offsets,
)

# Size limit of each task's word cache. Lookups use about five times as much memory.
_MEMORY_BYTES = 8 << 20
# Batch size for a single tokenizer call.
_ENCODE_BATCH_BYTES = 1 << 18
# Arrow offset overhead per cached word, in addition to its text and token ids.
_OFFSET_BYTES = 12


def _byte_alphabet() -> dict[int, int]:
    """Map each byte to the code point that represents it in byte-level vocabularies."""
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | {
        byte: 256 + i for i, byte in enumerate(remapped)
    }


def _encode(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    """Encode each text to token ids by calling the tokenizer directly."""
    ids, counts = [np.zeros(0, np.uint32)], []
    for chunk in split_by_size(
        np.fromiter(map(len, texts), np.int64) + 16, _ENCODE_BATCH_BYTES
    ):
        encodings = tokenizer.encode_batch_fast(texts[chunk], add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        counts += map(len, id_lists)
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
    return to_list_array(
        np.concatenate(ids), lengths_to_offsets(np.array(counts, np.int64))
    )


class _WordwiseEncoder:
    """A byte-level BPE encoder that tokenizes word by word and caches each word's token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.merger = Tokenizer(tokenizer.model)
        self.alphabet = _byte_alphabet()
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        byte_decoder = {code_point: byte for byte, code_point in self.alphabet.items()}
        inner_space_tokens = [
            token for token in vocabulary if chr(self.alphabet[32]) in token[1:]
        ]
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self.is_exact = (
            all(chr(code_point) in vocabulary for code_point in byte_decoder)
            and all(
                _is_whitespace(token.translate(byte_decoder).encode("latin-1"))
                for token in inner_space_tokens
            )
            and not any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
            and not any(" " in t.content or t.content.isalpha() for t in added_tokens)
        )
        reserved = "".join(token.content for token in added_tokens)
        self.may_begin = np.array(
            [
                c.isascii() and not c.isalpha() and c not in reserved
                for c in map(chr, range(256))
            ]
        )
        self.ends_letter = np.zeros((256, 256), bool)
        for letter in filter(str.isalpha, map(chr, range(0x800))):
            *lead_bytes, last_byte = letter.encode()
            self.ends_letter[lead_bytes or slice(None), last_byte] = True
        self.words = pa.array([], pa.large_string())
        self.ids = _encode(tokenizer, [])
        self.uses = np.zeros(0, np.int64)

    def _forget_rare_words(self) -> None:
        """Evict the least used words until the cache fits half its limit, and decay use counts."""
        sizes = (
            pc.binary_length(self.words).to_numpy()
            + 4 * self.ids.value_lengths().to_numpy()
        )
        order = np.argsort(-self.uses, kind="stable")
        keep_indices = order[
            np.cumsum(sizes[order] + _OFFSET_BYTES) <= _MEMORY_BYTES // 2
        ]
        self.words, self.ids = self.words.take(keep_indices), self.ids.take(
            keep_indices
        )
        self.uses = self.uses[keep_indices] - self.uses[keep_indices] // 8

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find boundaries no token spans: after letter runs, and at spaces after visible ASCII."""
        candidates = np.flatnonzero(self.may_begin[data])
        prev1, prev2 = (data.take(candidates - lag, mode="clip") for lag in (1, 2))
        is_space_boundary = (data[candidates] == 32) & (prev1 > 32) & (prev1 < 127)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[self.ends_letter[prev2, prev1] | is_space_boundary]] = (
            True
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode words made of a leading space and letters, which need no pre-tokenization."""
        data, offsets = byte_view(words)
        mapped_text = data.tobytes().decode("latin-1").translate(self.alphabet)
        splits = [*offsets[:-1:32].tolist(), len(data)]
        ids = _encode(
            self.merger, [mapped_text[a:b] for a, b in zip(splits, splits[1:])]
        ).values
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.token_bytes[ids.to_numpy()]), offsets
            ),
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, r"^ \pL+$")
        other_words = words.filter(pc.invert(is_plain)).to_pylist()
        ids = pa.concat_arrays(
            [_encode(self.tokenizer, other_words), self._merge(words.filter(is_plain))]
        )
        return ids.take(np.argsort(np.argsort(is_plain.to_numpy(False), kind="stable")))

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self.words.nbytes + self.ids.nbytes > _MEMORY_BYTES:
            self._forget_rare_words()
        data, text_offsets = byte_view(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        num_cached = len(self.words)
        dict_encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = dict_encoded.dictionary
        self.ids = pa.concat_arrays([self.ids, self._learn(self.words[num_cached:])])
        word_indices = dict_encoded.indices[num_cached:]
        prev_uses, self.uses = self.uses, np.bincount(
            word_indices.to_numpy(), minlength=len(self.words)
        )
        self.uses[:num_cached] += prev_uses
        ids = self.ids.take(word_indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )


def _is_whitespace(token_bytes: bytes) -> bool:
    return token_bytes.decode(errors="replace").isspace()


class TokenizerFile:
    """A ``tokenizers`` JSON file that is read on the driver and serialized with each task."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        self.is_byte_level = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and model.get("type") == "BPE"
            and not any(model.get(option) for option in unsupported)
            and not config.get("normalizer")
        )

    def encoder(self) -> TextWorker:
        """Return a function that encodes texts to ids without truncating or adding special tokens.

        Sets $TOKENIZERS_PARALLELISM to false for the process unless it is already set, because a
        task has only one core and each extra thread would allocate its own heap.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        if isinstance(tokenizer.model, BPE):
            # Disable the model's word cache: it outlives the model, so every task would leak one.
            tokenizer.model._resize_cache(0)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if (
            self.is_byte_level
            and (word_encoder := _WordwiseEncoder(tokenizer)).is_exact
        ):
            return word_encoder
        return lambda texts: _encode(tokenizer, texts.to_pylist())
