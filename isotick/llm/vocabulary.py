"""Batch tokenization that produces the same token ids as the ``tokenizers`` library.

Ids are packed into binary values as little-endian uint32, matching the training shard format.
"""

import os
import string
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_BYTES = 48
WORDS_PER_CALL = 256

# Words with no digits or trailing whitespace are encoded in batches, using a digit as separator.
_PLAIN_WORD = r"^\PN*[\pL\pP\pS]$"
_SEPARATOR = "0"
_PROBE_TEXT = "It's 2024,  isn't\n it? Naïve words: tokenization (x1)."


def _byte_flags(*groups: str) -> np.ndarray:
    """Build a per-byte bitmask table with one bit for each group of ASCII characters."""
    masks = (np.isin(np.arange(256), list(group.encode())) for group in groups)
    return sum(mask << bit for bit, mask in enumerate(masks)).astype(np.uint8)


# A word starts at a space or line feed after a visible character, or at punctuation after a letter.
_ENDS_WORD = _byte_flags(string.printable.strip(), string.ascii_letters)
_STARTS_WORD = _byte_flags(" \n", '!"#$%&()*,.:;?')
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_IS_VISIBLE_LEAD_BYTE = np.isin(np.arange(256), range(0xC3, 0xE0)).astype(np.uint8)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` or ``$TOKENIZER_DIR``.

    The file must exist at this path on every executor.
    """
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A BPE tokenizer wrapper with a per-worker word cache.

    Texts are split into words, and only cache misses are tokenized. The tokenizer must encode
    words, punctuation and numbers independently, as most do.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        if (
            self.encode_batch(pa.array([_PROBE_TEXT]))[0].as_py()
            != self.encode(_PROBE_TEXT).tobytes()
        ):
            raise ValueError(
                f"the tokenizer {path} does not encode words independently"
            )

    def encode(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        text_offsets, data = _to_buffers(texts.cast(pa.binary()))
        starts_word = np.zeros(len(data) + 1, bool)
        ends_word = _ENDS_WORD[data[:-1]]
        ends_word[1:] |= _IS_VISIBLE_LEAD_BYTE[data[:-2]]
        starts_word[1:-1] = ends_word & _STARTS_WORD[data[1:]]
        starts_word[text_offsets] = True
        word_offsets = np.flatnonzero(starts_word)
        id_offsets, ids = _to_buffers(
            self._look_up(_from_buffers(pa.string(), word_offsets, data))
        )
        return _from_buffers(
            pa.binary(), id_offsets[np.searchsorted(word_offsets, text_offsets)], ids
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, tokenizing only cache misses.

        Cached words are dictionary-encoded first, so the remaining entries are the misses.
        """
        n_cached = len(self._known_words)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._known_words, words])
        )
        distinct = dict_encoded.dictionary
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(distinct[n_cached:])]
        )
        if n_cached < MAX_CACHED_WORDS:
            is_short = pc.less_equal(pc.binary_length(distinct), MAX_CACHED_WORD_BYTES)
            self._known_words = distinct.filter(is_short)[:MAX_CACHED_WORDS]
            self._known_ids = ids.filter(is_short)[:MAX_CACHED_WORDS]
        return ids.take(dict_encoded.indices[n_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain = words.filter(is_plain).to_numpy(zero_copy_only=False).tolist()
        batches = (
            plain[i : i + WORDS_PER_CALL] for i in range(0, len(plain), WORDS_PER_CALL)
        )
        other_ids = self._encode_each(words.filter(~is_plain).to_pylist())
        indices = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([*map(self._encode_joined, batches), other_ids]).take(
            indices
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        ids = self.encode(_SEPARATOR.join([*words, ""]))
        is_separator = ids == ids[-1]
        if is_separator.sum() != len(words):
            return self._encode_each(words)
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return _from_buffers(
            pa.binary(), ID_TYPE.itemsize * offsets, ids[~is_separator]
        )

    def _encode_each(self, words: list[str]) -> pa.Array:
        return pa.array([self.encode(word).tobytes() for word in words], pa.binary())

    def decode_batch(self, encoded: pa.Array) -> pa.Array:
        """Decode packed token ids, keeping special tokens. ``encoded`` must not contain nulls."""
        offsets, data = _to_buffers(encoded.cast(pa.binary()))
        offsets, ids = offsets // ID_TYPE.itemsize, data.view(ID_TYPE)
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), " "
            )
        sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
        texts = [
            self._tokenizer.decode(seq, skip_special_tokens=False) for seq in sequences
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        )


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a tokenizer file, caching it across tasks on the same worker."""
    return Vocabulary(path)


def _to_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's zero-based offsets, including the end offset, and its data bytes."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(
    data_type: pa.DataType, offsets: np.ndarray, data: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
