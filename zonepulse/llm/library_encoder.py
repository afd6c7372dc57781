"""Encode batches of texts on the executors with the ``tokenizers`` library."""

import re
import string
from array import array
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_MAX_CACHED_WORDS = 600_000
# Matches a word and its leading whitespace. Unlike Python, Unicode does not treat U+001C to U+001F as whitespace.
_SPACED_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class LibraryEncoder:
    """Encoder that ships the tokenizer definition to the executors, so they need no access to its file."""

    def __init__(self, tokenizer_file: str | Path, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end = array("I", [end_id]).tobytes()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's untruncated token ids followed by the end id, packed as unsigned 32-bit integers.

        Invalid UTF-8 bytes are decoded as the replacement character.
        """
        decoded = (text.decode(errors="replace") for text in texts)
        if self._word_ids is None:
            return [
                _encode_packed_ids(self._tokenizer, text) + self._end
                for text in decoded
            ]
        return [
            b"".join(map(self._word_ids.__getitem__, _SPACED_WORD.findall(text)))
            + self._end
            for text in decoded
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_ids(self) -> "_WordIds | None":
        """The per-word token id cache, or None if encoding word by word could change the result."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        can_encode_per_word = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or re.search(r"\s", token.content)
                for token in added_tokens
            )
        )
        return _WordIds(self._tokenizer) if can_encode_per_word else None


class _WordIds(dict[str, bytes]):
    """Lazily populated cache of packed token ids by word, for a byte-level tokenizer.

    Most words are letters with optional trailing punctuation. The letters form a single pre-token, which is
    passed directly to the tokenizer's model at a third of the cost of the full pipeline.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        added_patterns = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_token = re.compile("|".join(added_patterns) or "(?!)")
        # The byte-level alphabet maps unprintable bytes to code points starting at U+0100.
        unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
        self._spelling = [
            256 + unprintable.index(byte) if byte in unprintable else byte
            for byte in range(256)
        ]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if not letters.removeprefix(" ").isalpha() or self._added_token.search(word):
            ids = _encode_packed_ids(self._tokenizer, word)
        elif letters != word:
            ids = self[letters] + self[word[len(letters) :]]
        else:
            tokens = self._model.tokenize(
                word.encode().decode("latin-1").translate(self._spelling)
            )
            ids = array("I", [token.id for token in tokens]).tobytes()
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _encode_packed_ids(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
