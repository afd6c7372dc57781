"""Count greedy longest-match WordPiece tokens in linear time, without materializing them.

Implements the automaton from Song et al., "Fast WordPiece Tokenization" (2021). Each node of the vocabulary trie
stores a failure link, where matching resumes when the next byte has no edge, and the number of pieces emitted by
following that link. No byte is read twice.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from zonepulse.llm.texts import PieceCache, map_texts

COUNTS_TYPE = "struct<n_words: long, n_tokens: long, n_unknown: long>"

# Trie roots for word-initial pieces and continuation pieces.
_BEGINNING, _CONTINUING = 0, 1


class WordPieces:
    """A WordPiece vocabulary of word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[bytes], continuation_pieces: Iterable[bytes]
    ):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_BEGINNING, initial_pieces),
            (_CONTINUING, continuation_pieces),
        ):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure: list[int | None] = [None] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_BEGINNING, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                self._failure[node], self._popped[node] = (
                    (_CONTINUING, 1)
                    if node in terminal_nodes
                    else self._fail_over(parent, byte)
                )

    @classmethod
    def from_tokens(cls, tokens: Iterable[str], marker: str = "##") -> "WordPieces":
        """Build a vocabulary from tokens, where continuation tokens are prefixed with ``marker``."""
        parsed = [
            (token.startswith(marker), token.removeprefix(marker).encode())
            for token in tokens
        ]
        return cls(
            (piece for has_marker, piece in parsed if not has_marker),
            (piece for has_marker, piece in parsed if has_marker),
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "WordPieces":
        """Build a vocabulary from a SentencePiece model. Byte-fallback pieces, if any, match anywhere in a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        initial_pieces, continuation_pieces = [], []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                initial_pieces.append(bytes([int(piece[1:-1], 16)]))
                continuation_pieces.append(initial_pieces[-1])
            elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
                (
                    initial_pieces if piece.startswith("▁") else continuation_pieces
                ).append(piece.removeprefix("▁").encode())
        return cls(initial_pieces, continuation_pieces)

    def count(self, text: Column | str) -> Column:
        """Return a ``COUNTS_TYPE`` struct for the full text, splitting words on ASCII whitespace.

        A word that greedy matching cannot tokenize is unknown and counts as one token. There is no word length
        limit. Null and empty texts return zero counts.
        """
        cache = PieceCache(lambda words: map(self.pieces_in, words))

        def count_block(texts: list[bytes]) -> pa.Array:
            rows = []
            for counts in map(list, cache.look_up([text.split() for text in texts])):
                n_unknown = counts.count(0)
                rows.append(
                    {
                        "n_words": len(counts),
                        "n_tokens": sum(counts) + n_unknown,
                        "n_unknown": n_unknown,
                    }
                )
            return pa.array(
                rows,
                pa.struct(
                    dict.fromkeys(("n_words", "n_tokens", "n_unknown"), pa.int64())
                ),
            )

        return map_texts(text, count_block, COUNTS_TYPE)

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if the word is unknown."""
        get_child = self._edges.get
        node = _BEGINNING
        n_pieces = 0
        for byte in word:
            if (child := get_child(node << 8 | byte)) is None:
                child, n_popped = self._fail_over(node, byte)
                if child is None:
                    return 0
                n_pieces += n_popped
            node = child
        while node != _CONTINUING:
            n_pieces += self._popped[node]
            if (node := self._failure[node]) is None:
                return 0
        return n_pieces

    def _fail_over(self, node: int, byte: int) -> tuple[int | None, int]:
        """Follow failure links until ``byte`` matches an edge. Return the child, if any, and the popped piece count."""
        n_popped = 0
        while (fallback := self._failure[node]) is not None:
            n_popped += self._popped[node]
            if (child := self._edges.get(fallback << 8 | byte)) is not None:
                return child, n_popped
            node = fallback
        return None, 0
