"""Exact SentencePiece BPE encoding with a backtracking algorithm, and the matching decoder.

BPE merges define a text's tokens, but the tokens can be found without running the merges: a token
sequence is the encoding of its text if and only if every adjacent pair is *compatible*, meaning
that re-encoding the pair's characters yields the same two tokens. The encoder therefore takes the
longest matching token that is compatible with the previous one, and backtracks if there is none.
Each prefix has only one such sequence, so failed positions are marked in a bitset and not retried.

Texts are first split into *words* between any two characters that are never adjacent in a piece.
The uncached words from a few megabytes of text are then encoded in one vectorized pass. A very long
word would stall that pass, so it is encoded in chunks, and the region around each incompatible
chunk boundary is re-encoded.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce

from tidewatch.llm.arrays import (
    run_start_mask,
    coverage_mask,
    each_value,
    pack_binary,
    find_true_runs,
    unpack_binary,
)
from tidewatch.llm.columns import utf8_bytes
from tidewatch.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

_BYTES_AT_ONCE = 1 << 20
_REMEMBERED_WORD_BYTES = 24 << 20
_REMEMBERED_PAIRS = 1 << 20
_BIGRAM_HASH_BITS = 20
_STRETCH_CHARACTERS = 256
_FIRST_MARGIN = 8
_NO_TOKEN = -1
_NO_MERGE_RANK = 2**31 - 1
# Terminates each sorted array of pair keys so that searchsorted always returns a valid index.
_PAIR_KEY_SENTINEL = 2**63 - 1
# Maps each invalid UTF-8 byte to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(text: Column | str, model: PieceModel) -> Column:
    """Encode each full text as an array of token ids, without BOS or EOS ids.

    Null or empty text yields an empty array. Invalid UTF-8 bytes are treated as replacement
    characters, and ties between merge scores go to the leftmost merge. Rows are encoded
    independently, so extra columns, duplicate rows and empty tables need no special handling.
    """
    return _make_nondeterministic_udf(
        lambda batches: _encode_batches(batches, model), "array<int>"
    )(utf8_bytes(text))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode each array of token ids to text.

    A null or empty array yields an empty string. Control ids produce no output; null and
    out-of-vocabulary ids decode as the unknown piece.
    """
    decode_udf = _make_nondeterministic_udf(
        lambda batches: map(Decoder(model).texts, batches), "string"
    )
    return decode_udf(coalesce(ids, array()))


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Return a struct of each text's token ``ids`` and their ``decoded`` text. Equivalent to
    ``encode`` followed by ``decode``, but uses one Python worker per task instead of two.
    """

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in _encode_batches(batches, model):
            yield pa.StructArray.from_arrays(
                [ids, decoder.texts(ids)], ["ids", "decoded"]
            )

    return _make_nondeterministic_udf(
        encode_and_decode, "ids array<int>, decoded string"
    )(utf8_bytes(text))


def _make_nondeterministic_udf(
    convert: Callable, return_type: str
) -> Callable[[Column], Column]:
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from convert(batches)

    # Marked nondeterministic only to stop Spark from re-evaluating it for each use of the result.
    return arrow_udf(convert_batches, return_type).asNondeterministic()


def _encode_batches(
    batches: Iterator[pa.Array], model: PieceModel
) -> Iterator[pa.ListArray]:
    encoder = Encoder(model)
    for texts in batches:
        byte_offsets = unpack_binary(texts)[1][:-1]
        split_points = [
            *np.flatnonzero(run_start_mask(byte_offsets // _BYTES_AT_ONCE)),
            len(texts),
        ]
        for start, end in zip(split_points, split_points[1:]):
            yield encoder.encode(
                [_decode_utf8_lossy(text) for text in each_value(texts[start:end])]
            )
            # The word cache is reallocated as it grows, and Arrow would retain the freed buffers.
            pa.default_memory_pool().release_unused()


class _Vocabulary:
    """Assigns token ids: pieces keep their model id, and other characters get ids above those."""

    def __init__(self, model: PieceModel):
        entries = list(enumerate(zip(model.pieces, model.kinds)))
        self._pieces = model.pieces
        self._byte_ids = {
            _parse_byte_piece(piece): id_
            for id_, (piece, kind) in entries
            if kind == BYTE
        }
        self.ids = {piece: id_ for id_, (piece, kind) in entries if kind == NORMAL}
        self.singles = len(entries) + np.arange(sys.maxunicode + 1, dtype=np.int32)
        self.lengths = np.ones(self.singles[-1] + 1, np.int32)
        self.lengths[: len(entries)] = list(map(len, model.pieces))
        alphabet = set(chain.from_iterable(self.ids))
        for character in alphabet:
            token = self.ids.setdefault(character, len(entries) + ord(character))
            self.singles[ord(character)] = token
        self.divider = next(chr(code) for code in count() if chr(code) not in alphabet)

    def text(self, token: int) -> str:
        if token >= len(self._pieces):
            return chr(token - len(self._pieces))
        return "" if token == _NO_TOKEN else self._pieces[token]

    def packed_ids(self, token: int) -> bytes:
        """Pack a piece's id, or an out-of-vocabulary character's byte-fallback ids, as int32."""
        byte_ids = map(self._byte_ids.get, self.text(token).encode())
        return np.fromiter(
            [token] if token < len(self._pieces) else byte_ids, np.int32
        ).tobytes()


class _TokenPairValidator:
    """Checks whether adjacent tokens are compatible, with a bounded cache of results."""

    def __init__(self, vocabulary: _Vocabulary, scores: tuple[float, ...]):
        self._vocabulary, ids = vocabulary, vocabulary.ids
        merges = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], id_)
            for piece, id_ in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._merges, self._merged = np.array(
            [*merges, (_PAIR_KEY_SENTINEL, 0)]
        ).T.copy()
        self._ranks = np.unique(np.negative(scores), return_inverse=True)[1][
            self._merged
        ]
        self._pairs = np.array([_PAIR_KEY_SENTINEL])
        self._verdicts = np.array([False])

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if len(self._pairs) > _REMEMBERED_PAIRS:
            self._pairs, self._verdicts = self._pairs[-1:], self._verdicts[-1:]
        pairs, inverse = np.unique(_pack_pair_keys(left, right), return_inverse=True)
        cache_indices = np.searchsorted(self._pairs, pairs)
        is_compatible = self._verdicts[cache_indices]
        is_new = self._pairs[cache_indices] != pairs
        if is_new.any():
            is_compatible[is_new] = self._survive_merging(
                *np.divmod(pairs[is_new], 1 << 32)
            )
            self._pairs = np.insert(self._pairs, cache_indices[is_new], pairs[is_new])
            self._verdicts = np.insert(
                self._verdicts, cache_indices[is_new], is_compatible[is_new]
            )
        return is_compatible[inverse]

    def _survive_merging(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair re-encodes to the same tokens. ``left`` may be ``_NO_TOKEN``."""
        text = self._vocabulary.text
        separator = self._vocabulary.divider
        pair_texts = [
            text(a) + text(b) + separator for a, b in zip(left.tolist(), right.tolist())
        ]
        tokens = self._vocabulary.singles[_code_points("".join(pair_texts))]
        sizes = np.array(list(map(len, pair_texts)))
        while True:
            pair_keys = _pack_pair_keys(tokens, np.roll(tokens, -1))
            merge_indices = np.searchsorted(self._merges, pair_keys)
            ranks = np.where(
                self._merges[merge_indices] == pair_keys,
                self._ranks[merge_indices],
                _NO_MERGE_RANK,
            )
            candidates = _pack_pair_keys(ranks, np.arange(len(ranks)))
            best_rank, positions = np.divmod(
                np.minimum.reduceat(candidates, sizes.cumsum() - sizes), 1 << 32
            )
            if not len(positions := positions[best_rank < _NO_MERGE_RANK]):
                return (sizes - 2 == (left != _NO_TOKEN)) & (
                    tokens[sizes.cumsum() - 2] == right
                )
            tokens[positions] = self._merged[merge_indices[positions]]
            tokens = np.delete(tokens, positions + 1)
            sizes = sizes - (best_rank < _NO_MERGE_RANK)


class Encoder:
    """Encodes texts within a single task, with a bounded cache of encoded words."""

    def __init__(self, model: PieceModel):
        self._vocabulary = _Vocabulary(model)
        self._compatible = _TokenPairValidator(self._vocabulary, model.scores)
        self._prefix = " " * model.dummy_prefix
        ids = self._vocabulary.ids

        # On reversed text, the automaton reports matches by start position, longest first.
        self._automaton = Automaton()
        self._next_shorter = np.full_like(self._vocabulary.lengths, _NO_TOKEN)
        for piece in (piece for piece in ids if len(piece) > 1):
            self._automaton.add_word(piece[::-1], ids[piece])
            prefixes = (piece[:size] for size in range(len(piece) - 1, 0, -1))
            self._next_shorter[ids[piece]] = ids[
                next(filter(ids.__contains__, prefixes))
            ]
        self._automaton.make_automaton()

        self._may_join = np.zeros(1 << _BIGRAM_HASH_BITS, bool)
        self._may_join[
            _bigram_hashes(_code_points(self._vocabulary.divider.join(ids)))
        ] = True
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: list[str]) -> pa.ListArray:
        texts = [text and self._prefix + text for text in texts]
        text_offsets = np.cumsum([0, *map(len, texts)])
        code_points = _code_points("".join(texts).replace(" ", SPACE_MARK))
        is_word_boundary = np.ones(len(code_points) + 1, bool)
        is_word_boundary[1:-1] = ~self._may_join[_bigram_hashes(code_points)]
        is_word_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = pack_binary(code_points, word_offsets).dictionary_encode()
        ids, id_offsets = unpack_binary(
            self._word_ids(words.dictionary).take(words.indices), np.int32
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(word_offsets, text_offsets)], ids
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes > _REMEMBERED_WORD_BYTES:
            self._known_words = self._known_ids = pa.array([], pa.binary())
        # Build the hash table on the smaller side: this batch's words rather than the cache.
        batch_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        is_new = cache_indices < 0
        cache_indices[is_new] = len(self._known_words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words)]
        )
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        code_points, offsets = unpack_binary(words, np.uint32)
        split_points = np.arange(
            _STRETCH_CHARACTERS, len(code_points), _STRETCH_CHARACTERS
        )
        next_word = np.searchsorted(offsets, split_points)
        is_split = (split_points < offsets[next_word]) & (
            offsets[next_word] - offsets[next_word - 1] > _STRETCH_CHARACTERS
        )
        tokens_by_end = self._closing_tokens(
            code_points, np.insert(offsets, next_word[is_split], split_points[is_split])
        )
        self._mend(tokens_by_end, code_points, offsets, split_points[is_split])
        token_ends = np.flatnonzero(tokens_by_end != _NO_TOKEN)
        tokens = pa.array(tokens_by_end[token_ends]).dictionary_encode()
        packed_ids = map(self._vocabulary.packed_ids, tokens.dictionary.to_pylist())
        ids, id_offsets = unpack_binary(
            pa.array(packed_ids, pa.binary()).take(tokens.indices), np.int32
        )
        return pack_binary(ids, id_offsets[np.searchsorted(token_ends, offsets)])

    def _closing_tokens(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Encode each chunk independently and return the token ending at each character."""
        delimited = np.insert(code_points, offsets[1:], ord(self._vocabulary.divider))
        offsets = offsets + np.arange(len(offsets))
        tokens_by_end = self._backtrack(
            self._longest_matches(delimited), offsets[:-1], offsets[1:] - 1
        )
        return np.delete(tokens_by_end, offsets[:-1])

    def _mend(
        self,
        tokens_by_end: np.ndarray,
        code_points: np.ndarray,
        word_offsets: np.ndarray,
        split_points: np.ndarray,
    ) -> None:
        """Re-encode growing regions around ``split_points`` until adjacent tokens are compatible.

        In the worst case this re-encodes a whole word, as delimited by ``word_offsets``.
        """
        margin = _FIRST_MARGIN
        while len(split_points):
            token_offsets = np.append(0, np.flatnonzero(tokens_by_end != _NO_TOKEN) + 1)
            next_ends = token_offsets[
                np.searchsorted(token_offsets, split_points, "right")
            ]
            split_points = split_points[
                ~self._compatible(
                    tokens_by_end[split_points - 1], tokens_by_end[next_ends - 1]
                )
            ]
            next_word = np.searchsorted(word_offsets, split_points)
            first = np.searchsorted(
                token_offsets,
                np.maximum(split_points - margin, word_offsets[next_word - 1]),
                "right",
            )
            last = np.searchsorted(
                token_offsets,
                np.minimum(split_points + margin, word_offsets[next_word]),
            )
            reencode_mask = coverage_mask(
                token_offsets[first - 1], token_offsets[last], len(code_points)
            )
            positions = np.flatnonzero(reencode_mask)
            region_bounds = np.concatenate(find_true_runs(reencode_mask))
            chunk_offsets = np.unique(
                np.searchsorted(positions, np.append(word_offsets, region_bounds))
            )
            tokens_by_end[positions] = self._closing_tokens(
                code_points[positions], chunk_offsets
            )
            split_points = np.setdiff1d(region_bounds, word_offsets)
            margin = 4 * margin

    def _longest_matches(self, code_points: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position."""
        matches = self._automaton.iter(code_points[::-1].tobytes().decode("utf-32-le"))
        reverse_positions, piece_ids = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        longest = self._vocabulary.singles[code_points]
        is_first = run_start_mask(reverse_positions)
        longest[::-1][reverse_positions[is_first]] = piece_ids[is_first]
        return longest

    def _backtrack(
        self, longest: np.ndarray, at: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Encode the words from ``at`` to ``stops`` and return the token ending at each offset."""
        tokens_by_end = np.full(len(longest), _NO_TOKEN, np.int32)
        failed_bitset = np.zeros(len(longest) // 8 + 1, np.uint8)
        token = longest[at]
        lengths = self._vocabulary.lengths
        while len(at):
            end = at + lengths[token]
            is_valid = (
                failed_bitset[end >> 3] >> (end & 7) & 1 == 0
            ) & self._compatible(tokens_by_end[at], token)
            tokens_by_end[end[is_valid]] = token[is_valid]
            at = np.where(is_valid, end, at)
            token = np.where(is_valid, longest[end], self._next_shorter[token])
            while len(exhausted := np.flatnonzero(token == _NO_TOKEN)):
                failed_positions = at[exhausted]
                np.bitwise_or.at(
                    failed_bitset,
                    failed_positions >> 3,
                    (1 << (failed_positions & 7)).astype(np.uint8),
                )
                previous_tokens = tokens_by_end[failed_positions]
                tokens_by_end[failed_positions] = _NO_TOKEN
                at[exhausted] -= lengths[previous_tokens]
                token[exhausted] = self._next_shorter[previous_tokens]
            unfinished = np.flatnonzero(at < stops)
            at = at[unfinished]
            token = token[unfinished]
            stops = stops[unfinished]
        return tokens_by_end


class Decoder:
    """Decodes token ids to text within a single task."""

    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([_parse_byte_piece(piece)])
            special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
            return special_surfaces.get(kind, piece.replace(SPACE_MARK, " ")).encode()

        self._model = model
        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces, model.kinds), pa.large_binary()
        )
        self._is_control = np.array(model.kinds) == CONTROL
        self._unknown = model.kinds.index(UNKNOWN)

    def texts(self, rows: pa.ListArray) -> pa.Array:
        ids = rows.values.fill_null(-1).to_numpy()
        offsets = rows.offsets.to_pylist()
        texts = (
            self.text(ids[start:end]).encode()
            for start, end in zip(offsets, offsets[1:])
        )
        return pa.array(texts, pa.string(), size=len(rows))

    def text(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        is_control = self._is_control[ids]
        if is_control.all():
            return ""
        content, offsets = unpack_binary(self._surfaces.take(ids))
        # Split at control ids so that bytes on either side never combine into one character.
        split_points = [0, *offsets[:-1][is_control].tolist(), len(content)]
        text = "".join(
            _decode_utf8_lossy(content[start:end].tobytes())
            for start, end in zip(split_points, split_points[1:])
        )
        first_piece = self._model.pieces[ids[is_control.argmin()]]
        return (
            text[1:]
            if self._model.dummy_prefix and first_piece.startswith(SPACE_MARK)
            else text
        )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _bigram_hashes(code_points: np.ndarray) -> np.ndarray:
    """Hash each character bigram. Collisions are harmless: they only produce longer words."""
    hashes = code_points[:-1] * np.uint32(0x85EBCA6B)
    hashes += code_points[1:]
    hashes *= np.uint32(0x9E3779B1)
    hashes >>= 32 - _BIGRAM_HASH_BITS
    return hashes


def _parse_byte_piece(piece: str) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece[1:-1], 16)


def _decode_utf8_lossy(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
