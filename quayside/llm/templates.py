"""Convert texts to templates in which numbers, names and units are typed slots.

``Ann walks 3 km`` and ``Bob walks twelve miles`` both become ``<name> walks <number> <unit>``. Token
values are normalized for case, whitespace, punctuation, Unicode compatibility forms, pronoun gender
and unit plurals. A unit always follows its number, so ``$5`` has the same layout as ``3 dollars``.
A multi-word value, such as ``Ann Lee`` or ``twenty-five``, takes one slot per word in the plain
template and a single slot in the *joined* template.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from quayside.llm.memo import WordCache
from quayside.llm.words import (
    RaggedArray,
    DictionaryEncodedWords,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    window_hashes,
)

LITERAL, NUMBER, NAME, UNIT = range(4)
_UNIT_AFTER_NUMBER, _MAY_GO_ON = 4, 8
_FLAG_BITS = 4

# English number words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half third quarter twice thrice""".split()
)
# Words treated as units when they follow a number, with or without a plural "s".
UNIT_WORDS = frozenset(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch ft foot yd yard mi mile acre hectare
    mg g kg milligram gram kilogram oz ounce lb pound ton tonne
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms sec second min minute h hr hour day week month year decade
    mph kph kmh knot degree celsius fahrenheit kelvin radian percent
    cent dollar euro yen yuan rupee peso franc usd eur gbp
    joule calorie kcal watt kw kwh volt amp ampere ohm newton pascal hz mol
    bit byte kb mb gb tb""".split()
)
_IRREGULAR_PLURALS = {"inches": "inch", "feet": "foot"}
# Words capitalized only because they start a sentence. They never begin a multi-word name.
SENTENCE_STARTERS = frozenset(
    """a an the each every this that if when while then after before since because and but so also
    how what which who why where is are was were do does did has have had can could will would
    in on at for from to with by of today yesterday tomorrow now later next finally suppose
    given let""".split()
)
# Sentence starters that are also personal names, and so can still be slots.
_AMBIGUOUS_NAMES = frozenset("an can do so will".split())
# Honorifics, whose trailing period does not terminate a name.
TITLES = frozenset("mr mrs ms dr prof".split())
# Gendered pronouns vary with the name, so map them to a canonical form.
PRONOUNS = {
    "she": "he",
    "him": "his",
    "her": "his",
    "hers": "his",
    "herself": "himself",
}
# Scripts written without spaces are tokenized per character.
_TOKEN = regex.compile(
    r"(?P<number>\d+(?:[.,]\d+)*(?:(?i:st|nd|rd|th)\b)?)|(?P<prefix>\p{Sc}(?=\d))"
    r"|(?P<sign>[\p{Sc}%°])"
    r"|[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
    r"|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]]+",
    regex.VERSION1,
)
_INVISIBLE = regex.compile(r"\p{Cf}")
_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))


@dataclass(frozen=True)
class Templates:
    """A tokenized batch of texts, holding each token's value hash and kind.

    ``may_go_on`` marks numbers and names that are not terminated by punctuation. ``offsets`` holds
    the number of plain tokens before each token, followed by the total.
    """

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray
    may_go_on: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Templates:
        chunks = DictionaryEncodedWords.of(texts)
        tokens = _move_currency_to_suffix(
            chunks.codes.expand(_chunk_token_cache()(chunks.vocabulary))
        )
        flags = tokens.values.astype(np.uint8)
        kinds = flags & UNIT
        follows_number = np.concatenate([[False], kinds == NUMBER])
        follows_number[tokens.bounds] = False
        kinds[follows_number[:-1] & (flags & _UNIT_AFTER_NUMBER > 0)] = UNIT
        values = tokens.values >> _FLAG_BITS
        bounds = tokens.bounds.astype(np.int64)
        return cls(
            values, kinds, bounds, flags & _MAY_GO_ON > 0, np.arange(len(values) + 1)
        )

    def without_names(self) -> Templates:
        """Return case-insensitive templates by treating names as literals."""
        return replace(self, kinds=np.where(self.kinds == NAME, LITERAL, self.kinds))

    def with_names(self, is_name: np.ndarray) -> Templates:
        """Return templates in which the literals selected by ``is_name`` become name slots."""
        return replace(
            self, kinds=np.where(is_name & (self.kinds == LITERAL), NAME, self.kinds)
        )

    def without_slots(self) -> Templates:
        """Treat every token as a literal, so windows match word for word, ignoring case."""
        return replace(self, kinds=np.full_like(self.kinds, LITERAL))

    def forms(self) -> tuple[Templates, Templates, Templates]:
        """Return the original, name-free and slot-free variants. The last two ignore case."""
        return self, self.without_names(), self.without_slots()

    def joined(self) -> Templates:
        """Merge each multi-word number or name into one slot. Texts without any become empty."""
        can_continue = self.may_go_on & (self.kinds != LITERAL)
        is_continuation = np.zeros(len(self.kinds) + 1, bool)
        is_continuation[1:-1] = can_continue[:-1] & (self.kinds[1:] == self.kinds[:-1])
        is_continuation[self.bounds] = False
        has_multiword = (
            np.diff(np.searchsorted(np.flatnonzero(is_continuation), self.bounds)) > 0
        )
        sizes = np.diff(self.bounds) * has_multiword
        positions = concat_ranges(self.bounds[:-1], sizes)
        starts = np.flatnonzero(~is_continuation[positions])
        offsets = np.append(starts, len(positions))
        # Odd weights make the hash order-sensitive and leave single-word hashes unchanged.
        weights = (
            2 * concat_ranges(np.zeros_like(starts), np.diff(offsets)).astype(np.uint64)
            + 1
        )
        return Templates(
            values=np.add.reduceat(self.values[positions] * weights, starts),
            kinds=self.kinds[positions[starts]],
            bounds=np.searchsorted(starts, sizes_to_offsets(sizes)),
            may_go_on=np.zeros(len(starts), bool),
            offsets=offsets,
        )

    def window_keys(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` tokens, including those that span texts."""
        is_slot = self.kinds != LITERAL
        return window_hashes(
            np.where(is_slot, _PLACEHOLDERS[self.kinds], self.values), width
        )

    def digests(self, with_repeats: bool = False) -> np.ndarray:
        """Hash each text's template. ``with_repeats`` also encodes which slots share a value."""
        digests = []
        for start, stop in pairwise(self.bounds):
            values = self.values[start:stop]
            kinds = self.kinds[start:stop]
            _, first_indices, inverse = np.unique(
                values, return_index=True, return_inverse=True
            )
            slots = (
                _PLACEHOLDERS[kinds]
                + first_indices[inverse].astype(np.uint64) * with_repeats
            )
            digests.append(xxh3_64_intdigest(np.where(kinds == LITERAL, values, slots)))
        return np.array(digests, np.uint64).view(np.int64)

    def content_words(self) -> np.ndarray:
        """Count the literal tokens in each text, excluding ``SENTENCE_STARTERS``."""
        stopwords = [
            _encode_token(word, None, True) >> _FLAG_BITS for word in SENTENCE_STARTERS
        ]
        is_content = (self.kinds == LITERAL) & ~np.isin(
            self.values, np.array(stopwords, np.uint64)
        )
        return np.diff(sizes_to_offsets(is_content)[self.bounds])

    def fixed_words(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Count the literals in the window of ``width`` tokens at each of ``starts``."""
        prefix_sums = sizes_to_offsets(self.kinds == LITERAL)
        return prefix_sums[starts + width] - prefix_sums[starts]

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def window_starts(self, text_ids: np.ndarray, width: int) -> np.ndarray:
        """Return the start position of every window in the given texts."""
        return concat_ranges(
            self.bounds[text_ids],
            np.maximum(np.diff(self.bounds)[text_ids] - width + 1, 0),
        )

    def windows(
        self, starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, starts and token positions of windows that fit in one text."""
        text_ids = self.texts_at(starts)
        in_bounds = starts + width <= self.bounds[text_ids + 1]
        return (
            text_ids[in_bounds],
            starts[in_bounds],
            starts[in_bounds, None] + np.arange(width),
        )


def _move_currency_to_suffix(tokens: RaggedArray) -> RaggedArray:
    """Move each leading currency symbol to the end of its number."""
    pending = np.flatnonzero(tokens.values & (UNIT | _MAY_GO_ON) == UNIT | _MAY_GO_ON)
    values = tokens.values.copy() if len(pending) else tokens.values
    while len(pending):
        symbol = values[pending] & ~np.uint64(_MAY_GO_ON)
        number = values[pending + 1]
        values[pending], values[pending + 1] = number, symbol
        pending = (
            pending[(number & _MAY_GO_ON > 0) & ~np.isin(pending + 2, tokens.bounds)]
            + 1
        )
        pending = pending[tokens.values[pending + 1] & UNIT == NUMBER]
    return RaggedArray(values, tokens.bounds)


@cache
def _chunk_token_cache() -> WordCache:
    """Return the token cache for chunks split on ASCII whitespace. The low bits hold the flags."""
    return WordCache(
        lambda chunks: pa.array(map(_tokenize, chunks), pa.list_(pa.uint64())), 12 << 20
    )


def _tokenize(chunk: str) -> list[int]:
    if chunk.isascii():
        word = chunk.rstrip(".,")
        if word.isalpha():
            return [_encode_token(word, None, is_closed=word != chunk)]
    else:
        chunk = unicodedata.normalize("NFKC", _INVISIBLE.sub("", chunk))
    matches = list(_TOKEN.finditer(chunk))
    closed_match = matches[-1] if matches and matches[-1].end() < len(chunk) else None
    return [
        _encode_token(match[0], match.lastgroup, is_closed=match is closed_match)
        for match in matches
    ]


def _encode_token(text: str, match_group: str | None, is_closed: bool) -> int:
    value = text.casefold()
    if match_group == "number" or value in NUMBER_WORDS:
        flags = NUMBER
    elif match_group in ("prefix", "sign"):
        flags = UNIT | _MAY_GO_ON if match_group == "prefix" else UNIT
    else:
        # A capitalized word that is not all uppercase is a name, even at the start of a sentence.
        can_be_name = value not in SENTENCE_STARTERS or value in _AMBIGUOUS_NAMES
        flags = (
            NAME
            if can_be_name and text[0].isupper() and not text.isupper()
            else LITERAL
        )
        unit = (
            value
            if value in UNIT_WORDS
            else _IRREGULAR_PLURALS.get(value, value.removesuffix("s"))
        )
        if unit in UNIT_WORDS:
            value, flags = unit, flags | _UNIT_AFTER_NUMBER
    if flags & UNIT in (NUMBER, NAME) and value not in SENTENCE_STARTERS:
        flags |= _MAY_GO_ON if value in TITLES or not is_closed else 0
    digest = xxh3_64_intdigest(PRONOUNS.get(value, value).encode())
    return digest >> _FLAG_BITS << _FLAG_BITS | flags
