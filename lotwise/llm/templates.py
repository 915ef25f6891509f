"""Convert texts to templates, replacing numbers, names and units with typed slots that retain their values."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lotwise.llm.words import (
    Characters,
    HashSet,
    mix64,
    bounds_to_segment_ids,
    random_odd_integers,
)

WORD, NUMBER, NAME, UNIT = range(4)

# Token kinds that need special handling but are not slots.
UNIT_SYMBOL, OPENER, PRONOUN = range(4, 7)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, money and others, in the singular.
UNIT_NAMES = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer inch foot yard mile
    milligram gram kilogram tonne ton ounce pound
    millilitre milliliter litre liter cup pint quart gallon
    second minute hour day week month year
    cent penny dollar euro yen yuan rupee peso
    percent degree acre hectare calorie joule watt volt
"""
IRREGULAR_PLURALS = {"inch": "inches", "foot": "feet", "penny": "pennies"}

# Abbreviations that are treated as units only when they follow a number.
UNIT_SYMBOLS = "mm cm m km ft yd mi mg g kg oz lb lbs ml l gal s sec min h hr hrs mph kph usd eur gbp kw kwh kb mb gb"

# Common first words of English sentences. These are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a after all an and as at before but by calculate compute determine do does each every find for from given how if in
    is it let now of on so solve suppose that the then there these they this to we what when where which while who why
    with you
"""

# Gendered pronouns vary with the person's name, so they are all normalised to one token.
PRONOUNS = "he she him her his hers himself herself"

# Arithmetic operators are kept as tokens between two digits, so that arithmetic expressions get a template.
OPERATORS = "+-*/^=<>×÷−"


@dataclass(frozen=True)
class Template:
    """The tokens of a batch of texts, each with its kind, value hash and character offsets within its text."""

    kinds: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a hash per token. Words keep their own hash, and all slots of the same kind share one."""
        return np.where(
            self.kinds == WORD,
            self.values,
            random_odd_integers(UNIT + 1, seed=0).take(self.kinds),
        )


class Canonicaliser:
    """Converts texts to templates, ignoring case and punctuation. Unspaced scripts are tokenized by character."""

    def __init__(self):
        word_lists = {
            OPENER: SENTENCE_STARTERS,
            NUMBER: NUMBER_WORDS,
            UNIT: UNIT_NAMES,
            UNIT_SYMBOL: UNIT_SYMBOLS,
        }
        entries = {
            word: (kind, word)
            for kind, words in word_lists.items()
            for word in words.split()
        }
        entries |= {
            IRREGULAR_PLURALS.get(unit, unit + "s"): (UNIT, unit)
            for unit in UNIT_NAMES.split()
        }
        entries |= dict.fromkeys(PRONOUNS.split(), (PRONOUN, "he"))
        kinds, lemmas = zip(*entries.values(), strict=True)
        keys, values = (
            Characters.of(pa.array(list(w))).folded_words()[0].hashes()
            for w in (entries, lemmas)
        )
        order = np.argsort(keys)
        self._listed = HashSet(keys[order])
        self._kinds = np.array(kinds, np.int8)[order]
        self._values = values[order]

    def readings(self, texts: pa.Array) -> tuple[Template, Template]:
        """Return two templates: one with capitalised words as name slots, and a case-insensitive one without."""
        characters = Characters.of(texts)
        words, starts, ends = characters.folded_words(
            np.append(characters.unspaced(), _find_operators(characters))
        )
        values = words.hashes()
        kinds = np.zeros(len(starts), np.int8)
        matched, entry_ids = self._listed.find(values)
        kinds[matched], values[matched] = (
            self._kinds[entry_ids],
            self._values[entry_ids],
        )

        first = characters.codes[starts]
        second = characters.codes[starts + 1]
        kinds[characters.table(str.isnumeric, bool).take(first)] = NUMBER
        is_capital = characters.table(str.isupper, bool).take(first) & characters.table(
            str.islower, bool
        ).take(second)
        text_ids = bounds_to_segment_ids(words.bounds)
        follows_number = np.roll(kinds == NUMBER, 1) & (
            np.diff(text_ids, prepend=-1) == 0
        )
        kinds[(kinds == UNIT_SYMBOL) & follows_number] = UNIT
        is_name = is_capital & ((kinds == WORD) | (kinds == UNIT_SYMBOL))
        kinds[kinds > UNIT] = WORD

        continues_number, continues_name = _find_continuations(
            characters, starts, ends, kinds == NUMBER, is_name
        )
        starts = starts - characters.offsets[text_ids]
        ends = ends - characters.offsets[text_ids]
        with_names = Template(
            np.where(is_name, np.int8(NAME), kinds), values, starts, ends, words.bounds
        )
        without_names = Template(kinds, values, starts, ends, words.bounds)
        return _merge_slot_parts(
            with_names, continues_number | continues_name
        ), _merge_slot_parts(without_names, continues_number)


def _find_operators(characters: Characters) -> np.ndarray:
    """Return the positions of `OPERATORS` whose nearest alphanumeric on each side, in the same text, is a digit."""
    positions = np.flatnonzero(
        characters.table(OPERATORS.__contains__, bool).take(characters.codes)
    )
    if not len(positions):
        return positions
    is_stop = characters.table(str.isalnum, bool).take(characters.codes)
    is_stop[characters.offsets - 1] = True
    stops = np.flatnonzero(is_stop)
    is_digit = characters.table(str.isdecimal, bool)
    next_stop = stops.searchsorted(positions)
    return positions[
        is_digit[characters.codes[stops[next_stop - 1]]]
        & is_digit[characters.codes[stops[next_stop]]]
    ]


def _find_continuations(
    characters: Characters,
    starts: np.ndarray,
    ends: np.ndarray,
    is_number: np.ndarray,
    is_name: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of tokens that continue a number ("1,250.5", "twenty-five", "3 million") and that continue a name.

    Space-separated numerals are treated as a list and are not merged.
    """
    gap = starts - np.roll(ends, 1)
    prev_char = characters.codes[starts - 1]
    is_digit = characters.table(str.isdecimal, bool).take(characters.codes[starts])
    joins_digits, joins_words = (
        characters.table(seps.__contains__, bool).take(prev_char)
        for seps in (".,:", " -")
    )
    is_attached = (gap == 0) | (gap == 1) & np.where(
        is_digit, joins_digits, joins_words
    )
    return is_number & np.roll(is_number, 1) & is_attached, is_name & np.roll(
        is_name, 1
    ) & (gap == 1)


def _merge_slot_parts(parts: Template, is_continuation: np.ndarray) -> Template:
    """Merge each token and its continuation tokens into a single slot."""
    is_continuation = np.append(is_continuation, False)
    is_continuation[parts.bounds] = False
    boundaries = np.flatnonzero(~is_continuation)
    continuations = np.flatnonzero(is_continuation)
    heads = boundaries[:-1]
    slot_ids = continuations - np.arange(1, len(continuations) + 1)
    values = parts.values[heads]
    np.add.at(
        values,
        slot_ids,
        mix64(
            parts.values[continuations]
            + (continuations - heads[slot_ids]).view(np.uint64)
        ),
    )
    ends = parts.ends[boundaries[1:] - 1]
    return Template(
        parts.kinds[heads],
        values,
        parts.starts[heads],
        ends,
        heads.searchsorted(parts.bounds),
    )
