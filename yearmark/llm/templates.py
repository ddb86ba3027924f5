"""N-gram windows over a text's literal form and its template form.

In the template, each run of numbers, names or units is replaced by one typed placeholder, a *slot*:
"Ann Lee ran 3.5 km" and "Bo ran twelve miles" both become "NAME ran NUMBER UNIT". Both forms
ignore case and punctuation.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from yearmark.llm.arrays import (
    lengths_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
    run_starts,
    to_lists,
    to_structs,
)
from yearmark.llm.words import (
    Words,
    from_bytes,
    hash_strings,
    map_text_slices,
    to_bytes,
    to_numpy,
    window_hashes,
)

WORD, NUMBER, NAME, UNIT = range(4)
PLACEHOLDERS = hash_strings(["", "<number>", "<name>", "<unit>"])

# English number words.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen half twice""".split()
)

# Units of length, area, mass, volume, time, money and temperature: regular nouns, then fixed forms.
UNIT_NOUNS = (
    """millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
    mile acre hectare gram kilogram ton tonne ounce pound liter litre gallon pint cup second minute
    hour day week month year cent dollar euro rupee degree""".split()
)
UNIT_FORMS = """mm cm km inch inches foot feet ft mph kph mg kg oz lb lbs ml sec min hr hrs percent
    yen usd eur gbp celsius fahrenheit""".split()
UNITS = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *UNIT_FORMS]

# Words that are not treated as names, even when capitalised at the start of a sentence.
SENTENCE_OPENERS = (
    """after all an and as at before but by each every find for from he her his how
    if in it its of on she so that the their then there these they this to we what when where which
    while who why with you""".split()
)

PUNCTUATION = np.frombuffer(string.punctuation.encode(), np.uint8)
WINDOWS_TYPE = """array<struct<
    window long, is_template boolean, start long,
    places array<long>, template_places array<long>, slots array<long>
>>"""

# Maps (window hashes, text bounds, window width) to a mask of the windows to return.
WindowSelector = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as ``symbols``, each with its first word's position and any slot value hash.

    ``template_places`` are positions in the template, where all words of a slot share one position.
    """

    is_template: bool
    symbols: np.ndarray
    places: np.ndarray
    template_places: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray

    def windows(
        self, width: int, selector: WindowSelector, repeats: bool
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the text indices and structs of the selected full-width windows.

        Template windows without a slot are dropped because they duplicate the literal form.
        """
        hashes = window_hashes(self.symbols, self.bounds, width)
        starts = np.flatnonzero(selector(hashes, self.bounds, width))
        text_indices = np.searchsorted(self.bounds, starts, "right") - 1
        is_valid = starts + width <= self.bounds[text_indices + 1]
        if self.is_template:
            is_valid[is_valid] = self.slots[
                starts[is_valid, None] + np.arange(width)
            ].any(axis=1)
        starts = starts[is_valid]
        text_indices = text_indices[is_valid]
        if not repeats:
            order = np.lexsort((hashes[starts], text_indices))
            unique_indices = order[
                run_starts(hashes[starts[order]], text_indices[order])
            ]
            starts = starts[unique_indices]
            text_indices = text_indices[unique_indices]
        symbol_indices = concat_ranges(starts, starts + width)
        window_bounds = np.arange(len(starts) + 1) * width
        return text_indices, to_structs(
            {
                "window": hashes[starts].view(np.int64),
                "is_template": np.full(len(starts), self.is_template),
                "start": starts - self.bounds[text_indices],
                "places": to_lists(self.places[symbol_indices], window_bounds),
                "template_places": to_lists(
                    self.template_places[symbol_indices], window_bounds
                ),
                "slots": to_lists(
                    self.slots[symbol_indices].view(np.int64), window_bounds
                ),
            }
        )


def windows(
    text: Column | str, widths: Sequence[int], selector: WindowSelector, is_item: bool
) -> Column:
    """Return each text's selected windows of the given widths, in literal and template form.

    Every occurrence of a window is listed, to preserve its positions and slot values. Only the
    literal windows of a document, where neither is needed, are deduplicated.
    """

    def extract_windows(texts: pa.Array) -> pa.Array:
        results = [
            encoded.windows(width, selector, repeats=encoded.is_template or is_item)
            for encoded in _encode_texts(texts)
            for width in widths
        ]
        text_indices = np.concatenate([indices for indices, _ in results])
        sorted_windows = pa.concat_arrays([rows for _, rows in results]).take(
            text_indices.argsort(kind="stable")
        )
        return to_lists(
            sorted_windows,
            lengths_to_bounds(np.bincount(text_indices, minlength=len(texts))),
        )

    return map_text_slices(text, extract_windows, WINDOWS_TYPE)


def _encode_texts(texts: pa.Array) -> Iterator[EncodedTexts]:
    words = Words.split(_replace_punctuation(texts))
    casefolded = [word.casefold() for word in to_numpy(words.vocabulary)]
    word_hashes = hash_strings(casefolded)[words.codes]
    word_types = _classify_words(words.vocabulary, pa.array(casefolded, pa.string()))[
        words.codes
    ]
    text_indices = bounds_to_parent_indices(words.bounds)
    positions = np.arange(len(word_hashes)) - words.bounds[text_indices]
    is_symbol_start = (word_types == WORD) | run_starts(word_types, text_indices)
    symbol_starts = np.flatnonzero(is_symbol_start)
    bounds = np.searchsorted(symbol_starts, words.bounds)
    template_positions = np.cumsum(is_symbol_start) - 1 - bounds[text_indices]
    yield EncodedTexts(
        False,
        word_hashes,
        positions,
        template_positions,
        np.zeros_like(word_hashes),
        words.bounds,
    )

    is_slot = word_types[symbol_starts] != WORD
    run_hashes = np.add.reduceat(word_hashes, symbol_starts)
    symbols = np.where(is_slot, PLACEHOLDERS[word_types[symbol_starts]], run_hashes)
    yield EncodedTexts(
        True,
        symbols,
        positions[symbol_starts],
        template_positions[symbol_starts],
        run_hashes * is_slot,
        bounds,
    )


def _replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace ASCII punctuation, U+0080 to U+00BF and U+2000 to U+2BFF with spaces."""
    data, bounds = to_bytes(texts)
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[PUNCTUATION] = ord(" ")
    cleaned = translation_table.take(data)
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    three_byte_starts = three_byte_starts[data[three_byte_starts + 1] < 0xB0]
    cleaned[concat_ranges(two_byte_starts, two_byte_starts + 2)] = cleaned[
        concat_ranges(three_byte_starts, three_byte_starts + 3)
    ] = ord(" ")
    return from_bytes(cleaned, bounds)


def _classify_words(words: pa.Array, casefolded: pa.Array) -> np.ndarray:
    def is_in(word_list: Sequence[str]) -> np.ndarray:
        return to_numpy(pc.is_in(casefolded, pa.array(word_list)))

    initials = pc.utf8_slice_codeunits(words, 0, 1)
    is_number = to_numpy(pc.utf8_is_digit(initials)) | is_in(NUMBER_WORDS)
    is_capitalised = to_numpy(pc.utf8_is_upper(initials)) & ~to_numpy(
        pc.utf8_is_upper(words)
    )
    is_name = is_capitalised & ~is_in(SENTENCE_OPENERS)
    return np.select(
        [is_number, is_in(UNITS), is_name], [NUMBER, UNIT, NAME], WORD
    ).astype(np.int8)
