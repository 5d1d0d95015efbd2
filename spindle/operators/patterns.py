"""Matching values against many LIKE patterns at once.

Every pattern is filed under its longest fixed part. One automaton finds all fixed parts that occur in
a value in a single pass, and only the patterns filed under those are tried. The cost of a value
so depends on its length and its hits, not on the number of patterns.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Sequence

from pyspark import cloudpickle

# Python workers get this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def like_regex(pattern: str) -> str:
    """A regular expression for a LIKE pattern: ``%`` any run, ``_`` one character, all else literal."""
    first, *rest = [re.escape(part).replace("_", ".") for part in pattern.split("%")]
    if not rest:
        return first
    # Each part is taken where it first fits and never tried again further on, so the time stays bounded.
    return first + "".join(f"(?>.*?{part})" for part in rest[:-1]) + ".*" + rest[-1]


class PatternIndex:
    """Patterns by number, each for one event type and one field."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        import ahocorasick

        self.rules = rules
        filed: dict[str, list[int]] = defaultdict(list)
        for number, (_, _, pattern) in enumerate(rules):
            filed[max(re.split("[%_]", pattern), key=len)].append(number)
        self.always = filed.pop("", [])  # of wildcards only
        self.automaton = ahocorasick.Automaton()
        for part, numbers in filed.items():
            self.automaton.add_word(part, numbers)
        self.automaton.make_automaton()
        self.compiled: dict[int, re.Pattern] = {}

    def matches(self, field: str, value: str) -> dict[str, list[int]]:
        """Numbers of the patterns for ``field`` that match the whole value, by event type."""
        parts = {id(numbers): numbers for _, numbers in self.automaton.iter(value)} if len(self.automaton) else {}
        found: dict[str, list[int]] = defaultdict(list)
        for numbers in (self.always, *parts.values()):
            for number in numbers:
                event_type, of_field, pattern = self.rules[number]
                if of_field != field:
                    continue
                if number not in self.compiled:
                    self.compiled[number] = re.compile(like_regex(pattern), re.S)
                if self.compiled[number].fullmatch(value):
                    found[event_type].append(number)
        return found
