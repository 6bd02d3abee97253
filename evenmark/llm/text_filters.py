"""Quality filters for a corpus. Each predicate returns true if the document should be dropped."""

import re
import string
from collections.abc import Callable
from functools import cached_property

_CAPITALS = string.ascii_uppercase.encode()


class Text:
    """UTF-8 text that caches its decoded and split forms for reuse across filters."""

    def __init__(self, encoded: bytes):
        self.encoded = encoded

    @cached_property
    def characters(self) -> str:
        return self.encoded.decode()

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace (space, and tab through carriage return)."""
        return self.encoded.split()


TextFilter = Callable[[Text], bool]


def too_short(min_words: int) -> TextFilter:
    """Reject texts with fewer than ``min_words`` words."""
    return lambda text: len(text.words) < min_words


def too_repetitive(min_distinct_percent: int) -> TextFilter:
    """Reject texts whose percentage of distinct words (case-sensitive) is below ``min_distinct_percent``."""
    return lambda text: 100 * len(set(text.words)) < min_distinct_percent * len(
        text.words
    )


def too_many_capitals(max_percent: int) -> TextFilter:
    """Reject texts in which A-Z make up more than ``max_percent`` percent of the code points."""

    def exceeds_limit(text: Text) -> bool:
        uppercase_count = len(text.encoded) - len(
            text.encoded.translate(None, _CAPITALS)
        )
        return 100 * uppercase_count > max_percent * len(text.characters)

    return exceeds_limit


def contains_any(symbols: str) -> TextFilter:
    """Reject texts that contain any character in ``symbols``."""
    search = re.compile(f"[{re.escape(symbols)}]").search
    return lambda text: search(text.characters) is not None
