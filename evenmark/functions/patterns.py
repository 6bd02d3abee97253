"""Extract required literals from regular expressions, to prefilter texts before running the full regex."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName

# The supported subset of Java regex syntax. Flags, backreferences, \Q and numeric escapes are deliberately excluded.
_ESCAPE = r"\\(?:[^a-zA-Z0-9]|[bBAzZGdDsSwWhHvVRXtnrfae]|[pP]\{[^}]*+\})"
_CLASS = rf"\[(?!\^?\])(?:[^\\\[\]]|{_ESCAPE})++\]"
_GROUP_START = r"\((?:\?(?:[:=!>]|<[=!]|<[a-zA-Z0-9]++>)|(?!\?))"
_REPEAT = r"(?:[?*+]|\{[0-9]++(?:,[0-9]*+)?\})[?+]?"
_GROUP_DEPTH = 4

# A token that matches exactly one literal character, which is the token's last character.
_LITERAL_CHAR = r"\A(?:\\[^a-zA-Z0-9\x00\x01]|[^\\.^$\x00\x01])\z"
_GAP, _ALTERNATIVE = "\x00", "\x01"


def _group_pattern(depth: int) -> str:
    inner = f"|{_group_pattern(depth - 1)}" if depth > 1 else ""
    return rf"{_GROUP_START}(?:[^\\\[()]|{_ESCAPE}|{_CLASS}{inner})*+\)"


_ITEM = rf"\G(?:\||(?:[^\\\[(){{|?*+]|{_ESCAPE}|{_CLASS}|{_group_pattern(_GROUP_DEPTH)})(?:{_REPEAT})?)"


def extract_required_literals(pattern: ColumnOrName) -> Column:
    """Return the longest literal substring of each alternative. Every match contains at least one of them.

    Groups, character classes and quantified tokens are skipped. If an alternative has no literal left, or the pattern
    uses unsupported syntax, the array holds only the empty string, which every text contains.
    """
    pattern = F.col(pattern) if isinstance(pattern, str) else pattern

    def encode_token(token: Column) -> Column:
        return (
            F.when(token == "|", _ALTERNATIVE)
            .when(token.rlike(_LITERAL_CHAR), F.right(token, F.lit(1)))
            .otherwise(_GAP)
        )

    def longest_literal(alternative: Column) -> Column:
        runs = F.transform(
            F.split(alternative, _GAP),
            lambda run: F.struct(F.length(run), run.alias("run")),
        )
        return F.array_max(runs)["run"]

    tokens = F.regexp_extract_all(pattern, F.lit(_ITEM), 0)
    literals = F.transform(
        F.split(F.array_join(F.transform(tokens, encode_token), ""), _ALTERNATIVE),
        longest_literal,
    )
    can_prefilter = (F.array_join(tokens, "") == pattern) & ~F.array_contains(
        literals, ""
    )
    return F.when(can_prefilter, F.array_distinct(literals)).otherwise(
        F.array(F.lit(""))
    )
