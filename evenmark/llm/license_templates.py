"""Match a paragraph against a licence family's notices, respecting word order and using only built-in SQL functions.

A notice is either a passage from the licence's public text or a grant: a phrase such as "licensed under" followed by
the licence name, separated only by other licence names and connector words. A name that appears anywhere else, or
after a negated grant, counts only as a mention.
"""

import json
import re
from functools import reduce

from evenmark.functions import literal
from evenmark.llm.license_notices import FAMILIES

# A passage matches if at least this fraction of its three-word shingles is present.
MIN_TEMPLATE_SHARE = 0.8
SHINGLE_WORDS = 3

# Grant score for a paragraph that contains a grant prefix or the licence name, but not the two in sequence.
_PARTIAL_GRANT_SCORE = 0.5

_SENTENCE_END = r"[.;!?](?=\s|$)"
_WORD = r" (?!not )[^ .;!?§]+"
_VERBS = (
    "(?:re)?licensed|released|(?:re)?distributed?|published|provided|offered|available|shared?|(?:re)?used"
    "|modify|modified|copy|copied|licenses this"
)
_GRANT_PREFIX = (
    rf" (?:(?:{_VERBS})(?:{_WORD}){{0,5}}? under|(?:covered|governed) by|subject to|comes with"
    r"|spdx license identifier|(?<=^ |\. )license)(?= )"
)
_GRANT_CONNECTORS = (
    r"(?: (?:§\S+|v?[0-9]+|v|version|the|an?|terms|conditions|of|under|and|or|either|both|licenses?|only|any|later"
    r"|at your option|international|with \S+ (?:exception|note))(?= ))*+"
)
# By convention, a Creative Commons licence name with a version is a notice on its own, as in a photo credit.
GRANT_PATTERN = rf"{_GRANT_PREFIX}{_GRANT_CONNECTORS}| §cc\S+ [0-9] 0(?= )"
NEGATED_GRANT_PATTERN = rf" (?:not|t|never|no longer|neither|nor|formerly|previously)(?:{_WORD}){{0,2}}?{_GRANT_PREFIX}{_GRANT_CONNECTORS}"


def family_placeholder(family: str) -> str:
    """Return the space-padded placeholder token that replaces any name of a licence family."""
    return f" §{family.lower()} "


def _normalize_text(text: str) -> str:
    return f" {' '.join(re.findall(rf'[a-z0-9]+|{_SENTENCE_END}', text.lower()))} "


# Sort longest first so that a shorter name never matches inside a longer one.
_NAME_PLACEHOLDERS = sorted(
    {
        (_normalize_text(name), family_placeholder(label))
        for label, family in FAMILIES.items()
        for name in (*family.names, *family.identifiers)
    },
    key=lambda pair: (-len(pair[0]), pair),
)


def _build_passage(family: str, text: str, is_legal_text: bool) -> dict:
    normalized = reduce(
        lambda acc, pair: acc.replace(*pair), _NAME_PLACEHOLDERS, _normalize_text(text)
    )
    words = normalized.split()
    shingles = {
        f" {' '.join(words[start : start + SHINGLE_WORDS])} "
        for start in range(len(words) - SHINGLE_WORDS + 1)
    }
    required_placeholder = (
        family_placeholder(family) if family_placeholder(family) in normalized else ""
    )
    return {
        "family": family,
        "needed": required_placeholder,
        "legal_text": is_legal_text,
        "runs": sorted(shingles),
    }


_PASSAGES = [
    _build_passage(label, text, text in family.legal_text)
    for label, family in FAMILIES.items()
    for text in (*family.passages, *family.legal_text)
]


def sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def template_match_sql(paragraph: str, family: str) -> str:
    """Build a SQL expression that scores a paragraph against a licence family's notices.

    The expression returns a struct with the ``grant`` score, the highest shingle containment of any ``passage``, and
    whether that passage is from the licence's ``legal_text``. A passage that names the licence counts only if the
    paragraph also contains that name.
    """
    token_pattern = literal(rf"[\p{{L}}\p{{N}}]+|{_SENTENCE_END}")
    tokens = f"regexp_extract_all(replace(lower({paragraph}), 'licence', 'license'), {token_pattern}, 0)"
    replacements = _struct_array_sql(
        [
            {"name": name, "mark": placeholder}
            for name, placeholder in _NAME_PLACEHOLDERS
        ],
        "name: string, mark: string",
    )
    padded_text = f"' ' || array_join({tokens}, ' ') || ' '"
    normalized_text = f"aggregate({replacements}, {padded_text}, (so_far, own) -> replace(so_far, own.name, own.mark))"

    placeholder = f"' §' || lower({family}) || ' '"
    grants = f"regexp_extract_all(regexp_replace(words, {literal(NEGATED_GRANT_PATTERN)}, ' .'), {literal(GRANT_PATTERN)}, 0)"
    grant_score = f"""
        CASE WHEN exists({grants}, granted -> contains(granted || ' ', {placeholder})) THEN 1D
             WHEN contains(words, {placeholder}) OR words RLIKE {literal(_GRANT_PREFIX)} THEN {_PARTIAL_GRANT_SCORE}D ELSE 0D
        END"""
    passages = _struct_array_sql(
        _PASSAGES,
        "family: string, needed: string, legal_text: boolean, runs: array<string>",
    )
    containment = "size(filter(own.runs, run -> contains(words, run))) / size(own.runs)"
    candidates = f"filter({passages}, own -> own.family = {family} AND contains(words, own.needed))"
    best_match = f"array_max(transform({candidates}, own -> named_struct('share', {containment}, 'legal_text', own.legal_text)))"
    result = f"named_struct('grant', {grant_score}, 'passage', nvl(best.share, 0D), 'legal_text', best.legal_text <=> true)"
    return sql_let("words", normalized_text, sql_let("best", best_match, result))


def _struct_array_sql(rows: list[dict], fields: str) -> str:
    return f"from_json({literal(json.dumps(rows, ensure_ascii=False))}, 'array<struct<{fields}>>')"
