"""Parsers for raw cell values entered in the scoring portal.

These functions never raise on malformed input. Unparseable values become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName
from evenmark.functions.labels import level_position
from evenmark.policy import LETTER_RATINGS

# Values treated as null after trimming, and the only accepted numeric format.
MISSING_CELLS = ("", "NA")
DECIMAL_PATTERN = r"\A[-+]?[0-9]+(\.[0-9]+)?\z"

# Labels and verdicts that the portal adds around a fit rating, as in "Leadership: 7 - Great Fit".
FIT_VERDICT_PATTERN = "- (Great|Poor) Fit"
PANEL_LABEL_PATTERN = "(Preceptor|Leadership|Admin|Residents|MMI 1-2): "
STATION_LABEL_PATTERN = (
    "(Preceptors|Leadership|Admin|Residents|Case - COPD|Case - UTI):"
)
INTERVIEW_LABEL_PATTERN = (
    "(Preceptors?|Leadership|Admin|Residents|MMI 1-2|Case - COPD|Case - UTI):"
)
LABEL_WITH_DIGITS = "MMI 1-2"

# The portal's placeholder for an interest that was left blank.
UNSPECIFIED = "Not Specified"


def text(cell: ColumnOrName) -> Column:
    """Trim the cell, returning null if the result is empty or ``NA``."""
    trimmed = F.trim(cell)
    return F.when(~trimmed.isin(*MISSING_CELLS), trimmed)


def number(cell: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. Anything else, such as ``NaN``, ``1e3`` or ``31,5``, becomes null."""
    trimmed = F.trim(cell)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def vote(cell: ColumnOrName) -> Column:
    """Parse a vote as a boolean: true for any nonzero number, null if the cell is not numeric."""
    return number(cell) != 0


def is_yes(cell: ColumnOrName) -> Column:
    """Return whether the trimmed cell is exactly ``Y``, or null if it is missing."""
    return text(cell) == "Y"


def interest(cell: ColumnOrName) -> Column:
    """The cell without the "not specified" placeholder, which may leave the empty string."""
    return F.replace(text(cell), F.lit(UNSPECIFIED))


def letter_grade(cell: ColumnOrName) -> Column:
    """Map a reference letter's rating to its rank, where 1 is best. Unrecognized text becomes null."""
    return level_position(text(cell), LETTER_RATINGS)


def first_digit(remark: ColumnOrName) -> Column:
    """Extract the remark's first ASCII digit as a double. Fit ratings are single digits, so ``10`` parses as 1."""
    return F.regexp_substr(remark, F.lit("[0-9]")).cast("double")


def panel_digit(remark: ColumnOrName) -> Column:
    """Like :func:`first_digit`, but ignore digits in the panel name."""
    return first_digit(F.replace(remark, F.lit(LABEL_WITH_DIGITS)))


def parse_fit_score(remark: ColumnOrName, label_pattern: str) -> Column:
    """Strip the verdict and ``label_pattern`` from a remark and parse the remainder as a number."""
    return number(
        F.regexp_replace(
            F.regexp_replace(F.trim(remark), FIT_VERDICT_PATTERN, ""), label_pattern, ""
        )
    )
