"""Column naming conventions for wide-format exports.

An export has one row per candidate and one numbered group of columns (a slot) per rating. Slots, panels
and stations are inferred from the column names, so an export may have any number of them.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# Maps field names in export columns to this library's canonical field names.
FIELD_NAMES = {
    "reviewer": "reviewer",
    "interviewer": "reviewer",
    "score": "score",
    "remark": "remark",
    "remarks": "remark",
    "rating": "rating",
    "comments": "comments",
    "vote_no_score": "vote_no",
    "vote_yes_score": "vote_yes",
    "vote_interview_1_yes_0_no_score": "vote_yes",
    "vote_video_interview_first_score": "vote_video",
    "vote_no_comments": "comments_no",
    "vote_yes_comments": "comments_yes",
    "vote_video_interview_first_comments": "comments_video",
}
VOTE_FIELDS = ("vote_no", "vote_yes", "vote_video")
COMMENT_FIELDS = ("comments_no", "comments_yes", "comments_video")

# Maps panel names in export columns to the shorter aliases used in reports.
PANEL_NAMES = {"mmi_1_2": "mmi"}

APPLICATION_PREFIX = "assignments?_application_scoring_"


class Slot(NamedTuple):
    """The columns of one rating: its kind (block, panel or station), slot number and field-to-column mapping."""

    kind: str
    number: int
    columns: dict[str, str]


@dataclass(frozen=True)
class ColumnBlock:
    """Columns named ``<prefix><field>_<slot>``. A ``kind`` capture group in the prefix names the panel or station."""

    name: str
    prefix: str

    def slots(self, columns: Iterable[str]) -> list[Slot]:
        """Parse this block's slots from the given column names, sorted by kind and number."""
        pattern = re.compile(
            f"{self.prefix}(?P<field>{'|'.join(FIELD_NAMES)})_(?P<slot>[0-9]+)"
        )
        fields_by_slot: dict[tuple[str, int], dict[str, str]] = {}
        for column in columns:
            if match := pattern.fullmatch(column.lower()):
                kind, field = (
                    match.groupdict().get("kind", self.name),
                    FIELD_NAMES[match["field"]],
                )
                fields = fields_by_slot.setdefault(
                    (PANEL_NAMES.get(kind, kind), int(match["slot"])), {}
                )
                if fields.setdefault(field, column) != column:
                    raise ValueError(
                        f"{fields[field]} and {column} both give the {field} of one slot"
                    )
        return [
            Slot(kind, number, fields)
            for (kind, number), fields in sorted(fields_by_slot.items())
        ]


APPLICATION = ColumnBlock("application", f"(?:{APPLICATION_PREFIX}|(?=vote_))")
PHASE_TWO = ColumnBlock("phase_ii", "phase_ii_")
VIDEO = ColumnBlock("video", "interview_video_")
ON_SITE = ColumnBlock("on_site", "interview_(?!video_)(?P<kind>.+)_")
LETTERS = ColumnBlock("letter", "reference_overall_")


def find_slots(columns: Iterable[str], *blocks: ColumnBlock) -> list[Slot]:
    """Return the slots of all given blocks, in block order."""
    columns = list(columns)
    return [slot for block in blocks for slot in block.slots(columns)]
