"""Keys and selection rules shared by all jobs."""

# A cohort is one programme, year and phase; a candidate is a person within a cohort.
COHORT_KEY = ("cohort_id",)
CANDIDATE_KEY = ("cohort_id", "cas_id")
STAGE_KEY = ("cohort_id", "stage")

# Fraction of the difference between the overall median and a reviewer's median that is added to their scores.
ADJUSTMENT_FACTOR = 0.5

# Fit ratings range from 0 to MAX_FIT; ratings at or below LOW_FIT_THRESHOLD are flagged as low.
MAX_FIT = 8
LOW_FIT_THRESHOLD = 2

# Number of candidates shown to the committee, and how many of them get an interview.
SHORTLIST_SIZE = 40
INTERVIEW_PLACES = 28

# On-site panels in report order. The admin panel is newer and is not part of the dashboard total.
CORE_PANELS = ("leadership", "preceptor", "mmi", "residents")
PANELS = (*CORE_PANELS, "admin")

# Maximum score per stage, and the upper bound of the dashboard scale for the application plus video total.
MAX_SCORES = {
    "application": 45,
    "leadership": 35,
    "preceptor": 35,
    "mmi": 14,
    "residents": 28,
}
APPLICANT_TOTAL_LIMIT = 60

# First recruitment year in which stations replace panels.
STATIONS_START_YEAR = 2024

# Stations whose names match this pattern get a higher weight, starting in the given recruitment year.
WEIGHTED_STATION_PATTERN = "case|soap"
STATION_WEIGHT = 1.15
STATION_WEIGHT_START_YEAR = 2025

# Weights of a candidate's first, second and third interest.
INTEREST_WEIGHTS = (3, 2, 1)

# Values that identify a second-phase application in the portal and the manually maintained workbooks.
PHASE_TWO_MARKER = "Phase II"
PHASE_TWO_DESIGNATION = "PGY 1 - Phase II"

# Reference letter ratings, from best to worst.
LETTER_RATINGS = (
    "Highly Recommend",
    "Recommend",
    "Recommend with Reservations",
    "Do Not Recommend",
)
