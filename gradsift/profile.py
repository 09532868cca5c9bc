"""Admissions defaults: the literals, aliases and rewrite rules the jobs use unless the
caller passes others. Keeping them in one place lets another results board reuse the
operators with its own vocabulary."""

from __future__ import annotations

DEFAULT_TERM = "Fall 2026"
DEFAULT_ORIGIN = "American"
NON_INTERNATIONAL = ("American", "Other")
CS_SUBJECT = "Computer Science"
MASTERS = "Masters"
PHD = "PhD"

# Schools looked for inside the program text by the Masters question.
JHU_SCHOOLS = ("Johns Hopkins University", "Johns Hopkins ", "JHU")
# Schools looked for by the PhD acceptance questions (plain substring tests).
PHD_SCHOOLS = ("Georgetown University", "MIT", "Stanford University", "Carnegie Mellon University")
TOP_UNIVERSITY_MIN_EXCLUSIVE = 20

# Decision phrases that mark a result's own text on a listing page.
DECISION_PHRASES = ("accepted on", "rejected on", "wait listed on", "interview on")

# Origin recoding: ordered (substrings of the lower-cased value, result) rules.
ORIGIN_RULES = (
    (("international",), "International"),
    (("american", "usa", "u.s.", "domestic", "us"), "American"),
)
# Degree recoding: ordered (substrings of the lower-cased value, result) rules.
DEGREE_RULES = (
    (("master",), "Masters"),
    (("phd", "doctor"), "PhD"),
)

# Words that mark a text as an institution name (any case).
INSTITUTION_WORDS = ("university", "college", "institute", "school", "polytechnic")

# Whole-text abbreviations (any case) and what they expand to.
UNIVERSITY_ABBREVIATIONS = (
    (r"mcg\.?|mcgill", "McGill University"),
    (r"u\.?b\.?c\.?", "University of British Columbia"),
    (r"uoft", "University of Toronto"),
)
# Exact (case-sensitive) spelling repairs applied after abbreviation expansion.
UNIVERSITY_FIXES = {
    "McGiill University": "McGill University",
    "Mcgill University": "McGill University",
    "University Of British Columbia": "University of British Columbia",
}
PROGRAM_FIXES = {
    "Mathematic": "Mathematics",
    "Info Studies": "Information Studies",
}
UNIVERSITY_CUTOFF = 0.86

# Valid score ranges: GPA on a 0-4 scale (0 itself is not a grade anyone reports), the
# current GRE total 260-340, verbal 130-170 and analytical writing 0-6.
SCORE_SCALES = (
    ("gpa", 0.0, 4.0, False),
    ("gre", 260.0, 340.0, True),
    ("gre_v", 130.0, 170.0, True),
    ("gre_aw", 0.0, 6.0, True),
)
PROGRAM_CUTOFF = 0.84

# Loaded applicants columns and the record keys that feed them, in priority order.
APPLICANT_ALIASES = (
    ("program", ("Program Name", "program_name", "program")),
    ("comments", ("Comments", "comments")),
    ("date_added", ("Date of Information Added to Grad Cafe", "date_added", "date")),
    ("url", ("URL link to applicant entry", "url", "url_link")),
    ("status", ("Applicant Status", "status")),
    ("term", ("Semester and Year of Program Start", "term", "program_start")),
    ("us_or_international", (
        "International / American Student", "US/International", "us_or_international",
        "student_type")),
    ("gpa", ("GPA", "gpa")),
    ("gre", ("GRE Score", "GRE", "gre", "gre_score")),
    ("gre_v", ("GRE V Score", "GRE V", "gre_v", "gre_v_score")),
    ("gre_aw", ("GRE AW", "gre_aw")),
    ("degree", ("Masters or PhD", "Degree", "degree")),
    ("llm_generated_program", ("llm-generated-program", "llm_generated_program")),
    ("llm_generated_university", ("llm-generated-university", "llm_generated_university")),
)
DOUBLE_COLUMNS = ("gpa", "gre", "gre_v", "gre_aw")

# Loosely matched keys (compared lower-cased with non-alphanumerics removed) used to
# build the text sent to the name standardizer.
LOOSE_PROGRAM_KEYS = ("program", "program_name", "degree_program", "degree", "major", "course",
                      "field_of_study")
LOOSE_UNIVERSITY_KEYS = ("university", "university_name", "school", "institution", "college",
                         "campus")
LOOSE_COMBINED_KEYS = ("program_text", "raw_program", "raw_text", "education", "input", "text")

# The fifteen raw fields of a scraped record, in output order.
RAW_RECORD_FIELDS = (
    "url", "program", "university", "comments", "date_added", "status", "accepted_date",
    "rejected_date", "term", "us_or_international", "gpa", "gre", "gre_v", "gre_aw", "degree",
)
MISSING_SENTINEL = "Not provided"
RESULT_BASE_URL = "https://gradboard.example.test"
