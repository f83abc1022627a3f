"""Column expressions over skill lists and profile texts.

All of these are built-in Spark expressions (split, transform, filter,
array_join, ...), so they run inside the JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.numeric import col_of

# White space as Python's str.strip() sees it: Unicode white space plus the
# ASCII separator controls.
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"

# Whole-token skill abbreviations and their expansions, used when building
# profile texts for the encoder.
SKILL_ABBREVIATIONS: dict[str, str] = {
    "ml": "machine learning",
    "ai": "artificial intelligence",
    "dl": "deep learning",
    "nlp": "natural language processing",
    "cv": "computer vision",
    "js": "javascript",
    "ts": "typescript",
    "py": "python",
    "cpp": "c++",
    "db": "database",
    "sql": "structured query language",
    "nosql": "non-relational database",
    "api": "application programming interface",
    "ui": "user interface",
    "ux": "user experience",
    "devops": "development operations",
    "aws": "amazon web services",
    "gcp": "google cloud platform",
}

# Delimiters of the encoder's skill normalisation: comma, semicolon, pipe and
# line break.
NORMALIZE_DELIMITERS = r"[,;|\n]"


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """Null, empty, or white space only."""
    x = col_of(c)
    return x.isNull() | (strip_ws(x) == F.lit(""))


def split_list(c: Column | str, pattern: str = ",", *, strip: bool = True, lower: bool = False,
               drop_empty: bool = True, distinct: bool = False) -> Column:
    """Split a delimited list into an array of tokens.

    Null text gives an empty array.  Options choose trimming, lower-casing,
    dropping empty pieces and removing repeats (first occurrence kept).
    """
    x = col_of(c)
    if lower:
        x = F.lower(x)
    parts = F.split(x, pattern, -1)
    if strip:
        parts = F.transform(parts, lambda t: F.regexp_replace(t, _EDGE_WS, ""))
    if drop_empty:
        parts = F.filter(parts, lambda t: t != F.lit(""))
    if distinct:
        parts = F.array_distinct(parts)
    return F.coalesce(parts, F.array().cast("array<string>"))


def skill_tokens(c: Column | str, distinct: bool = False) -> Column:
    """Comma-separated skills, trimmed, lower-cased, empties dropped."""
    return split_list(c, ",", strip=True, lower=True, drop_empty=True, distinct=distinct)


def _abbreviation_map() -> Column:
    pairs = []
    for key, value in SKILL_ABBREVIATIONS.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def normalize_skills(c: Column | str) -> Column:
    """Lower-case, split on the four delimiters, expand abbreviations, join with spaces.

    Order and repeats are kept; a null text gives ''.
    """
    abbreviations = _abbreviation_map()
    tokens = split_list(c, NORMALIZE_DELIMITERS, strip=True, lower=True, drop_empty=True)
    expanded = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(abbreviations, t), t))
    return F.array_join(expanded, " ")


def student_profile_text(skills: Column | str, education: Column | str,
                         past_internships: Column | str, gpa: Column | str) -> Column:
    """Normalised skills followed by degree, experience and GPA phrases."""
    edu = F.lower(col_of(education))
    degree = (
        F.when(edu.isNull(), F.lit(""))
        .when(edu.contains("m.tech") | edu.contains("master") | edu.contains("mca") | edu.contains("mba"),
              F.lit(" advanced degree graduate level"))
        .when(edu.contains("b.tech") | edu.contains("bachelor") | edu.contains("bca") | edu.contains("b.sc"),
              F.lit(" undergraduate bachelor degree"))
        .otherwise(F.lit(""))
    )
    n = F.coalesce(col_of(past_internships), F.lit(0))
    experience = (
        F.when(n > 2, F.lit(" experienced multiple internships"))
        .when(n > 0, F.lit(" some internship experience"))
        .otherwise(F.lit(" entry level fresher"))
    )
    g = col_of(gpa)
    academic = (
        F.when(g >= 8.5, F.lit(" high achiever excellent academic"))
        .when(g >= 7.0, F.lit(" good academic performance"))
        .otherwise(F.lit(""))
    )
    return F.concat(normalize_skills(skills), degree, experience, academic)


def internship_profile_text(skills_required: Column | str, title: Column | str,
                            company: Column | str) -> Column:
    """Normalised required skills, lower-cased title and company, space separated."""
    return F.concat(
        normalize_skills(skills_required),
        F.lit(" "),
        F.coalesce(F.lower(col_of(title)), F.lit("")),
        F.lit(" "),
        F.coalesce(F.lower(col_of(company)), F.lit("")),
    )
