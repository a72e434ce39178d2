"""Normalize street addresses and ZIP codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Postal abbreviations for street suffixes and directions, followed by unit designators.
_ABBREVIATIONS = {
    "av": "ave",
    "avenue": "ave",
    "boulevard": "blvd",
    "circle": "cir",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "square": "sq",
    "street": "st",
    "terr": "ter",
    "terrace": "ter",
    "wy": "way",
    "north": "n",
    "east": "e",
    "south": "s",
    "west": "w",
    "floor": "fl",
}
_UNIT_WORDS = ["apartment", "apt", "unit", "suite", "ste"]

_UNIT_DESIGNATOR = rf"(?:#[\s.]*|\b(?:{'|'.join(_UNIT_WORDS)})(?!\p{{L}})[\s.]*)++"
_SPLIT_UNIT = r"\bapt ([0-9]+) (\p{L})\b"
_PUNCTUATION = r"[^\p{L}\p{M}\p{N}/]+"

# Match a building name before the house number, and a care-of line, parenthetical or second line after the street.
_LEADING_NAME = r"\A[^0-9]*,\s*(?=[0-9])"
_TRAILING_REMARK = rf"(?is)(?:\bc[/\\]o\b|\(|[\r\n]++)(?!.*(?:#|\b(?:{'|'.join(_UNIT_WORDS)})\W*[0-9])).*"


def normalize_address(address: Column) -> Column:
    """Lowercase the address, strip punctuation, apply postal abbreviations and format any unit as 'apt 4b'."""
    text = F.replace(
        F.concat(F.lit(" "), F.lower(address), F.lit(" ")), F.lit("½"), F.lit(" 1/2 ")
    )
    text = F.regexp_replace(
        F.regexp_replace(text, _UNIT_DESIGNATOR, " apt "), _PUNCTUATION, " "
    )
    for word, abbreviation in _ABBREVIATIONS.items():
        text = F.replace(text, F.lit(f" {word} "), F.lit(f" {abbreviation} "))
    return F.trim(F.regexp_replace(text, _SPLIT_UNIT, "apt $1$2"))


def without_remarks(address: Column) -> Column:
    """Remove leading building names and trailing remarks that don't identify the property.

    Remarks that contain a unit are kept, since dropping them would merge distinct properties.
    """
    return F.regexp_replace(
        F.regexp_replace(address, _LEADING_NAME, ""), _TRAILING_REMARK, ""
    )


def normalize_zip(zip_code: Column) -> Column:
    """Return the ZIP code zero-padded to five digits and without its +4 suffix, or null if missing or invalid."""
    digits = F.regexp_extract(zip_code, r"\A\h*([0-9]{3,5})(?:[- ]?[0-9]{4})?\h*\z", 1)
    return F.lpad(F.nullif(digits, F.lit("")), 5, "0")
