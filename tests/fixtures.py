"""Small invented inputs built by the tests themselves."""

from __future__ import annotations

from tablegraph.plans.provider_schema import SOURCE_NAMES

HEADER = ",".join(SOURCE_NAMES)

# Made-up provider lines; each tuple gives the listed source columns, the rest are empty.
SMALL_COLUMNS = (
    "NPI", "Credential", "Primary specialty", "Group Practice PAC ID", "Organization legal name",
    "City", "Graduation year", "Claims based hospital affiliation CCN 1", "Line 2 Street Address",
)
SMALL_ROWS = (
    ("1001", "MD", "CARDIOLOGY", "9001", '"ALPHA, INC"', "AUSTIN", "1990", "450001", ""),
    ("1001", "MD", "CARDIOLOGY", "9001", '"ALPHA, INC"', "AUSTIN", "1990", "450001", ""),
    ("1001", "MD", "CARDIOLOGY", "9001", '"ALPHA, INC"', "AUSTIN", "1990", "450001", "STE 2"),
    ("1001", "MD", "CARDIOLOGY", "9001", '"ALPHA, INC"', "DALLAS", "1990", "450001", ""),
    ("1002", "DO", "NEUROLOGY", "9001", '"ALPHA, INC"', "AUSTIN", "2000", "450002", ""),
    ("1002", "DO", "NEUROLOGY", "9002", "BETA", "AUSTIN", "2000", "450002", ""),
    ("1003", "", "", "0042", "GAMMA", "BOSTON", "", "450002", ""),
    ("1004", "MD", "CARDIOLOGY", "", "", "BOSTON", "2010", "", ""),
    ("1005", "NP", "CARDIOLOGY", "9001", '"ALPHA, INC"', "AUSTIN", "2005", "450001", ""),
    ("1006", "", "NURSE PRACTITIONER", "9002", "BETA", "AUSTIN", "2005", "", ""),
    ("1007", "MD", "Nurse Liaison", "0042", "GAMMA", "BOSTON", "1980", "45001F", ""),
    ("1008", "md", "CARDIOLOGY", "9002", "BETA", "AUSTIN", "2005", "", ""),
    ("X", "MD", "CARDIOLOGY", "9003", "DELTA", "AUSTIN", "1970", "", ""),
)


def small_line(values: tuple[str, ...]) -> str:
    cells = dict(zip(SMALL_COLUMNS, values))
    return ",".join(cells.get(name, "") for name in SOURCE_NAMES)


def small_lines() -> list[str]:
    """Header, 13 data lines, a repeated header, one short and one long line."""
    out = [HEADER] + [small_line(r) for r in SMALL_ROWS] + [HEADER]
    out.append("1009,MD,TOO SHORT")
    out.append(small_line(("1010", "MD", "TOO LONG", "9001", "ALPHA", "AUSTIN", "1990", "450001", "")) + ",EXTRA")
    return out


def small_line_table(spark, file_name: str = "ndf_2026_01_p00_00.csv"):
    rows = [(i + 1, file_name, i + 1, None, line) for i, line in enumerate(small_lines())]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, landed_at timestamp, line string")
