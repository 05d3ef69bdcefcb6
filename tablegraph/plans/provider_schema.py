"""The provider directory: its source header, column names, physician rule and graphs."""

from __future__ import annotations

from tablegraph.operators.graph import GraphSpec

# Source header names of the directory file, in file order, paired with the column
# names of the landed table.
SOURCE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("NPI", "npi"),
    ("PAC ID", "pac_id"),
    ("Professional Enrollment ID", "enrollment_id"),
    ("Last Name", "last_name"),
    ("First Name", "first_name"),
    ("Gender", "gender"),
    ("Credential", "credential"),
    ("Medical school name", "medical_school"),
    ("Graduation year", "graduation_year"),
    ("Primary specialty", "primary_specialty"),
    ("All secondary specialties", "secondary_specialties"),
    ("Organization legal name", "organization_legal_name"),
    ("Group Practice PAC ID", "group_pac_id"),
    ("Number of Group Practice members", "group_member_count"),
    ("Line 1 Street Address", "line1_street"),
    ("Line 2 Street Address", "line2_street"),
    ("City", "city"),
    ("State", "state"),
    ("Zip Code", "zip_code"),
    ("Phone Number", "phone"),
    ("Claims based hospital affiliation CCN 1", "ccn_1"),
    ("Claims based hospital affiliation LBN 1", "lbn_1"),
    ("Claims based hospital affiliation CCN 2", "ccn_2"),
    ("Claims based hospital affiliation LBN 2", "lbn_2"),
    ("Claims based hospital affiliation CCN 3", "ccn_3"),
    ("Claims based hospital affiliation LBN 3", "lbn_3"),
    ("Claims based hospital affiliation CCN 4", "ccn_4"),
    ("Claims based hospital affiliation LBN 4", "lbn_4"),
    ("Claims based hospital affiliation CCN 5", "ccn_5"),
    ("Claims based hospital affiliation LBN 5", "lbn_5"),
    ("Professional accepts Assignment", "accepts_assignment"),
)

SOURCE_NAMES: tuple[str, ...] = tuple(s for s, _ in SOURCE_COLUMNS)
ALL_COLUMNS: tuple[str, ...] = tuple(c for _, c in SOURCE_COLUMNS)

# The 24 columns the analysis keeps, in output order.
KEPT_COLUMNS: tuple[str, ...] = (
    "npi", "pac_id", "enrollment_id", "gender", "medical_school", "graduation_year",
    "primary_specialty", "organization_legal_name", "group_pac_id", "group_member_count",
    "line1_street", "city", "state", "zip_code",
    "ccn_1", "lbn_1", "ccn_2", "lbn_2", "ccn_3", "lbn_3", "ccn_4", "lbn_4", "ccn_5", "lbn_5",
)

# Physician rule: credentials allowed as exact text ('' is allowed too).
PHYSICIAN_CREDENTIALS: tuple[str, ...] = ("MD", "DO")

# Physician rule: a primary specialty containing any of these words, case-sensitive,
# is not a physician specialty.
NON_PHYSICIAN_SPECIALTY_WORDS: tuple[str, ...] = (
    "AUDIOLOGIST", "MIDWIFE", "OPTOMETRY", "PHILOSOPHY", "WORKER",
    "PRACTITIONER", "ASSISTANT", "THERAPIST", "NURSE", "NUTRITIONIST",
)

CCN_SLOTS: tuple[int, ...] = (1, 2, 3, 4, 5)

_LEFT_PROPERTIES = ("gender", "medical_school", "graduation_year", "primary_specialty")

# Providers linked to the group practices they bill through.
GROUP_PRACTICE = GraphSpec(
    left_id="npi",
    left_properties=_LEFT_PROPERTIES,
    right_id="group_pac_id",
    right_properties=("organization_legal_name", "group_member_count", "ccn_1", "city", "state"),
    edge_properties=("primary_specialty",),
)

# Providers linked to their first claims-based hospital affiliation.
HOSPITAL = GraphSpec(
    left_id="npi",
    left_properties=_LEFT_PROPERTIES,
    right_id="ccn_1",
    right_properties=("ccn_2", "ccn_3", "ccn_4", "ccn_5", "group_pac_id", "organization_legal_name", "city", "state"),
    edge_properties=("primary_specialty",),
)

# Analysis modes of the whole run and the graph each one uses.
MODES = {"PAC_ID": GROUP_PRACTICE, "CCN_1": HOSPITAL}
